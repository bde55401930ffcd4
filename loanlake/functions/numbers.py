"""Numeric parsing. Non-numeric strings return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import isnan, regexp_replace, trim, when

from loanlake.functions.expressions import ColumnOrName, column


def is_plain_number(text: ColumnOrName) -> Column:
    """Return whether ``text`` is digits with an optional minus sign and fractional part."""
    return column(text).rlike(r"\A-?[0-9]++(\.[0-9]++)?\z")


def plain_number(text: ColumnOrName) -> Column:
    return when(is_plain_number(text), column(text).try_cast("double"))


def parse_plain_decimal(text: ColumnOrName) -> Column:
    """Parse a plain number as a decimal that rounds correctly to five or fewer places.

    Digits beyond the sixth place only break ties, so any nonzero tail is replaced by a single 1.
    """
    truncated = regexp_replace(text, r"(?<=\.[0-9]{6})0*+[1-9][0-9]*+", "1")
    return when(is_plain_number(text), truncated.try_cast("decimal(34,7)"))


def parse_trimmed_number(text: ColumnOrName) -> Column:
    """Parse a plain number, ignoring leading and trailing spaces."""
    return plain_number(trim(text))


def embedded_number(text: ColumnOrName, *, keep_sign: bool = True) -> Column:
    """Parse a number, stripping currency symbols, commas and words: ``$-1,250`` becomes -1250."""
    return plain_number(
        regexp_replace(text, "[^0-9.-]" if keep_sign else "[^0-9.]", "")
    )


def percent_fraction(text: ColumnOrName) -> Column:
    """Parse a percentage such as ``12.5%`` as 0.125. Return null if it does not end in ``%``."""
    return when(trim(text).endswith("%"), embedded_number(text) / 100)


def nan_to_null(value: ColumnOrName) -> Column:
    return when(~isnan(value), column(value))
