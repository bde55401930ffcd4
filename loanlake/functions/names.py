"""Rules for normalizing header cells into column names.

Downstream tables depend on the exact names, so each feed must keep its existing rule.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_replace, replace, translate

from loanlake.functions.expressions import ColumnOrName, column

NameRule = Callable[[Column], Column]


def is_kept(name: ColumnOrName) -> Column:
    """Return whether a header is a data column. Margin notes start with a space, bracket, etc."""
    return column(name).rlike(r"\A[\p{L}0-9_#$!@%&]")


def safe_name(name: ColumnOrName) -> Column:
    """``1st Pmt. Date`` gives ``_1st Pmt_ Date``."""
    return _prefix_leading_digit(replace(name, lit("."), lit("_")))


def snake_name(name: ColumnOrName) -> Column:
    """``1stPayDate`` gives ``1st_pay_date``. Each capital starts a word: ``ID`` gives ``i_d``."""
    alphanumeric = regexp_replace(name, "[^A-Za-z0-9]", "")
    return lower(regexp_replace(alphanumeric, "(?<=.)(?=[A-Z])", "_"))


def squeezed_name(name: ColumnOrName) -> Column:
    """Drop spaces and dots, prefix a leading digit: ``2nd Lien Amt.`` becomes ``_2ndLienAmt``."""
    return _prefix_leading_digit(replace(replace(name, lit(" ")), lit(".")))


def normal_name(name: ColumnOrName) -> Column:
    """Remove ``#``, trim, replace spaces and newlines with underscores, and lowercase.

    ``Loan #`` becomes ``loan`` and ``Trans Code`` becomes ``trans_code``.
    """
    trimmed = regexp_replace(translate(name, "#", ""), r"(?U)\A\s+|\s+\z", "")
    return lower(translate(trimmed, "\n ", "__"))


def _prefix_leading_digit(name: Column) -> Column:
    return regexp_replace(name, r"\A[0-9]", "_$0")
