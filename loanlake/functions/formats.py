"""String formatting for report values. Nulls are preserved, and rounding is half to even."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    date_format,
    floor,
    format_number,
    lit,
    replace,
    rpad,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from loanlake.functions.dates import parse_date
from loanlake.functions.expressions import ColumnOrName, column

# Placeholder for missing values in all-string tables, used by feeds that do not preserve nulls.
NULL_TEXT = "nan"


def currency(amount: ColumnOrName, places: int = 2) -> Column:
    """Format an amount as dollars, e.g. ``$1,234.50`` or ``$-5.50``."""
    return concat(lit("$"), format_number(amount, places))


def compact_amount(amount: ColumnOrName) -> Column:
    """Format values for grids that mix scores and monetary amounts.

    Values of 999 or more become whole dollars, smaller non-negative values are floored, and
    negative values are cast to string as is.
    """
    amount = column(amount)
    return (
        when(amount >= 999, currency(amount, 0))
        .when(amount >= 0, floor(amount).cast("string"))
        .otherwise(amount.cast("string"))
    )


def percent(percentage: ColumnOrName) -> Column:
    """Format a value that is already scaled to a percentage, e.g. ``1,041.50%``."""
    return concat(format_number(percentage, 2), lit("%"))


def rate_percent(rate: ColumnOrName) -> Column:
    """Format a fraction as a two-decimal percentage without commas: 0.105 becomes ``10.50%``."""
    return replace(percent(bround(column(rate) * 100, 2)), lit(","))


def short_percent(rate: ColumnOrName) -> Column:
    """Format like :func:`rate_percent`, dropping one trailing zero: ``9.7%``, ``10.0%``."""
    return replace(rate_percent(rate), lit("0%"), lit("%"))


def whole_percent(rate: ColumnOrName) -> Column:
    """Format a fraction as a whole percentage, truncating toward zero: 0.749 becomes ``74%``."""
    return concat((column(rate) * 100).cast("bigint").cast("string"), lit("%"))


def reformat_date(text: ColumnOrName, input_format: str, output_format: str) -> Column:
    """Reformat dates that match the numeric ``input_format``, leaving other strings unchanged."""
    # Each failed parse incurs an exception, so skip strings that do not match the format's pattern.
    pattern = re.sub("[yMd]+", "[0-9]+", re.escape(input_format))
    parsed = when(column(text).rlike(f"^{pattern}$"), parse_date(text, input_format))
    return coalesce(date_format(parsed, output_format), text)


def replace_with_spaces(text: ColumnOrName, characters: str) -> Column:
    """Replace each occurrence of any of ``characters`` in ``text`` with a space."""
    for character in characters:
        text = replace(text, lit(character), lit(" "))
    return column(text)


def format_as_string(value: ColumnOrName, data_type: DataType) -> Column:
    """Convert a value of any type to a string.

    Booleans become ``True`` or ``False``, timestamps have six fractional digits or none, and
    arrays, maps and structs are serialized as JSON.
    """
    value = column(value)
    if isinstance(data_type, BooleanType):
        return when(value, "True").when(~value, "False")
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        text = value.cast("string")
        return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return to_json(value, {"ignoreNullFields": "false"})
    return value.cast("string")
