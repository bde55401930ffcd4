"""Sums and ratios. Monetary amounts are summed as decimals, and division by zero returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    lit,
    nullifzero,
    signum,
    try_divide,
    when,
)

from loanlake.functions.expressions import ColumnOrName, column

MONEY_TYPE = "decimal(24,2)"


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching the optional ``where`` condition, defaulting to 0."""
    value = column(value)
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def sum_money(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Return the :func:`total` of ``amount``, cast to ``MONEY_TYPE``."""
    return total(amount, where).cast(MONEY_TYPE)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    return ratio(part, whole) * 100


def weighted_sums(value: ColumnOrName, weight: ColumnOrName) -> tuple[Column, Column]:
    """Return the numerator and denominator of a weighted mean, ignoring rows with a null input."""
    value, weight = column(value), column(weight)
    return F.sum(value * weight), F.sum(when(value.isNotNull(), weight))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the weighted mean of rows with non-null inputs, or null if their weights sum to 0."""
    return ratio(*weighted_sums(value, weight))


def exact_percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return one monetary amount as a percentage of another, rounded half to even to two decimals.

    Decimal division applies its own rounding, which can turn a near tie into a tie. To avoid
    double rounding, compute the quotient in whole basis points and round on the exact remainder.
    """
    numerator = (column(part).cast(MONEY_TYPE) * 1_000_000).cast("decimal(30,0)")
    denominator = nullifzero(
        (column(whole).cast(MONEY_TYPE) * 100).cast("decimal(24,0)")
    )
    remainder = numerator % denominator
    basis_points = ((numerator - remainder) / denominator).cast("decimal(30,0)")
    midpoint_cmp = signum(F.abs(remainder) * 2 - F.abs(denominator))
    rounding_offset = signum(remainder) * signum(denominator) * (0.5 + midpoint_cmp / 4)
    return (bround(basis_points + rounding_offset.cast("decimal(3,2)")) / 100).cast(
        MONEY_TYPE
    )
