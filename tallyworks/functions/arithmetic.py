"""Sums, division and rounding that are deterministic regardless of partitioning.

Money and durations stay decimal until the last step. Division by zero always returns null.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, sqrt, try_divide, when

from tallyworks.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(38,2)"


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to the decimal type used for money in reports."""
    return as_column(amount).cast(MONEY_TYPE)


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows that match the condition, returning 0 if none match."""
    return zero_if_null(F.sum(when(condition, as_column(value))))


def truncated_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers or decimals exactly, truncating the quotient towards zero."""
    return call_function("div", dividend, lit(divisor))


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    return try_divide(as_column(dividend).cast("double"), divisor)


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    return ratio(as_column(part) * 100, whole)


def rounded_ratio(
    dividend: ColumnOrName, divisor: ColumnOrName, places: int = 2
) -> Column:
    """Divide integers or decimals, rounding half away from zero.

    Rounding depends only on the first dropped digit, so integer division truncates the quotient
    to ``places + 1`` decimals before it is rounded. Dividing in doubles or in Spark's
    limited-scale decimals would cause double rounding, which can be wrong near a tie.
    """
    scale = 10 ** (places + 1)
    divisor = as_column(divisor)
    truncated = truncated_divide(
        as_column(dividend) * Decimal(scale), when(divisor != 0, divisor)
    )
    return F.round(truncated, -1) / scale


def rounded_percent(part: ColumnOrName, whole: ColumnOrName, places: int = 2) -> Column:
    return rounded_ratio(as_column(part) * 100, whole, places)


def growth_percent(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the rounded percentage change from ``previous`` to ``current``."""
    return rounded_percent(as_column(current) - as_column(previous), previous)


def standard_deviation(
    value: ColumnOrName, weight: ColumnOrName | None = None, *, sample: bool = False
) -> Column:
    """Aggregate a decimal column to its standard deviation, with optional frequency weights.

    The moments are exact decimal sums, so constant values give exactly 0. Unlike Spark's built-in
    ``stddev``, the result does not depend on the order in which partitions are merged.
    """
    value = as_column(value)
    weighted = value if weight is None else value * as_column(weight)
    count = (F.count(value) if weight is None else F.sum(weight)).cast("decimal(18,0)")
    total = F.sum(weighted)
    variance_numerator = count * F.sum(weighted * value) - total * total
    return sqrt(ratio(variance_numerator, count * (count - 1 if sample else count)))
