"""Helpers for combining and reshaping DataFrames."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from tallyworks.functions.columns import ColumnOrName, as_column, first_match
from tallyworks.workspace import checkpoint

BAND_LABELS = ("critical", "warning", "on_target")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_aggregates(*dfs: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    """Combine aggregates that each have one row per ``on`` key, or one row if ``on`` is empty.

    Behaves like a null-safe full outer join.
    """
    combined = union_by_name(dfs)
    values = [F.max(name).alias(name) for name in combined.columns if name not in on]
    return combined.groupBy(*on).agg(*values)


def split_by_range(df: DataFrame, by: str, num_splits: int) -> Iterator[DataFrame]:
    """Yield up to ``num_splits`` similarly sized, ascending ranges of a non-null integer column."""
    boundaries = df.approxQuantile(
        by, [step / num_splits for step in range(1, num_splits)], 0.01
    )
    for low, high in pairwise(
        [None, *sorted({int(boundary) for boundary in boundaries}), None]
    ):
        split_df = df if low is None else df.filter(col(by) > low)
        yield split_df if high is None else split_df.filter(col(by) <= high)


def grand_total(value: ColumnOrName) -> Column:
    """Return a window expression that sums ``value`` over all rows.

    This moves all rows to one partition, so use it only on small aggregates, such as one row per
    month, region or site. Use a scalar subquery for anything that grows with the data.
    """
    return F.sum(value).over(Window.partitionBy())


def with_threshold_band(
    df: DataFrame,
    metric: ColumnOrName,
    thresholds: Sequence[float],
    labels: Sequence[str] = BAND_LABELS,
    output_column: str = "band",
) -> DataFrame:
    """Label each row by the first of the ascending ``thresholds`` that exceeds its metric.

    The last label applies at or above the highest threshold. A null metric gets a null band.
    """
    if len(labels) != len(thresholds) + 1 or list(thresholds) != sorted(thresholds):
        raise ValueError("give ascending cuts, and one label more than cuts")
    metric = as_column(metric)
    conditions = [metric < threshold for threshold in thresholds] + [metric.isNotNull()]
    return df.withColumn(output_column, first_match(zip(labels, conditions)))


def add_missing_periods(
    series: DataFrame, date_column: str, unit: str = "day", by: Sequence[str] = ()
) -> DataFrame:
    """Add the missing days or months of a time series, with null measures and ``is_gap`` true.

    The input must have one row per ``by`` group and period; all other columns are measures. Every
    group is filled from the first to the last period of the whole series.

    Each row is exploded to cover the gap after it, which avoids a calendar table join. Grouped
    input is checkpointed because it is also read to find the overall date range.
    """
    if unit not in ("day", "month"):
        raise ValueError(f"unit must be 'day' or 'month', not {unit!r}")
    step = expr(f"INTERVAL 1 {unit}")
    start = end = period = col(date_column)
    if by:
        series = checkpoint(series)
        start, end = map(lit, series.agg(F.min(period), F.max(period)).first())
    group_window = Window.partitionBy(*by).orderBy(date_column)
    spans = series.withColumns(
        {
            "_from": when(row_number().over(group_window) == 1, start).otherwise(
                period
            ),
            "_to": coalesce(lead(period).over(group_window) - step, end),
        }
    )
    is_gap = col("_period") != period
    measures = [name for name in series.columns if name not in (date_column, *by)]
    return spans.withColumn("_period", explode(sequence("_from", "_to", step))).select(
        *by,
        col("_period").alias(date_column),
        *(when(~is_gap, col(name)).alias(name) for name in measures),
        is_gap.alias("is_gap"),
    )


def fill_calendar(
    series: DataFrame, date_column: str, unit: str = "day", by: Sequence[str] = ()
) -> DataFrame:
    """Apply ``add_missing_periods`` and fill null measures with 0."""
    measures = [name for name in series.columns if name not in (date_column, *by)]
    return add_missing_periods(series, date_column, unit, by).fillna(0, measures)
