"""Exact global ranking without a single-partition sort.

A window with ``orderBy`` and no ``partitionBy`` would shuffle every row to one partition. Instead,
rows are range-partitioned and sorted, and only the partition sizes go through a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    monotonically_increasing_id,
    percentile_approx,
    posexplode,
    spark_partition_id,
    when,
)

from tallyworks.functions.arithmetic import ratio, truncated_divide
from tallyworks.functions.columns import ColumnOrName, alias_columns
from tallyworks.workspace import checkpoint

RANKS_PER_BLOCK = 1_000_000

# Number of equal-frequency intervals in the approximate quantile grid.
_QUANTILE_STEPS = 500


class CutPoint(NamedTuple):
    """The measure value and tie-breaking id of the row at a given sort position."""

    value: Any
    tie_break: Any


def with_rank(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Add a consecutive 1-based ``rank`` and the total row count as ``population``.

    The last sort column must be unique, which also spreads tied values across partitions.
    Spark samples the range bounds, so they can differ between executions of the same plan; the
    checkpoint ensures that the partition sizes and the rows come from the same execution.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    sizes = partitioned.groupBy("_range").agg(
        *alias_columns(size=count("*"), last=F.max("_serial"))
    )
    offsets = sizes.select(
        "_range",
        *alias_columns(
            _offset=F.sum("size").over(Window.orderBy("_range")) - col("last"),
            population=F.sum("size").over(Window.partitionBy()),
        ),
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of row count.
    return partitioned.join(broadcast(offsets), "_range").select(
        *df.columns, expr("_serial + _offset AS rank"), "population"
    )


def with_running_total(
    ranked: DataFrame,
    value_column: str,
    output_column: str,
    block_size: int = RANKS_PER_BLOCK,
) -> DataFrame:
    """Add the cumulative sum of ``value_column`` in rank order, parallelised over rank blocks."""
    blocks = ranked.withColumn("_block", truncated_divide("rank", block_size))
    totals = blocks.groupBy("_block").agg(F.sum(value_column).alias("total"))
    preceding_total = F.sum("total").over(Window.orderBy("_block")) - col("total")
    offsets = totals.select("_block", preceding_total.alias("_carried"))
    block_running_total = F.sum(value_column).over(
        Window.partitionBy("_block").orderBy("rank")
    )
    return blocks.join(offsets, "_block").select(
        *ranked.columns, (col("_carried") + block_running_total).alias(output_column)
    )


def compute_exact_median(
    df: DataFrame, value_column: str, tie_break: str, output_column: str
) -> DataFrame:
    """Return one row with the exact median of ``value_column``, which is null for empty input."""
    ranked = with_rank(df.select(value_column, tie_break), value_column, tie_break)
    middle = ranked.filter("rank IN ((population + 1) DIV 2, (population + 2) DIV 2)")
    return middle.agg(ratio(F.sum(value_column), count("*")).alias(output_column))


def find_cut_points(
    df: DataFrame,
    measures: Mapping[str, Column],
    tie_break: str,
    positions_fn: Callable[[Column], Sequence[Column]],
) -> dict[str, list[CutPoint]]:
    """Return cut points at selected positions in the ascending order of each numeric measure.

    ``positions_fn`` maps the row count to the 0-based target positions. Comparing rows with these
    cut points assigns them to exact quantiles without joining ranks back to them.

    A quantile sketch bounds the value at each position. Rows below the bounds are only counted;
    only the rows within them (under one percent, plus ties) are sorted.
    """
    cut_points = {name: [] for name in measures}
    if not (all_bounds := _estimate_quantile_bounds(df, measures, positions_fn)):
        return cut_points
    in_bounds = [
        measures[bounds.measure].between(bounds.low, bounds.high)
        for bounds in all_bounds
    ]
    below_bounds = [measures[bounds.measure] < bounds.low for bounds in all_bounds]
    sizes, counts_below = df.agg(
        *(array(*map(count_if, c)) for c in (in_bounds, below_bounds))
    ).first()
    target_ranks = [
        offset + bounds.position - count_below + 1
        for bounds, offset, count_below in zip(
            all_bounds, accumulate(sizes, initial=0), counts_below
        )
    ]
    values = [
        when(condition, measures[bounds.measure])
        for bounds, condition in zip(all_bounds, in_bounds)
    ]
    candidates = df.select(
        tie_break, posexplode(array(*values)).alias("bracket", "value")
    )
    ranked = with_rank(candidates.dropna(subset="value"), "bracket", "value", tie_break)
    cut_rows = ranked.filter(col("rank").isin(target_ranks)).collect()
    row_lookup = {(row.bracket, row.rank): row for row in cut_rows}
    for bounds, key in zip(all_bounds, enumerate(target_ranks)):
        cut_points[bounds.measure].append(
            CutPoint(row_lookup[key].value, row_lookup[key][tie_break])
        )
    return cut_points


class _QuantileBounds(NamedTuple):
    """Lower and upper bounds guaranteed to contain a measure's value at a sort position."""

    measure: str
    position: int
    low: Any
    high: Any


def _estimate_quantile_bounds(
    df: DataFrame,
    measures: Mapping[str, Column],
    positions_fn: Callable[[Column], Sequence[Column]],
) -> list[_QuantileBounds]:
    """Bound each measure's value at each target position using approximate quantiles.

    The sketch error is at most a tenth of a step, so a one-step margin on each side is safe.
    """
    probabilities = expr(
        f"array({', '.join(str(step / _QUANTILE_STEPS) for step in range(_QUANTILE_STEPS + 1))})"
    )
    sketches = [
        percentile_approx(measure, probabilities, 10 * _QUANTILE_STEPS)
        for measure in measures.values()
    ]
    row_count, positions, *grids = df.agg(
        count("*"), array(*positions_fn(count("*"))), *sketches
    ).first()
    if not row_count:
        return []
    position_steps = [
        (position, position * _QUANTILE_STEPS // row_count) for position in positions
    ]
    return [
        _QuantileBounds(
            name, position, grid[max(step - 1, 0)], grid[min(step + 2, _QUANTILE_STEPS)]
        )
        for name, grid in zip(measures, grids)
        for position, step in position_steps
    ]
