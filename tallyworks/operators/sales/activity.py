"""Rolling active customer counts per day, estimated with mergeable HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    lag,
    lit,
    row_number,
    when,
    xxhash64,
)

from tallyworks.functions.arithmetic import zero_if_null, truncated_divide
from tallyworks.operators.reshape import add_missing_periods
from tallyworks.operators.sales.facts import has_status
from tallyworks.operators.sales.kpis import ACTIVE_DAYS
from tallyworks.sources.schemas import COMPLETED

# 2^14 buckets: a standard error of 0.8% in at most 16 KB per sketch. Small counts are near exact.
SKETCH_PRECISION = 14


def estimate_active_customers(
    orders: DataFrame, lookback_days: int = ACTIVE_DAYS
) -> DataFrame:
    """Estimate how many customers completed an order on each day or in the prior ``lookback_days``.

    Each day has one row per channel, plus an all-channel total row with a null channel.

    Orders are scanned once into a HyperLogLog sketch per day and channel, so no customer ids are
    shuffled. The date range is then split into blocks the length of the rolling window. Each window
    is a suffix of one block plus a prefix of the next, so two cumulative unions per block cover all
    windows without re-merging a day's sketch for every window that contains it.
    """
    customer_hash = when(
        has_status(COMPLETED) & isnotnull("customer_id"), xxhash64("customer_id")
    )
    daily_sketches = (
        orders.groupBy(col("order_date").alias("as_of"), "channel")
        .agg(hll_sketch_agg(customer_hash, SKETCH_PRECISION).alias("sketch"))
        .withColumn("channel", explode(array("channel", lit(None))))
        .groupBy("as_of", "channel")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    channel_window = Window.partitionBy("channel").orderBy("as_of")
    block_window = Window.partitionBy("channel", "block")
    cumulative_sketches = (
        add_missing_periods(daily_sketches, "as_of", by=["channel"])
        .withColumn(
            "block",
            truncated_divide(row_number().over(channel_window) - 1, lookback_days + 1),
        )
        .withColumn(
            "from_start", _cumulative_sketch_union(block_window.orderBy("as_of"))
        )
        .withColumn(
            "to_end", _cumulative_sketch_union(block_window.orderBy(desc("as_of")))
        )
    )
    suffix_sketch = lag("to_end", lookback_days).over(channel_window)
    rolling_sketch = coalesce(
        hll_union("from_start", suffix_sketch), "from_start", suffix_sketch
    )
    return cumulative_sketches.select(
        "as_of",
        "channel",
        zero_if_null(hll_sketch_estimate(rolling_sketch)).alias("active_customers"),
    )


def _cumulative_sketch_union(window: WindowSpec) -> Column:
    """Return the cumulative union of sketches over ``window``.

    The result is null before the first sketch, where Spark would return an empty sketch of lower
    precision.
    """
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return when(
        count("sketch").over(cumulative_window) > 0,
        hll_union_agg("sketch").over(cumulative_window),
    )
