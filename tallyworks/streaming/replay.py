"""Replay historical data through a streaming table to test a change before deploying it.

The ``stream_*`` functions take a session, the data directory and an unused output directory,
and return the table's contents after all rows have been processed.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.quality.rules import FEED_SEQUENCE
from tallyworks.operators.reshape import split_by_range
from tallyworks.sources import filesystem
from tallyworks.sources.tables import DataSource, read_validated_tables
from tallyworks.streaming.feed import CleanedFeed, DailyQuality, WeeklyOnTime
from tallyworks.streaming.live_table import SHUFFLE_PARTITIONS, StreamingTable
from tallyworks.streaming.payers import PayerState
from tallyworks.streaming.revenue import DailyRevenue
from tallyworks.workspace import ScratchDirectory, generate_scratch_path

DEFAULT_NUM_BATCHES = 3


def replay(
    table: StreamingTable,
    data_dir: DataSource,
    by: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the unmodified source rows in batches of ascending ``by``, a non-nullable column.

    The query is restarted for each batch, so it resumes from its checkpoint every time.
    """
    if filesystem.exists(table.spark, f"{table.output_dir}/_checkpoint"):
        raise FileExistsError(f"a replay would double the rows of {table.output_dir}")
    (source_df,) = read_validated_tables(table.spark, data_dir, table.source)
    num_partitions = _choose_state_partition_count(source_df)
    with ScratchDirectory(table.spark, "landing") as landing_dir:
        for batch_df in split_by_range(source_df, by, num_batches):
            batch_df.write.parquet(landing_dir, mode="append")
            table.catch_up(landing_dir, num_partitions)
    return table.read()


def stream_curate_shipments(
    spark: SparkSession, data_dir: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Clean the warehouse feed as a stream, dropping duplicates however late they arrive."""
    table = CleanedFeed(
        spark, output_dir or generate_scratch_path(spark, "cleaned-feed")
    )
    return replay(table, data_dir, FEED_SEQUENCE).drop("load_timestamp")


def stream_daily_dq_score(
    spark: SparkSession, data_dir: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Compute the data quality score per load day from the warehouse feed stream."""
    table = DailyQuality(
        spark, output_dir or generate_scratch_path(spark, "daily-quality")
    )
    return replay(table, data_dir, FEED_SEQUENCE)


def stream_weekly_on_time(
    spark: SparkSession, data_dir: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Track each warehouse's weekly on-time rate against its target, as a stream."""
    table = WeeklyOnTime(
        spark, output_dir or generate_scratch_path(spark, "weekly-on-time")
    )
    return replay(table, data_dir, FEED_SEQUENCE)


def stream_daily_revenue(
    spark: SparkSession, data_dir: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Sum net revenue and profit per day and channel from a stream of order lines."""
    table = DailyRevenue(
        spark, output_dir or generate_scratch_path(spark, "daily-revenue"), data_dir
    )
    return replay(table, data_dir, "order_item_id")


def stream_payer_state(
    spark: SparkSession, data_dir: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Maintain each payer's lifetime value, recency and plan from a stream of payments."""
    table = PayerState(spark, output_dir or generate_scratch_path(spark, "payer-state"))
    return replay(table, data_dir, "transaction_id")


def _choose_state_partition_count(df: DataFrame) -> int:
    """Return the larger of the core and input partition counts, capped at shuffle partitions."""
    spark = df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    )
    return min(target_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS)))
