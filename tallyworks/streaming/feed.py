"""Streaming tables over the warehouse feed.

Results match the batch reports if files arrive in ``ingest_seq`` order; rows within a micro-batch
may be in any order. Any row for a shipment seen in an earlier batch is treated as a duplicate, so
redelivered or out-of-order files never double-count a shipment.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    isnotnull,
    row_number,
)

from tallyworks.functions.arithmetic import percent
from tallyworks.functions.columns import alias_columns
from tallyworks.functions.dates import truncate_to_day, truncate_to_week
from tallyworks.operators.fulfilment.scorecards import ON_TIME_TARGET_PCT
from tallyworks.operators.fulfilment.timeline import sla_status
from tallyworks.operators.keys import flag_duplicates
from tallyworks.operators.quality.checks import score_pct
from tallyworks.operators.quality.cleaning import (
    KEPT,
    cleaning_outcome,
    split_by_outcome,
)
from tallyworks.operators.quality.rules import (
    DASHBOARD_PROFILE,
    FEED_KEY,
    FEED_SEQUENCE,
    ROW_RULES,
    SCORE_TARGET_PCT,
)
from tallyworks.operators.reshape import union_by_name
from tallyworks.sinks.appended_table import AppendOnlyTable
from tallyworks.sinks.releases import Release
from tallyworks.sources.schemas import FAILED, ON_TIME, SHIPMENTS_RAW
from tallyworks.streaming.live_table import StreamingTable, StreamingAggregateTable
from tallyworks.workspace import cached

_RULE_COLUMNS = (
    "order_date",
    "delivery_date",
    "warehouse_city",
    "carrier",
    "shipping_cost",
)


class _StatefulFeedTable(StreamingTable):
    """Base class for streaming tables that flag duplicate shipments across micro-batches.

    The state store holds two values per shipment ID: its minimum ``ingest_seq`` and the timestamp
    of the first batch that contained it. Each batch emits its rows plus the minimum ``ingest_seq``
    of each new ID, so deduplication cost scales with the batch size rather than the full history.

    ``dropDuplicates`` is unsuitable: it keeps an arbitrary row within a batch, discards the
    duplicates, and shuffles every row of a hot key to a single task.
    """

    source = SHIPMENTS_RAW
    columns: Sequence[str]

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        # In a streaming query this is the recorded batch timestamp, which is stable across retries.
        batch_timestamp = current_timestamp()
        new_shipments_df = (
            stream_df.withColumn("batch", batch_timestamp)
            .groupBy(FEED_KEY)
            .agg(
                *alias_columns(
                    first_arrival=F.min(FEED_SEQUENCE), first_batch=F.min("batch")
                )
            )
            .filter(col("first_batch") == batch_timestamp)
            .select("first_arrival")
        )
        return union_by_name(
            [stream_df.select(FEED_SEQUENCE, *self.columns), new_shipments_df]
        )

    def _store(self, batch_df: DataFrame, release: Release) -> None:
        with cached(batch_df):
            feed_df = batch_df.filter(isnotnull(FEED_SEQUENCE)).drop("first_arrival")
            first_arrivals_df = batch_df.filter(isnotnull("first_arrival"))
            # A file delivered twice before a single trigger produces duplicate sequence numbers.
            sequence_window = Window.partitionBy(FEED_SEQUENCE).orderBy(*self.columns)
            is_duplicate = col("is_repeat") | (row_number().over(sequence_window) > 1)
            flagged_df = flag_duplicates(feed_df, first_arrivals_df, FEED_SEQUENCE)
            self._store_marked(
                flagged_df.withColumn("is_repeat", is_duplicate), release
            )

    @abstractmethod
    def _store_marked(self, df: DataFrame, release: Release) -> None:
        """Write a micro-batch that has ``columns`` and the ``is_repeat`` duplicate flag."""


class CleanedFeed(_StatefulFeedTable):
    """Feed rows that pass cleaning. Rejected rows are quarantined with their ``outcome``."""

    columns = tuple(name for name in SHIPMENTS_RAW.columns if name != FEED_SEQUENCE)

    def read(self) -> DataFrame:
        return self._appended("cleaned").read()

    def read_quarantine(self) -> DataFrame:
        return self._appended("quarantine").read()

    def _store_marked(self, df: DataFrame, release: Release) -> None:
        with cached(
            df.withColumn("outcome", cleaning_outcome()).drop("is_repeat")
        ) as classified_df:
            splits = split_by_outcome(classified_df)
            release.write_all(
                {
                    name: self._appended(name).with_earlier(release, splits[name])
                    for name in splits
                }
            )

    def _appended(self, name: str) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, self.output_dir, name)


class DailyQuality(_StatefulFeedTable, StreamingAggregateTable):
    """Data quality score per load day, with ``alert`` set when the score is below target."""

    columns = ("load_timestamp", *_RULE_COLUMNS)
    key = ("load_day",)

    def _store_marked(self, df: DataFrame, release: Release) -> None:
        rules = ROW_RULES | {"extra_duplicate_rows": "is_repeat"}
        issue_count = expr(
            " + ".join(f"count_if({rules[name]})" for name in DASHBOARD_PROFILE.counts)
        )
        by_day = df.groupBy(truncate_to_day("load_timestamp").alias("load_day"))
        self._add(
            by_day.agg(*alias_columns(rows_total=count("*"), issues=issue_count)),
            release,
        )

    def _finish(self, totals_df: DataFrame) -> DataFrame:
        score = score_pct("issues", DASHBOARD_PROFILE)
        return totals_df.withColumns(
            {"dq_score_pct": score, "alert": score < SCORE_TARGET_PCT}
        )


class WeeklyOnTime(_StatefulFeedTable, StreamingAggregateTable):
    """On-time rate per warehouse and dispatch week, derived from the cleaned rows' timestamps."""

    columns = ("ship_date", "warehouse_id", *_RULE_COLUMNS)
    key = ("week_start", "warehouse_id")

    def _store_marked(self, df: DataFrame, release: Release) -> None:
        by_warehouse_week = (
            df.filter(cleaning_outcome() == KEPT)
            .dropna(subset=["ship_date", "warehouse_id"])
            .withColumn("verdict", sla_status())
            .groupBy(truncate_to_week("ship_date").alias("week_start"), "warehouse_id")
        )
        status = col("verdict")
        counts = alias_columns(
            shipments=count("*"),
            on_time=count_if(status == ON_TIME),
            failed=count_if(status == FAILED),
        )
        self._add(by_warehouse_week.agg(*counts), release)

    def _finish(self, totals_df: DataFrame) -> DataFrame:
        rate = percent("on_time", "shipments")
        return totals_df.withColumns(
            {"on_time_pct": rate, "below_target": rate < ON_TIME_TARGET_PCT}
        )
