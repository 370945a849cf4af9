"""Base classes that stream from a landing directory and write each micro-batch exactly once.

Micro-batch *n* is published as release *n + 1* of the output directory. If the query stops between
publishing and committing its offsets, Spark retries the batch and the existing release is detected.
The checkpoint is also stored in the output directory, so it stays in sync with the releases.

No table uses a watermark, so late data is never dropped.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit
from pyspark.sql.streaming import StreamingQuery

from tallyworks.operators.reshape import union_by_name
from tallyworks.session import temporary_settings
from tallyworks.sinks.keyed_table import KeyedTable
from tallyworks.sinks.releases import Release, get_latest_release_number, publish
from tallyworks.sources.schemas import TableSpec
from tallyworks.workspace import compute

# State is unbounded (one row per shipment or payer), so keep it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_AQE_SETTING = "spark.sql.adaptive.enabled"


class StreamingTable(ABC):
    """A table updated incrementally as ``source`` Parquet files arrive in a landing directory."""

    source: TableSpec

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        partitions: int | None = None,
        batch_bytes: int | None = None,
    ) -> StreamingQuery:
        """Poll for new files every ``interval``, or if unset, process available files and stop.

        The first run permanently fixes the number of state ``partitions``, which defaults to the
        session's shuffle partition count. Each partition adds a small overhead to every batch.

        ``batch_bytes`` splits a backlog into batches of roughly that size, oldest files first.
        """
        read_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
        reader = self.spark.readStream.schema(self.source.ddl).options(**read_options)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self._transform(reader.parquet(landing_dir))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output_dir}/_checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._publish)
        )
        partition_settings = {SHUFFLE_PARTITIONS: str(partitions)} if partitions else {}
        # A query copies the session config on start, so the overrides can be reverted afterwards.
        with temporary_settings(self.spark, STATE_SETTINGS, partition_settings):
            return writer.start()

    def catch_up(
        self,
        landing_dir: str,
        partitions: int | None = None,
        batch_bytes: int | None = None,
    ) -> None:
        """Process all files that arrived since the last run, blocking until complete."""
        self.start(landing_dir, None, partitions, batch_bytes).awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last published batch."""

    @abstractmethod
    def _transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operations."""

    @abstractmethod
    def _store(self, batch_df: DataFrame, release: Release) -> None:
        """Write the changes from one transformed micro-batch to the release."""

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        if get_latest_release_number(self.spark, self.output_dir) > batch_id:
            # The batch is already published, but must still run for the state store to advance.
            compute(batch_df)
            return
        # Stateful queries disable adaptive query execution (AQE). Writing a micro-batch is a
        # regular batch job, which needs AQE to adapt its joins and output files to the batch size.
        query_conf = batch_df.sparkSession.conf
        previous_aqe = query_conf.get(_AQE_SETTING)
        query_conf.set(_AQE_SETTING, self.spark.conf.get(_AQE_SETTING))
        try:
            with publish(self.spark, self.output_dir, batch_id + 1) as release:
                self._store(batch_df, release)
        finally:
            query_conf.set(_AQE_SETTING, previous_aqe)


class StreamingAggregateTable(StreamingTable):
    """A streaming table of running totals per key. Each batch upserts only the affected keys."""

    key: Sequence[str]

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._table = KeyedTable(spark, output_dir, self.key)

    def read(self) -> DataFrame:
        return self._table.read()

    @abstractmethod
    def _finish(self, totals_df: DataFrame) -> DataFrame:
        """Convert running totals to output rows, adding any derived metrics."""

    def _add(self, totals_df: DataFrame, release: Release) -> None:
        """Add a batch's totals (one row per key) to the stored totals and upsert the result."""
        if self._table.exists():
            measures = [
                F.sum(name).alias(name)
                for name in totals_df.columns
                if name not in self.key
            ]
            totals_df = (
                union_by_name(
                    [
                        self.read().select(totals_df.columns),
                        totals_df.withColumn("touched", lit(True)),
                    ]
                )
                .groupBy(*self.key)
                .agg(*measures, bool_or("touched").alias("touched"))
                .filter("touched")
                .drop("touched")
            )
        self._table.upsert(release, self._finish(totals_df))
