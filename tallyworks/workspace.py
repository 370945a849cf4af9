"""Materialize and cache intermediate results in ways that tolerate executor loss.

Scratch files are written to directories created by this module, and only those are cleaned up:
on context manager exit for block-scoped work, and otherwise on application exit.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyworks.session import run_in_parallel, temporary_settings
from tallyworks.sources import filesystem

Materializer = Callable[[DataFrame], DataFrame]

SHARED_DIR_SETTING = "spark.checkpoint.dir"

# Without this, Spark neither coalesces small partitions nor splits skewed ones in a cached plan.
_ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
# Clean up shuffle files as soon as a table is written instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all nodes in the cluster.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if shared_dir := spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir():
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    shared_dir = f"file:{tempfile.mkdtemp(prefix='tallyworks-')}"
    _delete_on_exit(spark, shared_dir)
    sc.setCheckpointDir(shared_dir)
    return sc.getCheckpointDir()


def generate_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


class ScratchDirectory:
    """A uniquely named temporary directory created under the shared directory.

    It is deleted by ``remove()``, on leaving a ``with`` block, or on application exit.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.path = generate_scratch_path(spark, purpose)
        self._storage, self._location = filesystem.resolve_path(spark, self.path)
        self._storage.mkdirs(self._location)
        self._storage.deleteOnExit(self._location)

    def remove(self) -> None:
        self._storage.delete(self._location, True)
        self._storage.cancelDeleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        self.remove()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that is deleted on application exit.

    Unlike a checkpoint, the table is compressed, columnar, and has accurate size statistics.
    """
    return _materialize_to_parquet(
        rows, ScratchDirectory(rows.sparkSession, "table").path
    )


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a materializer like ``stored`` whose tables are deleted when the block exits."""
    with ScratchDirectory(spark, purpose) as scratch_dir:
        yield lambda rows: _materialize_to_parquet(rows, scratch_dir)


def materialize_bucketed(rows: DataFrame, key: str, scratch_dir: str) -> DataFrame:
    """Materialize a DataFrame bucketed by ``key`` so that joins on that key don't shuffle it."""
    spark = rows.sparkSession
    table_name = f"tallyworks_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    writer.saveAsTable(
        table_name,
        "parquet",
        path=filesystem.qualify_path(spark, f"{scratch_dir}/{table_name}"),
    )
    # Bucketing metadata requires a catalog table. The entry can be dropped once it is resolved.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, preserving its partitioning."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    checkpointed_df = rows.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    _delete_on_exit(rows.sparkSession, checkpoint_path)
    return checkpointed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for the duration of the block. Lost partitions are recomputed."""
    with all_cached(rows):
        yield rows


@contextmanager
def all_cached(*frames: DataFrame) -> Iterator[tuple[DataFrame, ...]]:
    """Like ``cached``, but materialize several independent DataFrames in parallel."""
    spark = frames[0].sparkSession
    try:
        with temporary_settings(spark, _ADAPTIVE_CACHE_SETTINGS):
            for df in frames:
                df.persist()
        run_in_parallel(spark, compute, [df.select() for df in frames])
        yield frames
    finally:
        for df in frames:
            df.unpersist()


def compute(rows: DataFrame) -> None:
    """Execute the query plan for its side effects, discarding the output."""
    rows.write.format("noop").mode("append").save()


def _delete_on_exit(spark: SparkSession, created_path: str) -> None:
    fs, hadoop_path = filesystem.resolve_path(spark, created_path)
    fs.deleteOnExit(hadoop_path)


def _materialize_to_parquet(rows: DataFrame, scratch_dir: str) -> DataFrame:
    spark = rows.sparkSession
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    with temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
