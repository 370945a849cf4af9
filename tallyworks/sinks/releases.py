"""Atomic multi-table publishing: readers see either all of a run's output or none of it.

Each run writes its tables as Parquet to its own directory, then creates a commit marker::

    <output_dir>/release-0000000102-5f1c09ab/<table>/part-*.parquet
    <output_dir>/_published/00/00/00/01/release-0000000102-5f1c09ab

The highest-numbered committed release supersedes all earlier ones. Markers are sharded by the
digits of the release number, so a lookup lists five small directories regardless of release count.

Nothing is modified in place or deleted, so an interrupted run cannot corrupt data, and queries
still reading an older release can finish. An output directory must have only one writer at a time.
"""

import logging
import textwrap
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyworks.session import run_in_parallel
from tallyworks.sources import filesystem

_COMMIT_MARKER_DIR = "_published"
_MAX_RELEASE_NUMBER = 10**10 - 1

logger = logging.getLogger(__name__)

TableOrBuilder = DataFrame | Callable[[], DataFrame]


class Release:
    """The set of tables written by a single run."""

    def __init__(self, spark: SparkSession, folder: str, number: int):
        self.spark = spark
        self.folder = folder
        self.number = number
        self._written: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def part(self, name: str) -> "Release":
        """Return a nested release in the subdirectory ``name``, published with this one."""
        return Release(self.spark, self.path(name), self.number)

    def has(self, table: str) -> bool:
        return filesystem.exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        if table in self._written:
            return self._written[table]
        return self.spark.read.parquet(self.path(table))

    def write(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table and read it back, so that downstream steps don't recompute it.

        ``partition_by`` partitions the output by that column to allow partition pruning. Rows are
        rebalanced first, so small partitions produce one file and large ones produce many.
        """
        path = self.path(table)
        if partition_by:
            df.hint("rebalance", partition_by).write.parquet(
                path, partitionBy=partition_by
            )
            # An empty partitioned write creates no data files, so add one to preserve the schema.
            if not any(
                "=" in name for name in filesystem.names_descending(self.spark, path)
            ):
                df.limit(0).write.parquet(path, "append")
        else:
            df.write.parquet(path)
        stored_df = self.spark.read.schema(df.schema).parquet(path)
        self._written[table] = (
            stored_df.select(df.columns) if partition_by else stored_df
        )
        return self._written[table]

    def write_all(
        self,
        tables: Mapping[str, TableOrBuilder],
        partition_by: Mapping[str, str | None] | None = None,
    ) -> None:
        """Write independent tables concurrently.

        Pass a callable for any table whose construction triggers Spark jobs, as ranking does.
        ``partition_by`` maps the name of each partitioned table to its partition column.
        """

        def write_table(table: str) -> None:
            source = tables[table]
            partition_column = (partition_by or {}).get(table)
            self.write(
                table,
                source if isinstance(source, DataFrame) else source(),
                partition_column,
            )

        run_in_parallel(self.spark, write_table, tables)


def iter_published_releases(
    spark: SparkSession, output_dir: str, up_to: int = _MAX_RELEASE_NUMBER
) -> Iterator[Release]:
    """Iterate over the published releases numbered ``up_to`` or lower, newest first."""
    max_prefix = _get_marker_dirs(up_to)

    def walk_markers(prefix: list[str]) -> Iterator[Release]:
        for name in filesystem.names_descending(
            spark, "/".join([output_dir, _COMMIT_MARKER_DIR, *prefix])
        ):
            if len(prefix) < len(max_prefix):
                if [*prefix, name] <= max_prefix:
                    yield from walk_markers([*prefix, name])
            elif (number := int(name.split("-")[1])) <= up_to:
                yield Release(spark, f"{output_dir}/{name}", number)

    return walk_markers([])


def get_latest_release(spark: SparkSession, output_dir: str) -> Release:
    """Return the latest published release in ``output_dir``."""
    for release in iter_published_releases(spark, output_dir):
        return release
    raise FileNotFoundError(f"nothing has been published in {output_dir}")


def get_latest_release_number(spark: SparkSession, output_dir: str) -> int:
    """Return the latest release number, or 0 if nothing has been published."""
    return next(
        (release.number for release in iter_published_releases(spark, output_dir)), 0
    )


@contextmanager
def publish(
    spark: SparkSession, output_dir: str, number: int | None = None
) -> Iterator[Release]:
    """Yield a new release to write to, and commit it if the block exits without an error."""
    latest_number = get_latest_release_number(spark, output_dir)
    number = latest_number + 1 if number is None else number
    if number <= latest_number:
        raise ValueError(
            f"release {number} would not replace release {latest_number} of {output_dir}"
        )
    name = f"release-{number:010d}-{uuid.uuid4().hex[:8]}"
    yield Release(spark, f"{output_dir}/{name}", number)
    filesystem.touch(
        spark,
        "/".join([output_dir, _COMMIT_MARKER_DIR, *_get_marker_dirs(number), name]),
    )
    logger.info("published %s/%s", output_dir, name)


def _get_marker_dirs(number: int) -> list[str]:
    """Return the nested directory names for a release's commit marker."""
    return textwrap.wrap(f"{number:010d}", 2)[:-1]
