"""An append-only table stored across releases and compacted to keep reads cheap."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sinks.releases import (
    Release,
    get_latest_release,
    iter_published_releases,
)


class AppendOnlyTable:
    """A table of the rows appended under one name by all releases in an output directory.

    Compaction is tiered: with the default ``fan_in``, every 16th release merges in the rows of the
    previous 15, every 256th those of the previous 255, and so on. With a million releases, a read
    scans at most 75 directories and each row has been written at most five times.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, name: str, fan_in: int = 16
    ):
        self.spark = spark
        self.output_dir = output_dir
        self.name = name
        self.fan_in = fan_in

    def read(self) -> DataFrame:
        latest = get_latest_release(self.spark, self.output_dir)
        schema = latest.read(self.name).schema
        return self.spark.read.schema(schema).parquet(*self._paths(0, latest.number))

    def with_earlier(self, release: Release, df: DataFrame) -> DataFrame:
        """Union the new rows in ``df`` with any earlier rows that ``release`` must compact."""
        paths = self._paths(self._last_before(release), release.number - 1)
        return (
            df.union(self.spark.read.schema(df.schema).parquet(*paths)) if paths else df
        )

    def _last_before(self, release: Release) -> int:
        """Return the number of the latest earlier release not compacted into ``release``."""
        span = 1
        while release.number % (span * self.fan_in) == 0:
            span *= self.fan_in
        return release.number - span

    def _paths(self, after: int, up_to: int) -> list[str]:
        paths = []
        while up_to > after:
            release = next(
                iter_published_releases(self.spark, self.output_dir, up_to), None
            )
            if release is None or release.number <= after:
                break
            paths.append(release.path(self.name))
            up_to = self._last_before(release)
        return paths
