"""Merge-on-read upserts on plain Parquet, whose cost scales with change size, not table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyworks.operators.keys import can_broadcast_keys, first_per_key, overlay
from tallyworks.operators.reshape import union_by_name
from tallyworks.sinks.releases import Release, iter_published_releases


class KeyedTable:
    """A table with one row per key, stored across the releases in an output directory.

    A release stores either a full snapshot, as ``<name>.snapshot``, or a change set, as
    ``<name>.changes``. After ``max_change_sets`` change sets, the next upsert compacts the table
    into a new snapshot, which bounds read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        key: Sequence[str],
        name: str = "table",
        max_change_sets: int = 16,
    ):
        self.spark = spark
        self.output_dir = output_dir
        self.key = list(key)
        self.max_change_sets = max_change_sets
        self._snapshot = f"{name}.snapshot"
        self._changes = f"{name}.changes"

    def exists(self) -> bool:
        latest = next(iter_published_releases(self.spark, self.output_dir), None)
        return latest is not None and (
            latest.has(self._snapshot) or latest.has(self._changes)
        )

    def read(self) -> DataFrame:
        """Read the table as of the latest release."""
        releases = self._since_snapshot()
        if not releases:
            raise FileNotFoundError(f"nothing has been published in {self.output_dir}")
        snapshot = releases.pop().read(self._snapshot)
        if not releases:
            return snapshot
        reader = self.spark.read.schema(snapshot.schema)
        changes = union_by_name(
            reader.parquet(release.path(self._changes)).withColumn("_age", lit(age))
            for age, release in enumerate(releases)
        )
        can_broadcast = can_broadcast_keys(changes)
        if len(releases) > 1:
            changes = first_per_key(changes, self.key, ["_age"])
        return overlay(
            snapshot, changes.drop("_age"), self.key, may_broadcast=can_broadcast
        )

    def upsert(self, release: Release, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have one row per key, effective once ``release`` is published.

        Returns the upserted rows, read back from storage.
        """
        releases = self._since_snapshot()
        if not releases:
            return release.write(self._snapshot, df)
        changes = release.write(self._changes, df)
        if len(releases) > self.max_change_sets:
            snapshot = overlay(
                self.read(),
                changes,
                self.key,
                may_broadcast=can_broadcast_keys(changes),
            )
            release.write(self._snapshot, snapshot)
        return changes

    def _since_snapshot(self) -> list[Release]:
        """Return releases, newest first, back to and including the one with the latest snapshot."""
        releases = []
        for release in (
            iter_published_releases(self.spark, self.output_dir)
            if self.exists()
            else ()
        ):
            releases.append(release)
            if release.has(self._snapshot):
                break
        return releases
