"""Skew-tolerant deduplication, lookups and upserts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
)

from tallyworks.functions.arithmetic import zero_if_null
from tallyworks.functions.columns import ColumnOrName, first_match

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

MAX_BROADCAST_KEYS = 100_000


def force_sort_merge_join(df: DataFrame) -> DataFrame:
    """Add a hint to use a sort-merge join, which shuffles both sides and can spill to disk.

    Use this for tables that grow with the data. Spark estimates a table by its compressed size,
    and a few megabytes of ids in Parquet can take hundreds of megabytes of memory when broadcast.
    """
    return df.hint("merge")


def can_broadcast_keys(df: DataFrame) -> bool:
    """Return whether the keys are safe to broadcast. Runs a count, so store or cache ``df``."""
    return df.count() <= MAX_BROADCAST_KEYS


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key. ``order_by`` must have no ties. Null keys form one group.

    Spark plans this filter as a window group limit before and after the shuffle, so each task
    emits one row per key and a hot key does not cause partition skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def min_sequence_per_key(df: DataFrame, key: str, sequence_col: str) -> DataFrame:
    """Return the minimum ``sequence_col`` value for each key, as ``first_arrival``."""
    return (
        df.groupBy(key)
        .agg(F.min(sequence_col).alias("first_arrival"))
        .select("first_arrival")
    )


def flag_duplicates(
    df: DataFrame, min_sequence_df: DataFrame, sequence_col: str
) -> DataFrame:
    """Add ``is_repeat``, true for rows not in the output of ``min_sequence_per_key``.

    Joining on the unique sequence number rather than the key avoids skew, even when one key has
    most of the rows.
    """
    first_seen_df = min_sequence_df.select(
        col("first_arrival").alias(sequence_col), lit(True).alias("_first")
    )
    joined_df = df.join(first_seen_df, sequence_col, "left")
    return joined_df.select(*df.columns, isnull("_first").alias("is_repeat"))


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their number of ``occurrences``."""
    return (
        df.groupBy(*key_cols)
        .agg(count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )


def count_duplicate_rows(
    df: DataFrame, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Count the rows beyond the first for each non-null key, as a single-value DataFrame.

    Integer keys are packed into 64-bit bitmaps for the shuffle. Sequential ids fill their bitmaps,
    making the shuffle up to 64 times smaller, and sparse ids need no more rows than a plain groupBy.
    """
    keys_df = df.select(*key_cols).dropna()
    if [column_type for _, column_type in keys_df.dtypes] in (["int"], ["bigint"]):
        bitmap_buckets = keys_df.toDF("id").groupBy(shiftright("id", 6))
        counts_df = bitmap_buckets.agg(
            expr("count(*) - bit_count(bit_or(1L << int(id & 63))) AS extra")
        )
    else:
        counts_df = keys_df.groupBy(*key_cols).agg(expr("count(*) - 1 AS extra"))
    return counts_df.agg(zero_if_null(F.sum("extra")).alias(output_col))


def count_orphans(
    df: DataFrame, parent_df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Count the rows whose key is null or missing from the parent, as a single-value DataFrame.

    Both sides are reduced to one row per key before the join.
    """
    key_counts_df = df.groupBy(key).count()
    orphans_df = key_counts_df.join(parent_df.select(key).distinct(), key, "left_anti")
    return orphans_df.agg(zero_if_null(F.sum("count")).alias(output_col))


def enrich_with_dimension(
    df: DataFrame, dimension_df: DataFrame, key: str, flag: str = "matched"
) -> DataFrame:
    """Left join the attributes of a dimension table that has one row per key.

    The ``flag`` column indicates whether the key matched. Spark broadcasts the dimension if it is
    small enough; otherwise both sides are shuffled and adaptive execution splits skewed partitions.
    """
    attribute_cols = [name for name in dimension_df.columns if name != key]
    joined_df = df.join(dimension_df.withColumn(flag, lit(True)), key, "left")
    return joined_df.select(*df.columns, *attribute_cols, isnotnull(flag).alias(flag))


def with_merge_outcome(
    source_df: DataFrame, target_df: DataFrame, key: str
) -> DataFrame:
    """Add each source row's merge ``outcome``: inserted, updated or unchanged.

    Both sides must have one row per key. The target's columns are compared with null-safe equality.
    """
    values = struct(*(name for name in target_df.columns if name != key))
    old_values = col("_before")
    outcome = first_match(
        [(INSERTED, old_values.isNull()), (UPDATED, old_values != values)], UNCHANGED
    )
    old_values_df = force_sort_merge_join(
        target_df.select(key, values.alias("_before"))
    )
    joined_df = source_df.join(old_values_df, key, "left")
    return joined_df.select(*source_df.columns, outcome.alias("outcome"))


def overlay(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    *,
    may_broadcast: bool = True,
) -> DataFrame:
    """Return ``target_df`` with ``source_df`` upserted, matching keys with null-safe equality.

    ``may_broadcast`` lets Spark broadcast the source keys, which avoids shuffling the target.
    """
    source_keys_df = source_df.select(
        *(col(name).alias(f"_changed_{name}") for name in key_cols)
    )
    if not may_broadcast:
        source_keys_df = force_sort_merge_join(source_keys_df)
    join_condition = [
        col(name).eqNullSafe(col(f"_changed_{name}")) for name in key_cols
    ]
    return target_df.join(source_keys_df, join_condition, "left_anti").unionByName(
        source_df
    )
