"""Assign sequential indices to duplicate records, with salting for heavily skewed keys."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from tallyworks.workspace import stored


class NumberedCopies(NamedTuple):
    """The ``records`` with a ``copy`` index, and their (``identity``, ``copy``) pairs as ``keys``.

    The keys are generated from counts, so using them does not rescan the records.
    """

    records: DataFrame
    keys: DataFrame


def number_copies(
    records: DataFrame, key_stats: DataFrame, order_by: Column, block_bytes: int
) -> NumberedCopies:
    """Assign consecutive, zero-based ``copy`` indices within each ``identity``.

    ``key_stats`` has one row per identity, with its record ``count`` and total ``bytes``. Records
    are sorted by ``order_by``, which must differ for distinct records. An identity larger than
    ``block_bytes`` is treated as skewed and salted into blocks of that size, numbered in sequence.
    """
    copy_ranges = key_stats.withColumn("first", lit(0).cast("long"))
    if key_stats.filter("count > 1").isEmpty():
        return NumberedCopies(
            records.withColumn("copy", lit(0).cast("long")),
            _generate_copy_keys(copy_ranges),
        )

    # Safe to broadcast: at most one skewed key per block_bytes of input, so no more rows than tasks.
    is_skewed = col("bytes") > block_bytes
    n_blocks = ceil(col("bytes") / block_bytes).alias("blocks")
    skewed_keys = broadcast(key_stats.filter(is_skewed).select("identity", n_blocks))
    unskewed = records.join(skewed_keys, "identity", "anti").withColumn(
        "copy", _zero_based_row_number(order_by, "identity")
    )

    # Duplicates differ only by row position. Materialize the salt to keep it stable on task retries.
    salt = pmod(xxhash64(monotonically_increasing_id()), "blocks")
    salted = stored(records.join(skewed_keys, "identity").withColumn("block", salt))
    running_count = F.sum("count").over(Window.partitionBy("identity").orderBy("block"))
    block_ranges = salted.groupBy("identity", "block").count()
    block_ranges = block_ranges.withColumn("first", running_count - col("count"))
    skewed = salted.join(block_ranges.hint("merge"), ["identity", "block"])
    skewed = skewed.withColumn(
        "copy", col("first") + _zero_based_row_number(order_by, "identity", "block")
    )
    return NumberedCopies(
        unskewed.union(skewed.select(unskewed.columns)),
        _generate_copy_keys(copy_ranges.filter(~is_skewed)).union(
            _generate_copy_keys(block_ranges)
        ),
    )


def _zero_based_row_number(order_by: Column, *partition_cols: str) -> Column:
    return (
        row_number()
        .over(Window.partitionBy(*partition_cols).orderBy(order_by))
        .cast("long")
        - 1
    )


def _generate_copy_keys(copy_ranges: DataFrame) -> DataFrame:
    return copy_ranges.selectExpr(
        "identity", "explode(sequence(first, first + count - 1)) AS copy"
    )
