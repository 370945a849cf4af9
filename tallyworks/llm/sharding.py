"""External shuffle that permutes records with a seed and splits them into shards.

The first pass partitions the records by a seeded hash into buckets that fit in memory. The second
permutes each bucket with Spark's ``shuffle`` function (Fisher-Yates). Concatenating the buckets
gives a uniformly random permutation with one exchange and no global sort. A table with duplicate
rows needs a second exchange to number the duplicates.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    lit,
    octet_length,
    pmod,
    posexplode,
    shuffle,
    struct,
    when,
    xxhash64,
)

from tallyworks.functions.arithmetic import truncated_divide
from tallyworks.functions.columns import alias_columns
from tallyworks.llm.columns import empty_if_null, pack_row, unpack_row
from tallyworks.llm.copies import number_copies
from tallyworks.workspace import stored

BUCKET_BYTES = 16 << 20
# Estimated memory overhead per record in bytes, excluding its text.
_RECORD_OVERHEAD = 256


def shuffle_into_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id",),
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle the rows and add ``shard``, ``slot`` (position within the shard) and ``copy``.

    All three are consecutive from 0, and shard sizes differ by at most one row. Rows are hashed on
    ``key_columns``, their text and ``copy``, which numbers rows with the same key and text. Each row
    is therefore placed independently, even with skewed or null keys. The order of keys and texts
    depends on the rows, ``seed`` and ``bucket_bytes``, not on the cluster or input partitioning.
    Null texts are kept. Input columns are preserved unless they collide with an output column.

    Each bucket is processed by one task, which holds a few copies of it in memory. For a
    multi-terabyte corpus, set ``bucket_bytes`` as high as memory allows to limit the task count.
    """
    if num_shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be positive")
    fields = (col("row")[name] for name in (*key_columns, "text"))
    records = pack_row(docs).withColumn(
        "identity", xxhash64(lit(seed).cast("long"), *fields)
    )
    record_bytes = (
        octet_length(empty_if_null("row.text")).cast("long") + _RECORD_OVERHEAD
    )
    stats = stored(
        records.groupBy("identity").agg(
            *alias_columns(count=count("*"), bytes=F.sum(record_bytes))
        )
    )
    totals = stats.agg(F.sum("count"), F.sum("bytes")).first()
    total_rows, total_bytes = (total or 1 for total in totals)
    num_buckets = math.ceil(total_bytes / bucket_bytes)

    # Not every Spark type is sortable or hashable, but all can be cast to string.
    other_columns = col("row").withField("text", lit("")).cast("string")
    numbered = number_copies(records, stats, other_columns, bucket_bytes)
    row_hash = xxhash64("identity", "copy")
    bucket = pmod(row_hash, lit(num_buckets)).cast("int").alias("bucket")
    record = struct(
        *alias_columns(rank=row_hash, row=col("row").withField("copy", col("copy")))
    )
    # Spark seeds F.shuffle by partition id, so pin each bucket to the partition with the same id.
    bucketed = (
        numbered.records.select(bucket, record.alias("record"))
        .unionByName(
            _compute_bucket_offsets(numbered.keys.select(bucket)),
            allowMissingColumns=True,
        )
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .agg(*alias_columns(base=F.max("base"), records=collect_list("record")))
    )
    shuffled = bucketed.select(
        "base", shuffle(_sort_by_rank("records"), seed).alias("records")
    )
    exploded = shuffled.select("base", posexplode("records.row").alias("index", "row"))

    position = col("base") + col("index")
    shard = truncated_divide(position * num_shards, total_rows)
    shard_start = truncated_divide(shard * total_rows + num_shards - 1, num_shards)
    return unpack_row(exploded, shard=shard.cast("int"), slot=position - shard_start)


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write Parquet to a new folder partitioned by ``shard``, and read it back.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(folder)


def _compute_bucket_offsets(assignments: DataFrame) -> DataFrame:
    """Return each bucket's offset: the number of records in all preceding buckets."""
    bucket_counts = assignments.groupBy("bucket").count()
    offset = F.sum("count").over(Window.orderBy("bucket")) - col("count")
    return bucket_counts.select("bucket", offset.alias("base"))


def _sort_by_rank(records_column: str) -> Column:
    """Sort records by rank so that a retried task shuffles the same input, whatever the arrival order."""
    return array_sort(
        records_column,
        lambda a, b: when(a.rank < b.rank, -1).when(a.rank > b.rank, 1).otherwise(0),
    )
