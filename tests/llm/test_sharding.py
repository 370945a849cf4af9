import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from tallyworks.llm.queries import shuffled_shards
from tallyworks.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    MULTI_PARTITION_SETTINGS,
    make_documents,
    uses_python_udf,
    with_placeholder_columns,
)
from tests.support import settings, values


def assert_balanced_and_contiguous(sharded, num_shards: int) -> None:
    assignments = values(sharded, "shard slot")
    sizes = [
        Counter(shard for shard, _ in assignments)[shard] for shard in range(num_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert assignments == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]


def collect_ordered_doc_ids(sharded) -> list[int]:
    return [doc_id for *_, doc_id in values(sharded, "shard slot doc_id")]


def test_sample_corpus_round_trips_through_shard_files(spark, sample_dir, sample_texts):
    result = shuffled_shards(spark, sample_dir)
    assert_balanced_and_contiguous(result, 8)
    assert values(result, "doc_id size text_crc32 law grown_shard") == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in sorted(sample_texts.items())
    ]


@pytest.mark.parametrize(("rows", "shards"), [(0, 3), (2, 5), (101, 1), (101, 7)])
def test_shards_are_balanced_and_contiguous(spark, rows, shards):
    sharded = shuffle_into_shards(
        make_documents(spark, ["same"] * rows), shards, bucket_bytes=2000
    )
    assert_balanced_and_contiguous(sharded, shards)
    assert values(sharded, "doc_id") == list(range(rows))


def test_order_depends_on_seed_but_not_on_partitioning(spark):
    docs = make_documents(spark, ["same"] * 300)
    baseline_order = collect_ordered_doc_ids(
        shuffle_into_shards(docs, 3, seed=5, bucket_bytes=9000)
    )
    with settings(spark, MULTI_PARTITION_SETTINGS):
        repartitioned = docs.repartition(7).sortWithinPartitions(desc("doc_id"))
        assert (
            collect_ordered_doc_ids(
                shuffle_into_shards(repartitioned, 3, seed=5, bucket_bytes=9000)
            )
            == baseline_order
        )
    assert (
        collect_ordered_doc_ids(shuffle_into_shards(docs, 3, seed=6, bucket_bytes=9000))
        != baseline_order
    )


def test_order_is_pseudorandom_and_buckets_are_balanced(spark):
    sharded = shuffle_into_shards(
        make_documents(spark, ["same"] * 10_000), 4, bucket_bytes=260_000
    )
    shuffled_ids = np.array(collect_ordered_doc_ids(sharded))
    assert abs(np.corrcoef(shuffled_ids, np.arange(10_000))[0, 1]) < 0.04
    assert abs((np.diff(shuffled_ids) > 0).mean() - 0.5) < 0.015
    bucket_sizes = values(sharded.groupBy(spark_partition_id()).count(), "count")
    assert len(bucket_sizes) == 10 and max(bucket_sizes) < 1150


def test_files_sorted_by_name_preserve_slot_order(spark, tmp_path):
    sharded = shuffle_into_shards(
        make_documents(spark, ["same"] * 200), 2, bucket_bytes=4000
    )
    write_shards(sharded, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards/shard=1").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) > 1 and slots == list(range(100))
    assert write_shards(sharded.limit(0), str(tmp_path / "none")).collect() == []


def test_preserves_edge_case_rows_and_extra_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000] * 2
    docs = make_documents(spark, texts, ids=[None, 1] * 8).withColumn(
        "tags", expr("map('a', 1)")
    )
    docs = with_placeholder_columns(docs, "bucket row record base slot")
    sharded = shuffle_into_shards(docs, 3, bucket_bytes=500_000)
    assert_balanced_and_contiguous(sharded, 3)
    passthrough_columns = "doc_id text bucket row record base tags.a"
    assert values(sharded, passthrough_columns) == values(docs, passthrough_columns)
    assert not uses_python_udf(sharded)


@pytest.mark.parametrize("crowd_text", ["'same'", "string(id)"])
@pytest.mark.parametrize("crowd_id", ["NULL", "-1"])
def test_rows_with_skewed_id_are_evenly_distributed(spark, crowd_id, crowd_text):
    docs = spark.range(6000).selectExpr(
        f"if(id % 3 = 0, {crowd_id}, id) AS doc_id",
        f"{crowd_text} AS text",
        "id AS serial",
    )
    sharded = shuffle_into_shards(docs, 4, bucket_bytes=156_000)
    assert_balanced_and_contiguous(sharded, 4)
    assert values(sharded, "serial") == list(range(6000))
    bucket_sizes = values(sharded.groupBy(spark_partition_id()).count(), "count")
    assert len(bucket_sizes) == 10 and max(bucket_sizes) < 720


def test_duplicate_row_numbering_and_assignment_are_independent_of_partitioning(spark):
    copies_by_id = {1: 200, 2: 3, 3: 1, 4: 90}
    docs = make_documents(
        spark, ["same"] * 294, ids=list(Counter(copies_by_id).elements())
    )
    baseline = shuffle_into_shards(docs, 3, bucket_bytes=9000)
    expected_copies = [
        (doc_id, copy)
        for doc_id, count in copies_by_id.items()
        for copy in range(count)
    ]
    assert values(baseline, "doc_id copy") == expected_copies
    assert not uses_python_udf(baseline)
    with settings(spark, MULTI_PARTITION_SETTINGS):
        result = shuffle_into_shards(docs.repartition(7), 3, bucket_bytes=9000)
        assert values(result, "shard slot doc_id copy") == values(
            baseline, "shard slot doc_id copy"
        )
