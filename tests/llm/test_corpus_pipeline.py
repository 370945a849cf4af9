from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    mutate_words,
    generate_words,
    text,
    with_placeholder_columns,
)
from tests.support import values

BENCHMARK_WORDS = generate_words(1, 30)


def make_article(*parts) -> str:
    return f"{text(*parts)}."


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [make_article(generate_words(seed, 100)) for seed in range(10, 22)]
    texts[0] += "\nHome | Shop | Contact"
    texts += [
        "too short.",
        " | ".join(generate_words(2, 100)),
        texts[1],
        make_article(mutate_words(generate_words(12, 100), [50])),
        make_article(generate_words(3, 70), mutate_words(BENCHMARK_WORDS, [7, 15, 22])),
    ]
    docs = make_documents(spark, texts, source=["a"] * 8 + ["b"] * 9)
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    benchmark = make_documents(spark, [text(BENCHMARK_WORDS)]).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark.write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_each_stage_drops_only_targeted_documents(spark, data_dir):
    docs = original = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (_, stage), remaining_bad_ids in zip(
        corpus_pipeline.STAGES, [[14, 15, 16], [16], []]
    ):
        docs = stage(spark, docs, data_dir)
        assert docs.dtypes == original.dtypes
        assert values(docs, "doc_id") == [*range(12), *remaining_bad_ids]
    cleaned = make_article(generate_words(10, 100))
    assert values(docs.filter("doc_id = 0"), "text n_chars") == [
        (cleaned, len(cleaned))
    ]


def test_run_mixes_filtered_documents_into_balanced_shards(spark, data_dir):
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert len({row.doc_id for row in rows if row.source == "a"}) == 4
    upsampled = sorted((row.doc_id, row.copy) for row in rows if row.source == "b")
    assert upsampled == [(doc_id, copy) for doc_id in range(8, 12) for copy in (0, 1)]
    assert sorted(Counter(row.shard for row in rows).values()) == [1] * 4 + [2] * 4


def test_every_stage_handles_edge_cases_and_extra_columns(spark, data_dir):
    texts = [*EDGE_CASE_TEXTS, make_article(generate_words(4, 50_000))] * 2
    docs = make_documents(spark, texts, ids=[*range(7), None] * 2, source=[None] * 16)
    extra_columns = "row kept size block words root"
    docs = with_placeholder_columns(docs, extra_columns)
    for name, stage in corpus_pipeline.STAGES:
        expected = docs.filter("doc_id IS NULL") if name == "quality_rules" else docs
        columns = f"doc_id text source {extra_columns}"
        assert values(stage(spark, docs, data_dir), columns) == values(
            expected, columns
        ), name


def test_every_stage_handles_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, make_documents(spark, [], source=[]), data_dir).collect() == []
        )
