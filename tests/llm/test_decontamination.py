import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tallyworks.llm.alignment import align
from tallyworks.llm.decontamination import find_leaks, flag_contaminated
from tallyworks.llm.hash_filter import BloomFilter
from tallyworks.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    MULTI_PARTITION_SETTINGS,
    make_documents,
    mutate_words,
    generate_words,
    text,
    with_placeholder_columns,
)
from tests.support import settings, values

BENCHMARK_WORDS = generate_words(1, 40)


def make_benchmark(spark, texts, ids=None):
    return make_documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def extract_normalized_words(content: str) -> list[str]:
    return re.findall(r"[^\W_]+", content.lower())


def smith_waterman(item, passage) -> int:
    prev_row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            diagonal_score = prev_row[i] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal_score, prev_row[i + 1] - 1, row[-1] - 1))
        prev_row, best_score = row, max(best_score, *row)
    return best_score


def test_align_matches_reference_smith_waterman():
    rng = np.random.default_rng(1)
    for _ in range(40):
        item = rng.integers(0, 4, rng.integers(1, 15))
        passages = [rng.integers(0, 5, rng.integers(0, 30)) for _ in range(6)]
        for passage, score, start, end in zip(passages, *align(item, passages)):
            assert score == smith_waterman(item, passage)
            assert score == smith_waterman(item, passage[start:end])
            assert end <= len(passage)


def test_detects_edited_copies_and_ignores_weak_matches(spark):
    leaks = [
        BENCHMARK_WORDS,
        [f"“{word.upper()}”, " for word in BENCHMARK_WORDS],
        mutate_words(BENCHMARK_WORDS, range(3, 40, 4)),
        [word for i, word in enumerate(BENCHMARK_WORDS) if i % 6],
        BENCHMARK_WORDS[:10]
        + generate_words(2, 5)
        + BENCHMARK_WORDS[10:22]
        + generate_words(3, 9)
        + BENCHMARK_WORDS[22:],
        BENCHMARK_WORDS[20:] + BENCHMARK_WORDS[:20],
        BENCHMARK_WORDS[5:18],
    ]
    weak_matches = [
        BENCHMARK_WORDS[5:17],
        random.Random(1).sample(BENCHMARK_WORDS, 40),
        BENCHMARK_WORDS[:4] + generate_words(4, 32) + BENCHMARK_WORDS[-4:],
    ]
    texts = [
        text(generate_words(5, 300), passage, generate_words(6, 300))
        for passage in leaks + weak_matches
    ]
    with settings(spark, MULTI_PARTITION_SETTINGS):
        result = find_leaks(
            make_documents(spark, texts),
            make_benchmark(spark, [text(BENCHMARK_WORDS)], [7]),
        )
    expected_scores = [
        smith_waterman(BENCHMARK_WORDS, extract_normalized_words(content))
        for content in texts[: len(leaks)]
    ]
    assert values(result, "doc_id score") == list(enumerate(expected_scores))
    assert values(result)[0] == (0, 7, 80, 1.0, 300, 340)


def test_detects_item_present_in_every_document(spark):
    docs = make_documents(
        spark, [text(BENCHMARK_WORDS[:8], [str(i)]) for i in range(3000)]
    )
    assert (
        find_leaks(docs, make_benchmark(spark, [text(BENCHMARK_WORDS[:8])])).count()
        == 3000
    )


def test_ignores_instruction_shared_by_all_items(spark):
    instruction = generate_words(2, 15)
    items = [text(instruction, generate_words(seed, 30)) for seed in range(10, 40)]
    docs = make_documents(spark, [text(instruction, generate_words(3, 50)), items[4]])
    assert values(find_leaks(docs, make_benchmark(spark, items)), "doc_id item_id") == [
        (1, 4)
    ]


@pytest.mark.parametrize("family", [16, 17, 60])
def test_copy_with_substituted_names_matches_all_templated_items(spark, family):
    items = [mutate_words(BENCHMARK_WORDS, [10, 25], f"name{i}") for i in range(family)]
    copies = [mutate_words(BENCHMARK_WORDS, [10, 25]), items[-1], BENCHMARK_WORDS[26:]]
    texts = [
        text(generate_words(2, 50), copy, generate_words(3, 50)) for copy in copies
    ]
    result = find_leaks(
        make_documents(spark, texts), make_benchmark(spark, list(map(text, items)))
    )
    assert values(result, "doc_id item_id score") == [
        (doc_id, item_id, smith_waterman(item, extract_normalized_words(content)))
        for doc_id, content in enumerate(texts)
        for item_id, item in enumerate(items)
    ]


def test_detects_templated_items_when_shared_words_are_frequent(spark):
    items = [
        text(mutate_words(BENCHMARK_WORDS, [10, 25], f"name{i}")) for i in range(17)
    ]
    docs = make_documents(spark, [text(mutate_words(BENCHMARK_WORDS, [10, 25]))] * 300)
    assert find_leaks(docs, make_benchmark(spark, items)).count() == 300 * 17


def test_detects_copy_when_shared_instruction_is_only_seed(spark):
    items = [generate_words(2, 15) + generate_words(seed, 30) for seed in range(10, 40)]
    docs = make_documents(spark, [text(mutate_words(items[4], range(15, 45, 3)))])
    result = find_leaks(docs, make_benchmark(spark, list(map(text, items))))
    assert values(result, "doc_id item_id score") == [(0, 4, 60)]


def test_phrase_repeated_within_item_is_not_treated_as_shared_instruction(spark):
    repeated_phrase = generate_words(2, 3) * 20
    docs = make_documents(spark, [text(repeated_phrase[:15])])
    result = find_leaks(
        docs, make_benchmark(spark, [text(repeated_phrase, generate_words(3, 100))])
    )
    assert values(result, "doc_id score") == [(0, 30)]


def test_sample_contamination_is_consistent_with_ngram_overlap(
    spark, sample_dir, sample_texts
):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()

    def find_overlapping_ids(n: int) -> set[int]:
        def extract_ngrams(content: str) -> set:
            tokens = extract_normalized_words(content)
            return set(zip(*(tokens[i:] for i in range(n))))

        benchmark_ngrams = set().union(*map(extract_ngrams, items))
        return {
            doc_id
            for doc_id, content in sample_texts.items()
            if extract_ngrams(content) & benchmark_ngrams
        }

    result = benchmark_contamination(spark, sample_dir)
    assert values(result, "doc_id") == sorted(sample_texts)
    assert (
        set()
        < find_overlapping_ids(13)
        <= set(values(result.filter("contaminated"), "doc_id"))
        <= find_overlapping_ids(5)
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    other_item = text(generate_words(2, 20))
    texts = [
        *EDGE_CASE_TEXTS,
        text(generate_words(3, 200_000), BENCHMARK_WORDS),
        f"{text(BENCHMARK_WORDS)} {other_item}",
        other_item,
        other_item,
    ]
    docs = make_documents(spark, texts, ids=[*range(8), None, 9, 9])
    docs = with_placeholder_columns(docs, "item row words score contaminated")
    benchmark = make_benchmark(
        spark,
        [
            *EDGE_CASE_TEXTS[:5],
            text(BENCHMARK_WORDS),
            text(BENCHMARK_WORDS),
            other_item,
        ],
        [*range(7), None],
    )
    flagged = flag_contaminated(
        docs, find_leaks(docs, with_placeholder_columns(benchmark, "seed grams"))
    )
    assert flagged.count() == len(texts)
    assert values(flagged.filter("contaminated"), "doc_id n_items item_id start") == [
        (None, 2, 5, 0),
        (7, 1, 5, 200_000),
        (9, 1, None, 0),
        (9, 1, None, 0),
    ]


def test_detects_leak_in_text_with_invalid_utf8(spark):
    # Deliberately append invalid UTF-8 bytes.
    docs = make_documents(spark, [text(BENCHMARK_WORDS)]).selectExpr(
        "doc_id", "text || string(x'20ffc3') AS text"
    )
    assert values(
        find_leaks(docs, make_benchmark(spark, [text(BENCHMARK_WORDS)])), "similarity"
    ) == [1]


@pytest.mark.parametrize(
    ("texts", "items"), [([], [text(BENCHMARK_WORDS)]), ([text(BENCHMARK_WORDS)], [])]
)
def test_empty_input_returns_no_leaks(spark, texts, items):
    assert (
        find_leaks(make_documents(spark, texts), make_benchmark(spark, items)).collect()
        == []
    )


@pytest.mark.parametrize(("max_cells", "others_passed"), [(1 << 20, 0.001), (256, 0.1)])
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, max_cells, others_passed
):
    hashes = np.random.default_rng(1).integers(0, 1 << 64, 50_000, np.uint64)
    keys = spark.createDataFrame(pa.table({"key": hashes[:2000].view(np.int64)}))
    bloom = BloomFilter(keys, "key", max_cells)
    match_mask = bloom.passes(hashes)
    assert match_mask[:2000].all() and match_mask[2000:].mean() < others_passed
    probes = spark.createDataFrame(pa.table({"key": hashes.view(np.int64)}))
    spark_matches = values(probes.filter(bloom.condition(spark, col("key"))))
    assert spark_matches == sorted(hashes.view(np.int64)[match_mask])
