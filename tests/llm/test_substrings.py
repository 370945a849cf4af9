import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyworks.catalog import get_sql_definition
from tallyworks.llm.queries import repeated_passages
from tallyworks.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    MULTI_PARTITION_SETTINGS,
    make_documents,
    get_executed_plan,
    generate_words,
    text,
    with_placeholder_columns,
    words,
)
from tests.support import assert_matches_sql, settings, values


def deduplicate_brute_force(texts: list, window_size: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for tokens in map(words, texts):
        ngrams = [
            tuple(tokens[i : i + window_size])
            for i in range(len(tokens) - window_size + 1)
        ]
        removed_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(window_size)
        }
        deduplicated.append(
            [word for i, word in enumerate(tokens) if i not in removed_positions]
        )
        seen.update(ngrams)
    return deduplicated


def test_sample_corpus_matches_sql(spark, sample_dir):
    result = repeated_passages(spark, sample_dir)
    assert_matches_sql(result, get_sql_definition(repeated_passages), sample_dir)


@pytest.mark.parametrize(
    ("window", "doublings"), [(1, 2), (7, 0), (11, 1), (12, 2), (13, 5)]
)
def test_texts_with_two_word_vocabulary_match_brute_force(spark, window, doublings):
    rng = random.Random(window)
    texts = [text(rng.choices(["a", "B"], k=rng.randrange(60))) for _ in range(60)]
    texts += 2 * EDGE_CASE_TEXTS
    with settings(spark, MULTI_PARTITION_SETTINGS):
        result = values(
            remove_repeated_passages(make_documents(spark, texts), window, doublings)
        )
    expected = deduplicate_brute_force(texts, window)
    assert [words(row[1]) for row in result] == expected
    assert [row[2] - row[3] for row in result] == [len(tokens) for tokens in expected]


def test_removes_only_passages_of_at_least_fifty_words(spark):
    passage = generate_words(1, 50)
    texts = [
        text(passage),
        f"Before,\n{text(passage)}\t after.\n",
        text(["x"], passage[1:], ["y"]),
    ]
    assert values(remove_repeated_passages(make_documents(spark, texts))) == [
        (0, texts[0], 50, 0, []),
        (1, "Before,\nafter.\n", 52, 50, [(1, 51)]),
        (2, texts[2], 51, 0, []),
    ]


def test_removes_passage_only_if_seen_under_lower_doc_id(spark):
    repeated_text = text(generate_words(1, 60), generate_words(1, 60))
    docs = make_documents(
        spark, [repeated_text] * 5 + [None], ids=[None, -4, -4, 7, 7, 8]
    )
    result = remove_repeated_passages(
        with_placeholder_columns(docs, "key last cleared_13 n_words")
    )
    assert values(result, "doc_id n_removed text") == [
        (None, 0, repeated_text),
        (-4, 0, repeated_text),
        (-4, 0, repeated_text),
        (7, 120, ""),
        (7, 120, ""),
        (8, 0, None),
    ]


def test_rows_with_duplicate_ids_match_brute_force(spark):
    rng = random.Random(3)
    texts = 2 * [text(rng.choices(["a", "B"], k=rng.randrange(40))) for _ in range(45)]
    ids = [rng.choice([None, 20, 20, 50, i, i]) for i in range(len(texts))]
    with settings(spark, MULTI_PARTITION_SETTINGS):
        result = remove_repeated_passages(
            make_documents(spark, texts, ids), 11
        ).collect()

    def compute_expected_text(doc_id: int | None, content: str) -> str:
        earlier_texts = [
            t for i, t in zip(ids, texts) if None not in (i, doc_id) and i < doc_id
        ]
        return text(deduplicate_brute_force([*earlier_texts, content], 11)[-1])

    actual = Counter((row.doc_id, text(words(row.text))) for row in result)
    assert actual == Counter(zip(ids, map(compute_expected_text, ids, texts)))


@pytest.mark.parametrize("hot_id", [None, 7])
def test_rows_with_skewed_id_are_distributed_across_partitions(spark, hot_id):
    docs = make_documents(spark, [text(generate_words(1, 60))] * 500, [hot_id] * 500)
    with settings(spark, MULTI_PARTITION_SETTINGS):
        result = remove_repeated_passages(docs).select(
            spark_partition_id(), "n_removed"
        )
        partition_ids, removed_counts = zip(*result.collect())
    assert removed_counts == (0,) * 500
    assert max(Counter(partition_ids).values()) < 150


def test_removes_passage_at_end_of_very_long_text(spark):
    docs = make_documents(
        spark,
        [
            text(generate_words(1, 55)),
            text(generate_words(2, 200_000), generate_words(1, 55)),
        ],
    )
    assert values(remove_repeated_passages(docs), "removed_spans") == [
        [],
        [(200_000, 200_055)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_all_levels_reuse_single_text_shuffle(spark, sample_dir):
    assert (
        get_executed_plan(repeated_passages(spark, sample_dir)).count("FileScan") == 1
    )
