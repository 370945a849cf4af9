import random
import re
from collections import Counter

import pytest

from tallyworks.llm.quality import RULES, QualityRules, assess_quality
from tallyworks.llm.queries import quality_verdicts
from tallyworks.llm.tables import read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    generate_words,
    uses_python_udf,
    text,
    with_placeholder_columns,
    words,
)
from tests.support import values

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
)
# Synthetic web page lines mapped to the rule each one fails (None if it passes).
LINE_CASES = {
    "A plain sentence, with a comma.": None,
    'She said "stop!"': None,
    "One sentence ends here. The next is cut": None,
    "これは文です。次": None,
    "  ": None,
    "a heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big### today.***": "punctuation",
    "Home | Shop | About | Contact.": "navigation",
    "« Read more...": "navigation",
    "This site USES COOKIES.": "boilerplate",
    f"{text(generate_words(3, 40))} in its privacy policy.": None,
}


def compute_expected_base_metrics(doc_id: int, content: str | None) -> tuple:
    tokens = words(content)
    lines = [line for line in (content or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", content or ""))
    failed = len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_base_metrics_match_brute_force_on_sample_corpus(
    spark, sample_dir, sample_texts
):
    expected = sorted(
        compute_expected_base_metrics(*doc) for doc in sample_texts.items()
    )
    assert values(quality_verdicts(spark, sample_dir), BASE_COLUMNS) == expected


def test_base_metrics_match_brute_force_on_edge_cases_and_very_long_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "#c\n", "\n", " \r\n", "😀 "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(80)]
    texts += [
        *EDGE_CASE_TEXTS,
        text(generate_words(1, 100_000), generate_words(1, 100)),
        "again.\n" * 50_000,
    ]
    expected = [compute_expected_base_metrics(*doc) for doc in enumerate(texts)]
    assert (
        values(assess_quality(make_documents(spark, texts)), BASE_COLUMNS) == expected
    )


def test_failing_lines_are_counted_by_rule_and_removed(spark):
    docs = make_documents(spark, [f"First.\n{line}\nLast." for line in LINE_CASES])
    for row, (line, rule) in zip(
        assess_quality(docs).orderBy("doc_id").collect(), LINE_CASES.items()
    ):
        assert [row[f"n_{name}_lines"] for name in RULES] == [
            name == rule for name in RULES
        ], line
        assert row.text == ("First.\nLast." if rule else f"First.\n{line}\nLast.")


@pytest.mark.parametrize(("junk_chars", "kept"), [(0, True), (90, True), (91, False)])
def test_document_is_kept_if_at_most_30_percent_is_removed(spark, junk_chars, kept):
    sentence = text(f"{i:02}." for i in range(70))
    docs = make_documents(spark, [f"{sentence}\n{'x' * junk_chars}"])
    assert values(assess_quality(docs), "lost_chars kept") == [(junk_chars, kept)]


def test_custom_rules_override_defaults(spark):
    rules = QualityRules(
        boilerplate_phrases=("c++ rocks",), navigation_labels=(), min_words=1
    )
    docs = make_documents(spark, ["Home.\nWe use cookies.\nC++ rocks."])
    assert values(assess_quality(docs, rules), "text") == ["Home.\nWe use cookies."]


def test_filter_agrees_with_quality_labels(spark, sample_dir):
    labels = read_corpus_table(spark, sample_dir, "labels")
    assessed = (
        quality_verdicts(spark, sample_dir)
        .join(labels, "doc_id")
        .filter("NOT base_failed")
    )
    kept_counts = dict(assessed.groupBy("quality").agg({"kept": "count_if"}).collect())
    assert kept_counts[0] == 0
    assert kept_counts[1] >= 0.99 * assessed.filter("quality = 1").count()


def test_preserves_nulls_duplicates_and_extra_columns(spark):
    docs = make_documents(spark, [None, "", ""], ids=[None, 1, 1])
    result = assess_quality(with_placeholder_columns(docs, "row words lines a.b kept"))
    assert values(result, "doc_id text kept row words lines `a.b`") == [
        (None, None, False, *["mine"] * 4),
        *[(1, "", False, *["mine"] * 4)] * 2,
    ]
    assert assess_quality(docs.limit(0)).collect() == []


def test_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    result = quality_verdicts(spark, sample_dir)
    assert not uses_python_udf(result) and "Exchange" not in get_executed_plan(result)
