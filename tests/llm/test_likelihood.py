import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyworks.llm.lattice import END_PIECE, Lattice, Vocabulary
from tallyworks.llm.likelihood import score_documents
from tallyworks.llm.queries import PIECE_MODEL, document_likelihoods
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    MULTI_PARTITION_SETTINGS,
    make_documents,
    split_lowercase_words,
    text,
    get_tokenizer_path,
    with_placeholder_columns,
)
from tests.support import assert_same_rows, settings, values

SMALL_VOCABULARY = Vocabulary(
    {"▁": -3, "▁a": -1, "a": -2, "b": -2.5, "ab": -1.5, "bab": -4, "▁aba": -2, "é": -6}
)


def iter_segmentations(token_bytes: bytes):
    if not token_bytes:
        yield []
    for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces):
        if token_bytes.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in iter_segmentations(token_bytes[len(piece) :])
            )


def score_segmentations(
    token: str, weights: np.ndarray
) -> list[tuple[list[int], float]]:
    token_bytes = f" {token}".encode() if token else END_PIECE
    return [
        (piece_ids, math.exp(weights[piece_ids].sum()))
        for piece_ids in iter_segmentations(token_bytes)
    ]


def expected_uses(token_counts: dict, weights: np.ndarray) -> np.ndarray:
    piece_counts = np.zeros(len(weights))
    for token, count in token_counts.items():
        segmentations = score_segmentations(token, weights)
        for piece_ids, probability in segmentations:
            np.add.at(
                piece_counts,
                piece_ids,
                count * probability / sum(p for _, p in segmentations),
            )
    return piece_counts


def tokenize_text(content: str | None) -> list[str]:
    return [*split_lowercase_words(content), ""]


def log10_probability(content: str, weights: np.ndarray) -> float:
    return sum(
        math.log10(sum(p for _, p in score_segmentations(token, weights)))
        for token in tokenize_text(content)
    )


def compute_expected_base_rows(rows: list[tuple]) -> list[tuple]:
    train_counts = Counter(
        t
        for _, held_out, content in rows
        if not held_out
        for t in tokenize_text(content)
    )
    smoothed_total = train_counts.total() + 0.1 * (len(train_counts) + 1)
    expected = []
    for doc_id, held_out, content in rows:
        counts = [train_counts[token] for token in tokenize_text(content)]
        base_score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in counts
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(counts),
                sum(map(bool, counts)),
                train_counts.total(),
                base_score,
            )
        )
    return expected


def collect_base_columns(result) -> list[tuple]:
    return values(result, "doc_id held_out n_tokens n_known train_tokens base_score")


def test_likelihood_of_text_without_spaces_factorizes_over_segments():
    # No piece crosses an é boundary, so each additional "ababé" contributes equally.
    repeats = 200_000
    once, twice, long_token = (f"é{'ababé' * count}" for count in (1, 2, repeats))
    lattice = Lattice(SMALL_VOCABULARY, pa.array([long_token]))

    expected_once, expected_twice = (
        math.log(sum(p for _, p in score_segmentations(token, SMALL_VOCABULARY.prior)))
        for token in (once, twice)
    )
    score = lattice.log_probabilities(SMALL_VOCABULARY.prior)
    assert score == pytest.approx(
        expected_once + (repeats - 1) * (expected_twice - expected_once)
    )
    expected_once, expected_twice = (
        expected_uses({token: 3}, SMALL_VOCABULARY.prior) for token in (once, twice)
    )
    piece_counts = lattice.expected_uses(SMALL_VOCABULARY.prior, np.array([3]))
    assert piece_counts == pytest.approx(
        expected_once + (repeats - 1) * (expected_twice - expected_once)
    )


def test_forward_backward_matches_exhaustive_segmentation():
    token_counts = {"ababab": 3, "": 2, "b": 1, "éab?": 5, "aba": 1}
    lattice = Lattice(SMALL_VOCABULARY, pa.array(list(token_counts)))
    marginals = [
        sum(p for _, p in score_segmentations(token, SMALL_VOCABULARY.prior))
        for token in token_counts
    ]
    assert np.allclose(
        lattice.log_probabilities(SMALL_VOCABULARY.prior), np.log(marginals)
    )
    piece_counts = lattice.expected_uses(
        SMALL_VOCABULARY.prior, np.array(list(token_counts.values()))
    )
    assert np.allclose(
        piece_counts, expected_uses(token_counts, SMALL_VOCABULARY.prior)
    )


def test_very_long_word_does_not_underflow():
    [log_prob] = Lattice(SMALL_VOCABULARY, pa.array(["z" * 70_000])).log_probabilities(
        SMALL_VOCABULARY.prior
    )
    assert log_prob == pytest.approx(
        SMALL_VOCABULARY.prior[ord(" ")] + 70_000 * SMALL_VOCABULARY.prior[ord("z")]
    )


def test_sentencepiece_ranks_are_converted_to_probabilities():
    vocabulary = Vocabulary.from_sentencepiece(get_tokenizer_path(PIECE_MODEL))
    prior = dict(zip(vocabulary.pieces, np.exp(vocabulary.prior)))
    assert sum(prior.values()) == pytest.approx(1)
    assert prior[b" the"] > prior[b" house"] > prior[b"\xf0"] > 0


@pytest.mark.parametrize("broadcast_words", [1, 30, 10_000])
def test_scores_match_brute_force_for_any_broadcast_limit(spark, broadcast_words):
    rng = random.Random(1)
    lexicon = ["".join(rng.choices("abA", k=rng.randint(1, 6))) for _ in range(40)]
    texts = [text(rng.choices(lexicon, k=rng.randrange(12))) for _ in range(30)]
    with settings(spark, MULTI_PARTITION_SETTINGS):
        docs = make_documents(spark, texts)
        held_out = expr("doc_id < 5")
        result = score_documents(
            docs, SMALL_VOCABULARY, held_out, 2, 3.0, broadcast_words
        )
    weights = SMALL_VOCABULARY.prior
    for _ in range(2):
        piece_counts = expected_uses(
            Counter(t for content in texts[5:] for t in tokenize_text(content)), weights
        )
        weights = np.log(
            (piece_counts + 3 * np.exp(SMALL_VOCABULARY.prior))
            / (piece_counts.sum() + 3)
        )
    expected = [
        (
            doc_id,
            log10_probability(content, weights),
            log10_probability(content, SMALL_VOCABULARY.prior),
        )
        for doc_id, content in enumerate(texts)
    ]
    assert_same_rows(values(result, "doc_id score prior_score"), expected)


def test_sample_counts_are_exact_and_fitting_improves_held_out_scores(
    spark, sample_dir, sample_texts
):
    result = document_likelihoods(spark, sample_dir)
    rows = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 10 == 0, content)
        for doc_id, content in sample_texts.items()
    ]
    assert_same_rows(collect_base_columns(result), compute_expected_base_rows(rows))
    fitted_score, prior_score = (
        result.filter("held_out").agg(F.sum("score"), F.sum("prior_score")).first()
    )
    assert 0.7 * prior_score < fitted_score < 0


@pytest.mark.parametrize("held_from", [3, 0])
def test_scores_edge_cases_with_minimal_training_data(spark, held_from):
    texts = [*EDGE_CASE_TEXTS, "ab " * 200_000] * 2
    ids = [1, None, 2, 3, 3, 0, 4, 2] * 2
    docs = with_placeholder_columns(
        make_documents(spark, texts, ids), "token row score held_out"
    )
    result = score_documents(docs, SMALL_VOCABULARY, col("doc_id") >= held_from)
    rows = [
        (doc_id, doc_id is not None and doc_id >= held_from, content)
        for doc_id, content in zip(ids, texts)
    ]
    assert_same_rows(collect_base_columns(result), compute_expected_base_rows(rows))
    assert all(-math.inf < score < 0 for score in values(result, "score"))


def test_falls_back_to_prior_without_training_data(spark):
    [row] = score_documents(
        make_documents(spark, ["ab"]), SMALL_VOCABULARY, lit(True)
    ).collect()
    assert (row.train_tokens, row.base_score, row.score) == (
        0,
        0,
        pytest.approx(row.prior_score),
    )
    assert score_documents(make_documents(spark, []), SMALL_VOCABULARY).collect() == []
