"""Score documents by their marginal probability under a subword model.

Pieces never span words, so a text's lattice is a chain of word lattices and its log probability is
the sum of the word log probabilities. Each distinct word in the corpus is therefore scored once.

Scores are looked up in two ways. The few words above a frequency threshold are hot keys and make up
most of the text, so their scores are broadcast. The long tail of rare words uses a shuffle join.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    signum,
)

from tallyworks.functions.columns import alias_columns
from tallyworks.llm.arrays import lengths_to_offsets, iter_chunks
from tallyworks.llm.columns import select_id_and_text
from tallyworks.llm.lattice import Lattice, Vocabulary
from tallyworks.llm.shipping import broadcast
from tallyworks.llm.words import split_words_with_end_token
from tallyworks.workspace import Materializer, scratch_tables, stored

MAX_BROADCAST_WORDS = 1 << 21
SMOOTHING = 0.1

_MEASURES = ("n_known", "base_score", "score", "prior_score")
_COUNT_BYTES = 8 << 20
_LOOKUP_BYTES = 4 << 20
_LATTICE_BYTES = 1 << 16


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column | None = None,
    n_iterations: int = 2,
    prior_strength: float = 10_000.0,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Fit the model on texts where ``held_out`` is not true, then score every text.

    Each text is tokenized into ASCII-lowercased words plus an end token. The set of pieces is
    fixed. Piece probabilities start from the vocabulary's prior and are fitted to the training
    texts by ``n_iterations`` rounds of expectation maximisation, with the prior contributing
    ``prior_strength`` pseudocounts in total. At most ``max_broadcast_words`` words are broadcast;
    this limit does not affect the result.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, and three log10 probabilities: ``score`` under the fitted model,
    ``prior_score`` under the vocabulary's prior, and ``base_score`` under smoothed whole-token
    counts. Other columns are dropped. Null or empty texts contain only the end token. Duplicate
    rows each count in training. Ids are passed through and may be null.
    """
    spark = docs.sparkSession
    is_held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = select_id_and_text(docs, is_held_out.alias("held_out"))
    with scratch_tables(spark, "likelihood") as materialize:
        token_counts = materialize(
            texts.mapInArrow(_count_tokens, "token string, seen long, trained long")
            .groupBy("token")
            .agg(*alias_columns(seen=F.sum("seen"), trained=F.sum("trained")))
        )
        totals = token_counts.agg(
            F.sum("seen"), F.sum("trained"), count_if(col("trained") > 0)
        )
        n_tokens, n_train_tokens, train_vocab_size = (
            total or 0 for total in totals.first()
        )

        broadcast_vocabulary = broadcast(spark, vocabulary)
        weights = vocabulary.prior
        for _ in range(n_iterations):
            expected_counts = _compute_expected_counts(
                token_counts.filter("trained > 0"), broadcast_vocabulary, weights
            )
            expected_counts += prior_strength * np.exp(vocabulary.prior)
            weights = np.log(expected_counts / expected_counts.sum())

        smoothed_prob = (col("trained") + SMOOTHING) / (
            n_train_tokens + SMOOTHING * (train_vocab_size + 1)
        )
        token_scores = token_counts.mapInArrow(
            partial(_score_tokens, broadcast_vocabulary, weights),
            "token string, seen long, trained long, score double, prior_score double",
        ).withColumns(
            {"n_known": signum("trained"), "base_score": log10(smoothed_prob)}
        )
        doc_scores = _sum_scores_per_text(
            texts,
            materialize(token_scores),
            n_tokens / max_broadcast_words,
            materialize,
        )
        return stored(
            doc_scores.select(
                "doc_id",
                "held_out",
                "n_tokens",
                col("n_known").cast("long"),
                lit(n_train_tokens).cast("long").alias("train_tokens"),
                *_MEASURES[1:],
            )
        )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    return split_words_with_end_token(pc.ascii_lower(texts))


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, size=_COUNT_BYTES):
        token_lists = _tokenize(chunk["text"])
        tokens = token_lists.flatten().dictionary_encode()
        codes = tokens.indices.to_numpy()
        n_distinct = len(tokens.dictionary)
        is_held_out = np.repeat(
            np.array(chunk["held_out"]), token_lists.value_lengths().to_numpy()
        )
        total_counts = np.bincount(codes, minlength=n_distinct)
        train_counts = total_counts - np.bincount(
            codes[is_held_out], minlength=n_distinct
        )
        yield pa.record_batch(
            {"token": tokens.dictionary, "seen": total_counts, "trained": train_counts}
        )


def _compute_expected_counts(
    token_counts: DataFrame, vocabulary: Broadcast, weights: np.ndarray
) -> np.ndarray:
    """Return expected piece counts in the training texts. Collects one row per piece to the driver."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros(len(weights))
        for chunk in iter_chunks(batches, "token", _LATTICE_BYTES):
            lattice = Lattice(vocabulary.value, chunk["token"])
            expected_counts += lattice.expected_uses(
                weights, chunk["trained"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(expected_counts),
                "uses": expected_counts[expected_counts != 0],
            }
        )

    partial_counts = token_counts.mapInArrow(count_partition, "piece long, uses double")
    piece_ids, totals = partial_counts.groupBy("piece").sum("uses").toArrow().columns
    expected_counts = np.zeros(len(weights))
    expected_counts[piece_ids.to_numpy()] = totals.to_numpy()
    return expected_counts


def _score_tokens(
    vocabulary: Broadcast, weights: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "token", _LATTICE_BYTES):
        lattice = Lattice(vocabulary.value, chunk["token"])
        for name, model_weights in (
            ("score", weights),
            ("prior_score", vocabulary.value.prior),
        ):
            chunk = chunk.append_column(
                name, lattice.log_probabilities(model_weights) / math.log(10)
            )
        yield chunk


def _sum_scores_per_text(
    texts: DataFrame,
    token_scores: DataFrame,
    min_broadcast_count: float,
    materialize: Materializer,
) -> DataFrame:
    """Sum each column in ``_MEASURES`` over the tokens of each text."""
    # Scale the threshold up for long words to bound the broadcast in bytes as well as word count.
    is_frequent = col("seen") >= min_broadcast_count * expr(
        "greatest(1, octet_length(token) / 32)"
    )
    frequent_scores = (
        token_scores.filter(is_frequent)
        .select("token", *_MEASURES)
        .toArrow()
        .combine_chunks()
    )
    broadcast_scores = broadcast(texts.sparkSession, frequent_scores)
    measures_ddl = ", ".join(f"{name} double" for name in _MEASURES)
    partial_sums = materialize(
        texts.mapInArrow(
            partial(_sum_frequent_token_scores, broadcast_scores),
            f"doc_id long, held_out boolean, n_tokens long, rare array<string>, {measures_ddl}",
        ).withColumn("row", monotonically_increasing_id())
    )
    broadcast_scores.unpersist()
    rare_sums = (
        partial_sums.select("row", explode("rare").alias("token"))
        .join(token_scores.hint("shuffle_hash"), "token")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _MEASURES))
    )
    return partial_sums.join(rare_sums, "row", "left").withColumns(
        {name: col(name) + coalesce(f"rare_{name}", lit(0.0)) for name in _MEASURES}
    )


def _sum_frequent_token_scores(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, size=_LOOKUP_BYTES):
        token_lists = _tokenize(chunk["text"])
        tokens, offsets = token_lists.flatten(), token_lists.offsets.to_numpy().astype(
            np.int64
        )
        lookup_indices = (
            pc.index_in(tokens, shared.value["token"]).fill_null(-1).to_numpy()
        )
        rare_offsets = pa.array(
            lengths_to_offsets(lookup_indices < 0)[offsets], pa.int32()
        )
        sums = {
            name: np.add.reduceat(
                np.append(shared.value[name], 0.0)[lookup_indices], offsets[:-1]
            )
            for name in _MEASURES
        }
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "n_tokens": np.diff(offsets),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, tokens.filter(lookup_indices < 0)
                ),
                **sums,
            }
        )
