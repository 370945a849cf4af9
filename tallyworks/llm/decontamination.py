"""Detect benchmark items in training documents, including edited or reworded copies.

Rare n-grams from the items serve as seeds. When a document contains a seed, the surrounding passage
is aligned with the item using the Smith-Waterman algorithm, which allows word substitutions,
insertions and deletions. Case and punctuation are ignored.

An n-gram is rare if the corpus frequencies of its words make it unlikely to occur by chance. The
n-gram's own frequency would be misleading: an item that leaked a million times has no infrequent
n-grams. The corpus is scanned twice, and only documents containing a seed are shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    expr,
    first,
    floor,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyworks.functions.columns import alias_columns
from tallyworks.llm.alignment import MATCH, align
from tallyworks.llm.arrays import (
    to_binary_array,
    to_list_array,
    iter_chunks,
    find_run_offsets,
)
from tallyworks.llm.columns import select_id_and_text
from tallyworks.llm.hash_filter import BloomFilter
from tallyworks.llm.shipping import broadcast
from tallyworks.llm.words import Words, window_hashes
from tallyworks.workspace import scratch_tables, stored

_WORD_BYTES = 4
# Word counts use a fixed number of hash buckets, regardless of vocabulary size.
_COUNT_BUCKETS = 1 << 16
_IS_LETTER_OR_DIGIT = np.array(
    [byte > 0x7F or chr(byte).isalnum() for byte in range(256)]
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for selecting seed n-grams and classifying alignments as leaks.

    A seed has ``seed_words`` words whose relative corpus frequencies multiply to at most
    ``max_seed_chance``. An n-gram is shared if it occurs in more than ``max_seed_items`` distinct
    items. Each item's ``min_seeds`` rarest shared and ``min_seeds`` rarest unshared n-grams are
    always seeds.

    An alignment scores 2 per matching word and -1 per substitution, insertion or deletion.
    Similarity is that score divided by the score of an exact copy. A leak must reach both
    ``min_similarity`` and the score of ``min_words`` matching words or, for a partial match, just
    the score of ``sure_words`` matching words.

    Shared n-grams that make up at most half of an item are treated as instruction boilerplate,
    which is not a leak on its own. A passage with only instruction seeds is still aligned, but
    must reach ``min_similarity``.
    """

    seed_words: int = 3
    max_seed_chance: float = 1e-8
    max_seed_items: int = 16
    min_seeds: int = 4
    min_similarity: float = 0.5
    min_words: int = 6
    sure_words: int = 13


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    The columns are ``doc_id``, ``item_id``, and the best alignment's ``score``, ``similarity``,
    ``start`` and ``end`` (exclusive). Offsets are zero-based and count alphanumeric words.
    Items with identical words are deduplicated, keeping the smallest id. Null or empty texts and
    items shorter than ``min_words`` words never match. Rows with the same ``doc_id``, including
    null, are treated as one document. Other columns in either input are ignored.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    with scratch_tables(spark, "decontamination") as materialize:
        items = materialize(
            _deduplicate_items(benchmark, _compute_word_log_frequencies(texts), config)
        )
        seeds = materialize(_select_rare_seeds(items, config))
        seed_filter = broadcast(spark, BloomFilter(seeds, "seed"))
        candidates = materialize(
            texts.mapInArrow(
                partial(_find_seeds, seed_filter, config.seed_words),
                "doc_id long, words binary, hits array<struct<seed: long, place: long>>",
            ).withColumn("row", monotonically_increasing_id())
        )
        seed_filter.unpersist()

        aligned = (
            _extract_candidate_passages(candidates, seeds)
            .join(items.select("item", "item_id", "item_words"), "item")
            .repartition("row", "item")
            .sortWithinPartitions("item")
            .mapInArrow(
                _align_passages,
                "doc_id long, item_id long, score long, similarity double, start long, end long,"
                " is_instruction boolean",
            )
        )
        is_similar = col("similarity") >= config.min_similarity
        required_words = when(is_similar, config.min_words).otherwise(config.sure_words)
        best_alignment = F.max(struct("score", "similarity", "start", "end")).alias(
            "best"
        )
        is_leak = (col("score") >= MATCH * required_words) & (
            is_similar | ~col("is_instruction")
        )
        leaks = aligned.filter(is_leak).groupBy("doc_id", "item_id")
        return stored(leaks.agg(best_alignment).select("doc_id", "item_id", "best.*"))


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the leaked item count ``n_items`` for each input row,
    plus the columns of its highest-similarity leak (null for clean documents)."""
    best_match = F.max(struct("similarity", "score", "item_id", "start", "end"))
    leaks_by_doc = leaks.groupBy(col("doc_id").alias("leaked_into")).agg(
        *alias_columns(n_items=count("*"), closest=best_match)
    )
    flagged = docs.select("doc_id").join(
        leaks_by_doc, expr("doc_id <=> leaked_into"), "left"
    )
    return flagged.select(
        "doc_id",
        *alias_columns(
            contaminated=col("n_items").isNotNull(), n_items=coalesce("n_items", lit(0))
        ),
        "closest.*",
    )


def _split_normalised_words(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), _is_letter_or_digit)


def _is_letter_or_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to words.

    All non-ASCII characters count as letters, except U+0080 to U+00BF and U+2000 to U+203F.
    """
    is_word_byte = _IS_LETTER_OR_DIGIT.take(data)
    latin_symbol_starts = np.flatnonzero(data[:-1] == 0xC2)
    punctuation_starts = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    is_word_byte[latin_symbol_starts[:, None] + np.arange(2)] = False
    is_word_byte[punctuation_starts[:, None] + np.arange(3)] = False
    return is_word_byte


def _get_count_buckets(words: Words) -> np.ndarray:
    return words.hashes.view(np.int64) & (_COUNT_BUCKETS - 1)


def _compute_word_log_frequencies(texts: DataFrame) -> np.ndarray:
    """Return the log of the smoothed relative word frequency for each hash bucket."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNT_BUCKETS, np.int64)
        for chunk in iter_chunks(batches):
            counts += np.bincount(
                _get_count_buckets(_split_normalised_words(chunk["text"])),
                minlength=_COUNT_BUCKETS,
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "words": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "cell long, words long"
    )
    buckets, word_counts = partial_counts.groupBy("cell").sum("words").toArrow().columns
    counts = np.ones(_COUNT_BUCKETS)
    counts[buckets.to_numpy()] += word_counts.to_numpy()
    return np.log(counts / counts.sum())


def _deduplicate_items(
    benchmark: DataFrame, log_freqs: np.ndarray, config: ContaminationConfig
) -> DataFrame:
    """Return one row per distinct word sequence, with its n-grams and the join key ``item``."""

    def extract_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = _split_normalised_words(chunk["text"])
            starts = np.flatnonzero(words.remaining >= config.seed_words)
            word_log_freqs = log_freqs[_get_count_buckets(words)][
                starts[:, None] + np.arange(config.seed_words)
            ]
            ngrams = to_list_array(
                np.searchsorted(starts, words.bounds),
                seed=window_hashes(words.hashes, config.seed_words)[starts].view(
                    np.int64
                ),
                offset=words.place(starts),
                log_chance=word_log_freqs.sum(axis=1),
            )
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"],
                    "item_words": _pack_word_hashes(words),
                    "grams": ngrams,
                }
            )

    items_with_ngrams = select_id_and_text(benchmark, key="item_id").mapInArrow(
        extract_ngrams,
        "item_id long, item_words binary,"
        " grams array<struct<seed: long, offset: long, log_chance: double>>",
    )
    return (
        items_with_ngrams.groupBy("item_words")
        .agg(*alias_columns(item_id=F.min("item_id"), grams=first("grams")))
        .withColumn("item", xxhash64("item_words"))
    )


def _pack_word_hashes(words: Words) -> pa.Array:
    return to_binary_array(words.hashes.astype(f"u{_WORD_BYTES}"), words.bounds)


def _select_rare_seeds(items: DataFrame, config: ContaminationConfig) -> DataFrame:
    item_length = expr(f"length(item_words) DIV {_WORD_BYTES} AS length")
    ngrams = items.select("item", item_length, inline("grams"))
    is_shared = count_distinct("item") > config.max_seed_items
    shared_flags = ngrams.groupBy("seed").agg(is_shared.alias("is_shared"))
    item_window = Window.partitionBy("item")
    is_mostly_shared = 2 * count_if("is_shared").over(item_window) > count("*").over(
        item_window
    )
    rarity_window = Window.partitionBy("item", "is_shared").orderBy(
        "log_chance", "offset"
    )
    is_rare = exp("log_chance") <= config.max_seed_chance
    return (
        ngrams.join(shared_flags, "seed")
        .withColumn("is_instruction", col("is_shared") & ~is_mostly_shared)
        .withColumn("rank", row_number().over(rarity_window))
        .filter(is_rare | (col("rank") <= config.min_seeds))
        .select("seed", "item", "length", "offset", "is_instruction")
    )


def _find_seeds(
    seed_filter: Broadcast, seed_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = _split_normalised_words(chunk["text"])
        ngram_hashes = window_hashes(words.hashes, seed_words)
        hit_indices = np.flatnonzero(
            seed_filter.value.passes(ngram_hashes) & (words.remaining >= seed_words)
        )
        offsets = np.searchsorted(hit_indices, words.bounds)
        hits = to_list_array(
            offsets,
            seed=ngram_hashes[hit_indices].view(np.int64),
            place=words.place(hit_indices),
        )
        columns = {
            "doc_id": chunk["doc_id"],
            "words": _pack_word_hashes(words),
            "hits": hits,
        }
        yield pa.record_batch(columns).filter(np.diff(offsets) > 0)


def _extract_candidate_passages(candidates: DataFrame, seeds: DataFrame) -> DataFrame:
    """Extract the passage around each item start position implied by the seed hits.

    Passages are padded by the item's length on both sides to allow for inserted words.
    ``is_instruction`` is true if all of a passage's seeds come from instruction boilerplate.
    """
    item_start = col("place") - col("offset")
    item_length = col("length")
    spans = (
        candidates.select("row", inline("hits"))
        .join(seeds, "seed")
        .groupBy("row", "item", "length", floor(item_start / item_length))
        .agg(
            greatest(F.min(item_start) - item_length, lit(0)).alias("first"),
            (F.max(item_start) + 2 * item_length).alias("end"),
            bool_and("is_instruction").alias("is_instruction"),
        )
    )
    start_byte, end_byte = (_WORD_BYTES * col(name) for name in ("first", "end"))
    passage = substring("words", start_byte + 1, end_byte - start_byte).alias("passage")
    return spans.join(candidates, "row").select(
        "row", "doc_id", "item", "first", "is_instruction", passage
    )


def _align_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = partial(np.frombuffer, dtype=f"u{_WORD_BYTES}")
    for chunk in iter_chunks(batches, "passage"):
        for run_start, run_end in pairwise(find_run_offsets(chunk["item"].to_numpy())):
            rows = chunk[run_start:run_end]
            item_words = unpack(rows["item_words"][0].as_py())
            scores, starts, ends = align(
                item_words, list(map(unpack, rows["passage"].to_pylist()))
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "item_id": rows["item_id"],
                    "score": scores,
                    "similarity": scores / (MATCH * len(item_words)),
                    "start": starts + rows["first"].to_numpy(),
                    "end": ends + rows["first"].to_numpy(),
                    "is_instruction": rows["is_instruction"],
                }
            )
