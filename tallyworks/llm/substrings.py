"""Substring deduplication: remove passages that also occur in an earlier document.

A window of words can only be a duplicate if its sub-windows are. Short windows are therefore
compared across the corpus first, and only those found in two documents are doubled in length, until
no candidates remain or they reach the target length. Longer duplicates are unions of such windows.

Each full window is extended from one anchor, its sub-window with the smallest hash (a minimizer).
Equal windows select equal anchors, so no duplicates are missed. Adjacent windows usually share an
anchor, so the shorter levels shuffle only one key per thirteen words.

Each level aggregates a key to its first and last document and assigns the result to the first. Even
a passage found in a third of all documents produces one row per task and is never a join key.
Results are joined back on the row's address: its id, or a per-row hash if the id is duplicated.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, isnull, when, xxhash64

from tallyworks.functions.columns import alias_columns
from tallyworks.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    iter_chunks,
    find_run_offsets,
    mix64,
)
from tallyworks.llm.columns import select_id_and_text
from tallyworks.llm.shared_ids import disambiguate_duplicate_ids
from tallyworks.llm.words import Words, window_hashes
from tallyworks.workspace import stored

_KEY_SCHEMA = "doc_id long, address long, key long, check long"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long,"
    " removed_spans array<struct<start: long, end: long>>"
)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, doublings: int = 2
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs under a smaller ``doc_id``.

    Windows are taken from the original input and compared by 128-bit hashes. ``doublings`` controls
    the first level's window length (13 words by default) and does not affect the result.

    Returns one row per input row: ``doc_id``; ``text``, without the removed words and their trailing
    whitespace; ``n_words`` in the input; ``n_removed``; and ``removed_spans``, as zero-based,
    end-exclusive word ranges. Other columns are dropped. A null text stays null and has no words.
    Duplicates within a document, or among rows with the same id, are kept. Rows with a null id are
    unordered, so they are left unchanged and never cause removals from other rows.
    """
    if window < 1 or doublings < 0:
        raise ValueError("window must be positive, and doublings not negative")
    lengths = sorted({math.ceil(window / 2**level) for level in range(doublings + 1)})
    texts, has_duplicate_ids = disambiguate_duplicate_ids(select_id_and_text(docs))
    address = when(isnull("serial"), col("doc_id")).otherwise(
        xxhash64("doc_id", "serial")
    )
    # Shuffle the texts once. Every level reuses this exchange and joins its results back to it.
    texts = texts.select("doc_id", "text", address.alias("address")).repartition(
        "address"
    )
    for length in lengths:
        keys = texts.mapInArrow(
            partial(_generate_candidate_keys, lengths, length), _KEY_SCHEMA
        )
        cleared = (
            _find_single_row_keys(keys)
            if length < window
            else _find_first_document_keys(keys, has_duplicate_ids)
        )
        cleared_by_address = cleared.groupBy("address").agg(
            collect_list("key").alias(f"cleared_{length}")
        )
        texts = texts.join(cleared_by_address.hint("merge"), "address", "left")
    return texts.mapInArrow(partial(_remove_repeated_spans, lengths), _RESULT_SCHEMA)


def _find_single_row_keys(keys: DataFrame) -> DataFrame:
    """Return each ``key`` that occurs in only one row, with that row's ``address``."""
    aggregations = alias_columns(address=F.min("address"), last=F.max("address"))
    return keys.groupBy("key", "check").agg(*aggregations).filter("address = last")


def _find_first_document_keys(keys: DataFrame, has_duplicate_ids: bool) -> DataFrame:
    """Return each ``key`` with the ``address`` of every row that contains it under its smallest id.

    Rows with a duplicate id have different addresses, so only those rows need a join on the key.
    """
    if not has_duplicate_ids:
        return keys.groupBy("key", "check").agg(F.min("doc_id").alias("address"))
    has_unique_id = col("address") == col("doc_id")
    aggregations = alias_columns(
        doc_id=F.min("doc_id"), address=F.min(when(has_unique_id, col("address")))
    )
    first_docs = stored(keys.groupBy("key", "check").agg(*aggregations))
    duplicate_id_keys = keys.filter(~has_unique_id).join(
        first_docs.hint("merge"), ["key", "check", "doc_id"], "semi"
    )
    return first_docs.filter(has_unique_id).unionByName(duplicate_id_keys)


class _CandidateWindows:
    """Windows in a chunk of documents that may still be duplicates after the completed levels."""

    def __init__(self, chunk: pa.RecordBatch, lengths: Sequence[int]):
        self.chunk = chunk
        self.lengths = lengths
        self.window = lengths[-1]
        self.words = Words(chunk["text"])
        self.doc_ids = chunk["doc_id"].fill_null(0).to_numpy()
        has_id = chunk["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        has_full_window = self.words.remaining >= self.window
        self.starts = np.flatnonzero(has_full_window & has_id[self.words.text])
        self.anchors = self._anchors()[self.starts]

    def grow_to(self, length: int) -> np.ndarray:
        """Prune candidates ruled out by shorter levels and return this level's window starts."""
        for prev_length in self.lengths[: self.lengths.index(length)]:
            bounds = find_run_offsets(self.anchors)
            is_candidate = np.repeat(
                self.survive(self.anchors[bounds[:-1]], prev_length), np.diff(bounds)
            )
            self.starts, self.anchors = (
                self.starts[is_candidate],
                self.anchors[is_candidate],
            )
        return (
            self.starts
            if length == self.window
            else self.anchors[find_run_offsets(self.anchors)[:-1]]
        )

    def survive(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the windows that are not among their document's cleared keys at this level."""
        cleared = self.chunk[f"cleared_{length}"]
        salt = mix64(self.doc_ids.view(np.uint64))
        cleared_keys = cleared.flatten().to_numpy().view(np.uint64)
        cleared_keys = cleared_keys + salt[cleared.value_parent_indices().to_numpy()]
        keys = (
            window_hashes(self.words.hashes, length)[starts]
            + salt[self.words.text[starts]]
        )
        return ~pc.is_in(keys, pa.array(cleared_keys)).to_numpy(zero_copy_only=False)

    def _anchors(self) -> np.ndarray:
        """Return each full window's minimum-hash first-level sub-window that can be extended within it."""
        hashes = window_hashes(self.words.hashes, self.lengths[0])
        hash_and_index = (hashes & ~_LOW_32_BITS_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        num_positions = self.window - self.lengths[-2:][0] + 1
        return (
            _sliding_minimum(hash_and_index, num_positions) & _LOW_32_BITS_MASK
        ).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    if width == 1:
        return values
    half_minima = _sliding_minimum(values, (width + 1) // 2)
    return np.minimum(half_minima, np.roll(half_minima, -(width // 2)))


def _generate_candidate_keys(
    lengths: Sequence[int], length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        candidates = _CandidateWindows(chunk, lengths)
        starts = candidates.grow_to(length)
        words = candidates.words
        keys = window_hashes(words.hashes, length)[starts]
        # A hash collision before the last level only retains a candidate for one more level.
        is_last_level = length == lengths[-1]
        check_hashes = (
            window_hashes(mix64(words.hashes), length)[starts]
            if is_last_level
            else 0 * keys
        )
        yield pa.record_batch(
            {
                "doc_id": candidates.doc_ids[words.text[starts]],
                "address": chunk["address"].take(words.text[starts]),
                "key": keys.view(np.int64),
                "check": check_hashes.view(np.int64),
            }
        )


def _remove_repeated_spans(
    lengths: Sequence[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    window = lengths[-1]
    for chunk in iter_chunks(batches):
        candidates = _CandidateWindows(chunk, lengths)
        starts = candidates.grow_to(window)
        words = candidates.words
        first_words, last_words = _merge_spans(
            words, starts[candidates.survive(starts, window)], window
        )
        span_bounds = np.searchsorted(first_words, words.bounds)
        text = _remove_spans(words, first_words, last_words, span_bounds)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pc.if_else(chunk["text"].is_valid(), text, None),
                "n_words": np.diff(words.bounds),
                "n_removed": np.diff(
                    lengths_to_offsets(last_words + 1 - first_words)[span_bounds]
                ),
                "removed_spans": to_list_array(
                    span_bounds,
                    start=words.place(first_words),
                    end=words.place(last_words) + 1,
                ),
            }
        )


def _merge_spans(
    words: Words, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows and return each span's first and last word index."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) > window) | (np.diff(words.text[starts]) > 0)
    return starts[is_boundary[:-1]], starts[is_boundary[1:]] + window - 1


def _remove_spans(
    words: Words,
    first_words: np.ndarray,
    last_words: np.ndarray,
    span_bounds: np.ndarray,
) -> pa.Array:
    next_word_starts = np.append(words.starts, len(words.data))[last_words + 1]
    byte_starts = words.starts[first_words]
    byte_ends = np.minimum(
        next_word_starts, words.byte_bounds[words.text[last_words] + 1]
    )
    segments = np.split(words.data, np.column_stack([byte_starts, byte_ends]).ravel())
    output_bounds = (
        words.byte_bounds - lengths_to_offsets(byte_ends - byte_starts)[span_bounds]
    )
    return to_binary_array(np.concatenate(segments[::2]), output_bounds).view(
        pa.string()
    )
