"""Vectorized word splitting and hashing for a batch of texts within a task."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyworks.llm.arrays import to_byte_buffer, offsets_to_segment_ids, mix64

END_TOKEN = ""

_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_not_space(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def split_words_with_end_token(texts: pa.Array) -> pa.ListArray:
    """Split each text into words and append ``END_TOKEN``, which cannot collide with a word."""
    texts = texts.cast(pa.string()).fill_null("")
    with_trailing_space = pc.binary_join_element_wise(texts, END_TOKEN, " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(with_trailing_space))


class Words:
    """The words of a batch of texts, flattened and indexed from 0.

    ``starts`` and ``ends`` are each word's byte offsets in ``data``. ``bounds`` holds each text's
    word offsets, and ``byte_bounds`` its byte offsets.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space,
    ):
        self.data, self.byte_bounds = to_byte_buffer(texts)
        word_mask = is_word_byte(self.data)
        is_continuation = np.zeros(len(word_mask) + 1, bool)
        is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
        is_continuation[self.byte_bounds] = False
        self.starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
        self.ends = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_segment_ids(self.bounds)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return self.bounds[1:][self.text] - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(lengths.astype(np.uint64))
        for offset in range(0, _LONG_WORD_BYTES, 8):
            active = np.flatnonzero(lengths > offset) if offset else slice(None)
            block = uint64_view[self.starts[active] + offset]
            block &= _LOW_BYTE_MASKS[np.minimum(lengths[active] - offset, 8)]
            hashes[active] = mix64(hashes[active] ^ block)
        for index in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def place(self, word_indices: np.ndarray) -> np.ndarray:
        """Convert batch-level word indices to positions within their own texts."""
        return word_indices - self.bounds[self.text[word_indices]]


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-word window starting at each word by combining the hashes of its halves.

    The result is undefined where the window extends past the end of the text.
    """
    if length == 1:
        return hashes
    half_hashes = window_hashes(hashes, (length + 1) // 2)
    return mix64(half_hashes) + np.roll(half_hashes, -(length // 2))
