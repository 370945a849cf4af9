"""Word shingle sets, with digests, MinHash signatures and exact intersection sizes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, mix64
from tallyworks.llm.words import Words

_STRIP_COLUMNS = 2048


class ShingleSets:
    """The distinct ``width``-word shingles of each ASCII-lowercased text, as 64-bit hashes.

    A text with fewer than ``width`` words forms a single shingle. A text with no words has none.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = Words(pc.ascii_lower(texts))
        shingles = words.hashes
        for offset in range(1, width):
            next_hashes = np.roll(words.hashes, -offset) * (words.remaining > offset)
            shingles = mix64(shingles) + next_hashes
        is_start = (
            words.remaining >= np.minimum(np.diff(words.bounds), width)[words.text]
        )
        shingles = mix64(shingles[is_start])
        bounds = lengths_to_offsets(is_start)[words.bounds]

        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_new = np.ones(len(shingles) + 1, bool)
        is_new[1:-1] = shingles[1:] != shingles[:-1]
        is_new[bounds] = True
        self.hashes = shingles[is_new[:-1]]
        self.bounds = lengths_to_offsets(is_new)[bounds]
        self.sizes = np.diff(self.bounds)

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest of each set. Equal sets have equal digests."""
        halves = [
            self._reduce(np.add, hashes) for hashes in (self.hashes, mix64(self.hashes))
        ]
        return np.column_stack(halves)

    def signatures(self, num_hashes: int) -> np.ndarray:
        """Return each set's MinHash signature, with one byte for each of ``num_hashes`` permutations.

        Two signatures match at a position with a probability of at least the sets' Jaccard similarity.
        """
        members = self.hashes.astype(np.uint32)
        multipliers = (
            mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        min_hashes = [
            self._reduce(np.minimum, members * multiplier) for multiplier in multipliers
        ]
        return mix64(np.column_stack(min_hashes).astype(np.uint64)).astype(np.uint8)

    def overlaps(self) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes."""
        order = np.argsort(self.hashes)
        is_duplicate = np.diff(self.hashes[order]) == 0
        equals_prev = np.append(False, is_duplicate)
        equals_next = np.append(is_duplicate, False)
        is_shared = equals_prev | equals_next
        rows = offsets_to_segment_ids(self.bounds)[order[is_shared]]
        columns = np.cumsum(~equals_prev[is_shared]) - 1

        overlaps = np.zeros((len(self.sizes),) * 2, np.int64)
        for first_column in range(0, columns.max(initial=-1) + 1, _STRIP_COLUMNS):
            start, end = np.searchsorted(
                columns, [first_column, first_column + _STRIP_COLUMNS]
            )
            incidence = np.zeros(
                (len(self.sizes), columns[end - 1] + 1 - first_column), np.float32
            )
            incidence[rows[start:end], columns[start:end] - first_column] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(overlaps, self.sizes)
        return overlaps

    def _reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        reduced = np.zeros(len(self.sizes), values.dtype)
        is_nonempty = self.sizes > 0
        reduced[is_nonempty] = operation.reduceat(values, self.bounds[:-1][is_nonempty])
        return reduced
