"""Smith-Waterman local alignment of one sequence of word hashes against many others."""

from collections.abc import Sequence

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its score into the high bits and the alignment start into these low bits, so a
# single max propagates both.
_START_BITS = 32


def align(query: np.ndarray, passages: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Return the best local alignment score and its start and end word offsets for each passage.

    The scoring matrix is filled one row per query word, vectorized across passages; only the last
    row is kept. Ties are broken by latest start, then earliest end.
    """
    lengths = np.array([len(passage) for passage in passages])
    columns = np.arange(lengths.max() + 1)
    word_mask = columns[:-1] < lengths[:, None]
    padded_words = np.zeros(word_mask.shape, query.dtype)
    padded_words[word_mask] = np.concatenate(passages)

    match, mismatch, gap = (score << _START_BITS for score in (MATCH, MISMATCH, GAP))
    row = np.tile(columns, (len(passages), 1))
    best = row.copy()
    for word in query:
        diagonal = row[:, :-1] + np.where(
            (padded_words == word) & word_mask, match, mismatch
        )
        row[:, 1:] = np.maximum(np.maximum(diagonal, row[:, 1:] + gap), columns[1:])
        # A running maximum along the row handles gaps that skip any number of passage words.
        row = np.maximum.accumulate(row - gap * columns, axis=1) + gap * columns
        np.maximum(best, row, out=best)
    best[:, 1:][~word_mask] = 0
    scores, starts = np.divmod(best.max(axis=1), 1 << _START_BITS)
    return scores, starts, best.argmax(axis=1)
