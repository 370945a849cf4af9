"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are several times larger than the text; this keeps them near CPU cache size.
CHUNK_BYTES = 1 << 19


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``size`` bytes in ``column``. Larger rows are not split."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(find_run_offsets(np.cumsum(lengths) // size)):
            yield batch.slice(start, end - start)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer and its offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``values``, split at ``offsets``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build an Arrow list array of structs from ``fields``, split at ``offsets``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
