"""A size-bounded Bloom filter for dropping non-matching texts before a join."""

import operator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    get,
    lit,
    shiftright,
    xxhash64,
)

from tallyworks.functions.columns import ColumnOrName, as_column

MAX_BLOCKS = 1 << 21

_BLOCKS_PER_KEY = 4
# A key's low bits select a 64-bit block; the six bits at each offset select a bit in that block.
_BIT_OFFSETS = (34, 40, 46, 52, 58)


class BloomFilter:
    """A blocked Bloom filter over a column of 64-bit hashes, with no false negatives.

    Uses at most ``max_blocks`` * 8 bytes. Beyond that, more keys only raise the false positive rate.
    """

    def __init__(
        self, df: DataFrame, hashes: ColumnOrName, max_blocks: int = MAX_BLOCKS
    ):
        n_blocks = 1 << min(_BLOCKS_PER_KEY * df.count(), max_blocks // 2).bit_length()
        self._cells = np.zeros(n_blocks, np.uint64)
        hashes = as_column(hashes)
        block_masks = df.groupBy(self._cell(hashes)).agg(
            bit_or(_build_bit_mask(hashes))
        )
        block_indices, masks = block_masks.toArrow().columns
        self._cells[block_indices.to_numpy()] = masks.to_numpy().view(np.uint64)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        blocks = self._cells[hashes.view(np.int64) & (len(self._cells) - 1)]
        bits = (blocks >> ((hashes >> offset) & 63) for offset in _BIT_OFFSETS)
        return (reduce(operator.and_, bits) & 1).astype(bool)

    def condition(self, spark: SparkSession, hashes: Column) -> Column:
        """Return ``passes`` as a Spark predicate. Tasks get the blocks via a scalar subquery."""
        block_array = pa.ListArray.from_arrays(
            [0, len(self._cells)], self._cells.view(np.int64)
        )
        blocks = spark.createDataFrame(pa.table({"cells": block_array})).scalar()
        return get(blocks, self._cell(hashes)).bitwiseAND(
            _build_bit_mask(hashes)
        ) == _build_bit_mask(hashes)

    def _cell(self, hashes: Column) -> Column:
        return hashes.bitwiseAND(len(self._cells) - 1).cast("int")


def might_contain(keys: DataFrame, key_col: str) -> Column:
    """Return a null-safe predicate testing whether the integer ``key_col`` value is in ``keys``.

    Occasional false positives are possible; false negatives are not.
    """
    hashes = xxhash64(col(key_col).cast("long"))
    return BloomFilter(keys, hashes).condition(keys.sparkSession, hashes)


def _build_bit_mask(hashes: Column) -> Column:
    positions = (
        shiftright(hashes, offset).bitwiseAND(63).cast("int") for offset in _BIT_OFFSETS
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
