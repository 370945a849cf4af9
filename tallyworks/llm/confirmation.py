"""Verify near-duplicate candidates using exact Jaccard similarity.

A neighbourhood (a cluster of candidates) that fits in one block is verified by a single task.
Larger ones are hash-partitioned into blocks, and most cross-block comparisons are pruned:

1. Every block is compared with the hub, the neighbourhood's most central document. Documents
   connected to the hub share a component, so further edges between them are redundant.
2. Each remaining document is compared only with the candidates that pass a prefix filter.

The unit of partitioning and comparison is a *member*, a distinct (ID, text) pair, so a skewed ID
with many rows is also spread across blocks.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tallyworks.llm.arrays import lengths_to_offsets
from tallyworks.llm.components import find_local_roots
from tallyworks.llm.hash_filter import might_contain
from tallyworks.llm.prefix_filter import find_candidate_groups
from tallyworks.llm.shingles import ShingleSets
from tallyworks.operators.reshape import union_by_name
from tallyworks.workspace import Materializer

_COMPARISON_SCHEMA = (
    "neighbourhood long, member long, node long, root long, centrality double"
)
_HUB_COMPARISON_SCHEMA = f"{_COMPARISON_SCHEMA}, size long, novel array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their shingle sets' Jaccard similarity is at least ``threshold``.

    A task compares at most two blocks at a time, each limited to roughly ``block_documents``
    documents and ``block_bytes`` of text. These two settings do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    block_documents: int = 256
    block_bytes: int = 2 << 20

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError("threshold must be in (0, 1], and shingle_words positive")

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, so that comparisons use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator()


def verify_candidates(
    docs: DataFrame,
    neighbourhoods: DataFrame,
    config: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return (``node``, ``root``) edges that span the verified components of each neighbourhood."""
    roots = neighbourhoods.select(col("root").alias("node"), "root").distinct()
    membership = materialize(
        neighbourhoods.union(roots).toDF("doc_id", "neighbourhood")
    )
    candidates = docs.filter(might_contain(membership, "doc_id")).distinct()
    candidates = candidates.withColumn("member", xxhash64("doc_id", "text"))
    members = materialize(candidates.join(membership.hint("merge"), "doc_id"))
    block_counts = materialize(_count_blocks(members, config))
    members = _assign_block(members, block_counts, "block")
    block_results = materialize(_compare_tiles(members, config, "block"))
    edges = block_results.filter("node != root").select("node", "root")
    if block_counts.isEmpty():
        return edges
    hub_member = max_by("member", struct("centrality", "member")).alias("member")
    hubs = (
        block_results.groupBy("neighbourhood")
        .agg(hub_member)
        .join(block_counts, "neighbourhood", "semi")
    )
    multi_block_members = members.join(block_counts, "neighbourhood", "semi")
    return edges.union(
        _find_cross_block_edges(
            materialize(multi_block_members),
            block_counts,
            materialize(hubs),
            config,
            materialize,
        )
    )


def _find_cross_block_edges(
    members: DataFrame,
    block_counts: DataFrame,
    hubs: DataFrame,
    config: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    replicated_hubs = _replicate_across_blocks(
        members.join(hubs, "member", "semi"), block_counts, "block"
    )
    hub_results = materialize(
        union_by_name([members, replicated_hubs.withColumn("is_hub", lit(True))])
        .groupBy("neighbourhood", "block")
        .applyInArrow(
            lambda tile: _compare_with_hub(tile, config), _HUB_COMPARISON_SCHEMA
        )
    )
    hub_roots = hub_results.join(hubs, "member", "semi").select("root")
    unmatched_members = hub_results.join(hub_roots, "root", "anti").select("member")

    groups = find_candidate_groups(
        hub_results, unmatched_members, config.exact_threshold, materialize
    )
    candidates = groups.join(
        members.select("member", "doc_id", "text").hint("merge"), "member"
    )
    candidates = materialize(candidates.withColumnRenamed("group", "neighbourhood"))
    pair_results = _compare_block_pairs(
        candidates.filter("seeks"), candidates.filter("is_partner"), config, materialize
    )
    edges = pair_results.select("node", "root").union(
        hub_results.select("node", "root")
    )
    return edges.filter("node != root")


def _compare_block_pairs(
    left: DataFrame,
    right: DataFrame,
    config: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Compare every ``left`` block with every ``right`` block within each neighbourhood."""
    left_counts, right_counts = (
        materialize(_count_blocks(side, config)) for side in (left, right)
    )
    left = _replicate_across_blocks(
        _assign_block(left, left_counts, "row"), right_counts, "column"
    )
    right = _replicate_across_blocks(
        _assign_block(right, right_counts, "column"), left_counts, "row"
    )
    return _compare_tiles(left.unionByName(right), config, "row", "column")


def _count_blocks(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the number of ``blocks`` for each neighbourhood that needs more than one."""
    required_blocks = greatest(
        count("*") / config.block_documents,
        F.sum(octet_length("text")) / config.block_bytes,
    )
    return (
        members.groupBy("neighbourhood")
        .agg(ceil(required_blocks).alias("blocks"))
        .filter("blocks > 1")
    )


def _assign_block(
    members: DataFrame, block_counts: DataFrame, block_column: str
) -> DataFrame:
    joined_df = members.join(block_counts, "neighbourhood", "left").fillna(
        {"blocks": 1}
    )
    return joined_df.withColumn(block_column, pmod("member", "blocks")).drop("blocks")


def _replicate_across_blocks(
    members: DataFrame, block_counts: DataFrame, block_column: str
) -> DataFrame:
    joined_df = members.join(block_counts, "neighbourhood", "left").fillna(
        {"blocks": 1}
    )
    return joined_df.withColumn(
        block_column, expr("explode(sequence(0, blocks - 1))")
    ).drop("blocks")


def _compare_tiles(
    members: DataFrame, config: SimilarityConfig, *tile_keys: str
) -> DataFrame:
    members = members.select("neighbourhood", "member", "doc_id", "text", *tile_keys)
    tiles = members.groupBy("neighbourhood", *tile_keys)
    return tiles.applyInArrow(
        lambda tile: _compare_tile(tile, config), _COMPARISON_SCHEMA
    )


def _compare_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    tile = tile.sort_by("doc_id")
    return _find_tile_components(
        tile, ShingleSets(tile["text"].combine_chunks(), config.shingle_words), config
    )


def _compare_with_hub(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Compare a tile, adding each set's ``size`` and its shingles not in the hub as ``novel``."""
    tile = tile.sort_by("doc_id")
    shingles = ShingleSets(tile["text"].combine_chunks(), config.shingle_words)
    hub_index = tile["is_hub"].index(True).as_py()
    is_novel = ~np.isin(
        shingles.hashes,
        shingles.hashes[shingles.bounds[hub_index] : shingles.bounds[hub_index + 1]],
    )
    novel_shingles = pa.ListArray.from_arrays(
        lengths_to_offsets(is_novel)[shingles.bounds].astype(np.int32),
        shingles.hashes[is_novel].view(np.int64),
    )
    return _find_tile_components(
        tile, shingles, config, size=shingles.sizes, novel=novel_shingles
    )


def _find_tile_components(
    tile: pa.Table, shingles: ShingleSets, config: SimilarityConfig, **extra_columns
) -> pa.Table:
    """Return each document's component root (smallest ID) and mean similarity within the tile."""
    intersections = shingles.overlaps()
    unions = shingles.sizes[:, None] + shingles.sizes - intersections
    numerator, denominator = config.exact_threshold.as_integer_ratio()
    roots = find_local_roots(
        len(tile), *np.nonzero(intersections * denominator >= unions * numerator)
    )
    return pa.table(
        {
            "neighbourhood": tile["neighbourhood"],
            "member": tile["member"],
            "node": tile["doc_id"],
            "root": tile["doc_id"].take(roots),
            "centrality": (intersections / unions).mean(axis=1),
            **extra_columns,
        }
    )
