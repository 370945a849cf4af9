"""Generate near-duplicate candidates with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree rotates the MinHash signatures by a different offset. Sorting the resulting paths flattens
the tree, so documents with a long common prefix become adjacent. Range partitioning handles skew:
a region with a third of all documents is spread over a third of the partitions. A second pass over
the first and last rows of each partition reconnects regions split by partition boundaries.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, explode, lit, xxhash64

from tallyworks.llm.arrays import to_binary_array, to_byte_buffer
from tallyworks.llm.components import EDGE_SCHEMA, build_spanning_forest
from tallyworks.workspace import Materializer

# A row with a non-null path is not an edge: its node is a document at a partition boundary.
_EDGES_AND_ENDPOINTS_SCHEMA = f"{EDGE_SCHEMA}, path binary"


@dataclass(frozen=True)
class LshForest:
    """An LSH forest of ``trees`` signature rotations, with ``stride`` hash values per tree.

    A region is a bucket of documents that share a prefix. The prefix starts at ``min_depth`` values
    and is extended until the region has at most ``region_size`` documents. A document's candidates
    are the others in its region plus its two neighbours in sort order, which share its longest
    prefixes. A candidate is pruned if the probability of a true match having so few equal signature
    values is below ``dismissal_risk``.

    Extending the prefix can separate a matching pair, with any number of dissimilar documents
    sorted between them. A region at ``min_depth`` with more than ``region_size`` documents is
    therefore also connected as a whole, without pruning, and left to exact verification.

    With the defaults, the probability that a pair shares no region at ``min_depth`` is 7e-6 at
    similarity 0.85 and 2e-4 at similarity 0.8.
    """

    trees: int = 16
    stride: int = 6
    min_depth: int = 4
    region_size: int = 32
    dismissal_risk: float = 1e-6

    def __post_init__(self):
        if not (
            1 <= self.trees <= 256 and 1 <= self.min_depth <= self.signature_length
        ):
            raise ValueError(
                "a forest has 1 to 256 trees, and a depth within its signatures"
            )

    @property
    def signature_length(self) -> int:
        return self.trees * self.stride

    def candidate_links(
        self, signatures: DataFrame, threshold: float, materialize: Materializer
    ) -> DataFrame:
        """Return edges connecting all candidates, given rows of ``doc_id`` and ``signature``."""
        doubled_signature = concat("signature", "signature")
        length = self.signature_length
        paths = [
            concat(
                lit(bytes([tree])),
                doubled_signature.substr(1 + tree * self.stride, length),
            )
            for tree in range(self.trees)
        ]
        # Salt with a hash so that a large group of identical signatures can span several partitions.
        sort_keys = [col("path"), xxhash64("path", "doc_id")]
        link_neighbours = partial(
            self._link_neighbours, self.least_agreement(threshold)
        )
        within_partitions = materialize(
            signatures.select("doc_id", explode(array(*paths)).alias("path"))
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(link_neighbours, _EDGES_AND_ENDPOINTS_SCHEMA)
        )
        across_partitions = (
            within_partitions.filter("path IS NOT NULL")
            .selectExpr("node AS doc_id", "path")
            .repartition(col("path").substr(1, 1 + self.min_depth))
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(link_neighbours, _EDGES_AND_ENDPOINTS_SCHEMA)
        )
        return (
            within_partitions.union(across_partitions)
            .filter("path IS NULL")
            .drop("path")
        )

    def least_agreement(self, threshold: float) -> int:
        """Return the minimum number of equal signature values for a pair to remain a candidate."""
        n = self.signature_length
        binomial_pmf = (
            math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
            for k in range(n)
        )
        return sum(cdf <= self.dismissal_risk for cdf in accumulate(binomial_pmf))

    def regions(self, prefix_lengths: np.ndarray) -> np.ndarray:
        """Assign region ids to sorted paths, given the common prefix lengths of adjacent paths."""
        is_boundary = prefix_lengths < self.min_depth
        for depth in range(self.min_depth, self.signature_length + 1):
            region_ids = np.cumsum(np.append(False, is_boundary))
            is_oversized = (np.bincount(region_ids) > self.region_size)[region_ids[1:]]
            if not is_oversized.any():
                break
            is_boundary |= is_oversized & (prefix_lengths == depth)
        return np.cumsum(np.append(False, is_boundary))

    def _link_neighbours(
        self, min_matches: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the edges among sorted paths, plus the first and last ``region_size`` paths.

        These boundary rows cover all of a small region split across partitions, and enough of an
        oversized region to detect it.
        """
        width = 1 + self.signature_length
        overlap = slice(-self.region_size, None)
        doc_ids = np.empty(0, np.int64)
        paths = np.empty((0, width), np.uint8)
        rows_seen = 0
        for batch in batches:
            doc_ids = np.append(doc_ids[overlap], batch["doc_id"])
            paths = np.vstack(
                [paths[overlap], to_byte_buffer(batch["path"])[0].reshape(-1, width)]
            )
            left, right = self._candidate_pairs(paths, min_matches)
            edges = build_spanning_forest(doc_ids[left], doc_ids[right])
            yield edges.append_column("path", pa.nulls(len(edges), pa.binary()))
            if rows_seen < self.region_size:
                yield _build_endpoint_batch(
                    doc_ids[rows_seen : self.region_size],
                    paths[rows_seen : self.region_size],
                )
            rows_seen += len(batch)
        if (tail_size := min(rows_seen - self.region_size, self.region_size)) > 0:
            yield _build_endpoint_batch(doc_ids[-tail_size:], paths[-tail_size:])

    def _candidate_pairs(
        self, paths: np.ndarray, min_matches: int
    ) -> tuple[np.ndarray, np.ndarray]:
        mismatches = paths[1:] != paths[:-1]
        prefix_lengths = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1) - 1, self.signature_length
        )
        region_ids = self.regions(prefix_lengths)
        left_indices = [np.flatnonzero(prefix_lengths >= self.min_depth)]
        left_indices += [
            np.flatnonzero(region_ids[k:] == region_ids[:-k])
            for k in range(2, self.region_size)
        ]
        right_indices = [
            left + offset for offset, left in enumerate(left_indices, start=1)
        ]
        left = np.concatenate(left_indices)
        right = np.concatenate(right_indices)

        coarse_region_ids = np.cumsum(np.append(False, prefix_lengths < self.min_depth))
        is_oversized = (np.bincount(coarse_region_ids) > self.region_size)[
            coarse_region_ids[left]
        ]
        is_candidate = is_oversized | (
            (paths[left, 1:] == paths[right, 1:]).sum(axis=1) >= min_matches
        )
        return left[is_candidate], right[is_candidate]


def _build_endpoint_batch(doc_ids: np.ndarray, paths: np.ndarray) -> pa.RecordBatch:
    packed_paths = to_binary_array(
        paths.ravel(), paths.shape[1] * np.arange(len(paths) + 1)
    )
    return pa.record_batch({"node": doc_ids, "root": doc_ids, "path": packed_paths})
