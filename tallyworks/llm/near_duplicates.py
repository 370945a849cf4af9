"""Group near-duplicate documents by the similarity of their word shingle sets.

Documents with identical sets are deduplicated first. An LSH forest over MinHash signatures groups
the rest into candidate neighbourhoods. Matches within each neighbourhood are verified against the
full sets, and the final groups are the connected components of the verified edges.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from tallyworks.functions.columns import alias_columns
from tallyworks.llm.arrays import to_binary_array, iter_chunks
from tallyworks.llm.columns import select_id_and_text
from tallyworks.llm.components import connected_components
from tallyworks.llm.confirmation import SimilarityConfig, verify_candidates
from tallyworks.llm.lsh_forest import LshForest
from tallyworks.llm.shingles import ShingleSets
from tallyworks.workspace import scratch_tables, stored

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, signature binary"


def group_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and only that document is kept.
    Edges have no false positives; see ``LshForest`` for the false negative rate. Other columns are
    dropped. Text that is null or has no words has no shingles and matches nothing. A row with a
    null id also matches nothing and is kept. Rows with the same id count as one document with the
    union of their edges.
    """
    texts = select_id_and_text(docs)
    with scratch_tables(docs.sparkSession, "near-duplicates") as materialize:
        compute_sketches = partial(
            _compute_sketches, config.shingle_words, forest.signature_length
        )
        sketches = materialize(texts.mapInArrow(compute_sketches, _SKETCH_SCHEMA))
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        distinct_sets = materialize(
            valid_sketches.groupBy("digest", "signature").agg(
                F.min("doc_id").alias("doc_id")
            )
        )
        candidates = forest.candidate_links(
            distinct_sets, config.threshold, materialize
        )
        edges = verify_candidates(
            texts, connected_components(candidates, materialize), config, materialize
        )
        edges = edges.union(_build_duplicate_id_edges(valid_sketches, distinct_sets))
        components = connected_components(edges, materialize)

        set_components = distinct_sets.join(
            components, expr("doc_id = node"), "left"
        ).select("digest", coalesce("root", "doc_id").alias("root"))
        component_id = when(col("doc_id").isNotNull(), coalesce("root", "doc_id"))
        return stored(
            sketches.join(set_components, "digest", "left").select(
                "doc_id",
                "n_shingles",
                *alias_columns(
                    component_id=component_id,
                    kept=component_id.eqNullSafe(col("doc_id")),
                ),
            )
        )


def _build_duplicate_id_edges(
    sketches: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    """Connect each duplicated id to the representative document of each of its shingle sets."""
    duplicate_ids = sketches.groupBy("doc_id").count().filter("count > 1")
    id_digests = (
        sketches.join(duplicate_ids, "doc_id", "semi")
        .selectExpr("digest", "doc_id AS node")
        .distinct()
    )
    return id_digests.join(distinct_sets, "digest").selectExpr("node", "doc_id AS root")


def _compute_sketches(
    width: int, length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingle_sets = ShingleSets(chunk["text"], width)
        row_offsets = np.arange(len(chunk) + 1)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": shingle_sets.sizes,
                "digest": to_binary_array(
                    shingle_sets.digests().ravel(), 2 * row_offsets
                ),
                "signature": to_binary_array(
                    shingle_sets.signatures(length).ravel(), length * row_offsets
                ),
            }
        )
