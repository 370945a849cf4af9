"""Mix sources to target weights using balanced sampling with the cube method.

A source upsampled to 2.3 times its word count contributes every document twice, and a third time
with probability 0.3. Independent sampling would miss the target because of its variance. The cube
method (Deville and Tillé, 2004) instead runs a random walk on the inclusion probabilities,
preserving the expected word and document counts, until all but two are 0 or 1. Those are rounded.

The walk runs in blocks of bounded size. Undecided documents are regrouped into fewer blocks for the
next round, so no task has to hold an entire source and each source is rounded only once.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from tallyworks.functions.columns import alias_columns
from tallyworks.llm.columns import WORD_PATTERN, count_matches, pack_row, unpack_row
from tallyworks.workspace import scratch_tables, stored

BLOCK_SIZE = 4096

_NUM_CONSTRAINTS = 2
_PROBABILITY_TOLERANCE = 1e-9


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights to sources round-robin, in code point order with the null source last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(weight) for weight in weights])[source_index % len(weights)]
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``budget`` times the corpus word count is allocated to sources according to ``weights``, a table
    of ``source`` and ``weight``. Each source is capped at ``max_epochs`` times its word count, and
    the excess is redistributed to the others by weight. A source's sampled word count is within
    half a document of its target, and its sampled document count differs from the expected count by
    less than two. Results are deterministic on any cluster.

    Returns one row per document: ``doc_id``, ``source``, ``size`` in words, ``source_size``, the
    source's ``target``, ``copies`` and ``taken`` (total words in those copies). Other columns are
    dropped. Rows with the same id and source, including nulls, count as one document. Null text has
    size 0. A null source is treated like any other. A source with no words or no positive weight
    contributes nothing.
    """
    if budget < 0 or max_epochs < 1 or block_size <= 2 * _NUM_CONSTRAINTS:
        raise ValueError(
            "budget must not be negative, max_epochs positive, block_size above 4"
        )
    with scratch_tables(docs.sparkSession, "mix") as materialize:
        word_counts = docs.select(
            "doc_id", "source", count_matches("text", WORD_PATTERN).alias("size")
        )
        doc_sizes = materialize(
            word_counts.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
        )
        targets = materialize(
            _compute_source_targets(doc_sizes, weights, budget, max_epochs)
        )
        undecided = _join_on_source(doc_sizes, targets).withColumns(
            {
                "copies": coalesce(try_divide("target", "source_size"), lit(0.0)),
                "draw": xxhash64(lit(seed).cast("long"), "doc_id"),
            }
        )
        decided = []
        while not decided or not undecided.isEmpty():
            sampled = materialize(_sample_in_blocks(undecided, block_size))
            decided.append(sampled.filter("copies = floor(copies)"))
            undecided = sampled.filter("copies != floor(copies)")
        copies = col("copies").cast("long")
        return stored(
            reduce(DataFrame.union, decided).select(
                *doc_sizes.columns,
                "source_size",
                "target",
                *alias_columns(copies=copies, taken=copies * col("size")),
            )
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each input row, unchanged, once per planned copy of its document."""
    same_id = col("row.doc_id").eqNullSafe(col("doc_id"))
    same_source = col("row.source").eqNullSafe(col("source"))
    # The plan has one row per document, so never broadcast it, however well it compresses.
    selected = pack_row(docs).join(
        plan.filter("copies > 0").hint("merge"), same_id & same_source
    )
    return unpack_row(selected.select("row", explode(sequence(lit(1), "copies"))))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return ``source_size``, ``target`` and ``waiting`` (the document count) for each source.

    Uses water-filling: sources reach their caps in order of cap per unit of weight. Assuming that
    all earlier sources are capped gives a level, in words per unit of weight, for the remaining
    ones. The maximum of these candidate levels is the solution.
    """
    totals = doc_sizes.groupBy("source").agg(
        *alias_columns(source_size=F.sum("size"), waiting=count("*"))
    )
    sources = _join_on_source(
        totals, weights.groupBy("source").agg(F.max("weight").alias("weight"))
    )
    weight = greatest("weight", lit(0.0))
    cap = max_epochs * col("source_size")
    cap = when(weight > 0, cap).otherwise(0)
    global_window = Window.partitionBy()
    running_window = Window.orderBy(try_divide(cap, weight), "source")
    remaining_words = (
        budget * F.sum("source_size").over(global_window)
        - F.sum(cap).over(running_window)
        + cap
    )
    remaining_weight = (
        F.sum(weight).over(global_window) - F.sum(weight).over(running_window) + weight
    )
    levels = sources.withColumn("level", try_divide(remaining_words, remaining_weight))
    allocation = weight * coalesce(F.max("level").over(global_window), lit(0.0))
    return levels.select(*totals.columns, least(cap, allocation).alias("target"))


def _join_on_source(df: DataFrame, source_lookup: DataFrame) -> DataFrame:
    renamed_lookup = source_lookup.withColumnRenamed("source", "key")
    return df.join(renamed_lookup, col("source").eqNullSafe(col("key")), "left").drop(
        "key"
    )


def _sample_in_blocks(undecided: DataFrame, block_size: int) -> DataFrame:
    """Run one sampling round. ``waiting`` is an upper bound on a source's undecided documents."""
    n_blocks = ceil(col("waiting") / block_size)
    draw = xxhash64("draw")
    bucketed = undecided.withColumns(
        {
            "block": pmod(draw, n_blocks),
            "draw": draw,
            "waiting": _NUM_CONSTRAINTS * n_blocks,
        }
    )
    sampled = bucketed.groupBy("source", "block").applyInArrow(
        _sample_block, bucketed.schema.toNullable()
    )
    return sampled.drop("block")


def _sample_block(block: pa.Table) -> pa.Table:
    block = block.sort_by([("size", "descending"), ("draw", "ascending")])
    sizes = block["size"].to_numpy().astype(float)
    copies = block["copies"].to_numpy()
    rng = np.random.default_rng(block["draw"].to_numpy().view(np.uint64)[0])
    probs = run_flight_phase(copies % 1, sizes, rng)
    if block["waiting"][0].as_py() == _NUM_CONSTRAINTS:
        probs = run_landing_phase(probs, sizes)
    column_index = block.column_names.index("copies")
    return block.set_column(column_index, "copies", pa.array(np.floor(copies) + probs))


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move all but at most two inclusion probabilities to 0 or 1.

    Preserves their sum, their size-weighted sum and each one's expected value. Any three documents
    have a direction that preserves both sums. With ``sizes`` in descending order, the longest
    documents are balanced against each other and decided first, leaving short ones to be rounded.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero(probs % 1)) > _NUM_CONSTRAINTS:
        n_triples = max(1, len(undecided) // 16)
        triples = np.column_stack(
            [undecided[: 2 * n_triples].reshape(n_triples, 2), undecided[-n_triples:]]
        )
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        forward = _max_step_size(probs[triples], direction)
        backward = _max_step_size(probs[triples], -direction)
        step = np.where(
            rng.random(n_triples) * (forward + backward) < backward, forward, -backward
        )
        updated = probs[triples] + step[:, None] * direction
        is_decided = np.abs(updated - updated.round()) < _PROBABILITY_TOLERANCE
        probs[triples] = np.where(is_decided, updated.round(), updated)
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities, minimizing word count error, then document count error."""
    undecided = np.flatnonzero(probs % 1)

    def rounding_error(rounding: tuple[int, ...]) -> tuple[float, float]:
        delta = rounding - probs[undecided]
        return abs(delta @ sizes[undecided]), abs(delta.sum())

    rounded = probs.copy()
    rounded[undecided] = min(product((0, 1), repeat=len(undecided)), key=rounding_error)
    return rounded


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return each row's largest step along ``direction`` that keeps its probabilities in [0, 1]."""
    with np.errstate(divide="ignore"):
        return (np.where(direction > 0, 1 - probs, probs) / np.abs(direction)).min(
            axis=1
        )
