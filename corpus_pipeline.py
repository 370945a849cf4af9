"""Build training shards from raw documents: clean, deduplicate, decontaminate, mix and shuffle.

Each stage consumes the output of the previous one. Every stage except the last preserves its
input columns.
"""

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length

from tallyworks.llm.columns import pack_row, unpack_row
from tallyworks.llm.decontamination import find_leaks
from tallyworks.llm.hash_filter import might_contain
from tallyworks.llm.mixing import apply_mix, assign_round_robin_weights, plan_mix
from tallyworks.llm.near_duplicates import group_near_duplicates
from tallyworks.llm.quality import assess_quality
from tallyworks.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS
from tallyworks.llm.sharding import shuffle_into_shards, write_shards
from tallyworks.llm.tables import read_corpus_table
from tallyworks.session import build_session
from tallyworks.workspace import scratch_tables, stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and apply line-level cleaning to the rest.

    Each row is evaluated independently, and null or empty text is rejected. ``n_chars`` is
    recomputed if present; all other columns are unchanged.
    """
    valid_docs = assess_quality(
        pack_row(docs).withColumn("text", col("row.text"))
    ).filter("kept")
    overrides = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return unpack_row(valid_docs, "text", **overrides)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the smallest id.

    Rows with a null id or no words are kept. Rows that share an id are kept or dropped together.
    """
    return _exclude_dropped_docs(docs, group_near_duplicates(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item in ``sf_dir``.

    Rows with no words are kept. Rows that share an id, including null, are kept or dropped together.
    """
    return _exclude_dropped_docs(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three copies each, to round-robin source weights of 1, 2 and 3.

    The null source sorts last. Rows that share an id and a source get the same number of copies.
    """
    return apply_mix(
        docs, plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    )


def shuffle_and_shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and a ``slot`` in random order to every row, including rows with nulls.

    ``copy`` indexes the copies of a document, each of which is placed independently.
    These three columns overwrite any existing columns of the same name.
    """
    return shuffle_into_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("sharding", shuffle_and_shard),
]


def run(
    spark: SparkSession, sf_dir: str, write: Callable[[DataFrame], DataFrame] = stored
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Intermediate results are materialized as Parquet in the shared directory. ``write`` persists
    and returns the final stage's output, after which the intermediate tables are deleted.
    """
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    with scratch_tables(spark, "corpus-pipeline") as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return write(final_stage(spark, docs, sf_dir))


def _exclude_dropped_docs(docs: DataFrame, dropped_docs: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``, prefiltering so that only candidate matches are shuffled."""
    is_candidate = might_contain(dropped_docs, "doc_id")
    candidates = pack_row(docs.filter(is_candidate))
    false_positives = candidates.join(
        dropped_docs.hint("merge"), expr("row.doc_id <=> doc_id"), "anti"
    )
    return docs.filter(~is_candidate).union(unpack_row(false_positives))


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder with documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, lambda df: write_shards(df, arguments.output))


if __name__ == "__main__":
    main()
