"""Validate and clean the warehouse feed, and merge it into the curated shipments."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
)

from tallyworks.operators.keys import (
    UNCHANGED,
    flag_duplicates,
    overlay,
    with_merge_outcome,
)
from tallyworks.operators.quality import checks, cleaning
from tallyworks.operators.quality.cleaning import KEPT
from tallyworks.operators.quality.constraints import (
    CHECK,
    NOT_NULL,
    first_violated_constraint,
)
from tallyworks.operators.quality.rules import FEED_KEY, FEED_SEQUENCE
from tallyworks.operators.reshape import union_by_name
from tallyworks.sinks.keyed_table import KeyedTable
from tallyworks.sinks.releases import (
    Release,
    get_latest_release,
    get_latest_release_number,
    publish,
)
from tallyworks.sources.schemas import SHIPMENTS, SHIPMENTS_RAW
from tallyworks.sources.tables import DataSource, read_validated_tables
from tallyworks.workspace import cached, generate_scratch_path


def dq_check_suite(
    spark: SparkSession, data_dir: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Run all data quality checks on the feed, then publish and return the ``metrics`` table."""
    (feed,) = read_validated_tables(spark, data_dir, SHIPMENTS_RAW)
    with publish(
        spark, output_dir or generate_scratch_path(spark, "dq-check-suite")
    ) as release:
        release.write(
            "metrics",
            checks.dq_check_suite(checks.count_violations_and_duplicates(feed)),
        )
    return release.read("metrics")


def daily_dq_alerts(
    spark: SparkSession, data_dir: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Publish a data quality ``scorecard`` by ship date, with ``alerts`` for low-scoring dates.

    New scores are upserted by ship date, so other dates from previous runs are retained.
    Returns the scorecard.
    """
    (feed,) = read_validated_tables(spark, data_dir, SHIPMENTS_RAW)
    output_dir = output_dir or generate_scratch_path(spark, "daily-dq-alerts")
    scores = checks.daily_dq_alerts(feed)
    if get_latest_release_number(spark, output_dir):
        scores = overlay(
            get_latest_release(spark, output_dir).read("scorecard"),
            scores,
            ["ship_day"],
        )
    with publish(spark, output_dir) as release:
        scorecard = release.write("scorecard", scores)
        release.write("alerts", scorecard.filter("alert").drop("alert"))
    return scorecard


def curate_shipments(
    spark: SparkSession, data_dir: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Split the feed into ``cleaned`` and ``quarantine``, with a ``summary`` of dropped rows.

    Returns the cleaning outcome of every row.
    """
    (feed,) = read_validated_tables(spark, data_dir, SHIPMENTS_RAW)
    summary_cols = cleaning.summary_columns(
        count("*"), count_if(col("outcome") == KEPT)
    )
    with (
        publish(
            spark, output_dir or generate_scratch_path(spark, "curate-shipments")
        ) as release,
        cached(cleaning.with_cleaning_outcome(feed)) as classified_df,
    ):
        release.write_all(
            {
                **cleaning.split_by_outcome(classified_df),
                "summary": classified_df.agg(*summary_cols),
            }
        )
    combined_df = union_by_name([release.read("cleaned"), release.read("quarantine")])
    return combined_df.select(FEED_SEQUENCE, FEED_KEY, "outcome").fillna(
        {"outcome": KEPT}
    )


def merge_shipment_feed(
    spark: SparkSession, data_dir: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the target shipment table, initialized from the curated shipments.

    A row is valid if it passes cleaning and the curated table's not-null and status constraints;
    invalid rows go to the release's ``quarantine``. Only new and changed shipments are written,
    so the merge is idempotent. Returns the target table, whose ``outcome`` column records the
    merge action for each shipment.

    The output directory also tracks the first ``ingest_seq`` of every id, including rejected ones.
    Any other row for that id in a later run is a duplicate, so merging a feed incrementally in
    arrival order produces the same table as merging it in a single batch.
    """
    shipments, feed = read_validated_tables(spark, data_dir, SHIPMENTS, SHIPMENTS_RAW)
    output_dir = output_dir or generate_scratch_path(spark, "merge-shipment-feed")
    return merge_feed_batches(shipments, [feed], output_dir)


def merge_feed_batches(
    shipments: DataFrame, batches: Iterable[DataFrame], output_dir: str
) -> DataFrame:
    """Merge each feed batch in order. See ``merge_shipment_feed`` for the merge semantics."""
    spark = shipments.sparkSession
    table = KeyedTable(spark, output_dir, SHIPMENTS.key, SHIPMENTS.name)
    arrivals = KeyedTable(spark, output_dir, SHIPMENTS.key, "arrivals")
    if not table.exists():
        with publish(spark, output_dir) as release:
            table.upsert(release, shipments.withColumn("outcome", lit(UNCHANGED)))
    for batch in batches:
        with publish(spark, output_dir) as release:
            _merge_feed(batch, table, arrivals, release)
    return table.read()


def _merge_feed(
    feed: DataFrame, table: KeyedTable, arrivals: KeyedTable, release: Release
) -> None:
    first_arrivals = feed.groupBy(FEED_KEY).agg(
        F.min(FEED_SEQUENCE).alias("first_arrival")
    )
    if arrivals.exists():
        previous_arrivals = arrivals.read().toDF("seen", "seen_as")
        is_duplicate = equal_null(FEED_KEY, "seen") & expr("first_arrival != seen_as")
        first_arrivals = first_arrivals.join(
            previous_arrivals, is_duplicate, "left_anti"
        )
    flagged_df = flag_duplicates(
        feed, arrivals.upsert(release, first_arrivals), FEED_SEQUENCE
    )

    cleaning_reason = nullif(cleaning.cleaning_outcome(), lit(KEPT))
    reject_reason = coalesce(
        cleaning_reason, first_violated_constraint(SHIPMENTS, [NOT_NULL, CHECK])
    )
    with cached(
        flagged_df.withColumn("reason", reject_reason).drop("is_repeat")
    ) as classified_df:
        valid_df = cleaning.truncate_shipment_dates(
            classified_df.filter(isnull("reason"))
        )
        existing_df = table.read().drop("outcome").join(valid_df, FEED_KEY, "left_semi")
        outcomes_df = with_merge_outcome(
            valid_df.select(SHIPMENTS.columns), existing_df, FEED_KEY
        )
        release.write("quarantine", classified_df.filter(isnotnull("reason")))
        table.upsert(release, outcomes_df.filter(col("outcome") != UNCHANGED))
