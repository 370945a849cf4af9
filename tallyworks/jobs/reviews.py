"""Periodic review jobs that ingest new data into stored tables and then report on those tables.

Each run writes a single release, so its tables and reports are consistent and published atomically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, when

from tallyworks.jobs import dashboards
from tallyworks.jobs.feed import merge_feed_batches
from tallyworks.jobs.loads import export_and_load
from tallyworks.jobs.orders import upsert_orders
from tallyworks.operators.fulfilment import scorecards
from tallyworks.operators.quality.rules import FEED_SEQUENCE
from tallyworks.operators.reshape import split_by_range, union_by_name
from tallyworks.operators.retention import (
    billing,
    churn,
    cohorts,
    revenue,
    segments,
    value,
)
from tallyworks.operators.sales import kpis
from tallyworks.sinks.releases import publish
from tallyworks.sources.schemas import (
    FULFILMENT_TABLES,
    SHOP_TABLES,
    SUBSCRIPTION_TABLES,
)
from tallyworks.sources.tables import DataSource, read_validated_tables
from tallyworks.workspace import cached, generate_scratch_path


def weekly_operations_review(
    spark: SparkSession,
    data_dir: DataSource,
    output_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Merge the feed into the shipments and publish weekly on-time performance and the dashboard.

    Returns ``review``. The release also contains the panels under ``dashboard`` and the merge
    output under ``merged``, including each batch's quarantine.
    """
    shipments, feed = read_validated_tables(spark, data_dir, *FULFILMENT_TABLES)
    with publish(
        spark, output_dir or generate_scratch_path(spark, "weekly-operations-review")
    ) as release:
        feed_batches = split_by_range(feed, FEED_SEQUENCE, batches)
        merged_shipments = merge_feed_batches(
            shipments, feed_batches, release.path("merged")
        )
        with cached(
            scorecards.aggregate_by_lane(merged_shipments, "ship_date")
        ) as lane_totals:
            review = release.write("review", scorecards.weekly_service(lane_totals))
            dashboards.write_service_panels(
                release.part("dashboard"), lane_totals, lane_totals, feed
            )
    return review


def sales_restatement(
    spark: SparkSession, data_dir: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Upsert the order exports, republish the sales dashboard and report the changes by month.

    Returns ``restatement``. The release also contains the panels under ``dashboard`` and the merge
    output under ``merged``, including its quarantine.
    """
    items, original_orders, *other_tables = read_validated_tables(
        spark, data_dir, *SHOP_TABLES
    )
    with publish(
        spark, output_dir or generate_scratch_path(spark, "sales-restatement")
    ) as release:
        updated_orders = upsert_orders(spark, data_dir, release.path("merged")).select(
            original_orders.columns
        )
        restatement = release.write(
            "restatement",
            kpis.compute_restatement(items, original_orders, updated_orders),
        )
        dashboards.SALES.write_panels(
            release.part("dashboard"), items, updated_orders, *other_tables
        )
    return restatement


def subscription_month_close(
    spark: SparkSession, data_dir: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Load and clean the subscription exports, and reconcile monthly revenue with billed amounts.

    Returns ``close``. The release also contains the loaded tables, ``cleaned_payments``,
    ``set_aside`` (all excluded payments with their ``reason``) and the retention reports under
    ``reports``.
    """
    with publish(
        spark, output_dir or generate_scratch_path(spark, "subscription-month-close")
    ) as release:
        tables = export_and_load(release, data_dir, SUBSCRIPTION_TABLES).tables
        payments = tables["payments"]
        subscribers = tables["subscribers"]
        cleaned_payments = release.write(
            "cleaned_payments", billing.clean_transactions(payments, subscribers)
        )

        reason = when(isnull("customer_id"), "no_customer").otherwise(revenue.DUPLICATE)
        dropped_payments = payments.join(
            cleaned_payments, "transaction_id", "left_anti"
        ).withColumn("reason", reason)
        rejected_payments = release.read("rejected/payments").select(
            dropped_payments.columns
        )
        excluded_payments = release.write(
            "set_aside", union_by_name([rejected_payments, dropped_payments])
        )

        with cached(billing.aggregate_by_payer(cleaned_payments)) as payers:
            as_of = payers.agg(F.max("last_tx")).scalar()
            cohort_counts = cohorts.compute_cohort_counts(payers, subscribers)
            rfm = segments.rfm_metrics(payers, as_of)
            release.write_all(
                {
                    "close": revenue.compute_month_close(
                        cleaned_payments,
                        excluded_payments,
                        churn.compute_payer_flows(payers),
                    ),
                    "reports/cohort_retention": cohorts.cohort_retention(cohort_counts),
                    "reports/customer_summary": value.customer_summary(
                        payers, subscribers, as_of
                    ),
                    "reports/ltv_by_channel": value.ltv_by_channel(payers, subscribers),
                    "reports/rfm_segments_ntile": lambda: segments.compute_segment_sizes(
                        segments.score_by_thirds(rfm)
                    ),
                }
            )
    return release.read("close")
