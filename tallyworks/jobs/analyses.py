"""The three end-to-end analyses. Each publishes its tables and returns one ``headline`` row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyworks.operators.fulfilment import lead_times, scorecards
from tallyworks.operators.quality import checks, cleaning, profile, rules
from tallyworks.operators.reshape import join_aggregates
from tallyworks.operators.retention import billing, churn, cohorts, segments, value
from tallyworks.operators.sales import (
    breakdowns,
    customers,
    facts,
    funnel,
    kpis,
    trends,
)
from tallyworks.sinks.releases import publish
from tallyworks.sources.schemas import (
    FULFILMENT_TABLES,
    SHOP_TABLES,
    SUBSCRIPTION_TABLES,
)
from tallyworks.sources.tables import DataSource, read_validated_tables
from tallyworks.workspace import all_cached, cached, generate_scratch_path


def sales_analysis_run(
    spark: SparkSession,
    data_dir: DataSource,
    output_dir: str | None = None,
    *,
    by_date: bool = False,
) -> DataFrame:
    """Validate the shop tables, build the sales fact table, and publish the sales reports.

    Failed checks are published in ``integrity`` and don't fail the run. The breakdowns read the
    materialized fact table, so the star schema is joined once and their revenue reconciles with
    ``headline``. ``by_date`` partitions the fact table by order date to allow partition pruning.
    """
    inputs = read_validated_tables(spark, data_dir, *SHOP_TABLES)
    *star_tables, visits = inputs
    _, orders, products, shop_customers = star_tables
    with publish(
        spark, output_dir or generate_scratch_path(spark, "sales-analysis")
    ) as release:
        release.write_all(
            {
                "fact": facts.sales_fact(*star_tables),
                "inputs": profile.table_profile(zip(SHOP_TABLES, inputs)),
                "integrity": profile.star_integrity(*star_tables),
                "funnel": funnel.channel_funnel(visits),
            },
            partition_by={"fact": "order_date"} if by_date else None,
        )
        fact = release.read("fact")
        product_sales = facts.aggregate_by_product_month(fact, products)
        buyer_totals = facts.compute_buyer_totals_from_fact(fact, shop_customers)
        with all_cached(product_sales, buyer_totals):
            summary = kpis.sales_headline(buyer_totals, orders)
            release.write_all(
                {
                    "concentration": lambda: customers.compute_pareto_share(
                        buyer_totals
                    ),
                    "headline": join_aggregates(
                        summary, funnel.compute_overall_conversion(visits)
                    ),
                    "months": trends.compute_monthly_revenue_from_totals(product_sales),
                    "categories": breakdowns.category_performance(product_sales),
                    "top_products": breakdowns.top_product_names(product_sales),
                    "regions": breakdowns.region_share(buyer_totals),
                }
            )
    return release.read("headline")


def retention_analysis_run(
    spark: SparkSession, data_dir: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Report cohorts, churn, lifetime value and segments over the payments of known subscribers.

    Payments with no matching subscriber are counted in ``headline`` and otherwise ignored. All
    tables derive from a single aggregation of the payments by payer.
    """
    payments, subscribers = read_validated_tables(spark, data_dir, *SUBSCRIPTION_TABLES)
    with (
        publish(
            spark, output_dir or generate_scratch_path(spark, "retention-analysis")
        ) as release,
        cached(
            billing.filter_to_subscribers(
                billing.aggregate_by_payer(payments), subscribers
            )
        ) as payers,
    ):
        rfm = segments.rfm_metrics(payers, as_of=payers.agg(F.max("last_tx")).scalar())
        release.write_all(
            {
                "segments": lambda: segments.compute_segment_sizes(
                    segments.score_by_quantiles(rfm)
                ),
                "headline": lambda: value.subscription_headline(
                    payments, subscribers, payers
                ),
                "cohorts": cohorts.compute_cohort_counts(payers, subscribers),
                "churn": churn.monthly_churn_observed(
                    churn.compute_payer_flows(payers)
                ),
                "ltv_by_channel": value.ltv_by_channel(payers, subscribers),
                "ltv_by_plan": value.ltv_by_plan(payers, subscribers),
            }
        )
        cohort_counts = release.read("cohorts")
        release.write_all(
            {
                "cohort_matrix": cohorts.cohort_matrix(cohort_counts),
                "retention_curve": cohorts.retention_curve(cohort_counts),
            }
        )
    return release.read("headline")


def operations_analysis_run(
    spark: SparkSession, data_dir: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Score the raw feed's data quality, clean it, and report on the curated shipments."""
    shipments, feed = read_validated_tables(spark, data_dir, *FULFILMENT_TABLES)
    with (
        publish(
            spark, output_dir or generate_scratch_path(spark, "operations-analysis")
        ) as release,
        cached(scorecards.aggregate_by_lane(shipments)) as lane_totals,
    ):
        release.write_all(
            {
                "cleaned_feed": cleaning.clean_shipments(feed),
                "rule_counts": checks.count_violations_and_duplicates(feed),
                "service": scorecards.operations_kpis(lane_totals),
                "warehouses": scorecards.warehouse_sla(lane_totals),
                "carriers": scorecards.carrier_scorecard(lane_totals),
                "stages": lead_times.bottleneck_stages(shipments, sample=True),
            }
        )
        violation_counts = release.read("rule_counts")
        metrics = join_aggregates(
            checks.dq_score(violation_counts, rules.ANALYSIS_PROFILE),
            release.read("cleaned_feed").agg(count("*").alias("kept")),
            release.read("service"),
        )
        raw_rows_col, *cleaning_cols = cleaning.summary_columns(
            col("rows_total"), col("kept")
        )
        summary = metrics.select(
            raw_rows_col,
            "issues",
            "dq_score_pct",
            *cleaning_cols,
            col("shipments").alias("curated_rows"),
            "on_time_pct",
            "avg_lead_time_days",
        )
        release.write_all(
            {
                "headline": summary,
                "rule_hits": checks.dq_rule_breakdown(violation_counts),
            }
        )
    return release.read("headline")
