"""Reports on the subscription service. ``operators.retention.billing`` defines a *payer*."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyworks.models import rfm_clusters as clustering
from tallyworks.operators.retention import (
    billing,
    churn,
    cohorts,
    revenue,
    segments,
    value,
)
from tallyworks.sources.schemas import ACQUISITION_SPEND, PAYMENTS, SUBSCRIBERS
from tallyworks.sources.tables import DataSource, read_table, read_tables
from tallyworks.workspace import checkpoint


def enrich_transactions(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Enrich each payment with its month and the subscriber's cohort, channel and plan."""
    return billing.enrich_transactions(
        *read_tables(spark, data_dir, PAYMENTS, SUBSCRIBERS)
    )


def monthly_activity(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Return the months in which each payer made a payment."""
    return billing.monthly_activity(read_table(spark, data_dir, PAYMENTS))


def billing_schedule(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Return the monthly charges due over each subscription's lifetime."""
    return billing.billing_schedule(
        *read_tables(spark, data_dir, PAYMENTS, SUBSCRIBERS)
    )


def subscription_headline(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Report customers, revenue, mean and median lifetime value, and the latest month's billing."""
    payments, subscribers = read_tables(spark, data_dir, PAYMENTS, SUBSCRIBERS)
    payers = billing.filter_to_subscribers(
        billing.aggregate_by_payer(payments), subscribers
    )
    return value.subscription_headline(
        payments, subscribers, checkpoint(payers.drop("months"))
    )


def cohort_retention(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compute the share of each signup cohort that pays in each month after signup."""
    return cohorts.cohort_retention(_load_cohort_counts(spark, data_dir))


def cohort_matrix(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Build the retention matrix for the latest 18 cohorts over their first 13 months."""
    return cohorts.cohort_matrix(_load_cohort_counts(spark, data_dir))


def retention_curve(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compute average retention across cohorts for the first 18 months after signup."""
    return cohorts.retention_curve(_load_cohort_counts(spark, data_dir))


def monthly_churn(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compute churn as the payers in one calendar month who did not pay in the next."""
    return churn.monthly_churn(_load_payer_flows(spark, data_dir))


def monthly_churn_observed(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compute churn between consecutive billed months, excluding gaps and the open month."""
    return churn.monthly_churn_observed(_load_payer_flows(spark, data_dir))


def trailing_churn(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compute mean churn over the last 12 billed months."""
    return churn.trailing_churn(monthly_churn_observed(spark, data_dir))


def expected_lifetime(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Estimate customer lifetime in months from trailing 12-month mean churn."""
    return churn.expected_lifetime(monthly_churn_observed(spark, data_dir))


def churn_reduction_value(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Estimate the customer lifetime gained by reducing churn by 0.5, 1 or 2 percentage points."""
    return churn.churn_reduction_value(monthly_churn_observed(spark, data_dir))


def new_vs_returning(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Count first-time and returning payers per month."""
    return churn.new_vs_returning(_load_payer_flows(spark, data_dir))


def mrr_trend(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Report monthly recurring revenue (MRR) and payer counts."""
    return revenue.mrr_trend(read_table(spark, data_dir, PAYMENTS))


def mrr_movements(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Break down each month's MRR change by movement type."""
    return revenue.mrr_movements(read_table(spark, data_dir, PAYMENTS))


def plan_migrations(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Report how often payers keep their plan, switch plans or churn from month to month."""
    return revenue.plan_migrations(read_table(spark, data_dir, PAYMENTS))


def customer_summary(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Report each paying subscriber's first and last payment, revenue, lifespan and status."""
    payments, subscribers = read_tables(spark, data_dir, PAYMENTS, SUBSCRIBERS)
    as_of = billing.latest_payment_date(payments)
    return value.customer_summary(
        billing.aggregate_by_payer(payments), subscribers, as_of
    )


def ltv_by_channel(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compare lifetime value per acquisition channel with the overall mean and the top channel."""
    return value.ltv_by_channel(*_load_payers_and_subscribers(spark, data_dir))


def ltv_by_plan(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compare lifetime value per plan with the overall mean and the top plan."""
    return value.ltv_by_plan(*_load_payers_and_subscribers(spark, data_dir))


def ltv_by_country(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compare lifetime value per country with the overall mean and the top country."""
    return value.compute_ltv_index(
        *_load_payers_and_subscribers(spark, data_dir), by="country"
    )


def plan_upsell_value(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compare the value of upgrading a plan's payers with acquiring as many new payers."""
    return value.plan_upsell_value(*_load_payers_and_subscribers(spark, data_dir))


def acquisition_payback(
    spark: SparkSession,
    data_dir: DataSource,
    cost_per_signup: Mapping[str, Decimal] | None = None,
) -> DataFrame:
    """Report lifetime value, acquisition cost and payback period per channel and cohort.

    Costs come from the ``acquisition_spend`` table. If it is unavailable, pass ``cost_per_signup``
    for each channel. Omitted channels have no cost and therefore no payback period.
    """
    payments, subscribers = read_tables(spark, data_dir, PAYMENTS, SUBSCRIBERS)
    if cost_per_signup:
        spend = value.estimate_acquisition_spend(subscribers, cost_per_signup)
    else:
        spend = read_table(spark, data_dir, ACQUISITION_SPEND)
    return value.acquisition_payback(payments, subscribers, spend)


def rfm_metrics(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compute each payer's recency, frequency and monetary value (RFM)."""
    payments = read_table(spark, data_dir, PAYMENTS)
    as_of = billing.latest_payment_date(payments)
    return segments.rfm_metrics(billing.aggregate_by_payer(payments), as_of)


def rfm_segments_ntile(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Report the sizes of five RFM segments, scored using three equal-sized buckets per metric."""
    return segments.compute_segment_sizes(
        segments.score_by_thirds(rfm_metrics(spark, data_dir))
    )


def rfm_segments_quantile(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Return each payer's RFM metrics, tertile scores and segment."""
    return segments.score_by_quantiles(rfm_metrics(spark, data_dir))


def approx_rfm_edges(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Estimate the tertile boundaries and median of each RFM metric."""
    return segments.estimate_rfm_quantiles(rfm_metrics(spark, data_dir))


def rfm_clusters(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Group payers into five clusters by their RFM metrics."""
    return clustering.rfm_clusters(rfm_metrics(spark, data_dir))


def at_risk_save_list(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Rank previously frequent payers who are now inactive, highest value first."""
    return segments.at_risk_save_list(*_load_payers_and_subscribers(spark, data_dir))


def _load_payers_and_subscribers(
    spark: SparkSession, data_dir: DataSource
) -> tuple[DataFrame, DataFrame]:
    payments, subscribers = read_tables(spark, data_dir, PAYMENTS, SUBSCRIBERS)
    return billing.aggregate_by_payer(payments), subscribers


def _load_cohort_counts(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    return cohorts.compute_cohort_counts(*_load_payers_and_subscribers(spark, data_dir))


def _load_payer_flows(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    return churn.compute_payer_flows(
        billing.aggregate_by_payer(read_table(spark, data_dir, PAYMENTS))
    )
