"""Reports on warehouses, carriers and the delivery SLA."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.models import lead_time_effects as effects
from tallyworks.operators.fulfilment import backlog, lead_times, scorecards, timeline
from tallyworks.sources.schemas import SHIPMENTS, SHIPMENTS_RAW, WAREHOUSES
from tallyworks.sources.tables import DataSource, read_table, read_tables


def enrich_feed_warehouses(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Enrich each feed row with its warehouse's target and fill in missing cities and regions."""
    return timeline.enrich_feed_warehouses(
        *read_tables(spark, data_dir, SHIPMENTS_RAW, WAREHOUSES)
    )


def shipment_timeline(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Derive dispatch and delivery timestamps from stage durations and compare to stored dates."""
    return timeline.shipment_timeline(read_table(spark, data_dir, SHIPMENTS))


def classify_sla(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Classify each feed row against the seven-day SLA and compare with its reported status."""
    return timeline.classify_sla(read_table(spark, data_dir, SHIPMENTS_RAW))


def operations_kpi_report(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Report on-time, late and failure rates, lead times and shipping cost."""
    return scorecards.operations_kpis(_load_shipment_aggregates(spark, data_dir))


def warehouse_sla(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Report on-time rate, stage times and cost per warehouse, banded against the 90% target."""
    return scorecards.warehouse_sla(_load_shipment_aggregates(spark, data_dir))


def warehouse_backlog(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Report the size and age of each warehouse's daily backlog of undispatched shipments."""
    return backlog.warehouse_backlog(
        *read_tables(spark, data_dir, SHIPMENTS, WAREHOUSES)
    )


def carrier_scorecard(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Report each carrier's on-time rate, failures, speed and cost per on-time delivery."""
    return scorecards.carrier_scorecard(_load_shipment_aggregates(spark, data_dir))


def daily_on_time(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Report the on-time rate per dispatch day, with a 30-day rolling rate."""
    return scorecards.daily_on_time(_load_shipment_aggregates(spark, data_dir))


def weekly_service(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Report weekly on-time rate and stage times against the target.

    Results are broken down by warehouse, carrier and product line.
    """
    return scorecards.weekly_service(_load_shipment_aggregates(spark, data_dir))


def status_mix(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Report the distribution of on-time, late and failed shipments per product line."""
    return scorecards.status_mix(_load_shipment_aggregates(spark, data_dir))


def on_time_excluding(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compute the overall on-time rate with each warehouse excluded in turn."""
    return scorecards.on_time_excluding(_load_shipment_aggregates(spark, data_dir))


def failure_hotspots(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Identify the warehouse and carrier pairs where failed deliveries are concentrated."""
    return scorecards.failure_hotspots(_load_shipment_aggregates(spark, data_dir))


def carrier_switch_savings(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Estimate the failure and cost impact of moving each carrier's volume to the preferred one."""
    return scorecards.carrier_switch_savings(_load_shipment_aggregates(spark, data_dir))


def bottleneck_stages(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compare processing and transit durations by mean, spread and upper tail."""
    return lead_times.bottleneck_stages(read_table(spark, data_dir, SHIPMENTS))


def approx_lead_time_percentiles(
    spark: SparkSession, data_dir: DataSource
) -> DataFrame:
    """Estimate the median and tail percentiles of each stage per warehouse and carrier."""
    return lead_times.approx_lead_time_percentiles(
        read_table(spark, data_dir, SHIPMENTS)
    )


def lead_time_variability(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Report lead times and their variability per region."""
    return lead_times.lead_time_variability(read_table(spark, data_dir, SHIPMENTS))


def late_cause_by_warehouse(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Attribute each warehouse's late shipments to processing or transit delays."""
    return lead_times.late_cause_by_warehouse(
        *read_tables(spark, data_dir, SHIPMENTS, WAREHOUSES)
    )


def lead_time_effects(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Estimate the effects of warehouse, carrier and product line on lead time."""
    return effects.lead_time_effects(read_table(spark, data_dir, SHIPMENTS))


def _load_shipment_aggregates(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    return scorecards.with_outcome_counts(read_table(spark, data_dir, SHIPMENTS))
