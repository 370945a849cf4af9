"""Data quality reports for the input tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.quality import checks, cleaning, constraints, profile
from tallyworks.operators.reshape import union_by_name
from tallyworks.session import run_in_parallel
from tallyworks.sources import schemas
from tallyworks.sources.schemas import SHIPMENTS, SHIPMENTS_RAW
from tallyworks.sources.tables import (
    DataSource,
    read_with_stored_schema,
    read_table,
    read_tables,
)


def table_profile(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Profile the size and date range of each of the nine input tables."""
    specs = (
        *schemas.SHOP_TABLES,
        *schemas.SUBSCRIPTION_TABLES,
        *schemas.FULFILMENT_TABLES,
    )
    tables = run_in_parallel(
        spark, lambda spec: read_with_stored_schema(spark, data_dir, spec), specs
    )
    return profile.table_profile(zip(specs, tables))


def star_integrity(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Check sales tables for unknown customers and products, duplicate orders and invalid values."""
    return profile.star_integrity(
        *read_tables(spark, data_dir, *schemas.SALES_STAR_TABLES)
    )


def constraint_violations(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Report key violations in the fact tables and feed violations of the curated constraints."""
    specs = (*schemas.SHOP_TABLES, *schemas.SUBSCRIPTION_TABLES, SHIPMENTS_RAW)
    tables = {spec.name: read_table(spark, data_dir, spec) for spec in specs}
    key_constraints = (constraints.PRIMARY_KEY, constraints.FOREIGN_KEY)
    constraint_checks = [
        (schemas.SHOP_ORDERS, key_constraints),
        (schemas.ORDER_ITEMS, key_constraints),
        (schemas.DAILY_FUNNEL, key_constraints),
        (schemas.PAYMENTS, key_constraints),
        (replace(SHIPMENTS, name=SHIPMENTS_RAW.name), constraints.KINDS),
    ]
    return union_by_name(
        constraints.constraint_violations(tables[spec.name], spec, tables, kinds)
        for spec, kinds in constraint_checks
    )


def dq_completeness(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Report the feed's null dates and cities, and the share of rows missing a critical field."""
    return checks.dq_check(_load_rule_violations(spark, data_dir), "completeness")


def dq_uniqueness(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Count the feed's duplicate shipment IDs and their rows after the first occurrence."""
    return checks.dq_check(_load_rule_counts(spark, data_dir), "uniqueness")


def dq_validity(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Count feed rows with delivery before the order date, negative cost or outlier lead time."""
    return checks.dq_check(_load_rule_violations(spark, data_dir), "validity")


def dq_accepted_values(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Count feed rows whose carrier is not a contracted carrier."""
    return checks.dq_check(
        _load_rule_violations(spark, data_dir), "referential_integrity"
    )


def dq_scorecard(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Return one row of feed quality metrics, with an overall score for alerting."""
    return checks.dq_scorecard(_load_rule_counts(spark, data_dir))


def dq_rule_breakdown(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Count the feed rows that violate each of the seven data quality rules."""
    return checks.dq_rule_breakdown(_load_rule_counts(spark, data_dir))


def dq_fix_impact(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Estimate how fixing each defect upstream would affect the quality score and retained rows."""
    return cleaning.dq_fix_impact(read_table(spark, data_dir, SHIPMENTS_RAW))


def dq_freshness(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Measure how much of the feed arrives more than a day after dispatch."""
    return checks.dq_freshness(read_table(spark, data_dir, SHIPMENTS_RAW))


def clean_shipments(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Return the feed rows retained by cleaning, with their values unchanged."""
    return cleaning.clean_shipments(read_table(spark, data_dir, SHIPMENTS_RAW))


def cleaning_summary(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Report how many feed rows cleaning would retain and the share it would drop."""
    return cleaning.cleaning_summary(read_table(spark, data_dir, SHIPMENTS_RAW))


def feed_reconciliation(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Return all differences between the cleaned feed and the curated shipments."""
    return cleaning.feed_reconciliation(
        *read_tables(spark, data_dir, SHIPMENTS_RAW, SHIPMENTS)
    )


def _load_rule_violations(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    return checks.rule_hits(read_table(spark, data_dir, SHIPMENTS_RAW))


def _load_rule_counts(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    return checks.count_violations_and_duplicates(
        read_table(spark, data_dir, SHIPMENTS_RAW)
    )
