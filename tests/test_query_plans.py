"""Check the physical plan properties that the reports need to scale on a cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyworks.catalog import REPORTS
from tallyworks.operators.quality.constraints import validate_rows
from tallyworks.operators.retention import billing
from tallyworks.operators.sales import facts
from tallyworks.plans import quality, sales
from tallyworks.session import run_in_parallel
from tallyworks.sources.schemas import (
    SALES_STAR_TABLES,
    SHOP_ORDERS,
    SUBSCRIPTION_TABLES,
)
from tallyworks.sources.tables import read_tables
from tests.support import day, settings

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def get_executed_plan(df: DataFrame) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def test_reports_avoid_cartesian_joins_and_python_udfs(spark, awkward_dir):
    plans = run_in_parallel(
        spark,
        lambda report: get_executed_plan(report(spark, awkward_dir)),
        REPORTS.values(),
    )
    forbidden_nodes = re.compile(
        "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow"
    )
    assert [
        name for name, plan in zip(REPORTS, plans) if forbidden_nodes.search(plan)
    ] == []


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_executed_plan(sales.monthly_revenue(spark, data_dir))
    assert "Not(EqualTo(status,Cancelled))" in plan
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "order_id:string,order_date:date,status:string",
        "order_id:string,gross_revenue:decimal(12,2),gross_profit:decimal(12,2)",
    }


def test_order_totals_join_orders_without_extra_shuffle(spark, data_dir):
    plan = get_executed_plan(sales.monthly_revenue(spark, data_dir))
    assert "Broadcast" not in plan
    assert plan.count("Exchange hashpartitioning(order_id") == 2


def test_report_filters_are_pushed_down_to_scan(spark, data_dir):
    filtered_source = sales.filter_data_source(
        spark, data_dir, start=day("2025-01-01"), channels=["Phone App"]
    )
    plan = get_executed_plan(sales.top_products(spark, filtered_source))
    assert re.search(
        r"DataFilters: \[[^\n]*order_date#\d+ >= 2025-01-01[^\n]*Phone App", plan
    )


def test_sales_dashboard_scans_and_joins_order_items_once(spark, data_dir):
    plan = get_executed_plan(
        facts.compute_fact_totals(*read_tables(spark, data_dir, *SALES_STAR_TABLES))
    )
    assert plan.count("order_items.parquet") == plan.count("SortMergeJoin") == 1


def test_shipments_are_partially_deduplicated_before_shuffle(spark, data_dir):
    _, before_shuffle = get_executed_plan(
        quality.clean_shipments(spark, data_dir)
    ).split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


class TestHotKeysAreSplit:
    """Row-preserving joins must have a plan shape that lets AQE split skewed partitions."""

    @pytest.fixture(autouse=True)
    def as_if_large(self, spark):
        skew_settings = {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            # AQE splits a skewed partition by map output, so multiple map tasks are required.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with settings(spark, NO_BROADCAST_SETTINGS | skew_settings):
            yield

    @staticmethod
    def with_hot(df: DataFrame, key: str) -> DataFrame:
        is_hot = col(df.columns[0]) % 2 == 0
        skewed_key = when(is_hot, df.first()[key]).otherwise(col(key))
        return df.withColumn(key, skewed_key).repartition(4)

    @staticmethod
    def assert_splits(df: DataFrame, key: str) -> None:
        df.collect()
        assert f"SortMergeJoin(skew=true) [{key}#" in get_executed_plan(df)

    @pytest.mark.parametrize("key", ["order_id", "product_id"])
    def test_sales_fact(self, spark, data_dir, key):
        items, *other_tables = read_tables(spark, data_dir, *SALES_STAR_TABLES)
        self.assert_splits(
            facts.sales_fact(self.with_hot(items, key), *other_tables), key
        )

    def test_orders_skewed_by_customer(self, spark, data_dir):
        items, orders, products, customers = read_tables(
            spark, data_dir, *SALES_STAR_TABLES
        )
        orders = orders.select(F.hash("order_id").alias("serial"), "*")
        orders = self.with_hot(orders.dropna(), "customer_id").drop("serial")
        self.assert_splits(
            facts.sales_fact(items, orders, products, customers), "customer_id"
        )
        validated = validate_rows(orders, SHOP_ORDERS, {"shop_customers": customers})
        self.assert_splits(validated, "customer_id")

    def test_product_totals(self, spark, data_dir):
        items, orders, products, _ = read_tables(spark, data_dir, *SALES_STAR_TABLES)
        order_lines = facts.get_net_order_lines(
            self.with_hot(items, "order_id"), orders
        )
        self.assert_splits(
            facts.aggregate_by_product(order_lines, products), "order_id"
        )

    def test_enriched_payments(self, spark, data_dir):
        payments, subscribers = read_tables(spark, data_dir, *SUBSCRIPTION_TABLES)
        enriched = billing.enrich_transactions(
            self.with_hot(payments, "customer_id"), subscribers
        )
        self.assert_splits(enriched, "customer_id")
