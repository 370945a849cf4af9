"""Jobs must not load a table that scales with the input into a single process's memory."""

import re

import pytest
from pyspark.sql.functions import col

from tallyworks.jobs import packs, refresh, reviews
from tallyworks.operators.sales import breakdowns
from tallyworks.sinks.releases import Release
from tallyworks.sources.schemas import ORDER_FILES
from tests.support import records, write_test_tables, values
from tests.test_query_plans import get_executed_plan


@pytest.fixture
def broadcast_keys(monkeypatch) -> set[str]:
    """Capture the broadcast join keys from the plan of every table that a test publishes."""
    keys, original_write = set(), Release.write

    def capture_keys_and_write(release, table, df, *args):
        keys.update(
            re.findall(
                r"BroadcastHashJoin \[(?:coalesce\()?(\w+)#", get_executed_plan(df)
            )
        )
        return original_write(release, table, df, *args)

    monkeypatch.setattr(Release, "write", capture_keys_and_write)
    return keys


def test_dashboards_do_not_broadcast_customers_or_subscribers(
    spark, awkward_dir, broadcast_keys
):
    refresh.refresh_all_dashboards(spark, awkward_dir)
    assert broadcast_keys == {"product_id", "cohort_month"}


def test_report_packs_broadcast_only_products(spark, awkward_dir, broadcast_keys):
    packs.sales_report_packs(
        spark, awkward_dir, selections={"north": {"regions": ["North Arc"]}}
    )
    assert broadcast_keys == {"product_id"}


@pytest.mark.parametrize(
    ("new_orders", "expected"),
    [(3, {"product_id", "order_id"}), (100_001, {"product_id"})],
)
def test_restatement_broadcasts_changed_orders_only_below_threshold(
    spark, awkward_dir, tmp_path, broadcast_keys, new_orders, expected
):
    # Synthetic order export.
    lines = [f"new-{i},2031-01-05,,Kiosk,Completed" for i in range(new_orders)]
    content = "\n".join(["order_id,order_date,customer_id,channel,status", *lines])
    files = records(
        "file_id file_name received_at content", (1, "a.csv", "2031-01-06", content)
    )
    result = reviews.sales_restatement(
        spark, [write_test_tables(tmp_path, {ORDER_FILES: files}), awkward_dir]
    )
    kiosk_df = result.filter(col("channel") == "Kiosk")
    assert values(kiosk_df, "orders_before orders_after") == [(0, new_orders)]
    assert broadcast_keys == expected


@pytest.mark.parametrize("lines", [200_000_000, 1_000_000_000])
def test_return_rate_shuffle_partitions_scale_with_line_count(spark, lines):
    items = spark.range(lines).selectExpr(
        "id DIV 3 AS order_id", "id % 5 AS product_id"
    )
    orders = spark.range(lines // 3).selectExpr(
        "id AS order_id", "DATE '2025-01-01' AS order_date", "'Returned' AS status"
    )
    products = spark.range(5).selectExpr(
        "id AS product_id", "string(id % 2) AS category"
    )
    plan = get_executed_plan(
        breakdowns.compute_return_rate_by(items, orders, products, category="category")
    )
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(order_id#.*, (\d+)\)", plan
    )
    assert lines / min(map(int, partition_counts)) <= 500_000
