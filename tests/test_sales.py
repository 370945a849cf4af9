"""Sales operator tests on small inputs with hand-computed expected results."""

import pytest

from tallyworks.operators.sales import baskets, customers, facts, kpis, trends
from tallyworks.sources.schemas import (
    DAILY_FUNNEL,
    ORDER_ITEMS,
    SHOP_CUSTOMERS,
    SHOP_ORDERS,
    SHOP_PRODUCTS,
)
from tallyworks.sources.tables import read_tables
from tests.support import day, make_df, values


def make_single_line_orders(spark, columns, *rows):
    """Build ``(items, orders)`` from rows that hold the order's ``columns`` followed by its revenue."""
    keyed_rows = [(f"O{i}", *row) for i, row in enumerate(rows)]
    items = make_df(
        spark,
        ORDER_ITEMS,
        "order_id gross_revenue",
        *((r[0], r[-1]) for r in keyed_rows),
    )
    return items, make_df(
        spark, SHOP_ORDERS, f"order_id {columns}", *(r[:-1] for r in keyed_rows)
    )


def test_revenue_includes_returned_and_excludes_cancelled_orders(spark):
    rows = [
        ("Completed", 100),
        ("Completed", 200),
        ("Returned", 600),
        ("Cancelled", 50),
    ]
    items, orders = make_single_line_orders(spark, "status", *rows)
    orders = orders.union(orders.filter("status = 'Returned'"))
    assert values(kpis.revenue_margin(items, orders), "net_revenue") == [900]
    assert values(kpis.average_order_value(items, orders)) == [150]
    assert values(kpis.average_order_value(items, orders, basis="net")) == [300]
    assert values(kpis.return_rate(orders)) == [25]


def test_active_window_includes_start_date_and_ends_at_latest_order_of_any_status(
    spark,
):
    orders = make_df(
        spark,
        SHOP_ORDERS,
        "customer_id order_date status",
        ("A", "2024-10-02", "Completed"),
        ("B", "2024-10-01", "Completed"),
        ("C", "2024-12-31", "Cancelled"),
    )
    assert values(kpis.active_customers(orders)) == [1]


def test_mom_growth_skips_empty_months_and_yoy_matches_calendar_month(spark):
    sales = make_single_line_orders(
        spark,
        "order_date",
        ("2024-01-05", 100),
        ("2024-03-05", 150),
        ("2025-03-31", 120),
    )
    monthly = trends.monthly_revenue(*sales)
    yearly = trends.yoy_growth(*sales)
    assert [row.mom_growth_pct for row in monthly.collect()] == [None, 50, -20]
    assert [row.yoy_growth_pct for row in yearly.collect()] == [None, None, -20]


def test_trading_day_window_looks_back_further_than_calendar_window(spark):
    sales = make_single_line_orders(
        spark, "order_date", ("2024-01-01", 10), ("2024-06-01", 20)
    )
    assert values(trends.trailing_revenue(*sales))[-1] == (
        day("2024-06-01"),
        20,
        30,
        20,
    )


@pytest.mark.parametrize(
    "revenues, share", [([50, 20, 15, 10, 5], 50), ([50, 20, 15, 10], 0)]
)
def test_top_quintile_size_is_rounded_down(spark, revenues, share):
    buyers = spark.createDataFrame(enumerate(revenues), "customer_id int, revenue int")
    assert values(customers.compute_pareto_share(buyers, [20]), "share_pct") == [share]


@pytest.mark.parametrize("revenue, alert", [("119.99", True), ("120", False)])
def test_low_growth_alert_fires_only_in_week_of_november_1(spark, revenue, alert):
    sales = make_single_line_orders(
        spark,
        "order_date",
        ("2023-10-30", 100),
        ("2023-11-06", 100),
        ("2024-11-03", revenue),
        ("2024-11-04", 1),
    )
    review = kpis.weekly_trading_review(*sales, make_df(spark, DAILY_FUNNEL, "channel"))
    assert [row[1] for row in values(review, "week_start alert")] == [
        False,
        False,
        alert,
        False,
    ]


@pytest.mark.parametrize(
    "filters, revenue",
    [
        ({}, 15),
        ({"start": day("2024-02-01"), "end": day("2024-03-01")}, 6),
        ({"channels": ["app"]}, 12),
        ({"regions": ["North"]}, 5),
        ({"regions": [facts.UNKNOWN_REGION], "channels": ["app"]}, 8),
    ],
)
def test_filters_apply_consistently_to_kpis_and_cube(spark, filters, revenue):
    items, orders = make_single_line_orders(
        spark,
        "order_date customer_id channel",
        ("2024-01-31", "N", "web", 1),
        ("2024-02-01", "S", "web", 2),
        ("2024-03-01", "N", "app", 4),
        ("2024-03-02", None, "app", 8),
    )
    customers_df = make_df(
        spark, SHOP_CUSTOMERS, "customer_id region", ("N", "North"), ("S", "South")
    )
    filtered_orders = facts.filter_orders(orders, customers_df, **filters)
    assert values(kpis.revenue_margin(items, filtered_orders), "net_revenue") == [
        revenue
    ]
    cube = kpis.sales_kpi_slices(items, orders, customers_df, **filters)
    assert values(cube, "month region channel net_revenue")[0] == (
        None,
        None,
        None,
        revenue,
    )


def test_pareto_share_and_vip_customers_select_top_decile(spark):
    buyers = spark.range(1, 21).selectExpr(
        "string(id) AS customer_id", "'R' AS region", "'S' AS segment", "id AS revenue"
    )
    assert values(
        customers.compute_pareto_share(buyers), "top_pct top_buyers top_revenue"
    ) == [
        (10, 2, 39),
        (20, 4, 74),
    ]
    vips = values(
        customers.get_vip_customers(buyers),
        "revenue_rank customer_id cumulative_share_pct",
    )
    assert vips == [(1, "20", 2000 / 210), (2, "19", 3900 / 210)]


@pytest.mark.parametrize("products_per_task", [1, 256])
def test_product_affinity_computes_pair_metrics(
    spark, worked_dir, monkeypatch, products_per_task
):
    monkeypatch.setattr(baskets, "PRODUCTS_PER_TASK", products_per_task)
    tables = read_tables(spark, worked_dir, ORDER_ITEMS, SHOP_ORDERS, SHOP_PRODUCTS)
    assert values(baskets.compute_product_affinity(*tables, min_baskets=1)) == [
        ("P1", "P2", 4, 2, 2, 0.5, 1, 1.25),
        ("P1", "P3", 4, 2, 1, 0.25, 0.5, 0.625),
    ]
