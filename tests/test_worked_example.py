"""Check reports and jobs against hand-calculated results for the ``worked_example`` dataset."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from tallyworks.catalog import JOBS, REPORTS
from tallyworks.sinks.releases import get_latest_release
from tests.support import assert_same_rows
from tests.worked_example import APP, NORTH, WEB

JAN, FEB, MAR, APR, MAY, JUN = (f"2024-0{month}-01" for month in range(1, 7))
NOV = "2024-11-01"
DEC = "2024-12-01"
NEXT_OCT = "2025-10-01"
NEXT_NOV = "2025-11-01"
MEAN_CHURN = (0 + 200 / 3 + 50) / 3


class ExpectedRows:
    """Expected rows of a result or published ``table``, optionally limited to ``columns``."""

    def __init__(
        self, *rows, columns: str = "*", where: str = "true", table: str | None = None
    ):
        self.rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        self.columns = columns.split()
        self.where = where
        self.table = table

    def check(self, df) -> None:
        actual = df.filter(self.where).select(self.columns).collect()
        assert_same_rows(
            *([tuple(map(plain, row)) for row in rows] for rows in (actual, self.rows))
        )


def plain(value):
    if isinstance(value, dt.date):
        return str(value)
    return float(value) if isinstance(value, Decimal | int) else value


EXPECTED_SHOP = {
    "sales_fact": ExpectedRows(
        *[(1, "A", "Home"), (2, "A", "Home"), (3, "B", "Sport"), (4, "B", "Home")],
        *[(5, "A", "Sport"), (7, "A", "Home"), (8, "A", "Home")],
        columns="order_item_id customer_id category",
    ),
    "line_economics": ExpectedRows(
        *[
            (7, 20, 12, 8, -4),
            (8, 40, 30, 10, 4),
            (9, 20, 12, 8, -5),
            (11, 0, 0, 0, -7),
        ],
        columns="order_item_id list_revenue list_cost list_profit revenue_gap",
        where="order_item_id > 6",
    ),
    "sales_kpi_report": ExpectedRows((275, 106, 38.55, 53.75, 14.29, 2)),
    "revenue_margin": ExpectedRows((275, 106, 38.55)),
    "average_order_value": ExpectedRows(53.75),
    "return_rate": ExpectedRows(14.29),
    "active_customers": ExpectedRows(2),
    "sales_headline": ExpectedRows((260, 105, 10500 / 260, 7, 4, 2, 65, 100 / 7)),
    "sales_kpi_slices": ExpectedRows(
        *[(None, None, None, 7, 3, 275), (None, None, WEB, 5, 2, 175)],
        *[(None, None, APP, 2, 2, 100), (None, NORTH, None, 5, 2, 200)],
        *[(None, NORTH, WEB, 4, 2, 160), (None, NORTH, APP, 1, 1, 40)],
        *[(None, "South", channel, 1, 1, 60) for channel in (None, APP)],
        *[(None, "(unknown)", channel, 1, 0, 15) for channel in (None, WEB)],
        *[(NOV, None, None, 2, 2, 160), (DEC, None, None, 1, 1, 40)],
        *[(NEXT_OCT, None, None, 1, 1, 0), (NEXT_NOV, None, None, 3, 2, 75)],
        columns="month region channel order_count customer_count net_revenue",
        where="month IS NULL OR region IS NULL AND channel IS NULL",
    ),
    "weekly_trading_review": ExpectedRows(
        ("2024-10-28", WEB, 1, 100, 31, 100, 0, 4, None, False),
        ("2024-10-28", APP, 1, 60, 56.67, None, 100, 0, None, False),
        ("2024-12-09", APP, 1, 40, 60, 40, 0, None, None, False),
        ("2025-10-27", WEB, 3, 75, 22.67, 37.5, 0, 2, -25, True),
        ("2025-11-03", WEB, 1, 0, None, None, 0, None, None, False),
    ),
    "monthly_revenue": ExpectedRows(
        (NOV, 160, 65, None, None),
        (DEC, 40, 24, 160, -75),
        (NEXT_NOV, 75, 17, 40, 87.5),
    ),
    "yoy_growth": ExpectedRows(
        (2024, 11, 160, None, None),
        (2024, 12, 40, None, None),
        (2025, 11, 75, 160, -53.13),
    ),
    "trailing_revenue": ExpectedRows(
        *[(NOV, 100, 100, 100), ("2024-11-02", 60, 160, 160)],
        *[("2024-12-10", 40, 200, 40), (NEXT_NOV, 75, 275, 75)],
    ),
    "seasonality": ExpectedRows(
        (NOV, 160, True, 100, None),
        (DEC, 40, True, 100, 0.25),
        (NEXT_NOV, 75, True, 100, 0.75),
    ),
    "fill_calendar": ExpectedRows(
        *[("month", "Home", NOV, 110, 3, False), ("month", "Home", DEC, 0, 0, True)],
        *[("month", "Sport", NOV, 50, 1, False), ("month", "Sport", DEC, 40, 1, False)],
        *[("day", "Home", NOV, 100, 2, False), ("day", "Home", DEC, 0, 0, True)],
        *[("day", "Sport", NOV, 0, 0, True), ("day", "Sport", DEC, 0, 0, True)],
        where="day(period_start) = 1 AND year(period_start) = 2024",
    ),
    "category_performance": ExpectedRows(
        ("Home", 195, 62, 31.79, 14), ("Sport", 90, 54, 60, 18)
    ),
    "category_assortment": ExpectedRows(
        ("Home", 2, 2, 15, 195, 19500 / 285, 97.5),
        ("Sport", 2, 1, 20, 90, 9000 / 285, 45),
    ),
    "margin_bridge": ExpectedRows(
        (NEXT_NOV, "Home", 35, 27, -8.75, -0.25, 5, -4, 0),
        (NEXT_NOV, "Sport", 30, 0, 0, 0, 0, 0, -30),
    ),
    "top_products": ExpectedRows(
        ("P1", "Lamp", "Home", 99, 9, 1),
        ("P2", "Lamp", "Home", 96, 5, 2),
        ("P3", "Ball", "Sport", 90, 18, 1),
    ),
    "top_product_names": ExpectedRows(
        ("Lamp", "Home", 170, 12), ("Ball", "Sport", 90, 18)
    ),
    "region_share": ExpectedRows((NORTH, 200, 1, 76.92), ("South", 60, 1, 23.08)),
    "mix_index": ExpectedRows(
        ("category", "Home", 170, 2, 17000 / 260, 100, 85),
        ("category", "Sport", 90, 2, 9000 / 260, 100, 45),
        ("region", NORTH, 200, 1, 20000 / 260, 50, 200),
        ("region", "South", 60, 1, 6000 / 260, 50, 60),
        ("segment", "Retail", 200, 1, 20000 / 260, 50, 200),
        ("segment", "Trade", 60, 1, 6000 / 260, 50, 60),
    ),
    "return_rate_drilldown": ExpectedRows(
        *[("category", "Home", 5, 1, 20), ("category", "Sport", 2, 1, 50)],
        *[
            ("product", "P1", 4, 1, 25),
            ("product", "P2", 3, 0, 0),
            ("product", "P3", 2, 1, 50),
        ],
        *[("month", "2024-11", 2, 1, 50), ("month", "2024-12", 1, 0, 0)],
        *[("month", "2025-10", 1, 0, 0), ("month", "2025-11", 2, 0, 0)],
    ),
    "monthly_category_returns": ExpectedRows(
        *[
            ("Home", NOV, 2, 1, 50),
            ("Home", NEXT_OCT, 1, 0, 0),
            ("Home", NEXT_NOV, 2, 0, 0),
        ],
        *[("Sport", NOV, 1, 1, 100), ("Sport", DEC, 1, 0, 0)],
    ),
    "top_customers": ExpectedRows(("A", "X", "Retail", 200, 100)),
    "top_customers_net": ExpectedRows(
        ("A", "X", "Retail", 200, 3), ("B", "Y", "Trade", 60, 1)
    ),
    "daily_purchases": ExpectedRows(
        *[(NOV, WEB, 1), ("2024-11-02", APP, 1), ("2024-12-10", APP, 1)],
        *[("2025-10-31", WEB, 1), (NEXT_NOV, WEB, 2), ("2025-11-03", WEB, 1)],
    ),
    "channel_funnel": ExpectedRows(
        (WEB, 400, 80, 20, 10, 20, 25, 50, 2.5), (APP, 50, 0, 0, 0, 0, None, None, 0)
    ),
    "funnel_stages": ExpectedRows(
        *[(WEB, 1, "Sessions", 400, 100), (WEB, 2, "Add to Cart", 80, 20)],
        *[(WEB, 3, "Checkout", 20, 5), (WEB, 4, "Purchase", 10, 2.5)],
        where=f"channel = '{WEB}'",
    ),
    "funnel_uplift_value": ExpectedRows(
        (WEB, 0.5, 175 / 3, 175 / 6), (APP, None, 50, None)
    ),
    "star_integrity": ExpectedRows((2, 1, 3, 2, 1)),
    "load_sales_star": ExpectedRows(
        *[("shop_customers", 4, 0, 1, 3), ("shop_products", 4, 0, 0, 4)],
        *[
            ("shop_orders", 10, 3, 0, 7),
            ("order_items", 11, 0, 2, 9),
            ("daily_funnel", 3, 0, 0, 3),
        ],
    ),
    "sales_analysis_run": [
        ExpectedRows((260, 105, 10500 / 260, 7, 4, 2, 65, 100 / 7, 1000 / 450)),
        ExpectedRows((2, 1, 3, 2, 1), table="integrity"),
        ExpectedRows((10, 2, 0, 0, 0), (20, 2, 0, 0, 0), table="concentration"),
        ExpectedRows(3, 4, 4, 10, 11, columns="row_count", table="inputs"),
        ExpectedRows(
            (WEB, 2.5), (APP, 0), columns="channel overall_conv_pct", table="funnel"
        ),
    ],
    "sales_dashboard_refresh": ExpectedRows(
        *[("all", "revenue", 260), ("all", "aov", 65), ("2024-11", "revenue", 160)],
        *[
            ("2024-12", "revenue", 40),
            ("2025-11", "revenue", 60),
            ("Home", "revenue", 170),
        ],
        *[("Sport", "revenue", 90), ("Lamp", "revenue", 170), ("Ball", "revenue", 90)],
        *[(NORTH, "revenue", 200), ("South", "revenue", 60)],
        columns="label metric value",
        where="metric IN ('revenue', 'aov')",
    ),
    "sales_report_packs": ExpectedRows(
        *[
            ("month", "2025-11", 60, 100),
            ("category", "Home", 60, 100),
            ("region", NORTH, 60, 100),
        ],
        *[("top_product", "P1", 24, 40), ("top_product", "P2", 36, 60)],
        ("top_customer", "A", 60, 100),
        columns="report label revenue share_pct",
        where="selection = 'core_digital'",
    ),
    "sales_restatement": [
        ExpectedRows(
            *[(NOV, WEB, 1, 1, 0, 0, 100, 100), (NOV, APP, 1, 1, 1, 1, 60, 60)],
            *[(DEC, APP, 1, 1, 0, 0, 40, 0), (NEXT_OCT, WEB, 1, 1, 0, 0, 0, 0)],
            *[(NEXT_NOV, WEB, 3, 3, 0, 1, 75, 75), (NEXT_NOV, APP, 0, 1, 0, 0, 0, 7)],
        ),
        ExpectedRows(
            (260 - 40 + 7, 25),
            columns="net_revenue return_rate_pct",
            table="dashboard/kpi",
        ),
    ],
    "stream_daily_revenue": ExpectedRows(
        *[(NOV, WEB, 2, 7, 100, 31), ("2024-11-02", APP, 2, 11, 60, 34)],
        *[("2024-12-10", APP, 1, 8, 40, 24), (NEXT_NOV, WEB, 4, 5, 75, 17)],
    ),
}

EXPECTED_SUBSCRIPTIONS = {
    "enrich_transactions": ExpectedRows(
        *[
            (2, FEB, JAN, "Solo", True),
            (12, MAR, None, None, False),
            (13, MAY, None, None, False),
        ],
        columns="transaction_id month cohort_month customer_plan matched",
        where="transaction_id = 2 OR NOT matched",
    ),
    "monthly_activity": ExpectedRows(
        *[("A", JAN), ("A", FEB), ("A", MAR), ("A", MAY), ("B", JAN), ("B", FEB)],
        *[("D", FEB), ("D", MAY), ("X", MAR)],
    ),
    "billing_schedule": ExpectedRows(
        *[("B", cycle, f"2024-0{1 + cycle}-05", "Team", 30) for cycle in range(2)],
        *[("D", cycle, f"2024-0{2 + cycle}-10", "Solo", 10) for cycle in range(4)],
        where="customer_id != 'A'",
    ),
    "subscription_headline": ExpectedRows((4, 3, 2, 180, 60, 75, MAY, 25, 2)),
    "cohort_retention": ExpectedRows(
        *[(JAN, 0, 2, 3, 66.67), (JAN, 1, 2, 3, 66.67), (JAN, 2, 1, 3, 33.33)],
        *[(JAN, 4, 1, 3, 33.33), (FEB, 0, 1, 1, 100), (FEB, 3, 1, 1, 100)],
    ),
    "cohort_matrix": ExpectedRows(
        (JAN, 200 / 3, 200 / 3, 100 / 3, None, 100 / 3, *[None] * 8),
        (FEB, 100, None, None, 100, *[None] * 9),
    ),
    "retention_curve": ExpectedRows(
        (0, 250 / 3, 2), (1, 200 / 3, 1), (2, 100 / 3, 1), (3, 100, 1), (4, 100 / 3, 1)
    ),
    "monthly_churn": ExpectedRows(
        (FEB, 0, 2, 0), (MAR, 2, 3, 66.67), (APR, 2, 2, 100), (JUN, 2, 2, 100)
    ),
    "monthly_churn_observed": ExpectedRows(
        (FEB, 0, 2, 0), (MAR, 2, 3, 200 / 3), (MAY, 1, 2, 50)
    ),
    "trailing_churn": ExpectedRows((3, MEAN_CHURN, 50)),
    "expected_lifetime": ExpectedRows((3, MEAN_CHURN, 50, 18 / 7)),
    "churn_reduction_value": ExpectedRows(
        *[
            (reduction, 100 / (MEAN_CHURN - reduction) - 18 / 7)
            for reduction in (0.5, 1, 2)
        ],
        columns="cut_points months_gained",
    ),
    "new_vs_returning": ExpectedRows(
        (JAN, 2, 0, 2), (FEB, 1, 2, 3), (MAR, 1, 1, 2), (MAY, 0, 2, 2)
    ),
    "mrr_trend": ExpectedRows((JAN, 50, 2), (FEB, 75, 3), (MAR, 50, 2), (MAY, 28, 2)),
    "mrr_movements": ExpectedRows(
        (JAN, 0, 50, 0, 0, 0, 0, 50),
        (FEB, 50, 10, 0, 20, 5, 0, 75),
        (MAR, 75, 20, 0, 0, 0, 45, 50),
        (APR, 50, 0, 0, 0, 0, 50, 0),
        (MAY, 0, 0, 25, 0, 0, 0, 25),
    ),
    "plan_migrations": ExpectedRows(
        *[("Solo", None, 2, 200 / 3), ("Solo", "Team", 1, 100 / 3)],
        *[("Team", None, 2, 50), ("Team", "Team", 2, 50)],
    ),
    "customer_summary": ExpectedRows(
        ("A", "Solo", "ads", "AA", "2024-01-31", "2024-05-31", 4, 80, 20, 4, "Active"),
        ("B", "Team", "seo", "AA", "2024-01-05", "2024-02-06", 5, 75, 15, 1, "Churned"),
        (
            "D",
            "Solo",
            "ads",
            "Far Far Away",
            "2024-02-10",
            "2024-05-10",
            2,
            25,
            12.5,
            3,
            "Active",
        ),
    ),
    "ltv_by_channel": ExpectedRows(
        ("ads", 2, 52.5, 105, 0.875, 0.7), ("seo", 1, 75, 75, 1.25, 1)
    ),
    "ltv_by_plan": ExpectedRows(
        ("Solo", 2, 52.5, 0.875, 0.7), ("Team", 1, 75, 1.25, 1)
    ),
    "ltv_by_country": ExpectedRows(
        ("AA", 77.5), ("Far Far Away", 25), columns="country avg_ltv"
    ),
    "plan_upsell_value": ExpectedRows(
        ("Solo", 2, 10, 52.5, "Team", 0.45, 1.05), ("Team", 1, 30, 75, None, None, 0.75)
    ),
    "acquisition_payback": ExpectedRows(
        ("ads", JAN, 2, 40, 80, 1, 20, 40, 2, 4),
        ("ads", FEB, 1, None, 25, None, None, 25, None, 3),
        ("seo", JAN, 1, 100, 75, None, 100, 75, 0.75, 4),
        (None, JAN, 0, 9, 0, None, None, None, 0, 4),
    ),
    "rfm_metrics": ExpectedRows(
        ("A", 0, 4, 80), ("B", 115, 5, 75), ("D", 21, 2, 25), ("X", 77, 1, 20)
    ),
    "rfm_segments_ntile": ExpectedRows(
        ("Champions", 1), ("Promising", 1), ("At Risk", 1), ("Loyal", 1)
    ),
    "rfm_segments_quantile": ExpectedRows(
        *[("A", 1, 2, 1, "Promising"), ("B", 3, 1, 2, "At Risk")],
        *[("D", 1, 3, 3, "Loyal"), ("X", 2, 3, 3, "Loyal")],
        columns="customer_id r_score f_score m_score segment",
    ),
    "at_risk_save_list": ExpectedRows(("B", 1, "Team", "seo", "2024-02-06", 5, 75)),
    "clean_transactions": ExpectedRows(
        1, 2, 3, 4, 5, 8, 10, 11, columns="transaction_id"
    ),
    "load_subscription_tables": ExpectedRows(
        ("subscribers", 4, 1, 3, "2024-01-05", "2024-01-31", 50),
        ("payments", 13, 3, 10, "2024-01-05", "2024-05-31", 158),
    ),
    "retention_analysis_run": [
        ExpectedRows((4, 3, 2, 180, 60, 75, MAY, 25, 2)),
        ExpectedRows(
            (FEB, 0, 2, 0), (MAR, 2, 3, 200 / 3), (MAY, 0, 1, 0), table="churn"
        ),
    ],
    "retention_dashboard_refresh": [
        ExpectedRows(28, 2, 50, MEAN_CHURN, columns="value", where="panel = 'kpi'"),
        ExpectedRows(("Loyal", 2), ("At Risk", 1), ("Promising", 1), table="segment"),
    ],
    "subscription_month_close": [
        ExpectedRows(
            *[(JAN, 50, 0, 10, 40, 2, 0, None), (FEB, 75, 10, 5, 60, 2, 0, 0)],
            *[(MAR, 50, 20, 0, 30, 1, 1, 50), (MAY, 28, 18, 0, 10, 1, 0, None)],
        ),
        ExpectedRows(
            *[(transaction_id, "duplicate") for transaction_id in (6, 7, 9)],
            *[
                (transaction_id, "foreign_key:customer_id")
                for transaction_id in (10, 11, 12)
            ],
            (13, "no_customer"),
            columns="transaction_id reason",
            table="set_aside",
        ),
        ExpectedRows(80, 60, columns="avg_ltv", table="reports/ltv_by_channel"),
        ExpectedRows(4, 2, columns="tx_count", table="reports/customer_summary"),
        ExpectedRows(2, 2, 1, 1, columns="customers", table="reports/cohort_retention"),
        ExpectedRows(
            ("Champions", 1), ("Loyal", 1), table="reports/rfm_segments_ntile"
        ),
    ],
    "stream_payer_state": ExpectedRows(
        ("A", "2024-01-31", "2024-05-31", 4, 80, 4, "Solo"),
        ("B", "2024-01-05", "2024-02-06", 5, 75, 2, "Team"),
        ("D", "2024-02-10", "2024-05-10", 2, 25, 2, "Solo"),
        ("X", "2024-03-15", "2024-03-15", 1, 20, 1, "Solo"),
    ),
}

EXPECTED_RULE_VIOLATIONS = (
    *[("Missing order_date", 0, 0), ("Missing warehouse_city", 1, 12.5)],
    *[("Missing delivery_date", 1, 12.5), ("Negative shipping cost", 1, 12.5)],
    *[("Delivery before order date", 1, 12.5), ("Unknown carrier code", 2, 25)],
    ("Duplicate shipment_id", 1, 12.5),
)
EXPECTED_FULFILMENT = {
    "enrich_feed_warehouses": ExpectedRows(
        (5, "S6", "W1", "Ulm", "South", 1, True, True), where="repaired"
    ),
    "shipment_timeline": ExpectedRows(
        ("S1", "2024-01-02 00:00:00", "2024-01-05 00:00:00", 4, True),
        ("S2", "2024-01-04 00:00:00", "2024-01-09 00:00:00", 8, True),
        ("S3", "2024-01-04 12:00:00", None, 12, True),
        ("S4", "2024-01-02 12:00:00", "2024-01-05 00:00:00", 4, False),
    ),
    "classify_sla": ExpectedRows(
        *[(1, "S1", 4, "On-time", True), (2, "S2", 8, "Late", False)],
        *[(7, "S8", -1, "On-time", True), (8, "S9", None, "Failed", True)],
        where="ingest_seq IN (1, 2, 7, 8)",
    ),
    "operations_kpi_report": ExpectedRows((4, 50, 25, 25, 7, 2, 5, 10)),
    "warehouse_sla": ExpectedRows(
        ("W1", "x", 3, 33.33, 2.17, 5.83, 8, 12, "critical"),
        ("W2", "x", 1, 100, 1.5, 2.5, 4, 4, "on_target"),
    ),
    "warehouse_backlog": ExpectedRows(
        *[("W1", JAN, 2, 0, 2, 0, 0), ("W1", "2024-01-02", 1, 1, 2, 1, 1)],
        *[("W1", "2024-01-03", 0, 0, 2, 2, 2), ("W1", "2024-01-04", 0, 2, 0, 0, None)],
        *[("W2", JAN, 1, 0, 1, None, 0), ("W2", "2024-01-02", 0, 1, 0, None, None)],
        *[
            ("W2", idle_date, 0, 0, 0, None, None)
            for idle_date in ("2024-01-03", "2024-01-04")
        ],
    ),
    "carrier_scorecard": ExpectedRows(
        ("DHL", 2, 50, 0, 4, 15, 30, 15), ("UPS", 2, 50, 50, 6, 5, 10, 5)
    ),
    "daily_on_time": ExpectedRows(
        ("2024-01-02", 2, 100, 100), ("2024-01-04", 2, 0, 50)
    ),
    "weekly_service": ExpectedRows(
        (JAN, "all", "all", 4, 50, 25, 2, 5, True),
        (JAN, "warehouse", "W2", 1, 100, 0, 1.5, 2.5, False),
        where="label IN ('all', 'W2')",
    ),
    "status_mix": ExpectedRows(
        ("Box", 3, 2, 1, 0, 200 / 3, 100 / 3, 0), ("Tube", 1, 0, 0, 1, 0, 0, 100)
    ),
    "on_time_excluding": ExpectedRows(
        ("W1", 3, 100 / 3, 50, 100), ("W2", 1, 100, 50, 100 / 3)
    ),
    "failure_hotspots": ExpectedRows(
        ("W1", "DHL", 2, 0, 0, 0, 50),
        ("W1", "UPS", 1, 1, 100, 100, 25),
        ("W2", "UPS", 1, 0, 0, 0, 25),
    ),
    "carrier_switch_savings": ExpectedRows(
        ("W1", "UPS", 1, 1, 46, 0, 15, 31), ("W2", "UPS", 1, 0, 4, None, None, None)
    ),
    "bottleneck_stages": ExpectedRows(
        ("Processing", 2, 0.79, 2.93), ("Transit", 5, 2.76, 8.83)
    ),
    "lead_time_variability": ExpectedRows(("North", 1, 4, None), ("South", 3, 8, 4)),
    "late_cause_by_warehouse": ExpectedRows(
        ("W1", 1, 1, 0, 3.5 / 3), ("W2", 0, None, None, None)
    ),
    "dq_completeness": ExpectedRows(("completeness", 8, 0, 1, 1, 12.5)),
    "dq_uniqueness": ExpectedRows(("uniqueness", 8, 1, 1)),
    "dq_validity": ExpectedRows(("validity", 1, 1, 1)),
    "dq_accepted_values": ExpectedRows(("referential_integrity", 1)),
    "dq_scorecard": ExpectedRows((8, 0, 1, 1, 1, 1, 1, 1, 37.5)),
    "dq_rule_breakdown": ExpectedRows(*EXPECTED_RULE_VIOLATIONS),
    "dq_fix_impact": ExpectedRows(
        *[("missing_order_date", 0, 0, 25), ("missing_warehouse_city", 1, 0, 37.5)],
        *[("delivery_before_order", 1, 1, 37.5), ("negative_cost", 1, 1, 37.5)],
        *[("unknown_carrier", 2, 1, 50), ("extra_duplicate_rows", 1, 0, 37.5)],
    ),
    "dq_freshness": ExpectedRows(("freshness", 8, 1, 12.5)),
    "clean_shipments": ExpectedRows(1, 2, 8, columns="ingest_seq"),
    "cleaning_summary": ExpectedRows((8, 3, 62.5)),
    "feed_reconciliation": ExpectedRows(
        *[("S2", "different", "shipping_cost,status"), ("S9", "only_in_feed", None)],
        *[("S3", "only_in_curated", None), ("S4", "only_in_curated", None)],
    ),
    "dq_check_suite": ExpectedRows(
        *[("completeness", "rows_total", 8), ("completeness", "missing_order_date", 0)],
        *[
            ("completeness", "critical_null_rate_pct", 12.5),
            ("uniqueness", "rows_total", 8),
        ],
        where="value != 1",
    ),
    "daily_dq_alerts": ExpectedRows(
        ("2024-01-02", 7, 5, 28.571, True), ("2024-01-04", 1, 0, 100, False)
    ),
    "curate_shipments": ExpectedRows(
        *[
            (1, "S1", "kept"),
            (2, "S2", "kept"),
            (3, "S5", "negative_cost"),
            (4, "S5", "duplicate"),
        ],
        *[(5, "S6", "missing_field"), (6, "S7", "unknown_carrier")],
        *[(7, "S8", "delivery_before_order"), (8, "S9", "kept")],
    ),
    "merge_shipment_feed": ExpectedRows(
        *[("S1", 10, "unchanged"), ("S2", 25, "updated"), ("S3", 6, "unchanged")],
        *[("S4", 4, "unchanged"), ("S9", 10, "inserted")],
        columns="shipment_id shipping_cost outcome",
    ),
    "load_shipment_tables": ExpectedRows(
        ("shipments", 4, 0, 4, 0, "2024-01-02", "2024-01-04"),
        ("shipments_raw", 8, 0, 8, 1, "2024-01-02", "2024-01-04"),
    ),
    "operations_analysis_run": [
        ExpectedRows((8, 7, 12.5, 3, 62.5, 4, 50, 7)),
        ExpectedRows(
            ("Processing", 2, 0.91, 2.93), ("Transit", 5, 3.19, 8.83), table="stages"
        ),
        ExpectedRows(*EXPECTED_RULE_VIOLATIONS, table="rule_hits"),
    ],
    "operations_dashboard_refresh": [
        ExpectedRows(50, 25, 10, 7, 25, columns="value", where="label = 'all'"),
        ExpectedRows(
            *[("W1", "critical", 6.5 / 3, 17.5 / 3), ("W2", "on_target", 1.5, 2.5)],
            columns="warehouse_id band avg_processing_days avg_transit_days",
            table="warehouse",
        ),
        ExpectedRows(
            ("DHL", 4), ("UPS", 6), columns="carrier avg_transit_days", table="carrier"
        ),
    ],
    "weekly_operations_review": [
        ExpectedRows(
            *[("all", 5, 60, 9 / 5), ("W1", 4, 50, 7.5 / 4), ("W2", 1, 100, 1.5)],
            *[("DHL", 3, 200 / 3, 5 / 3), ("UPS", 2, 50, 2)],
            *[("Box", 4, 75, 6.5 / 4), ("Tube", 1, 0, 2.5)],
            columns="label shipments on_time_pct avg_processing_days",
        ),
        ExpectedRows(11 / 3, 6, columns="avg_transit_days", table="dashboard/carrier"),
        ExpectedRows(25, columns="dq_score_pct", table="dashboard/quality"),
    ],
    "stream_curate_shipments": ExpectedRows(1, 2, 8, columns="ingest_seq"),
    "stream_daily_dq_score": ExpectedRows(
        ("2024-01-02", 5, 5, 0, True),
        ("2024-01-03", 1, 0, 100, False),
        ("2024-01-04", 2, 1, 50, True),
    ),
    "stream_weekly_on_time": ExpectedRows((JAN, "W1", 3, 1, 1, 100 / 3, True)),
}

EXPECTED_CROSS_DOMAIN = {
    "table_profile": ExpectedRows(
        ("order_items", 11, 9, None, None),
        ("shop_orders", 10, 5, NOV, "2025-11-03"),
        ("payments", 13, 6, "2024-01-05", "2024-05-31"),
        where="row_count > 8",
    ),
    "constraint_violations": ExpectedRows(
        ("shop_orders", "primary_key", "order_id", 3),
        ("shipments_raw", "primary_key", "shipment_id", 1),
        *[
            ("order_items", "foreign_key", column, 1)
            for column in ("order_id", "product_id")
        ],
        ("payments", "foreign_key", "customer_id", 1),
        *[
            ("shipments_raw", "not_null", column, 1)
            for column in ("warehouse_city", "carrier")
        ],
        where="violations > 0",
    ),
    "refresh_all_dashboards": ExpectedRows(
        ("sales", 32, "2025-11-03", 260),
        ("retention", 17, "2024-05-31", 28),
        ("operations", 12, "2024-01-04", 50),
    ),
}

EXPECTED = (
    EXPECTED_SHOP | EXPECTED_SUBSCRIPTIONS | EXPECTED_FULFILMENT | EXPECTED_CROSS_DOMAIN
)


@pytest.fixture(scope="module")
def comparisons(request, spark, worked_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    output_root = tmp_path_factory.mktemp("worked-outputs")

    def compare(name: str) -> None:
        output_args = [str(output_root / name)] if name in JOBS else []
        result = (REPORTS | JOBS)[name](spark, worked_dir, *output_args)
        for expected in (
            EXPECTED[name] if isinstance(EXPECTED[name], list) else [EXPECTED[name]]
        ):
            expected.check(
                get_latest_release(spark, *output_args).read(expected.table)
                if expected.table
                else result
            )

    tests = [test for test in request.session.items if test.module is request.module]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(compare, name)
        for name in (t.callspec.params["name"] for t in tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_result_matches_expected_rows(comparisons, name):
    comparisons[name].result()
