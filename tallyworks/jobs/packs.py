"""Publish the main sales reports for each audience, filtered by date range, region and channel."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, isnotnull, lit

from tallyworks.functions.arithmetic import percent
from tallyworks.functions.columns import ColumnOrName, alias_columns
from tallyworks.functions.dates import truncate_to_month
from tallyworks.operators.reshape import union_by_name
from tallyworks.operators.sales import breakdowns, customers, facts, kpis, trends
from tallyworks.session import run_in_parallel
from tallyworks.sinks.releases import Release, publish
from tallyworks.sources.schemas import COMPLETED, SALES_STAR_TABLES
from tallyworks.sources.tables import DataSource, read_validated_tables
from tallyworks.workspace import all_cached, generate_scratch_path

# Keyword arguments to ``filter_orders`` for each default audience.
FILTER_PRESETS = {
    "company": {},
    "peak": {"start": dt.date(2025, 11, 1), "end": dt.date(2025, 12, 31)},
    "core_digital": {
        "start": dt.date(2025, 1, 1),
        "end": dt.date(2025, 12, 31),
        "regions": ("North Arc", "Inner Sea"),
        "channels": ("Online Shop", "Phone App"),
    },
}


def sales_report_packs(
    spark: SparkSession,
    data_dir: DataSource,
    output_dir: str | None = None,
    selections: Mapping[str, Mapping] = FILTER_PRESETS,
) -> DataFrame:
    """Publish six sales reports for each order filter, in a subdirectory named after it.

    Returns each pack's ``overview``: the revenue of every month, category, region, top product and
    top customer, and its share of that report's total before any top-N limit.
    """
    if not selections:
        raise ValueError("give at least one selection")
    items, orders, products, shop_customers = read_validated_tables(
        spark, data_dir, *SALES_STAR_TABLES
    )
    output_dir = output_dir or generate_scratch_path(spark, "sales-report-packs")

    def publish_pack(name: str) -> DataFrame:
        filtered_orders = facts.filter_orders(
            orders, shop_customers, **selections[name]
        )
        with publish(spark, f"{output_dir}/{name}") as release:
            _write_pack(release, items, filtered_orders, products, shop_customers)
        return release.read("overview").select(lit(name).alias("selection"), "*")

    return union_by_name(run_in_parallel(spark, publish_pack, selections))


def _write_pack(
    release: Release,
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    shop_customers: DataFrame,
) -> None:
    order_totals = facts.compute_order_totals(items, orders).drop("order_id", "channel")
    product_totals = facts.aggregate_by_product(
        facts.get_net_order_lines(items, orders), products
    )
    with all_cached(order_totals, product_totals):
        net_orders = order_totals.filter(facts.is_net_order() & isnotnull("line_count"))
        net_orders = net_orders.withColumn("month", truncate_to_month("order_date"))
        customer_totals = facts.aggregate_by_customer(net_orders, shop_customers)
        completed_totals = facts.aggregate_by_customer(
            net_orders.filter(facts.has_status(COMPLETED)), shop_customers
        )
        release.write_all(
            {
                "sales_kpi_report": kpis.compute_kpis_from_order_totals(
                    order_totals, orders
                ),
                "monthly_revenue": trends.compute_monthly_revenue_from_totals(
                    net_orders
                ),
                "category_performance": breakdowns.category_performance(product_totals),
                "top_products": breakdowns.top_products(product_totals),
                "region_share": breakdowns.region_share(customer_totals),
                "top_customers": lambda: customers.get_top_customers_from_totals(
                    completed_totals
                ),
            }
        )
        read = release.read
        overview = [
            _compute_revenue_shares(
                "month", date_format("month", "yyyy-MM"), read("monthly_revenue")
            ),
            _compute_revenue_shares(
                "category", "category", read("category_performance")
            ),
            _compute_revenue_shares(
                "top_product", "product_id", read("top_products"), uncut=product_totals
            ),
            _compute_revenue_shares("region", "region", read("region_share")),
            _compute_revenue_shares(
                "top_customer",
                "customer_id",
                read("top_customers"),
                uncut=completed_totals,
            ),
        ]
        release.write("overview", union_by_name(overview))


def _compute_revenue_shares(
    report: str, label: ColumnOrName, df: DataFrame, uncut: DataFrame | None = None
) -> DataFrame:
    total = (df if uncut is None else uncut).agg(F.sum("revenue")).scalar()
    share = percent("revenue", total).alias("share_pct")
    return df.select(*alias_columns(report=lit(report), label=label), "revenue", share)
