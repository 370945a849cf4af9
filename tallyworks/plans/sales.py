"""Sales reports. See ``operators.sales.facts`` for the definitions of *net* and *fact* lines."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, raise_error

from tallyworks.functions.dates import truncate_to_month
from tallyworks.operators.sales import (
    activity,
    baskets,
    breakdowns,
    customers,
    facts,
    funnel,
    kpis,
    margins,
    trends,
)
from tallyworks.sources.schemas import (
    DAILY_FUNNEL,
    ORDER_ITEMS,
    SALES_STAR_TABLES,
    SHOP_CUSTOMERS,
    SHOP_ORDERS,
    SHOP_PRODUCTS,
)
from tallyworks.sources.tables import DataSource, read_table, read_tables

_SALES_TABLES = (ORDER_ITEMS, SHOP_ORDERS)


def filter_data_source(
    spark: SparkSession, data_dir: DataSource, **filters
) -> DataSource:
    """Return a data source with filtered orders and visits, for use with any sales report.

    The optional filters are ``start``, ``end``, ``regions`` and ``channels``. Visits have no
    region, so reports that count them fail when ``regions`` is set.
    """
    has_region_filter = filters.get("regions") is not None
    orders = read_table(spark, data_dir, SHOP_ORDERS)
    shop_customers = (
        read_table(spark, data_dir, SHOP_CUSTOMERS) if has_region_filter else None
    )
    tables = {SHOP_ORDERS.name: facts.filter_orders(orders, shop_customers, **filters)}
    with suppress(FileNotFoundError):
        visits = read_table(spark, data_dir, DAILY_FUNNEL)
        if has_region_filter:
            visits = visits.filter(
                isnull(raise_error("visits cannot be chosen by region"))
            )
        dated_visits = visits.withColumn("order_date", col("funnel_date"))
        tables[DAILY_FUNNEL.name] = facts.filter_orders(
            dated_visits, None, **filters | {"regions": None}
        )
    return [tables, data_dir]


def sales_fact(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Return non-cancelled order lines joined with order, product and customer attributes."""
    return facts.sales_fact(*read_tables(spark, data_dir, *SALES_STAR_TABLES))


def line_economics(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compute each order line's value at list price and its difference from booked revenue."""
    return facts.line_economics(
        *read_tables(spark, data_dir, ORDER_ITEMS, SHOP_PRODUCTS)
    )


def sales_kpi_report(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Report net revenue, margin, order value, return rate and recently active customers."""
    return kpis.sales_kpi_report(*read_tables(spark, data_dir, *_SALES_TABLES))


def revenue_margin(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compute net revenue, gross profit and gross margin."""
    return kpis.revenue_margin(*read_tables(spark, data_dir, *_SALES_TABLES))


def average_order_value(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compute the average revenue per completed order."""
    return kpis.average_order_value(*read_tables(spark, data_dir, *_SALES_TABLES))


def return_rate(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compute returned orders as a percentage of all orders."""
    return kpis.return_rate(read_table(spark, data_dir, SHOP_ORDERS))


def active_customers(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Return the exact count of customers with a completed order in the last 90 days."""
    return kpis.active_customers(read_table(spark, data_dir, SHOP_ORDERS))


def approx_active_customers(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Estimate rolling 90-day active customers for each day, overall and per channel."""
    return activity.estimate_active_customers(read_table(spark, data_dir, SHOP_ORDERS))


def sales_headline(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compute the dashboard's unrounded summary KPIs from the fact lines."""
    return kpis.sales_headline(
        _load_buyer_totals(spark, data_dir), read_table(spark, data_dir, SHOP_ORDERS)
    )


def sales_kpi_slices(spark: SparkSession, data_dir: DataSource, **filters) -> DataFrame:
    """Build a cube of the summary KPIs by month, region and channel, with all subtotals.

    The optional filters are ``start``, ``end``, ``regions`` and ``channels``.
    """
    return kpis.sales_kpi_slices(
        *read_tables(spark, data_dir, *_SALES_TABLES, SHOP_CUSTOMERS), **filters
    )


def weekly_trading_review(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Report weekly trading KPIs per channel, with an alert for a weak start to November."""
    return kpis.weekly_trading_review(
        *read_tables(spark, data_dir, *_SALES_TABLES, DAILY_FUNNEL)
    )


def monthly_revenue(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compute monthly net revenue and profit, with month-over-month growth."""
    return trends.monthly_revenue(*read_tables(spark, data_dir, *_SALES_TABLES))


def yoy_growth(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compute year-over-year growth in monthly net revenue."""
    return trends.yoy_growth(*read_tables(spark, data_dir, *_SALES_TABLES))


def trailing_revenue(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compute daily net revenue with rolling totals over 30 trading days and 30 calendar days."""
    return trends.trailing_revenue(*read_tables(spark, data_dir, *_SALES_TABLES))


def seasonality(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compute the November-December share and each month's lift over the preceding quarter."""
    return trends.compute_seasonality(*read_tables(spark, data_dir, *_SALES_TABLES))


def fill_calendar(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Build gap-filled daily and monthly time series of net revenue per category."""
    daily_revenue = trends.compute_daily_category_revenue(
        *read_tables(spark, data_dir, *_SALES_TABLES, SHOP_PRODUCTS)
    )
    return trends.build_category_time_series(daily_revenue)


def category_performance(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compute net revenue, profit, margin and units per category."""
    return breakdowns.category_performance(_load_product_totals(spark, data_dir))


def category_assortment(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Report each category's net revenue share, assortment depth and prices."""
    products = read_table(spark, data_dir, SHOP_PRODUCTS)
    return breakdowns.category_assortment(
        _load_product_totals(spark, data_dir), products
    )


def margin_bridge(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Split each category's monthly YoY profit change into volume, mix, price, cost and range."""
    return margins.margin_bridge(
        *read_tables(spark, data_dir, *_SALES_TABLES, SHOP_PRODUCTS)
    )


def product_affinity(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Find products that are bought together, with confidence and lift."""
    return baskets.compute_product_affinity(
        *read_tables(spark, data_dir, *_SALES_TABLES, SHOP_PRODUCTS)
    )


def top_products(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Return the top 10 products by net revenue, each with its rank within its category."""
    return breakdowns.top_products(_load_product_totals(spark, data_dir))


def top_product_names(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Return the top 10 (product name, category) pairs by revenue in the sales fact table."""
    products = read_table(spark, data_dir, SHOP_PRODUCTS)
    return breakdowns.top_product_names(
        facts.aggregate_by_product(sales_fact(spark, data_dir), products)
    )


def region_share(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compute net revenue, buyer count and revenue share per region."""
    orders = facts.compute_net_order_totals(
        *read_tables(spark, data_dir, *_SALES_TABLES)
    )
    customer_totals = facts.aggregate_by_customer(
        orders, read_table(spark, data_dir, SHOP_CUSTOMERS)
    )
    return breakdowns.region_share(customer_totals)


def mix_index(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compare revenue share with customer share for each category, region and segment."""
    return breakdowns.mix_index(*read_tables(spark, data_dir, *SALES_STAR_TABLES))


def return_rate_drilldown(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compute the return rate by category, by product and by month."""
    return breakdowns.return_rate_drilldown(
        *read_tables(spark, data_dir, *_SALES_TABLES, SHOP_PRODUCTS)
    )


def monthly_category_returns(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compute the return rate per category and month, to help trace where a change began."""
    tables = read_tables(spark, data_dir, *_SALES_TABLES, SHOP_PRODUCTS)
    return breakdowns.compute_return_rate_by(
        *tables, category="category", month=truncate_to_month("order_date")
    )


def top_customers(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Return the top 20 customers by completed-order revenue, with their share of the total."""
    return customers.top_customers(
        *read_tables(spark, data_dir, *_SALES_TABLES, SHOP_CUSTOMERS)
    )


def top_customers_net(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Return the top 10 customers by net revenue, with their order counts."""
    return customers.top_customers_net(_load_buyer_totals(spark, data_dir))


def pareto_share(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compute the share of net revenue from the top 10% and top 20% of customers."""
    return customers.compute_pareto_share(_load_buyer_totals(spark, data_dir))


def vip_customers(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Return the top decile of customers by net revenue, with their cumulative share."""
    return customers.get_vip_customers(_load_buyer_totals(spark, data_dir))


def daily_purchases(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Count orders per day and channel, regardless of status."""
    return funnel.daily_purchases(read_table(spark, data_dir, SHOP_ORDERS))


def channel_funnel(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Compute funnel stage totals and conversion rates per channel."""
    return funnel.channel_funnel(read_table(spark, data_dir, DAILY_FUNNEL))


def funnel_stages(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Return ordered funnel stages per channel, with the share of sessions reaching each."""
    return funnel.funnel_stages(read_table(spark, data_dir, DAILY_FUNNEL))


def funnel_uplift_value(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Estimate extra orders and revenue per channel from a one-point rise in add-to-cart rate."""
    return funnel.funnel_uplift_value(
        *read_tables(spark, data_dir, DAILY_FUNNEL, *_SALES_TABLES)
    )


def _load_buyer_totals(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    return facts.compute_buyer_totals(*read_tables(spark, data_dir, *SALES_STAR_TABLES))


def _load_product_totals(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    order_lines = facts.get_net_order_lines(
        *read_tables(spark, data_dir, *_SALES_TABLES)
    )
    return facts.aggregate_by_product(
        order_lines, read_table(spark, data_dir, SHOP_PRODUCTS)
    )
