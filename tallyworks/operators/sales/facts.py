"""Sales tables joined at line, order, buyer and product grain, for reports to aggregate.

A *net* order is one that is not cancelled, so returned orders still count as revenue. A *fact*
line is a net order line whose product and customer are both known. Order exports contain repeated
rows, always exact duplicates, and each order is counted once.

Where a report allows it, lines are pre-aggregated per order, and orders per customer, before
joining. This reduces shuffle size and skew: a bulk order or wholesale customer becomes one row.

The customer table grows with the orders, while the product table stays small enough to broadcast.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyworks.functions.arithmetic import to_money
from tallyworks.functions.columns import alias_columns
from tallyworks.functions.dates import truncate_to_month
from tallyworks.operators.keys import force_sort_merge_join
from tallyworks.sources.schemas import CANCELLED

UNKNOWN_REGION = "(unknown)"

ORDER_ATTRIBUTES = ("order_date", "customer_id", "channel", "status")
PRODUCT_ATTRIBUTES = ("product_name", "category")
CUSTOMER_ATTRIBUTES = ("region", "country", "segment")


def has_status(status: str) -> Column:
    return col("status") == status


def is_net_order() -> Column:
    return col("status") != CANCELLED


def line_aggregates() -> list[Column]:
    """Return the aggregate expressions for order lines. Spark prunes any a report does not use."""
    return alias_columns(
        line_count=count("*"),
        units_sold=F.sum("quantity"),
        revenue=F.sum("gross_revenue"),
        gross_profit=F.sum("gross_profit"),
    )


def line_rollup_aggregates() -> list[Column]:
    """Return expressions that roll up ``line_aggregates`` to a coarser grain."""
    return [
        F.sum(name).alias(name)
        for name in ("line_count", "units_sold", "revenue", "gross_profit")
    ]


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    return orders.dropDuplicates(["order_id"])


def join_on_order_id(
    left: DataFrame, right: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join order headers and lines with a sort-merge join, so neither side is broadcast.

    Both grow with the data, and compress so well that Spark underestimates their size.
    """
    return left.join(force_sort_merge_join(right), "order_id", how)


def compute_order_totals(
    items: DataFrame, orders: DataFrame, how: str = "left"
) -> DataFrame:
    """Return one row per order with its ``line_aggregates``, which are null if it has no lines."""
    return join_on_order_id(
        deduplicate_orders(orders),
        items.groupBy("order_id").agg(*line_aggregates()),
        how,
    )


def compute_net_order_totals(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per net order that has lines, with its ``line_aggregates``."""
    return compute_order_totals(items, orders.filter(is_net_order()), "inner")


def get_net_order_lines(
    items: DataFrame, orders: DataFrame, *order_columns: str
) -> DataFrame:
    """Return the lines of net orders, with ``status`` and the given order columns.

    Headers are deduplicated on all selected columns rather than by id. The join then shuffles both
    sides itself, which adaptive query execution needs to split a huge order's skewed partition.
    """
    headers = (
        orders.filter(is_net_order())
        .select("order_id", "status", *order_columns)
        .distinct()
    )
    return join_on_order_id(items, headers)


def with_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product category, dropping rows without a matching product."""
    return lines.join(products.select("product_id", "category"), "product_id")


def with_customer(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add customer attributes, dropping rows without a matching customer."""
    attributes = customers.select("customer_id", *CUSTOMER_ATTRIBUTES)
    return df.join(force_sort_merge_join(attributes), "customer_id")


def sales_fact(
    items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build the line-level sales fact table with order, product and customer attributes.

    Customers are joined to the order headers first, so the lines are shuffled only once.
    """
    headers = (
        orders.filter(is_net_order())
        .select("order_id", *ORDER_ATTRIBUTES)
        .distinct()
        .join(customers.select("customer_id", *CUSTOMER_ATTRIBUTES), "customer_id")
    )
    return (
        join_on_order_id(items, headers)
        .join(products.select("product_id", *PRODUCT_ATTRIBUTES), "product_id")
        .select(
            *items.columns, *ORDER_ATTRIBUTES, *PRODUCT_ATTRIBUTES, *CUSTOMER_ATTRIBUTES
        )
    )


def aggregate_by_customer(order_totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate order totals per known customer, adding their attributes and ``order_count``."""
    aggregates = [count("*").alias("order_count"), *line_rollup_aggregates()]
    return with_customer(
        order_totals.groupBy("customer_id").agg(*aggregates), customers
    )


def compute_buyer_totals(
    items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate fact lines per customer without building the fact table."""
    matched_items = items.join(products.select("product_id"), "product_id", "left_semi")
    return aggregate_by_customer(
        compute_net_order_totals(matched_items, orders), customers
    )


def compute_buyer_totals_from_fact(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the same rows as ``compute_buyer_totals`` from a materialized fact table."""
    return aggregate_by_customer(
        fact.groupBy("order_id", "customer_id").agg(*line_aggregates()), customers
    )


def aggregate_by_product(
    lines: DataFrame, products: DataFrame, *by: Column
) -> DataFrame:
    """Aggregate lines per known product and ``by`` columns, adding the product attributes."""
    totals = lines.groupBy("product_id", *by).agg(*line_aggregates())
    return totals.join(products.select("product_id", *PRODUCT_ATTRIBUTES), "product_id")


def aggregate_by_product_month(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate fact lines per product and ``month`` into a small table for several breakdowns."""
    return aggregate_by_product(
        fact, products, truncate_to_month("order_date").alias("month")
    )


def compute_fact_totals(
    items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate fact lines per customer, and per product and month, from one column-pruned join.

    The result is far smaller than the fact table. Persist it, then call ``split_fact_totals``.
    """
    # Use a shuffle hash join to avoid both broadcasting the ids and sorting the orders.
    customer_ids = customers.select("customer_id").hint("shuffle_hash")
    headers = (
        orders.filter(is_net_order())
        .select(
            "order_id", "customer_id", truncate_to_month("order_date").alias("month")
        )
        .distinct()
        .join(customer_ids, "customer_id", "left_semi")
    )
    matched_items = items.join(products.select("product_id"), "product_id", "left_semi")
    order_keys = ("order_id", "customer_id")
    product_keys = ("product_id", "month")
    return (
        join_on_order_id(matched_items, headers)
        .groupingSets([order_keys, product_keys], *order_keys, *product_keys)
        .agg(*line_aggregates())
        .groupBy("customer_id", *product_keys)
        .agg(count("order_id").alias("order_count"), *line_rollup_aggregates())
    )


def split_fact_totals(
    fact_totals: DataFrame, products: DataFrame, customers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``compute_fact_totals`` into product-month totals and buyer totals."""
    product_totals = fact_totals.drop("customer_id", "order_count")
    buyer_totals = fact_totals.drop("product_id", "month")
    return (
        product_totals.join(
            products.select("product_id", *PRODUCT_ATTRIBUTES), "product_id"
        ),
        with_customer(buyer_totals, customers),
    )


def line_economics(items: DataFrame, products: DataFrame) -> DataFrame:
    """Reprice lines of known products at the current list price, with the gap to booked revenue."""
    lines = items.select("order_item_id", "product_id", "quantity", "gross_revenue")
    revenue = col("quantity") * col("unit_price")
    cost = col("quantity") * col("unit_cost")
    return lines.join(products, "product_id").select(
        "order_item_id",
        "product_id",
        "quantity",
        *alias_columns(
            list_revenue=to_money(revenue),
            list_cost=to_money(cost),
            list_profit=to_money(revenue - cost),
            revenue_gap=to_money(revenue - col("gross_revenue")),
        ),
    )


def with_region(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's region, defaulting to ``UNKNOWN_REGION`` for guests and unmatched ids."""
    regions = force_sort_merge_join(customers.select("customer_id", "region"))
    return df.join(regions, "customer_id", "left").fillna({"region": UNKNOWN_REGION})


def filter_orders(
    orders: DataFrame,
    customers: DataFrame | None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    regions: Sequence[str] | None = None,
    channels: Sequence[str] | None = None,
) -> DataFrame:
    """Filter orders by inclusive date range, region and channel.

    The result is valid input to any sales operator. Only the region filter requires ``customers``.
    """
    if start is not None:
        orders = orders.filter(col("order_date") >= start)
    if end is not None:
        orders = orders.filter(col("order_date") <= end)
    if channels is not None:
        orders = orders.filter(col("channel").isin(list(channels)))
    if regions is not None:
        orders_with_region = with_region(orders, customers)
        orders = orders_with_region.filter(col("region").isin(list(regions))).select(
            orders.columns
        )
    return orders
