"""Revenue and return breakdowns by category, product, region and segment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_format,
    desc,
    isnotnull,
    lag,
    row_number,
    when,
)

from tallyworks.functions.arithmetic import (
    to_money,
    zero_if_null,
    percent,
    ratio,
    rounded_percent,
)
from tallyworks.functions.columns import ColumnOrName, alias_columns
from tallyworks.operators.reshape import grand_total, join_aggregates
from tallyworks.operators.sales.facts import (
    has_status,
    join_on_order_id,
    line_aggregates,
    get_net_order_lines,
    line_rollup_aggregates,
    deduplicate_orders,
    with_category,
)
from tallyworks.sources.schemas import RETURNED

ROWS_PER_TASK = 500_000


def category_performance(product_totals: DataFrame) -> DataFrame:
    """Compute revenue, profit, margin and units per category, highest revenue first."""
    return (
        product_totals.groupBy("category")
        .agg(*line_rollup_aggregates())
        .select(
            "category",
            *alias_columns(
                revenue=to_money("revenue"),
                gross_profit=to_money("gross_profit"),
                margin_pct=rounded_percent("gross_profit", "revenue"),
            ),
            "units_sold",
        )
        .orderBy(desc("revenue"), "category")
    )


def category_assortment(product_totals: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each category's revenue share, product counts and average list price.

    A small share with high ``revenue_per_product`` indicates a category worth expanding.
    ``product_totals`` is the output of ``aggregate_by_product``; unsold products count as listed.
    """
    listed = products.groupBy("category").agg(
        *alias_columns(
            listed=count("*"), avg_price=ratio(F.sum("unit_price"), count("*"))
        )
    )
    sold = product_totals.groupBy("category").agg(
        *alias_columns(sold=count("*"), revenue=F.sum("revenue"))
    )
    revenue = zero_if_null("revenue")
    return join_aggregates(listed, sold, on=["category"]).select(
        "category",
        *alias_columns(
            products_listed="listed",
            products_sold=zero_if_null("sold"),
            avg_list_price="avg_price",
            revenue=to_money(revenue),
            revenue_share_pct=percent(revenue, grand_total("revenue")),
            revenue_per_product=ratio(revenue, "listed"),
        ),
    )


def top_products(product_totals: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by revenue, each with its rank within its category.

    Any product that outranks a top product in its category is also in the result, so the rank can
    be computed after the limit.
    """
    sort_keys = (desc("revenue"), "product_id")
    rank = row_number().over(Window.partitionBy("category").orderBy(*sort_keys))
    return (
        product_totals.orderBy(*sort_keys)
        .limit(limit)
        .select(
            "product_id",
            "product_name",
            "category",
            *alias_columns(
                revenue=to_money("revenue"),
                units_sold="units_sold",
                rank_in_category=rank,
            ),
        )
        .orderBy(*sort_keys)
    )


def top_product_names(product_totals: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by revenue, combining those that share a name and category."""
    return (
        product_totals.groupBy("product_name", "category")
        .agg(
            *alias_columns(
                revenue=to_money(F.sum("revenue")), units_sold=F.sum("units_sold")
            )
        )
        .orderBy(desc("revenue"), "product_name", "category")
        .limit(limit)
    )


def region_share(customer_totals: DataFrame) -> DataFrame:
    """Compute revenue, buyer count and share of total revenue per region, highest revenue first."""
    return (
        customer_totals.groupBy("region")
        .agg(*alias_columns(revenue=F.sum("revenue"), active_customers=count("*")))
        .select(
            "region",
            to_money("revenue").alias("revenue"),
            "active_customers",
            rounded_percent("revenue", grand_total("revenue")).alias(
                "share_of_total_pct"
            ),
        )
        .orderBy(desc("revenue"), "region")
    )


def mix_index(
    items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the share of fact revenue and of buyers for each category, region and segment.

    A customer can buy in several categories but has one region and segment. Region and segment
    counts use only each customer's first category, so one pass covers all three dimensions.
    """
    category_rank = row_number().over(
        Window.partitionBy("customer_id").orderBy("category")
    )
    group_totals = (
        with_category(get_net_order_lines(items, orders, "customer_id"), products)
        .groupBy("customer_id", "category")
        .agg(*line_aggregates())
        .withColumn("is_first", category_rank == 1)
        .join(customers, "customer_id")
        .groupBy("category", "region", "segment")
        .agg(
            *alias_columns(
                revenue=F.sum("revenue"), buyers=count("*"), firsts=count_if("is_first")
            )
        )
    )
    dimension_totals = (
        group_totals.unpivot(
            ["revenue", "buyers", "firsts"], None, "dimension", "label"
        )
        .groupBy("dimension", "label")
        .agg(
            *alias_columns(
                revenue=F.sum("revenue"), buyers=F.sum("buyers"), firsts=F.sum("firsts")
            )
        )
    )
    dimension_window = Window.partitionBy("dimension")
    buyer_count = when(col("dimension") == "category", col("buyers")).otherwise(
        col("firsts")
    )
    return dimension_totals.select(
        "dimension",
        "label",
        *alias_columns(
            revenue=to_money("revenue"),
            customers=buyer_count,
            revenue_share_pct=percent(
                "revenue", F.sum("revenue").over(dimension_window)
            ),
            customer_share_pct=percent(
                buyer_count, F.sum("firsts").over(dimension_window)
            ),
            revenue_per_customer=ratio("revenue", buyer_count),
        ),
    )


def compute_return_rate_by(
    items: DataFrame, orders: DataFrame, products: DataFrame, **by: ColumnOrName
) -> DataFrame:
    """Compute return rates by any expressions of ``product_id``, ``category`` and ``order_date``.

    An order of any status counts once in each group in which it has a line with a known product.
    """
    return (
        _get_distinct_order_products(items, orders, products)
        .select("order_id", "is_returned", *alias_columns(**by))
        .distinct()
        .groupBy(*by)
        .agg(
            *alias_columns(
                order_count=count("*"), returned_orders=count_if("is_returned")
            )
        )
        .withColumn("return_rate_pct", percent("returned_orders", "order_count"))
    )


def return_rate_drilldown(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute return rates by category, by product and by month from a single join.

    Within an order, the category is set only on the first row of each category, and the month only
    on the first row overall, so plain counts replace three distinct counts.
    """
    order_window = Window.partitionBy("order_id").orderBy("category", "product_id")
    category = col("category")
    previous_category = col("previous")
    return (
        _get_distinct_order_products(items, orders, products)
        .withColumn("previous", lag(category).over(order_window))
        .select(
            "is_returned",
            *alias_columns(
                category=when(~previous_category.eqNullSafe(category), category),
                product="product_id",
                month=when(
                    previous_category.isNull(), date_format("order_date", "yyyy-MM")
                ),
            ),
        )
        .unpivot("is_returned", None, "dimension", "label")
        .filter(isnotnull("label"))
        .groupBy("dimension", "label")
        .agg(
            *alias_columns(
                order_count=count("*"), returned_orders=count_if("is_returned")
            )
        )
        .withColumn("return_rate_pct", percent("returned_orders", "order_count"))
    )


def _get_distinct_order_products(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per order and known product, so the product count bounds the rows per order.

    Duplicates are rare, so a deduplication task holds nearly all of its input in memory. The rows
    are therefore repartitioned first, with a partition count that scales with the row count. The
    result is partitioned by ``order_id``, so later per-order steps need no further shuffle.
    """
    required_partitions = (items.count() + orders.count()) // ROWS_PER_TASK + 1
    num_partitions = max(
        required_partitions, items.sparkSession.sparkContext.defaultParallelism
    )
    lines = items.select("order_id", "product_id").repartition(
        num_partitions, "order_id", "product_id"
    )
    order_products = with_category(lines.distinct(), products).repartition(
        num_partitions, "order_id"
    )
    headers = orders.select(
        "order_id", "order_date", has_status(RETURNED).alias("is_returned")
    )
    return join_on_order_id(
        order_products,
        deduplicate_orders(headers.repartition(num_partitions, "order_id")),
    )
