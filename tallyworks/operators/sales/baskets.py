"""Market basket analysis of products that are bought together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
)

from tallyworks.functions.arithmetic import ratio
from tallyworks.functions.columns import alias_columns
from tallyworks.operators.sales.facts import is_net_order, join_on_order_id
from tallyworks.workspace import stored

# Pair generation for a bulk order is split across tasks in chunks of this many products.
PRODUCTS_PER_TASK = 256


def compute_product_affinity(
    items: DataFrame, orders: DataFrame, products: DataFrame, min_baskets: int = 5
) -> DataFrame:
    """Compute lift and two-way confidence for product pairs in at least ``min_baskets`` baskets.

    A basket is the set of known products with a positive quantity on a net order's lines, so its
    size is bounded by the product table. Pairs are generated once for identical baskets, and are
    aggregated map-side so that only their counts are shuffled.
    """
    basket_chunks = stored(_aggregate_baskets(items, orders, products))
    distinct_baskets = basket_chunks.filter("start = 1")
    product_counts = (
        distinct_baskets.select(explode("basket").alias("product"), "baskets")
        .groupBy("product")
        .sum()
    )
    product_a = posexplode(F.slice("basket", "start", PRODUCTS_PER_TASK)).alias(
        "offset", "product_a"
    )
    product_b = explode(F.slice("basket", expr("start + offset + 1"), size("basket")))
    pair_counts = (
        basket_chunks.select("*", product_a)
        .select("product_a", product_b.alias("product_b"), "baskets")
        .groupBy("product_a", "product_b")
        .agg(F.sum("baskets").alias("baskets_both"))
        .filter(col("baskets_both") >= min_baskets)
        .join(product_counts.toDF("product_a", "baskets_a"), "product_a")
        .join(product_counts.toDF("product_b", "baskets_b"), "product_b")
    )
    confidence_a_to_b = ratio("baskets_both", "baskets_a")
    return pair_counts.select(
        *("product_a", "product_b", "baskets_a", "baskets_b", "baskets_both"),
        *alias_columns(
            confidence_a_to_b=confidence_a_to_b,
            confidence_b_to_a=ratio("baskets_both", "baskets_b"),
            lift=confidence_a_to_b
            * ratio(distinct_baskets.agg(F.sum("baskets")).scalar(), "baskets_b"),
        ),
    )


def _aggregate_baskets(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Count the orders per distinct sorted ``basket``, with one row per chunk ``start`` index."""
    valid_items = items.filter("quantity > 0").join(products, "product_id", "left_semi")
    order_baskets = valid_items.groupBy("order_id").agg(
        sort_array(collect_set("product_id")).alias("basket")
    )
    chunk_starts = sequence(lit(1), size("basket"), lit(PRODUCTS_PER_TASK))
    return (
        join_on_order_id(
            order_baskets, orders.filter(is_net_order()).select("order_id").distinct()
        )
        .select("basket", explode(chunk_starts).alias("start"))
        .groupBy("basket", "start")
        .agg(count("*").alias("baskets"))
    )
