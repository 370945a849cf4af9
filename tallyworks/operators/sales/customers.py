"""Top customer rankings and revenue concentration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, desc, inline, lit, struct

from tallyworks.functions.arithmetic import (
    to_money,
    percent,
    rounded_percent,
    sum_where,
    truncated_divide,
)
from tallyworks.functions.columns import alias_columns
from tallyworks.operators.ranking import with_rank, with_running_total
from tallyworks.operators.sales.facts import (
    aggregate_by_customer,
    has_status,
    compute_net_order_totals,
)
from tallyworks.sources.schemas import COMPLETED
from tallyworks.workspace import checkpoint


def top_customers(
    items: DataFrame, orders: DataFrame, customers: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the top customers by completed-order revenue, with their share of the total."""
    completed_totals = aggregate_by_customer(
        compute_net_order_totals(items, orders.filter(has_status(COMPLETED))), customers
    )
    return get_top_customers_from_totals(completed_totals, limit)


def get_top_customers_from_totals(
    customer_totals: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the top ``aggregate_by_customer`` rows by revenue, with their share of the total."""
    customer_totals = checkpoint(
        customer_totals.select("customer_id", "country", "segment", "revenue")
    )
    share = rounded_percent(
        "revenue", customer_totals.agg(F.sum("revenue")).scalar(), places=4
    )
    return _get_top_by_revenue(customer_totals, limit).withColumns(
        {"revenue": to_money("revenue"), "share_of_total_pct": share}
    )


def top_customers_net(buyer_totals: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top buyers by net revenue, with their order counts."""
    return _get_top_by_revenue(buyer_totals, limit).select(
        "customer_id",
        "country",
        "segment",
        to_money("revenue").alias("revenue"),
        "order_count",
    )


def compute_pareto_share(
    buyer_totals: DataFrame, top_pcts: Sequence[int] = (10, 20)
) -> DataFrame:
    """Compute the revenue share of each top percentage of buyers, rounding the buyer count down."""

    def build_top_group_stats(top_pct: int) -> Column:
        is_top = col("rank") <= truncated_divide(col("population") * top_pct, 100)
        top_revenue = sum_where(is_top, "revenue")
        return struct(
            *alias_columns(
                top_pct=lit(top_pct),
                buyers=count("*"),
                top_buyers=count_if(is_top),
                top_revenue=to_money(top_revenue),
                share_pct=percent(top_revenue, F.sum("revenue")),
            )
        )

    group_stats = _rank_by_revenue(buyer_totals).agg(
        array(*map(build_top_group_stats, top_pcts)).alias("groups")
    )
    return group_stats.select(inline("groups"))


def get_vip_customers(buyer_totals: DataFrame, top_pct: int = 10) -> DataFrame:
    """Return the top ``top_pct`` percent of buyers by revenue, with rank and cumulative share."""
    ranked = _rank_by_revenue(buyer_totals, "region", "segment")
    top_buyers = ranked.filter(
        col("rank") <= truncated_divide(col("population") * top_pct, 100)
    )
    return with_running_total(top_buyers, "revenue", "revenue_so_far").select(
        "customer_id",
        col("rank").alias("revenue_rank"),
        "region",
        "segment",
        *alias_columns(
            revenue=to_money("revenue"),
            cumulative_share_pct=percent(
                "revenue_so_far", ranked.agg(F.sum("revenue")).scalar()
            ),
        ),
    )


def _get_top_by_revenue(customer_totals: DataFrame, limit: int) -> DataFrame:
    return customer_totals.orderBy(desc("revenue"), "customer_id").limit(limit)


def _rank_by_revenue(buyer_totals: DataFrame, *attributes: str) -> DataFrame:
    projected = buyer_totals.select("customer_id", "revenue", *attributes)
    return with_rank(projected, desc("revenue"), "customer_id")
