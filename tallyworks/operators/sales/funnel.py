"""Session-to-purchase conversion funnel: drop-off per channel and its revenue impact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    struct,
)

from tallyworks.functions.arithmetic import percent, ratio, rounded_percent
from tallyworks.functions.columns import alias_columns
from tallyworks.operators.sales.facts import compute_net_order_totals

# Maps each stage's count column to its label, in funnel order.
STAGES = {
    "sessions": "Sessions",
    "add_to_cart": "Add to Cart",
    "checkout": "Checkout",
    "purchases": "Purchase",
}


def daily_purchases(orders: DataFrame) -> DataFrame:
    """Compute the purchase stage by counting distinct orders of any status per day and channel."""
    purchases = count_distinct("order_id").alias("purchases")
    return orders.groupBy("order_date", "channel").agg(purchases)


def compute_overall_conversion(funnel: DataFrame) -> DataFrame:
    """Return a single row with total purchases as an unrounded percentage of total sessions."""
    return funnel.agg(
        percent(F.sum("purchases"), F.sum("sessions")).alias("conversion_pct")
    )


def channel_funnel(funnel: DataFrame) -> DataFrame:
    """Compute each channel's stage totals and their conversion rates, most purchases first."""
    rates = {
        "atc_rate_pct": rounded_percent("add_to_cart", "sessions"),
        "checkout_rate_pct": rounded_percent("checkout", "add_to_cart"),
        "purchase_rate_pct": rounded_percent("purchases", "checkout"),
        "overall_conv_pct": rounded_percent("purchases", "sessions"),
    }
    return (
        _sum_stages_by_channel(funnel)
        .withColumns(rates)
        .orderBy(desc("purchases"), "channel")
    )


def funnel_stages(funnel: DataFrame) -> DataFrame:
    """Return one row per channel and stage, with the share of channel sessions that reach it."""
    stages = [
        struct(
            *alias_columns(stage_no=lit(number), stage=lit(label), stage_count=column)
        )
        for number, (column, label) in enumerate(STAGES.items(), start=1)
    ]
    return (
        _sum_stages_by_channel(funnel)
        .select("channel", "sessions", inline(array(*stages)))
        .withColumn("pct_of_first", percent("stage_count", "sessions"))
        .drop("sessions")
        .orderBy("channel", "stage_no")
    )


def funnel_uplift_value(
    funnel: DataFrame, items: DataFrame, orders: DataFrame, uplift_points: float = 1
) -> DataFrame:
    """Estimate each channel's incremental orders and revenue from a higher add-to-cart rate.

    Assumes the additional carts convert at the current rate and average net order value.
    """
    channel_aov = (
        compute_net_order_totals(items, orders)
        .groupBy("channel")
        .agg(ratio(F.sum("revenue"), count("*")).alias("net_aov"))
    )
    extra_orders = (
        col("sessions") * (uplift_points / 100) * ratio("purchases", "add_to_cart")
    )
    return (
        _sum_stages_by_channel(funnel)
        .join(channel_aov, "channel", "left")
        .select(
            "channel",
            extra_orders.alias("extra_orders"),
            "net_aov",
            (extra_orders * col("net_aov")).alias("extra_revenue"),
        )
    )


def _sum_stages_by_channel(funnel: DataFrame) -> DataFrame:
    return funnel.groupBy("channel").agg(
        *(F.sum(stage).alias(stage) for stage in STAGES)
    )
