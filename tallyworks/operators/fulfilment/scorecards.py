"""On-time performance and cost of the curated shipments, based on their stored status.

Means include failed shipments, whose durations are also populated.

The reports take ``metrics_df``: rows of additive counts and sums. Shipment-level rows work, but a
job with several reports passes the output of ``aggregate_by_lane`` so the table is scanned once.
Either way, partial aggregation reduces a warehouse with most of the volume to one row per task,
and the windows process only one row per warehouse, carrier or day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    struct,
    unix_date,
    when,
)

from tallyworks.functions.arithmetic import (
    to_money,
    percent,
    ratio,
    rounded_percent,
    rounded_ratio,
)
from tallyworks.functions.columns import alias_columns
from tallyworks.functions.dates import truncate_to_week
from tallyworks.operators.reshape import grand_total, with_threshold_band
from tallyworks.sources.schemas import FAILED, LATE, ON_TIME

# A warehouse is critical below 80% on time, and on target at 90% or above.
ON_TIME_TARGET_PCT = 90
ON_TIME_BANDS = (80, ON_TIME_TARGET_PCT)

_OUTCOMES = {"on_time": ON_TIME, "late": LATE, "failed": FAILED}
_AMOUNTS = ("processing_days", "transit_days", "total_days", "shipping_cost")


def with_outcome_counts(shipments: DataFrame) -> DataFrame:
    """Add a ``shipments`` count of 1 and 0/1 ``on_time``, ``late`` and ``failed`` indicators."""
    flags = {
        name: (col("status") == status).cast("int")
        for name, status in _OUTCOMES.items()
    }
    return shipments.withColumns({"shipments": lit(1), **flags})


def aggregate_totals(metrics_df: DataFrame, *group_cols: str) -> DataFrame:
    """Sum the shipment counts, durations and cost per group."""
    sum_exprs = [
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("shipments", *_OUTCOMES, *_AMOUNTS)
    ]
    return metrics_df.groupBy(*group_cols).agg(*map(expr, sum_exprs))


def aggregate_by_lane(shipments: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate shipments by warehouse, carrier, product line and ``group_cols``.

    Include the date in ``group_cols`` for time series reports.
    """
    lane_cols = ("warehouse_id", "warehouse_city", "carrier", "product_line")
    return aggregate_totals(with_outcome_counts(shipments), *lane_cols, *group_cols)


def service_levels(metrics_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return unrounded on-time and failure rates, mean cost and durations per group, for charts."""
    return aggregate_totals(metrics_df, *group_cols).select(
        *group_cols,
        "shipments",
        *alias_columns(
            on_time_pct=percent("on_time", "shipments"),
            failed_pct=percent("failed", "shipments"),
            avg_cost=ratio("shipping_cost", "shipments"),
            avg_lead_time=ratio("total_days", "shipments"),
            avg_processing_days=ratio("processing_days", "shipments"),
            avg_transit_days=ratio("transit_days", "shipments"),
        ),
    )


def operations_kpis(metrics_df: DataFrame) -> DataFrame:
    """Return one row with the percentage of each outcome and the mean durations and cost."""
    return aggregate_totals(metrics_df).select(
        "shipments",
        *alias_columns(
            on_time_pct=_percent_of_shipments("on_time"),
            late_pct=_percent_of_shipments("late"),
            failed_pct=_percent_of_shipments("failed"),
            avg_lead_time_days=_mean_per_shipment("total_days"),
            avg_processing_days=_mean_per_shipment("processing_days"),
            avg_transit_days=_mean_per_shipment("transit_days"),
            avg_shipping_cost=_mean_per_shipment("shipping_cost"),
        ),
    )


def warehouse_sla(metrics_df: DataFrame) -> DataFrame:
    """Return SLA metrics per warehouse and city, worst first, banded by unrounded on-time rate."""
    on_time_pct = percent("on_time", "shipments")
    warehouse_totals_df = aggregate_totals(metrics_df, "warehouse_id", "warehouse_city")
    return (
        with_threshold_band(warehouse_totals_df, on_time_pct, ON_TIME_BANDS)
        .orderBy(on_time_pct, "warehouse_id", "warehouse_city")
        .select(
            "warehouse_id",
            "warehouse_city",
            "shipments",
            *alias_columns(
                on_time_pct=_percent_of_shipments("on_time"),
                avg_processing_days=_mean_per_shipment("processing_days"),
                avg_transit_days=_mean_per_shipment("transit_days"),
                avg_lead_time=_mean_per_shipment("total_days"),
                avg_cost=_mean_per_shipment("shipping_cost"),
            ),
            "band",
        )
    )


def carrier_scorecard(metrics_df: DataFrame) -> DataFrame:
    """Return performance and cost metrics per carrier, highest on-time rate first.

    ``cost_per_on_time_delivery`` divides the carrier's total cost by its on-time delivery count.
    ``avg_cost_over_on_time_count`` divides the mean cost by that count. It shrinks with volume and
    has little analytical value, but is kept for comparison with figures computed that way.
    """
    shipments_times_on_time = col("shipments").cast("decimal(18,0)") * col("on_time")
    return (
        aggregate_totals(metrics_df, "carrier")
        .select(
            "carrier",
            "shipments",
            *alias_columns(
                on_time_pct=_percent_of_shipments("on_time"),
                failed_pct=_percent_of_shipments("failed"),
                avg_transit_days=_mean_per_shipment("transit_days"),
                avg_cost=_mean_per_shipment("shipping_cost"),
                cost_per_on_time_delivery=rounded_ratio("shipping_cost", "on_time"),
                avg_cost_over_on_time_count=rounded_ratio(
                    "shipping_cost", shipments_times_on_time
                ),
            ),
        )
        .orderBy(desc("on_time_pct"), "carrier")
    )


def daily_on_time(
    metrics_df: DataFrame,
    days: int = 30,
    *,
    min_days: int = 1,
    calendar_days: bool = False,
    rounded: bool = True,
) -> DataFrame:
    """Return the on-time rate per ship date and a shipment-weighted rolling rate.

    The window covers the last ``days`` dates with shipments, or calendar days if ``calendar_days``
    is set. The rolling rate is null if the window has fewer than ``min_days`` dates with shipments.
    """
    date_window = Window.orderBy(unix_date("ship_date"))
    rolling_window = (
        date_window.rangeBetween if calendar_days else date_window.rowsBetween
    )(1 - days, 0)
    percent_fn = rounded_percent if rounded else percent
    rolling_pct = percent_fn(
        F.sum("on_time").over(rolling_window), F.sum("shipments").over(rolling_window)
    )
    has_min_days = count("*").over(rolling_window) >= min_days
    return (
        aggregate_totals(metrics_df, "ship_date")
        .select(
            "ship_date",
            "shipments",
            percent_fn("on_time", "shipments").alias("on_time_pct"),
            when(has_min_days, rolling_pct).alias(f"rolling_{days}d_on_time_pct"),
        )
        .orderBy("ship_date")
    )


def weekly_service(metrics_df: DataFrame) -> DataFrame:
    """Return service levels per ship week, overall and by warehouse, carrier and product line."""
    dimensions = {
        "warehouse": "warehouse_id",
        "carrier": "carrier",
        "product_line": "product_line",
        "all": lit("all"),
    }
    groupings = [
        struct(*alias_columns(dimension=lit(name), label=column))
        for name, column in dimensions.items()
    ]
    exploded_df = metrics_df.select(
        "*",
        truncate_to_week("ship_date").alias("week_start"),
        inline(array(*groupings)),
    )
    return (
        service_levels(exploded_df, "week_start", "dimension", "label")
        .drop("avg_cost", "avg_lead_time")
        .withColumn("below_target", col("on_time_pct") < ON_TIME_TARGET_PCT)
    )


def status_mix(metrics_df: DataFrame, group_col: str = "product_line") -> DataFrame:
    """Return the count and unrounded percentage of each outcome per group."""
    pct_cols = [
        percent(outcome, "shipments").alias(f"{outcome}_pct") for outcome in _OUTCOMES
    ]
    return aggregate_totals(metrics_df, group_col).select(
        group_col, "shipments", *_OUTCOMES, *pct_cols
    )


def on_time_excluding(
    metrics_df: DataFrame, group_col: str = "warehouse_id"
) -> DataFrame:
    """Return each group's leave-one-out on-time rate, to show its impact on the overall rate."""
    total_on_time = grand_total("on_time")
    total_shipments = grand_total("shipments")
    return (
        aggregate_totals(metrics_df, group_col)
        .select(
            group_col,
            "shipments",
            *alias_columns(
                on_time_pct=percent("on_time", "shipments"),
                overall_on_time_pct=percent(total_on_time, total_shipments),
                on_time_pct_without=percent(
                    total_on_time - col("on_time"), total_shipments - col("shipments")
                ),
            ),
        )
        .orderBy(desc("on_time_pct_without"), group_col)
    )


def failure_hotspots(metrics_df: DataFrame) -> DataFrame:
    """Compare each warehouse and carrier pair's share of failures with its share of shipments."""
    return (
        aggregate_totals(metrics_df, "warehouse_id", "carrier")
        .select(
            "warehouse_id",
            "carrier",
            "shipments",
            *alias_columns(
                failures="failed",
                failure_rate_pct=percent("failed", "shipments"),
                share_of_failures_pct=percent("failed", grand_total("failed")),
                share_of_shipments_pct=percent("shipments", grand_total("shipments")),
            ),
        )
        .orderBy(desc("failures"), "warehouse_id", "carrier")
    )


def carrier_switch_savings(
    metrics_df: DataFrame, preferred: str = "DHL", failure_cost: int = 40
) -> DataFrame:
    """Estimate savings from moving each other carrier's volume to the ``preferred`` carrier.

    Uses the preferred carrier's rates from the same warehouse. Each failed shipment adds
    ``failure_cost`` to its shipping cost, for refunds and reshipping.
    """
    volume, cost = col("shipments"), col("cost")
    is_preferred = col("carrier") == preferred
    preferred_metrics = when(is_preferred, struct("shipments", "failed", "cost"))
    preferred_volume = col("preferred.shipments")
    switched_cost_numerator = volume * col("preferred.cost")
    return (
        aggregate_totals(metrics_df, "warehouse_id", "carrier")
        .withColumn("cost", col("shipping_cost") + col("failed") * failure_cost)
        .withColumn(
            "preferred",
            F.max(preferred_metrics).over(Window.partitionBy("warehouse_id")),
        )
        .filter(~is_preferred)
        .select(
            "warehouse_id",
            "carrier",
            "shipments",
            *alias_columns(
                failures="failed",
                current_cost=to_money(cost),
                switched_failures=volume * ratio("preferred.failed", preferred_volume),
                switched_cost=ratio(switched_cost_numerator, preferred_volume),
                saving=rounded_ratio(
                    cost * preferred_volume - switched_cost_numerator, preferred_volume
                ),
            ),
        )
    )


def _percent_of_shipments(count_col: str) -> Column:
    return rounded_percent(count_col, "shipments")


def _mean_per_shipment(total_col: str) -> Column:
    return rounded_ratio(total_col, "shipments")
