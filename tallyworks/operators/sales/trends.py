"""Net revenue over time.

Window functions run after order lines are aggregated by day or month, so their input size is
bounded by the number of calendar periods.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    expr,
    lag,
    lit,
    month,
    stack,
    unix_date,
    when,
    year,
)

from tallyworks.functions.arithmetic import (
    growth_percent,
    to_money,
    zero_if_null,
    percent,
    ratio,
)
from tallyworks.functions.columns import ColumnOrName, alias_columns
from tallyworks.functions.dates import truncate_to_month
from tallyworks.operators.reshape import fill_calendar, grand_total
from tallyworks.operators.sales.facts import (
    line_aggregates,
    get_net_order_lines,
    compute_net_order_totals,
    line_rollup_aggregates,
    with_category,
)

# The year-end peak: November and December.
PEAK_MONTHS = (11, 12)


def monthly_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute monthly net revenue and profit, with growth over the previous month with sales."""
    return _compute_mom_growth(
        _aggregate_net_by_period(items, orders, month=truncate_to_month("order_date"))
    )


def compute_monthly_revenue_from_totals(totals: DataFrame) -> DataFrame:
    """Compute the ``monthly_revenue`` metrics from pre-aggregated totals.

    ``totals`` must contain ``month`` and the ``line_aggregates`` columns.
    """
    return _compute_mom_growth(totals.groupBy("month").agg(*line_rollup_aggregates()))


def yoy_growth(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute year-over-year net revenue growth per month.

    Growth is null if the same month of the prior year is missing.
    """
    monthly_totals = _aggregate_net_by_period(
        items, orders, year=year("order_date"), month=month("order_date")
    )
    prior_year_window = Window.orderBy(expr("year * 12 + month")).rangeBetween(-12, -12)
    return (
        monthly_totals.withColumn("previous", F.sum("revenue").over(prior_year_window))
        .select(
            "year",
            "month",
            *alias_columns(
                revenue=to_money("revenue"),
                prev_year_revenue=to_money("previous"),
                yoy_growth_pct=growth_percent("revenue", "previous"),
            ),
        )
        .orderBy("year", "month")
    )


def trailing_revenue(items: DataFrame, orders: DataFrame, days: int = 30) -> DataFrame:
    """Compute daily net revenue with rolling sums over ``days`` trading days and calendar days."""
    date_window = Window.orderBy(unix_date("order_date"))
    trading_day_sum = F.sum("revenue").over(date_window.rowsBetween(1 - days, 0))
    calendar_day_sum = F.sum("revenue").over(date_window.rangeBetween(1 - days, 0))
    return (
        _aggregate_net_by_period(items, orders, order_date="order_date")
        .select(
            "order_date",
            to_money("revenue").alias("revenue"),
            to_money(trading_day_sum).alias(f"revenue_trailing_{days}d"),
            to_money(calendar_day_sum).alias(f"revenue_calendar_{days}d"),
        )
        .orderBy("order_date")
    )


def compute_seasonality(
    items: DataFrame, orders: DataFrame, peak_months: Sequence[int] = PEAK_MONTHS
) -> DataFrame:
    """Compute peak-month revenue share and each month's lift over the prior three-month average."""
    is_peak = month("month").isin(list(peak_months))
    trailing_window = Window.orderBy("month").rowsBetween(-3, -1)
    baseline = ratio(
        F.sum("revenue").over(trailing_window), count("*").over(trailing_window)
    )
    peak_revenue = zero_if_null(grand_total(when(is_peak, col("revenue"))))
    return (
        _aggregate_net_by_period(items, orders, month=truncate_to_month("order_date"))
        .select(
            "month",
            *alias_columns(
                revenue=to_money("revenue"),
                is_peak=is_peak,
                peak_share_pct=percent(peak_revenue, grand_total("revenue")),
                lift=ratio("revenue", baseline),
            ),
        )
        .orderBy("month")
    )


def compute_daily_category_revenue(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate net order lines into ``revenue`` and ``line_count`` per category and day."""
    return (
        with_category(get_net_order_lines(items, orders, "order_date"), products)
        .groupBy("category", "order_date")
        .agg(*line_aggregates())
        .select("category", "order_date", "revenue", "line_count")
    )


def build_category_time_series(daily_revenue: DataFrame) -> DataFrame:
    """Gap-fill ``compute_daily_category_revenue`` output at ``'day'`` and ``'month'`` grain."""
    periods = stack(
        lit(2), lit("day"), "order_date", lit("month"), truncate_to_month("order_date")
    ).alias("grain", "period_start")
    return (
        fill_calendar(daily_revenue, "order_date", by=["category"])
        .select("category", "revenue", "line_count", "is_gap", periods)
        .groupBy("grain", "category", "period_start")
        .agg(
            *alias_columns(
                revenue=to_money(F.sum("revenue")),
                line_count=F.sum("line_count"),
                is_gap=bool_and("is_gap"),
            )
        )
    )


def _aggregate_net_by_period(
    items: DataFrame, orders: DataFrame, **periods: ColumnOrName
) -> DataFrame:
    return (
        compute_net_order_totals(items, orders)
        .groupBy(*alias_columns(**periods))
        .agg(*line_rollup_aggregates())
    )


def _compute_mom_growth(monthly_totals: DataFrame) -> DataFrame:
    return (
        monthly_totals.withColumn(
            "previous", lag("revenue").over(Window.orderBy("month"))
        )
        .select(
            "month",
            *alias_columns(
                revenue=to_money("revenue"),
                gross_profit=to_money("gross_profit"),
                prev_month_revenue=to_money("previous"),
                mom_growth_pct=growth_percent("revenue", "previous"),
            ),
        )
        .orderBy("month")
    )
