"""Sales KPIs: overall, by month, region and channel, and by week."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    expr,
    isnotnull,
    lit,
    row_number,
    unix_date,
    when,
)

from tallyworks.functions.arithmetic import (
    growth_percent,
    to_money,
    zero_if_null,
    percent,
    ratio,
    rounded_percent,
    rounded_ratio,
    sum_where,
)
from tallyworks.functions.columns import alias_columns
from tallyworks.functions.dates import truncate_to_month, truncate_to_week
from tallyworks.operators.reshape import join_aggregates, union_by_name
from tallyworks.operators.sales.facts import (
    has_status,
    is_net_order,
    join_on_order_id,
    line_aggregates,
    compute_net_order_totals,
    filter_orders,
    compute_order_totals,
    with_region,
)
from tallyworks.sources.schemas import COMPLETED, RETURNED

# A customer counts as active for this many days after completing an order.
ACTIVE_DAYS = 90

DAYS_TO_SAME_WEEK_LAST_YEAR = 364

_ORDER_AGGREGATE_COLUMNS = (
    "order_count",
    "returned_orders",
    "net_revenue",
    "gross_profit",
    "completed_revenue",
    "completed_orders",
)


def revenue_margin(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row with net revenue, gross profit and gross margin."""
    revenue = F.sum("revenue")
    profit = F.sum("gross_profit")
    return compute_net_order_totals(items, orders).agg(
        *alias_columns(
            net_revenue=to_money(revenue),
            gross_profit=to_money(profit),
            gross_margin_pct=rounded_percent(profit, revenue),
        )
    )


def average_order_value(
    items: DataFrame, orders: DataFrame, basis: str = "completed"
) -> DataFrame:
    """Return one row with the mean revenue of ``'completed'`` or ``'net'`` orders with lines."""
    if basis not in ("completed", "net"):
        raise ValueError(f"basis must be 'completed' or 'net', not {basis!r}")
    eligible_orders = (
        orders.filter(has_status(COMPLETED)) if basis == "completed" else orders
    )
    aov = rounded_ratio(F.sum("revenue"), count("*"))
    return compute_net_order_totals(items, eligible_orders).agg(aov.alias("aov"))


def return_rate(orders: DataFrame, *, rounded: bool = True) -> DataFrame:
    """Return one row with returned orders as a percentage of all orders, including cancelled."""
    percent_fn = rounded_percent if rounded else percent
    rate = percent_fn(count_if(has_status(RETURNED)), count("*"))
    return (
        orders.select("order_id", "status")
        .distinct()
        .agg(rate.alias("return_rate_pct"))
    )


def active_customers(orders: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """Return one row with the number of active customers.

    A customer is active if they completed an order at most ``days`` before the latest order date.
    """
    cutoff_date = orders.agg(date_sub(F.max("order_date"), days)).scalar()
    recent_orders = orders.filter(
        has_status(COMPLETED) & (col("order_date") >= cutoff_date)
    )
    return recent_orders.agg(
        count_distinct("customer_id").alias(f"active_customers_{days}d")
    )


def sales_kpi_report(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row with revenue, profit, margin, AOV, return rate and active customers.

    Order lines are joined to orders only once.
    """
    return compute_kpis_from_order_totals(compute_order_totals(items, orders), orders)


def compute_kpis_from_order_totals(
    order_totals: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute the ``sales_kpi_report`` KPIs from the output of ``compute_order_totals``."""
    kpis = order_totals.agg(*_order_aggregates()).select(
        *alias_columns(
            net_revenue=to_money("net_revenue"),
            gross_profit=to_money("gross_profit"),
            **_order_rate_columns(),
        )
    )
    return join_aggregates(kpis, active_customers(orders))


def sales_headline(customer_totals: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row of unrounded KPIs over the fact lines. AOV includes returned orders."""
    revenue = zero_if_null(F.sum("revenue"))
    profit = zero_if_null(F.sum("gross_profit"))
    order_count = zero_if_null(F.sum("order_count"))
    kpis = customer_totals.agg(
        *alias_columns(
            net_revenue=to_money(revenue),
            gross_profit=to_money(profit),
            gross_margin_pct=percent(profit, revenue),
            fact_lines=zero_if_null(F.sum("line_count")),
            order_count=order_count,
            customer_count=count("*"),
            aov=ratio(revenue, order_count),
        )
    )
    return join_aggregates(kpis, return_rate(orders, rounded=False))


def sales_kpi_slices(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    regions: Sequence[str] | None = None,
    channels: Sequence[str] | None = None,
) -> DataFrame:
    """Build a cube of sales KPIs by month, region and channel. A null dimension marks a subtotal.

    The optional filters match those of ``filter_orders``.

    A cube with a distinct count would expand every order into eight rows before the shuffle.
    Instead, each customer is counted on their first row per month, per channel and overall. These
    counts are additive, so the cube's input can be pre-aggregated to one row per cell.
    """
    filtered_orders = filter_orders(orders, customers, start, end, channels=channels)
    customer_totals = with_region(
        compute_order_totals(items, filtered_orders)
        .groupBy(
            "customer_id", truncate_to_month("order_date").alias("month"), "channel"
        )
        .agg(*_order_aggregates()),
        customers,
    )
    if regions is not None:
        customer_totals = customer_totals.filter(col("region").isin(list(regions)))

    def customer_id_on_first_row(*partition_cols: str) -> Column:
        window = Window.partitionBy("customer_id", *partition_cols).orderBy(
            "month", "channel"
        )
        return when(row_number().over(window) == 1, col("customer_id"))

    customer_id_cols = {
        "in_cell": col("customer_id"),
        "in_month": customer_id_on_first_row("month"),
        "in_all": customer_id_on_first_row(),
        "in_channel": customer_id_on_first_row("channel"),
    }
    sum_exprs = [F.sum(name).alias(name) for name in _ORDER_AGGREGATE_COLUMNS]
    cell_totals = (
        customer_totals.withColumns(customer_id_cols)
        .groupBy("month", "region", "channel")
        .agg(*sum_exprs, *(count(name).alias(name) for name in customer_id_cols))
    )
    cube = cell_totals.cube("month", "region", "channel").agg(
        *sum_exprs, *(F.sum(name).alias(name) for name in customer_id_cols)
    )
    by_month = isnotnull("month")
    by_channel = isnotnull("channel")
    return cube.select(
        "month",
        "region",
        "channel",
        "order_count",
        *alias_columns(
            customer_count=when(by_month & by_channel, col("in_cell"))
            .when(by_month, col("in_month"))
            .when(by_channel, col("in_channel"))
            .otherwise(col("in_all")),
            net_revenue=to_money(zero_if_null("net_revenue")),
            gross_profit=to_money(zero_if_null("gross_profit")),
            **_order_rate_columns(),
        ),
    )


def weekly_trading_review(
    items: DataFrame,
    orders: DataFrame,
    funnel: DataFrame,
    min_peak_growth_pct: float = 20,
) -> DataFrame:
    """Compute sales KPIs and year-over-year revenue growth per week and channel.

    ``alert`` flags the week of 1 November, the start of peak season, if its growth is below
    ``min_peak_growth_pct``.
    """
    weekly_sales = (
        compute_order_totals(items, orders)
        .groupBy(truncate_to_week("order_date").alias("week_start"), "channel")
        .agg(*_order_aggregates())
    )
    conversion = funnel.groupBy(
        truncate_to_week("funnel_date").alias("week_start"), "channel"
    ).agg(
        rounded_percent(F.sum("purchases"), F.sum("sessions")).alias("conversion_pct")
    )
    prior_year_window = (
        Window.partitionBy("channel")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-DAYS_TO_SAME_WEEK_LAST_YEAR, -DAYS_TO_SAME_WEEK_LAST_YEAR)
    )
    revenue = zero_if_null("net_revenue")
    weekly = join_aggregates(
        weekly_sales, conversion, on=["week_start", "channel"]
    ).withColumn("earlier_revenue", F.sum(revenue).over(prior_year_window))
    growth = growth_percent(revenue, "earlier_revenue")
    is_peak_start = col("week_start") == truncate_to_week(
        expr("make_date(year(week_start), 11, 1)")
    )
    rates = _order_rate_columns()
    return weekly.select(
        "week_start",
        "channel",
        *alias_columns(
            order_count=zero_if_null("order_count"),
            net_revenue=to_money(revenue),
            margin_pct=rates["gross_margin_pct"],
            aov=rates["aov"],
            return_rate_pct=rates["return_rate_pct"],
            conversion_pct="conversion_pct",
            yoy_growth_pct=growth,
            alert=coalesce(is_peak_start & (growth < min_peak_growth_pct), lit(False)),
        ),
    )


def compute_restatement(
    items: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Compare orders, returns and net revenue per month and channel across two order snapshots.

    The snapshots are unioned so that the order lines are joined only once.
    """
    snapshots = {"before": before, "after": after}
    orders = union_by_name(
        df.withColumn("state", lit(name)) for name, df in snapshots.items()
    )
    orders = orders.select(
        "order_id", "state", "order_date", "channel", "status"
    ).distinct()
    measures = {
        "orders": lambda in_state: count_if(in_state),
        "returned": lambda in_state: count_if(in_state & has_status(RETURNED)),
        "revenue": lambda in_state: to_money(
            sum_where(in_state & is_net_order(), "revenue")
        ),
    }
    agg_exprs = [
        measure(col("state") == state).alias(f"{name}_{state}")
        for name, measure in measures.items()
        for state in snapshots
    ]
    order_totals = join_on_order_id(
        orders, items.groupBy("order_id").agg(*line_aggregates()), "left"
    )
    return order_totals.groupBy(
        truncate_to_month("order_date").alias("month"), "channel"
    ).agg(*agg_exprs)


def _order_aggregates() -> list[Column]:
    """Return the additive aggregates over ``compute_order_totals`` used to derive the KPIs."""
    completed_revenue = when(has_status(COMPLETED), col("revenue"))
    return alias_columns(
        order_count=count("*"),
        returned_orders=count_if(has_status(RETURNED)),
        net_revenue=F.sum(when(is_net_order(), col("revenue"))),
        gross_profit=F.sum(when(is_net_order(), col("gross_profit"))),
        completed_revenue=F.sum(completed_revenue),
        completed_orders=count(completed_revenue),
    )


def _order_rate_columns() -> dict[str, Column]:
    return {
        "gross_margin_pct": rounded_percent("gross_profit", "net_revenue"),
        "aov": rounded_ratio("completed_revenue", "completed_orders"),
        "return_rate_pct": rounded_percent("returned_orders", "order_count"),
    }
