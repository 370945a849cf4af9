"""Monthly payer acquisition, retention and churn.

``compute_payer_flows`` aggregates payers to one row per month. All other metrics derive from it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from tallyworks.functions.arithmetic import (
    zero_if_null,
    percent,
    ratio,
    rounded_percent,
    sum_where,
)
from tallyworks.functions.columns import alias_columns


def compute_payer_flows(payers: DataFrame) -> DataFrame:
    """Aggregate the output of ``aggregate_by_payer`` to one row per ``month`` with a payment.

    ``active_customers`` counts the month's payers and ``new_customers`` its first-time payers.
    ``stayed_from`` is the latest earlier month in which any of the month's payers paid, and
    ``stayed`` counts those who did. If that is the previous month (calendar or observed, depending
    on the churn definition), they count as retained; otherwise retention is zero.
    """
    return (
        payers.select("months", posexplode("months").alias("position", "month"))
        .groupBy("month", get("months", col("position") - 1).alias("paid_before"))
        .agg(count("*").alias("payers"))
        .groupBy("month")
        .agg(
            *alias_columns(
                active_customers=F.sum("payers"),
                new_customers=sum_where(isnull("paid_before"), "payers"),
                stayed_from=F.max("paid_before"),
                stayed=max_by("payers", "paid_before"),
            )
        )
    )


def new_vs_returning(flows: DataFrame) -> DataFrame:
    """Split each month's payer count into new and returning customers."""
    returning = expr("active_customers - new_customers AS returning_customers")
    return flows.select(
        "month", "new_customers", returning, "active_customers"
    ).orderBy("month")


def monthly_churn(flows: DataFrame, *, drop_open_month: bool = False) -> DataFrame:
    """Compute churn between calendar months, attributed to the month in which payers did not pay.

    The month after the data ends therefore shows 100% churn, unless ``drop_open_month`` is set.
    """
    month_window = Window.orderBy("month")
    churn_month = add_months("month", 1)
    next_row = lead(struct("month", "stayed_from", "stayed")).over(month_window)
    flows_with_next = flows.withColumn("next", next_row)
    if drop_open_month:
        flows_with_next = flows_with_next.filter(isnotnull("next"))
    has_retained = (col("next.month") == churn_month) & (
        col("next.stayed_from") == col("month")
    )
    churned = col("active_customers") - zero_if_null(
        when(has_retained, col("next.stayed"))
    )
    return flows_with_next.select(
        *alias_columns(
            churn_month=churn_month,
            churned_customers=churned,
            active_in_prev_month="active_customers",
            churn_rate_pct=rounded_percent(churned, "active_customers"),
        )
    ).orderBy("churn_month")


def monthly_churn_observed(flows: DataFrame) -> DataFrame:
    """Compute churn between consecutive observed months, so billing gaps do not count as churn."""
    previous_row = lag(struct("month", "active_customers")).over(
        Window.orderBy("month")
    )
    base = col("previous.active_customers")
    has_retained = col("stayed_from") == col("previous.month")
    churned = base - zero_if_null(when(has_retained, col("stayed")))
    return (
        flows.withColumn("previous", previous_row)
        .filter(isnotnull("previous"))
        .select(
            "month",
            *alias_columns(
                churned=churned, base=base, churn_pct=percent(churned, base)
            ),
        )
        .orderBy("month")
    )


def trailing_churn(observed_churn: DataFrame, months: int = 12) -> DataFrame:
    """Return one row with the unweighted mean churn over the last ``months`` and the latest rate."""
    recent_churn = observed_churn.orderBy(desc("month")).limit(months)
    return recent_churn.agg(
        *alias_columns(
            months_used=count("churn_pct").cast("int"),
            avg_churn_pct=avg("churn_pct"),
            latest_churn_pct=max_by("churn_pct", "month"),
        )
    )


def expected_lifetime(observed_churn: DataFrame, months: int = 12) -> DataFrame:
    """Return the trailing churn with the expected customer lifetime, in months, at that rate."""
    lifetime = ratio(lit(100), "avg_churn_pct")
    return trailing_churn(observed_churn, months).withColumn(
        "expected_lifetime_months", lifetime
    )


def churn_reduction_value(
    observed_churn: DataFrame, point_reductions: Sequence[float] = (0.5, 1.0, 2.0)
) -> DataFrame:
    """Estimate the customer lifetime gain for each percentage-point reduction in trailing churn.

    Lifetime value grows proportionally, by ``lifetime_gain_pct``. Reductions that would bring
    churn to zero or below are omitted.
    """
    baseline_lifetime = col("expected_lifetime_months")
    new_lifetime = ratio(lit(100), "churn_pct")
    return (
        expected_lifetime(observed_churn)
        .withColumn(
            "cut_points",
            explode(lit([float(reduction) for reduction in point_reductions])),
        )
        .withColumn("churn_pct", expr("avg_churn_pct - cut_points"))
        .filter("churn_pct > 0")
        .select(
            "cut_points",
            "churn_pct",
            *alias_columns(
                lifetime_months=new_lifetime,
                months_gained=new_lifetime - baseline_lifetime,
                lifetime_gain_pct=percent(
                    new_lifetime - baseline_lifetime, baseline_lifetime
                ),
            ),
        )
    )
