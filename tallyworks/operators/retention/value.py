"""Historical lifetime value (LTV): each payer's revenue to date, not a forecast.

Throughout this module, ``payers`` is the output of ``aggregate_by_payer``.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    greatest,
    lead,
    lit,
    when,
)

from tallyworks.functions.arithmetic import to_money, zero_if_null, ratio, rounded_ratio
from tallyworks.functions.columns import alias_columns
from tallyworks.functions.dates import truncate_to_month, calendar_months_between
from tallyworks.operators.keys import force_sort_merge_join
from tallyworks.operators.ranking import compute_exact_median
from tallyworks.operators.reshape import grand_total, join_aggregates
from tallyworks.operators.retention.billing import (
    latest_payment_date,
    aggregate_by_payer_month,
)

# A subscriber counts as active for this many days after a payment.
ACTIVE_DAYS = 60


def subscription_headline(
    payments: DataFrame, subscribers: DataFrame, payers: DataFrame
) -> DataFrame:
    """Return a single row with customer counts, revenue, LTV and the latest month's billing.

    ``payers`` must contain only known subscribers; other payments are only counted as unmatched.
    It is read several times, so cache or checkpoint it first.
    """
    last_month = truncate_to_month(F.max("last_tx"))
    lifetime_totals = payers.agg(
        *alias_columns(
            payers=count("*"),
            matched_payments=zero_if_null(F.sum("tx_count")),
            total_revenue=to_money(zero_if_null(F.sum("total_revenue"))),
            avg_ltv=ratio(F.sum("total_revenue"), count("*")),
            last_month=last_month,
        )
    )
    recent_payments = payments.filter(
        col("transaction_date") >= payers.agg(last_month).scalar()
    )
    last_month_billing = (
        aggregate_by_payer_month(recent_payments, spend=F.sum("amount"))
        .join(payers.select("customer_id"), "customer_id")
        .agg(
            *alias_columns(
                mrr_last_month=to_money(zero_if_null(F.sum("spend"))),
                active_last_month=count("*"),
            )
        )
    )
    return join_aggregates(
        subscribers.agg(count("*").alias("customers")),
        payments.agg(count("*").alias("all_payments")),
        lifetime_totals,
        compute_exact_median(payers, "total_revenue", "customer_id", "median_ltv"),
        last_month_billing,
    ).selectExpr(
        "customers",
        "payers",
        "all_payments - matched_payments AS unmatched_payments",
        "total_revenue",
        "avg_ltv",
        "median_ltv",
        "last_month",
        "mrr_last_month",
        "active_last_month",
    )


def customer_summary(
    payers: DataFrame,
    subscribers: DataFrame,
    as_of: Column,
    active_days: int = ACTIVE_DAYS,
) -> DataFrame:
    """Summarize the payment history of each paying subscriber.

    Status is 'Active' if they paid at most ``active_days`` before ``as_of``, otherwise 'Churned'.
    """
    is_active = datediff(as_of, "last_tx") <= active_days
    return payers.join(subscribers, "customer_id").select(
        "customer_id",
        "plan",
        "acq_channel",
        "country",
        "first_tx",
        "last_tx",
        "tx_count",
        *alias_columns(
            total_revenue=to_money("total_revenue"),
            avg_tx_value=rounded_ratio("total_revenue", "tx_count"),
            lifespan_months=calendar_months_between("first_tx", "last_tx"),
            status=when(is_active, "Active").otherwise("Churned"),
        ),
    )


def compute_ltv_index(payers: DataFrame, subscribers: DataFrame, by: str) -> DataFrame:
    """Compute mean LTV by a subscriber attribute, indexed to the overall mean and the top group."""
    group_totals = (
        payers.join(force_sort_merge_join(subscribers), "customer_id")
        .groupBy(by)
        .agg(*alias_columns(customers=count("*"), total_revenue=F.sum("total_revenue")))
    )
    group_mean = ratio("total_revenue", "customers")
    overall_mean = ratio(grand_total("total_revenue"), grand_total("customers"))
    return group_totals.select(
        by,
        "customers",
        *alias_columns(
            avg_ltv=group_mean,
            total_revenue=to_money("total_revenue"),
            index_vs_overall=ratio(group_mean, overall_mean),
            index_vs_best=ratio(
                group_mean, F.max(group_mean).over(Window.partitionBy())
            ),
        ),
    ).orderBy(desc("avg_ltv"), by)


def ltv_by_channel(payers: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Compute the LTV index by acquisition channel, with the mean rounded to cents."""
    channel_ltv = compute_ltv_index(payers, subscribers, "acq_channel")
    return channel_ltv.withColumn(
        "avg_ltv", rounded_ratio("total_revenue", "customers")
    )


def ltv_by_plan(payers: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Compute the LTV index by signup plan, regardless of which plans were billed later."""
    return compute_ltv_index(payers, subscribers, "plan").drop("total_revenue")


def estimate_acquisition_spend(
    subscribers: DataFrame, cost_per_signup: Mapping[str, Decimal]
) -> DataFrame:
    """Estimate spend from each channel's cost per signup, returning one row per subscriber."""
    channel = col("acq_channel")
    rates = [
        when(channel == name, to_money(lit(cost)))
        for name, cost in cost_per_signup.items()
    ]
    return subscribers.select(
        channel, *alias_columns(spend_date="signup_date", amount=coalesce(*rates))
    )


def acquisition_payback(
    payments: DataFrame, subscribers: DataFrame, spend: DataFrame
) -> DataFrame:
    """Compute acquisition cost, revenue and payback period per channel and monthly cohort.

    ``spend`` has ``acq_channel``, ``spend_date`` and ``amount``, and is attributed to subscribers
    the channel acquired in the same month. ``cac`` and ``avg_ltv`` are spend and revenue per
    signup, including non-payers. ``payback_months`` is the number of months from signup until
    cumulative revenue first covers the spend. It is null if that has not happened within
    ``months_observed``, or if no spend was recorded. Payments before signup count in month 0.
    """
    cohort_keys = ["acq_channel", "cohort_month"]
    cohort_members = subscribers.select(
        "customer_id",
        "acq_channel",
        truncate_to_month("signup_date").alias("cohort_month"),
    )
    costs = spend.groupBy(
        "acq_channel", truncate_to_month("spend_date").alias("cohort_month")
    ).agg(F.sum("amount").alias("spend"))
    signups = cohort_members.groupBy(*cohort_keys).agg(count("*").alias("signups"))
    cohort_age = greatest(
        calendar_months_between("cohort_month", "month"), lit(0)
    ).alias("age")
    revenue_by_age = (
        aggregate_by_payer_month(payments, paid=F.sum("amount"))
        .join(cohort_members, "customer_id")
        .groupBy(*cohort_keys, cohort_age)
        .agg(F.sum("paid").alias("paid"))
    )
    month_zero_totals = [df.withColumn("age", lit(0)) for df in (signups, costs)]
    cumulative_window = Window.partitionBy(*cohort_keys).orderBy("age")
    is_paid_back = zero_if_null(F.sum("paid").over(cumulative_window)) >= F.sum(
        "spend"
    ).over(cumulative_window)
    cohorts = (
        join_aggregates(*month_zero_totals, revenue_by_age, on=[*cohort_keys, "age"])
        .withColumn("covered_at", when(is_paid_back, col("age")))
        .groupBy(*cohort_keys)
        .agg(
            *alias_columns(
                signups=zero_if_null(F.sum("signups")),
                spend=to_money(F.sum("spend")),
                revenue=to_money(zero_if_null(F.sum("paid"))),
                payback_months=F.min("covered_at"),
            )
        )
    )
    return cohorts.withColumns(
        {
            "cac": ratio("spend", "signups"),
            "avg_ltv": ratio("revenue", "signups"),
            "ltv_to_cac": ratio("revenue", "spend"),
            "months_observed": calendar_months_between(
                "cohort_month", latest_payment_date(payments)
            ),
        }
    )


def plan_upsell_value(payers: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Estimate the value of upgrading 1% of each plan's payers, and of acquiring 1% more.

    An upgrade moves to the plan with the next higher mean price, and is assumed to yield that
    plan's mean LTV. The most expensive plan has no upgrade.
    """
    plan_metrics = (
        payers.join(subscribers, "customer_id")
        .groupBy("plan")
        .agg(
            *alias_columns(
                customers=count("*"),
                avg_price=ratio(F.sum("monthly_price"), count("*")),
                avg_ltv=ratio(F.sum("total_revenue"), count("*")),
            )
        )
    )
    price_window = Window.orderBy("avg_price", "plan")
    one_percent = col("customers") / 100
    ltv = col("avg_ltv")
    return plan_metrics.withColumns(
        {
            "next_plan": lead("plan").over(price_window),
            "upgrade_value": one_percent * (lead(ltv).over(price_window) - ltv),
            "signup_value": one_percent * ltv,
        }
    )
