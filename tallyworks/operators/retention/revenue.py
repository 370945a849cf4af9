"""Monthly recurring revenue (MRR) trends, movements and plan migrations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_distinct,
    count_if,
    expr,
    isnull,
    lag,
    lead,
    when,
)

from tallyworks.functions.arithmetic import to_money, zero_if_null, percent, sum_where
from tallyworks.functions.columns import alias_columns
from tallyworks.functions.dates import truncate_to_month
from tallyworks.operators.reshape import fill_calendar, join_aggregates, union_by_name
from tallyworks.operators.retention.billing import latest_plan, aggregate_by_payer_month
from tallyworks.operators.retention.churn import monthly_churn

DUPLICATE = "duplicate"


def compute_monthly_billing(payments: DataFrame, flows: DataFrame) -> DataFrame:
    """Add ``mrr`` and ``last_payment`` to the payer flows, including months with no payers."""
    revenue = payments.groupBy(
        truncate_to_month("transaction_date").alias("month")
    ).agg(
        *alias_columns(
            mrr=to_money(F.sum("amount")), last_payment=F.max("transaction_date")
        )
    )
    monthly_billing = join_aggregates(revenue, flows, on=["month"])
    return monthly_billing.fillna(0, ["active_customers", "new_customers"])


def mrr_trend(payments: DataFrame) -> DataFrame:
    """Compute monthly payment totals, including extras and refunds, and distinct payer counts."""
    return (
        payments.groupBy(truncate_to_month("transaction_date").alias("month"))
        .agg(
            *alias_columns(
                mrr=to_money(F.sum("amount")), active=count_distinct("customer_id")
            )
        )
        .orderBy("month")
    )


def compute_month_close(
    valid_payments: DataFrame, excluded_payments: DataFrame, flows: DataFrame
) -> DataFrame:
    """Split each month's billed amount into rejected, duplicate and recurring, and add churn.

    ``valid_payments`` has one payment per payer and month, and ``flows`` is the corresponding
    output of ``compute_payer_flows``. ``excluded_payments`` has all other payments; those whose
    ``reason`` is not ``DUPLICATE`` count as rejected.
    """
    reason = col("reason")
    by_month = union_by_name([valid_payments, excluded_payments]).groupBy(
        truncate_to_month("transaction_date").alias("month")
    )
    amounts = by_month.agg(
        *alias_columns(
            billed_amount=to_money(F.sum("amount")),
            rejected_amount=to_money(sum_where(reason != DUPLICATE, "amount")),
            duplicate_amount=to_money(sum_where(reason == DUPLICATE, "amount")),
            mrr=to_money(sum_where(reason.isNull(), "amount")),
            active_customers=count_if(reason.isNull()),
        )
    )
    return amounts.join(
        monthly_churn(flows), expr("month = churn_month"), "left"
    ).select(
        *amounts.columns,
        zero_if_null("churned_customers").alias("churned_customers"),
        percent("churned_customers", "active_in_prev_month").alias("churn_pct"),
    )


def mrr_movements(payments: DataFrame) -> DataFrame:
    """Compute the MRR bridge from opening to closing balance for each calendar month.

    Closing is opening plus new, reactivated and expansion, minus contraction and churned. Churned
    MRR is derived as opening MRR minus the amount carried over by retained payers, so no rows are
    needed for a payer's inactive months.
    """
    payer_window = Window.partitionBy("customer_id").orderBy("month")
    prev_paid_month = lag("month").over(payer_window)
    prev_month_spend = when(
        prev_paid_month == add_months("month", -1), lag("spend").over(payer_window)
    )
    payer_months = aggregate_by_payer_month(
        payments, spend=F.sum("amount")
    ).withColumns({"is_new": prev_paid_month.isNull(), "carried": prev_month_spend})
    change = col("spend") - col("carried")
    movements = payer_months.groupBy("month").agg(
        *alias_columns(
            new=sum_where(col("is_new"), "spend"),
            reactivated=sum_where(~col("is_new") & isnull("carried"), "spend"),
            expansion=sum_where(change > 0, change),
            contraction=sum_where(change < 0, -change),
            carried=zero_if_null(F.sum("carried")),
            closing=F.sum("spend"),
        )
    )
    opening = zero_if_null(lag("closing").over(Window.orderBy("month")))
    return (
        fill_calendar(movements, "month", unit="month")
        .select(
            "month",
            *alias_columns(
                opening_mrr=to_money(opening),
                new_mrr=to_money("new"),
                reactivated_mrr=to_money("reactivated"),
                expansion_mrr=to_money("expansion"),
                contraction_mrr=to_money("contraction"),
                churned_mrr=to_money(opening - col("carried")),
                closing_mrr=to_money("closing"),
            ),
        )
        .orderBy("month")
    )


def plan_migrations(payments: DataFrame) -> DataFrame:
    """Compute month-over-month plan transition counts and rates.

    ``to_plan`` is null if the payer did not pay in the next month. The latest month is excluded
    because its transitions are not yet known.
    """
    payer_window = Window.partitionBy("customer_id").orderBy("month")
    pays_next_month = lead("month").over(payer_window) == add_months("month", 1)
    transitions = (
        aggregate_by_payer_month(payments, from_plan=latest_plan())
        .withColumn(
            "to_plan", when(pays_next_month, lead("from_plan").over(payer_window))
        )
        .groupBy("month", "from_plan", "to_plan")
        .count()
    )
    from_plan_total = F.sum("payer_months").over(Window.partitionBy("from_plan"))
    return (
        transitions.withColumn(
            "latest_month", F.max("month").over(Window.partitionBy())
        )
        .filter("month < latest_month")
        .groupBy("from_plan", "to_plan")
        .agg(F.sum("count").alias("payer_months"))
        .withColumn("rate_pct", percent("payer_months", from_plan_total))
        .orderBy("from_plan", "to_plan")
    )
