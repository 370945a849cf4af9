"""Row-level payment transformations and per-payer aggregates for the retention reports.

A *payer* is any non-null ``customer_id`` in the payments, whether or not it is a known subscriber.
Every payment counts as activity, including refunds and duplicate charges. The as-of date is the
latest payment date, never the system date.

Reports start from one row per payer, or per payer and month. Both use partial aggregation before
the shuffle, so a reseller with millions of payments does not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
)

from tallyworks.functions.columns import alias_columns
from tallyworks.functions.dates import truncate_to_month, calendar_months_between
from tallyworks.operators.keys import first_per_key, enrich_with_dimension


def latest_payment_date(payments: DataFrame) -> Column:
    """Return the latest payment date as a scalar subquery."""
    return payments.agg(F.max("transaction_date")).scalar()


def aggregate_by_payer(payments: DataFrame) -> DataFrame:
    """Compute ``first_tx``, ``last_tx``, ``tx_count``, ``total_revenue`` and ``months`` per payer.

    ``months`` lists the distinct payment months in ascending order, so its length is bounded by
    the date range. Spark prunes any columns that a report does not use.
    """
    return (
        _get_identified_payments(payments)
        .groupBy("customer_id")
        .agg(*payment_aggregates(), sort_array(collect_set("month")).alias("months"))
    )


def payment_aggregates() -> list[Column]:
    return alias_columns(
        first_tx=F.min("transaction_date"),
        last_tx=F.max("transaction_date"),
        tx_count=count("*"),
        total_revenue=F.sum("amount"),
    )


def latest_plan() -> Column:
    """Return an aggregate expression for the plan of the latest payment, by date and then id."""
    return max_by("plan", struct("transaction_date", "transaction_id"))


def aggregate_by_payer_month(payments: DataFrame, **aggregates: Column) -> DataFrame:
    """Group payments by payer and ``month`` and compute the given aggregates."""
    return (
        _get_identified_payments(payments)
        .groupBy("customer_id", "month")
        .agg(*alias_columns(**aggregates))
    )


def monthly_activity(payments: DataFrame) -> DataFrame:
    """Return the distinct (payer, month) pairs that have a payment."""
    return _get_identified_payments(payments).select("customer_id", "month").distinct()


def filter_to_subscribers(df: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Keep the rows whose ``customer_id`` matches a subscriber."""
    matched = df.join(subscribers.select("customer_id"), "customer_id", "left_semi")
    return matched.select(df.columns)


def enrich_transactions(payments: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Enrich each payment with its month and the subscriber's cohort, channel and contracted plan.

    Payments without a matching subscriber are kept, with ``matched`` set to false.
    """
    attributes = subscribers.select(
        "customer_id",
        truncate_to_month("signup_date").alias("cohort_month"),
        "acq_channel",
        col("plan").alias("customer_plan"),
    )
    return enrich_with_dimension(_with_month(payments), attributes, "customer_id")


def clean_transactions(payments: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Deduplicate to the first payment per subscriber and month, by date and then id."""
    first_payments = first_per_key(
        _get_identified_payments(payments),
        ["customer_id", "month"],
        ["transaction_date", "transaction_id"],
    )
    return filter_to_subscribers(first_payments, subscribers)


def generate_monthly_charges(
    subscribers: DataFrame, months: Column, until: Column
) -> DataFrame:
    """Generate each subscriber's first ``months`` charges that are due on or before ``until``.

    Charge dates are always offset from the signup date, so 31 January is followed by the last day
    of February and then by 31 March.
    """
    return (
        subscribers.filter(months > 0)
        .withColumn("charge_no", explode(sequence(lit(0), months - 1)))
        .select(
            "customer_id",
            "charge_no",
            add_months("signup_date", "charge_no").alias("charge_date"),
            "plan",
            col("monthly_price").alias("amount"),
        )
        .filter(col("charge_date") <= until)
    )


def billing_schedule(payments: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Generate the charges due by the as-of date, through each subscriber's last payment month."""
    return generate_monthly_charges(
        subscribers.join(aggregate_by_payer(payments), "customer_id"),
        months=calendar_months_between("signup_date", "last_tx") + 1,
        until=latest_payment_date(payments),
    )


def _with_month(payments: DataFrame) -> DataFrame:
    return payments.withColumn("month", truncate_to_month("transaction_date"))


def _get_identified_payments(payments: DataFrame) -> DataFrame:
    return _with_month(payments).filter(isnotnull("customer_id"))
