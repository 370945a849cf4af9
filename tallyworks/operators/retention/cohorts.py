"""Monthly retention by signup cohort.

A cohort is all subscribers who signed up in one month, including those who never paid.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, explode, when

from tallyworks.functions.arithmetic import percent, rounded_percent
from tallyworks.functions.columns import alias_columns
from tallyworks.functions.dates import truncate_to_month, calendar_months_between
from tallyworks.operators.keys import force_sort_merge_join


def compute_cohort_counts(payers: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Compute paying ``customers`` and ``cohort_size`` per ``cohort_month`` and ``month_index``.

    ``payers`` is the output of ``aggregate_by_payer``. The index counts months since signup, and
    is negative for payments before the signup month. Combinations with no payers are omitted.
    """
    cohorts = subscribers.select(
        "customer_id", truncate_to_month("signup_date").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    return (
        payers.join(force_sort_merge_join(cohorts), "customer_id")
        .select("cohort_month", explode("months").alias("month"))
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("customers"))
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("month_index"),
            "customers",
            "cohort_size",
        )
    )


def cohort_retention(cohort_counts: DataFrame) -> DataFrame:
    """Add a rounded ``retention_pct`` to the output of ``compute_cohort_counts``."""
    retention = rounded_percent("customers", "cohort_size")
    return cohort_counts.withColumn("retention_pct", retention).orderBy(
        "cohort_month", "month_index"
    )


def cohort_matrix(
    cohort_counts: DataFrame, max_cohorts: int = 18, max_index: int = 12
) -> DataFrame:
    """Pivot the latest cohorts' retention into ``m<index>`` heatmap columns; empty cells are null."""
    retention = percent("customers", "cohort_size")
    month_index = col("month_index")
    columns = [
        F.max(when(month_index == index, retention)).alias(f"m{index}")
        for index in range(max_index + 1)
    ]
    matrix = cohort_counts.groupBy("cohort_month").agg(*columns)
    return (
        matrix.orderBy(desc("cohort_month")).limit(max_cohorts).orderBy("cohort_month")
    )


def retention_curve(cohort_counts: DataFrame, max_index: int = 18) -> DataFrame:
    """Compute the unweighted mean retention across cohorts for each month since signup.

    A cohort with no payers at an index is skipped, not counted as 0. This excludes cohorts that
    are too recent, but also biases the curve upward where small cohorts have fully churned.
    """
    retention = percent("customers", "cohort_size")
    return (
        cohort_counts.filter(col("month_index").between(0, max_index))
        .groupBy("month_index")
        .agg(*alias_columns(avg_retention=avg(retention), cohorts=count("*")))
        .orderBy("month_index")
    )
