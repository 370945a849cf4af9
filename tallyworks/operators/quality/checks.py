"""Data quality checks and scores.

``count_violations_and_duplicates`` scans the data; the scores and reports build on its counts.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from tallyworks.functions.arithmetic import percent, rounded_percent
from tallyworks.functions.columns import ColumnOrName, as_column, alias_columns
from tallyworks.functions.dates import (
    SECONDS_PER_HOUR,
    truncate_to_day,
    seconds_between,
)
from tallyworks.operators.keys import find_duplicate_keys
from tallyworks.operators.quality.rules import (
    ALERTING_PROFILE,
    FEED_KEY,
    ROW_RULES,
    RULE_LABELS,
    SCORE_TARGET_PCT,
    ScoreProfile,
)
from tallyworks.operators.reshape import join_aggregates


def rule_hits(
    df: DataFrame, *group_cols: str, rules: Mapping[str, str] = ROW_RULES
) -> DataFrame:
    """Return ``rows_total`` and a violation count column named after each rule, per group."""
    violation_counts = [
        F.expr(f"count_if({predicate}) AS {name}") for name, predicate in rules.items()
    ]
    return df.groupBy(*group_cols).agg(
        count("*").alias("rows_total"), *violation_counts
    )


def count_violations_and_duplicates(
    df: DataFrame,
    *group_cols: str,
    key: str = FEED_KEY,
    rules: Mapping[str, str] = ROW_RULES,
) -> DataFrame:
    """Extend ``rule_hits`` with two duplicate counts. Works on any table.

    ``duplicate_keys`` counts the keys that occur more than once in the group, treating null as one
    key. ``extra_duplicate_rows`` counts the rows beyond the first for each of those keys.

    Violations and duplicates are aggregated separately. They read different columns, and this way
    only the key is shuffled, without a counter for each rule.
    """
    duplicate_exprs = {
        "duplicate_keys": "count(*)",
        "extra_duplicate_rows": "sum(occurrences - 1)",
    }
    duplicates_df = (
        find_duplicate_keys(df, [*group_cols, key])
        .groupBy(*group_cols)
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in duplicate_exprs.items()))
    )
    counts_df = join_aggregates(
        rule_hits(df, *group_cols, rules=rules), duplicates_df, on=group_cols
    )
    return counts_df.fillna(0, list(duplicate_exprs))


def issue_count(profile: ScoreProfile) -> Column:
    """Sum the profile's violation counts. A row can add several, so a score can be negative."""
    return F.expr(" + ".join(profile.counts))


def score_pct(issues: ColumnOrName, profile: ScoreProfile) -> Column:
    """Compute the score as 100 minus the issues as a percentage of ``rows_total``."""
    rows_minus_issues = col("rows_total") - as_column(issues)
    if profile.places is None:
        return percent(rows_minus_issues, "rows_total")
    return rounded_percent(rows_minus_issues, "rows_total", profile.places)


def dq_score(
    counts_df: DataFrame, profile: ScoreProfile, *group_cols: str
) -> DataFrame:
    """Return ``rows_total``, ``issues`` and ``dq_score_pct`` for each row of ``counts_df``.

    ``counts_df`` is the output of ``count_violations_and_duplicates``.
    """
    issues = issue_count(profile)
    return counts_df.select(
        *group_cols,
        "rows_total",
        *alias_columns(issues=issues, dq_score_pct=score_pct(issues, profile)),
    )


def dq_scorecard(
    counts_df: DataFrame, profile: ScoreProfile = ALERTING_PROFILE
) -> DataFrame:
    """Return the main counts and score as one row, using the profile's carrier and duplicate rules."""
    carrier_col = (
        "unknown_carrier" if "unknown_carrier" in profile.counts else "unlisted_carrier"
    )
    duplicates_col = (
        "duplicate_keys"
        if "duplicate_keys" in profile.counts
        else "extra_duplicate_rows"
    )
    return counts_df.select(
        "rows_total",
        *alias_columns(
            n_null_order_date="missing_order_date",
            n_null_wh_city="missing_warehouse_city",
            n_null_delivery="missing_delivery_date",
            n_bad_date="delivery_before_order",
            n_neg_cost="negative_cost",
            n_unknown_carrier=carrier_col,
            n_dup_keys=duplicates_col,
            dq_score_pct=score_pct(issue_count(profile), profile),
        ),
    )


def dq_rule_breakdown(counts_df: DataFrame) -> DataFrame:
    """Return each labelled rule's violation count and percentage of all rows, fewest first."""
    violation_counts = alias_columns(
        **{label: rule for rule, label in RULE_LABELS.items()}
    )
    return (
        counts_df.select("rows_total", *violation_counts)
        .unpivot("rows_total", None, "rule", "hits")
        .select("rule", "hits", percent("hits", "rows_total").alias("pct_of_rows"))
        .orderBy("hits", "rule")
    )


def dq_check(counts_df: DataFrame, check_name: str) -> DataFrame:
    """Return one check from ``dq_check_suite`` as a single row, with a column per metric.

    For any check except 'uniqueness', the cheaper ``rule_hits`` can supply the counts.
    """
    return counts_df.select(
        *alias_columns(check_name=lit(check_name), **_metrics_by_check()[check_name])
    )


def dq_check_suite(counts_df: DataFrame) -> DataFrame:
    """Return completeness, uniqueness, validity and carrier checks, one row per check and metric."""
    metric_structs = [
        struct(
            lit(check_name).alias("check_name"),
            lit(metric).alias("metric"),
            as_column(value).cast("decimal(38,3)").alias("value"),
        )
        for check_name, metrics in _metrics_by_check().items()
        for metric, value in metrics.items()
    ]
    return counts_df.select(inline(array(*metric_structs)))


def daily_dq_alerts(feed: DataFrame, target_pct: float = SCORE_TARGET_PCT) -> DataFrame:
    """Score each ship date and flag those below target. Duplicates only count within a day."""
    counts_df = count_violations_and_duplicates(
        feed.withColumn("ship_day", truncate_to_day("ship_date")), "ship_day"
    )
    scores_df = dq_score(counts_df, ALERTING_PROFILE, "ship_day")
    return scores_df.withColumn("alert", col("dq_score_pct") < target_pct)


def dq_freshness(feed: DataFrame, max_delay_hours: int = 24) -> DataFrame:
    """Return the count and percentage of rows loaded over ``max_delay_hours`` after dispatch."""
    delay_seconds = seconds_between("ship_date", "load_timestamp")
    late_rows = count_if(delay_seconds > max_delay_hours * SECONDS_PER_HOUR)
    return feed.agg(
        *alias_columns(
            check_name=lit("freshness"),
            rows_total=count("*"),
            late_rows=late_rows,
            late_arrival_pct=rounded_percent(late_rows, count("*"), places=3),
        )
    )


def _metrics_by_check() -> dict[str, dict[str, ColumnOrName]]:
    return {
        "completeness": {
            "rows_total": "rows_total",
            "missing_order_date": "missing_order_date",
            "missing_warehouse_city": "missing_warehouse_city",
            "missing_delivery_date": "missing_delivery_date",
            "critical_null_rate_pct": rounded_percent(
                "missing_field", "rows_total", places=3
            ),
        },
        "uniqueness": {
            "rows_total": "rows_total",
            "duplicate_keys": "duplicate_keys",
            "extra_duplicate_rows": "extra_duplicate_rows",
        },
        "validity": {
            "bad_date_order": "delivery_before_order",
            "negative_cost": "negative_cost",
            "extreme_lead_time": "extreme_lead_time",
        },
        "referential_integrity": {"unknown_carrier_rows": "unlisted_carrier"},
    }
