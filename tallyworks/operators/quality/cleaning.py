"""Deduplication and validation of the warehouse feed.

The feed is deduplicated to the earliest row per shipment id, treating null ids as one group. That
row is kept if it passes all ``CLEANING_RULES``; a later duplicate never replaces an invalid first
row. Strings are compared exactly, and kept rows are not modified.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    desc,
    equal_null,
    expr,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)

from tallyworks.functions.arithmetic import (
    zero_if_null,
    percent,
    rounded_percent,
    sum_where,
)
from tallyworks.functions.columns import first_match, alias_columns
from tallyworks.functions.dates import truncate_to_day
from tallyworks.operators.keys import (
    min_sequence_per_key,
    first_per_key,
    flag_duplicates,
)
from tallyworks.operators.quality.rules import (
    CLEANING_RULES,
    DASHBOARD_PROFILE,
    FEED_KEY,
    FEED_SEQUENCE,
    ROW_RULES,
)
from tallyworks.sources.schemas import FEED_TIMESTAMP_COLUMNS, SHIPMENTS

KEPT = "kept"


def cleaning_outcome() -> Column:
    """Return 'duplicate' if ``is_repeat`` is true, else the first violated rule, else 'kept'."""
    rules = [(name, expr(ROW_RULES[name])) for name in CLEANING_RULES]
    return first_match([("duplicate", col("is_repeat")), *rules], otherwise=KEPT)


def with_cleaning_outcome(feed: DataFrame) -> DataFrame:
    """Add each row's ``cleaning_outcome`` as the ``outcome`` column."""
    return _with_duplicate_flag(feed).select(
        *feed.columns, cleaning_outcome().alias("outcome")
    )


def split_by_outcome(labeled_feed: DataFrame) -> dict[str, DataFrame]:
    """Split rows into ``cleaned`` (without ``outcome``) and ``quarantine`` (with ``outcome``)."""
    is_kept = col("outcome") == KEPT
    return {
        "cleaned": labeled_feed.filter(is_kept).drop("outcome"),
        "quarantine": labeled_feed.filter(~is_kept),
    }


def clean_shipments(feed: DataFrame) -> DataFrame:
    """Return the cleaned rows. Rejects are not tracked, so this needs one shuffle and no join."""
    return first_per_key(feed, [FEED_KEY], [FEED_SEQUENCE]).filter(
        _passes_cleaning_rules()
    )


def cleaning_summary(feed: DataFrame) -> DataFrame:
    """Return one row with the raw row count, clean row count and percentage dropped."""
    shipments = feed.groupBy(FEED_KEY).agg(
        *alias_columns(
            copies=count("*"), is_kept=min_by(_passes_cleaning_rules(), FEED_SEQUENCE)
        )
    )
    return shipments.agg(
        *summary_columns(zero_if_null(F.sum("copies")), count_if("is_kept"))
    )


def summary_columns(raw_count: Column, clean_count: Column) -> list[Column]:
    return alias_columns(
        raw_rows=raw_count,
        clean_rows=clean_count,
        dropped_pct=rounded_percent(raw_count - clean_count, raw_count),
    )


def dq_fix_impact(feed: DataFrame) -> DataFrame:
    """Compute the impact of fixing all violations of each rule in the dashboard score.

    ``score_if_fixed`` is the score excluding the rule's ``hits``. ``rows_recovered`` counts the
    rows that violate only this rule and would then pass cleaning. It is 0 for the duplicate rule,
    since removing a duplicate at the source adds no shipment.
    """
    duplicate_rule = "extra_duplicate_rows"
    conditions = ROW_RULES | {duplicate_rule: "is_repeat"}
    flags = [
        expr(f"({conditions[name]}) IS TRUE AS {name}")
        for name in DASHBOARD_PROFILE.counts
    ]
    violation_count = expr(
        " + ".join(f"int({name})" for name in DASHBOARD_PROFILE.counts)
    )
    pattern_counts = (
        _with_duplicate_flag(feed)
        .groupBy(*flags)
        .count()
        .withColumn("broken", violation_count)
    )

    is_hit = col("is_hit")
    hits = sum_where(is_hit, "count")
    total_rows = F.sum("count")
    is_recovered = is_hit & (col("broken") == 1) & (col("rule") != duplicate_rule)
    return (
        pattern_counts.unpivot(["count", "broken"], None, "rule", "is_hit")
        .groupBy("rule")
        .agg(
            *alias_columns(
                hits=hits,
                rows_recovered=sum_where(is_recovered, "count"),
                score_if_fixed=percent(
                    total_rows - expr("sum(count * broken)") + hits, total_rows
                ),
            )
        )
        .orderBy(desc("hits"), "rule")
    )


def truncate_shipment_dates(feed: DataFrame) -> DataFrame:
    """Truncate dispatch and delivery timestamps to dates to match the curated table."""
    return feed.withColumns(
        {name: truncate_to_day(name) for name in FEED_TIMESTAMP_COLUMNS}
    )


def feed_reconciliation(feed: DataFrame, shipments: DataFrame) -> DataFrame:
    """Report mismatches between the cleaned feed and the curated table by shipment id."""
    value_columns = sorted(name for name in SHIPMENTS.columns if name != FEED_KEY)
    cleaned = truncate_shipment_dates(clean_shipments(feed.filter(isnotnull(FEED_KEY))))
    joined = cleaned.select(FEED_KEY, struct(*value_columns).alias("fed")).join(
        shipments.select(FEED_KEY, struct(*value_columns).alias("curated")),
        FEED_KEY,
        "full",
    )
    is_different = col("fed") != col("curated")
    finding = first_match(
        [("only_in_feed", isnull("curated")), ("only_in_curated", isnull("fed"))],
        "different",
    )
    diff_names = [
        when(~equal_null(f"fed.{name}", f"curated.{name}"), name)
        for name in value_columns
    ]
    return joined.filter(~equal_null("fed", "curated")).select(
        FEED_KEY,
        *alias_columns(
            finding=finding,
            differing_columns=when(is_different, concat_ws(",", *diff_names)),
        ),
    )


def _with_duplicate_flag(feed: DataFrame) -> DataFrame:
    return flag_duplicates(
        feed, min_sequence_per_key(feed, FEED_KEY, FEED_SEQUENCE), FEED_SEQUENCE
    )


def _passes_cleaning_rules() -> Column:
    return expr(
        " AND ".join(f"({ROW_RULES[name]}) IS NOT TRUE" for name in CLEANING_RULES)
    )
