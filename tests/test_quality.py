"""Data quality operator tests on small inputs with hand-computed expected results."""

import pytest

from tallyworks.operators.quality import checks, cleaning, constraints, rules
from tallyworks.sources.schemas import DAILY_FUNNEL, SHIPMENTS_RAW
from tallyworks.sources.tables import read_table
from tests.support import make_df, values


@pytest.mark.parametrize(
    "profile, score",
    [
        (rules.ALERTING_PROFILE, 90),
        (rules.DASHBOARD_PROFILE, 70),
        (rules.ANALYSIS_PROFILE, 60),
    ],
)
def test_profiles_differ_on_duplicates_null_carriers_and_missing_deliveries(
    spark, profile, score
):
    complete_rows = [(shipment_id, "DHL", "2024-01-05") for shipment_id in "aaabcdef"]
    incomplete_rows = [("g", None, "2024-01-05"), ("h", "DHL", None)]
    raw_df = make_df(
        spark,
        SHIPMENTS_RAW,
        "shipment_id carrier delivery_date",
        *complete_rows,
        *incomplete_rows
    )
    assert values(
        checks.dq_scorecard(checks.count_violations_and_duplicates(raw_df), profile),
        "dq_score_pct",
    ) == [score]


def test_multiple_violations_per_row_can_make_score_negative(spark):
    raw_df = make_df(
        spark, SHIPMENTS_RAW, "order_date shipping_cost carrier", (None, -1, "dhl")
    )
    assert values(
        checks.dq_scorecard(checks.count_violations_and_duplicates(raw_df)),
        "dq_score_pct",
    ) == [-200]


def test_checks_accept_custom_key_and_rules(spark):
    df = spark.createDataFrame([(1, -1), (1, 2), (2, None)], "id int, stock int")
    counts = checks.count_violations_and_duplicates(
        df, key="id", rules={"oversold": "stock < 0"}
    )
    assert values(counts, "rows_total oversold duplicate_keys") == [(3, 1, 1)]


def test_valid_duplicate_does_not_replace_invalid_first_record(spark):
    raw_df = make_df(
        spark,
        SHIPMENTS_RAW,
        "ingest_seq shipment_id shipping_cost",
        (20, "S1", 5),
        (10, "S1", -5),
        (30, "S2", None),
    )
    assert values(cleaning.clean_shipments(raw_df), "shipment_id") == ["S2"]
    assert values(cleaning.with_cleaning_outcome(raw_df), "ingest_seq outcome") == [
        (10, "negative_cost"),
        (20, "duplicate"),
        (30, "kept"),
    ]
    assert values(cleaning.cleaning_summary(raw_df)) == [(3, 1, 66.67)]


def test_cleaning_is_idempotent_and_independent_of_row_order(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, SHIPMENTS_RAW)
    recleaned_df = cleaning.clean_shipments(
        cleaning.clean_shipments(raw_df.repartition(5))
    )
    assert values(recleaned_df) == values(cleaning.clean_shipments(raw_df))


def test_composite_key_is_violated_only_when_all_key_columns_match(spark):
    keys = (
        [("2024-01-01", "web")] * 3 + [("2024-01-01", "app")] + [(None, "😀" * 32)] * 2
    )
    df = make_df(spark, DAILY_FUNNEL, "funnel_date channel", *keys)
    violations = constraints.constraint_violations(df, DAILY_FUNNEL, {}).filter(
        "violations > 0"
    )
    assert values(violations, "kind column_name violations") == [
        ("not_null", "funnel_date", 2),
        ("primary_key", "funnel_date,channel", 2),
    ]
