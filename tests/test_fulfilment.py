"""Tests for the fulfilment operators, using inputs small enough to verify by hand."""

import pytest

from tallyworks.operators.fulfilment import lead_times, scorecards, timeline
from tallyworks.sources.schemas import SHIPMENTS, SHIPMENTS_RAW, WAREHOUSES
from tests.support import make_df, values


def make_shipment_aggregates(spark, columns, *rows):
    return scorecards.with_outcome_counts(make_df(spark, SHIPMENTS, columns, *rows))


def test_delivery_exactly_at_sla_deadline_is_on_time(spark):
    delivery_dates = ("2024-01-08", "2024-01-08 00:00:00.000001", None)
    feed = make_df(spark, SHIPMENTS_RAW, "delivery_date", *delivery_dates)

    def get_sla_statuses(**sla_options):
        classified_df = timeline.classify_sla(feed, **sla_options)
        return [status for _, status in values(classified_df, "ingest_seq sla_status")]

    assert get_sla_statuses() == ["On-time", "Late", "Failed"]
    assert get_sla_statuses(promise_days=5) == ["Late", "Late", "Failed"]


def test_cost_per_on_time_delivery_uses_total_cost(spark):
    rows = [(10, "On-time"), (20, "On-time"), (30, "Late")]
    shipments = make_shipment_aggregates(spark, "shipping_cost status", *rows)
    cost_columns = "cost_per_on_time_delivery avg_cost_over_on_time_count"
    assert values(scorecards.carrier_scorecard(shipments), cost_columns) == [(30, 10)]


@pytest.mark.parametrize(
    "days, sample, expected",
    [
        ([1, 2, 3, 4], False, (2.5, 1.12, 3.85)),
        ([1, 2, 3, 4], True, (2.5, 1.29, 3.85)),
        ([2], False, (2, 0, 2)),
        (["1.00", "1.29"], False, (1.15, 0.15, 1.28)),
    ],
)
def test_stage_mean_stddev_and_p95(spark, days, sample, expected):
    shipments = make_df(spark, SHIPMENTS, "processing_days", *days)
    assert (
        values(lead_times.bottleneck_stages(shipments, sample=sample))[0][1:]
        == expected
    )


@pytest.mark.parametrize(
    "options, rolling",
    [
        ({}, [100, 25]),
        ({"calendar_days": True}, [100, 0]),
        ({"min_days": 2}, [None, 25]),
    ],
)
def test_rolling_rate_is_ratio_of_totals(spark, options, rolling):
    rows = [("2024-01-01", "On-time"), *[("2024-06-01", "Late")] * 3]
    shipments = make_shipment_aggregates(spark, "ship_date status", *rows)
    daily_rates = scorecards.daily_on_time(shipments, **options)
    assert [row[-1] for row in values(daily_rates)] == rolling


def test_sla_band_uses_unrounded_rate(spark):
    statuses = ["On-time"] * 17_999 + ["Late"] * 2_000
    scorecard = scorecards.warehouse_sla(
        make_shipment_aggregates(spark, "status", *statuses)
    )
    assert values(scorecard, "on_time_pct band") == [(90, "warning")]


def test_late_delivery_is_attributed_to_warehouse_only_if_caused_by_processing_overrun(
    spark,
):
    late_rows = [
        ("W1", "2.50", "7.50"),
        ("W1", "2.50", "7.51"),
        ("W1", "2.00", "7.00"),
        ("W9", 9, 10),
    ]
    rows = [(*row, "Late") for row in late_rows] + [("W1", "2.01", 3, "On-time")]
    shipments = make_df(
        spark, SHIPMENTS, "warehouse_id processing_days total_days status", *rows
    )
    warehouses = make_df(spark, WAREHOUSES, "processing_sla_days", 2)
    assert values(lead_times.late_cause_by_warehouse(shipments, warehouses)) == [
        ("W1", 3, 1, 2, 1.01 / 4),
        ("W9", 1, None, None, None),
    ]


def test_switch_savings_use_preferred_carrier_metrics_per_warehouse(spark):
    shipments = make_shipment_aggregates(
        spark,
        "warehouse_id carrier shipping_cost status",
        ("W1", "UPS", 12, "On-time"),
        ("W1", "UPS", 14, "Failed"),
        ("W1", "Local", 5, "Failed"),
        ("W2", "Local", 5, "Late"),
    )
    savings = scorecards.carrier_switch_savings(
        shipments, preferred="UPS", failure_cost=100
    )
    assert values(
        savings, "warehouse_id current_cost switched_failures switched_cost saving"
    ) == [
        ("W1", 105, 0.5, 63, 42),
        ("W2", 5, None, None, None),
    ]
