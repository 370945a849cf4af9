"""Retention operator tests on small inputs with hand-computed expected results."""

import pytest

from tallyworks.operators.retention import billing, churn, cohorts, segments
from tallyworks.plans import retention
from tallyworks.sources.schemas import ACQUISITION_SPEND, PAYMENTS, SUBSCRIBERS
from tests.support import day, make_df, records, write_test_tables, values


@pytest.fixture
def payers(spark):
    """A pays twice in January and again in March, B only in January."""
    rows = [
        ("A", "2024-01-03"),
        ("A", "2024-01-20"),
        ("A", "2024-03-03"),
        ("B", "2024-01-09"),
    ]
    return billing.aggregate_by_payer(
        make_df(spark, PAYMENTS, "customer_id transaction_date", *rows)
    )


def test_cohort_retention_includes_non_payers_and_omits_inactive_months(spark, payers):
    subscribers = make_df(spark, SUBSCRIBERS, "customer_id", "A", "B", "C")
    retention_df = cohorts.cohort_retention(
        cohorts.compute_cohort_counts(payers, subscribers)
    )
    assert values(retention_df, "month_index retention_pct") == [(0, 66.67), (2, 33.33)]


def test_billing_gap_counts_as_churn_by_calendar_month_but_not_observed_month(payers):
    flows = churn.compute_payer_flows(payers)
    february = (day("2024-02-01"), 2, 2, 100)
    april = (day("2024-04-01"), 1, 1, 100)
    assert values(churn.monthly_churn(flows)) == [february, april]
    assert values(churn.monthly_churn(flows, drop_open_month=True)) == [february]
    assert values(churn.monthly_churn_observed(flows)) == [
        (day("2024-03-01"), 1, 2, 50)
    ]


def test_new_customer_with_two_first_month_payments_is_counted_once(payers):
    monthly_counts = values(churn.new_vs_returning(churn.compute_payer_flows(payers)))
    assert monthly_counts == [
        (day("2024-01-01"), 2, 0, 2),
        (day("2024-03-01"), 0, 1, 1),
    ]


def test_charge_dates_use_signup_day_clamped_to_month_end(spark):
    subscribers = make_df(
        spark,
        SUBSCRIBERS,
        "customer_id signup_date",
        ("A", "2024-01-31"),
        ("early", "2024-03-01"),
    )
    payment_rows = [("A", "2024-04-29"), ("early", "2024-02-01")]
    payments = make_df(spark, PAYMENTS, "customer_id transaction_date", *payment_rows)
    charge_dates = values(
        billing.billing_schedule(payments, subscribers), "charge_date"
    )
    assert charge_dates == [day("2024-01-31"), day("2024-02-29"), day("2024-03-31")]


def make_ascending_payers(spark, num_payers, recency=None):
    rows = [
        (f"C{n}", n if recency is None else recency, n + 1, n)
        for n in range(num_payers)
    ]
    return spark.createDataFrame(
        rows, ["customer_id", "recency", "frequency", "monetary"]
    )


@pytest.mark.parametrize(
    "thirds, quantiles",
    [
        ([1], [3]),
        ([2, 1], [3, 1]),
        ([3, 2, 1], [3, 2, 1]),
        ([3, 2, 1, 1], [3, 3, 2, 1]),
        ([3, 2, 2, 1, 1], [3, 3, 2, 1, 1]),
    ],
)
def test_rfm_scoring_methods_bucket_remainder_rows_differently(
    spark, thirds, quantiles
):
    rfm = make_ascending_payers(spark, len(thirds))
    expected_by_method = {
        segments.score_by_thirds: thirds,
        segments.score_by_quantiles: quantiles,
    }
    for score_fn, expected in expected_by_method.items():
        scores = [
            row[1:] for row in values(score_fn(rfm), "customer_id f_score m_score")
        ]
        assert scores == list(zip(expected, expected))


def test_recency_ties_are_split_by_thirds_but_not_by_quantiles(spark):
    rfm = make_ascending_payers(spark, 3, recency=7)
    assert values(segments.score_by_thirds(rfm), "customer_id r_score segment") == [
        ("C0", 1, "Promising"),
        ("C1", 2, "Loyal"),
        ("C2", 3, "At Risk"),
    ]
    assert values(segments.score_by_quantiles(rfm), "customer_id r_score segment") == [
        ("C0", 1, "Loyal"),
        ("C1", 1, "Promising"),
        ("C2", 1, "Champions"),
    ]


def test_rfm_scoring_assigns_all_five_segments(spark):
    payers = [("A", 1, 9, 90), ("B", 2, 5, 10), ("C", 30, 4, 50)]
    payers += [("D", 40, 2, 40), ("E", 80, 8, 80), ("F", 90, 1, 20)]
    schema = "customer_id string, recency int, frequency long, monetary long"
    rfm = spark.createDataFrame(payers, schema)
    expected = ["Champions", "Promising", "Loyal", "Loyal", "At Risk", "Lost"]
    for score_fn in (segments.score_by_thirds, segments.score_by_quantiles):
        assert values(score_fn(rfm), "customer_id segment") == list(
            zip("ABCDEF", expected)
        )


def test_payback_is_first_month_cumulative_revenue_covers_spend(spark, tmp_path):
    signups = [("A", "ads"), ("idle", "ads"), ("B", "fair"), ("C", "friends")]
    tables = {
        SUBSCRIBERS: records("customer_id acq_channel", *signups),
        PAYMENTS: records(
            "customer_id transaction_date amount",
            ("A", "2023-12-30", 40),
            ("A", "2024-03-01", 60),
            ("A", "2024-04-01", 50),
            ("B", "2024-01-01", 10),
            ("C", "2024-01-01", 10),
        ),
        ACQUISITION_SPEND: records(
            "acq_channel amount", ("ads", 30), ("ads", 70), ("fair", 500), ("radio", 20)
        ),
    }
    payback = retention.acquisition_payback(spark, write_test_tables(tmp_path, tables))
    assert values(
        payback, "acq_channel signups cac avg_ltv ltv_to_cac payback_months"
    ) == [
        ("ads", 2, 50, 75, 1.5, 2),
        ("fair", 1, 500, 10, 0.02, None),
        ("friends", 1, None, 10, None, None),
        ("radio", 0, None, None, 0, None),
    ]
    assert set(values(payback, "months_observed")) == {3}
