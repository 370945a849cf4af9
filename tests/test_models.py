"""Evaluate the models on held-out data, and against exact solutions where available."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, trunc, when

from tallyworks.jobs import predictions
from tallyworks.models.categorical import fit_risk_model, evaluate_risk_scores
from tallyworks.models.churn_risk import churn_risk_scores
from tallyworks.models.late_delivery import late_delivery_scores
from tallyworks.models.lead_time_effects import EFFECT_COLUMNS, lead_time_effects
from tallyworks.models.least_squares import ConvergenceError, solve_normal_equations
from tallyworks.models.revenue_forecast import forecast_with_backtest
from tallyworks.plans import retention
from tallyworks.sinks.releases import get_latest_release
from tallyworks.sources.schemas import PAYMENTS, SHIPMENTS, SUBSCRIBERS
from tallyworks.sources.tables import read_table, read_tables
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    records,
    write_test_tables,
    values,
)


def auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_risk_metrics_give_ties_half_credit_and_skip_null_labels(spark):
    rows = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1), (None, 0.7)]
    scored = spark.createDataFrame(rows, "happened boolean, chance double")
    metrics = evaluate_risk_scores(scored, "happened", "chance").first()
    assert tuple(metrics) == pytest.approx((4, 0.5, 0.5, 3.5 / 4, 0.13))


def test_risk_model_fits_each_level_of_high_cardinality_feature(spark):
    train_df = spark.range(5000).selectExpr(
        "id AS site", "100 + id % 9 * 100 AS events"
    )
    train_df = train_df.withColumn("cases", lit(1000))
    scored = fit_risk_model(train_df, ["site"]).score(train_df, "risk")
    assert scored.agg(expr("max(abs(risk - events / cases))")).first()[0] < 0.03


class TestLateDelivery:
    def test_auc_and_calibration_on_holdout_month(self, spark, data_root, tmp_path):
        scores = predictions.late_delivery_model(
            spark, str(data_root / "sf0.1"), str(tmp_path)
        )
        scores = scores.toPandas()
        auc_score = auc(scores.missed, scores.miss_probability)
        assert auc_score >= 0.83
        assert scores.miss_probability.mean() == pytest.approx(
            scores.missed.mean(), abs=0.05
        )
        metrics = get_latest_release(spark, str(tmp_path)).read("quality").first()
        assert (metrics.tested_rows, metrics.auc) == (
            len(scores),
            pytest.approx(auc_score, abs=1e-4),
        )

    def test_holdout_labels_do_not_leak_into_scores(self, spark, data_root):
        shipments = read_table(spark, str(data_root / "sf0.01"), SHIPMENTS)
        holdout_month = shipments.agg(trunc(F.max("order_date"), "mm")).first()[0]
        is_holdout = col("order_date") >= holdout_month
        relabeled = shipments.withColumn(
            "status", when(is_holdout, "Failed").otherwise(col("status"))
        )
        baseline, perturbed = (
            late_delivery_scores(df).drop("missed").collect()
            for df in (shipments, relabeled)
        )
        assert_same_rows(baseline, perturbed)

    def test_scores_unseen_categories(self, spark):
        train_rows = [
            (f"S{n}", "2024-01-10", "W1", "Late" if n % 3 else "On-time")
            for n in range(9)
        ]
        shipments = make_df(
            spark,
            SHIPMENTS,
            "shipment_id order_date warehouse_id status",
            *train_rows,
            ("new", "2024-02-03", "", "late"),
        )
        ((shipment_id, missed, probability),) = values(late_delivery_scores(shipments))
        assert (shipment_id, missed) == ("new", True)
        assert probability == pytest.approx(2 / 3, abs=0.1)

    def test_probability_defaults_to_half_without_training_data(self, spark):
        shipments = make_df(spark, SHIPMENTS, "shipment_id", "S1", "S2")
        assert values(late_delivery_scores(shipments), "miss_probability") == [0.5, 0.5]


class TestChurnRisk:
    def test_auc_and_calibration_on_holdout_month(self, spark, data_root, tmp_path):
        scores = predictions.churn_risk_model(
            spark, str(data_root / "sf0.1"), str(tmp_path)
        )
        holdout = scores.dropna(subset="churned").toPandas()
        auc_score = auc(holdout.churned, holdout.churn_probability)
        assert auc_score >= 0.62
        assert holdout.churn_probability.mean() == pytest.approx(
            holdout.churned.mean(), abs=0.02
        )
        metrics = get_latest_release(spark, str(tmp_path)).read("quality").first()
        assert metrics.auc == pytest.approx(auc_score, abs=1e-4)

    def test_holdout_payments_do_not_leak_into_scores(self, spark, data_root):
        payments, subscribers = read_tables(
            spark, str(data_root / "sf0.01"), PAYMENTS, SUBSCRIBERS
        )
        holdout_month = payments.agg(trunc(F.max("transaction_date"), "mm")).first()[0]
        filtered = payments.where(
            (col("transaction_date") < holdout_month) | (col("amount") > 100)
        )
        baseline, perturbed = (
            churn_risk_scores(df, subscribers)
            .dropna(subset="churned")
            .drop("churned")
            .collect()
            for df in (payments, filtered)
        )
        assert_same_rows(baseline, perturbed)

    def test_scores_subscribers_who_paid_in_last_two_months(self, spark):
        payments = make_df(
            spark,
            PAYMENTS,
            "customer_id transaction_date",
            ("stays", "2024-02-29"),
            ("stays", "2024-03-01"),
            ("leaves", "2024-02-01"),
            ("joins", "2024-03-31"),
            ("unknown", "2024-04-01"),
            (None, "2024-05-01"),
        )
        subscribers = make_df(
            spark, SUBSCRIBERS, "customer_id", "stays", "leaves", "joins", "idle"
        )
        scores = churn_risk_scores(payments, subscribers)
        assert values(scores, "customer_id target_month churned") == [
            ("joins", day("2024-04-01"), None),
            ("leaves", day("2024-03-01"), True),
            ("stays", day("2024-03-01"), False),
            ("stays", day("2024-04-01"), None),
        ]
        assert all(
            0 < probability < 1 for probability in values(scores, "churn_probability")
        )


class TestLeadTimeEffects:
    @staticmethod
    def assert_is_least_squares(shipments):
        pdf = shipments.toPandas()
        design_matrix = pd.get_dummies(pdf[list(EFFECT_COLUMNS)]).to_numpy(float)
        coefficients, *_ = np.linalg.lstsq(
            design_matrix, pdf.total_days.to_numpy(float), rcond=None
        )
        fitted = pdf.merge(
            lead_time_effects(shipments).toPandas(), on=list(EFFECT_COLUMNS), how="left"
        )
        assert fitted.fitted_days.to_numpy() == pytest.approx(
            design_matrix @ coefficients, abs=1e-5
        )
        assert fitted[list(EFFECT_COLUMNS.values())].sum(
            axis=1
        ).tolist() == pytest.approx(fitted.fitted_days.tolist())
        assert fitted.carrier_effect.mean() == pytest.approx(0, abs=1e-6)
        assert fitted.line_effect.mean() == pytest.approx(0, abs=1e-6)
        for factor, effect in EFFECT_COLUMNS.items():
            assert (fitted.groupby(factor)[effect].nunique() == 1).all()

    def test_matches_least_squares_on_sample_data(self, spark, data_root):
        self.assert_is_least_squares(
            read_table(spark, str(data_root / "sf0.01"), SHIPMENTS)
        )

    def test_matches_least_squares_on_edge_case_data(self, spark, awkward_dir):
        self.assert_is_least_squares(read_table(spark, awkward_dir, SHIPMENTS))

    def test_exact_fit_with_thousands_of_sparsely_connected_warehouses(self, spark):
        lanes = spark.range(10_000).selectExpr(
            "id DIV 2 AS site", "id DIV 50 + id % 2 AS haulier"
        )
        shipments = lanes.selectExpr(
            "string(site) AS warehouse_id",
            "string(haulier) AS carrier",
            "string(pmod(hash(site, haulier), 3)) AS product_line",
            "site % 7 + haulier * 0.25 + pmod(hash(site, haulier), 3) AS total_days",
            "explode(sequence(1, if(site % 100 = 0, 5000, 1)))",
        )
        errors = lead_time_effects(shipments).selectExpr(
            "max(abs(fitted_days - avg_days))"
        )
        assert errors.first()[0] < 1e-6

    def test_solver_raises_if_not_converged(self):
        matrix = np.array([(0, 0, 4), (0, 1, 1), (1, 0, 1), (1, 1, 3)])
        assert solve_normal_equations(*matrix.T, np.array([6, 7])) == pytest.approx(
            [1, 2]
        )
        with pytest.raises(ConvergenceError):
            solve_normal_equations(*matrix.T, np.array([6, 7]), max_iterations=1)

    def test_exact_fit_when_one_shipment_links_two_high_volume_lanes(self, spark):
        shipments = spark.range(10_000_000).selectExpr(
            "if(id % 2 = 0, 'W1', 'W2') AS warehouse_id",
            "if(id % 2 = 0 AND id > 0, 'DHL', 'UPS') AS carrier",
            "'Bulky' AS product_line",
            "if(id = 0, 30, 3 + id % 2) AS total_days",
        )
        fitted = values(lead_time_effects(shipments), "fitted_days")
        assert fitted == pytest.approx([3, 4, 30], abs=1e-4)

    @pytest.mark.parametrize(
        "rows",
        [
            pytest.param([("W1", "DHL", 3)], id="one shipment"),
            pytest.param([("W1", "DHL", 0), ("W2", "UPS", 0)], id="all zero"),
            pytest.param(
                [("W1", "DHL", 3), ("W1", "DHL", 4), ("W2", "UPS", 9)], id="confounded"
            ),
        ],
    )
    def test_handles_rank_deficient_designs(self, spark, rows):
        shipments = make_df(spark, SHIPMENTS, "warehouse_id carrier total_days", *rows)
        self.assert_is_least_squares(shipments)


class TestRfmClusters:
    @pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
    def test_clusters_converge_with_low_inertia(self, spark, data_root, scale):
        payers = retention.rfm_clusters(spark, str(data_root / scale)).toPandas()
        spend = payers.monetary.to_numpy(float).clip(0)
        features = np.column_stack(
            [payers.recency, np.log(payers.frequency), np.log1p(spend)]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        assert sorted(payers.cluster_id.unique()) == [0, 1, 2, 3, 4]
        centroids = np.array(
            [features[payers.cluster_id == i].mean(axis=0) for i in range(5)]
        )
        sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assigned_sq_distances = sq_distances[np.arange(len(payers)), payers.cluster_id]
        assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
        assert assigned_sq_distances.sum() <= 0.3 * (features**2).sum()

    def test_identical_features_share_cluster_even_if_others_are_empty(
        self, spark, tmp_path
    ):
        payments = records(
            "customer_id amount", ("A", -5), ("B", 0), ("C", 90), (None, 1)
        )
        clustered = retention.rfm_clusters(
            spark, write_test_tables(tmp_path, {PAYMENTS: payments})
        )
        assert values(clustered, "customer_id cluster_id") == [
            ("A", 1),
            ("B", 1),
            ("C", 0),
        ]


class TestRevenueForecast:
    @staticmethod
    def daily(spark, revenue_fn, first="2023-01-01", last="2024-12-31"):
        rows = [
            ("Toys", date, revenue_fn(date)) for date in pd.date_range(first, last).date
        ]
        return spark.createDataFrame(
            rows, "category string, order_date date, revenue bigint"
        )

    def test_outperforms_flat_baseline_in_peak_season(self, spark, data_root, tmp_path):
        predictions.category_revenue_forecast(
            spark, str(data_root / "sf0.1"), str(tmp_path)
        )
        release = get_latest_release(spark, str(tmp_path))
        backtest = (
            release.read("predictions").dropna(subset="actual_revenue").toPandas()
        )
        abs_error = (
            (backtest.forecast_revenue - backtest.actual_revenue.astype(float))
            .abs()
            .sum()
        )
        overall_metrics = release.read("quality").where(isnull("category")).first()
        assert overall_metrics.model_error == pytest.approx(abs_error)
        assert overall_metrics.error_ratio <= 0.8

    def test_captures_yearly_seasonality(self, spark):
        def get_seasonal_revenue(date):
            return (200 if date.month >= 11 else 100) * (3 if date.year == 2024 else 2)

        forecast = forecast_with_backtest(
            self.daily(spark, get_seasonal_revenue)
        ).toPandas()
        by_date = forecast.set_index("forecast_date").sort_index()
        assert list(by_date.index) == list(
            pd.date_range("2024-11-06", "2025-02-25").date
        )
        assert by_date.forecast_revenue[day("2024-12-12")] == pytest.approx(
            600, rel=0.03
        )
        assert by_date.flat_forecast[day("2024-12-12")] == pytest.approx(
            (51 * 300 + 5 * 600) / 56
        )
        assert by_date.actual_revenue.notna().tolist() == [True] * 56 + [False] * 56

    def test_holdout_revenue_does_not_leak_into_backtest(self, spark):
        cutoff = day("2024-12-31") - dt.timedelta(56)
        baseline, perturbed = (
            forecast_with_backtest(self.daily(spark, revenue_fn))
            .dropna(subset="actual_revenue")
            .drop("actual_revenue")
            .collect()
            for revenue_fn in (
                lambda d: d.day,
                lambda d: d.day if d <= cutoff else 1000,
            )
        )
        assert_same_rows(baseline, perturbed)

    def test_short_negative_revenue_history_forecasts_zero(self, spark):
        forecast = forecast_with_backtest(
            self.daily(spark, lambda _: -5, first="2024-12-29")
        )
        assert values(forecast, "forecast_revenue") == [0.0] * 112


@pytest.mark.parametrize(
    "job",
    [
        predictions.churn_risk_model,
        predictions.late_delivery_model,
        predictions.category_revenue_forecast,
        retention.rfm_clusters,
    ],
)
def test_edge_case_and_empty_tables_give_finite_results(
    spark, awkward_dir, empty_dir, job
):
    result = job(spark, awkward_dir).toPandas()
    estimates = result.iloc[:, -1].to_numpy(float)
    assert len(estimates) > 0
    assert np.isfinite(estimates).all() and (estimates >= 0).all()
    assert job(spark, empty_dir).isEmpty()
