"""Train the predictive models. Each job publishes ``predictions`` and ``quality`` metrics."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.models.categorical import evaluate_risk_scores
from tallyworks.models.churn_risk import churn_risk_scores
from tallyworks.models.late_delivery import late_delivery_scores
from tallyworks.models.revenue_forecast import backtest_errors, forecast_with_backtest
from tallyworks.operators.sales.trends import compute_daily_category_revenue
from tallyworks.sinks.releases import publish
from tallyworks.sources.schemas import (
    ORDER_ITEMS,
    PAYMENTS,
    SHIPMENTS,
    SHOP_ORDERS,
    SHOP_PRODUCTS,
    SUBSCRIBERS,
)
from tallyworks.sources.tables import DataSource, read_validated_tables
from tallyworks.workspace import generate_scratch_path


def churn_risk_model(
    spark: SparkSession, data_dir: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Score paying subscribers by next-month churn risk, using the latest month as the test set."""
    scores = churn_risk_scores(
        *read_validated_tables(spark, data_dir, PAYMENTS, SUBSCRIBERS)
    )
    with publish(
        spark, output_dir or generate_scratch_path(spark, "churn-risk")
    ) as release:
        predictions = release.write("predictions", scores)
        release.write(
            "quality", evaluate_risk_scores(predictions, "churned", "churn_probability")
        )
    return predictions


def late_delivery_model(
    spark: SparkSession, data_dir: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Score the latest month's shipments by their risk of missing the delivery SLA."""
    scores = late_delivery_scores(*read_validated_tables(spark, data_dir, SHIPMENTS))
    with publish(
        spark, output_dir or generate_scratch_path(spark, "late-delivery")
    ) as release:
        predictions = release.write("predictions", scores)
        release.write(
            "quality", evaluate_risk_scores(predictions, "missed", "miss_probability")
        )
    return predictions


def category_revenue_forecast(
    spark: SparkSession, data_dir: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Forecast daily net revenue per category eight weeks ahead, with an eight-week backtest."""
    sales_tables = read_validated_tables(
        spark, data_dir, ORDER_ITEMS, SHOP_ORDERS, SHOP_PRODUCTS
    )
    forecast = forecast_with_backtest(compute_daily_category_revenue(*sales_tables))
    with publish(
        spark, output_dir or generate_scratch_path(spark, "revenue-forecast")
    ) as release:
        predictions = release.write("predictions", forecast)
        release.write("quality", backtest_errors(predictions))
    return predictions.drop("flat_forecast")
