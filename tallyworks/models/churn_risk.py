"""Predict churn: which subscribers who paid in one month will not pay in the next."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    equal_null,
    lag,
    lead,
    lit,
    when,
)

from tallyworks.functions.columns import alias_columns
from tallyworks.functions.dates import calendar_months_between
from tallyworks.models.categorical import fit_risk_model
from tallyworks.operators.reshape import union_by_name, with_threshold_band
from tallyworks.operators.retention.billing import latest_plan, aggregate_by_payer_month
from tallyworks.session import run_in_parallel
from tallyworks.workspace import checkpoint

FEATURES = ("tenure", "billed_plan", "acq_channel", "bought_extras", "came_back")

# Churn risk falls quickly in the first months and slowly afterwards, so later bands are wider.
TENURE_BOUNDARIES = (1, 2, 3, 6, 12, 24)
TENURE_BANDS = ("0", "1", "2", "3-5", "6-11", "12-23", "24+")


def churn_risk_scores(payments: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Score payers in each of the last two months for churn in the following ``target_month``.

    The earlier target is the latest month with payments, so ``churned`` is known and it serves as
    the test set. The later target is the forecast to act on. Each gets a separate model, trained
    only on payments dated before its target month.
    """
    monthly_features = checkpoint(_build_monthly_features(payments, subscribers))
    cells = checkpoint(
        monthly_features.groupBy("target_month", *FEATURES).agg(
            *alias_columns(events=count_if("churned"), cases=count("*"))
        )
    )
    last_target = F.max("target_month")
    test_month, forecast_month = cells.agg(
        add_months(last_target, -1), last_target
    ).first()

    # A month with no renewals indicates a billing pause, so exclude it from training.
    billed_months = cells.filter("events < cases").select("target_month").distinct()
    history = cells.join(billed_months, "target_month")
    target_month = col("target_month")

    def score_month(month: dt.date | None) -> DataFrame:
        model = fit_risk_model(history.filter(target_month < lit(month)), FEATURES)
        return model.score(
            monthly_features.filter(target_month == lit(month)), "churn_probability"
        )

    return union_by_name(
        run_in_parallel(
            payments.sparkSession, score_month, [test_month, forecast_month]
        )
    ).select(
        "customer_id",
        "target_month",
        when(target_month == lit(test_month), col("churned")).alias("churned"),
        "churn_probability",
    )


def _build_monthly_features(payments: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Return one row per subscriber and paid month, with month-end features and the churn label."""
    payer_months = aggregate_by_payer_month(
        payments,
        billed_plan=latest_plan(),
        bought_extras=bool_or(col("charge_type").contains("extras")),
    ).join(subscribers, "customer_id")
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    target_month = add_months("month", 1)
    tenure = calendar_months_between("signup_date", "month")
    return (
        with_threshold_band(
            payer_months, tenure, TENURE_BOUNDARIES, TENURE_BANDS, "tenure"
        )
        .withColumns(
            {
                "target_month": target_month,
                "came_back": lag("month").over(customer_window)
                < add_months("month", -1),
                "churned": ~equal_null(
                    lead("month").over(customer_window), target_month
                ),
            }
        )
        .select("customer_id", "target_month", *FEATURES, "churned")
    )
