"""Predict which shipments will miss the delivery promise, using features known at order time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month, weekday

from tallyworks.functions.dates import truncate_to_month
from tallyworks.models.categorical import fit_risk_model
from tallyworks.operators.sales.trends import PEAK_MONTHS
from tallyworks.sources.schemas import ON_TIME

# Weekend and peak-season orders wait longer for picking. For a new warehouse, the region gives a
# better estimate than the overall rate.
FEATURES = ("warehouse_id", "region", "carrier", "product_line", "weekday", "in_peak")


def late_delivery_scores(shipments: DataFrame) -> DataFrame:
    """Score shipments ordered in the latest month with a model trained on all earlier shipments."""
    features_df = shipments.withColumns(
        {
            "weekday": weekday("order_date"),
            "in_peak": month("order_date").isin(*PEAK_MONTHS),
            "missed": col("status") != ON_TIME,
        }
    )
    (latest_month,) = shipments.agg(truncate_to_month(F.max("order_date"))).first()
    is_held_out = col("order_date") >= lit(latest_month)
    train_df = features_df.filter(~is_held_out).selectExpr(
        "*", "int(missed) AS events", "1 AS cases"
    )
    scored = fit_risk_model(train_df, FEATURES).score(
        features_df.filter(is_held_out), "miss_probability"
    )
    return scored.select("shipment_id", "missed", "miss_probability")
