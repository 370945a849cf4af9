"""Daily backlog per warehouse: shipments that are ordered but not yet dispatched."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    expr,
    isnotnull,
    sequence,
    when,
)

from tallyworks.functions.arithmetic import zero_if_null, sum_where
from tallyworks.functions.columns import alias_columns
from tallyworks.operators.reshape import add_missing_periods


def warehouse_backlog(shipments: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Return received, dispatched and end-of-day backlog counts per warehouse and calendar day.

    ``overdue`` counts pending shipments that have reached the warehouse's processing SLA, and is
    null for a warehouse without one. Shipments dispatched before their order date are excluded.

    Shipments are pre-aggregated by warehouse, order date and ship date. Only those counts are
    exploded into daily rows, so that work is bounded by the date range, not the shipment volume.
    """
    sla_df = warehouses.select(
        "warehouse_id", col("processing_sla_days").alias("target")
    )
    wait_days = datediff("as_of", "order_date")
    is_pending = expr("as_of < ship_date")
    daily_counts_df = (
        shipments.filter("ship_date >= order_date")
        .groupBy("warehouse_id", "order_date", "ship_date")
        .count()
        .join(sla_df, "warehouse_id", "left")
        .withColumn("as_of", explode(sequence("order_date", "ship_date")))
        .groupBy("warehouse_id", "as_of")
        .agg(
            *alias_columns(
                received=sum_where(wait_days == 0, "count"),
                dispatched=sum_where(~is_pending, "count"),
                backlog=sum_where(is_pending, "count"),
                overdue=sum_where(is_pending & (wait_days >= col("target")), "count"),
                oldest_wait_days=F.max(when(is_pending, wait_days)),
            )
        )
    )
    return (
        add_missing_periods(daily_counts_df, "as_of", by=["warehouse_id"])
        .fillna(0, ["received", "dispatched", "backlog"])
        .join(sla_df, "warehouse_id", "left")
        .withColumn("overdue", when(isnotnull("target"), zero_if_null("overdue")))
        .select(daily_counts_df.columns)
    )
