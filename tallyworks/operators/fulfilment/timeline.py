"""Row-level shipment transformations: warehouse enrichment, event timestamps and SLA status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, equal_null, expr, isnull, lit, when

from tallyworks.functions.arithmetic import ratio
from tallyworks.functions.columns import first_match, alias_columns
from tallyworks.functions.dates import (
    SECONDS_PER_DAY,
    truncate_to_day,
    add_days,
    seconds_between,
)
from tallyworks.operators.keys import enrich_with_dimension
from tallyworks.sources.schemas import FAILED, LATE, ON_TIME

# Customers are promised delivery within this many days of their order.
PROMISE_DAYS = 7


def sla_status(promise_days: int = PROMISE_DAYS) -> Column:
    """Derive SLA status from ``order_date`` and ``delivery_date``, ignoring the reported status.

    Delivery exactly at the deadline is on time. The result is null if only the order date is null.
    """
    lead_seconds = seconds_between("order_date", "delivery_date")
    sla_seconds = promise_days * SECONDS_PER_DAY
    return first_match(
        [
            (FAILED, isnull("delivery_date")),
            (LATE, lead_seconds > sla_seconds),
            (ON_TIME, lead_seconds <= sla_seconds),
        ]
    )


def classify_sla(feed: DataFrame, promise_days: int = PROMISE_DAYS) -> DataFrame:
    """Return each feed row's lead time, ``sla_status`` and whether the reported status matches."""
    derived_status = sla_status(promise_days)
    return feed.select(
        "ingest_seq",
        "shipment_id",
        *alias_columns(
            lead_days=ratio(
                seconds_between("order_date", "delivery_date"), lit(SECONDS_PER_DAY)
            ),
            sla_status=derived_status,
            agrees=coalesce(derived_status == col("status"), lit(False)),
        ),
    )


def shipment_timeline(shipments: DataFrame) -> DataFrame:
    """Derive event timestamps from the stage durations and check them against the stored dates."""
    timeline_days = col("processing_days") + col("transit_days")
    shipped_at = add_days("order_date", "processing_days")
    delivered_at = when(col("status") != FAILED, add_days("order_date", timeline_days))
    return shipments.select(
        "shipment_id",
        *alias_columns(
            shipped_at=shipped_at,
            delivered_at=delivered_at,
            timeline_days=timeline_days.cast("decimal(38,2)"),
            dates_agree=equal_null(truncate_to_day(shipped_at), "ship_date")
            & equal_null(truncate_to_day(delivered_at), "delivery_date"),
        ),
    )


def enrich_feed_warehouses(feed: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Add the processing SLA and fill null cities and regions from the warehouse master table.

    Non-null feed values are kept, even if they are empty or conflict with the master table.
    """
    master_df = warehouses.select(
        "warehouse_id",
        "processing_sla_days",
        *alias_columns(master_city="warehouse_city", master_region="region"),
    )
    return enrich_with_dimension(
        feed, master_df, "warehouse_id", flag="in_master"
    ).select(
        "ingest_seq",
        "shipment_id",
        "warehouse_id",
        coalesce("warehouse_city", "master_city").alias("warehouse_city"),
        coalesce("region", "master_region").alias("region"),
        "processing_sla_days",
        "in_master",
        expr("in_master AND (warehouse_city IS NULL OR region IS NULL) AS repaired"),
    )
