"""Stage breakdown and variability of order-to-delivery lead time."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    lit,
    percentile_approx,
    when,
)

from tallyworks.functions.arithmetic import (
    ratio,
    rounded_ratio,
    standard_deviation,
    sum_where,
)
from tallyworks.functions.columns import alias_columns
from tallyworks.operators.fulfilment.timeline import PROMISE_DAYS
from tallyworks.operators.keys import enrich_with_dimension
from tallyworks.sources.schemas import LATE

STAGES = {"Processing": "processing_days", "Transit": "transit_days"}

# The relative rank error of a quantile sketch is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000


def bottleneck_stages(
    shipments: DataFrame, percentile: int = 95, *, sample: bool = False
) -> DataFrame:
    """Return the mean, standard deviation and exact interpolated percentile of each stage's days.

    Uses the population standard deviation unless ``sample`` is set.

    Durations are stored in hundredths of a day, so any number of shipments reduces to a small
    histogram, and the percentile is computed from its cumulative counts.
    """
    histogram_df = (
        shipments.select(*alias_columns(**STAGES))
        .unpivot([], None, "stage", "days")
        .groupBy("stage", "days")
        .agg(count("*").alias("shipments"))
    )
    # An empty bin keeps each stage in the result when there are no shipments.
    empty_bins_df = shipments.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(STAGES))).alias("stage")
    )
    stage_window = Window.partitionBy("stage")
    bins_df = histogram_df.unionByName(
        empty_bins_df, allowMissingColumns=True
    ).withColumns(
        {
            "reached": F.sum("shipments").over(stage_window.orderBy("days")),
            "position": (F.sum("shipments").over(stage_window) - 1)
            * (Decimal(percentile) / 100),
        }
    )
    days, position = col("days"), col("position")
    lower = F.min(when(col("reached") > floor(position), days))
    upper = F.min(when(col("reached") > ceil(position), days))
    interpolated = lower + (upper - lower) * F.max(position % 1)
    # The cast removes floating-point error in the square root, which could affect rounding ties.
    stddev = standard_deviation(days, "shipments", sample=sample).cast("decimal(20,12)")
    return (
        bins_df.groupBy("stage")
        .agg(
            rounded_ratio(F.sum(days * col("shipments")), F.sum("shipments")).alias(
                "avg_days"
            ),
            F.round(stddev, 2).cast("double").alias("stddev_days"),
            F.round(interpolated, 2).cast("double").alias(f"p{percentile}_days"),
        )
        .orderBy("stage")
    )


def approx_lead_time_percentiles(shipments: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 of stage and total durations per warehouse and carrier.

    Each task shuffles one bounded-size sketch per group, regardless of the group's size.
    """
    percentiles = (50, 95, 99)
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = {
        stage: percentile_approx(column, quantiles, SKETCH_ACCURACY)
        for stage, column in (STAGES | {"Total": "total_days"}).items()
    }
    return (
        shipments.groupBy("warehouse_id", "carrier")
        .agg(*alias_columns(shipments=count("*"), **estimates))
        .unpivot(["warehouse_id", "carrier", "shipments"], None, "stage", "days")
        .select(
            "warehouse_id",
            "carrier",
            "stage",
            "shipments",
            *(get("days", i).alias(f"p{p}_days") for i, p in enumerate(percentiles)),
        )
    )


def lead_time_variability(shipments: DataFrame, group_col: str = "region") -> DataFrame:
    """Return the mean and sample standard deviation of lead time per group."""
    return shipments.groupBy(group_col).agg(
        *alias_columns(
            shipments=count("*"),
            avg_lead_time_days=ratio(F.sum("total_days"), count("*")),
            stddev_lead_time_days=standard_deviation("total_days", sample=True),
        )
    )


def late_cause_by_warehouse(
    shipments: DataFrame, warehouses: DataFrame, promise_days: int = PROMISE_DAYS
) -> DataFrame:
    """Attribute each warehouse's late shipments to processing or transit.

    Processing is the cause if the shipment would have been on time had the warehouse met its
    processing SLA. The attribution is null for a warehouse missing from the master table.

    SLAs are whole days, so shipments are pre-aggregated by the two integers that determine the
    attribution, and only those aggregates are joined to the master table.
    """
    processing_days = col("processing_days")
    grouped_df = shipments.groupBy(
        "warehouse_id",
        ceil(processing_days).alias("days_begun"),
        floor(promise_days - col("total_days") + processing_days).alias(
            "days_affordable"
        ),
    ).agg(
        *alias_columns(
            shipments=count("*"),
            late=count_if(col("status") == LATE),
            processing_days=F.sum(processing_days),
        )
    )
    sla_days = col("processing_sla_days")
    exceeds_sla = col("days_begun") > sla_days
    late_by_processing = sum_where(
        exceeds_sla & (col("days_affordable") >= sla_days), "late"
    )
    overrun_days = sum_where(exceeds_sla, processing_days - sla_days * col("shipments"))
    is_matched = bool_or("matched")
    return (
        enrich_with_dimension(grouped_df, warehouses, "warehouse_id")
        .groupBy("warehouse_id")
        .agg(
            *alias_columns(
                late_shipments=F.sum("late"),
                late_by_processing=when(is_matched, late_by_processing),
                late_by_transit=when(is_matched, F.sum("late") - late_by_processing),
                avg_overrun_days=when(
                    is_matched, ratio(overrun_days, F.sum("shipments"))
                ),
            )
        )
    )
