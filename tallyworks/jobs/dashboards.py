"""Build the tables for the three dashboards. A release contains one table per panel.

Each dashboard's refresh returns its main panels in long format: one row per panel, label and metric.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_format, lit, max_by

from tallyworks.functions.arithmetic import ratio
from tallyworks.functions.columns import ColumnOrName, alias_columns
from tallyworks.operators.fulfilment import scorecards
from tallyworks.operators.quality import checks, rules
from tallyworks.operators.reshape import (
    join_aggregates,
    union_by_name,
    with_threshold_band,
)
from tallyworks.operators.retention import (
    billing,
    churn,
    cohorts,
    revenue,
    segments,
    value,
)
from tallyworks.operators.sales import (
    breakdowns,
    customers,
    facts,
    funnel,
    kpis,
    trends,
)
from tallyworks.sinks.releases import Release, publish
from tallyworks.sources import schemas
from tallyworks.sources.schemas import TableSpec
from tallyworks.sources.tables import DataSource, read_validated_tables
from tallyworks.workspace import cached, generate_scratch_path

ALL = "all"

# The rolling on-time rate is too noisy to chart with fewer days than this in its window.
MIN_ROLLING_DAYS = 5


@dataclass(frozen=True)
class Dashboard:
    """Refresh configuration for a dashboard.

    Attributes:
        write_panels: callback that takes a release followed by the DataFrames in ``inputs`` order.
        as_of: the input table and date column whose maximum indicates data freshness.
        headline: the column of the ``kpi`` panel that holds the dashboard's primary metric.
    """

    name: str
    inputs: tuple[TableSpec, ...]
    write_panels: Callable[..., None]
    as_of: tuple[TableSpec, str]
    headline: str


def sales_dashboard_refresh(
    spark: SparkSession, data_dir: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the sales dashboard: KPIs, months, categories, regions, top-N rankings and funnel."""
    read = _refresh_dashboard(spark, SALES, data_dir, output_dir).read
    sales_metrics = {"revenue": "revenue", "profit": "gross_profit"}
    top_products = read("top_product").withColumnRenamed("category", "detail")
    panels = [
        _unpivot_panel(
            "kpi",
            read("kpi"),
            lit(ALL),
            "aov",
            "return_rate_pct",
            revenue="net_revenue",
            margin_pct="gross_margin_pct",
        ),
        _unpivot_panel(
            "month", read("month"), date_format("month", "yyyy-MM"), **sales_metrics
        ),
        _unpivot_panel(
            "category",
            read("category"),
            "category",
            **sales_metrics,
            units="units_sold",
        ),
        _unpivot_panel(
            "region", read("region"), "region", "revenue", customers="active_customers"
        ),
        _unpivot_panel(
            "top_product", top_products, "product_name", "revenue", units="units_sold"
        ),
        _unpivot_panel("funnel", read("funnel"), "channel", *funnel.STAGES),
    ]
    long_df = union_by_name(panels).fillna({"detail": ""})
    return long_df.select("panel", "label", "detail", "metric", "value")


def retention_dashboard_refresh(
    spark: SparkSession, data_dir: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the retention dashboard: KPIs, months, channels, cohort heatmap and segments."""
    read = _refresh_dashboard(spark, RETENTION, data_dir, output_dir).read
    month = date_format("month", "yyyy-MM")
    panels = [
        _unpivot_panel(
            "kpi", read("kpi"), lit(ALL), "mrr", "active", "avg_ltv", "churn_pct"
        ),
        _unpivot_panel(
            "month", read("month"), month, "mrr", "active", "new", "returning"
        ),
        _unpivot_panel(
            "channel", read("channel"), "acq_channel", "customers", "avg_ltv"
        ),
    ]
    return union_by_name(panels)


def operations_dashboard_refresh(
    spark: SparkSession, data_dir: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the fulfilment dashboard: KPIs, warehouses, carriers, days and feed quality."""
    read = _refresh_dashboard(spark, OPERATIONS, data_dir, output_dir).read
    service_metrics = ("on_time_pct", "failed_pct", "avg_cost")
    day = col("ship_date").cast("string")
    panels = [
        _unpivot_panel("kpi", read("kpi"), lit(ALL), *service_metrics, "avg_lead_time"),
        _unpivot_panel("carrier", read("carrier"), "carrier", *service_metrics),
        _unpivot_panel(
            "day",
            read("day"),
            day,
            "on_time_pct",
            rolling_pct="rolling_30d_on_time_pct",
        ),
        _unpivot_panel("quality", read("quality"), lit(ALL), dq_score="dq_score_pct"),
    ]
    return union_by_name(panels)


def _write_sales_panels(
    release: Release,
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    shop_customers: DataFrame,
    visits: DataFrame,
) -> None:
    with cached(
        facts.compute_fact_totals(items, orders, products, shop_customers)
    ) as totals:
        product_sales, buyer_totals = facts.split_fact_totals(
            totals, products, shop_customers
        )
        release.write_all(
            {
                "kpi": kpis.sales_headline(buyer_totals, orders),
                "month": trends.compute_monthly_revenue_from_totals(product_sales),
                "category": breakdowns.category_performance(product_sales),
                "top_product": breakdowns.top_product_names(product_sales),
                "region": breakdowns.region_share(buyer_totals),
                "top_customer": customers.top_customers_net(buyer_totals),
                "funnel": funnel.channel_funnel(visits),
            }
        )


def _write_retention_panels(
    release: Release, payments: DataFrame, subscribers: DataFrame
) -> None:
    with (
        cached(billing.aggregate_by_payer(payments)) as payers,
        cached(
            revenue.compute_monthly_billing(payments, churn.compute_payer_flows(payers))
        ) as monthly_billing,
    ):
        monthly_metrics = monthly_billing.selectExpr(
            "month",
            "mrr",
            "active_customers AS active",
            "new_customers AS new",
            "active_customers - new_customers AS returning",
        )
        trailing_churn = churn.trailing_churn(
            churn.monthly_churn_observed(monthly_billing)
        )
        kpi = join_aggregates(
            monthly_metrics.agg(
                *alias_columns(
                    mrr=max_by("mrr", "month"), active=max_by("active", "month")
                )
            ),
            payers.agg(ratio(F.sum("total_revenue"), count("*")).alias("avg_ltv")),
            trailing_churn.select(col("avg_churn_pct").alias("churn_pct")),
        )
        rfm = segments.rfm_metrics(
            payers, monthly_billing.agg(F.max("last_payment")).scalar()
        )
        release.write_all(
            {
                "segment": lambda: segments.compute_segment_sizes(
                    segments.score_by_quantiles(rfm)
                ),
                "kpi": kpi,
                "month": monthly_metrics.orderBy("month"),
                "channel": value.compute_ltv_index(payers, subscribers, "acq_channel"),
                "cohort": cohorts.cohort_matrix(
                    cohorts.compute_cohort_counts(payers, subscribers)
                ),
            }
        )


def _write_operations_panels(
    release: Release, shipments: DataFrame, feed: DataFrame
) -> None:
    with cached(scorecards.aggregate_by_lane(shipments)) as lane_totals:
        write_service_panels(
            release, lane_totals, scorecards.with_outcome_counts(shipments), feed
        )


def write_service_panels(
    release: Release, lane_totals: DataFrame, outcome_counts: DataFrame, feed: DataFrame
) -> None:
    """Write the fulfilment panels from lane totals and outcome counts that include a ship date."""
    daily_rates = scorecards.daily_on_time(
        outcome_counts, min_days=MIN_ROLLING_DAYS, rounded=False
    )
    with cached(checks.count_violations_and_duplicates(feed)) as violation_counts:
        warehouses = scorecards.service_levels(
            lane_totals, "warehouse_id", "warehouse_city"
        )
        score = checks.dq_score(violation_counts, rules.DASHBOARD_PROFILE)
        release.write_all(
            {
                "kpi": scorecards.service_levels(lane_totals),
                "warehouse": with_threshold_band(
                    warehouses, "on_time_pct", scorecards.ON_TIME_BANDS
                ),
                "carrier": scorecards.service_levels(lane_totals, "carrier"),
                "day": daily_rates,
                "product_line": scorecards.status_mix(lane_totals),
                "quality": with_threshold_band(
                    score, "dq_score_pct", rules.SCORE_THRESHOLDS
                ),
                "quality_rule": checks.dq_rule_breakdown(violation_counts),
            }
        )


SALES = Dashboard(
    "sales",
    schemas.SHOP_TABLES,
    _write_sales_panels,
    as_of=(schemas.SHOP_ORDERS, "order_date"),
    headline="net_revenue",
)
RETENTION = Dashboard(
    "retention",
    schemas.SUBSCRIPTION_TABLES,
    _write_retention_panels,
    as_of=(schemas.PAYMENTS, "transaction_date"),
    headline="mrr",
)
OPERATIONS = Dashboard(
    "operations",
    schemas.FULFILMENT_TABLES,
    _write_operations_panels,
    as_of=(schemas.SHIPMENTS, "ship_date"),
    headline="on_time_pct",
)
DASHBOARDS = {dashboard.name: dashboard for dashboard in (SALES, RETENTION, OPERATIONS)}


def _refresh_dashboard(
    spark: SparkSession,
    dashboard: Dashboard,
    data_dir: DataSource,
    output_dir: str | None,
) -> Release:
    inputs = read_validated_tables(spark, data_dir, *dashboard.inputs)
    with publish(
        spark, output_dir or generate_scratch_path(spark, f"{dashboard.name}-dashboard")
    ) as release:
        dashboard.write_panels(release, *inputs)
    return release


def _unpivot_panel(
    panel: str,
    df: DataFrame,
    label: ColumnOrName,
    *metrics: str,
    **renamed_metrics: str,
) -> DataFrame:
    """Unpivot a panel to one row per label and metric, keeping the ``detail`` column if present."""
    metric_sources = {name: name for name in metrics} | renamed_metrics
    value_cols = [
        col(column).cast("double").alias(name)
        for name, column in metric_sources.items()
    ]
    detail_cols = ["detail"] if "detail" in df.columns else []
    wide_df = df.select(
        *alias_columns(panel=lit(panel), label=label), *detail_cols, *value_cols
    )
    return wide_df.unpivot(["panel", "label", *detail_cols], None, "metric", "value")
