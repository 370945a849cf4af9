"""Run a resumable refresh of one or all dashboards.

Each dashboard is published to ``<output_dir>/<name>``. Refreshing all dashboards first records
their current release numbers in ``<output_dir>/refreshes``. The refresh is incomplete until every
dashboard has a newer release, and a restart builds only those still pending. Refreshing a single
dashboard always rebuilds it.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyworks.functions.columns import alias_columns
from tallyworks.jobs.dashboards import ALL, DASHBOARDS, Dashboard
from tallyworks.operators.reshape import union_by_name
from tallyworks.sinks.releases import (
    get_latest_release,
    get_latest_release_number,
    publish,
)
from tallyworks.sources.tables import DataSource, read_validated_tables
from tallyworks.workspace import generate_scratch_path

TARGETS = (*DASHBOARDS, ALL)

logger = logging.getLogger(__name__)


def refresh_dashboards(
    spark: SparkSession,
    data_dir: DataSource,
    output_dir: str,
    target: str = ALL,
    *,
    resume: bool = True,
    stop_after: int | None = None,
) -> list[str]:
    """Publish one dashboard, or all pending dashboards, and return their names.

    ``resume=False`` abandons an incomplete refresh. Use it when new input data has arrived, so that
    a repeatedly failing dashboard does not block the others.

    ``stop_after`` limits the number of dashboards published, leaving the rest for the next call.
    """
    pending = (
        _start_or_resume_refresh(spark, output_dir, resume)
        if target == ALL
        else _resolve_dashboard_names(target)
    )
    logger.info("the refresh lacks %s", ", ".join(pending))
    for name in pending[:stop_after]:
        _publish(spark, DASHBOARDS[name], data_dir, f"{output_dir}/{name}")
    return pending[:stop_after]


def last_refresh(spark: SparkSession, output_dir: str, target: str = ALL) -> DataFrame:
    """Return each target dashboard's published input row count, as-of date and headline KPI."""
    return union_by_name(
        get_latest_release(spark, f"{output_dir}/{name}").read("summary")
        for name in _resolve_dashboard_names(target)
    )


def refresh_all_dashboards(
    spark: SparkSession, data_dir: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Refresh all dashboards, stopping and resuming after the first, and return the summary.

    The second run recovers its state only from the output directory, as it would after a restart.
    """
    output_dir = output_dir or generate_scratch_path(spark, "dashboards")
    refresh_dashboards(spark, data_dir, output_dir, stop_after=1)
    if _get_pending_dashboards(spark, output_dir):
        refresh_dashboards(spark, data_dir, output_dir)
    return last_refresh(spark, output_dir)


def _resolve_dashboard_names(target: str) -> list[str]:
    if target not in TARGETS:
        raise ValueError(f"target must be one of {TARGETS}, not {target!r}")
    return list(DASHBOARDS) if target == ALL else [target]


def _get_current_releases(spark: SparkSession, output_dir: str) -> dict[str, int]:
    return {
        name: get_latest_release_number(spark, f"{output_dir}/{name}")
        for name in DASHBOARDS
    }


def _get_pending_dashboards(spark: SparkSession, output_dir: str) -> list[str]:
    if not get_latest_release_number(spark, f"{output_dir}/refreshes"):
        return []
    initial_releases = (
        get_latest_release(spark, f"{output_dir}/refreshes").read("before").first()
    )
    current_releases = _get_current_releases(spark, output_dir)
    return [
        name for name in DASHBOARDS if current_releases[name] == initial_releases[name]
    ]


def _start_or_resume_refresh(
    spark: SparkSession, output_dir: str, resume: bool
) -> list[str]:
    if resume and (pending := _get_pending_dashboards(spark, output_dir)):
        return pending
    release_numbers = {
        name: lit(number)
        for name, number in _get_current_releases(spark, output_dir).items()
    }
    with publish(spark, f"{output_dir}/refreshes") as release:
        release.write(
            "before",
            spark.range(1, numPartitions=1).select(*alias_columns(**release_numbers)),
        )
    return list(DASHBOARDS)


def _publish(
    spark: SparkSession, dashboard: Dashboard, data_dir: DataSource, folder: str
) -> None:
    inputs = read_validated_tables(spark, data_dir, *dashboard.inputs)
    as_of_spec, date_column = dashboard.as_of
    as_of_df = inputs[dashboard.inputs.index(as_of_spec)]
    with publish(spark, folder) as release:
        dashboard.write_panels(release, *inputs)
        summary_columns = alias_columns(
            target=lit(dashboard.name),
            input_rows=union_by_name(df.select() for df in inputs)
            .agg(count("*"))
            .scalar(),
            as_of=as_of_df.agg(F.max(date_column)).scalar(),
            headline=col(dashboard.headline).cast("double"),
        )
        release.write("summary", release.read("kpi").select(*summary_columns))
