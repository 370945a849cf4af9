"""Load CSV exports into typed tables and enforce their constraints.

A release stores each table under its name, and the rejected rows with their rejection reason under
``rejected/``. The three jobs that first export the tables stage those files under ``csv/``.
"""

from collections.abc import Mapping, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from tallyworks.functions.arithmetic import to_money, zero_if_null
from tallyworks.functions.columns import alias_columns
from tallyworks.operators.quality.cleaning import truncate_shipment_dates
from tallyworks.operators.quality.constraints import validate_rows
from tallyworks.operators.reshape import union_by_name
from tallyworks.session import run_in_parallel
from tallyworks.sinks.releases import Release, publish
from tallyworks.sources import schemas
from tallyworks.sources.csv_files import MALFORMED_COLUMN, read_csv
from tallyworks.sources.schemas import TableSpec
from tallyworks.sources.tables import (
    DataSource,
    locate_csv,
    register_external_tables,
    read_validated_tables,
    register_tables,
    write_table,
)
from tallyworks.workspace import cached, generate_scratch_path

NAMESPACES = {
    "sales": schemas.SHOP_TABLES,
    "subs": schemas.SUBSCRIPTION_TABLES,
    "ops": schemas.FULFILMENT_TABLES,
}


def load_exports(
    spark: SparkSession,
    namespace: str,
    csv_dir: str,
    output_dir: str,
    *,
    catalog: bool = False,
    by_date: bool = False,
) -> DataFrame:
    """Load the CSV tables of one of the ``NAMESPACES`` and return row counts for reconciliation.

    The tables can then be queried in SQL as ``<namespace>_<name>`` in this session and, with
    ``catalog``, also as ``<namespace>.<name>`` in any session that shares the catalog.

    ``by_date`` partitions each table that has a date column by day, enabling partition pruning. It
    cannot be combined with ``catalog``, because a catalog cannot repoint all partitions atomically.
    """
    if catalog and by_date:
        raise ValueError(
            "tables that are stored by date cannot be named in the catalog"
        )
    with publish(spark, output_dir) as release:
        load = CsvLoad(release, csv_dir, NAMESPACES[namespace], by_date=by_date).run()
    register_tables(namespace, load.tables)
    if catalog:
        register_external_tables(
            spark, namespace, {name: release.path(name) for name in load.tables}
        )
    return union_by_name(map(load.account, load.specs))


def load_sales_star(
    spark: SparkSession, data_dir: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Export the shop's five tables as CSV and load them as ``sales_<name>``.

    Returns one row per table with counts of the rows read, deduplicated, rejected and loaded.
    """
    load = _publish_load(spark, "sales", data_dir, output_dir)
    return union_by_name(map(load.account, load.specs))


def load_subscription_tables(
    spark: SparkSession, data_dir: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Export subscribers and payments as CSV and load them as ``subs_<name>``.

    Returns one row per table with its row counts, date range and total amount for reconciliation.
    """
    load = _publish_load(spark, "subs", data_dir, output_dir)
    return union_by_name(
        load.account(
            spec,
            first_date=F.min(spec.date_column),
            last_date=F.max(spec.date_column),
            total_amount=to_money(F.sum(amount_column)),
        )
        for spec, amount_column in [
            (schemas.SUBSCRIBERS, "monthly_price"),
            (schemas.PAYMENTS, "amount"),
        ]
    ).drop("rows_repeated")


def load_shipment_tables(
    spark: SparkSession, data_dir: DataSource, output_dir: str | None = None
) -> DataFrame:
    """Export the feed and the curated shipments as CSV and load them as ``ops_<name>``.

    The feed is loaded with all its data quality issues except overlong strings. Returns one row per
    table with its row counts, null city count and ship date range for reconciliation.
    """
    load = _publish_load(spark, "ops", data_dir, output_dir)
    return union_by_name(
        load.account(
            spec,
            null_cities=count_if(isnull("warehouse_city")),
            first_ship_date=F.min("ship_date"),
            last_ship_date=F.max("ship_date"),
        )
        for spec in load.specs
    ).drop("rows_repeated")


class CsvLoad:
    """Loads CSV tables from a directory into a release in dependency order, parent tables first."""

    def __init__(
        self,
        release: Release,
        csv_dir: str,
        specs: Sequence[TableSpec],
        *,
        by_date: bool = False,
    ):
        self.release = release
        self.csv_dir = csv_dir
        self.specs = specs
        self.by_date = by_date
        self.tables: dict[str, DataFrame] = {}
        self._counts: dict[str, Mapping[str, int]] = {}

    def run(self) -> "CsvLoad":
        specs_by_name = {spec.name: spec for spec in self.specs}
        sorter = TopologicalSorter({spec.name: spec.parents for spec in self.specs})
        sorter.prepare()
        while ready := sorter.get_ready():
            run_in_parallel(
                self.release.spark, self._load, [specs_by_name[name] for name in ready]
            )
            sorter.done(*ready)
        return self

    def account(self, spec: TableSpec, **metrics: Column) -> DataFrame:
        """Return one row with the table's row counts and ``metrics`` computed over loaded rows."""
        counts = {
            name: lit(n).cast("bigint") for name, n in self._counts[spec.name].items()
        }
        return self.tables[spec.name].agg(
            *alias_columns(
                table_name=lit(spec.name), **counts, rows_loaded=count("*"), **metrics
            )
        )

    def _load(self, spec: TableSpec) -> None:
        spark = self.release.spark
        path = locate_csv(spark, self.csv_dir, spec)
        df = read_csv(spark, path, spec, keep_malformed=True)
        if spec is schemas.SHIPMENTS_RAW:
            df = truncate_shipment_dates(df)
        reason = when(isnotnull(MALFORMED_COLUMN), "malformed").otherwise(col("reason"))
        with cached(
            validate_rows(df, spec, self.tables).withColumn("reason", reason)
        ) as validated_df:
            self._store(spec, validated_df)

    def _store(self, spec: TableSpec, validated_df: DataFrame) -> None:
        self.release.write_all(
            {
                spec.name: validated_df.filter(isnull("reason")).select(spec.columns),
                f"rejected/{spec.name}": validated_df.filter(isnotnull("reason")),
            },
            partition_by={spec.name: spec.date_column} if self.by_date else None,
        )
        self.tables[spec.name] = self.release.read(spec.name)
        rows_read = zero_if_null(F.sum("copies"))
        counts = alias_columns(
            rows_read=rows_read,
            rows_repeated=rows_read - count("*"),
            rows_rejected=count("reason"),
        )
        self._counts[spec.name] = validated_df.agg(*counts).first().asDict()


def export_and_load(
    release: Release, data_dir: DataSource, specs: Sequence[TableSpec]
) -> CsvLoad:
    """Export the tables to the release as CSV, then load those files."""
    sources = dict(zip(specs, read_validated_tables(release.spark, data_dir, *specs)))

    def export_table(spec: TableSpec) -> None:
        write_table(sources[spec], release.path(f"csv/{spec.name}.csv"), "csv")

    run_in_parallel(release.spark, export_table, specs)
    return CsvLoad(release, release.path("csv"), specs).run()


def _publish_load(
    spark: SparkSession, namespace: str, data_dir: DataSource, output_dir: str | None
) -> CsvLoad:
    with publish(
        spark, output_dir or generate_scratch_path(spark, f"load-{namespace}")
    ) as release:
        load = export_and_load(release, data_dir, NAMESPACES[namespace])
    register_tables(namespace, load.tables)
    return load
