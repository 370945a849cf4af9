"""Read declared tables, write results, and register tables for SQL queries.

A data directory stores each table as ``<name>.parquet`` or ``<name>.csv`` (a file or directory).
Parquet may use ``<column>=<value>`` partition directories, which enables partition pruning.
Any function that accepts a data directory also accepts these other *data sources*:

- the output directory of a load or merge (for its current tables), or a specific load release;
- a mapping from table names to DataFrames;
- a list of sources, searched in order for each table.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.session import run_in_parallel
from tallyworks.sinks.keyed_table import KeyedTable
from tallyworks.sinks.releases import iter_published_releases
from tallyworks.sources import filesystem
from tallyworks.sources.csv_files import WRITE_OPTIONS, read_csv
from tallyworks.sources.schemas import FEED_TIMESTAMP_COLUMNS, SchemaMismatch, TableSpec

FORMATS = ("parquet", "csv")

DataSource = str | Mapping[str, DataFrame] | Sequence["DataSource"]


def read_table(spark: SparkSession, data_dir: DataSource, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema, raising an error if a column is missing.

    A loaded feed stores dispatch and delivery as dates, which are read as start-of-day timestamps.
    """
    df_or_path = _resolve_table(spark, data_dir, spec)
    if isinstance(df_or_path, DataFrame):
        return df_or_path.select(
            *(col(field.name).cast(field.type) for field in spec.fields)
        )
    if df_or_path.endswith(".csv"):
        return read_csv(spark, df_or_path, spec)
    df = spark.read.schema(spec.ddl).parquet(df_or_path)
    _check_columns(df, spec, df_or_path)
    return df if df.columns == spec.columns else df.select(spec.columns)


def read_tables(
    spark: SparkSession, data_dir: DataSource, *specs: TableSpec
) -> list[DataFrame]:
    return [read_table(spark, data_dir, spec) for spec in specs]


def read_validated_tables(
    spark: SparkSession, data_dir: DataSource, *specs: TableSpec
) -> list[DataFrame]:
    """Like ``read_tables``, but first validate the stored types against the declared schema.

    Otherwise a type mismatch only surfaces when the column is read, which may be late in a job.
    """
    return run_in_parallel(
        spark, lambda spec: _read_validated_table(spark, data_dir, spec), specs
    )


def read_with_stored_schema(
    spark: SparkSession, data_dir: DataSource, spec: TableSpec
) -> DataFrame:
    """Read a table with its Parquet schema, or with the declared schema for other sources."""
    df_or_path = _resolve_table(spark, data_dir, spec)
    return (
        spark.read.parquet(df_or_path)
        if _is_parquet(df_or_path)
        else read_table(spark, data_dir, spec)
    )


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    mode: str = "errorifexists",
    partition_by: Sequence[str] | None = None,
) -> None:
    """Write Parquet, or CSV with a header. ``mode`` is one of Spark's save modes."""
    if file_format not in FORMATS:
        raise ValueError(f"file_format must be one of {FORMATS}, not {file_format!r}")
    options = WRITE_OPTIONS if file_format == "csv" else {}
    df.write.save(path, file_format, mode, partition_by, **options)


def register_tables(namespace: str, tables: Mapping[str, DataFrame]) -> None:
    """Create or replace a temporary view named ``<namespace>_<name>`` for each table."""
    for name, df in tables.items():
        df.createOrReplaceTempView(f"{namespace}_{name}")


def register_external_tables(
    spark: SparkSession, namespace: str, paths: Mapping[str, str]
) -> None:
    """Register each Parquet directory in the catalog as external table ``<namespace>.<name>``.

    Existing tables have their location updated and are never dropped.
    """
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": namespace})
    for name, directory in paths.items():
        table = f"{namespace}.{name}"
        path = filesystem.qualify_path(spark, directory)
        if spark.catalog.tableExists(table):
            sql_args = {"table": table, "path": path}
            spark.sql("ALTER TABLE IDENTIFIER(:table) SET LOCATION :path", sql_args)
        else:
            spark.catalog.createTable(table, path, "parquet")


def locate_csv(spark: SparkSession, directory: str, spec: TableSpec) -> str:
    """Return the path of the table's CSV export in ``directory``."""
    if path := _find_first_existing_path(spark, directory, _get_csv_file_names(spec)):
        return path
    raise FileNotFoundError(
        f"{directory} holds none of {', '.join(_get_csv_file_names(spec))}"
    )


def _resolve_table(
    spark: SparkSession, source: DataSource, spec: TableSpec
) -> DataFrame | str:
    """Return the table's DataFrame or path from the first source that contains it."""
    names = [f"{spec.name}.parquet", *_get_csv_file_names(spec), spec.name]
    for candidate in _flatten_sources(source):
        if isinstance(candidate, Mapping):
            if spec.name in candidate:
                return candidate[spec.name]
        elif path := _find_first_existing_path(spark, candidate, names):
            return path
        elif (
            keyed_table := KeyedTable(spark, candidate, spec.key, spec.name)
        ).exists():
            return keyed_table.read()
        elif (
            release := next(iter_published_releases(spark, candidate), None)
        ) and release.has(spec.name):
            return release.path(spec.name)
    raise FileNotFoundError(f"{source} holds none of {', '.join(names)}")


def _flatten_sources(source: DataSource) -> Iterator[str | Mapping[str, DataFrame]]:
    if isinstance(source, list | tuple):
        for nested_source in source:
            yield from _flatten_sources(nested_source)
    else:
        yield source if isinstance(source, Mapping) else str(source)


def _get_csv_file_names(spec: TableSpec) -> list[str]:
    return [f"{name}.csv" for name in (spec.name, spec.csv_name) if name]


def _find_first_existing_path(
    spark: SparkSession, directory: str, names: Sequence[str]
) -> str | None:
    paths = (f"{directory}/{name}" for name in names)
    return next((path for path in paths if filesystem.exists(spark, path)), None)


def _is_parquet(df_or_path: DataFrame | str) -> bool:
    return isinstance(df_or_path, str) and not df_or_path.endswith(".csv")


def _read_validated_table(
    spark: SparkSession, data_dir: DataSource, spec: TableSpec
) -> DataFrame:
    if _is_parquet(df_or_path := _resolve_table(spark, data_dir, spec)):
        _check_types(spark.read.parquet(df_or_path), spec, df_or_path)
    return read_table(spark, data_dir, spec)


def _get_first_and_last_files(df: DataFrame) -> set[str]:
    """Return the first and last input files, used as a sample of the whole table."""
    files = df._jdf.inputFiles()
    return {unquote(files[0]), unquote(files[len(files) - 1])} if len(files) else set()


def _infer_partition_columns(
    spark: SparkSession, table_path: str, file: str
) -> set[str]:
    """Infer partition column names from the directories between the table root and a file."""
    root = filesystem.qualify_path(spark, table_path).partition(":")[2].lstrip("/")
    return set(re.findall(r"/([^/=]+)=[^/]*(?=/)", file.partition(root)[2]))


def _check_columns(df: DataFrame, spec: TableSpec, path: str) -> None:
    """Raise if a sampled file lacks a declared column, which Spark would read as nulls."""
    spark = df.sparkSession
    for file in _get_first_and_last_files(df):
        stored_columns = filesystem.read_parquet_column_names(
            spark, file
        ) | _infer_partition_columns(spark, path, file)
        if missing := [name for name in spec.columns if name not in stored_columns]:
            raise SchemaMismatch(
                f"{file} lacks the {spec.name} columns {', '.join(missing)}"
            )


def _check_types(df: DataFrame, spec: TableSpec, path: str) -> None:
    """Raise if the stored column types differ from the declared schema.

    Partition columns are exempt: Spark parses their untyped values as the declared type, or fails.
    """
    stored_types = dict(df.dtypes)
    for file in _get_first_and_last_files(df):
        partition_columns = _infer_partition_columns(df.sparkSession, path, file)
        stored_types |= {
            field.name: field.type
            for field in spec.fields
            if field.name in partition_columns
        }
    mismatches = [
        f"{field.name} should be {field.type} but is {stored_types.get(field.name, 'missing')}"
        for field in spec.fields
        if stored_types.get(field.name) != field.type
        and not (
            field.name in FEED_TIMESTAMP_COLUMNS
            and stored_types.get(field.name) == "date"
        )
    ]
    if mismatches:
        raise SchemaMismatch(f"{path}: {'; '.join(mismatches)}")
