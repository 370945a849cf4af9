"""Helpers for building small test tables and comparing results."""

import datetime as dt
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources import filesystem
from tallyworks.sources.schemas import TableSpec

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}

# Every column has a valid default, so tests only specify the columns they exercise.
_DEFAULTS = {
    "customer_id": "C1",
    "order_id": "O1",
    "product_id": "P1",
    "shipment_id": "S1",
    "warehouse_id": "W1",
    "carrier": "DHL",
    "order_date": "2024-01-01",
    "ship_date": "2024-01-02",
    "delivery_date": "2024-01-05",
}
_DEFAULTS_BY_TYPE = {"string": "x", "date": "2024-01-01", "timestamp_ntz": "2024-01-02"}
_SERIAL_COLUMNS = (
    "order_item_id",
    "transaction_id",
    "ingest_seq",
    "file_id",
    "spend_id",
)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def make_arrow_table(spec: TableSpec, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table for ``spec``, filling omitted columns with defaults or serial IDs."""
    columns = {}
    for field in spec.fields:
        default = _DEFAULTS.get(field.name, _DEFAULTS_BY_TYPE.get(field.type, 1))
        if field.name == "status":
            default = "Completed" if spec.name == "shop_orders" else "On-time"
        column_values = [
            row.get(
                field.name, row_number if field.name in _SERIAL_COLUMNS else default
            )
            for row_number, row in enumerate(rows, start=1)
        ]
        columns[field.name] = _make_arrow_array(column_values, field.type)
    return pa.table(columns)


def make_df(spark: SparkSession, spec: TableSpec, columns: str, *rows) -> DataFrame:
    """Build a DataFrame for ``spec`` from rows of values for the space-separated ``columns``."""
    return spark.createDataFrame(
        make_arrow_table(spec, records(columns, *rows)), spec.ddl
    )


def records(columns: str, *rows) -> list[dict]:
    names = columns.split()
    return [
        dict(zip(names, row if len(names) > 1 else [row], strict=True)) for row in rows
    ]


def write_test_tables(
    data_dir: Path, tables: Mapping[TableSpec, Sequence[Mapping]]
) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for spec, rows in tables.items():
        pq.write_table(make_arrow_table(spec, rows), data_dir / f"{spec.name}.parquet")
    return str(data_dir)


def values(df: DataFrame, columns: str | None = None) -> list:
    """Collect sorted rows as tuples, or as scalars if a single column is selected."""
    selected_df = df.select(columns.split()) if columns else df
    rows = sorted(map(tuple, selected_df.collect()), key=_sort_key)
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the schema and rows match the DuckDB query, with a tolerance for doubles only."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [str(dtype).lower() for dtype in expected.types]
        schema = [
            (name, _SPARK_TYPE_NAMES.get(t, t))
            for name, t in zip(expected.columns, types)
        ]
        assert result.dtypes == schema
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{tuple(row)} != {tuple(expected_row)}"


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_before_publishing(after: int = 0) -> Iterator[None]:
    """Allow ``after`` releases to publish, then fail the next between its write and its commit."""
    side_effects = [mock.DEFAULT] * after + [RuntimeError("stopped by the test")]
    with (
        mock.patch.object(
            filesystem, "touch", wraps=filesystem.touch, side_effect=side_effects
        ),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield


def _make_arrow_array(items: list, type_name: str) -> pa.Array:
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", type_name):
        decimals = [None if item is None else Decimal(str(item)) for item in items]
        return pa.array(decimals, pa.decimal128(*map(int, decimal_match.groups())))
    parse = {"date": day, "timestamp_ntz": dt.datetime.fromisoformat}.get(type_name)
    if parse:
        items = [parse(item) if isinstance(item, str) else item for item in items]
    return pa.array(items, _ARROW_TYPES[type_name])


def _sort_key(row: tuple) -> tuple:
    normalized = (
        round(value, 6) if isinstance(value, float) else value for value in row
    )
    return tuple((value is not None, value) for value in normalized)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
