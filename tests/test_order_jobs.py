"""Check order ingestion against a line-by-line reference parser built on Python's ``csv`` module."""

import csv
import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from tallyworks.jobs.orders import ingest_order_files, upsert_orders
from tallyworks.sinks.releases import get_latest_release
from tallyworks.sources.schemas import ORDER_FILES, SHOP_ORDERS
from tests.support import (
    assert_same_rows,
    day,
    records,
    stop_before_publishing,
    write_test_tables,
    values,
)

HEADER = "order_id,order_date,customer_id,channel,status"
REVERSED_HEADER = 'note,"status",channel,customer_id,order_date,order_id'

# Synthetic exports, several of them intentionally malformed.
EDGE_CASE_FILES = records(
    "received_at content",
    (
        "2026-01-03",
        f"{HEADER}\nO1,2024-01-01,C1,web,Returned\n\n \nO5,2024-02-30,,web,Completed",
    ),
    (
        "2026-01-01",
        f'{HEADER}\r\nO1,2024-01-01,C1,web,Cancelled\r\n\r\nO3,2024-05-05,"",a ,b\r\n',
    ),
    ("2026-01-03", f'{REVERSED_HEADER}\n"a,""b""",S,c,,2024-03-03,O3'),
    (
        "2026-01-02",
        f"{HEADER}\nO2,2024-01-01,,app,Returned\nO2,2024-01-01,,app,Completed\n",
    ),
    (
        "2026-01-02",
        f"{HEADER}\nO6,2024-01-01,C,web\nO6,2024-01-01,C,web,S,\n,2024-01-01,C,web,S",
    ),
    ("2026-01-02", f"{HEADER},status\nO7,2024-01-01,C1,web,S,S"),
    ("2026-01-02", f"\n{HEADER}\nO8,2024-01-01,C1,web,S"),
    ("2026-01-02", HEADER),
    ("2026-01-02", ""),
)
EDGE_CASE_FILES = [
    file | {"file_id": file_id} for file_id, file in enumerate(EDGE_CASE_FILES, start=1)
]
KNOWN_ORDERS = records(
    "order_id customer_id channel",
    ("O1", "C1", "web"),
    ("O2", None, "app"),
    ("O2", None, "app"),
)


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, data_root, tmp_path) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.01")
    files, orders = (
        (EDGE_CASE_FILES, KNOWN_ORDERS) if request.param == "odd" else ([], [])
    )
    return write_test_tables(
        tmp_path / "data", {ORDER_FILES: files, SHOP_ORDERS: orders}
    )


def parse_order_line(line: str, header: list[str]) -> tuple | None:
    (fields,) = csv.reader([line])
    if len(fields) != len(header) or any(
        header.count(name) != 1 for name in SHOP_ORDERS.columns
    ):
        return None
    order_id, raw_date, customer_id, channel, status = (
        fields[header.index(name)] for name in SHOP_ORDERS.columns
    )
    try:
        order_date = dt.date.fromisoformat(raw_date)
    except ValueError:
        return None
    is_valid = order_id and channel and status and order_date.isoformat() == raw_date
    return (
        (order_id, order_date, customer_id or None, channel, status)
        if is_valid
        else None
    )


def read_line_by_line(data_dir: str):
    files = pq.read_table(f"{data_dir}/order_files.parquet").to_pylist()
    for file in sorted(files, key=lambda file: (file["received_at"], file["file_id"])):
        header_line, *lines = re.split("\r?\n", file["content"])
        (header,) = csv.reader([header_line])
        for line_no, line in enumerate(lines, start=2):
            if line:
                yield file["file_id"], line_no, parse_order_line(line, header)


def test_ingestion_matches_reference_parser_for_every_line(spark, data_dir):
    expected = [
        (file_id, line_no, order is not None, *(order or [None] * 5))
        for file_id, line_no, order in read_line_by_line(data_dir)
    ]
    assert_same_rows(ingest_order_files(spark, data_dir).collect(), expected)


def test_upsert_keeps_latest_valid_record_per_order(spark, data_dir):
    existing_orders = pq.read_table(f"{data_dir}/shop_orders.parquet").to_pylist()
    before = {order["order_id"]: tuple(order.values()) for order in existing_orders}
    after = before | {
        order[0]: order for *_, order in read_line_by_line(data_dir) if order
    }
    expected = [
        (
            *order,
            {None: "inserted", order: "unchanged"}.get(before.get(order_id), "updated"),
        )
        for order_id, order in after.items()
    ]
    assert_same_rows(upsert_orders(spark, data_dir).collect(), expected)


def test_invalid_lines_are_quarantined_with_reason_and_valid_lines_load(
    spark, tmp_path
):
    # Synthetic malformed lines, mapped to the expected rejection reason.
    rejected = {
        'O1,2024-01-01,"C1,web,S': "broken_quoting",
        "O1,2024-01-01": "wrong_field_count",
        'O1,2024-01-01,C1,"",S': "missing_channel",
        "O1,01/02/2024,C1,web,S": "bad_order_date",
    }
    content = "\n".join([HEADER, *rejected, "O1,2024-01-01,C1,web,S"])
    data_dir = write_test_tables(
        tmp_path / "data", {ORDER_FILES: records("content", content, "order_id\nO1")}
    )
    ingest_order_files(spark, data_dir, str(tmp_path / "out"))
    release = get_latest_release(spark, str(tmp_path / "out"))
    assert dict(values(release.read("quarantine"), "text reason")) == rejected | {
        "O1": "bad_header"
    }
    assert values(release.read("orders"), "line_no order_date") == [
        (6, day("2024-01-01"))
    ]


def test_upsert_handles_out_of_order_batches_replays_and_restarts(spark, tmp_path):
    def run_upsert(batch_name, files, output_name):
        data_dir = write_test_tables(
            tmp_path / batch_name, {ORDER_FILES: files, SHOP_ORDERS: KNOWN_ORDERS}
        )
        return values(upsert_orders(spark, data_dir, str(tmp_path / output_name)))

    expected = run_upsert("all", EDGE_CASE_FILES, "at_once")
    run_upsert("newest", EDGE_CASE_FILES[::2], "in_batches")
    with stop_before_publishing():
        run_upsert("older", EDGE_CASE_FILES[1::2], "in_batches")
    assert run_upsert("older", EDGE_CASE_FILES[1::2], "in_batches") == expected
    assert run_upsert("again", EDGE_CASE_FILES, "in_batches") == expected
