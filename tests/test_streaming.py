"""Check that live table results do not depend on micro-batch boundaries or restarts."""

import random

import pyarrow.parquet as pq
import pytest

from tallyworks.catalog import get_sql_definition
from tallyworks.sinks.releases import get_latest_release, get_latest_release_number
from tallyworks.sources.schemas import ORDER_ITEMS, PAYMENTS, SHIPMENTS_RAW, SHOP_ORDERS
from tallyworks.streaming import replay
from tallyworks.streaming.feed import CleanedFeed
from tallyworks.streaming.live_table import SHUFFLE_PARTITIONS, STATE_SETTINGS
from tallyworks.streaming.payers import PayerState
from tallyworks.streaming.revenue import DailyRevenue
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_df,
    records,
    settings,
    write_test_tables,
    values,
)


@pytest.fixture
def land(tmp_path):
    """Provide a function that writes the next Parquet file and returns the landing directory."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_landing_file(arrow_table) -> str:
        pq.write_table(
            arrow_table, landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
        )
        return str(landing_dir)

    return write_landing_file


def test_quarantines_late_duplicate_even_if_original_was_invalid(spark, tmp_path, land):
    table = CleanedFeed(spark, str(tmp_path / "out"))
    for batch in [
        [(2, "S2", 1), (1, "S1", -1), (3, None, 1)],
        [(4, "S1", 1), (5, None, 1)],
    ]:
        rows = records("ingest_seq shipment_id shipping_cost", *batch)
        table.catch_up(land(make_arrow_table(SHIPMENTS_RAW, rows)))
    assert values(table.read(), "ingest_seq") == [2, 3]
    assert values(table.read_quarantine(), "ingest_seq outcome") == [
        (1, "negative_cost"),
        (4, "duplicate"),
        (5, "duplicate"),
    ]


def test_deduplicates_redelivered_and_out_of_order_shipments(spark, tmp_path, land):
    table = CleanedFeed(spark, str(tmp_path / "out"))
    for batch in [[(5, "S1"), (6, "S2")], [(5, "S1"), (1, "S2"), (2, "S3")]]:
        rows = records("ingest_seq shipment_id", *batch)
        table.catch_up(land(make_arrow_table(SHIPMENTS_RAW, rows)), partitions=2)
    assert values(table.read(), "ingest_seq shipment_id") == [
        (2, "S3"),
        (5, "S1"),
        (6, "S2"),
    ]


def test_deduplicates_file_redelivered_within_one_trigger(spark, tmp_path, land):
    table = CleanedFeed(spark, str(tmp_path / "out"))
    rows = make_arrow_table(SHIPMENTS_RAW, records("shipment_id", "S1", "S2"))
    land(rows)
    table.catch_up(land(rows), partitions=2)
    assert values(table.read(), "ingest_seq") == [1, 2]
    assert values(table.read_quarantine(), "outcome") == ["duplicate"] * 2


def test_backlog_processed_in_multiple_batches_matches_sql(
    spark, awkward_dir, tmp_path, land
):
    table = PayerState(spark, str(tmp_path / "out"))
    rows = pq.read_table(f"{awkward_dir}/payments.parquet")
    *_, landing_dir = (
        land(rows[start : start + 110]) for start in range(0, len(rows), 110)
    )
    table.catch_up(landing_dir, partitions=2, batch_bytes=1)
    assert get_latest_release_number(spark, table.output_dir) == 3
    assert_matches_sql(
        table.read(), get_sql_definition(replay.stream_payer_state), awkward_dir
    )


def test_revenue_reflects_order_updates_without_shuffling_orders(spark, tmp_path):
    table = DailyRevenue(spark, str(tmp_path / "out"), str(tmp_path))
    order_items = make_df(
        spark, ORDER_ITEMS, "order_id gross_revenue", ("O1", 4), ("O2", 5)
    )
    for status, expected_revenue in [("Completed", 9), ("Cancelled", 4)]:
        write_test_tables(
            tmp_path,
            {SHOP_ORDERS: records("order_id status", ("O1", "Open"), ("O2", status))},
        )
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            net_totals = table.net_sums(order_items)
            plan = net_totals._jdf.queryExecution().executedPlan().toString()
        assert values(net_totals, "revenue") == [expected_revenue]
        assert "Bucketed: true" in plan and plan.count("hashpartitioning(order_id") == 1
        assert table.net_sums(order_items).inputFiles() == net_totals.inputFiles()


def test_running_query_rewrites_only_updated_payers(spark, tmp_path, land):
    def make_payments(*rows):
        columns = "transaction_id customer_id transaction_date plan"
        return make_arrow_table(PAYMENTS, records(columns, *rows))

    table = PayerState(spark, str(tmp_path / "out"))
    landing_dir = land(
        make_payments((1, "A", "2024-05-01", "Team"), (2, "B", "2024-05-01", "Solo"))
    )
    query = table.start(landing_dir, interval="100 milliseconds", partitions=2)
    try:
        query.processAllAvailable()
        land(make_payments((3, "A", "2024-01-01", "Solo")))
        query.processAllAvailable()
        (state_operator,) = query.recentProgress[0].stateOperators
        assert "rocksdbSstFileSize" in state_operator.customMetrics
        assert state_operator.numShufflePartitions == 2
    finally:
        query.stop()
    assert values(table.read(), "customer_id active_months current_plan") == [
        ("A", 2, "Team"),
        ("B", 1, "Solo"),
    ]
    assert values(
        get_latest_release(spark, table.output_dir).read("table.changes"), "customer_id"
    ) == ["A"]
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)
    assert spark.conf.get(SHUFFLE_PARTITIONS) == "8"


def test_revenue_matches_sql_with_auto_broadcast_disabled(spark, awkward_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = replay.stream_daily_revenue(spark, awkward_dir)
    assert_matches_sql(
        result, get_sql_definition(replay.stream_daily_revenue), awkward_dir
    )


def test_replay_rejects_existing_output_table(spark, empty_dir, tmp_path):
    replay.stream_payer_state(spark, empty_dir, str(tmp_path))
    with pytest.raises(FileExistsError):
        replay.stream_payer_state(spark, empty_dir, str(tmp_path))
