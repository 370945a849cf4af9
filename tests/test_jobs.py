"""Tests for batch job outputs, failure recovery and reruns."""

import os

import pytest
from pyspark.sql import functions as F

from tallyworks.jobs import analyses, dashboards, feed, loads, payments, refresh
from tallyworks.plans import quality, retention
from tallyworks.sinks.releases import get_latest_release, get_latest_release_number
from tallyworks.sources import schemas
from tallyworks.sources.schemas import PAYMENTS, SHIPMENTS_RAW, SUBSCRIBERS
from tallyworks.sources.tables import read_table, write_table
from tests.support import (
    assert_same_rows,
    day,
    records,
    stop_before_publishing,
    write_test_tables,
    values,
)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


class TestLoads:
    SUBSCRIBER_HEADER = "plan,customer_id,signup_date,country,acq_channel,monthly_price"
    PAYMENT_HEADER = (
        "transaction_id,customer_id,transaction_date,plan,amount,charge_type"
    )

    def exports(self, csv_dir, subscriber_lines, payment_lines=()):
        csv_dir.mkdir()
        (csv_dir / "subscribers.csv").write_text(
            "\n".join([self.SUBSCRIBER_HEADER, *subscriber_lines])
        )
        (csv_dir / "payments.csv").write_text(
            "\n".join([self.PAYMENT_HEADER, *payment_lines])
        )
        return str(csv_dir)

    def test_rejections_have_reasons_and_cascade_to_child_rows(
        self, spark, tmp_path, out
    ):
        # Synthetic exports with deliberately invalid rows.
        subscriber_lines = [
            *["Solo,fine,2024-01-01,AA,ads,9.50"] * 3,
            "Solo,far,2024-01-01,Far Far Away,ads,9.50",
            "Solo,twin,2024-01-01,AA,ads,9.50",
            "Team,twin,2024-01-01,AA,ads,9.50",
            ",planless,2024-01-01,AA,ads,9.50",
            "Solo,garbled,2024-01-01,AA,ads,nine",
        ]
        payment_lines = [
            f"{prefix},2024-01-01,Solo,1,renewal"
            for prefix in ("1,fine", "2,far", "3,")
        ]
        csv_dir = self.exports(tmp_path / "csv", subscriber_lines, payment_lines)
        load_summary = loads.load_exports(spark, "subs", csv_dir, out)
        assert values(load_summary) == [
            ("payments", 3, 0, 1, 2),
            ("subscribers", 8, 2, 5, 1),
        ]
        release = get_latest_release(spark, out)
        assert values(release.read("rejected/subscribers"), "customer_id reason") == [
            ("far", "length:country"),
            ("garbled", "malformed"),
            ("planless", "not_null:plan"),
            ("twin", "primary_key:customer_id"),
            ("twin", "primary_key:customer_id"),
        ]
        assert values(release.read("rejected/payments"), "reason") == [
            "foreign_key:customer_id"
        ]
        assert values(spark.sql("SELECT customer_id FROM subs_payments")) == [
            None,
            "fine",
        ]

    def test_reload_replaces_catalog_tables(self, spark, tmp_path, out):
        for name in ("first", "second"):
            csv_dir = self.exports(
                tmp_path / name, [f"Solo,{name},2024-01-01,AA,ads,9.50"]
            )
            loads.load_exports(
                spark, "subs", csv_dir, os.path.relpath(out), catalog=True
            )
            assert values(spark.sql("SELECT customer_id FROM subs.subscribers")) == [
                name
            ]

    def test_load_preserves_source_values(self, spark, awkward_dir, out):
        loads.load_shipment_tables(spark, awkward_dir, out)
        loaded_df = spark.table("ops_shipments")
        rejected_df = (
            get_latest_release(spark, out)
            .read("rejected/shipments")
            .select(loaded_df.columns)
        )
        source_df = read_table(spark, awkward_dir, schemas.SHIPMENTS)
        assert values(loaded_df.union(rejected_df)) == values(source_df)


class TestFeedJobs:
    def test_curation_puts_every_row_in_exactly_one_table(
        self, spark, awkward_dir, out
    ):
        feed.curate_shipments(spark, awkward_dir, out)
        read = get_latest_release(spark, out).read
        combined_df = read("cleaned").union(read("quarantine").drop("outcome"))
        assert values(combined_df) == values(
            read_table(spark, awkward_dir, SHIPMENTS_RAW)
        )
        assert values(read("cleaned")) == values(
            quality.clean_shipments(spark, awkward_dir)
        )
        assert values(read("summary")) == values(
            quality.cleaning_summary(spark, awkward_dir)
        )

    def test_merge_is_restartable_and_idempotent(self, spark, awkward_dir, out):
        expected = values(feed.merge_shipment_feed(spark, awkward_dir))
        with stop_before_publishing(after=1):
            feed.merge_shipment_feed(spark, awkward_dir, out)
        assert values(feed.merge_shipment_feed(spark, awkward_dir, out)) == expected
        assert values(feed.merge_shipment_feed(spark, awkward_dir, out)) == expected
        assert get_latest_release(spark, out).read("shipments.changes").isEmpty()
        reasons = set(
            values(get_latest_release(spark, out).read("quarantine"), "reason")
        )
        assert {
            "duplicate",
            "negative_cost",
            "not_null:order_id",
            "check:status",
        } <= reasons

    def test_incremental_merge_matches_full_merge(self, spark, tmp_path, out):
        rows = [(1, "S1", -1), (2, "S2", 7), (3, "S1", 5), (4, "S2", 9), (5, "S3", 1)]
        for name, batch in [("first", rows[:2]), ("second", rows[2:]), ("again", rows)]:
            feed_rows = records("ingest_seq shipment_id shipping_cost", *batch)
            data_dir = write_test_tables(
                tmp_path / name, {SHIPMENTS_RAW: feed_rows, schemas.SHIPMENTS: []}
            )
            merged_costs = values(
                feed.merge_shipment_feed(spark, data_dir, out), "shipping_cost"
            )
            assert merged_costs == ([7] if name == "first" else [1, 7])

    def test_rescoring_a_day_replaces_its_score_and_alert(self, spark, tmp_path, out):
        def score_batch(name, *rows):
            tables = {SHIPMENTS_RAW: records("ship_date shipping_cost", *rows)}
            return feed.daily_dq_alerts(
                spark, write_test_tables(tmp_path / name, tables), out
            )

        score_batch("first", ("2024-01-02", -1), ("2024-01-03", -1), (None, -1))
        scorecard = score_batch("second", ("2024-01-03", 1), (None, -1))
        unchanged_day = day("2024-01-02")
        rescored_day = day("2024-01-03")
        scores = values(scorecard, "ship_day dq_score_pct")
        assert scores == [(None, 0), (unchanged_day, 0), (rescored_day, 100)]
        assert values(get_latest_release(spark, out).read("alerts"), "ship_day") == [
            None,
            unchanged_day,
        ]


def test_clean_transactions_reports_orphan_payments(spark, tmp_path, out):
    tables = {
        PAYMENTS: records("customer_id", "A", "A", "a", None),
        SUBSCRIBERS: records("customer_id", "A"),
    }
    cleaned_df = payments.clean_transactions(
        spark, write_test_tables(tmp_path / "data", tables), out
    )
    assert values(cleaned_df, "transaction_id") == [1]
    assert values(get_latest_release(spark, out).read("validation")) == [2]


def test_sales_breakdowns_sum_to_net_revenue(spark, awkward_dir, out):
    net_revenue = values(
        analyses.sales_analysis_run(spark, awkward_dir, out), "net_revenue"
    )
    for table in ("months", "categories", "regions"):
        assert (
            values(get_latest_release(spark, out).read(table).agg(F.sum("revenue")))
            == net_revenue
        )


def test_retention_segments_cover_all_payers(spark, awkward_dir, out):
    payers = values(analyses.retention_analysis_run(spark, awkward_dir, out), "payers")
    read = get_latest_release(spark, out).read
    for table in ("segments", "ltv_by_channel", "ltv_by_plan"):
        assert values(read(table).agg(F.sum("customers"))) == payers
    assert values(read("cohort_matrix")) == values(
        retention.cohort_matrix(spark, awkward_dir)
    )


class TestDashboards:
    def test_csv_and_parquet_inputs_produce_same_panels(
        self, spark, awkward_dir, tmp_path, out
    ):
        for spec in schemas.FULFILMENT_TABLES:
            write_table(
                read_table(spark, awkward_dir, spec),
                f"{tmp_path}/{spec.name}.csv",
                "csv",
            )
        from_parquet = dashboards.operations_dashboard_refresh(spark, awkward_dir, out)
        from_csv = dashboards.operations_dashboard_refresh(spark, str(tmp_path), out)
        assert_same_rows(from_csv.collect(), from_parquet.collect())
        read = get_latest_release(spark, out).read
        assert values(read("quality_rule")) == values(
            quality.dq_rule_breakdown(spark, awkward_dir)
        )
        assert values(read("quality"), "band") == ["critical"]

    def test_restart_skips_completed_targets_and_new_run_rebuilds(
        self, spark, awkward_dir, out
    ):
        with stop_before_publishing(after=2):
            refresh.refresh_dashboards(spark, awkward_dir, out)
        assert get_latest_release_number(spark, f"{out}/sales") == 1
        assert get_latest_release_number(spark, f"{out}/retention") == 0

        assert refresh.refresh_dashboards(spark, awkward_dir, out) == [
            "retention",
            "operations",
        ]
        resumed_summary = values(refresh.last_refresh(spark, out))
        assert [row[0] for row in resumed_summary] == [
            "operations",
            "retention",
            "sales",
        ]

        assert refresh.refresh_dashboards(spark, awkward_dir, out, "operations") == [
            "operations"
        ]
        assert (
            values(refresh.last_refresh(spark, out, "operations"))
            == resumed_summary[:1]
        )

    def test_single_target_rebuild_keeps_full_refresh_resumable(
        self, spark, awkward_dir, worked_dir, out
    ):
        assert refresh.refresh_dashboards(spark, awkward_dir, out, stop_after=1) == [
            "sales"
        ]
        assert refresh.refresh_dashboards(spark, worked_dir, out, "sales") == ["sales"]
        assert values(refresh.last_refresh(spark, out, "sales"), "headline") == [260]
        assert refresh.refresh_dashboards(spark, worked_dir, out) == [
            "retention",
            "operations",
        ]
        assert refresh.refresh_dashboards(spark, worked_dir, out, stop_after=1) == [
            "sales"
        ]

    def test_disabling_resume_rebuilds_completed_targets_after_failure(
        self, spark, tmp_path, out
    ):
        shop_only_dir = write_test_tables(
            tmp_path / "data", dict.fromkeys(schemas.SHOP_TABLES, [{}])
        )
        release_numbers = []
        for resume in (True, True, False):
            with pytest.raises(FileNotFoundError, match="payments"):
                refresh.refresh_dashboards(spark, shop_only_dir, out, resume=resume)
            release_numbers.append(get_latest_release_number(spark, f"{out}/sales"))
        assert release_numbers == [1, 1, 2]

    def test_unknown_target_is_rejected(self, spark, awkward_dir, out):
        with pytest.raises(ValueError, match="finance"):
            refresh.refresh_dashboards(spark, awkward_dir, out, "finance")
