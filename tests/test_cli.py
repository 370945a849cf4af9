import pytest

from tallyworks import cli
from tallyworks.catalog import JOBS, REPORTS
from tallyworks.sinks.releases import get_latest_release
from tallyworks.sources.schemas import PAYMENTS
from tallyworks.streaming.payers import PayerState
from tests.support import records, write_test_tables, values


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_all_reports_and_jobs_with_descriptions(capsys):
    cli.main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert {entry[0] for entry in entries if len(entry) == 2} == {*REPORTS, *JOBS}


def test_report_prints_to_stdout(awkward_dir, capsys):
    cli.main(["report", "dq_freshness", "--data", awkward_dir])
    assert "late_arrival_pct" in capsys.readouterr().out


def test_missing_table_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["report", "monthly_churn", "--data", str(tmp_path)])
    assert "holds none of payments.parquet" in capsys.readouterr().err


def test_filtered_slices_are_saved_as_csv(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "slices")
    filter_args = ["--start", "2024-12-01", "--channels", "North", "north"]
    io_args = ["--data", awkward_dir, "--output", output_dir, "--format", "csv"]
    cli.main(["report", "sales_kpi_slices", *io_args, *filter_args])
    saved_df = spark.read.csv(output_dir, header=True)
    assert set(values(saved_df, "month")) == {None, "2024-12-01"}
    assert set(values(saved_df, "channel")) <= {None, "North", "north"}


def test_job_publishes_to_output_directory(spark, awkward_dir, tmp_path):
    cli.main(
        ["job", "dq_check_suite", "--data", awkward_dir, "--output", str(tmp_path)]
    )
    assert get_latest_release(spark, str(tmp_path)).read("metrics").count() == 12


def test_refresh_builds_only_target_dashboard(awkward_dir, tmp_path):
    io_args = ["--data", awkward_dir, "--output", str(tmp_path)]
    cli.main(["refresh", *io_args, "--target", "operations"])
    assert {path.name for path in tmp_path.iterdir()} == {"operations"}


def test_stream_processes_available_files_and_stops(spark, tmp_path):
    landing = write_test_tables(
        tmp_path / "landing", {PAYMENTS: records("amount", 4, 5)}
    )
    cli.main(
        [
            "stream",
            "payer_state",
            "--landing",
            landing,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert values(PayerState(spark, str(tmp_path / "out")).read(), "total_revenue") == [
        9
    ]


def test_revenue_stream_requires_data_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["stream", "daily_revenue", "--landing", "in", "--output", "out"])
    assert "needs --data" in capsys.readouterr().err


def run_and_read_report(spark, base_dir, *arguments):
    cli.main(["report", *arguments, "--output", str(base_dir / "report")])
    return spark.read.parquet(str(base_dir / "report"))


def test_report_reads_tables_published_by_load_job(spark, worked_dir, tmp_path):
    loaded_dir = str(tmp_path / "loaded")
    cli.main(
        [
            "job",
            "load_subscription_tables",
            "--data",
            worked_dir,
            "--output",
            loaded_dir,
        ]
    )
    for name, source in [
        ("output", loaded_dir),
        ("release", get_latest_release(spark, loaded_dir).folder),
    ]:
        trend = run_and_read_report(
            spark, tmp_path / name, "mrr_trend", "--data", source
        )
        assert values(trend, "mrr") == [13, 30, 50, 65]


def test_dashboard_reads_merged_shipments_and_loaded_feed(spark, worked_dir, tmp_path):
    loaded_dir, merged_dir, panels_dir = (
        str(tmp_path / name) for name in ("loaded", "merged", "panels")
    )
    cli.main(
        ["job", "load_shipment_tables", "--data", worked_dir, "--output", loaded_dir]
    )
    cli.main(
        ["job", "merge_shipment_feed", "--data", loaded_dir, "--output", merged_dir]
    )
    source_args = ["--data", merged_dir, "--data", loaded_dir]
    cli.main(
        ["refresh", *source_args, "--output", panels_dir, "--target", "operations"]
    )
    read = get_latest_release(spark, f"{panels_dir}/operations").read
    assert values(read("kpi"), "shipments on_time_pct") == [(5, 60)]
    assert values(read("quality"), "dq_score_pct") == [25]


@pytest.mark.parametrize(
    ("arguments", "column", "expected"),
    [
        (["category_performance", "--end", "2024-11-30"], "revenue", [50, 110]),
        (["monthly_revenue", "--regions", "South"], "revenue", [60]),
        (["channel_funnel", "--start", "2025-01-01"], "sessions", [300]),
        (
            ["acquisition_payback", "--cost-per-signup", "ads=12.5"],
            "cac",
            [None, 12.5, 12.5],
        ),
    ],
)
def test_reports_apply_cli_options(
    spark, worked_dir, tmp_path, arguments, column, expected
):
    report = run_and_read_report(spark, tmp_path, *arguments, "--data", worked_dir)
    assert values(report, column) == expected


def test_unsupported_filter_is_rejected(worked_dir):
    with pytest.raises(SystemExit):
        cli.main(["report", "mrr_trend", "--data", worked_dir, "--start", "2024-01-01"])
    with pytest.raises(Exception, match="visits cannot be chosen by region"):
        cli.main(
            ["report", "channel_funnel", "--data", worked_dir, "--regions", "South"]
        )
