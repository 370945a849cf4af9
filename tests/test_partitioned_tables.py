"""Tests for reading and writing tables with Hive-style partitioning."""

import pytest
from pyspark.sql import DataFrame

from tallyworks import cli
from tallyworks.jobs import analyses
from tallyworks.plans import retention
from tallyworks.sinks.releases import get_latest_release, publish
from tallyworks.sources.schemas import PAYMENTS, SUBSCRIPTION_TABLES, SchemaMismatch
from tallyworks.sources.tables import read_validated_tables, read_table, write_table
from tests.support import make_df, values


def count_files_read(df: DataFrame) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


@pytest.fixture
def payments(spark) -> DataFrame:
    rows = [(1, "007", "2024-01-31"), (2, "007", "2024-02-29"), (3, None, "2024-02-29")]
    return make_df(
        spark, PAYMENTS, "transaction_id customer_id transaction_date", *rows
    )


@pytest.mark.parametrize(
    "columns", [["transaction_date"], ["customer_id", "transaction_date"]]
)
def test_partitioned_table_round_trips_and_prunes_partitions(
    spark, payments, tmp_path, columns
):
    data_dir = tmp_path / "with space"
    write_table(payments, str(data_dir / "payments.parquet"), partition_by=columns)
    [stored] = read_validated_tables(spark, str(data_dir), PAYMENTS)
    assert (stored.dtypes, values(stored)) == (payments.dtypes, values(payments))
    assert count_files_read(stored.filter("transaction_date < DATE '2024-02-01'")) == 1


def test_parent_directory_is_not_inferred_as_partition_column(
    spark, payments, tmp_path
):
    write_table(payments.drop("plan"), str(tmp_path / "plan=Pro/payments.parquet"))
    with pytest.raises(SchemaMismatch, match="columns plan"):
        read_table(spark, str(tmp_path / "plan=Pro"), PAYMENTS)


def test_empty_partitioned_table_preserves_schema(spark, payments, tmp_path):
    with publish(spark, str(tmp_path)) as release:
        release.write("payments", payments.filter("false"), "transaction_date")
    stored = get_latest_release(spark, str(tmp_path)).read("payments")
    assert (stored.dtypes, stored.count()) == (payments.dtypes, 0)


@pytest.mark.parametrize("options", [[], ["--by-date"]])
def test_load_command_ingests_csv_exports(
    spark, worked_dir, tmp_path, monkeypatch, options
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    export_dir = str(tmp_path / "exports")
    output_dir = str(tmp_path / "loaded")
    for spec in SUBSCRIPTION_TABLES:
        write_table(
            read_table(spark, worked_dir, spec), f"{export_dir}/{spec.name}.csv", "csv"
        )
    cli.main(["load", "subs", "--data", export_dir, "--output", output_dir, *options])
    assert values(retention.mrr_trend(spark, output_dir), "mrr") == [13, 30, 50, 65]
    files = read_table(spark, output_dir, PAYMENTS).inputFiles()
    assert {"/transaction_date=" in file for file in files} == {bool(options)}


def test_single_date_filter_on_fact_table_reads_one_file(spark, worked_dir, tmp_path):
    summary = analyses.sales_analysis_run(
        spark, worked_dir, str(tmp_path), by_date=True
    )
    assert values(summary) == values(analyses.sales_analysis_run(spark, worked_dir))
    fact_df = get_latest_release(spark, str(tmp_path)).read("fact")
    single_day_df = fact_df.filter(fact_df.order_date == fact_df.first().order_date)
    assert count_files_read(single_day_df) == 1 < count_files_read(fact_df)
