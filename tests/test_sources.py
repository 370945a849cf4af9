import pytest
from pyspark.sql.functions import spark_partition_id

from tallyworks.plans import fulfilment, quality
from tallyworks.sources import tables
from tallyworks.sources.csv_files import ARRIVED_AT_SETTING, MALFORMED_COLUMN, read_csv
from tallyworks.sources.schemas import (
    DAILY_FUNNEL,
    PAYMENTS,
    SHIPMENTS,
    SHIPMENTS_RAW,
    WAREHOUSES,
    SchemaMismatch,
)
from tests.support import day, make_df, settings, values


class TestCsv:
    # Synthetic edge-case strings that CSV writers and readers often corrupt.
    TEXTS = (
        None,
        "",
        " ",
        " a ",
        "\t",
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "\\N",
        "#a",
        "\0",
        "null",
    )
    TEXTS += (
        "\U0001f600",
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{LINE SEPARATOR}",
        "x" * 50_000,
    )
    HEADER = "processing_sla_days,warehouse_id,warehouse_city,region"

    @pytest.mark.parametrize(
        "hazard",
        [
            None,
            "a\nb",
            "a\r\nb",
            "a\rb",
            "\r",
            "\n\n",
            "\N{ZERO WIDTH NO-BREAK SPACE}a",
        ],
    )
    def test_values_round_trip_across_input_splits(self, spark, tmp_path, hazard):
        texts = [*self.TEXTS, hazard, *reversed(self.TEXTS)]
        rows = [(text, text, "2024-02-29", "-0.01") for text in texts]
        shipments = make_df(
            spark, SHIPMENTS, "shipment_id status ship_date shipping_cost", *rows
        )
        tables.write_table(shipments.coalesce(1), f"{tmp_path}/shipments.csv", "csv")
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
            restored = tables.read_table(spark, str(tmp_path), SHIPMENTS)
            assert restored.rdd.getNumPartitions() > 1 or "\n" in hazard
            assert (restored.dtypes, values(restored)) == (
                shipments.dtypes,
                values(shipments),
            )

    def test_timestamps_round_trip_with_microsecond_precision(self, spark, tmp_path):
        feed = make_df(
            spark, SHIPMENTS_RAW, "ship_date", "2024-03-10 02:30:00.000001", None
        )
        tables.write_table(feed, f"{tmp_path}/shipments_raw.csv", "csv")
        assert values(tables.read_table(spark, str(tmp_path), SHIPMENTS_RAW)) == values(
            feed
        )

    def test_maps_columns_by_header_name(self, spark, tmp_path):
        (tmp_path / "daily_funnel.csv").write_bytes(
            b"date,channel,purchases,a note,sessions,add_to_cart,checkout\r\n"
            b"2024-01-02,web,1,ignored,40,9,3\r\n"
        )
        funnel = tables.read_table(spark, str(tmp_path), DAILY_FUNNEL)
        assert values(funnel) == [(day("2024-01-02"), "web", 40, 9, 3, 1)]

    def test_accepts_table_and_column_aliases(self, spark, tmp_path):
        (tmp_path / "transactions.csv").write_text(
            "transaction_id,customer_id,transaction_date,plan,amount,type\n"
            "1,C1,2024-01-02 10:30:00,Pro,49.5,renewal\n"
        )
        payments = tables.read_table(spark, str(tmp_path), PAYMENTS)
        assert values(payments) == [
            (1, "C1", day("2024-01-02"), "Pro", 49.5, "renewal")
        ]

    @pytest.mark.parametrize("split_bytes", ["1k", "128m"])
    @pytest.mark.parametrize("has_line_breaks", [False, True])
    def test_handles_mixed_line_endings_and_blank_lines(
        self, spark, tmp_path, split_bytes, has_line_breaks
    ):
        fields = {"North": "North", '"a,b"': "a,b", '5" disk': '5" disk', "": None}
        if has_line_breaks:
            fields |= {'"a\r\n \n\nb"': "a\r\n \n\nb", '"\n""x"",y\n"': '\n"x",y\n'}
        line_endings = ["\n", "\r\n", "\n\n", "\r\n \r\n", "\n\t\n"]
        cases = [(field, eol) for field in fields for eol in line_endings] * 10
        body = "".join(
            f"{index},W,C,{field}{eol}" for index, (field, eol) in enumerate(cases)
        )
        (tmp_path / "warehouses.csv").write_bytes(f"﻿{self.HEADER}\r\n{body}".encode())
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            warehouses = tables.read_table(spark, str(tmp_path), WAREHOUSES)
            actual = values(warehouses, "processing_sla_days region")
        assert actual == [
            (index, fields[field]) for index, (field, _) in enumerate(cases)
        ]

    def test_splits_large_file_alongside_multiline_files(self, spark, tmp_path):
        (tmp_path / "large").write_text(f"{self.HEADER}\n" + "1,large,C,R\n" * 20_000)
        for index in range(8):
            (tmp_path / f"small {index}").write_text(
                f'{self.HEADER}\n1,small,C,"a\nb"\n'
            )
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
            warehouses = read_csv(spark, str(tmp_path), WAREHOUSES)
            partition_counts = values(
                warehouses.groupBy("region", spark_partition_id()).count()
            )
        assert [region for region, *_ in partition_counts].count("R") == 4
        assert sum(count for *_, count in partition_counts) == 20_008

    def test_malformed_records_raise_or_are_kept_as_raw_text(self, spark, tmp_path):
        (tmp_path / "sites").write_text(
            f"{self.HEADER}\n1,W,C,R\none,W,C,R\r\n2,W,C\n3,W,C,R,R"
        )
        permissive_df = read_csv(spark, str(tmp_path), WAREHOUSES, keep_malformed=True)
        assert values(permissive_df, MALFORMED_COLUMN) == [
            None,
            "2,W,C",
            "3,W,C,R,R",
            "one,W,C,R",
        ]
        with pytest.raises(Exception, match="MALFORMED_RECORD"):
            read_csv(spark, str(tmp_path), WAREHOUSES).select("region").collect()

    def test_feed_arrival_time_requires_explicit_config(self, spark, tmp_path):
        (tmp_path / "shipments_raw.csv").mkdir()
        for name, ids in [("b", ["S5"]), ("a", ["S9", "S1"])]:
            lines = [
                ",".join(SHIPMENTS.columns),
                *(f"{s},,,2024-01-01{',' * 11}" for s in ids),
            ]
            (tmp_path / "shipments_raw.csv" / name).write_text("\n".join(lines))
        assert values(quality.dq_scorecard(spark, str(tmp_path)), "rows_total") == [3]
        for report in (quality.dq_freshness, quality.cleaning_summary):
            with pytest.raises(Exception, match=ARRIVED_AT_SETTING):
                report(spark, str(tmp_path)).collect()
        with settings(spark, {ARRIVED_AT_SETTING: "2024-01-03"}):
            feed = tables.read_table(spark, str(tmp_path), SHIPMENTS_RAW)
            assert values(quality.dq_freshness(spark, str(tmp_path)), "late_rows") == [
                3
            ]
        assert [row[1] for row in values(feed, "ingest_seq shipment_id")] == [
            "S9",
            "S1",
            "S5",
        ]

    def test_rejects_missing_columns(self, spark, tmp_path):
        (tmp_path / "warehouses.csv").write_text("warehouse_id,region\nW1,North\n")
        with pytest.raises(SchemaMismatch, match="warehouse_city, processing_sla_days"):
            tables.read_table(spark, str(tmp_path), WAREHOUSES)

    def test_files_with_different_headers_fail_instead_of_swapping_values(
        self, spark, tmp_path
    ):
        for name, columns in [
            ("a", "warehouse_city,region"),
            ("b", "region,warehouse_city"),
        ]:
            (tmp_path / name).write_text(
                f"warehouse_id,{columns},processing_sla_days\nW,x,y,1\n"
            )
        with pytest.raises(Exception, match="header does not conform"):
            read_csv(spark, str(tmp_path), WAREHOUSES).collect()


class TestTables:
    def test_jobs_reject_parquet_with_schema_mismatch(self, spark, tmp_path):
        warehouses = make_df(spark, WAREHOUSES, "warehouse_id", "W1").drop("region")
        mismatched_df = warehouses.withColumn(
            "processing_sla_days", warehouses.warehouse_id
        )
        tables.write_table(mismatched_df, f"{tmp_path}/warehouses.parquet")
        with pytest.raises(
            SchemaMismatch, match="region .* missing; .* int but is string"
        ):
            tables.read_validated_tables(spark, str(tmp_path), WAREHOUSES)

    def test_reports_reject_parquet_with_missing_column(self, spark, tmp_path):
        renamed = make_df(spark, SHIPMENTS, "status", "Late").withColumnRenamed(
            "status", "state"
        )
        tables.write_table(renamed, f"{tmp_path}/a b/shipments.parquet")
        with pytest.raises(SchemaMismatch, match="lacks the shipments columns status"):
            fulfilment.operations_kpi_report(spark, f"{tmp_path}/a b")

    def test_reads_each_table_from_first_matching_source(
        self, spark, worked_dir, tmp_path
    ):
        source = [
            str(tmp_path),
            {"warehouses": make_df(spark, WAREHOUSES, "warehouse_id", "W7")},
        ]
        warehouses, shipments = tables.read_tables(
            spark, [source, worked_dir], WAREHOUSES, SHIPMENTS
        )
        assert (values(warehouses, "warehouse_id"), shipments.count()) == (["W7"], 4)

    def test_missing_table_error_includes_file_name(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError, match="warehouses.parquet"):
            tables.read_table(spark, str(tmp_path), WAREHOUSES)

    def test_replaces_files_only_in_overwrite_mode(self, spark, tmp_path):
        path = str(tmp_path / "numbers")
        tables.write_table(spark.range(1), path)
        with pytest.raises(Exception, match="already exists"):
            tables.write_table(spark.range(2), path)
        tables.write_table(spark.range(3), path, mode="overwrite")
        assert spark.read.parquet(path).count() == 3
