import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from tallyworks.operators import keys, ranking, reshape
from tests.support import day, settings, values


@pytest.fixture
def many_ranges(spark):
    """Disable AQE coalescing so small inputs span all shuffle partitions, as large ones would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.usefixtures("many_ranges")
class TestRanking:
    @staticmethod
    def tied_rows(spark, size):
        rng = random.Random(size)
        rows = [
            (rng.choice([5, 5, 5, rng.randint(-9, 9)]), f"id{n}") for n in range(size)
        ]
        return rows, spark.createDataFrame(rows, "amount bigint, id string")

    def test_ranks_and_running_totals_span_partitions_and_blocks(self, spark):
        rows, df = self.tied_rows(spark, 500)
        ranked_df = ranking.with_rank(df, F.desc("amount"), "id")
        result = ranking.with_running_total(
            ranked_df, "amount", "so_far", block_size=37
        )
        amounts, ids = zip(*sorted(rows, key=lambda row: (-row[0], row[1])))
        expected = zip(range(1, 501), ids, accumulate(amounts), [500] * 500)
        assert values(result, "rank id so_far population") == list(expected)

    @pytest.mark.parametrize(
        "amounts", [[], [4], [4, 1], [9, 1, 1, 4, 7], [9, 1, 1, 4, 7, 30]]
    )
    def test_exact_median(self, spark, amounts):
        df = spark.createDataFrame(enumerate(amounts), "id int, amount int")
        expected = statistics.median(amounts) if amounts else None
        assert values(ranking.compute_exact_median(df, "amount", "id", "median")) == [
            expected
        ]

    @pytest.mark.parametrize("size", [1, 2, 200, 30_001])
    def test_cut_points_break_ties_by_id(self, spark, size):
        rows, df = self.tied_rows(spark, size)
        measures = {"up": col("amount"), "down": -col("amount")}
        cut_points = ranking.find_cut_points(
            df, measures, "id", lambda n: [floor(n / 2), n - 1]
        )
        asc = sorted(rows)
        desc = sorted((-amount, row_id) for amount, row_id in rows)
        assert cut_points == {
            "up": [asc[size // 2], asc[-1]],
            "down": [desc[size // 2], desc[-1]],
        }

    def test_cut_points_on_high_cardinality_column(self, spark):
        df = spark.range(1_000_003).selectExpr("id", "id * 7919 % 1000003 AS amount")
        positions = [0, 333_334, 1_000_002]
        cut_points = ranking.find_cut_points(
            df, {"amount": col("amount")}, "id", lambda _: list(map(lit, positions))
        )
        assert [point.value for point in cut_points["amount"]] == positions


class TestKeys:
    @pytest.fixture
    def arrivals(self, spark):
        return spark.createDataFrame(
            [(9, "a"), (2, "a"), (5, None), (4, None), (7, "")], "seq int, id string"
        )

    def test_null_keys_form_one_group(self, arrivals):
        assert values(keys.first_per_key(arrivals, ["id"], ["seq"]), "seq") == [2, 4, 7]
        flagged_df = keys.flag_duplicates(
            arrivals, keys.min_sequence_per_key(arrivals, "id", "seq"), "seq"
        )
        assert values(flagged_df.filter("is_repeat"), "seq") == [5, 9]

    @pytest.mark.parametrize("key_type", ["bigint", "string"])
    def test_counts_duplicates_across_full_bigint_range(self, spark, key_type):
        ids = [
            *range(-130, 130),
            0,
            0,
            63,
            64,
            -1,
            -(2**63),
            2**63 - 1,
            2**63 - 1,
            None,
            None,
        ]
        df = spark.createDataFrame(zip(ids), "n bigint").select(col("n").cast(key_type))
        assert values(keys.count_duplicate_rows(df, ["n"], "extra")) == [6]

    def test_duplicate_parent_keys_do_not_inflate_orphan_count(self, spark, arrivals):
        parent_df = spark.createDataFrame([("a",), ("a",), (None,)], "id string")
        assert values(keys.count_orphans(arrivals, parent_df, "id", "orphans")) == [3]

    def test_merge_outcome_uses_null_safe_comparison(self, spark):
        schema = "id int, text string"
        existing_df = spark.createDataFrame([(1, None), (2, None), (3, "x")], schema)
        incoming_df = spark.createDataFrame(
            [(1, None), (2, ""), (3, None), (4, None)], schema
        )
        assert values(
            keys.with_merge_outcome(incoming_df, existing_df, "id"), "id outcome"
        ) == [
            (1, "unchanged"),
            (2, "updated"),
            (3, "updated"),
            (4, "inserted"),
        ]

    def test_overlay_upserts_row_with_null_key(self, spark):
        existing_df = spark.createDataFrame([(None, 1), (1, 1)], "id int, version int")
        changes_df = spark.createDataFrame([(None, 2), (2, 2)], existing_df.schema)
        assert values(keys.overlay(existing_df, changes_df, ["id"])) == [
            (None, 2),
            (1, 1),
            (2, 2),
        ]


class TestReshape:
    def test_zero_fills_each_group_over_full_date_range(self, spark):
        january = day("2024-01-01")
        february = day("2024-02-01")
        march = day("2024-03-01")
        series = spark.createDataFrame(
            [("a", january, 5), ("a", march, 0), ("b", february, 7)],
            "g string, month date, n int",
        )
        assert values(reshape.fill_calendar(series, "month", "month", by=["g"])) == [
            ("a", january, 5, False),
            ("a", february, 0, True),
            ("a", march, 0, False),
            ("b", january, 0, True),
            ("b", february, 7, False),
            ("b", march, 0, True),
        ]

    def test_value_at_threshold_falls_in_upper_band(self, spark):
        rates = spark.createDataFrame(
            [(None,), (79.99,), (80.0,), (90.0,)], "rate double"
        )
        banded_df = reshape.with_threshold_band(rates, "rate", [80, 90])
        assert [band for _, band in values(banded_df)] == [
            None,
            "critical",
            "warning",
            "on_target",
        ]

    def test_band_thresholds_must_be_ascending(self, spark):
        with pytest.raises(ValueError, match="ascending"):
            reshape.with_threshold_band(spark.range(1), "id", [90, 80])
