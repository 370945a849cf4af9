import csv
import datetime as dt
import io
import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from tallyworks.functions import arithmetic, csv_text, dates
from tests.support import day, values


def round_half_away_from_zero(number: Fraction, places: int) -> float:
    scaled = math.floor(abs(number) * 10**places + Fraction(1, 2))
    return math.copysign(scaled / 10**places, number)


@pytest.mark.parametrize("places", [2, 4])
def test_rounded_ratio_is_exact(spark, places):
    rng = random.Random(places)
    pairs = [
        (rng.randint(-3000, 3000), rng.choice([-80, -3, 7, 8, 400, 1600]))
        for _ in range(500)
    ]
    # Ratios at and around a rounding midpoint, too close for double or decimal division to resolve.
    pairs += [(5 * 10 ** (17 - places) + offset, 10**18) for offset in (-1, 0, 1)]
    df = spark.createDataFrame(
        [(Decimal(a).scaleb(-2), Decimal(b).scaleb(-2)) for a, b in pairs],
        "a decimal(38,2), b decimal(38,2)",
    )
    for a, b, rounded in df.select(
        "*", arithmetic.rounded_ratio("a", "b", places)
    ).collect():
        assert rounded == round_half_away_from_zero(Fraction(a) / Fraction(b), places)


def test_division_by_zero_or_null_returns_null(spark):
    df = spark.createDataFrame([(1, 0), (1, None)], "a bigint, b bigint")
    ratio_funcs = (arithmetic.ratio, arithmetic.percent, arithmetic.rounded_percent)
    assert (
        values(df.select([func("a", "b") for func in ratio_funcs])) == [(None,) * 3] * 2
    )


def test_stddev_of_equal_values_is_exactly_zero(spark):
    df = spark.range(0, 1001, numPartitions=7).select(
        lit(Decimal("0.10")).alias("days")
    )
    assert values(df.agg(arithmetic.standard_deviation("days", sample=True))) == [0.0]
    assert values(
        df.limit(1).agg(arithmetic.standard_deviation("days", sample=True))
    ) == [None]


def test_calendar_months_between_counts_month_boundaries(spark):
    df = spark.createDataFrame(
        [(day("2024-01-31"), day("2024-02-01"))], "a date, b date"
    )
    month_diffs = df.select(
        dates.calendar_months_between("a", "b"), dates.calendar_months_between("b", "a")
    )
    assert values(month_diffs) == [(1, -1)]


def test_durations_ignore_daylight_saving(spark):
    # 02:24 on this day does not exist in the session's time zone.
    start = lit(day("2024-03-10"))
    end = dates.add_days(start, lit(Decimal("0.10")))
    result = spark.range(1).select(end, dates.seconds_between(start, end))
    assert values(result) == [(dt.datetime(2024, 3, 10, 2, 24), 8640)]


def test_split_fields_round_trips_quoted_csv(spark):
    rng = random.Random(3)
    records = [
        [
            "".join(rng.choices('a ,"é\\', k=rng.randint(0, 4)))
            for _ in range(rng.randint(1, 4))
        ]
        for _ in range(400)
    ]
    records.append(['"' * 100_000, "x,y" * 50_000, *[","] * 20_000])
    lines = []
    for record in records:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(record)
        lines.append((buffer.getvalue(),))
    line = col("line")
    parsed = spark.createDataFrame(lines, "line string").select(
        csv_text.split_fields(line), csv_text.is_well_quoted(line)
    )
    assert [tuple(row) for row in parsed.collect()] == [
        (record, True) for record in records
    ]


def test_malformed_quoting_is_detected(spark):
    lines = spark.createDataFrame(
        [('"open,b',), ('a,"b"c',), ('"a"",b',)], "line string"
    )
    assert values(lines.select(csv_text.is_well_quoted(col("line")))) == [False] * 3


def test_parse_iso_date_accepts_only_valid_yyyy_mm_dd(spark):
    invalid_dates = ["2023-02-29", "0000-01-01", "2024-2-9", " 2024-02-09"]
    invalid_dates += ["2024-02-09\r", "2024-02-09T00"]
    df = spark.createDataFrame(
        [(text,) for text in [*invalid_dates, "2024-02-29"]], "text string"
    )
    parsed = values(df.select(csv_text.parse_iso_date(col("text"))))
    assert parsed == [None] * len(invalid_dates) + [day("2024-02-29")]
