"""Lenient coercions of report text, case by case."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from episodic.functions.coerce import coerce
from episodic.operators import diag

NUMBERS = [
    # raw, int, long, double, decimal
    ("12", 12, 12, 12.0, Decimal("12")),
    (" 12 ", 0, 0, 12.0, Decimal("12")),
    ("+7", 7, 7, 7.0, Decimal("7")),
    ("1.5", 0, 0, 1.5, Decimal("1.5")),
    ("1e3", 0, 0, 1000.0, Decimal("1000")),
    ("2147483648", 0, 2147483648, 2147483648.0, Decimal("2147483648")),
    ("NaN", 0, 0, float("nan"), Decimal("0")),
    ("Infinity", 0, 0, float("inf"), Decimal("0")),
    ("-Infinity", 0, 0, float("-inf"), Decimal("0")),
    ("inf", 0, 0, 0.0, Decimal("0")),
    ("nan", 0, 0, 0.0, Decimal("0")),
    ("abc", 0, 0, 0.0, Decimal("0")),
    ("1,5", 0, 0, 0.0, Decimal("0")),
    ("0x1A", 0, 0, 0.0, Decimal("0")),
    ("12 km", 0, 0, 0.0, Decimal("0")),
    ("", 0, 0, 0.0, Decimal("0")),
    ("0.0", 0, 0, 0.0, Decimal("0")),
    (None, None, None, None, None),
]

TIMES = [
    ("2019-01-17T12:25:50Z", 1547727950000),
    ("2019-01-17T20:25:50.123+08:00", 1547727950123),
    ("2019-01-17", 1547683200000),
    ("2019-01-17 12:25:50", 1547727950000),
    ("2019-01-17 12:25:50 123", 1547727950123),
    ("2019-1-7 1:2:3", 1546822923000),
    ("2019-01-17 12:25:50.5", 0),
    (" 2019-01-17 12:25:50", 0),
    ("0000-00-00 00:00:00", 0),
    ("junk", 0),
    ("", 0),
    (None, None),
]


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and a != a:
        return b != b
    if isinstance(a, Decimal) and isinstance(b, Decimal):
        return a.normalize() == b.normalize()
    return a == b


@pytest.fixture(scope="module")
def numbers(spark):
    df = spark.createDataFrame([(r[0],) for r in NUMBERS], "raw string")
    out = df.select(
        "raw",
        coerce(F.col("raw"), T.IntegerType()).alias("i"),
        coerce(F.col("raw"), T.LongType()).alias("l"),
        coerce(F.col("raw"), T.DoubleType()).alias("d"),
        coerce(F.col("raw"), T.DecimalType(38, 18)).alias("m"),
    ).collect()
    return {r.raw: r for r in out}


@pytest.mark.parametrize("case", NUMBERS, ids=[repr(c[0]) for c in NUMBERS])
def test_numbers(numbers, case):
    raw, i, l_, d, m = case
    r = numbers[raw]
    assert (r.i, r.l) == (i, l_)
    assert same(r.d, d) and same(r.m, m)


@pytest.mark.parametrize("case", TIMES, ids=[repr(c[0]) for c in TIMES])
def test_times(spark, case):
    raw, ms = case
    df = spark.createDataFrame([(raw,)], "raw string")
    got = df.select(F.unix_millis(coerce(F.col("raw"), T.TimestampType())).alias("ms")).first().ms
    assert got == ms


def test_cleaning_keeps_rows_and_counts_fallbacks(spark, data_dir):
    reports = spark.read.parquet(f"{data_dir}/odd/diag_reports.parquet")
    cleaned = diag.clean(reports)
    assert cleaned.count() == reports.count()
    counts = diag.fallback_counts(reports).collect()
    assert {r.column for r in counts} == {f.name for f in diag.DIAG_SCHEMA.fields}
    for r in counts:
        assert r.nulls + r.fallbacks + r.parsed == reports.count()


def test_string_json_round_trip(spark, data_dir):
    reports = spark.read.parquet(f"{data_dir}/sf0.01/diag_reports.parquet")
    cols = ["report_id", "vin", *[f.name for f in diag.DIAG_SCHEMA.fields]]
    cleaned = diag.clean(reports).select(*cols)
    js = diag.to_string_json(cleaned, spark.conf.get("spark.sql.session.timeZone"))
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in cols])
    back = js.select(F.from_json("json", text_schema).alias("j")).select("j.*")
    back = diag.clean(back.withColumn("report_id", F.col("report_id").cast("bigint"))).select(*cols)
    assert back.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(back).count() == 0
    assert js.count() == reports.count()

