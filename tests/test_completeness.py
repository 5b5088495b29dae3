"""Results cover everything that has landed, or fail.  Lines are made up for the tests."""

import os
import random
import shutil
from collections import defaultdict

import pandas as pd
import pytest

from episodic.functions.coerce import integer_or_none, number_text_out, timestamp_or_none
from episodic.operators import parse, quality
from episodic.plans import queries
from pyspark.sql import functions as F
from pyspark.sql import types as T


def test_a_later_call_sees_files_that_landed_since(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "sf0.001")
    lines = pd.read_parquet(os.path.join(source, "telemetry_lines.parquet"))
    landing = os.path.join(scratch_dir, "telemetry_lines.parquet")
    os.makedirs(landing)
    shutil.copy(os.path.join(source, "alarm_catalog.parquet"), scratch_dir)
    half = len(lines) // 2
    lines[:half].to_parquet(os.path.join(landing, "part-0.parquet"), coerce_timestamps="us")
    first = queries.alarm_updates(spark, scratch_dir).count()
    lines[half:].to_parquet(os.path.join(landing, "part-1.parquet"), coerce_timestamps="us")
    second = queries.alarm_updates(spark, scratch_dir)
    whole = queries.alarm_updates(spark, source)
    assert first < second.count() == whole.count()
    assert second.exceptAll(whole).count() == 0


def test_a_line_holds_exactly_one_object(spark):
    good = '{"vin": "V", "ts": 1780000000000}'
    texts = {good: None, f" {good}\r": None, good + " trailing": "malformed", good + good: "malformed", f"{good},{good}": "malformed", "": "malformed"}
    texts |= {"null": "malformed", "[1]": "malformed", "ok": "malformed", "{}": "no_vin", "﻿": "malformed", good[:-4]: "malformed"}
    texts |= {'{"vin": "V", "ts": "1780000000000\\n"}': "bad_ts"}
    lines = spark.createDataFrame([(t,) for t in texts], "value string")
    found = {r.value: r.reject_reason for r in parse.parse_telemetry(lines, keep=("value",)).collect()}
    assert found == texts


def test_a_trailing_line_break_is_no_number_or_time(spark):
    row = spark.createDataFrame([("12\n", "2026-05-04T12:25:50Z\n", 1.2345678e-12)], "n string, t string, d double")
    found = row.select(integer_or_none(F.col("n"), "int"), timestamp_or_none(F.col("t")), number_text_out(F.col("d"), T.DoubleType())).first()
    assert found[0] is None and found[1] is None and float(found[2]) == 1.2345678e-12


def test_duplicates_of_a_very_common_line(spark):
    rng = random.Random(1)
    rows = [(i, 1000 - i // 2, rng.choice(["", "", "", f"line {rng.randrange(60)}", None])) for i in range(600)]
    lines = spark.createDataFrame(rows, "line_id long, received_at long, value string")
    groups = defaultdict(list)
    for line, received, value in rows:
        if value is not None:
            groups[value].append((received, line))
    expected = {(line, min(g)[1], len(g)) for g in groups.values() for _, line in g if line != min(g)[1]}
    assert {tuple(r) for r in quality.duplicate_lines(lines).collect()} == expected
