"""Lenient parsing of telemetry lines, one changed thing per case.

All lines are made up for the test."""

import re

import pytest

from episodic.functions.catalog import ALARMS
from episodic.operators import parse

GOOD = '{"vin":"V1","ts":1547727950000,"veh_odo":12.5,"alm_common_temp_diff":1,"alm_common_temp_high":0}'

CASES = [
    # (line, vin, ts, odo, temp_diff flag, reject_reason)
    (GOOD, "V1", 1547727950000, 12.5, 1, None),
    ("{'vin':'V1','ts':1547727950000,'veh_odo':1,'alm_common_temp_diff':1}", "V1", 1547727950000, 1.0, 1, None),
    ("{vin:'V1',ts:1547727950000,alm_common_temp_diff:1,extra:{a:[1,2]}}", "V1", 1547727950000, None, 1, None),
    ('{"vin": "V1", "ts": "1547727950000", "alm_common_temp_diff": "1"}', "V1", 1547727950000, None, 1, None),
    ('{"vin":"V1","ts":1547727950000,"alm_common_temp_diff":true}', "V1", 1547727950000, None, 1, None),
    ('{"vin":"V1","ts":1547727950000,"alm_common_temp_diff":false}', "V1", 1547727950000, None, 0, None),
    ('{"vin":"V1","ts":1547727950000,"alm_common_temp_diff":1.0}', "V1", 1547727950000, None, 1, None),
    ('{"vin":"V1","ts":1547727950000,"alm_common_temp_diff":2.5}', "V1", 1547727950000, None, None, None),
    ('{"vin":"V1","ts":1547727950000,"veh_odo":"88223.1","alm_common_temp_diff":2}', "V1", 1547727950000, 88223.1, 2, None),
    ('{"vin":"","ts":956678797001,"alm_common_temp_diff":1}', "", 956678797001, None, 1, None),
    ('{"vin":"V1","ts":9999999999999}', "V1", 9999999999999, None, None, None),
    ('{"vin":"V1","ts":956678797000}', "V1", 956678797000, None, None, "bad_ts"),
    ('{"vin":"V1","ts":10000000000000}', "V1", 10000000000000, None, None, "bad_ts"),
    ('{"vin":"V1","ts":1547727950}', "V1", 1547727950, None, None, "bad_ts"),
    ('{"vin":"V1","ts":"n/a"}', "V1", None, None, None, "bad_ts"),
    ('{"vin":"V1","ts":1.5e12}', "V1", None, None, None, "bad_ts"),
    ('{"vin":"V1"}', "V1", None, None, None, "bad_ts"),
    ('{"ts":1547727950000}', None, 1547727950000, None, None, "no_vin"),
    ('{"vin":null,"ts":1547727950000}', None, 1547727950000, None, None, "no_vin"),
    ('{"VIN":"V1","ts":1547727950000}', None, 1547727950000, None, None, "no_vin"),
    ("{}", None, None, None, None, "no_vin"),
    (' {"vin":"V1","ts":1547727950000}\r', "V1", 1547727950000, None, None, None),
    ("", None, None, None, None, "malformed"),
    ("[1]", None, None, None, None, "malformed"),
    ("null", None, None, None, None, "malformed"),
    ("ok", None, None, None, None, "malformed"),
    ("﻿", None, None, None, None, "malformed"),
    ('{"vin": "V1", "ts": 17', None, None, None, None, "malformed"),
    ('{"vin":"V1","ts":1547727950000,"veh_odo":"NaN","alm_common_temp_diff":1}', "V1", 1547727950000, None, 1, None),
    ('{"vin":"V1","ts":1547727950000,"alm_common_temp_diff":3000000000}', "V1", 1547727950000, None, None, None),
    (GOOD + '],"objects":[' + GOOD, None, None, None, None, "malformed"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "line_id bigint, value string")
    return {r.line_id: r for r in parse.parse_telemetry(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_case(parsed, i):
    _line, vin, ts, odo, flag, reason = CASES[i]
    r = parsed[i]
    assert (r.vin, r.ts, r.veh_odo, r.alm_common_temp_diff, r.reject_reason) == (vin, ts, odo, flag, reason)


def test_alarm_map_and_firings(spark):
    lines = spark.createDataFrame(
        [
            (1, '{"vin":"V","ts":1547727950000,"alm_common_temp_diff":1,"alm_common_soc_low":1,"alm_custom_door_open":1}'),
            (2, '{"vin":"V","ts":1547727950000,"alm_common_temp_diff":0,"alm_common_temp_high":2}'),
            (3, '{"vin":"V","ts":1547727950000,"alm_common_temp_diff":null}'),
        ],
        "line_id bigint, value string",
    )
    ext = {r.line_id: r.alarms for r in parse.extract_alarms(parse.parse_telemetry(lines)).collect()}
    assert ext == {1: {"alm_common_temp_diff": 1, "alm_common_soc_low": 1}, 2: {}, 3: {}}
    alarm_readings = parse.filter_alarm_readings(parse.extract_alarms(parse.parse_telemetry(lines)))
    assert sorted(r.alarm for r in parse.unpivot_alarms(alarm_readings).collect()) == [
        "alm_common_soc_low",
        "alm_common_temp_diff",
    ]


def test_every_line_gets_one_row(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/odd/telemetry_lines.parquet")
    p = parse.parse_telemetry(lines)
    assert p.count() == lines.count()
    assert p.select("line_id").distinct().count() == lines.count()


@pytest.mark.parametrize("text", ['{"vin":"a","ts":1}]', '{"vin":"a","ts":1}] trailing', '{"vin":"a","ts":1}],[{"vin":"b"}', '{"vin":"a","ts":1},{"vin":"b"}', '{"vin":"a","ts":1', '{"vin":"a"} x', ""])
def test_more_or_less_than_one_object_is_malformed(spark, text):
    row = parse.parse_telemetry(spark.createDataFrame([(1, text)], "line_id long, value string")).first()
    assert row.reject_reason == "malformed" and row.vin is None


def test_keyed_and_timely_readings(spark):
    lines = ['{"vin":"a","ts":1780000000000}', '{"vin":"","ts":5}', '{"ts":1780000000000}', '{"vin":"b","ts":956678797000}', '{"vin":"c","ts":956678797001}', "ok"]
    parsed = parse.parse_telemetry(spark.createDataFrame(list(enumerate(lines)), "line_id long, value string"))
    assert {r.line_id for r in parse.filter_keyed_readings(parsed).collect()} == {0, 1, 3, 4}
    assert {r.line_id for r in parse.filter_valid_time(parsed).collect()} == {0, 2, 4}


def test_generated_code_is_short_enough_to_compile(spark, capsys):
    parsed = parse.parse_telemetry(spark.createDataFrame([("{}",)], "value string"), ALARMS, keep=())
    parsed.select("ts", parse.alarm_mask(ALARMS).alias("mask")).where("mask != 0").explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM never compiles longer methods
