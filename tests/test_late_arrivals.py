"""Jobs that take late uploads, and bare text lines.  All lines are made up for the tests."""

import datetime as dt
import os
import random

import pytest
from model import episodes as model_episodes
from model import update_log as model_log
from pyspark.sql import functions as F

from episodic.functions.catalog import ALARMS
from episodic.operators import parse
from episodic.plans import daily, jobs
from episodic.sources.tables import read_line_batch

T0 = 1_780_000_000_000
DAY = 86_400_000
SCHEMA = "line_id bigint, gateway string, received_at timestamp, value string"


def arrived(seed=3, n=400):
    """Lines in order of arrival as (received ms, vin, ts, odometer, alarm
    positions), some days late, with copies; and some that no job can use."""
    rng = random.Random(seed)
    rows = []
    for vin in ("A", "B", "0"):
        ts = T0
        for _ in range(n // 3):
            ts += rng.choice([1_000, 10_000, 15_000, 15_001, 60_000, 900_000, 900_001, 20_000_000])
            delay = rng.choice([-500, 0, 2_000, 2_000, 2_000, 30_000_000, DAY + 7, 2 * DAY, 2 * DAY + 1, 3 * DAY])
            row = (ts + delay, vin, ts, rng.choice([None, 1.0, 2.0, 3.0]), rng.choice([(0,), (0,), (1,), (0, 1), ()]))
            rows += [row] * rng.choice([1, 1, 1, 2])
    return sorted(rows, key=lambda r: r[0])


def text(vin, ts, odo, fired):
    flags = "".join(f', "{ALARMS[i]}": 1' for i in fired)
    return f'{{"vin": "{vin}", "ts": {ts}, "veh_odo": {"null" if odo is None else odo}{flags}}}'


def line_table(spark, rows):
    at = lambda ms: dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)
    lines = [(i, "gw", at(r[0]), text(*r[1:])) for i, r in enumerate(rows)]
    return spark.createDataFrame([*lines, (-1, "gw", at(rows[0][0]), "ok")], SCHEMA)


def readings(rows):
    return [(vin, ts, odo, {ALARMS[i] for i in fired}) for _, vin, ts, odo, fired in rows if fired]


def test_daily_runs_correct_the_episode_table(spark, scratch_dir):
    rows = arrived(4, 240)
    by_day, history = {}, {}
    for r in rows:
        by_day.setdefault(r[0] // DAY, []).append(r)
    so_far = []
    for day, some in sorted(by_day.items()):
        so_far += some
        name = (dt.date(1970, 1, 1) + dt.timedelta(days=day)).isoformat()
        now = set(model_episodes(readings(so_far), 15_000)) if readings(so_far) else set()
        history = {e: history.get(e, name) for e in now}
        assert daily.add_arrivals(line_table(spark, some), scratch_dir, name)
    # Delivered again, the last day changes neither the table nor the quarantine.
    assert not daily.add_arrivals(line_table(spark, some), scratch_dir, name)
    found = {(r.vin, r.alarm, r.start_ms, r.end_ms, r.start_mileage): str(r.changed_on) for r in daily.episode_table(spark, scratch_dir).collect()}
    assert found == history
    assert daily.rejected_arrivals(spark, scratch_dir).count() == len(by_day)


def test_days_that_waited_are_merged_at_once(spark, scratch_dir):
    rows = arrived(6, 240)
    iso = lambda r: (dt.date(1970, 1, 1) + dt.timedelta(days=r[0] // DAY)).isoformat()
    days, history = sorted({iso(r) for r in rows}), {}
    for day in days:
        so_far = readings([r for r in rows if iso(r) <= day])
        history = {e: history.get(e, day) for e in (set(model_episodes(so_far, 15_000)) if so_far else ())}
    # Two runs: the second corrects what the first left, and skips its days.
    for some in ([r for r in rows if iso(r) <= days[len(days) // 2]], rows):
        assert daily.add_arrivals(line_table(spark, some), scratch_dir, F.col("received_at").cast("date").cast("string"))
    assert not daily.add_arrivals(line_table(spark, rows), scratch_dir, F.col("received_at").cast("date").cast("string"))
    found = [(r.vin, r.alarm, r.start_ms, r.end_ms, r.start_mileage, str(r.changed_on)) for r in daily.episode_table(spark, scratch_dir).collect()]
    assert len(found) == len(history) and {r[:5]: r[5] for r in found} == history


def test_whole_job_on_bare_text(spark, scratch_dir):
    rows = arrived(5, 150)
    feed = os.path.join(scratch_dir, "feed.txt")
    with open(feed, "w", newline="") as f:
        f.write("\n".join([*(text(*r[1:]) for r in rows), "", "ok", "[1]\r{}"]) + "\n")
    quarantine = os.path.join(scratch_dir, "quarantine")
    log = jobs.run_alarm_updates(read_line_batch(spark, feed, "text"), os.path.join(scratch_dir, "updates"), quarantine)
    key = lambda r: r[:5]
    assert sorted(map(tuple, log.collect()), key=key) == sorted(model_log(readings(rows)), key=key)
    rejected = sorted(map(tuple, spark.read.parquet(quarantine).collect()))
    assert rejected == [("", "malformed"), ("[1]", "malformed"), ("ok", "malformed"), ("{}", "no_vin")]


def test_flags_in_quotes_must_be_integers(spark):
    flags = {"1": 1, "'1'": 1, "1.0": 1, '"1.0"': None, "true": 1, "'true'": None, '"false"': None, "false": 0, "2": 2, "null": None, '"x"': None}
    lines = spark.createDataFrame([(f, f'{{"vin": "true", ts: {T0}, "{ALARMS[0]}" : {f}, {ALARMS[1]}: 1}}') for f in flags], "flag string, value string")
    found = parse.parse_telemetry(lines, keep=("flag",)).collect()
    assert {r.flag: r[ALARMS[0]] for r in found} == flags
    assert all(r.vin == "true" and r[ALARMS[1]] == 1 and r.reject_reason is None for r in found)
