"""Episodes, spans and update logs against hand-traced cases and a plain
Python model of the rules."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import model
from episodic.functions.catalog import ALARMS, LEGACY_ALARMS
from episodic.operators import updates as U
from episodic.operators.timeline import span_table
from episodic.plans import jobs

A, B, C = LEGACY_ALARMS
T0 = 1547727950000
# The flag cycle of the legacy demo feed: 12 steps per alarm.
CYCLE = {
    A: [0, 1, 1, 0, 0, 0, 1, 0, 0, 0, 1, 0],
    B: [1, 1, 1, 1, 1, 0, 0, 1, 0, 0, 0, 1],
    C: [1, 0, 1, 1, 0, 1, 0, 0, 1, 1, 0, 1],
}
VIN = "LSJA0000000000091"


def golden_lines(spark):
    rows = []
    for i in range(48):
        f = {a: CYCLE[a][i % 12] for a in LEGACY_ALARMS}
        rows.append(
            (
                i,
                "{'vin':'%s','ts':%d,'veh_odo':%d,'%s':%d,'%s':%d,'%s':%d}"
                % (VIN, T0 + 5000 * i, i, A, f[A], B, f[B], C, f[C]),
            )
        )
    return spark.createDataFrame(rows, "line_id bigint, value string")


def lines_of(spark, readings):
    """Lines from (vin, seconds after T0, alarms) triples."""
    rows = []
    for i, (vin, sec, alarms) in enumerate(readings):
        flags = ",".join(f'"{a}":{1 if a in alarms else 0}' for a in LEGACY_ALARMS)
        rows.append((i, '{"vin":"%s","ts":%d,"veh_odo":%d,%s}' % (vin, T0 + int(sec * 1000), i, flags)))
    return spark.createDataFrame(rows, "line_id bigint, value string")


def as_steps(rows):
    return sorted(
        ((r.emit_ms - T0) // 5000, r.alarm, (r.start_ms - T0) // 5000, (r.end_ms - T0) // 5000, r.status) for r in rows
    )


@pytest.mark.parametrize("policy", ["any_alarm", "own", "repeat"])
def test_golden_sample(spark, policy):
    tl = jobs.lines_timeline(golden_lines(spark))
    rows = U.update_log(tl, policy, as_of_ms=T0 + 10**9).collect()
    opens = [r for r in rows if r.status == 1]
    closes = [r for r in rows if r.status == 0]
    timeouts = [r for r in rows if r.status == 2]
    assert len(opens) == 15 and len(closes) == 12 and len(timeouts) == 3
    steps = as_steps(closes)
    assert steps[:3] == [(6, A, 1, 2, 0), (10, A, 6, 6, 0), (11, B, 0, 7, 0)]
    assert steps[-1] == (47, B, 35, 43, 0)
    assert sorted((r.alarm, (r.start_ms - T0) // 5000, (r.end_ms - T0) // 5000) for r in timeouts) == sorted(
        [(A, 46, 46), (B, 47, 47), (C, 0, 47)]
    )
    for r in opens:
        assert r.end_ms == r.start_ms == r.emit_ms and r.start_mileage == (r.start_ms - T0) // 5000


def test_bundles_of_golden_sample(spark):
    tl = jobs.lines_timeline(golden_lines(spark))
    bundles = U.group_updates(U.update_log(tl, keep_pos=True)).orderBy("emit_ms").collect()
    assert len(bundles) == 14
    first = bundles[0]
    assert [u.alarm for u in first.updates] == [B, C]
    at_6 = [b for b in bundles if b.emit_ms == T0 + 30000][0]
    # Catalog position, then start: the close of the old episode comes first.
    assert [(u.alarm, u.status, u.start_ms) for u in at_6.updates] == [(A, 0, T0 + 5000), (A, 1, T0 + 30000)]


def test_gap_boundary_and_two_vehicles(spark):
    rows = []
    for vin in ("V1", "V2"):
        rows += [(vin, 0, {A}), (vin, 15, {A}), (vin, 30.001, {A})]
    tl = jobs.lines_timeline(lines_of(spark, rows))
    log = U.update_log(tl, as_of_ms=T0 + 31_000).collect()
    for vin in ("V1", "V2"):
        mine = sorted((r.status, r.start_ms - T0, r.end_ms - T0, r.emit_ms - T0) for r in log if r.vin == vin)
        assert mine == [(0, 0, 15000, 30001), (1, 0, 0, 0), (1, 30001, 30001, 30001)]


def test_close_by_another_alarm(spark):
    readings = [("V", 0, {A}), ("V", 10, {B}), ("V", 20, {B}), ("V", 25, {B, C}), ("V", 30, {A})]
    tl = jobs.lines_timeline(lines_of(spark, readings))
    flush = T0 + 10**9
    counts = {p: len(U.update_log(tl, p, as_of_ms=flush).collect()) for p in ("repeat", "any_alarm", "own")}
    assert counts == {"repeat": 14, "any_alarm": 8, "own": 8}
    closes = [r for r in U.update_log(tl, "any_alarm", as_of_ms=flush).collect() if r.status == 0]
    assert [(r.alarm, r.emit_ms - T0) for r in closes] == [(A, 20000)]


def test_idle_timeout(spark):
    tl = jobs.lines_timeline(lines_of(spark, [("V", 0, {A}), ("V", 900, {A})]))
    assert sorted(r.status for r in U.update_log(tl).collect()) == [0, 1, 1]
    tl = jobs.lines_timeline(lines_of(spark, [("V", 0, {A}), ("V", 500, set()), ("V", 901, {A})]))
    log = sorted((r.status, r.emit_ms - T0) for r in U.update_log(tl).collect())
    assert log == [(1, 0), (1, 901000), (2, 900000)]


def _model_rows(readings_df, alarms):
    rows = []
    for r in readings_df.collect():
        fired = {a for a in alarms if r[a] == 1}
        if fired and r.vin is not None and r.ts is not None and 956678797000 < r.ts < 10**13:
            rows.append((r.vin, r.ts, r.veh_odo, fired))
    return rows


@pytest.mark.parametrize("policy", ["any_alarm", "own", "repeat"])
def test_engine_matches_model_with_small_buckets(spark, data_dir, policy):
    """Whole sf0.01 readings table; buckets of the minimum width so that
    episodes and spans cross many bucket edges."""
    readings = spark.read.parquet(f"{data_dir}/sf0.01/readings.parquet")
    expected = Counter(model.update_log(_model_rows(readings, ALARMS), policy))
    for bucket_ms in (915_000, 3_600_000):
        tl = jobs.readings_timeline(readings, ALARMS, bucket_ms=bucket_ms)
        got = Counter(tuple(r) for r in U.update_log(tl, policy).select(*U.UPDATE_COLUMNS).drop("event_type").collect())
        exp = Counter((v, a, s, e, st, o, em) for (v, a, s, e, st, _t, o, em) in expected.elements())
        assert got == exp, (bucket_ms, list((got - exp).items())[:5], list((exp - got).items())[:5])


def test_spans_and_episodes_match_model(spark, data_dir):
    readings = spark.read.parquet(f"{data_dir}/odd/readings.parquet")
    rows = _model_rows(readings, ALARMS)
    tl = jobs.readings_timeline(readings, ALARMS, bucket_ms=915_000)
    got_eps = sorted(tuple(r) for r in U.episode_table(tl).drop("duration_ms").collect())
    assert got_eps == sorted(model.episodes(rows, 15_000))
    got_spans = sorted(tuple(r) for r in span_table(tl).select("vin", "first_ms", "last_ms", "readings").collect())
    assert got_spans == sorted(model.spans(rows, 900_000))


def test_laws_on_lines(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/telemetry_lines.parquet")
    tl = jobs.lines_timeline(lines)
    log = U.update_log(tl)
    assert log.where("emit_ms < end_ms").count() == 0
    assert log.where("status = 0 and emit_ms <= end_ms + 15000").count() == 0
    per_episode = log.groupBy("vin", "alarm", "start_ms").agg(
        F.sum(F.when(F.col("status") == 1, 1).otherwise(0)).alias("opens"),
        F.sum(F.when(F.col("status") != 1, 1).otherwise(0)).alias("ends"),
    )
    assert per_episode.where("opens != 1 or ends > 1").count() == 0
    # Repeating every line changes nothing.
    doubled = U.update_log(jobs.lines_timeline(lines.unionByName(lines)))
    assert doubled.exceptAll(log).count() == 0 and log.exceptAll(doubled).count() == 0
