"""Reports on recurring alarms and report context, against brute force.  All
readings and reports are made up for the tests."""

import datetime as dt
import math
import random
from collections import defaultdict

from model import episodes as model_episodes

from episodic.functions.catalog import ALARMS
from episodic.operators.context import diagnostic_context
from episodic.operators.recurrence import quiet_time_histogram, recurrence_report
from episodic.operators.timeline import build_timeline

T0 = 1_780_000_000_000
GAP, IDLE = 15_000, 900_000


def fleet(seed, n=500):
    rng = random.Random(seed)
    steps = [1_000, 15_000, 15_001, 30_000, 30_001, 400_000, 900_000, 900_001, 5_000_000]
    rows, clock = [], defaultdict(lambda: T0)
    for _ in range(n):
        vin = rng.choice(["A", "A", "A", "B", "b", ""])
        clock[vin] += rng.choice(steps)
        rows.append((vin, clock[vin], rng.choice([None, 1.5, 2.5]), rng.choice([1, 1, 2, 3])))
    return rows


def timeline(spark, rows):
    readings = spark.createDataFrame(rows, "vin string, ts bigint, veh_odo double, mask bigint")
    return build_timeline(readings, ALARMS, GAP, IDLE)


def runs_of(rows):
    """Episodes in order, by alarm and vehicle."""
    found = defaultdict(list)
    named = [(v, t, o, {ALARMS[i] for i in range(2) if m >> i & 1}) for v, t, o, m in rows]
    for vin, alarm, start, end, _ in sorted(model_episodes(named, GAP), key=lambda e: e[2]):
        found[alarm, vin].append((start, end))
    return found


def test_histogram_and_recurrence_match_brute_force(spark):
    rows = fleet(1)
    histogram, report = defaultdict(int), {}
    per_alarm = defaultdict(list)
    for (alarm, _), eps in runs_of(rows).items():
        per_alarm[alarm].append(eps)
    for alarm, vehicles in per_alarm.items():
        quiet, longest = [], 1
        for eps in vehicles:
            gaps = [b[0] - a[1] for a, b in zip(eps, eps[1:])]
            quiet += gaps
            run = 1
            for g in gaps:
                run = run + 1 if g <= IDLE else 1
                longest = max(longest, run)
        for g in quiet:
            low = next((x for x in range(GAP, IDLE, GAP) if x < g <= x + GAP), IDLE)
            histogram[alarm, low] += 1
        n, quick = sum(map(len, vehicles)), sum(g <= IDLE for g in quiet)
        report[alarm] = (n, len(quiet), sorted(quiet)[math.ceil(len(quiet) / 2) - 1], quick, quick / n, longest)
    tl = timeline(spark, rows)
    found = quiet_time_histogram(tl).collect()
    assert {(r.alarm, r.from_ms): r.gaps for r in found} == dict(histogram)
    for r in found:
        assert r.to_ms == (None if r.from_ms == IDLE else r.from_ms + GAP)
        assert r.gaps_up_to == sum(n for (a, low), n in histogram.items() if a == r.alarm and low <= r.from_ms)
    assert {r.alarm: tuple(r)[1:] for r in recurrence_report(tl).collect()} == report


def test_an_alarm_that_never_returns(spark):
    tl = timeline(spark, [("A", T0, None, 1), ("B", T0, None, 1)])
    assert quiet_time_histogram(tl).count() == 0
    assert [tuple(r)[1:] for r in recurrence_report(tl).collect()] == [(2, 0, None, 0, 0.0, 1)]


def test_latest_report_before_each_episode(spark):
    rng = random.Random(2)
    base = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    ms = lambda t: int(t.timestamp() * 1000)
    times = [base + dt.timedelta(hours=rng.randrange(24 * 9)) for _ in range(60)]
    reports = [(i, rng.choice(["A", "B", "a", None]), rng.choice([t, t, t, None, dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)]), rng.choice([None, i])) for i, t in enumerate(times)]
    starts = [(v, "x", ms(base + dt.timedelta(hours=h))) for v in ("A", "B", "C") for h in range(0, 240, 7)]
    expected = {}
    for vin, _, start in starts:
        known = [(ms(t), i, soc) for i, v, t, soc in reports if v == vin and t is not None and t.year > 1970 and ms(t) <= start]
        at, i, soc = max(known, key=lambda k: k[:2]) if known else (None, None, None)
        expected[vin, start] = (i, None if at is None else start - at, soc)
    table = spark.createDataFrame(reports, "report_id bigint, vin string, reported_at timestamp, soc int").selectExpr(
        "*", "cast(null as decimal(38,18)) pack_voltage", "cast(soc as double) cell_temp_max"
    )
    found = diagnostic_context(spark.createDataFrame(starts, "vin string, alarm string, start_ms bigint"), table).collect()
    assert len(found) == len(starts)
    assert {(r.vin, r.start_ms): (r.report_id, r.report_age_ms, r.soc) for r in found} == expected
