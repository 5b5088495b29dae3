"""Tables that daily runs correct in part, and jobs that run again on one folder.  All rows are made up for the tests."""

import os
import random

import pytest
from test_late_arrivals import DAY, T0, line_table, text

from episodic.functions.catalog import ALARMS
from episodic.operators import parse
from episodic.plans import daily, jobs
from episodic.sources import ranges

GAP = 15_000


def merged_by_hand(intervals):
    out = []
    for vin, alarm, start, end, odo in sorted(intervals, key=lambda r: r[:3]):
        if out and out[-1][:2] == [vin, alarm] and start - out[-1][3] <= GAP:
            if start == out[-1][2] and odo is not None:
                out[-1][4] = odo if out[-1][4] is None else min(odo, out[-1][4])
            out[-1][3] = max(end, out[-1][3])
        else:
            out.append([vin, alarm, start, end, odo])
    return sorted(map(tuple, out), key=lambda r: r[:3])


@pytest.mark.parametrize("bucket_ms", [GAP, 60_000, 3_600_000])
def test_intervals_merge_across_buckets(spark, bucket_ms):
    rng = random.Random(bucket_ms)
    rows = []
    for vin in ("A", "B", "C"):
        for _ in range(300):
            start = rng.randrange(0, 12_000_000, 5_000)
            length = rng.choice([0, 0, 0, 5_000, 10_000, 40_000, 400_000 if vin == "A" else 0])
            rows.append((vin, rng.choice(["x", "y"]), start, start + length, rng.choice([None, 1.0, 2.0])))
    frame = spark.createDataFrame([(*r, None) for r in rows], daily.EPISODE)
    found = daily.merge_intervals(frame, GAP, bucket_ms).drop("changed_on").collect()
    assert sorted(map(tuple, found), key=lambda r: r[:3]) == merged_by_hand(rows)


def test_a_run_rewrites_only_days_near_its_readings(spark, scratch_dir):
    midnight = T0 // DAY * DAY
    line = lambda ts: (ts, "A", ts, 1.0, (0,))
    current = lambda: {r.range - midnight // DAY: r.folder for r in ranges.manifest(spark, os.path.join(scratch_dir, "episodes"))}
    daily.add_arrivals(line_table(spark, [line(midnight + d * DAY - GAP) for d in (1, 2, 3)]), scratch_dir, "2026-06-01")
    before = current()
    assert set(before) == {0, 1, 2}
    # Just after the second midnight: the episode before it goes on, and no new day begins.
    daily.add_arrivals(line_table(spark, [line(midnight + 2 * DAY)]), scratch_dir, "2026-06-02")
    after = current()
    assert set(after) == {0, 1, 2} and after[0] == before[0] and after[2] == before[2] and after[1] != before[1]
    # A day without a usable line changes nothing, and counts as done.
    nothing = line_table(spark, [line(midnight)]).where("value = 'ok'")
    assert daily.add_arrivals(nothing, scratch_dir, "2026-06-03") and not daily.add_arrivals(nothing, scratch_dir, "2026-06-03")
    assert current() == after
    table = daily.episode_table(spark, scratch_dir)
    assert sorted((r.start_ms - midnight, r.duration_ms, str(r.changed_on)) for r in table.collect()) == [
        (DAY - GAP, 0, "2026-06-01"),
        (2 * DAY - GAP, GAP, "2026-06-02"),
        (3 * DAY - GAP, 0, "2026-06-01"),
    ]


def test_ingest_again_replaces_its_tables(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "ingest")
    lines = line_table(spark, [(T0 + i, "A", T0 + i, 1.0, (0,)) for i in range(5)])
    for some, expected in ((lines, 5), (lines, 5), (lines.where("line_id < 2"), 2)):
        readings, rejected = jobs.telemetry_ingest(some, folder)
        assert (readings.count(), rejected.count()) == (expected, 1)


def test_readings_without_key_or_valid_time_are_dropped(spark):
    values = [text("A", T0, 1.0, (0,)), f'{{"vin": "", "ts": {T0}}}', f'{{"ts": {T0}}}', '{"vin": "B", "ts": 956678797000}', '{"vin": "C"}', "[1]"]
    lines = spark.createDataFrame(list(enumerate(values)), "line_id long, value string")
    parsed = parse.parse_telemetry(lines, ALARMS, keep=("line_id",))
    assert {r.line_id for r in parse.filter_keyed_readings(parsed).collect()} == {0, 1, 3, 4}
    assert {r.line_id for r in parse.filter_valid_time(parsed).collect()} == {0, 1, 2}
