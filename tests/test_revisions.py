"""The change feed: each day's changes lead from one day's log to the next."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from episodic.functions.catalog import ALARMS
from episodic.operators.updates import UPDATE_COLUMNS
from episodic.plans import jobs, revisions


def test_changes_lead_from_log_to_log(spark, scratch_dir, monkeypatch):
    """Made-up lines over three days; the last day brings one line from the first."""
    monkeypatch.setattr(revisions, "KEPT_DAYS", 0)
    monkeypatch.setattr(revisions, "STATE_DAYS", 1)
    noon = int(datetime.fromisoformat("2026-05-04T12:00:00+00:00").timestamp() * 1000)
    day = revisions.DAY_MS
    text = lambda vin, ts, odo: f'{{"vin":"{vin}","ts":{ts},"veh_odo":{odo},"{ALARMS[0]}":1}}'
    arrivals = [
        [text("a", noon, 5), text("a", noon + 40_000, 6), text("b", noon, 1), "ok"],
        [text("a", noon + day, 7), text("b", noon + 10_000, 1), text("a", noon, 5)],
        [text("a", noon + 2 * day, 8), text("c", noon + day, 1)],
        [text("a", noon + 15_000, 5), text("a", noon + 27_000, 5), text("a", noon + 3 * day, 9)],
    ]
    so_far, before = [], set()
    for i, lines in enumerate(arrivals):
        run_on = (datetime(2026, 5, 4) + timedelta(days=i)).date()
        table = spark.createDataFrame([(x,) for x in lines], "value string")
        assert revisions.publish_changes(table, scratch_dir, run_on.isoformat())
        assert not revisions.publish_changes(table, scratch_dir, run_on.isoformat())
        so_far += lines
        now = set(map(tuple, jobs.alarm_updates(spark.createDataFrame([(x,) for x in so_far], "value string")).select(*UPDATE_COLUMNS).collect()))
        changes = [r for r in revisions.published_changes(spark, scratch_dir).collect() if r.run_on == run_on]
        assert sorted((r.op, *r[2:]) for r in changes) == sorted([("insert", *r) for r in now - before] + [("retract", *r) for r in before - now])
        before = now
    assert len(before) > 0


def test_days_that_waited_publish_as_single_runs_do(spark, scratch_dir):
    """Made-up lines: copies, late ones, and spans that join or time out on a later day."""
    rng = random.Random(7)
    noon = int(datetime.fromisoformat("2026-05-04T12:00:00+00:00").timestamp() * 1000)
    rows = []
    for i in range(150):
        ts = noon + rng.randrange(2) * revisions.DAY_MS + rng.randrange(60) * 40_000 + rng.choice([0, 9_000])
        day = (datetime(2026, 5, 4) + timedelta(days=(ts - noon) // revisions.DAY_MS + rng.choice([0, 0, 1, 2]))).date()
        text = f'{{"vin":"{rng.choice("abc")}","ts":{ts},"veh_odo":{rng.choice(["null", 1, 2])},"{ALARMS[rng.randrange(2)]}":1}}'
        rows += [(day.isoformat(), text)] * rng.choice([1, 1, 2])
    days = sorted({day for day, _ in rows})
    table = lambda chosen: spark.createDataFrame([r for r in rows if r[0] in chosen], "day string, value string")
    # Two runs: the second goes on from what the first left, and skips its days.
    assert revisions.publish_changes(table(days[:2]), scratch_dir, F.col("day"))
    assert revisions.publish_changes(table(days), scratch_dir, F.col("day"))
    assert not revisions.publish_changes(table(days), scratch_dir, F.col("day"))
    changes, before = revisions.published_changes(spark, scratch_dir).collect(), set()
    for i, day in enumerate(days):
        now = set(map(tuple, jobs.alarm_updates(table(days[: i + 1])).select(*UPDATE_COLUMNS).collect()))
        found = [(r.op, *r[2:]) for r in changes if str(r.run_on) == day]
        assert len(found) == len(set(found)) and set(found) == {("insert", *r) for r in now - before} | {("retract", *r) for r in before - now}
        before = now
