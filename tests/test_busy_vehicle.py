"""Very many readings must not fill a task's memory."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from episodic.operators.quality import distinct_readings
from episodic.streaming import tracker


class State:
    """The state of a vehicle seen for the first time."""

    exists = hasTimedOut = False

    def update(self, state):
        self.kept = state

    def setTimeoutTimestamp(self, at):
        pass


def test_updates_are_handed_on_in_blocks():
    """Made-up readings: alarm 1 fires once, then alarm 0 for long, twice in each reading."""
    n = 3 * tracker.BLOCK
    rows = pd.DataFrame({"ts": range(0, n * 1_000, 1_000), "mask": [2] + [1] * (n - 1), "veh_odo": 1.0})
    fn, state = tracker.make_state_function(2, 15_000, 900_000, "repeat"), State()
    frames = list(fn(("v",), iter([rows, rows]), state))
    assert len(frames) > 1 and max(map(len, frames)) <= tracker.BLOCK + 4
    repeats = pd.concat(frames).query("status == 0")
    assert len(repeats) == n - 16 and set(repeats["copies"]) == {4}
    assert state.kept[0] == (n - 1) * 1_000


def test_a_quiet_vehicle_costs_no_grouping(monkeypatch):
    """A fleet is mostly vehicles with few readings.  These are made up, and out of order."""
    monkeypatch.setattr(tracker, "_compact", lambda pdf: pytest.fail("grouped one small chunk"))
    rows = pd.DataFrame({"ts": [60_000, 0, 0], "mask": [1, 1, 1], "veh_odo": [3.0, None, 2.0]})
    fn = tracker.make_state_function(2, 15_000, 900_000)
    found = pd.concat(fn(("v",), iter([rows]), State()))
    assert found[["start_ms", "status", "start_mileage", "emit_ms"]].values.tolist() == [[0, 1, 2.0, 0], [0, 0, 2.0, 60_000], [60_000, 1, 3.0, 60_000]]


def test_distinct_readings_are_dealt_out_before_they_are_held(spark, scratch_dir):
    """A single file part is not held by a single task."""
    some = spark.range(40_000).select((F.col("id") % 20_000).alias("ts"), F.when(F.col("id") % 2 == 0, "v").alias("vin"))
    some.coalesce(1).write.parquet(f"{scratch_dir}/readings")
    found = distinct_readings(spark.read.parquet(f"{scratch_dir}/readings"))
    assert found.count() == 20_000
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("Exchange") > plan.index("HashAggregate")
