"""The log that grows step by step, and the stream built on it, against one batch run."""

import os
import random

import pytest
from pyspark.sql import functions as F

from episodic.functions.catalog import ALARMS
from episodic.operators.timeline import build_timeline
from episodic.operators.updates import UPDATE_COLUMNS, update_log

T0 = 1_780_000_000_000
RULES = {"alarms": ALARMS[:3], "gap_ms": 15_000, "idle_ms": 60_000}


def fleet(seed, n=250):
    """Made-up alarm readings: one vehicle with half of all rows, gaps around both limits."""
    rng, clocks, rows = random.Random(seed), {}, []
    for _ in range(n):
        vin = "busy" if rng.random() < 0.5 else f"v{rng.randrange(4)}"
        clocks[vin] = clocks.get(vin, T0) + rng.choice([0, 1000, 5000, 15_000, 15_001, 30_000, 60_000, 60_001, 200_000])
        rows.append((vin, clocks[vin], float(rng.randrange(1000)), rng.randrange(1, 8)))
    return rows


def test_a_busy_vehicle_fills_many_tasks(spark):
    """Twice the readings of one vehicle are spread over more tasks, not into longer ones."""

    def largest_and_tasks(n):
        rows = spark.range(n).select(F.lit("busy").alias("vin"), (F.lit(T0) + F.col("id") * 10_000).alias("ts"), F.lit(1.0).alias("veh_odo"), F.lit(1).cast("long").alias("mask"))
        tl = build_timeline(rows, RULES["alarms"])
        return [r["count"] for r in tl.readings.groupBy("vin", "bucket").count().collect()]

    once, twice = largest_and_tasks(2000), largest_and_tasks(4000)
    assert max(twice) == max(once) and len(twice) > 1.8 * len(once)
