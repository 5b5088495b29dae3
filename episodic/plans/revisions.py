"""A change feed of the update log, for consumers that keep a copy of it.

Late lines can make published updates wrong.  One run a day takes the lines that
arrived, and publishes how the log over all lines so far differs from what it was:
rows to retract and rows to insert.  Applying all changes in order gives the log.

Days that have waited are taken in one pass, each with changes of its own.  What a span of
readings reports differs only from the days on which some of them arrived, or on which
the latest reading passes its time-out.  So each span is computed once for each day of its
arrivals, all of them together, and what holds from one day up to another is compared.

A run computes only the part of the log that can differ.  Updates are caused by
readings up to their ``emit_ms`` and by the episodes open before, so a run starts
from a saved state: the newest one before its earliest reading.  A state is saved
now and then, ``KEPT_DAYS`` behind the day of arrival.  Lines that are later than that
start from an older state, and void those after it.

Tables in the folder, one part for each run: ``readings``, ``quarantine``,
``changes``, ``states`` (not every run) and ``runs``, with which a run ends and its
other parts count.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.functions.catalog import ALARMS, GAP_MS, IDLE_MS, MAX_TS_EXCLUSIVE, TIMED_OUT
from episodic.operators import steps
from episodic.operators.timeline import build_timeline, keep
from episodic.operators.updates import UPDATE_COLUMNS
from episodic.plans.jobs import as_of_each_day, parsed_once
from episodic.sources import versions

DAY_MS = 86_400_000
#: Days of event time before the day of arrival that a run computes anew, and days between saved states.
KEPT_DAYS, STATE_DAYS = 3, 7


def _finished(spark: SparkSession, folder: str, table: str) -> list[str]:
    """Folders of a table's parts, of finished runs only."""
    runs = versions.parts(spark, os.path.join(folder, "runs"))
    return [path for name, path in versions.parts(spark, os.path.join(folder, table)).items() if name in runs]


def _saved_state(spark: SparkSession, folder: str, runs: list, first_ms: int) -> tuple[int | None, DataFrame]:
    """Time and open episodes of the newest saved state before ``first_ms`` that no later run has made void."""
    finished = {r.day for r in runs}
    for name, path in reversed(versions.parts(spark, os.path.join(folder, "states")).items()):
        day, at = name.split("_")
        if day in finished and int(at) <= min([first_ms, *(r.first_ms for r in runs if r.day > day and r.first_ms is not None)]):
            return int(at), spark.read.parquet(path)
    return None, spark.createDataFrame([], steps.OPEN).drop("newest_ms")


def _log_by_day(readings: DataFrame, before: DataFrame, clocks: Sequence[int], rules: dict) -> DataFrame:
    """Updates with the days ``since`` which and ``until`` which they hold.  Days are numbered
    from 1, in column ``arrived`` of ``readings``, and 0 is all time before; ``clocks`` are the
    latest reading times after each, from 0 on."""
    state = F.struct("pos", "start_ms", "start_mileage")
    opened = before.select("vin", F.col("end_ms").alias("ts"), F.lit(None).cast("double").alias("veh_odo"), F.expr("shiftleft(1L, pos)").alias("mask"), F.lit(0).alias("arrived"), state.alias("state"))
    rows = readings.select("vin", "ts", "veh_odo", "mask", "arrived", F.lit(None).cast(opened.schema["state"].dataType).alias("state")).unionByName(opened)
    spans = build_timeline(rows, rules["alarms"], rules["gap_ms"], rules["idle_ms"]).readings.select("vin", "ts", "span_start")
    rows = keep(rows.join(spans, ["vin", "ts"]))
    rows = as_of_each_day(rows, ("vin", "span_start"), len(clocks))
    known = rows.where("state is not null").select("vin", "state.pos", "state.start_ms", F.col("ts").alias("end_ms"), "state.start_mileage")
    log, _ = steps.advance(rows.where("state is null"), known, MAX_TS_EXCLUSIVE + 2 * rules["idle_ms"], **rules)
    # A time-out holds from the day whose latest reading is beyond it.
    passed = F.size(F.filter(F.array(*[F.lit(c).cast("bigint") for c in clocks]), lambda c: c <= F.col("emit_ms")))
    since = F.when(F.col("status") == TIMED_OUT, F.greatest("vin.since", passed)).otherwise(F.col("vin.since"))
    log = log.withColumns({"since": since, "until": F.col("vin.until")}).where("since < until")
    return log.withColumn("vin", F.col("vin.vin"))


def publish_changes(lines: DataFrame, folder: str, day: str | Column, alarms: Sequence[str] = ALARMS, gap_ms: int = GAP_MS, idle_ms: int = IDLE_MS) -> bool:
    """Publish what the ``lines`` that arrived on ``day`` (ISO date) change.  ``day`` may be
    a column, for lines of several days.  Finished days are skipped; returns whether there
    was anything to do.  Days come in order."""
    spark, rules = lines.sparkSession, {"alarms": alarms, "gap_ms": gap_ms, "idle_ms": idle_ms}
    at = lambda table: os.path.join(folder, table)
    runs = versions.read_parts(spark, at("runs")).collect() if versions.parts(spark, at("runs")) else []  # one short row a day
    lines = lines.withColumn("run_on", F.lit(day) if isinstance(day, str) else day)
    found = [day] if isinstance(day, str) else [r.run_on for r in lines.select("run_on").distinct().collect()]
    days = sorted(set(found) - {r.day for r in runs})
    if not days:
        return False
    run = days[0] if len(days) == 1 else f"{days[0]}_{days[-1]}"
    readings, rejected = parsed_once(lines.where(F.col("run_on").isin(days)), alarms, also=("run_on",))
    versions.write_part(rejected.drop("run_on"), at("quarantine"), run)
    versions.write_part(readings.drop("run_on").repartitionByRange("ts").sortWithinPartitions("ts"), at("readings"), run)
    times = {r.run_on: r for r in readings.groupBy("run_on").agg(F.min("ts").alias("first"), F.max("ts").alias("newest")).collect()}
    clocks = [max([0, *(r.newest_ms for r in runs if r.newest_ms is not None)])]
    for d in days:
        clocks.append(max(clocks[-1], times[d].newest if d in times else 0))
    if times:
        begin, before = _saved_state(spark, folder, runs, min(r.first for r in times.values()))
        known = readings.withColumn("arrived", F.array_position(F.lit(days), F.col("run_on")).cast("int")).drop("run_on")
        if earlier := _finished(spark, folder, "readings"):
            known = known.unionByName(spark.read.parquet(*earlier).where(F.col("ts") >= (begin or 0)).withColumn("arrived", F.lit(0)))
        log = _log_by_day(known, before, clocks, rules)
        turns = F.array(F.struct(F.col("since").alias("on"), F.lit(1).alias("n")), F.struct(F.col("until").alias("on"), F.lit(-1).alias("n")))
        changes = log.select(*UPDATE_COLUMNS, F.inline(turns)).where(F.col("on").between(1, len(days)))
        changes = changes.groupBy("on", *UPDATE_COLUMNS).agg(F.sum("n").alias("n")).where("n <> 0")
        op = F.when(F.col("n") > 0, "insert").otherwise("retract").alias("op")
        run_on = F.element_at(F.lit(days), F.col("on")).cast("date").alias("run_on")
        versions.write_part(changes.select(run_on, op, *UPDATE_COLUMNS), at("changes"), run)
        midnight = datetime.combine(date.fromisoformat(days[-1]), datetime.min.time(), timezone.utc)
        save_at = int(midnight.timestamp()) * 1000 - KEPT_DAYS * DAY_MS
        if clocks[-1] >= save_at and save_at - (begin or 0) >= STATE_DAYS * DAY_MS:
            _, state = steps.advance(known.where(F.col("ts") < save_at), before, save_at, **rules)
            versions.write_part(state, at("states"), f"{days[-1]}_{save_at}")
    ended = [(d, times[d].first if d in times else None, clock or None) for d, clock in zip(days, clocks[1:])]
    versions.write_part(spark.createDataFrame(ended, "day string, first_ms long, newest_ms long"), at("runs"), run)
    return True


def published_changes(spark: SparkSession, folder: str) -> DataFrame:
    """All changes: run_on, op and the update's columns."""
    return spark.read.parquet(*_finished(spark, folder, "changes"))
