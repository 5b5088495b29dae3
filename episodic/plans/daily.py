"""An episode table kept right by one run a day over newly arrived lines.

Lines may arrive days after their event time.  A late firing can add an episode,
extend one, or join several.  An episode is an interval without quiet times
beyond the gap, so merging the day's firings with the episodes near them gives what
all lines together would: earlier lines are never read again.

Days that have waited are taken in one pass.  An episode whose firings arrived on several
days is merged as it was after each of them, which tells since when it has its present form.

The table is cut by the UTC day on which episodes start.  A run reads and rewrites the
days that have episodes near its firings, and leaves all others as they are.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from episodic.functions.catalog import ALARMS, BUCKET_MS, GAP_MS
from episodic.operators.timeline import alarm_name, keep
from episodic.plans.jobs import as_of_each_day, parsed_once
from episodic.sources import ranges, versions

DAY_MS = 86_400_000
KEY = ("vin", "alarm")
EPISODE = "vin string, alarm string, start_ms long, end_ms long, start_mileage double, changed_on date"


def _joined(intervals: DataFrame, part: Sequence[str]) -> DataFrame:
    """One interval for all that share ``part`` and ``start``.  The least mileage at
    the start counts.  ``changed_on`` survives where one comes out as it went in."""
    first = F.col("start_ms") == F.col("start")
    known = F.when(first & F.col("changed_on").isNotNull(), F.struct("changed_on", "end_ms", "start_mileage"))
    merged = intervals.groupBy(*part, "start").agg(
        F.max("end_ms").alias("end_ms"),
        F.min(F.when(first, F.col("start_mileage"))).alias("start_mileage"),
        F.max(known).alias("known"),
    )
    same = (F.col("known.end_ms") == F.col("end_ms")) & F.col("known.start_mileage").eqNullSafe(F.col("start_mileage"))
    return merged.select(
        *part, F.col("start").alias("start_ms"), "end_ms", "start_mileage", F.when(same, F.col("known.changed_on")).alias("changed_on")
    )


def _grouped(intervals: DataFrame, gap_ms: int, bucket_ms: int) -> DataFrame:
    """Each interval with the ``start`` of the merged one that it belongs to.

    Intervals are merged among those that start in the same time bucket, so a busy
    vehicle fills many tasks.  A merged one then belongs to an earlier bucket's if
    that reaches up to it; for this, a vehicle needs one row a bucket in one task."""
    part = (*KEY, "bucket")
    order = Window.partitionBy(*part).orderBy("start_ms")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.max("end_ms").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = reached.isNull() | (F.col("start_ms") - reached > gap_ms)
    local = (
        intervals.withColumn("bucket", F.floor(F.col("start_ms") / bucket_ms))
        .withColumn("begins", begins)
        .withColumn("start", F.max(F.when(F.col("begins"), F.col("start_ms"))).over(so_far))
        .drop("begins")
    )
    # How far earlier buckets reach, and the start of the interval that does.  Only a
    # bucket's last interval can be that one.
    earlier = Window.partitionBy(*KEY).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    apart = F.col("reach").isNull() | (F.col("last_ms") - F.col("reach") > gap_ms)
    edges = (
        local.groupBy(*part)
        .agg(F.max("start").alias("last_ms"), F.max("end_ms").alias("top"))
        .withColumn("reach", F.max("top").over(earlier))
        .withColumn("open_ms", F.max(F.when(apart, F.col("last_ms"))).over(earlier))
        .select(*part, "reach", "open_ms")
    )
    goes_on = F.col("start") - F.col("reach") <= gap_ms
    return local.join(edges, list(part)).withColumn("start", F.when(goes_on, F.col("open_ms")).otherwise(F.col("start"))).drop("bucket", "reach", "open_ms")


def merge_intervals(intervals: DataFrame, gap_ms: int, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Join intervals of one vehicle and alarm that lie at most ``gap_ms`` apart."""
    return _joined(_grouped(intervals, gap_ms, bucket_ms), KEY)


def _merged_by_day(intervals: DataFrame, days: Sequence[str], gap_ms: int, bucket_ms: int) -> DataFrame:
    """Merged intervals after the last of ``days``, with the day since which each has this
    form.  ``arrived`` numbers an interval's day from 1, and is 0 for the table's own."""
    never = len(days) + 1
    states = as_of_each_day(keep(_grouped(intervals, gap_ms, bucket_ms)), (*KEY, "start"), never).drop("start")
    merged = merge_intervals(states, gap_ms, bucket_ms)
    day = F.get(F.lit(list(days)), F.col("vin.since") - 1).cast("date")
    merged = merged.withColumns({"changed_on": F.coalesce("changed_on", day), "until": F.col("vin.until")}).withColumn("vin", F.col("vin.vin"))
    # Episodes only grow, so a form that was left does not come back.
    forms = merged.groupBy(*KEY, "start_ms", "end_ms", "start_mileage").agg(F.min("changed_on").alias("changed_on"), F.max("until").alias("until"))
    return forms.where(F.col("until") == never).drop("until")


def _finished_days(spark: SparkSession, folder: str) -> set[str]:
    """Days of all finished runs.  A run over several days has a list of them."""
    runs, lists = ranges.finished(spark, os.path.join(folder, "episodes")), versions.parts(spark, os.path.join(folder, "days"))
    listed = [path for run, path in lists.items() if run in runs]
    return runs | ({r.day for r in spark.read.parquet(*listed).collect()} if listed else set())


def add_arrivals(lines: DataFrame, folder: str, day: str | Column, alarms: Sequence[str] = ALARMS, gap_ms: int = GAP_MS, bucket_ms: int = BUCKET_MS) -> bool:
    """Correct the episode table in ``folder`` by the lines that arrived on ``day``
    (ISO date) and quarantine those that cannot be used.  ``day`` may be a column, for
    lines of several days.  Finished days are skipped; returns whether there was
    anything to do."""
    spark, table = lines.sparkSession, os.path.join(folder, "episodes")
    lines = lines.withColumn("run_on", F.lit(day) if isinstance(day, str) else day)
    found = [day] if isinstance(day, str) else [r.run_on for r in lines.select("run_on").distinct().collect()]
    days = sorted(set(found) - _finished_days(spark, folder))
    if not days:
        return False
    run = days[0] if len(days) == 1 else f"{days[0]}_{days[-1]}"
    if len(days) > 1:
        versions.write_part(spark.createDataFrame([(d,) for d in days], "day string"), os.path.join(folder, "days"), run)
    readings, rejected = parsed_once(lines.where(F.col("run_on").isin(days)), alarms, also=("run_on",))
    versions.write_part(rejected.drop("run_on"), os.path.join(folder, "quarantine"), run)
    # One short row for each day of event time.
    spans = readings.groupBy(F.floor(F.col("ts") / DAY_MS)).agg(F.min("ts").alias("low"), F.max("ts").alias("high")).collect()
    touched = ranges.near(ranges.manifest(spark, table), [(s.low, s.high) for s in spans], gap_ms)
    bits = F.expr(f"filter(sequence(0, {len(alarms) - 1}), i -> ((mask >> i) & 1) = 1)")
    firings = (
        readings.select("vin", "ts", "veh_odo", F.array_position(F.lit(days), F.col("run_on")).cast("int").alias("arrived"), F.explode(bits).alias("pos"))
        .groupBy("vin", "pos", "ts", "arrived")
        .agg(F.min("veh_odo").alias("start_mileage"))
        .select(
            "vin",
            alarm_name(alarms, F.col("pos")).alias("alarm"),
            F.col("ts").alias("start_ms"),
            F.col("ts").alias("end_ms"),
            "start_mileage",
            F.lit(None).cast("date").alias("changed_on"),
            "arrived",
        )
    )
    known = ranges.read(spark, table, touched, EPISODE).withColumn("arrived", F.lit(0))
    merged = _merged_by_day(known.unionByName(firings), days, gap_ms, bucket_ms)
    ranges.replace(merged, table, run, touched, F.floor(F.col("start_ms") / DAY_MS), "start_ms", "end_ms")
    return True


def episode_table(spark: SparkSession, folder: str) -> DataFrame | None:
    """The table's episodes after the last finished day, each with the day that
    gave it its present form."""
    table = os.path.join(folder, "episodes")
    if not ranges.finished(spark, table):
        return None
    episodes = ranges.read(spark, table, ranges.manifest(spark, table), EPISODE)
    duration = (F.col("end_ms") - F.col("start_ms")).alias("duration_ms")
    return episodes.select("vin", "alarm", "start_ms", "end_ms", "start_mileage", duration, "changed_on")


def rejected_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines of all finished days."""
    runs = ranges.finished(spark, os.path.join(folder, "episodes"))
    return spark.read.parquet(*[path for run, path in versions.parts(spark, os.path.join(folder, "quarantine")).items() if run in runs])
