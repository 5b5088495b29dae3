"""How soon alarms return: quiet times between episodes of one vehicle and alarm.

A quiet time runs from the last firing of an episode to the start of the next
one of the same vehicle and alarm.  The timeline already knows every episode's
successor, so nothing is sorted again to find it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episodic.operators.timeline import Timeline, alarm_name

#: Width of the slots in which a median is looked for first.
SLOT_MS = 60_000


def _quiet(tl: Timeline) -> DataFrame:
    """``vin, pos, start_ms, quiet_ms``; the last episode's quiet time is null."""
    return tl.episodes.select("vin", "pos", "start_ms", (F.col("next_start") - F.col("end_ms")).alias("quiet_ms"))


def quiet_time_histogram(tl: Timeline) -> DataFrame:
    """Quiet times per alarm in steps of ``gap_ms``, each step including its upper
    end; one open step holds all beyond ``idle_ms``.  ``gaps_up_to`` tells how
    many episodes fewer the alarm would have with ``to_ms`` as its gap."""
    step, last = F.lit(tl.gap_ms), F.lit(tl.idle_ms).cast("bigint")
    start = F.floor((F.col("quiet_ms") - 1) / step).cast("bigint") * step
    counted = (
        _quiet(tl)
        .where(F.col("quiet_ms").isNotNull())
        .groupBy("pos", F.least(start, last).alias("from_ms"))
        .agg(F.count("*").alias("gaps"))
    )
    lower = Window.partitionBy("pos").orderBy("from_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.select(
        alarm_name(tl.alarms, F.col("pos")).alias("alarm"),
        "from_ms",
        F.when(F.col("from_ms") < last, F.least(F.col("from_ms") + step, last)).alias("to_ms"),
        "gaps",
        F.sum("gaps").over(lower).alias("gaps_up_to"),
    )


def _medians(quiet: DataFrame) -> DataFrame:
    """Exact lower median of ``quiet_ms`` per ``pos``.  Counts by slot tell which
    slot holds it; only that slot's values are then ranked."""
    values = quiet.groupBy("pos", "quiet_ms").agg(F.count("*").alias("n"))
    slot = F.floor(F.col("quiet_ms") / SLOT_MS).alias("slot")
    ordered = Window.partitionBy("pos").orderBy("slot")
    holding = (
        values.groupBy("pos", slot)
        .agg(F.sum("n").alias("n"))
        .select(
            "pos",
            "slot",
            (F.sum("n").over(ordered) - F.col("n")).alias("below"),
            F.sum("n").over(ordered).alias("reached"),
            F.ceil(F.sum("n").over(Window.partitionBy("pos")) / 2).alias("middle"),
        )
        .where("below < middle and middle <= reached")
    )
    ranked = Window.partitionBy("pos").orderBy("quiet_ms")
    return (
        values.withColumn("slot", slot)
        .join(holding, ["pos", "slot"])
        .withColumn("reached", F.col("below") + F.sum("n").over(ranked))
        .where("middle <= reached")
        .groupBy("pos")
        .agg(F.min("quiet_ms").alias("median_ms"))
    )


def recurrence_report(tl: Timeline) -> DataFrame:
    """Per alarm: episodes, how many recur on their vehicle and how soon, and the
    longest run of episodes that each return within ``idle_ms``."""
    quiet = _quiet(tl)
    soon = F.coalesce(F.col("quiet_ms") <= tl.idle_ms, F.lit(False))
    # Episodes of one key are more than gap_ms apart, so time bounds this window.
    order = Window.partitionBy("vin", "pos").orderBy("start_ms")
    runs = (
        quiet.withColumn("soon", soon)
        .withColumn("begins", (~F.coalesce(F.lag("soon").over(order), F.lit(False))).cast("long"))
        .withColumn("run", F.sum("begins").over(order))
        .groupBy("vin", "pos", "run")
        .agg(
            F.count("*").alias("episodes"),
            F.count("quiet_ms").alias("recurrences"),
            F.sum(F.col("soon").cast("long")).alias("quick"),
        )
    )
    totals = runs.groupBy("pos").agg(
        F.sum("episodes").alias("episodes"),
        F.sum("recurrences").alias("recurrences"),
        F.sum("quick").alias("quick"),
        F.max("episodes").alias("longest_run"),
    )
    return totals.join(_medians(quiet.where(F.col("quiet_ms").isNotNull())), "pos", "left").select(
        alarm_name(tl.alarms, F.col("pos")).alias("alarm"),
        "episodes",
        "recurrences",
        "median_ms",
        "quick",
        (F.col("quick") / F.col("episodes")).alias("quick_share"),
        "longest_run",
    )
