"""End-to-end batch jobs: lines in, readings, quarantine and update logs out."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.functions.catalog import ALARMS, BUCKET_MS, GAP_MS, IDLE_MS, LEGACY_ALARMS
from episodic.operators import parse, steps
from episodic.operators.timeline import Timeline, build_timeline, keep
from episodic.operators.updates import UPDATE_COLUMNS, update_log
from episodic.sources.tables import write_table
from episodic.sources.versions import list_folders, newest, parts, write_next


def lines_timeline(
    lines: DataFrame,
    alarms: Sequence[str] = ALARMS,
    gap_ms: int = GAP_MS,
    idle_ms: int = IDLE_MS,
    bucket_ms: int = BUCKET_MS,
) -> Timeline:
    """Timeline of the alarm readings among raw JSON ``lines``."""
    parsed = parse.accepted(parse.parse_telemetry(lines, alarms, keep=()))
    return build_timeline(parse.alarm_readings_masked(parsed, alarms), alarms, gap_ms, idle_ms, bucket_ms)


def readings_timeline(
    readings: DataFrame,
    alarms: Sequence[str] = ALARMS,
    gap_ms: int = GAP_MS,
    idle_ms: int = IDLE_MS,
    bucket_ms: int = BUCKET_MS,
) -> Timeline:
    """Timeline of a decoded readings table (one flag column per alarm)."""
    present = [a for a in alarms if a in readings.columns]
    missing = [F.lit(None).cast("int").alias(a) for a in alarms if a not in readings.columns]
    readings = readings.select("vin", "ts", "veh_odo", *present, *missing)
    return build_timeline(parse.alarm_readings_masked(readings, alarms), alarms, gap_ms, idle_ms, bucket_ms)


def alarm_updates(
    lines: DataFrame,
    alarms: Sequence[str] = ALARMS,
    policy: str = "any_alarm",
    gap_ms: int = GAP_MS,
    idle_ms: int = IDLE_MS,
    as_of_ms: int | None = None,
    bucket_ms: int = BUCKET_MS,
) -> DataFrame:
    """The whole job on a bounded set of lines: JSON in, update log out."""
    tl = lines_timeline(lines, alarms, gap_ms, idle_ms, bucket_ms)
    return update_log(tl, policy, as_of_ms).select(*UPDATE_COLUMNS)


def line_columns(lines: DataFrame) -> tuple[str, ...]:
    """The columns of a landed line that ``lines`` has; bare text has only its value."""
    return tuple(c for c in ("line_id", "gateway", "received_at", "value") if c in lines.columns)


def parsed_once(lines: DataFrame, alarms: Sequence[str] = ALARMS, also: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Alarm readings ``(vin, ts, veh_odo, mask)`` and rejected lines with their
    reason, from a single pass over ``lines``.  Both have the columns ``also`` too."""
    columns = line_columns(lines)
    rejected = F.col("reject_reason").isNotNull()
    parsed = parse.parse_telemetry(lines, alarms, keep=(*columns, *also)).withColumn("mask", parse.alarm_mask(alarms))
    text = [F.when(rejected, F.col(c)).alias(c) for c in columns]
    both = keep(parsed.where(rejected | (F.col("mask") != 0)).select(*text, *also, "reject_reason", "vin", "ts", "veh_odo", "mask"))
    return both.where(~rejected).select("vin", "ts", "veh_odo", "mask", *also), both.where(rejected).select(*columns, "reject_reason", *also)


def as_of_each_day(rows: DataFrame, group: Sequence[str], never: int) -> DataFrame:
    """Each ``group`` of rows as it was after every day on which some of it ``arrived``.
    Each state counts as a vehicle of its own: ``vin`` becomes a struct of it and the days
    ``since`` which and ``until`` which, or ``never``, the state holds."""
    days = rows.groupBy(*group).agg(F.array_sort(F.collect_set("arrived")).alias("days")).select(*group, "days", F.posexplode("days").alias("at", "since"))
    days = days.select(*group, "since", F.coalesce(F.get("days", F.col("at") + 1), F.lit(never)).alias("until"))
    return keep(rows.join(days, list(group)).where("arrived <= since").withColumn("vin", F.struct("vin", "since", "until")))


def run_alarm_updates(
    lines: DataFrame,
    updates_path: str,
    quarantine_path: str,
    alarms: Sequence[str] = ALARMS,
    policy: str = "any_alarm",
    gap_ms: int = GAP_MS,
    idle_ms: int = IDLE_MS,
    as_of_ms: int | None = None,
) -> DataFrame:
    """The whole job: write the update log table, which is returned, and the
    quarantine of rejected lines.  Both folders must be new."""
    readings, rejected = parsed_once(lines, alarms)
    write_table(rejected, quarantine_path)
    tl = build_timeline(readings, alarms, gap_ms, idle_ms)
    write_table(update_log(tl, policy, as_of_ms).select(*UPDATE_COLUMNS), updates_path)
    return lines.sparkSession.read.parquet(updates_path)


def land_by_day(lines: DataFrame, folder: str, alarms: Sequence[str] = ALARMS) -> list[str]:
    """Parse ``lines`` once into the new ``folder``: the quarantine, and alarm readings
    by UTC day of event time.  Returns the days in order."""
    readings, rejected = parsed_once(lines, alarms)
    write_table(rejected, os.path.join(folder, "quarantine"))
    # A busy day fills several tasks, and a task writes few days.
    dated = readings.withColumn("day", F.date_format(F.timestamp_millis("ts"), "yyyyMMdd")).repartitionByRange("day", "ts")
    dated.write.partitionBy("day").parquet(os.path.join(folder, "readings"))
    return sorted((name[4:] for name in list_folders(lines.sparkSession, os.path.join(folder, "readings")) if name[4:].isdigit()), key=int)


def add_day(spark: SparkSession, folder: str, day: str, alarms: Sequence[str] = ALARMS, gap_ms: int = GAP_MS, idle_ms: int = IDLE_MS) -> bool:
    """Append one day's updates to the log in ``folder``.  A finished day is skipped;
    returns whether there was anything to do."""
    step = steps.step_name(int(day))
    if step in parts(spark, os.path.join(folder, "open")):
        return False
    readings = spark.read.schema(steps.READING).parquet(os.path.join(folder, "readings", f"day={day}"))
    return steps.add_step(readings, folder, step, readings.agg(F.max("ts")).first()[0], alarms=alarms, gap_ms=gap_ms, idle_ms=idle_ms)


def rejected_lines(lines: DataFrame, alarms: Sequence[str] = ALARMS) -> DataFrame:
    """Lines that cannot become a keyed, time-valid reading, unchanged, with
    the reason."""
    columns = line_columns(lines)
    p = parse.parse_telemetry(lines, alarms, keep=columns)
    return p.where(F.col("reject_reason").isNotNull()).select(*columns, "reject_reason")


def typed_readings(lines: DataFrame, alarms: Sequence[str] = ALARMS, flags: Sequence[str] = LEGACY_ALARMS) -> DataFrame:
    """Accepted lines as typed readings, with their arrival columns."""
    columns = ("line_id", "gateway", "received_at")
    p = parse.parse_telemetry(lines, alarms, keep=columns)
    return parse.accepted(p).select(*columns, "vin", "ts", "veh_odo", *flags)


def telemetry_ingest(lines: DataFrame, folder: str, alarms: Sequence[str] = ALARMS) -> tuple[DataFrame, DataFrame]:
    """Batch ingest in one pass: every line lands in exactly one of two tables, typed
    readings (all catalog flags) and the quarantine.  Both become the next version of
    the table in ``folder``, so a rerun replaces what the run before wrote, and a
    failed run changes nothing.  Returns both."""
    rejected = F.col("reject_reason").isNotNull()
    p = parse.parse_telemetry(lines, alarms, keep=line_columns(lines))
    p = p.withColumn("value", F.when(rejected, F.col("value"))).withColumn("rejected", rejected)
    write_next(p, folder, by=["rejected"])
    landed = newest(lines.sparkSession, folder, p.schema)
    readings = landed.where(~F.col("rejected")).drop("value", "reject_reason", "rejected")
    return readings, landed.where("rejected").select(*line_columns(lines), "reject_reason")
