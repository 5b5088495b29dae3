"""Named jobs over a folder of landed tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``telemetry_lines``, ``readings``, ``diag_reports`` and ``alarm_catalog`` as
Parquet, and returns the job's result as a DataFrame.  Jobs that also write
tables (ingest, cleaning, exports, upserts) write under a fresh folder of the
session's shared ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from episodic.functions.catalog import (
    IDLE_MS,
    LEGACY_ALARMS,
    MAX_TS_EXCLUSIVE,
    PRODUCTION_GAP_MS,
    catalog_names,
)
from episodic.operators import context, devices, diag, parse, quality, recurrence, reports
from episodic.operators import updates as U
from episodic.operators.timeline import Timeline, span_table
from episodic.plans import jobs
from episodic.sources.tables import fresh_folder, read_table, table_path, write_table

# --- inputs -----------------------------------------------------------------


def _alarms(spark: SparkSession, tables_dir: str) -> tuple[str, ...]:
    return catalog_names(spark, table_path(tables_dir, "alarm_catalog"))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "telemetry_lines")


def _parsed(spark: SparkSession, tables_dir: str, keep=("line_id",), alarms=None) -> DataFrame:
    alarms = alarms or _alarms(spark, tables_dir)
    return parse.parse_telemetry(_lines(spark, tables_dir), alarms, keep=keep)


def _timeline(spark: SparkSession, tables_dir: str, gap_ms: int | None = None, alarms=None) -> Timeline:
    alarms = alarms or _alarms(spark, tables_dir)
    kw = {"gap_ms": gap_ms} if gap_ms else {}
    return jobs.lines_timeline(_lines(spark, tables_dir), alarms, **kw)


def _readings_timeline(spark: SparkSession, tables_dir: str) -> Timeline:
    return jobs.readings_timeline(read_table(spark, tables_dir, "readings"), _alarms(spark, tables_dir))


def _episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.episode_table(_timeline(spark, tables_dir))


def _firings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unpivot_alarms(spark, tables_dir)


def _updates(spark: SparkSession, tables_dir: str, policy: str = "any_alarm", keep_pos: bool = False) -> DataFrame:
    return U.update_log(_timeline(spark, tables_dir), policy, keep_pos=keep_pos)


def _written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as the table it was written to, in a new folder."""
    path = fresh_folder(df.sparkSession, purpose)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


# --- parsing and validation ------------------------------------------------


def parse_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line as a typed reading with a reject reason."""
    return _parsed(spark, tables_dir)


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the quarantine, lines that cannot become keyed, time-valid
    readings, and returns it."""
    return _written(jobs.rejected_lines(_lines(spark, tables_dir), _alarms(spark, tables_dir)), "quarantine")


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per gateway and reject reason, accepted lines included."""
    return quality.reject_reason_counts(_parsed(spark, tables_dir, keep=("gateway",)))


def filter_keyed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.filter_keyed_readings(_parsed(spark, tables_dir))


def filter_valid_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.filter_valid_time(_parsed(spark, tables_dir))


def extract_alarms(spark: SparkSession, tables_dir: str, alarms=None) -> DataFrame:
    alarms = alarms or _alarms(spark, tables_dir)
    return parse.extract_alarms(_parsed(spark, tables_dir, alarms=alarms), alarms)


def filter_alarm_readings(spark: SparkSession, tables_dir: str, alarms=None) -> DataFrame:
    return parse.filter_alarm_readings(extract_alarms(spark, tables_dir, alarms))


def unpivot_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.unpivot_alarms(filter_alarm_readings(spark, tables_dir))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivered lines and the original each one repeats."""
    return quality.duplicate_lines(_lines(spark, tables_dir))


def arrival_delay_by_gateway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late accepted readings arrive, per gateway."""
    acc = parse.accepted(_parsed(spark, tables_dir, keep=("gateway", "received_at")))
    return quality.arrival_delay_by_gateway(acc, IDLE_MS)


def telemetry_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch ingest: writes typed readings and the quarantine, returns the typed
    readings with the three legacy flags."""
    readings, _ = jobs.telemetry_ingest(_lines(spark, tables_dir), fresh_folder(spark, "telemetry-ingest"), _alarms(spark, tables_dir))
    return readings.select("line_id", "gateway", "received_at", "vin", "ts", "veh_odo", *LEGACY_ALARMS)


def placeholder_vin_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings under placeholder VINs, split into probable devices by odometer."""
    return devices.split_placeholders(parse.accepted(_parsed(spark, tables_dir)))


# --- decoded readings table ---------------------------------------------------


def distinct_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.distinct_readings(spark.read.parquet(table_path(tables_dir, "readings")))


def flag_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.flag_coverage(read_table(spark, tables_dir, "readings"), _alarms(spark, tables_dir))


def vin_variants_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.vin_variants(read_table(spark, tables_dir, "readings"))


def heavy_hitter_vins_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.heavy_hitter_vins(read_table(spark, tables_dir, "readings"), _alarms(spark, tables_dir))


def vehicle_alarm_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes per vehicle and alarm from the decoded readings table."""
    return U.episode_table(_readings_timeline(spark, tables_dir))


def alarm_updates_from_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the update log of the decoded readings table, all catalog flags,
    and returns it."""
    return _written(U.update_log(_readings_timeline(spark, tables_dir)).select(*U.UPDATE_COLUMNS), "updates")


# --- episodes and spans -------------------------------------------------------


def sessionize_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _episodes(spark, tables_dir)


def episode_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _episodes(spark, tables_dir).select("vin", "alarm", "start_ms", "duration_ms")


def episodes_production_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.episode_table(_timeline(spark, tables_dir, gap_ms=PRODUCTION_GAP_MS))


def vehicle_alarm_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return span_table(_timeline(spark, tables_dir))


def open_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.opened(_timeline(spark, tables_dir))


def close_on_recurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.closed_on_recurrence(_timeline(spark, tables_dir))


def close_on_any_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.closed_on_any_alarm(_timeline(spark, tables_dir))


def time_out_idle_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.timed_out(_timeline(spark, tables_dir))


def open_episodes_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.open_as_of(_timeline(spark, tables_dir))


# --- update logs ----------------------------------------------------------------


def alarm_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job: raw lines in, update log (close on any alarm) and
    quarantine written, the log returned."""
    out = fresh_folder(spark, "alarm-updates")
    return jobs.run_alarm_updates(
        _lines(spark, tables_dir), os.path.join(out, "updates"), os.path.join(out, "quarantine"), _alarms(spark, tables_dir)
    )


def alarm_updates_own(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _updates(spark, tables_dir, "own")


def alarm_updates_repeat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _updates(spark, tables_dir, "repeat")


def alarm_updates_drain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every span flushed: as-of later than any plausible event time."""
    return U.update_log(_timeline(spark, tables_dir), "any_alarm", as_of_ms=MAX_TS_EXCLUSIVE + IDLE_MS)


def alarm_updates_three_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.update_log(_timeline(spark, tables_dir, alarms=LEGACY_ALARMS))


def group_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.group_updates(_updates(spark, tables_dir, keep_pos=True))


def reference_update_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy printed output: bundles under the repeating close rule."""
    return U.group_updates(_updates(spark, tables_dir, "repeat", keep_pos=True))


def flatten_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.flatten_updates(reference_update_bundles(spark, tables_dir))


def closed_episode_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.closed_episode_report(_updates(spark, tables_dir))


def update_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.update_counts_by_day(_updates(spark, tables_dir))


def export_updates_string_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the update log as JSON lines of strings, returns the rows."""
    out = _written(reports.updates_as_string_json(_updates(spark, tables_dir)), "updates-json-rows")
    out.select("json").write.text(fresh_folder(spark, "updates-json"))
    return out


def episode_status_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the update log into an episode status table, first the openings,
    then how episodes ended, and returns the table."""
    tl = _timeline(spark, tables_dir)
    episodes, log = U.episode_table(tl), U.update_log(tl)
    table = fresh_folder(spark, "episode-status")
    reports.upsert_status(table, reports.episode_status(episodes, log.where("status = 1")))
    return reports.upsert_status(table, reports.episode_status(episodes, log.where("status <> 1")))


def episode_gap_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quiet times between episodes of one vehicle and alarm, to tune the gap."""
    return recurrence.quiet_time_histogram(_timeline(spark, tables_dir))


def alarm_recurrence_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How soon each alarm returns on the same vehicle, to spot flapping alarms."""
    return recurrence.recurrence_report(_timeline(spark, tables_dir))


def episode_diagnostic_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each episode with its vehicle's latest diagnostic report from before it."""
    return context.diagnostic_context(_episodes(spark, tables_dir), diag.clean(_diag(spark, tables_dir)))


# --- fleet reports ----------------------------------------------------------------


def vehicle_alarm_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.vehicle_alarm_summary(_episodes(spark, tables_dir))


def alarm_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.alarm_daily_summary(_episodes(spark, tables_dir))


def top_vehicles_by_alarm_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_vehicles_by_alarm_time(vehicle_alarm_summary(spark, tables_dir))


def longest_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.longest_episodes(_episodes(spark, tables_dir))


def episode_duration_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duration_quantiles(_episodes(spark, tables_dir))


def vehicles_per_alarm_day_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.vehicles_per_alarm_day(_firings(spark, tables_dir))


def alarm_hourly_firings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.alarm_hourly_firings(_firings(spark, tables_dir))


def overlapping_alarm_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.overlapping_episodes(_episodes(spark, tables_dir), _alarms(spark, tables_dir))


def alarm_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which alarms fire together on one reading, and on how many vehicles."""
    alarms = _alarms(spark, tables_dir)
    return reports.alarm_cooccurrence(filter_alarm_readings(spark, tables_dir, alarms), alarms)


# --- diagnostic reports -------------------------------------------------------------


def _diag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "diag_reports")


def normalize_numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    numeric = diag.DIAG_SCHEMA.fields[1:]
    cleaned = diag.clean(_diag(spark, tables_dir), T.StructType(numeric))
    return cleaned.select("report_id", "vin", *[f.name for f in numeric])


def normalize_timestamp_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = diag.clean(_diag(spark, tables_dir), T.StructType(diag.DIAG_SCHEMA.fields[:1]))
    return cleaned.select("report_id", "reported_at")


def diag_report_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the typed report table and returns it."""
    cols = ["report_id", "vin", *[f.name for f in diag.DIAG_SCHEMA.fields]]
    cleaned = diag.clean(_diag(spark, tables_dir)).select(*cols)
    return _written(cleaned, "diag-clean")


def export_string_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the cleaned reports as JSON lines of strings, returns the rows."""
    cols = ["report_id", "vin", *[f.name for f in diag.DIAG_SCHEMA.fields]]
    cleaned = diag.clean(_diag(spark, tables_dir)).select(*cols)
    zone = spark.conf.get("spark.sql.session.timeZone")
    out = _written(diag.to_string_json(cleaned, zone), "diag-json-rows")
    out.select("json").write.text(fresh_folder(spark, "diag-json"))
    return out


def coercion_fallback_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.fallback_counts(_diag(spark, tables_dir))

