"""Fleet reports over episodes, firings and update logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from episodic.functions.coerce import number_text_out
from episodic.sources import versions

QUANTILE_ACCURACY = 10_000

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def utc_day(ms: Column) -> Column:
    """The UTC calendar day of an epoch-ms time, whatever the session zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))


def utc_hour(ms: Column) -> Column:
    """The instant an epoch-ms time truncates to on the whole UTC hour."""
    return F.timestamp_millis(F.floor(ms / F.lit(HOUR_MS)) * F.lit(HOUR_MS))


def vehicle_alarm_summary(episodes: DataFrame) -> DataFrame:
    """Per vin and alarm: episode count, total and longest duration, first
    start and last end."""
    return episodes.groupBy("vin", "alarm").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.sum("duration_ms").alias("total_duration_ms"),
        F.max("duration_ms").alias("max_duration_ms"),
        F.min("start_ms").alias("first_start_ms"),
        F.max("end_ms").alias("last_end_ms"),
    )


def alarm_daily_summary(episodes: DataFrame) -> DataFrame:
    """Per alarm and UTC day of episode start: episodes, distinct vehicles and
    total episode time."""
    return episodes.groupBy("alarm", utc_day(F.col("start_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("episodes"),
        F.countDistinct("vin").alias("vehicles"),
        F.sum("duration_ms").alias("total_duration_ms"),
    )


def top_vehicles_by_alarm_time(summary: DataFrame, k: int = 10) -> DataFrame:
    """For each alarm the ``k`` vins with the most time in it.

    A ``row_number`` filter per alarm, which Spark evaluates as a partial
    per-partition limit before the shuffle, so each alarm's task sees at most
    ``k`` rows per input partition.
    """
    w = Window.partitionBy("alarm").orderBy(
        F.desc("total_duration_ms"), F.desc("episodes"), F.col("vin").cast("binary")
    )
    return (
        summary.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("alarm", F.col("rank").cast("int"), "vin", "total_duration_ms", "episodes")
    )


def longest_episodes(episodes: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` longest episodes across the fleet, ranked (a top-k: partial
    per-partition sort, then a merge of at most ``k`` rows per partition)."""
    order = [F.desc("duration_ms"), F.col("vin").cast("binary"), F.col("alarm").cast("binary"), F.col("start_ms")]
    top = episodes.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "vin",
        "alarm",
        "start_ms",
        "end_ms",
        "duration_ms",
        "start_mileage",
    )


def duration_quantiles(episodes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of episode duration per alarm, from a
    mergeable one-pass sketch; the values are actual durations."""
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    return (
        episodes.groupBy("alarm")
        .agg(F.count(F.lit(1)).alias("episodes"), q.alias("q"))
        .select(
            "alarm",
            "episodes",
            F.col("q")[0].alias("p50_ms"),
            F.col("q")[1].alias("p90_ms"),
            F.col("q")[2].alias("p99_ms"),
        )
    )


def vehicles_per_alarm_day(firings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct vehicles per alarm and UTC day of firing (HyperLogLog++)."""
    return firings.groupBy("alarm", utc_day(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("vin", rsd).cast("double").alias("vehicles_est")
    )


def alarm_hourly_firings(firings: DataFrame) -> DataFrame:
    """Per alarm and UTC hour of event time: firings and distinct vehicles."""
    hour = utc_hour(F.col("ts"))
    return firings.groupBy("alarm", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("firings"), F.countDistinct("vin").alias("vehicles")
    )


def overlapping_episodes(episodes: DataFrame, alarms: Sequence[str], bucket_ms: int = 60_000) -> DataFrame:
    """Pairs of episodes of different alarms on one vehicle whose closed time
    ranges share an instant.

    A range self-join on (vin, time bucket): each episode is filed under
    every ``bucket_ms`` bucket it covers, and a pair is kept only in the
    bucket where its overlap starts, so it is reported once.
    """
    pos = F.array_position(F.array(*[F.lit(a) for a in alarms]), F.col("alarm"))
    bw = F.lit(bucket_ms)
    e = episodes.select(
        "vin",
        "alarm",
        pos.alias("pos"),
        "start_ms",
        "end_ms",
        F.explode(F.sequence(F.floor(F.col("start_ms") / bw), F.floor(F.col("end_ms") / bw))).alias("bucket"),
    )
    a = e.alias("a")
    b = e.alias("b")
    j = a.join(
        b,
        (F.col("a.vin") == F.col("b.vin"))
        & (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.pos") < F.col("b.pos"))
        & (F.col("a.start_ms") <= F.col("b.end_ms"))
        & (F.col("b.start_ms") <= F.col("a.end_ms")),
    )
    ov_start = F.greatest(F.col("a.start_ms"), F.col("b.start_ms"))
    j = j.where(F.floor(ov_start / bw) == F.col("a.bucket"))
    return j.select(
        F.col("a.vin").alias("vin"),
        F.col("a.alarm").alias("alarm_a"),
        F.col("a.start_ms").alias("start_a"),
        F.col("b.alarm").alias("alarm_b"),
        F.col("b.start_ms").alias("start_b"),
        (F.least(F.col("a.end_ms"), F.col("b.end_ms")) - ov_start).alias("overlap_ms"),
    )


def update_counts_by_day(updates: DataFrame) -> DataFrame:
    """Per alarm, UTC day of emission and status: number of updates."""
    return updates.groupBy("alarm", utc_day(F.col("emit_ms")).alias("day"), "status").agg(
        F.count(F.lit(1)).alias("updates")
    )


def episode_status(episodes: DataFrame, updates: DataFrame) -> DataFrame:
    """Status of each episode that ``updates`` report on: the terminal status if
    they have one, else 1, and the time of the latest update."""
    key = ["vin", "alarm", "start_ms"]
    latest = updates.groupBy(*key).agg(
        F.max_by("status", F.struct("emit_ms", F.col("status") != 1)).alias("status"),
        F.max("emit_ms").alias("updated_ms"),
    )
    return episodes.join(latest, key).select(
        *key,
        "end_ms",
        "start_mileage",
        "status",
        "updated_ms",
    )


def merge_status(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` rows into an episode status ``table`` by key: the row
    with the latest ``updated_ms`` (a terminal status on ties) wins, and the
    last firing seen is kept.  Merging the same rows again changes nothing."""
    key = ["vin", "alarm", "start_ms"]
    both = table.unionByName(batch)
    return both.groupBy(*key).agg(
        F.max("end_ms").alias("end_ms"),
        F.max("start_mileage").alias("start_mileage"),
        F.max_by("status", F.struct("updated_ms", F.col("status") != 1)).alias("status"),
        F.max("updated_ms").alias("updated_ms"),
    )


def upsert_status(table: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the episode status table kept in the folder ``table``
    and return its new content.  Repeating a batch changes nothing."""
    known = versions.newest(batch.sparkSession, table)
    versions.write_next(merge_status(batch if known is None else known, batch), table)
    return versions.newest(batch.sparkSession, table)


def updates_as_string_json(updates: DataFrame) -> DataFrame:
    """The update log with ``json``: every value as a JSON string, a null
    mileage left out."""
    obj = F.struct(
        F.col("vin").alias("vin"),
        F.col("alarm").alias("alarm"),
        F.col("start_ms").cast("string").alias("start_ms"),
        F.col("end_ms").cast("string").alias("end_ms"),
        F.col("status").cast("string").alias("status"),
        F.col("event_type").cast("string").alias("event_type"),
        number_text_out(F.col("start_mileage"), T.DoubleType()).alias("start_mileage"),
        F.col("emit_ms").cast("string").alias("emit_ms"),
    )
    return updates.select("vin", "alarm", "start_ms", "status", F.to_json(obj).alias("json"))



def alarm_cooccurrence(alarm_readings: DataFrame, alarms: Sequence[str]) -> DataFrame:
    """Pairs of catalog alarms that fire on the same reading: readings with
    both, and distinct vehicles.  Each reading yields at most one row per
    pair of its own firing alarms (bounded by the catalog size), and the
    counts are partially aggregated before the shuffle."""
    pos = F.array(*[F.lit(a) for a in alarms])
    fired = F.filter(pos, lambda a: F.element_at(F.col("alarms"), a).isNotNull())
    pairs = alarm_readings.select("vin", fired.alias("fired")).select(
        "vin",
        F.explode(
            F.flatten(
                F.transform(
                    F.col("fired"),
                    lambda a, i: F.transform(F.slice(F.col("fired"), i + 2, F.size("fired")), lambda b: F.struct(a.alias("alarm_a"), b.alias("alarm_b"))),
                )
            )
        ).alias("p"),
    )
    return pairs.groupBy(F.col("p.alarm_a").alias("alarm_a"), F.col("p.alarm_b").alias("alarm_b")).agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("vin").alias("vehicles")
    )
