"""Data-quality reports over landed lines and decoded readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episodic.functions.fields import epoch_ms, valid_time

LOWER = "abcdefghijklmnopqrstuvwxyz"
UPPER = LOWER.upper()
#: Keys that the copies of one text are spread over.
SALTS = 16


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Redelivered lines: each line whose exact text was received before.

    Texts are compared by their SHA-256, so no text is shuffled.  The original
    of each is found with a grouped ``min`` (partially aggregated before the
    shuffle).  One text, such as the blank line, may have very many copies: its
    lines are spread over ``SALTS`` keys, and its original is repeated for each.
    """
    keyed = lines.select("line_id", "received_at", F.sha2("value", 256).alias("digest"))
    first = keyed.where("digest is not null").groupBy("digest").agg(
        F.min(F.struct("received_at", "line_id")).alias("first"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") > 1)
    first = first.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return (
        keyed.withColumn("salt", F.pmod(F.hash("line_id"), F.lit(SALTS)))
        .join(first, ["digest", "salt"])
        .where(F.col("line_id") != F.col("first.line_id"))
        .select("line_id", F.col("first.line_id").alias("first_line_id"), "copies")
    )


def reject_reason_counts(parsed: DataFrame) -> DataFrame:
    """Lines per gateway and reject reason (accepted lines under null)."""
    return parsed.groupBy("gateway", "reject_reason").agg(F.count(F.lit(1)).alias("lines"))


def arrival_delay_by_gateway(accepted: DataFrame, late_ms: int) -> DataFrame:
    """Per gateway: accepted lines, those arriving more than ``late_ms`` after
    their event time, and the greatest delay."""
    ntz = dict(accepted.dtypes).get("received_at") == "timestamp_ntz"
    delay = epoch_ms(F.col("received_at"), wall_clock=ntz) - F.col("ts")
    return accepted.groupBy("gateway").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(delay > F.lit(late_ms), 1)).alias("late_lines"),
        F.max(delay).alias("max_delay_ms"),
    )


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Readings without exact repeats (all columns compared, nulls equal).

    A task holds its distinct rows in memory, and a small part of a compressed file
    may have very many.  So rows are first dealt out by their position."""
    dealt = readings.withColumn("_row", F.monotonically_increasing_id()).repartition("_row").drop("_row")
    return dealt.dropDuplicates()


def flag_coverage(readings: DataFrame, alarms: Sequence[str]) -> DataFrame:
    """Per catalog alarm: rows reporting the flag, rows firing, rows with a
    value other than 0 or 1.  One pass over the table, then one row per alarm."""
    aggs = []
    for a in alarms:
        c = F.col(a) if a in readings.columns else F.lit(None).cast("int")
        aggs += [
            F.count(c).alias(f"r_{a}"),
            F.count(F.when(c == 1, 1)).alias(f"f_{a}"),
            F.count(F.when(~c.isin(0, 1), 1)).alias(f"i_{a}"),
        ]
    wide = readings.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("alarm"),
                F.lit(i + 1).alias("position"),
                F.col(f"r_{a}").alias("reported"),
                F.col(f"f_{a}").alias("firing"),
                F.col(f"i_{a}").alias("invalid"),
            )
            for i, a in enumerate(alarms)
        ]
    )
    return wide.select(F.inline(rows))


def canonical_vin(vin):
    """Trimmed of white space at both ends, ASCII letters upper-cased."""
    return F.translate(F.regexp_replace(vin, r"^\s+|\s+$", ""), LOWER, UPPER)


def vin_variants(readings: DataFrame) -> DataFrame:
    """Vehicle keys spelled several ways (case, surrounding white space)."""
    per_raw = (
        readings.where(F.col("vin").isNotNull())
        .groupBy("vin")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("canonical", canonical_vin(F.col("vin")))
    )
    return (
        per_raw.groupBy("canonical")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("rows").alias("rows"))
        .where(F.col("variants") >= 2)
    )


def heavy_hitter_vins(readings: DataFrame, alarms: Sequence[str], share: float = 0.01) -> DataFrame:
    """Vehicle keys carrying at least ``share`` of all alarm firings.

    Counts per vin are exact (partial aggregation before the shuffle keeps a
    hot key cheap); the total is a scalar subquery over those counts.
    """
    n = sum(F.when(F.col(a) == 1, 1).otherwise(0) for a in alarms if a in readings.columns)
    per_vin = (
        readings.where(F.col("vin").isNotNull() & valid_time(F.col("ts")))
        .groupBy("vin")
        .agg(F.sum(n).alias("firings_est"))
        .where(F.col("firings_est") > 0)
    )
    total = per_vin.agg(F.sum("firings_est")).scalar()
    return per_vin.where(F.col("firings_est") >= total * F.lit(share))
