"""Alarm timelines: spans and episodes from alarm readings, skew-safe.

Input is one row per alarm reading, ``(vin, ts, veh_odo, mask)``, ``mask``
being the bitmask of firing catalog alarms.  Everything downstream (episodes,
spans, the three close policies, time-outs) is derived here from one shuffle
of the readings on ``(vin, event-time bucket)`` plus small summary shuffles:

1. Copies are pre-aggregated first (``groupBy`` with map-side partial
   aggregation and its own narrow shuffle), so a flood of redelivered lines
   becomes one row per map task before anything is keyed by vehicle.
2. Rows are shuffled on ``(vin, bucket)``, ``bucket = ts div bucket_ms``: a
   vehicle that carries a large share of all rows (a placeholder VIN) is cut
   into many tasks by event time.
3. Gap sessions (spans per vehicle, episodes per vehicle and alarm) are found
   inside each bucket with window functions, then stitched across bucket
   edges with a small per-key window over one summary row per bucket, whose
   size is bounded by the covered time range, not by the data volume.
4. The "first alarm reading more than ``gap_ms`` after ``t``" lookup reads a
   copy of the first ``gap_ms`` of the next bucket; answers further away lie in
   another span and are not needed (this is why ``bucket_ms`` must be at least
   ``gap_ms + idle_ms``).
5. The same summary window carries each reading's span start (from the
   left), span end (from the right) and its vehicle's last time back to the
   rows, so episodes need no join with the span table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episodic.functions.catalog import BUCKET_MS, GAP_MS, IDLE_MS
from episodic.sources.tables import fresh_folder

W_UNB = Window.unboundedPreceding
W_CUR = Window.currentRow


def keep(df: DataFrame) -> DataFrame:
    """Write an intermediate that several branches of one plan read to a new
    folder under the shared checkpoint folder and read it back: it is computed
    once a call, from the files there are at that time, and survives a lost
    executor.  (A persisted plan would be matched by a later call over the same
    folder, and hide files that have landed since.)"""
    path = fresh_folder(df.sparkSession, "timeline")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def alarm_name(alarms: Sequence[str], pos: Column) -> Column:
    """Catalog name of a zero-based catalog position."""
    return F.element_at(F.array(*[F.lit(a) for a in alarms]), pos + 1)


def _running_start(ts: Column, gap_ms: int, part: Sequence[str]) -> tuple[Column, Column]:
    """(is_new, start of the current gap session) for rows ordered by ``ts``."""
    w = Window.partitionBy(*part).orderBy(ts)
    prev = F.lag(ts).over(w)
    is_new = prev.isNull() | ((ts - prev) > F.lit(gap_ms))
    start = F.max(F.when(is_new, ts)).over(w.rowsBetween(W_UNB, W_CUR))
    return is_new, start


@dataclass
class Timeline:
    """Spans and episodes of one set of alarm readings.

    ``readings``: one row per vehicle and distinct alarm-reading time, with
    ``cnt`` (lines), ``w`` (sum over those lines of twice the number of
    alarms firing), ``span_start`` and ``span_last`` (its span's first and
    last reading), ``vin_last`` (the vehicle's last reading) and
    ``after_gap`` (the least alarm-reading time more than ``gap_ms`` later,
    or null when it is not in reach).
    ``spans``: one row per span.  ``episodes``: one row per episode, alarm as
    catalog position ``pos``.
    """

    alarms: tuple[str, ...]
    gap_ms: int
    idle_ms: int
    bucket_ms: int
    readings: DataFrame
    spans: DataFrame
    episodes: DataFrame


def build_timeline(
    alarm_readings: DataFrame,
    alarms: Sequence[str],
    gap_ms: int = GAP_MS,
    idle_ms: int = IDLE_MS,
    bucket_ms: int = BUCKET_MS,
) -> Timeline:
    """Spans and episodes of ``(vin, ts, veh_odo, mask)`` alarm readings."""
    if idle_ms < gap_ms:
        raise ValueError("idle_ms must be at least gap_ms")
    if bucket_ms < gap_ms + idle_ms:
        raise ValueError("bucket_ms must be at least gap_ms + idle_ms")
    k = len(alarms)
    ts = F.col("ts")

    # 1. Copies collapse before the shuffle (partial aggregation).
    pre = alarm_readings.groupBy("vin", "ts", "mask").agg(
        F.min("veh_odo").alias("odo"), F.count(F.lit(1)).alias("cnt")
    )
    bucket = F.floor(ts / F.lit(bucket_ms)).cast("bigint")
    # Lookahead copies: a reading in the first gap_ms of its bucket is also
    # filed under the previous bucket, flagged ``la``.
    head = (ts - bucket * F.lit(bucket_ms)) <= F.lit(gap_ms)
    homes = F.when(head, F.array(bucket, bucket - 1)).otherwise(F.array(bucket))
    d = (
        pre.select("*", F.explode(homes).alias("home_or_prev"))
        .select(
            "vin",
            "ts",
            "mask",
            "odo",
            "cnt",
            F.col("home_or_prev").alias("bucket"),
            (F.col("home_or_prev") != bucket).alias("la"),
        )
        # 2. The one shuffle of readings: by vehicle and event-time bucket.
        .repartition("vin", "bucket")
    )

    mask, odo = F.col("mask"), F.col("odo")
    tt = d.groupBy("vin", "bucket", "ts").agg(
        F.max("la").alias("la"),
        F.sum("cnt").alias("cnt"),
        F.sum(F.col("cnt") * F.lit(2) * F.bit_count(mask)).alias("w"),
        F.bit_or(mask).alias("mask"),
        F.array(*[F.min(F.when((mask.bitwiseAND(F.lit(1 << i))) != 0, odo)) for i in range(k)]).alias("odos"),
    )
    # Least reading time more than gap_ms later, inside bucket + lookahead
    # (descending order, so the frame grows and each row costs O(1)).
    desc = Window.partitionBy("vin", "bucket").orderBy(F.desc("ts"))
    # End of the in-bucket span of each row: the latest row, scanning down
    # from it, that has no next reading of its bucket within idle_ms
    # (lookahead rows sort first and count as "no next").
    nxt = F.lag("ts").over(desc)
    is_end = nxt.isNull() | F.lag("la").over(desc) | ((nxt - ts) > F.lit(idle_ms))
    tt = tt.withColumns(
        {"after_local": F.min("ts").over(desc.rangeBetween(W_UNB, -(gap_ms + 1))), "is_end": is_end}
    ).where(~F.col("la"))
    # 3a. Spans inside each bucket: start (ascending scan) and end (descending).
    _, local_start = _running_start(ts, idle_ms, ("vin", "bucket"))
    t = keep(
        tt.withColumns(
            {
                "local_end": F.last(F.when(F.col("is_end"), ts), ignorenulls=True).over(desc.rowsBetween(W_UNB, W_CUR)),
                "local_start": local_start,
            }
        ).drop("is_end", "la")
    )

    # 3b. Stitch spans across bucket edges over one row per (vin, bucket).
    bstart = F.col("bucket") * F.lit(bucket_ms)
    summ = t.groupBy("vin", "bucket").agg(
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        F.max("local_start").alias("last_start"),
        F.min("local_end").alias("first_end"),
        F.min(F.when(ts > bstart + F.lit(gap_ms), ts)).alias("first_after"),
    )
    wb = Window.partitionBy("vin").orderBy("bucket")
    prev_last = F.lag("last").over(wb)
    merge = prev_last.isNotNull() & ((F.col("first") - prev_last) <= F.lit(idle_ms))
    single = F.col("last_start") == F.col("first")
    desc_b = Window.partitionBy("vin").orderBy(F.desc("bucket"))
    summ = (
        summ.withColumn("merge", F.coalesce(merge, F.lit(False)))
        .withColumns(
            {
                "reset": F.when(~(single & F.col("merge")), F.when(single, F.col("first")).otherwise(F.col("last_start"))),
                "next_after": F.when(F.lead("bucket").over(wb) == F.col("bucket") + 1, F.lead("first_after").over(wb)),
                # Span end of the bucket's last session, carried from the
                # right: it ends here unless it merges into the next bucket's
                # first session, which ends there unless that bucket is one
                # session that merges on.
                "next_merge": F.coalesce(F.lead("merge").over(wb), F.lit(False)),
                "next_single": F.lead(single).over(wb),
                "next_first_end": F.lead("first_end").over(wb),
                "vin_last": F.max("last").over(Window.partitionBy("vin")),
            }
        )
        .withColumns(
            {
                "g": F.last("reset", ignorenulls=True).over(wb.rowsBetween(W_UNB, W_CUR)),
                "rreset": F.when(~F.col("next_merge"), F.col("last")).when(
                    ~F.col("next_single"), F.col("next_first_end")
                ),
            }
        )
        .withColumns(
            {
                "carry": F.when(F.col("merge"), F.lag("g").over(wb)).otherwise(F.col("first")),
                "h": F.last("rreset", ignorenulls=True).over(desc_b.rowsBetween(W_UNB, W_CUR)),
            }
        )
        .select("vin", "bucket", "first", "carry", "next_after", "last_start", "first_end", "h", "vin_last")
    )
    labeled = keep(
        t.join(summ, ["vin", "bucket"])
        .withColumns(
            {
                "span_start": F.when(F.col("local_start") == F.col("first"), F.col("carry")).otherwise(
                    F.col("local_start")
                ),
                "after_gap": F.coalesce(F.col("after_local"), F.col("next_after")),
                "span_last": F.when(
                    F.col("local_start") == F.col("first"),
                    F.when(F.col("last_start") == F.col("first"), F.col("h")).otherwise(F.col("first_end")),
                )
                .when(F.col("local_start") == F.col("last_start"), F.col("h"))
                .otherwise(F.col("local_end")),
            }
        )
        .select("vin", "bucket", "ts", "cnt", "w", "mask", "odos", "span_start", "span_last", "vin_last", "after_gap")
    )

    # Spans: partial aggregation leaves about one row per (vin, bucket, span).
    spans = labeled.groupBy("vin", "span_start").agg(
        F.max("ts").alias("last_ms"), F.sum("cnt").alias("readings"), F.max("vin_last").alias("vin_last")
    )
    spans = spans.withColumn("has_later", F.col("last_ms") < F.col("vin_last"))

    # 4. Firings, one per (vin, alarm, ts), and episodes per (vin, alarm).
    fir = labeled.select(
        "vin",
        "bucket",
        "ts",
        "span_start",
        "span_last",
        "vin_last",
        "after_gap",
        "odos",
        F.explode(F.expr(f"filter(sequence(0, {k - 1}), i -> ((mask >> i) & 1) = 1)")).alias("pos"),
    ).withColumn("odo", F.element_at("odos", F.col("pos") + 1)).drop("odos")
    part = ("vin", "pos", "bucket")
    wf = Window.partitionBy(*part).orderBy("ts")
    _, lstart = _running_start(ts, gap_ms, part)
    fir = fir.withColumns(
        {"lstart": lstart, "nxt": F.lead("ts").over(wf), "bfirst": F.min("ts").over(Window.partitionBy(*part))}
    )
    local = fir.groupBy("vin", "pos", "bucket", "lstart").agg(
        F.max("ts").alias("lend"),
        F.max(F.when(ts == F.col("lstart"), F.col("odo"))).alias("odo0"),
        F.max_by("after_gap", "ts").alias("after_gap"),
        F.first("span_start").alias("span_start"),
        F.first("span_last").alias("span_last"),
        F.first("vin_last").alias("vin_last"),
        F.max_by("nxt", "ts").alias("nxt"),
        F.max(F.col("lstart") == F.col("bfirst")).alias("is_first"),
    )
    is_last = F.col("nxt").isNull()
    interior = local.where(~F.col("is_first") & ~is_last).select(
        "vin",
        "pos",
        F.col("lstart").alias("start_ms"),
        F.col("lend").alias("end_ms"),
        F.col("odo0").alias("start_mileage"),
        "span_start",
        "span_last",
        "vin_last",
        "after_gap",
        F.col("nxt").alias("next_start"),
    )
    # Sessions touching a bucket edge: at most two per bucket and key.
    wbd = Window.partitionBy("vin", "pos").orderBy("lstart")
    prev_end = F.lag("lend").over(wbd)
    edge = (
        local.where(F.col("is_first") | is_last)
        .withColumn("new", (prev_end.isNull() | ((F.col("lstart") - prev_end) > F.lit(gap_ms))).cast("int"))
        .withColumn("gid", F.sum("new").over(wbd.rowsBetween(W_UNB, W_CUR)))
        .withColumn("nx", F.coalesce(F.col("nxt"), F.lead("lstart").over(wbd)))
    )
    merged = edge.groupBy("vin", "pos", "gid").agg(
        F.min("lstart").alias("start_ms"),
        F.max("lend").alias("end_ms"),
        F.min_by("odo0", "lstart").alias("start_mileage"),
        F.min_by("span_start", "lstart").alias("span_start"),
        F.max("span_last").alias("span_last"),
        F.max("vin_last").alias("vin_last"),
        F.max_by("after_gap", "lend").alias("after_gap"),
        F.max_by("nx", "lend").alias("next_start"),
    ).drop("gid")
    episodes = keep(interior.unionByName(merged))

    return Timeline(
        alarms=tuple(alarms),
        gap_ms=gap_ms,
        idle_ms=idle_ms,
        bucket_ms=bucket_ms,
        readings=labeled,
        spans=spans,
        episodes=episodes,
    )


def as_of_column(tl: Timeline, as_of_ms: int | None) -> Column:
    """The as-of time: given, or the greatest alarm-reading time (a scalar
    subquery, evaluated by Spark, not collected by this code)."""
    if as_of_ms is not None:
        return F.lit(int(as_of_ms)).cast("bigint")
    return tl.readings.agg(F.max("ts")).scalar()


def span_table(tl: Timeline, as_of_ms: int | None = None) -> DataFrame:
    """One row per span: ``vin, first_ms, last_ms, readings, expires_ms, expired``."""
    as_of = as_of_column(tl, as_of_ms)
    expires = F.col("last_ms") + F.lit(tl.idle_ms)
    return tl.spans.select(
        "vin",
        F.col("span_start").alias("first_ms"),
        "last_ms",
        "readings",
        expires.alias("expires_ms"),
        (F.col("has_later") | (expires < as_of)).alias("expired"),
    )


def episodes_with_spans(tl: Timeline, as_of_ms: int | None = None) -> DataFrame:
    """Episodes with their span's end, expiry and the close candidates.

    ``close_any``: the first alarm reading of the vehicle in the span more than
    ``gap_ms`` after the episode's end.  ``next_own``: the start of the next
    episode of the same alarm in the span.  Span facts travel with the
    readings, so no join is needed here.
    """
    as_of = as_of_column(tl, as_of_ms)
    last = F.col("span_last")

    def in_span(c: Column) -> Column:
        return F.when(c <= last, c)

    return (
        tl.episodes.withColumn("last_ms", last)
        .withColumn("expires_ms", last + F.lit(tl.idle_ms))
        .withColumn("expired", (last < F.col("vin_last")) | (last + F.lit(tl.idle_ms) < as_of))
        .withColumn("close_any", in_span(F.col("after_gap")))
        .withColumn("next_own", in_span(F.col("next_start")))
    )
