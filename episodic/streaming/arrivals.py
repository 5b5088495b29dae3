"""The update log as a stream that waits for late uploads.

Lines land in order of arrival, but their event times lie up to ``lateness_ms``
back.  A line later than that goes to a table of late lines; all others count in
full, in whatever order they came.  A vehicle's span of alarm readings is final
once nothing that is still allowed to arrive could extend it.  Its updates are
then appended, once.  Readings of spans that are not final yet are carried to the
next micro-batch as a table.

What counts is a line's own delay and the arrival clock, so one reading with a
time far ahead neither makes others late nor ends their episodes.  Spans are found
by the batch engine, which splits a vehicle with very many readings by time.

Tables under ``out``, one part for each micro-batch: ``updates``, ``late``,
``quarantine`` and ``carried``.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from episodic.functions.catalog import MAX_TS_EXCLUSIVE
from episodic.functions.fields import epoch_ms
from episodic.operators import parse
from episodic.operators.timeline import build_timeline
from episodic.operators.updates import UPDATE_COLUMNS, update_log
from episodic.sources import versions
from episodic.streaming.jobs import StreamSettings, lines_stream, start_per_batch

LINE = ("line_id", "gateway", "received_at", "value")
CARRIED = "vin string, ts bigint, veh_odo double, mask bigint"
FLUSHED = "-flushed"


def _carried(spark: SparkSession, out: str, before: str | None = None) -> tuple[str | None, DataFrame]:
    """Name and content of the newest carried table, of those before a micro-batch."""
    parts = versions.parts(spark, os.path.join(out, "carried"))
    names = [name for name in parts if before is None or name < before]
    if not names:
        return None, spark.createDataFrame([], CARRIED)
    return names[-1], spark.read.schema(CARRIED).parquet(parts[names[-1]])


def _settle(readings: DataFrame, out: str, part: str, s: StreamSettings, final: Column) -> None:
    """Append the updates of all spans that are ``final``; carry the others' readings."""
    tl = build_timeline(readings, s.alarms, s.gap_ms, s.idle_ms)
    done = replace(tl, episodes=tl.episodes.where(final), readings=tl.readings.where(final))
    log = update_log(done, s.policy, as_of_ms=MAX_TS_EXCLUSIVE + s.idle_ms).select(*UPDATE_COLUMNS)
    versions.write_part(log, os.path.join(out, "updates"), part)
    firing = [
        F.when(F.col("mask").bitwiseAND(F.lit(1 << i)) != 0, F.struct(F.col("odos")[i].alias("veh_odo"), F.lit(1 << i).cast("bigint").alias("mask")))
        for i in range(len(s.alarms))
    ]
    left = tl.readings.where(~final).select("vin", "ts", F.inline(F.filter(F.array(*firing), lambda x: x.isNotNull())))
    versions.write_part(left, os.path.join(out, "carried"), part)


def start_updates_by_arrival(
    spark: SparkSession, landing: str, out: str, checkpoint: str, s: StreamSettings, lateness_ms: int
) -> StreamingQuery:
    """Run the stream.  Files must land in order of ``received_at``.  The close
    policy ``repeat`` needs line counts, which are not carried."""
    if s.policy == "repeat":
        raise ValueError("the repeating policy needs every line, not only its reading")
    lines = parse.parse_telemetry(lines_stream(spark, landing, s), s.alarms, keep=LINE, ts_below=s.ts_below)
    received = epoch_ms(F.col("received_at"))
    late = F.coalesce(received - F.col("ts") > lateness_ms, F.lit(False))
    # A micro-batch is held in memory: only lines that go to a table as they are keep their text.
    text = [F.when(F.col("reject_reason").isNotNull() | late, F.col(c)).alias(c) for c in LINE if c != "received_at"]
    lines = lines.select(*text, "received_at", "vin", "ts", "veh_odo", parse.alarm_mask(s.alarms).alias("mask"), "reject_reason")

    def settle(batch: DataFrame, batch_id: int) -> None:
        part = f"{batch_id:012d}"
        usable = F.col("reject_reason").isNull()
        clock = batch.agg(F.max(received)).first()[0]
        if clock is None:
            return
        versions.write_part(batch.where(~usable).select(*LINE, "reject_reason"), os.path.join(out, "quarantine"), part)
        versions.write_part(batch.where(usable & late).select(*LINE, "vin", "ts"), os.path.join(out, "late"), part)
        readings = batch.where(usable & ~late & (F.col("mask") != 0)).select("vin", "ts", "veh_odo", "mask")
        _, carried = _carried(spark, out, before=part)
        final = F.col("span_last") + s.idle_ms < clock - lateness_ms
        _settle(readings.unionByName(carried), out, part, s, final)

    return start_per_batch(lines, settle, os.path.join(checkpoint, "arrivals"), s, f"arrivals-{os.path.basename(out)}")


def flush(spark: SparkSession, out: str, s: StreamSettings) -> None:
    """Report how every span still carried ends, after the stream has stopped for
    good.  A second flush finds nothing to do."""
    part, carried = _carried(spark, out)
    if part is not None and not part.endswith(FLUSHED):
        _settle(carried, out, part + FLUSHED, s, F.lit(True))


def read_parts(spark: SparkSession, out: str, table: str) -> DataFrame:
    """One of the stream's tables, all micro-batches together."""
    return versions.read_parts(spark, os.path.join(out, table))
