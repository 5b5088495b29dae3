"""Episode update logs: opened (1), closed (0) and timed out (2).

Three close policies share the same episode boundaries and differ only in the
log:

``any_alarm`` (default)
    An episode closes once, at the first alarm reading of its vehicle (any
    alarm) in its span more than ``gap_ms`` after its last firing; if there is
    none it times out when its span expires.
``own``
    An episode closes when its own alarm opens the next episode in the span;
    the last episode of each alarm in an expired span times out.
``repeat``
    As ``own``, and a stale episode is re-reported with status 0 on every
    alarm reading of its span before its alarm recurs: ``2 n`` identical rows
    per such reading, ``n`` being the number of alarms firing on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episodic.functions.catalog import CLOSED, EVENT_TYPE, OPENED, TIMED_OUT
from episodic.operators.timeline import Timeline, alarm_name, episodes_with_spans

POLICIES = ("any_alarm", "own", "repeat")

UPDATE_COLUMNS = ["vin", "alarm", "start_ms", "end_ms", "status", "event_type", "start_mileage", "emit_ms"]
BUNDLE_FIELDS = ["alarm", "start_ms", "end_ms", "status", "event_type", "start_mileage"]


def _rows(e: DataFrame, alarms: tuple[str, ...], end: Column, status: int, emit: Column, keep_pos: bool) -> DataFrame:
    cols = [
        "vin",
        alarm_name(alarms, F.col("pos")).alias("alarm"),
        F.col("start_ms"),
        end.alias("end_ms"),
        F.lit(status).alias("status"),
        F.lit(EVENT_TYPE).alias("event_type"),
        F.col("start_mileage"),
        emit.cast("bigint").alias("emit_ms"),
    ]
    if keep_pos:
        cols.append("pos")
    return e.select(*cols)


def episode_table(tl: Timeline) -> DataFrame:
    """``vin, alarm, start_ms, end_ms, start_mileage, duration_ms``."""
    return tl.episodes.select(
        "vin",
        alarm_name(tl.alarms, F.col("pos")).alias("alarm"),
        "start_ms",
        "end_ms",
        "start_mileage",
        (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
    )


def opened(tl: Timeline, keep_pos: bool = False) -> DataFrame:
    """Status 1 at the first firing of each episode; end = start."""
    return _rows(tl.episodes, tl.alarms, F.col("start_ms"), OPENED, F.col("start_ms"), keep_pos)


def closed_on_any_alarm(tl: Timeline, keep_pos: bool = False) -> DataFrame:
    e = episodes_with_spans(tl).where(F.col("close_any").isNotNull())
    return _rows(e, tl.alarms, F.col("end_ms"), CLOSED, F.col("close_any"), keep_pos)


def closed_on_recurrence(tl: Timeline, keep_pos: bool = False) -> DataFrame:
    e = episodes_with_spans(tl).where(F.col("next_own").isNotNull())
    return _rows(e, tl.alarms, F.col("end_ms"), CLOSED, F.col("next_own"), keep_pos)


def timed_out(tl: Timeline, policy: str = "any_alarm", as_of_ms: int | None = None, keep_pos: bool = False) -> DataFrame:
    """Status 2 at span expiry (``last_ms + idle_ms``) for episodes left open."""
    e = episodes_with_spans(tl, as_of_ms)
    still_open = F.col("close_any").isNull() if policy == "any_alarm" else F.col("next_own").isNull()
    e = e.where(still_open & F.col("expired"))
    return _rows(e, tl.alarms, F.col("end_ms"), TIMED_OUT, F.col("expires_ms"), keep_pos)


REPEAT_JOIN_MS = 60_000


def repeated_closes(tl: Timeline, keep_pos: bool = False, join_ms: int = REPEAT_JOIN_MS) -> DataFrame:
    """The stale re-reports of ``repeat``: for each episode and each alarm
    reading of its span after ``end + gap`` and before its alarm recurs,
    ``2 n`` identical status-0 rows.

    A range join on (vehicle, ``join_ms`` time slot): each stale range is
    filed under the slots it covers, so candidate pairs beyond the output
    are limited to the readings of its first and last slot.
    """
    e = episodes_with_spans(tl)
    lo = F.col("end_ms") + F.lit(tl.gap_ms + 1)
    hi = F.coalesce(F.col("next_own"), F.col("last_ms") + 1) - 1
    slot_ms = F.lit(join_ms)
    ranges = (
        e.withColumn("lo", lo)
        .withColumn("hi", hi)
        .where(F.col("lo") <= F.col("hi"))
        .withColumn(
            "slot",
            F.explode(F.sequence(F.floor(F.col("lo") / slot_ms).cast("bigint"), F.floor(F.col("hi") / slot_ms).cast("bigint"))),
        )
        .select("vin", "slot", "pos", "start_ms", "end_ms", "start_mileage", "lo", "hi")
    )
    r = tl.readings.select(
        "vin", F.floor(F.col("ts") / slot_ms).cast("bigint").alias("slot"), F.col("ts").alias("r_ts"), "w"
    )
    pairs = ranges.join(r, ["vin", "slot"]).where((F.col("r_ts") >= F.col("lo")) & (F.col("r_ts") <= F.col("hi")))
    pairs = pairs.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("w").cast("int"))))
    return _rows(pairs, tl.alarms, F.col("end_ms"), CLOSED, F.col("r_ts"), keep_pos)


def reported(e: DataFrame, alarms: tuple[str, ...], close: Column, is_new: Column | None = None, keep_pos: bool = False) -> DataFrame:
    """The updates of each episode of :func:`episodes_with_spans` that closes at
    ``close``.  Only those that are new, by default all, are reported as opened."""

    def item(end: Column, status: int, emit: Column) -> Column:
        return F.struct(end.alias("end_ms"), F.lit(status).alias("status"), emit.alias("emit_ms"))

    items = F.array(
        F.when(F.lit(True) if is_new is None else is_new, item(F.col("start_ms"), OPENED, F.col("start_ms"))),
        F.when(close.isNotNull(), item(F.col("end_ms"), CLOSED, close)),
        F.when(close.isNull() & F.col("expired"), item(F.col("end_ms"), TIMED_OUT, F.col("expires_ms"))),
    )
    rows = e.select("vin", "pos", "start_ms", "start_mileage", F.inline(F.filter(items, lambda x: x.isNotNull())))
    return rows.select(
        "vin",
        alarm_name(alarms, F.col("pos")).alias("alarm"),
        "start_ms",
        "end_ms",
        "status",
        F.lit(EVENT_TYPE).alias("event_type"),
        "start_mileage",
        F.col("emit_ms").cast("bigint").alias("emit_ms"),
        *(["pos"] if keep_pos else []),
    )


def update_log(tl: Timeline, policy: str = "any_alarm", as_of_ms: int | None = None, keep_pos: bool = False) -> DataFrame:
    """The whole update log under ``policy``: opens, closes and time-outs.

    Each episode yields its rows in one pass (an array of updates, unnested);
    only the stale re-reports of ``repeat`` need a second branch.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    e = episodes_with_spans(tl, as_of_ms)
    close = F.col("close_any") if policy == "any_alarm" else F.col("next_own")
    out = reported(e, tl.alarms, close, keep_pos=keep_pos)
    if policy == "repeat":
        out = out.unionByName(repeated_closes(tl, keep_pos))
    return out


def open_as_of(tl: Timeline, as_of_ms: int | None = None) -> DataFrame:
    """Episodes neither closed nor timed out at the as-of time, with how long
    their alarm has been quiet."""
    from episodic.operators.timeline import as_of_column

    e = episodes_with_spans(tl, as_of_ms).where(F.col("close_any").isNull() & ~F.col("expired"))
    return e.select(
        "vin",
        alarm_name(tl.alarms, F.col("pos")).alias("alarm"),
        "start_ms",
        "end_ms",
        "start_mileage",
        (as_of_column(tl, as_of_ms) - F.col("end_ms")).alias("quiet_ms"),
    )


def group_updates(updates_with_pos: DataFrame) -> DataFrame:
    """One bundle per (vin, emit_ms): the updates one reading or one timeout
    causes, ordered by catalog position, start and status."""
    item = F.struct(
        F.col("pos"), F.col("start_ms"), F.col("status"), *[F.col(c).alias(f"f_{c}") for c in BUNDLE_FIELDS]
    )
    sorted_items = F.array_sort(F.collect_list(item))
    bundle = F.transform(sorted_items, lambda x: F.struct(*[x[f"f_{c}"].alias(c) for c in BUNDLE_FIELDS]))
    return updates_with_pos.groupBy("vin", "emit_ms").agg(bundle.alias("updates"))


def flatten_updates(bundles: DataFrame) -> DataFrame:
    """One row per bundled update; null or empty bundles give no row."""
    return bundles.select("vin", "emit_ms", F.inline("updates")).select(*UPDATE_COLUMNS)


def closed_episode_report(updates: DataFrame) -> DataFrame:
    """Each closed episode (status 0) with its duration and a message line."""
    dur = F.col("end_ms") - F.col("start_ms")
    msg = F.format_string(
        "%s closed: vin %s, start %d, end %d, duration %d ms",
        F.col("alarm"),
        F.col("vin"),
        F.col("start_ms"),
        F.col("end_ms"),
        dur,
    )
    return updates.where(F.col("status") == CLOSED).select(
        "vin", "alarm", "start_ms", "end_ms", dur.alias("duration_ms"), F.col("emit_ms").alias("closed_ms"), msg.alias("message")
    )
