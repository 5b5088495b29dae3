"""From raw JSON lines to typed readings and alarm firings.

``parse_telemetry`` never fails on a bad line: every line gets a row, and a
line that cannot become a keyed, time-valid reading gets a ``reject_reason``
(``malformed``, ``no_vin`` or ``bad_ts``).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from episodic.functions.catalog import ALARMS, LEGACY_ALARMS, MAX_TS_EXCLUSIVE
from episodic.functions.fields import flag_text, integer_text, number_text, valid_time

MALFORMED, NO_VIN, BAD_TS = "malformed", "no_vin", "bad_ts"

#: Key of the object that is read after each line's own, to see that the line ended.
END = "#end"

#: Column that holds a line's text if some field of it is no plain number.
FAILED = "failed"

JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "mode": "PERMISSIVE",
}


def _without_quoted_flags(value: Column, alarms: Sequence[str]) -> Column:
    """``true`` and ``1.0`` are flag values only as they stand: in quotes they are
    made null, since the parsed text no longer shows the quotes."""
    word = r"""(["'])(?:true|false|[+-]?[0-9]+\.0+)\%d"""
    flag = r"""((?:%s)["']?\s*:\s*)""" % "|".join(re.escape(a) for a in alarms)
    return F.when(value.rlike(word % 1), F.regexp_replace(value, flag + word % 2, "$1null")).otherwise(value)


def _schema(alarms: Sequence[str], ts: T.DataType, veh_odo: T.DataType, flag: T.DataType) -> T.ArrayType:
    """An array of a line's object and the end marker."""
    fields = {"vin": T.StringType(), "ts": ts, "veh_odo": veh_odo, **dict.fromkeys(alarms, flag), END: T.StringType()}
    return T.ArrayType(T.StructType([T.StructField(n, t) for n, t in fields.items()]))


def _ended(objects: Column) -> Column:
    return (F.size(objects) == 2) & F.get(objects, F.lit(1)).getField(END).isNotNull()


def parse_telemetry(
    lines: DataFrame, alarms: Sequence[str] = ALARMS, keep: Sequence[str] = ("line_id",), ts_below: int = MAX_TS_EXCLUSIVE
) -> DataFrame:
    """One typed reading per line of ``lines`` (a ``value`` text column).

    Keys and strings may use double or single quotes or go unquoted; unknown
    keys are ignored and key names are case-sensitive.  ``ts`` is an integer
    or a string holding one; ``veh_odo`` a number or a string holding one;
    each flag an integer (1.0 counts), a string holding one, or a boolean.
    Columns named in ``keep`` are carried through unchanged.  Times from
    ``ts_below`` on are rejected.
    """
    # Read as the first of two elements of an array, the second being an end marker,
    # a line with anything before or after its object does not pass.
    end = F.lit(f',{{"{END}":"1"}}]')
    # Nearly all lines hold plain numbers, and reading these as numbers takes a third of
    # the time of reading them as text.  Only lines for which that fails are read as text.
    # Each reading is emitted through a generator so that the optimizer cannot copy it
    # (it is costly) into every expression that reads a field of it.
    numbers = T.StructType([T.StructField("objects", _schema(alarms, T.LongType(), T.DoubleType(), T.IntegerType())), T.StructField(FAILED, T.StringType())])
    wrapped = F.concat(F.lit('{"objects":['), F.col("value"), end, F.lit("}"))
    read = F.from_json(wrapped, numbers, JSON_OPTIONS | {"columnNameOfCorruptRecord": FAILED})
    parsed = lines.select(*keep, F.inline(F.array(F.struct(F.col("value").alias("line"), read.alias("read")))))
    first = F.get("read.objects", F.lit(0))
    odo = first.getField("veh_odo")
    # A bracket could close the array early, and "NaN" in quotes passes for a number.
    plain = F.col(f"read.{FAILED}").isNull() & first.isNotNull() & _ended(F.col("read.objects")) & ~F.contains("line", F.lit("]")) & (odo.isNull() | (F.abs(odo) < float("inf")))
    parsed = parsed.select(*keep, "line", F.inline(F.array(F.struct(F.when(plain, first).alias("n")))))
    text = F.concat(F.lit("["), _without_quoted_flags(F.col("line"), alarms), end)
    objects = F.from_json(F.when(F.col("n").isNull(), text), _schema(alarms, *[T.StringType()] * 3), JSON_OPTIONS)
    parsed = parsed.select(*keep, "n", F.inline(F.array(F.struct(objects.alias("objects")))))
    parsed = parsed.select(*keep, "n", F.when(_ended(F.col("objects")), F.get("objects", F.lit(0))).alias("j"))
    # One expression types all flags read as text: written out for each of them, the generated
    # code is too long for the JVM to compile.  The generator keeps it from being copied, too.
    flags = F.transform(F.array(*[F.col(f"j.`{a}`") for a in alarms]), flag_text)
    typed = F.struct(
        (F.col("n").isNull() & F.col("j").isNull()).alias("malformed"),
        F.coalesce("n.vin", "j.vin").alias("vin"),
        F.coalesce("n.ts", integer_text(F.col("j.ts"))).alias("ts"),
        F.coalesce("n.veh_odo", number_text(F.col("j.veh_odo"))).alias("veh_odo"),
        F.when(F.col("n").isNotNull(), F.array(*[F.col(f"n.`{a}`") for a in alarms])).otherwise(flags).alias("flags"),
    )
    ts = F.col("ts")
    return parsed.select(*keep, F.inline(F.array(typed))).select(
        *keep,
        "vin",
        "ts",
        "veh_odo",
        *[F.get("flags", F.lit(i)).alias(a) for i, a in enumerate(alarms)],
        F.when(F.col("malformed"), F.lit(MALFORMED))
        .when(F.col("vin").isNull(), F.lit(NO_VIN))
        .when(~valid_time(ts) | (ts >= ts_below), F.lit(BAD_TS))
        .alias("reject_reason"),
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Readings that are keyed and time-valid."""
    return parsed.where(F.col("reject_reason").isNull())


def filter_keyed_readings(parsed: DataFrame, flags: Sequence[str] = LEGACY_ALARMS) -> DataFrame:
    """Well-formed readings that carry a vin; ``''`` and case variants are keys."""
    return parsed.where(
        (F.col("reject_reason").isNull() | (F.col("reject_reason") != MALFORMED)) & F.col("vin").isNotNull()
    ).select("line_id", "vin", "ts", "veh_odo", *flags)


def filter_valid_time(parsed: DataFrame) -> DataFrame:
    """Well-formed readings whose time is plausible, whatever their vin."""
    return parsed.where(
        (F.col("reject_reason").isNull() | (F.col("reject_reason") != MALFORMED)) & valid_time(F.col("ts"))
    ).select("line_id", "vin", "ts", "veh_odo")


def alarm_map(alarms: Sequence[str]) -> Column:
    """Map of the catalog alarms whose flag column is exactly 1, to 1."""
    pairs = []
    for a in alarms:
        pairs += [F.lit(a), F.col(a)]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v == 1)


def extract_alarms(parsed: DataFrame, alarms: Sequence[str] = ALARMS, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Accepted readings with ``alarms``, the map of the alarms firing on them."""
    return accepted(parsed).select(*keep, "vin", "ts", "veh_odo", alarm_map(alarms).alias("alarms"))


def filter_alarm_readings(extracted: DataFrame) -> DataFrame:
    """Readings on which at least one catalog alarm fires."""
    return extracted.where(F.size("alarms") > 0)


def unpivot_alarms(alarm_readings: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One firing row per alarm firing on each alarm reading."""
    return alarm_readings.select(
        *keep, "vin", "ts", "veh_odo", F.explode(F.map_keys("alarms")).alias("alarm")
    )


def alarm_mask(alarms: Sequence[str]) -> Column:
    """Bitmask of the firing catalog alarms: bit i is set when flag i is 1."""
    return F.expr(" | ".join(["0L", *(f"if(`{a}` = 1, {1 << i}L, 0L)" for i, a in enumerate(alarms))]))


def alarm_readings_masked(readings: DataFrame, alarms: Sequence[str]) -> DataFrame:
    """``(vin, ts, veh_odo, mask)`` for keyed, time-valid readings on which an
    alarm fires; ``readings`` has one flag column per catalog alarm."""
    return (
        readings.where(F.col("vin").isNotNull() & valid_time(F.col("ts")))
        .select("vin", "ts", "veh_odo", alarm_mask(alarms).alias("mask"))
        .where(F.col("mask") != 0)
    )
