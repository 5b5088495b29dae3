"""Lenient rules for JSON fields read as text.

Lines are parsed with an all-text schema, so a JSON number, ``true`` or a
quoted number all arrive as their text; these expressions type that text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from episodic.functions.catalog import MAX_TS_EXCLUSIVE, MIN_TS_EXCLUSIVE

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# An integer written with a zero fraction, such as 1.0.
WHOLE_DECIMAL_TEXT = r"^[+-]?[0-9]+\.0+\z"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def integer_text(c: Column, type_: str = "bigint") -> Column:
    """Text holding only an optionally signed integer, in range; else null."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_))


def number_text(c: Column) -> Column:
    """Text holding a JSON-style number as a double; else null."""
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))


def flag_text(c: Column) -> Column:
    """An alarm flag: an integer (1.0 counts as 1), true as 1, false as 0.  Nearly all
    are a single digit, which needs no pattern."""
    return (
        F.when(F.length(c) == 1, c.try_cast("int"))
        .when(c == "true", 1)
        .when(c == "false", 0)
        .when(c.rlike(INTEGER_TEXT), c.try_cast("int"))
        .when(c.rlike(WHOLE_DECIMAL_TEXT), F.regexp_extract(c, r"^([+-]?[0-9]+)", 1).try_cast("int"))
    )


def valid_time(ts: Column) -> Column:
    """A plausible event time in epoch ms: strictly between the two bounds."""
    return ts.isNotNull() & (ts > F.lit(MIN_TS_EXCLUSIVE)) & (ts < F.lit(MAX_TS_EXCLUSIVE))


def epoch_ms(ts: Column, wall_clock: bool = False) -> Column:
    """Epoch milliseconds of a timestamp, microseconds truncated.

    ``wall_clock``: ``ts`` is a zone-less (``timestamp_ntz``) UTC wall-clock
    time, so the session time zone plays no part."""
    if wall_clock:
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        micros = F.timestamp_diff("MICROSECOND", epoch, ts)
    else:
        micros = F.unix_micros(ts)
    return F.floor(micros / 1000).cast("bigint")
