"""Lenient text-to-type coercions driven by a target schema.

Each rule turns text that no format accepts into a fallback value (0, 0.0 or
the epoch) instead of failing, and leaves null as null:

* int, bigint: an optional sign and ASCII digits only, within range.
* double: trimmed; plain or exponent notation, or exactly ``NaN``,
  ``Infinity``, ``+Infinity``, ``-Infinity``.
* decimal: read as a double first; NaN, infinities and failures give 0,
  otherwise the shortest decimal that reads back as that double.
* timestamp: ISO-8601 (a zone ``Z``/``+hh:mm``, or a date alone), else
  ``yyyy-M-d H:m:s``, else ``yyyy-M-d H:m:s SSS``; zone-less text is UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from episodic.functions.fields import INTEGER_TEXT, NUMBER_TEXT

ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SPACED = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
SPACED_MILLIS = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} [0-9]{3}\z"
SPECIAL_DOUBLES = {"NaN": "NaN", "Infinity": "Infinity", "+Infinity": "Infinity", "-Infinity": "-Infinity"}


def _trimmed(raw: Column) -> Column:
    return F.regexp_replace(raw, r"^\s+|\s+$", "")


def integer_or_none(raw: Column, type_: str) -> Column:
    """The integer the text holds, or null when no rule accepts it."""
    return F.when(raw.rlike(INTEGER_TEXT), raw.try_cast(type_))


def double_or_none(raw: Column) -> Column:
    """The double the text holds (NaN and infinities included), or null."""
    t = _trimmed(raw)
    special = F.lit(None).cast("double")
    for text, value in SPECIAL_DOUBLES.items():
        special = F.when(t == text, F.lit(value).cast("double")).otherwise(special)
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double")).otherwise(special)


def decimal_or_none(raw: Column, type_: T.DecimalType) -> Column:
    """The decimal read through a double, or null for NaN, infinities and
    text no rule accepts."""
    d = double_or_none(raw)
    finite = ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    return F.when(finite, d.cast("string").try_cast(type_.simpleString()))


def timestamp_or_none(raw: Column) -> Column:
    """The instant the text names by one of the three formats, or null."""
    iso = F.when(raw.rlike(ISO_DATETIME), raw.try_cast("timestamp")).when(
        raw.rlike(ISO_DATE), F.try_to_timestamp(F.concat(raw, F.lit(" +00:00")), F.lit("yyyy-MM-dd XXX"))
    )
    spaced = F.when(
        raw.rlike(SPACED), F.try_to_timestamp(F.concat(raw, F.lit(" +00:00")), F.lit("yyyy-M-d H:m:s XXX"))
    )
    millis = F.when(
        raw.rlike(SPACED_MILLIS), F.try_to_timestamp(F.concat(raw, F.lit(" +00:00")), F.lit("yyyy-M-d H:m:s SSS XXX"))
    )
    return F.coalesce(iso, spaced, millis)


def parsed_or_none(raw: Column, dtype: T.DataType) -> Column:
    """The value of ``raw`` under the rules for ``dtype``, null where no rule
    accepts the text (and where it is null)."""
    if isinstance(dtype, T.IntegerType):
        return integer_or_none(raw, "int")
    if isinstance(dtype, T.LongType):
        return integer_or_none(raw, "bigint")
    if isinstance(dtype, T.DoubleType):
        return double_or_none(raw)
    if isinstance(dtype, T.DecimalType):
        return decimal_or_none(raw, dtype)
    if isinstance(dtype, T.TimestampType):
        return timestamp_or_none(raw)
    raise TypeError(f"no coercion rule for {dtype.simpleString()}")


def fallback_value(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_millis(F.lit(0))
    return F.lit(0).cast(dtype)


def coerce(raw: Column, dtype: T.DataType) -> Column:
    """``raw`` cast leniently to ``dtype``: null stays null, text that no rule
    accepts becomes the fallback."""
    return F.when(raw.isNotNull(), F.coalesce(parsed_or_none(raw, dtype), fallback_value(dtype)))


def iso_utc_millis(ts: Column, session_zone: str) -> Column:
    """ISO-8601 text in UTC with milliseconds and ``Z``."""
    return F.date_format(F.to_utc_timestamp(ts, session_zone), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def number_text_out(c: Column, dtype: T.DataType) -> Column:
    """A number as text that reads back to the same value: integers in plain
    digits, decimals without trailing zeros, doubles with an exponent if needed,
    NaN and infinities spelled ``NaN``, ``Infinity``, ``-Infinity``."""
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return c.cast("string")
    if isinstance(dtype, T.DecimalType):
        s = c.cast("string")
        return F.regexp_replace(F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return c.cast("string")
