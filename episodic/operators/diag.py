"""Cleaning text-typed diagnostic reports into a typed table, and back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from episodic.functions.coerce import coerce, iso_utc_millis, number_text_out, parsed_or_none

# Target types of the cleaned diagnostic report columns.
DIAG_SCHEMA = T.StructType(
    [
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("odometer_km", T.DoubleType()),
        T.StructField("pack_voltage", T.DecimalType(38, 18)),
        T.StructField("soc", T.IntegerType()),
        T.StructField("energy_wh", T.LongType()),
        T.StructField("cell_temp_max", T.DoubleType()),
    ]
)


def clean(df: DataFrame, target: T.StructType = DIAG_SCHEMA) -> DataFrame:
    """Cast every column named in ``target`` by the lenient rules; other
    columns pass unchanged.  One ``select``, so the row count never changes."""
    types = {f.name: f.dataType for f in target.fields}
    return df.select(
        *[coerce(F.col(c), types[c]).alias(c) if c in types else F.col(c) for c in df.columns]
    )


def fallback_counts(df: DataFrame, target: T.StructType = DIAG_SCHEMA) -> DataFrame:
    """Per cleaned column: null texts, texts that fell back to zero or the
    epoch (for decimals NaN and infinities too), and texts parsed."""
    aggs = []
    for f in target.fields:
        raw = F.col(f.name)
        ok = parsed_or_none(raw, f.dataType).isNotNull()
        aggs += [
            F.count(F.when(raw.isNull(), 1)).alias(f"n_{f.name}"),
            F.count(F.when(raw.isNotNull() & ~ok, 1)).alias(f"f_{f.name}"),
            F.count(F.when(ok, 1)).alias(f"p_{f.name}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column"),
                F.col(f"n_{f.name}").alias("nulls"),
                F.col(f"f_{f.name}").alias("fallbacks"),
                F.col(f"p_{f.name}").alias("parsed"),
            )
            for f in target.fields
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def to_string_json(cleaned: DataFrame, session_zone: str, key: str = "report_id") -> DataFrame:
    """``key`` and ``json``: one object per row whose values are all JSON
    strings; nulls are left out, instants are ISO-8601 UTC with ``Z``."""
    fields = []
    for f in cleaned.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            v = iso_utc_millis(c, session_zone)
        elif isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType, T.DecimalType)):
            v = number_text_out(c, f.dataType)
        else:
            v = c.cast("string")
        fields.append(v.alias(f.name))
    return cleaned.select(key, F.to_json(F.struct(*fields)).alias("json"))
