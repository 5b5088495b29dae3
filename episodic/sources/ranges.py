"""Tables that are rewritten in part.

Rows are cut into ranges of time.  A manifest names the folder that holds each range
now, with the earliest and latest time of its rows.  An update writes the ranges it
touches to new folders and then the next manifest, with which it counts.  All other
ranges stay where they are, readers see one state or the next, and nothing is deleted.
One writer at a time.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from episodic.sources import versions

MANIFEST = "range long, folder string, low long, high long"


def finished(spark: SparkSession, path: str) -> set[str]:
    """Labels of all finished updates."""
    return versions.labels(spark, os.path.join(path, "manifest"))


def manifest(spark: SparkSession, path: str) -> list[Row]:
    """The current ranges, one short row each: range, folder, low and high."""
    rows = versions.newest(spark, os.path.join(path, "manifest"), MANIFEST)
    return [] if rows is None else rows.collect()


def near(rows: Iterable[Row], spans: Collection[tuple[int, int]], reach: int) -> list[Row]:
    """Ranges with times at most ``reach`` away from one of the ``spans`` (low, high)."""
    return [r for r in rows if any(r.low <= high + reach and r.high >= low - reach for low, high in spans)]


def read(spark: SparkSession, path: str, rows: Collection[Row], schema: T.StructType | str) -> DataFrame:
    """The rows of some ranges."""
    if not rows:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(path, r.folder) for r in rows])


def replace(df: DataFrame, path: str, label: str, old: Collection[Row], cut: Column, low: str, high: str) -> None:
    """Put ``df`` in the place of the ranges ``old`` of the manifest.  ``cut`` numbers a
    row's range, which must be new or among ``old``; ``low`` and ``high`` are its times."""
    spark, folder = df.sparkSession, f"data-{uuid.uuid4().hex}"
    # A large range fills several tasks, and a task writes few ranges.
    numbered = df.withColumn("range", cut.cast("long")).repartitionByRange("range", low)
    numbered.write.partitionBy("range").parquet(os.path.join(path, folder))
    written = spark.read.schema(numbered.schema).parquet(os.path.join(path, folder))
    name = F.concat(F.lit(f"{folder}/range="), F.col("range").cast("string"))
    now = written.groupBy("range").agg(F.min(low).alias("low"), F.max(high).alias("high")).select("range", name.alias("folder"), "low", "high")
    gone = {r.range for r in old}
    rest = [r for r in manifest(spark, path) if r.range not in gone]
    versions.write_next(now.union(spark.createDataFrame(rest, MANIFEST)).coalesce(1), os.path.join(path, "manifest"), label)
