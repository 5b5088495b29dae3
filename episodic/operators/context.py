"""The latest diagnostic report from before each alarm episode."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_US = 86_400_000_000
REPORT_VALUES = ["pack_voltage", "soc", "cell_temp_max"]


def diagnostic_context(episodes: DataFrame, reports: DataFrame) -> DataFrame:
    """Each episode with the cleaned report of its vehicle that came last, not
    after the episode's start; the greatest ``report_id`` wins a tie.  Reports
    without a readable time do not count.

    An as-of join without pairs: episodes and reports of one vehicle and day are
    sorted together, and the latest report of all earlier days is carried over
    from one row per vehicle and day.  A vehicle with very many rows is thus
    spread over its days.
    """
    at = F.unix_micros("reported_at")
    report = F.struct(at.alias("at"), "report_id", *REPORT_VALUES)
    known = reports.where(F.col("vin").isNotNull() & (at != 0)).select(
        "vin", at.alias("at"), F.lit(None).cast("string").alias("alarm"), F.lit(None).cast("bigint").alias("start_ms"), report.alias("report")
    )
    starts = episodes.select("vin", (F.col("start_ms") * 1000).alias("at"), "alarm", "start_ms")
    both = starts.unionByName(known, allowMissingColumns=True).withColumn("day", F.floor(F.col("at") / DAY_US))
    earlier = Window.partitionBy("vin").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("vin", "day").agg(F.max("report").alias("latest"))
    carried = days.select("vin", "day", F.max("latest").over(earlier).alias("carried"))
    # Rows of equal time share a frame, so a report at the very start counts.
    same_day = Window.partitionBy("vin", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        both.withColumn("latest", F.max("report").over(same_day))
        .where(F.col("alarm").isNotNull())
        .join(carried, ["vin", "day"])
        .withColumn("r", F.coalesce("latest", "carried"))
    )
    age = F.col("start_ms") - F.floor(F.col("r.at") / 1000)
    return found.select(
        "vin", "alarm", "start_ms", "r.report_id", age.cast("bigint").alias("report_age_ms"), *[f"r.{c}" for c in REPORT_VALUES]
    )
