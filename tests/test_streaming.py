"""Streams against the batch job: one micro-batch, a restart from the
checkpoint, late lines, and the bundles of the repeating rule."""

import os
from episodic.sources.tables import spread

LINE_COLUMNS = ["line_id", "gateway", "received_at", "value"]


def land(df, landing):
    df.select(*LINE_COLUMNS).coalesce(1).write.mode("append").parquet(landing)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _lines(spark, rows):
    # Made-up lines for the test.
    return spark.createDataFrame(
        [
            (i, "gw-01", None, '{"vin":"%s","ts":%d,"veh_odo":%d,"alm_common_temp_diff":1}' % (vin, ts, i))
            for i, (vin, ts) in enumerate(rows)
        ],
        "line_id bigint, gateway string, received_at timestamp, value string",
    )


def test_a_larger_file_gets_more_tasks(spark, scratch_dir):
    """Not longer ones."""
    path = os.path.join(scratch_dir, "one file")
    spark.range(100_000).coalesce(1).write.parquet(path)
    table = spark.read.parquet(path)
    few, many = (spread(table, task_bytes).rdd.getNumPartitions() for task_bytes in (10_000_000, 10_000))
    assert few == spark.sparkContext.defaultParallelism < 30 <= many
    assert spread(table, 10_000).count() == 100_000
