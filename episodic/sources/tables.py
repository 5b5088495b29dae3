"""Reading landed tables and line files, and writing result tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Schema of a landed telemetry line: arrival offset, receiving gateway,
# arrival time and the raw text of the line.
LINE_SCHEMA = "line_id bigint, gateway string, received_at timestamp, value string"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


#: Stored bytes that one task gets of an input that is dealt out anew.  Telemetry lines
#: compress well: this much holds about a quarter of a million of them.
TASK_BYTES = 8_000_000


def _stored_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` reads, on any Hadoop file system."""
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    files = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI.create(name)) for name in df.inputFiles()]
    return sum(f.getFileSystem(conf).getFileStatus(f).getLen() for f in files)


def spread(df: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Spread an input that arrives in fewer splits than the cluster has
    cores (one large file, one row group) round-robin over all cores, so the
    per-row parsing runs in parallel.  A larger input gets more tasks, not
    longer ones.  Inputs of many files are left as they are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(max(cores, -(-_stored_bytes(df) // task_bytes)))
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed Parquet table ``<tables_dir>/<name>.parquet``, spread over the
    cluster's cores when it arrives in too few splits."""
    return spread(spark.read.parquet(table_path(tables_dir, name)))


def read_line_batch(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A bounded set of landed lines.

    ``parquet`` reads tables with the :data:`LINE_SCHEMA` columns; ``text``
    reads newline-delimited files, one row per line in ``value``.
    """
    if fmt == "text":
        return spread(spark.read.text(path))
    return spread(spark.read.schema(LINE_SCHEMA).parquet(path))


def read_line_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A folder of landed line files read as a stream.

    New files are picked up as they land; the source position is kept in the
    query's checkpoint.  ``max_files_per_trigger`` bounds each micro-batch.
    ``socket`` reads one TCP socket (``options`` host and port); it cannot
    replay, so it gives no exactly-once guarantee.
    """
    reader = spark.readStream
    if options:
        reader = reader.options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "socket":
        return reader.format("socket").load()
    if fmt == "text":
        return reader.text(path)
    return reader.schema(LINE_SCHEMA).parquet(path)


def checkpoint_root(spark: SparkSession, override: str | None = None) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``override`` or the session's ``spark.checkpoint.dir``; a job
    never falls back to a machine-local folder.
    """
    if override:
        return override
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root


def fresh_folder(spark: SparkSession, purpose: str, root: str | None = None) -> str:
    """A new, unique folder under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark, root), f"{purpose}-{uuid.uuid4().hex}")


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a result table to a new folder; one that exists is left alone, with an error."""
    df.write.format(fmt).save(path)


def write_updates(
    updates: DataFrame,
    path: str,
    checkpoint: str | None = None,
    trigger_seconds: float = 1.0,
    available_now: bool = False,
):
    """Deliver an update log to an append-only Parquet table.

    A bounded log is appended in one write.  A streaming log is appended per
    micro-batch with its checkpoint (exactly-once through the file sink's
    log); micro-batches without rows add no data files.  Returns the
    streaming query, or None for a bounded log.
    """
    if not updates.isStreaming:
        updates.write.mode("append").parquet(path)
        return None
    w = updates.writeStream.format("parquet").outputMode("append").option("path", path)
    w = w.option("checkpointLocation", checkpoint or fresh_folder(updates.sparkSession, "updates-checkpoint"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{trigger_seconds} seconds")
    return w.start()
