"""Input tables and written intermediates of the corpus jobs."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from episodic.sources.tables import fresh_folder, table_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The landed table ``name``, split as its files are.  Python workers are
    told where the driver found this package, for sessions that were started
    from elsewhere."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return spark.read.parquet(table_path(tables_dir, name))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new folder under the shared checkpoint folder
    and read back: later steps reuse it, and a lost executor costs no more
    than reading it again."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
