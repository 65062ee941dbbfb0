"""Shared helpers: table readers and intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorframe.session import new_state_dir


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Later steps then neither repeat the work nor depend on shuffle files of
    executors that may be lost, and adaptive execution knows the size.
    """
    path = new_state_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
