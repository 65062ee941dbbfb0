"""Readers for the fleet's Parquet tables and logger CSV files.

``raw_readings`` is always read with a declared all-text schema, so a file
whose writer inferred numbers for a column still arrives as text and is
typed by the cleaning step, one cell at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sensorframe.spec import MEASURES, RAW_UNNAMED

RAW_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("reading_date", T.StringType()),
        T.StructField("reading_time", T.StringType()),
        *[T.StructField(m, T.StringType()) for m in MEASURES],
        *[T.StructField(u, T.StringType()) for u in RAW_UNNAMED],
    ]
)

TABLES = (
    "raw_readings",
    "stations",
    "measures",
    "devices",
    "uploads",
    "report_requests",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One of the fleet tables stored as ``<base_dir>/<name>.parquet``."""
    if name == "raw_readings":
        return read_raw_readings(spark, table_path(base_dir, name))
    return spark.read.parquet(table_path(base_dir, name))


def read_raw_readings(spark: SparkSession, path: str) -> DataFrame:
    """Raw logger lines with every content column as text."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_locale_csv(
    spark: SparkSession, path: str, sep: str = ";", header: bool = True
) -> DataFrame:
    """A headed CSV with decimal commas, every column kept as text.

    Spark's CSV reader cannot read ``2,5`` as a double, so nothing is
    inferred here; :func:`sensorframe.functions.scalar.parse_decimal` types
    the cells. Blank header cells become ``_c<N>`` columns, which
    :func:`drop_unnamed_columns` removes.
    """
    return (
        spark.read.option("sep", sep)
        .option("header", header)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Drop columns a CSV header left unnamed, whatever they hold."""
    unnamed = [
        c for c in df.columns if c.lower().startswith("unnamed") or c.startswith("_c")
    ]
    return df.drop(*unnamed)
