"""The cleaning job: raw lines to stored tables.

It is the one step that reads raw lines. It writes:

* ``quarantine``: rejected lines with their reason;
* ``masked``: each accepted line once, typed, codes as NULL;
* ``clean``: filled lines with calendar columns, partitioned by month of
  reading so that date-range reports read only the months they need; each
  file holds one month of a subset of loggers, sorted by logger and time;
* ``missing_report``: the missing-value report beside the clean table.

The classified lines are written once and both the quarantine and the
masked table are read from that write; the clean table is filled from the
written masked table, so each step restarts from files rather than from the
raw input when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.operators import cleaning, profile
from sensorframe.operators.cleaning import LINE_META
from sensorframe.sources.tables import read_table
from sensorframe.spec import DEFAULT_SPEC, SeriesSpec

PARTITION = "reading_month"


def clean_by_month(masked: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """The clean table in the order in which it is stored.

    Gaps are filled by month, so a logger's month is already in one task and its
    lines need not be sent again.
    """
    clean = cleaning.fill_masked(masked, spec, bucket=F.to_date(F.date_trunc("month", spec.ts)))
    return clean.withColumn(PARTITION, F.date_format(spec.ts, "yyyy-MM")).sortWithinPartitions(
        PARTITION, spec.key, spec.ts
    )


def run_cleaning_job(
    spark: SparkSession, base_dir: str, out_dir: str, spec: SeriesSpec = DEFAULT_SPEC
) -> dict[str, str]:
    """Raw lines to written quarantine, masked, clean and missing tables."""
    out = out_dir.rstrip("/")
    paths = {t: f"{out}/{t}" for t in ("classified", "quarantine", "masked", "clean", "missing_report")}
    raw = read_table(spark, base_dir, "raw_readings")
    cleaning.classify_lines(raw, spec).write.mode("overwrite").parquet(paths["classified"])
    classified = spark.read.parquet(paths["classified"])
    classified.where(F.col("reason").isNotNull()).select(
        *LINE_META, "received_at", "reason"
    ).write.mode("overwrite").parquet(paths["quarantine"])
    masked = cleaning.mask_sentinel(
        classified.where(F.col("reason").isNull()).select(*LINE_META, spec.ts, *spec.measures),
        spec,
    )
    masked.write.mode("overwrite").parquet(paths["masked"])
    masked = spark.read.parquet(paths["masked"])
    (
        clean_by_month(masked, spec)
        .write.mode("overwrite")
        .partitionBy(PARTITION)
        .parquet(paths["clean"])
    )
    profile.missing_report(masked, spec).write.mode("overwrite").parquet(paths["missing_report"])
    return paths


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """The written clean table without its partition column."""
    return spark.read.parquet(path).drop(PARTITION)
