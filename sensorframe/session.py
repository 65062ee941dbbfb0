"""Session settings and shared-storage locations for sensorframe jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Settings every sensorframe job relies on: wall-clock timestamps are read
# and written without a zone, adaptive execution re-plans joins and
# partition counts at run time, and skewed join partitions are split.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "sensorframe",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A SparkSession with :data:`SESSION_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    # Settings that can change at run time also apply to a session that already existed.
    for k, v in conf.items():
        if spark.conf.isModifiable(k):
            spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Incremental and streaming jobs keep their state and progress there, so
    the folder must be on storage every executor and the driver can reach.
    A local session without the setting gets a fresh folder of its own; a
    cluster session without it is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    root = tempfile.mkdtemp(prefix="sensorframe-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_state_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under :func:`checkpoint_root` for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under :func:`checkpoint_root` and read back.

    What reads it several times neither repeats the work nor depends on
    executors that may be lost, and reads only the columns it needs.
    """
    path = new_state_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_buckets(df: DataFrame, name: str, by: Sequence[str], order: Sequence[str], buckets: int) -> DataFrame:
    """:func:`stored` as a table of ``buckets`` buckets, each with all rows of its values of ``by``.

    Groupings, windows and joins on ``by`` then read their rows together, so the
    rows are never shuffled, only written once in compressed columns.
    """
    spark, table = df.sparkSession, f"{name}_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(buckets, *by).sortBy(*by, *order)
    writer.option("path", new_state_dir(spark, name)).saveAsTable(table)
    rows = spark.table(table)
    # Only the name goes: what was read from it knows the files, which stay.
    spark.sql(f"DROP TABLE {table}")
    return rows
