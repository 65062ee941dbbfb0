"""Readings of monitoring stations: on one time line, as running means, and
against what their loggers should have sent.

``placement`` always has the ``station_id`` of each logger; a logger that
stands at several stations counts at each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.scalar import epoch_micros
from sensorframe.session import stored
from sensorframe.spec import DEFAULT_SPEC, SeriesSpec

MEAN_HOURS = 8
LEAST_HOURS = 6


def utc_readings(masked: DataFrame, placement: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """The lines of every station with ``ts_utc``, the instant at which a clock in
    the station's ``timezone`` (a column of ``placement``) showed ``ts``.

    A time that the clock showed twice in autumn is the earlier instant for the
    logger's first such line and the later one for all others. A time that it
    skipped in spring has no instant.
    """
    ts, zone, utc = F.col(spec.ts), F.col("timezone"), F.lit("UTC")
    day = F.expr("INTERVAL 1 DAY")

    def instant(shift: Column, back: Column) -> Column:
        """``ts`` with the offset of a day away, if the clock did show it so."""
        at = F.convert_timezone(zone, utc, shift) + back
        return F.when(F.convert_timezone(utc, zone, at) == ts, at)

    lines = stored(
        masked.join(placement.select(spec.key, "station_id", "timezone"), spec.key)
        .withColumns({"_before": instant(ts - day, day), "_after": instant(ts + day, -day)})
        .drop("timezone"),
        "placed",
    )
    twice = F.col("_before") != F.col("_after")
    group = ["station_id", spec.key, spec.ts]
    # Few lines fall into repeated hours, so their first ones are a small table.
    first = lines.where(twice).groupBy(*group).agg(F.min(F.struct(*spec.line_key)).alias("_first"))
    later = F.struct(*spec.line_key) != F.col("_first")
    at = F.when(twice & later, F.greatest("_before", "_after")).otherwise(F.least("_before", "_after"))
    return lines.join(first, group, "left").select(
        "station_id",
        spec.key,
        *spec.line_key,
        spec.ts,
        F.timestamp_micros(epoch_micros(at)).alias("ts_utc"),
        *spec.measures,
    )


def running_mean_maxima(masked: DataFrame, placement: DataFrame, measure: str, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Each station's largest running mean of a day over 8 hours, and how many of
    them count: ``station_id, day, max_8h, periods``.

    Hours are averaged first and weigh the same. A running mean counts with at
    least 6 hours that have values, and belongs to the day of its last hour.
    Every hourly mean is handed to the 8 running means that it is part of, so
    no series is held in one task.
    """
    hourly = (
        masked.where(F.col(measure).isNotNull())
        .join(placement.select(spec.key, "station_id").distinct(), spec.key)
        .groupBy("station_id", F.date_trunc("hour", spec.ts).cast("timestamp_ntz").alias("hour"))
        .agg(F.avg(measure).alias("mean"))
    )
    ends = F.explode(F.array(*[F.col("hour") + F.expr(f"INTERVAL {i} HOURS") for i in range(MEAN_HOURS)]))
    running = (
        hourly.select("station_id", ends.alias("end"), "mean")
        .groupBy("station_id", "end")
        .agg(F.avg("mean").alias("mean"), F.count("mean").alias("hours"))
        .where(F.col("hours") >= LEAST_HOURS)
    )
    return running.groupBy("station_id", F.to_date("end").alias("day")).agg(
        F.max("mean").alias("max_8h"), F.count("mean").cast("int").alias("periods")
    )


def data_capture(masked: DataFrame, devices: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Usable readings per installed logger, month and measure against those that
    its reporting interval calls for, months without any line included.

    Service runs from ``installed_at`` to ``removed_at``, at most to the end of
    the last day with readings of any logger.
    """
    last = masked.select(F.date_add(F.to_date(F.max(spec.ts)), 1).cast("timestamp_ntz")).scalar()
    begins = F.col("installed_at").cast("timestamp_ntz")
    ends = F.least(F.col("removed_at").cast("timestamp_ntz"), last)
    service = devices.select("device_id", F.col("serial").alias(spec.key), "cadence_min", begins.alias("_from"), ends.alias("_to"))
    service = service.where("_from < _to")
    step = F.expr("INTERVAL 1 MONTH")
    month = F.explode(F.sequence(F.trunc("_from", "month"), F.trunc("_to", "month"), step))
    months = service.withColumn("month", month)
    low = F.greatest(F.col("_from"), F.col("month").cast("timestamp_ntz"))
    high = F.least(F.col("_to"), F.add_months("month", 1).cast("timestamp_ntz"))
    minutes = (epoch_micros(high) - epoch_micros(low)) / F.lit(60_000_000.0)
    expected = months.where(low < high).select("device_id", "month", (minutes / F.col("cadence_min")).alias("expected"))
    inside = (F.col(spec.ts) >= F.col("_from")) & (F.col(spec.ts) < F.col("_to"))
    received = (
        masked.join(service.drop("cadence_min"), spec.key)
        .where(inside)
        .groupBy("device_id", F.trunc(F.to_date(spec.ts), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("received"), *[F.count(m).alias(m) for m in spec.measures])
    )
    rows = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("valid")) for m in spec.measures]))
    counted = expected.join(received, ["device_id", "month"], "left").na.fill(0, ["received", *spec.measures])
    return counted.select("device_id", "month", "expected", "received", rows).select(
        "device_id",
        "month",
        "measure",
        "expected",
        "received",
        "valid",
        (F.col("valid") * 100.0 / F.col("expected")).alias("capture_pct"),
    )
