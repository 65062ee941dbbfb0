"""Date slices, reshaping and calendar resampling of logger series."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.scalar import month_label, week_ending_sunday
from sensorframe.spec import DEFAULT_SPEC, SeriesSpec

DateLike = dt.date | str | None


def _as_date(d: DateLike) -> dt.date | None:
    if d is None or isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(d)


def date_range_condition(
    ts: Column, start: DateLike = None, end: DateLike = None, half_open: bool = False
) -> Column:
    """``start 00:00 <= ts <= end + 1 day 00:00`` (``<`` when ``half_open``).

    A missing bound leaves that side open, which equals a range from the
    first or to the last day of the data. Bounds are TIMESTAMP_NTZ literals,
    so the comparison reaches the Parquet scan when ``ts`` is stored.
    """
    cond = F.lit(True)
    s, e = _as_date(start), _as_date(end)
    if s is not None:
        lo = dt.datetime.combine(s, dt.time())
        cond = cond & (ts >= F.lit(lo).cast("timestamp_ntz"))
    if e is not None:
        hi = dt.datetime.combine(e + dt.timedelta(days=1), dt.time())
        hi_lit = F.lit(hi).cast("timestamp_ntz")
        cond = cond & ((ts < hi_lit) if half_open else (ts <= hi_lit))
    return cond


def filter_date_range(
    df: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    half_open: bool = False,
    spec: SeriesSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Lines from ``start`` 00:00 to the midnight after ``end``.

    By default the midnight after ``end`` is included, so one day of hourly
    lines keeps 25 of them; ``half_open=True`` keeps 24.
    """
    return df.where(date_range_condition(F.col(spec.ts), start, end, half_open))


def filter_month(df: DataFrame, month: int, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Lines of one calendar month, all years pooled."""
    return df.where(F.month(spec.ts) == F.lit(month))


def to_long(
    df: DataFrame,
    ids: Sequence[str],
    measures: Sequence[str],
    measure_col: str = "measure",
    value_col: str = "value",
) -> DataFrame:
    """One row per input row and measure; NULL values are kept."""
    return df.unpivot(list(ids), list(measures), measure_col, value_col)


def long_series(clean: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """The clean table as ``(device, source_file, line_no, ts, measure, value)``."""
    ids = [spec.key, *spec.line_key, spec.ts]
    return to_long(clean, ids, spec.measures)


def native_series(
    clean: DataFrame,
    measure: str = "co_gt",
    start: DateLike = None,
    end: DateLike = None,
    spec: SeriesSpec = DEFAULT_SPEC,
) -> DataFrame:
    """One measure's clean readings in a date slice, unaggregated."""
    kept = filter_date_range(clean, start, end, spec=spec)
    return kept.select(spec.key, *spec.line_key, spec.ts, F.col(measure).alias("value"))


def _bucket_means(
    kept: DataFrame,
    bucket: Column,
    bucket_name: str,
    step_days: int,
    measures: Sequence[str],
    group: Sequence[str],
) -> DataFrame:
    """Mean and count per group, calendar bucket and measure, empty buckets kept.

    Lines are aggregated per (group, bucket) first, one wide aggregate with
    map-side partial sums; the grid of buckets is added to that small table.
    """
    return with_empty_buckets(
        bucket_sums(kept, bucket, bucket_name, measures, group), bucket_name, step_days, measures, group
    )


def bucket_sums(
    kept: DataFrame, bucket: Column, bucket_name: str, measures: Sequence[str], group: Sequence[str]
) -> DataFrame:
    """``_mean_<m>`` and ``_n_<m>`` per group and calendar bucket with lines."""
    aggs = []
    for m in measures:
        aggs += [F.avg(m).alias(f"_mean_{m}"), F.count(m).alias(f"_n_{m}")]
    return kept.groupBy(*group, bucket.alias(bucket_name)).agg(*aggs)


def with_empty_buckets(
    per_bucket: DataFrame, bucket_name: str, step_days: int, measures: Sequence[str], group: Sequence[str]
) -> DataFrame:
    """:func:`bucket_sums` as one row per measure, with a row of count 0 for the
    empty buckets between each group's first and last."""
    grid = (
        per_bucket.groupBy(*group)
        .agg(F.min(bucket_name).alias("_lo"), F.max(bucket_name).alias("_hi"))
        .select(
            *group,
            F.explode(
                F.sequence("_lo", "_hi", F.expr(f"INTERVAL {step_days} DAYS"))
            ).alias(bucket_name),
        )
    )
    full = grid.join(per_bucket, [*group, bucket_name], "left")
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    F.col(f"_mean_{m}").alias("mean"),
                    F.coalesce(F.col(f"_n_{m}"), F.lit(0)).alias("n"),
                )
                for m in measures
            ]
        )
    )
    return full.select(*group, bucket_name, rows)


def daily_means(
    clean: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    measures: Sequence[str] | None = None,
    spec: SeriesSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Daily mean and count per logger and measure, days without lines included.

    Filling happens before the slice, so gaps near the ends of the slice are
    filled from anchors outside it.
    """
    ms = list(measures or spec.measures)
    kept = filter_date_range(clean, start, end, spec=spec)
    out = _bucket_means(kept, F.to_date(spec.ts), "day", 1, ms, [spec.key])
    return out.select(spec.key, "measure", "day", "mean", "n")


def weekly_means(
    clean: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    measures: Sequence[str] | None = None,
    spec: SeriesSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Weekly mean per logger and measure; weeks run Monday to Sunday and
    are labelled by their Sunday, empty weeks included."""
    ms = list(measures or spec.measures)
    kept = filter_date_range(clean, start, end, spec=spec)
    week = week_ending_sunday(F.to_date(spec.ts))
    out = _bucket_means(kept, week, "week_end", 7, ms, [spec.key])
    return out.select(spec.key, "measure", "week_end", "mean", "n")


def months_present(
    clean: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    spec: SeriesSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Calendar months (1-12, years pooled) with at least one line per logger."""
    kept = filter_date_range(clean, start, end, spec=spec)
    months = kept.select(spec.key, F.month(spec.ts).alias("month")).distinct()
    return months.select(spec.key, "month", month_label("month").alias("label"))


def station_daily_means(
    clean: DataFrame,
    devices: DataFrame,
    stations: DataFrame,
    spec: SeriesSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Daily mean per monitoring station, pooling all loggers placed there.

    A logger serial listed at several stations counts at each of them.
    The clean lines are reduced per (logger, day) first; only that small
    table meets the station lookup.
    """
    placement = (
        devices.select(F.col("serial").alias(spec.key), "station_id")
        .distinct()
        .join(stations.select("station_id", "station_code"), "station_id")
        .select(spec.key, "station_code")
    )
    aggs = []
    for m in spec.measures:
        aggs += [F.sum(m).alias(f"_s_{m}"), F.count(m).alias(f"_n_{m}")]
    per_device_day = clean.groupBy(spec.key, F.to_date(spec.ts).alias("day")).agg(*aggs)
    per_station = per_device_day.join(placement, spec.key).groupBy("station_code", "day").agg(
        *[F.sum(f"_s_{m}").alias(f"_s_{m}") for m in spec.measures],
        *[F.sum(f"_n_{m}").alias(f"_n_{m}") for m in spec.measures],
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    F.try_divide(F.col(f"_s_{m}"), F.col(f"_n_{m}")).alias("mean"),
                    F.col(f"_n_{m}").alias("n"),
                )
                for m in spec.measures
            ]
        )
    )
    return per_station.select("station_code", "day", rows)
