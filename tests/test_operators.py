"""Hand-computed cases for single operators, on small rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorframe.functions import scalar
from sensorframe.operators import  impute, profile, timeseries
from sensorframe.spec import SeriesSpec

SPEC1 = SeriesSpec(measures=("v",), not_imputed=(), label="y", features=("x",))


def ts(day, hour, minute=0):
    return dt.datetime(2021, 1, day, hour, minute)


def series(spark, rows):
    """(device, source_file, line_no, ts, v) rows as a DataFrame."""
    schema = T.StructType(
        [
            T.StructField("device", T.StringType()),
            T.StructField("source_file", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("ts", T.TimestampNTZType()),
            T.StructField("v", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def values(spark, vals, group="g"):
    return spark.createDataFrame(
        [(group, float(v) if v is not None else None) for v in vals], "g string, value double"
    )


def test_parse_decimal(spark):
    cells = ["2,6", " 2.6 ", "-1,9", "-200,0", "1360", "NaN", "1d", "12,3,4", "1.234,5", "", None, "+5", ".5", "5.", "ERR"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(scalar.parse_decimal("c")).collect()]
    assert got == [2.6, 2.6, -1.9, -200.0, 1360.0] + [None] * 10


def test_parse_local_timestamp(spark):
    rows = [
        ("31/01/2021", "23.00.00"),
        ("5/3/2021", "6.0.0"),
        (" 05/03/2021 ", " 06.00.00 "),
        ("31/02/2022", "01.00.00"),
        ("2021-07-14", "01.00.00"),
        ("01/01/2021", "24.00.00"),
        ("01/01/2021", "10.00.60"),
        (None, "01.00.00"),
    ]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(scalar.parse_local_timestamp("d", "t")).collect()]
    assert got[:3] == [
        dt.datetime(2021, 1, 31, 23),
        dt.datetime(2021, 3, 5, 6),
        dt.datetime(2021, 3, 5, 6),
    ]
    assert got[3:] == [None] * 5


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,), (-0.001,)], "x double")
    got = [r[0] for r in df.select(scalar.round_half_even("x", 2)).collect()]
    assert got == [0.12, 1.01, 2.68, 0.0]
    assert math.copysign(1.0, got[3]) == 1.0


def test_report_text(spark):
    df = spark.createDataFrame([(1.005, 12345), (-0.001, 7), (None, 1234567)], "x double, n long")
    got = df.select(scalar.format_fixed2("x"), scalar.format_count("n")).collect()
    assert [tuple(r) for r in got] == [("1.00", "12,345"), ("0.00", "7"), ("nan", "1,234,567")]


def test_interpolation_example(spark):
    hours = [0, 1, 2, 5, 6, 7]
    vals = [None, 10.0, None, None, 20.0, None]
    df = series(spark, [("a", "f", h, ts(1, h), v) for h, v in zip(hours, vals)])
    out = impute.interpolate_time(df, ["v"], SPEC1).orderBy("ts").collect()
    assert [r.v for r in out] == [10.0, 10.0, 12.0, 18.0, 20.0, 20.0]


def test_interpolation_across_days_and_buckets(spark):
    # A gap spanning several empty days, an all-NULL day, a NULL series key,
    # duplicate timestamps and a logger with no observation at all.
    rows = [
        ("a", "f1", 1, ts(1, 22), 1.0),
        ("a", "f1", 2, ts(1, 23), None),
        ("a", "f2", 1, ts(2, 12), None),
        ("a", "f4", 1, ts(4, 0), None),
        ("a", "f4", 2, ts(4, 0), 7.0),
        ("a", "f4", 3, ts(4, 0), None),
        ("a", "f5", 1, ts(5, 1), None),
        ("b", "g", 1, ts(1, 0), None),
        (None, "h", 1, ts(1, 0), 3.0),
        (None, "h", 2, ts(3, 0), None),
    ]
    df = series(spark, rows)
    daily = impute.interpolate_time(df, ["v"], SPEC1)
    hourly = impute.interpolate_time(df, ["v"], SPEC1, bucket=F.date_trunc("hour", "ts"))
    yearly = impute.interpolate_time(df, ["v"], SPEC1, bucket=F.year("ts"))
    key = ["source_file", "line_no"]
    a = {tuple(r[k] for k in key): r.v for r in daily.collect()}
    assert a[("f1", 2)] == pytest.approx(1.0 + 6.0 * 1 / 50)
    assert a[("f2", 1)] == pytest.approx(1.0 + 6.0 * 14 / 50)
    assert a[("f4", 1)] == 7.0 and a[("f4", 3)] == 7.0
    assert a[("f5", 1)] == 7.0
    assert a[("g", 1)] is None
    assert a[("h", 2)] == 3.0
    for other in (hourly, yearly):
        assert {tuple(r[k] for k in key): r.v for r in other.collect()} == a
    again = impute.interpolate_time(daily, ["v"], SPEC1)
    assert {tuple(r[k] for k in key): r.v for r in again.collect()} == a
    assert daily.count() == df.count()


def test_fill_median(spark):
    df = series(spark, [("a", "f", i, ts(1, i), v) for i, v in enumerate([1.0, None, 3.0, 10.0])])
    out = impute.fill_median(df, ["v"], SPEC1).orderBy("line_no").collect()
    assert [r["_median_v"] for r in out] == [3.0] * 4


def test_describe_and_skewness(spark):
    df = values(spark, [1, 2, 3, 10])
    row = profile.describe_long(df, ["g"]).first()
    assert (row.p25, row.p50, row.p75) == (1.75, 2.5, 4.75)
    assert row.std == pytest.approx(4.0825, abs=1e-4)
    sk = df.agg(F.skewness("value")).first()[0]
    assert sk == pytest.approx(1.0182, abs=1e-4)
    empty = profile.describe_long(values(spark, [None]), ["g"]).first()
    assert empty["count"] == 0 and empty.mean is None and empty.p50 is None


def test_correlation_pairs(spark):
    df = spark.createDataFrame(
        [("d", 1.0, 2.0, 2.0), ("d", 2.0, 4.0, 2.0), ("d", 3.0, 6.0, 2.0), ("d", 9.0, None, 2.0)],
        "device string, a double, b double, c double",
    )
    out = profile.correlation_pairs(df, [("a", "b"), ("a", "c"), ("a", "a")], ["device"], mirror=True)
    got = {(r.measure_a, r.measure_b): (r.n_pairs, r.r) for r in out.collect()}
    assert got[("a", "b")] == (3, pytest.approx(1.0))
    assert got[("b", "a")] == got[("a", "b")]
    assert got[("a", "c")][1] is None
    assert got[("a", "a")] == (4, 1.0)


def test_date_range_and_resampling(spark):
    rows = [("a", "f", h, ts(31, 0) + dt.timedelta(hours=h), float(h)) for h in range(26)]
    df = series(spark, rows)
    assert timeseries.filter_date_range(df, "2021-01-31", "2021-01-31", spec=SPEC1).count() == 25
    assert timeseries.filter_date_range(df, "2021-01-31", "2021-01-31", True, SPEC1).count() == 24
    sunday = spark.createDataFrame([(dt.date(2021, 1, 31),), (dt.date(2021, 2, 1),)], "d date")
    got = [r[0] for r in sunday.select(scalar.week_ending_sunday("d")).collect()]
    assert got == [dt.date(2021, 1, 31), dt.date(2021, 2, 7)]


def test_daily_means_keep_empty_days(spark):
    rows = [("a", "f", 1, ts(1, 1), 1.0), ("a", "f", 2, ts(3, 1), 3.0)]
    out = timeseries.daily_means(series(spark, rows), spec=SPEC1).orderBy("day").collect()
    assert [(r.day.day, r.mean, r.n) for r in out] == [(1, 1.0, 1), (2, None, 0), (3, 3.0, 1)]
