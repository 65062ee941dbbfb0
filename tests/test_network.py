"""Back-tests, station series and capture against SQL, separate fits and worked examples."""

import datetime as dt
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from sensorframe.operators import impute, stations
from sensorframe.spec import SeriesSpec
CO = SeriesSpec(measures=("co_gt",), not_imputed=())


def lines(spark, values):
    """Made-up lines of one logger: hour of 1 May 2021 and CO."""
    start = dt.datetime(2021, 5, 1)
    rows = [("one", "a.csv", i, start + dt.timedelta(hours=h), v) for i, (h, v) in enumerate(values)]
    return spark.createDataFrame(rows, "device string, source_file string, line_no int, ts timestamp_ntz, co_gt double")


def test_hidden_readings_are_filled_from_their_neighbours(spark):
    day, reading = impute.filling_errors(lines(spark, [(0, 10.0), (1, 14.0), (2, 12.0)]), CO).orderBy("hidden").collect()
    assert (day["n"], day["mae"], day["rmse"]) == (0, None, None)
    assert (reading["n"], reading["mae"]) == (3, 3.0)
    assert reading["rmse"] == pytest.approx(((16 + 9 + 4) / 3) ** 0.5)
    three_days = lines(spark, [(0, 1.0), (24, 5.0), (25, None), (36, 9.0), (48, 3.0)])
    day = impute.filling_errors(three_days, CO).where("hidden = 'day'").first()
    # The second day lies on the line from 1 to 3, the others copy the nearest reading.
    assert day["n"] == 4 and day["mae"] == pytest.approx((4 + 3 + 6.5 + 6) / 4)


def test_repeated_and_skipped_hours_in_utc(spark):
    spec = SeriesSpec(measures=("co_gt",))
    start = dt.datetime(2021, 1, 1)
    times = [dt.datetime(2021, 7, 1, 12), *[dt.datetime(2021, 10, 31, 2, 30)] * 3, dt.datetime(2021, 3, 28, 2, 30)]
    times += [start + dt.timedelta(hours=h, minutes=7) for h in range(0, 24 * 365, 5)]
    rows = [("one", "a.csv", i, ts, 1.0) for i, ts in enumerate(times)]
    table = spark.createDataFrame(rows, "device string, source_file string, line_no int, ts timestamp_ntz, co_gt double")
    zones = ["Europe/Rome", "Australia/Lord_Howe", "UTC", "America/St_Johns"]
    placement = spark.createDataFrame([("one", i, z) for i, z in enumerate(zones)], "device string, station_id long, timezone string")
    found = stations.utc_readings(table, placement, spec).selectExpr("station_id", "line_no", "ts", "unix_micros(ts_utc) us").collect()
    assert len(found) == len(rows) * len(zones)
    rome = {r["line_no"]: r["us"] and dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r["us"]) for r in found if r["station_id"] == 0}
    assert rome[0] == dt.datetime(2021, 7, 1, 10)
    assert [rome[i] for i in (1, 2, 3)] == [dt.datetime(2021, 10, 31, h, 30) for h in (0, 1, 1)]
    assert rome[4] is None
    for r in found:
        if r["line_no"] > 4:
            zone = ZoneInfo(zones[r["station_id"]])
            at = r["ts"].replace(tzinfo=zone)
            shown = at.astimezone(ZoneInfo("UTC")).astimezone(zone).replace(tzinfo=None) == r["ts"]
            assert r["us"] == (int(at.timestamp() * 1_000_000) if shown else None)


def test_running_means_need_six_hours(spark):
    placement = spark.createDataFrame([("one", 7)], "device string, station_id long")
    got = stations.running_mean_maxima(lines(spark, [(h, float(h)) for h in range(6)]), placement, "co_gt").collect()
    assert [tuple(r) for r in got] == [(7, dt.date(2021, 5, 1), 2.5, 3)]
