import datetime as dt

import pytest

from sensorframe.operators import profile
from sensorframe.session import build_session
from sensorframe.sources.tables import read_table


@pytest.fixture(scope="module")
def raw(spark, data_root):
    lines = read_table(spark, f"{data_root}/sf0.001", "raw_readings")
    return lines.where("received_at < '2021-07-01'").cache()


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_correlation_of_nearly_constant_measures(spark):
    values = [(1000.0, 1.0), (1000.001, 2.0), (1000.002, 3.0)] + [(0.0, None)] * 50 + [(None, 0.0)] * 50
    df = spark.createDataFrame(values, "x double, y double")
    got = {(r.measure_a, r.measure_b): r.r for r in profile.correlation_pairs(df, [("x", "y")], []).collect()}
    assert got["x", "y"] == pytest.approx(1.0, abs=1e-9)
    flat = spark.createDataFrame([(0.1, 1.0), (0.1, 2.0), (0.1, 3.0)], "x double, y double")
    assert profile.correlation_pairs(flat, [("x", "y")], []).first().r is None


def test_static_settings_do_not_stop_a_running_session(spark, tmp_path):
    extra = {"spark.sql.warehouse.dir": str(tmp_path), "spark.sql.shuffle.partitions": "8"}
    assert build_session(extra=extra) is not None
