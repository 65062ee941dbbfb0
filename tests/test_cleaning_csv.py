"""The cleaning chain on a small dirty logger CSV, end to end."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorframe.operators import cleaning, profile, timeseries
from sensorframe.sources.tables import drop_unnamed_columns, read_locale_csv
from sensorframe.spec import SeriesSpec

# Invented lines for the test: both sentinel spellings, a blank cell, an
# out-of-order line, gaps at both ends, an empty day, a missing date, an
# impossible date and a blank line.
DIRTY = """Date;Time;CO(GT);PT08.S1(CO);NMHC(GT);;
30/01/2021;23.00.00;-200;1000;-200;;
31/01/2021;00.00.00;1,0;1100;40;;
31/01/2021;05.00.00;2,0;1600;-200;;
31/01/2021;01.00.00;-200,0;;-200;;
31/01/2021;04.00.00;-200;1500;-200;;
01/02/2021;00.00.00;4,0;-200;60;;
03/02/2021;03.00.00;-200;900;-200;;
;06.00.00;9,9;999;9;;
31/02/2021;06.00.00;9,9;999;9;;
;;;;;;
"""

SPEC3 = SeriesSpec(measures=("co_gt", "pt08_s1_co", "nmhc_gt"), not_imputed=("nmhc_gt",))


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("csv") / "logger.csv"
    path.write_text(DIRTY)
    text = drop_unnamed_columns(read_locale_csv(spark, str(path))).coalesce(1)
    named = text.toDF("reading_date", "reading_time", "co_gt", "pt08_s1_co", "nmhc_gt")
    return named.select(
        F.lit("dev").alias("device"),
        F.lit("STA/dev/20210130.csv").alias("source_file"),
        (F.monotonically_increasing_id() + 2).cast("int").alias("line_no"),
        F.lit(dt.datetime(2021, 2, 4)).cast("timestamp").alias("received_at"),
        "*",
    )


def test_clean_table(raw):
    clean = cleaning.clean_readings(raw, SPEC3).orderBy("ts").collect()
    got = [(r.ts, r.co_gt, r.pt08_s1_co, r.nmhc_gt, r.weekday) for r in clean]
    want = [
        (dt.datetime(2021, 1, 30, 23), 1.0, 1000.0, None, "Saturday"),
        (dt.datetime(2021, 1, 31, 0), 1.0, 1100.0, 40.0, "Sunday"),
        (dt.datetime(2021, 1, 31, 1), 1.2, 1200.0, None, "Sunday"),
        (dt.datetime(2021, 1, 31, 4), 1.8, 1500.0, None, "Sunday"),
        (dt.datetime(2021, 1, 31, 5), 2.0, 1600.0, None, "Sunday"),
        (dt.datetime(2021, 2, 1, 0), 4.0, 1410.0, 60.0, "Monday"),
        (dt.datetime(2021, 2, 3, 3), 4.0, 900.0, None, "Wednesday"),
    ]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[0] == w[0] and g[4] == w[4] and g[3] == w[3]
        assert g[1] == pytest.approx(w[1]) and g[2] == pytest.approx(w[2])


def test_quarantine_reasons(raw):
    reasons = sorted(r.reason for r in cleaning.validate_raw_readings(raw, SPEC3).collect())
    assert reasons == ["bad_timestamp", "blank", "no_date"]


def test_missing_report(raw):
    masked = cleaning.masked_readings(raw, SPEC3)
    got = {r.measure: (r.pct_missing, r.rank) for r in profile.missing_report(masked, SPEC3).collect()}
    assert got == {"nmhc_gt": (71.43, 1), "co_gt": (57.14, 2), "pt08_s1_co": (28.57, 3)}


def test_slices_and_means(raw):
    clean = cleaning.clean_readings(raw, SPEC3)
    one_day = timeseries.filter_date_range(clean, "2021-01-31", "2021-01-31", spec=SPEC3)
    assert one_day.count() == 5
    assert timeseries.filter_date_range(clean, "2021-01-31", "2021-01-31", True, SPEC3).count() == 4
    k = profile.kpis(clean, "co_gt", "2021-01-31", "2021-01-31", spec=SPEC3).first()
    assert (round(k.mean, 2), round(k.median, 2), round(k.std, 2), k.max, k["count"]) == (
        2.0, 1.8, 1.19, 4.0, 5)
    daily = timeseries.daily_means(clean, measures=["co_gt"], spec=SPEC3).orderBy("day").collect()
    assert [(r.day.day, r.mean) for r in daily] == [
        (30, 1.0), (31, pytest.approx(1.5)), (1, 4.0), (2, None), (3, 4.0)]
    weekly = timeseries.weekly_means(clean, measures=["co_gt"], spec=SPEC3).orderBy("week_end").collect()
    assert [(r.week_end, r.mean) for r in weekly] == [
        (dt.date(2021, 1, 31), pytest.approx(1.4)), (dt.date(2021, 2, 7), 4.0)]
