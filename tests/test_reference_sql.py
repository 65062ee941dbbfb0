"""Each query against the DuckDB SQL that states its result."""

import os

import pytest

from sensorframe.plans import fleet
from tests.oracle import assert_same

CASES = {
    "parse_raw_readings": (fleet.parse_raw_readings, fleet.PARSE_RAW_READINGS_SQL),
    "validate_raw_readings": (fleet.validate_raw_readings, fleet.VALIDATE_RAW_READINGS_SQL),
    "masked_readings": (fleet.masked_readings, fleet.MASKED_READINGS_SQL),
    "clean_readings": (fleet.clean_readings, fleet.CLEAN_READINGS_SQL),
    "interpolate_time": (fleet.interpolate_time, fleet.INTERPOLATE_TIME_SQL),
    "fill_median": (fleet.fill_median, fleet.FILL_MEDIAN_SQL),
    "long_series": (fleet.long_series, fleet.LONG_SERIES_SQL),
    "duplicate_timestamps": (fleet.duplicate_timestamps, fleet.DUPLICATE_TIMESTAMPS_SQL),
    "sensor_gaps": (fleet.sensor_gaps, fleet.SENSOR_GAPS_SQL),
    "late_lines": (fleet.late_lines, fleet.LATE_LINES_SQL),
    "file_completeness": (fleet.file_completeness, fleet.FILE_COMPLETENESS_SQL),
    "measure_labels": (fleet.measure_labels, fleet.MEASURE_LABELS_SQL),
    "filter_date_range": (fleet.filter_date_range, fleet.FILTER_DATE_RANGE_SQL),
    "filter_month": (fleet.filter_month, fleet.FILTER_MONTH_SQL),
    "daily_means": (fleet.daily_means, fleet.DAILY_MEANS_SQL),
    "weekly_means": (fleet.weekly_means, fleet.WEEKLY_MEANS_SQL),
    "native_series": (fleet.native_series, fleet.NATIVE_SERIES_SQL),
    "months_present": (fleet.months_present, fleet.MONTHS_PRESENT_SQL),
    "station_daily_means": (fleet.station_daily_means, fleet.STATION_DAILY_MEANS_SQL),
    "missing_report": (fleet.missing_report, fleet.MISSING_REPORT_SQL),
    "missing_by_month": (fleet.missing_by_month, fleet.MISSING_BY_MONTH_SQL),
    "dataset_extent": (fleet.dataset_extent, fleet.DATASET_EXTENT_SQL),
    "describe_measures": (fleet.describe_measures, fleet.DESCRIBE_MEASURES_SQL),
    "skewness": (fleet.skewness, fleet.SKEWNESS_SQL),
    "correlation_matrix": (fleet.correlation_matrix, fleet.CORRELATION_MATRIX_SQL),
    "correlation_with_co": (fleet.correlation_with_co, fleet.CORRELATION_WITH_CO_SQL),
    "hourly_profile": (fleet.hourly_profile, fleet.HOURLY_PROFILE_SQL),
    "weekday_profile": (fleet.weekday_profile, fleet.WEEKDAY_PROFILE_SQL),
    "kpis": (fleet.kpis, fleet.KPIS_SQL),
    "kpi_text": (fleet.kpi_text, fleet.KPI_TEXT_SQL),
    "histogram_density": (fleet.histogram_density, fleet.HISTOGRAM_DENSITY_SQL),
    "normal_curve": (fleet.normal_curve, fleet.NORMAL_CURVE_SQL),
    "monthly_box_stats": (fleet.monthly_box_stats, fleet.MONTHLY_BOX_STATS_SQL),
    "monthly_outliers": (fleet.monthly_outliers, fleet.MONTHLY_OUTLIERS_SQL),
}

# Nulls, repeated rows and repeated keys matter most where lines are typed,
# deduplicated and filled, and where missing values are counted.
ODD_CASES = (
    "validate_raw_readings",
    "masked_readings",
    "clean_readings",
    "missing_report",
    "sensor_gaps",
    "correlation_matrix",
    "daily_means",
    "kpi_text",
)
PARAMS = [("sf0.001", n) for n in sorted(CASES)] + [("odd", n) for n in ODD_CASES]


@pytest.mark.parametrize("folder, name", PARAMS)
def test_query_matches_reference_sql(spark, data_root, folder, name):
    table_dir = os.path.join(data_root, folder)
    if not os.path.isdir(table_dir):
        table_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    query, sql = CASES[name]
    assert_same(query(spark, table_dir), sql, table_dir, rel=1e-7, abs_=1e-9)
