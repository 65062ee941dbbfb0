"""Jobs that write tables, read back from where they wrote them."""

import json
import os

import pytest

from sensorframe.operators import cleaning
from sensorframe.plans import fleet
from tests.oracle import assert_same


def test_cleaning_job_writes_its_tables(spark, sf_small, tmp_path):
    clean = fleet.clean_readings(spark, sf_small, str(tmp_path))
    assert_same(clean, fleet.CLEAN_READINGS_SQL, sf_small, rel=1e-7)
    for table, sql in {
        "masked": fleet.MASKED_READINGS_SQL,
        "quarantine": fleet.VALIDATE_RAW_READINGS_SQL,
        "missing_report": fleet.MISSING_REPORT_SQL,
    }.items():
        assert_same(spark.read.parquet(str(tmp_path / table)), sql, sf_small, rel=1e-7)


def test_rejected_lines_are_quarantined(spark, sf_small, tmp_path):
    path = str(tmp_path / "quarantine")
    rejected = fleet.validate_raw_readings(spark, sf_small, path)
    assert spark.read.parquet(path).count() == rejected.count() > 0
    raw = fleet.raw(spark, sf_small)
    assert raw.count() == rejected.count() + cleaning.masked_readings(raw).count()
