"""Plan checks: no Python row functions, and no window or aggregate that
gathers all lines into a single partition."""

import re

from pyspark.sql import functions as F

from sensorframe.operators import cleaning, impute
from sensorframe.plans import fleet, jobs
from sensorframe.spec import DEFAULT_SPEC


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_plan_stays_in_the_jvm(spark, sf_small):
    plan = _plan(fleet.clean_readings(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_scan_prunes_columns(spark, sf_small):
    df = fleet.native_series(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "unnamed_15" not in plan and "station" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_profiles_have_no_single_partition_step(spark, sf_small):
    for query in (fleet.describe_measures, fleet.correlation_matrix, fleet.daily_means, fleet.sensor_gaps):
        assert "SinglePartition" not in _plan(query(spark, sf_small))


def test_filling_sends_each_line_once(spark, sf_small):
    masked = fleet.masked(spark, sf_small)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        anchored = impute.nearest_observations(masked, DEFAULT_SPEC.imputed)
        plan = _plan(anchored)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # A join by other keys than those of the windows would send all lines again.
    assert plan.split("Window")[0].count("Exchange") == 0
    # Complete readings, by far the most, carry no anchors.
    assert anchored.where("t is not null and (_prev_t is not null or _next_t is not null)").count() == 0


def test_lines_stored_by_day_are_filled_where_they_are(spark, sf_small):
    masked = fleet.masked_once(spark, sf_small)
    # Made up for the test: a reading whose logger has no name.
    masked = masked.union(masked.limit(1).withColumn("device", F.lit(None).cast("string")))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = impute.stored_by_bucket(masked, 50_000)
        filled = cleaning.fill_masked(stored).drop(*impute.BUCKET)
        lines = _plan(filled).split("Window")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    below = next(part for part in lines[1:] if "FileScan" in part).split("FileScan")[0]
    assert "Exchange" not in lines[0] and "Exchange" not in below
    assert "REPARTITION_BY_COL" not in _plan(fleet.clean(spark, sf_small))
    other = cleaning.fill_masked(masked)
    assert filled.columns == other.columns and filled.count() == other.count() == masked.count()
    assert filled.exceptAll(other).count() == 0


def test_neighbours_on_both_sides_share_one_sort(spark, sf_small):
    masked = fleet.masked(spark, sf_small)
    for df in (impute.nearest_observations(masked, DEFAULT_SPEC.imputed), impute.filling_errors(masked)):
        # Lines that already carry observations are many times as long.
        assert len(re.findall(r"Sort \[_s#[^\]]* ts#", _plan(df).split("Initial Plan")[0])) == 1


def test_parsing_reads_each_text_once(spark, sf_small):
    plan = _plan(fleet.parse_raw_readings(spark, sf_small))
    assert "Filter (" not in plan and "PushedFilters: []" in plan
    assert fleet.parse_raw_readings(spark, sf_small).where("ts is null").count() == 0


def test_only_blocks_with_repeated_lines_are_sent(spark, sf_small, tmp_path):
    raw = fleet.raw(spark, sf_small)
    # Made up for the test: a line without a number, twice.
    odd = raw.limit(1).withColumn("line_no", F.lit(None).cast("int"))
    raw.union(odd).union(odd).repartitionByRange(16, "source_file", "line_no").write.parquet(f"{tmp_path}/many")
    many = spark.read.schema(raw.schema).parquet(f"{tmp_path}/many")
    found = cleaning.classify_lines(many)
    assert "LeftAnti" in _plan(found) and "LeftSemi" in _plan(found)
    # One piece is sent as a whole.
    whole = cleaning.classify_lines(many.coalesce(1))
    assert "LeftAnti" not in _plan(whole)
    cols = ["source_file", "line_no", "received_at", "ts", "t", "reason"]
    assert found.select(cols).exceptAll(whole.select(cols)).count() == 0
    assert found.count() == whole.count() == many.count()
    assert found.where("reason = 'repeat'").count() > found.where("reason = 'repeat' and line_no is null").count() == 1


def test_clean_table_is_stored_as_it_was_filled(spark, sf_small):
    plan = _plan(jobs.clean_by_month(fleet.masked_once(spark, sf_small))).split("Initial Plan")[0]
    assert plan.count("REPARTITION_BY_COL") == 1
