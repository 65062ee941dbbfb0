"""Fleet queries: each function reads the fleet tables stored under
``base_dir`` and returns one lazy DataFrame.

The signature is always ``(spark, base_dir, **parameters)``; parameters
default to the report's defaults (all dates, ``co_gt``). The clean table is
recomputed from raw lines inside each query, so every query is
self-contained; a production job would read the clean table written by
:func:`sensorframe.plans.jobs.run_cleaning_job` instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.operators import cleaning, distribution, impute, profile, timeseries
from sensorframe.operators.timeseries import DateLike
from sensorframe.plans import jobs
from sensorframe.session import new_state_dir, stored
from sensorframe.sources import sinks
from sensorframe.sources.tables import read_table
from sensorframe.spec import DEFAULT_SPEC

SPEC = DEFAULT_SPEC


def raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_readings")


def masked(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.masked_readings(raw(spark, base_dir))


def masked_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """The masked table, written once for queries that read it several times."""
    return stored(masked(spark, base_dir), "masked")


def masked_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The masked table, written once with each logger's day together, for filling."""
    lines = raw(spark, base_dir)
    return impute.stored_by_bucket(cleaning.masked_readings(lines), lines.count(), SPEC)


def clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.fill_masked(masked_by_day(spark, base_dir), SPEC).drop(*impute.BUCKET)


def clean_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean table, written once for queries that read it several times."""
    return stored(clean(spark, base_dir), "clean")


# --- cleaning -------------------------------------------------------------


def parse_raw_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed raw lines with a valid timestamp; copies and -200 kept."""
    return cleaning.parse_raw_readings(raw(spark, base_dir))


def cleaning_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Paths of the tables that one run of the cleaning job writes, by default
    to a new folder on the shared storage."""
    return jobs.run_cleaning_job(spark, base_dir, out_dir or new_state_dir(spark, "cleaning"))


def validate_raw_readings(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The quarantine table: rejected raw lines with the first reason that applies."""
    path = out_path or new_state_dir(spark, "quarantine")
    cleaning.validate_raw_readings(raw(spark, base_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def masked_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accepted line once, typed, sentinel and bad cells as NULL."""
    return masked(spark, base_dir)


def clean_readings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean table as the cleaning job writes it, beside the quarantine, the
    masked table and the missing-value report: masked lines with gaps filled in
    time per logger and calendar columns."""
    return jobs.read_clean_table(spark, cleaning_job(spark, base_dir, out_dir)["clean"])


def interpolate_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line and filled measure: the value after filling and whether it
    was filled."""
    m = masked_by_day(spark, base_dir)
    cols = list(SPEC.imputed)
    anchored = impute.nearest_observations(m, cols, SPEC)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("measure"),
                    impute.interpolated_value(c, SPEC).alias("value"),
                    (F.col(c).isNull() & impute.interpolated_value(c, SPEC).isNotNull()).alias(
                        "filled"
                    ),
                )
                for c in cols
            ]
        )
    )
    return anchored.select(SPEC.key, *SPEC.line_key, SPEC.ts, rows)


def fill_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line and filled measure: the masked value or the logger's median."""
    m = masked_once(spark, base_dir)
    cols = list(SPEC.imputed)
    with_medians = impute.fill_median(m, cols, SPEC)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("measure"),
                    F.coalesce(F.col(c), F.col(f"_median_{c}")).alias("value"),
                    (F.col(c).isNull() & F.col(f"_median_{c}").isNotNull()).alias("filled"),
                )
                for c in cols
            ]
        )
    )
    return with_medians.select(SPEC.key, *SPEC.line_key, rows)


def long_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean table, one row per line and measure."""
    return timeseries.long_series(clean(spark, base_dir), SPEC)


def duplicate_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logger timestamps held by more than one accepted line."""
    return profile.duplicate_timestamps(masked(spark, base_dir), SPEC)


def sensor_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive missing readings per logger and measure."""
    return profile.sensor_gaps(masked_by_day(spark, base_dir), SPEC)


def late_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted lines per logger arriving over 72 hours after their day."""
    return profile.late_lines(cleaning.accepted_lines(raw(spark, base_dir), SPEC), 72.0, SPEC)


def file_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared against received lines per uploaded file."""
    return profile.file_completeness(
        read_table(spark, base_dir, "uploads"), raw(spark, base_dir)
    )


def measure_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display label and selectability per measure."""
    return profile.measure_labels(read_table(spark, base_dir, "measures"))


# --- slices and resampling -------------------------------------------------


def filter_date_range(
    spark: SparkSession,
    base_dir: str,
    start: DateLike = dt.date(2021, 6, 1),
    end: DateLike = dt.date(2021, 6, 30),
    half_open: bool = False,
) -> DataFrame:
    """Clean lines from ``start`` to the midnight after ``end``."""
    # Filling adds and moves no line.
    kept = timeseries.filter_date_range(masked(spark, base_dir), start, end, half_open, SPEC)
    return kept.select(SPEC.key, *SPEC.line_key, SPEC.ts)


def filter_month(spark: SparkSession, base_dir: str, month: int = 3) -> DataFrame:
    """Clean lines of one calendar month, years pooled."""
    kept = timeseries.filter_month(masked(spark, base_dir), month, SPEC)
    return kept.select(SPEC.key, *SPEC.line_key, SPEC.ts)


def daily_means(
    spark: SparkSession, base_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Daily mean per logger and measure after filling, empty days included."""
    return timeseries.daily_means(clean(spark, base_dir), start, end, spec=SPEC)


def weekly_means(
    spark: SparkSession, base_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Monday-to-Sunday weekly means labelled by their Sunday."""
    return timeseries.weekly_means(clean(spark, base_dir), start, end, spec=SPEC)


def native_series(
    spark: SparkSession,
    base_dir: str,
    measure: str = "co_gt",
    start: DateLike = None,
    end: DateLike = None,
) -> DataFrame:
    """One measure's clean readings per logger, unaggregated."""
    return timeseries.native_series(clean(spark, base_dir), measure, start, end, SPEC)


def months_present(
    spark: SparkSession, base_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Calendar months with lines per logger."""
    return timeseries.months_present(masked(spark, base_dir), start, end, SPEC)


def station_daily_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily means per station, pooling the loggers placed there."""
    return timeseries.station_daily_means(
        clean(spark, base_dir),
        read_table(spark, base_dir, "devices"),
        read_table(spark, base_dir, "stations"),
        SPEC,
    )


# --- profiles --------------------------------------------------------------


def missing_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Percent missing per logger and measure before filling, ranked, as the
    cleaning job writes it beside the clean table."""
    return spark.read.parquet(cleaning_job(spark, base_dir, out_dir)["missing_report"])


def missing_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent missing per logger, month and measure."""
    return profile.missing_by_month(masked(spark, base_dir), SPEC)


def dataset_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line count and time extent per logger."""
    return profile.dataset_extent(masked(spark, base_dir), SPEC)


def describe_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact descriptive statistics per logger and measure."""
    return profile.describe_measures(clean(spark, base_dir), False, SPEC)


def approx_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Descriptive statistics with sketched quartiles per logger and measure."""
    return profile.describe_measures(clean(spark, base_dir), True, SPEC)


def skewness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population skewness per logger and measure."""
    return profile.skewness(clean(spark, base_dir), SPEC)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise-complete Pearson matrix per logger."""
    return profile.correlation_matrix(clean(spark, base_dir), SPEC)


def correlation_with_co(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each measure's rounded correlation with CO per logger, ranked."""
    return profile.correlation_with_target(clean(spark, base_dir), spec=SPEC)


def hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean per logger, hour of day and measure."""
    return profile.hourly_profile(clean(spark, base_dir), SPEC)


def weekday_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean per logger, weekday and measure."""
    return profile.weekday_profile(clean(spark, base_dir), SPEC)


def kpis(
    spark: SparkSession,
    base_dir: str,
    measure: str = "co_gt",
    start: DateLike = None,
    end: DateLike = None,
) -> DataFrame:
    """Mean, median, std, max and count of one measure per logger."""
    return profile.kpis(clean(spark, base_dir), measure, start, end, False, SPEC)


def approx_kpis(
    spark: SparkSession,
    base_dir: str,
    measure: str = "co_gt",
    start: DateLike = None,
    end: DateLike = None,
) -> DataFrame:
    """Key figures with a sketched median per logger."""
    return profile.kpis(clean(spark, base_dir), measure, start, end, True, SPEC)


def kpi_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key figures per logger as report card text."""
    return profile.kpi_text(kpis(spark, base_dir), SPEC)


# --- distributions ---------------------------------------------------------


def _values(
    spark: SparkSession,
    base_dir: str,
    measure: str,
    start: DateLike = None,
    end: DateLike = None,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    kept = timeseries.filter_date_range(clean(spark, base_dir), start, end, spec=SPEC)
    return kept.select(SPEC.key, *extra, F.col(measure).alias("value"))


def histogram_density(
    spark: SparkSession, base_dir: str, measure: str = "co_gt", bins: int = 40
) -> DataFrame:
    """40 equal-width density bins per logger."""
    return distribution.histogram_density(
        _values(spark, base_dir, measure), [SPEC.key], bins
    )


def histogram_auto(
    spark: SparkSession,
    base_dir: str,
    measure: str = "co_gt",
    start: DateLike = None,
    end: DateLike = None,
) -> DataFrame:
    """Round-width density bins per logger over a date slice."""
    return distribution.histogram_auto(
        _values(spark, base_dir, measure, start, end), [SPEC.key]
    )


def normal_curve(spark: SparkSession, base_dir: str, measure: str = "co_gt") -> DataFrame:
    """Normal reference density at 200 points per logger."""
    return distribution.normal_curve(_values(spark, base_dir, measure), [SPEC.key])


def monthly_box_stats(
    spark: SparkSession,
    base_dir: str,
    measure: str = "co_gt",
    start: DateLike = None,
    end: DateLike = None,
) -> DataFrame:
    """Exact monthly box statistics per logger."""
    values = _values(spark, base_dir, measure, start, end, (SPEC.ts,))
    return distribution.monthly_box_stats(values, [SPEC.key], SPEC.ts)


def approx_monthly_box_stats(
    spark: SparkSession, base_dir: str, measure: str = "co_gt"
) -> DataFrame:
    """Monthly box statistics per logger with sketched quartiles."""
    values = _values(spark, base_dir, measure, None, None, (SPEC.ts,))
    return distribution.monthly_box_stats(values, [SPEC.key], SPEC.ts, True).drop("label")


def monthly_outliers(
    spark: SparkSession,
    base_dir: str,
    measure: str = "co_gt",
    start: DateLike = None,
    end: DateLike = None,
) -> DataFrame:
    """The readings beyond their logger's monthly whiskers."""
    values = _values(
        spark, base_dir, measure, start, end, (*SPEC.line_key, SPEC.ts)
    ).withColumn("month", F.month(SPEC.ts))
    stats = distribution.box_stats(values, [SPEC.key, "month"])
    out = distribution.box_outliers(values, stats, [SPEC.key, "month"])
    return out.select(SPEC.key, *SPEC.line_key, SPEC.ts, "month", "value")



# --- export ----------------------------------------------------------------


def export_clean_csv(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the clean table as CSV and return the written fields as text.

    Without ``out_dir`` the files go to a fresh folder under the session's
    checkpoint folder.
    """
    path = out_dir or new_state_dir(spark, "clean-csv")
    sinks.write_clean_csv(clean(spark, base_dir), path, SPEC)
    return sinks.read_text_csv(spark, path, sinks.clean_csv_columns(SPEC))

# Reference SQL (DuckDB, over views named like the tables) that states what
# the queries above return; the tests compare each query with it.
_M = SPEC.measures
_IMP = SPEC.imputed
_W = cleaning.CLEAN_LINES_SQL
_LONG = " UNION ALL ".join(
    f"SELECT device, source_file, line_no, ts, '{m}' AS measure, {m} AS value FROM clean"
    for m in _M
)
_MASKED_LONG = " UNION ALL ".join(
    f"SELECT device, ts, '{m}' AS measure, {m} AS value FROM masked" for m in _M
)
_MONTHS = "['" + "', '".join(SPEC.month_labels) + "']"


def _round_sql(x: str, digits: int) -> str:
    scale = f"{10 ** digits}.0"
    return f"(round_even(({x}) * {scale}, 0) / {scale} + 0.0)"


def _grid_means_sql(bucket: str, step: str, name: str) -> str:
    return f"""WITH {_W},
clean_long AS ({_LONG}),
per_bucket AS (
  SELECT device, measure, {bucket} AS {name}, avg(value) AS mean, count(value) AS n
  FROM clean_long GROUP BY ALL),
span AS (SELECT device, min({name}) AS lo, max({name}) AS hi FROM per_bucket GROUP BY device),
grid AS (
  SELECT device, CAST(unnest(generate_series(lo, hi, INTERVAL {step})) AS DATE) AS {name}
  FROM span),
measures_list AS (SELECT unnest({list(_M)}) AS measure)
SELECT g.device, m.measure, g.{name}, p.mean, coalesce(p.n, 0) AS n
FROM grid g CROSS JOIN measures_list m
LEFT JOIN per_bucket p ON p.device = g.device AND p.{name} = g.{name} AND p.measure = m.measure"""


PARSE_RAW_READINGS_SQL = cleaning.PARSE_RAW_READINGS_SQL
VALIDATE_RAW_READINGS_SQL = cleaning.VALIDATE_RAW_READINGS_SQL
MASKED_READINGS_SQL = cleaning.MASKED_READINGS_SQL
CLEAN_READINGS_SQL = cleaning.CLEAN_READINGS_SQL

INTERPOLATE_TIME_SQL = f"WITH {_W}\n" + " UNION ALL ".join(
    f"SELECT device, source_file, line_no, ts, '{c}' AS measure, "
    f"{cleaning._filled_value_sql(c)} AS value, "
    f"({c} IS NULL AND ({cleaning._filled_value_sql(c)}) IS NOT NULL) AS filled FROM anchored"
    for c in _IMP
)

FILL_MEDIAN_SQL = (
    f"WITH {_W},\nmedians AS (SELECT device, "
    + ", ".join(f"median({c}) AS med_{c}" for c in _IMP)
    + " FROM masked GROUP BY device)\n"
    + " UNION ALL ".join(
        f"SELECT device, source_file, line_no, '{c}' AS measure, "
        f"coalesce({c}, med_{c}) AS value, ({c} IS NULL AND med_{c} IS NOT NULL) AS filled "
        f"FROM masked JOIN medians USING (device)"
        for c in _IMP
    )
)

LONG_SERIES_SQL = f"WITH {_W}\n{_LONG}"

DUPLICATE_TIMESTAMPS_SQL = f"""WITH {_W}
SELECT device, ts, count(*) AS lines FROM masked GROUP BY device, ts HAVING count(*) > 1"""

_ORDER = "ORDER BY ts, source_file, line_no"
SENSOR_GAPS_SQL = f"WITH {_W}\n" + " UNION ALL ".join(
    f"""SELECT device, '{m}' AS measure, min(ts) AS first_ts, max(ts) AS last_ts,
  count(*) AS lines, min(prev_ts) AS prev_ts, min(next_ts) AS next_ts
FROM (
  SELECT device, ts, {m} IS NULL AS is_null,
    row_number() OVER (PARTITION BY device {_ORDER})
      - row_number() OVER (PARTITION BY device, {m} IS NULL {_ORDER}) AS run,
    last_value(CASE WHEN {m} IS NOT NULL THEN ts END IGNORE NULLS) OVER (
      PARTITION BY device {_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_ts,
    first_value(CASE WHEN {m} IS NOT NULL THEN ts END IGNORE NULLS) OVER (
      PARTITION BY device {_ORDER} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_ts
  FROM masked)
WHERE is_null GROUP BY device, run"""
    for m in _M
)

LATE_LINES_SQL = f"""WITH {_W},
delays AS (
  SELECT device, epoch_us(received_at)
    - epoch_us(CAST(CAST(ts AS DATE) + 1 AS TIMESTAMP)) AS d
  FROM classified WHERE reason IS NULL)
SELECT device, count(*) AS lines, count(*) FILTER (WHERE d > 259200000000) AS late_72h,
  max(d) / 3600000000.0 AS max_delay_hours
FROM delays GROUP BY device"""

FILE_COMPLETENESS_SQL = """
SELECT u.upload_id, u.source_file, u.received_at,
  CAST(u.declared_lines - 1 AS INTEGER) AS expected_lines,
  coalesce(r.n, 0) AS received_lines,
  (u.declared_lines - 1) - coalesce(r.n, 0) AS missing_lines,
  (u.declared_lines - 1) - coalesce(r.n, 0) > 0 AS truncated
FROM uploads u
LEFT JOIN (SELECT source_file, received_at, count(DISTINCT line_no) AS n
           FROM raw_readings GROUP BY ALL) r
  ON r.source_file = u.source_file AND r.received_at = u.received_at"""

MEASURE_LABELS_SQL = """
SELECT measure, column_name, description || ' (' || unit || ')' AS label, selectable
FROM measures"""

FILTER_DATE_RANGE_SQL = f"""WITH {_W}
SELECT device, source_file, line_no, ts FROM clean
WHERE ts >= TIMESTAMP '2021-06-01 00:00:00' AND ts <= TIMESTAMP '2021-07-01 00:00:00'"""

FILTER_MONTH_SQL = f"""WITH {_W}
SELECT device, source_file, line_no, ts FROM clean WHERE month(ts) = 3"""

DAILY_MEANS_SQL = _grid_means_sql("CAST(ts AS DATE)", "1 DAY", "day")
WEEKLY_MEANS_SQL = _grid_means_sql(
    "CAST(date_trunc('week', ts) AS DATE) + 6", "7 DAY", "week_end"
)

NATIVE_SERIES_SQL = f"""WITH {_W}
SELECT device, source_file, line_no, ts, co_gt AS value FROM clean"""

MONTHS_PRESENT_SQL = f"""WITH {_W}
SELECT DISTINCT device, CAST(month(ts) AS INTEGER) AS month,
  {_MONTHS}[month(ts)] AS label
FROM clean"""

STATION_DAILY_MEANS_SQL = f"""WITH {_W},
clean_long AS ({_LONG}),
placed AS (
  SELECT DISTINCT d.serial, s.station_code
  FROM devices d JOIN stations s ON s.station_id = d.station_id)
SELECT p.station_code, CAST(l.ts AS DATE) AS day, l.measure,
  sum(l.value) / count(l.value) AS mean, count(l.value) AS n
FROM clean_long l JOIN placed p ON p.serial = l.device
GROUP BY ALL"""

MISSING_REPORT_SQL = f"""WITH {_W},
counts AS (
  SELECT device, measure, count(*) AS lines, count(*) FILTER (WHERE value IS NULL) AS missing
  FROM ({_MASKED_LONG}) GROUP BY ALL),
pct AS (SELECT device, measure, {_round_sql("missing * 100.0 / lines", 2)} AS pct_missing
        FROM counts)
SELECT device, measure, pct_missing,
  CAST(row_number() OVER (PARTITION BY device ORDER BY pct_missing DESC, measure) AS INTEGER)
    AS rank
FROM pct"""

MISSING_BY_MONTH_SQL = f"""WITH {_W}
SELECT device, CAST(date_trunc('month', ts) AS DATE) AS month, measure,
  count(*) AS lines, count(*) FILTER (WHERE value IS NULL) AS missing,
  count(*) FILTER (WHERE value IS NULL) * 100.0 / count(*) AS pct_missing
FROM ({_MASKED_LONG}) GROUP BY ALL"""

DATASET_EXTENT_SQL = f"""WITH {_W}
SELECT device, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts,
  CAST(min(ts) AS DATE) AS first_day, CAST(max(ts) AS DATE) AS last_day
FROM clean GROUP BY device"""

DESCRIBE_MEASURES_SQL = f"""WITH {_W}
SELECT device, measure, count(value) AS count, avg(value) AS mean,
  stddev_samp(value) AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
  quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM ({_LONG}) GROUP BY device, measure"""

SKEWNESS_SQL = f"""WITH {_W},
l AS ({_LONG}),
m AS (
  SELECT device, measure, avg(value) AS mu, count(value) AS n,
    min(value) < max(value) AS varies
  FROM l GROUP BY ALL),
c AS (
  SELECT l.device, l.measure, any_value(m.n) AS n, any_value(m.varies) AS varies,
    avg(power(l.value - m.mu, 2)) AS m2, avg(power(l.value - m.mu, 3)) AS m3
  FROM l JOIN m USING (device, measure) GROUP BY ALL)
SELECT device, measure, n,
  CASE WHEN n > 0 AND varies AND m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness
FROM c"""


def _pair_sql(a: str, b: str) -> str:
    if a == b:
        r = f"CASE WHEN regr_sxx({b}, {a}) > 0 THEN 1.0 END"
    else:
        r = (
            f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 THEN "
            f"greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / "
            f"sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})))) END"
        )
    return (
        f"SELECT device, '{a}' AS measure_a, '{b}' AS measure_b, "
        f"regr_count({b}, {a}) AS n_pairs, {r} AS r FROM clean GROUP BY device"
    )


CORRELATION_MATRIX_SQL = f"WITH {_W}\n" + " UNION ALL ".join(
    _pair_sql(a, b) for a in _M for b in _M
)

CORRELATION_WITH_CO_SQL = f"""WITH {_W},
pairs AS ({" UNION ALL ".join(_pair_sql("co_gt", m) for m in _M if m != "co_gt")}),
rounded AS (SELECT device, measure_b AS measure, {_round_sql("r", 3)} AS r FROM pairs)
SELECT device, measure, r,
  CAST(row_number() OVER (PARTITION BY device ORDER BY r DESC NULLS LAST, measure) AS INTEGER)
    AS rank
FROM rounded"""

HOURLY_PROFILE_SQL = f"""WITH {_W}
SELECT device, CAST(hour(ts) AS INTEGER) AS hour, measure, avg(value) AS mean,
  count(value) AS n
FROM ({_LONG}) GROUP BY ALL"""

WEEKDAY_PROFILE_SQL = f"""WITH {_W}
SELECT device, CAST(isodow(ts) AS INTEGER) AS day_no, dayname(ts) AS weekday, measure,
  avg(value) AS mean, count(value) AS n
FROM ({_LONG}) GROUP BY ALL"""

_KPIS_BODY = """
SELECT device, avg(co_gt) AS mean, median(co_gt) AS median, stddev_samp(co_gt) AS std,
  max(co_gt) AS max, count(co_gt) AS count
FROM clean GROUP BY device"""
KPIS_SQL = f"WITH {_W}{_KPIS_BODY}"


def _fixed2_sql(x: str) -> str:
    return f"coalesce(printf('%.2f', {_round_sql(x, 2)}), 'nan')"


KPI_TEXT_SQL = f"""WITH {_W},
k AS ({_KPIS_BODY})
SELECT device, {_fixed2_sql("mean")} AS mean, {_fixed2_sql("median")} AS median,
  {_fixed2_sql("std")} AS std, {_fixed2_sql("max")} AS max,
  format('{{:,}}', count) AS count
FROM k"""

HISTOGRAM_DENSITY_SQL = f"""WITH {_W},
v AS (SELECT device, co_gt AS value FROM clean WHERE co_gt IS NOT NULL),
s AS (
  SELECT device, count(*) AS n,
    CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
    CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM v GROUP BY device),
e AS (SELECT device, n, lo, (hi - lo) / 40.0 AS w FROM s),
g AS (SELECT v.device, v.value, e.lo, e.w, CAST(floor((v.value - e.lo) / e.w) AS INTEGER) AS b0
      FROM v JOIN e USING (device)),
b AS (
  SELECT device, least(greatest(
    CASE WHEN value < lo + b0 * w THEN b0 - 1
         WHEN value >= lo + (b0 + 1) * w THEN b0 + 1 ELSE b0 END, 0), 39) AS bin
  FROM g),
c AS (SELECT device, bin, count(*) AS cnt FROM b GROUP BY ALL),
grid AS (SELECT device, n, lo, w, CAST(unnest(generate_series(0, 39)) AS INTEGER) AS bin FROM e)
SELECT grid.device, grid.bin, lo + grid.bin * w AS lower, lo + (grid.bin + 1) * w AS upper,
  coalesce(cnt, 0) AS count, coalesce(cnt, 0) / (n * w) AS density
FROM grid LEFT JOIN c ON c.device = grid.device AND c.bin = grid.bin"""

NORMAL_CURVE_SQL = f"""WITH {_W},
s AS (
  SELECT device, avg(co_gt) AS m, stddev_samp(co_gt) AS sd, min(co_gt) AS lo, max(co_gt) AS hi
  FROM clean WHERE co_gt IS NOT NULL GROUP BY device),
p AS (
  SELECT device, m, sd, CAST(unnest(generate_series(0, 199)) AS INTEGER) AS point, lo, hi FROM s),
x AS (SELECT device, m, sd, point, lo + point * ((hi - lo) / 199.0) AS x FROM p)
SELECT device, point, x,
  CASE WHEN sd > 0 THEN exp(-(((x - m) / sd) * ((x - m) / sd)) / 2.0)
    / (sd * sqrt(2.0 * pi())) END AS density
FROM x"""

_BOX_CTE = f"""v AS (
  SELECT device, source_file, line_no, ts, CAST(month(ts) AS INTEGER) AS month,
    co_gt AS value
  FROM clean WHERE co_gt IS NOT NULL),
q AS (
  SELECT device, month, count(*) AS n, quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM v GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q),
w AS (
  SELECT f.device, f.month, any_value(f.n) AS n, any_value(f.q1) AS q1,
    any_value(f.median) AS median, any_value(f.q3) AS q3,
    least(any_value(f.q1), min(v.value) FILTER (WHERE v.value >= f.lo_f)) AS whisker_low,
    greatest(any_value(f.q3), max(v.value) FILTER (WHERE v.value <= f.hi_f)) AS whisker_high
  FROM f JOIN v USING (device, month) GROUP BY ALL)"""

MONTHLY_BOX_STATS_SQL = f"""WITH {_W},
{_BOX_CTE}
SELECT w.device, w.month, {_MONTHS}[w.month] AS label, w.n, w.q1, w.median, w.q3,
  w.whisker_low, w.whisker_high,
  count(*) FILTER (WHERE v.value < w.whisker_low OR v.value > w.whisker_high) AS outliers
FROM w JOIN v USING (device, month)
GROUP BY ALL"""

MONTHLY_OUTLIERS_SQL = f"""WITH {_W},
{_BOX_CTE}
SELECT v.device, v.source_file, v.line_no, v.ts, v.month, v.value
FROM v JOIN w USING (device, month)
WHERE v.value < w.whisker_low OR v.value > w.whisker_high"""
