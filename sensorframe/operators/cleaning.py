"""From raw logger text to the masked and clean tables.

The cleaning job runs in four steps:

1. **Type** every line: a wall-clock timestamp from the date and time text
   and 13 doubles from decimal-comma text (:func:`parse_raw_readings`).
2. **Validate**: a line is rejected as ``blank``, ``no_date``,
   ``bad_timestamp`` or ``repeat`` (a further copy of an accepted
   ``(source_file, line_no)``); the copy kept is the earliest received
   (:func:`classify_lines`, :func:`validate_raw_readings`).
3. **Mask**: the -200 code becomes NULL (:func:`masked_readings`).
4. **Fill** every measure but NMHC linearly in time per logger and add
   calendar columns (:func:`clean_readings`).

Deduplication needs all copies of a line in one task, but few files are sent
twice. The line numbers alone tell which blocks of a file hold a line more than
once (:func:`repeated_blocks`); only raw lines of these blocks are sent to be
ranked, all others are typed where they are read. A table read in few pieces is
small and sent as a whole, so that its parsing runs on every shuffle partition.
Lines are partitioned on their file and a block of ``BLOCK_LINES`` line numbers:
the rank window reuses that partitioning, and no file concentrates work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.functions.scalar import (
    is_empty,
    parse_trimmed_decimal,
    split_date_time,
    timestamp_from_fields,
    trim_space,
    weekday_name,
)
from sensorframe.operators.impute import interpolate_time
from sensorframe.session import stored
from sensorframe.spec import DEFAULT_SPEC, SeriesSpec

LINE_META = ("device", "source_file", "line_no")
REASONS = ("blank", "no_date", "bad_timestamp", "repeat")
BLOCK_LINES = 1000
WORD = 64
MOST_REPEATED = 2_000_000


def _by_line_key(raw: DataFrame) -> DataFrame:
    block = F.floor(F.col("line_no") / BLOCK_LINES)
    return raw.withColumn("_block", block).repartition("source_file", "_block")


def typed_lines(raw: DataFrame, spec: SeriesSpec, repartition: bool = True) -> DataFrame:
    """Raw lines with ``ts``, typed measures and the first content-based reason.

    Each text cell is trimmed once in its own projection and the later steps
    refer to the trimmed column, so no cell is trimmed or split twice.
    """
    src = _by_line_key(raw) if repartition else raw
    block = ["_block"] if repartition else []
    trimmed = src.select(
        *block,
        *LINE_META,
        "received_at",
        trim_space("reading_date").alias("_d"),
        trim_space("reading_time").alias("_t"),
        *[trim_space(m).alias(m) for m in spec.measures],
    )
    dp, tp = split_date_time(F.col("_d"), F.col("_t"))
    blank = is_empty(F.col("_d")) & is_empty(F.col("_t"))
    for m in spec.measures:
        blank = blank & is_empty(F.col(m))
    fields = trimmed.select(
        *block,
        *LINE_META,
        "received_at",
        dp.alias("_dp"),
        tp.alias("_tp"),
        blank.alias("_blank"),
        is_empty(F.col("_d")).alias("_no_date"),
        *[parse_trimmed_decimal(F.col(m)).alias(m) for m in spec.measures],
    )
    typed = fields.select(
        *block,
        *LINE_META,
        "received_at",
        timestamp_from_fields(F.col("_dp"), F.col("_tp")).alias(spec.ts),
        *spec.measures,
        "_blank",
        "_no_date",
    )
    content_reason = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(F.col("_no_date"), F.lit("no_date"))
        .when(F.col(spec.ts).isNull(), F.lit("bad_timestamp"))
    )
    return typed.withColumn("_reason", content_reason).drop("_blank", "_no_date")


def parse_raw_readings(raw: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Typed raw lines: every line whose date and time form a timestamp.

    Repeated lines stay; the -200 code is still a number here. The station
    text and the unnamed trailing columns are dropped.
    """
    typed = typed_lines(raw, spec, repartition=False).drop("_reason")
    # A filter would be moved to the scan and read the date and time texts again.
    return typed.select(F.inline(F.when(F.col(spec.ts).isNotNull(), F.array(F.struct(*typed.columns)))))


def _candidate_rank() -> Column:
    """Row number within a line key, accepted candidates first, earliest first.

    Ranking all rows (rather than filtering candidates before the window)
    keeps the parsing on the far side of the line-key exchange: a filter
    below the window would be pushed into the scan.
    """
    w = Window.partitionBy("source_file", "_block", "line_no").orderBy(
        F.col("_reason").isNull().desc(), "received_at"
    )
    return F.row_number().over(w)


def _word_key() -> Column:
    return F.xxhash64("source_file", F.floor(F.col("line_no") / WORD)).alias("_word")


def repeated_blocks(raw: DataFrame) -> DataFrame:
    """``_word``: keys of the blocks of ``WORD`` lines that hold a line number twice.

    Each line sets the bit of its number, so a block with more lines than bits
    has a repeated one. Blocks with equal keys count as one, which can only add some.
    """
    bit = F.expr(f"shiftleft(1L, pmod(line_no, {WORD}))")
    blocks = raw.groupBy(_word_key()).agg(F.count("*").alias("lines"), F.bit_or(bit).alias("bits"))
    return blocks.where(F.col("lines") > F.coalesce(F.bit_count("bits"), F.lit(0))).select("_word")


def _ranked_lines(raw: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Typed lines with ``_rn``, each line's :func:`_candidate_rank` among its copies."""

    def ranked(lines: DataFrame) -> DataFrame:
        return typed_lines(lines, spec).withColumn("_rn", _candidate_rank()).drop("_block")

    if 2 * raw.rdd.getNumPartitions() < raw.sparkSession.sparkContext.defaultParallelism:
        return ranked(raw)
    repeated = stored(repeated_blocks(raw), "repeated")
    if repeated.count() > MOST_REPEATED:
        return ranked(raw)
    keyed, repeated = raw.withColumn("_word", _word_key()), F.broadcast(repeated)
    once = typed_lines(keyed.join(repeated, "_word", "left_anti"), spec, repartition=False)
    return once.withColumn("_rn", F.lit(1)).unionByName(ranked(keyed.join(repeated, "_word", "left_semi")))


def classify_lines(raw: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Every raw line, typed, with ``reason`` NULL when it is accepted.

    Among lines that pass the content checks, all but the earliest received
    copy of each ``(source_file, line_no)`` are ``repeat``.
    """
    reason = F.coalesce(
        F.col("_reason"), F.when(F.col("_rn") > 1, F.lit("repeat"))
    )
    return _ranked_lines(raw, spec).withColumn("reason", reason).drop("_reason", "_rn")


def validate_raw_readings(raw: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """The quarantine: one row per rejected raw line with its reason."""
    return classify_lines(raw, spec).where(F.col("reason").isNotNull()).select(
        *LINE_META, "received_at", "reason"
    )


def accepted_lines(raw: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Accepted lines, typed but not masked, each key once with its arrival time."""
    lines = _ranked_lines(raw, spec)
    accepted = (F.col("_rn") == 1) & F.col("_reason").isNull()
    kept = F.struct(*[c for c in lines.columns if c not in ("_rn", "_reason")])
    # A filter would be moved to the scan and read the date and time texts again.
    return lines.select(F.inline(F.when(accepted, F.array(kept))))


def mask_sentinel(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """The sentinel code becomes NULL; other values, negatives included, stay."""
    s = F.lit(spec.sentinel)
    return df.select(
        *[
            F.when(F.col(c) != s, F.col(c)).alias(c) if c in spec.measures else F.col(c)
            for c in df.columns
        ]
    )


def masked_readings(raw: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Each accepted line once, typed, with the sentinel and bad cells as NULL."""
    acc = accepted_lines(raw, spec)
    return mask_sentinel(acc.select(*LINE_META, spec.ts, *spec.measures), spec)


def add_calendar(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Month (1-12), hour (0-23) and English weekday name of ``ts``."""
    ts = F.col(spec.ts)
    return df.withColumns(
        {"month": F.month(ts), "hour": F.hour(ts), "weekday": weekday_name(ts)}
    )


def fill_masked(
    masked: DataFrame,
    spec: SeriesSpec = DEFAULT_SPEC,
    ends: DataFrame | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Fill the masked table's gaps in time and add calendar columns. With the
    ``ends`` of all days, ``masked`` may hold only the days to be filled.
    ``bucket`` only sets how the work is split."""
    filled = interpolate_time(masked, spec.imputed, spec, bucket, ends)
    return add_calendar(filled.select(*masked.columns), spec)


def clean_readings(raw: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """The clean table, computed lazily from raw lines."""
    return fill_masked(masked_readings(raw, spec), spec)


# Reference SQL (DuckDB, over a view ``raw_readings``) for the tests: the same
# tables written as plain window queries over each whole logger.
_NUM_SQL = (
    "CASE WHEN regexp_extract({c}, '^\\s*(-?[0-9]+(?:[.,][0-9]+)?)\\s*$', 1) <> '' "
    "THEN CAST(replace(regexp_extract({c}, '^\\s*(-?[0-9]+(?:[.,][0-9]+)?)\\s*$', 1), "
    "',', '.') AS DOUBLE) END"
)
_BLANK_SQL = "coalesce(regexp_matches({c}, '^\\s*$'), true)"
_TS_SQL = """CASE WHEN d_y <> '' AND t_h <> ''
     AND CAST(t_h AS INT) < 24 AND CAST(t_mi AS INT) < 60 AND CAST(t_s AS INT) < 60
     AND try_cast(printf('%04d-%02d-%02d', CAST(d_y AS INT), CAST(d_m AS INT),
                         CAST(d_d AS INT)) AS DATE) IS NOT NULL
    THEN make_timestamp(CAST(d_y AS BIGINT), CAST(d_m AS BIGINT), CAST(d_d AS BIGINT),
                        CAST(t_h AS BIGINT), CAST(t_mi AS BIGINT), CAST(t_s AS DOUBLE))
    END"""
_MEASURES_SQL = ", ".join(DEFAULT_SPEC.measures)

TYPED_LINES_SQL = f"""
parts AS (
  SELECT *,
    regexp_extract(reading_date, '^\\s*([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})\\s*$', 1) AS d_d,
    regexp_extract(reading_date, '^\\s*([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})\\s*$', 2) AS d_m,
    regexp_extract(reading_date, '^\\s*([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})\\s*$', 3) AS d_y,
    regexp_extract(reading_time, '^\\s*([0-9]{{1,2}})\\.([0-9]{{1,2}})\\.([0-9]{{1,2}})\\s*$', 1) AS t_h,
    regexp_extract(reading_time, '^\\s*([0-9]{{1,2}})\\.([0-9]{{1,2}})\\.([0-9]{{1,2}})\\s*$', 2) AS t_mi,
    regexp_extract(reading_time, '^\\s*([0-9]{{1,2}})\\.([0-9]{{1,2}})\\.([0-9]{{1,2}})\\s*$', 3) AS t_s
  FROM raw_readings
),
typed AS (
  SELECT device, source_file, line_no, received_at,
    {_TS_SQL} AS ts,
    {", ".join(_NUM_SQL.format(c=m) + " AS " + m for m in DEFAULT_SPEC.measures)},
    CASE WHEN {" AND ".join(_BLANK_SQL.format(c=c) for c in ("reading_date", "reading_time", *DEFAULT_SPEC.measures))}
           THEN 'blank'
         WHEN {_BLANK_SQL.format(c="reading_date")} THEN 'no_date'
         WHEN ({_TS_SQL}) IS NULL THEN 'bad_timestamp'
    END AS reason0
  FROM parts
),
classified AS (
  SELECT *, coalesce(reason0, CASE WHEN row_number() OVER (
      PARTITION BY source_file, line_no, reason0 IS NULL ORDER BY received_at) > 1
    THEN 'repeat' END) AS reason
  FROM typed
),
masked AS (
  SELECT device, source_file, line_no, ts,
    {", ".join(f"CASE WHEN {m} <> -200 THEN {m} END AS {m}" for m in DEFAULT_SPEC.measures)}
  FROM classified WHERE reason IS NULL
)"""

VALIDATE_RAW_READINGS_SQL = f"""WITH {TYPED_LINES_SQL}
SELECT device, source_file, line_no, received_at, reason
FROM classified WHERE reason IS NOT NULL"""

PARSE_RAW_READINGS_SQL = f"""WITH {TYPED_LINES_SQL}
SELECT device, source_file, line_no, received_at, ts, {_MEASURES_SQL}
FROM typed WHERE ts IS NOT NULL"""

MASKED_READINGS_SQL = f"WITH {TYPED_LINES_SQL}\nSELECT * FROM masked"


def _fill_sql(c: str) -> str:
    anchor = f"CASE WHEN {c} IS NOT NULL THEN {{'t': us, 'v': {c}}} END"
    win = "PARTITION BY device ORDER BY ts, source_file, line_no"
    return (
        f"last_value({anchor} IGNORE NULLS) OVER ({win} ROWS BETWEEN UNBOUNDED "
        f"PRECEDING AND CURRENT ROW) AS p_{c}, "
        f"first_value({anchor} IGNORE NULLS) OVER ({win} ROWS BETWEEN CURRENT ROW "
        f"AND UNBOUNDED FOLLOWING) AS n_{c}"
    )


def _filled_value_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NOT NULL THEN {c} WHEN p_{c} IS NULL THEN n_{c}.v "
        f"WHEN n_{c} IS NULL THEN p_{c}.v WHEN n_{c}.t = p_{c}.t THEN p_{c}.v "
        f"ELSE p_{c}.v + (n_{c}.v - p_{c}.v) * CAST(us - p_{c}.t AS DOUBLE) "
        f"/ CAST(n_{c}.t - p_{c}.t AS DOUBLE) END"
    )


CLEAN_LINES_SQL = f"""{TYPED_LINES_SQL},
anchored AS (
  SELECT *, {", ".join(_fill_sql(c) for c in DEFAULT_SPEC.imputed)}
  FROM (SELECT *, epoch_us(ts) AS us FROM masked)
),
clean AS (
  SELECT device, source_file, line_no, ts,
    {", ".join((_filled_value_sql(m) if m in DEFAULT_SPEC.imputed else m) + " AS " + m for m in DEFAULT_SPEC.measures)},
    CAST(month(ts) AS INTEGER) AS month, CAST(hour(ts) AS INTEGER) AS hour,
    dayname(ts) AS weekday
  FROM anchored
)"""

CLEAN_READINGS_SQL = f"WITH {CLEAN_LINES_SQL}\nSELECT * FROM clean"
