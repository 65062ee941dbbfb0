"""Gap filling of logger series.

:func:`interpolate_time` fills a missing reading linearly in elapsed time
between the nearest earlier and later observations of the same logger;
before the first or after the last observation it copies the nearest one.

A window over a whole logger would put every line of that logger in one
task, and one logger may hold a large share of the fleet's lines. Instead
the lines are cut into buckets (calendar days by default) and:

1. a window partitioned by ``(logger, bucket)`` finds the nearest earlier and
   later observation inside the bucket;
2. an aggregate keeps each bucket's first and last observation per measure,
   one small row per logger-day;
3. a window over that small table carries the last observation forward and
   the first one backward across buckets, also across buckets with none;
4. a join on ``(logger, bucket)`` brings the carried anchors back to the
   lines, where they stand in for in-bucket anchors that do not exist.

A bucket holds at most a day of one logger's lines, however large the
fleet grows, and the anchor table has one row per logger-day.

Steps 1, 2 and 4 need the lines of a bucket in one task. :func:`stored_by_bucket`
writes a table in that order, so that no step has to send its lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.operators.quantiles import aggregate_with_quantiles, join_groups
from sensorframe.session import stored_in_buckets
from sensorframe.spec import DEFAULT_SPEC, SeriesSpec

# A series, its name without NULLs, and a bucket of its lines.
BUCKET = ("_s", "_unnamed", "_b")
LEAST_LINES = 10_000
MOST_LINES = 1_000_000


def observation(c: str, spec: SeriesSpec) -> Column:
    """The line as an anchor for column ``c``, NULL where ``c`` is NULL.

    Fields follow the line order, so comparing anchors compares lines.
    """
    return F.when(
        F.col(c).isNotNull(),
        F.struct(
            F.col(spec.ts).alias("ts"),
            *[F.col(k) for k in spec.line_key],
            F.col(c).alias("v"),
        ),
    )


def neighbour(function: str, c: str, part: Sequence[str], spec: SeriesSpec) -> Column:
    """The nearest :func:`observation` of ``c`` before (``lag``) or after (``lead``)
    each line within ``part``. Both need the lines in one order, sorted once."""
    order = ", ".join(f"`{k}`" for k in spec.order)
    keys = ", ".join(f"`{k}`" for k in spec.line_key)
    anchor = f"IF(`{c}` IS NULL, NULL, STRUCT(`{spec.ts}` AS ts, {keys}, `{c}` AS v))"
    return F.expr(f"{function}({anchor}) IGNORE NULLS OVER (PARTITION BY {', '.join(part)} ORDER BY {order})")


def with_series(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """``df`` with its series in columns without NULLs, on which windows and joins agree."""
    name = F.coalesce(F.col(spec.key).cast("string"), F.lit(""))
    return df.withColumns({"_s": name, "_unnamed": F.isnull(spec.key)})


def with_bucket(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, bucket: Column | None = None) -> DataFrame:
    """``df`` with the columns :data:`BUCKET`, by calendar day unless ``bucket`` is given."""
    return with_series(df, spec).withColumn("_b", bucket if bucket is not None else F.to_date(F.col(spec.ts)))


def stored_by_bucket(
    df: DataFrame, lines: int, spec: SeriesSpec = DEFAULT_SPEC, bucket: Column | None = None
) -> DataFrame:
    """:func:`with_bucket`, written once with the lines of each bucket together.

    Filling reads such a table without sending its lines. ``lines``, about their
    number, only sets how many tasks share them.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks = max(min(cores, lines // LEAST_LINES), lines // MOST_LINES, 1)
    return stored_in_buckets(with_bucket(df, spec, bucket), "lines", BUCKET, spec.order, tasks)


def bucket_ends(
    df: DataFrame, cols: Sequence[str], spec: SeriesSpec = DEFAULT_SPEC, by: Sequence[str] = ("_b",)
) -> DataFrame:
    """First and last observation of each column per series and bucket ``_b``."""
    return df.groupBy(spec.key, *by).agg(
        *[F.max(observation(c, spec)).alias(f"_last_{c}") for c in cols],
        *[F.min(observation(c, spec)).alias(f"_first_{c}") for c in cols],
    )


def carried_anchors(ends: DataFrame, cols: Sequence[str], spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """``_cp_<c>`` and ``_cn_<c>``: the last observation before each bucket and
    the first one after it, over one small row per series and bucket."""
    earlier = Window.partitionBy(spec.key).orderBy("_b")
    later = Window.partitionBy(spec.key).orderBy(F.col("_b").desc())
    before, after = (w.rowsBetween(Window.unboundedPreceding, -1) for w in (earlier, later))
    return ends.withColumns(
        {f"_cp_{c}": F.last(f"_last_{c}", ignorenulls=True).over(before) for c in cols}
        | {f"_cn_{c}": F.last(f"_first_{c}", ignorenulls=True).over(after) for c in cols}
    )


def with_anchors(
    df: DataFrame,
    cols: Sequence[str],
    spec: SeriesSpec,
    bucket: Column | None = None,
    ends: DataFrame | None = None,
    gaps_only: bool = False,
) -> DataFrame:
    """``df`` with the observations nearest to each line: ``_p_<c>`` and ``_n_<c>``
    within its bucket, ``_cp_<c>`` and ``_cn_<c>`` outside it. ``gaps_only`` leaves
    out the former where ``c`` is observed. Lines from :func:`stored_by_bucket` keep
    their buckets."""
    together = set(BUCKET) <= set(df.columns)
    lines = df if together else with_bucket(df, spec, bucket)
    # First and last observation of each bucket, then carried across buckets.
    ends = bucket_ends(lines, cols, spec, BUCKET) if ends is None else with_series(ends, spec)
    carried = carried_anchors(ends, cols, spec).select(
        *BUCKET, *[f"_c{side}_{c}" for c in cols for side in "pn"]
    )
    if not together:
        lines = lines.repartition(*BUCKET)
    # Sorted before the observations are made, while the lines are short.
    lines = lines.sortWithinPartitions(*BUCKET, *spec.order)
    near = {}
    for c in cols:
        for name, function in ((f"_p_{c}", "lag"), (f"_n_{c}", "lead")):
            found = neighbour(function, c, BUCKET, spec)
            near[name] = F.when(F.isnull(c), found) if gaps_only else found
    return lines.withColumns(near).join(carried, list(BUCKET), "left")


def nearest_observations(
    df: DataFrame,
    cols: Sequence[str],
    spec: SeriesSpec = DEFAULT_SPEC,
    bucket: Column | None = None,
    ends: DataFrame | None = None,
) -> DataFrame:
    """Add ``_prev_<c>`` and ``_next_<c>`` anchors for every column in ``cols``.

    Where ``c`` is NULL, ``_prev_<c>`` is the nearest line before this one (in
    ``spec.order``, within the same series) whose ``c`` is not NULL, and
    ``_next_<c>`` the nearest one after it; each is a struct
    ``(ts, <line key>, v)`` or NULL when no such line exists. Where ``c`` is
    observed both are NULL, which keeps the many complete lines short.
    ``bucket`` (default: the calendar day of ``ts``) only sets how the work is
    split. ``ends`` of all buckets, from :func:`bucket_ends`, lets ``df`` hold
    whole buckets of a series instead of all of them.
    """
    return with_anchors(df, cols, spec, bucket, ends, gaps_only=True).select(
        *df.columns,
        *[
            F.when(F.isnull(c), F.coalesce(f"_{side}_{c}", f"_c{side}_{c}")).alias(f"_{name}_{c}")
            for side, name in (("p", "prev"), ("n", "next"))
            for c in cols
        ],
    )


def interpolated_value(c: str, spec: SeriesSpec = DEFAULT_SPEC) -> Column:
    """The filled value of ``c`` from the anchors of :func:`nearest_observations`."""
    return F.coalesce(F.col(c), between(F.col(f"_prev_{c}"), F.col(f"_next_{c}"), spec))


def between(p: Column, n: Column, spec: SeriesSpec = DEFAULT_SPEC) -> Column:
    """The value at a line's time on the straight line from anchor ``p`` to ``n``;
    that of the only one if the other is missing."""
    ts = F.col(spec.ts)
    dt = F.timestamp_diff("MICROSECOND", p["ts"], ts).cast("double")
    span = F.timestamp_diff("MICROSECOND", p["ts"], n["ts"]).cast("double")
    return (
        F.when(p.isNull(), n["v"])
        .when(n.isNull(), p["v"])
        .when(span == 0, p["v"])
        .otherwise(p["v"] + (n["v"] - p["v"]) * dt / span)
    )


def interpolate_time(
    df: DataFrame,
    cols: Sequence[str],
    spec: SeriesSpec = DEFAULT_SPEC,
    bucket: Column | None = None,
    ends: DataFrame | None = None,
) -> DataFrame:
    """Fill NULLs of ``cols`` linearly in time within each series.

    With nearest observations ``(t0, v0)`` before and ``(t1, v1)`` after in
    the order ``spec.order``, a gap takes ``v0 + (v1 - v0) * (t - t0) /
    (t1 - t0)``, or ``v0`` when ``t1 = t0``. Observed values, row count and
    all other columns are unchanged; a column NULL throughout a series stays
    NULL. ``bucket`` only sets how the work is split, never the result; ``ends``
    is that of :func:`nearest_observations`.
    """
    anchored = nearest_observations(df, cols, spec, bucket, ends)
    return anchored.select(
        *[
            interpolated_value(c, spec).alias(c) if c in cols else F.col(c)
            for c in df.columns
        ]
    )


def fill_median(
    df: DataFrame, cols: Sequence[str], spec: SeriesSpec = DEFAULT_SPEC
) -> DataFrame:
    """Fill NULLs of ``cols`` with the series' exact median of that column.

    The medians, one row per series, are joined back on the series key.
    Adds ``_median_<col>`` columns next to the inputs, so callers can tell
    filled values apart.
    """
    key = spec.key
    long = df.select(key, *cols).unpivot([key], list(cols), "measure", "value")
    found = aggregate_with_quantiles(long, [key, "measure"], [0.5], [])
    medians = found.groupBy(key).agg(
        *[F.max(F.when(F.col("measure") == c, F.col("quantiles")[0])).alias(f"_median_{c}") for c in cols]
    )
    return join_groups(df, medians, [key], "left")


def filling_errors(masked: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """How far filled values are off at readings that are hidden and filled again.

    ``hidden, n, mae, rmse`` per logger and filled measure, once with single
    readings hidden and once with whole days. A hidden reading is filled from the
    nearest others before and after it, or before and after its day. They come
    from the same per-day windows and carried anchors as in filling, so nothing
    is filled once per hidden reading.
    """
    cols, key = list(spec.imputed), spec.key
    near = with_anchors(masked.where(F.col(key).isNotNull()), cols, spec)

    # One short row per measure first, so that the errors are stated only once.
    anchors = {"_p": "_p_", "_n": "_n_", "_cp": "_cp_", "_cn": "_cn_"}
    tests = [
        F.struct(
            F.lit(c).alias("measure"),
            F.col(c).alias("value"),
            *[F.col(f"{prefix}{c}").alias(name) for name, prefix in anchors.items()],
        )
        for c in cols
    ]
    before, after = F.col("_cp"), F.col("_cn")
    alone = between(F.coalesce("_p", before), F.coalesce("_n", after), spec) - F.col("value")
    whole = between(before, after, spec) - F.col("value")
    errors = near.select(key, spec.ts, F.inline(F.array(*tests))).select(
        key, "measure", alone.alias("reading"), whole.alias("day")
    )

    def figures(hidden: str) -> Column:
        error = F.col(hidden)
        return F.struct(
            F.lit(hidden).alias("hidden"),
            F.count(error).alias("n"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )

    found = errors.groupBy(key, "measure").agg(F.array(figures("reading"), figures("day")).alias("_found"))
    return found.select(key, "measure", F.inline("_found"))
