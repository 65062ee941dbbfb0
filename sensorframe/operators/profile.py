"""Profiles of the masked and clean tables: missingness, descriptive
statistics, correlations, daily and weekly cycles, gaps and lateness.

Statistics per (logger, measure) are computed on the long form of the
table (one row per line and measure), grouped by both keys, so the
aggregate's partial buffers are combined map-side before any shuffle and a
large logger spreads over 13 reducer keys instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.functions.scalar import (
    epoch_micros,
    format_count,
    format_fixed2,
    iso_day_no,
    round_half_even,
    weekday_name,
)
from sensorframe.operators.impute import nearest_observations
from sensorframe.operators.quantiles import aggregate_with_quantiles
from sensorframe.operators.timeseries import DateLike, filter_date_range, to_long
from sensorframe.spec import DEFAULT_SPEC, SeriesSpec

QUARTILES = (0.25, 0.5, 0.75)
# Size of the quantile sketches, which keep ranks to about 0.2 % and hold up to
# that many values as they are, and the even ranks at which they are read.
SKETCH_SIZE = 2000
RANKS = 1000


def _long(df: DataFrame, spec: SeriesSpec, extra: Sequence[Column] = ()) -> DataFrame:
    """``(key, extra..., measure, value)``: one row per line and measure."""
    base = df.select(F.col(spec.key), *extra, *spec.measures)
    ids = base.columns[: 1 + len(extra)]
    return to_long(base, ids, spec.measures)


def missing_report(masked: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Percent of accepted lines with a NULL masked value, per logger and
    measure, rounded half to even at 2 decimals and ranked largest first."""
    long = _long(masked, spec)
    counts = long.groupBy(spec.key, "measure").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("value").isNull()).alias("missing"),
    )
    pct = round_half_even(F.col("missing") * 100.0 / F.col("lines"), 2)
    w = Window.partitionBy(spec.key).orderBy(F.col("pct_missing").desc(), "measure")
    return (
        counts.select(spec.key, "measure", pct.alias("pct_missing"))
        .withColumn("rank", F.row_number().over(w))
    )


def missing_by_month(masked: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Lines, missing values and percent missing per logger, month and measure."""
    month = F.trunc(F.to_date(spec.ts), "month").alias("month")
    long = _long(masked, spec, [month])
    return long.groupBy(spec.key, "month", "measure").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("value").isNull()).alias("missing"),
    ).withColumn("pct_missing", F.col("missing") * 100.0 / F.col("lines"))


def dataset_extent(clean: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Line count, first and last timestamp and their dates per logger."""
    return clean.groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(spec.ts).alias("first_ts"),
        F.max(spec.ts).alias("last_ts"),
    ).withColumns(
        {"first_day": F.to_date("first_ts"), "last_day": F.to_date("last_ts")}
    )


def _with_quantiles(
    values: DataFrame,
    group: Sequence[str],
    shares: Sequence[float],
    figures: Sequence[Column],
    approximate: bool,
) -> DataFrame:
    if approximate:
        return aggregate_with_sketches(values, group, shares, figures)
    return aggregate_with_quantiles(values, group, shares, figures)


def aggregate_with_sketches(
    values: DataFrame, group: Sequence[str], shares: Sequence[float], figures: Sequence[Column]
) -> DataFrame:
    """``figures`` per group and approximate ``quantiles`` of ``value`` in one pass.

    Like exact ones they are interpolated between the neighbouring values at
    position ``(n - 1) * share``, so groups of a few values come out exactly.
    """
    sketch = F.kll_sketch_agg_double(F.col("value").cast("double"), F.lit(SKETCH_SIZE))
    sketched = values.groupBy(*group).agg(*figures, F.count("value").alias("_n"), sketch.alias("_sketch"))
    ranks = F.array(*[F.lit((i + 0.5) / RANKS) for i in range(RANKS)])
    read = F.when(F.col("_n") > 0, F.kll_sketch_get_quantile_double("_sketch", ranks))

    def at(place: Column) -> Column:
        return F.element_at("_values", F.floor((place + 0.5) / F.col("_n") * RANKS).cast("int") + 1)

    quantiles = []
    for share in shares:
        place = (F.col("_n") - 1) * F.lit(float(share))
        low, high = at(F.floor(place)), at(F.ceil(place))
        quantiles.append(F.when(F.col("_n") > 0, low + (place - F.floor(place)) * (high - low)))
    return (
        sketched.withColumn("_values", read)
        .withColumn("quantiles", F.array(*quantiles))
        .drop("_n", "_sketch", "_values")
    )


def describe_long(
    long: DataFrame, group: Sequence[str], approximate: bool = False
) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of ``value`` per group.

    Exact quartiles interpolate at position ``(n - 1) p``.
    ``approximate=True`` takes them from mergeable sketches in one pass, within
    1 % of the wanted rank.
    """
    v = F.col("value")
    figures = [
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    ]
    return _with_quantiles(long, group, QUARTILES, figures, approximate).select(
        *group,
        "count",
        "mean",
        "std",
        "min",
        F.col("quantiles")[0].alias("p25"),
        F.col("quantiles")[1].alias("p50"),
        F.col("quantiles")[2].alias("p75"),
        "max",
    )


def describe_measures(
    clean: DataFrame, approximate: bool = False, spec: SeriesSpec = DEFAULT_SPEC
) -> DataFrame:
    """Descriptive statistics per logger and measure, also for empty measures."""
    return describe_long(_long(clean, spec), [spec.key, "measure"], approximate)


def skewness(clean: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Population skewness ``m3 / m2^1.5`` per logger and measure."""
    long = _long(clean, spec)
    return long.groupBy(spec.key, "measure").agg(
        F.count("value").alias("n"), F.skewness("value").alias("skewness")
    )


def correlation_pairs(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    group: Sequence[str],
    mirror: bool = False,
) -> DataFrame:
    """``(group..., measure_a, measure_b, n_pairs, r)`` for the given pairs.

    Each pair uses the lines where both measures are present. The lines are
    reduced in one pass to means, extremes and co-moments per group and null
    pattern (which measures are present). A pair then merges the few patterns
    that hold both of its measures, with the deviations of their means from
    the common one, so close values keep their precision. r is NULL for fewer
    than two lines or a measure constant over them. ``(a, a)`` is 1 wherever
    defined. ``mirror=True`` also emits ``(b, a)`` for every pair with ``a != b``.
    """
    g = list(group)
    cols = sorted({c for p in pairs for c in p}, key=[c for p in pairs for c in p].index)
    idx = {c: i for i, c in enumerate(cols)}
    mask = sum(
        (F.when(F.col(c).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(cols)),
        F.lit(0),
    )
    needed = sorted({tuple(sorted((idx[a], idx[b]))) for a, b in pairs} | {(i, i) for i in range(len(cols))})
    moments = df.groupBy(*g, mask.alias("_mask")).agg(
        F.count(F.lit(1)).alias("_n"),
        *[f(c).alias(f"_{f.__name__}{i}") for i, c in enumerate(cols) for f in (F.avg, F.min, F.max)],
        *[F.covar_pop(cols[i], cols[j]).alias(f"_c{i}_{j}") for i, j in needed],
    )

    def c(i: int, j: int) -> Column:
        return F.col(f"_c{min(i, j)}_{max(i, j)}")

    out_pairs = list(pairs)
    if mirror:
        out_pairs += [(b, a) for a, b in pairs if a != b]
    per_pair = []
    for a, b in out_pairs:
        i, j = idx[a], idx[b]
        both = F.lit((1 << i) | (1 << j))
        parts = {
            "measure_a": F.lit(a), "measure_b": F.lit(b), "n": F.col("_n"),
            "ma": F.col(f"_avg{i}"), "mb": F.col(f"_avg{j}"),
            "cab": c(i, j), "caa": c(i, i), "cbb": c(j, j),
            "la": F.col(f"_min{i}"), "ha": F.col(f"_max{i}"),
            "lb": F.col(f"_min{j}"), "hb": F.col(f"_max{j}"),
        }
        row = F.struct(*[v.alias(k) for k, v in parts.items()])
        per_pair.append(F.when(F.col("_mask").bitwiseAND(both) == both, row))
    exploded = moments.select(*g, F.explode(F.array(*per_pair)).alias("_p")).where(
        F.col("_p").isNotNull()
    ).select(*g, "_p.*")
    n = F.col("n")
    patterns = Window.partitionBy(*g, "measure_a", "measure_b")
    da, db = (F.col(m) - F.sum(n * F.col(m)).over(patterns) / F.sum(n).over(patterns) for m in ("ma", "mb"))
    totals = exploded.withColumns({"da": da, "db": db}).groupBy(*g, "measure_a", "measure_b").agg(
        F.sum("n").alias("n"),
        F.sum(n * (F.col("cab") + F.col("da") * F.col("db"))).alias("sxy"),
        F.sum(n * (F.col("caa") + F.col("da") * F.col("da"))).alias("sxx"),
        F.sum(n * (F.col("cbb") + F.col("db") * F.col("db"))).alias("syy"),
        ((F.min("la") < F.max("ha")) & (F.min("lb") < F.max("hb"))).alias("vary"),
    )
    r = F.col("sxy") / (F.sqrt("sxx") * F.sqrt("syy"))
    r = F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))
    defined = (F.col("n") >= 2) & F.col("vary")
    diagonal = F.col("measure_a") == F.col("measure_b")
    scored = totals.select(
        *g,
        "measure_a",
        "measure_b",
        F.col("n").cast("long").alias("n_pairs"),
        F.when(defined & diagonal, F.lit(1.0)).when(defined, r).alias("r"),
    )
    # Pairs no line holds still get a row, with n_pairs 0 and r NULL.
    groups = df.select(*g).distinct()
    pair_rows = F.inline(
        F.array(
            *[F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b")) for a, b in out_pairs]
        )
    )
    every = groups.select(*g, pair_rows)
    return every.join(scored, [*g, "measure_a", "measure_b"], "left").select(
        *g,
        "measure_a",
        "measure_b",
        F.coalesce(F.col("n_pairs"), F.lit(0).cast("long")).alias("n_pairs"),
        "r",
    )


def correlation_matrix(clean: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """All ordered measure pairs per logger, diagonal included.

    Only the upper triangle is aggregated; the lower one is its mirror, so
    the matrix is exactly symmetric.
    """
    ms = list(spec.measures)
    upper = [(a, a) for a in ms] + list(combinations(ms, 2))
    return correlation_pairs(clean, upper, [spec.key], mirror=True)


def correlation_with_target(
    clean: DataFrame,
    target: str | None = None,
    group: Sequence[str] | None = None,
    spec: SeriesSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Each other measure against the target, rounded half to even at 3
    decimals and ranked by signed value, highest first, NULLs last."""
    t = target or spec.label
    g = list(group if group is not None else [spec.key])
    pairs = [(t, m) for m in spec.measures if m != t]
    corr = correlation_pairs(clean, pairs, g).select(
        *g, F.col("measure_b").alias("measure"), round_half_even("r", 3).alias("r")
    )
    w = Window.partitionBy(*g).orderBy(F.col("r").desc_nulls_last(), "measure")
    return corr.withColumn("rank", F.row_number().over(w))


def hourly_profile(clean: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean and count per logger, hour of day and measure."""
    long = _long(clean, spec, [F.hour(spec.ts).alias("hour")])
    return long.groupBy(spec.key, "hour", "measure").agg(
        F.avg("value").alias("mean"), F.count("value").alias("n")
    )


def weekday_profile(clean: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean and count per logger, weekday (Monday 1 to Sunday 7) and measure."""
    long = _long(
        clean,
        spec,
        [iso_day_no(spec.ts).alias("day_no"), weekday_name(spec.ts).alias("weekday")],
    )
    return long.groupBy(spec.key, "day_no", "weekday", "measure").agg(
        F.avg("value").alias("mean"), F.count("value").alias("n")
    )


def kpis_long(
    values: DataFrame, group: Sequence[str], approximate: bool = False
) -> DataFrame:
    """mean, median, sample std, max and count of ``value`` per group."""
    v = F.col("value")
    figures = [
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.max(v).alias("max"),
        F.count(v).alias("count"),
    ]
    return _with_quantiles(values, group, [0.5], figures, approximate).select(
        *group, "mean", F.col("quantiles")[0].alias("median"), "std", "max", "count"
    )


def kpis(
    clean: DataFrame,
    measure: str = "co_gt",
    start: DateLike = None,
    end: DateLike = None,
    approximate: bool = False,
    spec: SeriesSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Key figures of one measure per logger over a date slice."""
    kept = filter_date_range(clean, start, end, spec=spec)
    values = kept.select(spec.key, F.col(measure).alias("value"))
    return kpis_long(values, [spec.key], approximate)


def kpi_text(kpi: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Key figures as card text: two decimals, grouped digits for the count."""
    return kpi.select(
        spec.key,
        *[format_fixed2(c).alias(c) for c in ("mean", "median", "std", "max")],
        format_count("count").alias("count"),
    )


def duplicate_timestamps(masked: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """``(device, ts)`` pairs held by two or more distinct accepted lines."""
    return (
        masked.groupBy(spec.key, spec.ts)
        .agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") > 1)
    )


def sensor_gaps(masked: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Maximal runs of consecutive NULL readings per logger and measure.

    Every line of one run has the same nearest earlier and later observed
    line, and no other NULL line shares both, so a run is a group of NULL
    lines keyed by its two anchors. The anchors come from the same bucketed
    windows as gap filling; no window spans a whole logger.
    """
    ms = list(spec.measures)
    anchored = nearest_observations(masked, ms, spec)
    parts = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    F.col(m).isNull().alias("_null"),
                    F.col(f"_prev_{m}").alias("_prev"),
                    F.col(f"_next_{m}").alias("_next"),
                )
                for m in ms
            ]
        )
    )
    long = anchored.select(spec.key, spec.ts, parts).where("_null")
    return long.groupBy(spec.key, "measure", "_prev", "_next").agg(
        F.min(spec.ts).alias("first_ts"),
        F.max(spec.ts).alias("last_ts"),
        F.count(F.lit(1)).alias("lines"),
    ).select(
        spec.key,
        "measure",
        "first_ts",
        "last_ts",
        "lines",
        F.col("_prev.ts").alias("prev_ts"),
        F.col("_next.ts").alias("next_ts"),
    )


def arrival_delay_micros(received_at: str, ts: str) -> Column:
    """Microseconds from the end of the reading's day to the file's arrival,
    the arrival instant read as UTC wall-clock time."""
    day_end = F.date_add(F.to_date(ts), 1).cast("timestamp_ntz")
    return F.unix_micros(F.col(received_at)) - epoch_micros(day_end)


def late_lines(
    accepted: DataFrame, limit_hours: float = 72.0, spec: SeriesSpec = DEFAULT_SPEC
) -> DataFrame:
    """Per logger: accepted lines, lines later than ``limit_hours`` after the
    end of their day, and the largest delay in hours."""
    delay = arrival_delay_micros("received_at", spec.ts)
    return accepted.select(spec.key, delay.alias("_d")).groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_d") > F.lit(int(limit_hours * 3_600_000_000))).alias(
            "late_72h"
        ),
        (F.max("_d") / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )


def file_completeness(uploads: DataFrame, raw: DataFrame) -> DataFrame:
    """Declared against received line counts per uploaded file."""
    received = raw.groupBy("source_file", "received_at").agg(
        F.count_distinct("line_no").alias("received_lines")
    )
    expected = (F.col("declared_lines") - 1).cast("int")
    got = F.coalesce(F.col("received_lines"), F.lit(0)).cast("long")
    return (
        uploads.select("upload_id", "source_file", "received_at", "declared_lines")
        .join(received, ["source_file", "received_at"], "left")
        .select(
            "upload_id",
            "source_file",
            "received_at",
            expected.alias("expected_lines"),
            got.alias("received_lines"),
            (expected - got).alias("missing_lines"),
            ((expected - got) > 0).alias("truncated"),
        )
    )


def measure_labels(measures: DataFrame) -> DataFrame:
    """Display label ``description (unit)`` and selectability per measure."""
    label = F.concat(F.col("description"), F.lit(" ("), F.col("unit"), F.lit(")"))
    return measures.select("measure", "column_name", label.alias("label"), "selectable")
