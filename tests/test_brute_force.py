"""Queries without reference SQL, checked against direct NumPy and pandas
computations on the clean table of the smallest scale."""

import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from sensorframe.operators import profile
from sensorframe.plans import fleet
from sensorframe.spec import DEFAULT_SPEC as SPEC


@pytest.fixture(scope="module")
def clean_pd(spark, sf_small):
    return fleet.clean_readings(spark, sf_small).toPandas()


def exact_quantile(values, p):
    v = np.sort(np.asarray(values, dtype=float))
    pos = (len(v) - 1) * min(max(p, 0.0), 1.0)
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def assert_near_rank(values, found):
    """Each quantile lies within 1 % of its rank, whatever the size of the group."""
    for p, q in found.items():
        assert exact_quantile(values, p - 0.01) - 1e-12 <= q <= exact_quantile(values, p + 0.01) + 1e-12


def test_approx_describe_within_band(spark, sf_small, clean_pd):
    got = fleet.approx_describe(spark, sf_small).toPandas()
    assert len(got) == 13 * clean_pd.device.nunique()
    for r in got.itertuples():
        vals = clean_pd.loc[clean_pd.device == r.device, r.measure].dropna().to_numpy()
        assert r.count == len(vals)
        if len(vals):
            assert_near_rank(vals, {0.25: r.p25, 0.5: r.p50, 0.75: r.p75})
        else:
            assert pd.isna(r.p50)


def test_approx_kpis_and_box_stats_within_band(spark, sf_small, clean_pd):
    values = clean_pd.dropna(subset="co_gt")
    for r in fleet.approx_kpis(spark, sf_small).toPandas().itertuples():
        assert_near_rank(values.loc[values.device == r.device, "co_gt"], {0.5: r.median})
    boxes = fleet.approx_monthly_box_stats(spark, sf_small).toPandas()
    by_month = dict(list(values.groupby(["device", "month"])["co_gt"]))
    assert len(boxes) == len(by_month)
    for r in boxes.itertuples():
        vals, reach = by_month[r.device, r.month], 1.5 * (r.q3 - r.q1)
        assert_near_rank(vals, {0.25: r.q1, 0.5: r.median, 0.75: r.q3})
        assert r.whisker_low == min(r.q1, vals[vals >= r.q1 - reach].min())
        assert r.whisker_high == max(r.q3, vals[vals <= r.q3 + reach].max())
        assert r.outliers == ((vals < r.q1 - reach) | (vals > r.q3 + reach)).sum()


def test_sketched_quantiles_of_groups_of_all_sizes(spark):
    rng = np.random.default_rng(1)
    groups = {n: np.round(rng.lognormal(size=n), 2) for n in (1, 2, 3, 4, 7, 50, 499, 1999, 2500, 30_000)}
    groups[3], groups[2] = np.array([1.0, 2.0, 3.0]), np.array([1.0, 2.0])
    rows = pd.DataFrame({"g": np.repeat(list(groups), list(groups)), "value": np.concatenate(list(groups.values()))})
    table = spark.createDataFrame(rows).union(spark.createDataFrame([(0, None)], "g long, value double"))
    got = {r["g"]: r for r in profile.describe_long(table, ["g"], approximate=True).collect()}
    assert (got[0]["count"], got[0]["p50"]) == (0, None)
    assert got[3]["p25"] == 1.5 and got[2]["p50"] == 1.5
    for n, values in groups.items():
        assert_near_rank(values, {0.25: got[n]["p25"], 0.5: got[n]["p50"], 0.75: got[n]["p75"]})


def test_histogram_auto_bins(spark, sf_small, clean_pd):
    got = fleet.histogram_auto(spark, sf_small).toPandas()
    for device, part in got.groupby("device"):
        vals = clean_pd.loc[clean_pd.device == device, "co_gt"].dropna()
        lo, hi = vals.min(), vals.max()
        r = (hi - lo) / 40
        widths = [m * 10.0**k for k in range(-6, 6) for m in (1, 2, 5)]
        w = 1.0 if hi == lo else min(x for x in widths if x >= r)
        wd = Decimal(repr(w))
        bins = vals.map(lambda v: int((Decimal(repr(v)) / wd).to_integral_value(rounding="ROUND_FLOOR")))
        counts = bins.value_counts()
        assert part["count"].sum() == len(vals)
        assert len(part) == bins.max() - bins.min() + 1
        for row in part.itertuples():
            b = int((Decimal(repr(row.lower)) / wd).to_integral_value(rounding="ROUND_FLOOR"))
            assert getattr(row, "count") == counts.get(b, 0)
        assert (part.density * (part.upper - part.lower)).sum() == pytest.approx(1.0)


def test_export_round_trip(spark, sf_small, clean_pd, tmp_path):
    text = fleet.export_clean_csv(spark, sf_small, str(tmp_path / "csv")).toPandas()
    assert len(text) == len(clean_pd)
    merged = text.merge(
        clean_pd.astype({"line_no": str}), on=["source_file", "line_no"], suffixes=("_t", "")
    )
    for m in SPEC.measures:
        # float() rounds correctly; pandas' fast text parser can be off by one ulp.
        parsed = merged[f"{m}_t"].map(lambda t: float(t) if isinstance(t, str) and t else np.nan)
        assert np.allclose(parsed.fillna(-1e300), merged[m].fillna(-1e300), rtol=0, atol=0)
    first = merged.iloc[0]
    assert first.ts_t == first.ts.strftime("%Y-%m-%d %H:%M:%S")
