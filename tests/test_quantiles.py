"""Exact quantiles against numpy, whatever the number of ranges."""

import numpy as np
import pytest

from courtline.operators.quantiles import exact_medians_wide, exact_quantiles


@pytest.mark.parametrize("ranges", [2, 7, 200])
def test_quantiles_match_numpy(spark, ranges):
    rng = np.random.default_rng(5)
    # made-up values for the test: a hot group with many ties, a tiny group,
    # a group of one value, and NULLs
    rows = [("hot", float(v)) for v in rng.integers(0, 40, 20000)]
    rows += [("hot", float(v)) for v in rng.normal(0, 1, 5000)]
    rows += [("small", 1.0), ("small", 2.0), ("small", 3.0), ("small", 4.0), ("small", None)]
    rows += [("one", 7.5), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {(r.g, r.P): r.Value for r in exact_quantiles(df, ["v"], ["g"], probs, ranges).collect()}
    for g in ("hot", "small", "one"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.quantile(vals, p)), abs=1e-12)
    assert not any(k[0] == "none" for k in got)
    assert got[("small", 0.5)] == 2.5


def test_wide_medians_leave_empty_columns_null(spark):
    df = spark.createDataFrame([("M", 1.0, None), ("M", 3.0, None), ("W", 5.0, 2.0)],
                               "League string, a double, b double")
    out = {r.League: r for r in exact_medians_wide(df, ["a", "b"], ["League"]).collect()}
    assert out["M"]._fill_a == 2.0 and out["M"]._fill_b is None
    assert out["W"]._fill_a == 5.0 and out["W"]._fill_b == 2.0
