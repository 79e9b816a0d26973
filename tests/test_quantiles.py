"""Distributed exact quantiles against NumPy's linear interpolation."""

import numpy as np
import pytest

from pluvio.operators.quantiles import exact_quantiles, measure_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 0.8, 0.3, 1.0]
NAMES = ["p0", "q1", "med", "q3", "p80", "p30", "p100"]


# without a margin, brackets of a coarse sketch miss their targets and are widened
@pytest.mark.parametrize("accuracy,margin", [(10_000, None), (20, None), (3, 0.0)])
@pytest.mark.parametrize("few_groups", [True, False])
def test_matches_numpy_per_group(spark, accuracy, margin, few_groups):
    rng = np.random.default_rng(11)
    rows = []
    # a hot group with repeated values, a wide group with an outlier, a one-value group, a constant group
    rows += [("hot", float(v)) for v in rng.integers(0, 50, 5000)]
    rows += [("wide", float(v)) for v in rng.normal(0, 10, 700)] + [("wide", 1e6)]
    rows += [("one", 3.5)]
    rows += [("const", 2.0)] * 9
    rows += [("hot", None), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "x", PROBS, NAMES, few_groups, accuracy, margin).collect()}
    assert set(got) == {"hot", "wide", "one", "const"}
    for g in got:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g]["n"] == len(vals)
        for p, name in zip(PROBS, NAMES):
            assert got[g][name] == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-12), (g, name)


def test_global_quantiles_of_several_measures(spark):
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=1000), rng.integers(0, 7, 1000).astype(float)
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(a, b)], "a double, b double")
    got = {r["variable"]: r for r in measure_quantiles(df, ["a", "b"], [0.25, 0.5], ["q1", "med"]).collect()}
    assert got["a"]["q1"] == pytest.approx(np.quantile(a, 0.25)) and got["b"]["med"] == np.quantile(b, 0.5)
