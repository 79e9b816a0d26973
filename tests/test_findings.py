"""Every label of the rule-based findings is reached, with strict thresholds."""

import pytest

from pluvio.operators import findings


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0].asDict()


def values(spark, xs, name="x"):
    return spark.createDataFrame([(float(v),) for v in xs], f"{name} double")


@pytest.mark.parametrize("xs,shape,variability", [
    ([10, 11, 12, 13, 14], "symmetric", "low"),                  # s = 0, cv ~ 13
    ([1, 2, 3, 4, 100], "right_skewed", "high"),
    ([-100, 96, 97, 98, 99], "left_skewed", "high"),
    ([7, 9, 10, 11, 13], "symmetric", "moderate"),               # cv ~ 21.2
])
def test_distribution_labels(spark, xs, shape, variability):
    f = one(findings.distribution_finding(values(spark, xs), ["x"]))
    assert (f["shape"], f["variability"]) == (shape, variability)
    assert f["range"] == max(xs) - min(xs) and f["message"]


def test_distribution_no_shape_label_between_thresholds(spark):
    # mean 3.3, median 3, std ~ 1.352: s ~ 0.22, between 0.2 and 0.3
    f = one(findings.distribution_finding(values(spark, [2, 3, 3, 5.2]), ["x"]))
    assert 0.2 <= abs(f["s"]) <= 0.3 and f["shape"] is None


def test_group_spread_flag(spark):
    rows = [("a", v) for v in [1.0, 2.0, 3.0]] + [("b", v) for v in [10.0, 11.0, 12.0]] + \
           [("c", v) for v in [0.0, 20.0, 40.0]]
    f = one(findings.group_spread_finding(spark.createDataFrame(rows, "g string, x double"), "x", "g"))
    assert f["top_region"] == "c" and f["bottom_region"] == "a" and f["gap"] == pytest.approx(18.0)
    assert f["most_variable"] == "c" and f["variable_flag"] is True
    rows = [("a", v) for v in [1.0, 2.0, 3.0]] + [("b", v) for v in [10.0, 11.0, 12.0]]
    f = one(findings.group_spread_finding(spark.createDataFrame(rows, "g string, x double"), "x", "g"))
    assert f["most_variable"] == "a" and f["variable_flag"] is False


@pytest.mark.parametrize("pairs,strength,sign", [
    ([(1, 1), (2, 2), (3, 3.5), (4, 4)], "strong", "positive"),
    ([(1, 4), (2, 3), (3, 2), (4, 1.2)], "strong", "negative"),
    ([(1, 1), (2, 3), (3, 2)], "moderate", "positive"),        # r = 0.5 exactly
    ([(1, 1), (2, 2), (3, 2), (4, 1), (5, 1), (6, 2)], "weak", "positive"),          # r ~ 0.098
])
def test_relationship_strengths(spark, pairs, strength, sign):
    rows = [(float(a), float(b), "s" if i % 2 else "t") for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "x double, y double, g string")
    f = one(findings.relationship_finding(df, "x", "y", "g", "s", "t"))
    assert (f["strength"], f["sign"]) == (strength, sign)
    assert f["rain_temp"] is not None and f["season_gap_flag"] in (True, False)


def test_relationship_missing_group_gives_null_means(spark):
    df = spark.createDataFrame([(1.0, 2.0, "s"), (2.0, 3.0, "s"), (3.0, 5.0, "s")], "x double, y double, g string")
    f = one(findings.relationship_finding(df, "x", "y", "g", "s", "t"))
    assert f["rain_temp"] is None and f["dry_temp"] is None and f["season_gap_flag"] is None


def test_correlation_finding(spark):
    rows = [(float(i), float(2 * i + (i % 3)), float((i * 7) % 5), float(-i)) for i in range(30)]
    df = spark.createDataFrame(rows, "t double, h double, p double, w double")
    f = one(findings.correlation_finding(df, ["t", "h", "p", "w"], ("t", "h")))
    assert (f["var1"], f["var2"]) == ("t", "w") and f["r"] == pytest.approx(-1.0)
    assert f["strength"] == "strong" and f["temp_hum_linked"] is True
    assert f["n_pairs"] == 6 and 1 <= f["n_linked"] <= 6


def test_group_leader_and_grid(spark):
    rows = [("Est", "sec", 20.0, 1.0), ("Est", "pluie", 10.0, 1.0), ("Nord", "sec", 15.0, 3.0),
            ("Nord", "pluie", 14.0, 3.0), ("Sud", "sec", 30.0, 2.0)]
    df = spark.createDataFrame(rows, "region string, saison string, t double, h double")
    lead = {r["variable"]: r for r in findings.group_leader_finding(df, "region", ["t", "h"], "t").collect()}
    assert lead["t"]["top_region"] == "Sud" and lead["t"]["bottom_region"] == "Nord"
    assert lead["h"]["top_region"] == "Nord" and lead["h"]["bottom_region"] is None
    grid = {r["saison"]: r for r in findings.grid_finding(df, "region", "saison", "t").collect()}
    assert grid["sec"]["top_region"] == "Sud" and grid["pluie"]["bottom_region"] == "Est"
    assert grid["sec"]["max_diff_region"] == "Est" and grid["pluie"]["max_diff"] == pytest.approx(10.0)


def test_balance_labels(spark):
    even = spark.createDataFrame([("a",)] * 10 + [("b",)] * 11, "g string")
    assert one(findings.balance_finding(even, ["g"]))["balanced"] is True
    uneven = spark.createDataFrame([("a",)] * 10 + [("b",)] * 20, "g string")
    f = one(findings.balance_finding(uneven, ["g"]))
    assert f["balanced"] is False and f["most_level"] == "b" and f["deviation"] == pytest.approx(100 / 3)


@pytest.mark.parametrize("pairs,strength", [
    ([(1, 1), (2, 2), (3, 3.1), (4, 4)], "strong"),
    ([(1, 1), (2, 3), (3, 2)], "moderate"),
    ([(1, 1), (2, 2), (3, 2), (4, 1), (5, 1), (6, 2)], "independent"),
])
def test_joint_extreme_strengths(spark, pairs, strength):
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "obs_id long, rain double, wind double")
    f = one(findings.joint_extreme_finding(df, "rain", "wind"))
    assert f["strength"] == strength and f["n_joint"] >= 0


def test_two_group_labels(spark):
    rows = [("r", v) for v in [1.0, 2.0, 3.0, 4.0, 5.0]] + [("d", v) for v in [10.0, 20.0, 30.0, 40.0, 50.0]]
    f = one(findings.two_group_finding(spark.createDataFrame(rows, "g string, x double"), "x", "g", "r", "d"))
    assert f["status"] == "ok" and f["marked"] is True and f["more_variable"] == "d"
    rows = [("r", v) for v in [1.0, 2.0, 3.0]] + [("d", v) for v in [1.5, 2.5, 3.5]]
    f = one(findings.two_group_finding(spark.createDataFrame(rows, "g string, x double"), "x", "g", "r", "d"))
    assert f["marked"] is False and f["more_variable"] is None
