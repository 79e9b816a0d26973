"""Tests between groups against published tables and against the single tests."""

import pytest
from pyspark.sql import functions as F

from pluvio.functions.distributions import f_upper, studentized_range_upper, t_two_sided
from pluvio.operators import comparisons, inference
from pluvio.plans import analysis

LEVELS = {"region": ["a", "b", "c"], "saison": ["dry", "wet"]}


# Published 5% and 1% points of the studentized range: groups, degrees of freedom, q, p.
@pytest.mark.parametrize(("k", "df", "q", "p"), [
    (3, 10, 3.877, 0.05), (5, 20, 4.232, 0.05), (5, 1e12, 3.858, 0.05), (3, 10, 5.270, 0.01), (10, 40, 5.60, 0.01), (4, 5, 5.218, 0.05), (2, 1, 17.97, 0.05)])
def test_studentized_range_matches_published_points(k, df, q, p):
    assert studentized_range_upper(q, k, df) == pytest.approx(p, rel=4e-3)


@pytest.mark.parametrize("df", [1, 2, 7, 100, 1e5])
@pytest.mark.parametrize("q", [0.1, 1.0, 3.0, 6.0])
def test_two_groups_are_a_t_test(df, q):
    assert studentized_range_upper(q, 2, df) == pytest.approx(t_two_sided(q / 2 ** 0.5, df), abs=1e-7)


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.range(900).select(F.col("id"), F.element_at(F.array(*map(F.lit, "abc")), (F.col("id") % 3 + 1).cast("int")).alias("region"),
                                 F.when(F.col("id") % 5 < 2, "dry").otherwise("wet").alias("saison"), F.randn(3).alias("noise"))
    return df.select("region", "saison", (F.col("noise") + F.when(F.col("region") == "b", 0.5).otherwise(0)).alias("x"),
                     (F.col("noise") * F.when(F.col("saison") == "dry", 4).otherwise(1)).alias("y"), F.lit(2.0).alias("flat"),
                     F.when(F.col("region") == "a", F.col("noise")).alias("one")).cache()


def test_guided_tests_equal_the_single_ones(rows):
    measures = ["x", "y", "flat", "one"]
    values = comparisons.long_values(rows, measures, list(LEVELS))
    found = {(r["variable"], r["grouping"]): r for r in comparisons.guided(values, comparisons.level_moments(values), measures, LEVELS).collect()}
    assert len(found) == 8
    assert [found[key]["test"] for key in (("x", "region"), ("x", "saison"), ("y", "saison"))] == ["anova", "student", "welch"]
    assert found["x", "region"]["p_value"] == pytest.approx(inference.anova(rows, "x", "region").first()["p_value"], rel=1e-6)
    assert found["x", "saison"]["statistic"] == pytest.approx(inference.t_test(rows, "x", "saison", "dry", "wet").first()["t"])
    for key, row in found.items():
        assert row["homogeneous"] == inference.levene(rows, *key).first()["homogeneous"]
    assert found["flat", "region"]["p_value"] is None and found["one", "region"]["p_value"] is None


def test_tukey_and_welch_by_hand(rows):
    moments = comparisons.level_moments(comparisons.long_values(rows, ["x", "one"], list(LEVELS)))
    m = {(r["variable"], r["level"]): r for r in moments.collect()}
    a, b, c = (m["x", level] for level in "abc")
    within = sum((g["n"] - 1) * g["var"] for g in (a, b, c)) / (a["n"] + b["n"] + c["n"] - 3)
    tukey = {(r["variable"], r["group1"], r["group2"]): r for r in comparisons.tukey(
        moments.where("grouping = 'region'"), ["x", "one"], {"region": LEVELS["region"]}).collect()}
    assert len(tukey) == 6
    q = abs(a["mean"] - b["mean"]) / (within / 2 * (1 / a["n"] + 1 / b["n"])) ** 0.5
    assert tukey["x", "a", "b"]["q"] == pytest.approx(q)
    assert tukey["x", "a", "b"]["significant"]
    assert tuple(tukey["one", "a", "b"])[4:] == (None,) * 4
    welch = {(r["variable"], r["group1"], r["group2"]): r for r in comparisons.welch(comparisons.level_pairs(moments, ["x", "one"], LEVELS)).collect()}
    assert welch["x", "a", "b"]["t"] == pytest.approx((a["mean"] - b["mean"]) / (a["var"] / a["n"] + b["var"] / b["n"]) ** 0.5)
    assert (welch["one", "a", "b"]["n2"], welch["one", "a", "b"]["p_value"]) == (0, None)


def test_comparison_jobs(spark, sf0001):
    assert analysis.welch_t_test(spark, sf0001).count() == 44
    assert analysis.tukey_hsd(spark, sf0001).count() == 40
    assert analysis.guided_group_tests(spark, sf0001).count() == 8
    assert {row["feature"] for row in analysis.input_drift(spark, sf0001).where("drift between 0 and 1").collect()} == {
        "humidite", "precipitations", "vitesse_vent", "region", "saison"}
    assert analysis.station_outages(spark, sf0001).where("days < 30").count() == 0


def test_p_values_hold_at_very_many_rows():
    for t in (0.5, 2.0, 5.0):
        assert t_two_sided(t, 9.9e7) == pytest.approx(t_two_sided(t, 1e11), rel=1e-5)
        assert f_upper(t, 4, 9.9e7) == pytest.approx(f_upper(t, 4, 1e11), rel=1e-5)
