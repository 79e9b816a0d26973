"""Known-answer fixtures and edge cases of the statistical operators."""

import pytest
from pyspark.sql import functions as F

from pluvio.functions.columns import round_half_even
from pluvio.operators import correlation, findings, inference, quality, summary


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0].asDict()


def frame(spark, values, schema="x double"):
    return spark.createDataFrame([(v,) for v in values], schema)


def test_skewed_summary_outliers_and_finding(spark):
    df = frame(spark, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 100.0])
    s = one(summary.full_summary(df, ["x"]))
    assert s["mean"] == 16 and s["std"] == pytest.approx(34.0, abs=0.01)
    assert (s["q1"], s["median"], s["q3"]) == (2.75, 4.5, 6.25)
    assert round(s["skewness"], 2) == 2.81 and round(s["kurtosis"], 2) == 7.92
    assert s["cv"] == pytest.approx(212.5, abs=0.01)
    o = one(quality.outlier_summary(df, ["x"]))
    assert (o["lower"], o["upper"], o["n_outliers"], o["pct"]) == (-2.5, 11.5, 1, 12.5)
    f = one(findings.distribution_finding(df, ["x"]))
    assert f["shape"] == "right_skewed" and f["variability"] == "high"


def test_groups_anova_levene_ttest(spark):
    rows = [("a", float(v)) for v in [1, 2, 3, 4, 5]] + [("b", float(v)) for v in [2, 4, 6, 8, 10]] + \
           [("c", float(v)) for v in [5, 6, 7, 8, 14]]
    df = spark.createDataFrame(rows, "g string, x double")
    a = one(inference.anova(df, "x", "g"))
    assert a["f"] == pytest.approx(3.8) and round(a["p_value"], 6) == 0.052669
    lv = one(inference.levene(df, "x", "g"))
    assert round(lv["f"], 4) == 0.5536 and round(lv["p_value"], 6) == 0.588897
    t = one(inference.t_test(df, "x", "g", "a", "b"))
    assert round(t["t"], 4) == -1.8974 and round(t["p_value"], 6) == 0.094350
    two = df.where("g in ('a', 'b')")
    f2 = one(inference.anova(two, "x", "g"))["f"]
    assert f2 == pytest.approx(t["t"] ** 2)


def test_chi_square_yates_and_empty_cells(spark):
    two_by_two = [("p", "u")] * 10 + [("p", "v")] * 20 + [("q", "u")] * 20 + [("q", "v")] * 10
    c = one(inference.chi_square(spark.createDataFrame(two_by_two, "a string, b string"), "a", "b"))
    assert c["chi2"] == pytest.approx(5.4) and round(c["p_value"], 6) == 0.020137 and c["df"] == 1
    empty = [("p", "u")] * 10 + [("q", "u")] * 5 + [("q", "v")] * 5 + [("r", "v")] * 10
    df = spark.createDataFrame(empty, "a string, b string")
    grid = summary.crosstab_long(df, "a", "b")
    assert grid.count() == 6 and grid.where("n = 0").count() == 2
    c = one(inference.chi_square(df, "a", "b"))
    assert c["chi2"] == pytest.approx(20.0) and c["df"] == 2 and round(c["p_value"], 6) == 0.000045
    ct = one(findings.crosstab_finding(df, "a", "b"))
    assert ct["most_uneven"] == "p" and ct["least_uneven"] == "q"


def test_chi_square_single_level_has_zero_df(spark):
    df = spark.createDataFrame([("p", "u"), ("p", "v"), ("p", "v")], "a string, b string")
    c = one(inference.chi_square(df, "a", "b"))
    assert c["df"] == 0 and c["chi2"] == 0.0 and c["p_value"] == 1.0 and c["independent"]


def test_simple_regression_line(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 4.0), (5.0, 5.0)], "x double, y double")
    m = one(inference.simple_regression(df, "x", "y"))
    assert m["slope"] == pytest.approx(0.6) and m["intercept"] == pytest.approx(2.2)
    assert m["r2"] == pytest.approx(0.6) and round(m["r"], 4) == 0.7746 and round(m["rmse"], 4) == 0.6928
    assert round(m["p_value"], 6) == 0.124027 and m["direction"] == "positive" and not m["significant"]


def test_shapiro_wilk_weights(spark):
    values = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    r = one(inference.shapiro_wilk(frame(spark, [float(v) for v in values]), ["x"]))
    assert round(r["w"], 4) == 0.7888 and round(r["p_value"], 6) == 0.006704
    assert r["normal"] is False and r["p_reliable"] is True


def test_shapiro_wilk_is_order_and_partition_independent(spark):
    values = [float((i * 37) % 101) for i in range(300)] + [5.0] * 20
    a = one(inference.shapiro_wilk(frame(spark, values), ["x"]))
    b = one(inference.shapiro_wilk(frame(spark, list(reversed(values))).repartition(7), ["x"]))
    assert a["w"] == pytest.approx(b["w"], rel=1e-12) and a["p_value"] == pytest.approx(b["p_value"], rel=1e-9)


def test_shapiro_wilk_small_and_degenerate(spark):
    assert one(inference.shapiro_wilk(frame(spark, [1.0, 2.0]), ["x"]))["w"] is None
    assert one(inference.shapiro_wilk(frame(spark, [3.0, 3.0, 3.0, 3.0]), ["x"]))["w"] is None
    r = one(inference.shapiro_wilk(frame(spark, [1.0, 2.0, 4.0]), ["x"]))
    assert 0.75 <= r["w"] <= 1.0 and 0.0 <= r["p_value"] <= 1.0


def test_half_even_rounding(spark):
    df = frame(spark, [0.125, 1.015, 2.675])
    got = sorted(x[0] for x in df.select(round_half_even("x", 2)).collect())
    assert got == [0.12, 1.01, 2.68]


def test_edge_rows_give_nulls_not_errors(spark):
    for n in range(0, 4):
        df = frame(spark, [float(i) for i in range(n)])
        s = one(summary.describe_shape(df, ["x"]))
        assert s["count"] == n
        if n < 3:
            assert s["skewness"] is None
        if n < 4:
            assert s["kurtosis"] is None
        if n < 2:
            assert s["std"] is None
        inference.t_test(df.withColumn("g", F.lit("a")), "x", "g", "a", "b").collect()
        inference.anova(df.withColumn("g", F.lit("a")), "x", "g").collect()
        correlation.correlation_pair(df.withColumn("y", F.col("x")), "x", "y").collect()


def test_mean_zero_cv(spark):
    df = frame(spark, [-1.0, 1.0, -2.0, 2.0])
    assert one(summary.full_summary(df, ["x"]))["cv"] is None
    assert one(findings.distribution_finding(df, ["x"]))["cv"] == 0.0


def test_null_and_nan_are_missing_with_pairwise_deletion(spark):
    nan = float("nan")
    rows = [(1.0, 2.0), (2.0, None), (nan, 3.0), (3.0, 5.0), (4.0, 4.0), (None, nan), (5.0, 7.0)]
    df = spark.createDataFrame(rows, "x double, y double")
    m = {(r["var1"], r["var2"]): r for r in correlation.correlation_matrix(df, ["x", "y"]).collect()}
    assert m[("x", "y")]["n"] == 4 and m[("x", "x")]["n"] == 5 and m[("y", "y")]["n"] == 5
    assert m[("x", "y")]["r"] == pytest.approx(m[("y", "x")]["r"])
    o = one(quality.outlier_summary(df, ["x"]))
    assert o["pct"] == pytest.approx(100.0 * o["n_outliers"] / 7)


def test_null_group_dropped_but_counted_in_balance(spark):
    rows = [("a", 1.0), ("a", 2.0), ("b", 3.0), (None, 4.0), (None, 5.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    levels = {r["level"] for r in summary.group_stats(df, ["g"], ["x"]).collect()}
    assert levels == {"a", "b"}
    bal = one(findings.balance_finding(df, ["g"]))
    assert bal["most_level"] == "a" and bal["most_share"] == pytest.approx(2 / 5)
    dl = quality.distinct_levels(df, ["g"]).collect()
    assert len(dl) == 3 and all(r["n_levels"] == 3 for r in dl)


def test_value_on_fence_is_not_outlier(spark):
    # q1 = 2, q3 = 4, fences -1 and 7
    df = frame(spark, [1.0, 2.0, 3.0, 4.0, 5.0, 7.0, 2.0, 4.0, 3.0])
    q = one(quality.quartile_fences(df, ["x"]))
    assert one(quality.outlier_counts(df, ["x"]))["n_outliers"] == \
        df.where((F.col("x") < q["x__lo"]) | (F.col("x") > q["x__hi"])).count()
    df2 = frame(spark, [0.0, 10.0, 10.0, 10.0, 20.0])
    assert one(quality.outlier_counts(df2, ["x"]))["n_outliers"] == 2


def test_one_row_group_and_absent_group(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 4.0), ("b", 3.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    stats = {r["level"]: r for r in summary.group_stats(df, ["g"], ["x"]).collect()}
    assert stats["b"]["std"] is None
    assert one(inference.anova(df, "x", "g"))["f"] is not None
    tg = one(findings.two_group_finding(df, "x", "g", "a", "c"))
    assert tg["status"] == "insufficient" and tg["median1"] is None


def test_validate_reports_absent_and_string_columns(spark):
    df = spark.createDataFrame([("1", 2.0), ("x", None)], "humidite string, temperature_moyenne double")
    rows = {(r["check"], r["column"]): r for r in quality.validate(
        df, ["humidite", "temperature_moyenne", "region"], ["humidite", "temperature_moyenne"]).collect()}
    assert rows[("present", "region")]["passed"] is False
    assert rows[("numeric", "humidite")]["passed"] is False
    assert rows[("missing", "temperature_moyenne")]["n"] == 1
    assert rows[("outliers", "humidite")]["n"] is None


def test_thresholds_are_strict(spark):
    # correlation of exactly 0.5 is moderate, not strong
    df = spark.createDataFrame([(1.0, 1.0, "s"), (2.0, 3.0, "s"), (3.0, 2.0, "t")], "x double, y double, g string")
    r = one(findings.relationship_finding(df, "x", "y", "g", "s", "t"))
    assert r["r"] == pytest.approx(0.5) and r["strength"] == "moderate"


def test_tie_goes_to_smallest_key(spark):
    rows = [("b", 1.0), ("a", 1.0), ("c", 0.0)]
    df = spark.createDataFrame(rows, "region string, x double")
    eg = {r["end"]: r for r in summary.extreme_groups(df, "region", ["x"]).collect()}
    assert eg["highest"]["region"] == "a" and eg["lowest"]["region"] == "c"


def test_results_survive_repartitioning(spark):
    values = [float((i * 31) % 97) for i in range(500)]
    a = summary.describe(frame(spark, values), ["x"]).collect()
    b = summary.describe(frame(spark, values).repartition(13), ["x"]).collect()
    assert a[0]["q25"] == b[0]["q25"] and a[0]["mean"] == pytest.approx(b[0]["mean"])
