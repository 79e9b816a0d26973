"""Tests between groups that follow from group sizes, means and variances.

All measures and groupings share one aggregation of the readings; what comes
after works on one row per measure and level.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.columns import as_double
from pluvio.functions.distributions import chi2_upper_p, studentized_range_upper_p, t_two_sided_p
from pluvio.operators.inference import SIGNIFICANCE, anova_from_moments, value_ranks
from pluvio.operators.quantiles import exact_quantiles

TEST = ["variable", "grouping"]


def long_values(df: DataFrame, measures: Sequence[str], groupings: Sequence[str]) -> DataFrame:
    """(variable, grouping, level, x): each non-null value of a measure under each non-null label."""
    entries = [F.struct(F.lit(m).alias("variable"), F.lit(g).alias("grouping"), F.col(g).cast("string").alias("level"), as_double(m).alias("x"))
               for m in measures for g in groupings]
    return df.select(F.inline(F.array(*entries))).where(F.col("level").isNotNull() & F.col("x").isNotNull())


def level_moments(values: DataFrame, x: str = "x") -> DataFrame:
    """(variable, grouping, level, n, mean, var)."""
    return values.groupBy(*TEST, "level").agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.var_samp(x).alias("var"))


def level_pairs(moments: DataFrame, measures: Sequence[str], levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Every pair of a grouping's known levels for each measure, with both sides' moments; null and 0 for an empty level."""
    grid = [(m, g, *pair) for m in measures for g, known in levels.items() for pair in combinations(sorted(known), 2)]
    pairs = moments.sparkSession.createDataFrame(grid, "variable string, grouping string, group1 string, group2 string")
    for i in ("1", "2"):
        side = moments.select(*TEST, F.col("level").alias(f"group{i}"), F.col("n").alias(f"n{i}"), F.col("mean").alias(f"mean{i}"), F.col("var").alias(f"var{i}"))
        pairs = pairs.join(side, [*TEST, f"group{i}"], "left")
    return pairs.fillna(0, ["n1", "n2"]).select(*TEST, "group1", "group2", "n1", "n2", "mean1", "mean2", "var1", "var2")


def welch(pairs: DataFrame) -> DataFrame:
    """Welch's t-test of each pair: t, df, p_value and significant; null where a side has fewer than 2 values or no side varies."""
    a, b = F.col("var1") / F.col("n1"), F.col("var2") / F.col("n2")
    valid = (F.col("n1") > 1) & (F.col("n2") > 1) & (a + b > 0)
    tested = pairs.withColumn("t", F.when(valid, (F.col("mean1") - F.col("mean2")) / F.sqrt(a + b))).withColumn(
        "df", F.when(valid, (a + b) * (a + b) / (a * a / (F.col("n1") - 1) + b * b / (F.col("n2") - 1))))
    return tested.withColumn("p_value", t_two_sided_p("t", "df")).withColumn("significant", F.col("p_value") < SIGNIFICANCE).drop("var1", "var2")


def student(pairs: DataFrame) -> DataFrame:
    """The pooled-variance t-test of each pair, with the columns of ``welch``."""
    df = F.col("n1") + F.col("n2") - 2
    pooled = ((F.col("n1") - 1) * F.col("var1") + (F.col("n2") - 1) * F.col("var2")) / df
    valid = (F.col("n1") > 1) & (F.col("n2") > 1) & (pooled > 0)
    tested = pairs.withColumn("t", F.when(valid, (F.col("mean1") - F.col("mean2")) / F.sqrt(pooled * (1 / F.col("n1") + 1 / F.col("n2"))))).withColumn(
        "df", F.when(valid, df.cast("double")))
    return tested.withColumn("p_value", t_two_sided_p("t", "df")).withColumn("significant", F.col("p_value") < SIGNIFICANCE).drop("var1", "var2")


def tukey(moments: DataFrame, measures: Sequence[str], levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Tukey-Kramer comparison of each pair: diff, q, p_value and significant, adjusted for the number of groups present."""
    within = moments.groupBy(*TEST).agg(F.count("*").alias("k"), (F.sum("n") - F.count("*")).alias("df"),
                                        F.sum((F.col("n") - 1) * F.coalesce("var", F.lit(0.0))).alias("ssw"))
    error = F.when((F.col("df") > 0) & (F.col("ssw") > 0), F.col("ssw") / F.col("df"))
    diff = F.col("mean1") - F.col("mean2")
    pairs = level_pairs(moments, measures, levels).join(within, TEST, "left").withColumn("diff", diff).withColumn(
        "q", F.when((F.col("n1") > 0) & (F.col("n2") > 0), F.abs(diff) / F.sqrt(error / 2 * (1 / F.col("n1") + 1 / F.col("n2")))))
    return pairs.withColumn("p_value", studentized_range_upper_p("q", F.col("k").cast("double"), F.col("df").cast("double"))).withColumn(
        "significant", F.col("p_value") < SIGNIFICANCE).select(*TEST, "group1", "group2", "diff", "q", "p_value", "significant")


def equal_variances(values: DataFrame) -> DataFrame:
    """(variable, grouping, homogeneous): Brown-Forsythe tests of all measures and groupings at once."""
    keys = [*TEST, "level"]
    # one row per measure and level
    medians = F.broadcast(exact_quantiles(values, keys, "x", [0.5], ["median"]).drop("n"))
    spread = values.join(medians, keys).select(*keys, F.abs(F.col("x") - F.col("median")).alias("x"))
    return anova_from_moments(level_moments(spread), TEST).select(*TEST, (F.col("p_value") > SIGNIFICANCE).alias("homogeneous"))


def guided(values: DataFrame, moments: DataFrame, measures: Sequence[str], levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """One test for each measure and grouping: ANOVA for more than two levels, else Student's or, with unequal variances, Welch's.

    (variable, grouping, n, homogeneous, test, statistic, p_value, significant); the t of two levels is the first minus the second.
    """
    grid = [(m, g, len(known) == 2) for m in measures for g, known in levels.items()]
    asked = moments.sparkSession.createDataFrame(grid, "variable string, grouping string, two boolean")
    two = level_pairs(moments, measures, {g: known for g, known in levels.items() if len(known) == 2})
    result = lambda df, statistic: df.select(*TEST, F.struct(F.col(statistic).alias("statistic"), "p_value", "significant").alias(statistic + "_"))
    tests = asked.join(moments.groupBy(*TEST).agg(F.sum("n").alias("n")), TEST, "left").join(equal_variances(values), TEST, "left").join(
        result(anova_from_moments(moments, TEST), "f"), TEST, "left").join(
        result(student(two), "t"), TEST, "left").join(result(welch(two).withColumnRenamed("t", "w"), "w"), TEST, "left")
    test = F.when(~F.col("two"), "anova").when(~F.col("homogeneous"), "welch").otherwise("student")
    chosen = F.when(test == "anova", F.col("f_")).when(test == "welch", F.col("w_")).otherwise(F.col("t_"))
    return tests.select(*TEST, F.coalesce("n", F.lit(0)).alias("n"), "homogeneous", test.alias("test"), chosen.alias("chosen")).select(
        *TEST, "n", "homogeneous", "test", "chosen.*")


def rank_tests(values: DataFrame, measures: Sequence[str], groupings: Sequence[str]) -> DataFrame:
    """Kruskal-Wallis test of each measure and grouping: (variable, grouping, k, n, h, p_value, significant, effect).

    Equal values share the mean of their ranks.  ``effect`` is the share of the ranks' variance that lies between
    the levels.  With fewer than two levels, or if all values are equal, the test is null.
    """
    off_middle = (F.col("lo") + F.col("hi") - F.col("n") - 1) / 2
    levels = value_ranks(values, TEST, within=["level"]).withColumn("d", off_middle).groupBy(*TEST, "level").agg(
        F.sum("c").alias("n"), F.sum(F.col("c") * F.col("d")).alias("d"), F.sum(F.col("c") * F.col("d") * F.col("d")).alias("dd"))
    effect = F.when((F.count("*") > 1) & (F.sum("dd") > 0), F.least(F.lit(1.0), F.sum(F.col("d") * F.col("d") / F.col("n")) / F.sum("dd")))
    tests = levels.groupBy(*TEST).agg(F.count("*").alias("k"), F.sum("n").alias("n"), effect.alias("effect")).withColumn("h", (F.col("n") - 1) * F.col("effect"))
    asked = values.sparkSession.createDataFrame([(m, g) for m in measures for g in groupings], "variable string, grouping string")
    return asked.join(tests, TEST, "left").fillna(0, ["k", "n"]).withColumn(
        "p_value", F.when(F.col("h").isNotNull(), chi2_upper_p("h", (F.col("k") - 1).cast("double")))).select(
        *TEST, "k", "n", "h", "p_value", (F.col("p_value") < SIGNIFICANCE).alias("significant"), "effect")
