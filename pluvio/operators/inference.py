"""Hypothesis tests and simple regression.

Each test reduces the data to a handful of moments with Spark aggregations
(group sizes, means and variances, co-moments, contingency counts) and then
finishes one row per test: the statistic with column expressions and the
p-value with a small Pandas UDF (:mod:`pluvio.functions.distributions`).

Shapiro-Wilk needs the rank of every value.  Ranks are computed without a
global sort in one task: values are counted per distinct value, grouped into
coarse equal-width buckets whose counts give each bucket's rank offset, and
ranked within their bucket by a window partitioned by bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pluvio.functions.columns import as_double, pearson_r
from pluvio.operators.quantiles import exact_quantiles
from pluvio.functions.distributions import (chi2_upper_p, f_upper_p, normal_ppf, normal_upper_p,
                                            t_two_sided_p)
from pluvio.operators.summary import crosstab_long

SIGNIFICANCE = 0.05


# --------------------------------------------------------------------------- ANOVA family

def group_moments(df: DataFrame, value: Column, group: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., group, n, mean, var) over rows with value and group present."""
    rows = df.where(F.col(group).isNotNull()).select(*by, group, value.alias("_x")).where(F.col("_x").isNotNull())
    return rows.groupBy(*by, group).agg(F.count("_x").alias("n"), F.avg("_x").alias("mean"),
                                        F.var_samp("_x").alias("var"))


def anova_from_moments(moments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One-way F test from per-group (n, mean, var): (by..., k, n, f, p_value, significant)."""
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    with_grand = moments.select(
        *by, "n", "mean", "var",
        (F.sum(F.col("n") * F.col("mean")).over(w) / F.sum("n").over(w)).alias("grand"))
    agg = with_grand.groupBy(*by).agg(
        F.count("*").alias("k"), F.sum("n").alias("n"),
        F.sum(F.col("n") * F.pow(F.col("mean") - F.col("grand"), 2)).alias("ssb"),
        F.sum((F.col("n") - 1) * F.coalesce(F.col("var"), F.lit(0.0))).alias("ssw"))
    k, n = F.col("k"), F.col("n")
    valid = (k >= 2) & (n > k) & (F.col("ssw") > 0)
    f = F.when(valid, (F.col("ssb") / (k - 1)) / (F.col("ssw") / (n - k)))
    out = agg.select(*by, "k", "n", f.alias("f"))
    p = f_upper_p(F.col("f"), (F.col("k") - 1).cast("double"), (F.col("n") - F.col("k")).cast("double"))
    return out.select(*by, "k", "n", "f", F.when(F.col("f").isNotNull(), p).alias("p_value")) \
        .select(*by, "k", "n", "f", "p_value", (F.col("p_value") < SIGNIFICANCE).alias("significant"))


def anova(df: DataFrame, measure: str, group: str) -> DataFrame:
    """One-way ANOVA of a measure across the non-null levels of ``group``."""
    return anova_from_moments(group_moments(df, as_double(measure), group))


def anova_all(df: DataFrame, measures: Sequence[str], groupings: Sequence[str]) -> DataFrame:
    """ANOVA of every measure across every grouping, in one table.

    The rows are unpivoted to (variable, grouping, level, x) once, so all
    tests share one aggregation of group moments.
    """
    entries = [F.struct(F.lit(m).alias("variable"), F.lit(g).alias("grouping"),
                        F.col(g).cast("string").alias("level"), as_double(m).alias("x"))
               for m in measures for g in groupings]
    long = df.select(F.inline(F.array(*entries))).where(F.col("level").isNotNull() & F.col("x").isNotNull())
    moments = long.groupBy("variable", "grouping", "level").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), F.var_samp("x").alias("var"))
    return anova_from_moments(moments, by=["variable", "grouping"])


def levene(df: DataFrame, measure: str, group: str) -> DataFrame:
    """Brown-Forsythe test of equal variances: ANOVA of |x - group median|.

    Group medians form a table with one row per level of the label, which is
    broadcast to the rows.
    """
    x = as_double(measure)
    rows = df.where(F.col(group).isNotNull()).select(group, x.alias("_x")).where(F.col("_x").isNotNull())
    med = exact_quantiles(rows, [group], "_x", [0.5], ["_med"]).drop("n")
    dev = rows.join(F.broadcast(med), group).select(group, F.abs(F.col("_x") - F.col("_med")).alias("_z"))
    res = anova_from_moments(group_moments(dev, F.col("_z"), group))
    return res.select("k", "n", "f", "p_value", (F.col("p_value") > SIGNIFICANCE).alias("homogeneous"))


def t_test(df: DataFrame, measure: str, group: str, first: str, second: str,
           by: Sequence[str] = ()) -> DataFrame:
    """Two-sided pooled-variance t-test of a measure between two levels of ``group``."""
    x = as_double(measure)
    x1 = F.when(F.col(group) == first, x)
    x2 = F.when(F.col(group) == second, x)
    aggs = [F.count(x1).alias("n1"), F.count(x2).alias("n2"), F.avg(x1).alias("mean1"),
            F.avg(x2).alias("mean2"), F.var_samp(x1).alias("v1"), F.var_samp(x2).alias("v2")]
    src = df.where(F.col(group).isin(first, second))
    m = src.groupBy(*by).agg(*aggs) if by else src.agg(*aggs)
    n1, n2 = F.col("n1"), F.col("n2")
    sp2 = ((n1 - 1) * F.col("v1") + (n2 - 1) * F.col("v2")) / (n1 + n2 - 2)
    valid = (n1 >= 2) & (n2 >= 2) & (sp2 > 0)
    t = F.when(valid, (F.col("mean1") - F.col("mean2")) / F.sqrt(sp2 * (1.0 / n1 + 1.0 / n2)))
    base = m.select(*by, "n1", "n2", "mean1", "mean2",
                    F.abs(F.col("mean1") - F.col("mean2")).alias("gap"), t.alias("t"))
    p = F.when(F.col("t").isNotNull(), t_two_sided_p(F.col("t"), (F.col("n1") + F.col("n2") - 2).cast("double")))
    return base.select(*by, "n1", "n2", "mean1", "mean2", "gap", "t", p.alias("p_value")) \
        .select("*", (F.col("p_value") < SIGNIFICANCE).alias("significant"))


def chi_square(df: DataFrame, a: str, b: str) -> DataFrame:
    """Chi-square test of independence over the full a x b grid; Yates at 1 df."""
    grid = crosstab_long(df, a, b)
    wa, wb, wall = Window.partitionBy(a), Window.partitionBy(b), Window.partitionBy()
    cells = grid.select(
        a, b, F.col("n").cast("double").alias("o"),
        F.sum("n").over(wa).alias("ra"), F.sum("n").over(wb).alias("cb"), F.sum("n").over(wall).alias("total"),
        F.size(F.collect_set(a).over(wall)).alias("r"), F.size(F.collect_set(b).over(wall)).alias("c"))
    # The grid holds one row per pair of levels, so these windows run over a table
    # of (levels of a) x (levels of b) rows, never over the readings.
    e = F.col("ra") * F.col("cb") / F.col("total")
    dof = (F.col("r") - 1) * (F.col("c") - 1)
    diff = F.when(dof == 1, F.greatest(F.abs(F.col("o") - e) - 0.5, F.lit(0.0))).otherwise(F.abs(F.col("o") - e))
    agg = cells.agg(F.sum(F.try_divide(diff * diff, e)).alias("chi2"), F.first(dof).alias("df"),
                    F.first("total").alias("n"))
    chi2 = F.when(F.col("df") == 0, F.lit(0.0)).otherwise(F.col("chi2"))
    p = F.when(F.col("df") == 0, F.lit(1.0)).otherwise(chi2_upper_p(F.col("chi2"), F.col("df").cast("double")))
    out = agg.select(chi2.alias("chi2"), F.col("df").cast("bigint").alias("df"),
                     F.col("n").cast("bigint").alias("n"), p.alias("p_value"))
    return out.select("*", (F.col("p_value") > SIGNIFICANCE).alias("independent"))


# --------------------------------------------------------------------------- regression

def simple_regression(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Least squares of y on x with r, r2, RMSE (divisor n), two-sided p and direction."""
    xc, yc = as_double(x), as_double(y)
    aggs = [F.regr_count(yc, xc).alias("n"), F.regr_sxx(yc, xc).alias("sxx"),
            F.regr_sxy(yc, xc).alias("sxy"), F.regr_syy(yc, xc).alias("syy"),
            F.avg(F.when(yc.isNotNull(), xc)).alias("mx"), F.avg(F.when(xc.isNotNull(), yc)).alias("my"),
            pearson_r(y, x).alias("r0")]
    m = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    n = F.col("n")
    ok = (n >= 3) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    intercept = F.when(ok, F.col("my") - slope * F.col("mx"))
    r = F.when(ok, F.col("r0"))
    r2 = r * r
    rmse = F.when(ok, F.sqrt(F.greatest(F.col("syy") * (1 - r2) / n, F.lit(0.0))))
    base = m.select(*by, "n", slope.alias("slope"), intercept.alias("intercept"), r.alias("r"),
                    r2.alias("r2"), rmse.alias("rmse"))
    # a perfect fit has no finite statistic
    tstat = F.col("r") * F.sqrt(F.try_divide(F.col("n") - 2, 1 - F.col("r") * F.col("r")))
    tstat = F.coalesce(tstat, F.lit(0.0))
    p = F.when(F.col("r").isNull(), F.lit(None).cast("double")) \
        .when(F.abs(F.col("r")) >= 1.0, F.lit(0.0)) \
        .otherwise(t_two_sided_p(tstat, (F.col("n") - 2).cast("double")))
    direction = F.when(F.col("slope") > 0, "positive").when(F.col("slope") < 0, "negative") \
        .when(F.col("slope") == 0, "none")
    return base.select(*by, "n", "slope", "intercept", "r", "r2", "rmse", p.alias("p_value")) \
        .select("*", (F.col("p_value") < SIGNIFICANCE).alias("significant"), direction.alias("direction"))


# --------------------------------------------------------------------------- Shapiro-Wilk

def value_ranks(long: DataFrame, by: Sequence[str], value: str = "x", buckets: int = 4096, within: Sequence[str] = ()) -> DataFrame:
    """Rank ranges of distinct values: (by..., x, within..., c, lo, hi, n), ranks 1-based.

    A value occurring c times occupies ranks lo..hi = lo+c-1.  The distinct
    values are placed in ``buckets`` equal-width buckets over each group's
    range; bucket counts (a small table) give each bucket's rank offset, and a
    window partitioned by (group, bucket) ranks values inside a bucket, so no
    task sorts more than one bucket.  With columns ``within``, c counts a value's
    rows for each of their levels, while lo and hi are the ranks of all its rows.
    """
    freq = long.groupBy(*by, value, *within).agg(F.count("*").alias("c"))
    rng = freq.groupBy(*by).agg(F.min(value).alias("_mn"), F.max(value).alias("_mx"), F.sum("c").alias("n"))
    width = F.try_divide(F.col("_mx") - F.col("_mn"), F.lit(float(buckets)))
    bucket = F.when(F.col("_mx") == F.col("_mn"), F.lit(0)).otherwise(
        F.least(F.floor(F.try_divide(F.col(value) - F.col("_mn"), width)), F.lit(buckets - 1)))
    # one row per group: joined by group, all values of a measure would meet in one task
    placed = freq.join(F.broadcast(rng), list(by)) if by else freq.crossJoin(F.broadcast(rng))
    placed = placed.select(*by, value, *within, "c", "n", bucket.cast("int").alias("_b"))
    bcount = placed.groupBy(*by, "_b").agg(F.sum("c").alias("_bc"))
    offs = bcount.select(*by, "_b", (F.sum("_bc").over(
        Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    in_order = Window.partitionBy(*by, "_b").orderBy(value)
    ties = F.sum("c").over(in_order.rangeBetween(0, 0)) if within else F.col("c")
    ranked = placed.join(offs, [*by, "_b"]).select(
        *by, value, *within, "c", "n", ties.alias("_ties"),
        (F.coalesce(F.col("_off"), F.lit(0)) + F.sum("c").over(in_order.rangeBetween(Window.unboundedPreceding, 0))).alias("hi"))
    return ranked.select(*by, value, *within, "c", (F.col("hi") - F.col("_ties") + 1).alias("lo"), "hi", "n")


# Royston (1992) polynomial corrections of the two largest Shapiro-Wilk
# coefficients, in powers of u = 1/sqrt(n) from u^1 to u^5.
_AN_POLY = [0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
_AN1_POLY = [0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
# Royston (1995) normalising transformation of W: mean and log-sd polynomials
# for 4 <= n <= 11 (in n) and n >= 12 (in ln n), and gamma = 0.459 n - 2.273.
_MU_SMALL = [0.5440, -0.39978, 0.025054, -6.714e-4]
_SIGMA_SMALL = [1.3822, -0.77857, 0.062767, -0.0020322]
_MU_LARGE = [-1.5861, -0.31082, -0.083751, 0.0038915]
_SIGMA_LARGE = [-0.4803, -0.082676, 0.0030302]
_GAMMA_SMALL = [-2.273, 0.459]
# Royston's p-value is calibrated up to this many values.
_P_CALIBRATED_MAX_N = 5000
# Ranks of one value that a task expands at once.
_RUN = 100_000


def _poly(coeffs: Sequence[float], x: Column) -> Column:
    acc = F.lit(0.0)
    for i, c in enumerate(coeffs):
        acc = acc + F.lit(c) * F.pow(x, float(i))
    return acc


def _poly_from_first_power(coeffs: Sequence[float], x: Column) -> Column:
    acc = F.lit(0.0)
    for i, c in enumerate(coeffs):
        acc = acc + F.lit(c) * F.pow(x, float(i + 1))
    return acc


def shapiro_wilk(df: DataFrame, measures: Sequence[str], by_variable: bool = True) -> DataFrame:
    """Shapiro-Wilk W and Royston's p-value for each measure's non-null values.

    Result: (variable, n, w, p_value, normal, p_reliable).  Ties may be ranked
    in any order: tied values are equal, so W does not change.
    """
    long = (df.select(*[as_double(m).alias(m) for m in measures])
              .unpivot([], list(measures), "variable", "x")
              .where(F.col("x").isNotNull()))
    ranks = value_ranks(long, ["variable"])
    # ranks of a value that occurs very often are dealt out in runs
    runs = ranks.select("variable", "x", "n", "hi", F.explode(F.sequence("lo", "hi", F.lit(_RUN).cast("long"))).alias("from"))
    expanded = runs.repartition("variable", "from").select("variable", "x", "n", F.explode(F.sequence(
        "from", F.least(F.col("from") + (_RUN - 1), F.col("hi")))).alias("i"))
    nd = F.col("n").cast("double")
    m_i = normal_ppf((F.col("i") - 0.375) / (nd + 0.25))
    i, n = F.col("i"), F.col("n")
    sums = expanded.select("variable", "n", "i", "x", m_i.alias("m")).groupBy("variable").agg(
        F.first("n").alias("n"),
        F.sum(F.col("m") * F.col("m")).alias("ssm"),
        F.sum(F.col("m") * F.col("x")).alias("mx_all"),
        F.max(F.when(i == n, F.col("m"))).alias("m_n"),
        F.max(F.when(i == n - 1, F.col("m"))).alias("m_n1"),
        F.max(F.when(i == 1, F.col("x"))).alias("x_1"),
        F.max(F.when(i == 2, F.col("x"))).alias("x_2"),
        F.max(F.when(i == n - 1, F.col("x"))).alias("x_n1"),
        F.max(F.when(i == n, F.col("x"))).alias("x_n"),
        F.max(F.when(i == 1, F.col("m"))).alias("m_1"),
        F.max(F.when(i == 2, F.col("m"))).alias("m_2"))
    ss = long.groupBy("variable").agg((F.var_pop("x") * F.count("x")).alias("ssq"))
    s = sums.join(ss, "variable")
    nd = F.col("n").cast("double")
    u = 1.0 / F.sqrt(nd)
    sq = F.sqrt(F.col("ssm"))
    a_n = F.col("m_n") / sq + _poly_from_first_power(_AN_POLY, u)
    a_n1 = F.col("m_n1") / sq + _poly_from_first_power(_AN1_POLY, u)
    big = F.col("n") > 5
    phi = F.when(big, (F.col("ssm") - 2 * F.col("m_n") ** 2 - 2 * F.col("m_n1") ** 2)
                 / (1 - 2 * a_n ** 2 - 2 * a_n1 ** 2)) \
        .otherwise((F.col("ssm") - 2 * F.col("m_n") ** 2) / (1 - 2 * a_n ** 2))
    inner = F.col("mx_all") - F.col("m_1") * F.col("x_1") - F.col("m_n") * F.col("x_n") \
        - F.when(big, F.col("m_2") * F.col("x_2") + F.col("m_n1") * F.col("x_n1")).otherwise(F.lit(0.0))
    weighted_general = inner / F.sqrt(phi) + a_n * (F.col("x_n") - F.col("x_1")) \
        + F.when(big, a_n1 * (F.col("x_n1") - F.col("x_2"))).otherwise(F.lit(0.0))
    weighted_three = math.sqrt(0.5) * (F.col("x_n") - F.col("x_1"))
    weighted = F.when(F.col("n") == 3, weighted_three).otherwise(weighted_general)
    valid = (F.col("n") >= 3) & (F.col("ssq") > 0)
    w = F.when(valid, F.least(F.lit(1.0), weighted * weighted / F.col("ssq")))
    asked = df.sparkSession.createDataFrame([(m,) for m in measures], "variable string")
    base = asked.join(s.select("variable", "n", w.alias("w")), "variable", "left").select(
        "variable", F.coalesce("n", F.lit(0)).alias("n"), "w")
    nd = F.col("n").cast("double")
    ln_n = F.log(nd)
    one_minus = 1.0 - F.col("w")
    y_large = F.log(one_minus)
    z_large = (y_large - _poly(_MU_LARGE, ln_n)) / F.exp(_poly(_SIGMA_LARGE, ln_n))
    y_small = -F.log(_poly(_GAMMA_SMALL, nd) - F.log(one_minus))
    z_small = (y_small - _poly(_MU_SMALL, nd)) / F.exp(_poly(_SIGMA_SMALL, nd))
    p_three = F.greatest(F.lit(0.0), (6.0 / math.pi) * (F.asin(F.sqrt(F.col("w"))) - math.pi / 3.0))
    z = F.when(F.col("n") >= 12, z_large).otherwise(z_small)
    p = F.when(F.col("w").isNull(), F.lit(None).cast("double")) \
        .when(F.col("w") >= 1.0, F.lit(1.0)) \
        .when(F.col("n") == 3, p_three) \
        .otherwise(normal_upper_p(z))
    out = base.select("variable", "n", "w", p.alias("p_value"))
    return out.select("variable", "n", "w", "p_value",
                      F.when(F.col("w").isNotNull(), F.col("p_value") > SIGNIFICANCE).alias("normal"),
                      (F.col("n") <= _P_CALIBRATED_MAX_N).alias("p_reliable"))


def stack_test_results(results: Sequence[DataFrame]) -> DataFrame:
    """One table from test results with different fields; absent fields are null."""
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r, allowMissingColumns=True)
    return out
