"""Rule-based findings: thresholds on aggregates, with the evidence kept.

Each finding returns the numbers it is based on, the labels the rules pick and
a short English ``message``.  All comparisons with thresholds are strict.
Every finding first reduces the readings to a small aggregate (one row per
measure, group or cell) and applies its rules to that.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions.columns import as_double, first_by_max, first_by_min, pearson_r, round_half_even
from pluvio.operators.quantiles import exact_quantiles, measure_quantiles
from pluvio.operators.correlation import correlation_pair
from pluvio.operators.quality import joint_extremes
from pluvio.operators.summary import crosstab_shares, group_means, group_spread, pivot_mean_long
from pluvio.schema import MEASURES


def _fmt(c: Column, digits: int = 2) -> Column:
    return F.format_number(round_half_even(c, digits), digits)


def _sign(r: Column) -> Column:
    return F.when(r > 0, "positive").when(r < 0, "negative")


def distribution_finding(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Skew direction from (mean - median)/std and variability class from the CV, per measure."""
    entries = []
    for m in measures:
        x = as_double(m)
        entries.append(F.struct(F.lit(m).alias("variable"), F.avg(x).alias("mean"),
                                F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max")))
    st = df.agg(F.array(*entries).alias("_s")).select(F.inline("_s"))
    med = measure_quantiles(df, measures, [0.5], ["median"]).drop("n")
    st = st.join(med, "variable", "left")
    s = F.when(F.col("std") > 0, (F.col("mean") - F.col("median")) / F.col("std")).otherwise(F.lit(0.0))
    cv = F.when(F.col("mean") == 0, F.lit(0.0)).otherwise(F.try_divide(100.0 * F.col("std"), F.col("mean")))
    base = st.select("variable", s.alias("s"), cv.alias("cv"), "min", "max",
                     (F.col("max") - F.col("min")).alias("range"))
    shape = F.when(F.abs(F.col("s")) < 0.2, "symmetric").when(F.col("s") > 0.3, "right_skewed") \
        .when(F.col("s") < -0.3, "left_skewed")
    variability = F.when(F.col("cv") < 15, "low").when(F.col("cv") < 30, "moderate") \
        .when(F.col("cv").isNotNull(), "high")
    out = base.select("variable", "s", shape.alias("shape"), "cv", variability.alias("variability"),
                      "min", "max", "range")
    msg = F.format_string("%s is %s with %s variability (CV %s%%), ranging from %s to %s.",
                          F.col("variable"), F.coalesce(F.regexp_replace("shape", "_", " "), F.lit("mildly skewed")),
                          F.coalesce(F.col("variability"), F.lit("unknown")), _fmt(F.col("cv")),
                          _fmt(F.col("min")), _fmt(F.col("max")))
    return out.select("*", msg.alias("message"))


def group_spread_finding(df: DataFrame, measure: str, group: str) -> DataFrame:
    """Highest and lowest group median (rounded to 2 dp), their gap, and an unusually variable group."""
    spread = group_spread(df, measure, group).select(
        group, round_half_even("median", 2).alias("median"), round_half_even("std", 2).alias("std"))
    g = F.col(group)
    agg = spread.agg(
        first_by_max(F.col("median"), g).alias("top_region"), F.max("median").alias("_top"),
        first_by_min(F.col("median"), g).alias("bottom_region"), F.min("median").alias("_bottom"),
        first_by_max(F.col("std"), g).alias("most_variable"), F.max("std").alias("max_std"))
    # One row per group in, at most one row out; the global aggregate always yields one row.
    median_std = exact_quantiles(spread, [], "std", [0.5], ["_m"]).agg(F.max("_m").alias("_median_std"))
    agg = agg.crossJoin(F.broadcast(median_std))
    out = agg.select("top_region", "bottom_region", (F.col("_top") - F.col("_bottom")).alias("gap"),
                     "most_variable", "max_std",
                     (F.col("max_std") > 1.5 * F.col("_median_std")).alias("variable_flag"))
    msg = F.format_string(
        "%s has the highest median %s and %s the lowest, a gap of %s; %s varies most (std %s)%s.",
        F.col("top_region"), F.lit(measure), F.col("bottom_region"), _fmt(F.col("gap")),
        F.col("most_variable"), _fmt(F.col("max_std")),
        F.when(F.col("variable_flag"), F.lit(", unusually so")).otherwise(F.lit("")))
    return out.select("*", msg.alias("message"))


def relationship_finding(df: DataFrame, x: str, y: str, group: str, first: str, second: str) -> DataFrame:
    """Strength and sign of r(x, y) and, when both groups have rows, their means of both measures."""
    xc, yc = as_double(x), as_double(y)
    g = F.col(group)
    agg = df.agg(pearson_r(y, x).alias("r"),
                 F.count_if(g == first).alias("_n1"), F.count_if(g == second).alias("_n2"),
                 F.avg(F.when(g == first, xc)).alias("_a1"), F.avg(F.when(g == first, yc)).alias("_b1"),
                 F.avg(F.when(g == second, xc)).alias("_a2"), F.avg(F.when(g == second, yc)).alias("_b2"))
    both = (F.col("_n1") > 0) & (F.col("_n2") > 0)
    r = F.col("r")
    strength = F.when(F.abs(r) > 0.5, "strong").when(F.abs(r) > 0.2, "moderate").when(r.isNotNull(), "weak")
    out = agg.select("r", strength.alias("strength"), _sign(r).alias("sign"),
                     F.when(both, F.col("_a1")).alias("rain_temp"), F.when(both, F.col("_b1")).alias("rain_hum"),
                     F.when(both, F.col("_a2")).alias("dry_temp"), F.when(both, F.col("_b2")).alias("dry_hum"))
    out = out.select("*", (F.abs(F.col("rain_temp") - F.col("dry_temp")) > 2).alias("season_gap_flag"))
    msg = F.format_string("The link between %s and %s is %s (r = %s).", F.lit(x), F.lit(y),
                          F.coalesce(F.concat_ws(" ", F.col("strength"), F.col("sign")), F.lit("undefined")),
                          _fmt(F.col("r"), 3))
    return out.select("*", msg.alias("message"))


def correlation_finding(df: DataFrame, order: Sequence[str], pair: tuple[str, str],
                        linked: float = 0.3) -> DataFrame:
    """Strongest pair, number of linked pairs and whether ``pair`` is linked."""
    entries = [F.struct(F.lit(i).alias("o"), F.lit(a).alias("var1"), F.lit(b).alias("var2"),
                        pearson_r(b, a).alias("r"))
               for i, (a, b) in enumerate(combinations(order, 2))]
    pairs = df.agg(F.array(*entries).alias("_p")).select(F.inline("_p"))
    a, b = pair
    is_pair = ((F.col("var1") == a) & (F.col("var2") == b)) | ((F.col("var1") == b) & (F.col("var2") == a))
    agg = pairs.agg(
        F.min(F.when(F.col("r").isNotNull(), F.struct((-F.abs(F.col("r"))).alias("k"), F.col("o"),
                                                     F.col("var1"), F.col("var2"), F.col("r")))).alias("top"),
        F.count_if(F.abs(F.col("r")) > linked).alias("n_linked"),
        F.count(F.col("r")).alias("n_pairs"),
        F.max(F.when(is_pair, F.abs(F.col("r")) > linked)).alias("temp_hum_linked"))
    r = F.col("top.r")
    strength = F.when(F.abs(r) > 0.6, "strong").when(F.abs(r) > 0.3, "moderate").when(r.isNotNull(), "weak")
    out = agg.select(F.col("top.var1").alias("var1"), F.col("top.var2").alias("var2"), r.alias("r"),
                     strength.alias("strength"), "n_linked", "n_pairs", "temp_hum_linked")
    msg = F.format_string("The strongest pair is %s and %s (r = %s, %s); %s of %s pairs are linked.",
                          F.col("var1"), F.col("var2"), _fmt(F.col("r"), 3), F.col("strength"),
                          F.col("n_linked"), F.col("n_pairs"))
    return out.select("*", msg.alias("message"))


def group_leader_finding(df: DataFrame, group: str, measures: Sequence[str], coldest: str) -> DataFrame:
    """Group with the highest mean of each measure; for ``coldest`` also the lowest."""
    means = group_means(df, [group], measures).unpivot([group], list(measures), "variable", "value")
    g = F.col(group)
    agg = means.groupBy("variable").agg(
        first_by_max(F.col("value"), g).alias("top_region"), F.max("value").alias("top_value"),
        first_by_min(F.col("value"), g).alias("_bottom"), F.min("value").alias("_bottom_value"))
    is_cold = F.col("variable") == coldest
    out = agg.select("variable", "top_region", "top_value",
                     F.when(is_cold, F.col("_bottom")).alias("bottom_region"),
                     F.when(is_cold, F.col("_bottom_value")).alias("bottom_value"))
    msg = F.format_string("%s has the highest mean %s (%s)%s.", F.col("top_region"), F.col("variable"),
                          _fmt(F.col("top_value")),
                          F.when(is_cold, F.format_string("; %s has the lowest (%s)", F.col("bottom_region"),
                                                          _fmt(F.col("bottom_value")))).otherwise(F.lit("")))
    return out.select("*", msg.alias("message"))


def balance_finding(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Most and least frequent levels, their shares of all rows, and deviation from even."""
    entries = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("level")) for d in dimensions]
    long = df.select(F.inline(F.array(*entries)))
    counts = long.groupBy("dimension", "level").agg(F.count("*").alias("n"))
    lv = F.col("level")
    per_dim = counts.groupBy("dimension").agg(
        F.sum("n").alias("total"),
        F.count(lv).alias("k"),
        F.min(F.when(lv.isNotNull(), F.struct((-F.col("n")).alias("o"), lv.alias("l"), F.col("n").alias("c")))).alias("mo"),
        F.min(F.when(lv.isNotNull(), F.struct(F.col("n").alias("o"), lv.alias("l"), F.col("n").alias("c")))).alias("le"),
        F.collect_list(F.when(lv.isNotNull(), F.col("n"))).alias("_ns"))
    expected = F.col("total") / F.col("k")
    max_dev = F.aggregate("_ns", F.lit(0.0), lambda acc, n: F.greatest(acc, F.abs(n - expected)))
    deviation = F.when(F.col("k") > 0, 100.0 * max_dev / expected)
    out = per_dim.select(
        "dimension", F.col("mo.l").alias("most_level"), F.col("mo.c").alias("most_n"),
        (F.col("mo.c") / F.col("total")).alias("most_share"),
        F.col("le.l").alias("least_level"), F.col("le.c").alias("least_n"),
        (F.col("le.c") / F.col("total")).alias("least_share"),
        deviation.alias("deviation"))
    out = out.select("*", (F.col("deviation") < 10).alias("balanced"))
    msg = F.format_string("%s: %s is most frequent (%s%%) and %s least (%s%%); the levels are %s.",
                          F.col("dimension"), F.col("most_level"), _fmt(100 * F.col("most_share")),
                          F.col("least_level"), _fmt(100 * F.col("least_share")),
                          F.when(F.col("balanced"), F.lit("balanced")).otherwise(F.lit("unbalanced")))
    return out.select("*", msg.alias("message"))


def crosstab_finding(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows of the a x b table whose column mix is most and least uneven."""
    shares = crosstab_shares(df, a, b)
    spread = shares.groupBy(a).agg((F.max("share") - F.min("share")).alias("spread"))
    g = F.col(a)
    agg = spread.agg(first_by_max(F.col("spread"), g).alias("most_uneven"), F.max("spread").alias("most_spread"),
                     first_by_min(F.col("spread"), g).alias("least_uneven"), F.min("spread").alias("least_spread"))
    msg = F.format_string("%s has the most uneven mix (spread %s) and %s the most even (spread %s).",
                          F.col("most_uneven"), _fmt(F.col("most_spread"), 3),
                          F.col("least_uneven"), _fmt(F.col("least_spread"), 3))
    return agg.select("*", msg.alias("message"))


def joint_extreme_finding(df: DataFrame, high: str, low: str, key: str = "obs_id") -> DataFrame:
    """Strength of r(high, low) and the number of rows with high ``high`` and low ``low`` together."""
    r = correlation_pair(df, high, low).select("r")
    n = joint_extremes(df, high, low, keep=[key]).agg(F.count("*").alias("n_joint"))
    both = r.crossJoin(n)
    rc = F.col("r")
    strength = F.when(F.abs(rc) > 0.5, "strong").when(F.abs(rc) > 0.2, "moderate").otherwise("independent")
    out = both.select("r", strength.alias("strength"), _sign(rc).alias("sign"), "n_joint")
    msg = F.format_string("%s and %s are %s (r = %s); %s readings combine high %s with low %s.",
                          F.lit(high), F.lit(low), F.col("strength"), _fmt(rc, 3), F.col("n_joint"),
                          F.lit(high), F.lit(low))
    return out.select("*", msg.alias("message"))


def two_group_finding(df: DataFrame, measure: str, group: str, first: str, second: str) -> DataFrame:
    """Medians, means, spreads and IQRs of two groups; a marked gap and the more variable group."""
    x = as_double(measure)
    g = F.col(group)
    x1, x2 = F.when(g == first, x), F.when(g == second, x)
    moments = df.agg(F.count(x1).alias("_n1"), F.count(x2).alias("_n2"), F.avg(x1).alias("mean1"),
                     F.avg(x2).alias("mean2"), F.stddev_samp(x1).alias("std1"), F.stddev_samp(x2).alias("std2"))
    rows = df.where(g.isin(first, second)).select(g.alias("_g"), x.alias("_x"))
    q = exact_quantiles(rows, ["_g"], "_x", [0.25, 0.5, 0.75], ["_q1", "_med", "_q3"])
    # Two rows at most (one per group): folded into one row.
    qs = q.agg(*[F.max(F.when(F.col("_g") == lvl, F.col(c))).alias(f"{c}{i}")
                 for i, lvl in ((1, first), (2, second)) for c in ("_q1", "_med", "_q3")])
    agg = moments.crossJoin(F.broadcast(qs)).select(
        "_n1", "_n2", F.col("_med1").alias("median1"), F.col("_med2").alias("median2"), "mean1", "mean2",
        "std1", "std2", (F.col("_q31") - F.col("_q11")).alias("iqr1"), (F.col("_q32") - F.col("_q12")).alias("iqr2"))
    ok = (F.col("_n1") > 0) & (F.col("_n2") > 0)
    cols = ["median1", "median2", "mean1", "mean2", "std1", "std2", "iqr1", "iqr2"]
    base = agg.select(F.when(ok, "ok").otherwise("insufficient").alias("status"),
                      *[F.when(ok, F.col(c)).alias(c) for c in cols])
    marked = F.abs(F.col("median1") - F.col("median2")) > (F.col("std1") + F.col("std2")) / 4
    more = F.when(F.col("iqr1") > 1.3 * F.col("iqr2"), F.lit(first)) \
        .when(F.col("iqr2") > 1.3 * F.col("iqr1"), F.lit(second))
    out = base.select("*", marked.alias("marked"), more.alias("more_variable"))
    msg = F.when(F.col("status") == "insufficient",
                 F.lit(f"Not enough data to compare {first} and {second}.")).otherwise(
        F.format_string("Median %s is %s in %s and %s in %s%s.", F.lit(measure), _fmt(F.col("median1")),
                        F.lit(first), _fmt(F.col("median2")), F.lit(second),
                        F.when(F.col("marked"), F.lit(", a marked difference")).otherwise(F.lit(""))))
    return out.select("*", msg.alias("message"))


def grid_finding(df: DataFrame, row: str, column: str, measure: str) -> DataFrame:
    """Highest and lowest row per column of the mean grid, and the row with the largest column difference."""
    cells = pivot_mean_long(df, row, column, measure).where(F.col("value").isNotNull())
    r = F.col(row)
    per_col = cells.groupBy(column).agg(
        first_by_max(F.col("value"), r).alias("top_region"), F.max("value").alias("top_value"),
        first_by_min(F.col("value"), r).alias("bottom_region"), F.min("value").alias("bottom_value"))
    # Columns with any cell of the grid (observed pairs), counted over all cells.
    all_cells = pivot_mean_long(df, row, column, measure)
    ncols = all_cells.agg(F.count_distinct(column).alias("_ncols"))
    diffs = cells.groupBy(row).agg(F.count("*").alias("_k"),
                                   (F.max("value") - F.min("value")).alias("_d")).where(F.col("_k") == 2)
    best = diffs.agg(first_by_max(F.col("_d"), r).alias("max_diff_region"), F.max("_d").alias("max_diff"))
    extra = ncols.crossJoin(best).select(
        F.when(F.col("_ncols") == 2, F.col("max_diff_region")).alias("max_diff_region"),
        F.when(F.col("_ncols") == 2, F.col("max_diff")).alias("max_diff"))
    # Both sides are single rows or one row per column level.
    return per_col.crossJoin(F.broadcast(extra)).select(
        column, "top_region", "top_value", "bottom_region", "bottom_value", "max_diff_region", "max_diff")
