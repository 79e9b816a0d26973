"""Descriptive and grouped statistics.

Every operator computes all its measures in one aggregation (one scan, one
shuffle of partial aggregates), and returns a long table with one row per
measure.  Two groupings over the same rows use GROUPING SETS, so the input is
read once and only the grouped partial aggregates are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pluvio.functions.columns import adjusted_kurtosis, adjusted_skewness, as_double, first_by_max, first_by_min
from pluvio.operators.quantiles import exact_quantiles, measure_quantiles
from pluvio.schema import MEASURES

StatFn = Callable[[Column], list[Column]]


def per_measure(df: DataFrame, measures: Sequence[str], stats: StatFn,
                by: Sequence[str] = (), variable: str = "variable") -> DataFrame:
    """Apply ``stats`` to every measure in one aggregation; one row per (group, measure).

    ``stats(x)`` returns aliased aggregate columns for the double column ``x``.
    """
    packed = [
        F.struct(F.lit(m).alias(variable), *stats(as_double(m))).alias(f"_m{i}")
        for i, m in enumerate(measures)
    ]
    wide = df.groupBy(*by).agg(*packed) if by else df.agg(*packed)
    return wide.select(*by, F.inline(F.array(*[F.col(f"_m{i}") for i in range(len(measures))])))


QUARTILES = [0.25, 0.5, 0.75]
QUARTILE_NAMES = ["q25", "median", "q75"]


def with_quartiles(moments: DataFrame, df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Attach exact quartiles (q25, median, q75) to a per-(by, measure) table of moments.

    Both sides have one row per group and measure; a measure without values
    keeps null quartiles.
    """
    q = measure_quantiles(df, measures, QUARTILES, QUARTILE_NAMES, by=by).drop("n")
    return moments.join(q, [*by, "variable"], "left")


def _moments(x: Column) -> list[Column]:
    return [F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"), F.max(x).alias("max"), F.var_samp(x).alias("variance"),
            adjusted_skewness(x).alias("skewness"), adjusted_kurtosis(x).alias("kurtosis")]


def describe(df: DataFrame, measures: Sequence[str] = MEASURES, by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each measure."""
    t = with_quartiles(per_measure(df, measures, _moments, by), df, measures, by)
    return t.select(*by, "variable", "count", "mean", "std", "min", "q25", "median", "q75", "max")


def describe_shape(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """:func:`describe` plus bias-corrected skewness and excess kurtosis."""
    t = with_quartiles(per_measure(df, measures, _moments), df, measures)
    return t.select("variable", "count", "mean", "std", "min", "q25", "median", "q75", "max",
                    "skewness", "kurtosis")


def full_summary(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Location, spread, quartiles, shape and coefficient of variation per measure."""
    t = with_quartiles(per_measure(df, measures, _moments), df, measures)
    return t.select(
        "variable", F.col("count").alias("n"), "mean", "median", "std", "variance", "min", "max",
        (F.col("max") - F.col("min")).alias("range"), F.col("q25").alias("q1"), F.col("q75").alias("q3"),
        (F.col("q75") - F.col("q25")).alias("iqr"), "skewness", "kurtosis",
        F.try_divide(100.0 * F.col("std"), F.col("mean")).alias("cv"))


def describe_by_group(df: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """:func:`describe` within each group of non-null ``keys``."""
    complete = df.where(F.lit(True) if not keys else _all_not_null(keys))
    return describe(complete, measures, by=keys)


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def group_means(df: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """Mean of each measure (wide) for each observed group with all keys non-null."""
    return (df.where(_all_not_null(keys))
              .groupBy(*keys)
              .agg(*[F.avg(as_double(m)).alias(m) for m in measures]))


def group_stats(df: DataFrame, dimensions: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """n, mean, sample std, min and max per (dimension, level, measure).

    All dimensions are aggregated in one pass with GROUPING SETS; null levels
    are left out.
    """
    sets = [[d] for d in dimensions]
    dim_name = None
    for d in dimensions:
        dim_name = (F.when(F.grouping(d) == 0, F.lit(d)) if dim_name is None
                    else dim_name.when(F.grouping(d) == 0, F.lit(d)))
    level = F.coalesce(*[F.when(F.grouping(d) == 0, F.col(d).cast("string")) for d in dimensions])
    packed = [
        F.struct(
            F.lit(m).alias("variable"),
            F.count(as_double(m)).alias("n"),
            F.avg(as_double(m)).alias("mean"),
            F.stddev_samp(as_double(m)).alias("std"),
            F.min(as_double(m)).alias("min"),
            F.max(as_double(m)).alias("max"),
        ).alias(f"_m{i}")
        for i, m in enumerate(measures)
    ]
    wide = df.groupingSets(sets, *dimensions).agg(dim_name.alias("dimension"), level.alias("level"), *packed)
    return (wide.where(F.col("level").isNotNull())
                .select("dimension", "level", F.inline(F.array(*[F.col(f"_m{i}") for i in range(len(measures))]))))


def group_spread(df: DataFrame, measure: str, group: str) -> DataFrame:
    """Median, sample std, min and max of one measure per non-null group."""
    x = as_double(measure)
    rows = df.where(F.col(group).isNotNull()).select(group, x.alias("_x"))
    stats = rows.groupBy(group).agg(F.stddev_samp("_x").alias("std"), F.min("_x").alias("min"),
                                    F.max("_x").alias("max"))
    med = exact_quantiles(rows, [group], "_x", [0.5], ["median"]).drop("n")
    return stats.join(med, group, "left").select(group, "median", "std", "min", "max")


def value_counts(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Readings per non-null level of each dimension and the level's share."""
    counts = _level_counts(df, dimensions).where(F.col("level").isNotNull())
    total = F.sum("n").over(Window.partitionBy("dimension"))
    return counts.select("dimension", "level", "n", (F.col("n") / total).alias("share"))


def _level_counts(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """(dimension, level, n) for every level, null included, in one pass."""
    dim_name = None
    for d in dimensions:
        dim_name = (F.when(F.grouping(d) == 0, F.lit(d)) if dim_name is None
                    else dim_name.when(F.grouping(d) == 0, F.lit(d)))
    level = F.coalesce(*[F.when(F.grouping(d) == 0, F.col(d).cast("string")) for d in dimensions])
    return (df.groupingSets([[d] for d in dimensions], *dimensions)
              .agg(dim_name.alias("dimension"), level.alias("level"), F.count("*").alias("n"))
              .select("dimension", "level", "n"))


def level_counts(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Readings per level of each dimension, the null level included."""
    return _level_counts(df, dimensions)


def crosstab_long(df: DataFrame, a: str, b: str) -> DataFrame:
    """Contingency table ``(a, b, n)`` over the full grid of levels, zeros kept.

    Rows with either label null are left out.  The grid is built from the
    observed counts: each level of ``a`` is paired with the array of all levels
    of ``b``, which holds one entry per level (a dimension's cardinality, not
    the data size).
    """
    counts = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).groupBy(a, b).agg(F.count("*").alias("n"))
    return complete_grid(counts, a, b, "n", 0)


def complete_grid(cells: DataFrame, a: str, b: str, value: str, fill) -> DataFrame:
    """Fill ``cells`` (one row per observed (a, b)) to the full a x b grid."""
    b_levels = cells.agg(F.array_sort(F.collect_set(b)).alias("_b_levels"))
    a_levels = cells.select(a).distinct()
    grid = (a_levels.crossJoin(F.broadcast(b_levels))
                    .select(a, F.explode("_b_levels").alias(b)))
    return (grid.join(cells, [a, b], "left")
                .select(a, b, F.coalesce(F.col(value), F.lit(fill)).alias(value)))


def crosstab_shares(df: DataFrame, a: str, b: str) -> DataFrame:
    """:func:`crosstab_long` plus each cell's share of its ``a`` row total."""
    grid = crosstab_long(df, a, b)
    total = F.sum("n").over(Window.partitionBy(a))
    return grid.select(a, b, "n", F.try_divide(F.col("n").cast("double"), total).alias("share"))


def pivot_mean_long(df: DataFrame, row: str, column: str, measure: str) -> DataFrame:
    """Mean of a measure per observed (row, column) cell, null labels left out."""
    return (df.where(F.col(row).isNotNull() & F.col(column).isNotNull())
              .groupBy(row, column)
              .agg(F.avg(as_double(measure)).alias("value")))


def scaled_group_means(df: DataFrame, group: str, measures: Sequence[str] = MEASURES,
                       lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """Mean per group of each measure scaled to [lo, hi] by its global range.

    Scaling is linear, so the mean of scaled values equals the scaled group
    mean.  Group means and the global range come from one GROUPING SETS pass.
    A constant measure is left unscaled.
    """
    aggs = []
    for m in measures:
        x = as_double(m)
        aggs += [F.avg(x).alias(f"{m}__avg"), F.min(x).alias(f"{m}__min"), F.max(x).alias(f"{m}__max")]
    both = df.groupingSets([[group], []], group).agg(F.grouping(group).alias("_global"), *aggs)
    per_group = both.where((F.col("_global") == 0) & F.col(group).isNotNull())
    glob = both.where(F.col("_global") == 1).select(
        *[F.col(f"{m}__{s}").alias(f"g_{m}__{s}") for m in measures for s in ("min", "max")])
    joined = per_group.crossJoin(F.broadcast(glob))
    rows = []
    for m in measures:
        mn, mx, avg = F.col(f"g_{m}__min"), F.col(f"g_{m}__max"), F.col(f"{m}__avg")
        scaled = F.when(mx == mn, avg).otherwise(lo + F.try_divide(avg - mn, mx - mn) * (hi - lo))
        rows.append(F.struct(F.lit(m).alias("variable"), scaled.alias("mean_scaled")))
    return joined.select(group, F.inline(F.array(*rows)))


def extreme_groups(df: DataFrame, group: str, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Group with the highest and the lowest mean of each measure (ties: smallest key)."""
    means = group_means(df, [group], measures)
    long = means.unpivot([group], list(measures), "variable", "value")
    picked = long.groupBy("variable").agg(
        first_by_max(F.col("value"), F.col(group)).alias("hi_key"),
        F.max("value").alias("hi_value"),
        first_by_min(F.col("value"), F.col(group)).alias("lo_key"),
        F.min("value").alias("lo_value"),
    )
    return picked.select("variable", F.inline(F.array(
        F.struct(F.lit("highest").alias("end"), F.col("hi_key").alias(group), F.col("hi_value").alias("value")),
        F.struct(F.lit("lowest").alias("end"), F.col("lo_key").alias(group), F.col("lo_value").alias("value")),
    ))).where(F.col(group).isNotNull())


def feature_ranges(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Valid scoring inputs: min, max and mean of numeric features, sorted levels of labels."""
    aggs = []
    for m in numeric:
        x = as_double(m)
        aggs.append(F.struct(F.lit(m).alias("feature"), F.lit("numeric").alias("kind"),
                             F.min(x).alias("min"), F.max(x).alias("max"), F.avg(x).alias("mean"),
                             F.lit(None).cast("array<string>").alias("levels")))
    for c in categorical:
        aggs.append(F.struct(F.lit(c).alias("feature"), F.lit("categorical").alias("kind"),
                             F.lit(None).cast("double").alias("min"), F.lit(None).cast("double").alias("max"),
                             F.lit(None).cast("double").alias("mean"),
                             F.array_sort(F.collect_set(F.col(c))).alias("levels")))
    return df.agg(F.array(*aggs).alias("_f")).select(F.inline("_f"))
