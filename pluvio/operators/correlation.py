"""Pearson correlation: one pair, the full matrix, ranked pairs, per group.

All pairs are computed from co-moments (``regr_sxy``, ``regr_sxx``,
``regr_syy``) in one aggregation, with pairwise deletion of missing values.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.columns import as_double, pearson_r
from pluvio.schema import MEASURES


def correlation_pair(df: DataFrame, x: str, y: str) -> DataFrame:
    """Number of complete pairs and Pearson r of two measures."""
    return df.agg(F.regr_count(as_double(y), as_double(x)).alias("n"), pearson_r(y, x).alias("r"))


def _diagonal(m: str):
    x = as_double(m)
    return F.when((F.count(x) >= 2) & (F.min(x) < F.max(x)), F.lit(1.0))


def correlation_matrix(df: DataFrame, measures: Sequence[str] = MEASURES, by: Sequence[str] = ()) -> DataFrame:
    """Full symmetric matrix ``(var1, var2, n, r)``, diagonal included."""
    entries = []
    for a in measures:
        for b in measures:
            if a == b:
                entries.append(F.struct(F.lit(a).alias("var1"), F.lit(b).alias("var2"),
                                        F.count(as_double(a)).alias("n"), _diagonal(a).alias("r")))
            else:
                x, y = sorted([a, b], key=list(measures).index)
                entries.append(F.struct(F.lit(a).alias("var1"), F.lit(b).alias("var2"),
                                        F.regr_count(as_double(y), as_double(x)).alias("n"),
                                        pearson_r(y, x).alias("r")))
    wide = df.groupBy(*by).agg(F.array(*entries).alias("_c")) if by else df.agg(F.array(*entries).alias("_c"))
    return wide.select(*by, F.inline("_c"))


def correlation_pairs(df: DataFrame, measures: Sequence[str] = MEASURES, by: Sequence[str] = ()) -> DataFrame:
    """Upper triangle ``(by..., var1, var2, n, r)`` with var1 before var2 in ``measures`` order."""
    entries = [F.struct(F.lit(a).alias("var1"), F.lit(b).alias("var2"),
                        F.regr_count(as_double(b), as_double(a)).alias("n"), pearson_r(b, a).alias("r"))
               for a, b in combinations(measures, 2)]
    wide = df.groupBy(*by).agg(F.array(*entries).alias("_c")) if by else df.agg(F.array(*entries).alias("_c"))
    return wide.select(*by, F.inline("_c"))


def ranked_correlations(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Pairs of different measures ranked by abs(r); ties to the earlier pair."""
    entries = [F.struct(F.lit(i).alias("pair_order"), F.lit(a).alias("var1"), F.lit(b).alias("var2"),
                        pearson_r(b, a).alias("r"))
               for i, (a, b) in enumerate(combinations(measures, 2))]
    pairs = df.agg(F.array(*entries).alias("_c")).select(F.inline("_c")).where(F.col("r").isNotNull())
    # Six rows at most: the ranking is a sort of one tiny partition.
    ranked = pairs.agg(F.array_sort(F.collect_list(F.struct(
        (-F.abs(F.col("r"))).alias("k"), F.col("pair_order"), F.col("var1"), F.col("var2"), F.col("r")))).alias("_s"))
    return ranked.select(F.posexplode("_s").alias("pos", "p")).select(
        (F.col("pos") + 1).cast("int").alias("rank"), F.col("p.var1").alias("var1"),
        F.col("p.var2").alias("var2"), F.col("p.r").alias("r"))


def correlation_by_group(df: DataFrame, group: str, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Upper-triangle correlations computed within each non-null group."""
    return correlation_pairs(df.where(F.col(group).isNotNull()), measures, by=[group])
