"""Drift: how far the values of one table have moved from those of another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.session import kept

RANGES = 200


def value_counts_of(before: DataFrame, after: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, value, a, b): how often each non-null value occurs in either table."""
    def long(df: DataFrame, a: int, b: int) -> DataFrame:
        return df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns])),
                         F.lit(a).alias("a"), F.lit(b).alias("b"))

    return long(before, 1, 0).union(long(after, 0, 1)).where(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.sum("a").alias("a"), F.sum("b").alias("b"))


def largest_gap(counts: DataFrame) -> DataFrame:
    """(feature, drift): the largest difference, over all x, between the two shares of values up to x.

    ``counts`` has the columns of ``value_counts_of``.  Values fall into ranges
    of similar size; the ranges' totals say how many values come before each, and running sums
    are taken within a range, so no task sorts all values.  Null if either table has no value.
    """
    counts = kept(counts)
    # one row for each feature, with at most RANGES edges
    edges = counts.groupBy("feature").agg(F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)], 10 * RANGES).alias("edges"))
    placed = counts.join(F.broadcast(edges), "feature").withColumn("part", F.size(F.filter("edges", lambda e: e < F.col("value")))).drop("edges")
    earlier = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    parts = placed.groupBy("feature", "part").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).select(
        "feature", "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "ab"],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in "ab"])
    within = Window.partitionBy("feature", "part").orderBy("value")
    upto = placed.select("feature", "part", *[F.sum(c).over(within).alias(c) for c in "ab"]).join(F.broadcast(parts), ["feature", "part"])
    share = lambda c: F.try_divide(F.col(f"{c}_before") + F.col(c), F.col(f"{c}_all"))
    return upto.groupBy("feature").agg(F.max(F.abs(share("a") - share("b"))).alias("drift"))


def share_shift(counts: DataFrame) -> DataFrame:
    """(feature, drift): half the sum of the differences between the shares of each level; null if either table has none."""
    whole = Window.partitionBy("feature")
    share = lambda c: F.try_divide(F.col(c), F.sum(c).over(whole))
    return counts.select("feature", F.abs(share("a") - share("b")).alias("gap")).groupBy("feature").agg((F.sum("gap") / 2).alias("drift"))


def input_drift(readings: DataFrame, requests: DataFrame, measures: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """(feature, missing, unseen, drift) of requests against the readings a model learned from.

    Requests hold each measure as it was sent, and for each label the text sent
    (``<label>_sent``) and its canonical form, null if unreadable.  Unseen are unreadable labels and
    numbers outside the readings' range.
    """
    # one row
    limits = F.broadcast(readings.agg(*[F.struct(F.min(c).alias("low"), F.max(c).alias("high")).alias(f"{c}_range") for c in measures]))
    outside = {c: ~F.col(c).between(F.col(f"{c}_range.low"), F.col(f"{c}_range.high")) for c in measures}
    counts = requests.crossJoin(limits).agg(*[
        F.struct(F.lit(c).alias("feature"), F.count_if(F.col(sent).isNull()).alias("missing"), F.count_if(unseen).alias("unseen")).alias(c)
        for c, sent, unseen in [(c, c, outside[c]) for c in measures]
        + [(c, f"{c}_sent", F.col(f"{c}_sent").isNotNull() & F.col(c).isNull()) for c in labels]])
    drift = largest_gap(value_counts_of(readings, requests, measures)).union(share_shift(value_counts_of(readings, requests, labels)))
    return counts.select(F.inline(F.array(*measures, *labels))).join(drift, "feature", "left")
