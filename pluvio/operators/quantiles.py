"""Exact quantiles without sorting or shuffling all values.

A quantile at probability p over n values is interpolated linearly between
the values at 0-based positions floor((n-1)p) and ceil((n-1)p) of the sorted
values.  They are found in three passes, each with a map-side aggregation:

1. a bounded sketch gives every group's count and, for each probability, two
   values that should enclose the target;
2. the values below and inside each bracket are counted exactly; a bracket that
   misses its target is widened to the group's whole range;
3. only the values inside the brackets are counted per distinct value and put in
   order, starting from the exact number of values below.

A few values in ten thousand are shuffled, and an extreme value changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Spark's sketch is off by at most n / ACCURACY ranks.
ACCURACY = 10_000


def exact_quantiles(values: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str], few_groups: bool = True, accuracy: int = ACCURACY,
                    margin: float | None = None) -> DataFrame:
    """One row per group with a non-null value: (keys..., n, <name> for each p).

    ``values`` holds the group ``keys`` and the ``value`` column; nulls are
    ignored.  Groups without values are absent (callers left-join them).
    ``few_groups`` says that the groups are levels of labels, whose table is
    small whatever the data; otherwise adaptive execution chooses the joins.
    Brackets reach ``margin`` (by default twice the sketch's error) to each side.
    """
    keys = list(keys)
    margin = 2 / accuracy if margin is None else margin
    vals = values.select(*keys, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())

    def attached(groups: DataFrame) -> DataFrame:
        small = F.broadcast(groups) if few_groups or not keys else groups
        return vals.join(small, keys) if keys else vals.crossJoin(small)

    ends = [max(p - margin, 0.0) for p in probs] + [min(p + margin, 1.0) for p in probs]
    sketch = vals.groupBy(*keys).agg(
        F.count("*").alias("n"), F.min("_x").alias("_mn"), F.max("_x").alias("_mx"),
        F.percentile_approx("_x", F.array(*map(F.lit, ends)), accuracy).alias("_e"))
    sketch = sketch.select(*keys, "n", "_mn", "_mx", *[F.col("_e")[i].alias(f"_e{i}") for i in range(len(ends))])
    m = len(probs)
    counts = attached(sketch).groupBy(*keys).agg(
        *[F.count_if(F.col("_x") < F.col(f"_e{j}")).alias(f"_below{j}") for j in range(m)],
        *[F.count_if(F.col("_x") <= F.col(f"_e{m + j}")).alias(f"_upto{j}") for j in range(m)])
    both = sketch.join(counts, keys) if keys else sketch.crossJoin(counts)

    brackets = []
    for j, p in enumerate(probs):
        pos = (F.col("n") - 1) * F.lit(float(p))
        first, last = F.floor(pos) + 1, F.ceil(pos) + 1
        hit = (F.col(f"_below{j}") < first) & (last <= F.col(f"_upto{j}"))
        brackets.append(F.struct(
            F.lit(j).alias("_j"), first.alias("_first"), last.alias("_last"),
            F.when(hit, F.col(f"_e{j}")).otherwise(F.col("_mn")).alias("_lo"),
            F.when(hit, F.col(f"_e{m + j}")).otherwise(F.col("_mx")).alias("_hi"),
            F.when(hit, F.col(f"_below{j}")).otherwise(F.lit(0)).alias("_before")))
    targets = both.select(*keys, "n", F.inline(F.array(*brackets)))
    inside = attached(targets).where((F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi"))) \
        .groupBy(*keys, "n", "_j", "_first", "_last", "_before", "_x").agg(F.count("*").alias("_c"))
    upto = Window.partitionBy(*keys, "_j").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    placed = inside.withColumn("_rank", F.col("_before") + F.sum("_c").over(upto))

    found = [F.first("n").alias("n")]
    for j in range(m):
        mine = F.col("_j") == j
        found += [F.min(F.when(mine & (F.col("_rank") >= F.col("_first")), F.col("_x"))).alias(f"_lo{j}"),
                  F.min(F.when(mine & (F.col("_rank") >= F.col("_last")), F.col("_x"))).alias(f"_hi{j}")]
    wide = placed.groupBy(*keys).agg(*found).where(F.col("n").isNotNull())
    out = [*keys, "n"]
    for j, (p, name) in enumerate(zip(probs, names)):
        pos = (F.col("n") - 1) * F.lit(float(p))
        lo, hi = F.floor(pos), F.ceil(pos)
        interp = (hi - pos) * F.col(f"_lo{j}") + (pos - lo) * F.col(f"_hi{j}")
        out.append(F.when(lo == hi, F.col(f"_lo{j}")).when(F.col(f"_lo{j}") == F.col(f"_hi{j}"), F.col(f"_lo{j}"))
                   .otherwise(interp).alias(name))
    return wide.select(*out)


def measure_quantiles(df: DataFrame, measures: Sequence[str], probs: Sequence[float], names: Sequence[str],
                      by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles of several measures at once: (by..., variable, n, names...)."""
    entries = [F.struct(F.lit(m).alias("variable"), F.col(m).cast("double").alias("_v")) for m in measures]
    long = df.select(*by, F.inline(F.array(*entries)))
    long = long.select(*by, "variable", F.nanvl("_v", F.lit(None).cast("double")).alias("_v"))
    return exact_quantiles(long, [*by, "variable"], "_v", probs, names)
