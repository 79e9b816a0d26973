"""Profiling, validation and outlier operators.

Quartile fences are computed in one aggregation for all measures and attached
to the rows as a single-row broadcast, so counting outliers is one more scan
with no shuffle of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DoubleType, FloatType, IntegerType, LongType, NumericType,
                               ShortType, StringType, DecimalType)
from pyspark.sql.window import Window

from pluvio.functions.columns import as_double
from pluvio.operators.quantiles import measure_quantiles
from pluvio.operators.summary import level_counts
from pluvio.schema import MEASURES

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FLOATING = (FloatType, DoubleType)


def column_role(data_type) -> str:
    if isinstance(data_type, _INTEGRAL + _FLOATING):
        return "numeric"
    if isinstance(data_type, StringType):
        return "categorical"
    return "other"


def dataset_info(df: DataFrame) -> DataFrame:
    """Row count and each column's position, name, Spark type and role."""
    entries = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                 F.lit(f.dataType.simpleString()).alias("type"), F.lit(column_role(f.dataType)).alias("role"))
        for i, f in enumerate(df.schema.fields)
    ]
    return (df.agg(F.count("*").alias("n_rows"))
              .select(F.inline(F.array(*entries)), "n_rows"))


def distinct_levels(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Distinct values of each dimension, null counted as a level, with their number."""
    counts = level_counts(df, dimensions)
    return counts.select("dimension", "level",
                         F.count("*").over(Window.partitionBy("dimension")).alias("n_levels"))


def _missing(field) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_counts(df: DataFrame) -> DataFrame:
    """Missing cells (null, or NaN in floating columns) per column and a global flag."""
    entries = [F.struct(F.lit(f.name).alias("column"), F.count_if(_missing(f)).alias("missing"))
               for f in df.schema.fields]
    per_col = df.agg(F.array(*entries).alias("_c")).select(F.inline("_c"))
    return per_col.select("column", "missing",
                          (F.sum("missing").over(Window.partitionBy()) > 0).alias("any_missing"))


def quartile_fences(df: DataFrame, measures: Sequence[str], k: float = 1.5) -> DataFrame:
    """One row with ``<m>__q1``, ``<m>__q3``, ``<m>__lo`` and ``<m>__hi`` for every measure."""
    q = measure_quantiles(df, measures, [0.25, 0.75], ["q1", "q3"])
    return one_row_per_measure(q, measures, ["q1", "q3"]).select(*[
        c for m in measures for c in (
            F.col(f"{m}__q1"), F.col(f"{m}__q3"),
            (F.col(f"{m}__q1") - k * (F.col(f"{m}__q3") - F.col(f"{m}__q1"))).alias(f"{m}__lo"),
            (F.col(f"{m}__q3") + k * (F.col(f"{m}__q3") - F.col(f"{m}__q1"))).alias(f"{m}__hi"))])


def one_row_per_measure(long: DataFrame, measures: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Fold a table with one row per measure into one row with ``<measure>__<column>`` columns.

    The input has one row per measure, so this is an aggregate of a handful of
    rows; a measure without a row gets nulls.
    """
    return long.agg(*[F.max(F.when(F.col("variable") == m, F.col(c))).alias(f"{m}__{c}")
                      for m in measures for c in columns])


def _outside(x: Column, m: str) -> Column:
    return (x < F.col(f"{m}__lo")) | (x > F.col(f"{m}__hi"))


def outlier_table(df: DataFrame, measures: Sequence[str] = MEASURES, k: float = 1.5) -> DataFrame:
    """Per measure: q1, q3, iqr, fences, outliers and all rows counted.

    Pass 1 computes every measure's quartiles in one aggregation; pass 2 counts
    rows strictly outside the fences with the single fence row broadcast.
    """
    fences = quartile_fences(df, measures, k)
    return fence_counts(df, fences, measures)


def fence_counts(df: DataFrame, fences: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count values strictly outside given one-row fences, per measure."""
    fence_cols = [c for m in measures for c in (f"{m}__q1", f"{m}__q3", f"{m}__lo", f"{m}__hi")]
    rows = df.select(*[as_double(m).alias(f"_x_{m}") for m in measures])
    joined = rows.crossJoin(F.broadcast(fences))
    aggs = [F.count("*").alias("_all")]
    for m in measures:
        aggs.append(F.count_if(_outside(F.col(f"_x_{m}"), m)).alias(f"{m}__n"))
    aggs += [F.first(c).alias(c) for c in fence_cols]
    counted = joined.agg(*aggs)
    # An empty input gives no fence row; fall back to the fences alone then.
    entries = [
        F.struct(F.lit(m).alias("variable"),
                 F.col(f"{m}__q1").alias("q1"), F.col(f"{m}__q3").alias("q3"),
                 (F.col(f"{m}__q3") - F.col(f"{m}__q1")).alias("iqr"),
                 F.col(f"{m}__lo").alias("lower"), F.col(f"{m}__hi").alias("upper"),
                 F.coalesce(F.col(f"{m}__n"), F.lit(0)).alias("n_outliers"),
                 F.col("_all").alias("n_all"))
        for m in measures
    ]
    return counted.select(F.inline(F.array(*entries)))


def outlier_counts(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Q1, Q3 and the number of values strictly outside the 1.5 IQR fences, per measure."""
    return outlier_table(df, measures).select("variable", "q1", "q3", "n_outliers")


def outlier_summary(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Quartiles, fences, outliers and their percentage of all rows, per measure."""
    t = outlier_table(df, measures)
    return t.select("variable", "q1", "q3", "iqr", "lower", "upper", "n_outliers",
                    F.try_divide(100.0 * F.col("n_outliers"), F.col("n_all")).alias("pct"))


def outlier_rows(df: DataFrame, measure: str, keep: Sequence[str], k: float = 1.5) -> DataFrame:
    """Rows whose measure lies strictly outside its fences, with ``side`` low or high."""
    fences = quartile_fences(df, [measure], k)
    x = as_double(measure)
    joined = df.crossJoin(F.broadcast(fences))
    side = F.when(x < F.col(f"{measure}__lo"), "low").when(x > F.col(f"{measure}__hi"), "high")
    return (joined.select(*keep, x.alias("value"), side.alias("side"))
                  .where(F.col("side").isNotNull())
                  .select(*keep[:1], "value", *keep[1:], "side"))


def joint_extremes(df: DataFrame, high: str, low: str, high_p: float = 0.8, low_p: float = 0.3,
                   keep: Sequence[str] = ("obs_id",)) -> DataFrame:
    """Rows with ``high`` strictly above its ``high_p`` quantile and ``low`` strictly below its ``low_p``."""
    q = one_row_per_measure(measure_quantiles(df, [high, low], [high_p, low_p], ["_ph", "_pl"]),
                            [high, low], ["_ph", "_pl"])
    q = q.select(F.col(f"{high}___ph").alias("_qh"), F.col(f"{low}___pl").alias("_ql"))
    return (df.crossJoin(F.broadcast(q))
              .where((as_double(high) > F.col("_qh")) & (as_double(low) < F.col("_ql")))
              .select(*keep, high, low))


def minmax_scale(df: DataFrame, measure: str, lo: float = 0.0, hi: float = 100.0,
                 keep: Sequence[str] = ("obs_id",), constant: str = "keep") -> DataFrame:
    """Rescale a measure linearly to [lo, hi] by its global min and max.

    ``constant`` decides a constant measure: ``keep`` leaves x unchanged, a
    number replaces it by that value.
    """
    x = as_double(measure)
    rng = df.agg(F.min(x).alias("_mn"), F.max(x).alias("_mx"))
    scaled = lo + F.try_divide(x - F.col("_mn"), F.col("_mx") - F.col("_mn")) * (hi - lo)
    fallback = x if constant == "keep" else F.when(x.isNotNull(), F.lit(float(constant)))
    return (df.crossJoin(F.broadcast(rng))
              .select(*keep, x.alias(measure),
                      F.when(F.col("_mx") == F.col("_mn"), fallback).otherwise(scaled).alias("scaled")))


def validate(df: DataFrame, expected: Sequence[str], measures: Sequence[str], k: float = 1.5) -> DataFrame:
    """Check table ``(check, column, passed, n)`` of the raw readings.

    present: each expected column exists.  missing: null (or NaN) cells per
    expected column.  numeric: each measure has a numeric type.  outliers:
    values strictly outside the 1.5 IQR fences per numeric measure (this check
    sets no flag).  Absent columns get null counts; nothing raises.
    """
    fields = {f.name: f for f in df.schema.fields}
    present_rows = [F.struct(F.lit("present").alias("check"), F.lit(c).alias("column"),
                             F.lit(c in fields).alias("passed"), F.lit(None).cast("bigint").alias("n"))
                    for c in expected]
    numeric_rows = [F.struct(F.lit("numeric").alias("check"), F.lit(m).alias("column"),
                             F.lit(m in fields and isinstance(fields[m].dataType, (NumericType, DecimalType))).alias("passed"),
                             F.lit(None).cast("bigint").alias("n"))
                    for m in measures]
    numeric_present = [m for m in measures if m in fields and isinstance(fields[m].dataType, NumericType)]
    missing_rows = []
    for c in expected:
        if c in fields:
            n = F.count_if(_missing(fields[c]))
            missing_rows.append(F.struct(F.lit("missing").alias("check"), F.lit(c).alias("column"),
                                         (n == 0).alias("passed"), n.alias("n")))
        else:
            missing_rows.append(F.struct(F.lit("missing").alias("check"), F.lit(c).alias("column"),
                                         F.lit(None).cast("boolean").alias("passed"),
                                         F.lit(None).cast("bigint").alias("n")))
    checks = df.agg(F.array(*present_rows, *missing_rows, *numeric_rows).alias("_c")).select(F.inline("_c"))
    if numeric_present:
        out = outlier_table(df, numeric_present, k).select(
            F.lit("outliers").alias("check"), F.col("variable").alias("column"),
            F.lit(None).cast("boolean").alias("passed"), F.col("n_outliers").cast("bigint").alias("n"))
    else:
        out = None
    absent = [m for m in measures if m not in numeric_present]
    if absent:
        extra = df.sparkSession.createDataFrame(
            [("outliers", m, None, None) for m in absent], "check string, column string, passed boolean, n bigint")
        out = extra if out is None else out.unionByName(extra)
    return checks if out is None else checks.unionByName(out)
