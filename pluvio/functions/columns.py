"""Column expressions shared by the operators.

Everything here builds JVM-side Spark expressions, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(c: str | Column) -> Column:
    """Cast to double, turning NaN into null (NaN counts as missing)."""
    x = col_of(c).cast("double")
    return F.nanvl(x, F.lit(None).cast("double"))


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round like NumPy: scale, then round half to even (``rint``)."""
    scale = float(10 ** digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def pearson_r(y: str | Column, x: str | Column) -> Column:
    """Pearson correlation over rows where both values are present.

    Null when fewer than two pairs or when either side is constant; clamped to
    [-1, 1] against rounding error.
    """
    yc, xc = as_double(y), as_double(x)
    r = F.try_divide(F.regr_sxy(yc, xc), F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc)))
    # least/greatest skip nulls, so the clamp applies only to a defined r.
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def adjusted_skewness(x: Column) -> Column:
    """Bias-corrected sample skewness G1; 0 for a constant column, null below 3 values."""
    n = F.count(x).cast("double")
    g1 = F.skewness(x)
    adj = g1 * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when(n < 3, None).when(F.min(x) == F.max(x), 0.0).otherwise(adj)


def adjusted_kurtosis(x: Column) -> Column:
    """Bias-corrected excess kurtosis G2; 0 for a constant column, null below 4 values."""
    n = F.count(x).cast("double")
    g2 = F.kurtosis(x)
    adj = ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
    return F.when(n < 4, None).when(F.min(x) == F.max(x), 0.0).otherwise(adj)


def first_by_max(value: Column, key: Column) -> Column:
    """Key with the largest non-null value; ties go to the smallest key."""
    return F.min(F.when(value.isNotNull(), F.struct((-value).alias("v"), key.alias("k"))))["k"]


def first_by_min(value: Column, key: Column) -> Column:
    """Key with the smallest non-null value; ties go to the smallest key."""
    return F.min(F.when(value.isNotNull(), F.struct(value.alias("v"), key.alias("k"))))["k"]
