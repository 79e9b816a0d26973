"""Probability distributions used by the hypothesis tests.

Spark SQL has no incomplete beta or gamma function, so upper-tail p-values are
finished by small vectorised Pandas UDFs.  They only ever see one row per test
(Spark reduces the data to test statistics first), so the Python cost does not
grow with the table.

The regularised incomplete beta and gamma functions use the classical
continued-fraction and series expansions (modified Lentz evaluation); they
converge for degrees of freedom in the millions.

The inverse normal CDF used by the Shapiro-Wilk coefficients is a JVM-side
column expression (Acklam's rational approximation, relative error about
1e-9), because it is evaluated once per value.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_TINY = 1e-300
_EPS = 1e-15
_MAX_ITER = 200_000
# Beyond these degrees of freedom an estimated variance is as good as known, and the
# differences of huge logarithms below would lose more digits than that costs.
_KNOWN_VARIANCE = 1e8


def _beta_cf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = 1.0
    d = 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, _MAX_ITER):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            return h
    raise ArithmeticError(f"incomplete beta function of {a}, {b}, {x} does not converge")


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I(x; a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_cf(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_cf(b, a, 1.0 - x) / b


def gammaincc(a: float, x: float) -> float:
    """Regularised upper incomplete gamma function Q(a, x)."""
    if x <= 0.0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(_MAX_ITER):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_ITER):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = b + an / c
        c = c if abs(c) > _TINY else _TINY
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            break
    return math.exp(log_front) * h


def t_two_sided(t: float, df: float) -> float:
    """Two-sided p-value of Student's t on ``df`` degrees of freedom."""
    if math.isinf(t):
        return 0.0
    if df > _KNOWN_VARIANCE:
        return math.erfc(abs(t) / math.sqrt(2.0))
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def f_upper(f: float, d1: float, d2: float) -> float:
    """Upper-tail p-value of Fisher's F(d1, d2)."""
    if math.isinf(f):
        return 0.0
    if f <= 0.0:
        return 1.0
    if d2 > _KNOWN_VARIANCE:
        return gammaincc(d1 / 2.0, d1 * f / 2.0)
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_upper(x: float, df: float) -> float:
    """Upper-tail p-value of the chi-square distribution."""
    return gammaincc(df / 2.0, x / 2.0)


def normal_upper(z: float) -> float:
    """Upper-tail probability of the standard normal distribution."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


_NORMAL_CDF = np.frompyfunc(lambda z: 0.5 * math.erfc(-z / math.sqrt(2.0)), 1, 1)
# Nodes and weights of Gauss-Legendre quadrature, exact to about 1e-12 for the smooth densities here.
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(96)


def studentized_range_upper(q: float, k: float, df: float) -> float:
    """Upper-tail p-value of the studentized range of ``k`` groups on ``df`` degrees of freedom.

    The range of k normal values is averaged over the distribution of their
    estimated standard deviation.
    """
    if q <= 0.0:
        return 1.0
    df = min(df, _KNOWN_VARIANCE)
    reach = 10.0 / math.sqrt(2.0 * df)
    low, high = max(0.0, 1.0 - reach), 1.0 + reach
    s = low + (high - low) * (_NODES + 1) / 2
    log_density = (df - 1) * np.log(s) - df * s * s / 2
    density = _WEIGHTS * np.exp(log_density - log_density.max())
    z = 8.0 * _NODES  # the largest of the k values
    below = _NORMAL_CDF(z).astype(float) - _NORMAL_CDF(z - q * s[:, None]).astype(float)
    within = k * 8.0 * (_WEIGHTS * np.exp(-z * z / 2) / math.sqrt(2 * math.pi) * below ** (k - 1)).sum(1)
    return min(1.0, max(0.0, 1.0 - float((density * within).sum() / density.sum())))


def _valid(*values) -> bool:
    return all(v is not None and not (isinstance(v, float) and math.isnan(v)) for v in values)


@pandas_udf(DoubleType())
def t_two_sided_p(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([t_two_sided(float(a), float(b)) if _valid(a, b) and b > 0 else None
                      for a, b in zip(t, df)], dtype="float64")


@pandas_udf(DoubleType())
def f_upper_p(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return pd.Series([f_upper(float(a), float(b), float(c)) if _valid(a, b, c) and b > 0 and c > 0 else None
                      for a, b, c in zip(f, d1, d2)], dtype="float64")


@pandas_udf(DoubleType())
def studentized_range_upper_p(q: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([studentized_range_upper(float(a), float(b), float(c)) if _valid(a, b, c) and b > 1 and c > 0 else None
                      for a, b, c in zip(q, k, df)], dtype="float64")


@pandas_udf(DoubleType())
def chi2_upper_p(x: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([chi2_upper(float(a), float(b)) if _valid(a, b) and b > 0 else None
                      for a, b in zip(x, df)], dtype="float64")


@pandas_udf(DoubleType())
def normal_upper_p(z: pd.Series) -> pd.Series:
    return pd.Series([normal_upper(float(a)) if _valid(a) else None for a in z], dtype="float64")


# Acklam's rational approximation of the inverse normal CDF: coefficients of
# the central region (A over B) and of both tails (C over D), and the
# probability where the tails start.
_A = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
      1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
_B = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
      6.680131188771972e+01, -1.328068155288572e+01]
_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
      -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
      3.754408661907416e+00]
_P_LOW = 0.02425


def _horner(coeffs: list[float], x: Column) -> Column:
    acc = F.lit(coeffs[0])
    for c in coeffs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_ppf(p: Column) -> Column:
    """Inverse standard normal CDF as a Spark column expression."""
    q = p - 0.5
    r = q * q
    central = _horner(_A, r) * q / (_horner(_B, r) * r + 1.0)
    ql = F.sqrt(-2.0 * F.log(p))
    lower = _horner(_C, ql) / (_horner(_D, ql) * ql + 1.0)
    qu = F.sqrt(-2.0 * F.log(1.0 - p))
    upper = -_horner(_C, qu) / (_horner(_D, qu) * qu + 1.0)
    return F.when(p < _P_LOW, lower).when(p > 1.0 - _P_LOW, upper).otherwise(central)
