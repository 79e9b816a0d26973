"""Hypothesis tests that a user asks for, each on a measure and grouping of their choice."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.operators import inference

# For each test, the columns with its statistic and its verdict.
RESULTS = {"shapiro_wilk": ("w", "normal"), "levene": ("f", "homogeneous"), "t_test": ("t", "significant"), "anova": ("f", "significant")}


@dataclass(frozen=True)
class TestRequest:
    """One test of ``variable``; all but Shapiro-Wilk's compare levels of ``grouping``, the t-test the two in ``levels``."""

    __test__ = False  # its name makes pytest take it for a test case

    test: str
    variable: str
    grouping: str | None = None
    levels: tuple[str, str] | None = None


def problem(request: TestRequest, measures: Sequence[str], groupings: Mapping[str, Sequence[str]]) -> str | None:
    """Why a request can't be run, or None."""
    if request.test not in RESULTS:
        return f"unknown test: {request.test}"
    if request.variable not in measures:
        return f"not a measure: {request.variable}"
    if request.test == "shapiro_wilk":
        return None if request.grouping is None else "shapiro_wilk takes no grouping"
    if request.grouping not in groupings:
        return f"not a grouping: {request.grouping}"
    if request.test == "t_test":
        levels = request.levels or ()
        if len(set(levels)) != 2 or len(levels) != 2 or not set(levels) <= set(groupings[request.grouping]):
            return f"t_test needs two different levels of {request.grouping}"
    return None


def _result(df: DataFrame, request: TestRequest) -> DataFrame:
    if request.test == "shapiro_wilk":
        return inference.shapiro_wilk(df, [request.variable])
    if request.test == "t_test":
        return inference.t_test(df, request.variable, request.grouping, *request.levels)
    return getattr(inference, request.test)(df, request.variable, request.grouping)


def run_requests(df: DataFrame, requests: Sequence[TestRequest], measures: Sequence[str], groupings: Mapping[str, Sequence[str]]) -> DataFrame:
    """(request, test, variable, grouping, statistic, p_value, verdict, error), one row per request, numbered from 1.

    A request that can't be run has an ``error`` and doesn't stop the others; a test that the
    data leave undefined has neither statistic nor error.  ``groupings`` maps each allowed grouping to its levels.
    """
    problems = [problem(r, measures, groupings) for r in requests]
    asked = df.sparkSession.createDataFrame(
        [(i, r.test, r.variable, r.grouping, why) for i, (r, why) in enumerate(zip(requests, problems, strict=True), 1)],
        "request int, test string, variable string, grouping string, error string")
    results = []
    for i, (request, why) in enumerate(zip(requests, problems, strict=True), 1):
        if why is None:
            statistic, verdict = RESULTS[request.test]
            results.append(_result(df, request).select(F.lit(i).alias("request"), F.col(statistic).alias("statistic"), "p_value", F.col(verdict).alias("verdict")))
    none = df.sparkSession.createDataFrame([], "request int, statistic double, p_value double, verdict boolean")
    return asked.join(reduce(DataFrame.unionByName, results, none), "request", "left").select(
        "request", "test", "variable", "grouping", "statistic", "p_value", "verdict", "error")
