"""Trained decision trees as nested rules, to score columns or plain numbers."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# (feature, threshold, rule if at most the threshold, rule if above), or the prediction.
Rule = tuple[int, float, "Rule", "Rule"] | float
_TEST = re.compile(r"If \(feature (\d+) <= (\S+)\)")


def rules(described: str) -> list[Rule]:
    """One rule for each tree in a fitted tree model's ``toDebugString``."""
    lines = [line.strip() for line in described.splitlines()]
    lines = [line for line in lines if line.startswith(("If (", "Else (", "Predict:"))]

    def read() -> Rule:
        line = lines.pop(0)
        if line.startswith("Predict:"):
            return float(line.removeprefix("Predict:"))
        feature, threshold = _TEST.fullmatch(line).groups()
        low = read()
        lines.pop(0)  # the line with Else
        return int(feature), float(threshold), low, read()

    found = []
    while lines:
        found.append(read())
    return found


def as_column(rule: Rule, features: Sequence[Column]) -> Column:
    """The rule's prediction as an expression over numeric columns."""
    if isinstance(rule, float):
        return F.lit(rule)
    feature, threshold, low, high = rule
    return F.when(features[feature] <= threshold, as_column(low, features)).otherwise(as_column(high, features))


def predict(rule: Rule, features: Sequence[float]) -> float:
    """The rule's prediction for one row of numbers."""
    while isinstance(rule, tuple):
        feature, threshold, low, high = rule
        rule = low if features[feature] <= threshold else high
    return rule
