"""Rows put together by ranges of their features, which is all that a tree on these ranges can tell apart.

The number of ranges is bounded for each feature, so a few features give a bounded
number of cells, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import TYPE_CHECKING

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from pyspark.ml.feature import Bucketizer

# As many as MLlib's trees tell apart by default.
MOST_RANGES = 32


def upper_bounds(rows: DataFrame, features: Sequence[str], most: int = MOST_RANGES) -> list[np.ndarray]:
    """Where each feature's ranges end, but for the last: each value is a range, or about equal shares of the rows if there are too many."""
    distinct = rows.agg(*[F.approx_count_distinct(f) for f in features]).first()
    few = [f for f, n in zip(features, distinct, strict=True) if n <= most]
    many = [f for f in features if f not in few]
    found = dict(zip(few, rows.agg(*[F.collect_set(f) for f in few]).first(), strict=True)) if few else {}
    bounds = {f: np.unique(values)[:-1] if len(values) > 1 else np.array(values) for f, values in found.items()}
    if many:
        shares = [i / most for i in range(1, most)]
        bounds |= {f: np.unique(values) for f, values in zip(many, rows.approxQuantile(many, shares, 1 / (8 * most)), strict=True)}
    return [bounds[f].astype(float) for f in features]


def ranges(features: Sequence[str], bounds: Sequence[np.ndarray]) -> Bucketizer:
    """Adds the number of the range that holds each feature's value, as ``_range_<feature>``."""
    # every Python worker that grows trees loads this module, but only the driver needs MLlib, which takes seconds to load
    from pyspark.ml.feature import Bucketizer

    # a Bucketizer's ranges don't hold their upper end
    splits = [[-np.inf, *np.nextafter(own, np.inf).tolist(), np.inf] for own in bounds]
    return Bucketizer(splitsArray=splits, inputCols=list(features), outputCols=[f"_range_{f}" for f in features])
