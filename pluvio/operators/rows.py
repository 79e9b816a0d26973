"""Row operators: filters, projections, first rows and wide pivots.

Filters and projections are plain ``where``/``select`` calls, so Catalyst
pushes them into the Parquet scan when they name stored columns.  First rows
are a top-k (``orderBy(...).limit(n)`` plans as a per-partition top-k merged
once), never a full sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.columns import as_double

# Choice that means "no filter" for an optional filter.
ALL = "all"


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case-sensitive); an unknown value gives no rows."""
    return df.where(F.col(column) == F.lit(value))


def filter_optional(df: DataFrame, choices: Mapping[str, object]) -> DataFrame:
    """AND of equality filters; a choice of None or ``"all"`` is skipped."""
    out = df
    for column, value in choices.items():
        if value is None or value == ALL:
            continue
        out = filter_equals(out, column, value)
    return out


def select_present(df: DataFrame, measure: str, keep: Sequence[str] = ()) -> DataFrame:
    """The measure (as double, NaN as missing) and ``keep`` columns of rows where it is present."""
    return df.select(*keep, as_double(measure).alias(measure)).where(F.col(measure).isNotNull())


def first_rows(df: DataFrame, order_by: Sequence[str], limit: int = 100) -> DataFrame:
    """The first ``limit`` rows by the given key columns (a top-k, no upper cap on ``limit``)."""
    if limit < 1:
        raise ValueError("limit must be at least 1")
    return df.orderBy(*order_by).limit(limit)


def _levels(df: DataFrame, column: str) -> list:
    """Sorted non-null levels of a label column (a dimension's cardinality, collected once)."""
    return [r[0] for r in df.where(F.col(column).isNotNull()).select(column).distinct()
            .orderBy(column).collect()]


def crosstab_wide(df: DataFrame, a: str, b: str, levels: Sequence | None = None) -> DataFrame:
    """Wide contingency table: one row per level of ``a``, one count column per level of ``b``, zeros filled.

    Rows with either label null are left out.  Without ``levels`` the levels of
    ``b`` are read first (one small job), as any pivot without listed levels.
    """
    rows = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    cols = list(levels) if levels is not None else _levels(rows, b)
    return rows.groupBy(a).pivot(b, cols).count().fillna(0, subset=[str(c) for c in cols])


def pivot_mean(df: DataFrame, row: str, column: str, measure: str, levels: Sequence | None = None) -> DataFrame:
    """Grid of a measure's mean by two labels; unobserved cells are null."""
    rows = df.where(F.col(row).isNotNull() & F.col(column).isNotNull())
    cols = list(levels) if levels is not None else _levels(rows, column)
    return rows.groupBy(row).pivot(column, cols).agg(F.avg(as_double(measure)))
