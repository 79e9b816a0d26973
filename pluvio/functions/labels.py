"""Canonicalisation of free-text region and season labels.

Labels arrive with any case, surrounding white space (spaces, tabs) and in
either Unicode composed (NFC) or decomposed (NFD) form.  A label is trimmed,
lower-cased and its decomposed accents composed, then looked up among the
accepted spellings; anything else becomes null.

The only accented letter in the canonical labels is "è", so composing the
sequence "e" + U+0300 (combining grave) is all the normalisation the lookup
needs: any other decomposed character cannot match a canonical label in either
form.  This keeps the whole step JVM-side instead of calling Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from pluvio.schema import REGION_SPELLINGS, SEASON_SPELLINGS
from pluvio.functions.columns import col_of

_COMBINING_GRAVE = "̀"


def label_key(c: str | Column) -> Column:
    """Lookup key of a label: trimmed of white space, lower-cased, accents composed."""
    s = F.regexp_replace(col_of(c), r"^\s+|\s+$", "")
    s = F.lower(s)
    return F.replace(s, F.lit("e" + _COMBINING_GRAVE), F.lit("è"))


def canonical_label(c: str | Column, spellings: Mapping[str, str]) -> Column:
    """Canonical spelling of a label, or null when it is not a known level."""
    key = label_key(c)
    expr = None
    for spelling, canon in spellings.items():
        expr = F.when(key == spelling, canon) if expr is None else expr.when(key == spelling, canon)
    return expr.otherwise(F.lit(None).cast("string"))


def label_code(c: str | Column, spellings: Mapping[str, str], levels: list[str]) -> Column:
    """Index of the canonical label in ``levels`` (an int), or null when unknown."""
    key = label_key(c)
    expr = None
    for spelling, canon in spellings.items():
        code = levels.index(canon)
        expr = F.when(key == spelling, F.lit(code)) if expr is None else expr.when(key == spelling, F.lit(code))
    return expr.otherwise(F.lit(None).cast("int"))


def label_of_code(code: str | Column, levels: list[str]) -> Column:
    """Canonical label of a code made by :func:`label_code` (null for a null code)."""
    c = col_of(code)
    expr = None
    for i, level in enumerate(levels):
        expr = F.when(c == i, F.lit(level)) if expr is None else expr.when(c == i, F.lit(level))
    return expr.otherwise(F.lit(None).cast("string"))


def canonical_region(c: str | Column) -> Column:
    return canonical_label(c, REGION_SPELLINGS)


def canonical_season(c: str | Column) -> Column:
    return canonical_label(c, SEASON_SPELLINGS)
