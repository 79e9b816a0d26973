"""Late corrections to readings: normalisation, conflicts and the merge.

A correction either deletes a reading or sets one of its six columns to a new
value given as text.  The merge keeps, per reading and column, the latest
valid update (by ``corrected_at``, then the larger ``correction_id``); a
reading with any delete is removed.  Invalid corrections are ignored and
reported with a reason.

Corrections are reduced to one row per corrected reading before they meet the
readings, and both sides are keyed by ``obs_id``: the readings are already
hash-partitioned on it by their deduplication, so the merge shuffles only the
corrections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions.labels import canonical_region, canonical_season
from pluvio.schema import CLEAN_COLUMNS, INTEGER_MEASURES, MEASURES, READING_COLUMNS, VALID_RANGES

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalise(corrections: DataFrame) -> DataFrame:
    """Trimmed, lower-cased action and column name; trimmed value text (raw text kept)."""
    return corrections.select(
        "correction_id", "obs_id", "corrected_at",
        F.lower(_trim(F.col("action"))).alias("action"),
        F.lower(_trim(F.col("column_name"))).alias("column_name"),
        _trim(F.col("new_value")).alias("new_value"),
        F.col("new_value").alias("raw_value"),
        "reason")


def _in_range(x: Column, column: str) -> Column:
    lo, hi = VALID_RANGES[column]
    ok = F.lit(True)
    if lo is not None:
        ok = ok & (x >= lo)
    if hi is not None:
        ok = ok & (x <= hi)
    return ok


def parsed_value(column: str) -> tuple[Column, Column]:
    """(typed value, why invalid or null) of ``new_value`` for a correction of ``column``."""
    v = F.col("new_value")
    if column in INTEGER_MEASURES:
        typed = F.when(v.rlike(_INTEGER), v.try_cast("bigint"))
    elif column == "temperature_moyenne":
        typed = F.when(v.rlike(_DECIMAL), v.try_cast("double"))
    elif column == "region":
        typed = canonical_region(v)
    else:
        typed = canonical_season(v)
    if column in VALID_RANGES:
        problem = (F.when(v.isNull(), F.lit(None))
                    .when(typed.isNull(), F.lit("unparsable value"))
                    .when(~_in_range(typed, column), F.lit("value out of range")))
    else:
        problem = F.when(v.isNotNull() & typed.isNull(), F.lit("unknown label"))
    return typed, problem


def classify(corrections: DataFrame, readings: DataFrame) -> DataFrame:
    """Every normalised correction with ``problem`` (null when it applies) and typed values."""
    known = readings.select("obs_id").withColumn("_known", F.lit(True))
    c = corrections.join(known, "obs_id", "left")
    typed_cols, problem = [], F.lit(None).cast("string")
    for col in READING_COLUMNS:
        typed, prob = parsed_value(col)
        typed_cols.append(F.when(F.col("column_name") == col, typed).alias(f"v_{col}"))
        problem = F.when(F.col("column_name") == col, prob).otherwise(problem)
    why = (F.when(F.col("_known").isNull(), F.lit("unknown reading"))
            .when(F.col("action") == "delete", F.lit(None))
            .when(F.col("action") != "update", F.lit("unknown action"))
            .when(F.col("column_name").isNull() | ~F.col("column_name").isin(READING_COLUMNS),
                  F.lit("unknown column"))
            .otherwise(problem))
    return c.select("correction_id", "obs_id", "corrected_at", "action", "column_name", "new_value",
                    why.alias("problem"), *typed_cols)


def merge(readings: DataFrame, corrections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current readings with ``corrected``, ignored corrections with ``reason``)."""
    cls = classify(corrections, readings)
    valid = cls.where(F.col("problem").isNull())
    per_obs_aggs = [F.max(F.col("action") == "delete").alias("_deleted")]
    for col in READING_COLUMNS:
        latest = F.when((F.col("action") == "update") & (F.col("column_name") == col),
                        F.struct(F.col("corrected_at").alias("t"), F.col("correction_id").alias("id"),
                                 F.col(f"v_{col}").alias("v")))
        per_obs_aggs.append(F.max(latest).alias(f"u_{col}"))
    per_obs = valid.groupBy("obs_id").agg(*per_obs_aggs)
    joined = readings.join(per_obs, "obs_id", "left").where(~F.coalesce(F.col("_deleted"), F.lit(False)))
    out = []
    corrected = F.lit(False)
    for col in CLEAN_COLUMNS:
        if col in READING_COLUMNS:
            out.append(F.when(F.col(f"u_{col}").isNotNull(), F.col(f"u_{col}.v"))
                        .otherwise(F.col(col)).cast(readings.schema[col].dataType).alias(col))
            corrected = corrected | F.col(f"u_{col}").isNotNull()
        else:
            out.append(F.col(col))
    current = joined.select(*out, corrected.alias("corrected"))
    ignored = cls.where(F.col("problem").isNotNull()).select(
        "correction_id", "obs_id", "corrected_at", "action", "column_name", "new_value",
        F.col("problem").alias("reason"))
    return current, ignored


def conflicts(corrections: DataFrame) -> DataFrame:
    """Updates sharing reading, column and time: their number, the kept id and distinct values."""
    n = normalise(corrections)
    ups = n.where((F.col("action") == "update") & F.col("column_name").isNotNull())
    return ups.groupBy("obs_id", "column_name", "corrected_at").agg(
        F.count("*").alias("n"), F.max("correction_id").alias("kept_id"),
        (F.count_distinct("raw_value") + F.max(F.col("raw_value").isNull().cast("int")))
        .cast("bigint").alias("distinct_values")
    ).where(F.col("n") >= 2)


def activity(readings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per day, how many updates and deletes the merge applies and ignores, and how many corrections ask for neither.

    A correction counts as applied also where a later one or a delete overrides it.
    """
    action, applied = F.col("action"), F.col("problem").isNull()
    return classify(corrections, readings).groupBy(F.to_date("corrected_at").alias("day")).agg(
        *[F.count_if((action == kind) & (applied if done == "applied" else ~applied)).alias(f"{kind}s_{done}")
          for kind in ("update", "delete") for done in ("applied", "ignored")],
        F.count_if(~action.isin("update", "delete")).alias("other_ignored"))


def impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """(region, saison, variable, n_before, n_after, mean_before, mean_after) for each pair of labels with readings before or after."""
    def sums(readings: DataFrame, side: str) -> DataFrame:
        return readings.where(F.col("region").isNotNull() & F.col("saison").isNotNull()).groupBy("region", "saison").agg(
            *[F.struct(F.count(m).alias("n"), F.avg(m).alias("mean")).alias(f"{m}_{side}") for m in MEASURES])

    pairs = sums(before, "before").join(sums(after, "after"), ["region", "saison"], "full")
    entries = [F.struct(F.lit(m).alias("variable"), *[F.coalesce(F.col(f"{m}_{side}.n"), F.lit(0)).alias(f"n_{side}") for side in ("before", "after")],
                        *[F.col(f"{m}_{side}.mean").alias(f"mean_{side}") for side in ("before", "after")]) for m in MEASURES]
    return pairs.select("region", "saison", F.inline(F.array(*entries)))
