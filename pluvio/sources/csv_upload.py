"""Uploaded CSV files of readings, stored one row per text line.

Each file's first line is its header; it must name the six reading columns in
any order (a leading byte-order mark, case and surrounding spaces are
ignored).  Data lines are typed by that header order.  Bad lines go to a
quarantine with a reason instead of failing the load.

Parsing is done with Spark SQL string functions on every line in parallel.
The per-file header is a table with one row per file, joined back to the
lines (adaptive execution broadcasts it when small), so a file with very
many lines is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.operators.quantiles import exact_quantiles
from pluvio.schema import INTEGER_MEASURES, MEASURES, READING_COLUMNS

# A comma and the field after it, with quoted parts whole.  Lines are read from
# their end, so a quote without a partner belongs to the first field that has one.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|$))*+)'
# Cell texts that mean a missing value (compared in lower case).
NULL_TOKENS = ["", "na", "nan", "-"]
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_BOM = "﻿"

TYPED_SCHEMA_COLUMNS = ["file_name", "line_no", *READING_COLUMNS[:3], "region", "saison", "temperature_moyenne"]


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _fields(text: Column) -> Column:
    """The fields of a line, split at commas outside double quotes."""
    backwards = F.regexp_extract_all(F.concat(F.lit(","), F.reverse(text)), F.lit(_FIELD), F.lit(1))
    return F.reverse(F.transform(backwards, F.reverse))


def _cell(fields: Column, names: Column, name: str) -> Column:
    """Trimmed text of the field the header places at ``name``; null for a missing-value token."""
    pos = F.array_position(names, F.lit(name)).cast("int")
    raw = F.when(pos > 0, F.try_element_at(fields, pos))
    text = _trim(F.regexp_replace(_trim(raw), r'^"(.*)"$', "$1"))
    return F.when(~F.lower(text).isin(NULL_TOKENS), text)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify and type every line.

    Columns: file_name, line_no, text, status (header, good, skipped, bad),
    reason, header_ok and the six typed reading columns (null unless good).
    """
    expected = sorted(READING_COLUMNS)
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", F.col("text").alias("_header"),
        F.transform(F.split(F.regexp_replace("text", "^" + _BOM, ""), ","),
                    lambda x: F.lower(_trim(x))).alias("_names"))
    headers = headers.select(
        "file_name", "_header", "_names",
        ((F.size("_names") == len(expected)) &
         (F.array_sort("_names") == F.array(*[F.lit(x) for x in expected]))).alias("_header_ok"))
    joined = lines.select("file_name", "line_no", "text").join(headers, "file_name", "left")

    # Stage 1: split each line once; stage 2: cut out the six cells once;
    # stage 3: classify.  Separate projections keep each expression computed once.
    split = joined.select("file_name", "line_no", "text", "_header", "_names",
                          F.coalesce(F.col("_header_ok"), F.lit(False)).alias("header_ok"),
                          _fields(F.col("text")).alias("_fields"),
                          (_trim(F.col("text")) == "").alias("_blank"))
    cells = split.select("file_name", "line_no", "text", "_header", "header_ok", "_blank",
                         F.size("_fields").alias("_n_fields"),
                         *[_cell(F.col("_fields"), F.col("_names"), c).alias(f"_c_{c}") for c in READING_COLUMNS])
    bad_int = [F.when(F.col(f"_c_{c}").isNotNull() & 
                      (~F.col(f"_c_{c}").rlike(_INTEGER) | F.col(f"_c_{c}").try_cast("bigint").isNull()), F.lit(c))
               for c in INTEGER_MEASURES]
    t = F.col("_c_temperature_moyenne")
    bad_dec = F.when(t.isNotNull() & ~t.rlike(_DECIMAL), F.lit("temperature_moyenne"))
    checked = cells.select("*", F.coalesce(*bad_int, bad_dec).alias("_not_number"))

    header_ok = F.col("header_ok")
    n_fields_ok = F.col("_n_fields") == len(READING_COLUMNS)
    repeated = F.col("text") == F.col("_header")
    status = (F.when(~header_ok, "bad")
               .when(F.col("line_no") == 1, "header")
               .when(F.col("_blank"), "skipped")
               .when(repeated, "skipped")
               .when(~n_fields_ok, "bad")
               .when(F.col("_not_number").isNotNull(), "bad")
               .otherwise("good"))
    reason = (F.when(~header_ok, F.lit("bad header"))
               .when(F.col("line_no") == 1, F.lit(None))
               .when(F.col("_blank"), F.lit("blank line"))
               .when(repeated, F.lit("repeated header"))
               .when(~n_fields_ok, F.format_string("expected %d fields, found %d",
                                                   F.lit(len(READING_COLUMNS)), F.col("_n_fields")))
               .when(F.col("_not_number").isNotNull(), F.concat(F.lit("not a number: "), F.col("_not_number"))))
    classified = checked.select("*", status.alias("status"), reason.alias("reason"))
    good = F.col("status") == "good"
    typed = [F.when(good, F.col(f"_c_{c}").try_cast("bigint")).alias(c) for c in INTEGER_MEASURES] + [
        F.when(good, F.col("_c_region")).alias("region"),
        F.when(good, F.col("_c_saison")).alias("saison"),
        F.when(good, t.cast("double")).alias("temperature_moyenne")]
    return classified.select("file_name", "line_no", "text", "status", "reason", "header_ok", *typed)


def good_rows(parsed: DataFrame) -> DataFrame:
    """One typed row per good line, keyed by (file_name, line_no)."""
    return parsed.where(F.col("status") == "good").select(*TYPED_SCHEMA_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Bad lines with the reason they were rejected."""
    return parsed.where(F.col("status") == "bad").select("file_name", "line_no", "text", "reason")


def file_summary(parsed: DataFrame) -> DataFrame:
    """Per file: lines, good, skipped and bad lines, and whether the header was usable."""
    s = F.col("status")
    return parsed.groupBy("file_name").agg(
        F.count("*").alias("lines"), F.count_if(s == "good").alias("good"),
        F.count_if(s == "skipped").alias("skipped"), F.count_if(s == "bad").alias("bad"),
        F.bool_and("header_ok").alias("header_ok"))


def file_profile(parsed: DataFrame, fence: float = 1.5) -> DataFrame:
    """(file_name, column, rows, missing, mean, min, q1, median, q3, max, outliers), six rows per file.

    Each file is a data set of its own: its good lines, as they are typed.  Outliers lie more than ``fence`` interquartile
    ranges outside the quartiles.  Labels have only rows and missing; a file without good lines has zeros
    and nulls.  ``parsed`` is read several times.
    """
    good = F.col("status") == "good"

    def profile(c: str) -> Column:
        x = F.when(good, F.col(c)).cast("double") if c in MEASURES else F.lit(None).cast("double")
        return F.struct(F.lit(c).alias("column"), F.count_if(good).alias("rows"), F.count_if(good & F.col(c).isNull()).alias("missing"),
                        F.avg(x).alias("mean"), F.min(x).alias("min"), F.max(x).alias("max")).alias(f"_{c}")

    keys = ["file_name", "column"]
    profiles = parsed.groupBy("file_name").agg(*[profile(c) for c in READING_COLUMNS]).select(
        "file_name", F.inline(F.array(*[F.col(f"_{c}") for c in READING_COLUMNS])))
    values = parsed.where(good).select("file_name", F.inline(F.array(*[F.struct(F.lit(m).alias("column"), F.col(m).cast("double").alias("x")) for m in MEASURES]))).where(
        F.col("x").isNotNull())
    quartiles = exact_quantiles(values, keys, "x", [0.25, 0.5, 0.75], ["q1", "median", "q3"], few_groups=False).drop("n")
    reach = fence * (F.col("q3") - F.col("q1"))
    outliers = values.join(quartiles, keys).where((F.col("x") < F.col("q1") - reach) | (F.col("x") > F.col("q3") + reach)).groupBy(*keys).agg(
        F.count("*").alias("outliers"))
    count = F.when(F.col("column").isin(MEASURES), F.coalesce("outliers", F.lit(0)))
    return profiles.join(quartiles, keys, "left").join(outliers, keys, "left").select(
        *keys, "rows", "missing", "mean", "min", "q1", "median", "q3", "max", count.alias("outliers"))
