"""Raw reading feed and the cleaned readings every analysis uses.

The raw feed holds re-delivered copies (same ``obs_id``, all columns equal),
dirty labels, NaN and sentinel values.  :func:`clean_observations` turns it into
one row per reading with canonical labels and invalid measures set to null.
"""

from __future__ import annotations

import os
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampNTZType, ArrayType)

from pluvio.functions.labels import (canonical_region, canonical_season, label_code, label_of_code)
from pluvio.schema import (CLEAN_COLUMNS, MEASURES, REGION_SPELLINGS, REGIONS, SEASON_SPELLINGS, SEASONS,
                           VALID_RANGES)

# Raw rows that a task holds to remove copies, about 100 MB.
ROWS_A_TASK = 500_000

OBSERVATIONS_SCHEMA = StructType([
    StructField("obs_id", LongType()),
    StructField("station_id", LongType()),
    StructField("observed_at", TimestampNTZType()),
    StructField("received_at", TimestampNTZType()),
    StructField("humidite", LongType()),
    StructField("precipitations", LongType()),
    StructField("vitesse_vent", LongType()),
    StructField("region", StringType()),
    StructField("saison", StringType()),
    StructField("temperature_moyenne", DoubleType()),
    StructField("note", StringType()),
])

STATIONS_SCHEMA = StructType([
    StructField("station_id", LongType()),
    StructField("station_code", StringType()),
    StructField("name", StringType()),
    StructField("region", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("elevation_m", DoubleType()),
    StructField("opened_on", DateType()),
    StructField("active", BooleanType()),
])

CORRECTIONS_SCHEMA = StructType([
    StructField("correction_id", LongType()),
    StructField("obs_id", LongType()),
    StructField("corrected_at", TimestampNTZType()),
    StructField("action", StringType()),
    StructField("column_name", StringType()),
    StructField("new_value", StringType()),
    StructField("reason", StringType()),
])

CSV_LINES_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("text", StringType()),
    StructField("uploaded_at", TimestampNTZType()),
])

SCORE_INPUTS_SCHEMA = StructType([
    StructField("humidite", LongType()),
    StructField("precipitations", LongType()),
    StructField("vitesse_vent", LongType()),
    StructField("region", StringType()),
    StructField("saison", StringType()),
    StructField("temperature_moyenne", DoubleType()),
])

SCORE_REQUESTS_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("requested_at", TimestampNTZType()),
    StructField("spec_id", LongType()),
    StructField("inputs", SCORE_INPUTS_SCHEMA),
])

MODEL_SPECS_SCHEMA = StructType([
    StructField("spec_id", LongType()),
    StructField("model_type", StringType()),
    StructField("target", StringType()),
    StructField("features", ArrayType(StringType())),
    StructField("params", StringType()),
    StructField("test_size", DoubleType()),
    StructField("split_seed", LongType()),
    StructField("created_at", TimestampNTZType()),
])

SCHEMAS = {
    "observations": OBSERVATIONS_SCHEMA,
    "stations": STATIONS_SCHEMA,
    "corrections": CORRECTIONS_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "model_specs": MODEL_SPECS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "observations")


def _valid_measure(name: str):
    """Expression for a measure with NaN and out-of-range values set to null."""
    x = F.col(name)
    if name == "temperature_moyenne":
        x = F.nanvl(x, F.lit(None).cast("double"))
    lo, hi = VALID_RANGES[name]
    ok = F.lit(True)
    if lo is not None:
        ok = ok & (x >= lo)
    if hi is not None:
        ok = ok & (x <= hi)
    return F.when(ok, x)


def clean_expressions() -> dict:
    """Cleaned value of each measure and label, as expressions over a raw row."""
    return {
        **{m: _valid_measure(m) for m in MEASURES},
        "region": canonical_region("region"),
        "saison": canonical_season("saison"),
    }


def clean_columns(df: DataFrame) -> DataFrame:
    """Canonical labels and valid measures, row by row (no deduplication)."""
    return df.select(
        "obs_id", "station_id", "observed_at", "received_at",
        *[_valid_measure(m).alias(m) for m in MEASURES[:3]],
        canonical_region("region").alias("region"),
        canonical_season("saison").alias("saison"),
        _valid_measure("temperature_moyenne").alias("temperature_moyenne"),
    )


def clean_observations(raw: DataFrame, n: int | None = None) -> DataFrame:
    """One row per reading: copies removed, labels canonical, invalid measures null.

    Re-delivered copies are identical, so cleaning each row and then keeping
    one row per ``obs_id`` gives the same readings as the other way round.
    Labels are carried through the deduplication as small integer codes, so
    every kept column is fixed-width and Spark uses a hash aggregate instead of
    sorting all rows twice.  Rows are dealt out by ``obs_id`` before any are held:
    nearly every row is a reading of its own, so a scan task that put copies
    together would hold all rows of its files.  With the number of raw rows, ``n``, there
    are enough tasks to hold about ``ROWS_A_TASK`` each at any size.  Catalyst prunes
    every column the caller does not use, down to the Parquet scan.
    """
    coded = raw.select(
        "obs_id", "station_id", "observed_at", "received_at",
        *[_valid_measure(m).alias(m) for m in MEASURES],
        label_code("region", REGION_SPELLINGS, REGIONS).alias("_region"),
        label_code("saison", SEASON_SPELLINGS, SEASONS).alias("_saison"))
    kept = [c for c in coded.columns if c != "obs_id"]
    tasks = ceil((n or 0) / ROWS_A_TASK)
    # few rows are left to adaptive execution, which never splits what it puts together
    fixed = [tasks] if tasks > raw.sparkSession.sparkContext.defaultParallelism else []
    dedup = coded.repartition(*fixed, "obs_id").groupBy("obs_id").agg(*[F.first(c).alias(c) for c in kept])
    return dedup.select(
        "obs_id", "station_id", "observed_at", "received_at", *MEASURES[:3],
        label_of_code("_region", REGIONS).alias("region"),
        label_of_code("_saison", SEASONS).alias("saison"),
        "temperature_moyenne").select(*CLEAN_COLUMNS)


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned readings of the folder's ``observations`` table."""
    raw = read_observations(spark, base_dir)
    return clean_observations(raw, raw.count())  # Parquet files know their number of rows


def cleaning_report(raw: DataFrame) -> DataFrame:
    """Side report of the cleaning: dropped copies and nulled values per column.

    Rows ``(item, column, n)``: item ``dropped_copies`` (column null) and
    ``nulled`` for each measure and label whose non-null raw value became null
    (NaN counts as already missing).  One pass over the deduplicated rows.
    """
    cols = MEASURES + ["region", "saison"]
    dedup = raw.dropDuplicates(["obs_id"])
    clean_expr = clean_expressions()
    aggs = []
    for c in cols:
        raw_present = F.col(c).isNotNull()
        if c == "temperature_moyenne":
            raw_present = raw_present & ~F.isnan(F.col(c))
        aggs.append(F.count_if(raw_present & clean_expr[c].isNull()).alias(c))
    nulled = (dedup.agg(*aggs)
              .unpivot([], cols, "column", "n")
              .select(F.lit("nulled").alias("item"), "column", "n"))
    copies = raw.agg((F.count("*") - F.count_distinct("obs_id")).alias("n")).select(
        F.lit("dropped_copies").alias("item"), F.lit(None).cast("string").alias("column"), "n")
    return copies.unionByName(nulled)
