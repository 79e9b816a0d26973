"""Ingestion jobs that write tables: cleaning, CSV uploads and corrections.

Each job writes its result (and side reports) with overwrite semantics under
an output folder, so a rerun over the same input replaces what an earlier run
wrote and never appends.  Corrections are merged into a table that stays in place.  The returned DataFrame reads the written table
back, so callers see exactly what was stored.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators.gaps import fill_from_near
from pluvio.operators.stations import period_means
from pluvio.schema import MODEL_TARGET
from pluvio.session import kept, output_path
from pluvio.sources import corrections as corr
from pluvio.sources import csv_upload, history
from pluvio.sources.observations import clean_observations as clean
from pluvio.sources.observations import cleaning_report as cleaning_report_of
from pluvio.sources.observations import read_observations, read_table
from pluvio.sources.tables import read_if_there, table_home, upsert


def clean_observations(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned readings and a side report of dropped copies and nulled values."""
    target = out_dir or output_path(spark, "clean-observations")
    raw = read_observations(spark, base_dir)
    clean(raw).write.mode("overwrite").parquet(os.path.join(target, "readings"))
    cleaning_report_of(raw).write.mode("overwrite").parquet(os.path.join(target, "cleaning_report"))
    return spark.read.parquet(os.path.join(target, "readings"))


def ingest_csv_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type the uploaded CSV lines by their header; write good rows and quarantine bad lines."""
    target = out_dir or table_home(spark, "csv-ingest", base_dir)
    lines = read_table(spark, base_dir, "csv_lines")
    parsed = csv_upload.parse_lines(lines).persist()
    try:
        csv_upload.good_rows(parsed).write.mode("overwrite").parquet(os.path.join(target, "readings"))
        csv_upload.quarantine(parsed).write.mode("overwrite").parquet(os.path.join(target, "quarantine"))
    finally:
        parsed.unpersist()
    return spark.read.parquet(os.path.join(target, "readings"))


def csv_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploaded file: lines read, accepted, skipped and quarantined."""
    return csv_upload.file_summary(csv_upload.parse_lines(read_table(spark, base_dir, "csv_lines")))


def validate_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploaded file and column: rows, missing cells, range, quartiles and outliers."""
    parsed = csv_upload.parse_lines(read_table(spark, base_dir, "csv_lines"))
    return csv_upload.file_profile(kept(parsed.drop("text", "reason")))


def merge_corrections(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the tables of current readings and of ignored corrections up to date; returns the current readings.

    Both are kept by month, and only months whose rows changed are written, from the feed's readings of these months.
    """
    target = out_dir or table_home(spark, "current-readings", base_dir)
    raw = read_observations(spark, base_dir)
    corrections = corr.normalise(read_table(spark, base_dir, "corrections"))
    month = lambda column: F.date_format(column, "yyyy-MM")

    def current(months: list[str] | None) -> DataFrame:
        rows = raw if months is None else raw.where(month("observed_at").isin(months))
        return corr.merge(clean(rows), corrections)[0].withColumn("month", month("observed_at"))

    def ignored(months: list[str] | None) -> DataFrame:
        rows = corr.merge(clean(raw), corrections)[1].withColumn("month", month("corrected_at"))
        return rows if months is None else rows.where(F.col("month").isin(months))

    upsert(spark, ignored, os.path.join(target, "ignored_corrections"), "month", "correction_id")
    return upsert(spark, current, os.path.join(target, "readings"), "month", "obs_id")


def correction_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Updates competing for the same reading, column and time, and the one the merge keeps."""
    return corr.conflicts(read_table(spark, base_dir, "corrections"))


def correction_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of correction, updates and deletes applied and ignored."""
    return corr.activity(clean(read_observations(spark, base_dir)), corr.normalise(read_table(spark, base_dir, "corrections")))


def correction_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and mean of each measure per region and season, before and after the corrections."""
    before = clean(read_observations(spark, base_dir))
    after = corr.merge(before, corr.normalise(read_table(spark, base_dir, "corrections")))[0]
    return corr.impact(before, after)


def reading_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of each reading, from its arrival through its corrections."""
    target = out_dir or table_home(spark, "reading-history", base_dir)
    rows = clean(read_observations(spark, base_dir))
    history.versions(rows, corr.normalise(read_table(spark, base_dir, "corrections"))).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def refresh_region_days(spark: SparkSession, base_dir: str, last_run: datetime = datetime(2024, 12, 1), out_dir: str | None = None) -> DataFrame:
    """Bring the table of daily means per region up to date; returns the days that changed since ``last_run``.

    A missing table is first built as it stood at ``last_run``.  Only months with changed days are written.
    """
    target = out_dir or table_home(spark, "region-days", base_dir)
    raw = read_observations(spark, base_dir)
    corrections = corr.normalise(read_table(spark, base_dir, "corrections"))
    since = F.lit(last_run.isoformat(sep=" ")).cast("timestamp_ntz")
    monthly = lambda days: days.withColumn("month", F.date_format("day", "yyyy-MM"))

    changed = kept(history.changed_days(raw, corrections, since))
    schema = monthly(changed.drop("n_before")).schema
    table = read_if_there(spark, target, schema)
    if table is None:
        then = corr.merge(clean(raw.where(F.col("received_at") < since)), corrections.where(F.col("corrected_at") < since))[0]
        monthly(period_means(then, "region", "day")).write.partitionBy("month").parquet(target)
        table = spark.read.schema(schema).parquet(target)
    # one row for each region and date
    fresh = kept(table.where("region is not null").join(F.broadcast(changed), ["region", "day"], "left_anti").unionByName(
        monthly(changed.drop("n_before").where("n > 0"))))
    upsert(spark, lambda months: fresh if months is None else fresh.where(F.col("month").isin(months)), target, "month", "region")
    return changed


def cleaning_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copies dropped and values nulled per column by the cleaning of the reading feed."""
    return cleaning_report_of(read_observations(spark, base_dir))


def ignored_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corrections the merge does not apply, each with the reason."""
    readings = clean(read_observations(spark, base_dir))
    corrections = corr.normalise(read_table(spark, base_dir, "corrections"))
    return corr.merge(readings, corrections)[1]


def csv_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded CSV lines rejected by the loader, with file, line number, text and reason."""
    return csv_upload.quarantine(csv_upload.parse_lines(read_table(spark, base_dir, "csv_lines")))


def fill_missing_temperatures(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimate missing temperatures from stations up to 200 km away on the same day.

    Writes all readings with the estimates filled in and flagged; returns the estimated ones.
    """
    target = out_dir or output_path(spark, "filled-readings")
    rows = kept(clean(read_observations(spark, base_dir)))
    fill_from_near(rows, read_table(spark, base_dir, "stations"), MODEL_TARGET).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).where("estimated").select(
        "obs_id", "station_id", "observed_at", F.col(MODEL_TARGET).alias("estimate"), "n_sources")
