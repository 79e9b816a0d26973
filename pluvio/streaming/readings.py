"""Streaming ingestion of the reading feed and streaming daily statistics.

The feed is a folder that receives Parquet files of raw readings in arrival
(``received_at``) order.  Both jobs are Structured Streaming queries with a
checkpoint folder: stopping and restarting from it resumes exactly where the
last committed micro-batch ended, and the file sink's commit log makes every
micro-batch's output appear exactly once.

Rows without ``obs_id`` carry no reading.  A feed may send them as
heartbeats to move event time forward (for instance once all input has
arrived, so that the last days can be finalised); they are never written.

Deduplication.  A re-delivered copy repeats its reading exactly, including
``received_at``, so copies share their event time.  Deduplicating on
(obs_id, arrival time) under a watermark on arrival time therefore drops
every copy while letting Spark evict keys whose time has passed: the state
stays bounded by the readings of the watermark delay, not by the whole
history.

Daily statistics.  A reading observed on day D counts only when it arrives
before D+3 00:00.  The event-time column is that deadline, with a watermark
delay of three days: once the stream has seen a reading observed on day D',
every later arrival is at or after D', so a day whose deadline lies three
days before the latest deadline can no longer change.  Those (region, day)
groups are emitted once, in append mode, and their state dropped.  Rows the
watermark would discard are already past their own deadline, so the
watermark never drops a row the lateness rule accepts (given arrival order).
"""

from __future__ import annotations

import os
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from pluvio.schema import CLEAN_COLUMNS, READING_COLUMNS
from pluvio.sources.observations import OBSERVATIONS_SCHEMA, clean_columns
from pluvio.sources.tables import read_if_there

# Days after the observation day a reading may still arrive.
ALLOWED_LATENESS_DAYS = 3

CONDITION_COLUMNS = ["obs_id", "observed_at", "humidite", "precipitations", "vitesse_vent", "region", "saison", "temperature_moyenne"]
CONDITIONS_SCHEMA = StructType([
    OBSERVATIONS_SCHEMA["station_id"], *StructType().add("n_readings", LongType()), *[OBSERVATIONS_SCHEMA[c] for c in CONDITION_COLUMNS],
    *StructType().add("batch", LongType())])


@dataclass
class StreamPaths:
    """Where a streaming job reads, writes and keeps its progress."""

    source: str
    output: str
    checkpoint: str
    dropped: str | None = None


def feed(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw reading feed as a stream, with its declared schema."""
    reader = spark.readStream.schema(OBSERVATIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def ingest(stream: DataFrame, lateness: str = "1 minute") -> DataFrame:
    """Cleaned readings of a raw stream, each reading once across all micro-batches.

    ``lateness`` must be positive: a new reading may arrive at the same instant
    as the last one of the batch before.
    """
    events = stream.withColumn("_arrival", F.col("received_at").cast("timestamp")) \
        .withWatermark("_arrival", lateness)
    unique = events.where(F.col("obs_id").isNotNull()).dropDuplicates(["obs_id", "_arrival"])
    return clean_columns(unique).select(*CLEAN_COLUMNS)


def start_ingest(spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None = None,
                 processing_time: str = "1 second") -> StreamingQuery:
    """Append new cleaned readings to ``paths.output`` exactly once; progress in ``paths.checkpoint``."""
    out = ingest(feed(spark, paths.source, max_files_per_trigger))
    return (out.writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", os.path.join(paths.checkpoint, "ingest"))
               .trigger(processingTime=processing_time)
               .start(paths.output))


def _with_deadline(stream: DataFrame) -> DataFrame:
    rows = clean_columns(stream)
    day = F.to_date("observed_at")
    deadline = F.to_timestamp(F.date_add(day, ALLOWED_LATENESS_DAYS))
    return rows.select("*", day.alias("day"), deadline.alias("_deadline"),
                       F.col("received_at").cast("timestamp").alias("_arrival"))


def daily_region_stats(stream: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(final daily stats per region, rows dropped as too late) of a raw stream."""
    rows = _with_deadline(stream).withWatermark("_deadline", f"{ALLOWED_LATENESS_DAYS} days")
    # One expression over the event-time column: Catalyst would push a plain
    # "obs_id is not null" below the watermark, and heartbeats would then never
    # move event time.
    on_time = rows.where(F.when(F.col("obs_id").isNull(), F.lit(False))
                          .otherwise(F.col("_arrival") < F.col("_deadline")))
    unique = on_time.dropDuplicates(["obs_id", "_deadline"])
    stats = (unique.where(F.col("region").isNotNull())
                   .groupBy("region", "day", "_deadline")
                   .agg(F.count("*").alias("n"), F.avg("temperature_moyenne").alias("temp_mean"))
                   .select("region", "day", "n", "temp_mean"))
    late = (_with_deadline(stream)
            .where(F.col("obs_id").isNotNull() & (F.col("_arrival") >= F.col("_deadline")))
            .select("obs_id", "station_id", "observed_at", "received_at", "region", "day"))
    return stats, late


def start_daily_region_stats(spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None = None,
                             processing_time: str = "1 second") -> list[StreamingQuery]:
    """Start the statistics query and the late-row report; both append exactly once."""
    stats, late = daily_region_stats(feed(spark, paths.source, max_files_per_trigger))
    queries = []
    for name, df, target in [("stats", stats, paths.output), ("late", late, paths.dropped)]:
        if target is None:
            continue
        queries.append(df.writeStream.format("parquet").outputMode("append")
                         .option("checkpointLocation", os.path.join(paths.checkpoint, name))
                         .trigger(processingTime=processing_time)
                         .start(target))
    return queries


def run_to_end(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Process everything the feed holds now, then stop; progress stays in the checkpoint.

    ``processAllAvailable`` also lets the query run the no-data micro-batch
    that follows a watermark advance, so groups the advance completes are
    emitted before the stop (an available-now trigger ends without it).
    """
    for q in queries if isinstance(queries, list) else [queries]:
        try:
            q.processAllAvailable()
        finally:
            q.stop()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def _newest(tables: list[DataFrame], before: int) -> tuple[int, DataFrame] | None:
    """(position, rows) of the table with the highest batch number below ``before``."""
    numbers = [table.agg(F.max("batch")).first()[0] if table is not None else None for table in tables]
    known = [(n, i) for i, n in enumerate(numbers) if n is not None and n < before]
    return (max(known)[1], tables[max(known)[1]]) if known else None


def _copies(spark: SparkSession, output: str) -> list[DataFrame | None]:
    return [read_if_there(spark, os.path.join(output, copy), CONDITIONS_SCHEMA) for copy in ("a", "b")]


def current_conditions(spark: SparkSession, output: str) -> DataFrame:
    """The live table that ``start_current_conditions`` keeps at ``output``: every station's latest reading."""
    newest = _newest(_copies(spark, output), before=sys.maxsize)
    rows = newest[1] if newest else spark.createDataFrame([], CONDITIONS_SCHEMA)
    return rows.where("station_id is not null").drop("batch")


def start_current_conditions(spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None = None,
                             processing_time: str = "1 second") -> StreamingQuery:
    """Keep every station's latest reading and its number of readings, brought up to date with each micro-batch.

    The latest reading is the one observed last, then the one with the largest obs_id; a late one only counts.  The table
    has one row per station and lies in two copies.  A micro-batch reads the newest copy of an earlier one and
    replaces the other, so a micro-batch that runs again after a stop starts from the same rows and counts nothing twice.
    """
    def update(arrived: DataFrame, batch: int) -> None:
        session = arrived.sparkSession
        newest = _newest(_copies(session, paths.output), before=batch)
        reading = F.struct("observed_at", "obs_id", *READING_COLUMNS)
        rows = arrived.where("station_id is not null").select("station_id", F.lit(1).cast("long").alias("n"), reading.alias("reading"))
        if newest:
            rows = rows.unionByName(newest[1].where("station_id is not null").select("station_id", F.col("n_readings").alias("n"), reading.alias("reading")))
        latest = rows.groupBy("station_id").agg(F.sum("n").alias("n_readings"), F.max_by("reading", F.struct("reading.observed_at", "reading.obs_id")).alias("reading"))
        # a row without station carries the batch number of a table that has no stations yet
        mark = session.createDataFrame([(batch,)], "batch long")
        table = latest.select("station_id", "n_readings", "reading.*", F.lit(batch).cast("long").alias("batch")).unionByName(mark, allowMissingColumns=True)
        target = "b" if newest and newest[0] == 0 else "a"
        table.select(*CONDITIONS_SCHEMA.names).write.mode("overwrite").parquet(os.path.join(paths.output, target))

    return (ingest(feed(spark, paths.source, max_files_per_trigger)).writeStream.foreachBatch(update)
            .option("checkpointLocation", os.path.join(paths.checkpoint, "conditions"))
            .trigger(processingTime=processing_time)
            .start())
