"""Streaming jobs: exactly-once ingestion across a restart and finalised daily statistics."""

import datetime as dt
import glob
import os
import tempfile
import time

from pyspark.sql import functions as F

from compare import assert_same_rows
from pluvio.sources.observations import OBSERVATIONS_SCHEMA, read_observations, readings
from pluvio.streaming.readings import (StreamPaths, current_conditions, run_to_end, start_current_conditions,
                                       start_daily_region_stats, start_ingest)


def write_feed(spark, raw, files, folder):
    """Cut a table into arrival-ordered files (returned in order, not yet delivered)."""
    (raw.repartitionByRange(files, "received_at", "obs_id").sortWithinPartitions("received_at")
        .write.parquet(folder))
    return sorted(glob.glob(os.path.join(folder, "part-*.parquet")))


def deliver(paths, landing, start):
    os.makedirs(landing, exist_ok=True)
    now = time.time()
    for i, p in enumerate(paths):
        dst = os.path.join(landing, f"b{start + i:04d}.parquet")
        os.replace(p, dst)
        os.utime(dst, (now + start + i, now + start + i))
    return start + len(paths)


def test_ingest_restart_gives_each_reading_once(spark, odd_dir):
    scratch = tempfile.mkdtemp(prefix="pluvio-stream-test-")
    raw = read_observations(spark, odd_dir)
    # Re-deliver some rows again in a later file to check cross-batch deduplication.
    files = write_feed(spark, raw.unionByName(raw.limit(50)), 6, os.path.join(scratch, "staging"))
    paths = StreamPaths(os.path.join(scratch, "landing"), os.path.join(scratch, "out"),
                        os.path.join(scratch, "ckpt"))
    n = deliver(files[:3], paths.source, 0)
    run_to_end(start_ingest(spark, paths, max_files_per_trigger=1))
    deliver(files[3:], paths.source, n)
    run_to_end(start_ingest(spark, paths, max_files_per_trigger=2))
    run_to_end(start_ingest(spark, paths))
    got = spark.read.parquet(paths.output).toPandas()
    expected = readings(spark, odd_dir).toPandas()
    assert_same_rows(got, expected, keys=["obs_id"])


def test_daily_stats_match_batch_rule(spark, odd_dir):
    scratch = tempfile.mkdtemp(prefix="pluvio-stream-test-")
    raw = read_observations(spark, odd_dir)
    files = write_feed(spark, raw, 4, os.path.join(scratch, "staging"))
    paths = StreamPaths(os.path.join(scratch, "landing"), os.path.join(scratch, "out"),
                        os.path.join(scratch, "ckpt"), os.path.join(scratch, "late"))
    n = deliver(files[:2], paths.source, 0)
    run_to_end(start_daily_region_stats(spark, paths, max_files_per_trigger=1))
    n = deliver(files[2:], paths.source, n)
    # Made-up heartbeat row for the test: no obs_id, far in the future, closes the feed.
    far = dt.datetime(2100, 1, 1)
    hb = spark.createDataFrame([(None, None, far, far, None, None, None, None, None, None, None)],
                               OBSERVATIONS_SCHEMA)
    hb.coalesce(1).write.parquet(os.path.join(scratch, "hb"))
    deliver(glob.glob(os.path.join(scratch, "hb", "part-*.parquet")), paths.source, n)
    run_to_end(start_daily_region_stats(spark, paths, max_files_per_trigger=1))
    got = spark.read.parquet(paths.output).toPandas()
    r = readings(spark, odd_dir).withColumn("day", F.to_date("observed_at"))
    on_time = r.where(F.col("received_at") < F.date_add("day", 3).cast("timestamp_ntz"))
    expected = (on_time.where(F.col("region").isNotNull()).groupBy("region", "day")
                .agg(F.count("*").alias("n"), F.avg("temperature_moyenne").alias("temp_mean"))).toPandas()
    assert_same_rows(got, expected, keys=["region", "day"])
    late = spark.read.parquet(paths.dropped)
    late_expected = raw.where(F.col("received_at") >= F.date_add(F.to_date("observed_at"), 3)
                              .cast("timestamp_ntz")).count()
    assert late.count() == late_expected


def test_current_conditions_follow_a_late_feed(spark, odd_dir):
    scratch = tempfile.mkdtemp(prefix="pluvio-stream-test-")
    raw = read_observations(spark, odd_dir)
    files = write_feed(spark, raw.unionByName(raw.limit(50)), 5, os.path.join(scratch, "staging"))
    paths = StreamPaths(os.path.join(scratch, "landing"), os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    assert current_conditions(spark, paths.output).count() == 0
    n = deliver(files[:2], paths.source, 0)
    run_to_end(start_current_conditions(spark, paths, max_files_per_trigger=1))
    deliver(files[2:], paths.source, n)
    run_to_end(start_current_conditions(spark, paths, max_files_per_trigger=2))
    got = current_conditions(spark, paths.output)
    r = readings(spark, odd_dir).where("station_id is not null and obs_id is not null")
    latest = F.max_by(F.struct(*[c for c in got.columns if c not in ("station_id", "n_readings")]), F.struct("observed_at", "obs_id")).alias("latest")
    expected = r.groupBy("station_id").agg(F.count("*").alias("n_readings"), latest).select("station_id", "n_readings", "latest.*")
    assert_same_rows(got.toPandas(), expected.toPandas(), keys=["station_id"])
