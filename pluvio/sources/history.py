"""What corrections did to readings over time: every version of each reading, and the days that changed since a point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.schema import MEASURES, READING_COLUMNS
from pluvio.sources.corrections import classify, merge
from pluvio.sources.observations import clean_observations


def versions(readings: DataFrame, corrections: DataFrame) -> DataFrame:
    """(obs_id, version, valid_from, valid_to, station_id, observed_at, the six reading columns): readings as they stood at each time.

    Version 1 starts on arrival, with the updates made until then applied; each later time
    at which updates change a value starts another.  The first delete ends the last version, and a reading deleted before
    it arrived has none.  Updates of one time act together, the largest correction_id first.

    ``corrections`` are normalised.  They are reduced to one row per reading and time and meet the readings on ``obs_id``, by
    which these are already partitioned, so a reading without corrections is not shuffled again.
    """
    # unknown readings drop out when corrections meet the readings
    valid = classify(corrections, corrections.select("obs_id").distinct()).where("problem is null")
    update = F.col("action") == "update"
    changes = valid.groupBy("obs_id", "corrected_at").agg(
        F.max(~update).alias("_delete"),
        *[F.max(F.when(update & (F.col("column_name") == c), F.struct("correction_id", F.col(f"v_{c}").alias("v")))).alias(f"_{c}") for c in READING_COLUMNS])
    # a row without time stands for the reading as it arrived
    events = changes.unionByName(changes.select("obs_id").distinct(), allowMissingColumns=True)

    reading = Window.partitionBy("obs_id")
    by_time = reading.orderBy(F.asc_nulls_first("corrected_at"))
    joined = readings.join(events, "obs_id", "left").withColumn("_end", F.min(F.when(F.col("_delete"), F.col("corrected_at"))).over(reading))
    alive = joined.where(F.col("_end").isNull() | ((F.col("_end") > F.col("received_at")) & (F.col("corrected_at").isNull() | (F.col("corrected_at") < F.col("_end")))))
    latest = {c: F.last(f"_{c}", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0)) for c in READING_COLUMNS}
    states = alive.select(
        "obs_id", "station_id", "observed_at", "_end", "corrected_at", F.greatest("corrected_at", "received_at").alias("valid_from"),
        F.struct(*[F.when(latest[c].isNotNull(), latest[c]["v"]).otherwise(F.col(c)).cast(readings.schema[c].dataType).alias(c) for c in READING_COLUMNS]).alias("values"))
    # the last state of each time counts, and only if it differs from the one before
    settled = states.withColumn("_next", F.lead("valid_from").over(by_time)).where(~F.col("_next").eqNullSafe(F.col("valid_from")) | F.col("valid_from").isNull())
    changed = settled.withColumn("_first", F.row_number().over(by_time) == 1).withColumn("_before", F.lag("values").over(by_time)).where(
        F.col("_first") | ~F.col("values").eqNullSafe(F.col("_before")))
    return changed.select("obs_id", F.row_number().over(by_time).alias("version"), "valid_from",
                          F.coalesce(F.lead("valid_from").over(by_time), "_end").alias("valid_to"), "station_id", "observed_at", "values.*")


def changed_days(raw: DataFrame, corrections: DataFrame, last_run) -> DataFrame:
    """(region, day, n_before, n, mean of each measure): days of regions with a reading that changed since ``last_run``.

    A reading changed if it came or went, or if its region or a measure differs.  ``n_before`` and ``n`` count all readings of
    that day before and now, and the means are those of now.  ``corrections`` are normalised.  Only dates
    on which something arrived or was corrected since then are cleaned and merged.
    """
    day = F.to_date("observed_at")
    is_new = F.col("received_at") >= last_run
    late = corrections.where(F.col("corrected_at") >= last_run).select("obs_id").distinct().withColumn("_late", F.lit(True))
    # no more rows than the calendar has dates
    dates = F.broadcast(raw.select("obs_id", is_new.alias("_new"), day.alias("day")).join(late, "obs_id", "left").where("_new or _late").select("day").distinct())
    touched = raw.join(dates, day == F.col("day"), "left_semi")

    def state(rows: DataFrame, edits: DataFrame) -> DataFrame:
        return merge(clean_observations(rows), edits)[0].select("obs_id", F.struct(day.alias("day"), "region", *MEASURES).alias("row"))

    now = state(touched, corrections)
    before = state(touched.where(~is_new), corrections.where(F.col("corrected_at") < last_run))
    both = now.withColumnRenamed("row", "now").join(before.withColumnRenamed("row", "before"), "obs_id", "full")
    sides = both.withColumn("changed", ~F.col("now").eqNullSafe(F.col("before"))).select("changed", F.inline(F.array(
        F.struct(F.lit(True).alias("is_now"), F.col("now").alias("row")), F.struct(F.lit(False).alias("is_now"), F.col("before").alias("row")))))
    return sides.where("row.region is not null").groupBy("row.region", "row.day").agg(
        F.count_if(~F.col("is_now")).alias("n_before"), F.count_if("is_now").alias("n"),
        *[F.avg(F.when(F.col("is_now"), F.col(f"row.{m}"))).alias(m) for m in MEASURES], F.bool_or("changed").alias("changed")).where("changed").drop("changed")
