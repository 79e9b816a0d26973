"""Gaps in what stations sent: long silences, and missing values estimated from neighbours."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def station_outages(readings: DataFrame, days: int = 30) -> DataFrame:
    """(station_id, last_seen, back_at, days): spans of more than ``days`` days without a reading.

    A station's readings are first reduced to the earliest and latest of each
    period of ``days`` days, within which no such span fits.  However many
    readings a station has, only its periods are put in order.  A span still open at the latest
    reading of all has a null ``back_at``.  Copies of a reading and nulls in station_id change nothing.
    """
    period = F.floor(F.date_diff(F.to_date("observed_at"), F.lit("1970-01-01").cast("date")) / days)
    periods = readings.groupBy("station_id", period.alias("period")).agg(F.min("observed_at").alias("first"), F.max("observed_at").alias("last"))
    end = F.broadcast(periods.agg(F.max("last").alias("table_end")))  # one row
    following = F.lead("first").over(Window.partitionBy("station_id").orderBy("period"))
    spans = periods.where(F.col("station_id").isNotNull()).select("station_id", F.col("last").alias("last_seen"), following.alias("back_at")).crossJoin(end)
    silent = F.coalesce("back_at", "table_end") - F.col("last_seen")
    return spans.where(silent > F.make_dt_interval(F.lit(days))).select(
        "station_id", "last_seen", "back_at", F.extract(F.lit("DAY"), silent).cast("long").alias("days"))


def _places(stations: DataFrame, km: float) -> DataFrame:
    """(station_id, latitude, longitude, c0, c1, c2): each station in radians, with its cube of ``km`` edges."""
    places = stations.select("station_id", F.radians("latitude").alias("latitude"), F.radians("longitude").alias("longitude")).dropna().dropDuplicates(["station_id"])
    latitude, longitude = F.col("latitude"), F.col("longitude")
    axes = [F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude)]
    return places.select("*", *[F.floor(EARTH_KM * axis / km).alias(f"c{i}") for i, axis in enumerate(axes)])


def _pairs_within(places: DataFrame, near: DataFrame, km: float, also: Sequence[str] = ()) -> DataFrame:
    """Rows of both up to ``km`` apart on the sphere and equal in ``also``, with the distance as ``km``.

    Stations are points in space and fall into cubes of ``km`` edges.  The straight line between two
    stations is no longer than the way along the ground, so near ones lie in the same cube or in one
    beside it, also at the poles and on either side of the date line.
    """
    cubes = ["c0", "c1", "c2"]
    around = F.inline(F.array(*[F.struct(*[(F.col(c) + by).alias(c) for c, by in zip(cubes, shift, strict=True)]) for shift in product((-1, 0, 1), repeat=3)]))
    near = near.withColumnsRenamed({"latitude": "near_latitude", "longitude": "near_longitude"})
    latitude, longitude = F.col("latitude"), F.col("longitude")
    half = F.pow(F.sin((F.col("near_latitude") - latitude) / 2), 2) + F.cos(latitude) * F.cos("near_latitude") * F.pow(
        F.sin((F.col("near_longitude") - longitude) / 2), 2)
    apart = 2 * EARTH_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0)))
    return places.select(*[c for c in places.columns if c not in cubes], around).join(near, [*also, *cubes]).withColumn("km", apart).where(F.col("km") <= km)


def stations_within(stations: DataFrame, km: float) -> DataFrame:
    """(station_id, near_id, km): all pairs of stations up to ``km`` apart on the sphere, each station with itself too."""
    places = _places(stations, km)
    return _pairs_within(places, places.withColumnRenamed("station_id", "near_id"), km).select("station_id", "near_id", "km")


def estimates_from_near(readings: DataFrame, stations: DataFrame, measure: str, km: float = 200.0) -> DataFrame:
    """(station_id, day, estimate, n_sources) for each station and day with a missing ``measure``.

    The estimate is the mean of all values measured on that day by stations up to
    ``km`` away, weighted by the inverse square of the distance, counted as 1 km at least.  Values are
    summed for each station and day before stations meet.  Days without any source have no row.
    """
    day = F.to_date("observed_at").alias("day")
    rows = readings.where(F.col("station_id").isNotNull())
    sums = rows.where(F.col(measure).isNotNull()).groupBy("station_id", day).agg(
        F.sum(measure).alias("total"), F.count("*").alias("n"))
    wanted = rows.where(F.col(measure).isNull()).select("station_id", day).distinct()
    places = _places(stations, km)
    # by day and place, so that no station meets others that measured nothing on that day
    pairs = _pairs_within(wanted.join(places, "station_id"), sums.join(places, "station_id").drop("station_id"), km, also=["day"])
    weight = 1 / F.pow(F.greatest("km", F.lit(1.0)), 2)
    return pairs.groupBy("station_id", "day").agg(
        (F.sum(weight * F.col("total")) / F.sum(weight * F.col("n"))).alias("estimate"), F.sum("n").alias("n_sources"))


def fill_from_near(readings: DataFrame, stations: DataFrame, measure: str, km: float = 200.0) -> DataFrame:
    """The readings with missing values of ``measure`` estimated, and two columns more.

    ``estimated`` marks rows whose value was missing, even if nothing was near;
    ``n_sources`` counts the values behind an estimate and is null for measured ones.
    """
    found = estimates_from_near(readings, stations, measure, km)
    missing = readings.where(F.col(measure).isNull()).withColumn("day", F.to_date("observed_at")).join(found, ["station_id", "day"], "left")
    filled = missing.select(*[F.col("estimate").alias(c) if c == measure else F.col(c) for c in readings.columns],
                            F.lit(True).alias("estimated"), F.coalesce("n_sources", F.lit(0)).alias("n_sources"))
    return readings.where(F.col(measure).isNotNull()).select("*", F.lit(False).alias("estimated"), F.lit(None).cast("long").alias("n_sources")).union(filled)
