"""Station, delivery and time-series operators.

One station may hold a large share of all readings.  Every operator here
aggregates readings per key first (map-side partial aggregation absorbs the
hot station), and only then joins the small per-station result with the
station list, so no join ever sees the raw rows of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.columns import as_double
from pluvio.operators.inference import simple_regression
from pluvio.operators.quantiles import exact_quantiles
from pluvio.schema import MEASURES

LATE_SECONDS = 3600


def delay_seconds(observed: str = "observed_at", received: str = "received_at"):
    """Seconds (with fraction) from observation to arrival; independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.col(observed), F.col(received)) / 1_000_000


def orphan_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings per station id unknown to the station list, and for a missing id.

    Readings are reduced to one row per station id before the anti-join, so
    the join handles the number of stations, not of readings.
    """
    per_station = readings.groupBy("station_id").agg(
        F.count("*").alias("n_readings"), F.min("observed_at").alias("first_seen"),
        F.max("observed_at").alias("last_seen"))
    known = stations.select("station_id").where(F.col("station_id").isNotNull())
    return per_station.join(known, "station_id", "left_anti")


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """obs_id delivered two or more times, with the number of copies."""
    return (raw.groupBy("obs_id")
               .agg(F.count("*").alias("copies"), F.first("station_id", ignorenulls=True).alias("station_id"))
               .where(F.col("copies") >= 2))


def late_arrivals(readings: DataFrame, group: str = "region", late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per group (null kept) and observation day: readings, late readings and the largest delay."""
    d = delay_seconds()
    return (readings.select(group, F.to_date("observed_at").alias("day"), d.alias("_delay"))
                    .groupBy(group, "day")
                    .agg(F.count("*").alias("n_readings"),
                         F.count_if(F.col("_delay") > late_seconds).alias("n_late"),
                         F.floor(F.max("_delay")).cast("bigint").alias("max_delay_s")))


def station_summary(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Station list joined with reading counts and weather statistics per station."""
    t, h, p = as_double("temperature_moyenne"), as_double("humidite"), F.col("precipitations")
    per_station = readings.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(
        F.count("*").alias("n_readings"), F.avg(t).alias("temp_mean"), F.min(t).alias("temp_min"),
        F.max(t).alias("temp_max"), F.avg(h).alias("hum_mean"), F.sum(p).cast("bigint").alias("rain_total"),
        F.min("observed_at").alias("first_seen"), F.max("observed_at").alias("last_seen"))
    return (stations.select("station_id", "station_code", "region")
                    .join(per_station, "station_id", "left")
                    .select("station_id", "station_code", "region",
                            F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"),
                            "temp_mean", "temp_min", "temp_max", "hum_mean", "rain_total",
                            "first_seen", "last_seen"))


def station_quality(raw: DataFrame, clean_expressions: dict) -> DataFrame:
    """Quality score card per station (null is a group) over the raw feed.

    ``clean_expressions`` maps each measure and label to its cleaned value as
    an expression over a raw row.  Copies are collapsed per obs_id first, so
    the per-station aggregation sees each reading once.
    """
    per_obs = raw.groupBy("obs_id").agg(F.count("*").alias("_copies"),
                                        *[F.first(c).alias(c) for c in raw.columns if c != "obs_id"])

    def present(m):
        c = F.col(m)
        return (c.isNotNull() & ~F.isnan(c)) if m == "temperature_moyenne" else c.isNotNull()

    missing = sum((~present(m)).cast("int") for m in MEASURES)
    invalid = sum((present(m) & clean_expressions[m].isNull()).cast("int") for m in MEASURES)
    bad = ((F.col("region").isNotNull() & clean_expressions["region"].isNull()) |
           (F.col("saison").isNotNull() & clean_expressions["saison"].isNull()))
    return per_obs.groupBy("station_id").agg(
        F.sum("_copies").cast("bigint").alias("rows"), F.count("*").alias("readings"),
        F.sum(missing).cast("bigint").alias("missing"), F.sum(invalid).cast("bigint").alias("invalid"),
        F.count_if(bad).alias("bad_labels"), F.count_if(delay_seconds() > LATE_SECONDS).alias("late"))


def station_outlier_rows(readings: DataFrame, measure: str = "temperature_moyenne", k: float = 1.5) -> DataFrame:
    """Readings outside their own station's 1.5 IQR fences of ``measure``.

    Per-station quartiles form a table with one row per station; adaptive
    execution broadcasts it when small and splits a skewed station otherwise.
    """
    x = as_double(measure)
    rows = readings.where(F.col("station_id").isNotNull()).select("obs_id", "station_id", x.alias(measure)) \
        .where(F.col(measure).isNotNull())
    q = exact_quantiles(rows, ["station_id"], measure, [0.25, 0.75], ["_q1", "_q3"], few_groups=False)
    fences = q.select("station_id",
                      (F.col("_q1") - k * (F.col("_q3") - F.col("_q1"))).alias("lower"),
                      (F.col("_q3") + k * (F.col("_q3") - F.col("_q1"))).alias("upper"))
    return (rows.join(fences, "station_id")
                .where((F.col(measure) < F.col("lower")) | (F.col(measure) > F.col("upper")))
                .select("obs_id", "station_id", measure, "lower", "upper"))


def period_means(readings: DataFrame, group: str, period: str, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Per (non-null group, period): n and each measure's mean.

    ``period`` is ``month`` (calendar month 1-12 over all years) or ``day``
    (calendar date).
    """
    p = F.month("observed_at").cast("int") if period == "month" else F.to_date("observed_at")
    return (readings.where(F.col(group).isNotNull())
                    .select(group, p.alias(period), *[as_double(m).alias(m) for m in measures])
                    .groupBy(group, period)
                    .agg(F.count("*").alias("n"), *[F.avg(m).alias(m) for m in measures]))


def station_monthly_anomalies(readings: DataFrame, stations: DataFrame,
                              measure: str = "temperature_moyenne") -> DataFrame:
    """Per listed station and calendar month: its mean of ``measure`` minus its region's mean for that month.

    The station's region is the one in the station list.  Readings are
    aggregated per (station, month) and per (region, month) first; only those
    small tables are joined.
    """
    x = as_double(measure)
    month = F.month("observed_at").cast("int")
    per_station = (readings.where(F.col("station_id").isNotNull())
                           .select("station_id", month.alias("month"), x.alias("_x"))
                           .groupBy("station_id", "month")
                           .agg(F.count("_x").alias("n"), F.avg("_x").alias("station_mean")))
    per_region = (readings.where(F.col("region").isNotNull())
                          .select("region", month.alias("month"), x.alias("_x"))
                          .groupBy("region", "month").agg(F.avg("_x").alias("region_mean")))
    listed = stations.select("station_id", "region").where(F.col("station_id").isNotNull())
    return (per_station.join(listed, "station_id")
                       .join(per_region, ["region", "month"], "left")
                       .select("station_id", "month", "region", "n", "station_mean", "region_mean",
                               (F.col("station_mean") - F.col("region_mean")).alias("anomaly")))


def station_drift(readings: DataFrame, measure: str = "temperature_moyenne") -> DataFrame:
    """(station_id, n, trend_per_year, r, p_value, drifting): least squares of ``measure`` on time for each station.

    A year has 365.25 days, and seasons are not removed.  The trend is null with fewer than three
    values or a single time; a constant measure has trend 0 and no r.
    """
    start = F.lit("2000-01-01").cast("timestamp_ntz")
    years = F.timestamp_diff("MICROSECOND", start, F.col("observed_at")) / (365.25 * 86_400e6)
    rows = readings.where(F.col("station_id").isNotNull()).select("station_id", years.alias("years"), measure)
    return simple_regression(rows, "years", measure, by=["station_id"]).select(
        "station_id", "n", F.col("slope").alias("trend_per_year"), "r", "p_value", F.col("significant").alias("drifting"))
