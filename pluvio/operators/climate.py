"""What stands out over time within each region: unusual months, heat waves and season labels against the calendar.

Readings are first reduced to one row for each region and month or day.  What
follows works on tables that grow with the calendar, not with the readings.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.columns import as_double


def month_anomalies(readings: DataFrame, group: str, measures: Mapping[str, str]) -> DataFrame:
    """(group, month, n, then <name>_mean, _normal and _anomaly for each measure): months against the same month of all years.

    ``measures`` maps a short name to its column.  In a normal every reading weighs the same, those of the
    month itself included.  Means without values are null, and so are their anomalies; a null group is left out.
    """
    months = readings.where(F.col(group).isNotNull()).select(
        group, F.trunc("observed_at", "month").alias("month"), *[as_double(c).alias(name) for name, c in measures.items()]).groupBy(group, "month").agg(
        F.count("*").alias("n"), *[f(name).alias(name + suffix) for name in measures for f, suffix in ((F.sum, "_sum"), (F.count, "_n"))])
    all_years = Window.partitionBy(group, F.month("month"))
    columns = []
    for name in measures:
        total, n = F.col(f"{name}_sum"), F.col(f"{name}_n")
        mean, normal = F.try_divide(total, n), F.try_divide(F.sum(total).over(all_years), F.sum(n).over(all_years))
        columns += [mean.alias(f"{name}_mean"), normal.alias(f"{name}_normal"), (mean - normal).alias(f"{name}_anomaly")]
    return months.select(group, "month", "n", *columns)


def heat_waves(readings: DataFrame, group: str, measure: str, quantile: float = 0.9, least_days: int = 3) -> DataFrame:
    """(group, first_day, last_day, days, temp_mean, temp_max, threshold): runs of at least ``least_days`` hot dates.

    A date's temperature is the mean of its values; hot dates lie strictly above the exact ``quantile`` of the
    group's dates.  A date without values ends a run.
    """
    dates = readings.where(F.col(group).isNotNull()).select(group, F.to_date("observed_at").alias("day"), as_double(measure).alias("x")).where(
        F.col("x").isNotNull()).groupBy(group, "day").agg(F.avg("x").alias("x"))
    # one row per date, so a group's window holds no more rows than its calendar
    hot = dates.withColumn("threshold", F.percentile("x", F.lit(quantile)).over(Window.partitionBy(group))).where(F.col("x") > F.col("threshold"))
    # successive dates lie equally far from their positions in the list
    run = F.date_sub("day", F.row_number().over(Window.partitionBy(group).orderBy("day")))
    return hot.withColumn("run", run).groupBy(group, "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("days"), F.avg("x").alias("temp_mean"),
        F.max("x").alias("temp_max"), F.first("threshold").alias("threshold")).where(F.col("days") >= least_days).drop("run")


def usual_labels(readings: DataFrame, group: str, label: str) -> DataFrame:
    """(group, month, usual_<label>, n, n_disagree): the most frequent label of each group and calendar month.

    Ties go to the smaller label.  Rows without group or label don't count.
    """
    counts = readings.where(F.col(group).isNotNull() & F.col(label).isNotNull()).groupBy(
        group, F.month("observed_at").alias("month"), label).agg(F.count("*").alias("c"))
    return counts.groupBy(group, "month").agg(F.min(F.struct((-F.col("c")).alias("c"), F.col(label))).alias("top"), F.sum("c").alias("n")).select(
        group, "month", F.col(f"top.{label}").alias(f"usual_{label}"), "n", (F.col("n") + F.col("top.c")).alias("n_disagree"))


def unusual_labels(readings: DataFrame, usual: DataFrame, group: str, label: str) -> DataFrame:
    """The readings whose label is not the usual one of their group and month, with ``usual_<label>``."""
    month = F.month("observed_at")
    # one row for each level of the group and month
    known = F.broadcast(usual.select(group, F.col("month").alias("_month"), f"usual_{label}"))
    return readings.withColumn("_month", month).join(known, [group, "_month"]).where(F.col(label) != F.col(f"usual_{label}")).select(
        *readings.columns, f"usual_{label}")
