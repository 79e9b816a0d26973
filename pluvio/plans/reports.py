"""Report jobs: the full written report, the summary table, JSON export and a dashboard run.

The readings are cleaned once and checkpointed to the shared work folder; every
report section is then computed from that checkpoint, so the raw feed is read
and deduplicated once per report and a lost executor recomputes from the
checkpoint.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.columns import round_half_even
from pluvio.functions.labels import canonical_region, canonical_season
from pluvio.operators import correlation, distribution, findings, quality, summary
from pluvio.plans.analysis import test_results
from pluvio.schema import DIMENSIONS, MEASURES, READING_COLUMNS
from pluvio.session import output_path, work_dir
from pluvio.sources.observations import clean_observations, read_observations, readings


def checkpointed_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned readings, checkpointed so that several sections reuse one computation."""
    work_dir(spark)
    return readings(spark, base_dir).checkpoint(eager=True)


def full_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every report section as its own folder; one row per section with its row count."""
    target = out_dir or output_path(spark, "full-report")
    r = checkpointed_readings(spark, base_dir)
    gs = summary.group_stats(r, DIMENSIONS)
    sections = {
        "readings": r,
        "describe_shape": summary.describe_shape(r),
        "correlation_matrix": correlation.correlation_matrix(r),
        "group_stats_region": gs.where(F.col("dimension") == "region").drop("dimension")
                                .withColumnRenamed("level", "region"),
        "group_stats_saison": gs.where(F.col("dimension") == "saison").drop("dimension")
                                .withColumnRenamed("level", "saison"),
        "test_results": test_results(r),
    }
    counts = []
    for name, df in sections.items():
        path = os.path.join(target, name)
        df.write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "section string, rows bigint")


def _long(df: DataFrame, section: str, item: Column, variable: Column, stats: Mapping[str, int]) -> DataFrame:
    entries = [F.struct(F.lit(s).alias("statistic"), round_half_even(F.col(s).cast("double"), d).alias("value"))
               for s, d in stats.items()]
    return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                     variable.cast("string").alias("variable"), F.inline(F.array(*entries)))


def summary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shape, descriptive statistics, correlations and group means as one long, rounded table."""
    r = checkpointed_readings(spark, base_dir)
    null = F.lit(None).cast("string")
    shape = r.agg(F.count("*").alias("rows")).select(
        F.lit("shape").alias("section"), null.alias("item"), null.alias("variable"),
        F.inline(F.array(F.struct(F.lit("rows").alias("statistic"), F.col("rows").cast("double").alias("value")),
                         F.struct(F.lit("columns").alias("statistic"),
                                  F.lit(float(len(READING_COLUMNS))).alias("value")))))
    desc = _long(summary.describe(r), "describe", null, F.col("variable"),
                 {s: 2 for s in ["count", "mean", "std", "min", "q25", "median", "q75", "max"]})
    corr = _long(correlation.correlation_matrix(r), "correlation", F.col("var1"), F.col("var2"), {"r": 3})
    means = summary.group_stats(r, DIMENSIONS).select(
        F.concat_ws("=", "dimension", "level").alias("item"), "variable", "mean")
    gm = _long(means, "group_means", F.col("item"), F.col("variable"), {"mean": 2})
    return shape.unionByName(desc).unionByName(corr).unionByName(gm)


def filtered_readings_json(spark: SparkSession, base_dir: str, region: str | None = "Nord",
                           saison: str | None = "saison_sèche", limit: int = 100) -> DataFrame:
    """The ``limit`` matching readings with the smallest obs_id as JSON, with the match count.

    Filters compare canonical labels; an absent filter is skipped.  The label
    filter is applied to raw rows before deduplication (copies are identical,
    so this gives the same readings), which shrinks the shuffle.  The first
    rows come from a top-k per partition merged on the driver, never a sort
    of all matches.
    """
    raw = read_observations(spark, base_dir)
    cond = F.lit(True)
    if region is not None:
        cond = cond & (canonical_region("region") == region)
    if saison is not None:
        cond = cond & (canonical_season("saison") == saison)
    matches = clean_observations(raw.where(cond))
    n = matches.agg(F.count("*").alias("n_match"))
    doc = F.to_json(F.struct(*[F.col(c) for c in READING_COLUMNS]), {"ignoreNullFields": "false"})
    first = matches.orderBy("obs_id").limit(limit).select("obs_id", doc.alias("json"))
    return first.crossJoin(F.broadcast(n))


# Charts a dashboard session can show, and the table plus finding behind each.
CHARTS = [
    "histogram", "boxplot_by_region", "violin_by_season", "scatter_temperature_humidity",
    "correlation_heatmap", "bar_by_region", "pie_by_season", "stacked_region_season",
    "mean_heatmap_region_season", "rain_wind_bubble",
]


def _chart(r: DataFrame, chart: str, variable: str) -> tuple[DataFrame, DataFrame]:
    if chart == "histogram":
        return distribution.histogram(r, [variable]), findings.distribution_finding(r, [variable])
    if chart == "boxplot_by_region":
        return (distribution.box_stats(r, variable, "region"),
                findings.group_spread_finding(r, variable, "region"))
    if chart == "violin_by_season":
        return (distribution.group_density(r, variable, "saison"),
                findings.two_group_finding(r, variable, "saison", "saison_des_pluies", "saison_sèche"))
    if chart == "scatter_temperature_humidity":
        return (distribution.trendline(r, "humidite", "temperature_moyenne"),
                findings.relationship_finding(r, "temperature_moyenne", "humidite", "saison",
                                              "saison_des_pluies", "saison_sèche"))
    if chart == "correlation_heatmap":
        return (correlation.correlation_matrix(r),
                findings.correlation_finding(r, ["temperature_moyenne", "humidite", "precipitations",
                                                 "vitesse_vent"], ("temperature_moyenne", "humidite")))
    if chart == "bar_by_region":
        return (summary.scaled_group_means(r, "region"),
                findings.group_leader_finding(r, "region", MEASURES, "temperature_moyenne"))
    if chart == "pie_by_season":
        return summary.value_counts(r, ["saison"]), findings.balance_finding(r, ["saison"])
    if chart == "stacked_region_season":
        return summary.crosstab_long(r, "region", "saison"), findings.crosstab_finding(r, "region", "saison")
    if chart == "mean_heatmap_region_season":
        grid = findings.grid_finding(r, "region", "saison", variable)
        message = F.format_string("In %s, %s is highest (%.2f) and %s lowest (%.2f).", F.col("saison"),
                                  F.col("top_region"), F.col("top_value"), F.col("bottom_region"),
                                  F.col("bottom_value"))
        return summary.pivot_mean_long(r, "region", "saison", variable), grid.select("*", message.alias("message"))
    if chart == "rain_wind_bubble":
        return (distribution.bubble_points(r, "precipitations", "vitesse_vent", "humidite", "region", "saison"),
                findings.joint_extreme_finding(r, "precipitations", "vitesse_vent"))
    raise ValueError(f"unknown chart {chart!r}; choose one of {', '.join(CHARTS)}")


def dashboard_run(spark: SparkSession, base_dir: str, region: str | None = None, saison: str | None = None,
                  chart: str = "boxplot_by_region", variable: str = "temperature_moyenne") -> DataFrame:
    """One dashboard session for a set of widget choices, as a panel table.

    Rows (panel, item, value, detail): validation flags of the raw feed, the
    profile (rows, columns, per-measure mean), the number of readings the
    region and season widgets select, the size of the chosen chart's table and
    the chart's finding.  As in the dashboard, the filters narrow only the
    preview count; analyses use all readings.
    """
    raw = read_observations(spark, base_dir)
    r = checkpointed_readings(spark, base_dir)
    checks = quality.validate(raw, READING_COLUMNS, MEASURES).select(
        F.lit("validate").alias("panel"), F.concat_ws(":", "check", "column").alias("item"),
        F.col("n").cast("double").alias("value"),
        F.when(F.col("passed").isNull(), F.lit("info")).when(F.col("passed"), F.lit("ok"))
         .otherwise(F.lit("alert")).alias("detail"))
    profile = summary.describe(r).select(
        F.lit("profile").alias("panel"), F.concat(F.lit("mean:"), F.col("variable")).alias("item"),
        F.col("mean").alias("value"), F.format_string("n=%d", F.col("count")).alias("detail"))
    cond = F.lit(True)
    if region is not None:
        cond = cond & (F.col("region") == region)
    if saison is not None:
        cond = cond & (F.col("saison") == saison)
    selected = r.agg(F.count("*").cast("double").alias("n_all"), F.count_if(cond).cast("double").alias("n_sel"))
    filt = selected.select(F.lit("filter").alias("panel"), F.lit("selected_readings").alias("item"),
                           F.col("n_sel").alias("value"),
                           F.format_string("region=%s saison=%s of %.0f readings", F.lit(str(region or "all")),
                                           F.lit(str(saison or "all")), F.col("n_all")).alias("detail"))
    table, finding = _chart(r, chart, variable)
    chart_rows = table.agg(F.count("*").cast("double").alias("n")).select(
        F.lit("chart").alias("panel"), F.lit(chart).alias("item"), F.col("n").alias("value"),
        F.lit("rows in the chart table").alias("detail"))
    explain = finding.select(F.lit("explain").alias("panel"), F.lit(chart).alias("item"),
                             F.lit(None).cast("double").alias("value"), F.col("message").alias("detail"))
    return checks.unionByName(profile).unionByName(filt).unionByName(chart_rows).unionByName(explain)
