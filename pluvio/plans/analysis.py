"""Analysis jobs over the cleaned readings of a table folder.

Each job takes a Spark session and the folder holding the Parquet tables,
reads the raw reading feed, cleans it (one row per reading, canonical labels,
invalid measures null) and runs one operator.  Jobs return lazy DataFrames;
only model fitting runs eagerly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.labels import canonical_region, canonical_season
from pluvio.operators import (approx, climate, comparisons, correlation, distribution, drift, findings, gaps, inference, quality,
                              stations, summary)
from pluvio.operators.requests import TestRequest, run_requests
from pluvio.schema import DIMENSIONS, DRY, INTEGER_MEASURES, MEASURES, RAINY, READING_COLUMNS, REGIONS, SEASONS
from pluvio.session import kept, output_path
from pluvio.sources.observations import (clean_expressions, read_observations, read_table, readings)
from pluvio.sources.tables import table_home

TEMP = "temperature_moyenne"
HUM = "humidite"
RAIN = "precipitations"
WIND = "vitesse_vent"


# --------------------------------------------------------------------------- profiling

def dataset_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, and each column's position, name, Spark type and role."""
    return quality.dataset_info(readings(spark, base_dir))


def distinct_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct canonical values of region and season, null counted as a level."""
    return quality.distinct_levels(readings(spark, base_dir), DIMENSIONS)


def missing_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing cells per column of the cleaned readings."""
    return quality.missing_counts(readings(spark, base_dir))


def validate_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check table of the raw feed: columns present, missing cells, numeric types, outliers."""
    return quality.validate(read_observations(spark, base_dir), READING_COLUMNS, MEASURES)


def outlier_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings outside the 1.5 IQR fences per measure."""
    return quality.outlier_counts(readings(spark, base_dir))


def outlier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, fences, outliers and their share of all readings per measure."""
    return quality.outlier_summary(readings(spark, base_dir))


def outlier_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings whose rainfall lies outside its fences, with their labels."""
    return quality.outlier_rows(readings(spark, base_dir), RAIN, ["obs_id", "region", "saison"])


def joint_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with rainfall above its 0.8 quantile and wind below its 0.3 quantile."""
    return quality.joint_extremes(readings(spark, base_dir), RAIN, WIND)


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature of every reading rescaled to 0-100 by its global range."""
    return quality.minmax_scale(readings(spark, base_dir), TEMP)


# --------------------------------------------------------------------------- summaries

def describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each measure."""
    return summary.describe(readings(spark, base_dir))


def describe_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Descriptive statistics plus adjusted skewness and excess kurtosis."""
    return summary.describe_shape(readings(spark, base_dir))


def full_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location, spread, quartiles, shape and CV of each measure."""
    return summary.full_summary(readings(spark, base_dir))


def describe_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Descriptive statistics within each region and season pair."""
    return summary.describe_by_group(readings(spark, base_dir), DIMENSIONS)


def group_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each measure per observed region and season pair."""
    return summary.group_means(readings(spark, base_dir), DIMENSIONS)


def group_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """n, mean, std, min and max of each measure by region and by season."""
    return summary.group_stats(readings(spark, base_dir), DIMENSIONS)


def group_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, std, min and max temperature per region."""
    return summary.group_spread(readings(spark, base_dir), TEMP, "region")


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per level of region and season, and each level's share."""
    return summary.value_counts(readings(spark, base_dir), DIMENSIONS)


def crosstab_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region by season counts over the full grid, empty cells as 0."""
    return summary.crosstab_long(readings(spark, base_dir), "region", "saison")


def crosstab_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each season within each region."""
    return summary.crosstab_shares(readings(spark, base_dir), "region", "saison")


def scaled_group_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region, the mean of each measure scaled to 0-100 by its global range."""
    return summary.scaled_group_means(readings(spark, base_dir), "region")


def extreme_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regions with the highest and lowest mean of each measure."""
    return summary.extreme_groups(readings(spark, base_dir), "region")


def feature_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid scoring inputs: ranges and defaults of measures, levels of labels."""
    return summary.feature_ranges(readings(spark, base_dir), MEASURES, DIMENSIONS)


# --------------------------------------------------------------------------- correlation

def correlation_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r of temperature and humidity."""
    return correlation.correlation_pair(readings(spark, base_dir), TEMP, HUM)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full Pearson matrix of the four measures with pairwise deletion."""
    return correlation.correlation_matrix(readings(spark, base_dir))


def ranked_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of measures ranked by the strength of their correlation."""
    return correlation.ranked_correlations(readings(spark, base_dir))


def correlation_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upper-triangle correlation matrix within each region."""
    return correlation.correlation_by_group(readings(spark, base_dir), "region")


# --------------------------------------------------------------------------- distributions

def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """30-bin histogram of each measure, empty bins included."""
    return distribution.histogram(readings(spark, base_dir))


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of temperature per region."""
    return distribution.box_stats(readings(spark, base_dir), TEMP, "region")


def group_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kernel density of temperature per season on a 100-point grid."""
    return distribution.group_density(readings(spark, base_dir), TEMP, "saison")


def bubble_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature against humidity, coloured by region, faceted by season, sized by rain."""
    return distribution.bubble_points(readings(spark, base_dir), TEMP, HUM, RAIN, "region", "saison")


def pair_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scatter-matrix points for every ordered pair of measures."""
    return distribution.pair_points(readings(spark, base_dir))


def trendline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares temperature fitted at each reading's humidity."""
    return distribution.trendline(readings(spark, base_dir), HUM, TEMP)


# --------------------------------------------------------------------------- tests

def shapiro_wilk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shapiro-Wilk normality test of temperature."""
    return inference.shapiro_wilk(readings(spark, base_dir), [TEMP]).drop("variable")


def normality_all_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shapiro-Wilk test of every measure."""
    return inference.shapiro_wilk(readings(spark, base_dir), MEASURES)


def levene(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brown-Forsythe test of equal temperature variance across regions."""
    return inference.levene(readings(spark, base_dir), TEMP, "region")


def t_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled t-test of temperature between the rainy and the dry season."""
    return inference.t_test(readings(spark, base_dir), TEMP, "saison", RAINY, DRY)


def t_test_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled rainy-versus-dry t-test of temperature within each region."""
    r = readings(spark, base_dir).where(F.col("region").isNotNull())
    return inference.t_test(r, TEMP, "saison", RAINY, DRY, by=["region"])


def anova(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-way ANOVA of temperature across regions."""
    return inference.anova(readings(spark, base_dir), TEMP, "region")


def anova_all_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """ANOVA of every measure across regions and across seasons."""
    return inference.anova_all(readings(spark, base_dir), MEASURES, DIMENSIONS)


LEVELS = {"region": REGIONS, "saison": SEASONS}


def welch_t_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch's t-test of every pair of regions and of the seasons, for each measure."""
    moments = comparisons.level_moments(comparisons.long_values(readings(spark, base_dir), MEASURES, DIMENSIONS))
    return comparisons.welch(comparisons.level_pairs(moments, MEASURES, LEVELS))


def tukey_hsd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pairs of regions differ on each measure, adjusted for the number of regions."""
    moments = comparisons.level_moments(comparisons.long_values(readings(spark, base_dir), MEASURES, ["region"]))
    return comparisons.tukey(moments, MEASURES, {"region": REGIONS}).drop("grouping")


def guided_group_tests(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each measure between regions and between seasons, by the test that its variances call for.

    Writes the pairs of regions that Tukey's test compares, for measures that differ between regions.
    """
    target = out_dir or output_path(spark, "guided-tests")
    values = comparisons.long_values(readings(spark, base_dir), MEASURES, DIMENSIONS)
    moments = kept(comparisons.level_moments(values))
    tests = kept(comparisons.guided(values, moments, MEASURES, LEVELS))
    differ = tests.where((F.col("grouping") == "region") & F.col("significant")).select("variable")
    comparisons.tukey(moments.where("grouping = 'region'"), MEASURES, {"region": REGIONS}).drop("grouping").join(
        F.broadcast(differ), "variable", "left_semi").write.mode("overwrite").parquet(f"{target}/region_pairs")
    return tests


def rank_group_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each measure between regions and between seasons by ranks, whatever its distribution."""
    return comparisons.rank_tests(comparisons.long_values(readings(spark, base_dir), MEASURES, DIMENSIONS), MEASURES, DIMENSIONS)


# What requested_tests runs when it is given nothing else; the last two show how bad choices are reported.
SAMPLE_REQUESTS = (
    TestRequest("shapiro_wilk", HUM),
    TestRequest("levene", WIND, "saison"),
    TestRequest("t_test", RAIN, "region", ("Sud", "Nord")),
    TestRequest("anova", HUM, "saison"),
    TestRequest("levene", "region", "saison"),
    TestRequest("anova", TEMP, "station_id"),
)


def requested_tests(spark: SparkSession, base_dir: str, requests: Sequence[TestRequest] = SAMPLE_REQUESTS) -> DataFrame:
    """The tests that a user asks for, each on a chosen measure and grouping; a bad choice is reported in its row."""
    rows = kept(readings(spark, base_dir).select(*MEASURES, *DIMENSIONS))
    return run_requests(rows, requests, MEASURES, LEVELS)


def input_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model feature, how far the inputs of scoring requests are from the readings."""
    requests = read_table(spark, base_dir, "score_requests").select(
        *[F.col(f"inputs.{c}").alias(c) for c in INTEGER_MEASURES], *[F.col(f"inputs.{c}").alias(f"{c}_sent") for c in DIMENSIONS],
        canonical_region("inputs.region").alias("region"), canonical_season("inputs.saison").alias("saison"))
    return drift.input_drift(readings(spark, base_dir), requests, INTEGER_MEASURES, DIMENSIONS)


def station_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods of more than 30 days in which a station sent nothing.  Copies don't matter, so the feed is read as it is."""
    return gaps.station_outages(read_observations(spark, base_dir))


def chi_square(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square test of independence of region and season."""
    return inference.chi_square(readings(spark, base_dir), "region", "saison")


def simple_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regression of temperature on humidity with fit and significance."""
    return inference.simple_regression(readings(spark, base_dir), HUM, TEMP)


def regression_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regression of temperature on humidity within each region."""
    r = readings(spark, base_dir).where(F.col("region").isNotNull())
    return inference.simple_regression(r, HUM, TEMP, by=["region"]).drop("significant", "direction")


def stack_test_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five hypothesis tests in one table."""
    return test_results(readings(spark, base_dir))


def test_results(r: DataFrame) -> DataFrame:
    """Shapiro-Wilk, Levene, t-test, ANOVA and chi-square of the readings, stacked."""
    null_d = F.lit(None).cast("double")
    sw = inference.shapiro_wilk(r, [TEMP]).select(
        F.lit("shapiro_wilk").alias("test"), F.lit(TEMP).alias("variable"),
        F.lit(None).cast("string").alias("grouping"), F.col("w").alias("statistic"), "p_value",
        null_d.alias("df1"), null_d.alias("df2"), "n", F.col("normal").alias("verdict"))
    lv = inference.levene(r, TEMP, "region").select(
        F.lit("levene").alias("test"), F.lit(TEMP).alias("variable"), F.lit("region").alias("grouping"),
        F.col("f").alias("statistic"), "p_value", (F.col("k") - 1).cast("double").alias("df1"),
        (F.col("n") - F.col("k")).cast("double").alias("df2"), "n", F.col("homogeneous").alias("verdict"))
    tt = inference.t_test(r, TEMP, "saison", RAINY, DRY).select(
        F.lit("t_test").alias("test"), F.lit(TEMP).alias("variable"), F.lit("saison").alias("grouping"),
        F.col("t").alias("statistic"), "p_value", (F.col("n1") + F.col("n2") - 2).cast("double").alias("df1"),
        null_d.alias("df2"), (F.col("n1") + F.col("n2")).alias("n"), F.col("significant").alias("verdict"))
    an = inference.anova(r, TEMP, "region").select(
        F.lit("anova").alias("test"), F.lit(TEMP).alias("variable"), F.lit("region").alias("grouping"),
        F.col("f").alias("statistic"), "p_value", (F.col("k") - 1).cast("double").alias("df1"),
        (F.col("n") - F.col("k")).cast("double").alias("df2"), "n", F.col("significant").alias("verdict"))
    ch = inference.chi_square(r, "region", "saison").select(
        F.lit("chi_square").alias("test"), F.lit("region").alias("variable"),
        F.lit("saison").alias("grouping"), F.col("chi2").alias("statistic"), "p_value",
        F.col("df").cast("double").alias("df1"), null_d.alias("df2"), "n", F.col("independent").alias("verdict"))
    return inference.stack_test_results([sw, lv, tt, an, ch])


# --------------------------------------------------------------------------- findings

def distribution_finding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skew direction and variability class of each measure."""
    return findings.distribution_finding(readings(spark, base_dir))


def group_spread_finding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warmest and coldest region by median temperature, and an unusually variable region."""
    return findings.group_spread_finding(readings(spark, base_dir), TEMP, "region")


def relationship_finding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature-humidity link and the two seasons' means."""
    return findings.relationship_finding(readings(spark, base_dir), TEMP, HUM, "saison", RAINY, DRY)


def correlation_finding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strongest pair of measures and how many pairs are linked."""
    return findings.correlation_finding(readings(spark, base_dir), [TEMP, HUM, RAIN, WIND], (TEMP, HUM))


def group_leader_finding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region with the highest mean of each measure and the coldest region."""
    return findings.group_leader_finding(readings(spark, base_dir), "region", MEASURES, TEMP)


def balance_finding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the levels of region and season are evenly represented."""
    return findings.balance_finding(readings(spark, base_dir), DIMENSIONS)


def crosstab_finding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regions with the most and least uneven season mix."""
    return findings.crosstab_finding(readings(spark, base_dir), "region", "saison")


def joint_extreme_finding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rain-wind relationship and readings with heavy rain and light wind."""
    return findings.joint_extreme_finding(readings(spark, base_dir), RAIN, WIND)


def two_group_finding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature in the rainy against the dry season."""
    return findings.two_group_finding(readings(spark, base_dir), TEMP, "saison", RAINY, DRY)


def grid_finding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warmest and coldest region per season and the largest seasonal difference."""
    return findings.grid_finding(readings(spark, base_dir), "region", "saison", TEMP)


# --------------------------------------------------------------------------- stations and time

def orphan_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of unknown or missing stations, per station id."""
    return stations.orphan_readings(readings(spark, base_dir), read_table(spark, base_dir, "stations"))


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings delivered more than once, with their number of copies."""
    return stations.duplicate_deliveries(read_observations(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late deliveries per region and observation day."""
    return stations.late_arrivals(readings(spark, base_dir))


def station_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station list with reading counts and weather statistics."""
    return stations.station_summary(readings(spark, base_dir), read_table(spark, base_dir, "stations"))


def station_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality score card per station."""
    return stations.station_quality(read_observations(spark, base_dir), clean_expressions())


def station_outlier_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings whose temperature is an outlier for their own station."""
    return stations.station_outlier_rows(readings(spark, base_dir))


def station_monthly_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listed station's monthly mean temperature against its region's climatology."""
    return stations.station_monthly_anomalies(readings(spark, base_dir), read_table(spark, base_dir, "stations"))


def monthly_region_climatology(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each measure per region and calendar month."""
    return stations.period_means(readings(spark, base_dir), "region", "month")


def daily_region_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily mean of each measure per region."""
    return stations.period_means(readings(spark, base_dir), "region", "day")


def station_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend of each station's temperature over time, to find drifting sensors."""
    return stations.station_drift(readings(spark, base_dir))


def region_month_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much warmer and wetter each month was than the region's normal for that calendar month."""
    return climate.month_anomalies(readings(spark, base_dir), "region", {"temp": TEMP, "rain": RAIN})


def heat_waves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three or more days in a row that were hotter than nine in ten days of their region."""
    return climate.heat_waves(readings(spark, base_dir), "region", TEMP)


def seasonal_label_consistency(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The usual season of each region and month, and how many readings say otherwise; writes those readings."""
    target = out_dir or table_home(spark, "unusual-seasons", base_dir)
    r = readings(spark, base_dir)
    usual = kept(climate.usual_labels(r, "region", "saison"))
    climate.unusual_labels(r, usual, "region", "saison").write.mode("overwrite").parquet(target)
    return usual


# --------------------------------------------------------------------------- approximate

def approx_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles and upper percentiles of each measure."""
    return approx.approx_quantiles(readings(spark, base_dir))


def approx_distinct_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct stations per region."""
    return approx.approx_distinct(readings(spark, base_dir), "region", "station_id")


def approx_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of temperature per region from approximate quartiles."""
    return approx.approx_box_stats(readings(spark, base_dir), TEMP, "region")


def approx_outlier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """IQR fences and outliers per measure from approximate quartiles."""
    return approx.approx_outlier_summary(readings(spark, base_dir))
