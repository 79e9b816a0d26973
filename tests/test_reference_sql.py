"""Each job with reference SQL returns the same rows as that SQL run on DuckDB."""

import os

import duckdb
import pytest

from compare import assert_same_rows
from pluvio.plans import analysis, ingest, modelling, reports
from pluvio.plans.sql import available, reference_sql

TABLES = ["observations", "stations", "corrections", "csv_lines", "score_requests", "model_specs"]

KEYS = {
    "clean_observations": ["obs_id"],
    "validate_observations": ["check", "column"],
    "dataset_info": ["position"],
    "distinct_levels": ["dimension", "level"],
    "missing_counts": ["column"],
    "outlier_counts": ["variable"],
    "outlier_summary": ["variable"],
    "outlier_rows": ["obs_id"],
    "joint_extremes": ["obs_id"],
    "minmax_scale": ["obs_id"],
    "describe": ["variable"],
    "describe_shape": ["variable"],
    "full_summary": ["variable"],
    "describe_by_group": ["region", "saison", "variable"],
    "group_means": ["region", "saison"],
    "group_stats": ["dimension", "level", "variable"],
    "group_spread": ["region"],
    "value_counts": ["dimension", "level"],
    "crosstab_long": ["region", "saison"],
    "crosstab_shares": ["region", "saison"],
    "scaled_group_means": ["region", "variable"],
    "extreme_groups": ["variable", "end"],
    "feature_ranges": ["feature"],
    "correlation_pair": [],
    "correlation_matrix": ["var1", "var2"],
    "ranked_correlations": ["rank"],
    "correlation_by_region": ["region", "var1", "var2"],
    "histogram": ["variable", "bin"],
    "box_stats": ["region"],
    "group_density": ["saison", "point"],
    "bubble_points": ["obs_id"],
    "pair_points": ["var_x", "var_y", "obs_id"],
    "trendline": ["obs_id"],
    "orphan_readings": ["station_id"],
    "duplicate_deliveries": ["obs_id"],
    "late_arrivals": ["region", "day"],
    "station_summary": ["station_id"],
    "station_quality": ["station_id"],
    "monthly_region_climatology": ["region", "month"],
    "daily_region_means": ["region", "day"],
    "label_encode": ["feature", "level"],
    "train_test_split": ["obs_id"],
    "correction_conflicts": ["obs_id", "column_name", "corrected_at"],
    "station_monthly_anomalies": ["station_id", "month"],
    "region_month_anomalies": ["region", "month"],
    "heat_waves": ["region", "first_day"],
    "seasonal_label_consistency": ["region", "month"],
    "summary_report": ["section", "item", "variable", "statistic"],
    "full_report": ["section"],
}


def job(name):
    for module in (analysis, modelling, ingest, reports):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def duck(base_dir):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, sf001, name):
    expected = duck(sf001).execute(reference_sql(name)).df()
    got = job(name)(spark, sf001).toPandas()
    assert_same_rows(got, expected, keys=KEYS.get(name))
