"""Heat waves, anomalies, drift, rank tests, requested tests, upload profiles and the backtest against plain versions."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pluvio.functions.distributions import chi2_upper, t_two_sided
from pluvio.operators import climate, comparisons, inference, models, stations
from pluvio.operators.requests import TestRequest, run_requests
from pluvio.plans import analysis, ingest
from pluvio.schema import DIMENSIONS, MEASURES, MODEL_FEATURES
from pluvio.sources import csv_upload
from pluvio.sources.observations import CSV_LINES_SCHEMA, read_table, readings


def test_heat_waves_cross_years_and_break_at_gaps(spark):
    hot = [dt.date(2023, 12, 30) + dt.timedelta(i) for i in (0, 1, 2, 3, 5, 6, 7, 20, 21)]  # a date is missing after the fourth
    days = [(d, 40.0 + i) for i, d in enumerate(hot)] + [(dt.date(2023, 1, 1) + dt.timedelta(i), float(i % 20)) for i in range(100)]
    rows = [("x", dt.datetime.combine(d, dt.time(h)), t + off) for d, t in days for h, off in ((1, -1.0), (23, 1.0))]
    df = spark.createDataFrame([*rows, ("x", dt.datetime(2024, 1, 3, 5), None), (None, dt.datetime(2024, 1, 3, 5), 99.0)], "region string, observed_at timestamp_ntz, t double")
    found = sorted(climate.heat_waves(df, "region", "t").collect(), key=lambda r: r["first_day"])
    assert [(r["first_day"], r["last_day"], r["days"], r["temp_mean"], r["temp_max"]) for r in found] == [
        (dt.date(2023, 12, 30), dt.date(2024, 1, 2), 4, 41.5, 43.0), (dt.date(2024, 1, 4), dt.date(2024, 1, 6), 3, 45.0, 46.0)]
    assert found[0]["threshold"] == pytest.approx(np.quantile([t for _, t in days], 0.9))


def test_unusual_seasons_are_written(spark, sf0001, tmp_path):
    counts = analysis.seasonal_label_consistency(spark, sf0001, str(tmp_path / "rows"))
    written = spark.read.parquet(str(tmp_path / "rows"))
    assert written.count() == counts.agg(F.sum("n_disagree")).first()[0] > 0
    assert written.where("saison = usual_saison").count() == 0
    assert counts.where("2 * n_disagree > n").count() == 0


def test_station_drift(spark):
    day = lambda i: dt.datetime(2020, 1, 1) + dt.timedelta(days=i)
    noisy = [10 + i / 365.25 + math.sin(i) for i in range(0, 900, 30)]
    rows = [(1, day(i * 30), t) for i, t in enumerate(noisy)] + [(2, day(i), 5.0) for i in range(4)] + [(3, day(0), float(i)) for i in range(5)]
    rows += [(4, day(i), float(i)) for i in range(2)] + [(5, day(1), None), (None, day(1), 1.0)] + [(6, day(i), 2.0 * i) for i in range(5)]
    found = {r["station_id"]: tuple(r)[1:] for r in stations.station_drift(
        spark.createDataFrame(rows, "station_id long, observed_at timestamp_ntz, temperature_moyenne double")).collect()}
    assert found[2] == (4, 0.0, None, None, None)
    assert [found[i] for i in (3, 4, 5)] == [(5, *[None] * 4), (2, *[None] * 4), (0, *[None] * 4)]
    assert found[6][:2] == (5, pytest.approx(730.5)) and found[6][3] < 1e-6 and found[6][4]
    x = np.arange(len(noisy)) * 30 / 365.25
    r = np.corrcoef(x, noisy)[0, 1]
    p = t_two_sided(r * math.sqrt((len(x) - 2) / (1 - r * r)), len(x) - 2)
    assert found[1] == (len(x), pytest.approx(np.polyfit(x, noisy, 1)[0]), pytest.approx(r), pytest.approx(p, abs=1e-6), p < 0.05)
    assert len(found) == 6


def kruskal(frame: pd.DataFrame):
    """(k, n, h, effect) from ranks of the whole table."""
    rank, n = frame.x.rank(), len(frame)
    groups = rank.groupby(frame.level)
    between = (groups.size() * (groups.mean() - (n + 1) / 2) ** 2).sum()
    effect = between / ((rank - (n + 1) / 2) ** 2).sum()
    return groups.ngroups, n, (n - 1) * effect, effect


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_rank_tests(spark, request, folder):
    values = comparisons.long_values(readings(spark, request.getfixturevalue(folder)), MEASURES, DIMENSIONS)
    found = {(r["variable"], r["grouping"]): r for r in comparisons.rank_tests(values, MEASURES, DIMENSIONS).collect()}
    assert len(found) == 8
    for key, frame in values.toPandas().groupby(["variable", "grouping"]):
        k, n, h, effect = kruskal(frame)
        row = found[key]
        assert (row["k"], row["n"]) == (k, n)
        assert (row["h"], row["effect"], row["p_value"]) == pytest.approx((h, effect, chi2_upper(h, k - 1)), abs=1e-9)


def test_rank_tests_without_a_result(spark):
    rows = [("flat", "g", "ab"[i % 2], 1.0) for i in range(6)] + [("one", "g", "a", float(i)) for i in range(4)]
    found = {r["variable"]: tuple(r)[2:] for r in comparisons.rank_tests(
        spark.createDataFrame(rows, "variable string, grouping string, level string, x double"), ["flat", "one", "none"], ["g"]).collect()}
    assert found == {"flat": (2, 6, *[None] * 4), "one": (1, 4, *[None] * 4), "none": (0, 0, *[None] * 4)}


def test_requested_tests(spark, sf0001):
    r = readings(spark, sf0001).cache()
    asked = [TestRequest("anova", "humidite", "region"), TestRequest("t_test", "vitesse_vent", "region", ("Sud", "Nord")), TestRequest("shapiro_wilk", "humidite"),
             TestRequest("t_test", "humidite", "saison"), TestRequest("median", "humidite"), TestRequest("levene", "obs_id", "region"),
             TestRequest("anova", "humidite", "note"), TestRequest("shapiro_wilk", "humidite", "region"), TestRequest("levene", "humidite", "saison")]
    found = {x["request"]: x for x in run_requests(r, asked, MEASURES, analysis.LEVELS).collect()}
    assert [i for i in found if found[i]["error"] is None] == [1, 2, 3, 9]
    assert all(found[i]["statistic"] is None and found[i]["verdict"] is None for i in range(4, 9))
    singles = {1: (inference.anova(r, "humidite", "region"), "f"), 2: (inference.t_test(r, "vitesse_vent", "region", "Sud", "Nord"), "t"),
               3: (inference.shapiro_wilk(r, ["humidite"]), "w"), 9: (inference.levene(r, "humidite", "saison"), "f")}
    for i, (single, statistic) in singles.items():
        row = single.first()
        assert (found[i]["statistic"], found[i]["p_value"]) == pytest.approx((row[statistic], row["p_value"]))
    # a test that the data leave undefined is no error
    nothing = run_requests(r.where("false"), asked[:3], MEASURES, analysis.LEVELS)
    assert nothing.where("error is null and statistic is null").count() == 3


def test_upload_profiles(spark, sf0001):
    lines = read_table(spark, sf0001, "csv_lines")
    # made-up files: one with a bad header, one without any good line
    more = spark.createDataFrame([(-1, "bad.csv", 1, "x,y", dt.datetime(2024, 1, 1)), (-2, "bad.csv", 2, "1,2", dt.datetime(2024, 1, 1)),
                                  (-3, "empty.csv", 1, "humidite,precipitations,vitesse_vent,region,saison,temperature_moyenne", dt.datetime(2024, 1, 1))], CSV_LINES_SCHEMA)
    parsed = csv_upload.parse_lines(lines.unionByName(more)).cache()
    found = {(r["file_name"], r["column"]): r for r in csv_upload.file_profile(parsed).collect()}
    good = csv_upload.good_rows(parsed).toPandas()
    assert len(found) == 6 * (lines.select("file_name").distinct().count() + 2)
    assert tuple(found["bad.csv", "humidite"])[2:] == tuple(found["empty.csv", "humidite"])[2:] == (0, 0, *[None] * 6, 0)
    for (name, column), row in found.items():
        cells = good[good.file_name == name][column]
        assert (row["rows"], row["missing"]) == (len(cells), cells.isna().sum())
        if column not in MEASURES:
            assert tuple(row)[4:] == (None,) * 7
        elif len(cells):
            x = cells.dropna().astype(float)
            q1, q2, q3 = x.quantile([0.25, 0.5, 0.75])
            out = ((x < q1 - 1.5 * (q3 - q1)) | (x > q3 + 1.5 * (q3 - q1))).sum()
            assert tuple(row)[4:] == pytest.approx((x.mean(), x.min(), q1, q2, q3, x.max(), out))
    assert ingest.validate_uploads(spark, sf0001).count() == len(found) - 12


def test_backtest(spark, sf0001):
    r = readings(spark, sf0001).withColumn("year", F.year("observed_at"))
    rows = models.training_rows(r, features=MODEL_FEATURES, key="year", codes=models.label_codes(r)).cache()
    table = rows.toPandas()
    found = {x["year"]: x for x in models.backtest(rows, MODEL_FEATURES, "year").collect()}
    assert sorted(found) == sorted(table.year.unique())[1:]
    for year, row in found.items():
        past, now = table[table.year < year], table[table.year == year]
        design = lambda t: np.column_stack([np.ones(len(t)), t[MODEL_FEATURES]])
        off = design(now) @ np.linalg.lstsq(design(past), past.label, rcond=None)[0] - now.label
        expected = off.mean(), off.abs().mean(), math.sqrt((off ** 2).mean()), 1 - (off ** 2).sum() / ((now.label - now.label.mean()) ** 2).sum()
        assert (row["n_train"], row["n_test"]) == (len(past), len(now))
        assert (row["bias"], row["mae"], row["rmse"], row["r2"]) == pytest.approx(expected, rel=1e-7, abs=1e-9)


def test_backtest_needs_a_unique_model(spark):
    rows = spark.createDataFrame([(y, float(i), 2.0 * i if y < 2 else float(i * i), float(i % 3)) for y in range(4) for i in range(5)], "year int, a double, b double, label double")
    found = {x["year"]: x["rmse"] for x in models.backtest(rows, ["a", "b"], "year").collect()}
    assert found[1] is None and found[2] is None and found[3] is not None
    assert models.backtest(rows.where("year = 0"), ["a", "b"], "year").count() == 0
