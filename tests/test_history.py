"""Versions of readings, refreshed days and the effect of corrections, against plain-Python versions of the rules."""

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from pluvio.operators.stations import period_means
from pluvio.plans import ingest
from pluvio.schema import MEASURES, READING_COLUMNS
from pluvio.sources import corrections as corr
from pluvio.sources import history
from pluvio.sources.observations import CORRECTIONS_SCHEMA, OBSERVATIONS_SCHEMA, clean_observations, read_observations, read_table, readings

T0 = dt.datetime(2024, 1, 1)
HOUR = dt.timedelta(hours=1)


def null(v):
    return None if v is None or v is pd.NaT or (isinstance(v, float) and pd.isna(v)) else v


def replayed(reading, edits):
    """The versions of one reading: its valid corrections applied time by time."""
    start = reading["received_at"]
    deletes = [e["corrected_at"] for e in edits if e["action"] == "delete"]
    end = min(deletes, default=None)
    if end is not None and end <= start:
        return []
    edits = sorted((e for e in edits if e["action"] == "update" and (end is None or e["corrected_at"] < end)), key=lambda e: (e["corrected_at"], e["correction_id"]))
    state = {c: reading[c] for c in READING_COLUMNS}
    for e in edits:
        if e["corrected_at"] <= start:
            state[e["column_name"]] = e["v_" + e["column_name"]]
    found = [[start, dict(state)]]
    for time in sorted({e["corrected_at"] for e in edits if e["corrected_at"] > start}):
        for e in edits:
            if e["corrected_at"] == time:
                state[e["column_name"]] = e["v_" + e["column_name"]]
        if state != found[-1][1]:
            found.append([time, dict(state)])
    ends = [time for time, _ in found[1:]] + [end]
    return [(reading["obs_id"], i, time, until, *values.values()) for i, ((time, values), until) in enumerate(zip(found, ends, strict=True), 1)]


def check_versions(r, corrections):
    normal = corr.normalise(corrections)
    got = history.versions(r, normal)
    valid = {}
    for e in corr.classify(normal, r).where("problem is null").dropDuplicates(["correction_id"]).collect():
        valid.setdefault(e["obs_id"], []).append(e.asDict())
    expected = [row for reading in r.where("obs_id is not null").collect() for row in replayed(reading.asDict(), valid.get(reading["obs_id"], []))]
    found = {(x["obs_id"], x["version"]): tuple(x[c] for c in ["obs_id", "version", "valid_from", "valid_to", *READING_COLUMNS])
             for x in got.where("obs_id is not null").collect()}
    assert found == {row[:2]: row for row in expected}
    return got, normal


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_versions_match_a_replay(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    r = readings(spark, base)
    got, normal = check_versions(r, read_table(spark, base, "corrections"))
    now = corr.merge(r, normal)[0].select("obs_id", *READING_COLUMNS)
    current = got.where("valid_to is null").select("obs_id", *READING_COLUMNS)
    assert now.exceptAll(current).count() == 0 and current.exceptAll(now).count() == 0


# Made-up readings and corrections for the tests below.
@pytest.fixture(scope="module")
def made_up(spark):
    raw = spark.createDataFrame([(i, 7, T0, T0 + 2 * HOUR, 50, 0, 10, "Nord", "saison_sèche", 20.0, None) for i in range(1, 8)], OBSERVATIONS_SCHEMA)
    edits = [(1, 1, "update", "humidite", "60"), (1, 2, "update", "humidite", "61"), (1, 5, "update", "region", "Sud"),  # two before arrival
             (2, 3, "update", "humidite", "70"), (2, 3, "update", "humidite", "71"), (2, 4, "update", "humidite", "71"),  # ties, then no change
             (3, 3, "update", "humidite", None), (3, 4, "delete", None, None), (3, 5, "update", "humidite", "1"), (3, 6, "delete", None, None),
             (4, 1, "delete", None, None), (5, 2, "delete", None, None),  # gone before or on arrival
             (6, 3, "update", "humidite", "80"), (6, 4, "update", "humidite", "50"), (6, 3, "delete", None, None), (99, 3, "delete", None, None)]
    corrections = spark.createDataFrame([(i, obs, T0 + h * HOUR, *edit, None) for i, (obs, h, *edit) in enumerate(edits, 1)], CORRECTIONS_SCHEMA)
    return raw, corrections


def test_versions_of_hard_cases(made_up):
    raw, corrections = made_up
    got, _ = check_versions(clean_observations(raw), corrections)
    assert {r["obs_id"]: r["n"] for r in got.groupBy("obs_id").agg(F.count("*").alias("n")).collect()} == {1: 2, 2: 2, 3: 2, 6: 1, 7: 1}
    assert got.where("obs_id = 6").first()["valid_to"] == T0 + 3 * HOUR


def daily(raw, corrections):
    return period_means(corr.merge(clean_observations(raw), corr.normalise(corrections))[0], "region", "day")


def same(a, b):
    return a is not None and b is not None and all(x == y or None not in (x, y) and math.isclose(x, y) for x, y in zip(a, b, strict=True))


@pytest.mark.parametrize("last_run", [dt.datetime(2024, 12, 1), dt.datetime(2000, 1, 1)])
def test_refreshed_table_equals_a_new_one(spark, sf0001, tmp_path, last_run):
    raw, corrections = read_observations(spark, sf0001), read_table(spark, sf0001, "corrections")
    table = str(tmp_path / "days")
    changed = ingest.refresh_region_days(spark, sf0001, last_run, table).toPandas()
    columns = ["region", "day", "n", *MEASURES]
    now = daily(raw, corrections).select(columns).toPandas()
    assert_same_rows(spark.read.parquet(table).where("region is not null").select(columns).toPandas(), now, keys=["region", "day"])
    before = daily(raw.where(F.col("received_at") < last_run), corrections.where(F.col("corrected_at") < last_run)).toPandas()
    old = {(r.region, r.day): tuple(map(null, r[3:])) for r in before[["region", "day", "n", *MEASURES]].itertuples()}
    new = {(r.region, r.day): tuple(map(null, r[3:])) for r in now.itertuples()}
    listed = {(r.region, r.day): (r.n_before, r.n) for r in changed.itertuples()}
    assert all(listed[key] == (old.get(key, (0,))[0], new.get(key, (0,))[0]) for key in listed)
    moved = {key for key in old.keys() | new.keys() if not same(old.get(key), new.get(key))}
    assert moved <= listed.keys()
    # a second run finds the table up to date
    files = sorted(p.name for p in (tmp_path / "days").rglob("*.parquet"))
    ingest.refresh_region_days(spark, sf0001, last_run, table)
    assert sorted(p.name for p in (tmp_path / "days").rglob("*.parquet")) == files


def test_days_change_only_with_their_readings(spark, made_up):
    raw, corrections = made_up
    normal = corr.normalise(corrections)
    at = lambda hours: F.lit(str(T0 + hours * HOUR)).cast("timestamp_ntz")
    assert history.changed_days(raw, normal, at(7)).count() == 0
    first = {r["region"]: r for r in history.changed_days(raw, normal, at(0)).collect()}
    assert {region: (r["n_before"], r["n"]) for region, r in first.items()} == {"Nord": (0, 2), "Sud": (0, 1)}
    moved = {r["region"]: (r["n_before"], r["n"]) for r in history.changed_days(raw, normal, at(5)).collect()}
    assert moved == {"Nord": (3, 2), "Sud": (0, 1)}


def test_impact_of_corrections(spark, made_up):
    raw, corrections = made_up
    before = clean_observations(raw)
    after = corr.merge(before, corr.normalise(corrections))[0]
    found = {(r["region"], r["variable"]): tuple(r)[3:] for r in corr.impact(before, after).collect()}
    assert len(found) == 8
    assert found["Nord", "humidite"] == (7, 2, 50.0, 60.5) and found["Sud", "humidite"] == (0, 1, None, 61.0)
    same = corr.impact(before, before)
    assert same.where("n_before != n_after or mean_before != mean_after").count() == 0
