"""Row operators and file round trips (CSV with a header, JSON with explicit nulls)."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from pluvio.operators import rows
from pluvio.schema import READING_COLUMNS
from pluvio.sources import files
from pluvio.sources.observations import readings


def test_csv_round_trip_keeps_nulls_and_accents(spark, odd_dir):
    r = readings(spark, odd_dir).select(*READING_COLUMNS)
    out = os.path.join(tempfile.mkdtemp(prefix="pluvio-csv-"), "readings")
    files.write_csv(r, out)
    back = files.read_csv(spark, out)
    assert_same_rows(back.toPandas(), r.toPandas())
    assert back.where(F.col("saison") == "saison_sèche").count() == r.where(F.col("saison") == "saison_sèche").count()


def test_csv_missing_or_empty_input_raises(spark):
    folder = tempfile.mkdtemp(prefix="pluvio-csv-")
    with pytest.raises(Exception):
        files.read_csv(spark, os.path.join(folder, "absent.csv"))
    empty = os.path.join(folder, "empty.csv")
    with open(empty, "w", encoding="utf-8") as fh:
        fh.write(",".join(READING_COLUMNS) + "\n")
    with pytest.raises(files.EmptyInput):
        files.read_csv(spark, empty)


def test_json_records_round_trip(spark, odd_dir):
    r = readings(spark, odd_dir).select("obs_id", *READING_COLUMNS)
    out = os.path.join(tempfile.mkdtemp(prefix="pluvio-json-"), "readings")
    files.write_json(r, out)
    back = spark.read.schema(r.schema).json(out)
    assert_same_rows(back.toPandas(), r.toPandas(), keys=["obs_id"])
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(os.path.join(out, "part-*")))
    assert '"region":null' in text
    one = files.json_records(r.where(F.col("region").isNull()).limit(1), READING_COLUMNS).first()["json"]
    assert one.index('"humidite"') < one.index('"region"') < one.index('"temperature_moyenne"')


def test_filters_projection_and_first_rows(spark):
    # Made-up readings for the test, with a null label and a NaN measure.
    df = spark.createDataFrame(
        [(3, "Nord", "saison_sèche", 1.0), (1, "Nord", "saison_des_pluies", float("nan")),
         (2, "Sud", "saison_sèche", 4.0), (4, None, "saison_sèche", 5.0), (5, "Nord", "saison_sèche", None)],
        "obs_id long, region string, saison string, t double")
    assert rows.filter_equals(df, "region", "nord").count() == 0
    assert rows.filter_optional(df, {"region": "Nord", "saison": "all"}).count() == 3
    assert rows.filter_optional(df, {"region": "Nord", "saison": "saison_sèche"}).count() == 2
    assert rows.filter_optional(df, {"region": None}).count() == 5
    assert [r["obs_id"] for r in rows.first_rows(df, ["obs_id"], 3).collect()] == [1, 2, 3]
    assert rows.first_rows(df, ["obs_id"], 500).count() == 5
    assert sorted(r["t"] for r in rows.select_present(df, "t").collect()) == [1.0, 4.0, 5.0]


def test_wide_crosstab_and_pivot(spark):
    df = spark.createDataFrame([("a", "u", 1.0), ("a", "u", 3.0), ("b", "v", 2.0), (None, "v", 9.0)],
                               "r string, s string, x double")
    ct = {row["r"]: row.asDict() for row in rows.crosstab_wide(df, "r", "s").collect()}
    assert ct == {"a": {"r": "a", "u": 2, "v": 0}, "b": {"r": "b", "u": 0, "v": 1}}
    pm = {row["r"]: row.asDict() for row in rows.pivot_mean(df, "r", "s", "x").collect()}
    assert pm["a"]["u"] == 2.0 and pm["a"]["v"] is None and pm["b"]["v"] == 2.0
