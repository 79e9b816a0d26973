"""Inputs that once could stop or mislead a job; all rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from pluvio.operators import inference
from pluvio.schema import READING_COLUMNS
from pluvio.sources.csv_upload import parse_lines
from pluvio.sources.observations import OBSERVATIONS_SCHEMA
from pluvio.streaming.readings import StreamPaths, run_to_end, start_ingest


def test_no_csv_line_stops_the_load(spark):
    header = ",".join(READING_COLUMNS)
    good = {"humidite": "50", "precipitations": "1", "vitesse_vent": "2", "region": "Nord", "saison": '"a,b"', "temperature_moyenne": "1.5"}
    line = ",".join(good[c] for c in READING_COLUMNS)
    texts = [header, line, line.replace("50", "9" * 20), '"' * 40_000, '"' * 40_001 + ",", line]
    rows = [("f.csv", i, text) for i, text in enumerate(texts, 1)]
    parsed = parse_lines(spark.createDataFrame(rows, "file_name string, line_no long, text string")).orderBy("line_no").collect()
    assert [row["status"] for row in parsed] == ["header", "good", "bad", "bad", "bad", "good"]
    assert parsed[1]["saison"] == "a,b"


def test_regression_of_a_perfect_fit(spark):
    row = inference.simple_regression(spark.range(5).select(F.col("id").alias("x"), (2 * F.col("id")).alias("y")), "x", "y").first()
    assert (row["slope"], row["r"], row["p_value"]) == (2.0, 1.0, 0.0)


def test_normality_of_missing_and_much_repeated_values(spark):
    df = spark.range(250_000).select((F.col("id") % 2).cast("double").alias("x"), F.lit(None).cast("double").alias("y"))
    found = {row["variable"]: row for row in inference.shapiro_wilk(df, ["x", "y"]).collect()}
    assert (found["y"]["n"], found["y"]["w"], found["y"]["p_value"], found["y"]["normal"]) == (0, None, None, None)
    assert found["x"]["n"] == 250_000
    assert 0.6 < found["x"]["w"] < 0.7  # 2 / pi for two equal halves


def test_equal_arrival_times_survive_a_restart(spark, tmp_path):
    at = dt.datetime(2024, 5, 1, 12)
    paths = StreamPaths(*(str(tmp_path / name) for name in ("in", "out", "progress")))
    for obs_id in (1, 2):
        values = {"obs_id": obs_id, "station_id": 1, "observed_at": at, "received_at": at}
        row = tuple(values.get(name) for name in OBSERVATIONS_SCHEMA.names)
        spark.createDataFrame([row], OBSERVATIONS_SCHEMA).write.mode("append").parquet(paths.source)
        run_to_end(start_ingest(spark, paths))
    assert sorted(row["obs_id"] for row in spark.read.parquet(paths.output).collect()) == [1, 2]
