"""Tables kept in place: a second run writes nothing, and a change only touches its own partition."""

import os

from pyspark.sql import functions as F

from pluvio.plans import ingest
from pluvio.sources.corrections import activity, normalise
from pluvio.sources.tables import upsert


def files(folder) -> dict[str, float]:
    return {os.path.join(place, name): os.path.getmtime(os.path.join(place, name)) for place, _, names in os.walk(folder) for name in names
            if name.endswith(".parquet")}


def test_upsert_replaces_changed_partitions_only(spark, tmp_path):
    path = str(tmp_path / "table")

    def write(rows) -> list:
        def build(parts):
            df = spark.createDataFrame(rows, "id long, x double, part string")
            return df if parts is None else df.where(F.col("part").isin(parts))

        return sorted(tuple(r) for r in upsert(spark, build, path, "part", "id").collect())

    rows = [(1, 0.5, "a"), (2, None, "a"), (3, 1.5, "b"), (4, 2.5, "c")]
    assert write(rows) == [(1, 0.5), (2, None), (3, 1.5), (4, 2.5)]
    first = files(path)
    assert write(rows[::-1]) == [(1, 0.5), (2, None), (3, 1.5), (4, 2.5)]
    assert files(path) == first
    assert write([*rows[:2], (3, 9.0, "b"), (5, 1.0, "d")]) == [(1, 0.5), (2, None), (3, 9.0), (5, 1.0)]
    second = files(path)
    assert {f for f in first if "part=a" in f} == {f for f in second if "part=a" in f} == first.keys() & second.keys()
    assert write([*rows[:2], (3, 9.0, "b"), (5, 1.0, "d")]) == [(1, 0.5), (2, None), (3, 9.0), (5, 1.0)]
    assert files(path) == second


def test_merging_corrections_twice_changes_no_file(spark, sf0001, tmp_path):
    first = ingest.merge_corrections(spark, sf0001, str(tmp_path)).count()
    before = files(tmp_path)
    assert before
    assert ingest.merge_corrections(spark, sf0001, str(tmp_path)).count() == first
    assert files(tmp_path) == before


def test_uploads_are_replaced_in_place(spark, sf0001):
    first, second = (ingest.ingest_csv_lines(spark, sf0001) for _ in range(2))
    assert first.inputFiles()[0].rsplit("/", 1)[0] == second.inputFiles()[0].rsplit("/", 1)[0]
    assert second.count() > 0


def test_correction_activity_counts_each_correction_once(spark):
    readings = spark.createDataFrame([(1,), (2,)], "obs_id long")
    rows = [(1, "update", "humidite", "50"), (1, " UPDATE ", "humidite", "500"), (1, "update", "colour", "5"), (1, "update", None, "5"), (9, "update", "region", "Nord"),
            (2, "Delete", None, None), (9, "delete", None, None), (2, "renew", None, None), (2, "update", "region", None)]
    corrections = spark.createDataFrame([(i, *row, "2024-05-06 10:00:00") for i, row in enumerate(rows)],
                                        "correction_id long, obs_id long, action string, column_name string, new_value string, at string")
    corrections = corrections.withColumn("corrected_at", F.col("at").cast("timestamp_ntz")).withColumn("reason", F.lit(None).cast("string"))
    (day,) = activity(readings, normalise(corrections)).collect()
    assert tuple(day)[1:] == (2, 4, 1, 1, 1)
