"""Outages, estimates from near stations and drift against plain versions, on small made-up rows."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pluvio.operators.drift import input_drift, largest_gap, value_counts_of
from pluvio.operators.gaps import fill_from_near, station_outages, stations_within

START = datetime(2020, 1, 1, 5)


def test_outages_match_successive_readings(spark):
    draw, rows = random.Random(2), []
    for station in (None, 1, 2, 3, 4):
        at = START
        for _ in range(60):
            at += timedelta(days=draw.choice([0, 0.3, 5, 29.9, 30, 30.00001, 31, 59.99, 60, 200]))
            rows += [(station, at)] * draw.randint(1, 2)
    rows += [(5, START), (6, max(at for _, at in rows))]
    end, expected = max(at for _, at in rows), set()
    for station in range(1, 7):
        seen = sorted({at for s, at in rows if s == station})
        for last, back in zip(seen, [*seen[1:], None], strict=True):
            span = (back or end) - last
            if span > timedelta(days=30):
                expected.add((station, last, back, span.days))
    found = station_outages(spark.createDataFrame(rows, "station_id long, observed_at timestamp_ntz"))
    assert {tuple(row) for row in found.collect()} == expected


def km_between(a, b) -> float:
    (lat1, lon1), (lat2, lon2) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def some_places(draw: random.Random) -> dict[int, tuple[float, float]]:
    """Stations around a town, a pole, the date line and the equator."""
    centers = [(48, 2), (89.5, 10), (-17, 179.9), (0, 0)]
    return {i: (min(90.0, lat + draw.uniform(-2, 2)), (lon + draw.uniform(-3, 3) * (60 if lat > 80 else 1) + 180) % 360 - 180)
            for i, (lat, lon) in enumerate(centers * 25)}


def test_near_stations_match_brute_force(spark):
    places = some_places(random.Random(7))
    rows = [(i, *place) for i, place in places.items()] + [(0, *places[0]), (500, None, 1.0)]
    found = {(r[0], r[1]) for r in stations_within(spark.createDataFrame(rows, "station_id long, latitude double, longitude double"), 200).collect()}
    assert found == {(a, b) for a in places for b in places if km_between(places[a], places[b]) <= 200}
    assert any(places[a][1] * places[b][1] < -30_000 for a, b in found)


def test_estimates_match_brute_force(spark):
    draw = random.Random(3)
    places = some_places(draw)
    rows = [(i, draw.choice([*places, None, 999]), START + timedelta(hours=draw.randint(0, 60)), draw.choice([None, draw.uniform(-5, 35)]))
            for i in range(1500)]
    readings = spark.createDataFrame(rows, "obs_id long, station_id long, observed_at timestamp_ntz, temperature double")
    stations = spark.createDataFrame([(i, *place) for i, place in places.items()], "station_id long, latitude double, longitude double")
    found = {row["obs_id"]: row for row in fill_from_near(readings, stations, "temperature").collect()}
    assert len(found) == len(rows)
    for id_, station, at, value in rows:
        if value is not None:
            assert (found[id_]["temperature"], found[id_]["estimated"], found[id_]["n_sources"]) == (value, False, None)
            continue
        near = [(1 / max(km_between(places[station], places[s]), 1) ** 2, v) for _, s, other, v in rows
                if station in places and s in places and v is not None and other.date() == at.date() and km_between(places[station], places[s]) <= 200]
        assert found[id_]["estimated"] and found[id_]["n_sources"] == len(near)
        expected = sum(w * v for w, v in near) / sum(w for w, _ in near) if near else None
        assert found[id_]["temperature"] == (pytest.approx(expected) if near else None)


def plain_gap(a: list, b: list) -> float | None:
    return max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in a + b) if a and b else None


def test_largest_gap_matches_sorted_comparison(spark):
    draw = random.Random(5)
    values = {"spread": ([draw.randint(0, 10**9) for _ in range(900)], [draw.randint(0, 2 * 10**9) for _ in range(700)]),
              "ties": ([draw.choice([1, 1, 1, 5]) for _ in range(200)], [draw.choice([1, 5, 7]) for _ in range(90)]),
              "apart": ([1, 2, 3], [10, 11]), "empty": ([4, 5], [])}
    schema = ", ".join(f"{name} long" for name in values)
    tables = [spark.createDataFrame([tuple(v if name == own else None for name in values) for own, both in values.items() for v in both[i]], schema)
              for i in (0, 1)]
    found = {row["feature"]: row["drift"] for row in largest_gap(value_counts_of(*tables, list(values))).collect()}
    assert found == {name: None if not b else pytest.approx(plain_gap(a, b)) for name, (a, b) in values.items()}


def test_drift_of_requests(spark):
    readings = spark.createDataFrame([(1, "Nord"), (5, "Sud"), (9, "Sud"), (None, None)], "x long, region string")
    requests = spark.createDataFrame([(0, "nord", "Nord"), (5, "N/A", None), (None, None, None), (9, "Nord", "Nord")],
                                     "x long, region_sent string, region string")
    found = {row["feature"]: tuple(row)[1:] for row in input_drift(readings, requests, ["x"], ["region"]).collect()}
    assert found == {"x": (1, 1, pytest.approx(1 / 3)), "region": (1, 1, pytest.approx(2 / 3))}
    none = input_drift(readings, requests.where(F.lit(False)), ["x"], ["region"]).collect()
    assert [tuple(row)[1:] for row in none] == [(0, 0, None)] * 2
