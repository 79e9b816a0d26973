"""Vector searches against brute force."""

import math
import random

import numpy as np

from pluvio.llm.multi_index import cells_by_distance, nearest
from pluvio.llm.top_k import top_k

NAN, INFINITE = float("nan"), float("inf")


def vectors(spark, rows: int = 600, size: int = 6):
    """Made-up vectors: clusters, a third of all rows equal, and unusable ones."""
    draw = random.Random(8)
    made = [(i, [1.0, -0.5] + [0.25] * (size - 2) if i % 3 == 0 else [round(draw.gauss(i % 5, 1), 2) for _ in range(size)]) for i in range(rows)]
    odd = [(None, [1.0] * size), (rows, None), (rows + 1, [1.0, None] + [0.0] * (size - 2)), (rows + 2, [NAN] * size),
           (rows + 3, [INFINITE] + [0.0] * (size - 1)), (rows + 4, [])]
    return spark.createDataFrame([(i, v, "x") for i, v in made + odd], "vec_id long, embedding array<double>, score string"), made


def test_top_k_matches_brute_force(spark):
    table, rows = vectors(spark)
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    for k, buckets in ((5, 512), (7, 3), (1000, 512)):
        expected = []
        for query in range(0, len(rows), 40):
            scores = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=True)), i) for i, v in whole.items() if i != query)
            expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
        found = top_k(table, table.where("vec_id % 40 = 0"), k=k, buckets=buckets)
        assert sorted(tuple(row) for row in found.collect()) == expected


def test_top_k_of_nothing(spark):
    table, _ = vectors(spark, 30)
    assert top_k(table.limit(0), table.limit(0)).count() == 0
    assert top_k(table, table.where("vec_id is null")).count() == 0


def test_cells_come_in_order_and_once():
    first, second = np.random.default_rng(1).random((2, 9))
    cells = list(cells_by_distance(first, second))
    sums = [first[i] + second[j] for i, j in cells]
    assert sums == sorted(sums)
    assert len(set(cells)) == 81


def test_nearest_is_exact_when_all_cells_are_visited(spark):
    table, rows = vectors(spark)
    expected = []
    for query in range(0, len(rows), 40):
        distances = sorted((math.dist(rows[query][1], v), i) for i, v in rows if i != query)
        expected += [(query, rank, i, round(d, 9)) for rank, (d, i) in enumerate(distances[:10], 1)]
    found = nearest(table, table.where("vec_id % 40 = 0"), share=1.0, centroids=4)
    assert sorted((*tuple(row)[:3], round(row["score"], 9)) for row in found.collect()) == expected


def test_nearest_finds_most_with_half_of_the_cells(spark):
    table, rows = vectors(spark, 3000)
    found = nearest(table, table.where("vec_id % 100 = 0"), share=0.5, centroids=8).collect()
    hits = 0
    for query in range(0, len(rows), 100):
        best = {i for _, i in sorted((math.dist(rows[query][1], v), i) for i, v in rows if i != query)[:10]}
        hits += len(best & {row["vec_id"] for row in found if row["query_id"] == query})
    assert hits >= 0.9 * 10 * len(range(0, len(rows), 100))


def test_nearest_of_few_or_none(spark):
    table = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0])], "vec_id long, embedding array<double>")
    assert [tuple(row) for row in nearest(table, table).orderBy("query_id").collect()] == [(2, 1, 3, 0.0), (3, 1, 2, 0.0)]
    assert nearest(table.limit(0), table.limit(0)).count() == 0
