"""Approximate nearest neighbours with an inverted multi-index.

The two halves of the vectors have a codebook each, and a pair of their centroids
names a cell.  A query visits cells in order of the summed distances of its halves
to the centroids, taken from a heap, until the visited cells hold a given share of
the rows; their vectors are compared exactly.  The codebooks are fitted on a
bounded sample; every row is indexed.

Rows are stored in blocks in the order of their cells.  A crowded cell spreads over
several blocks and small cells share one, so no task depends on a cell's size.  Of
equal vectors only the smallest ids are kept, as ties go to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.work import saved

BLOCK = 4096


def _distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (rows ** 2).sum(1)[:, None] - 2 * rows @ centroids.T + (centroids ** 2).sum(1)


def _codebook(rows: np.ndarray, size: int, seed: int, rounds: int = 12) -> np.ndarray:
    """k-means centroids."""
    centroids = rows[np.random.default_rng(seed).choice(len(rows), min(size, len(rows)), replace=False)].copy()
    for _ in range(rounds):
        nearest = _distances(rows, centroids).argmin(1)
        for i in np.unique(nearest):
            centroids[i] = rows[nearest == i].mean(0)
    return centroids


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs (i, j) by ascending first[i] + second[j]."""
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap = [(first[rows[0]] + second[columns[0]], 0, 0)]
    while heap:
        _, i, j = heappop(heap)
        yield int(rows[i]), int(columns[j])
        if j + 1 < len(columns):
            heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col).cast("array<double>")
    good = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    return vectors.where(F.col(id_col).isNotNull() & good).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, share: float = 0.4, centroids: int = 128,
            sample: int = 16_384, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 3) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest rows found for each query; score is the Euclidean distance.

    A query visits cells until they hold ``share`` of the different vectors.  More ``centroids`` for each half make finer cells.
    Codebooks are fitted on about ``sample`` vectors.  Null ids and vectors that
    are null, empty, zero or hold a null or non-finite component take no part, nor
    do those of another dimension than most.  A query's own id is never its
    neighbour; ties go to smaller ids; queries that share an id count once.
    Other columns are ignored.
    """
    rows, asked = _usable(vectors, id_col, vector_col), _usable(queries, id_col, vector_col)
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = usual["size"] if usual else 0
    same = Window.partitionBy("vector").orderBy("id")
    rows = saved(rows.where(F.size("vector") == size).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1),
                 "multi-index-vectors")
    asked = asked.where(F.size("vector") == size).groupBy("id").agg(F.min("vector").alias("vector"))
    different, n_queries = rows.where("copy = 1").count(), asked.count()
    result = "query_id long, id long, score double"
    if not different:
        return vectors.sparkSession.createDataFrame([], result).selectExpr("query_id", "1 rank", f"id {id_col}", "score")

    part = rows.where("copy = 1").where(F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < ceil(1_000_000 * min(1.0, sample / different)))
    chosen = _matrix(part.orderBy("id").select("vector").toArrow()["vector"])
    if not len(chosen):
        chosen = _matrix(rows.limit(1).select("vector").toArrow()["vector"])
    half = max(1, size // 2)
    books = _codebook(chosen[:, :half], centroids, seed), _codebook(chosen[:, half:], centroids, seed) if size > 1 else np.zeros((1, 0))
    columns = len(books[1])

    @F.arrow_udf("int")
    def cell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = _matrix(batch)
            yield pa.array((_distances(found[:, :half], books[0]).argmin(1) * columns + _distances(found[:, half:], books[1]).argmin(1)
                            ).astype(np.int32))

    indexed = saved(rows.select("id", "vector", "copy", cell("vector").alias("cell")), "multi-index")
    # one row for each cell: at most centroids^2, whatever the data
    held, distinct = np.zeros((2, len(books[0]) * columns), np.int64)
    for row in indexed.groupBy("cell").agg(F.count("*").alias("n"), F.count_if(F.col("copy") == 1).alias("m")).collect():
        held[row["cell"]], distinct[row["cell"]] = row["n"], row["m"]
    starts = np.cumsum(held) - held
    wanted = ceil(share * different)
    chunks = ceil(n_queries / BLOCK) or 1

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _matrix(batch.column("vector"))
            near = _distances(found[:, :half], books[0]), _distances(found[:, half:], books[1])
            for i, id_ in enumerate(batch.column("id").to_pylist()):
                seen, blocks = 0, {}
                for a, b in cells_by_distance(near[0][i], near[1][i]):
                    at = a * columns + b
                    if held[at]:
                        for block in range(starts[at] // BLOCK, (starts[at] + held[at] - 1) // BLOCK + 1):
                            blocks.setdefault(int(block), []).append(at)
                        seen += distinct[at]
                        if seen >= wanted:
                            break
                yield pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int64()), pa.array([id_] * len(blocks)), pa.array(
                    [found[i]] * len(blocks), pa.list_(pa.float64())), pa.array(list(blocks.values()), pa.list_(pa.int32()))],
                    ["block", "id", "vector", "cells"])

    def compare(questions: pa.Table, members: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if questions.num_rows and members.num_rows:
            theirs, ids, cells = _matrix(members["vector"]), members["id"].to_numpy(), members["cell"].to_numpy()
            mine, rows_of = _matrix(questions["vector"]), np.argsort(cells, kind="stable")
            edges = np.searchsorted(cells[rows_of], np.arange(len(held) + 1))
            for id_, vector, visited in zip(questions["id"].to_pylist(), mine, questions["cells"].to_pylist(), strict=True):
                at = np.concatenate([rows_of[edges[c]:edges[c + 1]] for c in visited])
                at = at[ids[at] != id_]
                exact = np.sqrt(((theirs[at] - vector) ** 2).sum(1))
                best = np.lexsort((ids[at], exact))[:k]
                out[0].append(np.full(len(best), id_)), out[1].append(ids[at][best]), out[2].append(exact[best])
        return pa.table([np.concatenate(o) for o in out], names=["query_id", "id", "score"])

    # one row for each cell
    places = F.broadcast(vectors.sparkSession.createDataFrame(pa.table([np.arange(len(held)), starts, held], ["cell", "first", "count"])))
    members = indexed.join(places, "cell").withColumn("block", F.floor((F.col("first") + F.pmod(F.xxhash64("id"), F.col("count"))) / BLOCK)).select(
        "id", "vector", "cell", "block", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
    asking = asked.mapInArrow(visits, "block long, id long, vector array<double>, cells array<int>").withColumn(
        "chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int"))
    found = asking.groupBy("block", "chunk").cogroup(members.groupBy("block", "chunk")).applyInArrow(compare, result)
    best = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
