"""Exact top-k inner products by distributed selection on score histograms.

Queries and candidates are packed into blocks, and every pair of blocks is one
matrix product.  A first pass counts the scores of each query in wide buckets;
the summed counts show which bucket holds its k-th best score.  Further passes
count only inside that bucket, in ever narrower ones, until it is one score wide.
A last pass keeps what reaches that score; smaller ids win ties.  Blocks report
their buckets from the top until these hold k scores, as lower ones can't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.work import saved

BLOCK = 4096
_AT_ONCE = 1 << 22
_LOWEST = -(1 << 62)


def _whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, vector) with every component x as floor(scale * x); rows with unusable vectors are dropped."""
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & vector.isNotNull() & (F.size(vector) > 0) & usable).select(
        F.col(id_col).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"))


def _packed(rows: DataFrame, *more: str) -> DataFrame:
    """Blocks of up to BLOCK rows of equal dimension, all columns as binary int64 arrays."""
    names = ["id", "vector", *more]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                for i in range(0, own.num_rows, BLOCK):
                    some = own.slice(i, BLOCK)
                    data = [(c.flatten() if n == "vector" else c).to_numpy().astype("<i8").tobytes() for n, c in (
                        (n, some.column(n)) for n in names)]
                    yield pa.RecordBatch.from_arrays([pa.array([int(size)]), *(pa.array([d], pa.binary()) for d in data)], ["size", *names])

    return rows.select(*names).mapInArrow(pack, "size long, " + ", ".join(f"{n} binary" for n in names))


def _pairs(candidates: DataFrame, queries: DataFrame, n_candidates: int, n_queries: int) -> DataFrame:
    """Every block of queries with every block of candidates of its dimension, dealt out evenly."""
    numbered = lambda blocks, n: F.pmod(F.xxhash64("id"), F.lit(n))
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    left = candidates.select("size", F.col("id").alias("ids"), F.col("vector").alias("vectors"),
                             numbered(candidates, n_candidates).alias("v"), all_of(n_queries).alias("q"))
    right = queries.select("*", numbered(queries, n_queries).alias("q"), all_of(n_candidates).alias("v"))
    return left.join(right, ["v", "q", "size"])


def _scores(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(query ids, candidate ids, scores, low, need) for some queries at a time; a query's own row scores _LOWEST."""
    for batch in batches:
        for row in batch.to_pylist():
            ids, queries, low, need = (np.frombuffer(row[n], "<i8") for n in ("ids", "id", "low", "need"))
            a, b = (np.frombuffer(row[n], "<i8").reshape(-1, row["size"]) for n in ("vector", "vectors"))
            if float(np.abs(a).max()) * float(np.abs(b).max()) * row["size"] < 2 ** 53:
                a, b = a.astype(np.float64), b.astype(np.float64)  # exact, and faster
            step = max(1, _AT_ONCE // len(ids))
            for i in range(0, len(queries), step):
                scores = (a[i:i + step] @ b.T).astype(np.int64)
                scores[queries[i:i + step, None] == ids] = _LOWEST
                yield queries[i:i + step], ids, scores, low[i:i + step, None], need[i:i + step, None]


def _histogram(width: int, outer: int):
    """Counts of each query's scores in buckets ``width`` wide, inside its present bucket, which is ``outer`` wide."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = ceil(outer / width)
        for queries, _, scores, low, need in _scores(batches):
            inside = (scores >= low) & (scores - low < outer)
            rows, columns = np.nonzero(inside)
            bucket = (scores[rows, columns] - low[rows, 0]) // width
            counts = np.bincount(rows * n + bucket, minlength=len(queries) * n).reshape(len(queries), n)
            above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
            rows, buckets = np.nonzero((counts > 0) & (above < need))
            yield pa.RecordBatch.from_arrays([pa.array(queries[rows]), pa.array(low[rows, 0] + buckets * width),
                                              pa.array(counts[rows, buckets])], ["id", "bucket", "n"])
    return count


def _reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates above each query's k-th score, and as many with that score as are needed, smallest ids first."""
    for queries, ids, scores, low, need in _scores(batches):
        rows, columns = np.nonzero(scores >= low)
        order = np.lexsort((ids[columns], -scores[rows, columns], rows))
        rows, columns = rows[order], columns[order]
        found, tied = scores[rows, columns], scores[rows, columns] == low[rows, 0]
        before = np.cumsum(tied) - tied
        first = np.searchsorted(rows, rows)
        keep = ~tied | (before - before[first] < need[rows, 0])
        yield pa.RecordBatch.from_arrays([pa.array(queries[rows[keep]]), pa.array(ids[columns[keep]]), pa.array(found[keep])],
                                         ["query_id", "id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64, id_col: str = "vec_id",
          vector_col: str = "embedding", buckets: int = 512) -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` highest inner products, ties to smaller ids.

    Components x count as floor(scale * x).  Candidates are all rows of
    ``vectors`` but those with the query's id; a query with fewer gets them all.
    Null ids and vectors that are null, empty or hold a null or non-finite
    component take no part, and vectors of different dimension don't meet.
    Repeated candidates count each; queries that share an id count once, with the
    smallest vector.  Other columns are ignored.
    """
    candidates = saved(_packed(_whole_numbers(vectors, id_col, vector_col, scale)), "top-k-candidates")
    asked = _whole_numbers(queries, id_col, vector_col, scale).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = saved(asked, "top-k-queries")
    largest = lambda rows: F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)).alias("most")
    n, longest = asked.agg(F.count("*"), largest(asked)).first()
    n_candidates, candidates_longest = _whole_numbers(vectors, id_col, vector_col, scale).agg(F.count("*"), largest(vectors)).first()
    bound = int(((longest or 0.0) * (candidates_longest or 0.0)) ** 0.5) + 2
    parts, n_blocks = max(1, ceil(n / BLOCK)), max(1, ceil(n_candidates / BLOCK))

    width = 2 * bound
    state = asked.select("id", F.lit(-bound).cast("long").alias("low"), F.lit(k).cast("long").alias("need"))

    def scored(passing, schema: str) -> DataFrame:
        blocks = _packed(asked.join(state, "id").repartition(parts), "low", "need")
        return _pairs(candidates, blocks, n_blocks, parts).mapInArrow(passing, schema)

    while width > 1:
        outer, width = width, ceil(width / buckets)
        counts = scored(_histogram(width, outer), "id long, bucket long, n long").groupBy("id", "bucket").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("bucket"))) - F.col("n")
        located = counts.withColumn("above", above).join(state.select("id", "need"), "id").where("above < need").groupBy("id").agg(
            F.min("bucket").alias("low"), (F.first("need") - F.max("above")).alias("need"))
        state = saved(located, "top-k-state")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return scored(_reaching, "query_id long, id long, score long").withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
