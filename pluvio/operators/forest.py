"""Random forests grown from sums over cells.

A tree that splits features at the bounds of their ranges never parts the rows of
a cell (see ``cells``), so it only needs the number and the label sum of each cell's rows in its
own bootstrap sample.  One pass over the rows draws all samples; then every tree is grown in a task
from its sums, whose number does not depend on the number of rows.  All trees together
give one value for each cell, and these values are the model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators import cells

# Cells that a task holds for a tree.
MOST_CELLS = 1 << 20


@dataclass
class Forest:
    features: list[str]
    bounds: list[np.ndarray]
    values: np.ndarray  # of all cells
    shares: list[float]  # of each feature in the gain, averaged over the trees

    def transform(self, df: DataFrame) -> DataFrame:
        """The rows with a ``prediction``; their features must be numbers."""
        values = self.values

        @F.arrow_udf("double")
        def value(cell: pa.Array) -> pa.Array:
            return pa.array(values[cell.to_numpy(zero_copy_only=False)])

        return _with_cell(df, self.features, self.bounds).withColumn("prediction", value("_cell")).select(*df.columns, "prediction")

    def save(self, spark: SparkSession, path: str) -> None:
        """One row, with the values in order of the cells."""
        row = (self.features, [b.tolist() for b in self.bounds], self.values.tobytes(), self.shares)
        spark.createDataFrame([row], "features array<string>, bounds array<array<double>>, values binary, shares array<double>").write.mode(
            "overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        row = spark.read.parquet(path).first()
        return cls(row["features"], [np.array(b) for b in row["bounds"]], np.frombuffer(row["values"]), row["shares"])


def n_cells(bounds: Sequence[np.ndarray]) -> int:
    return int(np.prod([len(b) + 1.0 for b in bounds]))


def _with_cell(df: DataFrame, features: Sequence[str], bounds: Sequence[np.ndarray]) -> DataFrame:
    cell = F.lit(0)
    for f, own in zip(features, bounds, strict=True):
        cell = cell * (len(own) + 1) + F.col(f"_range_{f}").cast("int")
    return cells.ranges(features, bounds).transform(df).withColumn("_cell", cell)


def _samples(rows: DataFrame, trees: int, seed: int) -> DataFrame:
    """(tree, cell, sums): cells of each bootstrap sample, with the number and the label sum of their rows.

    Rows are dealt in order of their cell, so that few tasks have sums for the same one.
    """
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            if not batch.num_rows:
                continue
            cell, label = (batch.column(i).to_numpy() for i in (0, 1))
            first = np.flatnonzero(np.diff(cell, prepend=-1))
            found = []
            for _ in range(trees):
                times = rng.poisson(1.0, len(cell))
                sums = np.stack([np.add.reduceat(times, first), np.add.reduceat(times * label, first)])
                used = sums[0] > 0
                found.append((cell[first][used].tobytes(), sums[:, used].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(range(trees), pa.int32()), *(pa.array(c, pa.binary()) for c in zip(*found, strict=True))],
                                             ["tree", "cell", "sums"])

    ordered = rows.select("_cell", "label", F.monotonically_increasing_id().alias("tie")).repartitionByRange("_cell", "tie").sortWithinPartitions("_cell", "tie")
    return ordered.select("_cell", "label").mapInArrow(draw, "tree int, cell binary, sums binary")


def _summed(key: np.ndarray, size: int, n: np.ndarray, s: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys below ``size`` in order, each with its sums; all ``n`` are above 0."""
    if size <= 8 * len(key):  # adding up by place is faster than sorting while most places are used
        every_n = np.bincount(key, n, size)
        found = np.flatnonzero(every_n)
        return found, every_n[found], np.bincount(key, s, size)[found]
    order = np.argsort(key)
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    return key[order[first]], np.add.reduceat(n[order], first), np.add.reduceat(s[order], first)


def _best_splits(node: np.ndarray, ranges: list[np.ndarray], n: np.ndarray, s: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gain, feature and last range on the left of each node's best split; ``ranges`` has an array for each feature."""
    all_n, all_s = np.bincount(node, n), np.bincount(node, s)
    before_n, before_s, whole = all_n.cumsum() - all_n, all_s.cumsum() - all_s, all_s ** 2 / all_n
    best, feature, bound = np.zeros(len(all_n)), np.zeros(len(all_n), np.int32), np.zeros(len(all_n), np.int32)
    for f, own in enumerate(ranges):
        width = int(own.max()) + 1
        key, own_n, own_s = _summed(node * width + own, len(all_n) * width, n, s)
        at = key // width
        left_n, left_s = own_n.cumsum() - before_n[at], own_s.cumsum() - before_s[at]
        right_n, right_s = all_n[at] - left_n, all_s[at] - left_s
        gain = np.where(right_n > 0.5, left_s ** 2 / left_n + right_s ** 2 / np.maximum(right_n, 1) - whole[at], 0)
        top = np.maximum.reduceat(gain, np.flatnonzero(np.diff(at, prepend=-1)))
        hit = np.flatnonzero(gain == top[at])[::-1]
        place = np.zeros(len(top), np.int64)
        place[at[hit]] = hit  # the first of equals is written last
        better = top > best
        best[better], feature[better], bound[better] = top[better], f, key[place[better]] % width
    return best, feature, bound


def _grow(ranges: np.ndarray, n: np.ndarray, s: np.ndarray, depths: Sequence[int]) -> list[np.ndarray]:
    """For each depth, the values of all cells followed by the features' shares in the gain.

    A shallower tree is the top of a deeper one.  Splits go on until nothing is gained.
    """
    mean = s.sum() / n.sum()
    s = s - mean * n
    least = 1e-12 * max(1.0, (s ** 2 / np.maximum(n, 1)).sum())
    size, flat = len(n), np.ascontiguousarray(ranges, np.int32).ravel()
    used, every = np.flatnonzero(n), np.arange(size, dtype=np.int32)  # cells of nodes that may still be split: those with rows, and all
    own_n, own_s, own_ranges = n[used], s[used], [own[used] for own in flat.reshape(-1, size)]
    node, place = np.zeros(len(used), np.int64), np.zeros(size, np.int32)
    values, gains, found = np.zeros(size), np.zeros(len(ranges)), {}
    for depth in range(max(depths) + 1):
        mean_of = np.bincount(node, own_s) / np.bincount(node, own_n)
        if depth in depths:
            values[every] = mean_of[place]
            found[depth] = np.concatenate([mean + values, gains / (gains.sum() or 1)])
        if depth == max(depths) or not len(used):
            continue
        gain, feature, bound = _best_splits(node, own_ranges, own_n, own_s)
        split = gain > least
        gains += np.bincount(feature[split], gain[split], len(gains))
        child = (2 * (split.cumsum() - 1)).astype(np.int32)
        keep, stay = split[node], split[place]
        done = ~stay
        values[every[done]] = mean_of[place[done]]
        used, node, every, place = used[keep], node[keep], every[stay], place[stay]
        start = feature * np.int32(size)  # of the feature's ranges
        node = child[node] + (flat[start[node] + used] > bound[node]).astype(np.int64)
        place = child[place] + (flat[start[place] + every] > bound[place])
        own_n, own_s, own_ranges = own_n[keep], own_s[keep], [own[keep] for own in own_ranges]
    return [found[depth] for depth in depths]


def fit(rows: DataFrame, features: Sequence[str], bounds: Sequence[np.ndarray], trees: int, depths: Sequence[int], seed: int) -> list[Forest]:
    """A forest for each greatest depth, all on the same bootstrap samples of rows with numeric ``features`` and a ``label``."""
    size, shape = n_cells(bounds), [len(b) + 1 for b in bounds]

    def grow(table: pa.Table) -> pa.Table:
        """The sum of what the trees of a task give for each cell."""
        ranges, tree, total = np.stack(np.unravel_index(np.arange(size), shape)), table["tree"].to_numpy(), 0
        for own in np.unique(tree):
            mine = table.take(np.flatnonzero(tree == own))
            cell = np.frombuffer(b"".join(mine["cell"].to_pylist()), np.int32)
            n, s = np.concatenate([np.frombuffer(sums).reshape(2, -1) for sums in mine["sums"].to_pylist()], axis=1)
            total = total + np.concatenate(_grow(ranges, np.bincount(cell, n, size), np.bincount(cell, s, size), depths))
        return pa.table({"at": np.arange(len(total)), "value": total})

    # samples are small, but growing trees takes long enough for tasks of their own
    tasks = min(trees, 3 * rows.sparkSession.sparkContext.defaultParallelism)
    samples = _samples(_with_cell(rows, features, bounds), trees, seed).withColumn("task", F.col("tree") % tasks).repartition(tasks, "task")
    found = samples.groupBy("task").applyInArrow(grow, "at long, value double").groupBy("at").agg((F.sum("value") / trees).alias("value")).toArrow()
    if not found.num_rows:
        raise ValueError("no rows to learn from")
    values = np.zeros(found.num_rows)
    values[found["at"].to_numpy()] = found["value"].to_numpy()
    return [Forest(list(features), list(bounds), own[:size], own[size:].tolist()) for own in values.reshape(len(depths), -1)]
