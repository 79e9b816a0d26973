"""Gradient boosting on histograms.

Rows whose features fall in the same ranges are put together first (see ``cells``), as no
tree can part them.  The cells are packed into arrays that Spark keeps in memory.  Each pass over them sums
their residuals by tree node, feature and range of values, and Spark adds up what the tasks found.
The driver sees only these sums, whose number depends on the number of features and ranges, and picks the splits
whose gain is highest after shrinking leaves with few rows (``l2``).  What earlier trees predict is taken off the
residuals every ten rounds, so a pass never applies more than ten trees.

``fit_summary`` learns the same trees without a job for each pass: the cells are bounded in number
for a few features, so once Spark has put the rows together, one task can hold all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators import cells
from pluvio.session import kept

RANGES = 64
# A level of a tree has a histogram for each of its nodes, so deeper trees are better left to another learner.
DEEPEST = 10
_STORED_EVERY = 10
# Cells that a task passes over, enough to outweigh its start.
_CELLS_A_TASK = 1 << 16
# Cells that one task may hold to learn all trees.
MOST_CELLS = 1 << 20


@dataclass
class Tree:
    """A full binary tree: a row with values up to the threshold goes left; an unused node sends all left."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray  # of the leaves

    def node(self, x: np.ndarray, level: int) -> np.ndarray:
        """Each row's node on a level, from 0."""
        at = np.zeros(len(x), np.int64)
        for _ in range(level):
            at = 2 * at + 1 + (x[np.arange(len(x)), self.feature[at]] > self.threshold[at])
        return at - (2 ** level - 1)

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.value[self.node(x, int(np.log2(len(self.value))))]


@dataclass
class BoostedTrees:
    features: list[str]
    start: float
    trees: list[Tree] = field(default_factory=list)
    gains: dict[str, float] = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        """The rows with a ``prediction``; their features must be numbers."""
        @F.arrow_udf("double")
        def predicted(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for columns in batches:
                x = np.stack([c.to_numpy(zero_copy_only=False) for c in columns], axis=1)
                yield pa.array(self.start + sum((tree.predict(x) for tree in self.trees), np.zeros(len(x))))

        return df.withColumn("prediction", predicted(*[F.col(c).cast("double") for c in self.features]))

    def save(self, spark: SparkSession, path: str) -> None:
        """One row per tree, after a row with the starting value alone."""
        rows = [(-1, [], [], [self.start], self.features)] + [
            (i, t.feature.tolist(), t.threshold.tolist(), t.value.tolist(), self.features) for i, t in enumerate(self.trees)]
        spark.createDataFrame(rows, "round int, feature array<int>, threshold array<double>, value array<double>, features array<string>").coalesce(
            1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        first, *rows = spark.read.parquet(path).orderBy("round").collect()
        return cls(first["features"], first["value"][0], [Tree(*(np.array(r[c]) for c in ("feature", "threshold", "value"))) for r in rows])


@dataclass
class Block:
    """Cells of a task: their range of each feature, the sum of their rows' residuals, and the number of rows."""

    ranges: np.ndarray
    left: np.ndarray
    n: np.ndarray

    def after(self, trees: Sequence[Tree]) -> Block:
        """The same cells with what the trees predict taken off."""
        return Block(self.ranges, self.left - self.n * sum((t.predict(self.ranges) for t in trees), np.zeros(len(self.n))), self.n)

    def sums(self, size: tuple[int, int, int], tree: Tree, level: int) -> np.ndarray:
        """Residuals and rows by node of a level, feature and range of values."""
        first = tree.node(self.ranges, level) * size[1] * size[2]
        sums = np.zeros((2, np.prod(size)))
        for i in range(size[1]):
            slot = first + i * size[2] + self.ranges[:, i]
            sums += np.bincount(slot, self.left, sums.shape[1]), np.bincount(slot, self.n, sums.shape[1])
        return sums.reshape(2, *size)


def _blocks(merged: DataFrame, columns: Sequence[str]) -> RDD:
    """Cells with ``_left`` and ``_n``, as one ``Block`` for each task."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float) for batch in batches if batch.num_rows]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(found, axis=1).tobytes()], pa.binary())], ["cells"])

    def unpack(row) -> Block:
        *ranges, left, n = np.frombuffer(row["cells"]).reshape(len(columns) + 2, -1)
        return Block(np.stack(ranges, axis=1).astype(np.int16), left, n)

    tasks = -(-merged.count() // _CELLS_A_TASK)
    return merged.select(*columns, "_left", "_n").repartition(max(1, tasks)).mapInArrow(pack, "cells binary").rdd.map(unpack)


def _sums(blocks: RDD, size: tuple[int, int, int], trees: Sequence[Tree], tree: Tree, level: int) -> np.ndarray:
    """Residuals and rows of all blocks, after ``trees``, by node of a level, feature and range of values."""
    return blocks.map(lambda block: block.after(trees).sums(size, tree, level)).treeReduce(np.add)


@dataclass
class _Plan:
    """How to learn: the ends of each feature's ranges, and the settings of ``fit``."""

    edges: Sequence[np.ndarray]
    rounds: int
    depth: int
    rate: float
    l2: float
    gradient: bool

    def learn(self, model: BoostedTrees, sums: Callable[[tuple[int, int, int], Tree, int], np.ndarray], grown: Callable[[Tree], None]) -> BoostedTrees:
        """Add all trees to the model.  ``sums`` passes over the cells; ``grown`` gets each tree, in numbers of ranges."""
        features, depth = len(self.edges), self.depth
        for done in range(1, self.rounds + 1):
            slope, step = (1.0, 1.0) if self.gradient and done == 1 else (2.0, self.rate) if self.gradient else (1.0, self.rate)
            tree = Tree(np.zeros(2 ** depth - 1, np.int64), np.full(2 ** depth - 1, np.inf), np.zeros(2 ** depth))
            for level in range(depth):
                found = sums((2 ** level, features, max(map(len, self.edges)) + 1), tree, level)
                _grow_level(tree, level, depth, found, self.l2, slope * step, model, slope ** 2)
            used = np.isfinite(tree.threshold)
            values = np.array([self.edges[i][int(at)] if use else np.inf for i, at, use in zip(tree.feature, np.where(used, tree.threshold, 0), used, strict=True)])
            model.trees.append(Tree(tree.feature, values, tree.value))
            grown(tree)
        return model


def _merged(rows: DataFrame, features: Sequence[str], edges: Sequence[np.ndarray] | None) -> tuple[BoostedTrees, Sequence[np.ndarray], DataFrame, list[str]]:
    """A model without trees, the ends of the ranges, the kept cells, and the cells' columns of ranges."""
    rows = kept(rows.select(*[F.col(f).cast("double").alias(f) for f in features], F.col("label").cast("double").alias("_left")))
    start = rows.agg(F.avg("_left")).first()[0]
    if start is None:
        raise ValueError("no rows to learn from")
    if edges is None:
        edges = [np.unique(found) for found in rows.approxQuantile(features, [i / RANGES for i in range(RANGES)], 1 / (8 * RANGES))]
    ranges = cells.ranges(features, edges)
    own = ranges.getOutputCols()
    merged = kept(ranges.transform(rows).groupBy(*own).agg(F.sum(F.col("_left") - start).alias("_left"), F.count("*").cast("double").alias("_n")))
    return BoostedTrees(features, start, gains=dict.fromkeys(features, 0.0)), edges, merged, own


def fit(rows: DataFrame, features: Sequence[str], rounds: int = 100, depth: int = 3, rate: float = 0.1, l2: float = 1.0,
        edges: Sequence[np.ndarray] | None = None, gradient: bool = False) -> BoostedTrees:
    """Boosted trees of squared error on rows with numeric ``features`` and a ``label``.

    ``edges`` are the upper ends of each feature's ranges but the last.  With ``gradient`` the first tree counts in full and later
    ones follow the gradient of the squared error, which is twice the residual, as MLlib's boosted trees do.
    """
    model, edges, merged, own = _merged(rows, list(features), edges)
    return _by_passes(model, _Plan(edges, rounds, depth, rate, l2, gradient), _blocks(merged, own))


def fit_summary(rows: DataFrame, features: Sequence[str], rounds: int = 100, depth: int = 3, rate: float = 0.1, l2: float = 1.0,
                edges: Sequence[np.ndarray] | None = None, gradient: bool = False) -> BoostedTrees:
    """What ``fit`` learns, in one task from the cells' sums; by passes over many tasks if there are more than ``MOST_CELLS``."""
    model, edges, merged, own = _merged(rows, list(features), edges)
    plan, blocks = _Plan(edges, rounds, depth, rate, l2, gradient), _blocks(merged, own)
    if merged.count() > MOST_CELLS:
        return _by_passes(model, plan, blocks)

    def learned(found: Iterator[Block]) -> Iterator[BoostedTrees]:
        parts = list(found)
        block = Block(*[np.concatenate([getattr(part, name) for part in parts]) for name in ("ranges", "left", "n")])

        def grown(tree: Tree) -> None:
            block.left = block.after([tree]).left

        yield plan.learn(model, block.sums, grown)

    return blocks.coalesce(1).mapPartitions(learned).collect()[0]


def _by_passes(model: BoostedTrees, plan: _Plan, blocks: RDD) -> BoostedTrees:
    """The model with its trees, each level from one job over the blocks."""
    held, recent = [blocks.persist(StorageLevel.MEMORY_AND_DISK)], []

    def grown(tree: Tree) -> None:
        recent.append(tree)
        if len(model.trees) % _STORED_EVERY == 0 and len(model.trees) < plan.rounds:
            held.append(held[-1].map(lambda block, trees=tuple(recent): block.after(trees)).persist(StorageLevel.MEMORY_AND_DISK))
            recent.clear()

    plan.learn(model, lambda size, tree, level: _sums(held[-1], size, tuple(recent), tree, level), grown)
    for blocks in held:
        blocks.unpersist()
    return model


def _grow_level(tree: Tree, level: int, depth: int, sums: np.ndarray, l2: float, step: float, model: BoostedTrees, weight: float) -> None:
    """Split the nodes of a level where most is gained; the last level also gives the leaves their values."""
    left_g, left_n = sums.cumsum(3)
    all_g, all_n = left_g[:, :1, -1:], left_n[:, :1, -1:]
    with np.errstate(divide="ignore", invalid="ignore"):  # sides without rows, which gain nothing
        gain = left_g ** 2 / (left_n + l2) + (all_g - left_g) ** 2 / (all_n - left_n + l2) - all_g ** 2 / (all_n + l2)
    gain[(left_n == 0) | (left_n == all_n)] = 0
    for node, own in enumerate(gain):
        i, at = np.unravel_index(own.argmax(), own.shape)
        side = all_g[node, 0, 0], all_n[node, 0, 0]
        halves = [side, (0.0, 0.0)]
        if own[i, at] > 1e-12 * max(1.0, side[0] ** 2):
            place = 2 ** level - 1 + node
            tree.feature[place], tree.threshold[place] = i, at
            model.gains[model.features[i]] += weight * own[i, at]
            halves = [(left_g[node, i, at], left_n[node, i, at])]
            halves.append((side[0] - halves[0][0], side[1] - halves[0][1]))
        if level == depth - 1:
            tree.value[2 * node:2 * node + 2] = [step * g / (n + l2) if n else 0.0 for g, n in halves]
