"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term, the machine learns a short vector for each word, and
the products of these vectors weigh pairs of words: an insult together with a
mention of a group can count more than the two apart, and two harmless words can
be an insult together.  Terms are the words of a text and their beginnings, which
inflected and compound forms share.  Only terms that are clearly more frequent
under one label get a weight, so that long texts do not gather noise; vectors
need no such difference, only words that occur often enough to meet others.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"\w+")
_KNOWN_WORDS = 100_000
# Lengths of the beginnings that count as terms.
BEGINNINGS = range(3, 9)


@dataclass(frozen=True)
class Machine:
    """bias + sum of weights + half of (|sum of vectors|^2 - sum of |vectors|^2), through a sigmoid."""

    size: int  # of the hash space
    bias: float
    buckets: np.ndarray  # those with a row, in order
    table: np.ndarray  # a row for each of them: weight, then vector

    def score(self, buckets: np.ndarray) -> float:
        at = np.searchsorted(self.buckets, buckets)
        at = at[self.buckets.take(at, mode="clip") == buckets] if len(self.buckets) else at[:0]
        rows = self.table[at]
        total, vectors = rows.sum(0), rows[:, 1:]
        raw = self.bias + total[0] + 0.5 * ((total[1:] ** 2).sum() - (vectors ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(raw, -30, 30))))


class Terms:
    """Distinct buckets of the terms of a text; the upper half of the buckets is for whole words."""

    def __init__(self, buckets: int):
        self._half, self._known = buckets // 2, {}

    def _word(self, word: str) -> bytes:
        starts = (crc32(word[:n].encode()) % self._half for n in BEGINNINGS if n < len(word))
        return array("i", (self._half + crc32(word.encode()) % self._half, *starts)).tobytes()

    def __call__(self, text: str) -> np.ndarray:
        known, found = self._known, []
        for word in set(_WORD.findall(text.lower())):
            buckets = known.get(word)
            if buckets is None:
                buckets = self._word(word)
                if len(known) < _KNOWN_WORDS:  # frequent words come early
                    known[word] = buckets
            found.append(buckets)
        return np.unique(np.frombuffer(b"".join(found), np.int32))


def _chosen(examples: list[np.ndarray], labels: np.ndarray, buckets: int, least_texts: int, least_z: float,
            least_share: float) -> tuple[np.ndarray, np.ndarray]:
    """The buckets to learn, in order, and which of them get a weight.

    These are buckets whose share of texts differs between the labels by ``least_z``
    standard errors.  Words in ``least_share`` of all texts are learned in any case.
    """
    counts = np.zeros((2, buckets), np.int32)
    for terms, label in zip(examples, labels.astype(int), strict=True):
        counts[label, terms] += 1  # a text's buckets are distinct
    n = [np.sum(labels == label) for label in (0, 1)]
    both = counts.sum(0)
    share = both / len(labels)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / n[0] + 1 / n[1]))
    telling = (both >= least_texts) & (np.abs(counts[1] / n[1] - counts[0] / n[0]) >= least_z * error)
    frequent = both >= max(least_texts, least_share * len(labels))
    frequent[:buckets // 2] = False
    used = np.flatnonzero(telling | frequent)
    return used, telling[used]


def _fit(examples: list[np.ndarray], labels: np.ndarray, buckets: int, factors: int, least_texts: int, least_z: float,
         least_share: float, epochs: int, seed: int) -> Machine:
    """Fit by AdaGrad on the logistic loss."""
    rate = np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3)
    bias = float(np.log(rate / (1 - rate)))
    if not len(labels) or labels.min() == labels.max():
        return Machine(buckets, bias, np.zeros(0, np.int32), np.zeros((0, factors + 1)))
    used, weighed = _chosen(examples, labels, buckets, least_texts, least_z, least_share)
    place = np.full(buckets, -1, np.int32)
    place[used] = np.arange(len(used))
    examples = [own[own >= 0] for own in (place[e] for e in examples)]
    random = np.random.default_rng(seed)
    weights = random.normal(0, 0.01, (len(used), factors + 1))
    weights[:, 0] = 0
    seen, seen_bias = np.full_like(weights, 1e-2), 1e-2
    batch = min(256, max(8, len(examples) // 32))  # few examples need as many steps as many do
    for _ in range(epochs):
        order = random.permutation(len(examples))
        for some in np.array_split(order, ceil(len(order) / batch)):
            terms = np.concatenate([examples[i] for i in some])
            text = np.repeat(np.arange(len(some)), [len(examples[i]) for i in some])
            rows = weights[terms]
            sums = np.stack([np.bincount(text, column, len(some)) for column in rows.T], axis=1)
            squares = np.bincount(text, (rows[:, 1:] ** 2).sum(1), len(some))
            raw = bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - squares)
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[some]
            slope = np.concatenate([weighed[terms, None], sums[text, 1:] - rows[:, 1:]], axis=1) * error[text, None]
            touched, own = np.unique(terms, return_inverse=True)
            step = np.stack([np.bincount(own, column, len(touched)) for column in slope.T], axis=1) / len(some)
            step += 1e-5 * weights[touched]
            seen[touched] += step ** 2
            weights[touched] -= 0.05 * step / np.sqrt(seen[touched])
            seen_bias += error.mean() ** 2
            bias -= 0.05 * error.mean() / np.sqrt(seen_bias)
    return Machine(buckets, float(bias), used.astype(np.int32), weights)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 most_rows: int = 12_000, buckets: int = 1 << 20, factors: int = 4, least_texts: int = 3, least_z: float = 4.0,
                 least_share: float = 0.01, epochs: int = 20, seed: int = 7) -> Machine:
    """Fit on the labelled documents, or on about ``most_rows`` of them chosen by a hash of their ids.

    Rows whose id, text or label is null are left out, and rows that share an id
    count once.  Only the hashed terms of the chosen rows reach the driver.  Without rows of both labels every text gets
    the share of label 1, at least 0.001.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna().groupBy("id").agg(
        F.max("label").alias("label"))
    share = most_rows / max(1, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))

    @F.arrow_udf("binary")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        terms = Terms(buckets)
        for texts in batches:
            yield pa.array([terms(t.as_py()).tobytes() for t in texts], pa.binary())

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).dropna()
    # about most_rows ids and labels, whatever the data
    rows = texts.join(F.broadcast(known), "id").select("id", "label", hashed("text").alias("terms"))
    found = rows.groupBy("id").agg(F.max("label").alias("label"), F.min("terms").alias("terms")).toArrow().sort_by("id")
    examples = [np.frombuffer(t, np.int32) for t in found["terms"].to_pylist()]
    return _fit(examples, found["label"].to_numpy().astype(np.float64), buckets, factors,
                least_texts, least_z, least_share, epochs, seed)


def toxicity(df: DataFrame, machine: Machine, text_col: str = "text") -> Column:
    """Score of each text from 0 to 1; higher: label 1 is likelier.  A null text counts as empty."""
    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        terms = Terms(machine.size)
        for texts in batches:
            yield pa.array([machine.score(terms(t.as_py())) for t in texts], pa.float64())

    return scored(F.coalesce(df[text_col].cast("string"), F.lit("")))
