"""Importance resampling: draws documents so that they resemble a target collection.

Texts are split into words with offsets by a pre-tokenizer, and every run of one
or two words falls into a bucket by its checksum.  A bucket that is more frequent
in the target than in the documents is a gain, and the mean gain of a document's runs is
its weight.  Adding Gumbel noise to the weights and taking the highest sums draws
without replacement, in proportion to the weights' exponentials.

Both histograms have a row for each bucket, whatever the data.  The order of the
sums comes from sorted ranges, so no task ranks all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from pluvio.llm.words import lower_ascii, parts
from pluvio.llm.work import saved

# ASCII digits and letters, and all characters beyond ASCII.  Texts are lower-cased first.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BETWEEN = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
_IN_PART = (1 << 33) - 1  # where monotonically_increasing_id keeps the row's place in its partition


class Runs:
    """Buckets of a text's runs of 1 to ``longest`` consecutive words."""

    def __init__(self, longest: int, buckets: int):
        self._longest, self._buckets = longest, buckets
        self._split = Split(Regex(WORD), "removed", invert=True)
        self._kind = np.min_scalar_type(buckets - 1)

    def __call__(self, text: str) -> tuple[int, np.ndarray]:
        """The number of words, and the bucket of each run."""
        n_words, found, before = 0, [np.zeros(0, self._kind)], []
        for part in parts(lower_ascii(text), _BETWEEN):
            words = before + [part[a:b].encode() for _, (a, b) in self._split.pre_tokenize_str(part)]
            n_words += len(words) - len(before)
            sums = list(map(crc32, words))
            for size in range(self._longest):
                if size:  # a window of one word more
                    sums = list(map(crc32, words[size:], map(crc32, repeat(b" "), sums)))
                new = sums[max(len(before) - size, 0):]
                found.append((np.array(new, np.uint32) % self._buckets).astype(self._kind))
            before = words[len(words) - self._longest + 1:] if self._longest > 1 else []
        return n_words, np.concatenate(found)


def word_runs(df: DataFrame, id_col: str | None, text_col: str, longest: int, buckets: int) -> DataFrame:
    """(id, n_words, runs): the bucket of each run of words, as small little-endian integers."""
    @F.arrow_udf("struct<n_words:long,runs:binary>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        runs = Runs(longest, buckets)
        for texts in batches:
            pairs = [runs(text.as_py()) for text in texts]
            yield pa.StructArray.from_arrays([pa.array([n for n, _ in pairs], pa.int64()), pa.array([r.tobytes() for _, r in pairs], pa.binary())],
                                             ["n_words", "runs"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return df.select((F.col(id_col) if id_col else F.lit(None)).alias("id"), found(text).alias("found")).select("id", "found.*")


def bucket_counts(runs: DataFrame, buckets: int) -> np.ndarray:
    """How many runs each bucket has."""
    kind = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for own in batch.column(0):
                counts += np.bincount(np.frombuffer(own.as_py(), kind), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    found = runs.select("runs").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share of the target by its share of the corpus, every count one higher."""
    size, wanted = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([floor(1000 * log((t + 1) * size / ((s + 1) * wanted))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2, buckets: int = 10_000,
              seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, n_features, weight, score and rank; drawn documents have a rank, from 1.

    Of the documents with ``least_words`` words, ``percent`` in a hundred are
    drawn, rounded down, by highest score; ties go to smaller ids.  ``target`` is a table with the
    column ``text_col``.  The noise depends on seed and id alone.  A null text has no words and weight 0.
    Repeated rows are drawn by themselves; null ids count as empty and as smallest;
    other columns are ignored; an empty table gives no row, an empty target makes rare words gains.
    """
    runs = saved(word_runs(docs, id_col, text_col, longest, buckets), "word-runs")
    gain = gains(bucket_counts(runs, buckets), bucket_counts(word_runs(target, None, text_col, longest, buckets), buckets))
    kind = np.min_scalar_type(buckets - 1)

    @F.arrow_udf("long")
    def mean_gain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = (np.frombuffer(own.as_py(), kind) for own in batch)
            yield pa.array([int(gain[own].sum()) // len(own) if len(own) else 0 for own in found], pa.int64())

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = saved(runs.select("id", "n_words", F.floor(F.octet_length("runs") / kind.itemsize).alias("n_features"), mean_gain("runs").alias("weight"))
                   .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(drawn)))), "resampling-scores")
    long_enough = F.col("n_words") >= least_words
    wanted = scored.where(long_enough).count() * percent // 100
    order = [F.desc("score"), F.asc("id")]
    placed = saved(scored.where(long_enough).repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()), "resampling-order").withColumn("part", F.shiftright("place", 33))
    # one row for each part, however large the parts are
    parts_before = placed.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(
        F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit(_IN_PART)) + 1
    names = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    return placed.join(parts_before, "part").select(*names, F.when(rank <= wanted, rank).alias("rank")).union(
        scored.where(~long_enough).select(*names, F.lit(None).cast("long")))
