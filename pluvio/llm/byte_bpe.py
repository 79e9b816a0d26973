"""Byte-level BPE over a whole corpus, encoding each distinct word once.

Texts are split into words by the vocabulary's pattern.  A task numbers the
distinct words of its block of documents and keeps the documents as sequences of
these numbers.  Only the distinct words are shuffled: equal words of all blocks
meet in one task, which encodes each once.  The ids go back to the blocks, where
the sequences put them in place.  A word travels once for each block, however
often it occurs, so frequent words weigh no more than rare ones.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.tokens import by_size, gather, slices
from pluvio.llm.work import saved

# How the vocabulary's authors split text into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BETWEEN = b"\xff"  # never part of UTF-8
_BLOCK_BYTES = 32 << 20
_OUT_BYTES = 4 << 20


@lru_cache(maxsize=2)
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens in a row, and each token's start and length there."""
    ranks = _ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    lengths = np.array([len(t) for t in tokens], np.int64)
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers below 2^32, compressed byte plane by byte plane."""
    return zstandard.ZstdCompressor(level=3).compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).reshape(-1).view("<u4")


def _rows(schema: T.StructType, kinds: dict[str, pa.DataType], rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row.get(name) for row in rows], kinds[name]) for name in schema.names], schema.names)


def encode(docs: DataFrame, ranks: str, buckets: int | None = None, id_col: str = "doc_id", text_col: str = "text",
           decoded: bool = False) -> DataFrame:
    """Each row's id and ``ids``, its whole text's tokens as little-endian unsigned 32-bit integers.

    ``ranks`` is a tiktoken rank file that all executors can read.  Special
    tokens are ordinary text.  Null texts count as empty and have no tokens;
    repeated rows and null ids stay; other columns are ignored; an empty table
    gives no row.  Distinct words are dealt to ``buckets`` groups, by default as
    many as the session's shuffle partitions.  ``decoded`` adds a column of that
    name with the bytes that the ids stand for, looked up in the same pass.
    """
    spark = docs.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    id_type = docs.schema[id_col].dataType
    blocks = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("bucket", T.IntegerType()), T.StructField("words", T.BinaryType()),
        T.StructField("ids", T.ArrayType(id_type)), T.StructField("lengths", T.BinaryType()),
        T.StructField("order", T.BinaryType()), T.StructField("dealt", T.BinaryType())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, part, count = regex.compile(PATTERN).findall, TaskContext.get().partitionId(), 0
        names, lengths, orders, known, size = [], [], [], {}, 0

        def rows() -> list[dict]:
            order, words = np.concatenate([np.zeros(0, np.uint32), *orders]), list(known)
            # frequent words get small numbers, which pack well
            by_count = np.argsort(-np.bincount(order, minlength=len(words)), kind="stable")
            number = np.argsort(by_count)
            words = [words[i] for i in by_count]
            dealt = np.array([crc32(word.encode()) % buckets for word in words], np.int64)
            by_bucket = np.argsort(dealt, kind="stable")
            ends = np.cumsum(np.bincount(dealt, minlength=buckets)).tolist()
            block = part << 32 | count
            held = [{"block": block, "ids": names, "lengths": _pack(np.array(lengths)), "dealt": _pack(dealt),
                     "order": _pack(number[order])}]
            for bucket, (a, b) in enumerate(zip([0, *ends], ends, strict=False)):
                if b > a:
                    some = _BETWEEN.join(words[i].encode() for i in by_bucket[a:b])
                    held.append({"block": block, "bucket": bucket, "words": zstandard.compress(some)})
            return held

        for batch in batches:
            kinds = {"block": pa.int64(), "bucket": pa.int32(), "ids": pa.list_(batch.schema.field(0).type),
                     **dict.fromkeys(("words", "lengths", "order", "dealt"), pa.binary())}
            done = 0
            for texts in by_size(batch.column(1), 4 << 20):
                names += batch.column(0).slice(done, len(texts)).to_pylist()
                done += len(texts)
                for text in texts.to_pylist():
                    n = 0
                    for some in slices(text):
                        found = find(some)
                        orders.append(np.fromiter((known.setdefault(word, len(known)) for word in found), np.uint32, len(found)))
                        n += len(found)
                    lengths.append(n)
                size += texts.nbytes
                if size >= _BLOCK_BYTES:
                    yield _rows(blocks, kinds, rows())
                    names, lengths, orders, known, size, count = [], [], [], {}, 0, count + 1
        if names:
            yield _rows(blocks, kinds, rows())

    coded = T.StructType([T.StructField("block", T.LongType()), T.StructField("bucket", T.IntegerType()),
                          T.StructField("counts", T.BinaryType()), T.StructField("tokens", T.BinaryType())])

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, known = _encoding(ranks), {}
        kinds = {"block": pa.int64(), "bucket": pa.int32(), "counts": pa.binary(), "tokens": pa.binary()}
        for batch in batches:
            for row in batch.to_pylist():
                words = zstandard.decompress(row["words"]).split(_BETWEEN)
                for word in words:
                    if word not in known:
                        known[word] = np.array(encoding.encode_ordinary(word.decode()), "<u4").tobytes()
                tokens = [known[word] for word in words]
                yield _rows(coded, kinds, [row | {"counts": _pack(np.array([len(t) // 4 for t in tokens])),
                                                  "tokens": _pack(np.frombuffer(b"".join(tokens), "<u4"))}])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents of one block, handed on in small batches."""
        rows = []
        for batch in batches:
            rows += batch.to_pylist()
        kind = batch.schema.field("ids").type.value_type
        (row,) = (r for r in rows if r["order"] is not None)
        found = sorted((r for r in rows if r["order"] is None), key=lambda r: r["bucket"])
        empty = [np.zeros(0, np.uint32)]
        counts = np.concatenate(empty + [_unpack(f["counts"]) for f in found]).astype(np.int64)
        ids = np.concatenate(empty + [_unpack(f["tokens"]) for f in found])
        lengths, starts = np.empty_like(counts), np.empty_like(counts)
        by_bucket = np.argsort(_unpack(row["dealt"]), kind="stable")
        lengths[by_bucket], starts[by_bucket] = counts, np.cumsum(counts) - counts
        order, at, first, texts, size = _unpack(row["order"]), 0, 0, [], 0

        def documents() -> pa.RecordBatch:
            columns = [pa.array(row["ids"][first:first + len(texts)], kind), pa.array(texts, pa.binary())]
            if decoded:
                columns.append(pa.array([_text(ranks, own) for own in texts], pa.binary()))
            return pa.RecordBatch.from_arrays(columns, placed.names)

        for n in _unpack(row["lengths"]).tolist():
            words = order[at:at + n]
            texts.append(gather(ids, starts[words], lengths[words]).tobytes())
            at += n
            size += len(texts[-1])
            if size > _OUT_BYTES:
                yield documents()
                first, texts, size = first + len(texts), [], 0
        if texts:
            yield documents()

    placed = T.StructType([T.StructField("id", id_type), T.StructField("ids", T.BinaryType())]
                          + [T.StructField("decoded", T.BinaryType())] * decoded)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    held = saved(texts.mapInArrow(split, blocks), "bpe-blocks")
    words = held.where("bucket is not null").select("block", "bucket", "words").repartition(buckets, "bucket")
    encoded = words.mapInArrow(encode_words, coded)
    sequences = held.where("bucket is null").select("block", "ids", "lengths", "order", "dealt")
    return encoded.unionByName(sequences, allowMissingColumns=True).groupBy("block").applyInArrow(place, placed).withColumnRenamed("id", id_col)


def _text(ranks: str, tokens: bytes) -> bytes:
    data, starts, lengths = _token_bytes(ranks)
    found = np.frombuffer(tokens, "<u4")
    return b"".join(gather(data, starts[some], lengths[some]).tobytes() for some in np.array_split(found, len(found) // (1 << 20) + 1))


def decode(ids: Column, ranks: str) -> Column:
    """The bytes of each row's tokens, looked up in the vocabulary's table; null for null."""
    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([tokens if tokens is None else _text(ranks, tokens) for tokens in batch.to_pylist()], pa.binary())

    return decoded(ids)
