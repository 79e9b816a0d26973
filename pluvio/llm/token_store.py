"""Token ids on disk as byte planes, with a chunk index.

Documents are put in order of their ids and their tokens form one stream, cut
into fixed-size blocks.  Byte 0 of all ids in a block makes up one plane, byte 1
the next, and so on; each plane is compressed by itself, since high bytes repeat
far more than low ones.  Spark's Parquet writer holds the blocks, so lost tasks
are written again safely and any file system that Spark knows will do.

``blocks``: part, block, first (position in the part), size, planes, and the
documents in the block.  ``index``: part, block, start (position in the whole
stream), size, bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.tokens import by_size, word_encoder

WIDTH = 4


def to_planes(ids: np.ndarray) -> list[bytes]:
    pack = zstandard.ZstdCompressor(level=3).compress
    return [pack(plane.tobytes()) for plane in ids.astype("<u4").view(np.uint8).reshape(-1, WIDTH).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor().decompress
    return np.stack([np.frombuffer(unpack(plane), np.uint8) for plane in planes], axis=1).reshape(-1).view("<u4")


def _schema(id_type: T.DataType) -> T.StructType:
    longs = T.ArrayType(T.LongType())
    return T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("block", T.LongType()), T.StructField("first", T.LongType()),
        T.StructField("size", T.LongType()), T.StructField("planes", T.ArrayType(T.BinaryType())),
        T.StructField("ids", T.ArrayType(id_type)), T.StructField("starts", longs), T.StructField("lengths", longs)])


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, block: int = 1 << 16, keeps_space: bool = True,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts, each closed by ``end_id``, and write them below ``path`` in ascending order of id.

    Null ids come first and rows with equal ids in a fixed but arbitrary order.
    A null text counts as empty, other columns are ignored, and an empty table
    gives empty files.
    """
    end = int(end_id).to_bytes(4, "little")
    schema = _schema(docs.schema[id_col].dataType)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer, keeps_space), TaskContext.get().partitionId()
        held, names, starts, lengths = [], [], [], []
        count = first = at = 0  # blocks written, their ids, and all ids so far

        def full(ids: np.ndarray) -> pa.RecordBatch:
            inside = [i for i, s in enumerate(starts) if s < first + len(ids)]
            row = [part, count, first, len(ids), to_planes(ids), [names[i] for i in inside],
                   [starts[i] for i in inside], [lengths[i] for i in inside]]
            return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, kinds, strict=True)], schema.names)

        for batch in batches:
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.binary()), pa.list_(batch.schema.field(0).type),
                     pa.list_(pa.int64()), pa.list_(pa.int64())]
            done = 0
            for texts in by_size(batch.column(1)):
                encoded = encoder.encode(texts, end).to_pylist()
                names += batch.column(0).slice(done, len(texts)).to_pylist()
                done += len(texts)
                for ids in encoded:
                    starts.append(at)
                    lengths.append(len(ids) // WIDTH)
                    at += lengths[-1]
                held.append(np.frombuffer(b"".join(encoded), "<u4"))
                if at - first < block:
                    continue
                stream = np.concatenate(held)
                for i in range(0, len(stream) - block + 1, block):
                    yield full(stream[i:i + block])
                    count, first = count + 1, first + block
                    keep = next((i for i, s in enumerate(starts) if s + lengths[i] > first), len(starts))
                    del names[:keep], starts[:keep], lengths[:keep]
                held = [stream[len(stream) // block * block:]]
        if at > first:
            yield full(np.concatenate(held))

    ordered = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).withColumn(
        "tie", F.monotonically_increasing_id()).repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
    written = os.path.join(path, "blocks")
    # the planes are compressed already
    ordered.mapInArrow(blocks, schema).write.option("compression", "uncompressed").parquet(written)
    sizes = docs.sparkSession.read.schema(schema).parquet(written).select(
        "part", "block", "first", "size", F.aggregate("planes", F.lit(0).cast("long"), lambda n, p: n + F.octet_length(p)).alias("bytes"))
    # one row for each part, however large the parts are
    parts = sizes.groupBy("part").agg(F.sum("size").alias("ids")).withColumn(
        "before", F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    sizes.join(parts, "part").select("part", "block", (F.coalesce("before", F.lit(0)) + F.col("first")).alias("start"), "size",
                                     "bytes").write.parquet(os.path.join(path, "index"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Each document's id, start (ids of all documents before it), n_tokens and ids, from the files of ``write_tokens``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(os.path.join(path, "blocks"))
    id_type = stored.schema["ids"].dataType.elementType
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("id", id_type), T.StructField("at", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("first", T.LongType()),
                           T.StructField("ids", T.BinaryType())])

    def pieces(whole: bool):
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kind = batch.schema.field("ids").type.value_type
                for row in batch.to_pylist():
                    first, size = row["first"], row["size"]
                    docs = [(i, s, n) for i, s, n in zip(row["ids"], row["starts"], row["lengths"], strict=True)
                            if whole == (s >= first and s + n <= first + size)]
                    if not docs:
                        continue
                    data = from_planes(row["planes"]).tobytes()
                    cuts = [(max(s - first, 0), min(s + n - first, size)) for _, s, n in docs]
                    columns = [[row["part"]] * len(docs), *zip(*docs, strict=True), [first] * len(docs),
                               [data[WIDTH * a:WIDTH * b] for a, b in cuts]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (
                        pa.int32(), kind, pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)], schema.names)
        return stored.select("part", "first", "size", "planes", "ids", "starts", "lengths").mapInArrow(read, schema)

    # only documents that cross the edge of a block are put together again
    crossing = pieces(whole=False).groupBy("part", "at").agg(F.first("id").alias("id"), F.first("n_tokens").alias("n_tokens"), F.array_sort(
        F.collect_list(F.struct("first", "ids"))).alias("found")).select("part", "id", "at", "n_tokens", F.aggregate(
            "found", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"])).alias("ids"))
    parts = spark.read.parquet(os.path.join(path, "index")).where("block = 0").select("part", "start")
    return pieces(whole=True).select("part", "id", "at", "n_tokens", "ids").union(crossing).join(parts, "part").select(
        "id", (F.col("start") + F.col("at")).alias("start"), "n_tokens", "ids")
