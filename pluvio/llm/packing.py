"""Packing documents into training sequences by power-of-two decomposition.

Each document's token ids are cut into as many full sequences as fit and then
into the powers of two that make up the rest.  Every piece is a sequence of its
own, so no sequence crosses documents and none needs padding; training batches
take sequences of one length, which ``write_buckets`` stores together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.tokens import token_ids


def _pieces(ids: Column, longest: int) -> Column:
    """Array of (start, length, ids) for binary ids, longest pieces first."""
    n = (F.octet_length(ids) / 4).cast("long")
    full = F.floor(n / longest)
    rest = n - full * longest
    whole = F.when(full > 0, F.transform(F.sequence(F.lit(0).cast("long"), full - 1), lambda i: F.struct(
        (i * longest).alias("start"), F.lit(longest).cast("long").alias("length"))))
    powers = [1 << bit for bit in reversed(range(longest.bit_length() - 1))]
    binary = F.filter(F.array(*[F.struct(
        (full * longest + rest - rest % (2 * power)).alias("start"), F.lit(power).cast("long").alias("length"))
        for power in powers]), lambda piece: rest.bitwiseAND(piece["length"]) > 0)
    return F.transform(F.concat(F.coalesce(whole, F.array().cast("array<struct<start:bigint,length:bigint>>")), binary),
                       lambda piece: F.struct(
        piece["start"].alias("start"), piece["length"].alias("length"),
        F.substring(ids, (4 * piece["start"] + 1).cast("int"), (4 * piece["length"]).cast("int")).alias("ids")))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, longest: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text", keeps_space: bool = False) -> DataFrame:
    """One row per piece: id, start, length, ids, doc_tokens, sequence_id, offset, bucket.

    ``ids`` holds little-endian unsigned 32-bit integers; ``end_id`` closes each
    document; ``longest`` must be a power of two.  ``bucket`` is the length of
    the sequence.  Null and empty texts give a sequence holding only ``end_id``.
    Repeated rows are packed as often as they occur.  Other columns are ignored,
    an empty table gives no row.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    encoded = docs.select(F.col(id_col), token_ids(F.col(text_col), tokenizer, end_id, keeps_space).alias("_ids"))
    cut = encoded.select(id_col, (F.octet_length("_ids") / 4).cast("long").alias("doc_tokens"),
                         F.explode(_pieces(F.col("_ids"), longest)).alias("_piece"))
    return cut.select(id_col, "_piece.start", "_piece.length", "_piece.ids", "doc_tokens",
                      F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
                      F.col("_piece.length").alias("bucket"))


def write_buckets(packed: DataFrame, path: str) -> None:
    """Store the sequences of each length in a folder of their own under ``path``."""
    packed.write.partitionBy("bucket").parquet(path)
