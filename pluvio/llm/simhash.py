"""SimHash near-duplicates: fingerprints of word shingles, linked by few differing bits.

A fingerprint is cut into ``distance + 3`` blocks, so two fingerprints that
differ in at most ``distance`` bits agree in three whole blocks or more.  Rows
are joined on every choice of three blocks, and the differing bits of each
candidate pair are counted.  Equal fingerprints are handled as one.

Where very many different fingerprints agree in three blocks, pairing them would
grow with the square of their number.  Such a crowd is linked through midpoints
instead: between two fingerprints up to 3 bits apart lies one that is within 1
bit of the first and within 2 bits of the second.  Each fingerprint lists what
lies within 2 bits of it in the blocks they do not share, and all that meet at
such a point are linked to one that is within 1 bit of it.  This yields the same
components, with rows in proportion to the crowd.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.components import components
from pluvio.llm.work import saved

BITS = 64
SHARED = 3
_RUN = 1 << 16


def fingerprint(data: bytes | None, shingle_words: int, seed: int) -> int:
    """The unsigned 64-bit SimHash of a UTF-8 text; 0 if it has no word."""
    text = np.frombuffer(data or b"", np.uint8)
    space = (text == 32) | ((text >= 9) & (text <= 13))
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    lengths = edges[1::2] - edges[::2]
    if not lengths.size:
        return 0
    keep = ~space
    keep[edges[1:-1:2]] = True  # one space after each word but the last
    lower = np.where((text >= 65) & (text <= 90), text + 32, np.where(space, 32, text)).astype(np.uint8)
    words = lower[keep].tobytes()
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    size = min(shingle_words, lengths.size)
    starts, ends = starts[:lengths.size - size + 1].tolist(), ends[size - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for i in range(0, len(starts), _RUN):
        hashes = np.array([digest(words[a:b], seed) for a, b in zip(starts[i:i + _RUN], ends[i:i + _RUN], strict=True)], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def simhash(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """Fingerprint of each text as bigint.

    A-Z are lower-cased, words are runs of characters other than ASCII white
    space, and every shingle counts as often as it occurs.  A text with fewer
    words than a shingle is one shingle; one without words, or null, gives 0.
    """
    @F.arrow_udf("bigint")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words, seed) for t in texts), np.uint64, len(texts))
            yield pa.array(values.view(np.int64))

    return encode(text.cast("string").cast("binary"))


def _masks(distance: int) -> list[int]:
    """Bit masks of every choice of SHARED blocks."""
    edges = [BITS * i // (distance + SHARED) for i in range(distance + SHARED + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(blocks, SHARED)]


def _signed(value: int) -> int:
    return value - (value >> 63 << 64)


def _links_in_crowds(crowds: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) among rows (fp, choice, shared), by way of midpoints."""
    near = distance // 2
    flips = []
    for choice, mask in enumerate(_masks(distance)):
        free = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
        flips += [(choice, bits, _signed(sum(some))) for bits in range(distance - near + 1) for some in combinations(free, bits)]
    table = crowds.sparkSession.createDataFrame(flips, "choice int, bits int, flip bigint").groupBy("choice").agg(
        F.collect_list(F.struct("bits", "flip")).alias("flips"))
    # one row for each choice of blocks, whatever the data
    points = crowds.join(F.broadcast(table), "choice").select("choice", "fp", F.explode("flips").alias("at")).select(
        "choice", "fp", "at.bits", F.col("fp").bitwiseXOR(F.col("at.flip")).alias("point"))
    hubs = points.where(F.col("bits") <= near).groupBy("choice", "point").agg(F.min("fp").alias("hub"))
    return points.join(hubs, ["choice", "point"]).where("fp != hub").select(F.col("fp").alias("a"), F.col("hub").alias("b"))


def close_links(fingerprints: DataFrame, distance: int = 3, crowd: int = 1000) -> DataFrame:
    """Links (a, b) that join all of the distinct bigints ``fp`` up to ``distance`` bits apart.

    Every link holds, and every close pair is joined by one or more links.
    Choices of blocks on which more than ``crowd`` fingerprints agree are linked
    through midpoints, all others pair by pair.
    """
    blocks = fingerprints.select("fp", F.posexplode(F.array(*[
        F.col("fp").bitwiseAND(F.lit(_signed(mask))) for mask in _masks(distance)])).alias("choice", "shared"))
    sizes = blocks.groupBy("choice", "shared").agg(F.count("*").alias("size")).where("size > 1")
    met = saved(blocks.join(sizes, ["choice", "shared"]), "simhash-blocks")
    few = met.where(F.col("size") <= crowd)
    pairs = few.select("choice", "shared", F.col("fp").alias("a")).join(
        few.select("choice", "shared", F.col("fp").alias("b")), ["choice", "shared"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
    return pairs.select("a", "b").union(_links_in_crowds(met.where(F.col("size") > crowd), distance))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3, seed: int = 42, id_col: str = "doc_id",
                    text_col: str = "text", crowd: int = 1000) -> DataFrame:
    """Each row's id, ``fingerprint`` (bigint) and ``component_id``, its group's smallest id.

    A row without close others is a group of its own.  Texts without words have
    fingerprint 0 and are linked like all others.  Rows with a null id keep their
    place and take the group's smallest known id, if any; repeated rows stay.
    Other columns are ignored, an empty table gives no row.
    """
    rows = saved(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle_words, seed).alias("fp")), "simhash")
    firsts = rows.groupBy("fp").agg(F.min("id").alias("first"))
    groups = components(close_links(firsts.select("fp"), distance, crowd))
    members = groups.join(firsts, F.col("node") == F.col("fp"))
    smallest = members.groupBy("component").agg(F.min("first").alias("smallest"))
    linked = members.join(smallest, "component").select("fp", "smallest")
    named = firsts.join(linked, "fp", "left").select("fp", F.coalesce("smallest", "first").alias("component_id"))
    return rows.join(named, "fp").select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3, seed: int = 42, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The row with the smallest id of each group of near-duplicates, with all its columns.

    A null id counts as larger than any other.  Rows that are equal in all
    columns are one row.
    """
    values = [docs[name] for name in docs.columns]
    keyed = docs.select("*", F.xxhash64(*values).alias("_row_a"), F.xxhash64(F.lit(1), *values).alias("_row_b"))
    rows = keyed.select(F.struct(F.col(id_col).isNull().alias("unknown"), F.col(id_col).alias("id"), "_row_a", "_row_b").alias("row"),
                        F.col(text_col).alias("text"))
    groups = near_duplicates(rows, shingle_words, distance, seed, "row", "text")
    chosen = groups.where("row = component_id").select("row._row_a", "row._row_b").distinct()
    equal = Window.partitionBy("_row_a", "_row_b").orderBy("_row_a")
    return keyed.join(chosen, ["_row_a", "_row_b"], "left_semi").withColumn("_copy", F.row_number().over(equal)).where(
        "_copy = 1").select(*docs.columns)
