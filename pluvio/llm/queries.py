"""Jobs over a folder of tables: each applies one operator to a whole table.

A job takes a Spark session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``embeddings.parquet`` or ``pages.parquet``.  Tokenizer files
are read from the folder named by the environment variable TOKENIZER_DIR, which
all executors must be able to read.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm import byte_bpe
from pluvio.llm.licenses import license_notices
from pluvio.llm.main_text import fit_blocks, main_text
from pluvio.llm.multi_index import nearest
from pluvio.llm.packing import pack_documents
from pluvio.llm.pii import find_personal_data, fit_judge, labelled_candidates
from pluvio.llm.quality import judged
from pluvio.llm.resampling import resampled
from pluvio.llm.simhash import near_duplicates
from pluvio.llm.token_store import read_tokens, write_tokens
from pluvio.llm.top_k import top_k
from pluvio.llm.toxicity import Machine, fit_toxicity, toxicity
from pluvio.session import output_path

TOXIC_FROM = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents as sequences of a power-of-two length up to 2048 tokens, without padding."""
    packed = pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id of its group of near-duplicates."""
    return near_duplicates(_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest whole-number inner products of every twentieth vector with all others."""
    vectors = _table(spark, folder, "embeddings")
    return top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return byte_bpe.encode(_table(spark, folder, "documents"), ranks, decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth vector."""
    vectors = _table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences whose notices stand in each document, comma-joined, with the number of notices and the best score."""
    found = license_notices(_table(spark, folder, "documents"))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"),
                        F.array_join(F.array_sort(F.array_distinct("notices.license")), ",").alias("licenses"),
                        F.array_max("notices.score").alias("best_score"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts of the fixed formats, their digest, and all spans."""
    found = find_personal_data(_table(spark, folder, "documents"), fit_judge(labelled_candidates(spark)))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
                        _joined(F.concat("base", "added")).alias("spans"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' ids written as byte planes in order of doc_id and read back: position, number and digest."""
    path = output_path(spark, "tokens")
    write_tokens(_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_tokens(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's main text without menus, adverts and other surroundings."""
    text = main_text(F.col("html"), fit_blocks(spark))
    return _table(spark, folder, "pages").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, whose labels are never learned."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def toxicity_machine(spark: SparkSession, docs: DataFrame, folder: str) -> Machine:
    return fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, and whether it counts as toxic."""
    docs = _table(spark, folder, "documents")
    score = toxicity(docs, toxicity_machine(spark, docs, folder))
    return docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents drawn to resemble the benchmark's texts: each document's weight, score and rank."""
    return resampled(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality counts, whether it fails the fixed limits, and whether the voting rules keep it."""
    return judged(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
