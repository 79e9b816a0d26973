"""Cleans a corpus for training: each stage works on what the one before it kept.

Toxic documents go, one document of each group of near-duplicates stays, personal
data is replaced by its kind, and the rest is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.packing import pack_documents
from pluvio.llm.pii import fit_judge, labelled_candidates, redact
from pluvio.llm.queries import TOXIC_FROM, tokenizer_file, toxicity_machine
from pluvio.llm.simhash import drop_near_duplicates
from pluvio.llm.toxicity import toxicity
from pluvio.llm.work import saved


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold; null and empty texts are scored like all others."""
    return docs.where(toxicity(docs, toxicity_machine(spark, docs, sf_dir)) < TOXIC_FROM)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group whose fingerprints are linked by 3 differing bits or fewer."""
    return drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced and ``n_chars`` counted anew."""
    return redact(docs, fit_judge(labelled_candidates(spark))).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of a power-of-two length, each from one document."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the stored result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
