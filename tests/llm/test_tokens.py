"""Packing, token storage and byte-level BPE against the tokenizer libraries themselves."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvio.llm import byte_bpe, tokens
from pluvio.llm.packing import pack_documents, write_buckets
from pluvio.llm.token_store import from_planes, read_tokens, to_planes, write_tokens


def library_ids(path: str, text: str | None, end: list[int]) -> tuple[int, ...]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return (*tokenizer.encode(text or "", add_special_tokens=False).ids, *end)


def numbers(data: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(data, "<u4").tolist())


def noise(spark, rows: int):
    letters = random.Random(4)
    made = ["".join(letters.choice("ab'1! \n\té ") for _ in range(letters.randint(0, 40))) for _ in range(rows)]
    return spark.createDataFrame(list(enumerate(made, 100)), "doc_id long, text string")


def test_packed_pieces_make_up_each_document(spark, texts, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    docs = texts.select("doc_id", "text").union(noise(spark, 300))
    packed = pack_documents(docs, path).collect()
    starts = [i for i, row in enumerate(packed) if row["start"] == 0]
    found = []
    for a, b in zip(starts, [*starts[1:], len(packed)], strict=True):
        pieces = packed[a:b]
        assert [p["start"] for p in pieces] == np.cumsum([0, *(p["length"] for p in pieces[:-1])]).tolist()
        ids = numbers(b"".join(p["ids"] for p in pieces))
        assert {p["doc_tokens"] for p in pieces} == {len(ids)}
        found.append((pieces[0]["doc_id"], ids))
    assert Counter(found) == Counter((row["doc_id"], library_ids(path, row["text"], [1])) for row in docs.collect())
    assert all(row["length"] & (row["length"] - 1) == 0 and row["length"] <= 2048 and row["offset"] == 0 for row in packed)
    assert len({row["sequence_id"] for row in packed}) == len(packed)


def test_packing_edges(spark, texts, tokenizers, tmp_path):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    assert pack_documents(texts.limit(0), path).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(texts, path, longest=1000)
    packed = pack_documents(texts, path, longest=64)
    write_buckets(packed, str(tmp_path / "buckets"))
    stored = spark.read.parquet(str(tmp_path / "buckets"))
    assert stored.where("bucket != length").count() == 0
    assert stored.count() == packed.count()


def test_planes_round_trip():
    ids = np.array([0, 1, 255, 256, 65_535, 2 ** 32 - 1], "<u4")
    assert from_planes(to_planes(ids)).tolist() == ids.tolist()
    assert from_planes(to_planes(ids[:0])).tolist() == []


@pytest.mark.parametrize("block", [7, 1 << 16])
def test_stored_tokens_read_back(spark, texts, tokenizers, tmp_path, block):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    docs = texts.where("length(text) < 10000 or text is null").unionByName(noise(spark, 60), allowMissingColumns=True)
    write_tokens(docs, str(tmp_path / "tokens"), path, block=block)
    found = read_tokens(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    assert Counter((row["id"], numbers(row["ids"])) for row in found) == Counter(
        (row["doc_id"], library_ids(path, row["text"], [2])) for row in docs.collect())
    known = [row["id"] for row in found if row["id"] is not None]
    assert known == sorted(known)
    assert [row["start"] for row in found] == np.cumsum([0, *(row["n_tokens"] for row in found[:-1])]).tolist()


def test_empty_token_store(spark, texts, tokenizers, tmp_path):
    write_tokens(texts.limit(0), str(tmp_path / "none"), os.path.join(tokenizers, "byte_bpe_50k.json"))
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_byte_bpe_matches_tiktoken_and_decodes(spark, texts, tokenizers):
    ranks = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    library = byte_bpe._encoding(ranks)
    docs = texts.select("doc_id", "text").union(noise(spark, 300))
    coded = byte_bpe.encode(docs, ranks, buckets=5)
    found = coded.select("doc_id", "ids", byte_bpe.decode(F.col("ids"), ranks).alias("bytes")).collect()
    assert Counter((row["doc_id"], numbers(row["ids"]), bytes(row["bytes"])) for row in found) == Counter(
        (row["doc_id"], tuple(library.encode_ordinary(row["text"] or "")), (row["text"] or "").encode()) for row in docs.collect())
    assert byte_bpe.encode(texts.limit(0), ranks).count() == 0


def test_an_idle_worker_drops_its_encoder(monkeypatch):
    monkeypatch.setattr(tokens, "_IDLE_SECONDS", 0.2)
    tokens.word_encoder.cache_clear()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for _ in range(2):
        with tokens.encoder_in_use(path, False):
            pass
    assert tokens.word_encoder.cache_info().currsize == 1
    tokens._forgetting.join()
    assert tokens.word_encoder.cache_info().currsize == 0
