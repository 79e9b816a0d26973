"""Spelling variants, importance resampling and quality rules against plain versions, on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from pluvio.llm.quality import BAD, GOOD, judged, probably_good
from pluvio.llm.resampling import resampled
from pluvio.llm.spelling import nearest_forms, spelling_variants


def edits_apart_by_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    found = {}
    for word, n in counts.items():
        near = [other for other in counts if edits_apart_by_one(word, other)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 5 * n else None
        found[word] = (form, n, len(near), counts[form] if form else None)
    return found


def test_spelling_variants_match_brute_force(spark, texts):
    draw, counts = random.Random(8), {}
    for _ in range(60):
        word = "".join(draw.choice("aabé") for _ in range(draw.randint(6, 8)))
        counts[word] = draw.choice([4, 5, 6, 30, 150, 800])
    chain = {"steamer": 5, "steamed": 25, "steaked": 125, "sneaked": 625, "sneakes": 3125, "lettter": 7, "letter": 900, "x" * 70: 5, "x" * 71: 30}
    counts |= chain
    rows = [(i, " 1".join(w.upper().replace("É", "é") if i % 3 == 0 else w for w in [word] * n)) for i, (word, n) in enumerate(counts.items())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(texts.where("text is null or text = ''").select("doc_id", "text"))
    counts = {word: n for word, n in counts.items() if n >= 5}
    expected = plain_variants(counts)
    found = {row["word"]: row for row in spelling_variants(docs).collect()}
    assert {w: (r["form"], r["n"], r["n_near"], r["form_n"]) for w, r in found.items()} == expected
    for word, row in found.items():
        while expected[word][0]:
            word = expected[word][0]
        assert row["root"] == word
    assert found["steamer"]["root"] == "sneakes"
    assert spelling_variants(texts.limit(0)).count() == 0
    assert spelling_variants(texts).where("word = 'xxxx'").count() == 0


def test_near_words_of_one_alone(spark):
    (row,) = nearest_forms(spark.createDataFrame([("aaaaaa", 9)], "word string, n long")).collect()
    assert (row["n_near"], row["near"], row["near_n"]) == (0, None, None)


def plain_runs(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(run.encode()) % 10_000 for run in words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]]


def test_resampling_matches_brute_force(spark, texts):
    draw = random.Random(4)
    vocabulary = ["river", "Stone", "été", "x1", "中文", "a", "THE", "of", "data"]
    rows = [(i, " ".join(draw.choice(vocabulary[i % 4:]) for _ in range(draw.randint(15, 60))) + ".") for i in range(100, 220)]
    rows += [(500, "Data, of-the river " * 150_000), (100, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(texts.select("doc_id", "text"))
    target = [("x", "Of data the river; of data."), ("y", None), ("y", "the river")]
    found = resampled(docs, spark.createDataFrame(target, "item_id string, text string")).collect()

    rows = [(row["doc_id"], *plain_runs(row["text"])) for row in docs.collect()]
    have, want = Counter(b for _, _, runs in rows for b in runs), Counter(b for _, text in target for b in plain_runs(text)[1])
    size, wanted = sum(have.values()) + 10_000, sum(want.values()) + 10_000
    expected, drawn = [], []
    for id_, n_words, runs in rows:
        weight = sum(math.floor(1000 * math.log((want[b] + 1) * size / ((have[b] + 1) * wanted))) for b in runs) // max(len(runs), 1)
        h = int(hashlib.sha256(f"7:{'' if id_ is None else id_}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append((id_, len(runs), weight, score))
        drawn += [(-score, id_)] if n_words >= 20 else []
    key = lambda row: tuple(-1 if value is None else value for value in row)
    assert sorted(((r["doc_id"], r["n_features"], r["weight"], r["score"]) for r in found), key=key) == sorted(expected, key=key)
    ranked = sorted((r["rank"], r["doc_id"]) for r in found if r["rank"])
    assert ranked == list(enumerate([id_ for _, id_ in sorted(drawn)][:len(drawn) // 4], 1))
    assert resampled(docs.limit(0), docs).count() == 0


def plain_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_match_brute_force(spark, texts):
    draw = random.Random(3)
    made = ["".join(draw.choice(["a ", "b", "é\n", "\n", " ", "#", "a b c ", "\x0b", "😀"]) for _ in range(draw.randint(0, 200))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(made, 50)), "doc_id long, text string").union(texts.select("doc_id", "text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = judged(docs).select("doc_id", *names, "base_failed", "kept").collect()
    expected = [(row["doc_id"], *plain_counts(row["text"])) for row in docs.collect()]
    key = lambda row: tuple(-1 if value is None else value for value in row)
    assert sorted((tuple(row)[:6] for row in found), key=key) == sorted(expected, key=key)
    for row in found:
        assert row["base_failed"] == (row["n_words"] < 50 or 100 * row["n_repeat_words"] > 50 * row["n_words"])
        assert not (row["base_failed"] and row["kept"])
    assert judged(docs.limit(0)).count() == 0


def test_votes_tell_good_from_bad_texts(spark):
    draw = np.random.default_rng(5)
    good = draw.random(20_000) < 0.85
    accuracy = np.array([[0.9, 0.6, 0.5, 0.7], [0.99, 0.95, 0.97, 0.9]])  # on bad and on good texts
    right = draw.random((len(good), 4)) < accuracy[good.astype(int)]
    votes = np.where(right == good[:, None], GOOD, BAD) * (draw.random(right.shape) < 0.9)
    cases, counts = np.unique(votes, axis=0, return_counts=True)
    known = {tuple(case): p for case, p in zip(cases.tolist(), probably_good(cases, counts), strict=True)}
    found = np.array([known[tuple(v)] >= 0.5 for v in votes.tolist()])
    assert (found == good).mean() > 0.96


@pytest.mark.parametrize("junk", ["{}!!", "{}$$$ |"])
def test_quality_drops_junk_and_keeps_prose(spark, junk):
    draw = random.Random(1)
    rows = []
    for i in range(300):
        words = ["".join(draw.choice("aeionrst") for _ in range(draw.randint(2, 9))) for _ in range(120)]
        text = " ".join(w + "." * (j % 9 == 8) for j, w in enumerate(words))
        rows.append((i, " ".join(junk.format(w.upper()) for w in words) if i % 10 == 0 else text))
    kept = judged(spark.createDataFrame(rows, "doc_id long, text string")).where("kept").select("doc_id").collect()
    assert {row[0] for row in kept} == {i for i in range(300) if i % 10}
