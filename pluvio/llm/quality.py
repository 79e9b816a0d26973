"""Quality of texts by weak supervision: rules vote, and their agreement says how far to trust each.

A rule votes that a text is good or bad, or abstains.  No rule decides alone:
expectation-maximisation estimates from all texts' votes how often each rule
is right on good texts and on each kind of bad ones, and how many texts are good.  A text stays if it is
probably good given its votes.  Texts with equal votes are one case, so the
estimation works on a table whose size depends only on the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.tokens import by_size
from pluvio.llm.work import saved

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals", "n_stops")
_BATCH_BYTES = 4 << 20
GOOD, BAD = 1, 2


def _numbered(values: pa.Array) -> np.ndarray:
    """The place of each value among the distinct ones."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _in_repeats(words: np.ndarray, text: np.ndarray, size: int = 3) -> np.ndarray:
    """Whether each word is in a window of ``size`` words that occurs again in its text."""
    n = len(words) - size + 1
    marked = np.zeros(len(words), bool)
    if n < 1:
        return marked
    windows, base = text[:n], int(words.max()) + 1
    for i in range(size):  # numbered anew at each word, so that the numbers stay small
        windows = _numbered(pa.array(windows * base + words[i:n + i]))
    whole = text[:n] == text[size - 1:]
    again = whole & (np.bincount(windows[whole], minlength=n)[windows] > 1)
    for i in range(size):
        marked[i:n + i] |= again
    return marked


def text_counts(texts: pa.Array) -> np.ndarray:
    """A row of COUNTS for each text in a binary array of UTF-8.

    Words are runs of characters other than ASCII white space, n_letters counts all
    characters beyond ASCII, n_stops the words that end with . ! or ?.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    in_word = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(in_word & (edge[:-1] | ~np.concatenate(([False], in_word[:-1]))[:len(data)]))
    ends = np.flatnonzero(in_word & (edge[1:] | ~np.concatenate((in_word[1:], [False]))[:len(data)])) + 1
    first = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    places = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int64)
    words = _numbered(pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(data[in_word])]))
    repeated, stops = _in_repeats(words, text), np.isin(data[ends - 1], list(b".!?"))
    chars = (data & 0xC0) != 0x80
    capital = (data >= 65) & (data <= 90)
    letter = capital | ((data >= 97) & (data <= 122)) | (chars & (data >= 128))
    chars &= in_word
    symbol = np.isin(data, list(SYMBOLS))
    rows = np.zeros((len(texts), len(COUNTS)), np.int64)
    for i, value in enumerate(texts):
        own, mine = slice(offsets[i], offsets[i + 1]), slice(first[i], first[i + 1])
        lines = [line for line in value.as_py().split(b"\n") if not line.isspace() and line]
        rows[i] = (first[i + 1] - first[i], np.count_nonzero(chars[own]), np.count_nonzero(symbol[own]), len(lines) - len(set(lines)),
                   np.count_nonzero(repeated[mine]), len(lines), np.count_nonzero(letter[own]), np.count_nonzero(capital[own]),
                   np.count_nonzero(stops[mine]))
    return rows


def counts_of(text: Column) -> Column:
    """A struct of COUNTS for each text; null counts as empty."""
    @F.arrow_udf("struct<" + ",".join(f"{name}:long" for name in COUNTS) + ">")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *map(text_counts, by_size(texts, _BATCH_BYTES))])
            yield pa.StructArray.from_arrays([pa.array(column) for column in rows.T.copy()], COUNTS)

    return counted(F.coalesce(text.cast("string"), F.lit("")).cast("binary"))


# Each rule looks at one count by another.  It votes for a good text if their ratio lies in the
# first range, for a bad one if it lies outside the second, and else abstains.
RULES = (
    ("word_chars", "n_words", (3, 10), (2.5, 15)),
    ("n_symbols", "n_words", (0, 0.02), (0, 0.1)),
    ("n_dup_lines", "n_lines", (0, 0.1), (0, 0.5)),
    ("n_repeat_words", "n_words", (0, 0.1), (0, 0.3)),
    ("n_letters", "word_chars", (0.85, 1), (0.5, 1)),
    ("n_capitals", "n_letters", (0, 0.15), (0, 0.4)),
    ("n_stops", "n_words", (0.01, 0.25), (0.001, 0.5)),
)


def _votes() -> Column:
    """All rules' votes as one number, a digit to the base 3 for each."""
    def vote(part: str, whole: str, good: tuple[float, float], fair: tuple[float, float]) -> Column:
        ratio = F.col(part) / F.greatest(F.col(whole), F.lit(1))
        return F.when(ratio.between(*good), GOOD).when(~ratio.between(*fair), BAD).otherwise(0)

    return reduce(lambda done, rule: done * 3 + vote(*rule), RULES, F.lit(0))


def probably_good(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a text is good, for each row of votes, which ``counts`` texts share.

    A bad text has one of several faults, each named after the rule that sees it
    (nine times in ten at least), as texts full of symbols need not repeat themselves.  How
    often the rules vote "bad" on good texts and on texts with each fault, and how common
    these are, is estimated from all votes, starting from mostly good texts and mostly right rules.
    """
    cast, bad = (votes > 0).astype(float), (votes == BAD).astype(float)
    rules = votes.shape[1]
    own = np.eye(rules + 1, rules, -1) > 0
    start = np.where(own, 0.95, 0.05)  # row 0: good texts
    says_bad, share = start, np.array([0.8] + [0.2 / rules] * rules)
    for _ in range(rounds):
        fit = bad @ np.log(says_bad).T + (cast - bad) @ np.log(1 - says_bad).T + np.log(share)
        posterior = np.exp(fit - fit.max(1, keepdims=True))
        posterior /= posterior.sum(1, keepdims=True)
        weight = (posterior * counts[:, None]).T
        # one made-up text of each kind keeps all estimates between 0 and 1
        says_bad = (weight @ bad + start) / (weight @ cast + 1)
        says_bad[own] = np.maximum(says_bad[own], 0.9)
        share = (weight.sum(1) + 1) / (counts.sum() + rules + 1)
    return posterior[:, 0]


def judged(docs: DataFrame, least_words: int = 50, most_repeated: int = 50, least_probability: float = 0.5, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Each row's id, COUNTS, ``base_failed``, ``quality`` (probability that the text is good) and ``kept``.

    Texts with fewer than ``least_words`` words or more than ``most_repeated`` per
    cent of words in repeats fail whatever the rules say.  Null and empty texts fail; repeated rows and
    null ids stay; other columns are ignored; an empty table gives no row.
    """
    counted = saved(docs.select(F.col(id_col).alias("id"), counts_of(F.col(text_col)).alias("counts")).select("id", "counts.*").withColumn(
        "votes", _votes()), "text-counts")
    # at most 3 to the power of the number of rules, whatever the data
    cases = counted.groupBy("votes").agg(F.count("*").alias("n")).orderBy("votes").toArrow()
    numbers = cases["votes"].to_numpy()
    votes = numbers[:, None] // 3 ** np.arange(len(RULES))[::-1] % 3
    quality = probably_good(votes, cases["n"].to_numpy()) if len(numbers) else np.zeros(0)
    known = docs.sparkSession.createDataFrame(pa.table([cases["votes"], pa.array(quality)], ["votes", "quality"]))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return counted.join(F.broadcast(known), "votes").select(
        F.col("id").alias(id_col), *COUNTS, failed.alias("base_failed"), "quality", (~failed & (F.col("quality") >= least_probability)).alias("kept"))
