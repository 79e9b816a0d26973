r"""Token ids of whole texts, as binary little-endian unsigned 32-bit integers.

Tokenizers treat the words of a text separately, so a task splits its texts at
single spaces, encodes each distinct word once and gathers the stored ids.  A
space next to other white space can belong to either neighbour's token; texts
that have one are cut by a pattern that keeps white space together.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode's White_Space characters, which the tokenizers' patterns mean by \s.
SPACE = "\\t-\\r \x85\xa0  -     　"
_CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
_UNCLEAR = f" [{SPACE}]|[{SPACE}] ".replace("\\t-\\r", "\\x09-\\x0d")
_WORD_END = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
_LONG_WORD = 64
_BATCH_BYTES = 8 << 20
_AT_ONCE = 1 << 19
_IDLE_SECONDS = 20.0
_forgetting: Timer | None = None


def slices(text: str, size: int = 1 << 20) -> Iterator[str]:
    """The text in parts of about ``size`` characters, each ending with a whole word."""
    start = 0
    while len(text) - start > size and (cut := _WORD_END.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of ``data`` that begin at ``starts``, one after another."""
    ends = np.cumsum(lengths)
    return data[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if ends.size else 0)]


class WordEncoder:
    """Encodes texts with a tokenizers file, each distinct word once.

    ``joint`` stands between words that are encoded together: it gives exactly
    one token, which no word without ``mark`` can give.
    """

    def __init__(self, path: str, keeps_space: bool, joint: str, mark: str, most_words: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._before = " " if keeps_space else ""
        self._joint, self._mark = joint, mark
        (self._joint_id,) = self._ids(joint)
        self._known: dict[str, bytes] = {}
        self._most_words = most_words

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        plain = [w for w in words if w and self._mark not in w and len(w) <= _LONG_WORD and not w[:2].isspace()]
        found = {}
        for i in range(0, len(plain), 5000):
            some = plain[i:i + 5000]
            ids = self._ids(self._joint.join(some))
            ends = [*(4 * np.flatnonzero(ids == self._joint_id)).tolist(), 4 * len(ids)]
            starts, data = [0, *(end + 4 for end in ends[:-1])], ids.tobytes()
            found.update(zip(some, (data[a:b] for a, b in zip(starts, ends, strict=True)), strict=True))
        found.update((w, self._ids(w).tobytes()) for w in words if w not in found)
        return found

    def words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, encoded by itself."""
        known = self._known
        new = [w for w in words if w not in known]
        if new:
            fresh = self._learn(list(dict.fromkeys(new)))
            if len(known) < self._most_words:  # frequent words come early, so the first ones serve best
                known.update((w, ids) for w, ids in fresh.items() if len(w) <= _LONG_WORD)
            return [known[w] if w in known else fresh[w] for w in words]
        return [known[w] for w in words]

    def _texts(self, texts: pa.Array, end: bytes) -> list[bytes] | pa.Array:
        """Ids of texts that can be cut at every space."""
        split = pc.split_pattern(texts, " ")
        offsets = split.offsets.to_numpy().astype(np.int64)
        coded = split.flatten().dictionary_encode()
        first = coded.take(pa.array(offsets[:-1] - offsets[0])).cast(pa.string()).to_pylist()
        stored = [*self.words([self._before + w for w in coded.dictionary.to_pylist()]), *self.words(first), end]
        at = coded.indices.to_numpy().astype(np.int64)
        at[offsets[:-1] - offsets[0]] = len(coded.dictionary) + np.arange(len(texts))
        at = np.insert(at, offsets[1:] - offsets[0], len(stored) - 1)
        lengths = np.fromiter(map(len, stored), np.int64, len(stored)) // 4
        starts, data = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(stored), "<u4")
        ends, parts, row = offsets[1:] - offsets[0] + np.arange(1, len(texts) + 1), [], 0
        while row < len(texts):
            first = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, first + _AT_ONCE, "right")))
            words = at[first:ends[stop - 1]]
            sizes = lengths[words]
            cuts = np.concatenate(([0], np.cumsum(sizes)[ends[row:stop] - first - 1])) * 4
            parts.append(pa.Array.from_buffers(pa.binary(), stop - row, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(
                gather(data, starts[words], sizes))]))
            row = stop
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    def encode(self, texts: pa.Array, end: bytes) -> pa.Array:
        """Binary ids of each text, followed by ``end``."""
        if not self._before:
            return self._texts(texts, end)
        unclear = pc.match_substring_regex(texts, _UNCLEAR)
        if not pc.any(unclear).as_py():
            return self._texts(texts, end)
        slow = [b"".join(self.words(_CHUNK.findall(t))) + end for t in texts.filter(unclear).to_pylist()]
        both = pa.concat_arrays([self._texts(texts.filter(pc.invert(unclear)), end), pa.array(slow, pa.binary())])
        return both.take(pa.array(np.argsort(np.argsort(unclear.to_numpy(zero_copy_only=False), kind="stable"))))


@lru_cache(maxsize=2)
def word_encoder(path: str, keeps_space: bool) -> WordEncoder:
    """One encoder for each Python worker; its words serve all later tasks."""
    return WordEncoder(path, True, "\n", "\n") if keeps_space else WordEncoder(path, False, "\n\x01\n", "\x01")


@contextmanager
def encoder_in_use(path: str, keeps_space: bool) -> Iterator[WordEncoder]:
    """This Python worker's encoder, which it drops when no task has used one for a while: other jobs need the memory."""
    global _forgetting
    if _forgetting:
        _forgetting.cancel()
    try:
        yield word_encoder(path, keeps_space)
    finally:
        _forgetting = Timer(_IDLE_SECONDS, word_encoder.cache_clear)
        _forgetting.daemon = True
        _forgetting.start()


def by_size(texts: pa.Array, most: int = _BATCH_BYTES) -> Iterator[pa.Array]:
    """The texts in runs of about ``most`` bytes; a longer text makes a run of its own."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def token_ids(text: Column, path: str, end_id: int, keeps_space: bool) -> Column:
    """Ids of each text, then ``end_id``; a null text counts as empty.

    ``keeps_space`` says whether the tokenizer in the file ``path`` is byte-level
    BPE that keeps white space, or drops it.
    """
    end = int(end_id).to_bytes(4, "little")

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with encoder_in_use(path, keeps_space) as encoder:
            for texts in batches:
                parts = [encoder.encode(some, end) for some in by_size(texts)]
                yield pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return encode(F.coalesce(text.cast("string"), F.lit("")))
