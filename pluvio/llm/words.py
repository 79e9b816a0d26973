"""Small helpers for operators that take texts apart into words."""

from __future__ import annotations

import re
from collections.abc import Iterator


def lower_ascii(text: str) -> str:
    """The text with A-Z, and no other letters, in lower case."""
    return text.encode().lower().decode()


def parts(text: str, between: re.Pattern, size: int = 1 << 20) -> Iterator[str]:
    """The text in parts of about ``size`` characters, each but the first starting with a character ``between`` words."""
    start = 0
    while len(text) - start > size and (cut := between.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]
