"""Words of UTF-8 texts, by the classes of their bytes."""

from __future__ import annotations

import re


class Words:
    """Splits texts into the longest runs of the given bytes, with A-Z lower-cased.

    ``kept`` is a byte class of a regular expression, such as ``rb"A-Za-z\\x80-\\xff"``.
    """

    def __init__(self, kept: bytes):
        self.pattern = re.compile(b"[" + kept + b"]+")
        self.fold = bytes(b if self.pattern.match(bytes([b])) else 32 for b in range(256)).lower()

    def __call__(self, text: bytes | None) -> list[bytes]:
        return text.translate(self.fold).split() if text else []

    def places(self, text: bytes, spans: list) -> list[tuple[int, int]]:
        """Where spans of words (first, before end) begin and end, counted in characters."""
        at = [m.span() for m in self.pattern.finditer(text)]
        return [(len(text[: at[a][0]].decode()), len(text[: at[b - 1][1]].decode())) for a, b in spans]


LETTERS = Words(rb"A-Za-z\x80-\xff")
LETTERS_AND_DIGITS = Words(rb"0-9A-Za-z\x80-\xff")
