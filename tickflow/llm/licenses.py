"""Licence texts in documents, found by the word pairs they share with templates.

A passage and a template are compared by the Dice coefficient of their sets of
successive word pairs.  Passages may begin and end at any word.  A text that has too few of
a template's pairs can't hold a similar passage, which rules out most templates at once.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.tables import table, utf8
from tickflow.llm.words import LETTERS_AND_DIGITS

SIMILARITY = 0.8

_RESULT = "array<struct<license: string, similarity: double, first_line: int, last_line: int>>"
_ARROW = pa.list_(pa.struct([("license", pa.string()), ("similarity", pa.float64()), ("first_line", pa.int32()), ("last_line", pa.int32())]))


def license_templates() -> tuple[tuple[str, str], ...]:
    """The bundled templates, as (licence, text); a licence may have several."""
    text = resources.files("tickflow.llm").joinpath("license_templates.txt").read_text()
    parts = [part.partition("\n") for part in text.split("\n=== ")[1:]]
    return tuple((name.strip(), body.strip()) for name, _, body in parts)


def _pairs(words: list[bytes]) -> set[tuple[bytes, ...]]:
    """Successive word pairs; the word itself where there is only one."""
    return set(zip(words, words[1:])) if len(words) != 1 else {(words[0],)}


class Templates:
    """Templates by the word pairs in them."""

    def __init__(self, templates: tuple[tuple[str, str], ...], similarity: float):
        self.names = [name for name, _ in templates]
        self.pairs = [_pairs(LETTERS_AND_DIGITS(text.encode())) for _, text in templates]
        self.similarity = similarity
        self.having: dict[tuple, list[int]] = {}
        for k, own in enumerate(self.pairs):
            for pair in own:
                self.having.setdefault(pair, []).append(k)
        self.single = any(len(pair) == 1 for pair in self.having)

    def passages(self, pairs: list[tuple], k: int) -> list[tuple[float, float, int, int]]:
        """Passages similar to a template: by how much, the similarity, the first pair and the one after the last.

        A passage of n pairs is similar if twice the shared pairs less ``similarity * n`` reaches
        ``similarity`` times the template's pairs.  So a shared pair gains, any
        other costs, and the runs with the highest totals are the passages.
        """
        own, cost, out, at = self.pairs[k], self.similarity, [], 0
        least = cost * len(own) - 1e-9
        while at < len(pairs):
            total, best, first, end, seen = 0.0, 0.0, at, at, set()
            for i in range(at, len(pairs)):
                if pairs[i] not in own:
                    total -= cost
                elif pairs[i] not in seen:
                    seen.add(pairs[i])
                    total += 2 - cost
                if total > best:
                    best, end = total, i + 1
                if best >= least and total <= best - least:
                    break
                if total <= 0:
                    total, best, first, seen = 0.0, 0.0, i + 1, set()
            if best < least:
                break
            found = set(pairs[first:end])
            shared, both = len(found & own), len(found) + len(own)
            out.append((2 * shared - cost * both, 2 * shared / both, first, end))
            at = end
        return out

    def scan(self, text: bytes | None) -> list[dict]:
        """Similar passages that don't overlap, wherever they begin and end; where they would, the clearest one counts."""
        words = LETTERS_AND_DIGITS(text)
        found = []
        for pairs in [list(zip(words, words[1:]))] + [[(w,) for w in words]] * self.single:
            shared = Counter(k for pair in self.having.keys() & set(pairs) for k in self.having[pair])
            for k, n in shared.items():
                # A passage has at least the pairs that it shares.
                if 2 * n >= self.similarity * (n + len(self.pairs[k])) - 1e-9:
                    width = len(pairs[0])
                    found += [(gain, self.names[k], s, a, b - 1 + width) for gain, s, a, b in self.passages(pairs, k)]
        if not found:
            return []
        lines = [i for i, line in enumerate(text.split(b"\n")) for _ in LETTERS_AND_DIGITS(line)]
        out, taken = [], bytearray(len(words))
        for _, name, similarity, a, b in sorted(found, reverse=True):
            if not any(taken[a:b]):
                taken[a:b] = b"\1" * (b - a)
                out.append((a, {"license": name, "similarity": similarity, "first_line": lines[a], "last_line": lines[b - 1]}))
        return [match for _, match in sorted(out, key=lambda m: m[0])]


@lru_cache(maxsize=1)
def _templates(templates: tuple[tuple[str, str], ...], similarity: float) -> Templates:
    return Templates(templates, similarity)


def find_licenses(text, templates: tuple[tuple[str, str], ...] | None = None, similarity: float = SIMILARITY):
    """Column with the licence passages of a text, in order.

    Each has the ``license``, its ``similarity`` (the Dice coefficient) and its
    lines, from ``first_line`` to ``last_line``, counted from 0.  Null, empty and
    wordless texts have none.  Of equally similar templates, the last by name counts.
    """
    templates = license_templates() if templates is None else templates

    def scan(texts: pa.Array) -> pa.Array:
        known = _templates(templates, similarity)
        return pa.array([known.scan(t) for t in utf8(texts)], _ARROW)

    return F.arrow_udf(scan, _RESULT)(text)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence passages of every document: ``doc_id``, ``licenses`` (distinct names) and ``passages``."""
    found = table(spark, folder, "documents").select("doc_id", find_licenses("text").alias("passages"))
    return found.select("doc_id", F.array_sort(F.array_distinct("passages.license")).alias("licenses"), "passages")
