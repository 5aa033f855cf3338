"""Language of whole texts and of their parts.

Each word is scored by its letter trigrams for the languages that use its script.
Viterbi's algorithm then labels the words, with a penalty for each switch, so that
a mixed text falls into spans of one language.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.tables import label_fold, slices, table

SWITCH = 8.0  # what a change of language costs, in natural logarithms
UNKNOWN = "und"

#: About so many labelled documents are learned from; of more, an even sample by hashed id.
LABELLED = 20_000

#: Words whose scores a task remembers.
REMEMBERED = 500_000

#: Words that are scored or labelled together.
TOGETHER = 20_000

#: First and last code point of letters by script; all other letters count as one script.
SCRIPTS = {
    "latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "devanagari": [(0x0900, 0x097F)],
    "thai": [(0x0E00, 0x0E7F)],
    "kana": [(0x3040, 0x30FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
}

# Regular expressions count signs such as a raised two or a half as parts of words.
_NUMBER_SIGNS = {c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha()}
_AS_SPACES = str.maketrans(dict.fromkeys(_NUMBER_SIGNS, " "))
_WORD = re.compile(r"[^\W\d_]+")
_SPAN = "struct<lang: string, at: int, to: int>"
_RESULT = f"struct<lang: string, score: double, spans: array<{_SPAN}>>"
_ARROW = pa.struct([
    ("lang", pa.string()), ("score", pa.float64()),
    ("spans", pa.list_(pa.struct([("lang", pa.string()), ("at", pa.int32()), ("to", pa.int32())]))),
])


@lru_cache(maxsize=10_000)
def script(letter: str) -> str:
    """The script of a letter."""
    code = ord(letter)
    return next((name for name, ranges in SCRIPTS.items() if any(a <= code <= b for a, b in ranges)), "other")


def trigrams(word: str) -> list[str]:
    """Letter trigrams of a word with its edges; of very long words, each different one once."""
    edged = f"^{word}$"
    found = map("".join, zip(edged, edged[1:], edged[2:]))
    return list(found) if len(edged) < 100 else sorted(set(found))


def _without_signs(text: str) -> str:
    """The text with spaces for number signs; excluding them in the expression instead would look through all for every letter."""
    return text if _NUMBER_SIGNS.isdisjoint(text) else text.translate(_AS_SPACES)


@dataclass
class LanguageModel:
    """Logarithmic shares of trigrams by language, and the languages of each script."""

    langs: list[str]
    shares: dict[str, np.ndarray]
    scripts: dict[str, np.ndarray]
    _index: dict[str, int] = field(default_factory=dict)

    def __post_init__(self):
        # Row 0 stands for trigrams that were never seen and tell nothing.
        self._row = {t: i for i, t in enumerate(self.shares, 1)}
        self._shares = np.array([np.zeros(len(self.langs)), *self.shares.values()])
        self._scores = np.zeros((0, len(self.langs)))

    def _score(self, words: list[str]) -> np.ndarray:
        """Scores by language; languages that don't use a word's script are out, and an unknown script tells nothing."""
        parts = [trigrams(word) for word in words]
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        rows = np.fromiter(map(self._row.get, chain.from_iterable(parts), repeat(0)), np.int64, int(counts.sum()))
        total = np.add.reduceat(self._shares[rows], np.cumsum(counts) - counts, axis=0)
        total -= total.max(axis=1, keepdims=True)
        everyone = np.ones(len(self.langs), bool)
        users = np.array([self.scripts.get(script(word[0]), everyone) for word in words])
        return total - np.where(users, 0, 50.0)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Where in the table of scores each word is; new words are added to it."""
        if len(self._index) > REMEMBERED:
            self._index.clear()
            self._scores = self._scores[:0]
        new = list(set(words) - self._index.keys())
        self._index.update(zip(new, range(len(self._index), len(self._index) + len(new))))
        scores = [self._score(new[at : at + TOGETHER]) for at in range(0, len(new), TOGETHER)]
        self._scores = np.concatenate([self._scores, *scores])
        return np.fromiter(map(self._index.__getitem__, words), np.int64, len(words))

    def judge(self, batch: list[str | None]) -> Iterator[dict]:
        found = [_WORD.findall(_without_signs((t or "").lower())) if self.langs else [] for t in batch]
        index = self.word_scores(list(chain.from_iterable(found)))
        at = 0
        for text, words in zip(batch, found):
            scores = self._scores[index[at : at + len(words)]]
            at += len(words)
            if not words:
                yield {"lang": UNKNOWN, "score": 0.0, "spans": []}
                continue
            path = best_path(scores, SWITCH)
            letters = np.bincount(path, np.fromiter(map(len, words), float, len(words)), len(self.langs))
            best = int(letters.argmax())
            yield {"lang": self.langs[best], "score": float(letters[best] / letters.sum()), "spans": self._spans(text, path)}

    def _spans(self, text: str, path: np.ndarray) -> list[dict]:
        starts = np.flatnonzero(np.r_[True, path[1:] != path[:-1]])
        if len(starts) == 1:
            return [{"lang": self.langs[path[0]], "at": 0, "to": len(text)}]
        places = [m.start() for m in _WORD.finditer(_without_signs(text))]
        cuts = [0, *(places[min(i, len(places) - 1)] for i in starts[1:].tolist()), len(text)]
        return [{"lang": self.langs[path[i]], "at": a, "to": b} for i, a, b in zip(starts.tolist(), cuts, cuts[1:])]


def best_path(scores: np.ndarray, switch: float) -> np.ndarray:
    """The language of each word, by Viterbi's algorithm with one penalty for every switch."""
    best = int(scores.sum(axis=0).argmax())
    lead = np.cumsum(scores - scores[:, [best]], axis=0)
    lead = np.vstack([np.zeros(lead.shape[1]), lead])
    # Where no run of words favours another language by the penalty, one language holds throughout.
    if (lead - np.minimum.accumulate(lead, axis=0)).max() <= switch:
        return np.full(len(scores), best)
    # For a few languages, plain lists are faster than arrays; arrays keep the way back of long texts small.
    total, top, moved = scores[0].tolist(), np.empty(len(scores), np.int32), np.empty(scores.shape, bool)
    for at in range(1, len(scores), TOGETHER):
        tops, moves = [], []
        for row in scores[at : at + TOGETHER].tolist():
            most = max(total)
            least = most - switch
            tops.append(total.index(most))
            moves.append([t < least for t in total])
            total = [(least if t < least else t) + s for t, s in zip(total, row)]
        top[at : at + len(tops)], moved[at : at + len(tops)] = tops, moves
    path = np.empty(len(scores), np.int64)
    path[-1] = total.index(max(total))
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = top[i] if moved[i, path[i]] else path[i]
    return path


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = {}
    for batch in slices(batches):
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            own = counts.setdefault(lang, Counter())
            for word, n in Counter(_WORD.findall(_without_signs((text or "").lower()))).items():
                own[f" {script(word[0])}"] += n
                for t in trigrams(word):
                    own[t] += n
    rows = [(lang, t, n) for lang, own in counts.items() for t, n in own.items()]
    lang, t, n = zip(*rows) if rows else ((), (), ())
    yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(t, pa.string()), pa.array(n, pa.int64())], names=["lang", "part", "n"])


def fit(docs: DataFrame, labelled: int = LABELLED) -> LanguageModel:
    """Learn from the rows of ``docs`` (``doc_id``, ``text``, ``lang``) that have a ``lang``."""
    docs = docs.where("lang is not null").select("doc_id", "text", "lang")
    share = min(1.0, labelled / max(1, docs.count()))
    docs = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    rows = docs.mapInArrow(_count, "lang string, part string, n long").groupBy("lang", "part").agg(F.sum("n").alias("n")).collect()
    langs = sorted({r.lang for r in rows})
    counts: dict[str, np.ndarray] = {}
    for r in rows:
        counts.setdefault(r.part, np.zeros(len(langs)))[langs.index(r.lang)] = r.n
    used = {t[1:]: n for t, n in counts.items() if t[0] == " "}
    words = sum(used.values(), np.zeros(len(langs)))
    counts = {t: n for t, n in counts.items() if t[0] != " "}
    total = sum(counts.values(), np.zeros(len(langs)))
    shares = {t: np.log((n + 0.5) / (total + 0.5 * len(counts))) for t, n in counts.items()}
    return LanguageModel(langs, shares, {name: n > 0.01 * words for name, n in used.items() if (n > 0.01 * words).any()})


def language(model: LanguageModel, text):
    """Column with a text's main ``lang``, its share of the letters as ``score``, and the ``spans`` by language.

    A span covers the characters ``at`` to before ``to``.  Null texts and texts
    without a letter are ``und`` with score 0 and have no spans.
    """

    def judge(texts: pa.Array) -> pa.Array:
        out: list[dict] = []
        for batch in slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])])):
            out += model.judge(batch.column("text").to_pylist())
        return pa.array(out, _ARROW)

    return F.arrow_udf(judge, _RESULT)(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned outside the held-out fold (CRC-32 of the id, modulo 5, is 0).

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.
    """
    docs = table(spark, folder, "documents")
    held_out = label_fold(F.col("doc_id"), 5) == 0
    found = docs.select("doc_id", held_out.alias("held_out"), language(fit(docs.where(~held_out)), "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
