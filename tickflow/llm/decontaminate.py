"""Benchmark decontamination with a suffix automaton of the test items.

The automaton holds every word sequence of the test items.  Reading a document
word by word, it gives at each word the longest sequence of test words that ends
there; from that follow the spans to remove and the items they come from.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.tables import stored, table, utf8
from tickflow.llm.words import LETTERS_AND_DIGITS as words_of

#: Words of test items in one automaton; more items are searched block after block.
BLOCK_WORDS = 100_000
WINDOW = 10
#: Share of an item's words that make a passage a copy of it, however short the matching runs are.
COVERED = 0.8

_SPAN = "struct<first: int, end: int, at: int, to: int>"
FOUND = f"struct<words: long, spans: array<{_SPAN}>, items: array<string>>"
_ARROW = pa.struct([
    ("words", pa.int64()),
    ("spans", pa.list_(pa.struct([(k, pa.int32()) for k in ("first", "end", "at", "to")]))),
    ("items", pa.list_(pa.string())),
])


class ItemAutomaton:
    """Suffix automaton over the words of test items, for matches of at least ``window`` words.

    An item with fewer words matches as a whole.
    """

    def __init__(self, items: tuple[tuple[str | None, str | None], ...], window: int):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends, last = [], 0
        short = []
        for k, (name, text) in enumerate(items):
            words = words_of(text and text.encode())
            for w in words:
                last = self._add(last, self.ids.setdefault(w, len(self.ids)))
                ends.append((last, name))
            if 0 < len(words) < window:
                short.append((last, len(words), name))
            last = self._add(last, -2 - k)  # a separator of its own, which no document holds
        self.least = min([window, *(n for _, n, _ in short)])
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        # The state that holds the last `window` words of what a state has matched.
        self.anchor = [0] * len(self.next)
        for s in order:
            if self.length[s] >= window:
                self.anchor[s] = self.anchor[self.link[s]] or s
        self.items: dict[int, set[str | None]] = {}
        for s, name in ends:
            if self.anchor[s]:
                self.items.setdefault(self.anchor[s], set()).add(name)
        own: dict[int, tuple] = {}
        for s, n, name in short:
            while self.length[self.link[s]] >= n:
                s = self.link[s]
            own[s] = (*own.get(s, ()), (n, name))
        self.short: list[tuple] = [()] * len(self.next)
        for s in order:
            self.short[s] = own.get(s, ()) + self.short[self.link[s]]

    def _add(self, last: int, word: int) -> int:
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            old = self.next[last][word]
            if self.length[old] > self.length[last] + 1:
                copy = len(self.next)
                self.next.append(dict(self.next[old]))
                self.length.append(self.length[last] + 1)
                self.link.append(self.link[old])
                self.link[old] = copy
                while last >= 0 and self.next[last].get(word) == old:
                    self.next[last][word] = copy
                    last = self.link[last]
                old = copy
            self.link[new] = old
        return new

    def matches(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Spans ``[first, end)`` of matched words, apart from each other, and the matched items."""
        spans: list[list[int]] = []
        items: set[str | None] = set()
        ids = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.r_[False, ids >= 0, False]))
        # Only where so many test words follow each other can a match lie.
        for first, end in edges.reshape(-1, 2)[np.diff(edges)[::2] >= self.least].tolist() if len(edges) else ():
            state = length = 0
            for i, word in enumerate(ids[first:end].tolist(), first):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if word in self.next[state]:
                    state = self.next[state][word]
                    length += 1
                reach = 0
                if length >= self.window:
                    reach = length
                    items |= self.items[self.anchor[state]]
                for n, name in self.short[state]:
                    if n <= length:
                        reach = max(reach, n)
                        items.add(name)
                if reach:
                    start = i + 1 - reach
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append([start, i + 1])
        return spans, items - {None}


class ItemCoverage:
    """Finds passages that hold a set share of an item's words, in runs of three or more.

    Items of fewer than ``window`` words are left out: they match as a whole only.
    """

    def __init__(self, items: tuple[tuple[str | None, str | None], ...], window: int, share: float):
        self.share = share
        self.names, self.sizes = [], []
        self.runs: dict[tuple, list[tuple[int, int]]] = {}
        for name, text in items:
            words = words_of(text and text.encode())
            if len(words) >= window:
                for at, run in enumerate(zip(words, words[1:], words[2:])):
                    self.runs.setdefault(run, []).append((len(self.sizes), at))
                self.names.append(name)
                self.sizes.append(len(words))

    def matches(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Spans ``[first, end)`` of such passages, which may overlap, and their items."""
        hits: dict[int, list[tuple[int, int]]] = {}
        for i, run in enumerate(zip(words, words[1:], words[2:])):
            for item, at in self.runs.get(run, ()):
                hits.setdefault(item, []).append((i, at))
        spans, items = [], set()
        for item, places in hits.items():
            least = self.share * self.sizes[item]
            if 3 * len(places) < least:
                continue
            held, left = Counter(), 0
            for i, at in places:
                held.update(range(at, at + 3))
                while True:
                    first, start = places[left]
                    lost = sum(held[k] == 1 for k in range(start, start + 3))
                    # Drop what lies too far back for a copy, and what the copy doesn't need.
                    if i + 3 - first <= self.sizes[item] / self.share and len(held) - lost < least:
                        break
                    for k in range(start, start + 3):
                        held[k] -= 1
                        if not held[k]:
                            del held[k]
                    left += 1
                if len(held) >= least:
                    spans.append([first, i + 3])
                    items.add(self.names[item])
        return spans, items - {None}


@lru_cache(maxsize=1)
def _automaton(items: tuple, window: int) -> ItemAutomaton:
    return ItemAutomaton(items, window)


@lru_cache(maxsize=1)
def _coverage(items: tuple, window: int, share: float) -> ItemCoverage:
    return ItemCoverage(items, window, share)


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([first, end])
    return out


def _find(text: pa.Array, before: pa.Array, items: tuple, window: int, share: float | None) -> pa.Array:
    automaton = _automaton(items, window)
    out = []
    for data, old in zip(utf8(text), before.to_pylist()):
        words = words_of(data)
        spans, names = automaton.matches(words)
        if share:
            more, others = _coverage(items, window, share).matches(words)
            spans, names = _merged(spans + more), names | others
        if old:
            spans = _merged(spans + [[s["first"], s["end"]] for s in old["spans"]])
            names |= set(old["items"])
        places = []
        if spans:
            at = words_of.places(data, spans)
            places = [{"first": a, "end": b, "at": i, "to": j} for (a, b), (i, j) in zip(spans, at)]
        out.append({"words": len(words), "spans": places, "items": sorted(names)})
    return pa.array(out, _ARROW)


def _finder(items: tuple, window: int, share: float | None):
    def find(text: pa.Array, before: pa.Array) -> pa.Array:
        return _find(text, before, items, window, share)

    return F.arrow_udf(find, FOUND)


def find_test_text(docs: DataFrame, items: DataFrame, column: str, window: int = WINDOW, share: float | None = None) -> DataFrame:
    """Add ``column``: what each text has in common with the test ``items`` (``item_id``, ``text``).

    A match is a run of words of which every ``window`` successive ones occur
    in an item, or a whole item that has fewer words.  With a ``share``, so is a
    passage that holds this share of an item's words in shorter runs.  The column gives the
    number of ``words`` of the text, the matched ``spans`` (words ``first`` to
    before ``end``, characters ``at`` to before ``to``) and the sorted ids of the
    matched ``items``.  Null and empty texts and items have no words.  Items
    without an id still match.  Large item tables are searched in blocks of
    about ``BLOCK_WORDS`` words, one automaton at a time.
    """
    items = items.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.length("text")), F.count("*")).first()
    blocks = max(1, -(-(size[0] or 0) // (6 * BLOCK_WORDS)))
    before = F.lit(None).cast(FOUND)
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        block = tuple(sorted(((r.item_id, r.text) for r in block), key=repr))
        docs = docs.withColumn(column, _finder(block, window, share)("text", before))
        before = F.col(column)
        if k + 1 < blocks:
            docs = stored(docs, "test-matches")
    return docs


def remove_test_text(docs: DataFrame, items: DataFrame, window: int = WINDOW, share: float = COVERED) -> DataFrame:
    """Cut matched test passages out of the texts; all rows and columns stay.

    Besides runs of ``window`` words, passages go that hold a ``share`` of an item's words.

    What is left on both sides of a cut is joined by a space.  Texts without a
    match, null ones included, stay as they are.
    """
    found = "_test_text"
    while found in docs.columns:
        found += "_"
    spans = F.col(found).spans
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s.to))
    ends = F.concat(F.transform(spans, lambda s: s["at"]), F.array(F.length("text")))
    left = F.zip_with(starts, ends, lambda a, b: F.trim(F.substring(F.col("text"), a + 1, b - a)))
    cleaned = F.when(F.size(spans) > 0, F.array_join(F.filter(left, lambda x: x != ""), " ")).otherwise(F.col("text"))
    return find_test_text(docs, items, found, window, share).withColumn("text", cleaned).select(*[f"`{c}`" for c in docs.columns])


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of every document with the benchmark items, in windows of ten words.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a match), ``n_items``,
    ``items_sha256`` (of the matched item ids, comma-joined) and ``contaminated``.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_test_text(docs, table(spark, folder, "benchmark"), "found")
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s["first"])
    return found.select(
        "doc_id", F.col("found.words").alias("n_words"), hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"),
    )

