"""I-Match fingerprints: hashes of a document's terms of middling frequency.

Terms that many or very few documents have are left out.  What remains, sorted and
each once, is hashed for several random subsets of the lexicon.  A small edit
changes the hashes of those subsets only that hold a changed term, so the share of
equal hashes tells how alike two documents are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickflow.llm.tables import slices, stored, table, utf8
from tickflow.llm.words import LETTERS_AND_DIGITS

#: Shares of all documents that a term of the lexicon is in; at least so many documents have it.
BAND = (0.001, 0.1)
LEAST = 2

#: One term in so many belongs to a subset; short texts are told apart by the dense subsets, long ones by the sparse.
RATES = (3, 12, 48, 192)
SUBSETS = 24  # of each rate

#: Different terms that a task counts before it passes them on.
COUNTED = 500_000

_hash = partial(xxh64_intdigest, seed=7)


def _terms(text: bytes | None) -> np.ndarray:
    """Sorted hashes of a text's different terms."""
    return np.unique(np.fromiter(map(_hash, set(LETTERS_AND_DIGITS(text))), np.uint64))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def rows() -> pa.RecordBatch:
        terms = np.fromiter(map(_hash, counts), np.uint64, len(counts)).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(terms), pa.array([*counts.values()], pa.int32())], names=["term", "n"])

    for batch in slices(batches):
        for text in utf8(batch.column("text")):
            counts.update(set(LETTERS_AND_DIGITS(text)))
        if len(counts) > COUNTED:
            yield rows()
            counts.clear()
    yield rows()


@dataclass(frozen=True)
class Lexicon:
    """The terms of the frequency band, as sorted hashes, and the subsets that each belongs to."""

    terms: np.ndarray
    subsets: np.ndarray  # a row of truth values for each term

    def fingerprint(self, text: bytes | None) -> str:
        """16 digits for the whole set of terms, then 4 for each subset; zeros where it has no term."""
        terms = _terms(text)
        whole = _hash(terms.tobytes()) if len(terms) else 0
        at = np.searchsorted(self.terms, terms)
        at = at[(at < len(self.terms)) & (self.terms[np.minimum(at, len(self.terms) - 1)] == terms)] if len(self.terms) else at[:0]
        known, member = self.terms[at], self.subsets[at]
        parts = [_hash(known[m].tobytes()) % 65535 + 1 if some else 0 for m, some in zip(member.T, member.any(axis=0))]
        return f"{whole:016x}" + "".join([f"{p:04x}" for p in parts])


def likeness(a: str, b: str) -> float:
    """Share of subsets with equal hashes among those in which either text has a term; 1 for equal sets of terms."""
    if a[:16] == b[:16]:
        return 1.0
    pairs = [(a[i : i + 4], b[i : i + 4]) for i in range(16, len(a), 4)]
    used = [x == y for x, y in pairs if x != "0000" or y != "0000"]
    return sum(used) / len(used) if used else 0.0


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> Lexicon:
    """The terms that a share of all documents within ``band`` has.

    Its size is bounded by the terms of a mean document over the band's lower end.
    """
    counts = docs.select("text").mapInArrow(_count, "term long, n int").groupBy("term").agg(F.sum("n").alias("n"))
    total = docs.count()
    rows = counts.where(F.col("n").between(max(LEAST, band[0] * total), max(LEAST, band[1] * total))).select("term").toPandas()
    terms = np.sort(rows["term"].to_numpy(np.int64).view(np.uint64))
    rates = np.repeat(np.array(RATES, np.uint64), SUBSETS)
    salts = np.arange(1, len(rates) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (terms[:, None] ^ salts) * np.uint64(0xBF58476D1CE4E5B9)
    return Lexicon(terms, (mixed >> np.uint64(40)) % rates == 0)


def in_descending_order(docs: DataFrame) -> DataFrame:
    """Deal ``(doc_id, text)`` into ranges of descending ids, each followed by the first row of the next range.

    Adds ``range`` and ``extra``, true for the repeated rows.  Behind the last range
    comes the first.  Equal ids are ordered by a hash of their texts.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.1 / parts) if parts > 1 else []
    cuts = sorted({int(c) for c in cuts}, reverse=True)
    place = F.coalesce(F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c > F.col("doc_id"))), F.lit(0)) if cuts else F.lit(0)
    docs = docs.withColumn("range", F.when(F.col("doc_id").isNull(), len(cuts)).otherwise(place))
    # One narrow row for each range.
    heads = docs.groupBy("range").agg(F.max(F.struct("doc_id", "tie")).alias("head")).orderBy("range").collect()
    heads = [(h["head"]["doc_id"], h["head"]["tie"], heads[k - 1]["range"]) for k, h in enumerate(heads)]
    heads = docs.sparkSession.createDataFrame(heads, "head long, head_tie long, before int")
    same = F.col("doc_id").eqNullSafe(F.col("head")) & (F.col("tie") == F.col("head_tie"))
    extra = docs.join(F.broadcast(heads), same).select("doc_id", "text", "tie", F.col("before").alias("range"), F.lit(True).alias("extra"))
    return docs.withColumn("extra", F.lit(False)).unionByName(extra)


def _edited(batches: Iterator[pa.RecordBatch], words: Lexicon) -> Iterator[pa.RecordBatch]:
    """Fingerprint each text and its edited form; rows come in order, and each range ends with an extra row."""
    held = None

    def row(now: tuple, after: tuple) -> tuple:
        doc_id, text, print_ = now
        half = len(text) // 2
        edited = (text[: len(text) - half] + after[1][:half]).encode()
        other = words.fingerprint(edited)
        return doc_id, len(text), sha256(edited).hexdigest(), print_, other, likeness(print_, other), likeness(print_, after[2])

    for batch in slices(batches):
        out = []
        for doc_id, text, extra in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), batch.column("extra").to_pylist()):
            now = (doc_id, text or "", words.fingerprint((text or "").encode()))
            if held:
                out.append(row(held, now))
            held = None if extra else now
        columns = zip(*out) if out else [()] * 7
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=_NAMES)


_NAMES = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def fingerprints(words: Lexicon, text):
    """Column with the fingerprint of each text; null texts count as empty."""
    return F.arrow_udf(_printer(words), "string")(text)


def _printer(words: Lexicon):
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([words.fingerprint(t) for t in utf8(texts)], pa.string())

    return run


def fingerprint_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all documents and show how an edit changes it.

    The edit replaces the last half of a text by the start of the next document's,
    in descending order of ``doc_id``; after the last comes the first.  Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and
    the likeness to the edited text (``near_edited``) and the next document (``near_next``).
    """
    docs = table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    words = lexicon(docs)
    ordered = in_descending_order(docs)
    ordered = ordered.repartition("range").sortWithinPartitions("range", "extra", F.desc("doc_id"), F.desc("tie"))
    return ordered.select("doc_id", "text", "extra", "range").mapInArrow(
        lambda batches: _edited(batches, words),
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
