"""SimHash near-duplicates of whole documents, by tiled exact comparison.

A document's fingerprint has a bit set if over half of its word shingles'
hashes have it set.  Fingerprints are dealt into tiles by the population counts
of their segments.  Two fingerprints that differ in ``radius`` bits or fewer
have population counts that differ by ``radius`` at most, summed over the
segments, so only such tiles are compared, and no near pair is missed.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickflow.llm.components import connected_components
from tickflow.llm.hamming import near_links
from tickflow.llm.tables import slices, small_or_shuffled, stored, table, utf8

SEED = 42
SEGMENTS = 4
_STEP = 200_000

_hash = partial(xxh64_intdigest, seed=SEED)


def majority(counts: np.ndarray, total: int) -> int:
    """The 64-bit number whose bits are set where counts exceed half of total."""
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes have each bit set, highest bit first."""
    return np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of the word shingles of a UTF-8 text; zero without words.

    A-Z are lower-cased and words are split at ASCII white space.  Repeated
    shingles count each time.  A text with fewer words is one shingle.
    """
    words = (text or b"").lower().split()
    if len(words) <= shingle:
        return _hash(b" ".join(words)) if words else 0
    total, counts = len(words) - shingle + 1, 0
    for at in range(0, total, _STEP):
        part = words[at : at + _STEP + shingle - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(shingle))))
        counts = counts + bit_counts(np.fromiter(map(_hash, joined), np.uint64))
    return majority(counts, total)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, bits)`` of every row, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = np.array([fingerprint(t, shingle) for t in utf8(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, bits long")


def _tiles(batches: Iterator[pa.RecordBatch], radius: int, segments: int) -> Iterator[pa.RecordBatch]:
    """Send each fingerprint to its own tile and to the nearby tiles that come after it."""
    width = 64 // segments
    steps = [s for s in itertools.product(range(-radius, radius + 1), repeat=segments) if sum(map(abs, s)) <= radius and s >= (0,) * segments]
    base = (width + 2 * radius + 1) ** np.arange(segments, dtype=np.int64)[::-1]
    for batch in batches:
        bits, node = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        shifts = np.arange(segments, dtype=np.uint64) * np.uint64(width)
        counts = np.bitwise_count((bits.view(np.uint64)[:, None] >> shifts) & np.uint64(2**width - 1)).astype(np.int64)
        for step in steps:
            there = counts + np.array(step)
            ok = ((there >= 0) & (there <= width)).all(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(there[ok] @ base), pa.array(np.full(ok.sum(), not any(step))), pa.array(bits[ok]), pa.array(node[ok])],
                names=["tile", "own", "bits", "node"],
            )


def near_duplicates(docs: DataFrame, shingle: int, radius: int, segments: int = SEGMENTS) -> DataFrame:
    """Group documents whose fingerprints link at ``radius`` or fewer differing bits.

    Takes ``docs`` with ``doc_id`` and ``text`` (other columns are ignored) and
    returns one row per input row: ``doc_id``, ``bits`` and ``component_id``, the
    smallest ``doc_id`` that links reach.  Null and empty texts have fingerprint
    zero and link like any other.  A row without a ``doc_id`` gets the component
    of its equals that have one, and a null component if there are none.  More
    ``segments`` send more copies of a fingerprint to smaller tiles, which pays
    from some hundred million different fingerprints on; the result is the same.
    """
    marked = stored(fingerprints(docs, shingle), "simhash")
    groups = marked.groupBy("bits").agg(F.min("doc_id").alias("node"))
    groups = stored(groups.where("node is not null"), "simhash-groups")
    # A repeated doc_id may stand for several fingerprints, which it links.
    tiles = groups.mapInArrow(lambda b: _tiles(b, radius, segments), "tile long, own boolean, bits long, node long")
    found = connected_components(near_links(tiles, radius))
    named = groups.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "bits", "left").select("doc_id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest ``doc_id``, null ids first.

    All columns stay.  Of rows that repeat both id and text, one stays.
    """
    key = "_doc"
    while key in docs.columns:
        key += "_"
    docs = docs.withColumn(key, F.xxhash64(F.col("doc_id").cast("long"), "text"))
    groups = near_duplicates(docs.select(F.col(key).alias("doc_id"), "text"), shingle, radius)
    names = docs.select(key, F.col("doc_id").cast("long")).groupBy(key).agg(F.first("doc_id").alias("doc_id"), F.count("*").alias("n"))
    rows = groups.select(F.col("doc_id").alias(key), "component_id").distinct().join(names, key)
    rows = stored(rows.select("component_id", F.struct("doc_id", key, "n").alias("row")), "simhash-rows")
    first = rows.groupBy("component_id").agg(F.min("row").alias("first"))
    gone = stored(rows.join(first, "component_id").where("row <> first").select(f"row.{key}"), "near-duplicates")
    kept = docs.join(small_or_shuffled(gone), key, "left_anti")
    again = stored(first.where("first.n > 1").select(f"first.{key}"), "repeated-rows")
    if not again.isEmpty():
        again = small_or_shuffled(again)
        kept = kept.join(again, key, "left_anti").unionByName(kept.join(again, key, "left_semi").dropDuplicates([key]))
    return kept.drop(key)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.
    """
    found = near_duplicates(table(spark, folder, "documents"), shingle=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
