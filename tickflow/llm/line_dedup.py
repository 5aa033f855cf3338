"""Fuzzy line deduplication: of lines that are nearly alike, one occurrence stays.

Lines are compared as sequences of words, without case and punctuation.  Their
SimHashes are joined on blocks of bits: two that differ in ``RADIUS`` bits agree
in at least one of ``RADIUS + 1`` blocks.  Lines that this brings together are
linked if their edit similarity is high enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from operator import ne

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickflow.llm.components import connected_components
from tickflow.llm.hamming import near_links
from tickflow.llm.tables import SMALL_BATCH_BYTES, slices, small_or_shuffled, stored, table, utf8
from tickflow.llm.words import LETTERS_AND_DIGITS

RADIUS = 3
SIMILARITY = 0.8

#: Lines and bytes of text that are compared in one place; larger groups are compared part by part.
PART = 2000
PART_BYTES = 32 << 20

#: A line's sketch has its number of words and, for so many sets of words, whether the line has an odd number of them.
SKETCH_BITS = 512

_LINES = "doc long, doc_id long, at int, line long, bits long"

#: For each byte, a number whose eight bytes are the byte's bits: such numbers add up to eight counts at once.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()
_COUNTED = 255
_STEP = 1000


def simhashes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The SimHash of each line from the 64-bit hashes of all lines' words; ``counts`` has each line's words, at least one."""
    # Bits are counted in bytes, so a line is counted in pieces of up to 255 words.
    pieces = -(-counts // _COUNTED)
    first = np.cumsum(pieces) - pieces
    starts = np.repeat(np.cumsum(counts) - counts - _COUNTED * first, pieces) + _COUNTED * np.arange(pieces.sum())
    ends, sums = np.r_[starts[_STEP::_STEP], len(hashes)], []
    for k, end in zip(range(0, len(starts), _STEP), ends):
        part = starts[k : k + _STEP]
        spread = _SPREAD[hashes[part[0] : end].astype(">u8").view(np.uint8)].reshape(-1, 8)
        sums.append(np.add.reduceat(spread, part - part[0], axis=0))
    sums = np.add.reduceat(np.concatenate(sums).view(np.uint8).reshape(-1, 64), first, axis=0, dtype=np.int64)
    return np.packbits(2 * sums > counts[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=SMALL_BATCH_BYTES):
        rows, hashes, counts = [], [], []
        for doc, name, text in zip(batch.column("doc").to_pylist(), batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
            for at, line in enumerate((text or b"").split(b"\n")):
                if words := LETTERS_AND_DIGITS(line):
                    rows.append((doc, name, at, xxh64_intdigest(b" ".join(words))))
                    hashes.append(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)))
                    counts.append(len(words))
        if rows:
            doc, name, at, line = zip(*rows)
            bits = simhashes(np.concatenate(hashes), np.array(counts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(name, pa.int64()), pa.array(at, pa.int32()),
                 pa.array(np.array(line, np.uint64).view(np.int64)), pa.array(bits.view(np.int64))],
                names=["doc", "doc_id", "at", "line", "bits"],
            )


def within_edits(a: list, b: list, most: int) -> bool:
    """Whether ``most`` insertions, deletions and replacements turn ``a`` into ``b``.

    Follows, for each number of edits, how far every diagonal of the edit table reaches.
    """
    n, m = len(a), len(b)
    if abs(n - m) > most:
        return False
    if n == m and sum(map(ne, a, b)) <= most:
        return True
    reach = {0: 0}
    for edits in range(most + 1):
        for k, i in reach.items():
            while i < n and i + k < m and a[i] == b[i + k]:
                i += 1
            reach[k] = i
        if reach.get(m - n, -1) >= n:
            return True
        further: dict[int, int] = {}
        for k, i in reach.items():
            for to, at in ((k - 1, i + 1), (k, i + 1), (k + 1, i)):
                if at <= n and 0 <= at + to <= m and at > further.get(to, -1) and abs(m - n - to) <= most - edits - 1:
                    further[to] = at
        reach = further
    return False


def _similar(lines: list[tuple[int, int, bytes]], radius: int, similarity: float) -> list[tuple[int, int]]:
    """Links that connect the similar ones among lines ``(line, bits, text)``; linked ones are not compared again."""
    bits = np.array([b for _, b, _ in lines], np.int64).view(np.uint64)
    words = [LETTERS_AND_DIGITS(text) for *_, text in lines]
    label, links = np.arange(len(lines)), []
    for i in range(len(lines) - 1):
        near = np.flatnonzero((np.bitwise_count(bits[i + 1 :] ^ bits[i]) <= radius) & (label[i + 1 :] != label[i])) + i + 1
        for j in near.tolist():
            if label[i] != label[j]:
                longest = max(len(words[i]), len(words[j]))
                if within_edits(words[i], words[j], int((1 - similarity) * longest + 1e-9)):
                    links.append((lines[i][0], lines[j][0]))
                    label[label == label[j]] = label[i]
    return links


def _verify(batches: Iterator[pa.RecordBatch], radius: int, similarity: float) -> Iterator[pa.RecordBatch]:
    """Compare the lines of each run of rows with the same group and parts."""
    key, held = None, []

    def links() -> pa.RecordBatch:
        found = np.array(_similar(held, radius, similarity), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    for batch in batches:
        for *here, line, bits, text in zip(*(c.to_pylist() for c in batch.columns)):
            if here != key:
                if len(held) > 1:
                    yield links()
                key, held = here, []
            held.append((line, bits, text))
    if len(held) > 1:
        yield links()


def _with_texts(docs: DataFrame, lines: DataFrame, near: DataFrame) -> DataFrame:
    """Fetch the text of each near line from one of the documents that have it."""
    place = F.min(F.struct("doc", "at", "bits")).alias("place")
    places = lines.join(small_or_shuffled(near), "line").groupBy("line", "component").agg(place)
    wanted = places.groupBy("place.doc").agg(F.collect_list(F.struct("line", "component", "place.at", "place.bits")).alias("wanted"))
    wanted = stored(wanted, "near-line-places")
    split = docs.join(small_or_shuffled(wanted), "doc").select(F.split("text", "\n").alias("lines"), "wanted")
    found = split.select("lines", F.explode("wanted").alias("near"))
    text = F.get("lines", F.col("near.at")).cast("binary").alias("text")
    # Repeated rows of a document give the same line again.
    return found.select("near.line", "near.component", "near.bits", text).dropDuplicates(["line"])


def sketch(text: bytes) -> bytes:
    """The number of words of a line and the parities of its words, as 64-bit numbers."""
    words = LETTERS_AND_DIGITS(text)
    odd = np.bincount(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)) % SKETCH_BITS, minlength=SKETCH_BITS) % 2
    return np.uint64(len(words)).tobytes() + np.packbits(odd.astype(np.uint8)).tobytes()


def may_be_similar(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs of sketches may belong to similar lines: an edit changes two parities at most, and the length by one."""
    one, other = a[:, 0].astype(np.int64), b[:, 0].astype(np.int64)
    most = ((1 - similarity) * np.maximum(one, other) + 1e-9).astype(np.int64)
    odd = np.bitwise_count(a[:, 1:] ^ b[:, 1:]).sum(axis=1, dtype=np.int64)
    return (abs(one - other) <= most) & (odd <= 2 * most)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=SMALL_BATCH_BYTES):
        sketches = pa.array(map(sketch, batch.column("text").to_pylist()), pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], sketches], names=["component", "bits", "node", "sketch"])


def _blocks(radius: int) -> Column:
    """Numbers for the blocks of ``bits``, of which two fingerprints within the radius share at least one."""
    size = 64 // (radius + 1)
    return F.array(*[F.shiftrightunsigned("bits", k * size).bitwiseAND((1 << size) - 1) * (radius + 1) + k for k in range(radius + 1)])


def _in_groups(texts: DataFrame, radius: int, similarity: float) -> DataFrame:
    """``texts`` with the number of ``parts`` to compare each group in, after large groups were taken apart.

    Near SimHashes alone chain lines of everyday words into groups that outgrow
    the table.  In a large group only lines whose sketches allow a similarity stay
    together, and lines without any such partner drop out.
    """
    parts = F.ceil(F.greatest(F.count("*") / PART, F.sum(F.length("text")) / PART_BYTES)).cast("int").alias("parts")
    sizes = stored(texts.groupBy("component").agg(parts), "near-line-groups")
    sized = texts.join(small_or_shuffled(sizes), "component")
    large = sized.where("parts > 1").select("component", "bits", "line", "text")
    sketched = stored(large.mapInArrow(_sketched, "component long, bits long, node long, sketch binary"), "line-sketches")
    tiles = sketched.select("component", F.explode(_blocks(radius)).alias("block"), "bits", "node", "sketch")
    tiles = tiles.select(F.xxhash64("component", "block").alias("tile"), F.lit(True).alias("own"), "bits", "node", "sketch")
    links = near_links(tiles, radius, partial(may_be_similar, similarity=similarity))
    groups = stored(connected_components(links).withColumnRenamed("node", "line"), "similar-line-groups")
    apart = large.drop("component").join(small_or_shuffled(groups), "line")
    apart = apart.join(apart.groupBy("component").agg(parts), "component")
    return sized.where("parts = 1").unionByName(apart)


def _similar_links(docs: DataFrame, lines: DataFrame, radius: int, similarity: float) -> DataFrame:
    """Links between different ``lines`` (``doc``, ``at``, ``line``, ``bits``) of ``docs`` that are similar."""
    single = stored(lines.groupBy("line").agg(F.first("bits").alias("bits")), "different-lines")
    tiles = single.select(F.explode(_blocks(radius)).alias("tile"), F.lit(True).alias("own"), "bits", F.col("line").alias("node"))
    near = stored(connected_components(near_links(tiles, radius)).withColumnRenamed("node", "line"), "near-lines")
    texts = stored(_with_texts(docs, lines, near), "near-line-texts")
    sized = _in_groups(texts, radius, similarity).withColumn("part", F.pmod(F.xxhash64("line"), F.col("parts")).cast("int"))
    # Every two parts of a group meet once.
    met = sized.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "line", "bits", "text"
    )
    met = met.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
    return met.mapInArrow(lambda batches: _verify(batches, radius, similarity), "a long, b long")


def repeated_lines(docs: DataFrame, radius: int, similarity: float) -> DataFrame:
    """``(doc, gone)``: which lines of a document repeat a line that stays elsewhere.

    ``docs`` has ``doc`` (a number for id and text), ``doc_id`` and ``text``.
    """
    lines = stored(docs.mapInArrow(_lines, _LINES), "lines")
    groups = connected_components(_similar_links(docs, lines, radius, similarity)).withColumnRenamed("node", "line")
    places = lines.select("line", F.struct("doc_id", "doc", "at").alias("place"))
    places = places.join(groups, "line", "left").select(F.coalesce("component", "line").alias("line"), "place")
    first = places.groupBy("line").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    gone = places.join(first, "line").where("place <> first")
    return gone.groupBy("place.doc").agg(F.collect_set("place.at").alias("gone"))


def dedup_lines(docs: DataFrame, radius: int = RADIUS, similarity: float = SIMILARITY, count: str | None = None) -> DataFrame:
    """Remove lines that nearly repeat another line, in the same or another document.

    Two lines are linked if their SimHashes differ in at most ``radius`` bits and
    ``1 - edits / words of the longer`` is at least ``similarity``, or if their
    words are equal.  Of each connected group, the occurrence in the document
    with the smallest ``doc_id`` stays (null ids come first), there the first one.
    Lines without a word always stay.  All rows and columns
    stay; only ``text`` changes, which may become empty.  Null texts stay null.
    Rows that repeat both id and text count as one document.  ``count`` names an
    extra column for the number of removed lines.
    """
    key, gone = "_doc", "_gone"
    while {key, gone} & set(docs.columns):
        key, gone = key + "_", gone + "_"
    document = F.xxhash64(F.col("doc_id").cast("long"), "text")
    repeated = repeated_lines(docs.select(document.alias("doc"), F.col("doc_id").cast("long"), "text"), radius, similarity)
    repeated = stored(repeated.select(F.col("doc").alias(key), F.col("gone").alias(gone)), "repeated-lines")
    left = F.filter(F.split("text", "\n"), lambda _, at: ~F.array_contains(gone, at))
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    out = docs.withColumn(key, document).join(small_or_shuffled(repeated), key, "left").withColumn("text", text)
    extra = [F.coalesce(F.size(gone), F.lit(0)).alias(count)] if count else []
    return out.select(*[f"`{c}`" for c in docs.columns], *extra)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that nearly repeat another: ``doc_id``, ``text``, ``lines_removed``."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return dedup_lines(docs, count="lines_removed")
