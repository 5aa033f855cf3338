"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both tokenizers cut the same bytes.  Where tokens of both end at the same byte, the
text falls into groups, each with a few tokens of either side.  The shared ends are
found by galloping: for each end in the shorter list, the longer one is searched
from the last hit on, first in doubling steps, then by halves.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickflow.llm.pieces import SPACE, piece_model
from tickflow.llm.tables import slices, stored, table

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"

#: A worker remembers so many chunks of text, those that it meets first, up to a length in characters.
REMEMBERED = 100_000
LONGEST = 64

#: So many new chunks are tokenized at once.
LOT = 10_000

#: Groups take several times the room of their text, so texts are aligned in small lots.
SLICE_BYTES = 1 << 20

#: Text up to a space or line end that neither tokenizer's tokens reach across.
_CHUNKS = re.compile(r"[ \n]*[^ \n]+(?:(?<=\s)[ \n]+[^ \n]*)*|[ \n]+")


def shared_ends(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """The places in two rising lists at which they hold the same number."""
    return _gallop(a, b) if len(a) <= len(b) else [(i, j) for j, i in _gallop(b, a)]


def _gallop(short: Sequence[int], long: Sequence[int]) -> list[tuple[int, int]]:
    found, low, size = [], 0, len(long)
    for i, end in enumerate(short):
        if low < size and long[low] < end:
            step, high = 1, low + 1
            while high < size and long[high] < end:
                step *= 2
                low, high = high, high + step
            low = bisect_left(long, end, low + 1, min(high, size))
        if low == size:
            break
        if long[low] == end:
            found.append((i, low))
            low += 1
    return found


def byte_tokenizer(path: str | None = None) -> str:
    """The byte-level tokenizer definition at ``path``, by default in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER_FILE)).read_text()


def _laid_out(ids: list[list[int]], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids in one row, and how many ids and bytes each list has."""
    counts = np.fromiter(map(len, ids), np.int64, len(ids))
    row = np.fromiter(chain.from_iterable(ids), np.int32, int(counts.sum()))
    return row, counts, np.diff(np.r_[0, np.cumsum(lengths[row])][np.r_[0, np.cumsum(counts)]])


class Aligner:
    """Aligns a byte-level tokenizer (a) with a SentencePiece model (b)."""

    def __init__(self, definition: str, model: bytes):
        # Spark runs a task on each core; threads of the tokenizer's own would only add memory and waiting.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        # Byte-level tokens are written with one character for each byte.
        names = {i: name for name, i in self.a.get_vocab().items()}
        self.length_a = np.array([len(names.get(i, "")) for i in range(max(names) + 1)])
        self.length_b = np.array(
            [1 if self.b.is_byte(i) else len(self.b.id_to_piece(i).replace(SPACE, " ").encode()) for i in range(len(self.b))]
        )
        ids = range(max(len(self.length_a), len(self.length_b)))
        self.written = np.array([[f"{i}{sign}" for i in ids] for sign in ",|;"], object)
        # Chunks are encoded after a line end, which must leave the pieces behind it as they are.
        self.lead = self.b.encode("\n")
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in map(self.b.id_to_piece, range(len(self.b)))):
            raise ValueError("the model has pieces that reach across white space")
        self.known: dict[str, tuple[int, int, str, bytes] | None] = {}

    def _learn(self, chunks: list[str]) -> None:
        """Numbers of tokens, the groups, each with ``;`` behind it, and the linked ids of each chunk; None if a tokenizer changes it."""
        lead = len(self.lead)
        left = [e.ids for e in self.a.encode_batch_fast(chunks, add_special_tokens=False)]
        right = [ids[lead:] for ids in self.b.encode(["\n" + c for c in chunks], num_threads=1)]
        (a, n_a, size_a), (b, n_b, size_b) = _laid_out(left, self.length_a), _laid_out(right, self.length_b)
        same = (size_a == size_b) & (size_a == np.fromiter((len(c.encode()) for c in chunks), np.int64, len(chunks)))
        if not same.all():
            self.known.update((c, None) for c, ok in zip(chunks, same.tolist()) if not ok)
            chunks = list(compress(chunks, same.tolist()))
            a, b, n_a, n_b, size_a = a[np.repeat(same, n_a)], b[np.repeat(same, n_b)], n_a[same], n_b[same], size_a[same]
        # The chunks are aligned as one text; tokens of both sides end with each of them.
        shared = shared_ends(np.cumsum(self.length_a[a]).tolist(), np.cumsum(self.length_b[b]).tolist())
        last_a, last_b = np.array(shared, np.int64).reshape(-1, 2).T
        links = np.stack([a[last_a], b[last_b]], axis=1).astype("<i4").tobytes()
        # Each group's tokens of a stand before those of b, each id with the sign that follows it.
        signs_a, signs_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        signs_a[last_a], signs_b[last_b] = 1, 2
        before_a = np.repeat(np.r_[0, last_b + 1][:-1], np.diff(last_a, prepend=-1))
        before_b = np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
        written = np.empty(len(a) + len(b), object)
        written[np.arange(len(a)) + before_a] = self.written[signs_a, a]
        written[np.arange(len(b)) + before_b] = self.written[signs_b, b]
        written, at, link = written.tolist(), 0, 0
        for chunk, x, y, end in zip(chunks, n_a.tolist(), n_b.tolist(), (8 * np.searchsorted(last_a, np.cumsum(n_a))).tolist()):
            self.known[chunk] = x, y, "".join(written[at : at + x + y]), links[link:end]
            at, link = at + x + y, end

    def __call__(self, texts: list[str | None]) -> list[tuple[int, int, str, bytes]]:
        """Numbers of tokens, groups and linked ids of whole texts with a space before each; empty for those that a tokenizer changes."""
        kept = [bool(t) and self.b.normalize(t).replace(SPACE, " ") == " " + t for t in texts]
        cut = [_CHUNKS.findall(" " + t) if ok else [] for t, ok in zip(texts, kept)]
        new = list(set(chain.from_iterable(cut)).difference(self.known))
        for at in range(0, len(new), LOT):
            self._learn(new[at : at + LOT])
        aligned = []
        for chunks in cut:
            found = [self.known[c] for c in chunks]
            if not found or None in found:
                aligned.append((0, 0, "", b""))
            else:
                a, b, groups, links = zip(*found)
                aligned.append((sum(a), sum(b), "".join(groups)[:-1], b"".join(links)))
        for chunk in new if len(self.known) > REMEMBERED else [c for c in new if len(c) > LONGEST]:
            del self.known[chunk]
        return aligned


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def align(docs: DataFrame, definition: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Both tokenizers' tokens of each text, a space put before it, in groups that cover the same bytes.

    Returns ``key``, the numbers of tokens ``n_a`` and ``n_b``, ``groups``, and
    ``last_a`` and ``last_b``.  ``groups`` lists the ids of each group, as in
    ``a1,a2|b1;a3|b2,b3``.  The other two hold each group's last ids: the two tokens
    that end together there and so are linked.  Null and empty texts, and texts that a tokenizer would change, such as
    those with the sign that the model uses for a space, have no tokens.  Repeated
    rows and keys stay as they are; other columns play no part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE_BYTES):
            a, b, groups, links = zip(*_aligner(definition, model)(batch.column("text").to_pylist()))
            ends = np.cumsum([0, *(len(x) // 8 for x in links)]).astype(np.int32)
            ids = np.frombuffer(b"".join(links), np.int32).reshape(-1, 2)
            last = [pa.ListArray.from_arrays(pa.array(ends), pa.array(side)) for side in ids.T]
            columns = [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(groups, pa.string()), *last]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *columns], names=[key, "n_a", "n_b", "groups", "last_a", "last_b"])

    kind = docs.schema[key].dataType.simpleString()
    picked = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    return picked.mapInArrow(run, f"`{key}` {kind}, n_a long, n_b long, groups string, last_a array<int>, last_b array<int>")


def link_counts(groups: DataFrame) -> DataFrame:
    """How often ids ``a`` and ``b`` are linked in ``last_a`` and ``last_b``, and whether that is the most for its ``b``.

    Of two tokens that end together one ends with the other, so the vocabularies bound
    the number of pairs, whatever the number of texts.
    """
    links = groups.select(F.explode(F.arrays_zip("last_a", "last_b")).alias("link"))
    counts = links.groupBy(F.col("link.last_a").alias("a"), F.col("link.last_b").alias("b")).count()
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def link_support(counts: DataFrame, last_a, last_b):
    """Column with ``n_best``, how many links are their ``b``'s most frequent, and ``count_sum``, the sum of the counts."""
    found = counts.toArrow()
    keys = found["a"].to_numpy().astype(np.int64) << 32 | found["b"].to_numpy()
    order = np.argsort(keys)
    known = counts.sparkSession.sparkContext.broadcast(
        (keys[order], found["count"].to_numpy()[order], found["best"].to_numpy(zero_copy_only=False)[order].astype(np.int64))
    )

    def support(last_a: pa.Array, last_b: pa.Array) -> pa.Array:
        keys, counts, best = known.value
        ends = np.cumsum([0, *last_a.value_lengths().fill_null(0).to_pylist()])
        at = np.searchsorted(keys, last_a.flatten().to_numpy().astype(np.int64) << 32 | last_b.flatten().to_numpy())
        sums = [np.diff(np.r_[0, np.cumsum(x[at])][ends]) for x in (best, counts)]
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in sums], ["n_best", "count_sum"])

    return F.arrow_udf(support, "struct<n_best: long, count_sum: long>")(last_a, last_b)


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align the byte-level tokens of every document with its pieces, and weigh the links by the whole corpus.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``,
    ``count_sum`` and ``groups_sha256``, empty for documents without tokens.
    """
    docs = align(table(spark, folder, "documents"), byte_tokenizer(), piece_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    docs = stored(docs.select("doc_id", "n_a", "n_b", "last_a", "last_b", digest.alias("groups_sha256")), "token-links", "zstd")
    n_links = F.size("last_a").cast("long")
    support = link_support(stored(link_counts(docs), "link-counts"), "last_a", "last_b")
    return docs.select(
        "doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), support.alias("support"), "groups_sha256"
    ).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "support.n_best", "support.count_sum", "groups_sha256")
