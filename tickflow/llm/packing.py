"""Best-two-fit packing of tokenized documents into training sequences.

Which documents share a sequence depends on their lengths alone, so the packing
is planned on the number of pieces of each length, a table whose size does not
grow with the corpus.  The plan is the one that packing sequence by sequence would
give; equal sequences are planned together.  Tasks then place the pieces by
their rank among the pieces of their length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.tables import SMALL_BATCH_BYTES, slices, small_or_shuffled, stored, table, utf8
from tickflow.llm.tokens import tokenizer_json, word_tokens

SEQUENCE = 2048
END_OF_TEXT = 0

_PIECES = "doc_id long, piece int, start long, length long, ids binary, task int, nth long"
_PLACE = "struct<sequence_id: long, offset: long>"


def _pair(lengths: list[int], left: Counter, room: int, over: int) -> tuple[int, int] | None:
    """The two unpacked lengths with the largest sum above ``over`` that fits ``room``."""
    best, found = over, None
    low, high = 0, bisect_right(lengths, room) - 1
    while low <= high:
        a, b = lengths[low], lengths[high]
        if a + b > room or left[b] < 1 or (low == high and left[b] < 2):
            high -= 1
        elif left[a] < 1:
            low += 1
        else:
            if a + b > best:
                best, found = a + b, (a, b)
            low += 1
    return found


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, dict[int, int]]]:
    """Pack ``counts`` pieces of each length into sequences of at most ``size``.

    Each sequence is filled greedily with the longest piece that fits.  Then its
    shortest piece gives way to two unpacked ones, if they fill the room that it
    leaves more tightly.  Returns how many sequences have which pieces.
    """
    left, out = Counter(counts), []
    lengths = sorted(n for n in left if left[n] > 0)
    while lengths:
        used: Counter = Counter()
        gap, at = size, len(lengths)
        while at := bisect_right(lengths, gap, 0, at):
            n = lengths[at - 1]
            take = min(gap // n, left[n])
            used[n] += take
            gap -= take * n
            at -= 1
        most = Counter(used)
        if gap and sum(used.values()) > 1:
            least = min(used)
            if pair := _pair(lengths, left - used, gap + least, least):
                used[least] -= 1
                used.update(pair)
                most.update(pair)
        used = +used
        # The next sequences come out alike for as long as all that was taken up is still there.
        times = 1 + min((left[n] - most[n]) // k for n, k in used.items())
        left.subtract({n: k * times for n, k in used.items()})
        out.append((times, dict(used)))
        lengths = [n for n in lengths if left[n] > 0]
    return out


class _Places:
    """Finds sequence and offset for the n-th piece of a length."""

    def __init__(self, plan: list[tuple[int, dict[int, int]]]):
        rows, seen, sequence = [], Counter(), 0
        for times, used in plan:
            offset = 0
            for n in sorted(used, reverse=True):
                rows.append((n, seen[n], used[n], sequence, offset))
                seen[n] += used[n] * times
                offset += n * used[n]
            sequence += times
        rows.sort()
        self.length, self.first, self.uses, self.sequence, self.offset = np.array(rows, np.int64).reshape(-1, 5).T
        # One sorted number for length and rank, as long as ranks stay below 2^48.
        self.key = (self.length << 48) + self.first

    def __call__(self, length: np.ndarray, nth: np.ndarray) -> pa.Array:
        row = np.searchsorted(self.key, (length << 48) + nth, side="right") - 1
        turn, slot = np.divmod(nth - self.first[row], self.uses[row])
        return pa.StructArray.from_arrays([self.sequence[row] + turn, self.offset[row] + slot * length], ["sequence_id", "offset"])


def _place(places: _Places):
    def place(length: pa.Array, nth: pa.Array) -> pa.Array:
        return places(length.to_numpy(), nth.to_numpy())

    return F.arrow_udf(place, _PLACE)


def token_pieces(docs: DataFrame, tokenizer: str, size: int) -> DataFrame:
    """Tokenize documents and cut those of more than ``size`` ids.

    Each piece is numbered among the pieces of its length in the same task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task = word_tokens(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for batch in slices(batches, size=SMALL_BATCH_BYTES):
            names, rows = batch.column("doc_id").to_pylist(), []
            for name, ids in zip(names, tokens.encode(utf8(batch.column("text")))):
                ids = np.append(ids, np.uint32(END_OF_TEXT)).astype("<u4")
                for at in range(0, len(ids), size):
                    part = ids[at : at + size]
                    rows.append((name, at // size, at, len(part), part.tobytes(), task, seen[len(part)]))
                    seen[len(part)] += 1
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                names=["doc_id", "piece", "start", "length", "ids", "task", "nth"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _PIECES)


def pack(docs: DataFrame, size: int = SEQUENCE, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) into sequences of at most ``size`` tokens.

    A document's ids end with id 0; only documents of more than ``size`` ids are
    cut.  Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length``, ``ids`` (little-endian unsigned 32-bit
    numbers), ``sequence_id`` and ``offset``, its place there.  The pieces of a
    sequence follow each other without a gap.  Null and empty texts give the end
    id alone; rows with repeated or null ids are packed like any other.
    ``tokenizer`` is a tokenizer file (see ``tokens.tokenizer_json``).
    """
    pieces = stored(token_pieces(docs, tokenizer_json(tokenizer), size), "token-pieces", "zstd")
    counts = stored(pieces.groupBy("task", "length").count(), "piece-counts")
    total = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = F.sum("count").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    earlier = stored(counts.select("task", "length", F.coalesce(before, F.lit(0)).alias("earlier")), "piece-ranks")
    place = _place(_Places(plan_sequences(total, size)))("length", F.col("nth") + F.col("earlier"))
    return (
        pieces.join(small_or_shuffled(earlier), ["task", "length"])
        .withColumn("place", place)
        .select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; ids are given by their CRC-32."""
    packed = pack(table(spark, folder, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
