"""Pairs of 64-bit fingerprints that differ in few bits, compared tile by tile.

The caller names the tiles in which two fingerprints can meet.  A crowded tile
is cut into parts: each part holds a share of the tile's fingerprints and
compares all others with it as they stream by, so that memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = 4096
BLOCK = 1024
FEW = 64
LINKS = "a long, b long"

#: Tells of two arrays of sketches which pairs, row by row, may be linked.
Allowed = Callable[[np.ndarray, np.ndarray], np.ndarray]


class _Part:
    """The held fingerprints of a part, and which of them are known to be linked."""

    def __init__(self, bits: np.ndarray, nodes: np.ndarray, sketches: np.ndarray):
        self.bits, self.nodes, self.sketches = bits, nodes, sketches
        self.label = np.arange(len(bits))

    def links(
        self, bits: np.ndarray, nodes: np.ndarray, sketches: np.ndarray, radius: int, allowed: Allowed | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Links that connect whatever the given fingerprints connect, about one for each of them."""
        for at in range(0, len(bits), BLOCK):
            near = np.bitwise_count(bits[at : at + BLOCK, None] ^ self.bits[None, :]) <= radius
            if allowed:
                one, other = np.nonzero(near)
                near[one, other] = allowed(sketches[at + one], self.sketches[other])
            found = np.flatnonzero(near.any(axis=1))
            near = near[found]
            if not len(found):
                continue
            yield nodes[at + found], self.nodes[near.argmax(axis=1)]
            while True:
                low = np.where(near, self.label, len(self.bits)).min(axis=1)
                high = np.where(near, self.label, -1).max(axis=1)
                apart = np.flatnonzero(low < high)
                if not len(apart):
                    break
                # One of each set of equal pairs, joined label by label.
                pairs = np.unique(np.stack([low[apart], high[apart]], axis=1), axis=0)
                yield self.nodes[pairs[:, 0]], self.nodes[pairs[:, 1]]
                for one, other in pairs:
                    a, b = sorted((self.label[one], self.label[other]))
                    if a != b:
                        self.label[self.label == b] = a


def _worth_comparing(starts: np.ndarray, bits: np.ndarray, radius: int) -> np.ndarray:
    """Which runs of fingerprints may hold a near pair: all of over FEW, and those that do.

    Short runs are looked through together, each fingerprint against the d-th after it.
    """
    sizes = np.diff(np.r_[starts, len(bits)])
    worth = sizes > FEW
    few = np.repeat(~worth, sizes)
    run, bits = np.repeat(np.arange(len(starts)), sizes)[few], bits[few]
    for d in range(1, int(sizes[~worth].max(initial=0))):
        near = (run[d:] == run[:-d]) & (np.bitwise_count(bits[d:] ^ bits[:-d]) <= radius)
        worth[run[d:][near]] = True
    return worth


def _compare(batches: Iterator[pa.RecordBatch], radius: int, allowed: Allowed | None) -> Iterator[pa.RecordBatch]:
    key, part = None, None
    for batch in batches:
        tile, share, held, bits, nodes = (c.to_numpy(zero_copy_only=False) for c in batch.columns[:5])
        bits = bits.view(np.uint64)
        if not len(tile):
            continue
        sketches = nodes
        if allowed:
            sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint64).reshape(len(tile), -1)
        starts = np.flatnonzero(np.r_[True, (tile[1:] != tile[:-1]) | (share[1:] != share[:-1])])
        worth = _worth_comparing(starts, bits, radius)
        # The first and the last run may go on in another batch.
        worth[[0, -1]] = True
        out = []
        for start, end in zip(starts[worth], np.r_[starts[1:], len(tile)][worth]):
            if key != (tile[start], share[start]):
                key, part = (tile[start], share[start]), None
            mine = held[start:end]
            if mine.any():
                add = slice(start, start + int(mine.sum()))
                grown = _Part(bits[add], nodes[add], sketches[add])
                if part is not None:
                    grown = _Part(*(np.concatenate([getattr(x, c) for x in (part, grown)]) for c in ("bits", "nodes", "sketches")))
                part = grown
            if part is not None:
                out += part.links(bits[start:end], nodes[start:end], sketches[start:end], radius, allowed)
        if out:
            a, b = (np.concatenate(x) for x in zip(*out))
            other = a != b
            yield pa.RecordBatch.from_arrays([pa.array(a[other]), pa.array(b[other])], names=["a", "b"])


def near_links(rows: DataFrame, radius: int, allowed: Allowed | None = None) -> DataFrame:
    """Link fingerprints of the same tile that differ in at most ``radius`` bits.

    ``rows`` has ``tile`` (long), ``own`` (boolean), ``bits`` (the fingerprint as
    a long) and ``node`` (long, unique for each fingerprint).  Two rows of a tile
    are compared if at least one of them is its own.  Returns links ``(a, b)``
    between nodes: not every pair, but enough to connect all that near pairs connect.
    With ``allowed``, a near pair counts only if that lets it pass; ``rows`` then has a
    ``sketch`` too, the bytes of as many 64-bit numbers for each row.
    """
    crowded = (
        rows.where("own").groupBy("tile").count()
        .where(F.col("count") > PART).select("tile", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    )
    parts, more = F.coalesce("parts", F.lit(1)), ["sketch"] if allowed else []
    dealt = (
        rows.join(crowded, "tile", "left")
        .select("tile", "own", "bits", "node", *more, parts.alias("parts"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
        .select("tile", "part", (F.col("own") & (F.pmod(F.xxhash64("node"), "parts") == F.col("part"))).alias("held"), "bits", "node", *more)
    )
    dealt = dealt.repartition("tile", "part").sortWithinPartitions("tile", "part", F.desc("held"))
    return dealt.mapInArrow(lambda batches: _compare(batches, radius, allowed), LINKS)
