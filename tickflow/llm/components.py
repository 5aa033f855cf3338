"""Connected components of a link table, by alternating large-star and small-star steps.

Every step is a grouped minimum and a join, so the links of a much-linked
node are spread over tasks and no group is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import stored

#: So many links are contracted together in a task.
TOGETHER = 1 << 20


def contracted(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one from each node to the smallest node that they connect it with."""
    nodes, ends = np.unique(np.r_[a, b], return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(nodes))
    while (apart := least[a] != least[b]).any():
        a, b = a[apart], b[apart]
        low, high = np.minimum(least[a], least[b]), np.maximum(least[a], least[b])
        np.minimum.at(least, high, low)
        while (least[least] != least).any():
            least = least[least]
    linked = least != np.arange(len(nodes))
    return nodes[linked], nodes[least[linked]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, rows = [], 0

    def links() -> pa.RecordBatch:
        ends = (np.concatenate([batch.column(i).to_numpy() for batch in held]) for i in range(2))
        return pa.RecordBatch.from_arrays([pa.array(end) for end in contracted(*ends)], names=["a", "b"])

    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= TOGETHER:
            yield links()
            held, rows = [], 0
    if held:
        yield links()


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node that it knows."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (
        both.where("b > a").join(least, "a")
        .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours, and the node, to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one link down, or only links from above: then each points at its component."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("down")).union(links.select("b", F.lit(0)))
    ends = ends.groupBy("node").agg(F.sum("down").alias("down"), F.min("down").alias("least"))
    return ends.where("down > 1 or (down = 1 and least = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of an undirected link table ``(a, b)`` its component.

    Returns one row ``(node, component)`` for each node that has a link to
    another node; the component is its smallest node.  Links to oneself and
    links with a null end are no links.  An empty table gives an empty result.
    """
    links = links.where("a <> b").select("a", "b").mapInArrow(_contract, "a long, b long")
    links = stored(links.distinct(), "links")
    while not _are_stars(links):
        links = stored(_small_star(stored(_large_star(links), "links")), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
