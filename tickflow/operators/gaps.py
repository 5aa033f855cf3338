"""Gaps in each pair's trade ids: what collection missed and a backfill can fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.paths import request_symbol

#: A pair's ids are searched in blocks of so many, each on its own; only their ends meet.
BLOCK = 1_000_000


def _between(rows: DataFrame, keys: list[str], low: str, high: str) -> DataFrame:
    """The gap before each row: from the ``high`` of the row before it to its own ``low``."""
    before = Window.partitionBy(*keys).orderBy(low)
    return rows.select(
        "symbol",
        (F.lag(high).over(before) + 1).alias("first_id"),
        (F.col(low) - 1).alias("last_id"),
        F.lag("time").over(before).alias("time"),
    ).where("first_id <= last_id")


def missing_ids(stored: DataFrame, seen: DataFrame, block: int = BLOCK) -> DataFrame:
    """The longest runs of whole numbers between a pair's lowest and highest known id that are not stored.

    ``stored`` has ``symbol``, ``id`` and ``time``; ``seen`` has ``symbol`` and ``id`` of
    trades known from elsewhere.  Returns ``symbol``, ``first_id``, ``last_id`` and the
    ``time`` of the stored trade before the gap (the earliest of its copies), null if
    there is none.  Rows without an id play no part.

    A busy pair's ids are spread over many tasks by id range.  Gaps that reach over
    the edge of a range are found from the lowest and highest id of each.
    """
    blocks = stored.where("id is not null").withColumn("block", F.floor(F.col("id") / block)).repartition("symbol", "block")
    ids = blocks.groupBy("symbol", "block", "id").agg(F.min("time").alias("time"))
    within = _between(ids, ["symbol", "block"], "id", "id")
    ends = ids.groupBy("symbol", "block").agg(
        F.min("id").alias("low"), F.max("id").alias("high"), F.max_by("time", "id").alias("time")).drop("block")
    # One number beyond the known ids on either side closes the gaps at the outer ends.
    known = ends.select("symbol", "low", "high").unionByName(
        seen.where("id is not null").groupBy("symbol").agg(F.min("id").alias("low"), F.max("id").alias("high")))
    outer = known.groupBy("symbol").agg((F.min("low") - 1).alias("low"), (F.max("high") + 1).alias("high"))
    nothing = F.lit(None).cast("timestamp").alias("time")
    fences = outer.select("symbol", F.explode(F.array("low", "high")).alias("low"), nothing).withColumn("high", F.col("low"))
    return within.unionByName(_between(ends.unionByName(fences), ["symbol"], "low", "high"))


def backfill_gaps(stored: DataFrame, messages: DataFrame, pairs: DataFrame) -> DataFrame:
    """Missing trades of the ``pairs`` to backfill, with where a request has to start.

    ``pairs`` has ``symbol`` and ``batchsize``; ``messages`` are live trade messages,
    whose pairs are written without a dash.  ``start_ms`` is null for a gap before the
    first stored trade.  ``batches`` counts the backfill batches that the gap touches.
    """
    live = messages.where("event_type = 'trade'").select(F.col("symbol").alias("request_symbol"), F.col("trade_id").alias("id"))
    named = pairs.select("symbol", request_symbol("symbol").alias("request_symbol"))
    gaps = missing_ids(
        stored.join(pairs, "symbol", "left_semi").select("symbol", "id", "time"),
        live.join(named, "request_symbol").select("symbol", "id"),
    )
    return gaps.join(pairs, "symbol").select(
        "symbol", "first_id", "last_id", F.expr("last_id - first_id + 1").alias("missing"),
        F.unix_millis("time").alias("start_ms"), F.expr("last_id div batchsize - first_id div batchsize + 1").alias("batches"),
    )
