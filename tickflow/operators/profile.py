"""Profiles of trade tables and fetched batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.time import epoch_ms_to_timestamp, span_ms


def time_range_profile(trades: DataFrame, time_col: str = "time") -> DataFrame:
    """Per pair: rows, earliest and latest time (min and max) and the span in ms."""
    return trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
    ).withColumn("span_ms", span_ms("first_time", "last_time"))


def batch_summary(decoded: DataFrame) -> DataFrame:
    """Per fetched batch: trades, time of the first and last element in array order, span.

    Times come from the wire (epoch ms).  The span is negative when a body is
    out of order.
    """
    agg = decoded.groupBy("batch_id", "symbol").agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.min_by("time", "pos").alias("_first_ms"),
        F.max_by("time", "pos").alias("_last_ms"),
    )
    return agg.select(
        "batch_id", "symbol", "trade_count",
        epoch_ms_to_timestamp("_first_ms").alias("first_time"),
        epoch_ms_to_timestamp("_last_ms").alias("last_time"),
        (F.col("_last_ms") - F.col("_first_ms")).alias("span_ms"),
    )


# Reference SQL: per-pair profile of the raw lake.
TIME_RANGE_PROFILE_SQL = r"""
SELECT upper(regexp_extract(filename, '([^/]+)_trades\.csv$', 1)) AS symbol,
       CAST(count(*) AS BIGINT) AS row_count, min(time) AS first_time, max(time) AS last_time,
       CAST(epoch_ms(max(time)) - epoch_ms(min(time)) AS BIGINT) AS span_ms
FROM lake_trades GROUP BY ALL
"""


def _batch_summary_sql() -> str:
    from tickflow.operators.decode import DECODED_CTE

    return "WITH " + DECODED_CTE + """
SELECT batch_id, symbol, CAST(count(*) AS BIGINT) AS trade_count,
       epoch_ms(first(time ORDER BY pos)) AT TIME ZONE 'UTC' AS first_time,
       epoch_ms(last(time ORDER BY pos)) AT TIME ZONE 'UTC' AS last_time,
       last(time ORDER BY pos) - first(time ORDER BY pos) AS span_ms
FROM dec GROUP BY batch_id, symbol
"""


# Reference SQL: per accepted, non-empty batch, count and first/last element times.
BATCH_SUMMARY_SQL = _batch_summary_sql()
