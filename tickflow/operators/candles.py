"""Open/high/low/close/volume candles.

Candles are a single grouped aggregation per (symbol, bucket): the open and
close are ``min_by``/``max_by`` over the ordering key (time, id, price), so
only partial candles cross the shuffle -- no window over every trade.  The
price in the key only settles exact ties, which repeated lines make harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.time import bucket_start

CANDLE_COLUMNS = ["open", "high", "low", "close", "volume", "trade_count"]


def candles(staged: DataFrame, interval: str = "1m", bucket_col: str = "trading_minute",
            time_col: str = "traded_at", price_col: str = "price", volume_col: str = "tick_volume",
            id_col: str = "id") -> DataFrame:
    """One candle per (symbol, bucket) holding at least one row.

    open/close: price of the first/last row by (time, id); high/low: extreme
    prices; volume: sum of the stored notional (NULL when all are NULL);
    trade_count: rows, repeats included.
    """
    order = F.struct(F.col(time_col), F.col(id_col), F.col(price_col))
    return staged.groupBy("symbol", bucket_start(time_col, interval).alias(bucket_col)).agg(
        F.min_by(price_col, order).alias("open"),
        F.max(price_col).alias("high"),
        F.min(price_col).alias("low"),
        F.max_by(price_col, order).alias("close"),
        F.sum(volume_col).alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
    )


def rollup_candles(finer: DataFrame, interval: str, bucket_in: str, bucket_out: str) -> DataFrame:
    """Roll finer candles up to a coarser interval (e.g. minutes to hours).

    The open of the first finer candle, the close of the last, the extreme
    high and low, and the sums of volume and trade_count.
    """
    return finer.groupBy("symbol", bucket_start(bucket_in, interval).alias(bucket_out)).agg(
        F.min_by("open", bucket_in).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", bucket_in).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("trade_count").cast("long").alias("trade_count"),
    )


def legacy_hourly_candles(staged: DataFrame, time_col: str = "traded_at") -> DataFrame:
    """Hourly candles in the legacy form, kept for tables built that way.

    Each instant (symbol, exact time) gets the price of its lowest-id and of
    its highest-id trade; the hour's open and close are the LARGEST of those
    per-instant first and last prices.  High, low, volume and count are as
    in :func:`candles`.
    """
    instants = staged.groupBy("symbol", time_col).agg(
        F.min_by("price", F.struct("id", "price")).alias("first_price"),
        F.max_by("price", F.struct("id", "price")).alias("last_price"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("tick_volume").alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
    )
    return instants.groupBy("symbol", bucket_start(time_col, "1h").alias("trading_hour")).agg(
        F.max("first_price").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("last_price").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("trade_count").cast("long").alias("trade_count"),
    )


def _candle_sql(bucket_expr: str, bucket_name: str) -> str:
    return f"""
SELECT symbol, {bucket_expr} AS {bucket_name},
       first(price ORDER BY traded_at, id, price) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY traded_at, id, price) AS close, sum(tick_volume) AS volume,
       CAST(count(*) AS BIGINT) AS trade_count
FROM (SELECT upper(regexp_extract(filename, '([^/]+)_trades\\.csv$', 1)) AS symbol, id, price,
             time AS traded_at, tick_volume FROM lake_trades WHERE price > 0)
GROUP BY ALL
"""


# Reference SQL for one-minute candles over the raw lake table.
MINUTE_OHLCV_SQL = _candle_sql("date_trunc('minute', traded_at)", "trading_minute")

# Reference SQL for hourly candles, open and close as documented.
HOURLY_OHLCV_SQL = _candle_sql("date_trunc('hour', traded_at)", "trading_hour")

# Reference SQL for 15-minute candles.
INTERVAL_15M_OHLCV_SQL = _candle_sql("time_bucket(INTERVAL '15 minutes', traded_at)", "bucket_start")

# Reference SQL for hourly candles with the per-instant open and close.
HOURLY_OHLCV_LEGACY_SQL = r"""
WITH stg AS (
  SELECT upper(regexp_extract(filename, '([^/]+)_trades\.csv$', 1)) AS symbol, id, price,
         time AS traded_at, tick_volume FROM lake_trades WHERE price > 0),
inst AS (
  SELECT symbol, traded_at, first(price ORDER BY id, price) AS first_price,
         last(price ORDER BY id, price) AS last_price, max(price) AS high, min(price) AS low,
         sum(tick_volume) AS volume, count(*) AS n
  FROM stg GROUP BY ALL)
SELECT symbol, date_trunc('hour', traded_at) AS trading_hour, max(first_price) AS open,
       max(high) AS high, min(low) AS low, max(last_price) AS close, sum(volume) AS volume,
       CAST(sum(n) AS BIGINT) AS trade_count
FROM inst GROUP BY ALL
"""
