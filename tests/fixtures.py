"""Small hand-built inputs, including odd rows (NULLs, ties, bad prices)."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import DataFrame, SparkSession

UTC = dt.timezone.utc

# Ten BTC-USDT trades crossing a minute, hour, day and month boundary:
# (id, time, price, qty, isBuyerMaker)
TINY_TRADES = [
    (1, "2024-01-31 23:58:00.000", 100.0, 1.0, False),
    (2, "2024-01-31 23:58:00.000", 101.0, 2.0, True),
    (3, "2024-01-31 23:58:30.500", 105.0, 0.5, False),
    (4, "2024-01-31 23:58:59.999", 99.0, 1.0, True),
    (5, "2024-01-31 23:59:00.000", 102.0, 1.0, False),
    (6, "2024-01-31 23:59:10.000", 0.0, 3.0, False),
    (7, "2024-02-01 00:00:00.000", 110.0, 2.0, True),
    (8, "2024-02-01 00:00:05.000", -1.0, 1.0, False),
    (9, "2024-02-01 00:02:15.250", 108.0, 0.0, None),
    (10, "2024-02-01 00:02:20.000", None, 1.0, True),
]


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=UTC)


def tiny_lines(spark: SparkSession, shuffle_seed: int = 3) -> DataFrame:
    """The tiny trades as lake lines in their daily files, fed in shuffled order."""
    rows = []
    for i, t, p, q, m in TINY_TRADES:
        when = ts(t)
        fname = f"s3a://tradelake-raw/c00/raw/trades/{when:%Y/%m/%d}/btc-usdt_trades.csv"
        vol = None if p is None or q is None else p * q
        direction = None if m is None else (-1.0 if m else 1.0)
        rows.append((i, p, q, vol, when, m, True, vol, direction, fname))
    random.Random(shuffle_seed).shuffle(rows)
    schema = ("id long, price double, qty double, quoteQty double, time timestamp, "
              "isBuyerMaker boolean, isBestMatch boolean, tick_volume double, "
              "tick_direction double, filename string")
    return spark.createDataFrame(rows, schema).repartition(3)


def epoch_ms(text: str) -> int:
    return int(ts(text).timestamp() * 1000)


def responses(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Landed responses from (batch_id, symbol, status, body) tuples."""
    full = [(b, s, dt.datetime(2024, 5, 1, tzinfo=UTC), 1000, None, st, body) for b, s, st, body in rows]
    return spark.createDataFrame(full, "batch_id long, symbol string, requested_at timestamp, "
                                       "req_limit int, start_ms long, status int, body string")


def wire(i: int, time_ms: int, price: str, qty: str, maker=False, quote: str | None = None) -> str:
    q = f',"quoteQty":"{quote}"' if quote is not None else ""
    m = "null" if maker is None else str(maker).lower()
    return f'{{"id":{i},"price":"{price}","qty":"{qty}"{q},"time":{time_ms},"isBuyerMaker":{m},"isBestMatch":true}}'
