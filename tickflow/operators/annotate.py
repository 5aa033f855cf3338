"""Per-trade annotations from whole-bucket aggregates.

The open, close or first/last price of a bucket is a grouped aggregate
(partial aggregation before the shuffle) joined back to every trade of the
bucket.  A window partitioned by bucket would hold a whole bucket in one
task; with a join, adaptive execution's skew-join handling splits a hot
bucket across tasks.  Keys match NULL-safely, so a trade with an unknown
pair keeps its annotation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.time import bucket_start


def annotate_by_group(df: DataFrame, group: list[str], values: dict[str, Column]) -> DataFrame:
    """Add to every row of ``df`` the aggregates ``values`` of its ``group``."""
    aggs = df.groupBy(*group).agg(*[e.alias(n) for n, e in values.items()])
    renamed = aggs.select(*[F.col(g).alias(f"_k{i}") for i, g in enumerate(group)], *values)
    cond = None
    for i, g in enumerate(group):
        c = df[g].eqNullSafe(renamed[f"_k{i}"])
        cond = c if cond is None else cond & c
    return df.join(renamed, cond).drop(*[f"_k{i}" for i in range(len(group))])


def bucket_open_price(staged: DataFrame, interval: str = "1m",
                      bucket_col: str = "trading_minute") -> DataFrame:
    """Give every trade its bucket's opening price (first by traded_at, id)."""
    df = staged.withColumn(bucket_col, bucket_start("traded_at", interval))
    order = F.struct("traded_at", "id", "price")
    return annotate_by_group(df, ["symbol", bucket_col], {"open_price": F.min_by("price", order)})


def bucket_close_price(staged: DataFrame, interval: str = "1m",
                       bucket_col: str = "trading_minute") -> DataFrame:
    """Give every trade its bucket's closing price (last by traded_at, id)."""
    df = staged.withColumn(bucket_col, bucket_start("traded_at", interval))
    order = F.struct("traded_at", "id", "price")
    return annotate_by_group(df, ["symbol", bucket_col], {"close_price": F.max_by("price", order)})


def instant_first_last(staged: DataFrame) -> DataFrame:
    """Give every trade the prices of the lowest- and highest-id trade of its instant.

    An instant is the pair's trades at exactly the same time.
    """
    order = F.struct("id", "price")
    return annotate_by_group(staged, ["symbol", "traded_at"], {
        "first_price": F.min_by("price", order),
        "last_price": F.max_by("price", order),
    })


def time_buckets(df: DataFrame, time_col: str = "time") -> DataFrame:
    """Add the UTC minute and hour bucket starts of each row."""
    return df.withColumns({
        "trading_minute": bucket_start(time_col, "1m"),
        "trading_hour": bucket_start(time_col, "1h"),
    })


_STG = r"""(SELECT upper(regexp_extract(filename, '([^/]+)_trades\.csv$', 1)) AS symbol, id, price,
         time AS traded_at FROM lake_trades WHERE price > 0)"""

# Reference SQL: each staged trade with its minute's opening price.
BUCKET_OPEN_PRICE_SQL = f"""
SELECT symbol, id, traded_at, date_trunc('minute', traded_at) AS trading_minute,
       first_value(price) OVER (PARTITION BY symbol, date_trunc('minute', traded_at)
         ORDER BY traded_at, id, price ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS open_price
FROM {_STG}
"""

# Reference SQL: each staged trade with its minute's closing price.
BUCKET_CLOSE_PRICE_SQL = f"""
SELECT symbol, id, traded_at, date_trunc('minute', traded_at) AS trading_minute,
       last_value(price) OVER (PARTITION BY symbol, date_trunc('minute', traded_at)
         ORDER BY traded_at, id, price ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS close_price
FROM {_STG}
"""

# Reference SQL: first and last price of each staged trade's instant.
INSTANT_FIRST_LAST_SQL = f"""
SELECT symbol, id, traded_at,
       first_value(price) OVER w AS first_price, last_value(price) OVER w AS last_price
FROM {_STG}
WINDOW w AS (PARTITION BY symbol, traded_at ORDER BY id, price
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

# Reference SQL: minute and hour bucket of every lake line.
TIME_BUCKET_SQL = r"""
SELECT upper(regexp_extract(filename, '([^/]+)_trades\.csv$', 1)) AS symbol, id, time,
       date_trunc('minute', time) AS trading_minute, date_trunc('hour', time) AS trading_hour
FROM lake_trades
"""
