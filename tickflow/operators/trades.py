"""Trade-level transformations: loading lake lines, staging and typing wire trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.numbers import decimal_text_to_double, tick_direction, tick_volume
from tickflow.functions.paths import make_date_or_null, path_date_parts, symbol_from_filename
from tickflow.functions.time import epoch_ms_to_timestamp

LAKE_LINE_COLUMNS = ["id", "price", "qty", "quoteQty", "time", "isBuyerMaker", "isBestMatch",
                     "tick_volume", "tick_direction", "filename"]

TRADES_COLUMNS = ["id", "price", "qty", "quoteQty", "time", "isBuyerMaker", "isBestMatch",
                  "tick_volume", "tick_direction", "filename", "year", "month", "day", "symbol"]

STG_COLUMNS = ["symbol", "id", "price", "qty", "quoteQty", "traded_at", "isBuyerMaker",
               "isBestMatch", "tick_volume", "tick_direction", "partition_date"]


def with_symbol(lines: DataFrame, filename: str = "filename") -> DataFrame:
    """Add ``symbol``, the upper-cased pair of each line's file name."""
    return lines.withColumn("symbol", symbol_from_filename(filename))


def load_trades(lines: DataFrame) -> DataFrame:
    """The ``trades`` table: every lake line with its path date parts and pair.

    Nothing is filtered or deduplicated.  ``tick_direction`` is read from CSV
    as a double and becomes INT here.
    """
    parts = path_date_parts("filename")
    return lines.select(
        "id", "price", "qty", "quoteQty", "time", "isBuyerMaker", "isBestMatch", "tick_volume",
        F.col("tick_direction").cast("int").alias("tick_direction"), "filename",
        parts["year"].alias("year"), parts["month"].alias("month"), parts["day"].alias("day"),
        symbol_from_filename("filename").alias("symbol"),
    )


def positive_price(price: str = "price") -> Column:
    """The staging layer's one cleaning rule; also drops NULL prices."""
    return F.col(price) > 0


def positive_price_filter(df: DataFrame, price: str = "price") -> DataFrame:
    """Keep rows with a positive price (filter pushed to the scan)."""
    return df.where(positive_price(price))


def staging_columns() -> dict[str, Column]:
    """The staging layer's columns as expressions over the loaded trades."""
    return {
        "symbol": F.col("symbol"), "id": F.col("id"), "price": F.col("price"), "qty": F.col("qty"),
        "quoteQty": F.col("quoteQty"), "traded_at": F.col("time"), "isBuyerMaker": F.col("isBuyerMaker"),
        "isBestMatch": F.col("isBestMatch"), "tick_volume": F.col("tick_volume"),
        "tick_direction": F.col("tick_direction").cast("int"),
        "partition_date": make_date_or_null("year", "month", "day"),
    }


def stage_trades(trades: DataFrame) -> DataFrame:
    """Staging: positive prices, ``time`` renamed ``traded_at``, date of the file path.

    ``partition_date`` comes from the path, so a late-cut file gives a date one
    day after its trades.
    """
    return positive_price_filter(trades).select(*[c.alias(n) for n, c in staging_columns().items()])


# The staging layer over table ``trades`` as the text of a lasting view; gives what stage_trades does.
STAGING_VIEW = """
SELECT symbol, id, price, qty, quoteQty, time AS traded_at, isBuyerMaker, isBestMatch, tick_volume, tick_direction,
       try_to_date(format_string('%04d-%02d-%02d', year, month, day), 'yyyy-MM-dd') AS partition_date
FROM trades WHERE price > 0
"""


def trades_since(df: DataFrame, since_ms: int | None, time_col: str = "time") -> DataFrame:
    """Rows at or after ``since_ms`` (epoch ms, inclusive). Only ``None`` means no bound."""
    if since_ms is None:
        return df
    return df.where(F.col(time_col) >= epoch_ms_to_timestamp(F.lit(since_ms).cast("long")))


def process_trades(decoded: DataFrame) -> DataFrame:
    """Type wire trades and add notional value and taker direction.

    ``price``, ``qty`` and ``quoteQty`` become doubles (text that is not a
    number fails), ``time`` becomes an instant, and ``tick_volume`` and
    ``tick_direction`` are added.  Every other column is kept; no row is
    filtered, deduplicated or reordered.
    """
    typed = decoded.withColumns({
        "price": decimal_text_to_double("price"),
        "qty": decimal_text_to_double("qty"),
        "quoteQty": decimal_text_to_double("quoteQty"),
        "time": epoch_ms_to_timestamp("time"),
    })
    return typed.withColumns({
        "tick_volume": tick_volume("price", "qty"),
        "tick_direction": tick_direction("isBuyerMaker"),
    })


# Reference SQL for the staging layer over the raw lake table.
STG_TRADES_SQL = r"""
SELECT upper(regexp_extract(filename, '([^/]+)_trades\.csv$', 1)) AS symbol,
       id, price, qty, quoteQty, time AS traded_at, isBuyerMaker, isBestMatch, tick_volume,
       CAST(tick_direction AS INTEGER) AS tick_direction,
       make_date(CAST(regexp_extract(filename, '/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+_trades\.csv$', 1) AS INTEGER),
                 CAST(regexp_extract(filename, '/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+_trades\.csv$', 2) AS INTEGER),
                 CAST(regexp_extract(filename, '/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+_trades\.csv$', 3) AS INTEGER))
         AS partition_date
FROM lake_trades
WHERE price > 0
"""

# Reference SQL for the loaded trades table.
FULL_RELOAD_SQL = r"""
SELECT id, price, qty, quoteQty, time, isBuyerMaker, isBestMatch, tick_volume,
       CAST(tick_direction AS INTEGER) AS tick_direction, filename,
       CAST(regexp_extract(filename, '/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+_trades\.csv$', 1) AS INTEGER) AS year,
       CAST(regexp_extract(filename, '/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+_trades\.csv$', 2) AS INTEGER) AS month,
       CAST(regexp_extract(filename, '/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+_trades\.csv$', 3) AS INTEGER) AS day,
       upper(regexp_extract(filename, '([^/]+)_trades\.csv$', 1)) AS symbol
FROM lake_trades
"""

# Reference SQL for the positive-price filter.
POSITIVE_PRICE_SQL = "SELECT * FROM lake_trades WHERE price > 0"

# Reference SQL for lake lines at or after 2024-05-20 00:00 UTC.
TRADES_SINCE_SQL = r"""
SELECT upper(regexp_extract(filename, '([^/]+)_trades\.csv$', 1)) AS symbol,
       id, price, qty, quoteQty, time, isBuyerMaker, isBestMatch, tick_volume, tick_direction, filename
FROM lake_trades
WHERE time >= to_timestamp(1716163200)
"""


def _processed_sql(select: str) -> str:
    from tickflow.operators.decode import DECODED_CTE

    return "WITH " + DECODED_CTE + """,
proc AS (
  SELECT batch_id, pos, symbol, id, CAST(price AS DOUBLE) AS price, CAST(qty AS DOUBLE) AS qty,
         CAST(quoteQty AS DOUBLE) AS quoteQty, time AS time_ms,
         epoch_ms(time) AT TIME ZONE 'UTC' AS time, isBuyerMaker, isBestMatch,
         CAST(price AS DOUBLE) * CAST(qty AS DOUBLE) AS tick_volume,
         CAST(CASE WHEN isBuyerMaker THEN -1 WHEN NOT isBuyerMaker THEN 1 END AS INTEGER) AS tick_direction,
         CAST(year(epoch_ms(time)) AS INTEGER) AS year, CAST(month(epoch_ms(time)) AS INTEGER) AS month,
         CAST(day(epoch_ms(time)) AS INTEGER) AS day
  FROM dec)
""" + select


# Reference SQL: decoded trades typed, with notional and direction.
PROCESS_TRADES_SQL = _processed_sql("""
SELECT batch_id, pos, symbol, id, price, qty, quoteQty, time, isBuyerMaker, isBestMatch, tick_volume,
       tick_direction FROM proc""")

# Reference SQL: decoded decimal texts as doubles.
CAST_NUMBERS_SQL = _processed_sql("SELECT batch_id, pos, price, qty, quoteQty FROM proc")

# Reference SQL: notional value of decoded trades.
TICK_VOLUME_SQL = _processed_sql("SELECT batch_id, pos, tick_volume FROM proc")

# Reference SQL: taker side of decoded trades.
TICK_DIRECTION_SQL = _processed_sql("SELECT batch_id, pos, tick_direction FROM proc")

# Reference SQL: wire times as instants.
EPOCH_MS_TO_TIMESTAMP_SQL = _processed_sql("SELECT batch_id, pos, time_ms, time AS traded_at FROM proc")

# Reference SQL: processed trades written per day and pair and read back.
DAILY_CSV_SINK_SQL = _processed_sql("""
SELECT symbol, year, month, day, id, price, qty, quoteQty, time, isBuyerMaker, isBestMatch, tick_volume,
       tick_direction FROM proc""")

# Reference SQL: the daily lake path of each processed trade.
PARTITION_PATH_SQL = _processed_sql("""
SELECT batch_id, pos, year, month, day,
       CASE WHEN time_ms IS NOT NULL
            THEN strftime(epoch_ms(time_ms), 'raw/trades/%Y/%m/%d/') || lower(symbol) || '_trades.csv' END AS path
FROM proc""")
