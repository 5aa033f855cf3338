"""Reference SQL (DuckDB) for the named queries of :mod:`tickflow.plans.queries`.

Each constant states, over the raw tables registered as views under their
own names, what one query returns.  Tests run both and compare.
"""

from __future__ import annotations

from tickflow.operators.candles import _candle_sql
from tickflow.operators.decode import ACCEPTED_RESPONSES_CTE
from tickflow.operators.quality import HOURLY_CHECKS, MINUTE_CHECKS, STG_TRADES_CHECKS, TRADES_CHECKS
from tickflow.operators.trades import _processed_sql

_NAME = r"upper(regexp_extract(filename, '/([^/]+)_trades\.csv$', 1))"
_PATH = r"'/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+_trades\.csv$'"


def _part(i: int) -> str:
    return f"CAST(nullif(regexp_extract(filename, {_PATH}, {i}), '') AS INTEGER)"


# The raw lake as lake rows: pair and folder date from the path, direction as INT.
_LAKE_ROWS = f"""
lake AS (
  SELECT {_NAME} AS symbol, {_part(1)} AS year, {_part(2)} AS month, {_part(3)} AS day, id, price, qty,
         quoteQty, time, isBuyerMaker, isBestMatch, tick_volume, CAST(tick_direction AS INTEGER) AS tick_direction
  FROM lake_trades)"""

_LAKE_COLS = ("symbol, year, month, day, id, price, qty, quoteQty, time, isBuyerMaker, isBestMatch, "
              "tick_volume, tick_direction")

# Reference SQL: year, month, day and pair of every lake file.
PATH_DATE_PARTS_SQL = f"""
SELECT DISTINCT filename, {_part(1)} AS year, {_part(2)} AS month, {_part(3)} AS day,
       CASE WHEN {_part(1)} IS NOT NULL THEN {_NAME} END AS symbol
FROM lake_trades
"""

# Reference SQL: the calendar date of every lake file's path.
PARTITION_DATE_SQL = f"""
SELECT DISTINCT filename,
       TRY_CAST(printf('%04d-%02d-%02d', {_part(1)}, {_part(2)}, {_part(3)}) AS DATE) AS partition_date
FROM lake_trades
"""

# Reference SQL: every lake line whose pair and folder date are in the chosen range.
READ_PARTITIONED_LAKE_SQL = f"""
SELECT id, price, qty, quoteQty, time, isBuyerMaker, isBestMatch, tick_volume,
       CAST(tick_direction AS INTEGER) AS tick_direction, filename, {_part(1)} AS year, {_part(2)} AS month,
       {_part(3)} AS day, {_NAME} AS symbol
FROM lake_trades
WHERE {_NAME} IN ('KRO-USDK', 'VEX-USDK')
  AND {_part(1)} * 10000 + {_part(2)} * 100 + {_part(3)} BETWEEN 20240501 AND 20240507
"""

# Reference SQL: the lake after upserting every accepted batch, highest batch winning.
PARTITION_MERGE_SQL = _processed_sql(f""",
win AS (SELECT DISTINCT ON (symbol, id) * FROM proc ORDER BY symbol, id, batch_id DESC, pos DESC),
{_LAKE_ROWS}
SELECT {_LAKE_COLS} FROM win
UNION ALL
SELECT {_LAKE_COLS} FROM lake l WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.symbol = l.symbol AND w.id = l.id)
""")

# Reference SQL: the lines of the merged lake, each with the daily file that it belongs to.
DAILY_FILE_EXPORT_SQL = f"""
SELECT printf('raw/trades/%04d/%02d/%02d/%s_trades.csv', year, month, day, lower(symbol)) AS filename, id, price, qty,
       quoteQty, time, isBuyerMaker, isBestMatch, tick_volume, tick_direction
FROM ({PARTITION_MERGE_SQL}) WHERE time IS NOT NULL
"""

# Reference SQL: the lake after each batch replaced the partitions it touches.
PARTITION_OVERWRITE_SQL = _processed_sql(f""",
top AS (SELECT year, month, day, symbol, max(batch_id) AS top FROM proc GROUP BY ALL),
{_LAKE_ROWS}
SELECT {_LAKE_COLS} FROM proc p
WHERE batch_id = (SELECT top FROM top t WHERE t.year = p.year AND t.month = p.month AND t.day = p.day
                  AND t.symbol = p.symbol)
UNION ALL
SELECT {_LAKE_COLS} FROM lake l
WHERE NOT EXISTS (SELECT 1 FROM top t WHERE t.year = l.year AND t.month = l.month AND t.day = l.day
                  AND t.symbol = l.symbol)
""")

# Reference SQL: trades stored per accepted batch.
COLLECT_AND_STORE_SQL = "WITH " + ACCEPTED_RESPONSES_CTE + """
SELECT batch_id, symbol, CAST(json_array_length(body) AS BIGINT) AS stored FROM acc WHERE accepted
"""

# Reference SQL: the lake with each (symbol, id) once.
LAKE_COMPACTION_SQL = f"""
WITH {_LAKE_ROWS.strip()}
SELECT DISTINCT ON (symbol, id) symbol, id, year, month, day, price, qty, quoteQty, time, isBuyerMaker,
       isBestMatch, tick_volume, tick_direction
FROM lake
"""

_NORM = r"upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g'))"

# Reference SQL: the backfilled range with id-based batch numbers.
RANGE_BACKFILL_SQL = f"""
WITH pairs AS (
  SELECT {_NORM} AS symbol, min(coalesce(backfill.batchsize, 1000)) AS batchsize
  FROM symbol_settings
  WHERE coalesce(enabled, true) AND coalesce(backfill.enabled, true)
  GROUP BY 1),
{_LAKE_ROWS.strip()}
SELECT DISTINCT ON (l.symbol, l.id) l.symbol, l.id, l.id // p.batchsize AS batch_no, l.time, l.price, l.qty,
       l.tick_volume, l.tick_direction
FROM lake l JOIN pairs p ON l.symbol = p.symbol
WHERE l.time >= to_timestamp(1714521600) AND l.time < to_timestamp(1715126400)
"""

# Reference SQL: responses of enabled pairs, one per batch.
TRADE_FEED_SOURCE_SQL = f"""
SELECT DISTINCT ON (batch_id) batch_id, symbol, requested_at, status, body
FROM landed_responses
WHERE symbol IN (SELECT {_NORM} FROM symbol_settings WHERE coalesce(enabled, true))
"""

# Reference SQL: each pair's minute candles numbered in time order.
SORT_CANDLES_SQL = f"""
SELECT symbol, trading_minute, row_number() OVER (PARTITION BY symbol ORDER BY trading_minute) AS rank
FROM ({_candle_sql("date_trunc('minute', traded_at)", "trading_minute")})
"""

# Reference SQL: minute candles over the lake after the merge.
INCREMENTAL_MARTS_SQL = _processed_sql(f""",
win AS (SELECT DISTINCT ON (symbol, id) * FROM proc ORDER BY symbol, id, batch_id DESC, pos DESC),
{_LAKE_ROWS},
merged AS (
  SELECT {_LAKE_COLS} FROM win
  UNION ALL
  SELECT {_LAKE_COLS} FROM lake l
  WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.symbol = l.symbol AND w.id = l.id))
SELECT symbol, date_trunc('minute', time) AS trading_minute,
       first(price ORDER BY time, id, price) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY time, id, price) AS close, sum(tick_volume) AS volume,
       CAST(count(*) AS BIGINT) AS trade_count
FROM merged WHERE price > 0 GROUP BY ALL
""")

_FIRST_ARRIVALS = """
firsts AS (
  SELECT * FROM tick_stream WHERE event_type = 'trade'
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY seq) = 1)"""

# Reference SQL: live trades stored once, from their first arrival.
TICK_STREAM_INGEST_SQL = f"""
WITH {_FIRST_ARRIVALS.strip()}
SELECT symbol, trade_id, CAST(price AS DOUBLE) AS price, CAST(qty AS DOUBLE) AS qty,
       epoch_ms(trade_time) AT TIME ZONE 'UTC' AS traded_at, buyer_maker,
       CAST(price AS DOUBLE) * CAST(qty AS DOUBLE) AS tick_volume,
       CAST(CASE WHEN buyer_maker THEN -1 WHEN NOT buyer_maker THEN 1 END AS INTEGER) AS tick_direction,
       received_at, CAST(year(epoch_ms(trade_time)) AS INTEGER) AS year,
       CAST(month(epoch_ms(trade_time)) AS INTEGER) AS month, CAST(day(epoch_ms(trade_time)) AS INTEGER) AS day
FROM firsts
"""


def _live_sql(step: int = 60_000, lateness: int = 120_000) -> str:
    return f"""
marked AS (
  SELECT *, max(CASE WHEN event_type = 'trade' THEN trade_time END)
              OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {lateness} AS wm
  FROM tick_stream),
firsts AS (
  SELECT * FROM marked WHERE event_type = 'trade'
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY seq) = 1),
priced AS (
  SELECT *, CAST(price AS DOUBLE) AS p, CAST(qty AS DOUBLE) AS q, trade_time - trade_time % {step} AS start
  FROM firsts WHERE CAST(price AS DOUBLE) > 0),
final AS (SELECT max(trade_time) - {lateness} AS wm FROM tick_stream WHERE event_type = 'trade'),
emitted AS (
  SELECT symbol, start, first(p ORDER BY trade_time, trade_id, p) AS open, max(p) AS high, min(p) AS low,
         last(p ORDER BY trade_time, trade_id, p) AS close, sum(p * q) AS volume,
         CAST(count(*) AS BIGINT) AS trade_count
  FROM priced WHERE wm IS NULL OR start + {step} > wm
  GROUP BY symbol, start
  HAVING start + {step} <= (SELECT wm FROM final))"""


_LIVE = _live_sql()

# Reference SQL: closed live minute candles.
STREAM_CANDLES_SQL = f"""
WITH {_LIVE.strip()}
SELECT symbol, epoch_ms(start) AT TIME ZONE 'UTC' AS window_start,
       epoch_ms(start + 60000) AT TIME ZONE 'UTC' AS window_end, open, high, low, close, volume, trade_count
FROM emitted
"""

# Reference SQL: closed live candles of 15 minutes, with 10 minutes of allowed lateness.
STREAM_CANDLES_15M_SQL = f"""
WITH {_live_sql(900_000, 600_000).strip()}
SELECT symbol, epoch_ms(start) AT TIME ZONE 'UTC' AS window_start,
       epoch_ms(start + 900000) AT TIME ZONE 'UTC' AS window_end, open, high, low, close, volume, trade_count
FROM emitted
"""

# Reference SQL: closed live minute candles over all their trades, late ones too.
LIVE_CANDLES_CORRECTED_SQL = f"""
WITH {_LIVE.strip()}
SELECT symbol, epoch_ms(start) AT TIME ZONE 'UTC' AS window_start,
       epoch_ms(start + 60000) AT TIME ZONE 'UTC' AS window_end,
       first(p ORDER BY trade_time, trade_id NULLS FIRST) AS open, max(p) AS high, min(p) AS low,
       last(p ORDER BY trade_time, trade_id NULLS FIRST) AS close, sum(p * q) AS volume,
       CAST(count(*) AS BIGINT) AS trade_count, CAST(count(*) FILTER (start + 60000 <= wm) AS BIGINT) AS late_count
FROM priced GROUP BY symbol, start
HAVING start + 60000 <= (SELECT wm FROM final)
"""

# Reference SQL: the latest 1,000 closed live candles per pair.
CANDLE_LOOKBACK_SQL = f"""
WITH {_LIVE.strip()}
SELECT * FROM (
  SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY start DESC) AS rank,
         epoch_ms(start) AT TIME ZONE 'UTC' AS window_start, open, high, low, close, volume, trade_count
  FROM emitted)
WHERE rank <= 1000
"""

# Reference SQL: live trades that arrived after the watermark passed their window.
STREAM_LATE_TRADES_SQL = f"""
WITH {_LIVE.strip()}
SELECT symbol, trade_id, epoch_ms(trade_time) AT TIME ZONE 'UTC' AS trade_time, received_at,
       epoch_ms(start) AT TIME ZONE 'UTC' AS window_start
FROM priced WHERE wm IS NOT NULL AND start + 60000 <= wm
"""

# Reference SQL: the stored live trades among them, with all their values.
TICK_STREAM_INGEST_LATE_SQL = f"""
WITH late AS ({STREAM_LATE_TRADES_SQL})
SELECT s.symbol, s.trade_id, price, qty, traded_at, buyer_maker, tick_volume, tick_direction, s.received_at,
       window_start, year, month, day
FROM ({TICK_STREAM_INGEST_SQL}) s JOIN late l
  ON s.symbol IS NOT DISTINCT FROM l.symbol AND s.trade_id IS NOT DISTINCT FROM l.trade_id
"""

# Reference SQL: rejected responses with the time of the request.
LAKE_QUARANTINE_SQL = "WITH " + ACCEPTED_RESPONSES_CTE + """
SELECT batch_id, symbol, status,
       CASE WHEN status IS NULL OR status <> 200 THEN 'http_status' ELSE 'bad_body' END AS reason, requested_at
FROM acc WHERE NOT accepted
"""


def _quality_report_sql() -> str:
    stg = f"""
stg AS (
  SELECT {_NAME} AS symbol, id, price, qty, time AS traded_at, tick_volume,
         TRY_CAST(printf('%04d-%02d-%02d', {_part(1)}, {_part(2)}, {_part(3)}) AS DATE) AS partition_date
  FROM lake_trades WHERE price > 0)"""
    minute = _candle_sql("date_trunc('minute', traded_at)", "trading_minute")
    hourly = _candle_sql("date_trunc('hour', traded_at)", "trading_hour")
    sources = {"trades": f"(SELECT {_NAME} AS symbol, id FROM lake_trades)", "stg_trades": "stg",
               "minute_ohlcv": f"({minute})", "hourly_ohlcv": f"({hourly})"}
    parts = []
    for checks in (TRADES_CHECKS, STG_TRADES_CHECKS, HOURLY_CHECKS, MINUTE_CHECKS):
        for c in checks:
            src = sources[c.dataset]
            if c.check == "unique":
                n = (f"(SELECT count(*) FROM (SELECT symbol, {c.column} FROM {src} "
                     f"WHERE {c.column} IS NOT NULL GROUP BY ALL HAVING count(*) > 1))")
            elif c.check == "not_null":
                n = f"(SELECT count(*) FROM {src} WHERE {c.column} IS NULL)"
            else:
                n = f"(SELECT count(*) FROM {src} WHERE {c.column} <= 0)"
            parts.append(f"SELECT '{c.dataset}' AS dataset, '{c.column}' AS column_name, "
                         f"'{c.check}' AS check_name, CAST({n} AS BIGINT) AS failures")
    return f"WITH {stg.strip()}\nSELECT *, failures = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


# Reference SQL: all 32 declared checks over the loaded, staged and candle layers.
QUALITY_REPORT_SQL = _quality_report_sql()

# Reference SQL: row counts of the two candle marts.
MART_TABLES_SQL = f"""
SELECT 'mart.minute_ohlcv' AS table_name, CAST(count(*) AS BIGINT) AS row_count
FROM ({_candle_sql("date_trunc('minute', traded_at)", "trading_minute")})
UNION ALL
SELECT 'mart.hourly_ohlcv', CAST(count(*) AS BIGINT)
FROM ({_candle_sql("date_trunc('hour', traded_at)", "trading_hour")})
"""

# Reference SQL: the collected trades and the live trades that none of them is, each once.
TRADE_HISTORY_SQL = f"""
WITH collected AS ({PARTITION_MERGE_SQL}), live AS ({TICK_STREAM_INGEST_SQL}),
names AS (SELECT replace(symbol, '-', '') AS live_symbol, min(symbol) AS name FROM collected GROUP BY 1),
fed AS (SELECT coalesce(name, symbol) AS pair, live.* FROM live LEFT JOIN names ON live_symbol = symbol)
SELECT DISTINCT ON (symbol, id) symbol, id, price, qty, quoteQty, time, isBuyerMaker, isBestMatch, tick_volume, tick_direction
FROM collected
UNION ALL
SELECT pair, trade_id, price, qty, NULL, traded_at, buyer_maker, NULL, tick_volume, tick_direction
FROM fed
WHERE NOT EXISTS (SELECT 1 FROM collected c WHERE c.symbol IS NOT DISTINCT FROM pair AND c.id IS NOT DISTINCT FROM trade_id)
"""

# Reference SQL: runs of ids that are not stored, found by looking from each id to the next.
BACKFILL_GAPS_SQL = rf"""
WITH collected AS ({PARTITION_MERGE_SQL}),
pairs AS (
  SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, min(coalesce(backfill.batchsize, 1000)) AS batchsize
  FROM symbol_settings WHERE coalesce(enabled, true) AND coalesce(backfill.enabled, true) GROUP BY 1),
stored AS (SELECT symbol, id, min(time) AS time FROM collected JOIN pairs USING (symbol) WHERE id IS NOT NULL GROUP BY ALL),
known AS (
  SELECT symbol, id FROM stored
  UNION ALL
  SELECT p.symbol, trade_id FROM tick_stream t JOIN pairs p ON t.symbol = replace(p.symbol, '-', '')
  WHERE event_type = 'trade' AND trade_id IS NOT NULL),
fenced AS (
  SELECT symbol, id, time FROM stored
  UNION ALL SELECT symbol, min(id) - 1, NULL FROM known GROUP BY symbol
  UNION ALL SELECT symbol, max(id) + 1, NULL FROM known GROUP BY symbol),
steps AS (
  SELECT symbol, lag(id) OVER w + 1 AS first_id, id - 1 AS last_id, lag(time) OVER w AS time
  FROM fenced WINDOW w AS (PARTITION BY symbol ORDER BY id))
SELECT symbol, first_id, last_id, last_id - first_id + 1 AS missing, CAST(epoch_us(time) // 1000 AS BIGINT) AS start_ms,
       CAST(last_id // batchsize - first_id // batchsize + 1 AS BIGINT) AS batches
FROM steps JOIN pairs USING (symbol) WHERE first_id <= last_id
"""
