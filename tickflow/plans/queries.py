"""Named queries over a trade data folder.

Every function takes a session and the folder holding the raw tables and
returns a DataFrame; none collects.  They compose the operators of
:mod:`tickflow.operators` the way a scheduled job would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.numbers import tick_direction as direction_expr
from tickflow.functions.paths import make_date_or_null, partition_path as path_expr
from tickflow.functions.paths import path_date_parts as parts_expr
from tickflow.functions.time import epoch_ms_to_timestamp as to_ts
from tickflow.functions.time import utc_date
from tickflow.operators import annotate, candles, decode, gaps, ordering, profile, quality, settings, trades
from tickflow.config import STORAGE
from tickflow.plans import jobs, tables
from tickflow.plans.warehouse import Warehouse
from tickflow.schemas import TRADE_COLUMNS, TRADES_TABLE
from tickflow.session import checkpoint_root, run_dir
from tickflow.sources import csv_lake, feed, quarantine
from tickflow.sources.lake import TradeLake, batch_rows_as_lake_rows
from tickflow.streaming import live_candles

# ---------------------------------------------------------------- layers


def loaded_trades(spark: SparkSession, root: str) -> DataFrame:
    """All lake lines with path date parts and pair (the ``trades`` table's rows)."""
    return trades.load_trades(tables.lake_lines(spark, root))


def staged_trades(spark: SparkSession, root: str) -> DataFrame:
    """The staging layer over the lake."""
    return trades.stage_trades(loaded_trades(spark, root))


def lake_with_symbol(spark: SparkSession, root: str) -> DataFrame:
    """All lake lines with the pair of their file name."""
    return trades.with_symbol(tables.lake_lines(spark, root))


def decoded_trades(spark: SparkSession, root: str) -> DataFrame:
    """Accepted response bodies as wire trades (no quarantine written)."""
    return decode.decode_responses(tables.landed_responses(spark, root))


def processed_trades(spark: SparkSession, root: str) -> DataFrame:
    """Decoded trades typed, with notional value and taker direction, all columns kept."""
    return trades.process_trades(decoded_trades(spark, root))


# ---------------------------------------------------------------- candles


def minute_ohlcv(spark: SparkSession, root: str) -> DataFrame:
    """One-minute candles per pair, saved as table ``mart.minute_ohlcv``."""
    c = candles.candles(staged_trades(spark, root), "1m", "trading_minute")
    return Warehouse(spark).replace_table(c, "mart.minute_ohlcv")


def hourly_ohlcv(spark: SparkSession, root: str) -> DataFrame:
    """Hourly candles per pair (first and last trade of the hour), saved as ``mart.hourly_ohlcv``."""
    c = candles.candles(staged_trades(spark, root), "1h", "trading_hour")
    return Warehouse(spark).replace_table(c, "mart.hourly_ohlcv")


def hourly_ohlcv_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Hourly candles in the legacy form: open and close from per-instant first and last prices."""
    return candles.legacy_hourly_candles(staged_trades(spark, root))


def interval_ohlcv(spark: SparkSession, root: str, interval: str = "15m") -> DataFrame:
    """Candles per pair at a chosen interval (15 minutes by default)."""
    return candles.candles(staged_trades(spark, root), interval, "bucket_start")


def sort_candles(spark: SparkSession, root: str) -> DataFrame:
    """Each pair's minute candles numbered in time order."""
    c = candles.candles(staged_trades(spark, root), "1m", "trading_minute").select("symbol", "trading_minute")
    return ordering.rank_within(c, "symbol", ["trading_minute"]).select("symbol", "trading_minute", "rank")


# ---------------------------------------------------------------- annotations


def bucket_open_price(spark: SparkSession, root: str) -> DataFrame:
    """Every staged trade with its minute's opening price."""
    return annotate.bucket_open_price(staged_trades(spark, root)).select(
        "symbol", "id", "traded_at", "trading_minute", "open_price")


def bucket_close_price(spark: SparkSession, root: str) -> DataFrame:
    """Every staged trade with its minute's closing price."""
    return annotate.bucket_close_price(staged_trades(spark, root)).select(
        "symbol", "id", "traded_at", "trading_minute", "close_price")


def instant_first_last(spark: SparkSession, root: str) -> DataFrame:
    """Every staged trade with the first and last price of its instant."""
    return annotate.instant_first_last(staged_trades(spark, root)).select(
        "symbol", "id", "traded_at", "first_price", "last_price")


def time_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Every lake line with its UTC minute and hour."""
    return annotate.time_buckets(lake_with_symbol(spark, root)).select(
        "symbol", "id", "time", "trading_minute", "trading_hour")


# ---------------------------------------------------------------- profiles, sorts


def time_range_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per pair: lines, first and last trade time and the span."""
    return profile.time_range_profile(lake_with_symbol(spark, root))


def sort_trades(spark: SparkSession, root: str) -> DataFrame:
    """Every lake line numbered within its pair by (time, id)."""
    lines = lake_with_symbol(spark, root).select("symbol", "id", "time", "price")
    return ordering.rank_within(lines, "symbol", ["time", "id"]).select(
        "symbol", "rank", "id", "time", "price")


def latest_trades(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Each pair's ``n`` most recent distinct trades, rank 1 = newest."""
    lines = lake_with_symbol(spark, root).select("symbol", "id", "time", "price")
    return ordering.latest_per_group(lines, "symbol", "id", ["time", "id"], n).select(
        "symbol", "rank", "id", "time", "price")


def head_trades(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` earliest distinct trades of the lake."""
    lines = lake_with_symbol(spark, root).select("symbol", "id", "time", "price")
    return ordering.earliest_overall(lines, ["symbol", "id"], ["time", "symbol", "id"], n).select(
        "rank", "symbol", "id", "time", "price")


# ---------------------------------------------------------------- lake layers


def full_reload(spark: SparkSession, root: str) -> DataFrame:
    """Reload every lake line into table ``trades``, replacing the previous table."""
    return Warehouse(spark).replace_table(loaded_trades(spark, root), "trades")


def stg_trades(spark: SparkSession, root: str) -> DataFrame:
    """The staging layer, published as view ``stg_trades``."""
    return Warehouse(spark).publish_view(staged_trades(spark, root), "stg_trades")


def positive_price_filter(spark: SparkSession, root: str) -> DataFrame:
    """Lake lines with a positive price, columns unchanged."""
    return trades.positive_price_filter(tables.lake_lines(spark, root))


def trades_since(spark: SparkSession, root: str, since_ms: int | None = 1716163200000) -> DataFrame:
    """Lake lines at or after ``since_ms`` (2024-05-20 00:00 UTC by default)."""
    lines = lake_with_symbol(spark, root)
    return trades.trades_since(lines, since_ms).select(
        "symbol", "id", "price", "qty", "quoteQty", "time", "isBuyerMaker", "isBestMatch",
        "tick_volume", "tick_direction", "filename")


def path_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Year, month, day and pair of every lake file."""
    files = tables.lake_lines(spark, root).select("filename").distinct()
    parts = parts_expr("filename")
    return files.select("filename", parts["year"].alias("year"), parts["month"].alias("month"),
                        parts["day"].alias("day"),
                        F.when(parts["year"].isNotNull(), trades.symbol_from_filename("filename"))
                        .alias("symbol"))


def partition_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar date of every lake file from its path."""
    files = tables.lake_lines(spark, root).select("filename").distinct()
    parts = parts_expr("filename")
    return files.select("filename", make_date_or_null(parts["year"], parts["month"], parts["day"])
                        .alias("partition_date"))


# ---------------------------------------------------------------- quality


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Trade ids repeated within a pair among the loaded lines."""
    return quality.check_unique(loaded_trades(spark, root), "id").select("symbol", "id", "n")


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows with a NULL in a declared not-null column."""
    cols = ["id", "price", "qty", "traded_at", "tick_volume", "partition_date"]
    return quality.check_not_null(staged_trades(spark, root), cols, ["symbol", "id", "traded_at"])


def check_positive(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows with a zero or negative price, quantity or notional."""
    return quality.check_positive(staged_trades(spark, root), ["price", "qty", "tick_volume"],
                                  ["symbol", "id"])


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All 32 declared checks over the loaded, staged and candle layers.

    Minute candles are computed once and checkpointed; the hourly candles are
    rolled up from them rather than recomputed from every trade.  The loaded
    and staged trades share one aggregation pass and one grouped pass.
    """
    checkpoint_root(spark)
    loaded = loaded_trades(spark, root)
    stg = trades.stage_trades(loaded)
    minute = candles.candles(stg, "1m", "trading_minute").checkpoint()
    hourly = candles.rollup_candles(minute, "1h", "trading_minute", "trading_hour")
    return quality.warehouse_report(loaded, hourly, minute)


# ---------------------------------------------------------------- responses


def decode_responses(spark: SparkSession, root: str) -> DataFrame:
    """Accepted response bodies as one row per wire trade; rejects go to a quarantine table.

    Bodies are parsed once: the parsed batches are checkpointed and feed both
    the quarantine and the decoded rows.
    """
    checkpoint_root(spark)
    classified = decode.classify_responses(
        decode.distinct_batches(tables.landed_responses(spark, root))).drop("body").checkpoint()
    rejects = quarantine.quarantine(spark, f"{run_dir(spark, 'decode')}/quarantine")
    rejects.merge(quarantine.rejects_rows(classified), version=None)
    return decode.explode_trades(classified.where("accepted"))


def response_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Responses without a usable trade array, with the reason."""
    return decode.response_rejects(tables.landed_responses(spark, root))


def process_trades(spark: SparkSession, root: str) -> DataFrame:
    """Decoded trades typed, with notional value and taker direction."""
    return processed_trades(spark, root).select(
        "batch_id", "pos", "symbol", "id", "price", "qty", "quoteQty", "time", "isBuyerMaker",
        "isBestMatch", "tick_volume", "tick_direction")


def batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted, non-empty batch: trades, first and last element time, span."""
    return profile.batch_summary(decoded_trades(spark, root))


def cast_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Decoded price, quantity and quote quantity as doubles."""
    return processed_trades(spark, root).select("batch_id", "pos", "price", "qty", "quoteQty")


def tick_volume(spark: SparkSession, root: str) -> DataFrame:
    """Notional value (price times quantity) of each decoded trade."""
    return processed_trades(spark, root).select("batch_id", "pos", "tick_volume")


def tick_direction(spark: SparkSession, root: str) -> DataFrame:
    """Taker side of each decoded trade."""
    return decoded_trades(spark, root).select("batch_id", "pos", direction_expr("isBuyerMaker")
                                              .alias("tick_direction"))


def epoch_ms_to_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Wire time of each decoded trade as epoch ms and as an instant."""
    return decoded_trades(spark, root).select("batch_id", "pos", F.col("time").alias("time_ms"),
                                              to_ts("time").alias("traded_at"))


def partition_path(spark: SparkSession, root: str, base: str = "raw/trades") -> DataFrame:
    """The daily lake file each processed trade belongs to."""
    p = processed_trades(spark, root).withColumn("_d", utc_date("time"))
    y, m, d = F.year("_d"), F.month("_d"), F.dayofmonth("_d")
    return p.select("batch_id", "pos", y.alias("year"), m.alias("month"), d.alias("day"),
                    path_expr(base, y, m, d, "symbol").alias("path"))


# ---------------------------------------------------------------- settings


def symbol_settings(spark: SparkSession, root: str) -> DataFrame:
    """Every listing's collection settings with defaults filled in."""
    return settings.resolve_settings(tables.symbol_settings(spark, root))


def merge_backfill_settings(spark: SparkSession, root: str) -> DataFrame:
    """Every listing's backfill settings merged over the defaults."""
    return settings.merge_backfill_settings(tables.symbol_settings(spark, root))


def symbol_forms(spark: SparkSession, root: str) -> DataFrame:
    """Configured pairs with their request and path forms."""
    return settings.symbol_forms(tables.symbol_settings(spark, root))


def enabled_symbol_trades(spark: SparkSession, root: str) -> DataFrame:
    """Lake lines of enabled pairs."""
    lines = lake_with_symbol(spark, root)
    return settings.enabled_symbol_trades(lines, tables.symbol_settings(spark, root)).select(
        "symbol", "id", "price", "qty", "quoteQty", "time", "isBuyerMaker", "isBestMatch",
        "tick_volume", "tick_direction", "filename")


# ---------------------------------------------------------------- sources and sinks


LAKE_ROW_COLUMNS = ["symbol", "year", "month", "day", "id", "price", "qty", "quoteQty", "time",
                    "isBuyerMaker", "isBestMatch", "tick_volume", "tick_direction"]


def trade_feed_source(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses of enabled pairs, read through the feed source (one unit per pair)."""
    pairs = [r.symbol for r in settings.enabled_pairs(tables.symbol_settings(spark, root)).collect()]
    return feed.read_feed(spark, tables.table_path(root, tables.LANDED_RESPONSES), pairs)


def daily_csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Processed trades written as headed CSV per UTC day and pair, read back."""
    path = f"{run_dir(spark, 'daily-csv')}/trades"
    csv_lake.write_daily_csv(processed_trades(spark, root), path)
    return csv_lake.read_daily_csv(spark, path).select(
        "symbol", "year", "month", "day", "id", "price", "qty", "quoteQty", "time", "isBuyerMaker",
        "isBestMatch", "tick_volume", "tick_direction")


def _lake_from_lines(spark: SparkSession, root: str, name: str) -> TradeLake:
    lake = TradeLake(spark, f"{run_dir(spark, name)}/lake", STORAGE.partition_by)
    lake.import_lines(tables.lake_lines(spark, root))
    return lake


def _batch_rows(spark: SparkSession, root: str) -> DataFrame:
    return batch_rows_as_lake_rows(processed_trades(spark, root))


def partition_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """The lake after each batch replaced the day-and-pair partitions it touches."""
    lake = _lake_from_lines(spark, root, "replace-lake")
    lake.replace(_batch_rows(spark, root))
    return lake.read().select(*LAKE_ROW_COLUMNS)


def partition_merge(spark: SparkSession, root: str) -> DataFrame:
    """The lake after upserting every accepted batch (highest batch wins)."""
    return _merged_lake(spark, root, "merge-lake").read().select(*LAKE_ROW_COLUMNS)


def _merged_lake(spark: SparkSession, root: str, name: str) -> TradeLake:
    lake = _lake_from_lines(spark, root, name)
    lake.merge(_batch_rows(spark, root))
    return lake


def daily_file_export(spark: SparkSession, root: str) -> DataFrame:
    """The merged lake published as one CSV file per day and pair under its exact path, read back."""
    target = run_dir(spark, "daily-files")
    csv_lake.export_daily_files(_merged_lake(spark, root, "export-lake").read(), target)
    lines = csv_lake.scan_csv_tree(spark, target, schema=csv_lake.SINK_TRADE)
    return lines.select(F.col("rel_path").alias("filename"), *csv_lake.SINK_TRADE.fieldNames())


def backfill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Trades that collection missed, as gaps in the ids of each pair to backfill."""
    pairs = settings.backfill_pairs(tables.symbol_settings(spark, root))
    return gaps.backfill_gaps(_merged_lake(spark, root, "gaps-lake").read(), tables.tick_messages(spark, root), pairs)


def hourly_from_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Hourly candles rolled up from the stored minute candles, saved as ``mart.hourly_ohlcv``."""
    warehouse = Warehouse(spark)
    warehouse.replace_table(candles.candles(staged_trades(spark, root), "1m", "trading_minute"), "mart.minute_ohlcv")
    hours = candles.rollup_candles(spark.table("mart.minute_ohlcv"), "1h", "trading_minute", "trading_hour")
    return warehouse.replace_table(hours, "mart.hourly_ohlcv")


def lake_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The lake rewritten with each (symbol, id) once."""
    lake = _lake_from_lines(spark, root, "compact-lake")
    lake.compact()
    return lake.read().select("symbol", "id", "year", "month", "day", "price", "qty", "quoteQty",
                              "time", "isBuyerMaker", "isBestMatch", "tick_volume", "tick_direction")


def _trades_store(spark: SparkSession, path: str) -> TradeLake:
    return TradeLake(spark, path, STORAGE.partition_by, TRADES_TABLE, ["filename", "id"])


def partitioned_sink(spark: SparkSession, root: str) -> DataFrame:
    """The loaded trades stored as Parquet partitioned by the configured keys, read back."""
    store = _trades_store(spark, f"{run_dir(spark, 'partitioned-sink')}/trades")
    store.write_all(loaded_trades(spark, root))
    return store.read().select(*trades.TRADES_COLUMNS)


def read_partitioned_lake(spark: SparkSession, root: str,
                          symbols: tuple[str, ...] = ("KRO-USDK", "VEX-USDK"),
                          start: tuple[int, int, int] = (2024, 5, 1),
                          end: tuple[int, int, int] = (2024, 5, 7)) -> DataFrame:
    """Chosen pairs and path dates of the partitioned trades, reading only matching folders."""
    store = _trades_store(spark, f"{run_dir(spark, 'partitioned-read')}/trades")
    store.write_all(loaded_trades(spark, root))
    return store.read_range(list(symbols), start, end).select(*trades.TRADES_COLUMNS)


def collect_and_store(spark: SparkSession, root: str) -> DataFrame:
    """Responses decoded, rejects quarantined, trades merged into the lake; trades stored per batch."""
    base = run_dir(spark, "collect")
    lake = TradeLake(spark, f"{base}/lake", STORAGE.partition_by)
    lake.import_lines(tables.lake_lines(spark, root))
    rejects = quarantine.quarantine(spark, f"{base}/quarantine")
    report = jobs.collect_and_store(tables.landed_responses(spark, root), lake, rejects)
    return report.checkpoint()


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Tables reloaded, view published, marts rebuilt; the 32-check quality report."""
    return jobs.refresh_warehouse(tables.lake_lines(spark, root), Warehouse(spark)).report


def range_backfill(spark: SparkSession, root: str, start_ms: int = 1714521600000,
                   end_ms: int = 1715126400000) -> DataFrame:
    """Trades of backfill-enabled pairs in [start, end) merged into a target lake, with batch numbers."""
    target = TradeLake(spark, f"{run_dir(spark, 'backfill')}/lake", STORAGE.partition_by,
                       jobs.BACKFILL_STORED)
    out = jobs.range_backfill(tables.lake_lines(spark, root), tables.symbol_settings(spark, root),
                              target, start_ms, end_ms)
    return out.select("symbol", "id", "batch_no", "time", "price", "qty", "tick_volume",
                      "tick_direction")


def incremental_marts(spark: SparkSession, root: str) -> DataFrame:
    """Minute candles kept current by recomputing only the days and pairs a merge changed."""
    base = run_dir(spark, "incremental")
    lake = TradeLake(spark, f"{base}/lake", STORAGE.partition_by)
    lake.import_lines(tables.lake_lines(spark, root))
    minute = jobs.candle_store(spark, f"{base}/minute", "trading_minute")
    hourly = jobs.candle_store(spark, f"{base}/hourly", "trading_hour")
    stg = trades.positive_price_filter(lake.read()).withColumnRenamed("time", "traded_at")
    m = jobs.with_bucket_date(candles.candles(stg, "1m", "trading_minute"), "trading_minute")
    minute.write_all(m)
    hourly.write_all(jobs.with_bucket_date(
        candles.rollup_candles(minute.read(), "1h", "trading_minute", "trading_hour"), "trading_hour"))
    out = jobs.incremental_minute_marts(lake, _batch_rows(spark, root), minute, hourly)
    return out.select("symbol", "trading_minute", "open", "high", "low", "close", "volume",
                      "trade_count")


# ---------------------------------------------------------------- streams


def _stream_source(root: str, name: str) -> str:
    # A file stream needs a directory or a pattern; this pattern matches the table's file.
    return f"{root.rstrip('/')}/{name}*.parquet"


# ---------------------------------------------------------------- warehouse objects


def staging_view(spark: SparkSession, root: str) -> DataFrame:
    """Reload table ``trades`` and keep view ``stg_trades`` over it for all sessions; rows of the view."""
    wh = Warehouse(spark)
    wh.replace_table(loaded_trades(spark, root), "trades")
    return wh.create_view("stg_trades", trades.STAGING_VIEW)


def mart_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild ``mart.minute_ohlcv`` and ``mart.hourly_ohlcv``; one row per table with its row count.

    Hourly candles are rolled up from the stored minute candles.
    """
    wh = Warehouse(spark)
    minute = wh.replace_table(candles.candles(staged_trades(spark, root), "1m", "trading_minute"),
                              "mart.minute_ohlcv")
    hourly = wh.replace_table(candles.rollup_candles(minute, "1h", "trading_minute", "trading_hour"),
                              "mart.hourly_ohlcv")
    return (minute.agg(F.lit("mart.minute_ohlcv").alias("table_name"), F.count(F.lit(1)).alias("row_count"))
            .unionByName(hourly.agg(F.lit("mart.hourly_ohlcv").alias("table_name"),
                                    F.count(F.lit(1)).alias("row_count"))))
