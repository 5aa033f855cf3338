"""End-to-end jobs: collection, warehouse refresh, backfill and incremental marts.

Each job is a function of DataFrames and storage locations, so any
scheduler can call it; all heavy work runs as Spark jobs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions.time import MILLIS_PER_DAY, epoch_ms_to_timestamp, utc_date
from tickflow.operators import candles, decode, quality, settings, trades
from tickflow.plans.warehouse import Warehouse
from tickflow.schemas import LAKE_STORED
from tickflow.session import checkpoint_root, run_dir
from tickflow.sources.csv_lake import scan_csv_tree
from tickflow.sources.lake import TradeLake, batch_rows_as_lake_rows, with_trade_date_partitions
from tickflow.sources.quarantine import rejects_rows

# Backfilled trades: the lake row plus the id-based batch number.
BACKFILL_STORED = T.StructType([
    *[f for f in LAKE_STORED.fields if f.name not in ("year", "month", "day", "symbol")],
    T.StructField("batch_no", T.LongType()),
    *[f for f in LAKE_STORED.fields if f.name in ("year", "month", "day", "symbol")],
])

# Candle stores, partitioned by the UTC date of the bucket.
def _candle_store_schema(bucket: str) -> T.StructType:
    return T.StructType([
        T.StructField("symbol", T.StringType()),
        T.StructField(bucket, T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("trade_count", T.LongType()),
        T.StructField("trading_date", T.DateType()),
    ])


MINUTE_STORE = _candle_store_schema("trading_minute")
HOURLY_STORE = _candle_store_schema("trading_hour")


def candle_store(spark: SparkSession, path: str, bucket: str) -> TradeLake:
    schema = MINUTE_STORE if bucket == "trading_minute" else HOURLY_STORE
    return TradeLake(spark, path, ["trading_date"], schema, ["symbol", bucket])


def warehouse_from_csv(spark: SparkSession, root: str, warehouse: Warehouse) -> WarehouseTables:
    """Rebuild the warehouse from the daily CSV files below ``root``; ``filename`` is a file's path below it.

    Any folder above the date folders can be the root.
    """
    lines = scan_csv_tree(spark, root).withColumn("filename", F.concat(F.lit("/"), "rel_path"))
    loaded = trades.load_trades(lines).withColumn("filename", F.substr("filename", F.lit(2)))
    return rebuild_warehouse(loaded, warehouse)


def collect_and_store(responses: DataFrame, lake: TradeLake, rejects: TradeLake) -> DataFrame:
    """Landed responses -> quarantine for bad ones, processed trades merged into the lake.

    Returns one row per accepted batch with the number of trades it held.
    Bodies are parsed once; the parsed batches are checkpointed so the
    three consumers (rejects, trades, report) do not parse again.  A rerun
    on the same responses leaves lake, quarantine and report unchanged.
    """
    checkpoint_root(lake.spark)
    classified = decode.classify_responses(decode.distinct_batches(responses)).drop("body").checkpoint()
    rejects.merge(rejects_rows(classified), version=None)
    accepted = classified.where("accepted")
    rows = batch_rows_as_lake_rows(trades.process_trades(decode.explode_trades(accepted)))
    lake.merge(rows)
    return accepted.select("batch_id", "symbol", F.size("trades").cast("long").alias("stored"))


@dataclass
class WarehouseTables:
    trades: DataFrame
    stg_trades: DataFrame
    minute_ohlcv: DataFrame
    hourly_ohlcv: DataFrame
    report: DataFrame | None = None


def rebuild_warehouse(loaded: DataFrame, warehouse: Warehouse) -> WarehouseTables:
    """Replace table ``trades`` by the loaded trades, publish ``stg_trades`` and rebuild both candle marts.

    Hourly candles are rolled up from the stored minute candles instead of
    re-reading every trade.
    """
    loaded = warehouse.replace_table(loaded, "trades")
    stg = warehouse.create_view("stg_trades", trades.STAGING_VIEW)
    minute = warehouse.replace_table(candles.candles(stg, "1m", "trading_minute"), "mart.minute_ohlcv")
    hourly = warehouse.replace_table(
        candles.rollup_candles(minute, "1h", "trading_minute", "trading_hour"), "mart.hourly_ohlcv")
    return WarehouseTables(loaded, stg, minute, hourly)


def refresh_warehouse(lines: DataFrame, warehouse: Warehouse) -> WarehouseTables:
    """Rebuild the warehouse and run all quality checks over it."""
    built = rebuild_warehouse(trades.load_trades(lines), warehouse)
    built.report = quality.warehouse_report(built.trades, built.hourly_ohlcv, built.minute_ohlcv)
    return built


def range_backfill(lines: DataFrame, symbol_settings: DataFrame, target: TradeLake,
                   start_ms: int, end_ms: int) -> DataFrame:
    """Merge archived trades of backfill-enabled pairs in ``[start_ms, end_ms)`` into ``target``.

    Each distinct (symbol, id) is tagged with ``batch_no = id div batchsize``,
    the pair's batch size.  A rerun leaves the target unchanged.
    """
    pairs = settings.backfill_pairs(symbol_settings)
    lo, hi = epoch_ms_to_timestamp(F.lit(start_ms)), epoch_ms_to_timestamp(F.lit(end_ms))
    picked = (trades.with_symbol(lines)
              .where((F.col("time") >= lo) & (F.col("time") < hi))
              .join(pairs, "symbol")
              .dropDuplicates(["symbol", "id"]))
    rows = with_trade_date_partitions(picked).select(
        *[f.name for f in BACKFILL_STORED.fields if f.name not in ("tick_direction", "batch_id", "batch_no")],
        F.col("tick_direction").cast("int").alias("tick_direction"),
        F.lit(None).cast("long").alias("batch_id"),
        F.expr("id div batchsize").alias("batch_no"),
    )
    target.merge(rows, version=None)
    return target.read()


def incremental_minute_marts(lake: TradeLake, batch_rows: DataFrame, minute: TradeLake,
                             hourly: TradeLake) -> DataFrame:
    """Merge batches into the lake, then recompute only the (symbol, day) candles they change.

    The candle stores are partitioned by trading date; only the touched
    dates are rewritten, and within them only the touched pairs' candles.
    """
    spark = lake.spark
    days_path = f"{run_dir(spark, 'changed-days')}/days"
    lake.merge(batch_rows, changed_days=days_path)
    days = spark.read.parquet(days_path)
    # The changed days bound the trade times to read; the bound reaches the
    # Parquet scan, whose row-group statistics skip everything outside it.
    lo, hi = days.agg(F.min("trade_date"), F.max("trade_date")).first()
    lake_rows = lake.read()
    if lo is not None:
        epoch = dt.date(1970, 1, 1)
        lo_ms = (lo - epoch).days * MILLIS_PER_DAY
        hi_ms = ((hi - epoch).days + 1) * MILLIS_PER_DAY
        lake_rows = lake_rows.where((F.col("time") >= epoch_ms_to_timestamp(F.lit(lo_ms)))
                                    & (F.col("time") < epoch_ms_to_timestamp(F.lit(hi_ms))))
    stg = trades.positive_price_filter(lake_rows).withColumn("trade_date", utc_date("time")) \
        .join(days, ["symbol", "trade_date"], "left_semi") \
        .select("symbol", "id", "price", F.col("time").alias("traded_at"), "tick_volume")
    fresh = with_bucket_date(candles.candles(stg, "1m", "trading_minute"), "trading_minute")
    groups = days.select("symbol", F.col("trade_date").alias("trading_date"))
    minute.replace_groups(fresh, groups)
    fresh_minutes = minute.read().join(groups, ["symbol", "trading_date"], "left_semi")
    fresh_hours = with_bucket_date(
        candles.rollup_candles(fresh_minutes, "1h", "trading_minute", "trading_hour"), "trading_hour")
    hourly.replace_groups(fresh_hours, groups)
    return minute.read()


def with_bucket_date(candle_rows: DataFrame, bucket: str) -> DataFrame:
    return candle_rows.withColumn("trading_date", utc_date(bucket))
