"""End-to-end jobs on the smallest table folder: reruns, backfill, incremental marts, feed."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from tests.fixtures import ts
from tests.helpers import assert_same_rows
from tickflow.operators import candles, settings, trades
from tickflow.plans import jobs, tables
from tickflow.sources import feed, quarantine
from tickflow.sources.lake import TradeLake, batch_rows_as_lake_rows


def test_collect_and_store_rerun_is_a_no_op(spark, sf_small, scratch):
    lake = TradeLake(spark, f"{scratch}/lake")
    lake.import_lines(tables.lake_lines(spark, sf_small))
    rejects = quarantine.quarantine(spark, f"{scratch}/rejects")
    responses = tables.landed_responses(spark, sf_small)
    out1 = jobs.collect_and_store(responses, lake, rejects).collect()
    lake1, rej1 = lake.read().collect(), rejects.read().collect()
    out2 = jobs.collect_and_store(responses, lake, rejects).collect()
    assert_same_rows(out2, out1)
    assert_same_rows(lake.read().collect(), lake1)
    assert_same_rows(rejects.read().collect(), rej1)
    assert len(rej1) > 0


def test_range_backfill_rerun_changes_nothing(spark, sf_small, scratch):
    target = TradeLake(spark, f"{scratch}/bf", schema=jobs.BACKFILL_STORED)
    lines, cfg = tables.lake_lines(spark, sf_small), tables.symbol_settings(spark, sf_small)
    first = jobs.range_backfill(lines, cfg, target, 1714521600000, 1715126400000).collect()
    again = jobs.range_backfill(lines, cfg, target, 1714521600000, 1715126400000).collect()
    assert_same_rows(again, first)
    assert len(first) == len({(r.symbol, r.id) for r in first}) > 0


def test_incremental_marts_equal_full_rebuild(spark, sf_small, scratch):
    from tickflow.plans import queries as q

    lake = TradeLake(spark, f"{scratch}/lake")
    lake.import_lines(tables.lake_lines(spark, sf_small))
    minute = jobs.candle_store(spark, f"{scratch}/minute", "trading_minute")
    hourly = jobs.candle_store(spark, f"{scratch}/hourly", "trading_hour")
    stg = trades.positive_price_filter(lake.read()).withColumnRenamed("time", "traded_at")
    minute.write_all(jobs.with_bucket_date(candles.candles(stg, "1m", "trading_minute"), "trading_minute"))
    hourly.write_all(jobs.with_bucket_date(candles.candles(stg, "1h", "trading_hour"), "trading_hour"))
    before = {(r.symbol, r.trading_minute): r for r in minute.read().collect()}
    batches = batch_rows_as_lake_rows(q.processed_trades(spark, sf_small))
    jobs.incremental_minute_marts(lake, batches, minute, hourly)
    merged_stg = trades.positive_price_filter(lake.read()).withColumnRenamed("time", "traded_at")
    cols = ["symbol", "trading_minute", "open", "high", "low", "close", "volume", "trade_count"]
    assert_same_rows(minute.read().select(*cols).collect(),
                     candles.candles(merged_stg, "1m", "trading_minute").collect())
    hcols = ["symbol", "trading_hour", "open", "high", "low", "close", "volume", "trade_count"]
    assert_same_rows(hourly.read().select(*hcols).collect(),
                     candles.candles(merged_stg, "1h", "trading_hour").collect())
    after = {(r.symbol, r.trading_minute): r for r in minute.read().collect()}
    assert sum(1 for k in before if k in after and before[k] == after[k]) > 0


def test_feed_source_reads_enabled_pairs_once_per_batch(spark, sf_small):
    pairs = [r.symbol for r in settings.enabled_pairs(tables.symbol_settings(spark, sf_small)).collect()]
    path = tables.table_path(sf_small, tables.LANDED_RESPONSES)
    df = feed.read_feed(spark, path, pairs)
    assert df.rdd.getNumPartitions() == len(pairs)
    got = df.collect()
    landed = tables.landed_responses(spark, sf_small)
    landed = landed.where(landed.symbol.isin(pairs)).dropDuplicates(["batch_id"])
    assert_same_rows(got, landed.select("batch_id", "symbol", "requested_at", "status", "body").collect())


def test_feed_reads_few_bodies_at_a_time(tmp_path):
    rows = [{"batch_id": i // 2, "symbol": "AB"[i % 4 // 2], "requested_at": ts("2024-05-01 00:00:00.0"), "status": 200, "body": "[]"}
            for i in range(1000)]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "responses.parquet")
    reader = feed.TradeFeedReader({"replay_path": str(tmp_path / "responses.parquet"), "symbols": '["A"]'})
    found = list(reader.read(feed.PairPartition("A")))
    assert max(b.num_rows for b in found) <= feed.ROWS_AT_ONCE
    assert [i for b in found for i in b.column("batch_id").to_pylist()] == list(range(0, 500, 2))
