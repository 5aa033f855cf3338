"""Data-quality checks on hand-built trades."""

from __future__ import annotations

from tests.fixtures import tiny_lines
from tickflow.operators import candles, quality, trades
from tickflow.plans import jobs
from tickflow.plans.warehouse import Warehouse


def failing(report):
    return sorted((r.dataset, r.column_name, r.check_name, r.failures)
                  for r in report.collect() if not r.passed)


def test_report_on_tiny_trades(spark):
    loaded = trades.load_trades(tiny_lines(spark))
    stg = trades.stage_trades(loaded)
    minute = candles.candles(stg, "1m", "trading_minute")
    hourly = candles.candles(stg, "1h", "trading_hour")
    expected = [("minute_ohlcv", "volume", "positive_value", 1),
                ("stg_trades", "qty", "positive_value", 1),
                ("stg_trades", "tick_volume", "positive_value", 1)]
    report = quality.warehouse_report(loaded, hourly, minute)
    assert report.count() == 32
    assert failing(report) == expected
    assert failing(quality.quality_report(loaded, stg, hourly, minute)) == expected


def test_shared_passes_equal_separate_checks(spark):
    lines = tiny_lines(spark)
    doubled = lines.unionByName(lines.where("id in (2, 6, 9)"))
    loaded = trades.load_trades(doubled)
    stg = trades.stage_trades(loaded)
    minute = candles.candles(stg, "1m", "trading_minute")
    hourly = candles.candles(stg, "1h", "trading_hour")
    one = sorted(tuple(r) for r in quality.warehouse_report(loaded, hourly, minute).collect())
    two = sorted(tuple(r) for r in quality.quality_report(loaded, stg, hourly, minute).collect())
    assert one == two
    unique = {(r.dataset, r.column_name): r.failures for r in quality.warehouse_report(loaded, hourly, minute)
              .where("check_name = 'unique'").collect()}
    # Ids 2, 6 and 9 repeat among the loaded lines; 6 has a zero price and is not staged.
    assert unique[("trades", "id")] == 3 and unique[("stg_trades", "id")] == 2


def test_row_level_checks(spark):
    stg = trades.stage_trades(trades.load_trades(tiny_lines(spark)))
    pos = sorted((r.id, r.column_name, r.value) for r in
                 quality.check_positive(stg, ["price", "qty", "tick_volume"], ["symbol", "id"]).collect())
    assert pos == [(9, "qty", 0.0), (9, "tick_volume", 0.0)]
    assert quality.check_not_null(stg, ["id", "price", "qty", "traded_at", "tick_volume", "partition_date"],
                                  ["symbol", "id", "traded_at"]).count() == 0
    lines = tiny_lines(spark)
    dup = trades.load_trades(lines.unionByName(lines.where("id = 3")))
    assert [(r.id, r.n) for r in quality.check_unique(dup, "id").collect()] == [(3, 2)]


def test_refresh_twice_gives_same_tables(spark):
    lines = tiny_lines(spark)
    first = jobs.refresh_warehouse(lines, Warehouse(spark))
    r1 = sorted(tuple(r) for r in first.report.collect())
    m1 = sorted(tuple(r) for r in spark.table("mart.minute_ohlcv").collect())
    second = jobs.refresh_warehouse(lines, Warehouse(spark))
    assert sorted(tuple(r) for r in second.report.collect()) == r1
    assert sorted(tuple(r) for r in spark.table("mart.minute_ohlcv").collect()) == m1
    assert spark.sql("SELECT count(*) FROM stg_trades").first()[0] == 7
    assert spark.table("trades").count() == 10
