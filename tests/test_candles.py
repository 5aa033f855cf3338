"""Candles on hand-built trades: golden values, laws and plan shape."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import tiny_lines
from tests.helpers import assert_same_rows, norm
from tickflow.operators import candles, trades


def D(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=dt.timezone.utc)


@pytest.fixture
def staged(spark):
    return trades.stage_trades(trades.load_trades(tiny_lines(spark)))


def test_staging_keeps_positive_prices(staged):
    assert sorted(r.id for r in staged.collect()) == [1, 2, 3, 4, 5, 7, 9]


def test_minute_candles(staged):
    got = candles.candles(staged, "1m", "trading_minute").collect()
    assert_same_rows(got, [
        ("BTC-USDT", D("2024-01-31 23:58"), 100.0, 105.0, 99.0, 99.0, 453.5, 4),
        ("BTC-USDT", D("2024-01-31 23:59"), 102.0, 102.0, 102.0, 102.0, 102.0, 1),
        ("BTC-USDT", D("2024-02-01 00:00"), 110.0, 110.0, 110.0, 110.0, 220.0, 1),
        ("BTC-USDT", D("2024-02-01 00:02"), 108.0, 108.0, 108.0, 108.0, 0.0, 1),
    ])


HOURLY = [
    ("BTC-USDT", D("2024-01-31 23:00"), 100.0, 105.0, 99.0, 102.0, 555.5, 5),
    ("BTC-USDT", D("2024-02-01 00:00"), 110.0, 110.0, 108.0, 108.0, 220.0, 2),
]


def test_hourly_candles_documented(staged):
    assert_same_rows(candles.candles(staged, "1h", "trading_hour").collect(), HOURLY)


def test_hourly_is_rollup_of_minutes(staged):
    minute = candles.candles(staged, "1m", "trading_minute")
    rolled = candles.rollup_candles(minute, "1h", "trading_minute", "trading_hour")
    assert_same_rows(rolled.collect(), HOURLY)


def test_hourly_legacy(staged):
    assert_same_rows(candles.legacy_hourly_candles(staged).collect(), [
        ("BTC-USDT", D("2024-01-31 23:00"), 105.0, 105.0, 99.0, 105.0, 555.5, 5),
        ("BTC-USDT", D("2024-02-01 00:00"), 110.0, 110.0, 108.0, 110.0, 220.0, 2),
    ])


def test_interval_one_day_and_one_minute(staged):
    day = candles.candles(staged, "1d", "bucket_start").orderBy("bucket_start").collect()
    assert [r.trade_count for r in day] == [5, 2]
    assert [norm(r.bucket_start) for r in day] == [norm(D("2024-01-31 00:00")), norm(D("2024-02-01 00:00"))]
    one = candles.candles(staged, "1m", "bucket_start").collect()
    assert_same_rows(one, candles.candles(staged, "1m", "trading_minute").collect())


def test_buckets_ignore_session_time_zone(spark, staged):
    before = candles.candles(staged, "4h", "b").collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = candles.candles(staged, "4h", "b").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert_same_rows(after, before)


def test_candle_laws_on_lake(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/lake_trades.parquet")
    stg = trades.stage_trades(trades.load_trades(lines))
    c = candles.candles(stg, "1m", "trading_minute")
    bad = c.where((F.col("low") > F.col("open")) | (F.col("open") > F.col("high"))
                  | (F.col("low") > F.col("close")) | (F.col("close") > F.col("high")))
    assert bad.count() == 0
    assert c.agg(F.sum("trade_count")).first()[0] == stg.count()
    # Input order and partitioning do not matter.
    shuffled = trades.stage_trades(trades.load_trades(lines.repartition(7).orderBy(F.rand(1))))
    assert_same_rows(candles.candles(shuffled, "1m", "trading_minute").collect(), c.collect())


def test_unknown_interval_is_rejected(staged):
    with pytest.raises(ValueError):
        candles.candles(staged, "7x", "b")


def test_minute_plan_shape(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/lake_trades.parquet")
    c = candles.candles(trades.stage_trades(trades.load_trades(lines)), "1m", "trading_minute")
    plan = c._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,0.0)]" in plan
    assert "Python" not in plan
