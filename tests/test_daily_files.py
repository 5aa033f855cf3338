"""Daily CSV files under exact names, and the warehouse rebuilt from them."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.fixtures import tiny_lines
from tests.helpers import assert_same_rows
from tickflow.operators import trades
from tickflow.plans import jobs
from tickflow.plans.warehouse import Warehouse
from tickflow.sources import csv_lake
from tickflow.sources.lake import lines_as_lake_rows

JANUARY, FEBRUARY = "raw/trades/2024/01/31/btc-usdt_trades.csv", "raw/trades/2024/02/01/btc-usdt_trades.csv"


def names(root: str) -> list[str]:
    return sorted(str(p.relative_to(root)) for p in Path(root).rglob("*") if p.is_file() and not p.name.endswith(".crc"))


def test_one_file_per_day_and_pair_in_time_order(spark, scratch):
    rows = lines_as_lake_rows(tiny_lines(spark))
    # Pairs that differ only in case share a file; a trade without a time has none.
    rows = rows.withColumn("symbol", F.when(F.col("id") % 2 == 0, F.lower("symbol")).otherwise(F.col("symbol")))
    rows = rows.union(rows.where("id = 1").withColumn("time", F.lit(None).cast("timestamp")))
    for _ in range(2):
        csv_lake.export_daily_files(rows, scratch)
        assert names(scratch) == [JANUARY, FEBRUARY]
        january = Path(scratch, JANUARY).read_text().splitlines()
        assert january[0] == "id,price,qty,quoteQty,time,isBuyerMaker,isBestMatch,tick_volume,tick_direction"
        assert [line.split(",")[0] for line in january[1:]] == ["1", "2", "3", "4", "5", "6"]
        assert january[3] == "3,105.0,0.5,52.5,2024-01-31 23:58:30.500000+00:00,false,true,52.5,1"
    back = csv_lake.scan_csv_tree(spark, scratch, schema=csv_lake.SINK_TRADE)
    columns = csv_lake.SINK_TRADE.fieldNames()
    assert_same_rows(back.select(*columns).collect(), rows.where("time is not null").select(*columns).collect())


def test_failed_export_leaves_no_file(spark, scratch):
    fails_late = F.udf(lambda i: 1 // (8 - i), "long")
    rows = lines_as_lake_rows(tiny_lines(spark))
    csv_lake.export_daily_files(rows.where("id < 3"), scratch)
    before = Path(scratch, JANUARY).read_text()
    with pytest.raises(Exception):
        csv_lake.export_daily_files(rows.withColumn("id", fails_late("id")), scratch)
    assert names(scratch) == [JANUARY]
    assert Path(scratch, JANUARY).read_text() == before


def test_other_sessions_query_the_warehouse_built_from_files(spark, scratch):
    lines = tiny_lines(spark)
    csv_lake.export_daily_files(lines_as_lake_rows(lines), f"{scratch}/base")
    want = trades.load_trades(lines).drop("filename")
    # The date folders may also stand directly below the root.
    for root, name in ((f"{scratch}/base", JANUARY), (f"{scratch}/base/raw/trades", JANUARY.removeprefix("raw/trades/"))):
        built = jobs.warehouse_from_csv(spark, root, Warehouse(spark, f"{scratch}/warehouse"))
        assert_same_rows(built.trades.drop("filename").collect(), want.collect())
        assert built.trades.agg(F.min("filename")).first()[0] == name
    other = spark.newSession()
    assert_same_rows(other.sql("SELECT * FROM default.stg_trades").collect(), trades.stage_trades(want).collect())
    assert other.table("mart.hourly_ohlcv").count() == 2
    # The view follows the table when that is replaced.
    Warehouse(spark, f"{scratch}/warehouse").replace_table(trades.load_trades(lines.where("id = 1")), "trades")
    assert [r.id for r in spark.newSession().table("default.stg_trades").collect()] == [1]
