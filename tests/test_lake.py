"""The partitioned lake: replace and merge modes, idempotence, compaction, pruning, CSV files."""

from __future__ import annotations

import datetime
import shutil
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.fixtures import TINY_TRADES, tiny_lines, ts
from tests.helpers import assert_same_rows
from tickflow.plans.warehouse import Warehouse
from tickflow.schemas import LAKE_STORED
from tickflow.sources import csv_lake
from tickflow.sources import lake as lake_module
from tickflow.sources.lake import TradeLake, batch_rows_as_lake_rows

BATCH_SCHEMA = ("batch_id long, pos int, symbol string, id long, price double, qty double, "
                "quoteQty double, time timestamp, isBuyerMaker boolean, isBestMatch boolean, "
                "tick_volume double, tick_direction int")


def batch(spark, batch_id, ids, price_shift=0.0):
    rows = []
    for pos, (i, t, p, q, m) in enumerate(t for t in TINY_TRADES if t[0] in ids):
        p = None if p is None else p + price_shift
        vol = None if p is None or q is None else p * q
        rows.append((batch_id, pos, "BTC-USDT", i, p, q, vol, ts(t), m, True, vol,
                     None if m is None else (-1 if m else 1)))
    return batch_rows_as_lake_rows(spark.createDataFrame(rows, BATCH_SCHEMA))


def ids(lake):
    return sorted(r.id for r in lake.read().collect())


def test_replace_mode_keeps_only_the_last_batch_per_partition(spark, scratch):
    lake = TradeLake(spark, f"{scratch}/lake")
    lake.replace(batch(spark, 1, {1, 2, 3, 7}))
    lake.replace(batch(spark, 2, {3, 4, 5}))
    assert ids(lake) == [3, 4, 5, 7]


def test_one_job_lists_many_days_of_many_pairs(spark, scratch):
    batch(spark, 1, {1}).drop("year", "month", "day", "symbol").coalesce(1).write.parquet(f"{scratch}/one")
    part = next(Path(f"{scratch}/one").glob("part-*"))
    for day in range(40):
        for pair in range(40):
            folder = Path(f"{scratch}/lake/year=2024/month={day // 20 + 1}/day={day % 20 + 1}/symbol=P{pair}")
            folder.mkdir(parents=True)
            shutil.copy(part, folder)
    spark.sparkContext.setJobGroup("listing", "")
    stored = TradeLake(spark, f"{scratch}/lake").read()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("listing")
    spark.sparkContext.setJobGroup("", "")
    assert len(jobs) == 1
    assert stored.where("month = 2 and symbol = 'P7'").count() == 20


def test_merge_mode_keeps_older_trades(spark, scratch):
    lake = TradeLake(spark, f"{scratch}/lake")
    lake.merge(batch(spark, 1, {1, 2, 3, 7}))
    lake.merge(batch(spark, 2, {3, 4, 5}))
    assert ids(lake) == [1, 2, 3, 4, 5, 7]


def test_merge_is_idempotent_and_order_free(spark, scratch):
    a = TradeLake(spark, f"{scratch}/a")
    a.merge(batch(spark, 1, {1, 2, 3}, 0.0))
    a.merge(batch(spark, 2, {3, 4}, 1000.0))
    once = a.read().collect()
    a.merge(batch(spark, 2, {3, 4}, 1000.0))
    a.merge(batch(spark, 1, {1, 2, 3}, 0.0))
    assert_same_rows(a.read().collect(), once)
    b = TradeLake(spark, f"{scratch}/b")
    b.merge(batch(spark, 2, {3, 4}, 1000.0))
    b.merge(batch(spark, 1, {1, 2, 3}, 0.0))
    assert_same_rows(b.read().collect(), once)
    assert {r.id: r.price for r in b.read().collect()}[3] == 1105.0


def test_merge_replaces_lines_of_late_cut_files(spark, scratch):
    # A line of trade 7 filed under the next day's folder; the batch moves it
    # to its trade date and the old folder ends up empty.
    lines = tiny_lines(spark).where("id = 7").withColumn(
        "filename", F.lit("s3a://tradelake-raw/c00/raw/trades/2024/02/02/btc-usdt_trades.csv"))
    lake = TradeLake(spark, f"{scratch}/lake")
    lake.import_lines(lines)
    assert [(r.day, r.id) for r in lake.read().collect()] == [(2, 7)]
    lake.merge(batch(spark, 5, {7}))
    assert [(r.day, r.id, r.batch_id) for r in lake.read().collect()] == [(1, 7, 5)]


def test_import_and_compaction(spark, scratch):
    lines = tiny_lines(spark)
    lake = TradeLake(spark, f"{scratch}/lake")
    lake.import_lines(lines.unionByName(lines.where("id in (1, 9)")))
    assert len(ids(lake)) == 12
    lake.compact()
    assert ids(lake) == list(range(1, 11))
    first = lake.read().collect()
    lake.compact()
    assert_same_rows(lake.read().collect(), first)


def test_read_range_prunes_partitions(spark, scratch):
    lake = TradeLake(spark, f"{scratch}/lake")
    lake.import_lines(tiny_lines(spark))
    picked = lake.read_range(["BTC-USDT"], (2024, 2, 1), (2024, 2, 1))
    assert sorted(r.id for r in picked.collect()) == [7, 8, 9, 10]
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "isnotnull(year" in plan


def test_daily_csv_round_trip(spark, scratch):
    processed = batch(spark, 1, set(range(1, 11))).drop("batch_id")
    csv_lake.write_daily_csv(processed, f"{scratch}/csv")
    back = csv_lake.read_daily_csv(spark, f"{scratch}/csv")
    cols = ["symbol", "year", "month", "day", "id", "price", "qty", "quoteQty", "time",
            "isBuyerMaker", "isBestMatch", "tick_volume", "tick_direction"]
    assert_same_rows(back.select(*cols).collect(), processed.select(*cols).collect(), rel=0)
    import os
    folders = sorted(os.path.relpath(d, f"{scratch}/csv") for d, _, files in os.walk(f"{scratch}/csv")
                     if any(f.endswith(".csv") for f in files))
    assert folders == ["year=2024/month=1/day=31/symbol=BTC-USDT", "year=2024/month=2/day=1/symbol=BTC-USDT"]


def test_csv_scan_checks_headers(spark, scratch):
    import os
    folder = f"{scratch}/c00/raw/trades/2024/01/31"
    os.makedirs(folder)
    with open(f"{folder}/btc-usdt_trades.csv", "w") as fh:
        fh.write("id,price,qty,quoteQty,time,isBuyerMaker,isBestMatch,tick_volume,tick_direction\n")
        fh.write("1,100.0,1.0,100.0,2024-01-31 23:58:00.000000+00:00,False,True,100.0,1.0\n")
        fh.write("2,101.0,,,2024-01-31 23:58:00+00:00,,True,,\n")
    got = csv_lake.scan_csv_tree(spark, scratch).orderBy("id").collect()
    assert [r.rel_path for r in got] == ["c00/raw/trades/2024/01/31/btc-usdt_trades.csv"] * 2
    assert got[0].isBuyerMaker is False and got[1].qty is None and got[1].tick_direction is None
    with open(f"{folder}/eth-usdt_trades.csv", "w") as fh:
        fh.write("id,qty,price,quoteQty,time,isBuyerMaker,isBestMatch,tick_volume,tick_direction\n")
        fh.write("1,1.0,100.0,100.0,2024-01-31 23:58:00+00:00,False,True,100.0,1.0\n")
    with pytest.raises(Exception):
        csv_lake.scan_csv_tree(spark, scratch).collect()


def _trade(id_, ms, price=1.0, batch=1, symbol="AAA-BBB"):
    time = None if ms is None else datetime.datetime.fromtimestamp(ms / 1000, datetime.timezone.utc)
    day = (None, None, None) if time is None else (time.year, time.month, time.day)
    row = {"id": id_, "price": price, "time": time, "year": day[0], "month": day[1], "day": day[2], "symbol": symbol, "batch_id": batch}
    return tuple(row.get(f.name) for f in LAKE_STORED.fields)


def _files(folder):
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("part-*.parquet")}


def test_merge_keeps_trades_without_time_or_id_and_repeats_safely(spark, scratch):
    lake = TradeLake(spark, f"{scratch}/lake")
    lake.merge(spark.createDataFrame([_trade(1, 1_714_000_000_000), _trade(2, 1_714_000_000_000)], LAKE_STORED))
    batch = spark.createDataFrame([_trade(3, None, batch=2), _trade(None, 1_714_000_000_000, batch=2), _trade(1, 1_714_000_000_000, 5.0, 2)], LAKE_STORED)
    lake.merge(batch)
    expected = [(None, 1.0), (1, 5.0), (2, 1.0), (3, 1.0)]
    found = lambda: sorted(((r.id, r.price) for r in lake.read().collect()), key=lambda r: r[0] or 0)
    assert found() == expected
    before = _files(f"{scratch}/lake")
    lake.merge(batch)
    lake.merge(batch)
    assert found() == expected
    assert _files(f"{scratch}/lake") == before


def test_replace_keeps_trades_without_time(spark, scratch):
    lake = TradeLake(spark, f"{scratch}/lake")
    lake.replace(spark.createDataFrame([_trade(1, None), _trade(2, 1_714_000_000_000)], LAKE_STORED))
    assert sorted(r.id for r in lake.read().collect()) == [1, 2]


def test_failed_compaction_keeps_the_old_rows(spark, scratch, monkeypatch):
    lake = TradeLake(spark, f"{scratch}/lake")
    lake.write_all(spark.createDataFrame([_trade(1, 1_714_000_000_000), _trade(1, 1_714_000_000_000), _trade(2, 1_714_100_000_000)], LAKE_STORED))
    untouched = {p for p in _files(f"{scratch}/lake") if "day=26" in p}
    fail = F.udf(lambda x: 1 // 0, "double")
    stage = lake._stage
    monkeypatch.setattr(lake, "_stage", lambda df, path, partitioned=True: stage(df.withColumn("price", fail("price")) if partitioned else df, path, partitioned))
    with pytest.raises(Exception):
        lake.compact()
    assert lake.read().count() == 3
    monkeypatch.undo()
    lake.compact()
    assert sorted(r.id for r in lake.read().collect()) == [1, 2]
    assert untouched and untouched <= set(_files(f"{scratch}/lake"))


def test_failed_reload_keeps_the_old_table(spark, scratch):
    store = Warehouse(spark, f"{scratch}/warehouse")
    store.replace_table(spark.range(3).toDF("x"), "kept_table")
    with pytest.raises(Exception):
        store.replace_table(spark.range(3).select(F.udf(lambda x: 1 // 0, "long")("id").alias("x")), "kept_table")
    assert spark.table("kept_table").count() == 3
    store.replace_table(spark.range(5).toDF("y"), "kept_table")
    assert spark.table("kept_table").columns == ["y"] and spark.table("kept_table").count() == 5
    spark.sql("DROP TABLE kept_table")


def _stopped_after(monkeypatch, writes):
    """Let so many writes succeed and fail the next one, as if the job was stopped there."""
    left = [writes]

    def counted(write):
        def run(*args, **kwargs):
            if left[0] == 0:
                raise KeyboardInterrupt
            left[0] -= 1
            return write(*args, **kwargs)
        return run

    for name in ("parquet", "json"):
        monkeypatch.setattr(DataFrameWriter, name, counted(getattr(DataFrameWriter, name)))


def test_a_stopped_merge_is_whole_after_a_rerun(spark, scratch, monkeypatch):
    day = 86_400_000
    # Trade 1 was filed a day late; the batch moves it, which leaves its old partition empty.
    late = _trade(1, 1_714_000_000_000)[:-2] + (25, "AAA-BBB")
    assert LAKE_STORED.fieldNames()[-2:] == ["day", "symbol"]
    old = spark.createDataFrame([late, _trade(2, 1_714_000_000_000), _trade(3, 1_714_000_000_000 + 2 * day)], LAKE_STORED)
    new = spark.createDataFrame([_trade(1, 1_714_000_000_000, 5.0, 2), _trade(4, 1_714_000_000_000, 5.0, 2)], LAKE_STORED)
    TradeLake(spark, f"{scratch}/start").write_all(old)
    stops, stopped = 0, True
    while stopped:
        lake = TradeLake(spark, f"{scratch}/lake-{stops}")
        shutil.copytree(f"{scratch}/start", lake.path)
        with monkeypatch.context() as patch:
            _stopped_after(patch, stops)
            try:
                lake.merge(new)
                stopped = False
            except KeyboardInterrupt:
                stops += 1
        lake = TradeLake(spark, lake.path)
        lake.merge(new)
        assert sorted((r.id, r.day, r.price) for r in lake.read().collect()) == [(1, 24, 5.0), (2, 24, 1.0), (3, 26, 1.0), (4, 24, 5.0)]
        assert not lake.recover()
    assert stops > 8


def test_a_half_done_swap_is_finished(spark, scratch, monkeypatch):
    lake = TradeLake(spark, f"{scratch}/lake")
    lake.write_all(spark.createDataFrame([_trade(1, 1_714_000_000_000), _trade(2, 1_714_000_000_000)], LAKE_STORED))
    with monkeypatch.context() as patch:
        patch.setattr(lake, "_apply", lambda base: 1 // 0)
        with pytest.raises(ZeroDivisionError):
            lake.merge(spark.createDataFrame([_trade(3, 1_714_000_000_000, batch=2)], LAKE_STORED))
    # A stop inside the overwrite can leave a partition without its files.
    for file in _files(f"{scratch}/lake"):
        Path(file).unlink()
    assert TradeLake(spark, lake.path).recover()
    assert sorted(r.id for r in lake.read().collect()) == [1, 2, 3]


def test_merge_opens_only_partitions_that_may_hold_its_keys(spark, scratch):
    day = 86_400_000
    lake = TradeLake(spark, f"{scratch}/lake")
    lake.write_all(spark.createDataFrame(
        [_trade(10 * d + i, 1_714_000_000_000 + d * day, symbol=s) for d in range(5) for i in range(3) for s in ("AAA-BBB", "CCC-DDD")], LAKE_STORED))
    lake.merge(spark.createDataFrame([_trade(5, 1_714_000_000_000, batch=2)], LAKE_STORED))
    batch = spark.createDataFrame([_trade(21, 1_714_000_000_000 + 2 * day, 5.0, 3), _trade(22, 1_714_000_000_000 + 2 * day, 5.0, 3)], LAKE_STORED)
    assert lake.partitions_for(batch) == [(2024, 4, 26, "AAA-BBB")]
    # Files of the other partitions cannot be read any more, so reading one would fail.
    for file in _files(lake.path):
        if not ("day=26" in file and "AAA-BBB" in file):
            Path(file).write_bytes(b"no parquet")
            Path(file).with_name(f".{Path(file).name}.crc").unlink()
    lake.merge(batch)
    assert sorted((r.id, r.price) for r in lake.read().where("day = 26 and symbol = 'AAA-BBB'").collect()) == [(20, 1.0), (21, 5.0), (22, 5.0)]


def test_merge_does_not_broadcast_many_keys(spark, scratch, monkeypatch):
    joins = []
    matching = lake_module.matching

    def noted(rows, keys, how):
        joined = matching(rows, keys, how)
        if "id" in keys.columns:
            joins.append(joined._jdf.queryExecution().executedPlan().toString())
        return joined

    monkeypatch.setattr(lake_module, "FEW_ROWS", 1, raising=False)
    monkeypatch.setattr(lake_module, "matching", noted)
    lake = TradeLake(spark, f"{scratch}/lake")
    lake.merge(batch(spark, 1, {1, 2, 3, 4}))
    lake.merge(batch(spark, 2, {3, 4, 5}, 1.0))
    assert ids(lake) == [1, 2, 3, 4, 5]
    assert joins and not any("BroadcastHashJoin" in plan for plan in joins)


def test_rewritten_partitions_are_staged_in_few_files(spark, scratch):
    lake = TradeLake(spark, f"{scratch}/lake")
    rows = batch(spark, 1, {1}).drop("day").crossJoin(spark.range(1, 25).selectExpr("cast(id as int) as day"))
    lake.write_all(rows.select(*lake.columns).coalesce(1))
    staged = []
    lake._apply, apply = lambda base: (staged.append(base), apply(base)), lake._apply
    lake.write_all(rows.select(*lake.columns).coalesce(1))
    files = list(Path(staged[0].removeprefix("file:")).glob("rows/**/*.parquet"))
    assert len([f for f in files if f.is_file()]) == 1
    assert lake.read().count() == 24
