"""Physical plans keep the properties the design relies on."""

from __future__ import annotations

import re

from tickflow.plans import queries as q


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_before_the_shuffle(spark, sf_small):
    plan = plan_of(q.latest_trades(spark, sf_small))
    assert "WindowGroupLimit" in plan
    # Per (pair, input partition), per (pair, id) to collapse copies, per pair.
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 3
    head = plan_of(q.head_trades(spark, sf_small))
    assert "WindowGroupLimit" in head and "TakeOrderedAndProject(limit=5" in head


def test_scans_read_only_needed_columns_and_push_filters(spark, sf_small):
    stg = plan_of(q.staged_trades(spark, sf_small).select("symbol", "price"))
    assert "ReadSchema: struct<price:double,filename:string>" in stg
    assert "GreaterThan(price,0.0)" in stg
    since = plan_of(q.trades_since(spark, sf_small))
    assert "GreaterThanOrEqual(time," in since


def test_no_python_in_batch_hot_paths(spark, sf_small):
    for query in (q.interval_ohlcv, q.hourly_ohlcv_legacy, q.bucket_open_price, q.decode_responses,
                  q.process_trades, q.enabled_symbol_trades, q.check_not_null):
        plan = plan_of(query(spark, sf_small))
        assert "Python" not in plan and "ArrowEval" not in plan, query.__name__


def test_quality_report_scans_lake_twice(spark, sf_small):
    plan = plan_of(q.quality_report(spark, sf_small))
    assert len(re.findall(r"FileScan parquet [^\n]*lake_trades", plan)) == 2


def test_range_read_prunes_partitions(spark, sf_small):
    plan = plan_of(q.read_partitioned_lake(spark, sf_small))
    assert re.search(r"PartitionFilters: \[[^\]]*symbol", plan)
