"""The command-line entry point."""

from __future__ import annotations

from tickflow import __main__ as cli


def test_runs_a_query_to_parquet(spark, sf_small, scratch):
    assert cli.main(["time_range_profile", sf_small, "--output", f"{scratch}/out"]) == 0
    back = spark.read.parquet(f"{scratch}/out")
    assert back.columns == ["symbol", "row_count", "first_time", "last_time", "span_ms"]
    assert back.count() > 0
