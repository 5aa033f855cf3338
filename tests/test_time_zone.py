"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows
from tickflow.plans import queries as q

QUERIES = [q.minute_ohlcv, q.hourly_ohlcv, q.interval_ohlcv, q.time_bucket, q.stg_trades,
           q.partition_path, q.daily_csv_sink, q.partition_merge, q.quality_report]


@pytest.mark.parametrize("query", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_same_instants_in_any_zone(spark, sf_small, query):
    utc = query(spark, sf_small).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    try:
        other = query(spark, sf_small).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert_same_rows(other, utc)
