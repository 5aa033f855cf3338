"""Missing trade ids and the joined trade history, on small tables with expected rows written by hand."""

from __future__ import annotations

from tests.fixtures import ts
from tickflow.operators import gaps
from tickflow.schemas import TICK_MESSAGE

NOON = ts("2024-02-01 12:00:00.000")


def test_gaps_within_and_across_blocks(spark):
    rows = [("A", i, NOON) for i in (3, 4, 4, 8, 9, 10, 19, 20, 21, 45)] + [("A", None, NOON), ("B", 7, NOON), (None, 1, NOON), (None, 3, NOON)]
    stored = spark.createDataFrame(rows, "symbol string, id long, time timestamp")
    seen = spark.createDataFrame([("A", 1), ("A", 47), ("A", 12), ("B", None), ("C", 5), ("C", 6)], "symbol string, id long")
    expected = {("A", 1, 2), ("A", 5, 7), ("A", 11, 18), ("A", 22, 44), ("A", 46, 47), ("C", 5, 6), (None, 2, 2)}
    for block in (1, 2, 10, 1000):
        found = gaps.missing_ids(stored, seen, block).collect()
        assert {(r.symbol, r.first_id, r.last_id) for r in found} == expected and len(found) == len(expected)
        assert {(r.symbol, r.first_id) for r in found if r.time is None} == {("A", 1), ("C", 5)}


def test_requests_for_gaps(spark):
    stored = spark.createDataFrame([("A-X", 998, NOON), ("A-X", 1002, NOON), ("B-X", 1, NOON), ("B-X", 3, NOON)], "symbol string, id long, time timestamp")
    message = dict.fromkeys(TICK_MESSAGE.fieldNames())
    live = spark.createDataFrame([
        tuple({**message, "event_type": kind, "symbol": "AX", "trade_id": i}.values()) for kind, i in (("trade", 1003), ("heartbeat", 2000), ("trade", None))
    ], TICK_MESSAGE)
    pairs = spark.createDataFrame([("A-X", 1000)], "symbol string, batchsize int")
    found = {tuple(r) for r in gaps.backfill_gaps(stored, live, pairs).collect()}
    start = int(NOON.timestamp() * 1000)
    assert found == {("A-X", 999, 1001, 3, start, 2), ("A-X", 1003, 1003, 1, start, 1)}
