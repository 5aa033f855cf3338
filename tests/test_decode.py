"""Decoding landed responses: accepted bodies, rejects and typing."""

from __future__ import annotations

import pytest

from tests.fixtures import epoch_ms, responses, wire
from tickflow.operators import decode, profile, trades

T1 = epoch_ms("2024-01-31 23:58:00.000")


@pytest.fixture
def landed(spark):
    # Made-up responses for the test, including broken bodies.
    return responses(spark, [
        (1, "BTC-USDT", 200, '[{"id":1,"price":"100.00","qty":"1.0","quoteQty":"100.0","time":%d,'
                             '"isBuyerMaker":false,"isBestMatch":true}]' % T1),
        (2, "BTC-USDT", 200, '[{"id":2,"price":"101.00","qty":"2.0","time":%d}]' % T1),
        (3, "BTC-USDT", 200, "[]"),
        (4, "BTC-USDT", 400, '{"code":-1,"msg":"bad symbol"}'),
        (5, "BTC-USDT", 200, "<html>"),
        (6, "BTC-USDT", 200, '{"code":-1,"msg":"not an array"}'),
        (7, "BTC-USDT", 200, '[{"id":7,"price":"1.5","qty":"2"'),
        (8, "BTC-USDT", 200, "[1, 2]"),
        (9, "BTC-USDT", None, None),
        (10, "BTC-USDT", 200, None),
        (11, "BTC-USDT", 200, "[\n  " + wire(11, T1 + 5, "3.25000000", "4.00000000", None)
                              + ",\n  " + wire(12, T1 - 5, "3.5", "1", True) + "\n]"),
        (11, "BTC-USDT", 200, "[\n  " + wire(11, T1 + 5, "3.25000000", "4.00000000", None)
                              + ",\n  " + wire(12, T1 - 5, "3.5", "1", True) + "\n]"),
        (13, "BTC-USDT", 503, "[]"),
    ])


def test_decoded_rows(landed):
    rows = {(r.batch_id, r.pos): r for r in decode.decode_responses(landed).collect()}
    assert sorted(rows) == [(1, 0), (2, 0), (11, 0), (11, 1)]
    assert rows[(1, 0)].price == "100.00" and rows[(1, 0)].isBuyerMaker is False
    assert rows[(2, 0)].quoteQty is None and rows[(2, 0)].isBuyerMaker is None
    assert rows[(11, 0)].price == "3.25000000" and rows[(11, 0)].isBuyerMaker is None


def test_rejects_with_reasons(landed):
    got = {r.batch_id: r.reason for r in decode.response_rejects(landed).collect()}
    assert got == {4: "http_status", 5: "bad_body", 6: "bad_body", 7: "bad_body", 8: "bad_body",
                   9: "http_status", 10: "bad_body", 13: "http_status"}


def test_every_batch_decoded_or_rejected_once(landed):
    accepted = {r.batch_id for r in decode.accepted_responses(landed).collect()}
    rejected = {r.batch_id for r in decode.response_rejects(landed).collect()}
    assert not accepted & rejected
    assert accepted | rejected == {r.batch_id for r in landed.collect()}
    assert 3 in accepted


def test_processed_types(landed):
    rows = {(r.batch_id, r.pos): r for r in trades.process_trades(decode.decode_responses(landed)).collect()}
    first = rows[(1, 0)]
    assert (first.price, first.qty, first.tick_volume, first.tick_direction) == (100.0, 1.0, 100.0, 1)
    assert rows[(2, 0)].tick_direction is None and rows[(2, 0)].tick_volume == 202.0
    assert rows[(11, 0)].tick_direction is None and rows[(11, 1)].tick_direction == -1
    assert int(first.time.timestamp() * 1000) == T1


def test_non_numeric_text_fails(spark):
    bad = responses(spark, [(1, "X-Y", 200, '[{"id":1,"price":"abc","qty":"1","time":1}]')])
    with pytest.raises(Exception):
        trades.process_trades(decode.decode_responses(bad)).collect()


def test_batch_summary_uses_array_order(landed):
    got = {r.batch_id: r for r in profile.batch_summary(decode.decode_responses(landed)).collect()}
    assert set(got) == {1, 2, 11}
    assert got[11].trade_count == 2 and got[11].span_ms == -10


@pytest.mark.parametrize("body", ['[{"id":1}] xyz', '[{"id":1}][{"id":2}]', "[{'id':1}]", '[{"id":1}] }', '[{"id":1}], "end": 1}'])
def test_bodies_that_are_not_one_json_value_are_rejected(spark, body):
    # Made-up bodies, each with something behind or inside an otherwise good array.
    found = decode.classify_responses(responses(spark, [(1, "BTC-USDT", 200, body)])).first()
    assert (found.accepted, found.reason) == (False, "bad_body")
