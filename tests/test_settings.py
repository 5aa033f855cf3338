"""Resolving hand-written per-pair settings."""

from __future__ import annotations

from tickflow.operators import settings


def test_defaults_and_given_values(spark):
    df = spark.createDataFrame(
        [("BTC-USDT", None, None, None, None),
         ("ETH-USDT", None, 50, None, (None, 200, None)),
         ("SOL-USDT", False, None, None, None),
         (" sol-usdt\t", None, None, 300, (False, None, 2.0))],
        "symbol string, enabled boolean, limit int, collection_frequency int, "
        "backfill struct<enabled: boolean, batchsize: int, rate_limit_decay: double>")
    rows = [tuple(r) for r in settings.resolve_settings(df).collect()]
    assert rows[0] == ("BTC-USDT", True, 1000, 60, (True, 1000, 1.0))
    assert rows[1] == ("ETH-USDT", True, 50, 60, (True, 200, 1.0))
    assert rows[2] == ("SOL-USDT", False, 1000, 60, (True, 1000, 1.0))
    assert rows[3] == ("SOL-USDT", True, 1000, 300, (False, 1000, 2.0))
    # A pair counts as enabled when any listing enables it.
    assert sorted(r.symbol for r in settings.enabled_pairs(df).collect()) == ["BTC-USDT", "ETH-USDT", "SOL-USDT"]
    # Backfill needs both flags; the smallest batch size wins.
    assert {r.symbol: r.batchsize for r in settings.backfill_pairs(df).collect()} == {
        "BTC-USDT": 1000, "ETH-USDT": 200}
    forms = {r.symbol: (r.request_symbol, r.path_symbol) for r in settings.symbol_forms(df).collect()}
    assert forms["SOL-USDT"] == ("SOLUSDT", "sol-usdt") and len(forms) == 3
