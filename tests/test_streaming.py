"""Streaming jobs: live candles against a sequential model, restarts, ingestion."""

from __future__ import annotations

import datetime as dt

from tests.helpers import assert_same_rows, norm
from tickflow.plans import tables
from tickflow.sources import quarantine
from tickflow.schemas import TICK_MESSAGE
from tickflow.streaming.live_candles import LiveCandles

BASE_MS = 1704067200000  # 2024-01-01 00:00 UTC
UTC = dt.timezone.utc


def to_ts(ms):
    return dt.datetime.fromtimestamp(ms / 1000, UTC)


def model(messages, lateness=120_000, step=60_000, lookback=1000):
    """Apply the live candle rules message by message, in seq order."""
    max_tt, seen, windows, late = None, set(), {}, []
    for m in sorted(messages, key=lambda m: m["seq"]):
        if m["event_type"] != "trade":
            continue
        wm = None if max_tt is None else max_tt - lateness
        key = (m["symbol"], m["trade_id"])
        if key not in seen:
            seen.add(key)
            price = None if m["price"] is None else float(m["price"])
            t = m["trade_time"]
            if price is not None and price > 0 and t is not None:
                start = t - t % step
                if wm is None or start + step > wm:
                    w = windows.setdefault((m["symbol"], start), [])
                    w.append((t, m["trade_id"], price, None if m["qty"] is None else float(m["qty"])))
                else:
                    late.append((m["symbol"], m["trade_id"], to_ts(t), m["received_at"], to_ts(start)))
        if m["trade_time"] is not None:
            max_tt = m["trade_time"] if max_tt is None else max(max_tt, m["trade_time"])
    final = None if max_tt is None else max_tt - lateness
    candles = []
    for (sym, start), ts_ in windows.items():
        if final is not None and start + step <= final:
            ts_.sort()
            vols = [p * q for _, _, p, q in ts_ if q is not None]
            candles.append((sym, to_ts(start), to_ts(start + step), ts_[0][2], max(p for _, _, p, _ in ts_),
                            min(p for _, _, p, _ in ts_), ts_[-1][2], sum(vols) if vols else None, len(ts_)))
    ranked = []
    for sym in {c[0] for c in candles}:
        mine = sorted((c for c in candles if c[0] == sym), key=lambda c: c[1], reverse=True)[:lookback]
        ranked += [(sym, i + 1, c[1], *c[3:]) for i, c in enumerate(mine)]
    return candles, late, ranked


def msg(seq, trade_id, seconds, price, symbol="BTCUSDT", qty="1.0"):
    return {"seq": seq, "received_at": to_ts(BASE_MS + seq), "event_type": "trade", "symbol": symbol,
            "trade_id": trade_id, "price": None if price is None else f"{price:.8f}", "qty": qty,
            "trade_time": BASE_MS + seconds * 1000, "buyer_maker": False}


def write_batch(spark, folder, n, rows):
    spark.createDataFrame([tuple(r[f] for f in TICK_MESSAGE.fieldNames()) for r in rows], TICK_MESSAGE) \
        .coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={n:04d}")


def test_replayed_batch_changes_nothing(spark, scratch):
    rows = [msg(1, 1, 0, 10), msg(2, 2, 30, 12), msg(3, 3, 400, 11)]
    job = LiveCandles(spark, f"{scratch}/out")
    batch = spark.createDataFrame([tuple(r[f] for f in TICK_MESSAGE.fieldNames()) for r in rows], TICK_MESSAGE)
    job.process(batch, 0)
    first = job.candles().collect()
    job.process(batch, 0)
    assert_same_rows(job.candles().collect(), first)
    assert len(first) == 1


def test_late_trades_correct_stored_candles(spark, scratch):
    batches = [
        [msg(1, 1, 0, 10), msg(2, 2, 30, 12), msg(3, 3, 400, 11)],
        # Late for the first minute: an earlier trade of that minute, its highest, and a copy of one.
        [msg(4, 4, 59, 15, qty="2.0"), msg(5, 2, 30, 12), msg(6, 5, 90, 7)],
        [msg(7, 4, 59, 15, qty="2.0"), msg(8, 6, 0, 8), msg(9, 7, 900, 13)],
    ]
    job = LiveCandles(spark, f"{scratch}/out", keep_corrected=True)
    frames = [spark.createDataFrame([tuple(r[f] for f in TICK_MESSAGE.fieldNames()) for r in rows], TICK_MESSAGE)
              for rows in batches]

    def stored():
        return sorted((int(r.window_start.timestamp() * 1000 - BASE_MS) // 60_000, r.open, r.high, r.low, r.close,
                       r.volume, r.trade_count, r.late_count) for r in job.corrected_candles().collect())

    assert stored() == []
    job.process(frames[0], 0)
    assert stored() == [(0, 10.0, 12.0, 10.0, 12.0, 22.0, 2, 0)]
    job.process(frames[1], 1)
    second = [(0, 10.0, 15.0, 10.0, 15.0, 52.0, 3, 1), (1, 7.0, 7.0, 7.0, 7.0, 7.0, 1, 1)]
    assert stored() == second
    job.process(frames[1], 1)
    assert stored() == second
    job.process(frames[2], 2)
    assert stored() == [(0, 10.0, 15.0, 8.0, 15.0, 60.0, 4, 2), second[1], (6, 11.0, 11.0, 11.0, 11.0, 11.0, 1, 0)]
    assert job.late_trades().count() == 3
    assert job.candles().count() == 2
