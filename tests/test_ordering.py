"""Numbering and top-k against brute force, with a hot pair and large copy groups."""

from __future__ import annotations

import datetime as dt
import random

from tickflow.operators import ordering



def skewed_rows(n=3000, seed=5):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 5, 1)  # naive: read in the session zone (UTC in tests)
    rows = []
    for i in range(n):
        sym = "HOT-X" if rnd.random() < 0.8 else rnd.choice(["A-X", "B-X", None])
        t = base + dt.timedelta(milliseconds=rnd.randrange(0, 50_000))
        rows.append((sym, i, t, float(rnd.randrange(1, 100))))
    # A group of identical copies holding a third of the rows.
    rows += [("HOT-X", 10**9, base, 1.0)] * (n // 2)
    # Ties on time broken by id.
    rows += [("A-X", 10**8 + k, base + dt.timedelta(seconds=1), 2.0) for k in range(20)]
    rnd.shuffle(rows)
    return rows


def test_rank_within_matches_sort(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "symbol string, id long, time timestamp, price double").repartition(13)
    got = ordering.rank_within(df, "symbol", ["time", "id"]).collect()
    assert len(got) == len(rows)
    by_sym = {}
    for r in got:
        by_sym.setdefault(r.symbol, []).append(r)
    for sym, rs in by_sym.items():
        rs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rs] == list(range(1, len(rs) + 1))
        keys = [(r.time, r.id) for r in rs]
        assert keys == sorted(keys)


def test_latest_and_earliest_count_distinct_trades(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "symbol string, id long, time timestamp, price double")
    latest = ordering.latest_per_group(df, "symbol", "id", ["time", "id"], 7).collect()
    for sym in {r[0] for r in rows}:
        distinct = sorted({(t, i) for s, i, t, _ in rows if s == sym}, reverse=True)[:7]
        mine = sorted((r for r in latest if r.symbol == sym), key=lambda r: r["rank"])
        assert [(r.time, r.id) for r in mine] == distinct
    head = ordering.earliest_overall(df, ["symbol", "id"], ["time", "symbol", "id"], 5).collect()
    expected = sorted({(t, s or "", i) for s, i, t, _ in rows})[:5]
    assert [(r.time, r.symbol or "", r.id) for r in sorted(head, key=lambda r: r["rank"])] == expected
