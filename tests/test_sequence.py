"""Per-key sequence operators against brute force, with one key holding most rows."""

import datetime as dt

from pyspark.sql import functions as F

from agrolake.operators.sequence import _sliced, asof_latest, next_time

BASE = dt.datetime(2026, 1, 1)


def _events(spark):
    rows = [("hot", BASE + dt.timedelta(minutes=7 * i), f"e{i:04d}", f"r{i % 5}") for i in range(600)]
    rows += [(f"k{j}", BASE + dt.timedelta(days=j, hours=h), f"x{j}{h}", f"r{h}")
             for j in range(40) for h in range(3)]
    rows += [(None, BASE + dt.timedelta(hours=3), "n0", "rn"), ("k1", BASE + dt.timedelta(days=1), "x10b", None)]
    return spark.createDataFrame(rows, "k string, ts timestamp, id string, v string")


def test_next_time_matches_brute_force(spark):
    ev = _events(spark).dropDuplicates(["k", "ts"])
    got = {(r.k, r.ts): r.nxt for r in next_time(ev, ["k"], "ts", "nxt", slices=8).collect()}
    by_key = {}
    for r in ev.collect():
        by_key.setdefault(r.k, []).append(r.ts)
    want = {}
    for k, ts in by_key.items():
        ts.sort()
        for a, b in zip(ts, ts[1:] + [None]):
            want[(k, a)] = b
    assert got == want


def test_hot_key_spans_several_slices(spark):
    ev = _events(spark)
    slices = _sliced(ev, ["k"], "ts", 8).filter(F.col("k") == "hot").select("__b").distinct().count()
    assert slices >= 3


def test_asof_matches_brute_force(spark):
    ev = _events(spark)
    probes = spark.createDataFrame(
        [(i, k, BASE + dt.timedelta(minutes=m)) for i, (k, m) in enumerate(
            [("hot", 0), ("hot", 7 * 300), ("hot", 7 * 300 + 1), ("hot", 10 ** 6), ("k1", 60 * 24),
             ("k1", 60 * 24 - 1), ("k7", 60 * 24 * 30), ("zz", 5), (None, 500)])],
        "pid int, k string, t timestamp")
    got = {r.pid: (r.m.v if r.m is not None else "none")
           for r in asof_latest(probes, ev, ["k"], "t", "ts", ["id"], ["v"], out="m", slices=8).collect()}
    events = ev.collect()
    want = {}
    for p in probes.collect():
        cands = [e for e in events if e.k == p.k and p.k is not None and e.ts <= p.t]
        best = max(cands, key=lambda e: (e.ts, e.id)) if cands else None
        want[p.pid] = best.v if best is not None else "none"
    assert got == want
