"""Bucketed ordered scans against a plain per-key scan, on made-up rows with one very busy key."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from fleetlake.operators.sequence import hour_bucket, latest_before, layout, previous_row, running

T0 = dt.datetime(2026, 4, 1)


def _rows():
    # Made-up readings: key "hot" holds most rows across many hours, with empty hours between.
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        key = "hot" if i % 10 else rnd.choice(["a", "b", "c"])
        hours = rnd.choice([0, 1, 2, 5, 9, 30])
        ts = T0 + dt.timedelta(hours=hours, seconds=rnd.randrange(3600))
        value = None if rnd.random() < 0.1 else float(rnd.randrange(100))
        rows.append((key, ts, f"id{i:04d}", value))
    return rows


def _frame(spark):
    return spark.createDataFrame(_rows(), "k string, timestamp timestamp, id string, v double")


def _brute(rows):
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(r[0], []).append(r)
    return by_key


def test_previous_row_and_lookbacks(spark):
    df = layout(_frame(spark), ["k"], hour_bucket(), "_h")
    out = previous_row(df, ["k"], ["timestamp", "id"], "_h", ["v", "id"])
    got = {r.id: (r.prev_id, r.prev_v) for r in out.collect()}
    expected = {}
    for rs in _brute(_rows()).values():
        for i, r in enumerate(rs):
            expected[r[2]] = (rs[i - 1][2], rs[i - 1][3]) if i else (None, None)
    assert got == expected

    cond = F.col("v") > 50
    lb = latest_before(df, ["k"], ["timestamp", "id"], "_h", {"big": (["v"], cond)}, inclusive=False)
    got = {r.id: (r.big.id if r.big else None) for r in lb.collect()}
    expected = {}
    for rs in _brute(_rows()).values():
        last = None
        for r in rs:
            expected[r[2]] = last
            if r[3] is not None and r[3] > 50:
                last = r[2]
    assert got == expected


def test_running_sum_and_max(spark):
    df = _frame(spark)
    out = running(df, ["k"], ["timestamp", "id"], hour_bucket(), {"s": F.col("v"), "m": F.col("v")}, how="sum")
    got = {r.id: r.s for r in out.collect()}
    expected = {}
    for rs in _brute(_rows()).values():
        total = None
        for r in rs:
            if r[3] is not None:
                total = (total or 0.0) + r[3]
            expected[r[2]] = total
    assert got == expected
    out = running(df, ["k"], ["timestamp", "id"], hour_bucket(), {"m": F.col("v")}, how="max", inclusive=False)
    got = {r.id: r.m for r in out.collect()}
    expected = {}
    for rs in _brute(_rows()).values():
        best = None
        for r in rs:
            expected[r[2]] = best
            if r[3] is not None:
                best = r[3] if best is None else max(best, r[3])
    assert got == expected
    day = F.date_trunc("day", F.col("_h"))
    df = layout(df, ["k"], hour_bucket(), "_h")
    out = running(df, ["k"], ["timestamp", "id"], "_h", {"m": F.col("v")}, how="max", inclusive=False, coarser=day)
    assert {r.id: r.m for r in out.collect()} == expected
