"""Simplified tracks against the rule as it reads, applied to one made-up track at a time."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from fleetlake.operators.simplify import simplify
from fleetlake.plans import tracks
from fleetlake.plans.base import feed_table
from support import assert_same_rows, data_dir, rows_of_spark


def _off(p, a, b):
    dx, dy = b[1] - a[1], b[2] - a[2]
    square = dx * dx + dy * dy
    along = min(1, max(0, ((p[1] - a[1]) * dx + (p[2] - a[2]) * dy) / square)) if square else 0
    return math.sqrt((p[1] - a[1] - along * dx) ** 2 + (p[2] - a[2] - along * dy) ** 2)


def _kept(track, tolerance):
    """Between two kept ends, the farthest position and what is kept on its both sides."""
    inside = [(_off(p, track[0], track[-1]), -i) for i, p in enumerate(track[1:-1], 1)]
    if not inside or max(inside)[0] <= tolerance:
        return [track[0], track[-1]]
    i = -max(inside)[1]
    return _kept(track[: i + 1], tolerance) + _kept(track[i:], tolerance)[1:]


def _plain(name, track, tolerance):
    track = sorted(track)
    kept = _kept(track, tolerance) if len(track) > 1 else track
    at = [track.index(p) for p in kept]
    return [(name, *p, i - before - 1) for p, i, before in zip(kept, at, [-1, *at])]


@pytest.mark.parametrize("most", [1000, 40, 3])
def test_long_and_short_tracks(spark, most):
    """A walk, a straight line, a loop that ends where it began, a standstill and a single position; cut or not."""
    draw = random.Random(5)
    walk, x, y = [], 0.0, 0.0
    for t in range(200):
        x, y = x + draw.uniform(-1, 1.5), y + draw.uniform(-1, 1)
        walk.append((t, x, y))
    made = {
        "walk": walk,
        "line": [(t, float(t), 2.0 * t) for t in range(60)],
        "loop": [(t, math.sin(t / 50 * math.tau) * 9 if t < 50 else 0.0, math.cos(t / 50 * math.tau) * 9 if t < 50 else 9.0) for t in range(51)],
        "still": [(t, 1.0, 1.0) for t in range(50)],
        "once": [(7, 1.0, 2.0)],
        "twice": [(7, 1.0, 2.0), (9, 1.0, 2.0)],
    }
    rows = [(name, *p) for name, track in made.items() for p in track]
    draw.shuffle(rows)
    points = spark.createDataFrame(rows, "name string, t long, x double, y double")
    found = simplify(points, ["name"], "t", "x", "y", 1.0, most)
    assert_same_rows(rows_of_spark(found), [r for name, track in made.items() for r in _plain(name, track, 1.0)])
    assert simplify(points.limit(0), ["name"], "t", "x", "y", 1.0, most).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_tracks_of_the_fleet(spark, scale):
    days = {}
    for r in tracks.single_positions(feed_table(spark, data_dir(scale), "vehicle")).collect():
        days.setdefault((r.vehicleId, r.timestamp.date()), []).append((r.timestamp, r.latitude, r.longitude))
    found = tracks.simplify_tracks(spark, data_dir(scale))
    assert found.columns == ["vehicleId", "timestamp", "latitude", "longitude", "skipped"]
    assert_same_rows(rows_of_spark(found), [r for (v, _), track in days.items() for r in _plain(v, track, 0.0005)])
    assert isinstance(found.first().timestamp, dt.datetime)
