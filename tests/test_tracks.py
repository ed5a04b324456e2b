"""Tracks on a minute clock and drives between cameras: edge cases with made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlake.plans import tracks

T0 = dt.datetime(2026, 4, 1, 7, 50)


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_minutes_between_positions(spark):
    """Over an hour's edge, with fractions of seconds, a silence of just ten minutes and one of a moment more."""
    rows = [
        ("v", _at(30.5), "b", "[1,10]"), ("v", _at(30.5), "a", "[2,20]"), ("v", _at(30.5), None, "[0,0]"),
        ("v", _at(630.5), "c", "[8,80]"), ("v", _at(640), "d", "[x]"), ("v", _at(660), "e", "[9,90]"), ("v", _at(660), "e", "[9,90]"),
        ("v", _at(1260.000001), "f", "[0,0]"), ("w", _at(20), "g", "[1,1]"), ("x", _at(60), "h", "[3,4]"), (None, _at(60), "i", "[3,4]"),
    ]
    found = tracks.resample(spark.createDataFrame(rows, "vehicleId string, timestamp timestamp, id string, location string")).collect()
    got = {(r.vehicleId, r.minute): (r.latitude, r.longitude) for r in found}
    want = {("x", _at(60)): (3, 4), ("v", _at(660)): (9, 90)}
    want |= {("v", _at(60 * k)): (2 + 6 * (60 * k - 30.5) / 600, 20 + 60 * (60 * k - 30.5) / 600) for k in range(1, 11)}
    assert len(found) == len(got) and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_drives_between_cameras(spark):
    """A run over an hour's edge is one passage; a silence ends it and leaves no drive."""
    seen = [(0, "A"), (300, "A"), (590, "A"), (650, "A"), (700, "B"), (700, "C"), (1300, "C"), (1900.5, "A"), (1960, "B"), (1960, "B")]
    rows = [("v", _at(s), c) for s, c in seen] + [("v", _at(9000), None), (None, T0, "A")]
    found = tracks.camera_drives(spark.createDataFrame(rows, "vehicleId string, timestamp timestamp, cameraId string")).collect()
    got = sorted((r.started, r.from_camera, r.to_camera, r.seconds) for r in found)
    assert got == [(_at(0), "A", "B", 700.0), (_at(700), "B", "C", 0.0), (_at(1900.5), "A", "B", 59.5)]
