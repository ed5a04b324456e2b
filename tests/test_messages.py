"""Message-level jobs checked against plain-Python readings of the same topic records."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import duckdb
import pytest
from fleetlake.feeds import BY_TOPIC, TOPICS
from fleetlake.operators.decode import decode
from support import assert_same_rows, rows_of_spark

UTC = dt.timezone.utc
ISO = re.compile(r"^(\d{4})-(\d\d)-(\d\d)(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,9}))?)?)?(Z|[+-]\d\d:?\d\d)?$")


def folder(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def raw_messages(scale="sf0.01"):
    con = duckdb.connect()
    path = os.path.join(folder(scale), "feed_messages.parquet")
    rows = con.execute(f'SELECT topic, "partition", "offset", "timestamp", key, value FROM read_parquet(\'{path}\')').fetchall()
    out = []
    for topic, part, off, ts, key, value in rows:
        out.append((topic, part, off, ts.astimezone(UTC).replace(tzinfo=None), None if key is None else bytes(key), None if value is None else bytes(value)))
    return out


def parse_time(v):
    """Event time as the landing rule reads it: (value, ok)."""
    if v is None:
        return None, True
    if isinstance(v, bool):
        return None, False
    if isinstance(v, (int, float)):
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=v), True
    if isinstance(v, str):
        m = ISO.match(v)
        if not m:
            return None, False
        y, mo, d, h, mi, s, frac, zone = m.groups()
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), int((frac or "0").ljust(6, "0")[:6]))
        if zone and zone != "Z":
            sign = 1 if zone[0] == "+" else -1
            zh, zm = int(zone[1:3]), int(zone[-2:])
            t = t - sign * dt.timedelta(hours=zh, minutes=zm)
        return t, True
    return None, False


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def type_ok(v, spark_type):
    if v is None:
        return True
    if spark_type == "double":
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    if spark_type == "int":
        return isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
    return True


def decode_python(topic, value):
    """(id, vehicleId, timestamp, corrupt, reason-after-json) of one message, by the landing rule."""
    f = BY_TOPIC[topic]
    if value is None:
        return None, None, None, False, "tombstone"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None, None, None, True, "not_json"
    if text.strip() == "":
        return None, None, None, False, "empty"
    try:
        obj = json.loads(text)
    except ValueError:
        return None, None, None, True, "not_json"
    if obj is None:
        return None, None, None, False, "not_object"
    if not isinstance(obj, dict):
        return None, None, None, True, "not_object"
    corrupt = False
    for field in f.schema.fields:
        if field.name not in obj:
            continue
        v = obj[field.name]
        if field.name == "timestamp":
            corrupt |= not parse_time(v)[1]
        else:
            corrupt |= not type_ok(v, field.dataType.simpleString())
    ts, _ = parse_time(obj.get("timestamp"))
    if any(obj.get(k) is None for k in ("id", "vehicleId", "timestamp")):
        reason = "missing_key"
    elif corrupt:
        reason = "wrong_type"
    else:
        reason = None
    return as_text(obj.get("id")), as_text(obj.get("vehicleId")), ts, corrupt, reason


def test_encoded_nan_is_bare_token(spark):
    from fleetlake.feeds import VEHICLE
    from fleetlake.operators.encode import encode

    # Made-up reading with a NaN speed and an unreadable location.
    row = ("r1", "FLT-0000000001", dt.datetime(2026, 4, 2, 8, 0, 0, 5), '{"lat":1}', float("nan"), "North", "M", "X", 2020, "Petrol")
    df = spark.createDataFrame([row], VEHICLE.schema)
    value = encode(df, "vehicle").collect()[0]["value"].decode("utf-8")
    assert '"speed":NaN' in value
    assert '"location":null' in value
    assert '"timestamp":"2026-04-02T08:00:00.000005"' in value
    assert math.isnan(json.loads(value)["speed"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_hourly_counts(spark, scale):
    from fleetlake.plans import live

    counts = {}
    for t, _, _, _, _, v in raw_messages(scale):
        if t not in TOPICS:
            continue
        _, vid, et, _, _ = decode_python(t, v)
        if et is None:
            continue
        key = (t, et.replace(minute=0, second=0, microsecond=0))
        n, nulls = counts.get(key, (0, 0))
        counts[key] = (n + 1, nulls + (vid is None))
    expected = [(t, h, n, nulls) for (t, h), (n, nulls) in counts.items()]
    assert_same_rows(rows_of_spark(live.stream_hourly_feed_counts(spark, folder(scale))), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_incident_alerts(spark, scale):
    from fleetlake.plans import live

    expected = []
    for t, p, o, _, _, v in raw_messages(scale):
        if t != "emergency_data" or v is None:
            continue
        i, vid, et, _, _ = decode_python(t, v)
        try:
            obj = json.loads(v.decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            continue
        if not isinstance(obj, dict) or obj.get("status") != "Active" or obj.get("type") not in ("Accident", "Fire", "Medical"):
            continue
        loc = obj.get("location")
        num = lambda x: float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None
        lat = num(loc[0]) if isinstance(loc, list) and len(loc) > 0 else None
        lon = num(loc[1]) if isinstance(loc, list) and len(loc) > 1 else None
        inc = obj.get("incidentId")
        expected.append((p, o, i, vid, et, inc if inc is None or isinstance(inc, str) else json.dumps(inc), obj["type"], lat, lon))
    assert_same_rows(rows_of_spark(live.stream_incident_alerts(spark, folder(scale))), expected)


# Made-up records, each with one thing that a lenient reader lets pass.
STRICT = [
    ('{"id":"a","speed":1.5} trailing', (None, None, None, True)),
    ('{"id":"a"}{"id":"b"}', (None, None, None, True)),
    ("{'id':'a'}", (None, None, None, True)),
    ('{"id":"a","timestamp":"T08:00"}', ("a", None, None, True)),
    ('{"id":"a","timestamp":1775116800.5}', ("a", dt.datetime(2026, 4, 2, 8, 0, 0, 500000), None, False)),
    ('{"id":"a","timestamp":"1775116800.5"}', ("a", None, None, True)),
    ('{"id":"a","speed":"NaN"}', ("a", None, None, True)),
    ('{"id":"NaN","speed":2}', ("NaN", None, 2.0, False)),
    ("\n null \n", (None, None, None, False)),
]


@pytest.mark.parametrize("text, expected", STRICT)
def test_decoding_is_strict(spark, text, expected):
    from fleetlake.operators.decode import decode

    df = spark.createDataFrame([(text.encode(),)], "value binary")
    r = decode(df, "vehicle", flag=True).select("id", "timestamp", "speed", "corrupt")
    assert rows_of_spark(r) == [expected]


@pytest.mark.parametrize(
    "location, written",
    [("[49.837018,null]", "null"), ("[48,9]", "[48,9]"), ("[48.0,1.0E-4]", "[48.0,1.0E-4]"), ('["NaN",1]', "null"), ("[1,2] x", "null"), ("[]", "[]")],
)
def test_locations_keep_their_notation(spark, location, written):
    from fleetlake.feeds import VEHICLE
    from fleetlake.functions import latitude
    from fleetlake.operators.encode import encode

    df = spark.createDataFrame([("r", "v", None, location, None, None, None, None, None, None)], VEHICLE.schema)
    assert f'"location":{written},' in encode(df, "vehicle").first()["value"].decode()
    first = df.select(latitude("location")).first()[0]
    assert first == {"[49.837018,null]": 49.837018, "[48,9]": 48.0, "[48.0,1.0E-4]": 48.0}.get(location)


def test_vehicle_ids_end_where_the_text_ends(spark):
    from fleetlake.functions import valid_vehicle_id

    df = spark.createDataFrame([("FLT-0000000001",), ("FLT-0000000001\n",)], "vehicleId string")
    assert [r[0] for r in df.select(valid_vehicle_id()).collect()] == [True, False]


def _repaired(topic, value):
    """A record with its slips undone, by the rule as it reads."""
    try:
        obj = json.loads(value.decode("utf-8"))
    except (AttributeError, ValueError):
        return value
    if not isinstance(obj, dict):
        return value
    fields = {f.name: f.dataType.simpleString() for f in BY_TOPIC[topic].schema.fields}
    for name in fields:
        alike = [k for k in obj if k.lower() == name.lower()]
        if len(alike) == 1:
            obj[name] = obj.pop(alike[0])
    for name, kind in fields.items():
        if kind in ("double", "int") and isinstance(obj.get(name), str) and re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", obj[name]):
            obj[name] = json.loads(obj[name])
    return json.dumps(obj).encode()
