"""The decoding rule on single made-up messages, and encode -> decode round trips."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlake.feeds import MESSAGE_SCHEMA, VEHICLE
from fleetlake.functions import latitude, longitude
from fleetlake.operators.decode import decode, quarantine_reason
from fleetlake.operators.encode import encode

T8 = dt.datetime(2024, 1, 1, 8, 0, 0)

# Made-up message values: (value, expected decoded fields, corrupt flag).
CASES = [
    ('{"id":"a","timestamp":"2024-01-01T08:00:00.123456","location":[51.5, -0.12],"speed":12.5,"year":2024}',
     {"id": "a", "timestamp": T8.replace(microsecond=123456), "location": "[51.5,-0.12]", "speed": 12.5, "year": 2024}, False),
    ('{"id":"a","timestamp":"2024-01-01T08:00:00"}', {"id": "a", "timestamp": T8}, False),
    ('{"id":"a","timestamp":"2024-01-01T10:00:00+02:00"}', {"id": "a", "timestamp": T8}, False),
    ('{"id":"a","timestamp":1704096000}', {"id": "a", "timestamp": T8}, False),
    ('{"id":"a","timestamp":"soon","speed":1.5}', {"id": "a", "speed": 1.5}, True),
    ('{"id":"a","speed":"fast","year":2024}', {"id": "a", "year": 2024}, True),
    ('{"id":"a","speed":"12.5"}', {"id": "a"}, True),
    ('{"id":"a","speed":12}', {"id": "a", "speed": 12.0}, False),
    ('{"id":"a","speed":NaN}', {"id": "a", "speed": "NaN"}, False),
    ('{"id":"a","year":2024.5}', {"id": "a"}, True),
    ('{"id":"a","year":3000000000}', {"id": "a"}, True),
    ('{"ID":"a","speed":1.5}', {"speed": 1.5}, False),
    ('{"id":"a","extra":1}', {"id": "a"}, False),
    ('{"id":7}', {"id": "7"}, False),
    ('{"id":"a","location":[51.500000, -0.000100]}', {"id": "a", "location": "[51.5,-1.0E-4]"}, False),
    ('{"id":"a","location":{"lat": 1}}', {"id": "a", "location": '{"lat":1}'}, False),
    ('{"id":"a","speed":', {}, True),
    ("not json", {}, True),
    ('[{"id":"a"}]', {}, True),
    ("{}", {}, False),
    ("null", {}, False),
    ("", {}, False),
    (None, {}, False),
]


def _messages(spark, values, topic="vehicle_data"):
    rows = [(None, None if v is None else v.encode("utf-8"), topic, 0, i, T8, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decoding_rule(spark):
    out = decode(_messages(spark, [c[0] for c in CASES]), "vehicle", keep=("offset",), flag=True).orderBy("offset").collect()
    for (value, fields, corrupt), row in zip(CASES, out):
        for col in VEHICLE.columns:
            want = fields.get(col)
            got = row[col]
            if want == "NaN":
                assert math.isnan(got), (value, col)
            else:
                assert got == want, (value, col, got, want)
        assert row["corrupt"] is corrupt, value


def test_quarantine_reasons_on_made_up_messages(spark):
    # Made-up message values, one per fault and one without fault.
    values = [None, "", "  ", "not json", "[1,2]", '"text"', '{"id":"a","vehicleId":"v"}',
              '{"id":"a","vehicleId":"v","timestamp":"2024-01-01T08:00:00","speed":"x"}',
              '{"id":"a","vehicleId":"v","timestamp":1704096000,"firmware":"2"}']
    m = _messages(spark, values).unionByName(_messages(spark, ['{"id":"a"}'], topic="other_topic"))
    got = [r.reason for r in quarantine_reason(m).orderBy("topic", "offset").collect()]
    assert got == ["unknown_topic", "tombstone", "empty", "empty", "not_json", "not_object", "not_object",
                   "missing_key", "wrong_type", None]


def test_location_coordinates(spark):
    # Made-up location texts, including ones that are not two-number arrays.
    texts = ["[51.5,-1.0E-4]", "[1,2,3]", "[x]", "[]", "", '{"lat":1}', "[1,null]", '[1,"a"]', '["1",2]', None, "[48.7]"]
    expected = [(51.5, -0.0001), (1.0, 2.0), (None, None), (None, None), (None, None), (None, None), (1.0, None),
                (1.0, None), (None, 2.0), (None, None), (48.7, None)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, location string")
    got = [(r.a, r.b) for r in df.select("i", latitude("location").alias("a"), longitude("location").alias("b")).orderBy("i").collect()]
    assert got == expected


ids = st.one_of(st.none(), st.text(min_size=1, max_size=8))
texts = st.one_of(st.none(), st.text(max_size=12))
doubles = st.one_of(st.none(), st.floats(allow_infinity=False, width=64))
times = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2100, 1, 1)))
locations = st.one_of(
    st.none(),
    st.tuples(st.floats(-90, 90), st.floats(-180, 180)).map(lambda p: f"[{p[0]!r},{p[1]!r}]"),
)
years = st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1))
rows = st.lists(st.tuples(ids, ids, times, locations, doubles, texts, texts, texts, years, texts), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_encode_then_decode_gives_rows_back(spark, data):
    df = spark.createDataFrame(data, VEHICLE.schema)
    back = decode(encode(df, "vehicle"), "vehicle")
    # Location text comes back in the JVM's own number notation.
    normal = F.to_json(F.from_json("location", "array<double>"))
    a = df.withColumn("location", normal).exceptAll(back.withColumn("location", normal))
    b = back.withColumn("location", normal).exceptAll(df.withColumn("location", normal))
    assert a.count() == 0 and b.count() == 0
    assert back.count() == df.count()
