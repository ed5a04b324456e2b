"""The five telemetry feeds: topic, landed table and fixed record schema.

Every tick of a vehicle produces one record on each feed. All records start
with ``id`` (UUID text, also the message key), ``vehicleId`` and the event
``timestamp``; every field is nullable and the schema is applied on read,
never inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

#: The columns that every record starts with.
COMMON_FIELDS = [
    T.StructField("id", T.StringType(), True),
    T.StructField("vehicleId", T.StringType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(COMMON_FIELDS + [T.StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class Feed:
    """One feed: its default topic name, landed table name and record schema."""

    name: str
    topic: str
    table: str
    schema: T.StructType

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def has_location(self) -> bool:
        return "location" in self.columns


# Field names, order and types of the five feeds, as producers send them.
VEHICLE = Feed(
    "vehicle",
    "vehicle_data",
    "vehicle_readings",
    _schema(
        ("location", T.StringType()),
        ("speed", T.DoubleType()),
        ("direction", T.StringType()),
        ("make", T.StringType()),
        ("model", T.StringType()),
        ("year", T.IntegerType()),
        ("fuel_type", T.StringType()),
    ),
)
GPS = Feed(
    "gps",
    "gps_data",
    "gps_readings",
    _schema(
        ("speed", T.DoubleType()),
        ("direction", T.StringType()),
        ("vehicleType", T.StringType()),
    ),
)
TRAFFIC = Feed(
    "traffic",
    "traffic_data",
    "camera_captures",
    _schema(
        ("cameraId", T.StringType()),
        ("location", T.StringType()),
        ("snapshot", T.StringType()),
    ),
)
WEATHER = Feed(
    "weather",
    "weather_data",
    "weather_readings",
    _schema(
        ("location", T.StringType()),
        ("temperature", T.DoubleType()),
        ("weatherCondition", T.StringType()),
        ("precipitation", T.DoubleType()),
        ("windSpeed", T.DoubleType()),
        ("humidity", T.IntegerType()),
        ("airQualityIndex", T.DoubleType()),
    ),
)
EMERGENCY = Feed(
    "emergency",
    "emergency_data",
    "incident_reports",
    _schema(
        ("location", T.StringType()),
        ("incidentId", T.StringType()),
        ("type", T.StringType()),
        ("status", T.StringType()),
        ("description", T.StringType()),
    ),
)

FEEDS: tuple[Feed, ...] = (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY)
BY_TOPIC: dict[str, Feed] = {f.topic: f for f in FEEDS}
BY_NAME: dict[str, Feed] = {f.name: f for f in FEEDS}
BY_TABLE: dict[str, Feed] = {f.table: f for f in FEEDS}
TOPICS: tuple[str, ...] = tuple(f.topic for f in FEEDS)


def feed(key: str | Feed) -> Feed:
    """Look a feed up by name (``vehicle``), topic (``vehicle_data``) or table."""
    if isinstance(key, Feed):
        return key
    for table in (BY_NAME, BY_TOPIC, BY_TABLE):
        if key in table:
            return table[key]
    raise KeyError(f"unknown feed {key!r}")


def _all_fields() -> T.StructType:
    fields: dict[str, T.StructField] = {}
    for f in FEEDS:
        for field in f.schema.fields:
            if field.name in fields and fields[field.name].dataType != field.dataType:
                raise TypeError(f"feeds disagree on the type of {field.name}")
            fields.setdefault(field.name, field)
    return T.StructType(list(fields.values()))


# Every field of the five feeds, in first-seen order; each name has one type across feeds.
ALL_FIELDS: T.StructType = _all_fields()

# Reads records of any feed; a feed's own columns are those that its schema names.
ANY_FEED = Feed("any", "", "", ALL_FIELDS)

# Broker envelope of one topic record, as a Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Planned journeys, one per vehicle.
ROUTE_SCHEMA = T.StructType(
    [
        T.StructField("vehicleId", T.StringType(), True),
        T.StructField("origin_lat", T.DoubleType(), True),
        T.StructField("origin_lon", T.DoubleType(), True),
        T.StructField("dest_lat", T.DoubleType(), True),
        T.StructField("dest_lon", T.DoubleType(), True),
        T.StructField("departure_ts", T.TimestampType(), True),
    ]
)
