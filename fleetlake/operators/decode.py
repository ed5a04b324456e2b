"""Decoding topic records into typed feed rows, and checking them.

Decoding follows Spark's permissive JSON reader, which gives exactly the
landing rule the ingestion needs:

* the value is UTF-8 JSON read against the feed's fixed schema, keys
  case-sensitive, unknown keys ignored;
* a missing key or a wrongly typed value (quoted number, fractional or
  out-of-range integer, unparseable time) gives NULL in that column only;
* integers are valid doubles and a bare ``NaN`` stays NaN, but the text
  ``"NaN"`` is text;
* a NULL, empty or non-object value, and one with anything besides one JSON
  value, gives an all-NULL row, never a lost one;
* zoneless ISO time is read in the session zone (UTC), an offset is
  converted, a JSON number is epoch seconds, with a fraction if it has one;
* string columns take any JSON value as compact JSON text, so ``location``
  keeps its array with doubles in JVM notation.

Every function is a column projection, so it runs the same on batch and
streaming DataFrames and never shuffles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..feeds import ANY_FEED, TOPICS, Feed, feed
from ..functions.text import one_json_value, utf8_text

CORRUPT = "_corrupt_record"
ENVELOPE = ("topic", "partition", "offset")


def payload_text(messages: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text, identified by topic, partition and offset."""
    return messages.select(
        "topic",
        "partition",
        "offset",
        utf8_text("key").alias("key_text"),
        utf8_text("value").alias("value_text"),
    )


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])


# What Spark's reader takes more freely than the landing rule: a time of day alone (it adds
# today's date) and numbers written as text. Epoch seconds with a fraction it does not take.
_TIME_OF_DAY = r'''("timestamp"\s*:\s*)"\s*[Tt]?\d{1,2}:[^"]*"'''
# Text without inner braces is one JSON object or no valid JSON, which the reader finds out itself.
_FLAT_OBJECT = r"^\s*+\{[^{}]*+\}\s*+$"
_EPOCH_FRACTION = r'''("timestamp"\s*:\s*-?\d+)(\.\d+)(?=\s*[,}])'''


def _strict(text: Column, f: Feed) -> Column:
    """The record's text with values the reader would misread made plainly wrong; NULL unless one JSON value."""
    doubles = "|".join(x.name for x in f.schema.fields if isinstance(x.dataType, T.DoubleType))
    named = rf'''("(?:{doubles or "(?!)"})"\s*:\s*)"[+-]?(?:NaN|INF|Infinity)"'''
    plain = F.regexp_replace(F.regexp_replace(text, _TIME_OF_DAY, '$1"no date"'), named, '$1"text"')
    plain = F.regexp_replace(plain, _EPOCH_FRACTION, "$1")
    rare = text.rlike(f"{_TIME_OF_DAY}|{_EPOCH_FRACTION}|{named}")
    return F.when(text.rlike(_FLAT_OBJECT) | one_json_value(text), F.when(rare, plain).otherwise(text))


def _with_fraction(time: Column, text: Column) -> Column:
    """Epoch seconds with the fraction that the reader was not given."""
    digits = F.rpad(F.substring(F.regexp_extract(text, _EPOCH_FRACTION, 2), 2, 6), 6, "0").cast("long")
    sign = F.when(F.regexp_extract(text, _EPOCH_FRACTION, 1).rlike("-[0-9]+$"), -1).otherwise(1)
    return F.when(text.rlike(_EPOCH_FRACTION), F.timestamp_micros(F.unix_micros(time) + sign * digits)).otherwise(time)


def _parsed(strict: Column, f: Feed, flag: bool = False) -> Column:
    """Text from ``_strict`` parsed against the feed schema as one struct column.

    With ``flag`` the struct also holds ``_corrupt_record``, the raw text of a
    record the reader had to repair or could not read.
    """
    schema = _with_corrupt(f.schema) if flag else f.schema
    return F.from_json(strict, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"})


def _repaired(text: Column, f: Feed) -> Column:
    """True if the reader had to repair a record of the feed or could not read it."""
    return _parsed(_strict(text, f), f, True).getField(CORRUPT).isNotNull()


def decode(messages: DataFrame, key: str | Feed, keep: tuple[str, ...] | list[str] = (), flag: bool = False) -> DataFrame:
    """One row per message: the kept envelope columns, then the feed's columns in schema order.

    With ``flag``, a boolean ``corrupt`` column follows: true for invalid JSON,
    JSON that is not one object, or a schema key holding a wrongly typed value
    or unparseable time; false for NULL, empty, ``{}`` and ``null`` values and
    for missing, unknown or wrong-case keys.
    """
    f = feed(key)
    parsed = _with_struct(messages.select(*keep, F.col("value").cast("string").alias("_text")), f, flag)
    fields = _fields(f)
    if flag:
        fields["corrupt"] = _faulty(F.lit(True))
    return parsed.select(*keep, *[c.alias(name) for name, c in fields.items()])


def _with_struct(texts: DataFrame, f: Feed, flag: bool) -> DataFrame:
    """The rows with their ``_text`` made strict as ``_s``, and that parsed as ``_d``."""
    return texts.withColumn("_s", _strict(F.col("_text"), f)).withColumn("_d", _parsed(F.col("_s"), f, flag))


def _fields(f: Feed) -> dict[str, Column]:
    fields = {c: F.col(f"_d.{c}") for c in f.columns}
    return fields | {"timestamp": _with_fraction(fields["timestamp"], F.col("_text"))}


def _faulty(own_fault: Column) -> Column:
    """True for a text that says something but is not one JSON value, or in which the reader found
    a fault that is the feed's own."""
    fault = F.col("_s").isNull() | (F.col(f"_d.{CORRUPT}").isNotNull() & own_fault)
    return F.coalesce(fault & ~F.col("_text").rlike(r"^\s*(?:null)?\s*$"), F.lit(False))


def decode_topics(messages: DataFrame, keep: tuple[str, ...] | list[str] = (), flag: bool = False, topics: dict[str, str] | None = None) -> DataFrame:
    """Messages of several topics decoded in one pass: the kept columns, then every field of the feeds.

    A message has values in its own feed's columns only, the same as :func:`decode` gives. ``topics`` maps
    the feeds' default topics to the names in use. Messages of other topics have no values. ``flag``
    adds ``corrupt``: all records are read against one schema, and only one in which that finds a fault is read
    again against its feed's own, since the fault may lie in a field that the feed does not have.
    """
    names = {t: t for t in TOPICS} | (topics or {})
    texts = messages.select(*keep, F.col("topic").alias("_topic"), F.col("value").cast("string").alias("_text"))
    parsed = _with_struct(texts, ANY_FEED, flag)
    fields = {}
    for name, value in _fields(ANY_FEED).items():
        owners = [names[t] for t in TOPICS if name in feed(t).columns]
        fields[name] = F.when(F.col("_topic").isin(owners), value)
    if flag:
        own = F.lit(False)
        for t in TOPICS:
            own = F.when(F.col("_topic") == names[t], _repaired(F.col("_text"), feed(t))).otherwise(own)
        fields["corrupt"] = _faulty(own)
    return parsed.select(*keep, *[c.alias(name) for name, c in fields.items()])


def event_time(value: Column) -> Column:
    """Only the event ``timestamp`` of a record, decoded by the same rule as whole rows."""
    text = value.cast("string")
    read = F.from_json(_strict(text, feed("gps")), "timestamp timestamp", {"allowSingleQuotes": "false"})
    return _with_fraction(read.getField("timestamp"), text)


def decoded_vehicle_id(value: Column) -> Column:
    text = value.cast("string")
    return F.from_json(F.when(one_json_value(text), text), "vehicleId string").getField("vehicleId")


def _object_map(raw: Column) -> Column:
    """Top-level keys of a JSON object mapped to their JSON text; NULL unless one object."""
    return F.from_json(raw, "map<string,string>")


QUARANTINE_REASONS = ("unknown_topic", "tombstone", "empty", "not_json", "not_object", "missing_key", "wrong_type")


def first_fault(topics: tuple[str, ...] = TOPICS) -> Column:
    """The first fault of a message (columns ``topic`` and ``value``), NULL when it yields a usable record.

    Faults in order: unknown_topic, tombstone, empty (only white space),
    not_json (invalid UTF-8 or not JSON), not_object, missing_key (id,
    vehicleId or timestamp absent or null), wrong_type (a schema key with a
    value of the wrong JSON type). Unknown extra keys are not faults.
    """
    raw = F.col("value").cast("string")
    obj = _object_map(raw)
    is_json = one_json_value(raw)
    missing = F.lit(False)
    for k in ("id", "vehicleId", "timestamp"):
        missing = missing | F.try_element_at(obj, F.lit(k)).isNull()
    corrupt = F.lit(False)
    for t in topics:
        corrupt = F.when(F.col("topic") == t, _repaired(raw, feed(t))).otherwise(corrupt)
    return (
        F.when(~F.col("topic").isin(list(topics)) | F.col("topic").isNull(), "unknown_topic")
        .when(F.col("value").isNull(), "tombstone")
        .when(raw.rlike(r"^\s*$"), "empty")
        .when(~F.is_valid_utf8(raw) | ~is_json, "not_json")
        .when(obj.isNull(), "not_object")
        .when(missing, "missing_key")
        .when(corrupt, "wrong_type")
    )


# A number as JSON writes it, in quotation marks.
_QUOTED_NUMBER = r'"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"(?=\s*[,}])'


def _by_topic(value: Callable[[Feed], Column]) -> Column:
    chosen = F.lit(None)
    for t in TOPICS:
        chosen = F.when(F.col("topic") == t, value(feed(t))).otherwise(chosen)
    return chosen


def repaired_text(text: Column) -> Column:
    """The text of a record (column ``topic`` names its feed) with two slips of its producer undone.

    A key that differs only in case from an absent field of the feed is taken for that field, unless
    several keys do. Text that is a JSON number, in a field for numbers, is taken for the number.
    Both also hold inside a nested object that uses such a name. Any other text stays as it is.
    """
    fields = _by_topic(lambda f: F.create_map(*(F.lit(x) for c in f.columns for x in (c.lower(), c))))

    def named(keys: Column) -> Column:
        alone = lambda k: F.size(F.filter(keys, lambda other: F.lower(other) == F.lower(k))) == 1
        slips = F.filter(keys, lambda k: (F.try_element_at(fields, F.lower(k)) != k) & alone(k))
        key = lambda k: F.concat(F.lit(r'(?<!\\)"'), k, F.lit(r'"(?=\s*:)'))
        right = lambda k: F.concat(F.lit('"'), F.try_element_at(fields, F.lower(k)), F.lit('"'))
        return F.aggregate(slips, text, lambda t, k: F.regexp_replace(t, key(k), right(k)))

    def numbers(f: Feed) -> Column:
        names = "|".join(x.name for x in f.schema.fields if isinstance(x.dataType, (T.DoubleType, T.IntegerType)))
        return F.lit(rf'((?<!\\)"(?:{names or "(?!)"})"\s*:\s*){_QUOTED_NUMBER}')

    # As an array's only element, the keys are read once.
    renamed = F.transform(F.array(F.map_keys(_object_map(text))), named)[0]
    return F.coalesce(F.regexp_replace(renamed, _by_topic(numbers), F.lit("$1$2")), text)


def quarantine_reason(messages: DataFrame, topics: tuple[str, ...] = TOPICS) -> DataFrame:
    """The messages with ``reason``, their first fault."""
    return messages.withColumn("reason", first_fault(topics))


def unknown_fields(messages: DataFrame, topics: tuple[str, ...] = TOPICS) -> DataFrame:
    """One row per message and top-level JSON key its topic's schema does not declare.

    Keys compare case-sensitively (``VehicleId`` is unknown) and appear as written.
    Columns: the message's columns plus ``field``.
    """
    keys = F.map_keys(_object_map(F.col("value").cast("string")))
    declared = F.lit(None).cast("array<string>")
    for t in topics:
        declared = F.when(F.col("topic") == t, F.array(*[F.lit(c) for c in feed(t).columns])).otherwise(declared)
    unknown = F.array_except(keys, declared)
    return messages.where(F.col("topic").isin(list(topics))).select("*", F.explode(unknown).alias("field"))
