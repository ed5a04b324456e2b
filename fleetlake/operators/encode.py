"""Encoding feed rows as keyed JSON messages, and routing them to topics.

The encoding is the inverse of :func:`fleetlake.operators.decode.decode`:
decoding an encoded value gives the row back. Every schema field is written
in schema order, NULLs as ``null``, the timestamp as ISO-8601 UTC text with
six fraction digits and no zone, NaN as the bare token ``NaN``, and
``location`` as the JSON array its text holds (``null`` when the text is not
an array of numbers).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..feeds import FEEDS, Feed, feed

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
NUMBER_ARRAY = rf"^\s*\[\s*(?:{_NUMBER}(?:\s*,\s*{_NUMBER})*)?\s*\]\s*$"


def json_value(f: Feed, fields: dict[str, Column] | None = None, location_is_array: bool = False) -> Column:
    """One UTF-8 JSON object with the feed's fields, as binary.

    ``fields`` maps a schema field to the column that holds it (default: the
    column of the same name). With ``location_is_array`` the location column is
    already an array of doubles; otherwise it is JSON text, which goes into the
    object as it stands, so its numbers keep their notation.
    """
    fields = fields or {}
    parts = []
    doubles = []
    location_text = None
    for field in f.schema.fields:
        c = fields.get(field.name, F.col(field.name))
        if field.name == "location":
            if not location_is_array:
                location_text = F.when(c.rlike(NUMBER_ARRAY), F.trim(c))
                c = F.lit(None).cast("string")
        elif isinstance(field.dataType, T.DoubleType):
            doubles.append((field.name, c))
            c = F.when(~F.isnan(c), c)
        parts.append(c.alias(field.name))
    text = F.to_json(F.struct(*parts), JSON_OPTIONS)
    # to_json quotes NaN; write it as the bare token the readers accept.
    for name, c in doubles:
        text = F.when(F.isnan(c), F.replace(text, F.lit(f'"{name}":null'), F.lit(f'"{name}":NaN'))).otherwise(text)
    if location_text is not None:
        put = F.replace(text, F.lit('"location":null'), F.concat(F.lit('"location":'), location_text))
        text = F.coalesce(put, text)
    return text.cast("binary")


def encode(df: DataFrame, key: str | Feed, topic: str | None = None) -> DataFrame:
    """Feed rows as ``topic, key, value`` messages; the key is the record id as UTF-8 bytes."""
    f = feed(key)
    return df.select(
        F.lit(topic or f.topic).alias("topic"),
        F.col("id").cast("binary").alias("key"),
        json_value(f).alias("value"),
    )


def encode_all(tables: dict[str, DataFrame], topics: dict[str, str] | None = None) -> DataFrame:
    """All landed tables as one message stream: each table to its feed's topic."""
    topics = topics or {}
    out = None
    for f in FEEDS:
        if f.table not in tables:
            continue
        part = encode(tables[f.table], f, topics.get(f.topic, f.topic))
        out = part if out is None else out.unionByName(part)
    return out
