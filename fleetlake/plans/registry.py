"""The vehicle registry as a stored table that takes in newly landed readings.

The table keeps how often each vehicle reported each value of an attribute, so that a
later merge can change the most frequent one without the old readings, and beside
these counts the registry itself, one row for each vehicle. A merge switches both in
one step and remembers the batch, so a repeated merge changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.decode import decode
from ..session import new_run_dir
from ..sources.tables import load_messages
from .base import feed_table

COUNTS, REGISTRY = "counts", "registry"
_SEEN = [T.StructField(c, T.TimestampType()) for c in ("first_seen", "last_seen")]
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("vehicleId", T.StringType()),
        T.StructField("attr", T.StringType()),
        T.StructField("value", T.StructType([T.StructField("n", T.IntegerType()), T.StructField("s", T.StringType())])),
        T.StructField("cnt", T.LongType()),
        *_SEEN,
    ]
)
REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("vehicleId", T.StringType()),
        T.StructField("make", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("fuel_type", T.StringType()),
        T.StructField("vehicleType", T.StringType()),
        *_SEEN,
        T.StructField("readings", T.LongType()),
    ]
)
