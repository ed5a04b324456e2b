"""Stateful stream operators: upserted live tables, alerts, de-duplication, joins, trip cut-off.

Live tables (latest state per key) keep their truth in Spark's checkpointed
state store: a streaming aggregation in ``update`` mode emits, each
micro-batch, only the keys whose aggregate changed. :class:`ChangeTable`
writes those rows to a folder per batch id, overwriting it when a batch is
replayed after a failure, so every batch lands exactly once. Readers take
the row of the highest batch per key. Because the aggregates are order-free
(max of a total order, min, counts), the result does not depend on arrival
order or on where batches begin and end, and an older report never
overwrites a newer one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..feeds import VEHICLE
from ..functions.geo import latitude, longitude
from ..operators.decode import decode, decoded_vehicle_id, event_time
from ..operators.trips import ROUTE_COLUMNS, arrival_flag
from . import cutoff
from .ingest import refuse_new_checkpoint

WATERMARK_DELAY = "2 minutes"


@dataclass(frozen=True)
class ChangeTable:
    """A table kept current from a stream of per-key updates.

    Updates of micro-batch ``n`` are stored under ``<path>/updates/batch=<n>``.
    :meth:`compact` writes the current table as a snapshot under
    ``<path>/snapshots/upto=<n>``; readers then take the newest snapshot and
    only the updates of later batches (pruned by the ``batch`` partition), so
    reading cost stays bounded however long the stream runs. The current table
    is, per key, the row of the highest batch.
    """

    path: str
    keys: tuple[str, ...]

    @property
    def updates(self) -> str:
        return f"{self.path}/updates"

    @property
    def snapshots(self) -> str:
        return f"{self.path}/snapshots"

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Land one micro-batch's updates once.

        A batch that was written but not committed before a stop comes again. It
        runs again, since Spark needs its state, and replaces its own first attempt.
        """
        updates.write.mode("overwrite").parquet(f"{self.updates}/batch={batch_id}")

    def start(self, updates: DataFrame, checkpoint: str, bounded: bool = True, name: str | None = None) -> StreamingQuery:
        refuse_new_checkpoint(updates.sparkSession, self.updates, checkpoint)
        writer = (
            updates.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: self.write_batch(df, batch_id))
        )
        if name:
            writer = writer.queryName(name)
        if bounded:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def _committed(self, spark: SparkSession, folder: str, prefix: str) -> list[int]:
        return sorted(
            int(name[len(prefix):])
            for name in _list(spark, folder)
            if name.startswith(prefix) and _exists(spark, f"{folder}/{name}/_SUCCESS")
        )

    def _changes(self, spark: SparkSession, schema: T.StructType, upto: int | None = None) -> DataFrame | None:
        """The newest snapshot (at or before ``upto``) and the updates of later batches."""
        full = T.StructType(schema.fields + [T.StructField("batch", T.LongType(), True)])
        snaps = [n for n in self._committed(spark, self.snapshots, "upto=") if upto is None or n <= upto]
        parts = []
        if snaps:
            base = spark.read.schema(schema).parquet(f"{self.snapshots}/upto={snaps[-1]}")
            parts.append(base.withColumn("batch", F.lit(snaps[-1]).cast("long")))
        # A batch still being written has no success marker yet and is left out.
        ready = [n for n in self._committed(spark, self.updates, "batch=") if n > (snaps[-1] if snaps else -1)]
        ready = [f"{self.updates}/batch={n}" for n in ready if upto is None or n <= upto]
        if ready:
            parts.append(spark.read.schema(full).option("basePath", self.updates).parquet(*ready))
        if not parts:
            return None
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def _collapse(self, changes: DataFrame, schema: T.StructType) -> DataFrame:
        values = [c for c in schema.fieldNames() if c not in self.keys]
        latest = changes.groupBy(*self.keys).agg(
            F.max(F.struct(F.col("batch"), *[F.col(c) for c in values])).alias("_latest")
        )
        return latest.select(*self.keys, *[F.col(f"_latest.{c}").alias(c) for c in values]).select(*schema.fieldNames())

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The current table: per key, the columns of the newest batch holding it."""
        changes = self._changes(spark, schema)
        if changes is None:
            return spark.createDataFrame([], schema)
        return self._collapse(changes, schema)

    def compact(self, spark: SparkSession, schema: T.StructType) -> int | None:
        """Snapshot the current table up to the last committed batch; returns that batch id."""
        batches = self._committed(spark, self.updates, "batch=")
        if not batches:
            return None
        upto = batches[-1]
        target = f"{self.snapshots}/upto={upto}"
        if not _exists(spark, f"{target}/_SUCCESS"):
            self._collapse(self._changes(spark, schema, upto), schema).write.mode("overwrite").parquet(target)
        return upto


def _list(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def run(query: StreamingQuery) -> None:
    """Wait for a bounded query and raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def _keyed_state_store(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, which lists and timers need; others are not affected."""
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_STATE_STORE)
        else:
            spark.conf.set(_STATE_STORE, before)


def append_to(df: DataFrame, path: str, checkpoint: str, bounded: bool = True, name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once file commits."""
    refuse_new_checkpoint(df.sparkSession, f"{path}/_spark_metadata", checkpoint)
    writer = df.writeStream.format("parquet").outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if bounded:
        writer = writer.trigger(availableNow=True)
    with _keyed_state_store(df.sparkSession):
        return writer.start()


# Latest vehicle position ---------------------------------------------------------------


def latest_position_updates(readings: DataFrame) -> DataFrame:
    """Per vehicle, the reading with the greatest timestamp (ties: greatest id, location, speed)."""
    r = readings.where(F.col("vehicleId").isNotNull() & F.col("timestamp").isNotNull())
    best = F.max(F.struct("timestamp", "id", "location", "speed")).alias("_best")
    return r.groupBy("vehicleId").agg(best).select(
        "vehicleId", F.col("_best.timestamp").alias("timestamp"), F.col("_best.id").alias("id"),
        F.col("_best.location").alias("location"), F.col("_best.speed").alias("speed"),
    )


LATEST_POSITION_SCHEMA = T.StructType(
    [
        T.StructField("vehicleId", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("speed", T.DoubleType()),
    ]
)


def latest_positions(table: ChangeTable, spark: SparkSession) -> DataFrame:
    t = table.read(spark, LATEST_POSITION_SCHEMA)
    return t.select("vehicleId", "timestamp", "id", latitude("location").alias("latitude"), longitude("location").alias("longitude"), "speed")


# Incident state --------------------------------------------------------------------------


def _status_rank():
    return F.when(F.col("status") == "Resolved", 2).when(F.col("status") == "Active", 1).otherwise(0)


def incident_state_updates(reports: DataFrame) -> DataFrame:
    """Per incident: latest report (ties: Resolved, Active, greatest id), first and last times, reports.

    Exact repeats count once however late they land, so distinct reports are
    remembered in the state store for the life of the query.
    """
    r = reports.dropDuplicates().where(F.col("incidentId").isNotNull())
    latest = F.struct(
        F.col("timestamp").alias("t"), _status_rank().alias("s"), F.col("id").alias("i"),
        F.col("vehicleId").alias("vehicleId"), F.col("type").alias("type"), F.col("status").alias("status"),
    )
    return r.groupBy("incidentId").agg(
        F.max(latest).alias("latest"),
        F.min("timestamp").alias("first_reported"),
        F.max("timestamp").alias("last_reported"),
        F.count(F.lit(1)).alias("reports"),
    ).select(
        "incidentId", F.col("latest.vehicleId").alias("vehicleId"), F.col("latest.type").alias("type"),
        F.col("latest.status").alias("status"), "first_reported", "last_reported", "reports",
    )


INCIDENT_STATE_SCHEMA = T.StructType(
    [
        T.StructField("incidentId", T.StringType()),
        T.StructField("vehicleId", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("first_reported", T.TimestampType()),
        T.StructField("last_reported", T.TimestampType()),
        T.StructField("reports", T.LongType()),
    ]
)


# Hourly counts per topic ---------------------------------------------------------------


def hourly_feed_count_updates(messages: DataFrame) -> DataFrame:
    """Running counts of decoded records per topic and event hour; undecodable times are not counted."""
    m = messages.select("topic", event_time(F.col("value")).alias("event_time"), decoded_vehicle_id(F.col("value")).alias("vid"))
    m = m.where(F.col("event_time").isNotNull())
    return m.groupBy("topic", F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("vid").isNull(), 1)).alias("null_vehicle")
    )


HOURLY_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("messages", T.LongType()),
        T.StructField("null_vehicle", T.LongType()),
    ]
)


# Alerts ----------------------------------------------------------------------------------

ALERT_TYPES = ("Accident", "Fire", "Medical")


def incident_alerts(messages: DataFrame) -> DataFrame:
    """One alert per emergency message reporting an active accident, fire or medical incident."""
    d = decode(messages, "emergency", keep=("partition", "offset"))
    d = d.where((F.col("status") == "Active") & F.col("type").isin(list(ALERT_TYPES)))
    return d.select(
        "partition", "offset", "id", "vehicleId", "timestamp", "incidentId", "type",
        latitude("location").alias("latitude"), longitude("location").alias("longitude"),
    )


# De-duplication within the watermark ------------------------------------------------------


def dedupe_within_watermark(readings: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Drop re-sent records by id, remembering each id only as long as the watermark allows.

    ``readings`` are decoded records that keep their message ``partition``,
    ``offset`` and ``broker_time``. The watermark follows the broker's clock, not
    the vehicles': one clock set ahead would make every later record late, and a
    record that arrives long after its event is no copy. A record without an id is
    keyed by its own message position, so undecodable records are never taken for
    copies of each other. Output: the feed's columns.
    """
    key = F.coalesce(F.col("id"), F.concat(F.lit("#"), F.col("partition").cast("string"), F.lit(":"), F.col("offset").cast("string")))
    cols = [c for c in readings.columns if c not in ("partition", "offset", "broker_time")]
    deduped = readings.withColumn("_key", key).withWatermark("broker_time", delay).dropDuplicatesWithinWatermark(["_key"])
    return deduped.select(*cols)


# Vehicle and weather streams joined -------------------------------------------------------


def vehicle_weather_join(vehicle: DataFrame, weather: DataFrame, delay: str = WATERMARK_DELAY, reach: str = "6 hours") -> DataFrame:
    """Vehicle readings enriched with the weather record of the same vehicle and event time.

    Both sides carry ``broker_time``, which drives the watermark, so that a
    vehicle's wrong clock makes no other record late. The two records of a tick
    meet if they arrive within ``reach`` of each other; older ones leave the state.
    """
    v = vehicle.where(F.col("vehicleId").isNotNull()).withWatermark("broker_time", delay).alias("v")
    w = weather.where(F.col("vehicleId").isNotNull()).select(
        F.col("vehicleId").alias("w_vehicleId"), F.col("timestamp").alias("w_timestamp"), F.col("broker_time").alias("w_broker_time"),
        *[c for c in weather.columns if c not in ("id", "vehicleId", "timestamp", "location", "broker_time")],
    ).withWatermark("w_broker_time", delay)
    cond = (
        (F.col("v.vehicleId") == F.col("w_vehicleId"))
        & (F.col("v.timestamp") == F.col("w_timestamp"))
        & F.col("w_broker_time").between(F.col("v.broker_time") - F.expr(f"INTERVAL {reach}"), F.col("v.broker_time") + F.expr(f"INTERVAL {reach}"))
    )
    return v.join(w, cond, "inner").drop("w_vehicleId", "w_timestamp", "broker_time", "w_broker_time")


# Trip cut-off on a stream ------------------------------------------------------------------

def plausible_time(first: dt.datetime, last: dt.datetime) -> Column:
    """True for readings whose clock lies in the fleet's time; one clock ahead would drive the watermark past all others."""
    return F.coalesce(F.col("timestamp").between(F.lit(first), F.lit(last)), F.lit(False))


def clock_agrees(arrived: Column, reach: str = "1 day") -> Column:
    """True for records whose event time lies within ``reach`` of their arrival, such as the broker's append time.

    For streams that run on: what counts as a good clock moves along with the broker's.
    """
    return F.coalesce(F.col("timestamp").between(arrived - F.expr(f"INTERVAL {reach}"), arrived + F.expr(f"INTERVAL {reach}")), F.lit(False))


def until_arrival_stream(readings: DataFrame, routes: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Each vehicle's readings before its first arrival, released in time order once the
    watermark passes them.

    Per vehicle the state holds only rows not yet released (at most the
    watermark delay of them) or, after an arrival, a single marker. Rows
    later than the watermark are dropped, as for any stateful stream
    operator; a bounded run keeps its last ``delay`` of rows buffered. Set
    readings with a wrong clock aside first (``plausible_time`` or ``clock_agrees``), and
    start the query by ``append_to``, which keeps its state in a store that has lists and timers.
    """
    r = readings.where(F.col("vehicleId").isNotNull() & F.col("timestamp").isNotNull())
    r = r.withColumn("latitude", latitude("location")).withColumn("longitude", longitude("location"))
    j = r.join(routes.select("vehicleId", *ROUTE_COLUMNS), "vehicleId", "left")
    others = [f for f in VEHICLE.schema.fields if f.name not in ("timestamp", "id")]
    flagged = j.select(
        "timestamp", F.unix_micros("timestamp").alias("_ts"), F.col("id").alias("_id"), arrival_flag().alias("_arrived"), *[f.name for f in others]
    )
    columns = "_ts long, _id string, _arrived boolean, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in others)
    cloudpickle.register_pickle_by_value(cutoff)
    cut = (
        flagged.withWatermark("timestamp", delay)
        .groupBy("vehicleId")
        .transformWithState(cutoff.CutAtArrival(columns), columns, "append", "eventTime")
    )
    released = {"timestamp": F.timestamp_micros("_ts"), "id": F.col("_id")}
    return cut.select(*[released.get(c, F.col(c)).alias(c) for c in VEHICLE.columns])
