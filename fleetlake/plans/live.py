"""Live jobs: each reads a folder's table as a stream, runs it to the end (a bounded run) and
returns the table it keeps. On a cluster the same operators run with a Kafka source and
the default trigger; the checkpoint makes every run resume where the last one stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import TOPICS, Feed, feed
from ..operators.decode import decode
from ..session import new_run_dir, prepare
from ..sources.messages import read_messages, table_source
from ..sources.tables import load_feed, load_routes
from ..streaming import stateful as st
from . import sqltext as S
from .incidents import INCIDENT_LATEST_STATUS_SQL


def table_stream(spark: SparkSession, folder: str, key: str | Feed) -> DataFrame:
    """A landed feed table of the folder read as a stream of its files."""
    prepare(spark)
    f = feed(key)
    return spark.readStream.schema(f.schema).option("pathGlobFilter", f"{f.table}.parquet").parquet(folder)


def topic_stream(spark: SparkSession, folder: str, topics: list[str] | tuple[str, ...]) -> DataFrame:
    prepare(spark)
    return read_messages(spark, table_source(folder), list(topics), stream=True)


def decoded_stream(messages: DataFrame, key: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """A topic stream's records with the broker's append time as ``broker_time``."""
    return decode(messages.withColumnRenamed("timestamp", "broker_time"), key, keep=(*keep, "broker_time"))


def clock_range(readings: DataFrame, quiet_days: int = 180) -> tuple[dt.datetime, dt.datetime]:
    """The first and last time of the fleet's readings, without those of broken clocks.

    A clock is broken if more than ``quiet_days`` without any reading lie between it and
    the period that holds the most readings. How few readings a time has doesn't matter.
    """
    month = F.floor(F.unix_micros("timestamp") / F.lit(30 * 86_400_000_000))
    known = readings.where(F.col("timestamp").isNotNull()).select(month.alias("month"), F.unix_micros("timestamp").alias("t"))
    spans = known.groupBy("month").agg(F.min("t").alias("low"), F.max("t").alias("high"), F.count("t").alias("n"))
    periods: list[list[int]] = []
    for _, low, high, n in sorted(spans.collect()):
        if periods and low - periods[-1][1] <= quiet_days * 86_400_000_000:
            periods[-1][1:] = high, periods[-1][2] + n
        else:
            periods.append([low, high, n])
    low, high, _ = max(periods, key=lambda p: p[2], default=(0, 0, 0))
    start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return start + dt.timedelta(microseconds=low), start + dt.timedelta(microseconds=high)


def _run_change_table(spark: SparkSession, updates: DataFrame, keys: tuple[str, ...], purpose: str) -> st.ChangeTable:
    root = new_run_dir(spark, purpose)
    table = st.ChangeTable(f"{root}/table", keys)
    st.run(table.start(updates, f"{root}/checkpoint"))
    return table


def _run_append(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    root = new_run_dir(spark, purpose)
    st.run(st.append_to(df, f"{root}/table", f"{root}/checkpoint"))
    return spark.read.schema(df.schema).parquet(f"{root}/table")


def vehicle_latest_position(spark: SparkSession, folder: str) -> DataFrame:
    """Live table of each vehicle's most recent position and speed, upserted from the vehicle stream."""
    updates = st.latest_position_updates(table_stream(spark, folder, "vehicle"))
    table = _run_change_table(spark, updates, ("vehicleId",), "latest-position")
    return st.latest_positions(table, spark)


VEHICLE_LATEST_POSITION_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY vehicleId
               ORDER BY timestamp DESC, id DESC NULLS LAST, location DESC NULLS LAST, speed DESC NULLS LAST) AS rn
           FROM ({S.utc_view('vehicle_readings')}) WHERE vehicleId IS NOT NULL AND timestamp IS NOT NULL)
SELECT vehicleId, timestamp, id, {S.lat()} AS latitude, {S.lon()} AS longitude, speed FROM r WHERE rn = 1
"""


def merge_incident_status(spark: SparkSession, folder: str) -> DataFrame:
    """Incident table kept current from the emergency stream by upserting each incident's state."""
    updates = st.incident_state_updates(table_stream(spark, folder, "emergency"))
    table = _run_change_table(spark, updates, ("incidentId",), "incident-status")
    return table.read(spark, st.INCIDENT_STATE_SCHEMA)


MERGE_INCIDENT_STATUS_SQL = INCIDENT_LATEST_STATUS_SQL


def stream_hourly_feed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running hourly counts of decoded records per topic by event time, late records included."""
    updates = st.hourly_feed_count_updates(topic_stream(spark, folder, TOPICS))
    table = _run_change_table(spark, updates, ("topic", "hour"), "hourly-feed-counts")
    return table.read(spark, st.HOURLY_COUNT_SCHEMA)


def stream_incident_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """An alert row per live emergency message reporting an active accident, fire or medical incident."""
    alerts = st.incident_alerts(topic_stream(spark, folder, ["emergency_data"]))
    return _run_append(spark, alerts, "incident-alerts")


def dedupe_stream_within_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The vehicle topic landed with re-sent records dropped by id within the watermark delay."""
    readings = decoded_stream(topic_stream(spark, folder, ["vehicle_data"]), "vehicle", keep=("partition", "offset"))
    return _run_append(spark, st.dedupe_within_watermark(readings), "deduped-vehicle")


def stream_vehicle_weather_join(spark: SparkSession, folder: str) -> DataFrame:
    """Live vehicle readings enriched with the same tick's weather record."""
    vehicle = decoded_stream(topic_stream(spark, folder, ["vehicle_data"]), "vehicle")
    weather = decoded_stream(topic_stream(spark, folder, ["weather_data"]), "weather")
    return _run_append(spark, st.vehicle_weather_join(vehicle, weather), "vehicle-weather")


def until_arrival_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle's streamed readings cut at its first arrival, released in time order.

    Readings with a broken clock go to a table of their own, ``implausible-times``.
    """
    readings = table_stream(spark, folder, "vehicle")
    plausible = st.plausible_time(*clock_range(load_feed(spark, folder, "vehicle")))
    _run_append(spark, readings.where(~plausible), "implausible-times")
    cut = st.until_arrival_stream(readings.where(plausible), load_routes(spark, folder))
    return _run_append(spark, cut, "until-arrival-stream")

