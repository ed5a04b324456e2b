"""Jobs that follow vehicles from place to place: tracks on a common clock, and times between cameras.

Vehicles are scanned hour by hour in parallel (see :mod:`fleetlake.operators.sequence`); what a
row needs from before its hour comes from a small table with one row per vehicle and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sequence import hour_bucket, layout, previous_row
from ..operators.simplify import simplify
from . import sqltext as S
from .base import feed_table, positioned, present, readable, seconds_between

_HOUR = "_hour"
_MINUTE = 60_000_000  # microseconds


def single_positions(readings: DataFrame) -> DataFrame:
    """One position per vehicle and time: that of the smallest id (NULL last), then latitude, then longitude."""
    rows = readable(positioned(readings.where(present("vehicleId", "timestamp")).select("vehicleId", "timestamp", "id", "location")))
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "latitude", "longitude")).alias("p")
    laid_out = layout(rows.drop("location"), ["vehicleId"], hour_bucket(), _HOUR)
    return laid_out.groupBy("vehicleId", _HOUR, "timestamp").agg(first).select("vehicleId", _HOUR, "timestamp", "p.latitude", "p.longitude")


def resample(readings: DataFrame, max_gap_seconds: float = 600.0) -> DataFrame:
    """Every vehicle's position at each whole minute: ``vehicleId, minute, latitude, longitude``.

    Each position accounts for the minutes after the one before it, up to and with its own time.
    Between the two the way is taken as straight and the speed as even. A silence longer than
    ``max_gap_seconds`` stays empty, and so does the time before the first and after the last position.
    """
    measures = ["timestamp", "latitude", "longitude"]
    p = previous_row(single_positions(readings), ["vehicleId"], measures, _HOUR, measures)
    now, before = F.unix_micros("timestamp"), F.unix_micros("prev_timestamp")
    joined = F.coalesce(now - before <= int(max_gap_seconds * 1_000_000), F.lit(False))
    last = F.floor(now / _MINUTE)
    own = F.when(now % _MINUTE == 0, last)
    first = F.when(joined, F.floor(before / _MINUTE) + 1).otherwise(own)
    minutes = p.withColumn("_first", first).withColumn("_last", last).where("_first <= _last")
    at = minutes.withColumn("_at", F.explode(F.sequence(F.col("_first") * _MINUTE, F.col("_last") * _MINUTE, F.lit(_MINUTE).cast("long"))))
    share = (F.col("_at") - before) / (now - before)

    def between(name: str):
        start = F.col(f"prev_{name}")
        return F.when(F.col("_at") == now, F.col(name)).otherwise(start + (F.col(name) - start) * share).alias(name)

    return at.select("vehicleId", F.timestamp_micros("_at").alias("minute"), between("latitude"), between("longitude"))


def resample_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """All vehicles' tracks on one minute clock, for replay on a map."""
    return resample(feed_table(spark, folder, "vehicle"))


RESAMPLE_TRACKS_SQL = f"""
WITH r AS (SELECT vehicleId, timestamp AS t, id, {S.lat()} AS la, {S.lon()} AS lo FROM ({S.utc_view('vehicle_readings')})),
     p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vehicleId, t ORDER BY id NULLS LAST, la, lo) AS n FROM r
                          WHERE vehicleId IS NOT NULL AND t IS NOT NULL AND la IS NOT NULL AND lo IS NOT NULL) WHERE n = 1),
     l AS (SELECT vehicleId, t, la, lo, lead(t) OVER w AS t2, lead(la) OVER w AS la2, lead(lo) OVER w AS lo2
           FROM p WINDOW w AS (PARTITION BY vehicleId ORDER BY t)),
     m AS (SELECT *, unnest(generate_series(date_trunc('minute', t) + INTERVAL 1 MINUTE, t2 - INTERVAL 1 MICROSECOND, INTERVAL 1 MINUTE)) AS minute
           FROM l WHERE t2 - t <= INTERVAL 10 MINUTE)
SELECT vehicleId, t AS minute, la AS latitude, lo AS longitude FROM p WHERE t = date_trunc('minute', t)
UNION ALL
SELECT vehicleId, minute, la + (la2 - la) * epoch_us(minute - t) / epoch_us(t2 - t), lo + (lo2 - lo) * epoch_us(minute - t) / epoch_us(t2 - t) FROM m
"""


def simplify_tracks(spark: SparkSession, folder: str, tolerance: float = 0.0005) -> DataFrame:
    """The positions that shape each vehicle's track of a day, at most ``tolerance`` degrees off the whole one.

    ``skipped`` counts the positions left out since the kept one before.
    """
    positions = single_positions(feed_table(spark, folder, "vehicle")).withColumn("_day", F.to_date("timestamp"))
    return simplify(positions, ["vehicleId", "_day"], "timestamp", "latitude", "longitude", tolerance).drop("_day")


def camera_drives(captures: DataFrame, max_gap_seconds: float = 600.0) -> DataFrame:
    """Every drive from one camera's view to the next: ``vehicleId, from_camera, to_camera, started, seconds``.

    A vehicle passes a camera as long as that one alone captures it, without a silence of more
    than ``max_gap_seconds``. A drive lasts from the first capture by one camera to the first by the next;
    a vehicle that was silent between them has not driven straight there.
    """
    rows = captures.where(present("vehicleId", "timestamp", "cameraId")).select("vehicleId", "timestamp", "cameraId").distinct()
    rows = layout(rows, ["vehicleId"], hour_bucket(), _HOUR)
    order = ["timestamp", "cameraId"]
    p = previous_row(rows, ["vehicleId"], order, _HOUR, order)
    apart = F.coalesce(seconds_between(F.col("timestamp"), F.col("prev_timestamp")) > max_gap_seconds, F.lit(True))
    starts = p.where(apart | (F.col("cameraId") != F.col("prev_cameraId"))).withColumn("_apart", apart).drop("prev_timestamp", "prev_cameraId")
    drives = previous_row(starts, ["vehicleId"], order, _HOUR, order, prefix="from_").where(~F.col("_apart"))
    return drives.select(
        "vehicleId", F.col("from_cameraId").alias("from_camera"), F.col("cameraId").alias("to_camera"),
        F.col("from_timestamp").alias("started"), seconds_between(F.col("timestamp"), F.col("from_timestamp")).alias("seconds"),
    )


def camera_link_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long vehicles take from one camera to the next, by hour of day.

    The median is exact; a group holds one entry for each different duration, not for each drive.
    """
    drives = camera_drives(feed_table(spark, folder, "traffic"))
    return drives.groupBy("from_camera", "to_camera", F.hour("started").alias("hour")).agg(
        F.count(F.lit(1)).alias("drives"),
        F.count_distinct("vehicleId").alias("vehicles"),
        F.median("seconds").alias("median_seconds"),
        F.min("seconds").alias("fastest_seconds"),
    )


CAMERA_LINK_TIMES_SQL = f"""
WITH c AS (SELECT DISTINCT vehicleId, timestamp AS t, cameraId AS cam FROM ({S.utc_view('camera_captures')})
           WHERE vehicleId IS NOT NULL AND timestamp IS NOT NULL AND cameraId IS NOT NULL),
     l AS (SELECT *, lag(cam) OVER w AS before, coalesce(t - lag(t) OVER w > INTERVAL 10 MINUTE, true) AS apart
           FROM c WINDOW w AS (PARTITION BY vehicleId ORDER BY t, cam)),
     d AS (SELECT vehicleId, apart, cam AS to_camera, lag(cam) OVER w AS from_camera, t, lag(t) OVER w AS started
           FROM l WHERE apart OR cam <> before WINDOW w AS (PARTITION BY vehicleId ORDER BY t, cam)),
     s AS (SELECT *, {S.seconds('t', 'started')} AS secs FROM d WHERE NOT apart)
SELECT from_camera, to_camera, CAST(hour(started) AS INTEGER) AS hour, count(*) AS drives, count(DISTINCT vehicleId) AS vehicles,
       median(secs) AS median_seconds, min(secs) AS fastest_seconds
FROM s GROUP BY ALL
"""
