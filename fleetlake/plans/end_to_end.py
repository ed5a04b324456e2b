"""The fleet's whole path in one job: planned trips are published, streamed back in and landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import FleetConfig, Topics
from ..feeds import FEEDS
from ..functions import latitude, longitude
from ..jobs import run_fleet
from ..session import prepare
from ..streaming.ingest import IngestResult
from .ingestion import run_storage


def landed_records(spark: SparkSession, result: IngestResult) -> DataFrame:
    """Every landed row of the five feeds: feed, id, vehicle, time, position and speed."""
    out = None
    for f in FEEDS:
        position = {"latitude": latitude("location"), "longitude": longitude("location")} if f.has_location else {}
        columns = position | ({"speed": F.col("speed")} if "speed" in f.columns else {})
        rows = result.landed(spark, f).select(
            F.lit(f.topic).alias("feed"), "id", "vehicleId", "timestamp",
            *[columns.get(c, F.lit(None)).cast("double").alias(c) for c in ("latitude", "longitude", "speed")],
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def run_fleet_end_to_end(spark: SparkSession, folder: str, topics: Topics = Topics(), trigger_interval: str = "1 minute") -> DataFrame:
    """Drive the planned trips up to their arrival, publish the five feeds and return what landed of them."""
    prepare(spark)
    config = FleetConfig(run_storage(spark, "fleet"), topics=topics, trigger_interval=trigger_interval)
    return landed_records(spark, run_fleet(spark, config, folder, offline=True))


RUN_FLEET_END_TO_END_SQL = """
WITH t AS (SELECT k.*, r.dest_lat, r.dest_lon, sign(r.dest_lat - r.origin_lat) AS s1, sign(r.dest_lon - r.origin_lon) AS s2,
                  r.origin_lat + sum(d_lat) OVER w AS la, r.origin_lon + sum(d_lon) OVER w AS lo,
                  (r.departure_ts AT TIME ZONE 'UTC') + to_seconds(CAST(sum(d_seconds) OVER w AS BIGINT)) AS t
           FROM trip_ticks k JOIN routes r USING (vehicleId) WINDOW w AS (PARTITION BY vehicleId ORDER BY step)),
     a AS (SELECT *, min(step) FILTER (WHERE s1 * (la - dest_lat) >= 0 AND s2 * (lo - dest_lon) >= 0) OVER (PARTITION BY vehicleId) AS arrival FROM t)
SELECT feed, md5(feed || ':' || tickId) AS id, vehicleId, t AS "timestamp", CASE WHEN feed <> 'gps_data' THEN la END AS latitude,
       CASE WHEN feed <> 'gps_data' THEN lo END AS longitude,
       CASE feed WHEN 'vehicle_data' THEN vehicleSpeed WHEN 'gps_data' THEN gpsSpeed END AS speed
FROM a, unnest(['vehicle_data', 'gps_data', 'traffic_data', 'weather_data', 'emergency_data']) AS f(feed)
WHERE arrival IS NULL OR step < arrival
"""
