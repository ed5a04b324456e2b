"""Emergency-incident reports: counts, current state, response times, hotspots, nearby vehicles.

Text is compared exactly as stored; the word ``None`` is a type like any other
unless a report says otherwise. Each distinct report counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import grid_cell
from ..operators.spatial import near_pairs
from . import sqltext as S
from .base import distinct_present, feed_table, positioned, present, readable, seconds_between

I = S.utc_view("incident_reports")


def incident_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Reports and distinct incidents per UTC day, type and status."""
    r = distinct_present(feed_table(spark, folder, "emergency"), "timestamp")
    return r.groupBy(F.to_date("timestamp").alias("day"), "type", "status").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("incidentId").alias("incidents")
    )


INCIDENT_COUNTS_DAILY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({I}) WHERE timestamp IS NOT NULL)
SELECT CAST(timestamp AS DATE) AS day, type, status, count(*) AS reports, count(DISTINCT incidentId) AS incidents
FROM r GROUP BY 1, 2, 3
"""


def status_rank():
    """Resolved over Active over anything else, when reports of an incident tie in time."""
    return F.when(F.col("status") == "Resolved", 2).when(F.col("status") == "Active", 1).otherwise(0)


def latest_state(reports: DataFrame) -> DataFrame:
    """Current state per incident from distinct reports with an incidentId.

    The latest report wins (NULL times only when no report has one); ties go
    to Resolved, then Active, then the greatest id. One partial aggregation.
    """
    latest = F.struct(
        F.col("timestamp").alias("t"),
        status_rank().alias("s"),
        F.col("id").alias("i"),
        F.col("vehicleId").alias("vehicleId"),
        F.col("type").alias("type"),
        F.col("status").alias("status"),
    )
    agg = reports.groupBy("incidentId").agg(
        F.max(latest).alias("latest"),
        F.min("timestamp").alias("first_reported"),
        F.max("timestamp").alias("last_reported"),
        F.count(F.lit(1)).alias("reports"),
    )
    return agg.select(
        "incidentId",
        F.col("latest.vehicleId").alias("vehicleId"),
        F.col("latest.type").alias("type"),
        F.col("latest.status").alias("status"),
        "first_reported",
        "last_reported",
        "reports",
    )


def incident_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reported type and status of every incident, with first and last report times."""
    return latest_state(distinct_present(feed_table(spark, folder, "emergency"), "incidentId"))


INCIDENT_LATEST_STATUS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({I}) WHERE incidentId IS NOT NULL),
     k AS (SELECT *, CASE status WHEN 'Resolved' THEN 2 WHEN 'Active' THEN 1 ELSE 0 END AS srank FROM r),
     o AS (SELECT *, row_number() OVER (PARTITION BY incidentId
                 ORDER BY timestamp DESC NULLS LAST, srank DESC, id DESC NULLS LAST,
                          vehicleId DESC NULLS LAST, type DESC NULLS LAST, status DESC NULLS LAST) AS rn FROM k),
     a AS (SELECT incidentId, min(timestamp) AS first_reported, max(timestamp) AS last_reported, count(*) AS reports
           FROM r GROUP BY incidentId)
SELECT o.incidentId, o.vehicleId, o.type, o.status, a.first_reported, a.last_reported, a.reports
FROM o JOIN a USING (incidentId) WHERE o.rn = 1
"""


def emergency_response_time(spark: SparkSession, folder: str) -> DataFrame:
    """Time from each incident's first Active report to its first Resolved report at or after it."""
    r = distinct_present(feed_table(spark, folder, "emergency"), "incidentId", "timestamp")
    active = r.where(F.col("status") == "Active").groupBy("incidentId").agg(F.min("timestamp").alias("active_at"))
    j = r.join(active, "incidentId")
    agg = j.groupBy("incidentId", "active_at").agg(
        F.min(F.when((F.col("status") == "Resolved") & (F.col("timestamp") >= F.col("active_at")), F.col("timestamp"))).alias("resolved_at"),
        F.min(F.when((F.col("status") == "Active") & (F.col("timestamp") == F.col("active_at")), F.col("type"))).alias("type"),
    )
    return agg.where(F.col("resolved_at").isNotNull()).select(
        "incidentId", "type", "active_at", "resolved_at", seconds_between(F.col("resolved_at"), F.col("active_at")).alias("seconds")
    )


EMERGENCY_RESPONSE_TIME_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({I}) WHERE incidentId IS NOT NULL AND timestamp IS NOT NULL),
     a AS (SELECT incidentId, min(timestamp) AS active_at FROM r WHERE status = 'Active' GROUP BY incidentId),
     x AS (SELECT a.incidentId, a.active_at,
                  min(CASE WHEN r.status = 'Resolved' AND r.timestamp >= a.active_at THEN r.timestamp END) AS resolved_at,
                  min(CASE WHEN r.status = 'Active' AND r.timestamp = a.active_at THEN r.type END) AS type
           FROM r JOIN a USING (incidentId) GROUP BY a.incidentId, a.active_at)
SELECT incidentId, type, active_at, resolved_at, {S.seconds('resolved_at', 'active_at')} AS seconds
FROM x WHERE resolved_at IS NOT NULL
"""


def incident_hotspots(spark: SparkSession, folder: str, cells_per_degree: int = 10) -> DataFrame:
    """Reports and distinct incidents per 0.1-degree cell and type, for real incident types."""
    r = feed_table(spark, folder, "emergency").dropDuplicates()
    r = readable(positioned(r.where(F.col("type").isNotNull() & (F.col("type") != "None"))))
    return r.groupBy(
        grid_cell(F.col("latitude"), cells_per_degree).alias("cell_lat"),
        grid_cell(F.col("longitude"), cells_per_degree).alias("cell_lon"),
        "type",
    ).agg(F.count(F.lit(1)).alias("reports"), F.count_distinct("incidentId").alias("incidents"))


INCIDENT_HOTSPOTS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({I})),
     p AS (SELECT *, {S.lat()} AS latitude, {S.lon()} AS longitude FROM r WHERE type IS NOT NULL AND type <> 'None')
SELECT floor(latitude * 10) / 10 AS cell_lat, floor(longitude * 10) / 10 AS cell_lon, type,
       count(*) AS reports, count(DISTINCT incidentId) AS incidents
FROM p WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3
"""

def incidents_near_vehicles(spark: SparkSession, folder: str, max_km: float = 1.0, max_seconds: float = 600.0) -> DataFrame:
    """Readings of other vehicles within 1 km and 10 minutes of each active incident report."""
    need = ("id", "vehicleId", "timestamp")
    reports = feed_table(spark, folder, "emergency").dropDuplicates()
    reports = reports.where((F.col("status") == "Active") & (F.col("type") != "None") & present(*need))
    reports = readable(positioned(reports)).select("id", "vehicleId", "incidentId", "timestamp", "latitude", "longitude")
    readings = readable(positioned(feed_table(spark, folder, "vehicle").dropDuplicates().where(present(*need))))
    readings = readings.select("id", "vehicleId", "timestamp", "latitude", "longitude")
    pairs = near_pairs(reports, readings, max_km, max_seconds=max_seconds)
    return pairs.where(F.col("l_vehicleId") != F.col("r_vehicleId")).select(
        F.col("l_id").alias("report_id"),
        F.col("l_incidentId").alias("incidentId"),
        F.col("r_id").alias("reading_id"),
        F.col("r_vehicleId").alias("vehicleId"),
        "distance_km",
        "seconds_apart",
    )


INCIDENTS_NEAR_VEHICLES_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM ({I})),
     rep AS (SELECT id, vehicleId, incidentId, timestamp, {S.lat()} AS la, {S.lon()} AS lo FROM e
             WHERE status = 'Active' AND type <> 'None' AND id IS NOT NULL AND vehicleId IS NOT NULL AND timestamp IS NOT NULL),
     v AS (SELECT DISTINCT * FROM ({S.utc_view('vehicle_readings')})),
     rd AS (SELECT id, vehicleId, timestamp, {S.lat()} AS la, {S.lon()} AS lo FROM v
            WHERE id IS NOT NULL AND vehicleId IS NOT NULL AND timestamp IS NOT NULL),
     p AS (SELECT rep.id AS report_id, rep.incidentId, rd.id AS reading_id, rd.vehicleId,
                  {S.haversine('rep.la', 'rep.lo', 'rd.la', 'rd.lo')} AS distance_km,
                  abs({S.seconds('rd.timestamp', 'rep.timestamp')}) AS seconds_apart
           FROM rep JOIN rd ON rep.vehicleId <> rd.vehicleId
                AND rd.timestamp BETWEEN rep.timestamp - INTERVAL 600 SECOND AND rep.timestamp + INTERVAL 600 SECOND
           WHERE rep.la IS NOT NULL AND rep.lo IS NOT NULL AND rd.la IS NOT NULL AND rd.lo IS NOT NULL)
SELECT * FROM p WHERE distance_km <= 1.0 AND seconds_apart <= 600
"""
