"""Case files: for each incident, what the vehicle's other feeds and the nearest camera recorded around it.

Readings are joined to incidents by vehicle (or camera) and slot of time, so a
vehicle or camera with very many rows is dealt out over as many tasks as it has slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import sqltext as S
from .base import feed_table, present

_SLOT = "_slot"


def opened_cases(reports: DataFrame) -> DataFrame:
    """``incidentId, vehicleId, type, opened``: each incident as its first report has it; type ``None`` is no incident."""
    r = reports.where(present("incidentId", "vehicleId", "timestamp", "type") & (F.col("type") != "None"))
    first = F.min(F.struct("timestamp", F.col("id").isNull().alias("no_id"), "id", "vehicleId", "type")).alias("r")
    return r.groupBy("incidentId").agg(first).select("incidentId", "r.vehicleId", "r.type", F.col("r.timestamp").alias("opened"))


def around(cases: DataFrame, rows: DataFrame, key: str, seconds: float) -> DataFrame:
    """``rows`` with the key of a case, at most ``seconds`` before or after it opened: ``incidentId, opened`` and their columns."""
    width = F.lit(int(seconds * 1_000_000))

    def slot(time: str) -> Column:
        return F.unix_micros(time) - F.pmod(F.unix_micros(time), width)

    near = F.explode(F.array(slot("opened") - width, slot("opened"), slot("opened") + width))
    joined = cases.select("incidentId", "opened", key, near.alias(_SLOT)).join(rows.withColumn(_SLOT, slot("timestamp")), [key, _SLOT])
    return joined.where(F.abs(F.unix_micros("timestamp") - F.unix_micros("opened")) <= width).drop(_SLOT)


def _latest(cases: DataFrame, rows: DataFrame, value: str, seconds: float) -> DataFrame:
    """The vehicle's latest value when the case opened; of several at one time the smallest."""
    known = around(cases, rows.where(present("vehicleId", "timestamp", value)).select("vehicleId", "timestamp", value), "vehicleId", seconds)
    latest = F.min(F.struct(-F.unix_micros("timestamp"), value)).getField(value).alias(value)
    return known.where("timestamp <= opened").groupBy("incidentId").agg(latest)


def case_files(reports: DataFrame, readings: DataFrame, captures: DataFrame, weather: DataFrame, seconds: float = 300.0) -> DataFrame:
    """One row per incident with the evidence from ``seconds`` before to ``seconds`` after it opened.

    Mean speeds before and after, the weather and the last camera that saw the vehicle, and
    how many pictures that camera took of anyone. A reading stored several times counts once.
    """
    cases = opened_cases(reports)
    driven = around(cases, readings.where(present("vehicleId", "timestamp")), "vehicleId", seconds).dropDuplicates()
    speed, before = F.nanvl("speed", F.lit(None).cast("double")), F.col("timestamp") <= F.col("opened")
    speeds = driven.groupBy("incidentId").agg(
        F.avg(F.when(before, speed)).alias("speed_before"), F.avg(F.when(~before, speed)).alias("speed_after")
    )
    seen = _latest(cases, captures, "cameraId", seconds)
    taken = captures.where(present("cameraId", "timestamp", "id")).select("cameraId", "timestamp", "id")
    pictures = around(cases.join(seen, "incidentId"), taken, "cameraId", seconds).groupBy("incidentId").agg(F.count_distinct("id").alias("pictures"))
    found = cases
    for evidence in (speeds, _latest(cases, weather, "weatherCondition", seconds), seen, pictures):
        found = found.join(evidence, "incidentId", "left")
    return found.select(
        "incidentId", "vehicleId", "type", "opened", "speed_before", "speed_after", "weatherCondition", "cameraId",
        F.coalesce("pictures", F.lit(0)).alias("pictures"),
    )


def incident_case_files(spark: SparkSession, folder: str) -> DataFrame:
    """A case file for every incident, as evidence for insurers and investigators."""
    return case_files(*(feed_table(spark, folder, name) for name in ("emergency", "vehicle", "traffic", "weather")))


INCIDENT_CASE_FILES_SQL = f"""
WITH r AS ({S.utc_view('incident_reports')}),
     c AS (SELECT incidentId, vehicleId, type, timestamp AS opened FROM r
           WHERE incidentId IS NOT NULL AND vehicleId IS NOT NULL AND timestamp IS NOT NULL AND type <> 'None'
           QUALIFY row_number() OVER (PARTITION BY incidentId ORDER BY timestamp, id NULLS LAST, vehicleId, type) = 1),
     v AS (SELECT DISTINCT * FROM ({S.utc_view('vehicle_readings')})),
     s AS (SELECT incidentId, avg({S.counted('speed')}) FILTER (timestamp <= opened) AS speed_before,
                  avg({S.counted('speed')}) FILTER (timestamp > opened) AS speed_after
           FROM c JOIN v ON v.vehicleId = c.vehicleId AND timestamp BETWEEN opened - INTERVAL 5 MINUTE AND opened + INTERVAL 5 MINUTE
           GROUP BY incidentId),
     w AS (SELECT incidentId, weatherCondition FROM c JOIN ({S.utc_view('weather_readings')}) x
               ON x.vehicleId = c.vehicleId AND timestamp BETWEEN opened - INTERVAL 5 MINUTE AND opened
           WHERE weatherCondition IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY incidentId ORDER BY timestamp DESC, weatherCondition) = 1),
     k AS (SELECT incidentId, opened, cameraId FROM c JOIN ({S.utc_view('camera_captures')}) x
               ON x.vehicleId = c.vehicleId AND timestamp BETWEEN opened - INTERVAL 5 MINUTE AND opened
           WHERE cameraId IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY incidentId ORDER BY timestamp DESC, cameraId) = 1),
     p AS (SELECT incidentId, count(DISTINCT id) AS pictures FROM k JOIN ({S.utc_view('camera_captures')}) x
               ON x.cameraId = k.cameraId AND timestamp BETWEEN opened - INTERVAL 5 MINUTE AND opened + INTERVAL 5 MINUTE
           GROUP BY incidentId)
SELECT incidentId, vehicleId, type, opened, speed_before, speed_after, weatherCondition, cameraId, coalesce(pictures, 0) AS pictures
FROM c LEFT JOIN s USING (incidentId) LEFT JOIN w USING (incidentId) LEFT JOIN (SELECT incidentId, cameraId FROM k) USING (incidentId)
LEFT JOIN p USING (incidentId)
"""
