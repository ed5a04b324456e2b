"""Fleet density and approximate counts: cameras, grid cells, distinct vehicles per hour.

Counting jobs aggregate partially on every executor before the shuffle, so a
camera or cell that sees a third of all rows costs no more than any other.
Distinct counts use HyperLogLog sketches where an estimate is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import grid_cell
from . import sqltext as S
from .base import all_feeds, distinct_present, feed_table, positioned, present, readable


def camera_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Captures and distinct vehicles per traffic camera and UTC hour."""
    r = distinct_present(feed_table(spark, folder, "traffic"), "cameraId", "timestamp")
    return r.groupBy("cameraId", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("captures"), F.count_distinct("vehicleId").alias("vehicles")
    )


CAMERA_HOURLY_TRAFFIC_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({S.utc_view('camera_captures')}) WHERE cameraId IS NOT NULL AND timestamp IS NOT NULL)
SELECT cameraId, date_trunc('hour', timestamp) AS hour, count(*) AS captures, count(DISTINCT vehicleId) AS vehicles
FROM r GROUP BY 1, 2
"""


def camera_heavy_hitters(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k traffic cameras with the most captures (repeats counted), with their counts.

    Per-camera counts are exact: a partially aggregated count is as cheap as
    a frequency sketch here and never over-reports, so every camera above
    any share of the captures that fits in the top k is listed.
    """
    r = feed_table(spark, folder, "traffic").where(F.col("cameraId").isNotNull())
    counts = r.groupBy("cameraId").agg(F.count(F.lit(1)).alias("captures"))
    return counts.orderBy(F.col("captures").desc(), F.col("cameraId")).limit(k)


def grid_cell_density(spark: SparkSession, folder: str, cells_per_degree: int = 100) -> DataFrame:
    """Readings and distinct vehicles per 0.01-degree grid cell and UTC hour."""
    r = readable(positioned(distinct_present(feed_table(spark, folder, "vehicle"), "vehicleId", "timestamp")))
    return r.groupBy(
        grid_cell(F.col("latitude"), cells_per_degree).alias("cell_lat"),
        grid_cell(F.col("longitude"), cells_per_degree).alias("cell_lon"),
        F.date_trunc("hour", "timestamp").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("vehicleId").alias("vehicles"))


GRID_CELL_DENSITY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({S.utc_view('vehicle_readings')}) WHERE vehicleId IS NOT NULL AND timestamp IS NOT NULL),
     p AS (SELECT *, {S.lat()} AS la, {S.lon()} AS lo FROM r)
SELECT floor(la * 100) / 100 AS cell_lat, floor(lo * 100) / 100 AS cell_lon, date_trunc('hour', timestamp) AS hour,
       count(*) AS readings, count(DISTINCT vehicleId) AS vehicles
FROM p WHERE la IS NOT NULL AND lo IS NOT NULL GROUP BY 1, 2, 3
"""


def approx_distinct_vehicles_hourly(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct vehicles reporting on any feed per UTC hour (HyperLogLog++).

    The hours are exact; each estimate has a relative standard deviation of
    about ``rsd`` and is exact for small counts.
    """
    u = all_feeds(spark, folder, "vehicleId", "timestamp").where(present("vehicleId", "timestamp"))
    return u.groupBy(F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.approx_count_distinct("vehicleId", rsd).alias("vehicles")
    )
