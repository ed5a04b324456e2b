"""Weather reports over the landed weather feed; each distinct reading counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import counted
from . import sqltext as S
from .base import distinct_present, feed_table

W = S.utc_view("weather_readings")


def weather_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly fleet-wide weather summary; each statistic skips NULL and NaN values."""
    r = distinct_present(feed_table(spark, folder, "weather"), "timestamp")
    return r.groupBy(F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(counted("temperature")).alias("avg_temperature"),
        F.min(counted("temperature")).alias("min_temperature"),
        F.max(counted("temperature")).alias("max_temperature"),
        F.avg(counted("precipitation")).alias("avg_precipitation"),
        F.max(counted("windSpeed")).alias("max_wind_speed"),
        F.avg("humidity").cast("double").alias("avg_humidity"),
        F.avg(counted("airQualityIndex")).alias("avg_air_quality"),
    )


WEATHER_HOURLY_STATS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({W}) WHERE timestamp IS NOT NULL)
SELECT date_trunc('hour', timestamp) AS hour, count(*) AS readings,
       avg({S.counted('temperature')}) AS avg_temperature, min({S.counted('temperature')}) AS min_temperature,
       max({S.counted('temperature')}) AS max_temperature, avg({S.counted('precipitation')}) AS avg_precipitation,
       max({S.counted('windSpeed')}) AS max_wind_speed, avg(humidity) AS avg_humidity,
       avg({S.counted('airQualityIndex')}) AS avg_air_quality
FROM r GROUP BY 1
"""


def weather_condition_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and reporting vehicles per UTC day and weather condition (NULL a condition of its own)."""
    r = distinct_present(feed_table(spark, folder, "weather"), "timestamp")
    return r.groupBy(F.to_date("timestamp").alias("day"), "weatherCondition").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("vehicleId").alias("vehicles")
    )


WEATHER_CONDITION_DAILY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({W}) WHERE timestamp IS NOT NULL)
SELECT CAST(timestamp AS DATE) AS day, weatherCondition, count(*) AS readings, count(DISTINCT vehicleId) AS vehicles
FROM r GROUP BY 1, 2
"""


def air_quality_alerts(spark: SparkSession, folder: str, threshold: float = 300.0) -> DataFrame:
    """Distinct weather readings whose air quality index is above the threshold (NaN never is)."""
    r = feed_table(spark, folder, "weather").dropDuplicates()
    aqi = counted("airQualityIndex")
    return r.where(aqi > threshold).select("id", "vehicleId", "timestamp", "location", "airQualityIndex")


AIR_QUALITY_ALERTS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({W}))
SELECT id, vehicleId, timestamp, location, airQualityIndex FROM r
WHERE airQualityIndex > 300 AND NOT isnan(airQualityIndex)
"""
