"""Speed reports over the landed vehicle (and GPS) feeds.

A speed *counts* when it is neither NULL nor NaN; implausible values such as
-1 or 255 count like any other. Most reports take each distinct reading
once, since re-delivered copies land as exact repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import counted
from ..operators.spread import spread_join
from . import sqltext as S
from .base import distinct_present, feed_table

V = S.utc_view("vehicle_readings")


def vehicle_speed_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle: readings, readings with a counted speed, and average, minimum and maximum speed."""
    r = distinct_present(feed_table(spark, folder, "vehicle"), "vehicleId")
    s = counted("speed")
    return r.groupBy("vehicleId").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(s).alias("speed_readings"),
        F.avg(s).alias("avg_speed"),
        F.min(s).alias("min_speed"),
        F.max(s).alias("max_speed"),
    )


VEHICLE_SPEED_STATS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({V}) WHERE vehicleId IS NOT NULL),
     s AS (SELECT vehicleId, {S.counted('speed')} AS sp FROM r)
SELECT vehicleId, count(*) AS readings, count(sp) AS speed_readings,
       avg(sp) AS avg_speed, min(sp) AS min_speed, max(sp) AS max_speed
FROM s GROUP BY vehicleId
"""


def speed_tumbling_windows(spark: SparkSession, folder: str, minutes: int = 5) -> DataFrame:
    """Average and peak counted speed per vehicle in fixed event-time windows aligned to 00:00 UTC."""
    r = distinct_present(feed_table(spark, folder, "vehicle"), "vehicleId", "timestamp")
    r = r.where(counted("speed").isNotNull())
    w = F.window("timestamp", f"{minutes} minutes")
    return (
        r.groupBy("vehicleId", w.alias("w"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("avg_speed"), F.max("speed").alias("max_speed"))
        .select("vehicleId", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "readings", "avg_speed", "max_speed")
    )


SPEED_TUMBLING_WINDOWS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({V}) WHERE vehicleId IS NOT NULL AND timestamp IS NOT NULL),
     c AS (SELECT vehicleId, speed,
                  make_timestamp(CAST(floor(epoch_us(timestamp) / 300000000) AS BIGINT) * 300000000) AS window_start
           FROM r WHERE speed IS NOT NULL AND NOT isnan(speed))
SELECT vehicleId, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS readings, avg(speed) AS avg_speed, max(speed) AS max_speed
FROM c GROUP BY vehicleId, window_start
"""


def speed_sliding_windows(spark: SparkSession, folder: str, minutes: int = 10, slide: int = 5) -> DataFrame:
    """Fleet-wide distinct vehicles, readings and average counted speed in sliding windows."""
    r = distinct_present(feed_table(spark, folder, "vehicle"), "vehicleId", "timestamp")
    w = F.window("timestamp", f"{minutes} minutes", f"{slide} minutes")
    return (
        r.groupBy(w.alias("w"))
        .agg(
            F.count_distinct("vehicleId").alias("vehicles"),
            F.count(F.lit(1)).alias("readings"),
            F.avg(counted("speed")).alias("avg_speed"),
        )
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "vehicles", "readings", "avg_speed")
    )


SPEED_SLIDING_WINDOWS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({V}) WHERE vehicleId IS NOT NULL AND timestamp IS NOT NULL),
     b AS (SELECT *, CAST(floor(epoch_us(timestamp) / 300000000) AS BIGINT) AS slot FROM r),
     x AS (SELECT vehicleId, speed, slot - o AS first_slot FROM b, (VALUES (0), (1)) t(o))
SELECT make_timestamp(first_slot * 300000000) AS window_start,
       make_timestamp(first_slot * 300000000) + INTERVAL 10 MINUTE AS window_end,
       count(DISTINCT vehicleId) AS vehicles, count(*) AS readings, avg({S.counted('speed')}) AS avg_speed
FROM x GROUP BY first_slot
"""


def top_fastest_vehicles(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k vehicles with the greatest counted speed; ties by vehicleId ascending."""
    r = feed_table(spark, folder, "vehicle").where(F.col("vehicleId").isNotNull() & counted("speed").isNotNull())
    best = r.groupBy("vehicleId").agg(F.max("speed").alias("max_speed"))
    top = best.orderBy(F.col("max_speed").desc(), F.col("vehicleId").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("max_speed").desc(), F.col("vehicleId").asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "vehicleId", "max_speed")


TOP_FASTEST_VEHICLES_SQL = f"""
WITH m AS (SELECT vehicleId, max(speed) AS max_speed FROM vehicle_readings
           WHERE vehicleId IS NOT NULL AND speed IS NOT NULL AND NOT isnan(speed) GROUP BY vehicleId)
SELECT CAST(row_number() OVER (ORDER BY max_speed DESC, vehicleId) AS INTEGER) AS rank, vehicleId, max_speed
FROM m ORDER BY max_speed DESC, vehicleId LIMIT 10
"""


def approx_speed_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of counted speed per make.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    partial aggregation; with the default accuracy the rank error is at most
    1/10000 of the group's rows.
    """
    r = feed_table(spark, folder, "vehicle").where(counted("speed").isNotNull())
    q = F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy)
    return r.groupBy("make").agg(F.count(F.lit(1)).alias("readings"), q.alias("q")).select(
        "make", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def speed_anomalies(spark: SparkSession, folder: str, threshold: float = 3.0) -> DataFrame:
    """Readings whose counted speed is more than ``threshold`` population standard deviations
    from their vehicle's mean.

    The per-vehicle mean and deviation come from a partial aggregation joined
    back to the readings, not from a window over each vehicle's rows.
    """
    r = distinct_present(feed_table(spark, folder, "vehicle"), "vehicleId").where(counted("speed").isNotNull())
    stats = r.groupBy("vehicleId").agg(F.avg("speed").alias("mean"), F.stddev_pop("speed").alias("sd"))
    j = spread_join(r, stats, "vehicleId")
    flagged = j.where((F.col("sd") > 0) & (F.abs(F.col("speed") - F.col("mean")) > F.lit(threshold) * F.col("sd")))
    return flagged.select("id", "vehicleId", "timestamp", "speed", "mean", "sd", ((F.col("speed") - F.col("mean")) / F.col("sd")).alias("z"))


SPEED_ANOMALIES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({V}) WHERE vehicleId IS NOT NULL AND speed IS NOT NULL AND NOT isnan(speed)),
     s AS (SELECT vehicleId, avg(speed) AS mean, stddev_pop(speed) AS sd FROM r GROUP BY vehicleId)
SELECT r.id, r.vehicleId, r.timestamp, r.speed, s.mean, s.sd, (r.speed - s.mean) / s.sd AS z
FROM r JOIN s USING (vehicleId) WHERE s.sd > 0 AND abs(r.speed - s.mean) > 3 * s.sd
"""


def fleet_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles and readings per (make, model, fuel_type) as reported; NULL is a value of its own."""
    r = distinct_present(feed_table(spark, folder, "vehicle"), "vehicleId")
    return r.groupBy("make", "model", "fuel_type").agg(
        F.count_distinct("vehicleId").alias("vehicles"), F.count(F.lit(1)).alias("readings")
    )


FLEET_COMPOSITION_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({V}) WHERE vehicleId IS NOT NULL)
SELECT make, model, fuel_type, count(DISTINCT vehicleId) AS vehicles, count(*) AS readings
FROM r GROUP BY make, model, fuel_type
"""


def _tick_pairs(spark: SparkSession, folder: str, other: str) -> DataFrame:
    """Vehicle readings paired with the other feed's rows of the same vehicle and timestamp.

    The join key includes the timestamp, so one busy vehicle spreads over
    many shuffle partitions.
    """
    v = distinct_present(feed_table(spark, folder, "vehicle"), "vehicleId", "timestamp")
    o = distinct_present(feed_table(spark, folder, other), "vehicleId", "timestamp")
    return v.alias("v").join(o.alias("o"), ["vehicleId", "timestamp"])


def gps_vs_vehicle_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Each tick's vehicle-feed speed beside its GPS-feed speed, and their difference."""
    p = _tick_pairs(spark, folder, "gps")
    return p.select(
        "vehicleId",
        "timestamp",
        F.col("v.speed").alias("vehicle_speed"),
        F.col("o.speed").alias("gps_speed"),
        (F.col("v.speed") - F.col("o.speed")).alias("speed_diff"),
    )


GPS_VS_VEHICLE_SPEED_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM ({V}) WHERE vehicleId IS NOT NULL AND timestamp IS NOT NULL),
     g AS (SELECT DISTINCT * FROM ({S.utc_view('gps_readings')}) WHERE vehicleId IS NOT NULL AND timestamp IS NOT NULL)
SELECT v.vehicleId, v.timestamp, v.speed AS vehicle_speed, g.speed AS gps_speed, v.speed - g.speed AS speed_diff
FROM v JOIN g ON v.vehicleId = g.vehicleId AND v.timestamp = g.timestamp
"""


def weather_speed_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of same-tick vehicle and weather rows per weather condition, with counted speed stats."""
    p = _tick_pairs(spark, folder, "weather")
    s = counted(F.col("v.speed"))
    return p.groupBy(F.col("o.weatherCondition").alias("weatherCondition")).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(s).alias("avg_speed"), F.max(s).alias("max_speed")
    )


WEATHER_SPEED_IMPACT_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM ({V}) WHERE vehicleId IS NOT NULL AND timestamp IS NOT NULL),
     w AS (SELECT DISTINCT * FROM ({S.utc_view('weather_readings')}) WHERE vehicleId IS NOT NULL AND timestamp IS NOT NULL)
SELECT w.weatherCondition, count(*) AS pairs, avg({S.counted('v.speed')}) AS avg_speed, max({S.counted('v.speed')}) AS max_speed
FROM v JOIN w ON v.vehicleId = w.vehicleId AND v.timestamp = w.timestamp
GROUP BY w.weatherCondition
"""
