"""Vehicles that travel together: connected components of a proximity graph.

Two vehicles *meet* in a UTC minute when some reading of each in that minute
lies within the meeting distance of the other; they are *linked* when they
meet in enough distinct minutes. Groups are the connected components of the
links. Meetings come from a spatial join keyed by minute and grid cell, so
only nearby readings are ever paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..operators.spatial import near_pairs
from .base import distinct_present, feed_table, positioned, readable


def convoy_links(readings: DataFrame, meet_km: float = 0.5, min_minutes: int = 3) -> DataFrame:
    """``src, dst`` vehicle pairs (src < dst) that met in at least ``min_minutes`` distinct minutes."""
    points = (
        readable(positioned(readings))
        .select("vehicleId", F.date_trunc("minute", "timestamp").alias("minute"), "latitude", "longitude")
        .distinct()
    )
    pairs = near_pairs(points, points, meet_km, on=["minute"]).where(F.col("l_vehicleId") < F.col("r_vehicleId"))
    meetings = pairs.select(F.col("l_vehicleId").alias("src"), F.col("r_vehicleId").alias("dst"), F.col("l_minute").alias("minute")).distinct()
    return meetings.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("minutes")).where(F.col("minutes") >= min_minutes).select("src", "dst")


def convoy_groups(spark: SparkSession, folder: str, meet_km: float = 0.5, min_minutes: int = 3) -> DataFrame:
    """Each vehicle in a group of two or more that travel together: group id (its smallest
    vehicleId) and group size."""
    readings = distinct_present(feed_table(spark, folder, "vehicle"), "vehicleId", "timestamp")
    components = connected_components(convoy_links(readings, meet_km, min_minutes))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return components.join(sizes, "component").select(
        F.col("vertex").alias("vehicleId"), F.col("component").alias("group_id"), "group_size"
    )
