"""How long planned routes will take, by the fastest way through the camera network as past drives have shown it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.paths import shortest_ways
from ..operators.spatial import near_pairs
from ..session import shared_root
from .base import feed_table, positioned, present, readable, routes_table
from .tracks import camera_drives

#: Distances in km within which a camera is looked for. Who finds one needs no wider search, so that
#: busy places, where captures lie close together, are searched closely only.
REACHES = (0.5, 5.0)


def nearest_cameras(places: DataFrame, captures: DataFrame, reaches: tuple[float, ...] = REACHES) -> DataFrame:
    """``place, cameraId``: the camera with the capture nearest to each place, if one lies within the last of ``reaches``.

    ``places`` has ``place, latitude, longitude``. Of several cameras equally near, the smallest id is taken.
    """
    taken = readable(positioned(captures.where(present("cameraId")).select("cameraId", "location").distinct()))
    taken = taken.select("cameraId", "latitude", "longitude").distinct()
    shared_root(places.sparkSession)
    found = None
    for reach in reaches:
        left = places if found is None else places.join(found, "place", "left_anti")
        near = near_pairs(left, taken, reach).groupBy(F.col("l_place").alias("place"))
        near = near.agg(F.min(F.struct("distance_km", F.col("r_cameraId").alias("cameraId"))).cameraId.alias("cameraId")).checkpoint()
        found = near if found is None else found.unionByName(near)
    return found


def route_times(routes: DataFrame, captures: DataFrame) -> DataFrame:
    """One row per route: the cameras nearest to its ends and the least sum of mean driving times between them.

    ``seconds`` is 0 between a camera and itself, and NULL where a camera is missing or past drives show no way.
    """
    drives = camera_drives(captures).where("from_camera <> to_camera")
    links = drives.groupBy(F.col("from_camera").alias("src"), F.col("to_camera").alias("dst")).agg(F.avg("seconds").alias("cost"))
    ends = [("start", "origin_lat", "origin_lon"), ("end", "dest_lat", "dest_lon")]
    rows = F.explode(F.array(*(F.struct(F.lit(e).alias("end"), F.col(a).alias("latitude"), F.col(b).alias("longitude")) for e, a, b in ends)))
    places = routes.select("vehicleId", rows.alias("p")).select(F.struct("vehicleId", "p.end").alias("place"), "p.latitude", "p.longitude")
    near = nearest_cameras(places, captures).select("place.vehicleId", "place.end", "cameraId")
    cameras = near.groupBy("vehicleId").agg(*(F.max(F.when(F.col("end") == e, F.col("cameraId"))).alias(f"{e}_camera") for e, *_ in ends))
    named = routes.select("vehicleId").join(cameras, "vehicleId", "left")
    pairs = named.select(F.col("start_camera").alias("src"), F.col("end_camera").alias("dst")).where("src <> dst")
    ways = shortest_ways(pairs, links).select(F.col("src").alias("start_camera"), F.col("dst").alias("end_camera"), "cost")
    seconds = F.when(F.col("start_camera") == F.col("end_camera"), 0.0).otherwise(F.col("cost")).alias("seconds")
    return named.join(ways, ["start_camera", "end_camera"], "left").select("vehicleId", "start_camera", "end_camera", seconds)


def estimate_route_times(spark: SparkSession, folder: str, since: str = "2026-04-01", until: str = "2026-04-29") -> DataFrame:
    """The expected time of every planned route, learnt from the camera captures from ``since`` to before ``until`` (UTC)."""
    captures = feed_table(spark, folder, "traffic").where(present("vehicleId", "cameraId"))
    timely = (F.col("timestamp") >= F.lit(since).cast("timestamp")) & (F.col("timestamp") < F.lit(until).cast("timestamp"))
    return route_times(routes_table(spark, folder), captures.where(timely))
