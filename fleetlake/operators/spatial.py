"""Matching rows that lie within a distance (and optionally a time) of each other.

Right rows are keyed by grid cell (0.01 degree in each axis, longitude
wrapping at 180 degrees) plus any equality keys and time bucket; each left
row is copied to every neighbouring key that can hold a match, and each
candidate pair is then checked exactly with the haversine distance. The
longitude reach follows from the haversine formula,
``sin(dlon/2) <= sin(d/2R) / cos(lat_max)``, so it widens toward the poles
and covers every cell it must. Every true pair is found exactly once, and
the number of copies depends only on the search radius, never on how many
rows share a key, so a busy depot cell does not multiply the work.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, haversine_km

CELLS_PER_DEGREE = 100
LON_CELLS = 360 * CELLS_PER_DEGREE


def _lon_cell(lon: Column) -> Column:
    return F.pmod(F.floor(lon * CELLS_PER_DEGREE), F.lit(LON_CELLS))


def _lat_cell(lat: Column) -> Column:
    return F.floor(lat * CELLS_PER_DEGREE)


def neighbour_lon_cells(lat: Column, lon: Column, max_km: float) -> Column:
    """Longitude cells that can hold a point within ``max_km`` of (lat, lon)."""
    angle = max_km / EARTH_RADIUS_KM
    worst_lat = F.least(F.abs(lat) + F.lit(math.degrees(angle)), F.lit(90.0))
    ratio = F.lit(math.sin(angle / 2)) / F.cos(F.radians(worst_lat))
    lon_degrees = F.when(ratio >= 1, F.lit(360.0)).otherwise(F.degrees(2 * F.asin(ratio)))
    reach = F.ceil(lon_degrees * CELLS_PER_DEGREE)
    base = _lon_cell(lon)
    return F.when(reach * 2 + 1 >= LON_CELLS, F.sequence(F.lit(0), F.lit(LON_CELLS - 1))).otherwise(
        F.transform(F.sequence(-reach, reach), lambda d: F.pmod(base + d, F.lit(LON_CELLS)))
    )


def near_pairs(
    left: DataFrame,
    right: DataFrame,
    max_km: float,
    on: Sequence[str] = (),
    max_seconds: float | None = None,
    time_bucket_seconds: int | None = None,
) -> DataFrame:
    """Pairs of left and right rows within ``max_km`` (and ``max_seconds``, if given).

    Both sides carry ``latitude`` and ``longitude`` (and ``timestamp`` for a
    time limit); ``on`` columns must be equal on both sides. Output columns are
    the left columns prefixed ``l_``, the right ones prefixed ``r_``, then
    ``distance_km`` and, with a time limit, ``seconds_apart``.
    """
    angle = max_km / EARTH_RADIUS_KM
    lat_reach = math.ceil(math.degrees(angle) * CELLS_PER_DEGREE)
    l = left.select(*[F.col(c).alias(f"l_{c}") for c in left.columns])
    r = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns])
    keys = [F.col(f"l_{c}").alias(f"_k_{c}") for c in on]
    rkeys = [F.col(f"r_{c}").alias(f"_k_{c}") for c in on]
    names = [f"_k_{c}" for c in on] + ["_k_lat", "_k_lon"]
    l = l.select("*", F.explode(F.sequence(F.lit(-lat_reach), F.lit(lat_reach))).alias("_dlat"))
    l = l.select("*", F.explode(neighbour_lon_cells(F.col("l_latitude"), F.col("l_longitude"), max_km)).alias("_k_lon"))
    helpers = {"_dlat", "_k_lon", "_dt"}
    extra_l, extra_r = [], []
    if max_seconds is not None:
        bucket = time_bucket_seconds or max(1, int(max_seconds))
        t_reach = math.ceil(max_seconds / bucket)
        l = l.select("*", F.explode(F.sequence(F.lit(-t_reach), F.lit(t_reach))).alias("_dt"))
        extra_l.append((F.floor(F.unix_micros("l_timestamp") / (bucket * 1_000_000)) + F.col("_dt")).alias("_k_t"))
        extra_r.append(F.floor(F.unix_micros("r_timestamp") / (bucket * 1_000_000)).alias("_k_t"))
        names.append("_k_t")
    l = l.select(
        *[c for c in l.columns if c not in helpers], *keys, (_lat_cell(F.col("l_latitude")) + F.col("_dlat")).alias("_k_lat"), "_k_lon", *extra_l
    )
    r = r.select("*", *rkeys, _lat_cell(F.col("r_latitude")).alias("_k_lat"), _lon_cell(F.col("r_longitude")).alias("_k_lon"), *extra_r)
    j = l.join(r, names).drop(*names)
    j = j.withColumn("distance_km", haversine_km(F.col("l_latitude"), F.col("l_longitude"), F.col("r_latitude"), F.col("r_longitude")))
    cond = F.col("distance_km") <= max_km
    if max_seconds is not None:
        j = j.withColumn("seconds_apart", F.abs((F.unix_micros("r_timestamp") - F.unix_micros("l_timestamp")) / F.lit(1_000_000.0)))
        cond = cond & (F.col("seconds_apart") <= max_seconds)
    return j.where(cond)
