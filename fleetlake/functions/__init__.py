"""Column expressions shared by the operators: geometry, text, counted values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .geo import (
    COMPASS_POINTS,
    EARTH_RADIUS_KM,
    arrived,
    bearing_degrees,
    compass_point,
    grid_cell,
    haversine_km,
    latitude,
    longitude,
    reached,
    with_coordinates,
)
from .text import VEHICLE_ID_PATTERN, md5_hex, one_json_value, utf8_text, valid_vehicle_id


def counted(col: Column | str) -> Column:
    """The value when it is neither NULL nor NaN, else NULL, so aggregates skip it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


__all__ = [
    "COMPASS_POINTS",
    "EARTH_RADIUS_KM",
    "VEHICLE_ID_PATTERN",
    "arrived",
    "bearing_degrees",
    "compass_point",
    "counted",
    "grid_cell",
    "haversine_km",
    "latitude",
    "longitude",
    "md5_hex",
    "one_json_value",
    "reached",
    "utf8_text",
    "valid_vehicle_id",
    "with_coordinates",
]
