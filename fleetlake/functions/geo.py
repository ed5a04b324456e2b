"""Position columns: typed coordinates from JSON text, distances, headings, arrival.

All functions return Spark column expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import one_json_value

EARTH_RADIUS_KM = 6371.0

# Eight compass words, clockwise from north, each covering 45 degrees.
COMPASS_POINTS = ["North", "North-East", "East", "South-East", "South", "South-West", "West", "North-West"]

_NUMERIC_VARIANT = "^(DOUBLE|FLOAT|BIGINT|INT|SMALLINT|TINYINT|DECIMAL).*"
# Text that is one array without arrays inside, and nothing after it.
_FLAT_ARRAY = r"^\s*\[[^\[\]]*\]\s*$"
# Array text holding anything besides plain numbers: strings, literals, nesting.
_NOT_ONLY_NUMBERS = r"^\s*\[.*[^0-9eE+\-.,\s\[\]]"


def _element(location: Column, index: int) -> Column:
    """Element ``index`` of a JSON array held as text, as a double, NULL unless a number.

    The text is read once as ``array<double>``; the element is taken from it
    when present. Only when that gives NULL and the text holds something
    besides plain numbers (a string, ``null``, ``true``, a nested value) is the
    element's own JSON type checked through a VARIANT, so the common case costs
    one parse per row.
    """
    read = F.get(F.from_json(F.when(location.rlike(_FLAT_ARRAY), location), "array<double>"), index)
    fast = F.nullif(read, F.lit(float("nan")))  # the text "NaN" is no number
    parsed = F.try_parse_json(location)
    element = F.try_variant_get(parsed, f"$[{index}]", "variant")
    is_number = F.schema_of_variant(element).rlike(_NUMERIC_VARIANT)
    slow = F.when(
        location.rlike(_NOT_ONLY_NUMBERS) & one_json_value(location) & F.schema_of_variant(parsed).startswith("ARRAY") & is_number,
        F.try_variant_get(parsed, f"$[{index}]", "double"),
    )
    return F.coalesce(fast, slow)


def latitude(location: Column | str = "location") -> Column:
    """Element 0 of the JSON ``[lat, lon]`` text; NULL for anything that is not a number."""
    return _element(F.col(location) if isinstance(location, str) else location, 0)


def longitude(location: Column | str = "location") -> Column:
    """Element 1 of the JSON ``[lat, lon]`` text; NULL for anything that is not a number."""
    return _element(F.col(location) if isinstance(location, str) else location, 1)


def with_coordinates(df, location: str = "location", lat: str = "latitude", lon: str = "longitude"):
    """Add typed ``latitude`` and ``longitude`` read from the JSON location text."""
    return df.withColumn(lat, latitude(location)).withColumn(lon, longitude(location))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def reached(position: Column, origin: Column, destination: Column) -> Column:
    """True when one axis has reached or passed the destination, coming from the origin.

    ``sign(dest - origin) * (position - dest) >= 0``: an axis whose origin equals
    its destination counts as reached. NULL when the position is NULL.
    """
    return F.signum(destination - origin) * (position - destination) >= 0


def arrived(lat: Column, lon: Column, origin_lat: Column, origin_lon: Column, dest_lat: Column, dest_lon: Column) -> Column:
    """Both axes reached or passed; never NULL (a missing position or route is false)."""
    return F.coalesce(
        reached(lat, origin_lat, dest_lat) & reached(lon, origin_lon, dest_lon),
        F.lit(False),
    )


def bearing_degrees(dlat: Column, dlon: Column) -> Column:
    """Direction of the move (dlon, dlat) in plain degree space, clockwise from north, 0 to 360."""
    return F.pmod(F.degrees(F.atan2(dlon, dlat)), F.lit(360.0))


def compass_point(dlat: Column, dlon: Column) -> Column:
    """The compass word of a move: North for [337.5, 22.5), then 45-degree sectors; NULL for no move."""
    sector = F.floor(F.pmod(bearing_degrees(dlat, dlon) + 22.5, F.lit(360.0)) / 45).cast("int")
    words = F.array(*[F.lit(w) for w in COMPASS_POINTS])
    return F.when((dlat == 0) & (dlon == 0), F.lit(None).cast("string")).otherwise(F.get(words, sector))


def grid_cell(value: Column, cells_per_degree: int) -> Column:
    """Lower edge of the grid cell holding ``value``: floor(value * n) / n."""
    return F.floor(value * cells_per_degree) / cells_per_degree
