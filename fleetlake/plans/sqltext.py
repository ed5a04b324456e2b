"""SQL text pieces for the DuckDB queries that state what each job returns.

The DuckDB queries run over the same tables registered as views under
their names. Times are compared as UTC wall-clock values.
"""

from __future__ import annotations


def utc(col: str) -> str:
    return f"({col} AT TIME ZONE 'UTC')"


def json_number(col: str, index: int) -> str:
    """Element ``index`` of a JSON array text as DOUBLE, NULL unless it is a number."""
    path = f"'$[{index}]'"
    return (
        f"(CASE WHEN json_valid({col}) AND json_type({col}) = 'ARRAY' "
        f"AND json_type({col}, {path}) IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') "
        f"THEN CAST(json_extract({col}, {path}) AS DOUBLE) END)"
    )


def lat(col: str = "location") -> str:
    return json_number(col, 0)


def lon(col: str = "location") -> str:
    return json_number(col, 1)


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"(2 * 6371.0 * asin(sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"
    )


def counted(col: str) -> str:
    """NULL for NULL and NaN."""
    return f"(CASE WHEN NOT isnan({col}) THEN {col} END)"


def utc_view(table: str, extra: str = "") -> str:
    """SELECT of a landed table with its timestamp as a UTC wall-clock value."""
    return f"SELECT * REPLACE ({utc('timestamp')} AS timestamp){extra} FROM {table}"


def seconds(later: str, earlier: str) -> str:
    return f"((epoch_us({later}) - epoch_us({earlier})) / 1e6)"
