"""Erasing a vehicle's history: its location records are personal data of whoever drives it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import FEEDS
from ..session import new_run_dir
from ..sources.versions import VersionedTable
from .base import feed_table


def belongs_to(vehicle: str, col: str = "vehicleId") -> Column:
    """The id is the vehicle's, in upper or lower case and with or without white space around it."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", "")) == vehicle.lower()


def erase(table: VersionedTable, vehicle: str) -> DataFrame:
    """Remove the vehicle's rows from the five landed feeds that ``table`` holds, each a group named as its table.

    All five switch in one step, while ingestion can go on appending. Parts without the vehicle stay
    as they are. Returns for each feed the rows removed and left and the vehicles left. Call
    ``table.remove_replaced()`` afterwards to delete the files that still hold the rows.
    """
    removed = table.delete(belongs_to(vehicle), {f.table: f.schema for f in FEEDS})
    version, out = table.current(), None
    for f in FEEDS:
        left = table.read_parts(version.of([f.table]), f.schema)
        row = left.agg(F.count(F.lit(1)).alias("rows_left"), F.count_distinct("vehicleId").alias("vehicles_left")).select(
            F.lit(f.table).alias("table_name"), F.lit(removed[f.table]).cast("long").alias("rows_removed"), "rows_left", "vehicles_left"
        )
        out = row if out is None else out.unionByName(row)
    return out


def erase_vehicle(spark: SparkSession, folder: str, vehicle: str = "FLT-0000000001") -> DataFrame:
    """Erase one vehicle from copies of the five landed tables; what was removed and what is left of each."""
    table = VersionedTable(spark, new_run_dir(spark, "erasure"))
    for f in FEEDS:
        table.append(feed_table(spark, folder, f.name), f.table)
    report = erase(table, vehicle)
    table.remove_replaced()
    return report


_ROWS_SQL = " UNION ALL ".join(f"SELECT '{f.table}' AS table_name, vehicleId FROM {f.table}" for f in FEEDS)
ERASE_VEHICLE_SQL = f"""
WITH r AS (SELECT table_name, vehicleId, coalesce(lower(regexp_replace(vehicleId, '^\\s+|\\s+$', '', 'g')) = 'flt-0000000001', false) AS gone
           FROM ({_ROWS_SQL}))
SELECT table_name, count(*) FILTER (WHERE gone) AS rows_removed, count(*) FILTER (WHERE NOT gone) AS rows_left,
       count(DISTINCT vehicleId) FILTER (WHERE NOT gone) AS vehicles_left
FROM r GROUP BY table_name
"""
