"""Data-quality jobs over the landed vehicle table, and table maintenance.

Validation rules have defaults that match the fleet: ids are ``FLT-`` and ten
digits, event times fall in the reporting window, positions are readable
JSON ``[lat, lon]`` arrays within range, and speeds lie between 0 and 200.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..feeds import VEHICLE, feed
from ..functions import VEHICLE_ID_PATTERN, latitude, longitude, valid_vehicle_id
from ..session import job_table, new_run_dir
from ..sources.versions import VersionedTable
from . import sqltext as S
from .base import all_null, feed_table

V = S.utc_view("vehicle_readings")


@dataclass(frozen=True)
class ReadingRules:
    window_start: dt.datetime = dt.datetime(2026, 4, 1)
    window_end: dt.datetime = dt.datetime(2026, 4, 29)
    vehicle_id_pattern: str = VEHICLE_ID_PATTERN
    min_speed: float = 0.0
    max_speed: float = 200.0


def _in_window(rules: ReadingRules) -> Column:
    start = F.lit(rules.window_start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    end = F.lit(rules.window_end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    return (F.col("timestamp") >= start) & (F.col("timestamp") < end)


def _location_ok() -> Column:
    lat, lon = latitude("location"), longitude("location")
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def _speed_ok(rules: ReadingRules) -> Column:
    s = F.col("speed")
    return F.coalesce(~F.isnan(s) & (s >= rules.min_speed) & (s <= rules.max_speed), F.lit(False))


def failure_reason(rules: ReadingRules = ReadingRules()) -> Column:
    """The first failed check of a vehicle reading, NULL when it passes every check."""
    return (
        F.when(all_null(VEHICLE.columns), "all_null")
        .when(F.col("id").isNull() | F.col("vehicleId").isNull() | F.col("timestamp").isNull(), "missing_key")
        .when(~valid_vehicle_id("vehicleId", rules.vehicle_id_pattern), "bad_vehicle_id")
        .when(~_in_window(rules), "bad_time")
        .when(~_location_ok(), "bad_location")
        .when(~_speed_ok(rules), "bad_speed")
    )


def invalid_readings_report(spark: SparkSession, folder: str, rules: ReadingRules = ReadingRules()) -> DataFrame:
    """Every landed vehicle reading that fails validation, with the first failing check."""
    r = feed_table(spark, folder, "vehicle").withColumn("reason", failure_reason(rules))
    return r.where(F.col("reason").isNotNull()).select("id", "vehicleId", "timestamp", "reason")


_LAT, _LON = S.lat(), S.lon()

INVALID_READINGS_REPORT_SQL = f"""
WITH r AS (SELECT *, {_LAT} AS la, {_LON} AS lo FROM ({V})),
     c AS (SELECT id, vehicleId, timestamp, CASE
             WHEN id IS NULL AND vehicleId IS NULL AND timestamp IS NULL AND location IS NULL AND speed IS NULL
                  AND direction IS NULL AND make IS NULL AND model IS NULL AND year IS NULL AND fuel_type IS NULL THEN 'all_null'
             WHEN id IS NULL OR vehicleId IS NULL OR timestamp IS NULL THEN 'missing_key'
             WHEN NOT regexp_full_match(vehicleId, 'FLT-[0-9]{{10}}') THEN 'bad_vehicle_id'
             WHEN timestamp < TIMESTAMP '2026-04-01' OR timestamp >= TIMESTAMP '2026-04-29' THEN 'bad_time'
             WHEN NOT coalesce(la BETWEEN -90 AND 90 AND lo BETWEEN -180 AND 180, false) THEN 'bad_location'
             WHEN NOT coalesce(NOT isnan(speed) AND speed >= 0 AND speed <= 200, false) THEN 'bad_speed'
           END AS reason FROM r)
SELECT * FROM c WHERE reason IS NOT NULL
"""


def clean_readings(readings: DataFrame, rules: ReadingRules = ReadingRules()) -> DataFrame:
    """Valid readings once each, vehicle ids trimmed and upper-cased, with typed coordinates."""
    trimmed = F.upper(F.regexp_replace(F.col("vehicleId"), r"^\s+|\s+$", ""))
    r = readings.withColumn("vehicleId", trimmed)
    r = r.where(failure_reason(rules).isNull()).dropDuplicates()
    return r.select(*VEHICLE.columns, latitude("location").alias("latitude"), longitude("location").alias("longitude"))


def clean_vehicle_readings(spark: SparkSession, folder: str, rules: ReadingRules = ReadingRules()) -> DataFrame:
    """Write the analysis-ready vehicle table as Parquet and return it as written."""
    out = new_run_dir(spark, "clean-vehicle-readings")
    clean_readings(feed_table(spark, folder, "vehicle"), rules).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


CLEAN_VEHICLE_READINGS_SQL = f"""
WITH n AS (SELECT * REPLACE (upper(regexp_replace(vehicleId, '^\\s+|\\s+$', '', 'g')) AS vehicleId) FROM ({V})),
     r AS (SELECT *, {_LAT} AS latitude, {_LON} AS longitude FROM n)
SELECT DISTINCT * FROM r
WHERE id IS NOT NULL AND vehicleId IS NOT NULL AND timestamp IS NOT NULL
  AND regexp_full_match(vehicleId, 'FLT-[0-9]{{10}}')
  AND timestamp >= TIMESTAMP '2026-04-01' AND timestamp < TIMESTAMP '2026-04-29'
  AND coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false)
  AND coalesce(NOT isnan(speed) AND speed >= 0 AND speed <= 200, false)
"""


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Each distinct reading with at least one non-NULL column, once; values unchanged."""
    return readings.where(~all_null(readings.columns)).dropDuplicates()


def distinct_vehicle_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The landed vehicle table without re-delivered copies and undecodable all-NULL rows."""
    return distinct_readings(feed_table(spark, folder, "vehicle"))


DISTINCT_VEHICLE_READINGS_SQL = f"""
SELECT DISTINCT * FROM ({V})
WHERE NOT (id IS NULL AND vehicleId IS NULL AND timestamp IS NULL AND location IS NULL AND speed IS NULL
           AND direction IS NULL AND make IS NULL AND model IS NULL AND year IS NULL AND fuel_type IS NULL)
"""


def _path_bytes(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def compact(spark: SparkSession, source: str, table: VersionedTable, key: str, target_file_bytes: int = 256 * 1024 * 1024) -> DataFrame:
    """Rewrite a landed feed table into about ``size / target_file_bytes`` files, the new version of ``table``.

    The source is read through Spark, which honours a streaming sink's commit
    log, so only committed files are read. Rows are copied unchanged (repeats and
    all-NULL rows included). Readers switch to the new files in one step, after the row
    counts before and after have been found equal.
    """
    f = feed(key)
    df = spark.read.schema(f.schema).parquet(source)
    files = max(1, -(-_path_bytes(spark, source) // target_file_bytes))
    staged = table.stage(df.coalesce(files), f.topic)
    before, after = df.count(), table.read_parts(staged, f.schema).count()
    if before != after:
        raise RuntimeError(f"compaction changed the row count: {before} -> {after}")
    table.replace(staged, f.topic)
    return table.read(f.schema, f.topic)


def compact_landed_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the landed vehicle table into fewer, larger files; the same multiset of rows."""
    source = f"{folder.rstrip('/')}/{VEHICLE.table}.parquet"
    return compact(spark, source, VersionedTable(spark, job_table(spark, "compacted-feeds")), "vehicle")


COMPACT_LANDED_FEED_SQL = f"SELECT * FROM ({V})"


DATED_READINGS = T.StructType([*VEHICLE.schema.fields, T.StructField("event_date", T.DateType(), True)])


def partition_by_day(readings: DataFrame, table: VersionedTable) -> None:
    """Make the readings, partitioned by the UTC date of their event time, the new version of ``table``.

    Rows without a time go to the NULL partition; implausible dates form
    partitions of their own. Each date is written by few tasks: as many as its
    size calls for. A rerun replaces what the table held.
    """
    dated = readings.withColumn("event_date", F.to_date("timestamp")).hint("rebalance", "event_date")
    table.replace(table.stage(dated, VEHICLE.topic, by=("event_date",)))


def partition_landed_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Re-export the landed vehicle table partitioned by event date; read back with ``event_date``."""
    table = VersionedTable(spark, job_table(spark, "readings-by-day"))
    partition_by_day(feed_table(spark, folder, "vehicle"), table)
    return table.read(DATED_READINGS)


PARTITION_LANDED_BY_DAY_SQL = f"SELECT *, CAST(timestamp AS DATE) AS event_date FROM ({V})"
