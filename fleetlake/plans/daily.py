"""One record per vehicle and day over all five feeds, stored by day.

New messages can belong to any day. Only the days they touch are worked out again, from
all rows of those days, and only these days' files are replaced.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..feeds import FEEDS, TOPICS
from ..operators.decode import decode_topics
from ..session import new_run_dir
from ..sources.tables import load_messages
from ..sources.versions import VersionedTable
from . import sqltext as S
from .base import feed_table, present

DAILY_LOG = T.StructType(
    [
        T.StructField("vehicleId", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("ticks", T.LongType()),
        T.StructField("mean_speed", T.DoubleType()),
        T.StructField("max_speed", T.DoubleType()),
        T.StructField("mean_temperature", T.DoubleType()),
        T.StructField("max_air_quality", T.DoubleType()),
        T.StructField("cameras", T.LongType()),
        T.StructField("incidents", T.LongType()),
    ]
)
#: What the log takes from each feed.
_MEASURES = {"vehicle": ["speed"], "gps": [], "traffic": ["cameraId"], "weather": ["temperature", "airQualityIndex"], "emergency": ["incidentId", "type"]}
_TYPES = {"speed": "double", "cameraId": "string", "temperature": "double", "airQualityIndex": "double", "incidentId": "string", "type": "string"}


def daily_rows(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of all feeds that the log counts, each once: feed, vehicle, day, time and measures.

    Rows of a feed are the same if every column is equal; two hashes stand for the columns that are not kept.
    """
    out = None
    for name, rows in feeds.items():
        whole = F.struct(*rows.columns)
        kept = [F.col(c) if c in _MEASURES[name] else F.lit(None).cast(t).alias(c) for c, t in _TYPES.items()]
        part = rows.where(present("vehicleId", "timestamp")).select(
            F.lit(name).alias("feed"), "vehicleId", F.to_date("timestamp").alias("day"), "timestamp", *kept,
            F.xxhash64(whole).alias("_h1"), F.md5(F.to_json(whole)).alias("_h2"),
        )
        out = part if out is None else out.unionByName(part)
    return out.dropDuplicates()


def summarise_days(rows: DataFrame) -> DataFrame:
    """One row per vehicle and day from the rows of :func:`daily_rows`; NULL and NaN measures are ignored."""

    def known(name: str):
        return F.nanvl(name, F.lit(None).cast("double"))

    reported = F.when(F.col("type") != "None", F.col("incidentId"))
    return rows.groupBy("vehicleId", "day").agg(
        F.count_distinct("timestamp").alias("ticks"),
        F.avg(known("speed")).alias("mean_speed"),
        F.max(known("speed")).alias("max_speed"),
        F.avg(known("temperature")).alias("mean_temperature"),
        F.max(known("airQualityIndex")).alias("max_air_quality"),
        F.count_distinct("cameraId").alias("cameras"),
        F.count_distinct(reported).alias("incidents"),
    )


def _on(days: Sequence[dt.date]) -> Column:
    """The timestamp lies on one of the days, as ranges that a scan can use to pass over files."""
    ranges: list[list[dt.date]] = []
    for day in sorted(days):
        if ranges and ranges[-1][1] == day:
            ranges[-1][1] += dt.timedelta(1)
        else:
            ranges.append([day, day + dt.timedelta(1)])
    bounds = [[F.lit(d.isoformat()).cast("timestamp") for d in r] for r in ranges]
    return reduce(or_, [(F.col("timestamp") >= low) & (F.col("timestamp") < high) for low, high in bounds], F.lit(False))


def restate_days(table: VersionedTable, feeds: Mapping[str, DataFrame], new: Mapping[str, DataFrame] | None = None) -> list[dt.date]:
    """Bring the log in ``table`` up to date with the feeds' rows, and return the days whose files were replaced.

    ``new`` are the rows that have come in since the last time, all of which ``feeds`` has too. Only their
    days are read and replaced; without ``new`` the whole log is.
    """
    if new is None:
        table.replace(_stage_days(table, feeds))
        return []
    times = [rows.where(present("vehicleId", "timestamp")).select(F.to_date("timestamp").alias("day")) for rows in new.values()]
    days = [r.day for r in reduce(DataFrame.union, times).distinct().collect()]
    if days:
        touched = {name: rows.where(_on(days)) for name, rows in feeds.items()}
        table.replace(_stage_days(table, touched), *map(str, days))
    return sorted(days)


def _stage_days(table: VersionedTable, feeds: Mapping[str, DataFrame]) -> list[str]:
    """Writes the log of the feeds' rows as one part for each day, in few files."""
    return table.stage(summarise_days(daily_rows(feeds)).hint("rebalance", "day"), F.col("day").cast("string"))


def daily_vehicle_log(spark: SparkSession, folder: str) -> DataFrame:
    """The daily log of the landed history, with the days restated that the topics' messages touch."""
    table = VersionedTable(spark, new_run_dir(spark, "daily-log"))
    history = {f.name: feed_table(spark, folder, f.name) for f in FEEDS}
    restate_days(table, history)
    arrived = VersionedTable(spark, new_run_dir(spark, "daily-log-messages"))
    messages = load_messages(spark, folder).where(F.col("topic").isin(list(TOPICS)))
    arrived.append(decode_topics(messages, keep=("topic",)), F.col("topic"))
    new = {f.name: arrived.read(f.schema, f.topic) for f in FEEDS}
    restate_days(table, {name: rows.unionByName(new[name]) for name, rows in history.items()}, new)
    return table.read(DAILY_LOG)


_FIELDS = "vehicleId, CAST(timestamp AS DATE) AS day, timestamp AS t"
_PARTS = {
    "vehicle_readings": "speed, NULL AS temp, NULL AS air, NULL AS cam, NULL AS inc",
    "gps_readings": "NULL, NULL, NULL, NULL, NULL",
    "camera_captures": "NULL, NULL, NULL, cameraId, NULL",
    "weather_readings": "NULL, temperature, airQualityIndex, NULL, NULL",
    "incident_reports": "NULL, NULL, NULL, NULL, CASE WHEN type <> 'None' THEN incidentId END",
}
#: Over feed tables that already hold the decoded messages.
DAILY_VEHICLE_LOG_SQL = f"""
WITH r AS ({' UNION ALL '.join(f"SELECT {_FIELDS}, {c} FROM (SELECT DISTINCT * FROM ({S.utc_view(t)}))" for t, c in _PARTS.items())})
SELECT vehicleId, day, count(DISTINCT t) AS ticks, avg(speed) FILTER (WHERE NOT isnan(speed)) AS mean_speed,
       max(speed) FILTER (WHERE NOT isnan(speed)) AS max_speed, avg(temp) FILTER (WHERE NOT isnan(temp)) AS mean_temperature,
       max(air) FILTER (WHERE NOT isnan(air)) AS max_air_quality, count(DISTINCT cam) AS cameras, count(DISTINCT inc) AS incidents
FROM r WHERE vehicleId IS NOT NULL AND t IS NOT NULL GROUP BY vehicleId, day
"""
