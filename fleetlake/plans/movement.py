"""Movement reports that follow each vehicle's readings in time order.

Every report here needs "the reading before" or a running value per vehicle.
They use :mod:`fleetlake.operators.sequence`, which scans each vehicle in
hour-sized pieces in parallel and carries values across the hour edges, so
a vehicle with a very large share of the readings is not scanned by one
task. Readings are ordered by timestamp, then id (NULL first), then the
remaining columns, which makes the order total on distinct readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..feeds import VEHICLE
from ..functions import compass_point, counted, haversine_km
from ..operators.sequence import hour_bucket, latest_before, layout, previous_row
from ..operators.spread import spread_join
from ..operators.trips import ROUTE_COLUMNS, arrival_flag
from . import sqltext as S
from .base import distinct_present, feed_table, positioned, present, readable, routes_table, seconds_between

V = S.utc_view("vehicle_readings")
ORDER = VEHICLE.columns[2:3] + VEHICLE.columns[0:1] + VEHICLE.columns[3:]
SQL_ORDER = "timestamp, id NULLS FIRST, location NULLS FIRST, speed NULLS FIRST, direction NULLS FIRST, make NULLS FIRST, model NULLS FIRST, year NULLS FIRST, fuel_type NULLS FIRST"


HOUR = "_hour"


def _by_vehicle_hour(spark: SparkSession, folder: str, coordinates: bool = False) -> DataFrame:
    """Distinct vehicle readings with a vehicleId and timestamp (and typed coordinates),
    laid out once by (vehicle, event hour).

    De-duplication and parsing happen before the layout shuffle, so every later
    step of a report (ordered passes and their per-hour carry tables) reads
    the same shuffle output instead of recomputing them.
    """
    r = distinct_present(feed_table(spark, folder, "vehicle"), "vehicleId", "timestamp")
    if coordinates:
        r = positioned(r)
    return layout(r, ["vehicleId"], hour_bucket(), HOUR)


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct vehicle readings with typed coordinates, laid out by (vehicle, event hour)."""
    return _by_vehicle_hour(spark, folder, coordinates=True)


def _with_legs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """All rows, with ``leg_km`` on readable rows: the distance from the previous readable row
    of the same keys (NULL for the first one, and on unreadable rows). One ordered pass."""
    fix = present("latitude", "longitude")
    out = latest_before(rows, keys, ORDER, HOUR, {"_fix": (["latitude", "longitude"], fix)})
    leg = haversine_km(F.col("_fix.latitude"), F.col("_fix.longitude"), F.col("latitude"), F.col("longitude"))
    return out.withColumn("leg_km", F.when(fix, leg)).drop("_fix")


def _legs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Readable rows with the previous readable row's ``prev_latitude``, ``prev_longitude``,
    ``prev_timestamp`` and the distance ``leg_km`` from it."""
    p = previous_row(readable(rows), keys, ORDER, HOUR, ["latitude", "longitude", "timestamp"])
    return p.withColumn("leg_km", haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude")))


def reporting_gaps(spark: SparkSession, folder: str, max_gap_seconds: float = 120.0) -> DataFrame:
    """Silences longer than ``max_gap_seconds`` between a vehicle's consecutive distinct timestamps."""
    r = feed_table(spark, folder, "vehicle").where(present("vehicleId", "timestamp")).select("vehicleId", "timestamp").distinct()
    r = layout(r, ["vehicleId"], hour_bucket(), HOUR)
    p = previous_row(r, ["vehicleId"], ["timestamp"], HOUR, ["timestamp"])
    gap = seconds_between(F.col("timestamp"), F.col("prev_timestamp"))
    return p.where(gap > max_gap_seconds).select(
        "vehicleId", F.col("prev_timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end"), gap.alias("gap_seconds")
    )


REPORTING_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT vehicleId, timestamp FROM ({V}) WHERE vehicleId IS NOT NULL AND timestamp IS NOT NULL),
     l AS (SELECT vehicleId, lag(timestamp) OVER (PARTITION BY vehicleId ORDER BY timestamp) AS gap_start, timestamp AS gap_end FROM d)
SELECT vehicleId, gap_start, gap_end, {S.seconds('gap_end', 'gap_start')} AS gap_seconds
FROM l WHERE gap_start IS NOT NULL AND {S.seconds('gap_end', 'gap_start')} > 120
"""


def speeding_episodes(spark: SparkSession, folder: str, limit: float = 35.0) -> DataFrame:
    """Maximal runs of consecutive readings above the speed limit, per vehicle.

    A reading at or below the limit, or with a NULL or NaN speed, ends a run.
    The readings of one run share the latest non-speeding reading before them,
    so a single ordered pass labels every run, which is then aggregated.
    """
    r = _by_vehicle_hour(spark, folder)
    fast = F.coalesce(counted("speed") > limit, F.lit(False))
    r = r.withColumn("_fast", fast)
    e = latest_before(r, ["vehicleId"], ORDER, HOUR, {"_breaker": ([], ~F.col("_fast"))})
    return (
        e.where("_fast")
        .groupBy("vehicleId", "_breaker")
        .agg(
            F.min("timestamp").alias("start_ts"),
            F.max("timestamp").alias("end_ts"),
            F.count(F.lit(1)).alias("readings"),
            F.max("speed").alias("max_speed"),
        )
        .drop("_breaker")
    )


SPEEDING_EPISODES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({V}) WHERE vehicleId IS NOT NULL AND timestamp IS NOT NULL),
     f AS (SELECT *, coalesce(speed > 35 AND NOT isnan(speed), false) AS fast FROM r),
     l AS (SELECT *, lag(fast) OVER (PARTITION BY vehicleId ORDER BY {SQL_ORDER}) AS pf FROM f),
     s AS (SELECT *, sum(CASE WHEN fast AND NOT coalesce(pf, false) THEN 1 ELSE 0 END)
                     OVER (PARTITION BY vehicleId ORDER BY {SQL_ORDER} ROWS UNBOUNDED PRECEDING) AS ep FROM l)
SELECT vehicleId, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*) AS readings, max(speed) AS max_speed
FROM s WHERE fast GROUP BY vehicleId, ep
"""


def trip_sessions(spark: SparkSession, folder: str, gap_minutes: float = 10.0) -> DataFrame:
    """Driving sessions split by silences longer than the gap, with readings and distance driven.

    One ordered pass per (vehicle, hour) finds, for each reading, the previous
    reading and the latest session start inside the hour, and the previous
    readable position. A small table with one row per (vehicle, hour) then
    decides whether each hour's first reading starts a session and which
    session is still open when the hour begins; one join brings that back.
    A leg counts when its earlier position lies in the same session, that is
    at or after the session's start.
    """
    gap = gap_minutes * 60
    keys, order = ["vehicleId", HOUR], ORDER
    r = _readings(spark, folder)
    fix = present("latitude", "longitude")
    fix_rec = F.when(fix, F.struct(*[F.col(c) for c in order], "latitude", "longitude"))
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w = r.select("*", F.lag("timestamp").over(Window.partitionBy(*keys).orderBy(*order)).alias("_prev_in"), F.max(fix_rec).over(before).alias("_fix_in"))
    inner_start = F.col("_prev_in").isNotNull() & (seconds_between(F.col("timestamp"), F.col("_prev_in")) > gap)
    w = w.withColumn("_start_in", F.max(F.when(inner_start, F.col("timestamp"))).over(upto))
    hours = w.groupBy(*keys).agg(
        F.min("timestamp").alias("_first_ts"),
        F.max("timestamp").alias("_last_ts"),
        F.max("_start_in").alias("_inner_start"),
        F.max(fix_rec).alias("_last_fix"),
    )
    by_hour = Window.partitionBy("vehicleId").orderBy(HOUR)
    earlier = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("_last_ts").over(by_hour)
    first_start = prev_last.isNull() | (seconds_between(F.col("_first_ts"), prev_last) > gap)
    hours = hours.select("*", first_start.alias("_first_start"), F.max("_last_fix").over(earlier).alias("_fix_carry"))
    hour_start = F.greatest(F.col("_inner_start"), F.when(F.col("_first_start"), F.col("_first_ts")))
    hours = hours.select(
        *keys, "_first_ts", "_first_start", "_fix_carry", F.max(hour_start).over(earlier).alias("_start_carry")
    )
    j = w.join(hours, keys, "left")
    session_start = F.greatest(F.col("_start_in"), F.when(F.col("_first_start"), F.col("_first_ts")), F.col("_start_carry"))
    j = j.withColumn("session_start", session_start).withColumn("_fix", F.coalesce(F.col("_fix_in"), F.col("_fix_carry")))
    leg = haversine_km(F.col("_fix.latitude"), F.col("_fix.longitude"), F.col("latitude"), F.col("longitude"))
    j = j.withColumn("leg_km", F.when(fix & (F.col("_fix.timestamp") >= F.col("session_start")), leg))
    return j.groupBy("vehicleId", "session_start").agg(
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(F.sum("leg_km"), F.lit(0.0)).alias("distance_km"),
    )


_POS = f"{S.lat()} AS la, {S.lon()} AS lo"

TRIP_SESSIONS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({V}) WHERE vehicleId IS NOT NULL AND timestamp IS NOT NULL),
     p AS (SELECT *, {_POS} FROM r),
     l AS (SELECT *, lag(timestamp) OVER (PARTITION BY vehicleId ORDER BY {SQL_ORDER}) AS pt FROM p),
     s AS (SELECT *, max(CASE WHEN pt IS NULL OR {S.seconds('timestamp', 'pt')} > 600 THEN timestamp END)
                     OVER (PARTITION BY vehicleId ORDER BY {SQL_ORDER} ROWS UNBOUNDED PRECEDING) AS session_start FROM l),
     g AS (SELECT vehicleId, session_start, la, lo,
                  lag(la) OVER w AS pla, lag(lo) OVER w AS plo
           FROM s WHERE la IS NOT NULL AND lo IS NOT NULL
           WINDOW w AS (PARTITION BY vehicleId, session_start ORDER BY {SQL_ORDER})),
     d AS (SELECT vehicleId, session_start, sum({S.haversine('pla', 'plo', 'la', 'lo')}) AS km FROM g GROUP BY 1, 2),
     a AS (SELECT vehicleId, session_start, max(timestamp) AS session_end, count(*) AS readings FROM s GROUP BY 1, 2)
SELECT a.vehicleId, a.session_start, a.session_end, a.readings, coalesce(d.km, 0.0) AS distance_km
FROM a LEFT JOIN d USING (vehicleId, session_start)
"""


def daily_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and distance driven per vehicle and UTC day; legs across midnight count nowhere."""
    r = _readings(spark, folder).withColumn("day", F.to_date("timestamp"))
    legs = _with_legs(r, ["vehicleId", "day"])
    return legs.groupBy("vehicleId", "day").agg(
        F.count(F.lit(1)).alias("readings"), F.coalesce(F.sum("leg_km"), F.lit(0.0)).alias("distance_km")
    )


DAILY_DISTANCE_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({V}) WHERE vehicleId IS NOT NULL AND timestamp IS NOT NULL),
     p AS (SELECT *, {_POS}, CAST(timestamp AS DATE) AS day FROM r),
     g AS (SELECT vehicleId, day, la, lo, lag(la) OVER w AS pla, lag(lo) OVER w AS plo
           FROM p WHERE la IS NOT NULL AND lo IS NOT NULL
           WINDOW w AS (PARTITION BY vehicleId, day ORDER BY {SQL_ORDER})),
     d AS (SELECT vehicleId, day, sum({S.haversine('pla', 'plo', 'la', 'lo')}) AS km FROM g GROUP BY 1, 2),
     a AS (SELECT vehicleId, day, count(*) AS readings FROM p GROUP BY 1, 2)
SELECT a.vehicleId, a.day, a.readings, coalesce(d.km, 0.0) AS distance_km FROM a LEFT JOIN d USING (vehicleId, day)
"""


def speed_from_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Speed derived from each readable reading's distance and time since the vehicle's previous one."""
    legs = _legs(_readings(spark, folder), ["vehicleId"]).where(F.col("prev_timestamp").isNotNull())
    secs = seconds_between(F.col("timestamp"), F.col("prev_timestamp"))
    return legs.select(
        "id",
        "vehicleId",
        "timestamp",
        secs.alias("seconds"),
        F.col("leg_km").alias("km"),
        F.when(secs != 0, F.col("leg_km") / (secs / 3600.0)).alias("derived_kmh"),
        "speed",
    )


SPEED_FROM_POSITIONS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({V}) WHERE vehicleId IS NOT NULL AND timestamp IS NOT NULL),
     p AS (SELECT *, {_POS} FROM r),
     g AS (SELECT *, lag(la) OVER w AS pla, lag(lo) OVER w AS plo, lag(timestamp) OVER w AS pt
           FROM p WHERE la IS NOT NULL AND lo IS NOT NULL
           WINDOW w AS (PARTITION BY vehicleId ORDER BY {SQL_ORDER})),
     x AS (SELECT id, vehicleId, timestamp, {S.seconds('timestamp', 'pt')} AS seconds,
                  {S.haversine('pla', 'plo', 'la', 'lo')} AS km, speed FROM g WHERE pt IS NOT NULL)
SELECT id, vehicleId, timestamp, seconds, km, CASE WHEN seconds <> 0 THEN km / (seconds / 3600.0) END AS derived_kmh, speed FROM x
"""


def trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle: time span, readings, distance driven, straight-line route length and arrival."""
    r = _readings(spark, folder)
    routes = routes_table(spark, folder)
    legs = spread_join(_with_legs(r, ["vehicleId"]), routes.select("vehicleId", *ROUTE_COLUMNS), "vehicleId", "left")
    agg = legs.groupBy("vehicleId").agg(
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(F.sum("leg_km"), F.lit(0.0)).alias("distance_km"),
        F.max(arrival_flag()).alias("arrived"),
    )
    route_km = haversine_km(F.col("origin_lat"), F.col("origin_lon"), F.col("dest_lat"), F.col("dest_lon"))
    out = agg.join(routes.select("vehicleId", route_km.alias("route_km")), "vehicleId", "left")
    return out.select("vehicleId", "first_ts", "last_ts", "readings", "distance_km", "route_km", "arrived")


TRIP_SUMMARY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({V}) WHERE vehicleId IS NOT NULL AND timestamp IS NOT NULL),
     p AS (SELECT *, {_POS} FROM r),
     g AS (SELECT vehicleId, la, lo, lag(la) OVER w AS pla, lag(lo) OVER w AS plo
           FROM p WHERE la IS NOT NULL AND lo IS NOT NULL WINDOW w AS (PARTITION BY vehicleId ORDER BY {SQL_ORDER})),
     d AS (SELECT vehicleId, sum({S.haversine('pla', 'plo', 'la', 'lo')}) AS km FROM g GROUP BY 1),
     a AS (SELECT p.vehicleId, min(timestamp) AS first_ts, max(timestamp) AS last_ts, count(*) AS readings,
                  coalesce(bool_or(sign(o.dest_lat - o.origin_lat) * (p.la - o.dest_lat) >= 0
                                   AND sign(o.dest_lon - o.origin_lon) * (p.lo - o.dest_lon) >= 0), false) AS arrived
           FROM p LEFT JOIN routes o USING (vehicleId) GROUP BY 1)
SELECT a.vehicleId, a.first_ts, a.last_ts, a.readings, coalesce(d.km, 0.0) AS distance_km,
       {S.haversine('o.origin_lat', 'o.origin_lon', 'o.dest_lat', 'o.dest_lon')} AS route_km, a.arrived
FROM a LEFT JOIN d USING (vehicleId) LEFT JOIN routes o USING (vehicleId)
"""


def heading_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Each reported direction beside the compass heading implied by the previous readable position."""
    legs = _legs(_readings(spark, folder), ["vehicleId"]).where(F.col("prev_timestamp").isNotNull())
    computed = compass_point(F.col("latitude") - F.col("prev_latitude"), F.col("longitude") - F.col("prev_longitude"))
    return legs.select(
        "id",
        "vehicleId",
        "timestamp",
        "direction",
        computed.alias("computed_direction"),
        (F.col("direction") == computed).alias("matches"),
    )
