"""Streaming landing, restarts, supervision and stateful operators on small rows built here."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from fleetlake.feeds import EMERGENCY, MESSAGE_SCHEMA, VEHICLE
from fleetlake.plans import live
from fleetlake.sources.tables import load_messages
from fleetlake.streaming import stateful as st
from fleetlake.streaming.ingest import SinkInUseError
from support import assert_same_rows, rows_of_spark

T0 = dt.datetime(2026, 4, 2, 8, 0, 0)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="fleetlake-test-")


def message(topic, offset, value, partition=0):
    return (None if value is None else b"k", None if value is None else value.encode("utf-8"), topic, partition, offset, T0, 0)


def vehicle_value(rid, minute, **extra):
    # Made-up vehicle record for the test.
    body = {"id": rid, "vehicleId": "FLT-0000000001", "timestamp": (T0 + dt.timedelta(minutes=minute)).isoformat(), "speed": 10.5}
    body.update(extra)
    return json.dumps(body)


def deliver(spark, folder, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def landed_ids(spark, storage):
    return sorted((r.id or "NULL") for r in spark.read.schema(VEHICLE.schema).parquet(storage.data_path("vehicle_data")).collect())


def test_incident_merge_does_not_depend_on_batches(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    reports = spark.read.parquet(os.path.join(folder, "incident_reports.parquet")).select(*EMERGENCY.columns)
    root = scratch()
    # Several files, one per micro-batch, in an order unrelated to event time.
    reports.repartition(5, "id").write.parquet(f"{root}/in")
    stream = spark.readStream.schema(EMERGENCY.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
    table = st.ChangeTable(f"{root}/table", ("incidentId",))
    st.run(table.start(st.incident_state_updates(stream), f"{root}/ck"))
    merged = table.read(spark, st.INCIDENT_STATE_SCHEMA)
    from fleetlake.plans.incidents import latest_state

    expected = latest_state(reports.dropDuplicates().where(F.col("incidentId").isNotNull()))
    assert_same_rows(rows_of_spark(merged), rows_of_spark(expected))
    assert len(os.listdir(f"{root}/table/updates")) >= 2


def test_live_tables_match_duckdb(spark):
    from support import assert_matches_sql, duck

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches_sql(live.vehicle_latest_position(spark, folder), duck(folder), live.VEHICLE_LATEST_POSITION_SQL)
    assert_matches_sql(live.merge_incident_status(spark, folder), duck(folder), live.MERGE_INCIDENT_STATUS_SQL)


def test_dedupe_within_watermark_keeps_undecodable_rows(spark):
    # Made-up messages: a re-sent record, two undecodable ones and another record.
    root = scratch()
    log = f"{root}/log"
    deliver(spark, log, [
        message("vehicle_data", 0, vehicle_value("a", 0)),
        message("vehicle_data", 1, vehicle_value("a", 0)),
        message("vehicle_data", 2, "not json"),
        message("vehicle_data", 3, "not json"),
        message("vehicle_data", 4, vehicle_value("b", 1)),
    ])
    stream = live.decoded_stream(spark.readStream.schema(MESSAGE_SCHEMA).parquet(log), "vehicle", keep=("partition", "offset"))
    st.run(st.append_to(st.dedupe_within_watermark(stream), f"{root}/out", f"{root}/ck"))
    out = spark.read.schema(VEHICLE.schema).parquet(f"{root}/out")
    assert out.columns == VEHICLE.columns
    assert sorted((r.id or "NULL") for r in out.collect()) == ["NULL", "NULL", "a", "b"]


def test_change_table_snapshots(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    reports = spark.read.parquet(os.path.join(folder, "incident_reports.parquet")).select(*EMERGENCY.columns)
    root = scratch()
    parts = reports.randomSplit([1.0, 1.0, 1.0], seed=3)
    table = st.ChangeTable(f"{root}/table", ("incidentId",))
    for i, part in enumerate(parts):
        part.repartition(2).write.parquet(f"{root}/in/part{i}")
        stream = spark.readStream.schema(EMERGENCY.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(f"{root}/in")
        st.run(table.start(st.incident_state_updates(stream), f"{root}/ck"))
        if i == 1:
            assert table.compact(spark, st.INCIDENT_STATE_SCHEMA) is not None
    from fleetlake.plans.incidents import latest_state

    expected = latest_state(reports.dropDuplicates().where(F.col("incidentId").isNotNull()))
    assert_same_rows(rows_of_spark(table.read(spark, st.INCIDENT_STATE_SCHEMA)), rows_of_spark(expected))
    assert os.listdir(f"{root}/table/snapshots")


def test_only_clocks_far_from_all_others_are_broken(spark):
    """Made-up times: two quiet months, then busy days, and clocks that were reset or run a year ahead."""
    quiet = [T0 + dt.timedelta(days=20 * i) for i in range(4)]
    busy = [T0 + dt.timedelta(days=70, minutes=i) for i in range(2000)]
    broken = [dt.datetime(1970, 1, 1, 5), T0 + dt.timedelta(days=365), T0 + dt.timedelta(days=435), None]
    readings = spark.createDataFrame([(t,) for t in quiet + busy + broken], "timestamp timestamp")
    kept = readings.where(st.plausible_time(*live.clock_range(readings)))
    assert sorted(r[0] for r in kept.collect()) == quiet + busy
    assert readings.where("false").where(st.plausible_time(*live.clock_range(readings.where("false")))).count() == 0


def test_clocks_are_judged_by_arrival(spark):
    """Made-up records: the rule moves along with the broker's clock, whatever came before."""
    late = [T0 + dt.timedelta(days=400, hours=h) for h in (0, 23, -23, 25, -9000)] + [None]
    records = spark.createDataFrame([(t, T0 + dt.timedelta(days=400)) for t in late], "timestamp timestamp, broker_time timestamp")
    assert [r[0] for r in records.select(st.clock_agrees(F.col("broker_time"))).collect()] == [True, True, True, False, False, False]


def broker_order(spark, scale, topics, batches=8):
    """The topics' messages as a stream of several micro-batches in broker order."""
    root = scratch()
    log = load_messages(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)).where(F.col("topic").isin(topics))
    cuts = log.selectExpr(f"percentile_approx(timestamp, array({','.join(str(i / batches) for i in range(1, batches))})) AS c").first().c
    for i, (low, high) in enumerate(zip([None, *cuts], [*cuts, None])):
        part = log.where((F.lit(low is None) | (F.col("timestamp") > F.lit(low))) & (F.lit(high is None) | (F.col("timestamp") <= F.lit(high))))
        part.coalesce(1).write.mode("append").parquet(f"{root}/log/part={i}")
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
    return root, log, lambda topic: stream.parquet(f"{root}/log").where(F.col("topic") == topic)


def test_dedupe_keeps_every_id_over_several_batches(spark):
    """The log holds clocks a year ahead and records that arrive hours late."""
    root, log, stream = broker_order(spark, "sf0.01", ["vehicle_data"])
    readings = live.decoded_stream(stream("vehicle_data"), "vehicle", keep=("partition", "offset"))
    st.run(st.append_to(st.dedupe_within_watermark(readings), f"{root}/out", f"{root}/ck"))
    out = spark.read.schema(VEHICLE.schema).parquet(f"{root}/out")
    want = live.decoded_stream(log, "vehicle").where("id IS NOT NULL").select("id").distinct()
    assert want.exceptAll(out.select("id").distinct()).count() == 0


def test_weather_joins_every_tick_over_several_batches(spark):
    root, log, stream = broker_order(spark, "sf0.01", ["vehicle_data", "weather_data"])
    streams = [live.decoded_stream(stream(t), k) for t, k in (("vehicle_data", "vehicle"), ("weather_data", "weather"))]
    st.run(st.append_to(joined := st.vehicle_weather_join(*streams), f"{root}/out", f"{root}/ck"))
    found = spark.read.schema(joined.schema).parquet(f"{root}/out")
    v, w = (live.decoded_stream(log.where(F.col("topic") == t), k) for t, k in (("vehicle_data", "vehicle"), ("weather_data", "weather")))
    near = F.abs(v.broker_time.cast("double") - w.broker_time.cast("double")) <= 6 * 3600
    want = v.join(w, (v.vehicleId == w.vehicleId) & (v.timestamp == w.timestamp) & near).select(v.id, v.vehicleId, w.temperature)
    assert want.count() > 100
    assert_same_rows(rows_of_spark(found.select("id", "vehicleId", "temperature")), rows_of_spark(want))


def test_a_batch_written_but_not_committed_runs_again(spark):
    root, log, stream = broker_order(spark, "odd", ["vehicle_data"], batches=3)
    table = st.ChangeTable(f"{root}/table", ("topic", "hour"))
    updates = lambda: st.hourly_feed_count_updates(stream("vehicle_data"))
    st.run(table.start(updates(), f"{root}/ck"))
    before = rows_of_spark(table.read(spark, st.HOURLY_COUNT_SCHEMA))
    commits = sorted((f for f in os.listdir(f"{root}/ck/commits") if f.isdigit()), key=int)
    for name in (commits[-1], f".{commits[-1]}.crc"):  # as if the job had stopped just before this commit
        os.remove(f"{root}/ck/commits/{name}")
    st.run(table.start(updates(), f"{root}/ck"))
    assert_same_rows(rows_of_spark(table.read(spark, st.HOURLY_COUNT_SCHEMA)), before)
    with pytest.raises(SinkInUseError):
        table.start(updates(), f"{root}/new-checkpoint")
    # A batch that is still being written has files but no success marker.
    spark.createDataFrame([("vehicle_data", before[0][1], 999999, 0)], st.HOURLY_COUNT_SCHEMA).write.parquet(f"{root}/table/updates/batch=99")
    os.remove(f"{root}/table/updates/batch=99/_SUCCESS")
    assert_same_rows(rows_of_spark(table.read(spark, st.HOURLY_COUNT_SCHEMA)), before)


class _State:
    """State of one vehicle, in memory."""

    def __init__(self):
        self.entries = []

    def exists(self):
        return bool(self.entries)

    def get(self):
        return iter(list(self.entries))

    def clear(self):
        self.entries = []

    def appendList(self, entries):
        self.entries += entries

    def update(self, entry):
        self.entries = [entry]
