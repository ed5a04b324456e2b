"""Streaming ingestion: topic records -> decoded feed rows -> checkpointed Parquet.

Each feed is one narrow streaming query with no shuffle: read the topic from
its earliest offset, decode against the fixed schema, declare a 2-minute
event-time watermark, and append to ``<root>/data/<topic>`` with the
checkpoint in ``<root>/checkpoints/<topic>``. No stateful operator follows
the watermark, so it drops nothing: repeated, late and undecodable messages
all land (an undecodable one as an all-NULL row).

Exactly-once landing comes from Spark's file sink: the checkpoint records
the offsets of each micro-batch before it runs, and the sink's
``_spark_metadata`` log records the files of each committed batch. A
restarted query redoes an uncommitted batch, the sink skips batch ids it
already holds, and readers only see committed files.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import Storage, Topics
from ..feeds import FEEDS, Feed, feed
from ..operators.decode import decode
from ..sources.messages import Source, read_messages
from ..sources.tables import load_landed

WATERMARK_DELAY = "2 minutes"


class SinkInUseError(RuntimeError):
    """A new checkpoint was pointed at a sink that already holds committed batches.

    The sink would skip the new query's batch ids (they restart at zero) and
    silently lose its rows, so landing refuses to start instead.
    """


def read_feed(spark: SparkSession, source: Source, key: str | Feed, topic: str | None = None, delay: str = WATERMARK_DELAY) -> DataFrame:
    """The decoded, watermarked stream of one feed's topic, aliased by the feed's name
    (``vehicle``, ``gps``, ``traffic``, ``weather``, ``emergency``) for joins."""
    f = feed(key)
    messages = read_messages(spark, source, [topic or f.topic], stream=True)
    return decode(messages, f).withWatermark("timestamp", delay).alias(f.name)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _has_entries(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p)) and len(fs.listStatus(p)) > 0


def refuse_new_checkpoint(spark: SparkSession, table: str, checkpoint: str) -> None:
    """Raise if a table already holds batches and the checkpoint is new: its batch ids would start again at 0."""
    if not _has_entries(spark, f"{checkpoint}/offsets") and _has_entries(spark, table):
        raise SinkInUseError(f"{table} already holds committed batches but {checkpoint} is new")


def land(
    df: DataFrame,
    storage: Storage,
    topic: str,
    trigger: str | None = "availableNow",
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a decoded feed stream to ``<root>/data/<topic>``, checkpointed per topic.

    ``trigger``: ``"availableNow"`` for a bounded run that stops once caught up,
    ``None`` for Spark's default micro-batch trigger, or a processing-time
    interval such as ``"1 minute"`` to land fewer, larger files.
    """
    spark = df.sparkSession
    data, checkpoint = storage.data_path(topic), storage.checkpoint_path(topic)
    refuse_new_checkpoint(spark, f"{data}/_spark_metadata", checkpoint)
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", data)
        .option("checkpointLocation", checkpoint)
        .queryName(query_name or f"land_{topic}")
    )
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def supervise(queries: list[StreamingQuery], poll_seconds: float = 0.5, bounded: bool = True) -> None:
    """Wait on our own queries; the first failure stops the others and is raised.

    A bounded run returns once every query has finished (caught up); an
    unbounded one only returns by raising.
    """
    try:
        while True:
            for q in queries:
                err = q.exception()
                if err is not None:
                    raise err
            if bounded and not any(q.isActive for q in queries):
                for q in queries:
                    if q.exception() is not None:
                        raise q.exception()
                return
            time.sleep(poll_seconds)
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


@dataclass(frozen=True)
class IngestResult:
    storage: Storage
    topics: dict[str, str]

    def landed(self, spark: SparkSession, key: str | Feed) -> DataFrame:
        f = feed(key)
        return load_landed(spark, self.storage.data_path(self.topics[f.topic]), f)


def ingest(
    spark: SparkSession,
    source: Source,
    storage: Storage,
    feeds: tuple[Feed, ...] | list[Feed] = FEEDS,
    topics: Topics | None = None,
    bounded: bool = True,
    delay: str = WATERMARK_DELAY,
    trigger: str | None = None,
) -> IngestResult:
    """Run one landing query per feed, concurrently in this session, as one supervised job.

    Storage applies its own Hadoop settings (object-store roots only) before
    the queries start. A failure in any feed stops the others and fails the
    job; a bounded run ends only when all of them have caught up. An unbounded
    one lands a batch at each ``trigger`` interval, or as soon as it can.
    """
    topics = topics or Topics()
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    for k, v in storage.spark_conf().items():
        hadoop_conf.set(k.removeprefix("spark.hadoop."), v)
    mapping = {}
    queries = []
    try:
        for f in feeds:
            topic = topics.for_feed(f.name)
            mapping[f.topic] = topic
            stream = read_feed(spark, source, f, topic, delay)
            queries.append(land(stream, storage, topic, "availableNow" if bounded else trigger))
    except BaseException:
        for q in queries:
            q.stop()
        raise
    supervise(queries, bounded=bounded)
    return IngestResult(storage, mapping)


def landed_summary(spark: SparkSession, result: IngestResult) -> DataFrame:
    """One row per feed topic: landed rows, all-NULL rows and event-time range."""
    parts = []
    for default_topic, topic in result.topics.items():
        f = feed(default_topic)
        df = result.landed(spark, f)
        any_value = F.lit(False)
        for c in f.columns:
            any_value = any_value | F.col(c).isNotNull()
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(~any_value, 1)).alias("null_rows"),
                F.min("timestamp").alias("min_timestamp"),
                F.max("timestamp").alias("max_timestamp"),
            ).select(F.lit(topic).alias("topic"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
