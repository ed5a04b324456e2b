"""Publishing keyed messages: to Kafka topics, or offline to Parquet folders by topic.

Input rows carry ``topic``, ``key`` and ``value`` (binary). Kafka's sink
batches and retries on its own; it is at-least-once, so consumers must accept
re-sent records. The offline form writes one folder per topic, readable
back as a :class:`~fleetlake.sources.messages.FileSource` topic log.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class KafkaTarget:
    bootstrap_servers: str
    extra_options: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.extra_options}


@dataclass(frozen=True)
class FolderTarget:
    """``<root>/<topic>/`` Parquet folders, one per topic."""

    root: str
    mode: str = "append"


Target = KafkaTarget | FolderTarget


def rename_topics(messages: DataFrame, topics: dict[str, str] | None) -> DataFrame:
    """Map default topic names to configured ones; unknown names pass through."""
    if not topics:
        return messages
    mapping = F.create_map(*[x for pair in topics.items() for x in (F.lit(pair[0]), F.lit(pair[1]))])
    return messages.withColumn("topic", F.coalesce(F.try_element_at(mapping, F.col("topic")), F.col("topic")))


def publish(messages: DataFrame, target: Target, checkpoint: str | None = None) -> StreamingQuery | None:
    """Write ``topic, key, value`` rows to the target; a streaming input returns its query."""
    out = messages.select("topic", "key", "value")
    if isinstance(target, KafkaTarget):
        if out.isStreaming:
            return out.writeStream.format("kafka").options(**target.options()).option("checkpointLocation", checkpoint).start()
        out.write.format("kafka").options(**target.options()).save()
        return None
    if out.isStreaming:
        return (
            out.writeStream.format("parquet")
            .partitionBy("topic")
            .option("path", target.root)
            .option("checkpointLocation", checkpoint)
            .start()
        )
    out.write.mode(target.mode).partitionBy("topic").parquet(target.root)
    return None
