"""The jobs a deployment submits, all set up by one :class:`~fleetlake.config.FleetConfig`.

``python -m fleetlake.jobs ingest`` lands the five topics until it is stopped.
``python -m fleetlake.jobs publish FOLDER`` sends the landed tables of a folder to their topics.
``python -m fleetlake.jobs run FOLDER`` drives the planned trips of a folder, publishes their feeds and
lands them; with ``--offline`` the topics are folders below the storage root.
The configuration comes from environment variables (see ``FleetConfig.from_env``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from .config import FleetConfig
from .plans.messages import republish
from .plans.producer import fleet_messages
from .sources.messages import FileSource, KafkaSource, Source
from .sources.sinks import FolderTarget, KafkaTarget, Target, publish
from .streaming.ingest import IngestResult, ingest


def ingest_topics(spark: SparkSession, config: FleetConfig, source: Source | None = None, bounded: bool = False) -> IngestResult:
    """Land the configured topics below the configured root; ``bounded`` stops once all have caught up."""
    return ingest(
        spark,
        source or KafkaSource(config.bootstrap_servers),
        config.storage,
        topics=config.topics,
        bounded=bounded,
        delay=config.watermark_delay,
        trigger=config.trigger_interval,
    )


def publish_tables(spark: SparkSession, config: FleetConfig, folder: str, target: Target | None = None) -> None:
    """Send the five landed tables of ``folder`` to the configured topics."""
    republish(spark, folder, target or KafkaTarget(config.bootstrap_servers), config.topics)


def run_fleet(spark: SparkSession, config: FleetConfig, folder: str, offline: bool = False) -> IngestResult:
    """Publish the planned trips of ``folder`` up to each vehicle's arrival, and land all that was published."""
    topics = f"{config.storage.root}/topics"
    target = FolderTarget(topics) if offline else KafkaTarget(config.bootstrap_servers)
    publish(fleet_messages(spark, folder, config.topics), target)
    return ingest_topics(spark, config, FileSource(topics) if offline else None, bounded=True)


def main(args: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetlake.jobs", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    jobs = parser.add_subparsers(dest="job", required=True)
    jobs.add_parser("ingest", help="land the five topics").add_argument("--bounded", action="store_true", help="stop once caught up")
    jobs.add_parser("publish", help="send landed tables to their topics").add_argument("folder")
    run = jobs.add_parser("run", help="drive planned trips, publish and land their feeds")
    run.add_argument("folder")
    run.add_argument("--offline", action="store_true", help="use folders as topics")
    asked = parser.parse_args(args)
    spark, config = SparkSession.builder.appName(f"fleetlake-{asked.job}").getOrCreate(), FleetConfig.from_env()
    if asked.job == "ingest":
        ingest_topics(spark, config, bounded=asked.bounded)
    elif asked.job == "run":
        run_fleet(spark, config, asked.folder, asked.offline)
    else:
        publish_tables(spark, config, asked.folder)


if __name__ == "__main__":
    main()
