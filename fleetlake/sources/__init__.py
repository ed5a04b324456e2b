"""Sources and sinks: landed tables, topic logs (Kafka or files), publishing."""
from .sinks import FolderTarget, KafkaTarget, publish, rename_topics
from .tables import load, load_feed, load_landed, load_messages, load_routes, table_path

__all__ = [
    "FolderTarget",
    "KafkaTarget",
    "load",
    "load_feed",
    "load_landed",
    "load_messages",
    "load_routes",
    "publish",
    "rename_topics",
    "table_path",
]
