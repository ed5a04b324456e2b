"""Reading landed tables and dimensions from a folder of Parquet tables.

A table ``name`` is either a Parquet file ``<folder>/<name>.parquet`` or a
directory of that name written by a batch job or a streaming sink. Spark
honours a streaming sink's ``_spark_metadata`` log when reading the directory,
so readers only see files the sink committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..feeds import MESSAGE_SCHEMA, ROUTE_SCHEMA, feed
from ..session import prepare


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, with Spark's own schema from the Parquet footer."""
    prepare(spark)
    return spark.read.parquet(table_path(folder, name))


def load_feed(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """A landed feed table, by feed name, topic or table name, in its fixed column order."""
    f = feed(key)
    return load(spark, folder, f.table).select(*f.columns)


def load_messages(spark: SparkSession, folder: str, name: str = "feed_messages") -> DataFrame:
    """The raw topic records of the folder as a batch, in the broker envelope."""
    return load(spark, folder, name).select(*MESSAGE_SCHEMA.fieldNames())


def load_routes(spark: SparkSession, folder: str, name: str = "routes") -> DataFrame:
    return load(spark, folder, name).select(*ROUTE_SCHEMA.fieldNames())


def load_landed(spark: SparkSession, path: str, key: str) -> DataFrame:
    """A feed table written by the streaming sink at ``path`` (committed files only)."""
    prepare(spark)
    f = feed(key)
    return spark.read.schema(f.schema).parquet(path)
