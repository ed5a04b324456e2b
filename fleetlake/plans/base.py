"""Shared pieces of the jobs: table loading and the row filters the jobs agree on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import FEEDS
from ..functions.geo import latitude, longitude
from ..session import prepare
from ..sources.tables import load_feed, load_routes


def feed_table(spark: SparkSession, folder: str, key: str) -> DataFrame:
    prepare(spark)
    return load_feed(spark, folder, key)


def routes_table(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return load_routes(spark, folder)


def present(*cols: str) -> Column:
    """All of the named columns are non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def distinct_present(df: DataFrame, *cols: str) -> DataFrame:
    """Rows with the named columns non-NULL, exact repeats once."""
    return df.where(present(*cols)).dropDuplicates()


def positioned(df: DataFrame, location: str = "location") -> DataFrame:
    """Add ``latitude`` and ``longitude`` from the JSON location text."""
    return df.withColumn("latitude", latitude(location)).withColumn("longitude", longitude(location))


def readable(df: DataFrame) -> DataFrame:
    """Rows whose two coordinates were read."""
    return df.where(present("latitude", "longitude"))


def all_null(columns: list[str]) -> Column:
    """Every one of the columns is NULL."""
    any_value = F.lit(False)
    for c in columns:
        any_value = any_value | F.col(c).isNotNull()
    return ~any_value


def all_feeds(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """The named common columns of the five landed tables, with each row's feed topic."""
    parts = [feed_table(spark, folder, f.name).select(F.lit(f.topic).alias("topic"), *cols) for f in FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


__all__ = [
    "all_feeds",
    "all_null",
    "distinct_present",
    "feed_table",
    "positioned",
    "present",
    "readable",
    "routes_table",
    "seconds_between",
]
