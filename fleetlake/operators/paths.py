"""Shortest ways through a network held as a table of links.

The ways of a few starts at a time are found in one task. The links go to every executor as
one compact table as long as their number has a set bound, which road networks keep to, since
places are linked to their neighbours only. A larger network is searched by joins, one link
further in each round.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir

#: Links that are shared with every executor at most: about 40 MB of numbers and as many names as places.
MOST_SHARED = 2_000_000
#: Starts that one task searches from, about. A start is a short row but may lead through the whole network.
STARTS_IN_TASK = 64


def ways_from(start: int, wanted: set[int], first: np.ndarray, to: np.ndarray, cost: np.ndarray) -> dict[int, float]:
    """The least cost from a place to those wanted that it reaches (Dijkstra). Links of place ``i`` are ``first[i]`` to ``first[i + 1]``."""
    found, open_ways, best, left = {}, [(0.0, start)], {start: 0.0}, set(wanted)
    while open_ways and left:
        so_far, at = heapq.heappop(open_ways)
        if so_far > best[at]:
            continue
        if at in left:
            left.remove(at)
            found[at] = so_far
        here = slice(first[at], first[at + 1])
        for place, step in zip(to[here].tolist(), cost[here].tolist()):
            total = so_far + step
            if total < best.get(place, math.inf):
                best[place] = total
                heapq.heappush(open_ways, (total, place))
    return found


def _written(df: DataFrame) -> DataFrame:
    path = new_run_dir(df.sparkSession, "ways")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _by_table(pairs: DataFrame, links: DataFrame) -> DataFrame:
    table = links.toArrow().combine_chunks()
    names = pa.concat_arrays([c for n in ("src", "dst") for c in table[n].chunks] or [pa.array([], pa.string())]).unique()
    src, dst = (pc.index_in(table[n], names).to_numpy() for n in ("src", "dst"))
    by_src = np.argsort(src, kind="stable")
    first = np.searchsorted(src[by_src], np.arange(len(names) + 1))
    network = pairs.sparkSession.sparkContext.broadcast((names.to_pylist(), first, dst[by_src], table["cost"].to_numpy()[by_src]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, *rest = network.value
        number = {n: i for i, n in enumerate(names)}
        for batch in batches:
            rows = []
            for src, ends in zip(batch["src"].to_pylist(), batch["ends"].to_pylist()):
                if src in number:
                    ways = ways_from(number[src], {number[e] for e in ends if e in number}, *rest)
                    rows += [(src, names[i], cost) for i, cost in ways.items()]
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.float64()))], ["src", "dst", "cost"])

    # Dealt out by number: by size, all starts would fit into one task.
    starts = _written(pairs.groupBy("src").agg(F.collect_set("dst").alias("ends")))
    return starts.repartition(starts.count() // STARTS_IN_TASK + 1).mapInArrow(run, "src string, dst string, cost double")


def _by_rounds(pairs: DataFrame, links: DataFrame) -> DataFrame:
    links = links.select(F.col("src").alias("dst"), F.col("dst").alias("_next"), F.col("cost").alias("_step"))
    best = newest = _written(pairs.select("src", F.col("src").alias("dst"), F.lit(0.0).alias("cost")).distinct())
    while not newest.isEmpty():
        further = newest.join(links, "dst").groupBy("src", F.col("_next").alias("dst")).agg(F.min(F.col("cost") + F.col("_step")).alias("cost"))
        known = best.withColumnRenamed("cost", "_known")
        newest = _written(further.join(known, ["src", "dst"], "left").where("_known IS NULL OR cost < _known").drop("_known"))
        best = _written(best.unionByName(newest).groupBy("src", "dst").agg(F.min("cost").alias("cost")))
    return best.join(pairs, ["src", "dst"], "left_semi")


def shortest_ways(pairs: DataFrame, links: DataFrame, most_shared: int = MOST_SHARED) -> DataFrame:
    """``src, dst, cost``: the least sum of link costs for each pair of places that a way joins.

    ``pairs`` has the text columns ``src`` and ``dst``; ``links`` also has ``cost``, which is not negative, and
    each link once. A place is at no cost from itself if it has a link.
    """
    pairs, links = pairs.select("src", "dst").distinct(), _written(links.select("src", "dst", "cost"))
    return _by_table(pairs, links) if links.count() <= most_shared else _by_rounds(pairs, links)
