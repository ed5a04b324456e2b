"""Line simplification: the positions that shape a track (Douglas and Peucker, 1973).

A track's ends are kept. Of the positions between two kept neighbours, the one farthest
from the segment that joins them is kept too if it is farther than a tolerance, and
so on for both sides. Tracks go to tasks of their own. A track too long for one task is first
cut at such positions by aggregates over all its rows, until every stretch fits.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_run_dir
from .spread import spread_join

#: Positions of one stretch that a task takes at a time: a few MB.
MOST_AT_ONCE = 100_000


def kept_positions(x: np.ndarray, y: np.ndarray, tolerance: float) -> np.ndarray:
    """The places of the positions that shape the line, in order; both ends are among them."""
    keep = np.zeros(len(x), bool)
    keep[[0, -1]] = True
    open_stretches = [(0, len(x) - 1)]
    while open_stretches:
        a, b = open_stretches.pop()
        if b - a < 2:
            continue
        dx, dy = x[b] - x[a], y[b] - y[a]
        px, py, square = x[a + 1 : b] - x[a], y[a + 1 : b] - y[a], dx * dx + dy * dy
        along = np.clip((px * dx + py * dy) / square, 0.0, 1.0) if square else 0.0
        off = np.sqrt((px - along * dx) ** 2 + (py - along * dy) ** 2)
        far = int(off.argmax())
        if off[far] > tolerance:
            middle = a + 1 + far
            keep[middle] = True
            open_stretches += [(a, middle), (middle, b)]
    return np.flatnonzero(keep)


def _distance(x: Column, y: Column, a: Column, b: Column) -> Column:
    """From a position to the segment between ``a`` and ``b``."""
    dx, dy, px, py = b.x - a.x, b.y - a.y, x - a.x, y - a.y
    along = F.coalesce(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide(px * dx + py * dy, dx * dx + dy * dy))), F.lit(0.0))
    return F.sqrt((px - along * dx) * (px - along * dx) + (py - along * dy) * (py - along * dy))


def _written(df: DataFrame) -> DataFrame:
    path = new_run_dir(df.sparkSession, "stretches")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def simplify(points: DataFrame, keys: Sequence[str], order: str, x: str, y: str, tolerance: float, most: int = MOST_AT_ONCE) -> DataFrame:
    """The kept positions of each track: ``keys``, ``order``, ``x``, ``y`` and ``skipped``, the number left out just before each.

    ``keys`` name the track, and ``order`` must not repeat within one; no value may be NULL.
    Distances are planar, in the unit of ``x`` and ``y``. Of positions equally far, the first is kept.
    """
    track = F.struct(*keys)
    place = F.struct(F.col(order).alias("t"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    # A stretch is named by its track and first position, which belongs to the stretch before.
    rows = _written(points.select(track.alias("track"), place.alias("p")))
    sizes = rows.groupBy("track").agg(F.count(F.lit(1)).alias("n"), F.min("p").alias("a"), F.max("p").alias("b"))
    long_tracks = _written(sizes.where(F.col("n") > most))
    if long_tracks.isEmpty():
        return _finish(rows.withColumn("a", F.lit(None).cast(rows.schema["p"].dataType)), keys, order, x, y, tolerance)

    short = rows.join(long_tracks.select("track"), "track", "left_anti").withColumn("a", F.lit(None).cast(rows.schema["p"].dataType))
    firsts = long_tracks.select("track", F.col("a").alias("p"), F.lit(0).cast("long").alias("skipped"))
    done, ready = [firsts], [short]
    rest = spread_join(rows.withColumn("_t", F.col("p.t")), long_tracks.drop("n"), "track", by="_t").drop("_t").where(F.col("p") != F.col("a"))
    while True:
        rest = _written(rest.withColumn("stretch", F.struct("track", "a")))
        off = F.when(F.col("p") != F.col("b"), _distance(F.col("p.x"), F.col("p.y"), F.col("a"), F.col("b")))
        # The farthest, and of several the first: NaN can't arise from finite positions.
        farthest = F.min(F.when(off.isNotNull(), F.struct((-off).alias("d"), F.col("p").alias("m")))).alias("far")
        found = _written(rest.groupBy("stretch", "b").agg(F.count(F.lit(1)).alias("n"), farthest))
        bends = F.coalesce(-F.col("far.d") > tolerance, F.lit(False))
        done.append(found.where(~bends).select("stretch.track", F.col("b").alias("p"), (F.col("n") - 1).alias("skipped")))
        bent = found.where(bends).select("stretch", "n", F.col("far.m").alias("m"))
        dealt = spread_join(rest.withColumn("_t", F.col("p.t")), bent, "stretch", by="_t").drop("_t", "stretch")
        ready.append(dealt.where(F.col("n") <= most).select("track", "p", "a"))
        if found.where(bends & (F.col("n") > most)).isEmpty():
            break
        after = F.col("p.t") > F.col("m.t")
        rest = dealt.where(F.col("n") > most).select(
            "track", "p", F.when(after, F.col("m")).otherwise(F.col("a")).alias("a"), F.when(after, F.col("b")).otherwise(F.col("m")).alias("b")
        )
    stretches, found = ready[0], done[0]
    for more in ready[1:]:
        stretches = stretches.unionByName(more)
    for more in done[1:]:
        found = found.unionByName(more)
    named = found.select(*[F.col(f"track.{k}").alias(k) for k in keys], *[F.col(f"p.{s}").alias(c) for s, c in zip("txy", (order, x, y))], "skipped")
    return _finish(stretches, keys, order, x, y, tolerance).unionByName(named)


def _finish(stretches: DataFrame, keys: Sequence[str], order: str, x: str, y: str, tolerance: float) -> DataFrame:
    """Simplifies stretches that fit into a task. One with a first position ``a`` of its own leaves that to the stretch before."""
    names = [*keys, order, x, y]
    flat = stretches.select(
        *[F.col(f"track.{k}").alias(k) for k in keys], *[F.col(f"p.{s}").alias(c) for s, c in zip("txy", (order, x, y))],
        F.col("a.t").alias("_start"), F.col("a.x").alias("_x"), F.col("a.y").alias("_y"),
    )

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(order)
        px, py = rows[x].to_numpy(), rows[y].to_numpy()
        inner = rows["_start"][0].as_py() is not None
        if inner:
            px, py = np.concatenate((rows["_x"][:1].to_numpy(), px)), np.concatenate((rows["_y"][:1].to_numpy(), py))
        kept = kept_positions(px, py, tolerance)
        skipped = np.diff(kept, prepend=-1) - 1
        if inner:
            kept, skipped = kept[1:] - 1, skipped[1:]
        return rows.select(names).take(pa.array(kept)).append_column("skipped", pa.array(skipped, pa.int64()))

    schema = T.StructType([*(T.StructField(n, flat.schema[n].dataType) for n in names), T.StructField("skipped", T.LongType())])
    return flat.groupBy(*keys, "_start").applyInArrow(run, schema)
