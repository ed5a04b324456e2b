"""Route times against a plain search: every capture for the nearest camera, every link for the fastest way."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlake.operators.paths import shortest_ways
from fleetlake.plans import route_times, tracks
from fleetlake.plans.base import positioned
from fleetlake.sources.tables import load_feed, load_routes
from support import assert_same_rows, data_dir, rows_of_spark


def _all_ways(links, starts):
    """Relaxes every link until nothing gets shorter."""
    best = {(s, s): 0.0 for s in starts}
    changed = True
    while changed:
        changed = False
        for a, b, cost in links:
            for s in starts:
                new = best.get((s, a), math.inf) + cost
                if new < best.get((s, b), math.inf):
                    best[s, b], changed = new, True
    return best


@pytest.mark.parametrize("most_shared", [1000, 0])
def test_shortest_ways(spark, most_shared):
    """Random links with a far corner, places without links, and a network without any."""
    draw = random.Random(3)
    links = {(f"c{draw.randrange(25)}", f"c{draw.randrange(25)}"): float(draw.randrange(30)) for _ in range(45)} | {("c1", "far"): 2.5, ("x", "y"): 1.0}
    links = [(a, b, cost) for (a, b), cost in links.items() if a != b]
    pairs = [(f"c{i}", end) for i in range(25) for end in ("c3", "c7", "far", "y", "nowhere")] + [("nowhere", "c1"), ("c1", "far")]
    best = _all_ways(links, {a for a, _ in pairs})
    table = spark.createDataFrame(links, "src string, dst string, cost double")
    found = shortest_ways(spark.createDataFrame(pairs, "src string, dst string").where("src <> dst"), table, most_shared)
    assert_same_rows(rows_of_spark(found), [(*p, best[p]) for p in set(pairs) if p in best and p[0] != p[1]])
    assert shortest_ways(spark.createDataFrame([("a", "b")], "src string, dst string"), table.limit(0), most_shared).count() == 0


def test_searches_are_spread_over_tasks(spark):
    """A thousand starts on a ring are a few short rows, yet no task searches from more than a fifth of them."""
    links = spark.range(1000).selectExpr("concat('c', id) AS src", "concat('c', (id + 1) % 1000) AS dst", "1.5D AS cost")
    pairs = spark.range(1000).selectExpr("concat('c', id) AS src", "concat('c', (id + 4) % 1000) AS dst")
    found = shortest_ways(pairs, links).withColumn("task", F.spark_partition_id()).collect()
    assert len(found) == 1000 and {r.cost for r in found} == {6.0}
    assert max(Counter(r.task for r in found).values()) <= 200


def _km(a, b):
    la, lo, lb, mo = map(math.radians, (*a, *b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((mo - lo) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_times_of_all_routes(spark, scale):
    found = route_times.estimate_route_times(spark, data_dir(scale))
    assert found.columns == ["vehicleId", "start_camera", "end_camera", "seconds"]
    captures = load_feed(spark, data_dir(scale), "traffic").where("vehicleId IS NOT NULL AND cameraId IS NOT NULL")
    captures = captures.where("timestamp >= '2026-04-01' AND timestamp < '2026-04-29'")
    taken = {(r.cameraId, r.latitude, r.longitude) for r in positioned(captures).where("latitude IS NOT NULL AND longitude IS NOT NULL").collect()}
    drives = tracks.camera_drives(captures).groupBy("from_camera", "to_camera").agg(F.avg("seconds")).collect()

    def nearest(*place):
        distance, camera = min((_km(place, (la, lo)), c) for c, la, lo in taken)
        return camera if distance <= 5 else None

    routes = load_routes(spark, data_dir(scale)).collect()
    ends = {r.vehicleId: (nearest(r.origin_lat, r.origin_lon), nearest(r.dest_lat, r.dest_lon)) for r in routes}
    best = _all_ways([tuple(d) for d in drives], {a for a, _ in ends.values() if a})
    assert_same_rows(rows_of_spark(found), [(v, a, b, best.get((a, b)) if a and b else None) for v, (a, b) in ends.items()])
    assert any(a and b and a != b and (a, b) in best for a, b in ends.values())
