"""Ordered scans per key that stay parallel when one key holds a large share of rows.

A plain ``Window.partitionBy("vehicleId").orderBy(...)`` sends every row of a
vehicle to one task; a depot shuttle sending a tenth (or a third) of all rows
would then be sorted and scanned by a single core. These operators split
each key into coarse ordered buckets (an hour of event time, a block of
steps), scan within ``(key, bucket)`` in parallel, and carry the value
across bucket edges through a small table with one row per key and bucket.
The result equals the whole-key scan.

Keys and the bucket must be non-NULL, and the bucket must never decrease
along the order (an hour bucket for an order by timestamp, for example).
Pass a total order (for example timestamp, then id, then the other columns)
so results do not depend on how ties happen to be read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_scan_bucket"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _staged(df: DataFrame, bucket: Column | str) -> tuple[DataFrame, str]:
    """The frame with its bucket column: an existing column named by ``bucket`` is used as it
    is, so a frame already partitioned by (key, bucket) is scanned without another shuffle."""
    if isinstance(bucket, str):
        return df, bucket
    return df.withColumn(_B, bucket), _B


def layout(df: DataFrame, keys: Sequence[str], bucket: Column, name: str) -> DataFrame:
    """Add the bucket column ``name`` and hash-partition by (keys, bucket) once.

    Later de-duplication, ordered scans and their carry tables over the same
    keys and bucket column need no further shuffle of the rows; one bucket of
    one key is the largest unit of work, whatever share of rows a key holds.
    """
    return df.withColumn(name, bucket).repartition(*keys, name)


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``<prefix><v>`` for each of ``values``: that column of the row before, per key.

    Rows are ordered by ``order`` and then by the remaining ``values``; the
    first row of each key gets NULLs.
    """
    fields = list(dict.fromkeys(list(order) + list(values)))
    out = latest_before(df, keys, fields, bucket, {"_prev_row": (values, None)})
    return out.select(*[F.col(c) for c in df.columns], *[F.col("_prev_row").getField(v).alias(f"{prefix}{v}") for v in values])


def latest_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    lookbacks: dict[str, tuple[Sequence[str], Column | None]],
    inclusive: bool = False,
) -> DataFrame:
    """Add one struct column per lookback: the latest earlier row of the same key that meets
    the lookback's condition, with the ``order`` fields and the lookback's value fields.

    ``lookbacks`` maps an output name to ``(values, condition)``; a ``None``
    condition takes every row, so the result is simply the previous row. All
    lookbacks share one window pass and one carry table. With ``inclusive``
    the current row counts as well. The struct is NULL when no row qualifies.
    """
    staged, b = _staged(df, bucket)
    records = {}
    for name, (values, cond) in lookbacks.items():
        fields = list(dict.fromkeys(list(order) + list(values)))
        rec = F.struct(*[F.col(c) for c in fields])
        records[name] = rec if cond is None else F.when(cond, rec)
    frame_end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*keys, b).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, frame_end)
    scanned = staged.select("*", *[F.max(rec).over(within).alias(f"_in_{n}") for n, rec in records.items()])
    totals = staged.groupBy(*keys, b).agg(*[F.max(rec).alias(f"_tot_{n}") for n, rec in records.items()])
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, b, *[F.max(f"_tot_{n}").over(before).alias(f"_carry_{n}") for n in records])
    joined = scanned.join(carry, [*keys, b], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.greatest(F.col(f"_carry_{n}"), F.col(f"_in_{n}")).alias(n) for n in records],
    )


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column | str,
    values: dict[str, Column],
    how: str = "sum",
    inclusive: bool = True,
    coarser: Column | None = None,
) -> DataFrame:
    """Add one column per entry of ``values``: its running ``sum`` or ``max`` per key along ``order``.

    All values share one window pass and one carry table. With
    ``inclusive=False`` the current row is left out (the aggregate of the rows
    strictly before it; NULL for the first row). With very many buckets, give
    ``coarser``, a bucket of buckets: their totals are then scanned in parallel too.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    staged, b = _staged(df, bucket)
    names = list(values)
    staged = staged.select("*", *[values[n].alias(f"_v_{n}") for n in names])
    frame_end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*keys, b).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, frame_end)
    scanned = staged.select("*", *[agg(f"_v_{n}").over(within).alias(f"_in_{n}") for n in names])
    totals = staged.groupBy(*keys, b).agg(*[agg(f"_v_{n}").alias(f"_tot_{n}") for n in names])
    if coarser is None:
        before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
        carry = totals.select(*keys, b, *[agg(f"_tot_{n}").over(before).alias(f"_carry_{n}") for n in names])
    else:
        sums = {f"_carry_{n}": F.col(f"_tot_{n}") for n in names}
        carry = running(totals, keys, [b], coarser, sums, how, inclusive=False).select(*keys, b, *sums)
    joined = scanned.join(carry, [*keys, b], "left")
    out = []
    for n in names:
        inside, carried = F.col(f"_in_{n}"), F.col(f"_carry_{n}")
        if how == "sum":
            total = F.when(inside.isNull() & carried.isNull(), F.lit(None)).otherwise(
                F.coalesce(carried, F.lit(0)) + F.coalesce(inside, F.lit(0))
            )
        else:
            total = F.greatest(carried, inside)
        out.append(total.alias(n))
    return joined.select(*[F.col(c) for c in df.columns], *out)


def hour_bucket(ts: str = "timestamp") -> Column:
    """Event-time hour: reporting intervals bound how many rows of one key share it."""
    return F.date_trunc("hour", F.col(ts))


def block_bucket(step: str = "step", size: int = 1024) -> Column:
    """Blocks of ``size`` consecutive steps."""
    return F.floor(F.col(step) / size)
