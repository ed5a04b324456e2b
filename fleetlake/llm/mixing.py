"""Mixing sources to target weights, in DataFrame operations only.

Every source gets a share of the words by its weight, up to a number of repeats
of its own words. A source is taken whole as often as its target allows; of the
last pass, the documents whose hash lies at or below a threshold are taken.

The thresholds come from histograms: words are summed by source and the upper
bits of the hash, the bucket in which a source's budget ends is found, and only
that bucket is divided further, until it is a single hash. So no row is sorted,
a source with a third of all rows is summed before its shuffle like any other,
and a smaller budget of a source takes a subset of what a larger one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .texts import written

#: Bits of the hash, and how many of them each histogram resolves.
HASH_BITS, STEP_BITS = 60, 15
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(id_col: str, text_col: str) -> Column:
    """The hash by which a document is taken or left; equal for equal rows only."""
    return F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int, share: float = 1.0) -> DataFrame:
    """``source, source_size, target``: the words that each source should give.

    Sources in the order of their names, null last, have the ``weights`` in turn, from
    the first again when they run out. They divide ``share`` of all words by weight, but
    none gives more than ``most_repeats`` times its own; what is over goes to the others.

    The level is the number of words per unit of weight. Sources that are full below it
    come first in the order of ``_full``, so running sums give the level for each possible
    number of full sources, and the right one is the highest that its source can bear.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("_full", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    cap = F.col("source_size") * most_repeats
    turn = (F.row_number().over(named) - 1) % len(weights)
    ranked = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("_full", cap / F.col("_weight"))
    )
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(cap).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = left / F.sum("_weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = ranked.withColumn("_level", level)
    common = F.max(F.when(F.col("_level") <= F.col("_full"), F.col("_level"))).over(everything)
    # Without a common level every source is full; ``least`` then passes over the null.
    return levels.select("source", "source_size", F.least(cap.cast("double"), common * F.col("_weight")).alias("target"))


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``_of, threshold``: the largest hash taken in the last, partial pass of each source that has one."""
    rest = F.col("target") - F.floor(F.col("target") / F.col("source_size")) * F.col("source_size")
    ends = targets.where("source_size > 0").select(F.col("source").alias("_of"), F.lit(0).cast("long").alias("_prefix"), rest.alias("_rest"))
    ends = ends.where("_rest > 0")
    upwards = Window.partitionBy("_of").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for below in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        inside = F.shiftright("hash", below + STEP_BITS) == F.col("_prefix")
        histogram = (
            sizes.join(ends, F.col("source").eqNullSafe(F.col("_of")) & inside)
            .groupBy("_of", "_rest", F.shiftright("hash", below).alias("_bucket"))
            .agg(F.sum("size").alias("_words"))
        )
        reached = histogram.withColumn("_before", F.sum("_words").over(upwards) - F.col("_words"))
        end = (F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_words") >= F.col("_rest"))
        # Written, the few rows have a known size, by which Spark decides whether to broadcast them.
        ends = written(
            reached.where(end).select("_of", F.col("_bucket").alias("_prefix"), (F.col("_rest") - F.col("_before")).alias("_rest"), "_words"),
            "mix-ends",
        )
    nearer = F.when(F.col("_rest") * 2 >= F.col("_words"), F.col("_prefix")).otherwise(F.col("_prefix") - 1)
    return ends.select("_of", nearer.alias("threshold"))


def mix(
    docs: DataFrame,
    weights: Sequence[float],
    most_repeats: int = 3,
    share: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document: ``id_col, size, source_size, target, taken, copies``.

    One row per input row. ``size`` is the document's words, ``taken`` is ``size`` times
    ``copies``. What a source gives differs from its target by at most half of its document
    at the threshold; rows equal in id and text are taken or left together. A null source is
    a source of its own, a null or empty text has no words and no part in the sums. An empty
    table gives an empty result.
    """
    columns = [F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"), draw(id_col, text_col).alias("hash")]
    sizes = written(docs.select(*columns), "mix-sizes")
    targets = written(source_targets(sizes, weights, most_repeats, share), "mix-targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    cuts = targets.join(_thresholds(sizes, targets), F.col("source").eqNullSafe(F.col("_of")), "left")
    cuts = written(
        cuts.select(F.col("source").alias("_source"), "source_size", "target", whole.alias("_whole"), F.coalesce("threshold", F.lit(-1)).alias("_threshold")),
        "mix-cuts",
    )
    copies = F.least(F.col("_whole") + (F.col("hash") <= F.col("_threshold")).cast("long"), F.lit(most_repeats)).cast("long")
    return (
        sizes.join(cuts, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", copies)
        .select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
    )


def mixed_documents(docs: DataFrame, mixture: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The mixed corpus: every whole row of ``docs``, as often as ``mixture`` takes its id (ids must be unique)."""
    taken = mixture.where("copies > 0").select(F.col(id_col).alias("_id"), F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("_copy"))
    return docs.join(taken, docs[id_col] == taken["_id"]).drop("_id", "_copy")
