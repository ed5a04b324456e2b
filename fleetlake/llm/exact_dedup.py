"""Exact de-duplication of texts, in DataFrame operations only.

Texts are equal when their bytes are equal after each run of ASCII white space
is replaced by one space; a null text counts as empty. Rows are grouped by a
128-bit hash of that form together with the form itself, so the hash decides
where a row goes and the grouping compares bytes: texts whose hashes collide
stay apart. Partial aggregation leaves one row per text and input partition
before the shuffle, so a text copied into a third of all rows is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Repeats of one (id, text) are counted first and laid out again in blocks of this many rows.
REPEAT_BLOCK = 4096


def normalised(text: str | Column) -> Column:
    """The text with each run of ASCII white space as one space; null gives the empty text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's group: ``id_col, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest id among the rows with an equal text. Exactly
    one row of each group has ``kept``: the one with that id, and one of them if
    the id itself is repeated. Null ids count as the largest; a group of null
    ids only has a null ``keep_id``. An empty table gives an empty result.
    """
    text = normalised(text_col)
    groups = (
        docs.select(F.col(id_col).alias("_id"), text.alias("_text"))
        .groupBy(content_hash(F.col("_text")).alias("_hash"), "_text")
        .agg(F.min("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("_hash", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    rows = (
        docs.select(F.col(id_col).alias("_id"), text.alias("_text"))
        .select("_id", content_hash(F.col("_text")).alias("_hash"), F.sha2("_text", 256).alias("text_sha256"))
        .groupBy("_hash", "text_sha256", "_id")
        .agg(F.count(F.lit(1)).alias("_repeats"))
    )
    # The second digest tells texts with colliding hashes apart once the texts are gone.
    found = rows.join(groups, ["_hash", "text_sha256"])
    laid_out = found.withColumn(
        "_block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_repeats") - 1) / REPEAT_BLOCK)))
    ).withColumn(
        "_nth",
        F.explode(
            F.sequence(
                F.col("_block") * REPEAT_BLOCK,
                F.least(F.col("_repeats"), (F.col("_block") + 1) * REPEAT_BLOCK) - 1,
            )
        ),
    )
    return laid_out.select(
        F.col("_id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("_id").eqNullSafe(F.col("keep_id")) & (F.col("_nth") == 0)).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that ``mark_copies`` keeps, whole and unchanged, with every column of ``docs``."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    order = F.struct(F.col(id_col).isNull(), F.col(id_col), F.xxhash64(text_col))
    kept = (
        docs.select(row.alias("_row"), order.alias("_order"), normalised(text_col).alias("_text"))
        .groupBy(content_hash(F.col("_text")).alias("_hash"), "_text")
        .agg(F.min_by("_row", "_order").alias("_row"))
    )
    return kept.select("_row.*")
