"""A Merkle manifest of a dataset, and the check of documents against it.

Every document is a leaf of a hash tree: the documents of a group (such as a
language) in the order of their ids, 8 nodes under each parent, then the groups'
roots in the order of their names. With the root alone, anyone can check a document
by its proof, the hashes beside its path.

Leaves get their places without sorting. The ids of each group are merged into
compressed bitmaps, of which only words with a bit in them are kept, and a
directory says how many ids lie before each word; an id's place is that count and the
bits before its own. Nodes then go to slot arrays keyed by group and place divided by
4,096 (8 to the power of 4), each of which is reduced by four levels at once. Only the arrays' top nodes
go on to the next round, so the work above the leaves is a small share.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.sequence import running
from .texts import written

#: Nodes under one parent.
FAN = 8
#: Comes before the word of any id; holds documents without one.
NO_ID = -(1 << 58)


def digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values in turn: ``-`` for a null, else its length in bytes, ``:`` and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _leaves(docs: DataFrame, columns: Sequence[str], group_col: str, id_col: str) -> DataFrame:
    """``group, word, bit, id, leaf, n``: equal documents are one row with their number ``n``."""
    number = F.col(id_col).cast("long")
    return (
        docs.select(
            # A null group comes before any name.
            F.coalesce(F.concat(F.lit("+"), F.col(group_col).cast("string")), F.lit("")).alias("group"),
            F.coalesce(F.shiftright(number, 6), F.lit(NO_ID)).alias("word"),
            F.coalesce(number.bitwiseAND(63), F.lit(0)).cast("int").alias("bit"),
            F.col(id_col).alias("id"),
            F.unhex(digest([F.col(c) for c in columns])).alias("leaf"),
        )
        .groupBy("group", "word", "bit", "id", "leaf")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _directory(leaves: DataFrame) -> DataFrame:
    """``group, word, bits, before, total``: the merged bitmaps' words that are not empty, the ids
    of the group before each, and all ids of the group."""
    merged = leaves.groupBy("group", "word").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), "bit")).alias("bits"))
    counted = merged.withColumn("ids", F.bit_count("bits").cast("long")).withColumn("_block", F.shiftright("word", 16))
    before = running(counted, ["group"], ["word"], "_block", {"before": F.col("ids")}, inclusive=False, coarser=F.shiftright("_block", 16))
    totals = counted.groupBy("group").agg(F.sum("ids").alias("total"))
    return before.join(totals, "group").select("group", "word", "bits", F.coalesce("before", F.lit(0)).alias("before"), "total")


def _placed(leaves: DataFrame, directory: DataFrame) -> DataFrame:
    """The leaves with ``place``, their rank in the group, and the group's ``total``; null for ids that it lacks."""
    here = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
    earlier = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), F.col("bit")))
    rank = F.col("before") + F.bit_count(F.col("bits").bitwiseAND(earlier))
    found = F.col("bits").bitwiseAND(here) != 0
    return leaves.join(directory, ["group", "word"], "left").withColumn("place", F.when(found, rank)).drop("bits", "before")


def _parents(nodes: list[str]) -> list[str]:
    return [sha256("".join(nodes[i : i + FAN]).encode()).hexdigest() for i in range(0, len(nodes), FAN)]


def _levels(slots: bytes, total: int, depth: int) -> list[list[str]]:
    """The nodes of a slot array, its slots first. With ``total`` nodes in its group it may be the only array."""
    text = slots.hex()
    levels = [[text[i : i + 64] for i in range(0, len(text), 64)]]
    while len(levels[-1]) > 1 or (total > FAN**depth and len(levels) <= depth):
        levels.append(_parents(levels[-1]))
    return levels


def _beside(levels: list[list[str]], slot: int) -> list[str]:
    """The hashes left and right of a slot's path, level by level, each side joined to one text."""
    sides = []
    for nodes in levels[:-1]:
        first = slot - slot % FAN
        sides += ["".join(nodes[first:slot]), "".join(nodes[slot + 1 : first + FAN])]
        slot //= FAN
    return sides


def _reduce(nodes: DataFrame, depth: int) -> DataFrame:
    """``group, block, total, slots, top``: slot arrays of the nodes ``group, place, total, node``."""

    def run(rows: pa.Table) -> pa.Table:
        slots = b"".join(rows.take(pa.compute.sort_indices(rows["place"]))["node"].to_pylist())
        first = rows.slice(0, 1)
        top = _levels(slots, first["total"][0].as_py(), depth)[-1][0]
        return first.select(["group", "block", "total"]).append_column("slots", pa.array([slots])).append_column("top", pa.array([bytes.fromhex(top)]))

    blocks = nodes.withColumn("block", F.floor(F.col("place") / FAN**depth))
    return blocks.groupBy("group", "block").applyInArrow(run, "group string, block long, total long, slots binary, top binary")


def _tree(nodes: DataFrame, depth: int) -> list[DataFrame]:
    """Rounds of slot arrays, from the given nodes up to one array for each group."""
    rounds = [written(_reduce(nodes, depth), "manifest-round")]
    largest = rounds[0].agg(F.max("total")).first()[0] or 0
    slots = FAN**depth
    while largest > slots:
        above = rounds[-1].select("group", F.col("block").alias("place"), F.ceil(F.col("total") / slots).alias("total"), F.col("top").alias("node"))
        rounds.append(written(_reduce(above, depth), "manifest-round"))
        largest = -(-largest // slots)
    return rounds


def _slot_paths(blocks: DataFrame, depth: int) -> DataFrame:
    """``group, place, root, subroot, path``: for each slot of arrays with a path, the path from the slot up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                levels = _levels(row["slots"], row["total"], depth)
                n, first = len(levels[0]), row["block"] * FAN**depth
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["group"]] * n),
                        pa.array(range(first, first + n), pa.int64()),
                        pa.array([row["root"]] * n, pa.string()),
                        pa.array([row["subroot"]] * n, pa.string()),
                        pa.array([_beside(levels, i) + row["path"] for i in range(n)], pa.list_(pa.string())),
                    ],
                    ["group", "place", "root", "subroot", "path"],
                )

    return blocks.mapInArrow(run, "group string, place long, root string, subroot string, path array<string>")


def _with_paths(rounds: list[DataFrame], top: DataFrame, depth: int) -> DataFrame:
    """The lowest round's arrays with ``root``, ``subroot`` and ``path``, the hashes beside their way to the
    root; ``top`` has these for each group."""
    found = rounds[-1].join(top, "group")
    for below in reversed(rounds[:-1]):
        found = below.join(_slot_paths(found, depth).withColumnRenamed("place", "block"), ["group", "block"])
    return found


@dataclass(frozen=True)
class Manifest:
    """``directory`` finds a document's place, ``blocks`` holds the leaves' slot arrays with their way to the root."""

    columns: tuple[str, ...]
    group_col: str
    id_col: str
    depth: int
    directory: DataFrame
    blocks: DataFrame


def build_manifest(docs: DataFrame, columns: Sequence[str], group_col: str = "lang", id_col: str = "doc_id", depth: int = 4) -> Manifest:
    """The hash tree over all documents, each hashed over ``columns``. Ids are whole numbers.

    A null group comes first, and so does a null id in its group. Ids should be unique: of different
    documents that share group and id, the one with the smallest hash is the leaf, and the others fail the check.
    One slot array covers ``depth`` levels.
    """
    leaves = written(_leaves(docs, columns, group_col, id_col), "manifest-leaves")
    directory = written(_directory(leaves), "manifest-directory")
    nodes = _placed(leaves, directory).groupBy("group", "place", "total").agg(F.min("leaf").alias("node"))
    rounds = _tree(nodes, depth)
    subroots = (
        rounds[-1]
        .select(F.lit("").alias("group"), F.col("group").alias("name"), F.col("top").alias("node"))
        .withColumn("place", (F.row_number().over(Window.orderBy("name")) - 1).cast("long"))
        .withColumn("total", F.count(F.lit(1)).over(Window.partitionBy()))
    )
    upper = _tree(subroots.drop("name"), depth)
    root = upper[-1].select("group", F.lower(F.hex("top")).alias("root"), F.lit("").alias("subroot"), F.array().cast("array<string>").alias("path"))
    ways = _slot_paths(_with_paths(upper, root, depth), depth).select("place", "root", "path")
    top = subroots.join(ways, "place").select(F.col("name").alias("group"), "root", F.lower(F.hex("node")).alias("subroot"), "path")
    return Manifest(tuple(columns), group_col, id_col, depth, directory, written(_with_paths(rounds, top, depth), "manifest"))


def _folded(node: str, path: list[str]) -> str:
    for left, right in zip(path[::2], path[1::2]):
        node = sha256((left + node + right).encode()).hexdigest()
    return node


def verify(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Each document checked by its proof: ``id_col, leaf, subroot, root, proof_sha256, folded_root, verified``.

    One row per input row. ``leaf`` is the hash that the manifest holds, ``proof_sha256`` the hash of all
    hashes beside its path, from the leaves up and from left to right. ``folded_root`` is
    the root that follows from the document as it is now; ``verified`` says whether it is the manifest's.
    A document whose group and id the manifest lacks has nulls and isn't verified.
    """
    leaves = _placed(_leaves(docs, manifest.columns, manifest.group_col, manifest.id_col), manifest.directory)
    depth, slots = manifest.depth, FAN**manifest.depth
    block, slot = F.floor(F.col("place") / slots).alias("block"), (F.col("place") % slots).alias("slot")
    known = leaves.where("place IS NOT NULL").select("group", block, slot, "id", "leaf", "n")
    names = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]

    def run(rows: pa.Table, block: pa.Table) -> pa.Table:
        tree = block.select(["slots", "total", "root", "subroot", "path"]).to_pylist()[0]
        levels = _levels(tree["slots"], tree["total"], depth)
        found = []
        for slot, leaf in zip(rows["slot"].to_pylist(), rows["leaf"].to_pylist()):
            path = _beside(levels, slot) + tree["path"]
            proof = sha256("".join(path).encode()).hexdigest()
            found.append((levels[0][slot], tree["subroot"], tree["root"], proof, _folded(leaf.hex(), path)))
        made = [pa.array(c, pa.string()) for c in zip(*found)] or [pa.array([], pa.string())] * len(names)
        return pa.Table.from_arrays([rows["id"], rows["n"], *made], ["id", "n", *names])

    id_type = leaves.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n long, " + ", ".join(f"{c} string" for c in names)
    blocks = manifest.blocks.select("group", "block", "slots", "total", "root", "subroot", "path")
    checked = known.groupBy("group", "block").cogroup(blocks.groupBy("group", "block")).applyInArrow(run, schema)
    unknown = leaves.where("place IS NULL").select("id", "n", *[F.lit(None).cast("string").alias(c) for c in names])
    return (
        checked.unionByName(unknown)
        .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
        .select(F.col("id").alias(manifest.id_col), *names, "verified")
    )
