"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures.

A fingerprint has 64 bits: bit i is set when it is set in more than half of the
hashes of the document's word shingles. Documents link when their fingerprints
differ in at most ``max_bits`` bits.

Search: the 64 bits are cut into so few segments that two linked fingerprints
differ by at most one bit in one of them (three segments for four bits). Every
fingerprint is indexed under each segment with one bit left out, once for each
bit; such a pair then has an equal signature. Signatures that leave out different
bits of one third of a segment have its other two thirds in common. A fingerprint
is therefore sent once for each third, dealt by the other two, and the task that
gets it makes the signatures. The pairs are verified on all 64 bits. Copies share
a fingerprint, so only distinct fingerprints are indexed. Within a signature the
verified links are reduced to what keeps its members connected, so a large group
of near copies gives links in proportion to its size, not to its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .texts import arrow_rows, map_texts, written

SEED = 42
HASHES_AT_ONCE = 1 << 16
#: Fingerprints that a task gathers before it looks for links; larger groups are gathered whole.
ROWS_AT_ONCE = 1 << 19
#: Up to this many members, all pairs of a signature are compared directly.
SMALL_GROUP = 16


def fingerprint(text: bytes | None, words: int = 4) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text; 0 without any word.

    A-Z is lower-cased, words end at ASCII white space, and a text of fewer than
    ``words`` words is one shingle.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    n = max(1, len(parts) - words + 1)
    starts = np.concatenate(([0], ends[: n - 1]))
    stops = ends[len(parts) - n :] - 1
    digest, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        spans = zip(starts[at : at + HASHES_AT_ONCE].tolist(), stops[at : at + HASHES_AT_ONCE].tolist())
        found = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in spans]), np.uint8)
        ones += np.unpackbits(found.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4) -> DataFrame:
    """``id_col, fingerprint``: one row per input row, the fingerprint as a signed long."""

    def make() -> Callable:
        return lambda texts: [[fingerprint(t, words) for t in texts]]

    return map_texts(docs, id_col, text_col, {"fingerprint": "long"}, make)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each segment: as few as leave one with at most one differing bit."""
    count = max(2, max_bits // 2 + 1)
    edges = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _thirds(max_bits: int) -> list[tuple[int, int, int]]:
    """First bit and width of each third of each segment, and the mask of the segment's other bits."""
    found = []
    for first, width in _segments(max_bits):
        edges = [first + width * i // 3 for i in range(4)]
        for a, b in zip(edges, edges[1:]):
            found.append((a, b - a, (1 << first + width) - (1 << first) - (1 << b) + (1 << a)))
    return found


def _dealt(nodes: DataFrame, max_bits: int) -> DataFrame:
    """``third, rest, fingerprint``: every fingerprint once for each third of a segment, with the segment's other bits."""
    signed = lambda mask: F.lit(mask - (mask >> 63 << 64)).cast("long")
    made = [
        F.struct(F.lit(i).alias("third"), F.col("fingerprint").bitwiseAND(signed(mask)).alias("rest"))
        for i, (_, _, mask) in enumerate(_thirds(max_bits))
    ]
    return nodes.select("fingerprint", F.explode(F.array(*made)).alias("s")).select("s.third", "s.rest", "fingerprint")


def _connect(members: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the members of one large group exactly as all links within ``max_bits`` would.

    Members near a leader link to it. Two leaders' members are compared only if
    they aren't connected yet and the leaders are near enough for a link.
    """
    links, clusters, left = [], [], members
    while len(left):
        leader = left[0]
        near = np.bitwise_count(left ^ leader) <= max_bits
        clusters.append((leader, left[near]))
        links.append((np.full(near.sum() - 1, leader), left[near][1:]))
        left = left[~near]
    root = list(range(len(clusters)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    leaders = np.array([c[0] for c in clusters])
    for i, (leader, own) in enumerate(clusters):
        for j in i + 1 + np.flatnonzero(np.bitwise_count(leaders[i + 1 :] ^ leader) <= 3 * max_bits):
            if find(i) == find(int(j)):
                continue
            others = clusters[j][1]
            others = others[np.bitwise_count(others ^ leader) <= 2 * max_bits]
            for a in own[np.bitwise_count(own ^ leaders[j]) <= 2 * max_bits]:
                near = others[np.bitwise_count(others ^ a) <= max_bits]
                if len(near):
                    links.append((np.array([a]), near[:1]))
                    root[find(int(j))] = find(i)
                    break
    return links


def _links_within(key: np.ndarray, value: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links between values of equal keys; the keys are sorted."""
    starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    sizes = np.diff(np.concatenate((starts, [len(key)])))
    large = sizes > SMALL_GROUP
    links = []
    for a, n in zip(starts[large], sizes[large]):
        links += _connect(value[a : a + n], max_bits)
    small = np.repeat(~large & (sizes > 1), sizes)
    key, value = key[small], value[small]
    for gap in range(1, SMALL_GROUP):
        near = (key[gap:] == key[:-gap]) & (np.bitwise_count(value[gap:] ^ value[:-gap]) <= max_bits)
        links.append((value[:-gap][near], value[gap:][near]))
    return np.concatenate([x[0] for x in links]), np.concatenate([x[1] for x in links])


def _link_task(max_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between fingerprints with an equal signature, from the sorted rows of ``_dealt``."""
    first, width = (np.array([t[i] for t in _thirds(max_bits)], np.uint64) for i in (0, 1))

    def links(third: np.ndarray, rest: np.ndarray, value: np.ndarray) -> Iterator[pa.RecordBatch]:
        """One signature at a time: the number of the row's group and the bits of its third, without one of them."""
        group = np.cumsum((np.diff(third, prepend=third[:1]) != 0) | (np.diff(rest, prepend=rest[:1]) != 0), dtype=np.uint64)
        value, width_of = value.view(np.uint64), width[third]
        whole = group << np.uint64(32) | value >> first[third] & (np.uint64(1) << width_of) - np.uint64(1)
        for bit in range(int(width.max())):
            has = width_of > bit
            signature = whole[has] & ~np.uint64(1 << bit)
            order = np.argsort(signature)
            a, b = _links_within(signature[order], value[has][order], max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        rows = 0
        for batch in batches:
            held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            rows += batch.num_rows
            if rows < ROWS_AT_ONCE:
                continue
            third, rest, value = (np.concatenate(x) for x in zip(*held))
            others = np.flatnonzero((third != third[-1]) | (rest != rest[-1]))
            last = int(others[-1]) + 1 if len(others) else 0
            if last:
                yield from links(third[:last], rest[:last], value[:last])
            held = [[third[last:], rest[last:], value[last:]]]
            rows = 0  # a group larger than the bound is looked at again after as many new rows
        if held:
            yield from links(*(np.concatenate(x) for x in zip(*held)))

    return run


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``id_col, fingerprint, component_id``: one row per input row.

    ``component_id`` is the smallest id reachable over links, the row's own
    included. A null text counts as empty; all texts without a word share
    fingerprint 0. Null ids are never the smallest, so only a component of null
    ids has a null ``component_id``. An empty table gives an empty result.
    """
    if not 0 <= max_bits <= 20:
        raise ValueError("max_bits must lie between 0 and 20")
    rows = written(fingerprints(docs, id_col, text_col, words), "fingerprints")
    nodes = rows.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    spark = docs.sparkSession
    # Each fingerprint gets 64 signatures, so the few bytes that they have are dealt to many tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = (
        _dealt(nodes.select("fingerprint").repartition(tasks), max_bits)
        .repartition(tasks, "third", "rest")
        .sortWithinPartitions("third", "rest")
        .mapInArrow(_link_task(max_bits), "src long, dst long")
    )
    with arrow_rows(spark, 65_536):  # the links are worked out within
        members = connected_components(links).withColumnRenamed("vertex", "fingerprint")
    joined = nodes.join(members, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = joined.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(labels, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, max_bits: int = 4
) -> DataFrame:
    """One whole row of each component, with every column of ``docs``: the one with the smallest id.

    Rows that share an id are told apart by their texts. A row without an id counts as the largest.
    If the row that stays is repeated with the same id and text, its repeats stay too.
    """
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    found = near_duplicates(docs.select(key.alias("_key"), F.col(text_col).alias("_text")), "_key", "_text", words, max_bits)
    dropped = found.where(F.col("_key") != F.col("component_id")).select("_key").distinct()
    return docs.withColumn("_key", key).join(dropped, "_key", "left_anti").drop("_key")
