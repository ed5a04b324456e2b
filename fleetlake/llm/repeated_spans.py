"""Removing passages that repeat anywhere in a corpus, by sorting suffixes to the length that matters.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier:
in a document with a smaller id, or before it in the same document. Whether two
suffixes share their first ``length`` bytes shows in their sorted order, where
they are neighbours. One suffix array of the whole corpus would not fit anywhere,
so suffixes are dealt into shards by an anchor: the smallest hash among the short
strings inside their first ``length`` bytes. Suffixes that start alike have the
same anchor, and neighbouring suffixes mostly share theirs, so a shard holds short
slices of text, each for a run of suffixes.

1. All anchors are counted. Three tables of fixed size mark those that repeat, of
   these the ones whose slices differ, and of these the crowded ones, with too many
   slices for one task; anchors that don't repeat, most of the corpus, can't hold a
   repeated string.
2. Slices with a repeated anchor are grouped by a 128-bit hash. Of equal slices, all
   but the first go whole. Inside a copied passage all slices are equal, so their
   bytes are never sent anywhere.
3. The suffixes of an anchor's different slices, at the edges of copied passages, are
   sorted; of neighbours that agree in ``length`` bytes, all but the earliest are marked.
   A crowded anchor, such as a common phrase in ever new surroundings, isn't sorted in
   one place: each of its suffixes becomes a slice of its own and goes through step 2.
4. Each document's marks are joined with its text and its bytes removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import BATCH_ROWS, written

#: Bytes of an anchor.
ANCHOR = 24
#: Places of each table of anchors, a fixed 32 MB; a bit set by chance only costs work.
TABLE_BITS, SLICES = 28, 64
#: Suffixes in one slice, and suffixes sorted together, at most.
LONGEST_RUN, SORTED_AT_ONCE = 4096, 1 << 18
#: Anchors that a task counts before it sends them on, about.
COUNTED_AT_ONCE = 1 << 20
#: Slices of an anchor that one task compares, at most: about 100 MB of them.
CROWDED = 1 << 18
MIX = np.uint64(0x9E3779B97F4A7C15)


def _over(values: np.ndarray, width: int, join: Callable) -> np.ndarray:
    """``join`` over every ``width`` neighbours, by doubling; for joins where overlaps do no harm."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = join(values[:-step], values[step:], step)
        done += step
    return values


def slices(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first suffix and number of suffixes of each slice, and whether it has its anchor twice.

    Every suffix of ``length`` bytes or more is in one slice.
    """
    if len(text) < length:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, bool),)
    hashes = (np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * MIX
    hashes = _over(hashes, ANCHOR, lambda a, b, step: (a ^ (a >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * step) + b)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    anchors = _over(hashes, length - ANCHOR + 1, lambda a, b, step: np.minimum(a, b))
    starts = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    sizes = np.diff(np.concatenate((starts, [len(anchors)])))
    if len(sizes) and sizes.max() > LONGEST_RUN:
        parts = -(-sizes // LONGEST_RUN)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        left = np.repeat(sizes, parts) - nth * LONGEST_RUN
        starts, sizes = np.repeat(starts, parts) + nth * LONGEST_RUN, np.minimum(left, LONGEST_RUN)
    # The first and the last place of a slice's smallest hash, in the low bits of two minima.
    low = np.uint64((1 << (LONGEST_RUN + length).bit_length()) - 1)
    place = np.arange(len(hashes) + 1, dtype=np.uint64)
    high = np.concatenate((hashes, hashes[-1:])) & ~low
    ranges = np.column_stack((starts, starts + sizes + length - ANCHOR)).reshape(-1)
    first, last = (np.minimum.reduceat(high | (x & low), ranges)[::2] & low for x in (place, ~place))
    # The smallest of many hashes is small, so it is mixed again to spread over the table.
    key = anchors[starts] * MIX
    return (key ^ (key >> np.uint64(31))).view(np.int64), starts, sizes, first != (~last & low)


def packed_anchors(places: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Anchors by part of the table, each with the hashes of its slices and how often they come, in about 7 bytes an anchor."""
    size = 1 << TABLE_BITS - 6
    keys, counts = np.unique(places.astype(np.uint64) << np.uint64(32) | hashes.astype(np.uint64), return_counts=True)
    places = (keys >> np.uint64(32)).astype(np.int64)
    ends = np.searchsorted(places, np.arange(SLICES + 1) * size)
    compress = zstandard.ZstdCompressor(level=1).compress
    for part in np.flatnonzero(np.diff(ends)).tolist():
        here = slice(ends[part], ends[part + 1])
        # Places are sorted, so the steps from one to the next are small numbers.
        steps = np.diff(places[here], prepend=part * size)
        yield part, compress(np.concatenate([x.astype(np.uint32) for x in (steps, keys[here], counts[here])]).tobytes())


def anchor_bits(packed: Iterator[bytes]) -> np.ndarray:
    """Three rows for the places of one part: repeated, with different slices, crowded. Memory doesn't grow with the anchors."""
    size = 1 << TABLE_BITS - 6
    seen, first, varied = np.zeros(size, np.int64), np.zeros(size, np.uint32), np.zeros(size, bool)
    decompress = zstandard.ZstdDecompressor().decompress
    for some in packed:
        steps, hashes, counts = np.frombuffer(decompress(some), np.uint32).reshape(3, -1)
        at = np.cumsum(steps, dtype=np.int64)
        new = seen[at] == 0
        first[at[new]] = hashes[new]
        varied[at[first[at] != hashes]] = True
        np.add.at(seen, at, counts.astype(np.int64))
    return np.stack((seen > 1, varied, varied & (seen > CROWDED)))


def _repeated_anchors(docs: DataFrame, length: int) -> np.ndarray:
    """Three rows of bits, one for each value of an anchor's first ``TABLE_BITS`` bits: repeated, with different slices, crowded."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        found: list[tuple] = []

        def packed() -> pa.RecordBatch:
            parts, rows = zip(*packed_anchors(*(np.concatenate(c) for c in zip(*found))))
            return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(rows, pa.binary())], ["part", "anchors"])

        held = 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                anchor, start, run, twice = slices(text or b"", length)
                if not len(anchor):
                    continue
                stop = start + run + length - 1
                hashes = np.array([digest(text[a:b]) for a, b in zip(start.tolist(), stop.tolist())], np.uint64).astype(np.uint32)
                anchor = (anchor.view(np.uint64) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)
                # A slice that has its anchor twice may repeat itself, so it counts as two different ones,
                # and as more if it is longer than a slice with one anchor can be.
                again = np.repeat(np.flatnonzero(twice), run[twice] // (length - ANCHOR + 1) + 1)
                found += [(anchor, hashes), (anchor[again], ~hashes[again])]
                held += len(anchor) + len(again)
                if held > COUNTED_AT_ONCE:
                    yield packed()
                    found.clear()
                    held = 0
        if found:
            yield packed()

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for part, same in groupby(rows, itemgetter(0)):
            made = np.packbits(anchor_bits(row[1] for row in same), axis=1).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([made], pa.binary())], ["part", "bits"])

    counted = docs.select("_text").mapInArrow(anchors, "part int, anchors binary")
    tables = np.zeros((3, SLICES, (1 << TABLE_BITS - 6) // 8), np.uint8)
    dealt = counted.repartition(SLICES, "part").sortWithinPartitions("part")
    for row in dealt.mapInArrow(bits, "part long, bits binary").toLocalIterator():
        tables[:, row.part] |= np.frombuffer(row.bits, np.uint8).reshape(3, -1)
    return tables.reshape(3, -1)


def _marked_slices(docs: DataFrame, tables: np.ndarray, length: int) -> DataFrame:
    """``digest, anchor, crowded, slice, doc, tie, start, run`` of every slice whose anchor may repeat.

    ``anchor`` and ``slice`` are null where all slices of the anchor are equal.
    """
    # Most bits are 0, and each executor keeps a copy on disk, so the tables travel compressed.
    shared = docs.sparkSession.sparkContext.broadcast(zstandard.ZstdCompressor().compress(tables.tobytes()))

    def marked(table: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        place = anchor.view(np.uint64) >> np.uint64(64 - TABLE_BITS)
        return (table[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8) & 1).astype(bool)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, varied, crowded = np.frombuffer(zstandard.ZstdDecompressor().decompress(shared.value), np.uint8).reshape(3, -1)
        for batch in batches:
            for doc, tie, text in zip(*(c.to_pylist() for c in batch.columns)):
                anchor, start, size, _ = slices(text or b"", length)
                hit = marked(repeated, anchor)
                if not hit.any():
                    continue
                anchor, start, size = anchor[hit], start[hit], size[hit]
                equal = ~marked(varied, anchor)
                parts = [text[a : a + n + length - 1] for a, n in zip(start.tolist(), size.tolist())]
                columns = [
                    pa.array([xxhash.xxh3_128_digest(p) for p in parts], pa.binary()),
                    pa.array(anchor, mask=equal),
                    pa.array(marked(crowded, anchor)),
                    pa.array(np.array(parts, object), pa.binary(), mask=equal),
                    *(pa.array(np.full(len(parts), x, np.int64)) for x in (doc, tie)),
                    pa.array(start),
                    pa.array(size),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["digest", "anchor", "crowded", "slice", "doc", "tie", "start", "run"])

    kinds = "digest binary, anchor long, crowded boolean, slice binary, doc long, tie long, start long, run long"
    return docs.select("_doc", "_tie", "_text").mapInArrow(run, kinds)


def _single_suffixes(firsts: DataFrame, length: int) -> DataFrame:
    """``digest, doc, tie, start, run``: each suffix of the slices, cut to ``length`` bytes, as a slice of its own."""

    def suffixes(held: list[tuple]) -> pa.RecordBatch:
        sizes = [len(r[0]) - length + 1 for r in held]
        digests = [xxhash.xxh3_128_digest(r[0][i : i + length]) for r, n in zip(held, sizes) for i in range(n)]
        doc, tie, start = (np.repeat(np.array(c, np.int64), sizes) for c in list(zip(*held))[1:])
        start += np.concatenate([np.arange(n) for n in sizes])
        columns = [pa.array(digests, pa.binary()), *map(pa.array, (doc, tie, start, np.ones(len(start), np.int64)))]
        return pa.RecordBatch.from_arrays(columns, ["digest", "doc", "tie", "start", "run"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            for at in range(0, len(rows), 100):
                yield suffixes(rows[at : at + 100])

    return firsts.select("slice", "doc", "tie", "start").mapInArrow(run, "digest binary, doc long, tie long, start long, run long")


def repeated_suffixes(parts: list[bytes], order: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """Slice and place of each suffix whose first ``length`` bytes also start an earlier one.

    ``order`` has a row (doc, tie, start) for each slice. Suffixes are sorted in
    groups with equal first bytes, so that memory stays bounded.
    """
    text = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(p) - length + 1 for p in parts])
    which = np.repeat(np.arange(len(parts)), sizes)
    place = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.repeat(np.cumsum(sizes + length - 1) - (sizes + length - 1), sizes) + place
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    waiting = [(np.arange(len(which)), 0)]
    while waiting:
        some, depth = waiting.pop()
        if len(some) > SORTED_AT_ONCE and depth < length:
            first = text[at[some] + depth]
            by_byte = np.argsort(first, kind="stable")
            waiting += [(x, depth + 1) for x in np.split(some[by_byte], np.flatnonzero(np.diff(first[by_byte])) + 1) if len(x) > 1]
            continue
        if depth < length:
            rows = np.ascontiguousarray(windows[at[some]]).view(f"S{length}").reshape(-1)
            _, same = np.unique(rows, return_inverse=True)
        else:
            same = np.zeros(len(some), np.int64)
        doc, tie, start = order[which[some]].T
        ranked = np.lexsort((start + place[some], tie, doc, same))
        again = np.flatnonzero(same[ranked][1:] == same[ranked][:-1]) + 1
        yield from zip(which[some[ranked[again]]].tolist(), place[some[ranked[again]]].tolist())


def _compare(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Marks within each anchor's different slices; the rows come sorted by anchor."""

    def marks(held: list[tuple]) -> pa.RecordBatch:
        # Only slices of one anchor can agree, so several anchors are sorted together.
        order = np.array([r[2:] for r in held], np.int64).reshape(-1, 3)
        found = np.array(list(repeated_suffixes([r[1] for r in held], order, length)), np.int64).reshape(-1, 2)
        found = found[np.lexsort((found[:, 1], found[:, 0]))]
        new = np.concatenate(([True], (np.diff(found[:, 0]) != 0) | (np.diff(found[:, 1]) != 1)))[: len(found)]
        first = np.flatnonzero(new)
        last = np.concatenate((first[1:], [len(found)]))[: len(first)] - 1
        doc, tie, start = order[found[first, 0]].T
        columns = [doc, tie, start + found[first, 1], start + found[last, 1] + length]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "tie", "start", "stop"])

    def may_repeat(group: list[tuple]) -> bool:
        text = group[0][1] if group else b""
        return len(group) > 1 or len({text[i : i + length] for i in range(len(text) - length + 1)}) < len(text) - length + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, group, suffixes = [], [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if group and group[-1][0] != row[0]:
                    if may_repeat(group):
                        held += group
                        suffixes += sum(len(r[1]) - length + 1 for r in group)
                    group = []
                    if suffixes > SORTED_AT_ONCE:
                        yield marks(held)
                        held, suffixes = [], 0
                group.append(row)
        held += group if may_repeat(group) else []
        if held:
            yield marks(held)

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """``id_col, n_bytes, n_removed, n_spans, kept_sha256, kept_text``: one row per input row.

    ``n_spans`` counts the maximal removed runs; ``kept_text`` has the remaining
    bytes as they are, which may cut characters. A null text counts as empty. Rows
    with the same id are ordered by a hash of their texts; rows that agree in id
    and text count as one document, and null ids as the largest. Ids are integers.
    """
    if length < ANCHOR:
        raise ValueError(f"strings of at least {ANCHOR} bytes")
    spark = docs.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(
        F.col(id_col).alias("_id"),
        F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("_doc"),
        F.xxhash64(text).alias("_tie"),
        text.cast("binary").alias("_text"),
    )
    found = written(_marked_slices(keyed, _repeated_anchors(keyed, length), length), "slices")
    first = F.min(F.struct("doc", "tie", "start")).alias("first")
    # Dealt by anchor at once, since equal slices and those to compare with them have the same one.
    differing = found.where("slice IS NOT NULL AND NOT crowded").select("anchor", "slice", "doc", "tie", "start").repartition("anchor")
    firsts = differing.groupBy("anchor", "slice").agg(first).select("anchor", "slice", "first.*")
    edges = firsts.sortWithinPartitions("anchor").mapInArrow(_compare(length), "doc long, tie long, start long, stop long")
    # Dealt by digest, so that no task holds a crowded anchor.
    crowd = found.where("slice IS NOT NULL AND crowded").groupBy("digest").agg(first, F.first("slice").alias("slice"))
    whole = found.select("digest", "doc", "tie", "start", "run")
    whole = whole.unionByName(_single_suffixes(crowd.select("slice", "first.*"), length))
    places = whole.groupBy("digest").agg(first)
    later = whole.join(places, "digest").where(F.struct("doc", "tie", "start") != F.col("first"))
    marks = edges.unionByName(later.select("doc", "tie", "start", (F.col("start") + F.col("run") + length - 1).alias("stop")))
    by_doc = marks.groupBy("doc", "tie").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    # One list holds both ends, so that they stay in step.
    by_doc = by_doc.select("doc", "tie", F.concat("starts", "stops").alias("_marks"))
    joined = _compressed(keyed).join(by_doc, (F.col("_doc") == F.col("doc")) & (F.col("_tie") == F.col("tie")), "left")
    row = F.struct(F.col("_id").alias("id"), F.col("_marks").alias("marks"))
    return _cut(joined.select(row.alias("_row"), "_text")).withColumnRenamed("id", id_col)


def _compressed(docs: DataFrame) -> DataFrame:
    """The same rows with smaller texts, since all of them are about to be shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            texts = pa.array([compress(t) for t in batch.column(3).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], texts], ["_id", "_doc", "_tie", "_text"])

    return docs.select("_id", "_doc", "_tie", "_text").mapInArrow(run, docs.schema)


def _cut(rows: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            keys, made = batch.column(0), []
            for marks, text in zip(keys.field("marks").to_pylist(), map(decompress, batch.column(1).to_pylist())):
                change = np.zeros(len(text) + 1, np.int64)
                ends = np.array(marks or [], np.int64).reshape(2, -1)
                np.add.at(change, ends[0], 1)
                np.add.at(change, ends[1], -1)
                gone = np.cumsum(change[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                spans = int((gone & ~np.concatenate(([False], gone[:-1]))[: len(gone)]).sum())
                made.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*made) if made else [[]] * 5, kinds)]
            yield pa.RecordBatch.from_arrays([keys.field("id"), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    kind = rows.schema["_row"].dataType["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text binary")
