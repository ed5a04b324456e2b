from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import xxhash
from rows import documents, empty

from fleetlake.llm import simhash


def _plain_fingerprint(text, words=4):
    parts = (text or "").encode().lower().split()
    shingles = [b" ".join(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def _plain_components(rows, max_bits):
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (rows[a][1] ^ rows[b][1]) & ((1 << 64) - 1) and ((rows[a][1] ^ rows[b][1]) & ((1 << 64) - 1)).bit_count() > max_bits:
                continue
            old, new = label[a], label[b]
            label = [new if x == old else x for x in label]
    low = {}
    for k, (i, _) in zip(label, rows):
        low[k] = min((x for x in (low.get(k), i) if x is not None), default=None)
    return sorted(((i, f, low[k]) for k, (i, f) in zip(label, rows)), key=repr)


def test_documents_against_all_pairs(spark):
    docs = documents(spark, more=[(100 + i, "the quick brown fox jumps over the lazy dog " * 30 + "end" * i) for i in range(6)])
    rows = [(r.doc_id, _plain_fingerprint(r.text)) for r in docs.collect()]
    found = sorted((tuple(r) for r in simhash.near_duplicates(docs).collect()), key=repr)
    assert found == _plain_components(rows, 4)


def test_links_within_groups_of_close_fingerprints():
    """Random walks of few flipped bits give chains that only hold together through members that aren't leaders."""
    rng = random.Random(5)
    for _ in range(40):
        values = [rng.getrandbits(64)]
        while len(values) < 120:
            v = rng.choice(values[-6:])
            for _ in range(rng.choice([1, 3, 4, 5, 6])):
                v ^= 1 << rng.randrange(64)
            values.append(v)
        value = np.unique(np.array(values, np.uint64))
        a, b = simhash._links_within(np.zeros(len(value), np.int64), value, 4)
        assert (np.bitwise_count(a ^ b) <= 4).all() and len(a) < len(value)
        label = {int(v): int(v) for v in value}

        def find(x):
            while label[x] != x:
                x = label[x]
            return x

        for x, y in zip(a.tolist(), b.tolist()):
            label[find(x)] = find(y)
        for x in label:
            for y in label:
                if (x ^ y).bit_count() <= 4:
                    assert find(x) == find(y)


def test_signature_search_finds_every_link(spark, monkeypatch):
    rng = random.Random(9)
    base = [rng.getrandbits(63) for _ in range(40)]
    values = base + [v ^ sum(1 << b for b in rng.sample(range(63), rng.randint(1, 6))) for v in base for _ in range(4)]
    rows = spark.createDataFrame(list(enumerate(values)), "doc_id long, fingerprint long")
    monkeypatch.setattr(simhash, "fingerprints", lambda *a: rows)
    found = sorted((tuple(r) for r in simhash.near_duplicates(rows).collect()), key=repr)
    assert found == _plain_components(list(enumerate(values)), 4)


def test_a_fingerprint_is_sent_nine_times_for_its_64_signatures(spark, monkeypatch):
    """Pairs that differ in up to four bits, the sign among them, meet in some task however its rows are cut into batches."""
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(200)]
    pairs = {(v, v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))) for v in values} | {(5, 5 ^ 1 << 63)}
    signed = lambda v: v - (v >> 63 << 64)
    nodes = spark.createDataFrame([(signed(v),) for v in sorted({v for p in pairs for v in p})], "fingerprint long")
    rows = simhash._dealt(nodes, 4).orderBy("third", "rest").toPandas()
    assert len(rows) == 9 * nodes.count()
    for at_once in (1, 50, 1 << 19):
        monkeypatch.setattr(simhash, "ROWS_AT_ONCE", at_once)
        batches = pa.Table.from_pandas(rows, preserve_index=False).to_batches(max_chunksize=7)
        found = {frozenset(x) for b in simhash._link_task(4)(iter(batches)) for x in zip(*(c.to_pylist() for c in b.columns))}
        assert found == {frozenset(map(signed, p)) for p in pairs}


def test_one_row_of_each_component_stays(spark):
    """Of an id's different texts, only those go that resemble a row before them."""
    docs = documents(spark)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    rows = sorted(((r.doc_id is None, r.doc_id or 0, r.text or "") for r in docs.collect()))
    first = {}
    for key in rows:
        first.setdefault(simhash.fingerprint(key[2].encode()), key)
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == sorted(k[:2] for k in rows if k in first.values())
    text = "a few words that stand in a row of their own"
    made = spark.createDataFrame([(5, "nothing like it at all, not one bit"), (3, text), (5, text)], "doc_id long, text string")
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(made).collect()) == [3, 5]
    assert simhash.near_duplicates(empty(spark)).count() == 0
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") != "65536"
