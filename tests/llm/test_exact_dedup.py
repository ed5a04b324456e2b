from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from rows import documents, empty

from fleetlake.llm import exact_dedup


def _expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        first = True
        for i in sorted(ids, key=lambda x: (x is None, x)):
            out.append((i, keep, len(ids), first, hashlib.sha256(text.encode()).hexdigest()))
            first = False
    return sorted(out, key=repr)


def test_groups_equal_a_plain_grouping(spark):
    docs = documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted((tuple(r) for r in exact_dedup.mark_copies(docs).collect()), key=repr) == _expected(rows)


def test_kept_rows_are_whole_and_one_of_each_text(spark):
    docs = documents(spark)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    rows = [tuple(r) for r in kept.collect()]
    assert set(rows) <= {tuple(r) for r in docs.collect()}
    want = sorted((r[0], r[4]) for r in _expected([(r.doc_id, r.text) for r in docs.collect()]) if r[3])
    sha = lambda t: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest()
    assert sorted((r[0], sha(r[1])) for r in rows) == want


def test_many_repeats_of_one_row(spark):
    docs = spark.createDataFrame([(7, "same")] * 9000 + [(8, "same")], "doc_id long, text string")
    marked = exact_dedup.mark_copies(docs)
    assert marked.count() == 9001
    assert marked.where("kept").count() == 1
    assert exact_dedup.drop_copies(docs).count() == 1


def test_colliding_hashes_keep_different_texts_apart(spark, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(exact_dedup, "content_hash", lambda text: F.length(text))
    docs = spark.createDataFrame([(1, "ab"), (2, "cd"), (3, "ab")], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id) for r in exact_dedup.mark_copies(docs).collect()} == {(1, 1), (2, 2), (3, 1)}
    assert {r.doc_id for r in exact_dedup.drop_copies(docs).collect()} == {1, 2}


def test_empty_table(spark):
    assert exact_dedup.mark_copies(empty(spark)).count() == 0
    assert exact_dedup.drop_copies(empty(spark)).count() == 0
