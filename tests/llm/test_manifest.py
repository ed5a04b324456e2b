from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from rows import documents, empty

from fleetlake.llm import manifest

COLUMNS = ("doc_id", "lang", "text")


def _hash(text):
    return sha256(text.encode()).hexdigest()


def _leaf(row):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _up(nodes, at):
    """The top of the tree over ``nodes`` and the hashes beside the way from node ``at``."""
    beside = []
    while len(nodes) > 1:
        run = at // 8 * 8
        beside.append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + 8])))
        nodes, at = [_hash("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)], at // 8
    return nodes[0], beside


def _expected(rows, shown):
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    leaves = {lang: [(r[0], _leaf(r)) for r in sorted(r for r in rows if r[1] == lang)] for lang in langs}
    subroots = [_up([leaf for _, leaf in leaves[lang]], 0)[0] for lang in langs]
    found = {}
    for n, lang in enumerate(langs):
        root, upper = _up(subroots, n)
        for at, (doc_id, leaf) in enumerate(leaves[lang]):
            beside = _up([x for _, x in leaves[lang]], at)[1] + upper
            node = _leaf(shown[doc_id])
            for left, right in beside:
                node = _hash(left + node + right)
            proof = _hash("".join(left + right for left, right in beside))
            found[doc_id] = (leaf, subroots[n], root, proof, node, node == root)
    return found


@pytest.mark.parametrize("depth", [1, 2, 4])
def test_matches_a_plain_tree(spark, depth):
    """Groups of 1, 8, 9 and 700 documents; with fewer levels per slot array, several rounds are needed."""
    sizes = {None: 1, "": 9, "de": 8, "en": 700, "é": 64, "zz": 65}
    rows, i = [], -300
    for lang, n in sizes.items():
        for _ in range(n):
            i += 1 + (i * i) % 90
            rows.append((i, lang, None if i % 11 == 0 else f"Text {i % 50} é"))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(4)
    shown = docs.withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text")))
    checked = manifest.verify(shown, manifest.build_manifest(docs, COLUMNS, depth=depth)).collect()
    assert {r[0]: tuple(r)[1:] for r in checked} == _expected(rows, {r[0]: tuple(r) for r in shown.collect()})
    assert len(checked) == len(rows) and len({r.verified for r in checked}) == 2


def test_odd_rows(spark):
    """Repeated ids: equal rows are one leaf, of different ones a single text is verified. Unknown ids are not."""
    docs = documents(spark).withColumn("lang", F.lit("x"))
    built = manifest.build_manifest(docs, COLUMNS)
    rows = manifest.verify(docs, built).collect()
    assert len(rows) == docs.count()
    assert sorted(r.verified for r in rows if r.doc_id == 2) in ([False, True, True], [False, False, True])
    assert all(r.verified for r in rows if r.doc_id != 2)
    others = manifest.verify(docs.withColumn("doc_id", F.col("doc_id") + 1000).where("doc_id IS NOT NULL"), built)
    assert {(r.leaf, r.verified) for r in others.collect()} == {(None, False)}
    assert manifest.verify(empty(spark).withColumn("lang", F.lit("x")), built).count() == 0


def test_empty_manifest(spark):
    docs = documents(spark).withColumn("lang", F.lit("x"))
    built = manifest.build_manifest(docs.limit(0), COLUMNS)
    assert {r.verified for r in manifest.verify(docs, built).collect()} == {False}
