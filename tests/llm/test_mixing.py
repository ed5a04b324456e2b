from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from rows import documents, empty

from fleetlake.llm import mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _targets(sizes: dict, weights, most=3, share=1.0) -> dict:
    """Words by weight; who would exceed the bound is fixed there, and the rest is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), sum(sizes.values()) * share
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return target


def _corpus(spark):
    """One source with most rows, small ones that hit the bound, one of empty texts and a null source."""
    rows = [(i, "w " * (1 + i * 7 % 40), "big") for i in range(3000)]
    rows += [(10_000 + i, "one\ttwo three", "a") for i in range(20)]
    rows += [(20_000 + i, "x\x0by " * (i % 9), None) for i in range(400)]
    rows += [(30_000 + i, None if i % 2 else " \n", "none") for i in range(5)]
    rows += [(40_000 + i, f"{i} " * 30, "mid") for i in range(300)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)


@pytest.mark.parametrize("weights, share", [((5, 2, 1), 1.0), ((1,), 0.4), ((1, 50), 2.9), ((5, 2, 1), 10.0)])
def test_targets_and_taken_words(spark, weights, share):
    docs = _corpus(spark)
    rows = mixing.mix(docs, weights, share=share).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    sizes, taken, longest = {}, {}, {}
    for r in rows:
        assert r["size"] == len(WORD.findall(r.text or "")) and r.taken == r.copies * r["size"] and 0 <= r.copies <= 3
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        longest[r.source] = max(longest.get(r.source, 0), r["size"])
    expected = _targets(sizes, weights, share=share)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    for source in sizes:
        assert abs(taken[source] - expected[source]) <= longest[source] / 2 + 1e-6


def test_smaller_budgets_take_subsets_and_reruns_agree(spark):
    docs = _corpus(spark)

    def copies(share, parts=3):
        return {r.doc_id: r.copies for r in mixing.mix(docs.repartition(parts), (5, 2, 1), share=share).collect()}

    small, large = copies(0.3), copies(0.6)
    assert all(small[i] <= large[i] for i in small) and small != large
    assert copies(0.6, parts=7) == large


def test_mixed_documents_repeat_whole_rows(spark):
    docs = _corpus(spark)
    mixture = mixing.mix(docs, (5, 2, 1))
    corpus = mixing.mixed_documents(docs, mixture)
    assert corpus.columns == docs.columns
    expected = {r.doc_id: r.copies for r in mixture.where("copies > 0").collect()}
    assert {r.doc_id: r["count"] for r in corpus.groupBy("doc_id").count().collect()} == expected


def test_odd_rows_and_an_empty_table(spark):
    docs = documents(spark).withColumn("source", F.when(F.col("doc_id") > 9, "s")).withColumn("size", F.lit("x"))
    rows = mixing.mix(docs, (1, 2)).collect()
    assert len(rows) == docs.count()
    assert sum(r["size"] for r in rows) == sum(len(WORD.findall(r.text or "")) for r in docs.collect())
    assert mixing.mix(empty(spark).withColumn("source", F.lit("s")), (1, 2)).count() == 0
