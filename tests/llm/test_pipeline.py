from __future__ import annotations

import os

import corpus_pipeline
from rows import documents


def test_stages_over_odd_documents(spark):
    """Each stage keeps the columns; a document, its copy and its near copy end as one."""
    prose = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    odd = documents(spark).selectExpr("doc_id + 100000 AS doc_id", "text", "cast(null AS string) AS lang", "kept AS source", "cast(1 AS long) AS n_chars")
    docs, columns, counts = prose.unionByName(odd), prose.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, ""), name)
        if name != "packing":
            assert docs.columns == columns
        counts.append(docs.select("doc_id").distinct().count())
    assert counts == sorted(counts, reverse=True) and counts[2] == counts[4] < counts[0]
