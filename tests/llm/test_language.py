from __future__ import annotations

import os
import random

import numpy as np
import pytest
from rows import documents, empty

from fleetlake.llm import language

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.read.parquet(DATA)
    return language.train(docs.where("crc32(cast(cast(doc_id AS string) AS binary)) % 5 != 0"))


def test_held_out_documents(spark, model):
    docs = spark.read.parquet(DATA).where("crc32(cast(cast(doc_id AS string) AS binary)) % 5 = 0")
    found = language.identify(docs, model).join(docs, "doc_id").selectExpr("avg(int(lang_pred = lang)) AS a", "min(score) AS s").first()
    assert found.a > 0.98 and 0 < found.s <= 1


def test_shares_of_mixed_texts(spark, model):
    """Made-up mixtures of two documents in known shares."""
    texts = {r.lang: r.text for r in spark.read.parquet(DATA).where("length(text) > 4000").collect()}
    rng, names = random.Random(1), sorted(texts)
    for share in (0.3, 0.5, 0.7):
        a, b = rng.sample(names, 2)
        cut = int(4000 * share)
        mixed = model.mixture((texts[a][:cut] + " " + texts[b][: 4000 - cut]).encode())
        assert set(mixed) == {a, b} and abs(mixed[a] - share) < 0.1
    assert set(model.mixture(texts["de"].encode())) == {"de"}


def test_texts_in_many_languages_stay(spark, model):
    """Equal parts of every learnt language stay; letters that no learnt text has go."""
    texts = {r.lang: r.text for r in spark.read.parquet(DATA).where("length(text) > 4000").collect()}
    mixed, unknown = " ".join(t[:3000] for t in texts.values()), "ᚠᛇᚻ ᛒᛦᚦ ᚠᚱᚩᚠᚢᚱ " * 20
    docs = spark.createDataFrame([(1, mixed), (2, unknown)], "doc_id long, text string")
    assert len(texts) == 4 and [r.doc_id for r in language.keep_identified(docs, model).collect()] == [1]


def test_long_texts_count_like_short_ones(monkeypatch):
    text = "Straße und Wörter, immer wieder. ".encode() * 50
    whole = language.features(text)
    monkeypatch.setattr(language, "BYTES_AT_ONCE", 101)
    assert np.array_equal(whole, language.features(text))


def test_odd_rows(spark, model):
    docs = documents(spark, more=[(300, "123 ... !?"), (301, "ä")])
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (8, 9, 10, 300))
    assert found[301].lang_pred in model.languages
    kept = language.keep_identified(docs, model)
    assert kept.columns == docs.columns
    assert {8, 9, 10, 300}.isdisjoint(r.doc_id for r in kept.collect())
    assert language.identify(empty(spark), model).count() == 0
    nothing = language.train(empty(spark).withColumnRenamed("kept", "lang"))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}
