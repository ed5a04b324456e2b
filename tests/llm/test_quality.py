from __future__ import annotations

import os

import sentencepiece
from rows import documents, empty

from fleetlake.llm import quality

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def _plain(text):
    words = (text or "").encode().split()
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(len(w.decode()) for w in words), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_against_a_plain_reading(spark):
    more = [(400 + i, t) for i, t in enumerate(["a b c a b c x", "a a a a", "l 1\nl 1\n\nl 1 \n#$ **", "x y z " * 40 + "\nend"])]
    docs = documents(spark, more=more).where("length(text) < 9000 OR text IS NULL")
    found = quality.judge(docs, MODEL)
    want = [(r.doc_id, *_plain(r.text)) for r in docs.collect()]
    assert sorted((tuple(r)[:6] for r in found.collect()), key=repr) == sorted(want, key=repr)
    for r in found.collect():
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_token_figures_against_the_library(spark):
    encoder = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    text = "Ordinary words and naïve ones 漢字 here"
    r = quality.measure(spark.createDataFrame([(1, text)], "doc_id long, text string"), MODEL).first()
    ids = [i for w in text.split() for i in encoder.encode(w)]
    assert r.n_tokens == len(ids) and abs(r.byte_share - sum(map(encoder.is_byte, ids)) / len(ids)) < 1e-9


def test_prose_stays_and_symbol_soup_goes(spark):
    """Judged against the quality labels of documents that pass the base rules."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = quality.judge(docs, MODEL).where("NOT base_failed").join(labels, "doc_id")
    share = {r.quality: r.k for r in found.groupBy("quality").agg({"kept": "count"}).withColumnRenamed("count(kept)", "k").collect()}
    kept = {r.quality: r.k for r in found.where("kept").groupBy("quality").count().withColumnRenamed("count", "k").collect()}
    assert kept[1] / share[1] > 0.995
    assert kept.get(0, 0) / share[0] < 0.6


def test_more_words_than_are_remembered(spark, monkeypatch):
    table = quality.WordTable(open(MODEL, "rb").read())
    monkeypatch.setattr(quality, "REMEMBERED_WORDS", 3)
    for words in ([b"a", b"b", b"a"], [b"c", b"d", b"e"], [b"a", b"f"]):
        (number,) = table.look_up([words])
        assert [len(table.ids[i]) > 0 for i in number] == [True] * len(words)
        assert table.chars[number].sum() == len(words)
    assert quality.judge(empty(spark), MODEL).count() == 0
