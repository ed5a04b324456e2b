from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from rows import documents, empty

from fleetlake.llm import repeated_spans


def _plain(rows, length):
    """``rows``: (order, text bytes), in any order; every string of ``length`` bytes in a dictionary of first places."""
    seen, out = set(), {}
    for key, text in sorted(set(rows)):
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - length + 1):
            window = text[at : at + length]
            gone[at : at + length] |= window in seen
            seen.add(window)
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[key, text] = (len(text), int(gone.sum()), int(spans), hashlib.sha256(kept).hexdigest())
    return out


def _found(docs, length=100):
    return sorted((tuple(r)[:5] for r in repeated_spans.remove_repeats(docs, length=length).collect()), key=repr)


@pytest.mark.parametrize("at_once", [1 << 18, 50])
def test_made_up_copies_and_passages(spark, monkeypatch, at_once):
    monkeypatch.setattr(repeated_spans, "SORTED_AT_ONCE", at_once)
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefg", k=rng.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(rng.randint(10, 60)) for _ in range(5)]
    texts = [" ".join(rng.choice([rng.choice(passages), prose(20)]) for _ in range(rng.randint(1, 6))) for _ in range(60)]
    texts += [texts[3], texts[7], texts[7] + "é", "ab" * 300, "ab" * 250, "x" * 99, "x" * 100, "x" * 101, "", "\0" * 150 + "end"]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    want = _plain([(i, t.encode()) for i, t in rows], 100)
    assert sum(v[1] for v in want.values()) > 5000
    found = _found(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert found == sorted(((i, *want[i, t.encode()]) for i, t in rows), key=repr)


def test_a_common_phrase_in_ever_new_surroundings(spark, monkeypatch):
    """No task compares all slices around the phrase, and the copies among them are still found."""
    monkeypatch.setattr(repeated_spans, "CROWDED", 20)
    compared = []
    compare = repeated_spans._compare
    monkeypatch.setattr(repeated_spans, "_compare", lambda length: compared.append(_counted(compare(length), sizes)) or compared[-1])
    rng = random.Random(5)
    sizes = spark.sparkContext.accumulator(0)
    word = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    phrase = word(60)
    texts = [word(150) + phrase + word(150) for _ in range(200)]
    texts += [word(30) + t[120:250] + word(30) for t in texts[:20]] + ["xy" * 5000]
    rows = list(enumerate(texts))
    want = _plain([(i, t.encode()) for i, t in rows], 100)
    assert sum(v[1] for v in want.values()) > 20 * 130
    assert _found(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)) == sorted(((i, *want[i, t.encode()]) for i, t in rows), key=repr)
    assert compared and sizes.value < 200


def _counted(run, sizes):
    def counted(batches):
        def seen():
            for batch in batches:
                sizes.add(batch.num_rows)
                yield batch

        return run(seen())

    return counted


def test_long_runs_are_cut(monkeypatch):
    monkeypatch.setattr(repeated_spans, "LONGEST_RUN", 7)
    text = b"abcabcabc" * 40 + bytes(range(200))
    _, start, size, _ = repeated_spans.slices(text, 100)
    assert size.max() <= 7 and start[0] == 0 and (start[1:] == (start + size)[:-1]).all() and size.sum() == len(text) - 99


def test_odd_rows(spark):
    docs = documents(spark)
    found = {(r[0], r[1]): r for r in _found(docs)}
    assert len(_found(docs)) == docs.count()
    assert found[15, 5000][2:4] == (4999, 1)
    assert found[8, 0][1:4] == (0, 0, 0)
    assert _found(empty(spark)) == []


def test_counted_anchors_are_small():
    """Half a million anchors, some twice with equal and some with different slices, take under 8 bytes each on their way."""
    draw = np.random.default_rng(5)
    places = draw.choice(1 << repeated_spans.TABLE_BITS, 500_000, replace=False).astype(np.int32)
    hashes = draw.integers(0, 1 << 32, len(places), np.uint32)
    sent = [dict(repeated_spans.packed_anchors(places, hashes))]
    assert sum(map(len, sent[0].values())) < 8 * len(places)
    sent.append(dict(repeated_spans.packed_anchors(places[:2000], np.concatenate((hashes[:1000], ~hashes[1000:2000])))))
    size = 1 << repeated_spans.TABLE_BITS - 6
    for part in (0, 17, repeated_spans.SLICES - 1):
        repeated, varied, crowded = repeated_spans.anchor_bits(s[part] for s in sent if part in s)
        assert set(np.flatnonzero(repeated)) == {p % size for p in places[:2000].tolist() if p // size == part}
        assert set(np.flatnonzero(varied)) == {p % size for p in places[1000:2000].tolist() if p // size == part}
        assert not crowded.any()
