from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from rows import TEXTS, documents, empty
from tokenizers import Tokenizer

from fleetlake.llm import packing

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def _ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_pieces_hold_the_tokenizers_ids(spark):
    docs, tokenizer = documents(spark), Tokenizer.from_file(VOCABULARY)
    want = []
    for r in docs.collect():
        ids = _ids(tokenizer, r.text)
        for at in range(0, len(ids), 512):
            part = np.array(ids[at : at + 512], "<u4")
            want.append((r.doc_id, at, len(part), zlib.crc32(part.tobytes()), len(ids)))
    found = packing.cut_into_pieces(docs, VOCABULARY, size=512)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == sorted(want, key=repr)


def test_encoder_matches_the_tokenizer_on_made_up_texts(monkeypatch):
    """Letters with accents, characters that only the tokenizer can judge, special strings, and a cache that overflows."""
    monkeypatch.setattr(packing, "REMEMBERED_PARTS", 50)
    monkeypatch.setattr(packing, "ENCODED_AT_ONCE", 7)
    rng, tokenizer = random.Random(1), Tokenizer.from_file(VOCABULARY)
    signs = [*"abcABC'sStTdreve0189.,-#$  \t\n", *"éÉßÀÿ×÷ªµ²½", *"\x00\x1c\x7f\x85\xa0\u2019日😀e\u0301İſK", "'ll", "'RE", "<|endoftext|>", "</w>"]
    texts = ["".join(rng.choices(signs[: rng.choice([30, 41, len(signs)])], k=rng.randint(0, 40))) for _ in range(3000)]
    encode = packing.text_encoder.__wrapped__(open(VOCABULARY, encoding="utf-8").read())
    for at in range(0, len(texts), 100):
        some = texts[at : at + 100]
        for text, ids in zip(some, encode([t.encode() for t in some])):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_sequences_are_gapless_and_nearly_full(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('some words here ', int(id * 7919 % 90)) AS text")
    packed = packing.pack(packing.cut_into_pieces(docs, VOCABULARY, size=256), 256, group_pieces=1000).collect()
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    used = sum(r.length for r in packed)
    assert used / (256 * len(sequences)) > 0.97
    assert sum(r.length for r in packed if r.start == 0) <= used == sum({r.doc_id: r.doc_tokens for r in packed}.values())


@pytest.mark.parametrize("seed", range(5))
def test_first_fit_decreasing_against_a_plain_scan(seed):
    lengths = np.random.default_rng(seed).integers(1, 101, 300)
    sequence, offset = packing.first_fit_decreasing(lengths, 100)
    used = []
    for i in sorted(range(300), key=lambda i: (-lengths[i], i)):
        at = next((k for k, u in enumerate(used) if u + lengths[i] <= 100), len(used))
        used += [0] * (at == len(used))
        assert (sequence[i], offset[i]) == (at, used[at])
        used[at] += lengths[i]


def test_odd_texts_and_empty_table(spark):
    assert packing.pack_documents(documents(spark), VOCABULARY).where("start = 0").count() == len(TEXTS) + 2
    assert packing.pack_documents(empty(spark), VOCABULARY).count() == 0
