from __future__ import annotations

import os
import random

from rows import documents, empty
from tokenizers import Tokenizer

from fleetlake.llm import token_counts

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_counts_equal_the_tokenizers(spark):
    odd = [(200, "  a   b    c  d\n\n\n  e \x1c f\x85\x85g"), (201, "don't 123abc ,,; \t\t x<|endoftext|><|endoftext|> y ")]
    docs, tokenizer = documents(spark, more=odd), Tokenizer.from_file(VOCABULARY)
    want = [
        (r.doc_id, len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids))
        for r in docs.collect()
    ]
    found = token_counts.count_tokens(docs, VOCABULARY)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == sorted(want, key=repr)


def test_characters_on_which_versions_of_unicode_differ(spark):
    """Unassigned in some versions and letters or marks in others; between letters, digits and spaces."""
    odd = [0x558, 0x88F, 0xC5C, 0x209E, 0xA7CE, 0xA7D2, *range(0x378, 0x2FFFF, 997)]
    texts = [f"a{chr(c)}1 {chr(c)}b  {chr(c)} x<|endoftext|>" for c in odd if not 0xD800 <= c < 0xE000]
    tokenizer = Tokenizer.from_file(VOCABULARY)
    found = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), VOCABULARY)
    want = [(i, len(e.ids)) for i, e in enumerate(tokenizer.encode_batch(texts, add_special_tokens=False))]
    assert sorted((r.doc_id, r.n_tokens) for r in found.collect()) == want


def test_ascii_texts_split_and_count_like_all_others():
    """Every ASCII character, with those that decide where a pre-token ends coming up more often. The texts are made up."""
    tokenizer, rng = Tokenizer.from_file(VOCABULARY), random.Random(4)
    often = "  \n\t\r''stdmrevl"
    texts = ["".join(rng.choices([*map(chr, range(128)), *often * 5], k=rng.randrange(40))) for _ in range(5000)]
    parts = [token_counts.ASCII_PRE_TOKEN.findall(t) for t in texts]
    assert parts == [token_counts.PRE_TOKEN.findall(t) for t in texts]
    pre_tokens = sorted(set().union(*parts))
    want = [len(e.ids) for e in tokenizer.encode_batch(pre_tokens, add_special_tokens=False)]
    assert token_counts.token_lengths(tokenizer, pre_tokens) == dict(zip(pre_tokens, want))


def test_frequent_table_is_bounded_and_ordered(spark):
    top = token_counts.frequent_pre_tokens(documents(spark), VOCABULARY, most=2).collect()
    assert [r.pre_token for r in top] == [" word", "word"] or top[0].pre_token == " word"
    assert len(top) == 2


def test_empty_table(spark):
    assert token_counts.count_tokens(empty(spark), VOCABULARY).count() == 0
