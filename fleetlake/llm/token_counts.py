"""Token counts of whole texts without encoding them as a whole.

A byte-level tokenizer splits a text into pre-tokens and encodes each on its
own, so a text's count is the sum over its pre-tokens. A first pass over all
texts finds the corpus's frequent pre-tokens; their lengths go to every executor
as one small table. The second pass looks each pre-token up there, then in the
worker's own cache, and encodes only what both miss. Pre-tokens themselves are
never shuffled, apart from each task's short list of frequent ones.

Libraries follow different versions of Unicode, so they may split a text around a
newly assigned character differently. Such a text is left to the tokenizer whole.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .texts import BATCH_ROWS, forget_oldest, map_texts, shared_file

#: The split pattern of byte-level tokenizers: contractions, letters, digits, other marks, white space.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for ASCII texts, which need no tables of Unicode; it takes half the time.
ASCII_PRE_TOKEN = re.compile(r" ?[A-Za-z]+|'s|'t|'re|'ve|'m|'ll|'d| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
#: Byte-level vocabularies write control characters and the space as letters, other ASCII characters as they are.
BYTE_LETTERS = {b: chr(256 + n) for n, b in enumerate([*range(33), 127])}
#: Frequent pre-tokens in the shared table.
TABLE_SIZE = 32_768
#: Frequent pre-tokens that one task reports.
REPORTED = 4_096
#: Different pre-tokens a task counts, or a worker's cache remembers, at most.
REMEMBERED = 500_000
#: The length noted for a pre-token with an unassigned character: any text with one has a sum below zero.
UNSURE = -(1 << 50)


def splitter(vocabulary: str) -> Callable[[str], tuple[list[str], int]]:
    """Splits a text into pre-tokens and the number of special strings between them.

    A special string inside a text is one token, as the tokenizer has it by default.
    """
    loaded = json.loads(vocabulary)
    plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if loaded["normalizer"] or any(loaded["pre_tokenizer"].get(k) != v for k, v in plain.items()):
        raise ValueError("only byte-level tokenizers without a normaliser count by pre-tokens")
    special = [t["content"] for t in loaded["added_tokens"]]
    between = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def split(text: str) -> tuple[list[str], int]:
        pre_tokens = (ASCII_PRE_TOKEN if text.isascii() else PRE_TOKEN).findall
        if not between.search(text):
            return pre_tokens(text), 0
        parts = between.split(text)
        return [p for part in parts for p in pre_tokens(part)], len(parts) - 1

    return split


def token_lengths(tokenizer: Tokenizer, pre_tokens: list[str]) -> dict[str, int]:
    """The number of tokens of each pre-token, or ``UNSURE``.

    ASCII pre-tokens go straight to the tokenizer's model, as there is nothing left to normalise or split.
    """
    tokens = tokenizer.model.tokenize
    lengths = {p: len(tokens(p.translate(BYTE_LETTERS))) for p in pre_tokens if p.isascii()}
    others = [p for p in pre_tokens if not p.isascii()]
    unsure = lambda p: any(unicodedata.category(c) == "Cn" for c in p)
    encoded = tokenizer.encode_batch_fast(others, add_special_tokens=False)
    return lengths | {p: UNSURE if unsure(p) else len(e) for p, e in zip(others, encoded)}


@lru_cache(2)
def worker_tools(vocabulary: bytes) -> tuple[Callable, Tokenizer, dict[str, int]]:
    """A splitter, the tokenizer and a cache of lengths, which a Python worker keeps from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    text = vocabulary.decode()
    return splitter(text), Tokenizer.from_str(text), {}


def frequent_pre_tokens(docs: DataFrame, vocabulary_file: str, text_col: str = "text", most: int = TABLE_SIZE) -> DataFrame:
    """``pre_token, n``: the most frequent pre-tokens, counted over all texts.

    A task forgets pre-tokens seen once whenever it holds too many, and reports
    its most frequent ones, so counts may be a little low. They only decide what
    the shared table holds, never a result.
    """
    vocabulary = shared_file(docs.sparkSession, vocabulary_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, seen = splitter(vocabulary.value.decode()), Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(split(text or "")[0])
                if len(seen) > REMEMBERED:
                    least = 1 + seen.total() // REMEMBERED
                    seen = Counter({k: n for k, n in seen.items() if n > least})
        top = seen.most_common(REPORTED)
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["pre_token", "n"])

    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    reported = docs.select(text_col).mapInArrow(count, "pre_token string, n long")
    return reported.groupBy("pre_token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "pre_token").limit(most)


def count_tokens(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, n_tokens``: one row per input row, over the whole text.

    A null text counts as empty: no bytes, no tokens. No begin or end token is added.
    """
    spark = docs.sparkSession
    vocabulary = shared_file(spark, vocabulary_file)
    tokenizer = Tokenizer.from_str(vocabulary.value.decode())
    frequent = [r.pre_token for r in frequent_pre_tokens(docs, vocabulary_file, text_col).select("pre_token").collect()]
    table = spark.sparkContext.broadcast(token_lengths(tokenizer, frequent))

    def make() -> Callable:
        split, tokenizer, cache = worker_tools(vocabulary.value)
        cache.update(table.value)

        def count(texts: list) -> list:
            if len(cache) > REMEMBERED:
                forget_oldest(cache, REMEMBERED)
                cache.update(table.value)
            plain = [(t or b"").decode("utf-8", "replace") for t in texts]
            found = [split(t) for t in plain]
            cache.update(token_lengths(tokenizer, list(set().union(*(parts for parts, _ in found)).difference(cache))))
            counts = [sum(map(cache.__getitem__, parts)) + extra for parts, extra in found]
            whole = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
            return [[len(t or b"") for t in texts], [n if n >= 0 else whole(t) for n, t in zip(counts, plain)]]

        return count

    return map_texts(docs, id_col, text_col, {"n_bytes": "long", "n_tokens": "long"}, make)
