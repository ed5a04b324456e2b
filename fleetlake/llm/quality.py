"""Quality rules from tokeniser fertility.

A public vocabulary encodes ordinary prose of its languages into few, varied
tokens. Three figures of a text's tokens show when it is something else:
characters per token (keys, codes and broken words need many tokens), the share
of byte-fallback tokens (characters that the vocabulary lacks) and the entropy
of the tokens (lists and repeated text use few different ones). Each script has
its own bands, since vocabularies don't serve all scripts alike.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import map_texts, shared_file

#: Words a Python worker remembers at most; three word numbers must fit into 63 bits.
REMEMBERED_WORDS = 400_000
SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Band:
    """Texts outside the limits are rejected.

    Entropy is in nats. It rises with the number of tokens, and so does its lower
    limit: from ``entropy_at_100`` tokens by ``entropy_rise`` for each factor e,
    up to ``most_entropy_limit``.
    """

    least_chars_per_token: float
    most_chars_per_token: float
    most_byte_share: float
    entropy_at_100: float
    entropy_rise: float
    most_entropy_limit: float


#: By script of most letters. Measured on prose, with room below the lowest values seen; other
#: scripts are mostly spelled in single characters or bytes, so their limits are wide.
BANDS = {
    "latin": Band(1.3, 8.0, 0.2, 3.64, 0.27, 4.38),
    "other": Band(0.25, 8.0, 1.0, 2.0, 0.2, 3.0),
}

#: Count columns, in order.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class WordTable:
    """Numbers for words, and for each number the word's characters and token ids."""

    def __init__(self, model: bytes):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.encoder.get_piece_size()
        self.is_byte = np.array([self.encoder.is_byte(i) for i in range(size)])
        self.forget()

    def forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.ids: list[bytes] = []
        self.chars = np.zeros(1 << 10, np.int64)

    def look_up(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        if len(self.number) > REMEMBERED_WORDS:
            self.forget()
        new = list(set().union(*texts).difference(self.number))
        plain = [w.decode("utf-8", "replace") for w in new]
        while len(self.chars) < len(self.ids) + len(new):
            self.chars = np.concatenate((self.chars, np.zeros_like(self.chars)))
        self.chars[len(self.ids) : len(self.ids) + len(new)] = [len(w) for w in plain]
        self.number.update(zip(new, range(len(self.ids), len(self.ids) + len(new))))
        self.ids += [np.array(ids, "<u4").tobytes() for ids in self.encoder.encode(plain, num_threads=1)]
        return [np.fromiter(map(self.number.__getitem__, words), np.int64, len(words)) for words in texts]


@lru_cache(2)
def word_table(model: bytes) -> WordTable:
    """A Python worker keeps its table from task to task."""
    return WordTable(model)


def repeated_words(number: np.ndarray, window: int = 3) -> int:
    """Words that lie in a window of words that the text has twice or more."""
    if len(number) <= window:
        return 0
    _, own = np.unique(number, return_inverse=True)
    key, base = own[: len(own) - window + 1].copy(), int(own.max()) + 1
    for i in range(1, window):
        key = key * base + own[i : len(own) - window + 1 + i]
        _, key = np.unique(key, return_inverse=True)
    often = np.bincount(key)[key] > 1
    covered = np.zeros(len(own), bool)
    for i in range(window):
        covered[i : i + len(often)] |= often
    return int(covered.sum())


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def measure(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of each whole text and the three figures of its tokens.

    ``id_col``, ``COUNTS``, ``n_tokens, byte_share, token_entropy``. A
    text without a word, null included, has zeros.
    """
    model = shared_file(docs.sparkSession, model_file)

    def make() -> Callable:
        table = word_table(model.value)

        def figures(text: bytes, words: list[bytes], number: np.ndarray) -> tuple:
            chars = int(table.chars[number].sum())
            symbols = len(text) - len(text.translate(None, SYMBOLS))
            counts = (len(words), chars, symbols, duplicate_lines(text), repeated_words(number))
            if not words:
                return (*counts, 0, 0.0, 0.0)
            ids = np.frombuffer(b"".join([table.ids[i] for i in number.tolist()]), "<u4")
            n = np.bincount(ids)
            share = n[n > 0] / len(ids)
            entropy = float(-(share * np.log(share)).sum())
            return (*counts, len(ids), float(table.is_byte[ids].mean()), entropy)

        def run(texts: list) -> list:
            texts = [t or b"" for t in texts]
            words = [t.split() for t in texts]
            return list(zip(*map(figures, texts, words, table.look_up(words)))) or [[]] * 8

        return run

    columns = dict.fromkeys((*COUNTS, "n_tokens"), "long") | dict.fromkeys(("byte_share", "token_entropy"), "double")
    return map_texts(docs, id_col, text_col, columns, make)


def judge(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", bands: dict[str, Band] = BANDS) -> DataFrame:
    """``measure`` with ``base_failed``, ``kept`` and ``script`` for every row.

    A text fails the base rules with fewer than 50 words, or if more than half of
    its words lie in repeated windows. The others are kept if their figures lie
    inside the band of their script.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    letters, latin = (F.length(F.regexp_replace(text, p, "")) for p in (r"\P{L}+", r"\P{IsLatin}+"))
    script = F.when(2 * latin >= letters, "latin").otherwise("other")
    tagged = docs.select(F.struct(F.col(id_col).alias("id"), script.alias("script")).alias("_key"), F.col(text_col).alias("_text"))
    found = measure(tagged, model_file, "_key", "_text").withColumn(
        "chars_per_token", F.try_divide(F.col("word_chars").cast("double"), "n_tokens")
    )
    inside = F.lit(False)
    for name, band in bands.items():
        rising = band.entropy_at_100 + band.entropy_rise * F.log(F.greatest("n_tokens", F.lit(1)) / 100)
        inside |= (
            (F.col("_key.script") == name)
            & F.col("chars_per_token").between(band.least_chars_per_token, band.most_chars_per_token)
            & (F.col("byte_share") <= band.most_byte_share)
            & (F.col("token_entropy") >= F.least(rising, F.lit(band.most_entropy_limit)))
        )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select(
        F.col("_key.id").alias(id_col),
        *COUNTS,
        failed.alias("base_failed"),
        (~failed & F.coalesce(inside, F.lit(False))).alias("kept"),
        F.col("_key.script").alias("script"),
        "chars_per_token",
        "byte_share",
        "token_entropy",
    )
