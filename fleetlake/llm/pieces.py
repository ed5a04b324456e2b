"""Encoding texts into a SentencePiece vocabulary's ids, and decoding them.

An Aho-Corasick automaton holds all pieces. In one pass over the text it gives,
for each position, every piece that ends there (its output links), and a Viterbi
search relaxes the best score at that position over them. For vocabularies made
by merges, a piece may only follow another if the merges, in their order, would
leave the two apart; this makes the best path the one that merging gives. Both
kinds of vocabulary then have the same ids as in the sentencepiece library.

Pieces don't reach across the start of a word, so texts are encoded word by word,
and a Python worker remembers the words it has seen.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .texts import BATCH_ROWS, forget_oldest, map_texts, shared_file

SPACE = "\u2581"
#: Words, and parts of words, whose ids a worker remembers; pairs of pieces of which it knows whether they merge.
REMEMBERED, REMEMBERED_PAIRS = 500_000, 1 << 19
LONGEST_REMEMBERED = 64
ANY = r"(?s).+"


def _ends(lists: pa.ListArray) -> pa.Array:
    """Where each list begins among the values of all, and where the last one ends."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return pa.array(np.cumsum([0, *sizes]).astype(np.int32))


class Remembered(dict):
    """What ``make`` gives for a text, made once while the text is remembered."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make

    def __missing__(self, text: str) -> bytes:
        ids = self.make(text)
        if len(text) <= LONGEST_REMEMBERED:
            forget_oldest(self, REMEMBERED)
            self[text] = ids
        return ids


class Apart(dict):
    """Whether two pieces stay apart, by the left one's id times ``size`` plus the right one's."""

    def __init__(self, stays_apart: Callable[[int, int], bool], size: int):
        super().__init__()
        self.stays_apart, self.size = stays_apart, size

    def __missing__(self, pair: int) -> bool:
        left, right = divmod(pair, self.size)
        forget_oldest(self, REMEMBERED_PAIRS)
        # The start of a text stands as one more piece, which joins none.
        self[pair] = found = left == self.size or self.stays_apart(left, right)
        return found


class Vocabulary:
    """The pieces of a vocabulary with byte fallback and no text normalisation."""

    def __init__(self, model: bytes):
        m = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = range(m.get_piece_size())
        if m.normalize(" a  \u00c4") != f"{SPACE}{SPACE}a{SPACE}{SPACE}\u00c4":
            raise ValueError("only vocabularies that take texts as they are, with a space before them")
        self.byte_ids = [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(m.is_byte, self.byte_ids)):
            raise ValueError("the vocabulary has no byte fallback")
        self.piece = [m.id_to_piece(i) for i in size]
        self.score = [m.get_score(i) for i in size]
        text = [i for i in size if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i) or m.is_unused(i))]
        self.id = {self.piece[i]: i for i in text}
        self.surface = [b""] * len(size)
        for piece, i in self.id.items():
            self.surface[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([b])

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; begin, end and unknown ids have none."""
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")

    def decode_lists(self, lists: pa.ListArray) -> pa.Array:
        """The text of each list of ids; null gives null."""
        surfaces = pa.array(self.surface, pa.binary()).take(lists.flatten())
        joined = pc.binary_join(pa.ListArray.from_arrays(_ends(lists), surfaces), b"")
        try:
            texts = pc.replace_substring_regex(joined.cast(pa.string()), r"\A ", "", max_replacements=1)
        except pa.ArrowInvalid:  # bytes that aren't UTF-8
            texts = pa.array([t.decode("utf-8", "replace").removeprefix(" ") for t in joined.to_pylist()], pa.string())
        return pc.if_else(lists.is_valid(), texts, None)


class Pieces(Vocabulary):
    """Encodes texts.

    ``merged``: the pieces come from merges in the order of their scores (a BPE
    vocabulary); otherwise scores are log-probabilities (a unigram vocabulary).
    """

    def __init__(self, model: bytes, merged: bool = True):
        super().__init__(model)
        self.merged = merged
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.id.items():
            self.automaton.add_word(piece, (len(piece), i, i * len(self.piece) if merged else self.score[i]))
        self.automaton.make_automaton()
        single = "".join(re.escape(p) for p in self.id if len(p) == 1)
        self.known = re.compile(f"([{single}]+)")
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.piece))]
        # Where no piece lies: before a space that follows something else, around line breaks, beside letters.
        self.words, self.parts = (
            (p if all(map(p.fullmatch, self.id)) else regex.compile(ANY))
            for p in (
                regex.compile(rf"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n"),
                regex.compile(rf"{SPACE}*\p{{L}}+|{SPACE}*[^\p{{L}}{SPACE}\n]+|{SPACE}+|\n"),
            )
        )
        self.edges = lru_cache(None)(self._edges)
        self.apart = Apart(self._stays_apart, len(self.piece))
        self.of_chunk, self.of_word, self.of_part = map(Remembered, (self._encode_chunk, self._encode_word, self._encode_part))
        self.has_words = self.words.pattern != ANY
    def _edges(self, i: int) -> tuple[list, list]:
        """The first and the last part of a piece while its characters merge, best score first.

        Each part comes with the score of the merge that takes it up.
        """
        parts, first, last = [*self.piece[i]], [], []
        while len(parts) > 1:
            joined = [self.score[self.id[a + b]] if a + b in self.id else -math.inf for a, b in zip(parts, parts[1:])]
            at = joined.index(max(joined))
            if at == 0:
                first.append((parts[0], joined[at]))
            if at == len(parts) - 2:
                last.append((parts[-1], joined[at]))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [*first, (parts[0], -math.inf)], [*last, (parts[0], -math.inf)]

    def _stays_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins two pieces that stand side by side before each of them is whole.

        Merges go by score, and from left to right if the score is the same.
        """
        before, after = iter(self.edges(left)[1]), iter(self.edges(right)[0])
        (a, a_score), (b, b_score) = next(before), next(after)
        while True:
            joined = self.id.get(a + b)
            if joined is not None and self.score[joined] > a_score and self.score[joined] >= b_score:
                return False
            if a_score == b_score == -math.inf:
                return True
            if a_score >= b_score:
                a, a_score = next(before)
            else:
                b, b_score = next(after)

    def _best_path(self, text: str) -> list[int]:
        """The ids of a text whose characters are all in the vocabulary."""
        # By the place of the last character; the start of the text is at -1, the end of the lists.
        last = [0] * len(text)
        if self.merged:
            # One piece can end at each place, so there is no score to compare.
            apart, size, done = self.apart, len(self.piece), -1
            before = [*last, size * size]
            for end, (length, i, as_left) in self.automaton.iter(text):
                if end != done and apart[before[end - length] + i]:
                    last[end], before[end], done = i, as_left, end
        else:
            best = [*[-math.inf] * len(text), 0.0]
            for end, (length, i, score) in self.automaton.iter(text):
                total = best[end - length] + score
                if total > best[end]:
                    best[end], last[end] = total, i
        ids, at = [], len(text) - 1
        while at >= 0:
            ids.append(last[at])
            at -= len(self.piece[last[at]])
        return ids[::-1]

    def _encode_part(self, part: str) -> bytes:
        if part in self.id:
            return self.packed[self.id[part]]
        ids: list[int] = []
        for n, run in enumerate(self.known.split(part)):
            ids += self._best_path(run) if n % 2 else [self.byte_ids[b] for b in run.encode()]
        return b"".join(map(self.packed.__getitem__, ids))

    def _encode_word(self, word: str) -> bytes:
        return b"".join(map(self.of_part.__getitem__, self.parts.findall(word)))

    def _encode_words(self, text: str) -> bytes:
        return b"".join(map(self.of_word.__getitem__, self.words.findall(text)))

    def _encode_chunk(self, chunk: str) -> bytes:
        """What lies between two spaces, with the first of them unless a line break comes first."""
        if "\n" in chunk:
            return self._encode_words(chunk)
        return self._encode_word(SPACE + chunk)

    def encode(self, text: str) -> bytes:
        """The ids of a text, as little-endian signed 32-bit numbers."""
        if not text:
            return b""
        if self.has_words and text[0] != " " and "  " not in text and SPACE not in text:
            # Each space starts a word, so the text can be cut there before anything is looked for.
            return b"".join(map(self.of_chunk.__getitem__, text.replace("\n", " \n").split(" ")))
        return self._encode_words(SPACE + text.replace(" ", SPACE))


@lru_cache(2)
def vocabulary_of(model: bytes) -> Vocabulary:
    """A Python worker reads a vocabulary once."""
    return Vocabulary(model)


@lru_cache(2)
def pieces_of(model: bytes, merged: bool) -> Pieces:
    """A Python worker builds the automaton once and keeps the words it remembers from task to task."""
    return Pieces(model, merged)


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", merged: bool = True) -> DataFrame:
    """``id_col, ids``: the ids of each whole text; a null or empty text has none."""
    model = shared_file(docs.sparkSession, model_file)

    def make() -> Callable:
        pieces = pieces_of(model.value, merged)

        def run(texts: list) -> list:
            found = [pieces.encode((t or b"").decode("utf-8", "replace")) for t in texts]
            ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))]

        return run

    return map_texts(docs, id_col, text_col, {"ids": "array<int>"}, make)


def decode(encoded: DataFrame, model_file: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the text of its ids in ``text_col``, which is replaced if there is one; null ids give null."""
    spark = encoded.sparkSession
    model = shared_file(spark, model_file)
    rest = encoded.drop(text_col)
    at, names = rest.columns.index(ids_col), [*rest.columns, text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(model.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, vocabulary.decode_lists(batch.column(at))], names)

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return rest.mapInArrow(run, StructType([*rest.schema, StructField(text_col, StringType())]))


def round_trip(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids, n_ids, restored``: the ids of each whole text, and whether they decode to it."""
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("hash"))
    encoded = encode(docs.select(row.alias("_row"), F.col(text_col).alias("_text")), model_file, "_row", "_text")
    return decode(encoded, model_file).select(
        F.col("_row.id").alias(id_col),
        "ids",
        F.size("ids").cast("long").alias("n_ids"),
        (F.xxhash64("text") == F.col("_row.hash")).alias("restored"),
    )
