"""Packing documents into fixed-length token sequences, first-fit decreasing.

Documents are tokenised in one pass that keeps only the length and checksum of
each piece; a document longer than a sequence is cut at multiples of the
sequence length. Pieces then go to randomised groups of bounded size, and each
group is packed on its own: pieces in falling length, each into the first
sequence with room. A tournament tree over the sequences' free room finds that
sequence in logarithmic time.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from .texts import forget_oldest, map_texts, shared_file, written

#: Parts of words whose token ids a Python worker remembers; it forgets the older half when full.
REMEMBERED_PARTS = 500_000
#: Parts encoded in one call.
ENCODED_AT_ONCE = 16_384
#: Text of these characters alone splits into parts that never depend on a library's version of Unicode.
PLAIN = re.compile(r"[\t-\r\x20-\x7eÀ-ÖØ-öø-ÿ]*")
#: How the tokenizer splits such text in lower case: contractions, letters, single digits, other marks.
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
END_OF_PART = "</w>"
#: Pieces in one randomised group, on average.
GROUP_PIECES = 16_384


@lru_cache(2)
def text_encoder(vocabulary: str) -> Callable[[list[bytes]], list[bytes]]:
    """Encodes whole texts; a Python worker keeps one encoder from task to task.

    The ids come back as little-endian unsigned 32-bit numbers.

    For tokenizers that lower-case, drop white space, split words as ``PARTS`` does and mark the
    last token of each part, so that a text's ids are its parts' ids in turn. New parts are encoded
    together as one text. Words with other characters or a special string are left to the tokenizer whole.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    tokenizer, of_parts = Tokenizer.from_str(vocabulary), Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    of_parts.no_truncation()
    of_parts.no_padding()
    of_parts.normalizer = normalizers.Sequence([])
    of_parts.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    ids_of = tokenizer.get_vocab()
    last = np.zeros(max(ids_of.values()) + 1, bool)
    last[[i for token, i in ids_of.items() if token.endswith(END_OF_PART)]] = True
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    known: dict[str, bytes] = {}

    def plain(text: str) -> bool:
        return bool(PLAIN.fullmatch(text)) and not any(s in text for s in special)

    def split(text: str, whole: set[str]) -> list[str]:
        if plain(text):
            return PARTS.findall(text.lower())
        parts = []
        for word in re.split(r"[\t-\r ]+", text):
            if plain(word):
                parts += PARTS.findall(word.lower())
            else:
                parts.append(word)
                whole.add(word)
        return parts

    def encode(texts: list[bytes]) -> list[bytes]:
        forget_oldest(known, REMEMBERED_PARTS)
        whole: set[str] = set()
        parts = [split(t.decode("utf-8", "replace"), whole) for t in texts]
        new = list(set().union(*parts).difference(known, whole))
        for at in range(0, len(new), ENCODED_AT_ONCE):
            some = new[at : at + ENCODED_AT_ONCE]
            ids = np.array(of_parts.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            stops = (4 * (np.flatnonzero(last[ids]) + 1)).tolist()
            if len(stops) != len(some):
                raise ValueError(f"the vocabulary doesn't end each part of a word with {END_OF_PART}")
            held = ids.tobytes()
            known.update(zip(some, [held[a:b] for a, b in zip([0, *stops], stops)]))
        words = list(whole.difference(known))
        found = tokenizer.encode_batch_fast(words, add_special_tokens=False)
        known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(words, found))
        return [b"".join(map(known.__getitem__, p)) for p in parts]

    return encode


def cut_into_pieces(
    docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text", size: int = 2048, end_id: int = 1
) -> DataFrame:
    """``id_col, start, length, ids_crc32, doc_tokens``: one row for each piece of each document.

    A document is the ids of its whole text (null: none) and then ``end_id``.
    """
    vocabulary = shared_file(docs.sparkSession, vocabulary_file)
    end = np.array([end_id], "<u4").tobytes()

    def make() -> Callable:
        encode = text_encoder(vocabulary.value.decode())

        def pieces(texts: list) -> list:
            all_ids = [ids + end for ids in encode([t or b"" for t in texts])]
            checksums = [[zlib.crc32(ids[at : at + 4 * size]) for at in range(0, len(ids), 4 * size)] for ids in all_ids]
            return [checksums, [len(ids) // 4 for ids in all_ids]]

        return pieces

    # One row per document leaves Python; its pieces' places follow from the number of tokens.
    found = map_texts(docs, id_col, text_col, {"_checksums": "array<long>", "doc_tokens": "long"}, make)
    start = F.col("_nth").cast("long") * size
    return found.select(id_col, "doc_tokens", F.posexplode("_checksums").alias("_nth", "ids_crc32")).select(
        id_col,
        start.alias("start"),
        F.least(F.lit(size).cast("long"), F.col("doc_tokens") - start).alias("length"),
        "ids_crc32",
        "doc_tokens",
    )


def first_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it for each length (1 to ``size``).

    ``room[leaf]`` is the free room of a sequence, an inner node has the larger of
    its children; the leftmost leaf with enough room is found from the root.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [size] * (2 * leaves)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        sequence[i], offset[i] = node - leaves, size - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return sequence, offset


def pack(pieces: DataFrame, size: int = 2048, group_pieces: int = GROUP_PIECES, seed: int = 7) -> DataFrame:
    """The rows of ``pieces`` (with a ``length`` from 1 to ``size``), each with ``sequence_id`` and ``offset``.

    Pieces of a sequence lie side by side from offset 0. Columns of those two
    names in ``pieces`` are replaced.
    """
    drawn = written(pieces.drop("sequence_id", "offset").withColumn("_draw", F.rand(seed)), "pieces")
    groups = max(1, round(drawn.count() / group_pieces))

    def run(rows: pa.Table) -> pa.Table:
        sequence, offset = first_fit_decreasing(rows["length"].to_numpy(), size)
        first = rows["_group"][0].as_py() << 32
        found = rows.drop_columns(["_draw", "_group"])
        return found.append_column("sequence_id", pa.array(first + sequence)).append_column("offset", pa.array(offset))

    schema = StructType(
        [f for f in drawn.schema if f.name != "_draw"] + [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    )
    return drawn.withColumn("_group", F.floor(F.col("_draw") * groups)).groupBy("_group").applyInArrow(run, schema)


def pack_documents(
    docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text", size: int = 2048, end_id: int = 1
) -> DataFrame:
    """Every document's pieces with their places:
    ``id_col, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    A null or empty text is the end id alone. Rows that share an id are packed as
    separate documents. An empty table gives an empty result.
    """
    return pack(cut_into_pieces(docs, vocabulary_file, id_col, text_col, size, end_id), size)
