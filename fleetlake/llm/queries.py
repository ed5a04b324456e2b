"""Ready-made jobs over a folder of tables: ``documents`` (doc_id, text, lang, source, …) and ``pages`` (page_id, url, html).

Each job takes ``(spark, folder)``, applies one operator with its production
parameters to the whole table and returns the full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load
from .exact_dedup import mark_copies
from .language import identify, train
from .main_text import extract_main_text
from .mixing import mix
from .packing import pack_documents
from .pieces import round_trip
from .pseudonyms import pseudonymise
from .quality import judge
from .repeated_spans import remove_repeats
from .simhash import near_duplicates
from .texts import vocabulary_path
from .token_counts import count_tokens
from .whitening import fit_whitening, whiten

#: A document with more tokens doesn't fit the context it is meant for.
TOKEN_LIMIT = 512


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the document that stays of those with an equal text."""
    return mark_copies(load(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the strings of 100 bytes that start earlier in the corpus."""
    return remove_repeats(load(spark, folder, "documents"), length=100).drop("kept_text")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its fingerprint and the smallest id among its near duplicates."""
    found = near_duplicates(load(spark, folder, "documents"), words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, packed into sequences of 2048 tokens."""
    return pack_documents(load(spark, folder, "documents"), vocabulary_path("word_bpe_49k.json"), size=2048, end_id=1)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    counts = count_tokens(load(spark, folder, "documents"), vocabulary_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labels of four fifths of them."""
    docs = load(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs.where(~held_out))
    row = F.struct("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out")).alias("row")
    return identify(docs.select(row, "text"), model, "row").select("row.*", "lang_pred", "score", "languages")


def fertility_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts of every document and whether it reads like ordinary text."""
    return judge(load(spark, folder, "documents"), vocabulary_path("piece_bpe_32k.model"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The ids of every document in a SentencePiece vocabulary, decoded again to prove them."""
    return round_trip(load(spark, folder, "documents"), vocabulary_path("piece_bpe_32k.model"))


def pseudonym_key(spark: SparkSession) -> str:
    """The session's own key, ``spark.fleetlake.pseudonymKey``. Set it: the default is public."""
    return spark.conf.get("spark.fleetlake.pseudonymKey", "public default")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return pseudonymise(load(spark, folder, "documents"), pseudonym_key(spark))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = load(spark, folder, "pages")
    found = extract_main_text(pages.select(F.struct("page_id", "url").alias("row"), "html"), "row", "html")
    return found.select("row.*", "text", "n_chars")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document, sources weighing 5, 2 and 1 in turn."""
    return mix(load(spark, folder, "documents"), weights=(5, 2, 1), most_repeats=3)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four directions in which the distinct ones vary most, each at unit variance."""
    vectors = load(spark, folder, "embeddings")
    return whiten(vectors, fit_whitening(vectors, components=4))
