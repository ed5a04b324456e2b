"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all that the stage before
it kept. ``run`` writes each stage's rows as Parquet in the shared folder and
reads them back for the next. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.llm.exact_dedup import drop_copies
from fleetlake.llm.language import keep_identified, train
from fleetlake.llm.packing import pack_documents
from fleetlake.llm.pseudonyms import pseudonymise
from fleetlake.llm.queries import pseudonym_key
from fleetlake.llm.simhash import drop_near_duplicates
from fleetlake.llm.texts import vocabulary_path, written
from fleetlake.sources.tables import load


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents go that have no letter or no main language among those of the labelled documents."""
    return keep_identified(docs, train(docs))


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text stays."""
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return drop_near_duplicates(docs, words=4, max_bits=4)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data in the texts becomes pseudonyms."""
    return pseudonymise(docs, pseudonym_key(spark))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The places of all documents' tokens in sequences of 2048."""
    return pack_documents(docs, vocabulary_path("word_bpe_49k.json"), size=2048, end_id=1)


STAGES = [
    ("language", language),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
