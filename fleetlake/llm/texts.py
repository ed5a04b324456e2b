"""Helpers shared by the text operators: mapping texts to columns, written tables, vocabularies."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import islice

import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from ..session import new_run_dir

#: Rows in one Arrow batch. Texts may be long, and a batch is held in memory whole.
BATCH_ROWS = 500

ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
}

#: Makes, once per task, the function that turns a batch of texts (UTF-8, or None) into columns.
TextFunction = Callable[[], Callable[[list], Sequence]]


def map_texts(docs: DataFrame, id_col: str, text_col: str, columns: dict[str, str], make: TextFunction) -> DataFrame:
    """``id_col`` and new columns computed from each whole text, in batches of rows.

    ``columns`` maps names to the types in ``ARROW_TYPES``. Other input columns are
    not read, so their names cannot clash.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    kinds = [ARROW_TYPES[t] for t in columns.values()]
    names = [id_col, *columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            found = compute(batch.column(1).to_pylist())
            made = [x if isinstance(x, pa.Array) else pa.array(x, k) for x, k in zip(found, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names)

    schema = StructType([docs.schema[id_col], *(StructField(c, _parse_datatype_string(t)) for c, t in columns.items())])
    return docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(run, schema)


@contextmanager
def arrow_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Batches of this many rows for jobs that run within; later ones have the session's setting again."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def forget_oldest(known: dict, most: int) -> None:
    """Drops the older half of a cache that holds more than ``most``; what is still in use comes back."""
    if len(known) > most:
        for key in list(islice(known, len(known) // 2)):
            del known[key]


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows, written once as Parquet in the shared folder and read back.

    Several later steps can then read them without computing them again, and a
    lost executor loses none of them.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_file(spark: SparkSession, path: str, most_mb: int = 64) -> Broadcast:
    """The bytes of a vocabulary file for every executor; files over ``most_mb`` are refused."""
    if os.path.getsize(path) > most_mb << 20:
        raise ValueError(f"{path} is larger than {most_mb} MB")
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())
