"""Small made-up documents with odd rows: nulls, empty and long texts, repeats, unusual characters."""

from __future__ import annotations

TEXTS = [
    "The cat sat on the mat. It's 42 degrees, isn't it?",
    "The  cat sat\ton the mat.\r\nIt's 42 degrees, isn't it?",
    None,
    "",
    " \n\t ",
    "The cat sat on the mat. It's 42 degrees, isn't it? Yes",
    "Über straße ÉCOLE naïve café   two spaces\x1cand\x85more  \n\n end ",
    "日本語のテキスト 漢字 😀😀 ​ zero",
    "a b<|endoftext|>c <|startoftext|> d",
    "x" * 5000,
    "word " * 6000,
    "one two three",
    "one two three",
]

#: The last row repeats an id with another text; one id is null.
IDS = [5, 3, 8, 9, 10, 11, 12, 13, 14, 15, 16, 2, None]


def documents(spark, more=()):
    """``doc_id, text`` and extra columns whose names clash with what operators add."""
    rows = [*zip(IDS, TEXTS), (2, "one two three"), (2, "again"), *more]
    data = [(i, t, "x", float(n)) for n, (i, t) in enumerate(rows)]
    return spark.createDataFrame(data, "doc_id long, text string, kept string, length double").repartition(3)


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, kept string, length double")
