"""Language identification of whole documents as a mixture of languages.

Texts are bags of byte trigrams, hashed to a fixed number of features. Training
counts them for each label in one aggregation; what reaches the driver is one
row of counts for each language. A document is then explained as a mixture:
expectation-maximisation finds the languages' proportions that make its trigrams
most likely, and a language is only added to the mixture if the likelihood
gained exceeds a penalty that grows with the document's length, as in the
Bayesian information criterion. The language with the largest share is the
prediction, its share the score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import BATCH_ROWS, map_texts

FEATURE_BITS = 15
FEATURES = 1 << FEATURE_BITS
UNKNOWN = "und"
#: Steps of expectation-maximisation, at most, and the change of a share that ends them.
STEPS, SETTLED = 30, 1e-3
#: Times the usual penalty of a further language: trigrams overlap, so they count as fewer observations.
PENALTY = 3.0
#: Different labels that a model may have.
MOST_LANGUAGES = 500
#: Bytes looked at together, so that a very long text needs no more memory.
BYTES_AT_ONCE = 1 << 22

#: Lower-cases A-Z and turns ASCII other than letters into spaces; bytes of other characters stay.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def features(text: bytes) -> np.ndarray:
    """How often each feature occurs in a UTF-8 text."""
    clean = b" " + b" ".join(text.translate(LETTERS).split()) + b" "
    counts = np.zeros(FEATURES, np.int64)
    for at in range(0, len(clean), BYTES_AT_ONCE):
        b = np.frombuffer(clean[at : at + BYTES_AT_ONCE + 2], np.uint8).astype(np.uint32)
        code = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
        code *= np.uint32(2654435761)  # Knuth's multiplicative hash
        counts += np.bincount(code >> np.uint32(32 - FEATURE_BITS), minlength=FEATURES)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """``likelihood[f, l]``: the probability of feature f in language l."""

    languages: tuple[str, ...]
    likelihood: np.ndarray

    def mixture(self, text: bytes) -> dict[str, float]:
        """The chosen languages of a text and their shares, which sum to 1."""
        return self.explain(text)[0]

    def explain(self, text: bytes) -> tuple[dict[str, float], float]:
        """The mixture of a text, and how much likelier it makes a trigram, on average, than chance
        does: the logarithm of their ratio."""
        counts = features(text)
        seen = np.flatnonzero(counts)
        n, like = counts[seen].astype(float), self.likelihood[seen]
        total = n.sum()
        if not len(self.languages) or not total:
            return {}, 0.0
        alone = n @ np.log(like)
        chosen = [int(alone.argmax())]
        shares, fit = np.ones(1), alone[chosen[0]]
        cost = PENALTY * 0.5 * np.log(total)
        while len(chosen) < len(self.languages):
            # The language that explains most of what the present mixture explains badly.
            now = like[:, chosen] @ shares
            gain = n @ np.maximum(like / now[:, None] - 1, 0)
            gain[chosen] = -1
            wider = [*chosen, int(gain.argmax())]
            wider_shares, wider_fit = self._shares(n, like[:, wider])
            if wider_fit - fit <= cost:
                break
            chosen, shares, fit = wider, wider_shares, wider_fit
        return {self.languages[i]: float(s) for i, s in zip(chosen, shares)}, float(fit / total + np.log(FEATURES))

    @staticmethod
    def _shares(n: np.ndarray, like: np.ndarray) -> tuple[np.ndarray, float]:
        shares = np.full(like.shape[1], 1 / like.shape[1])
        for _ in range(STEPS):
            before = shares
            shares = shares * ((n / (like @ shares)) @ like) / n.sum()
            if np.abs(shares - before).max() < SETTLED:
                break
        return shares, float(n @ np.log(like @ shares))


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learns from every labelled text. Rows without a label or text are passed over."""
    spark = labelled.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                if lang in counts:
                    counts[lang] += features(text)
                elif len(counts) <= MOST_LANGUAGES:
                    counts[lang] = features(text)
        for lang, n in counts.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(n[at])], ["lang", "feature", "n"])

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    found = rows.select(lang_col, F.col(text_col).cast("binary")).mapInArrow(count, "lang string, feature long, n long")
    table = (
        found.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
        .groupBy("lang").agg(F.collect_list("feature").alias("feature"), F.collect_list("n").alias("n"))
        .orderBy("lang").limit(MOST_LANGUAGES + 1).collect()
    )
    if len(table) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} different labels")
    counts = np.full((FEATURES, len(table)), 0.5)
    for i, row in enumerate(table):
        counts[row.feature, i] += row.n
    return LanguageModel(tuple(r.lang for r in table), counts / counts.sum(axis=0))


def has_letter(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).rlike(r"\p{L}")


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score, languages, fit``: one row per input row, from the whole text alone.

    ``languages`` are the mixture's languages, the largest share first, and ``fit`` says how well
    they explain the text together: 0 is no better than chance. A text
    that is null or has no letter is ``und`` with score and fit 0, and so is every text
    if nothing was learnt.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make() -> Callable:
        def predict(texts: list) -> list:
            found = []
            for text in texts:
                shares, fit = shared.value.explain(text) if text is not None else ({}, 0.0)
                ranked = sorted(shares.items(), key=lambda x: (-x[1], x[0])) or [(UNKNOWN, 0.0)]
                found.append((ranked[0][0], min(1.0, ranked[0][1]), " ".join(lang for lang, _ in ranked), fit))
            return list(zip(*found)) or [[], [], [], []]

        return predict

    lettered = F.when(has_letter(F.col(text_col)), F.col(text_col))
    found = docs.select(id_col, lettered.alias("_text"))
    return map_texts(found, id_col, "_text", {"lang_pred": "string", "score": "double", "languages": "string", "fit": "double"}, make)


def keep_identified(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", least_fit: float = 0.0
) -> DataFrame:
    """The rows, whole, whose text the learnt languages explain better than chance, however many they are.

    Each row is judged on its own, by its whole mixture, so a text in several languages stays.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row")
    found = identify(docs.select(row, F.col(text_col).alias("_text")), model, "_row", "_text")
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("fit") > least_fit)).select("_row.*")
