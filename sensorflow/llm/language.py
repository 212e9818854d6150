"""Tell the language of texts by the short byte strings they share with known ones.

Two texts are as alike as the number of different strings of two to four bytes that occur in both,
divided by the geometric mean of what each has (a blended spectrum kernel on presence).  The kernel
is approximated through a set of landmark texts, and a ridge regression on it per language gives a
score near 1 for the language's own texts and near 0 for others.  All of it is linear in the
presence of strings, so landmarks and regression are multiplied once into a matrix of strings by
languages, and texts are scored in batches by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKET_BITS = 15
BATCH = 64
CHUNK_BYTES = 1 << 20
# Letters of ASCII become lower case, other ASCII characters a space; bytes of other characters stay.
_FOLD = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def presence(texts: list[str]) -> np.ndarray:
    """A row per text with 1 for each bucket of strings of two to four bytes that occur in it."""
    rows = np.zeros((len(texts), 1 << BUCKET_BITS), np.float32)
    for row, text in zip(rows, texts):
        raw = np.frombuffer(text.encode("utf-8", "replace").translate(_FOLD), np.uint8)
        for begin in range(0, len(raw), CHUNK_BYTES):  # bounds the memory for very long texts
            codes = raw[begin : begin + CHUNK_BYTES + 3].astype(np.uint32)
            grams = codes
            for n in (2, 3, 4):
                grams = grams[:-1] * np.uint32(257) + codes[n - 1 :]
                row[(grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)] = 1
    return rows


def _blocks(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for i in range(0, len(texts), BATCH):
        rows = presence(texts[i : i + BATCH])
        yield rows, np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: string buckets by languages."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        return np.concatenate([rows @ self.weights / norm for rows, norm in _blocks(texts)])


def fit(texts: list[str], languages: list[str], landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """One-versus-rest kernel ridge regression; landmarks are taken evenly from the texts."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32))
    marks = np.unique(np.linspace(0, len(texts) - 1, min(landmarks, len(texts))).astype(int))
    marked = np.concatenate([rows / norm for rows, norm in _blocks([texts[i] for i in marks])])
    kernel = np.concatenate([rows @ marked.T / norm for rows, norm in _blocks(texts)]).astype(np.float64)
    wanted = np.array([[name == own for name in names] for own in languages], np.float64)
    # Each language weighs the same, however many texts it has.
    weight = (1 / wanted.sum(axis=0))[wanted.argmax(axis=1)][:, None]
    gram = kernel.T @ (kernel * weight) + ridge * (kernel[marks] + 1e-6 * np.eye(len(marks)))
    solved = np.linalg.lstsq(gram, kernel.T @ (wanted * weight), rcond=None)[0]
    return LanguageModel(names, (marked.T @ solved).astype(np.float32))


def training_sample(labelled: DataFrame, per_language: int, max_chars: int) -> tuple[list[str], list[str]]:
    """At most ``per_language`` texts of each language of ``doc_id, text, lang``, chosen by a hash of the id."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    short = F.length("text").between(1, max_chars)
    chosen = (
        labelled.filter(F.col("lang").isNotNull() & short).select("doc_id", "lang")
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= per_language)
        .select("doc_id").distinct()
    )
    rows = labelled.join(F.broadcast(chosen), "doc_id")  # at most per_language ids of each language
    rows = rows.filter(F.col("lang").isNotNull() & short).select("lang", "doc_id", "text")
    rows = sorted(rows.collect(), key=lambda r: (r.lang, r.doc_id, r.text))
    return [r.text for r in rows], [r.lang for r in rows]


def predictor(model: LanguageModel) -> Column:
    """A column function from a text to ``lang_pred, score``."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            texts = texts.fillna("")
            if not model.languages or texts.empty:
                yield pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0})
                continue
            scores = model.scores(texts.tolist())
            best = scores.argmax(axis=1)
            letters = np.array([any(map(str.isalpha, t)) for t in texts])
            yield pd.DataFrame({
                "lang_pred": np.where(letters, np.array(model.languages, object)[best], UNDETERMINED),
                "score": np.where(letters, np.clip(scores.max(axis=1), 0, 1), 0).astype(float),
            })

    return predict.asNondeterministic()


def with_language(
    docs: DataFrame, labelled: DataFrame, per_language: int = 300, max_chars: int = 20_000, landmarks: int = 256
) -> DataFrame:
    """Add ``language`` (``lang_pred, score``) to ``docs``, learned from ``labelled`` (``doc_id, text, lang``).

    Learning takes at most ``per_language`` texts of each language, of up to ``max_chars`` characters, so
    its cost is the same for any table; every text is classified whole.  A text that is null or has no
    letter is ``und`` with score 0, as is every text when there is nothing to learn from.  A column called
    ``language`` is replaced.
    """
    model = fit(*training_sample(labelled, per_language, max_chars), landmarks=landmarks)
    return docs.withColumn("language", predictor(model)("text"))


def with_known_language(docs: DataFrame, min_score: float = 0.01, **settings) -> DataFrame:
    """The rows of ``docs`` written in a language that the labelled ones among them show.

    Texts without letters and texts like none of the languages go.
    """
    judged = with_language(docs.select("text", F.struct("*").alias("__row")), docs, **settings)
    kept = judged.filter((F.col("language.lang_pred") != UNDETERMINED) & (F.col("language.score") >= min_score))
    return kept.select(*[F.col("__row")[c].alias(c) for c in docs.columns])
