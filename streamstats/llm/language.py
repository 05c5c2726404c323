"""Language identification with a blended-spectrum string kernel.

Two texts are as similar as the character n-grams (n = 1 to 3) that both hold:
``k(x, z) = |grams(x) & grams(z)| / sqrt(|grams(x)| |grams(z)|)``, on presence,
not counts. Landmark texts of every language give a Nystroem feature map, and a ridge regression
per language (one against the rest) is fitted on it. Scoring is linear in the
presence vector, so the landmark and weight matrices are multiplied once and a
batch of texts is scored by one matrix product.

The model is fitted on at most ``per_language`` labelled texts of each language;
everything else reads whole texts of all rows.

Defined results: null texts and texts without a letter are ``und`` with score
zero; rows without a label or an id teach nothing; with no labelled text at all
every row is ``und``. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM_SIZES = (1, 2, 3)
GRAM_BITS = 17
UNKNOWN = "und"
ROWS_PER_PRODUCT = 64
TASK_GROUPS = 64
LEAST_LANDMARKS = 5  # of each language, or all its texts if it has fewer


def gram_presence(texts: list[str]) -> np.ndarray:
    """(len(texts), 2**GRAM_BITS) presence of hashed lower-case character n-grams."""
    seen = np.zeros((len(texts), 1 << GRAM_BITS), np.uint8)
    for row, text in enumerate(texts):
        codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        gram = np.zeros(len(codes), np.uint64)
        for size in GRAM_SIZES:
            if len(codes) < size:
                break
            gram = gram[: len(codes) - size + 1] * np.uint64(0x110000) + codes[size - 1 :] + np.uint64(1)
            seen[row, (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - GRAM_BITS)] = 1
    return seen


@dataclass(frozen=True)
class LanguageModel:
    """Languages and the weight of every n-gram bucket seen in a landmark."""

    languages: list[str]
    buckets: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if self.languages and t and any(map(str.isalpha, t))]
        for at in range(0, len(known), ROWS_PER_PRODUCT):
            rows = known[at : at + ROWS_PER_PRODUCT]
            seen = gram_presence([texts[i] for i in rows])
            size = np.sqrt(seen.sum(1, dtype=np.int64))
            margins = seen[:, self.buckets].astype(np.float32) @ self.weights / size[:, None]
            best = margins.argmax(1)
            for i, k in zip(rows, best):
                names[i] = self.languages[k]
            scores[rows] = np.clip(margins[np.arange(len(rows)), best], 0, 1)
        return names, scores


def landmark_rows(labels: list[str], landmarks: int) -> np.ndarray:
    """Rows spread evenly over each language's texts; every language has its share of ``landmarks``, or a least number."""
    names, language = np.unique(np.array(labels, object), return_inverse=True)
    share = max(LEAST_LANDMARKS, -(-landmarks // len(names)))
    of_each = (np.flatnonzero(language == i) for i in range(len(names)))
    return np.sort(np.concatenate([rows[np.linspace(0, len(rows) - 1, min(share, len(rows))).astype(int)] for rows in of_each]))


def fit(texts: list[str], labels: list[str], landmarks: int = 200, penalty: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression on Nystroem features, one language against the rest."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.empty(0, np.int64), np.empty((0, 0), np.float32))
    marks = gram_presence([texts[i] for i in landmark_rows(labels, landmarks)])
    buckets = np.flatnonzero(marks.any(0))
    marks = marks[:, buckets].astype(np.float64)
    marks /= np.sqrt(marks.sum(1, keepdims=True)).clip(1)
    values, vectors = np.linalg.eigh(marks @ marks.T)
    use = values > 1e-9 * values.max()
    to_features = vectors[:, use] / np.sqrt(values[use])
    gram = np.zeros((use.sum(), use.sum()))
    moment = np.zeros((use.sum(), len(languages)))
    for at in range(0, len(texts), ROWS_PER_PRODUCT):
        seen = gram_presence(texts[at : at + ROWS_PER_PRODUCT])
        kernel = seen[:, buckets] @ marks.T / np.sqrt(seen.sum(1, dtype=np.int64))[:, None].clip(1)
        features = kernel @ to_features
        gram += features.T @ features
        moment += features.T @ np.array([[t == x for x in languages] for t in labels[at : at + ROWS_PER_PRODUCT]], float)
    solved = np.linalg.solve(gram + penalty * len(texts) * np.eye(len(gram)), moment)
    return LanguageModel(languages, buckets, (marks.T @ to_features @ solved).astype(np.float32))


def training_texts(
    docs: DataFrame, usable: Column, per_language: int, id_col: str, text_col: str, label_col: str
) -> tuple[list[str], list[str]]:
    """At most ``per_language`` usable labelled texts of each language, picked by a hash of the id."""
    rows = docs.filter(usable & F.col(label_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    # Ids are ranked without their texts, first within groups of scan tasks, so
    # the last ranking reads a bounded number of rows of a language.
    ids = rows.select(id_col, label_col, (F.spark_partition_id() % TASK_GROUPS).alias("_tasks"))
    for keys in ([label_col, "_tasks"], [label_col]):
        order = Window.partitionBy(*keys).orderBy(F.xxhash64(id_col), id_col)
        ids = ids.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= per_language)
    picked = rows.join(F.broadcast(ids.select(id_col).distinct()), id_col, "left_semi")
    found = picked.select(id_col, label_col, text_col).orderBy(F.xxhash64(id_col), id_col).toPandas()
    return found[text_col].tolist(), found[label_col].tolist()


def identify_languages(
    docs: DataFrame,
    per_language: int = 300,
    landmarks: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> DataFrame:
    """Return doc_id, held_out, lang_pred and score (0 to 1) for every document.

    A fifth of the documents, by a checksum of their id, is held out of the fit,
    so its labels measure the accuracy.
    """
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(True))
    texts, labels = training_texts(docs, ~held_out, per_language, id_col, text_col, label_col)
    model = fit(texts, labels, landmarks)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = model.predict(batch.pop("text").tolist())
            yield batch.assign(lang_pred=names, score=scores)

    rows = docs.select(F.col(id_col).alias("doc_id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInPandas(scored, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
