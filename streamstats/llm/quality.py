"""Quality classification with site-level empirical Bayes.

A logistic regression over words and surface measures turns each text into
log-odds evidence. Evidence alone is weak for short texts, so it is combined
with what the rest of the site looks like: mean quality per host is shrunk
towards the corpus mean, mean quality per section of a host towards its host,
each by a strength estimated from how much the groups really differ. Sparse
hosts and sections therefore fall back on the level above. A document's own
evidence is left out of its section's and host's means.

The regression is fitted on at most ``max_fit_rows`` labelled documents; site
statistics cover every document.

Defined results: a null or empty text has no evidence and gets its site's
quality; null hosts and sections form one group each; without labels of both
kinds every document is kept with quality one. Extra columns pass through.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamstats.llm.staging import staged, with_row_keys

WORDS = re.compile(r"[^\W\d_]+")
MAX_WORDS = 400  # words the classifier weighs
LEAST_SURPRISE = 3.5  # standard deviations between a word's documents and chance
SURFACE_MEASURES = 7
EVIDENCE_LIMIT = 30.0  # keeps exp() finite
MAX_STRENGTH = 1e6  # groups that do not differ at all


def surface(text: str, words: list[str], different: int) -> list[float]:
    """Shares of capitals, marks and different words, lengths, and a constant."""
    n = max(len(words), 1)
    letters = sum(map(len, words))
    marks = (sum(map(len, text.split())) - letters) / max(len(text), 1)
    return [1.0, sum(map(str.isupper, words)) / n, marks, different / n, log(n), different / n * log(n), letters / n / 10]


@dataclass(frozen=True)
class TextEvidence:
    """Weights of words and surface measures, and the log-odds of the training labels."""

    words: dict[str, int]
    weights: np.ndarray
    prior_odds: float

    def measures(self, text: str) -> np.ndarray:
        found = WORDS.findall(text)
        different = set(map(str.lower, found))
        row = np.zeros(SURFACE_MEASURES + len(self.words))
        row[:SURFACE_MEASURES] = surface(text, found, len(different))
        row[[self.words[word] for word in different & self.words.keys()]] = 1
        return row

    def log_odds(self, text: str) -> float:
        """Log-odds that the text itself adds to the prior; none without text."""
        odds = float(self.measures(text) @ self.weights) - self.prior_odds if text.strip() else 0.0
        return min(EVIDENCE_LIMIT, max(-EVIDENCE_LIMIT, odds))


def telling_words(rows: DataFrame, n: int, good: int) -> list[str]:
    """Words whose documents are good or bad far more often than chance."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            documents, of_good = Counter(), Counter()
            for text, is_good in zip(batch["text"], batch["good"]):
                words = set(WORDS.findall(text.lower()))
                documents.update(words)
                if is_good:
                    of_good.update(words)
            yield pd.DataFrame([(w, k, of_good[w]) for w, k in documents.items()], columns=["word", "n", "good"])

    share = good / n
    counts = rows.mapInPandas(counted, "word string, n bigint, good bigint").groupBy("word").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    surprise = F.abs(F.col("good") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    found = counts.filter("n >= 4").withColumn("surprise", surprise).filter(F.col("surprise") >= LEAST_SURPRISE)
    return [row["word"] for row in found.orderBy(F.desc("surprise"), "word").limit(MAX_WORDS).collect()]


def logistic_weights(x: np.ndarray, y: np.ndarray, penalty: float = 0.5) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps."""
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -EVIDENCE_LIMIT, EVIDENCE_LIMIT)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, x.T @ (y - p) - penalty * weights)
        weights += step / max(1.0, np.abs(step).max() / 4)
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit_evidence(
    docs: DataFrame, labels: DataFrame, max_fit_rows: int = 10_000, id_col: str = "doc_id", text_col: str = "text"
) -> TextEvidence | None:
    """Fit the text classifier; ``labels`` has the id and a boolean ``good``.

    At most ``max_fit_rows`` labelled documents are used, picked by a hash of
    the id. None if they are not of both kinds.
    """
    picked = labels.filter("good is not null").dropDuplicates([id_col]).orderBy(F.xxhash64(id_col), id_col).limit(max_fit_rows)
    rows = docs.select(id_col, F.col(text_col).alias("text")).filter("text is not null").join(F.broadcast(picked), id_col)
    rows = staged(rows.select("text", "good"), "quality-fit")
    n, good = rows.agg(F.count("*"), F.count_if("good")).first()
    if not 0 < good < n:
        return None
    words = {word: SURFACE_MEASURES + i for i, word in enumerate(telling_words(rows, n, good))}
    unfitted = TextEvidence(words, np.empty(0), log(good / (n - good)))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [unfitted.measures(t).astype(np.float32) for t in batch["text"]], "good": batch["good"]})

    table = rows.mapInPandas(measured, "x array<float>, good boolean").toPandas()
    weights = logistic_weights(np.stack(table["x"]).astype(float), table["good"].to_numpy(float))
    return TextEvidence(words, weights, unfitted.prior_odds)


def _shrunk(total: Column, n: Column, prior: Column, strength: float) -> Column:
    """Posterior mean of a group's quality under a beta prior worth ``strength`` documents."""
    return (total + prior * strength) / (n + strength)


def _strength(groups: DataFrame) -> float:
    """Prior strength by moments: small if the groups (n, total, prior) differ more than chance."""
    mean = F.col("total") / F.col("n")
    chance = F.col("prior") * (1 - F.col("prior")) / F.col("n")
    spread, noise, inner = groups.filter("n > 1").agg(
        F.sum(F.col("n") * (mean - F.col("prior")) ** 2) / F.sum("n"),
        F.sum(F.col("n") * chance) / F.sum("n"),
        F.sum(F.col("n") * F.col("prior") * (1 - F.col("prior"))) / F.sum("n"),
    ).first()
    if spread is None or spread <= noise:
        return MAX_STRENGTH
    return min(MAX_STRENGTH, max(1.0, inner / (spread - noise) - 1))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    section: Column,
    max_fit_rows: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    key_col: str | None = None,
) -> DataFrame:
    """Return doc_id, evidence (log-odds), site_quality, quality (0 to 1) and kept.

    ``labels`` has the id and a boolean ``good``; ``host`` and ``section`` are
    columns of ``docs`` that name a document's site and the part of the site.
    With ``key_col``, doc_id holds that column instead of the id.
    """
    fitted = fit_evidence(docs, labels, max_fit_rows, id_col, text_col)
    rows = docs.select(
        F.col(key_col or id_col).alias("doc_id"), host.alias("host"), section.alias("section"), F.coalesce(text_col, F.lit("")).alias("_text")
    )
    if fitted is None:
        sure = F.lit(1.0)
        return rows.select("doc_id", F.lit(0.0).alias("evidence"), sure.alias("site_quality"), sure.alias("quality"), F.lit(True).alias("kept"))

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(evidence=[fitted.log_odds(t) for t in batch.pop("_text")])

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes if name != "_text")
    scored = staged(
        rows.mapInPandas(weighed, f"{kinds}, evidence double").withColumn("p", 1 / (1 + F.exp(-F.col("evidence") - fitted.prior_odds))),
        "quality-evidence",
    )
    sections = staged(scored.groupBy("host", "section").agg(F.count("*").alias("n"), F.sum("p").alias("total")), "quality-sections")
    hosts = sections.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    n, total = hosts.agg(F.sum("n"), F.sum("total")).first()
    if not n:
        return scored.select("doc_id", "evidence", F.col("p").alias("site_quality"), F.col("p").alias("quality"), F.lit(True).alias("kept"))
    corpus = F.lit(min(max(total / n, 1e-6), 1 - 1e-6))
    host_strength = _strength(hosts.withColumn("prior", corpus))
    host_means = hosts.select(F.col("host").alias("_host"), F.col("n").alias("host_n"), F.col("total").alias("host_total"))
    sites = sections.join(host_means, F.col("host").eqNullSafe(F.col("_host"))).drop("_host")
    sites = staged(sites, "quality-sites")
    host_mean = _shrunk(F.col("host_total"), F.col("host_n"), corpus, host_strength)
    section_strength = _strength(sites.withColumn("prior", host_mean))
    sites = sites.select(F.col("host").alias("_host"), F.col("section").alias("_section"), "n", "total", "host_n", "host_total")

    # Both sides are shuffled on the site unless the site table is small, so Spark splits a large site.
    own = scored.join(sites, F.col("host").eqNullSafe(F.col("_host")) & F.col("section").eqNullSafe(F.col("_section")))
    others_of_host = _shrunk(F.col("host_total") - F.col("p"), F.col("host_n") - 1, corpus, host_strength)
    site = _shrunk(F.col("total") - F.col("p"), F.col("n") - 1, others_of_host, section_strength)
    site = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), site))
    quality = 1 / (1 + F.exp(-F.col("evidence") - F.log(F.col("site_quality") / (1 - F.col("site_quality")))))
    return (
        own.select("doc_id", "evidence", site.alias("site_quality"))
        .withColumn("quality", quality)
        .withColumn("kept", F.col("quality") >= 0.5)
    )


def good_documents(docs: DataFrame, labels: DataFrame, host: Column, section: Column, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that are kept, with all their columns."""
    keyed, key = with_row_keys(docs)
    stay = score_quality(keyed, labels, host, section, id_col=id_col, key_col=key, **options).filter("kept")
    return keyed.join(stay.select(F.col("doc_id").alias(key)), key, "left_semi").drop(key)
