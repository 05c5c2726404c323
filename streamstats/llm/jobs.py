"""The corpus operators applied to a folder of tables.

Every job takes ``(spark, folder)`` and returns its full result over the whole
table; settings are the ones used in production.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamstats.llm import alignment, bpe, exact_dedup, html_text, language, notices, packing, quality, repeats, simhash, token_counts, topk
from streamstats.sources.tables import read_table
from streamstats.sources.workspace import run_folder


def new_digest_index(spark: SparkSession) -> exact_dedup.DigestIndex:
    """An empty digest index in a run folder of its own."""
    return exact_dedup.DigestIndex(spark, f"digests_{uuid.uuid4().hex}", run_folder(spark, "digest-index"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and the row each keeps."""
    return exact_dedup.deduplicate(read_table(spark, folder, "documents"), new_digest_index(spark))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose 3-word-shingle fingerprints differ in at most three bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), width=3, max_bits=3)


def usable_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled documents; the good ones are of high quality and not toxic."""
    labels = read_table(spark, folder, "labels")
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return labels.filter("doc_id is not null").select("doc_id", good.alias("good"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text, its source and the source's language edition."""
    docs = read_table(spark, folder, "documents")
    return quality.score_quality(docs, usable_labels(spark, folder), F.col("source"), F.col("lang"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return language.identify_languages(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches, among all vectors, of every vector whose id is divisible by 100."""
    return topk.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2,048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), capacity=2048)


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return token_counts.section_tokens(read_table(spark, folder, "documents"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what is left without the 100-byte strings that occur earlier."""
    docs = repeats.with_spans(read_table(spark, folder, "documents"), width=100)
    removed = F.aggregate("_spans", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.coalesce(removed, F.lit(0)).cast("bigint").alias("n_removed"),
        F.coalesce(F.array_size("_spans"), F.lit(0)).cast("bigint").alias("n_spans"),
        F.sha2(repeats.kept_bytes(F.col("text"), F.col("_spans")), 256).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document, also slightly misspelt ones."""
    return notices.notice_report(read_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of the byte-level and the piece vocabulary align in every document."""
    return alignment.align_tokens(read_table(spark, folder, "documents"))
