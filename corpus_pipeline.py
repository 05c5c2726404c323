"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and works on what the stages before
it kept. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamstats.llm import exact_dedup, packing, quality, repeats, simhash
from streamstats.llm.jobs import new_digest_index, usable_labels
from streamstats.llm.staging import free_name, staged
from streamstats.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of low quality and toxic ones."""
    return quality.good_documents(docs, usable_labels(spark, folder), F.col("source"), F.col("lang"))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of texts that are equal but for white space, keep the longest."""
    return exact_dedup.kept_documents(docs, new_digest_index(spark))


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each component of near-duplicates, keep the document with the smallest id."""
    return simhash.one_per_component(docs, width=3, max_bits=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut 100-byte strings that occur earlier; documents with nothing left are dropped."""
    spans = free_name(docs, "_spans")
    is_whole = F.col(spans).isNull()
    cut = repeats.with_spans(docs, width=100, spans_col=spans).withColumn(
        "text", F.when(is_whole, F.col("text")).otherwise(repeats.kept_text(F.col("text"), F.col(spans)))
    )
    changed = {"n_chars": F.when(is_whole, F.col("n_chars")).otherwise(F.length("text"))}
    cut = cut.withColumns({k: v.cast(docs.schema[k].dataType) for k, v in changed.items() if k in docs.columns})
    return cut.filter(is_whole | (F.col("text") != "")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining texts into sequences of 2,048 tokens."""
    return packing.pack(docs, capacity=2048)


STAGES = [
    ("quality", keep_good_documents),
    ("exact duplicates", keep_one_of_equal_texts),
    ("near duplicates", keep_one_of_similar_texts),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), "stage-" + name.replace(" ", "-"))
    return docs
