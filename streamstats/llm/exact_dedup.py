"""Exact de-duplication against a persistent digest index.

The index is a Parquet table bucketed and sorted by text digest. A new batch of
documents is reduced to one winner per digest, winners already in the index are
removed by a sort-merge anti-join (the index side is neither shuffled nor
sorted), and the rest is appended. Only digests, ids and lengths move; texts
never leave the scan.

Defined results for odd input: a null text counts as empty; documents that hold
only white space are equal to each other; of rows with the same id and text
one stays; an empty batch leaves the index as it is. Extra columns are
ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamstats.llm.staging import staged, with_row_keys

WHITE_SPACE = "\t\n\x0b\x0c\r "


@dataclass(frozen=True)
class DigestIndex:
    """A digest index kept in ``folder`` and registered as table ``name``."""

    spark: SparkSession
    name: str
    folder: str
    buckets: int = 64

    def ensure(self) -> None:
        """Register the index table, on existing files or as an empty table."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} "
            "(digest BINARY, keep_id BIGINT, n_chars INT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{self.folder}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, winners: DataFrame) -> None:
        """Append winners, one file per bucket and batch."""
        (
            winners.select("digest", "keep_id", "n_chars")
            .repartition(self.buckets, "digest")
            .write.insertInto(self.name)
        )
        self.spark.catalog.refreshTable(self.name)


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *more: Column) -> DataFrame:
    """(id, digest of the text without white space, code points of the text), and columns ``more``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.unhex(F.sha2(F.translate(text, WHITE_SPACE, ""), 256)).alias("digest"),
        F.length(text).alias("n_chars"),
        *more,
    )


def _keepers(digests: DataFrame, index: DigestIndex) -> tuple[DataFrame, DataFrame]:
    """Add digests to the index; (digest, group_size, keep_id) of each, and the ``_row`` of every row that stays."""
    index.ensure()
    rank = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    winners = staged(
        digests.groupBy("digest")
        .agg(F.min(rank).alias("best"), F.count("*").alias("group_size"))
        .select("digest", F.col("best.doc_id").alias("keep_id"), (-F.col("best.shorter")).alias("n_chars"), "group_size"),
        "digest-winners",
    )
    index.append(winners.hint("merge").join(index.read().select("digest"), "digest", "left_anti"))
    keepers = staged(
        winners.select("digest", "group_size").hint("merge").join(index.read().select("digest", "keep_id"), "digest"),
        "digest-keepers",
    )
    named = keepers.select(F.col("digest").alias("_digest"), "keep_id")
    copies = digests.join(named, (F.col("digest") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("keep_id")))
    first = F.min(F.struct((-F.col("n_chars")).alias("shorter"), "_row"))
    return keepers, copies.groupBy("digest").agg(first.alias("first")).select(F.col("first._row").alias("_stay"))


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``docs`` to the index; one row per document with the row that stays.

    Of equal texts in a batch the longest original stays, then the smallest id.
    A text already in the index keeps the document indexed first. Running a
    batch again gives the same answer and appends nothing.

    Returns doc_id, keep_id, group_size (rows of this batch with the text),
    kept, text_sha256.
    """
    digests, _ = with_row_keys(text_digests(docs, id_col, text_col))
    keepers, stay = _keepers(digests, index)
    # Both sides are shuffled here, so Spark splits a digest that holds many rows.
    rows = digests.join(keepers, "digest")
    return rows.join(stay, F.col("_row") == F.col("_stay"), "left").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("_stay").isNotNull().alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def kept_documents(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    keyed, key = with_row_keys(docs)
    _, stay = _keepers(text_digests(keyed, id_col, text_col, F.col(key).alias("_row")), index)
    return keyed.join(stay.withColumnRenamed("_stay", key), key, "left_semi").drop(key)
