"""Intermediate tables of multi-step operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamstats.sources.workspace import run_folder

ROW_BITS = 40  # of a row key, for the place in its file; the rest is the file's number


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared run folder and return a read of it.

    Cuts lineage for steps that read their input several times, and survives
    lost executors because every executor can reach the files.
    """
    spark = df.sparkSession
    folder = run_folder(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def _is_plain_read(df: DataFrame) -> bool:
    """Whether ``df`` is a table of Parquet files just as they are."""
    plan = df._jdf.queryExecution().analyzed()
    return plan.nodeName() == "LogicalRelation" and plan.toString().rstrip().endswith(" parquet") and "_metadata" not in df.columns


def with_row_keys(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` with a key of its own for every row, also where ids repeat or are null; and the key's column.

    Every later read and retry sees the same keys. Rows of Parquet files are known by
    their file and their place in it; anything else is written once with its keys.
    """
    key = free_name(df, "_row")
    if not _is_plain_read(df):
        return staged(df.withColumn(key, F.monotonically_increasing_id()), "row-keys"), key
    paths = sorted(row[0] for row in df.select("_metadata.file_path").distinct().collect())
    path, number = free_name(df, "_path"), free_name(df, "_number")
    # One row per file, which this process has listed anyway, so Spark can send it to every task.
    files = df.sparkSession.range(1).select(F.posexplode(F.lit(paths).cast("array<string>")).alias(number, path))
    placed = df.select("*", F.col("_metadata.file_path").alias(path), F.col("_metadata.row_index").alias(key))
    placed = placed.join(files, path).withColumn(key, F.shiftleft(F.col(number).cast("bigint"), ROW_BITS).bitwiseOR(F.col(key)))
    return placed.select(*df.columns, key), key
