"""Running totals per key, to which each day's counts are merged once.

A merge takes all days at once that were not merged before, and writes what they
add up to; what is there already is not rewritten but for the occasional
compaction of ``BatchTable``. The days of a merge are written first. If it fails
between the two steps, the next one finishes it with the same days, so a retried
or repeated job neither counts a day twice nor leaves one out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamstats.streaming.tables import BatchTable

TOTALS = "key string, n_total bigint, first_day date, last_day date"


def _added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key").agg(
        F.sum("n_total").alias("n_total"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    )


def _totals(spark: SparkSession, table_dir: str) -> BatchTable:
    return BatchTable(spark, os.path.join(table_dir, "totals"), TOTALS, _added_up)


def _days(spark: SparkSession, table_dir: str) -> BatchTable:
    return BatchTable(spark, os.path.join(table_dir, "days"), "day date")


def merged_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """Days whose counts are in the totals, or will be by the next merge."""
    return _days(spark, table_dir).read()


def read_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The totals: (key, n_total, first_day, last_day)."""
    return _totals(spark, table_dir).read()


def merge_days(spark: SparkSession, table_dir: str, counts: DataFrame, key: str = "key", count: str = "n") -> None:
    """Merge (day, key, count) rows of all days that were not merged before."""
    totals, days = _totals(spark, table_dir), _days(spark, table_dir)
    while True:
        number = totals.next_batch()
        if not days.has(number):
            new = counts.select("day").distinct().join(days.read(), "day", "left_anti")
            if new.isEmpty():
                return
            days.add(number, new)
        rows = counts.join(days.of_batch(number), "day")
        day = F.col("day")
        totals.add(number, rows.select(F.col(key).alias("key"), F.col(count).alias("n_total"), day.alias("first_day"), day.alias("last_day")))
