"""Stored hourly summaries of frequent items, rolled up to days and weeks.

An hour's summary holds its exact number of records and at most ``k`` items with
a lower bound of their counts. Summaries add up: the bounds of an item are summed
and the result is pruned to ``k`` items again. However often that is done, for a
period of ``n`` records every item above ``n/(k+1)`` is kept, and
``true - n/(k+1) <= lower_bound <= true``. So old records are never read again.

A summary is one row of at most ``k`` items, and the table has one per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamstats.functions.time import utc_hour
from streamstats.operators.frequent import count_items, prune_counts
from streamstats.streaming.tables import BatchTable, newest

HOURS = "start timestamp, n_records bigint, items array<struct<item:string,lower_bound:bigint>>, batch bigint"


def _pruned(counts: DataFrame, totals: DataFrame, k: int) -> DataFrame:
    """Summaries (start, n_records, items) from counts ``n`` per (start, item)."""
    items = prune_counts(counts, ["start"], "item", "n", k)
    lists = items.groupBy("start").agg(F.collect_list(F.struct("item", "lower_bound")).alias("items"))
    return totals.join(lists, "start", "left")


def _hours(spark: SparkSession, table_dir: str) -> BatchTable:
    return BatchTable(spark, table_dir, HOURS, newest("start"))


def store_hours(rows: DataFrame, table_dir: str, ts: str, item: str, k: int) -> None:
    """Store a summary for every hour of ``rows``, in place of an earlier one of that hour."""
    table = _hours(rows.sparkSession, table_dir)
    hour = utc_hour(ts).alias("start")
    counts = count_items(rows.where(F.col(ts).isNotNull()).select(hour, F.col(item).alias("item")), ["start"], "item")
    totals = counts.groupBy("start").agg(F.sum("n").alias("n_records"))
    batch = table.next_batch()
    table.add(batch, _pruned(counts, totals, k).withColumn("batch", F.lit(batch).cast("bigint")))


def read_hours(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current summary of every stored hour: start, n_records, items."""
    return _hours(spark, table_dir).read().drop("batch")


def roll_up(summaries: DataFrame, period: Column, k: int) -> DataFrame:
    """Summaries of longer periods; ``period`` is the start of the one that holds ``start``."""
    moved = summaries.withColumn("start", period)
    totals = moved.groupBy("start").agg(F.sum("n_records").alias("n_records"))
    counts = moved.select("start", F.inline("items")).groupBy("start", "item").agg(F.sum("lower_bound").alias("n"))
    return _pruned(counts, totals, k)
