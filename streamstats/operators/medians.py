"""Exact medians of groups of any size.

The counts per narrow range of values tell which ranges hold a group's middle
ranks. Only the values of these are brought together and put in order, so no task
holds the values of a whole group, and few rows move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamstats.sources.workspace import checkpoint_root

RANGES = 256  # per factor of e; ranges are narrower than half a percent

FEW = 200_000  # middle ranges that every task can hold


def medians(
    rows: DataFrame, group: list[str], value: str, median: str = "median", total: str = "n", weight: Column | None = None
) -> DataFrame:
    """(group..., total, median): the middle value, or the mean of the middle two.

    ``weight`` says how often a row counts. Values must be finite, and groups not
    null. ``rows`` is read twice, the first time at once.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.select(*group, value, (F.lit(1) if weight is None else weight).alias("_n"))
    rows = rows.withColumn("_range", F.floor(F.signum(value) * F.log1p(F.abs(value)) * RANGES))
    sizes = rows.groupBy(*group, "_range").agg(F.sum("_n").alias("_size"))
    up_to = F.sum("_size").over(Window.partitionBy(*group).orderBy("_range"))
    sizes = sizes.withColumns({"_up_to": up_to, total: F.sum("_size").over(Window.partitionBy(*group))})
    low, high = F.ceil(F.col(total) / 2), F.floor(F.col(total) / 2) + 1  # the middle ranks
    before = F.col("_up_to") - F.col("_size")
    middle = sizes.where((F.col("_up_to") >= low) & (before < high)).select(*group, "_range", before.alias("_before"), total)
    middle = middle.checkpoint()
    near = rows.join(F.broadcast(middle) if middle.count() <= FEW else middle, [*group, "_range"])
    counts = near.groupBy(*group, "_range", "_before", total, value).agg(F.sum("_n").alias("_n"))
    last = F.col("_before") + F.sum("_n").over(Window.partitionBy(*group, "_range").orderBy(value))
    found = counts.withColumn("_last", last).where((F.col("_last") >= low) & (F.col("_last") - F.col("_n") < high))
    return found.groupBy(*group).agg(F.max(total).alias(total), ((F.min(value) + F.max(value)) / 2).alias(median))
