"""Frequent items per group with pruned (Misra–Gries) summaries.

A summary with ``k`` counters keeps, per group, the items whose count exceeds
the (k+1)-th largest count, each with ``count - cut`` as a guaranteed lower
bound. For a group of ``n`` records every item above ``n/(k+1)`` survives and
``true - n/(k+1) <= lower_bound <= true``. With ``k = 2`` this lists the
candidates for holding half of a window.

Two ways to build it:

- Exact counting, then one prune (``prune_counts``). Counting uses partial
  aggregation, so a hot key collapses map-side before the shuffle; the top-k
  filter is a ``row_number`` rank that Catalyst runs as a ``WindowGroupLimit``
  on both sides of the exchange, so no group is gathered whole.
- Bounded partial summaries per input partition, merged (``merge_summaries``):
  each task keeps at most ``k`` counters per group however many distinct items
  it sees, for streams with too many keys to count exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

Cols = Sequence[str]


def count_items(df: DataFrame, group: Cols, item: str, name: str = "n") -> DataFrame:
    """Exact count per (group, item)."""
    return df.groupBy(*group, item).agg(F.count(F.lit(1)).alias(name))


def merge_counts(left: DataFrame, right: DataFrame, key: Cols, count: str = "n") -> DataFrame:
    """Union two keyed count tables, adding the counts of shared keys."""
    return left.unionByName(right).groupBy(*key).agg(F.sum(count).alias(count))


def prune_counts(counts: DataFrame, group: Cols, item: str, count: str, k: int) -> DataFrame:
    """Keep items whose count exceeds the group's (k+1)-th largest count.

    Returns (group..., item, lower_bound) with lower_bound = count - cut, where
    cut is that (k+1)-th count, or 0 when the group has at most k items.
    """
    ranked = Window.partitionBy(*group).orderBy(F.col(count).desc(), F.col(item).asc())
    top = counts.withColumn("_rank", F.row_number().over(ranked)).where(F.col("_rank") <= k + 1)
    whole = Window.partitionBy(*group)
    cut = F.coalesce(F.max(F.when(F.col("_rank") == k + 1, F.col(count))).over(whole), F.lit(0))
    return (
        top.withColumn("_cut", cut)
        .where(F.col(count) > F.col("_cut"))
        .select(*group, item, (F.col(count) - F.col("_cut")).cast("long").alias("lower_bound"))
    )


def summary_items(pruned: DataFrame, group: Cols, item: str, name: str = "items") -> DataFrame:
    """A summary's items per group as an array in code-point order (at most k)."""
    return pruned.groupBy(*group).agg(F.array_sort(F.collect_list(item)).alias(name))


def frequent_items(df: DataFrame, group: Cols, item: str, k: int, total: str = "total") -> DataFrame:
    """Pruned summary rows: (group..., item, lower_bound, total) by exact counting."""
    counts = count_items(df, group, item)
    totals = counts.groupBy(*group).agg(F.sum("n").cast("long").alias(total))
    pruned = prune_counts(counts, group, item, "n", k)
    return pruned.join(totals, on=list(group), how="inner")


def frequent_item_lists(
    df: DataFrame, group: Cols, item: str, k: int, total: str = "n_records", items: str = "items"
) -> DataFrame:
    """One row per non-empty group: its record count and candidate list.

    A group whose counts all cancel keeps its row with an empty list.
    """
    return lists_of_counts(count_items(df, group, item), group, item, k, total, items)


def lists_of_counts(
    counts: DataFrame, group: Cols, item: str, k: int, total: str = "n_records", items: str = "items"
) -> DataFrame:
    """The same from counts ``n`` per (group, item)."""
    totals = counts.groupBy(*group).agg(F.sum("n").cast("long").alias(total))
    lists = summary_items(prune_counts(counts, group, item, "n", k), group, item, items)
    return totals.join(lists, on=list(group), how="left").select(
        *group, total, F.coalesce(F.col(items), F.array().cast("array<string>")).alias(items)
    )


def lists_of_dealt_counts(
    counts: DataFrame, group: str, item: str, k: int, total: str = "n_records", items: str = "items"
) -> DataFrame:
    """``lists_of_counts`` for small groups whose counts are dealt by ``group`` already: in one pass, moving nothing."""
    ranked = counts.withColumn("_rank", F.row_number().over(Window.partitionBy(group).orderBy(F.col("n").desc())))
    top = F.when(F.col("_rank") <= k, F.struct(F.col(item).alias("item"), "n"))
    found = ranked.groupBy(group).agg(
        F.sum("n").cast("long").alias(total),
        F.coalesce(F.max(F.when(F.col("_rank") == k + 1, F.col("n"))), F.lit(0)).alias("_cut"),
        F.array_sort(F.collect_list(top)).alias("_top"),
    )
    above = F.filter("_top", lambda entry: entry["n"] > F.col("_cut"))
    return found.select(group, total, F.transform(above, lambda entry: entry["item"]).alias(items))


def top_items(df: DataFrame, group: Cols, item: str, n: int) -> DataFrame:
    """Exact top ``n`` items per group by count, ties by item; with rank and share."""
    counts = count_items(df, group, item)
    totals = counts.groupBy(*group).agg(F.sum("n").alias("_total"))
    ranked = Window.partitionBy(*group).orderBy(F.col("n").desc(), F.col(item).asc())
    top = counts.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= n)
    return top.join(totals, on=list(group)).select(
        *group,
        F.col("rank").cast("int").alias("rank"),
        item,
        F.col("n").alias("n_records"),
        (F.col("n") / F.col("_total")).alias("share"),
    )


# --- bounded partial summaries -------------------------------------------


def _partial_summaries(group: list[str], item: str, k: int):
    """Build the per-task summary function.

    Everything it needs is defined inside it, so it is shipped to the Python
    workers by value and runs without this package installed there.
    """
    keys = group + [item]

    def prune(pdf: pd.DataFrame) -> pd.DataFrame:
        """Misra–Gries prune: subtract each group's (k+1)-th count, keep the positive."""
        if pdf.empty:
            return pdf
        pdf = pdf.sort_values(group + ["_cnt"], ascending=[True] * len(group) + [False], kind="stable")
        rank = pdf.groupby(group, dropna=False, sort=False).cumcount()
        if not (rank >= k).any():
            return pdf
        cut = pdf["_cnt"].where(rank == k).groupby([pdf[c] for c in group], dropna=False).transform("max")
        pdf = pdf.assign(_cnt=pdf["_cnt"] - cut.fillna(0).astype("int64"))
        return pdf[pdf["_cnt"] > 0]

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Batch counts are merged and pruned once they exceed a bound, not after
        # every batch: each prune by cut c still removes at least (k+1)*c of
        # mass, so the error bound holds however many counters it started from.
        bound = max(50_000, 20 * k)
        pending: list[pd.DataFrame] = []
        pending_rows = 0
        summary = None
        sizes: list[pd.DataFrame] = []

        def fold(summary, pending):
            parts = pending if summary is None else [summary, *pending]
            merged = pd.concat(parts, ignore_index=True)
            merged = merged.groupby(keys, dropna=False, sort=False)["_cnt"].sum().reset_index()
            return prune(merged)

        for batch in batches:
            if batch.empty:
                continue
            counted = batch.groupby(keys, dropna=False, sort=False).size().rename("_cnt").reset_index()
            sizes.append(batch.groupby(group, dropna=False, sort=False).size().rename("_cnt").reset_index())
            pending.append(counted)
            pending_rows += len(counted)
            if pending_rows > bound:
                summary = fold(summary, pending)
                pending, pending_rows = [], 0
                both = pd.concat(sizes, ignore_index=True)
                sizes = [both.groupby(group, dropna=False, sort=False)["_cnt"].sum().reset_index()]
        if pending:
            summary = fold(summary, pending)
        if summary is not None and not summary.empty:
            yield summary.assign(_is_total=False)
        if sizes:
            both = pd.concat(sizes, ignore_index=True)
            totals = both.groupby(group, dropna=False, sort=False)["_cnt"].sum().reset_index()
            yield totals.assign(**{item: None, "_is_total": True})[keys + ["_cnt", "_is_total"]]

    return build


def _merged_summary(df: DataFrame, group: list[str], item: str, k: int):
    # Times pass through pandas as microseconds: as timestamps they would be
    # local times, and hours around a clock change would merge.
    times = [c for c in group if isinstance(df.schema[c].dataType, T.TimestampType)]
    src = df.select(*group, item).withColumns({c: F.unix_micros(c) for c in times})
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in src.schema.fields]
        + [
            T.StructField("_cnt", T.LongType()),
            T.StructField("_is_total", T.BooleanType()),
        ]
    )
    partial = src.mapInPandas(_partial_summaries(group, item, k), schema)
    partial = partial.withColumns({c: F.timestamp_micros(c) for c in times})
    # One aggregation adds counters and record counts alike; both branches below
    # read the same exchange, so the partial summaries are built once.
    merged = partial.groupBy(*group, item, "_is_total").agg(F.sum("_cnt").alias("_cnt"))
    totals = merged.where(F.col("_is_total")).select(*group, F.col("_cnt").alias("_total"))
    counters = merged.where(~F.col("_is_total")).select(*group, item, "_cnt")
    return prune_counts(counters, group, item, "_cnt", k), totals


def merge_summaries(
    df: DataFrame, group: Cols, item: str, k: int, total: str = "total"
) -> DataFrame:
    """Frequent items from bounded per-partition summaries, merged across partitions.

    Each task folds its Arrow batches into at most ``k`` counters per group
    (plus an exact record count per group); the partial summaries are then
    added per (group, item) and pruned once more. The result holds the same
    guarantee as exact counting: every item above ``total/(k+1)`` is kept and
    ``true - total/(k+1) <= lower_bound <= true``; which lesser items survive
    depends on how the input is split.

    Returns (group..., item, lower_bound, total).
    """
    group = list(group)
    pruned, totals = _merged_summary(df, group, item, k)
    return pruned.join(totals, on=group, how="inner").withColumnRenamed("_total", total)


def merged_summary_lists(
    df: DataFrame, group: Cols, item: str, k: int, total: str = "n_records", items: str = "items"
) -> DataFrame:
    """``merge_summaries`` as one row per group with its candidate list."""
    group = list(group)
    pruned, totals = _merged_summary(df, group, item, k)
    lists = summary_items(pruned, group, item, items)
    return totals.join(lists, on=group, how="left").select(
        *group,
        F.col("_total").alias(total),
        F.coalesce(F.col(items), F.array().cast("array<string>")).alias(items),
    )


