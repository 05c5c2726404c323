"""Exponentially decayed score per key over time buckets.

For a key whose non-empty buckets, in time order, have mean values
``m_1 .. m_n``, the score after bucket ``j`` is ``sum_{i<=j} m_i * r^(j-i)``
with ``r = 1 - c`` (``c = 0.2``): the recurrence ``s <- r*s + mean``. New data
has weight 1 and buckets without the key do not age it, so a constant value
``p`` tends to ``p / c``. NaN anywhere makes the score NaN from then on, as the
recurrence does in IEEE doubles; an infinite mean keeps the score infinite until
a mean of the other sign turns it into NaN.

All work is built-in window and aggregate expressions. Buckets are first reduced
to one row per (key, bucket). A stretch of buckets then acts on a score like one
pair (factor, sum): ``s <- factor*s + sum``, and two neighbouring stretches
combine into one. So a key's history is worked on in blocks of time by different
tasks, and only one pair per block is brought together by key. All weights are
at most 1, so nothing overflows that the recurrence would not.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamstats.sources.workspace import checkpoint_root

DECAY = 0.2  # c: the share of the old score forgotten at each new bucket

BLOCK = 512  # buckets that a block of time has room for; 0.8^512 is far above the least double

INF = float("inf")
NAN_SEEN, HIGH_SEEN, LOW_SEEN = 1, 2, 4  # special means, as bits
IN_BLOCK = ["_block", "_row", "_before", "_seen", "_is_last"]  # what scores_in_blocks adds


def bucket_means(df: DataFrame, key: str, bucket: Column, value: str, bucket_name: str = "bucket") -> DataFrame:
    """Mean ``value`` and record count per (bucket, key)."""
    return df.groupBy(bucket.alias(bucket_name), key).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.avg(value).alias("mean"),
    )


def _split(mean: str | Column) -> dict[str, Column]:
    """The finite part of a mean or score, and the special one as a bit."""
    m = F.col(mean) if isinstance(mean, str) else mean
    special = F.when(F.isnan(m), NAN_SEEN).when(m == INF, HIGH_SEEN).when(m == -INF, LOW_SEEN).otherwise(0)
    return {"_special": special, "_sum": F.when(special == 0, m).otherwise(0.0)}


def _block(bucket: str, seconds: int) -> Column:
    """The block of time that a bucket lies in."""
    return F.floor(F.unix_micros(F.col(bucket).cast("timestamp")) / (BLOCK * seconds * 1_000_000))


def means_in_blocks(df: DataFrame, key: str, bucket: str, value: str, mean: str = "mean", seconds: int = 2) -> DataFrame:
    """Mean ``value`` per (key, bucket), with each block of time in one task, as ``running_scores`` needs them."""
    dealt = df.select(key, _block(bucket, seconds).alias("_block"), bucket, value).repartition(key, "_block")
    return dealt.groupBy(key, "_block", bucket).agg(F.avg(value).alias(mean))


def _in_blocks(means: DataFrame, bucket: str, mean: str, seconds: int) -> DataFrame:
    """Add each bucket's block of time, its finite mean and the special one as a bit."""
    return means.withColumns({"_block": _block(bucket, seconds), **_split(mean)} if "_block" not in means.columns else _split(mean))


def scores_in_blocks(
    means: DataFrame, key: str, bucket: str = "bucket", mean: str = "mean", decay: float = DECAY, seconds: int = 2
) -> DataFrame:
    """``means`` with the score before each bucket that its block of time gives by itself, as ``running_scores`` needs it.

    This puts the rows in order. Kept or stored, they need not be put in order again.
    """
    r = F.lit(1.0 - decay)
    rows = means if "_block" in means.columns else means.withColumn("_block", _block(bucket, seconds))
    rows = rows.withColumns(_split(mean))
    within = Window.partitionBy(key, "_block").orderBy(bucket)
    earlier = within.rowsBetween(Window.unboundedPreceding, -1)
    weight = lambda row: F.pow(r, BLOCK - row)
    rows = rows.withColumn("_row", F.row_number().over(within)).withColumn("_weighted", F.col("_sum") * weight(F.col("_row")))
    # Later rows weigh more, so a running sum over the weight of its last row is the block's score there.
    before = F.sum("_weighted").over(earlier) / weight(F.col("_row") - 1)
    return rows.select(
        *[c for c in means.columns if c != "_block"],
        "_block",
        "_row",
        F.when(F.col("_row") > 2, before).otherwise(F.lag("_sum", 1, 0.0).over(within)).alias("_before"),
        F.coalesce(F.bit_or("_special").over(earlier), F.lit(0)).alias("_seen"),
        F.lead("_row").over(within).isNull().alias("_is_last"),
    )


def _block_scores(rows: DataFrame, key: str, bucket: str, r: Column) -> DataFrame:
    """Score of each block by itself, with its number of buckets."""
    newest_first = Window.partitionBy(key, "_block").orderBy(F.col(bucket).desc())
    aged = rows.withColumn("_age", F.row_number().over(newest_first) - 1)
    return aged.groupBy(key, "_block").agg(
        F.sum(F.col("_sum") * F.pow(r, F.col("_age"))).alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
        F.bit_or("_special").alias("_special"),
        F.max(bucket).alias("_last"),
    )


def _resolve(finite: Column, special: Column) -> Column:
    """The recurrence's IEEE outcome given which special means were seen."""
    seen = lambda bit: special.bitwiseAND(F.lit(bit)) > 0
    return (
        F.when(seen(NAN_SEEN) | (seen(HIGH_SEEN) & seen(LOW_SEEN)), F.lit(float("nan")))
        .when(seen(HIGH_SEEN), F.lit(INF))
        .when(seen(LOW_SEEN), F.lit(-INF))
        .otherwise(finite)
    )


def final_scores(
    means: DataFrame, key: str, bucket: str = "bucket", mean: str = "mean", decay: float = DECAY, seconds: int = 2
) -> DataFrame:
    """Score after each key's last bucket: (key, score, n, last_bucket).

    ``seconds`` is the least distance of two buckets. A block's score is damped by
    the number of later buckets; terms old enough to underflow add exactly zero.
    """
    r = F.lit(1.0 - decay)
    blocks = _block_scores(_in_blocks(means, bucket, mean, seconds), key, bucket, r)
    later = Window.partitionBy(key).orderBy(F.col("_block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_later", F.coalesce(F.sum("_n").over(later), F.lit(0)))
    return blocks.groupBy(key).agg(
        _resolve(F.sum(F.col("_sum") * F.pow(r, F.col("_later"))), F.bit_or("_special")).alias("score"),
        F.sum("_n").alias("n"),
        F.max("_last").alias("last_bucket"),
    )


def _accumulated(pairs: DataFrame, by: list[str], order: str, most: int) -> DataFrame:
    """Combine each row's (factor, sum) with those of the rows before it, at most ``most``, in doubling steps."""
    before = Window.partitionBy(*by).orderBy(order)
    step = 1
    while step < most:
        factor, total = F.lag("_factor", step, 1.0).over(before), F.lag("_sum", step, 0.0).over(before)
        pairs = pairs.withColumns({"_sum": F.col("_sum") + F.col("_factor") * total, "_factor": F.col("_factor") * factor})
        step *= 2
    return pairs.withColumn("_special", F.bit_or("_special").over(before.rowsBetween(Window.unboundedPreceding, 0)))


def running_scores(
    means: DataFrame,
    key: str,
    bucket: str = "bucket",
    mean: str = "mean",
    decay: float = DECAY,
    seconds: int = 2,
    known: DataFrame | None = None,
) -> DataFrame:
    """Every (key, bucket) row of ``means`` with ``score`` after that bucket, ``score_before`` it and ``n``, the buckets so far.

    ``seconds`` is the least distance of two buckets. ``known`` (key, score, n) holds
    what keys go on from. Each block of time is first reduced to its own score;
    these add up to what every block starts from, which is then added to its rows.
    Keys must not be null. ``means`` is read twice, the first time at once: callers
    keep or store the rows of ``scores_in_blocks`` and pass these. ``ends_block`` marks
    the last row of each block, so a key's last row is among few.
    """
    checkpoint_root(means.sparkSession)
    r = F.lit(1.0 - decay)
    rows = means if "_before" in means.columns else scores_in_blocks(means, key, bucket, mean, decay, seconds)
    rows = rows.withColumns(_split(mean))
    seen = F.col("_seen").bitwiseOR(F.col("_special"))
    blocks = rows.where("_is_last").select(key, "_block", F.col("_row").cast("bigint").alias("_n"), (F.col("_sum") + r * F.col("_before")).alias("_sum"), seen.alias("_special"))
    if known is not None:
        earliest = F.lit(-(2**63)).cast("bigint").alias("_block")
        blocks = blocks.unionByName(known.select(key, earliest, F.col("n").alias("_n"), *[c.alias(k) for k, c in _split("score").items()]))
    blocks = blocks.withColumn("_factor", F.pow(r, F.col("_n")))
    blocks = _accumulated(blocks, [key], "_block", math.ceil(1500 / -math.log(1.0 - decay)))  # the largest double is damped to 0 by then
    by_block = Window.partitionBy(key).orderBy("_block")
    so_far = by_block.rowsBetween(Window.unboundedPreceding, 0)
    starts = blocks.select(key, F.lead("_block").over(by_block).alias("_block"), F.col("_sum").alias("_start"), F.col("_special").alias("_start_special"), F.sum("_n").over(so_far).alias("_start_n"))
    starts = starts.where("_block is not null").checkpoint()
    rows = rows.join(starts, [key, "_block"], "left")
    # One step of the recurrence from the row before gives the figures that it gives.
    before = F.col("_before") + F.coalesce("_start", F.lit(0.0)) * F.pow(r, F.col("_row") - 1)
    special = F.coalesce("_start_special", F.lit(0))
    n = F.coalesce("_start_n", F.lit(0)) + F.col("_row")
    return rows.select(
        *[c for c in means.columns if c not in IN_BLOCK],
        _resolve(F.col("_sum") + r * before, seen.bitwiseOR(special)).alias("score"),
        F.when(n > 1, _resolve(before, F.col("_seen").bitwiseOR(special))).alias("score_before"),
        n.alias("n"),
        F.col("_is_last").alias("ends_block"),
    )


def daily_snapshots(updates: DataFrame, key: str, bucket: str, day: Column, score: str = "score") -> DataFrame:
    """End-of-day scores for every key seen so far, idle keys carried forward.

    ``updates`` holds one row per (key, bucket) with the score after it. For
    each day from the first to the last day with an update, one row per key
    with an update on or before that day: (day, key, score, idle).
    """
    per_day = updates.groupBy(day.alias("day"), key).agg(
        F.max_by(score, bucket).alias(score)
    )
    last_day = per_day.select(F.max("day")).scalar()
    following = Window.partitionBy(key).orderBy("day")
    spans = per_day.withColumn(
        "_until",
        F.coalesce(F.date_sub(F.lead("day").over(following), 1), last_day),
    )
    return spans.select(
        F.explode(F.sequence("day", "_until")).alias("day_out"),
        "day",
        key,
        score,
    ).select(
        F.col("day_out").alias("day"),
        key,
        score,
        (F.col("day_out") != F.col("day")).alias("idle"),
    )
