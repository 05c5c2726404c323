"""Decayed price score jobs: score = 0.8·score + bucket mean, per neighborhood.

Arrival batches are 2-second epoch-aligned buckets of append_ts; producer-time
variants bucket event_ts instead, so replays give the same scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamstats.functions.time import bucket_start, utc_day, utc_hour
from streamstats.operators import decay, records
from streamstats.plans.messages import DECODED_MESSAGES_CTE
from streamstats.sources.tables import read_messages, read_table
from streamstats.sources.workspace import run_folder

BATCH_SECONDS = 2


ARRIVALS = ["neighborhood", "price", "append_ts"]
PRODUCED = ["neighborhood", "price", "event_ts"]


def _valid(spark: SparkSession, folder: str, columns: list[str] = ARRIVALS) -> DataFrame:
    return records.valid_messages(read_messages(spark, folder), columns)


def _batch_means(spark: SparkSession, folder: str) -> DataFrame:
    return decay.bucket_means(
        _valid(spark, folder), "neighborhood", bucket_start("append_ts", BATCH_SECONDS), "price"
    )


def _running_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores after every arrival batch; the means are put in order and written first, as they are read twice."""
    out = run_folder(spark, "batch-means")
    offers = _valid(spark, folder).withColumn("bucket", bucket_start("append_ts", BATCH_SECONDS))
    means = decay.means_in_blocks(offers, "neighborhood", "bucket", "price", seconds=BATCH_SECONDS)
    decay.scores_in_blocks(means, "neighborhood", seconds=BATCH_SECONDS).write.parquet(out)
    return decay.running_scores(spark.read.parquet(out), "neighborhood")


def _bucket_sql(col: str, seconds: int) -> str:
    us = seconds * 1_000_000
    return f"timezone('UTC', make_timestamp(epoch_us({col}) // {us} * {us}))"


def _final_scores_sql(bucket_expr: str, where: str, names: tuple[str, str, str]) -> str:
    score, n, last = names
    return f"""
WITH {DECODED_MESSAGES_CTE},
b AS (SELECT neighborhood, {bucket_expr} AS bucket, avg(price) AS m FROM valid {where} GROUP BY 1, 2),
a AS (SELECT *, row_number() OVER (PARTITION BY neighborhood ORDER BY bucket DESC) - 1 AS age FROM b)
SELECT neighborhood, sum(m * pow(0.8, age)) AS {score}, count(*) AS {n}, max(bucket) AS {last}
FROM a GROUP BY neighborhood
"""


ARRIVAL_BATCH_MEANS_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT {_bucket_sql('append_ts', 2)} AS batch_start, neighborhood, count(*) AS n_records,
       avg(price) AS mean_price
FROM valid GROUP BY 1, 2
"""

ARRIVAL_FINAL_SCORES_SQL = _final_scores_sql(
    _bucket_sql("append_ts", 2), "", ("score", "n_batches", "last_batch_start")
)

EVENT_TIME_FINAL_SCORES_SQL = _final_scores_sql(
    _bucket_sql("event_ts", 2), "WHERE event_ts IS NOT NULL", ("score", "n_buckets", "last_bucket_start")
)

DAILY_FINAL_SCORES_SQL = _final_scores_sql(
    "CAST(timezone('UTC', event_ts) AS DATE)", "WHERE event_ts IS NOT NULL", ("score", "n_days", "last_day")
)

# Running score after every batch. Terms more than 400 batches back weigh
# below 0.8^400 (about 1e-39) and do not show at the compared precision; a
# NaN seen at any earlier batch is carried by the running flag.
_RUNNING_SCORES_CTE = f"""
{DECODED_MESSAGES_CTE},
b AS (SELECT neighborhood, {_bucket_sql('append_ts', 2)} AS bucket, avg(price) AS m FROM valid GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY neighborhood ORDER BY bucket) AS i,
             max(CASE WHEN isnan(m) THEN 1 ELSE 0 END) OVER (PARTITION BY neighborhood ORDER BY bucket) AS nan_seen
      FROM b),
u AS (SELECT x.bucket AS batch_start, x.neighborhood, x.m AS batch_mean,
             CASE WHEN max(x.nan_seen) = 1 THEN CAST('NaN' AS DOUBLE)
                  ELSE sum(y.m * pow(0.8, x.i - y.i)) END AS score
      FROM r x JOIN r y ON x.neighborhood = y.neighborhood AND y.i <= x.i AND y.i > x.i - 400
      GROUP BY x.bucket, x.neighborhood, x.m)
"""

SCORE_UPDATES_SQL = f"""
WITH {_RUNNING_SCORES_CTE}
SELECT * FROM u
"""

DAILY_SNAPSHOT_SQL = f"""
WITH {_RUNNING_SCORES_CTE},
eod AS (SELECT neighborhood, CAST(timezone('UTC', batch_start) AS DATE) AS day,
               arg_max(score, batch_start) AS score
        FROM u GROUP BY 1, 2),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM eod),
grid AS (SELECT d.day, f.neighborhood
         FROM days d JOIN (SELECT neighborhood, min(day) AS first_day FROM eod GROUP BY 1) f
           ON f.first_day <= d.day)
SELECT g.day, g.neighborhood, e.score, e.day <> g.day AS idle
FROM grid g ASOF JOIN eod e ON g.neighborhood = e.neighborhood AND g.day >= e.day
"""

TOP_DECAYED_SQL = f"""
WITH s AS ({ARRIVAL_FINAL_SCORES_SQL})
SELECT CAST(row_number() OVER (ORDER BY score DESC, neighborhood) AS INTEGER) AS rank, neighborhood, score
FROM s WHERE NOT isnan(score)
ORDER BY rank LIMIT 10
"""

HOURLY_PRICE_STATS_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT {_bucket_sql('append_ts', 3600)} AS hour_start, neighborhood, count(*) AS n_records,
       avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
FROM valid WHERE NOT isnan(price) GROUP BY 1, 2
"""

DISTRICT_DAILY_PRICES_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT CAST(timezone('UTC', v.append_ts) AS DATE) AS day, r.district_id, r.district_name,
       count(*) AS n_records, count(DISTINCT v.neighborhood) AS n_neighborhoods,
       avg(v.price) AS mean_price, min(v.price) AS min_price, max(v.price) AS max_price
FROM valid v JOIN neighborhoods r ON v.neighborhood = r.neigh_id
WHERE NOT isnan(v.price)
GROUP BY 1, 2, 3
"""

USER_DAILY_DECAYED_SQL = """
WITH b AS (SELECT user_id, date_trunc('day', ts) AS bucket, avg(value) AS m FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2),
a AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY bucket DESC) - 1 AS age FROM b)
SELECT user_id, sum(m * pow(0.8, age)) AS score, count(*) AS n_days FROM a GROUP BY 1
"""


def arrival_batch_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per neighborhood in each 2-second arrival batch."""
    return _batch_means(spark, folder).select(
        F.col("bucket").alias("batch_start"),
        "neighborhood",
        "n_records",
        F.col("mean").alias("mean_price"),
    )


def arrival_decayed_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Final decayed score per neighborhood over 2-second arrival batches."""
    return decay.final_scores(_batch_means(spark, folder), "neighborhood").select(
        "neighborhood",
        "score",
        F.col("n").alias("n_batches"),
        F.col("last_bucket").alias("last_batch_start"),
    )


def event_time_decayed_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Final decayed score over 2-second buckets of producer time."""
    valid = _valid(spark, folder, PRODUCED).where(F.col("event_ts").isNotNull())
    means = decay.bucket_means(valid, "neighborhood", bucket_start("event_ts", BATCH_SECONDS), "price")
    return decay.final_scores(means, "neighborhood").select(
        "neighborhood",
        "score",
        F.col("n").alias("n_buckets"),
        F.col("last_bucket").alias("last_bucket_start"),
    )


def daily_decayed_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Final decayed score over UTC days of producer time."""
    valid = _valid(spark, folder, PRODUCED).where(F.col("event_ts").isNotNull())
    means = decay.bucket_means(valid, "neighborhood", utc_day("event_ts"), "price")
    return decay.final_scores(means, "neighborhood").select(
        "neighborhood",
        "score",
        F.col("n").alias("n_days"),
        F.col("last_bucket").alias("last_day"),
    )


def decayed_score_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Score after every (neighborhood, non-empty arrival batch)."""
    return _running_scores(spark, folder).select(
        F.col("bucket").alias("batch_start"),
        "neighborhood",
        F.col("mean").alias("batch_mean"),
        "score",
    )


def decayed_snapshot_daily(spark: SparkSession, folder: str) -> DataFrame:
    """End-of-day scores of every neighborhood seen so far; idle ones unchanged."""
    updates = _running_scores(spark, folder)
    return decay.daily_snapshots(updates, "neighborhood", "bucket", utc_day("bucket"))


def top_decayed_neighborhoods(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` neighborhoods with the highest final decayed score (NaN left out).

    The global order is a take-ordered (top ``n`` per partition, then merged),
    so only ``n`` rows per partition move; the rank is numbered on those.
    """
    scores = arrival_decayed_scores(spark, folder).where(~F.isnan("score"))
    top = scores.orderBy(F.col("score").desc(), F.col("neighborhood").asc()).limit(n)
    order = Window.orderBy(F.col("score").desc(), F.col("neighborhood").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "neighborhood", "score")


def hourly_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival hour and neighborhood: count, mean, min and max of non-NaN prices."""
    valid = _valid(spark, folder).where(~F.isnan("price"))
    return valid.groupBy(utc_hour("append_ts").alias("hour_start"), "neighborhood").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.avg("price").alias("mean_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def weekly_rent_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per neighborhood and UTC week (from Monday) of arrival: rent quartiles of valid offers.

    ``percentile_approx`` keeps a mergeable sketch per group, so a busy
    neighborhood never gathers its prices in one task; rank error is at most
    1/accuracy.
    """
    valid = _valid(spark, folder).where(~F.isnan("price"))
    day = utc_day("append_ts")
    monday = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    out = valid.groupBy(monday.alias("week_start"), "neighborhood").agg(
        F.count(F.lit(1)).alias("n_records"), q.alias("q")
    )
    return out.select(
        "week_start",
        "neighborhood",
        "n_records",
        F.col("q")[0].alias("p25_price"),
        F.col("q")[1].alias("p50_price"),
        F.col("q")[2].alias("p75_price"),
    )


def district_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day and district: offers with a registry code, and their price level.

    Offers are reduced to one row per (day, neighborhood) before the registry
    join, so the join handles a small table; the registry is broadcast only
    after a bounded row count.
    """
    valid = _valid(spark, folder).where(~F.isnan("price"))
    per_code = valid.groupBy(utc_day("append_ts").alias("day"), "neighborhood").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("price").alias("total"),
        F.min("price").alias("lo"),
        F.max("price").alias("hi"),
    )
    registry = read_table(spark, folder, "neighborhoods").select(
        F.col("neigh_id").alias("neighborhood"), "district_id", "district_name"
    )
    joined = per_code.join(registry, "neighborhood")
    return joined.groupBy("day", "district_id", "district_name").agg(
        F.sum("n").alias("n_records"),
        F.count(F.lit(1)).alias("n_neighborhoods"),
        (F.sum("total") / F.sum("n")).alias("mean_price"),
        F.min("lo").alias("min_price"),
        F.max("hi").alias("max_price"),
    )


def user_daily_decayed_value(spark: SparkSession, folder: str) -> DataFrame:
    """Decayed activity score per user of the event log over daily buckets."""
    events = read_table(spark, folder, "events").where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("value").isNotNull()
    )
    means = decay.bucket_means(events, "user_id", F.to_date("ts"), "value")
    return decay.final_scores(means, "user_id").select(
        "user_id", "score", F.col("n").alias("n_days")
    )
