"""Frequent-neighborhood jobs: window counts, pruned summaries and audits.

Windows are epoch-aligned buckets of arrival time (append_ts) or producer time
(event_ts). A summary with two counters lists, per window, the candidates for
holding half of its valid offers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamstats.functions.time import bucket_start, utc_day
from streamstats.operators import frequent, records, summaries
from streamstats.plans.messages import DECODED_MESSAGES_CTE
from streamstats.sources.tables import read_messages, read_table
from streamstats.sources.workspace import run_folder

HEAVY_HITTER_COUNTERS = 2  # a window's candidates for at least half (k = 1/0.5)
WINDOW_SECONDS = 20
SUMMARY_COUNTERS = 1000  # listing codes that a stored summary holds


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return records.valid_messages(read_messages(spark, folder))


def _windowed(valid: DataFrame, ts: str, seconds: int) -> DataFrame:
    start = bucket_start(ts, seconds)
    return valid.where(F.col(ts).isNotNull()).select(
        start.alias("window_start"),
        (start + F.expr(f"INTERVAL {seconds} SECONDS")).alias("window_end"),
        "neighborhood",
    )


def _bucket_sql(col: str, seconds: int) -> str:
    us = seconds * 1_000_000
    return f"timezone('UTC', make_timestamp(epoch_us({col}) // {us} * {us}))"


def _pruned_lists_sql(source: str, k: int, width: str) -> str:
    """SQL for candidate lists per window from rows (ws, item) of ``source``."""
    return f"""
c AS (SELECT ws, item, count(*) AS cnt FROM {source} GROUP BY ws, item),
t AS (SELECT *, sum(cnt) OVER (PARTITION BY ws) AS total,
             coalesce(nth_value(cnt, {k + 1}) OVER (PARTITION BY ws ORDER BY cnt DESC
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS cut
      FROM c)
SELECT ws AS window_start, ws + {width} AS window_end, CAST(max(total) AS BIGINT) AS n_records,
       coalesce(list_sort(list(item) FILTER (WHERE cnt > cut)), []) AS items
FROM t GROUP BY ws
"""


WINDOW_COUNTS_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT {_bucket_sql('append_ts', 20)} AS window_start,
       {_bucket_sql('append_ts', 20)} + INTERVAL 20 SECOND AS window_end,
       neighborhood, count(*) AS n_records
FROM valid GROUP BY ALL
"""

ARRIVAL_HEAVY_HITTERS_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
src AS (SELECT {_bucket_sql('append_ts', 20)} AS ws, neighborhood AS item FROM valid),
{_pruned_lists_sql('src', 2, 'INTERVAL 20 SECOND')}
"""

EVENT_TIME_HEAVY_HITTERS_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
src AS (SELECT {_bucket_sql('event_ts', 20)} AS ws, neighborhood AS item FROM valid
        WHERE event_ts IS NOT NULL),
{_pruned_lists_sql('src', 2, 'INTERVAL 20 SECOND')}
"""

SLIDING_HEAVY_HITTERS_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
src AS (SELECT {_bucket_sql('append_ts', 20)} - to_seconds(back) AS ws, neighborhood AS item
        FROM valid, unnest([0, 20, 40]) AS o(back)),
{_pruned_lists_sql('src', 2, 'INTERVAL 60 SECOND')}
"""

HOURLY_HEAVY_HITTERS_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
c AS (SELECT {_bucket_sql('event_ts', 3600)} AS window_start, neighborhood, count(*) AS cnt
      FROM valid WHERE event_ts IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, CAST(sum(cnt) OVER w AS BIGINT) AS total, coalesce(nth_value(cnt, 3) OVER w, 0) AS cut
      FROM c WINDOW w AS (PARTITION BY window_start ORDER BY cnt DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT window_start, neighborhood, CAST(cnt - cut AS BIGINT) AS lower_bound, total FROM t WHERE cnt > cut
"""

DAILY_FREQUENT_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
c AS (SELECT CAST(timezone('UTC', append_ts) AS DATE) AS day, neighborhood, count(*) AS cnt
      FROM valid GROUP BY 1, 2),
t AS (SELECT *, CAST(sum(cnt) OVER w AS BIGINT) AS n_day, coalesce(nth_value(cnt, 21) OVER w, 0) AS cut
      FROM c WINDOW w AS (PARTITION BY day ORDER BY cnt DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT day, neighborhood, CAST(cnt - cut AS BIGINT) AS lower_bound, n_day FROM t WHERE cnt > cut
"""

_CANDIDATES_CTE = f"""
{DECODED_MESSAGES_CTE},
c AS (SELECT {_bucket_sql('append_ts', 20)} AS ws, neighborhood, count(*) AS cnt FROM valid GROUP BY 1, 2),
t AS (SELECT *, sum(cnt) OVER w AS total, coalesce(nth_value(cnt, 3) OVER w, 0) AS cut
      FROM c WINDOW w AS (PARTITION BY ws ORDER BY cnt DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
"""

FALSE_POSITIVES_SQL = f"""
WITH {_CANDIDATES_CTE},
pw AS (SELECT ws, count(*) FILTER (WHERE cnt > cut) AS n_cand,
              count(*) FILTER (WHERE cnt > cut AND 2 * cnt >= total) AS n_conf
       FROM t GROUP BY ws)
SELECT CAST(timezone('UTC', ws) AS DATE) AS day, count(*) AS n_windows,
       count(*) FILTER (WHERE n_cand = 0) AS n_empty_windows,
       CAST(sum(n_cand) AS BIGINT) AS n_candidates, CAST(sum(n_conf) AS BIGINT) AS n_confirmed,
       CAST(sum(n_cand - n_conf) AS BIGINT) AS n_false_positive
FROM pw GROUP BY 1
"""

CANDIDATE_FREQUENCY_SQL = f"""
WITH {_CANDIDATES_CTE}
SELECT neighborhood, count(*) AS n_windows_listed, min(ws) AS first_window_start,
       max(ws) AS last_window_start
FROM t WHERE cnt > cut GROUP BY neighborhood
"""

TOP_NEIGHBORHOODS_PER_DAY_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
c AS (SELECT CAST(timezone('UTC', append_ts) AS DATE) AS day, neighborhood, count(*) AS n_records
      FROM valid GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY n_records DESC, neighborhood) AS INTEGER) AS rank,
             n_records / sum(n_records) OVER (PARTITION BY day) AS share FROM c)
SELECT day, rank, neighborhood, n_records, share FROM r WHERE rank <= 3
"""

EVENT_TYPE_HEAVY_HITTERS_SQL = """
WITH c AS (SELECT date_trunc('hour', ts) AS window_start, event_type AS item, count(*) AS cnt
           FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, CAST(sum(cnt) OVER w AS BIGINT) AS total, coalesce(nth_value(cnt, 3) OVER w, 0) AS cut
      FROM c WINDOW w AS (PARTITION BY window_start ORDER BY cnt DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT window_start, item, CAST(cnt - cut AS BIGINT) AS lower_bound, total FROM t WHERE cnt > cut
"""

LANGUAGE_HEAVY_HITTERS_SQL = """
WITH c AS (SELECT source, lang, count(*) AS cnt FROM documents
           WHERE source IS NOT NULL AND lang IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, sum(cnt) OVER w AS total, coalesce(nth_value(cnt, 3) OVER w, 0) AS cut
      FROM c WINDOW w AS (PARTITION BY source ORDER BY cnt DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT source, CAST(max(total) AS BIGINT) AS n_docs,
       coalesce(list_sort(list(lang) FILTER (WHERE cnt > cut)), []) AS items
FROM t GROUP BY source
"""


def window_neighborhood_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact valid offers per neighborhood and 20-second arrival window."""
    w = _windowed(_valid(spark, folder), "append_ts", WINDOW_SECONDS)
    return w.groupBy("window_start", "window_end", "neighborhood").agg(
        F.count(F.lit(1)).alias("n_records")
    )


def _candidate_lists(w: DataFrame) -> DataFrame:
    return frequent.frequent_item_lists(
        w, ["window_start", "window_end"], "neighborhood", HEAVY_HITTER_COUNTERS
    )


def arrival_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Per 20-second arrival window: valid offers and neighborhoods that may hold half."""
    return _candidate_lists(_windowed(_valid(spark, folder), "append_ts", WINDOW_SECONDS))


def event_time_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Per 20-second window of producer time: candidates for half of the window."""
    return _candidate_lists(_windowed(_valid(spark, folder), "event_ts", WINDOW_SECONDS))


def sliding_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates over 60-second arrival windows advancing every 20 seconds."""
    w = F.window("append_ts", "60 seconds", "20 seconds")
    src = _valid(spark, folder).select(
        w.start.alias("window_start"), w.end.alias("window_end"), "neighborhood"
    )
    return _candidate_lists(src)


def hourly_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of producer time: pruned two-counter summary with lower bounds."""
    valid = _valid(spark, folder).where(F.col("event_ts").isNotNull())
    src = valid.select(bucket_start("event_ts", 3600).alias("window_start"), "neighborhood")
    return frequent.frequent_items(src, ["window_start"], "neighborhood", HEAVY_HITTER_COUNTERS)


def daily_frequent_neighborhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: neighborhoods that may hold 5% of valid offers (20 counters)."""
    src = _valid(spark, folder).select(utc_day("append_ts").alias("day"), "neighborhood")
    return frequent.frequent_items(src, ["day"], "neighborhood", 20, total="n_day")


def _window_candidates(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Candidates (window_start, neighborhood, lower_bound, n, total) and window totals."""
    w = _windowed(_valid(spark, folder), "append_ts", WINDOW_SECONDS)
    counts = frequent.count_items(w, ["window_start"], "neighborhood")
    totals = counts.groupBy("window_start").agg(F.sum("n").alias("total"))
    pruned = frequent.prune_counts(counts, ["window_start"], "neighborhood", "n", HEAVY_HITTER_COUNTERS)
    cands = pruned.join(counts, on=["window_start", "neighborhood"]).join(totals, on="window_start")
    return cands, totals


def heavy_hitter_false_positives(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: windows, empty lists, candidates and how many truly hold half."""
    cands, totals = _window_candidates(spark, folder)
    per_window = cands.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_cand"),
        F.count_if(F.col("n") * 2 >= F.col("total")).alias("n_conf"),
    )
    windows = totals.join(per_window, on="window_start", how="left").fillna(0, ["n_cand", "n_conf"])
    return windows.groupBy(utc_day("window_start").alias("day")).agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.count_if(F.col("n_cand") == 0).alias("n_empty_windows"),
        F.sum("n_cand").cast("long").alias("n_candidates"),
        F.sum("n_conf").cast("long").alias("n_confirmed"),
        F.sum(F.col("n_cand") - F.col("n_conf")).cast("long").alias("n_false_positive"),
    )


def heavy_hitter_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per neighborhood: in how many 20-second windows it was a candidate."""
    cands, _ = _window_candidates(spark, folder)
    return cands.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("n_windows_listed"),
        F.min("window_start").alias("first_window_start"),
        F.max("window_start").alias("last_window_start"),
    )


def top_neighborhoods_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Exact top three neighborhoods per arrival day, with counts and shares."""
    src = _valid(spark, folder).select(utc_day("append_ts").alias("day"), "neighborhood")
    return frequent.top_items(src, ["day"], "neighborhood", 3)


def sharded_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly candidates from bounded two-counter summaries merged across partitions."""
    src = _valid(spark, folder).select(bucket_start("append_ts", 3600).alias("window_start"), "neighborhood")
    return frequent.merged_summary_lists(src, ["window_start"], "neighborhood", HEAVY_HITTER_COUNTERS)


def reposted_listing_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Listing codes above 0.1% of a day's valid offers, from 1,000-counter summaries."""
    src = (
        _valid(spark, folder)
        .where(F.col("listing_code") != "")
        .select(utc_day("append_ts").alias("day"), "listing_code")
    )
    return frequent.merge_summaries(src, ["day"], "listing_code", 1000, total="n_day")


def store_listing_hours(spark: SparkSession, folder: str, table_dir: str) -> None:
    """Store the hourly summaries of re-posted listing codes; an hour stored again is replaced."""
    posts = _valid(spark, folder).where(F.col("listing_code") != "")
    summaries.store_hours(posts, table_dir, "append_ts", "listing_code", SUMMARY_COUNTERS)


def read_listing_periods(spark: SparkSession, table_dir: str) -> DataFrame:
    """The most re-posted listing codes of every day and week, from the stored hours alone."""
    days = summaries.roll_up(summaries.read_hours(spark, table_dir), utc_day("start"), SUMMARY_COUNTERS)
    weeks = summaries.roll_up(days, F.trunc("start", "week"), SUMMARY_COUNTERS)
    periods = days.withColumn("period", F.lit("day")).unionByName(weeks.withColumn("period", F.lit("week")))
    codes = periods.select("period", F.col("start").alias("period_start"), F.col("n_records").alias("n_period"), F.inline("items"))
    return codes.select("period", "period_start", F.col("item").alias("listing_code"), "lower_bound", "n_period")


def roll_up_listing_summaries(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Store the topic's hourly summaries, and report days and weeks from them."""
    table_dir = table_dir or run_folder(spark, "listing-hours")
    store_listing_hours(spark, folder, table_dir)
    return read_listing_periods(spark, table_dir)


def hourly_event_type_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Which event types dominate each hour of the event log (two counters)."""
    events = read_table(spark, folder, "events").where(
        F.col("ts").isNotNull() & F.col("event_type").isNotNull()
    )
    # The log's timestamps carry no zone; the hour is built from their wall-clock
    # fields, so it stays zone-less whatever the session time zone.
    hour = F.make_timestamp_ntz(F.year("ts"), F.month("ts"), F.dayofmonth("ts"), F.hour("ts"), F.lit(0), F.lit(0))
    src = events.select(hour.alias("window_start"), F.col("event_type").alias("item"))
    return frequent.frequent_items(src, ["window_start"], "item", HEAVY_HITTER_COUNTERS)


def language_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Per document source: languages that may hold half of its documents."""
    docs = read_table(spark, folder, "documents").where(
        F.col("source").isNotNull() & F.col("lang").isNotNull()
    )
    return frequent.frequent_item_lists(
        docs.select("source", "lang"), ["source"], "lang", HEAVY_HITTER_COUNTERS, total="n_docs"
    )


# Words are maximal runs of Unicode letters or decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def document_word_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent words per language from bounded 1,000-counter summaries."""
    docs = read_table(spark, folder, "documents").where(
        F.col("text").isNotNull() & F.col("lang").isNotNull()
    )
    words = docs.select(
        "lang",
        F.explode(F.transform(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), F.lower)).alias("word"),
    )
    return frequent.merge_summaries(words, ["lang"], "word", 1000, total="n_words")
