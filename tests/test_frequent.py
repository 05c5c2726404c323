"""Frequent-item summaries: SQL oracles, small cases and error bounds."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duckdb_frame
from pyspark.sql import functions as F

from streamstats.operators import frequent
from streamstats.plans import frequent as plan

ORACLES = [
    (plan.window_neighborhood_counts, plan.WINDOW_COUNTS_SQL),
    (plan.arrival_heavy_hitters, plan.ARRIVAL_HEAVY_HITTERS_SQL),
    (plan.event_time_heavy_hitters, plan.EVENT_TIME_HEAVY_HITTERS_SQL),
    (plan.sliding_heavy_hitters, plan.SLIDING_HEAVY_HITTERS_SQL),
    (plan.hourly_heavy_hitters, plan.HOURLY_HEAVY_HITTERS_SQL),
    (plan.daily_frequent_neighborhoods, plan.DAILY_FREQUENT_SQL),
    (plan.heavy_hitter_false_positives, plan.FALSE_POSITIVES_SQL),
    (plan.heavy_hitter_frequency, plan.CANDIDATE_FREQUENCY_SQL),
    (plan.top_neighborhoods_per_day, plan.TOP_NEIGHBORHOODS_PER_DAY_SQL),
    (plan.hourly_event_type_heavy_hitters, plan.EVENT_TYPE_HEAVY_HITTERS_SQL),
    (plan.language_heavy_hitters, plan.LANGUAGE_HEAVY_HITTERS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_job_matches_sql(spark, medium_dir, job, sql):
    assert_same_rows(job(spark, medium_dir), duckdb_frame(medium_dir, sql))


# One letter per record, all in one group; expected candidates with k = 2.
SMALL_CASES = [
    ("AAABC", {"A": 2}),
    ("AAAAB", {"A": 4, "B": 1}),
    ("AABB", {"A": 2, "B": 2}),
    ("AABBC", {"A": 1, "B": 1}),
    ("ABC", {}),
    ("ABCD", {}),
    ("AAAABCD", {"A": 3}),
]


@pytest.mark.parametrize("letters,expected", SMALL_CASES)
def test_count_then_prune(spark, letters, expected):
    df = spark.createDataFrame([(1, x) for x in letters], "g int, item string")
    rows = frequent.frequent_items(df, ["g"], "item", 2).collect()
    assert {r.item: r.lower_bound for r in rows} == expected
    lists = frequent.frequent_item_lists(df, ["g"], "item", 2).collect()
    assert len(lists) == 1 and lists[0].n_records == len(letters)
    assert lists[0]["items"] == sorted(expected)


def test_merge_counts_adds_shared_keys(spark):
    a = spark.createDataFrame([("A", 2), ("B", 1)], "item string, n long")
    b = spark.createDataFrame([("B", 3), ("C", 1)], "item string, n long")
    got = {r.item: r.n for r in frequent.merge_counts(a, b, ["item"]).collect()}
    assert got == {"A": 2, "B": 4, "C": 1}


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_merged_summaries_keep_the_bound(spark, partitions):
    # Skewed made-up keys: one item holds a third of the rows, a long tail follows.
    rows = [(g, f"k{i % 50}") for g in range(3) for i in range(900)]
    rows += [(g, "hot") for g in range(3) for _ in range(500)]
    df = spark.createDataFrame(rows, "g int, item string").repartition(partitions)
    k = 5
    got = frequent.merge_summaries(df, ["g"], "item", k).collect()
    exact = {(r.g, r.item): r.n for r in frequent.count_items(df, ["g"], "item").collect()}
    totals = {r.g: r.t for r in df.groupBy("g").agg(F.count("*").alias("t")).collect()}
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append(r)
        true = exact[(r.g, r.item)]
        assert r.total == totals[r.g]
        assert true - r.total / (k + 1) <= r.lower_bound <= true
    for (g, item), n in exact.items():
        if n > totals[g] / (k + 1):
            assert any(r.item == item for r in by_group[g])
    assert all(len(v) <= k for v in by_group.values())


def _check_bound(rows, exact, totals, k, group, item, total):
    listed = {}
    for r in rows:
        key = (r[group], r[item])
        listed[key] = r["lower_bound"]
        true = exact[key]
        assert r[total] == totals[r[group]]
        assert true - totals[r[group]] / (k + 1) <= r["lower_bound"] <= true
    for key, n in exact.items():
        if n > totals[key[0]] / (k + 1):
            assert key in listed, key


def test_reposted_listing_candidates_bound(spark, medium_dir):
    from streamstats.functions.time import utc_day
    from streamstats.operators.records import valid_messages

    rows = plan.reposted_listing_candidates(spark, medium_dir).collect()
    valid = valid_messages(spark.read.parquet(f"{medium_dir}/listing_messages.parquet")).where(
        F.col("listing_code") != ""
    )
    src = valid.select(utc_day("append_ts").alias("day"), "listing_code")
    exact = {(r.day, r.listing_code): r.n for r in frequent.count_items(src, ["day"], "listing_code").collect()}
    totals = {r.day: r.t for r in src.groupBy("day").agg(F.count("*").alias("t")).collect()}
    _check_bound(rows, exact, totals, 1000, "day", "listing_code", "n_day")


def test_sharded_heavy_hitters_bound(spark, medium_dir):
    rows = plan.sharded_heavy_hitters(spark, medium_dir).collect()
    exact_lists = {r.window_start: r for r in plan.hourly_heavy_hitters(spark, medium_dir).collect()}
    assert rows
    from streamstats.functions.time import bucket_start
    from streamstats.operators.records import valid_messages

    valid = valid_messages(spark.read.parquet(f"{medium_dir}/listing_messages.parquet"))
    src = valid.select(bucket_start("append_ts", 3600).alias("h"), "neighborhood")
    exact = {(r.h, r.neighborhood): r.n for r in frequent.count_items(src, ["h"], "neighborhood").collect()}
    totals = {r.h: r.t for r in src.groupBy("h").agg(F.count("*").alias("t")).collect()}
    assert exact_lists is not None
    for r in rows:
        assert r.n_records == totals[r.window_start]
        assert len(r["items"]) <= 2 and r["items"] == sorted(r["items"])
        for item in r["items"]:
            assert exact[(r.window_start, item)] > 0
    for (h, item), n in exact.items():
        if n > totals[h] / 3:
            row = next(x for x in rows if x.window_start == h)
            assert item in row["items"]


def test_document_word_summaries_keep_the_bound(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").where(
        F.col("text").isNotNull() & F.col("lang").isNotNull()
    )
    words = docs.select(
        "lang",
        F.explode(F.transform(F.regexp_extract_all("text", F.lit(plan.WORD_PATTERN), 0), F.lower)).alias("word"),
    )
    exact = {(r.lang, r.word): r.n for r in frequent.count_items(words, ["lang"], "word").collect()}
    totals = {r.lang: r.t for r in words.groupBy("lang").agg(F.count("*").alias("t")).collect()}
    rows = plan.document_word_heavy_hitters(spark, medium_dir).collect()
    per_lang = {}
    for r in rows:
        per_lang[r.lang] = per_lang.get(r.lang, 0) + 1
    assert all(n <= 1000 for n in per_lang.values())
    _check_bound(rows, exact, totals, 1000, "lang", "word", "n_words")


def test_counts_dealt_by_group_are_listed_without_moving(spark):
    rows = [(1, "a", 5), (1, "b", 3), (1, "c", 3), (1, "d", 1), (2, "a", 2), (2, "b", 2), (2, "c", 2), (3, "b", 1), (3, "a", 1)]
    counts = spark.createDataFrame(rows, "g int, item string, n bigint").repartition(3, "g")
    found = frequent.lists_of_dealt_counts(counts, "g", "item", 2)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {r.g: (r.n_records, r["items"]) for r in found.collect()} == {1: (12, ["a"]), 2: (6, []), 3: (2, ["a", "b"])}
    assert sorted(found.collect()) == sorted(frequent.lists_of_counts(counts, ["g"], "item", 2).collect())
