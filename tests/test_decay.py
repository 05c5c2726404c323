"""Decayed scores: SQL oracles and a sequential fold as brute force."""

from __future__ import annotations

import math
import os
import random

import pytest
from compare import assert_same_rows, duckdb_frame
from pyspark.sql import functions as F

from streamstats.operators import decay
from streamstats.plans import decay as plan

ORACLES = [
    (plan.arrival_batch_means, plan.ARRIVAL_BATCH_MEANS_SQL),
    (plan.arrival_decayed_scores, plan.ARRIVAL_FINAL_SCORES_SQL),
    (plan.event_time_decayed_scores, plan.EVENT_TIME_FINAL_SCORES_SQL),
    (plan.daily_decayed_scores, plan.DAILY_FINAL_SCORES_SQL),
    (plan.decayed_score_updates, plan.SCORE_UPDATES_SQL),
    (plan.decayed_snapshot_daily, plan.DAILY_SNAPSHOT_SQL),
    (plan.top_decayed_neighborhoods, plan.TOP_DECAYED_SQL),
    (plan.hourly_price_stats, plan.HOURLY_PRICE_STATS_SQL),
    (plan.user_daily_decayed_value, plan.USER_DAILY_DECAYED_SQL),
    (plan.district_daily_prices, plan.DISTRICT_DAILY_PRICES_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_job_matches_sql(spark, medium_dir, job, sql):
    assert_same_rows(job(spark, medium_dir), duckdb_frame(medium_dir, sql))


def _fold(means):
    s = None
    out = []
    for m in means:
        s = m if s is None else 0.8 * s + m
        out.append(s)
    return out


def _same(a, b):
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_running_scores_equal_the_recurrence(spark):
    rnd = random.Random(7)
    series = {
        "flat": [100.0] * 40,
        "long": [rnd.uniform(-50, 2000) for _ in range(2500)],
        "nan_late": [10.0] * 30 + [float("nan")] + [5.0] * 10,
        "inf_then_neg": [1.0] * 5 + [float("inf")] + [2.0] * 5 + [float("-inf")] + [3.0],
        "single": [42.0],
    }
    rows = [(k, i, m) for k, ms in series.items() for i, m in enumerate(ms)]
    means = spark.createDataFrame(rows, "key string, bucket long, mean double")
    got = decay.running_scores(means, "key").collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r.key, {})[r.bucket] = r.score
    for k, ms in series.items():
        expected = _fold(ms)
        for i, e in enumerate(expected):
            assert _same(by_key[k][i], e), (k, i, by_key[k][i], e)
    final = {r.key: r.score for r in decay.final_scores(means, "key").collect()}
    for k, ms in series.items():
        assert _same(final[k], _fold(ms)[-1]), k


def test_small_case_with_idle_key(spark):
    # Made-up records as (second, key, value); B is idle in batches 2 and 4.
    rows = [(100, "A", 10.0), (101, "A", 20.0), (101, "B", 100.0), (102, "A", 30.0),
            (106, "A", 10.0), (107, "B", 50.0), (140, "A", 1.0)]
    df = spark.createDataFrame(rows, "sec long, key string, v double")
    batches = {100: 1, 101: 1, 102: 2, 106: 3, 107: 3, 140: 4}
    df = df.withColumn("b", F.udf(lambda s: batches[s], "int")("sec"))
    means = decay.bucket_means(df, "key", F.col("b"), "v")
    got = {(r.key, r.bucket): r.score for r in decay.running_scores(means, "key").collect()}
    assert got[("A", 1)] == pytest.approx(15) and got[("B", 1)] == pytest.approx(100)
    assert got[("A", 2)] == pytest.approx(42)
    assert got[("A", 3)] == pytest.approx(43.6) and got[("B", 3)] == pytest.approx(130)
    assert got[("A", 4)] == pytest.approx(35.88)


def test_constant_price_tends_to_five_times(spark):
    means = spark.createDataFrame([("k", i, 7.0) for i in range(300)], "key string, bucket long, mean double")
    (row,) = decay.final_scores(means, "key").collect()
    assert row.score == pytest.approx(35.0)


def test_a_huge_price_overflows_no_later_score(spark):
    means = [10.0] * 1000 + [1e250] + [10.0] * 3500
    df = spark.createDataFrame([("k", i, m) for i, m in enumerate(means)], "key string, bucket bigint, mean double")
    expected = _fold(means)
    got = {r.bucket: r.score for r in decay.running_scores(df, "key", seconds=1).collect()}
    assert all(_same(got[i], s) for i, s in enumerate(expected)) and len(got) == len(means)
    assert _same(decay.final_scores(df, "key", seconds=1).first().score, expected[-1])


def test_scores_go_on_from_known_ones(spark):
    schema = "key string, bucket bigint, mean double"
    means = spark.createDataFrame([("a", 5, 20.0), ("a", 5000, 30.0), ("b", 1, 7.0)], schema)
    known = spark.createDataFrame([("a", 10.0, 4)], "key string, score double, n bigint")
    got = {(r.key, r.bucket): (r.score, r.score_before, r.n) for r in decay.running_scores(means, "key", known=known).collect()}
    assert got[("a", 5)] == (pytest.approx(28.0), pytest.approx(10.0), 5)
    assert got[("a", 5000)] == (pytest.approx(52.4), pytest.approx(28.0), 6)
    assert got[("b", 1)] == (7.0, None, 1)


def test_stored_block_scores_are_not_put_in_order_again(spark, scratch_dir):
    means = [float(i % 7) for i in range(1500)]
    df = spark.createDataFrame([("k", i, m) for i, m in enumerate(means)], "key string, bucket bigint, mean double")
    path = os.path.join(scratch_dir, "blocks")
    decay.scores_in_blocks(df, "key", seconds=1).write.parquet(path)
    scores = decay.running_scores(spark.read.parquet(path), "key", seconds=1)
    assert "Window" not in scores._jdf.queryExecution().optimizedPlan().toString()
    assert all(_same(r.score, s) for r, s in zip(scores.orderBy("bucket").collect(), _fold(means), strict=True))
