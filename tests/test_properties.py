"""Property tests: summary bounds under any split, decay closed form, splits."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamstats.operators import decay, features, frequent

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(
    letters=st.lists(st.sampled_from("AAAABBBCCDEFGH"), min_size=1, max_size=200),
    partitions=st.integers(min_value=1, max_value=6),
    k=st.integers(min_value=1, max_value=4),
)
def test_merged_summary_bound_holds_for_any_split(spark, letters, partitions, k):
    df = spark.createDataFrame([(0, x) for x in letters], "g int, item string").repartition(partitions)
    n = len(letters)
    exact = {x: letters.count(x) for x in set(letters)}
    got = {r.item: r.lower_bound for r in frequent.merge_summaries(df, ["g"], "item", k).collect()}
    assert len(got) <= k
    for item, lb in got.items():
        assert exact[item] - n / (k + 1) <= lb <= exact[item]
    for item, c in exact.items():
        if c > n / (k + 1):
            assert item in got


@SETTINGS
@given(means=st.lists(st.floats(min_value=-1e4, max_value=1e4), min_size=1, max_size=60))
def test_final_score_equals_recurrence(spark, means):
    df = spark.createDataFrame([("k", i, m) for i, m in enumerate(means)], "key string, bucket long, mean double")
    s = None
    for m in means:
        s = m if s is None else 0.8 * s + m
    (row,) = decay.final_scores(df, "key").collect()
    assert math.isclose(row.score, s, rel_tol=1e-9, abs_tol=1e-6)
    assert row.n == len(means)


@SETTINGS
@given(n=st.integers(min_value=1, max_value=400), seed=st.integers(min_value=0, max_value=10_000))
def test_split_is_disjoint_complete_and_repeatable(spark, n, seed):
    df = spark.range(n).withColumnRenamed("id", "price")
    a = features.assign_holdout(df, 0.3, seed)
    rows = a.collect()
    assert len(rows) == n
    again = features.assign_holdout(df, 0.3, seed).collect()
    assert [r.holdout for r in rows] == [r.holdout for r in again]
    held = a.where(F.col("holdout")).count()
    assert 0 <= held <= n
