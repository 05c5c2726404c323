"""Training samples, features and the ridge model against SQL and tolerances."""

from __future__ import annotations

import math
import os

import pytest
from compare import assert_same_rows, duckdb_frame
from pyspark.sql import Row
from pyspark.sql import functions as F

from streamstats.operators import features
from streamstats.plans import income
from streamstats.plans import training as plan
from streamstats.sources.tables import read_training_extract

ORACLES = [
    (plan.type_training_rows, plan.TYPED_SAMPLES_SQL),
    (plan.training_reject_summary, plan.TRAINING_OUTCOMES_SQL),
    (plan.training_duplicate_rows, plan.DUPLICATE_ROWS_SQL),
    (plan.neighborhood_index, plan.CATEGORY_INDEX_SQL),
    (plan.price_scaler_stats, plan.SCALER_STATS_SQL),
    (plan.feature_vectors, plan.FEATURE_ROWS_SQL),
    (plan.ridge_coefficients, plan.RIDGE_COEFFICIENTS_SQL),
    (plan.unseen_neighborhood_report, plan.UNSEEN_NEIGHBORHOODS_SQL),
    (plan.price_drift_vs_training, plan.PRICE_DRIFT_SQL),
    (plan.untrained_registry_neighborhoods, plan.UNTRAINED_REGISTRY_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_job_matches_sql(spark, medium_dir, job, sql):
    assert_same_rows(job(spark, medium_dir), duckdb_frame(medium_dir, sql))


def test_number_rules(spark):
    # Made-up extract rows covering each outcome.
    rows = [
        ("A", "1250", "112.4", "ok"),
        ("A", " 1.250", "90", "ok"),
        ("A", None, "90", "price_null"),
        ("A", "n/d", "90", "price_bad"),
        ("A", "NaN", "90", "price_bad"),
        ("A", "100", None, "rfd_null"),
        ("A", "100", "112,4", "rfd_bad"),
        ("A", "100", "Infinity", "rfd_bad"),
    ]
    df = spark.createDataFrame(rows, "neigh_id string, price string, rfd string, want string")
    got = df.withColumn("got", features.training_outcome()).collect()
    assert [r.got for r in got] == [r.want for r in got]
    typed = features.typed_samples(df).collect()
    assert [(r.price, r.rfd) for r in typed] == [(1250.0, 112.4), (1.25, 90.0)]


def _small_training_frames(spark):
    # Made-up samples: four neighborhoods, and hold-out rows with an unseen and a null one.
    train = spark.createDataFrame(
        [("A", 100.0, 80.0), ("A", 200.0, 90.0), ("A", 300.0, 103.0), ("B", 150.0, 120.0),
         ("B", 250.0, 128.0), ("C", 400.0, 60.0), ("C", 500.0, 72.0), ("D", 350.0, 150.0)],
        "neigh string, price double, rfd double",
    )
    test = spark.createDataFrame(
        [Row(neigh="A", price=250.0, rfd=95.0), Row(neigh="D", price=350.0, rfd=149.0),
         Row(neigh="Z", price=250.0, rfd=100.0), Row(neigh=None, price=250.0, rfd=100.0)],
        "neigh string, price double, rfd double",
    )
    return train, test


def test_split_within_tolerance_and_repeatable(spark, medium_dir):
    split = plan.split_training_rows(spark, medium_dir)
    n = split.count()
    held = split.where("holdout").count()
    assert abs(held - 0.3 * n) <= 4 * math.sqrt(0.21 * n)
    assert held == plan.split_training_rows(spark, medium_dir).where("holdout").count()


def test_batch_scores_follow_the_model(spark, medium_dir):
    scored = plan.score_messages_batch(spark, medium_dir)
    assert scored.columns == ["topic", "kafka_partition", "kafka_offset", "neighborhood", "price", "rfd_pred"]
    n_valid = plan.records.valid_messages(spark.read.parquet(f"{medium_dir}/listing_messages.parquet")).count()
    assert scored.count() == n_valid
    nan_prices = scored.where(F.isnan("price"))
    assert nan_prices.where(~F.isnan("rfd_pred")).count() == 0
    summary = plan.hourly_prediction_summary(spark, medium_dir)
    assert summary.agg(F.sum("n_predictions")).first()[0] == n_valid


def test_training_quarantine_matches_sql(spark, medium_dir):
    assert_same_rows(plan.training_quarantine(spark, medium_dir), duckdb_frame(medium_dir, plan.TRAINING_QUARANTINE_SQL))
