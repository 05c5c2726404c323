"""Physical plans: pruned scans, bounded top-k, no row-at-a-time Python."""

from __future__ import annotations

import pytest

from streamstats.operators import records
from streamstats.plans import decay, frequent, income, messages, training

BATCH_JOBS = [
    messages.decode_listing_messages,
    messages.message_reject_summary,
    messages.offset_gap_audit,
    messages.unknown_neighborhood_messages,
    frequent.window_neighborhood_counts,
    frequent.arrival_heavy_hitters,
    frequent.hourly_heavy_hitters,
    frequent.daily_frequent_neighborhoods,
    frequent.top_neighborhoods_per_day,
    frequent.sharded_heavy_hitters,
    decay.decayed_score_updates,
    decay.arrival_decayed_scores,
    decay.hourly_price_stats,
    training.type_training_rows,
    training.price_drift_vs_training,
]

DECODING_JOBS = [income.neighborhood_income_nowcast, training.price_drift_vs_training, decay.district_daily_prices]


def _plan(df) -> str:
    """The executed plan; after a run, only AQE's final plan (not the initial one)."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_row_at_a_time_python(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    msgs = spark.read.parquet(f"{small_dir}/listing_messages.parquet")
    plan = _plan(records.valid_messages(msgs))
    assert "ReadSchema: struct<topic:string,kafka_partition:int,kafka_offset:bigint,value:string," in plan
    assert "msg_key" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_deduplication_is_one_shuffle_without_a_sort(spark, small_dir):
    plan = _plan(records.valid_messages(spark.read.parquet(f"{small_dir}/listing_messages.parquet")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Sort" not in plan


@pytest.mark.parametrize("job", DECODING_JOBS, ids=[j.__name__ for j in DECODING_JOBS])
def test_filters_on_decoded_fields_do_not_decode_again(spark, small_dir, job):
    df = job(spark, small_dir)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    messages_read = plan.count("regexp_replace(value")
    assert messages_read and messages_read == plan.count("Generate inline")


def test_price_drift_moves_no_times(spark, small_dir):
    plan = _plan(training.price_drift_vs_training(spark, small_dir))
    assert "ReadSchema: struct<topic:string,kafka_partition:int,kafka_offset:bigint,value:string>" in plan
    assert "event_ts" not in plan and "append_ts" not in plan


def test_district_prices_move_arrival_times_only(spark, small_dir):
    plan = _plan(decay.district_daily_prices(spark, small_dir))
    assert "value:string,append_ts:timestamp>" in plan
    assert "event_ts" not in plan


def test_pruning_uses_group_limits(spark, small_dir):
    df = frequent.hourly_heavy_hitters(spark, small_dir)
    df.collect()
    plan = _plan(df)
    assert plan.count("WindowGroupLimit") >= 2


def test_decay_windows_share_one_shuffle_by_key(spark, small_dir):
    df = decay.decayed_score_updates(spark, small_dir)
    df.collect()
    plan = _plan(df)
    # de-duplicate by id, aggregate buckets, partition by key: three exchanges
    assert plan.count("Exchange hashpartitioning") <= 3
    assert "SinglePartition" not in plan
