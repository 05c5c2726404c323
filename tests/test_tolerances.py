"""Results stated by tolerances rather than exact values."""

from __future__ import annotations

import bisect
import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamstats.functions.time import utc_day
from streamstats.operators import quality
from streamstats.plans import messages


def test_delay_quantiles_within_rank_error(spark, medium_dir):
    got = {r.day: r for r in messages.ingest_lag_quantiles(spark, medium_dir).collect()}
    delays = (
        quality.record_delays(spark.read.parquet(f"{medium_dir}/listing_messages.parquet"))
        .where(F.col("event_ts").isNotNull())
        .select(utc_day("append_ts").alias("day"), "delay_s")
        .collect()
    )
    by_day = {}
    for r in delays:
        by_day.setdefault(r.day, []).append(r.delay_s)
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        row = got[day]
        assert row.n_records == len(values)
        for q, v in [(0.5, row.p50_delay_s), (0.95, row.p95_delay_s), (0.99, row.p99_delay_s)]:
            assert values[0] <= v <= values[-1]
            share = bisect.bisect_right(values, v) / len(values)
            assert q - 0.01 <= share <= q + 0.01, (day, q, share)


def test_weekly_rent_quantiles_within_rank_error(spark, medium_dir):
    from streamstats.operators.records import valid_messages
    from streamstats.plans import decay

    got = {(r.week_start, r.neighborhood): r for r in decay.weekly_rent_quantiles(spark, medium_dir).collect()}
    valid = valid_messages(spark.read.parquet(f"{medium_dir}/listing_messages.parquet")).where(~F.isnan("price"))
    rows = valid.select(utc_day("append_ts").alias("day"), "neighborhood", "price").collect()
    groups = {}
    for r in rows:
        monday = r.day - dt.timedelta(days=r.day.weekday())
        groups.setdefault((monday, r.neighborhood), []).append(r.price)
    assert set(got) == set(groups)
    for key, prices in groups.items():
        prices.sort()
        g = got[key]
        assert g.n_records == len(prices)
        for q, v in [(0.25, g.p25_price), (0.5, g.p50_price), (0.75, g.p75_price)]:
            assert prices[0] <= v <= prices[-1]
            if len(prices) >= 100:
                # With tied prices, some rank held by v must lie within q +/- 0.01.
                below = bisect.bisect_left(prices, v) / len(prices)
                upto = bisect.bisect_right(prices, v) / len(prices)
                assert below <= q + 0.01 and upto >= q - 0.01, (key, q, below, upto)
