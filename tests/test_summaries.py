"""Stored hourly summaries against plain counts of made-up records."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

from compare import duckdb_frame
from pyspark.sql import functions as F

from streamstats.functions.time import utc_day
from streamstats.operators import summaries
from streamstats.plans import frequent
from streamstats.plans.messages import DECODED_MESSAGES_CTE

START = dt.datetime(2026, 2, 26, tzinfo=dt.timezone.utc)  # a Thursday
COUNTERS = 4


def _records(spark, rows):
    return spark.createDataFrame([(START + dt.timedelta(hours=h), item) for h, item in rows], "ts timestamp, item string")


def _check(periods, truth, k):
    """Every bound holds, and every item above its share is there."""
    for start, counts in truth.items():
        row = periods[start]
        n = sum(counts.values())
        bounds = {i.item: i.lower_bound for i in row["items"] or []}
        assert row.n_records == n and len(bounds) <= k
        assert all(1 <= low <= counts[item] <= low + n / (k + 1) for item, low in bounds.items())
        assert {item for item, c in counts.items() if c > n / (k + 1)} <= set(bounds)


def test_bounds_hold_after_every_roll_up(spark, scratch_dir):
    draw = random.Random(5)
    rows = [(draw.randrange(24 * 9), draw.choice("aaaabbbcc" + "defghijklmnop")) for _ in range(4000)]
    table = os.path.join(scratch_dir, "hours")
    for part in (rows[:100], [r for r in rows if r[0] < 100], [r for r in rows if r[0] >= 100]):  # some hours twice
        summaries.store_hours(_records(spark, part), table, "ts", "item", COUNTERS)
    # The first hours were stored from a few records and again from all.
    days = summaries.roll_up(summaries.read_hours(spark, table), utc_day("start"), COUNTERS)
    weeks = summaries.roll_up(days, F.trunc("start", "week"), COUNTERS)
    by_day, by_week = {}, {}
    for hour, item in rows:
        day = (START + dt.timedelta(hours=hour)).date()
        by_day.setdefault(day, Counter())[item] += 1
        by_week.setdefault(day - dt.timedelta(days=day.weekday()), Counter())[item] += 1
    _check({r.start: r for r in days.collect()}, by_day, COUNTERS)
    _check({r.start: r for r in weeks.collect()}, by_week, COUNTERS)


def test_empty_and_undated_records(spark, scratch_dir):
    table = os.path.join(scratch_dir, "hours")
    rows = spark.createDataFrame([(None, "a")], "ts timestamp, item string")
    summaries.store_hours(rows, table, "ts", "item", COUNTERS)
    assert summaries.read_hours(spark, table).isEmpty()


def test_listing_codes_of_days_and_weeks(spark, medium_dir, scratch_dir):
    table = os.path.join(scratch_dir, "listing-hours")
    first = frequent.roll_up_listing_summaries(spark, medium_dir, table).collect()
    again = frequent.roll_up_listing_summaries(spark, medium_dir, table).collect()  # replaces every hour
    assert sorted(first) == sorted(again)
    counts = duckdb_frame(
        medium_dir,
        f"""WITH {DECODED_MESSAGES_CTE}, p AS (SELECT unnest(['day', 'week']) AS period, * FROM valid WHERE listing_code <> '')
        SELECT period, date_trunc(period, timezone('UTC', append_ts))::DATE AS s, listing_code, count(*) AS n FROM p GROUP BY ALL""",
    )
    true = {(r.period, r.s.date(), r.listing_code): r.n for r in counts.itertuples()}
    totals = Counter()
    for (period, start, _), n in true.items():
        totals[period, start] += n
    got = {(r.period, r.period_start, r.listing_code): r for r in first}
    for key, r in got.items():
        assert r.n_period == totals[key[:2]] and 1 <= r.lower_bound <= true[key] <= r.lower_bound + r.n_period / 1001
    assert all(key in got for key, n in true.items() if n > totals[key[:2]] / 1001)
