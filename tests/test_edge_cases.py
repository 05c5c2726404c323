"""Small made-up cases for edge behaviour of the quality and upsert operators."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from streamstats.operators import quality, upsert
from streamstats.sources.tables import MESSAGES_SCHEMA

TS = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _messages(spark, ids):
    # Made-up landed records: only the ids matter here; one is redelivered.
    rows = [(t, p, o, None, f"L{o},N0101,1", TS, TS) for t, p, o in ids]
    return spark.createDataFrame(rows, MESSAGES_SCHEMA)


def test_offset_gaps_on_odd_partitions(spark):
    ids = [("t", 0, o) for o in [5, 6, 7, 10, 11, 15]]  # runs 8-9 and 12-14 missing
    ids += [("t", 0, 6)]  # a copy
    ids += [("t", 1, 3)]  # a partition with one offset
    ids += [("u", 0, o) for o in [0, 2, 4, 6]]  # every other offset
    got = {(r.topic, r.kafka_partition): r for r in quality.offset_gaps(_messages(spark, ids)).collect()}
    a = got[("t", 0)]
    assert (a.min_offset, a.max_offset, a.n_records, a.n_missing, a.n_gaps) == (5, 15, 6, 5, 2)
    b = got[("t", 1)]
    assert (b.n_records, b.n_missing, b.n_gaps) == (1, 0, 0)
    c = got[("u", 0)]
    assert (c.n_records, c.n_missing, c.n_gaps) == (4, 3, 3)


def test_offset_gaps_in_long_histories(spark):
    """Runs that cross or end at multiples of 64, from rows combined before one small shuffle."""
    ids = [("t", 0, o) for o in [*range(60, 130), 191, 192, 256, 320, 321]]  # 130-190, 193-255 and 257-319 missing
    gaps = quality.offset_gaps(_messages(spark, ids))
    (a,) = gaps.collect()
    assert (a.min_offset, a.max_offset, a.n_records, a.n_missing, a.n_gaps) == (60, 321, 75, 187, 3)
    plan = gaps._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Repartition" not in plan


def test_unknown_keys_and_fixable(spark):
    registry = spark.createDataFrame([("N0101",), ("N0202",)], "neigh_id string")
    # Made-up neighborhood values as they might arrive on the topic.
    values = ["N0101", " N0101", "n0202 ", "", "Sant Martí", "N1101"]
    valid = spark.createDataFrame([(v, TS) for v in values], "neighborhood string, append_ts timestamp")
    got = {r.neighborhood: r.fixable for r in quality.unknown_keys(valid, registry).collect()}
    assert got == {" N0101": True, "n0202 ": True, "": False, "Sant Martí": False, "N1101": False}


def test_totals_finish_a_merge_that_failed_half_way(spark, scratch_dir):
    """Made-up counts; the first merge wrote its day and a part without its marker, then died."""
    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    counts = spark.createDataFrame([(first, "A", 2), (first, "B", 1), (second, "A", 3)], "day date, neighborhood string, n long")
    upsert._days(spark, scratch_dir).add(0, counts.where(F.col("day") == first).select("day").distinct())
    half = os.path.join(scratch_dir, "totals", "000000000000-000000000000-dead")
    counts.selectExpr("neighborhood AS key", "n AS n_total", "day AS first_day", "day AS last_day").write.parquet(half)
    os.rename(os.path.join(half, "_SUCCESS"), os.path.join(half, "_half"))
    for _ in range(2):
        upsert.merge_days(spark, scratch_dir, counts, key="neighborhood")
    assert {r.day for r in upsert.merged_days(spark, scratch_dir).collect()} == {first, second}
    totals = {r.key: (r.n_total, r.first_day, r.last_day) for r in upsert.read_totals(spark, scratch_dir).collect()}
    assert totals == {"A": (5, first, second), "B": (1, first, first)}
