"""Made-up edge cases of CSV headers, splits, numbers and model versions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from streamstats.functions.parsing import parse_message_number
from streamstats.operators import features
from streamstats.operators.frequent import merge_summaries
from streamstats.operators.records import decode_messages


def test_split_does_not_depend_on_how_rows_are_stored(spark):
    rows = [("N%d" % (i % 5), float(i % 40)) for i in range(2000)]
    splits = []
    for parts in (1, 7):
        df = spark.createDataFrame(rows, "neigh string, price double").repartition(parts)
        held = features.assign_holdout(df, 0.3, seed=5).where("holdout").groupBy("neigh", "price").count()
        splits.append(sorted(map(tuple, held.collect())))
    assert splits[0] == splits[1]
    assert 0.25 < sum(n for *_, n in splits[0]) / 2000 < 0.35
    assert any(0 < n < 10 for *_, n in splits[0])  # equal rows go both ways


def test_signed_specials_have_a_value_and_newlines_do_not(spark):
    values = spark.createDataFrame([("-nan",), ("-Infinity",), ("5\n",)], "v string").select(parse_message_number("v"))
    nan, low, broken = (row[0] for row in values.collect())
    assert nan != nan and low == float("-inf") and broken is None
    rows = decode_messages(spark.createDataFrame([("L1,N1,-nan",), ("L1,N1,+NaN",), ("L1,N1,-Infinity",)], "value string")).collect()
    assert all(r.reason is None and r.price is not None for r in rows)


def test_summaries_keep_utc_hours_apart_at_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        hours = spark.sql("SELECT timestamp_seconds(1792886400 + 3600 * id) AS hour, 'N1' AS item FROM range(3)")
        assert merge_summaries(hours, ["hour"], "item", 2).select(F.unix_seconds("hour")).distinct().count() == 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
