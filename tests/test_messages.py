"""Message decoding, quarantine and quality reports against their SQL."""

from __future__ import annotations

import math

import pytest
from compare import assert_same_rows, duckdb_frame
from pyspark.sql import Row
from pyspark.sql import functions as F

from streamstats.operators import records
from streamstats.plans import messages as plan

ORACLES = [
    (plan.decode_listing_messages, plan.DECODED_MESSAGES_SQL),
    (plan.quarantine_bad_messages, plan.REJECTED_MESSAGES_SQL),
    (plan.message_reject_summary, plan.DAILY_REJECT_SUMMARY_SQL),
    (plan.dedupe_redelivered_messages, plan.REDELIVERY_COUNTS_SQL),
    (plan.offset_gap_audit, plan.OFFSET_GAPS_SQL),
    (plan.late_message_report, plan.HOURLY_LATENESS_SQL),
    (plan.unknown_neighborhood_messages, plan.UNKNOWN_NEIGHBORHOODS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_job_matches_sql(spark, medium_dir, job, sql):
    assert_same_rows(job(spark, medium_dir), duckdb_frame(medium_dir, sql))


# Made-up message values covering every decoding rule.
CASES = [
    ("1,A,10.5", ("A", 10.5)),
    ("1,A,10.5,,", ("A", 10.5)),
    (",A,1", ("A", 1.0)),
    ("1,,1", ("", 1.0)),
    ("1, A ,  2.5 ", (" A ", 2.5)),
    ("1,A,1e3", ("A", 1000.0)),
    ("1,A,1.25E3", ("A", 1250.0)),
    ("1,A,NaN", ("A", "nan")),
    ("1,A,-infinity", ("A", float("-inf"))),
    ("1,A", "too_few_fields"),
    ("1,A,", "too_few_fields"),
    ("", "too_few_fields"),
    (",,,", "too_few_fields"),
    ("1,A,2,x", "too_many_fields"),
    ('1,"A,B",2', "too_many_fields"),
    ("L1,N0101,1.250,00", "too_many_fields"),
    ("1,A,abc", "bad_price"),
    ("1,A,€1160", "bad_price"),
    ("1,A,1d", "bad_price"),
    ("1,A,\t5", "bad_price"),
    (None, "null_value"),
]


def test_decoding_rules(spark):
    df = spark.createDataFrame([Row(value=v) for v, _ in CASES], "value string")
    out = records.decode_messages(df).collect()
    for row, (_, expected) in zip(out, CASES):
        if isinstance(expected, str):
            assert row.reason == expected, (row, expected)
            assert row.neighborhood is None and row.price is None
        else:
            assert row.reason is None, row
            assert row.neighborhood == expected[0]
            if expected[1] == "nan":
                assert math.isnan(row.price)
            else:
                assert row.price == expected[1]


def test_valid_and_rejected_partition_the_messages(spark, medium_dir):
    msgs = spark.read.parquet(f"{medium_dir}/listing_messages.parquet")
    valid = records.valid_messages(msgs).select(*records.MESSAGE_ID)
    bad = records.rejected_messages(msgs).select(*records.MESSAGE_ID)
    n_distinct = msgs.select(*records.MESSAGE_ID).distinct().count()
    assert valid.count() + bad.count() == n_distinct
    assert valid.join(bad, records.MESSAGE_ID).count() == 0


def test_copies_sum_to_rows(spark, medium_dir):
    msgs = spark.read.parquet(f"{medium_dir}/listing_messages.parquet")
    total = records.redelivery_counts(msgs).agg(F.sum("copies")).first()[0]
    assert total == msgs.count()


def test_strict_mode_stops_on_bad_record(spark):
    from pyspark.errors import PySparkException

    # Made-up values: one good, one with too many fields.
    df = records.decode_messages(spark.createDataFrame([("1,A,1",), ("1,A,2,x",)], "value string"))
    with pytest.raises(PySparkException) as err:
        records.fail_on_invalid(df).collect()
    assert "too_many_fields" in str(err.value)
    ok = records.decode_messages(spark.createDataFrame([("1,A,1",)], "value string"))
    assert records.fail_on_invalid(ok).count() == 1


def test_many_split_input_gives_the_same_rows(spark, medium_dir, scratch_dir):
    from streamstats.operators import quality

    many = f"{scratch_dir}/messages"
    spark.read.parquet(f"{medium_dir}/listing_messages.parquet").repartition(16).write.parquet(many)
    msgs = spark.read.parquet(many)
    assert_same_rows(records.valid_messages(msgs), duckdb_frame(medium_dir, plan.DECODED_MESSAGES_SQL))
    assert_same_rows(records.rejected_messages(msgs), duckdb_frame(medium_dir, plan.REJECTED_MESSAGES_SQL))
    assert_same_rows(quality.daily_reject_summary(msgs), duckdb_frame(medium_dir, plan.DAILY_REJECT_SUMMARY_SQL))
