"""CSV round trips and idempotent daily upserts."""

from __future__ import annotations

import datetime as dt
import math
import os

from compare import assert_same_rows, duckdb_frame
from pyspark.sql import functions as F

from streamstats.operators import upsert
from streamstats.plans import sinks


def test_decoded_csv_reads_back_exactly(spark, medium_dir):
    got = sinks.append_decoded_csv(spark, medium_dir)
    expected = duckdb_frame(medium_dir, sinks.DECODED_CSV_SQL)
    # An empty neighborhood may come back as null; compare it as empty.
    got = got.withColumn("neighborhood", F.coalesce("neighborhood", F.lit("")))
    assert_same_rows(got, expected, rel=0.0, abs_tol=0.0)


def test_upsert_totals_and_idempotence(spark, medium_dir, scratch_dir):
    table = os.path.join(scratch_dir, "totals")
    got = sinks.upsert_neighborhood_counts(spark, medium_dir, table)
    assert_same_rows(got, duckdb_frame(medium_dir, sinks.RUNNING_TOTALS_SQL), rel=0.0, abs_tol=0.0)
    day = spark.createDataFrame([(dt.date(2030, 1, 1), "A", 5)], "day date, neighborhood string, n long")
    for _ in range(2):  # the second time changes nothing
        upsert.merge_days(spark, table, day, key="neighborhood")
    totals = {r.key: r.n_total for r in upsert.read_totals(spark, table).collect()}
    assert totals["A"] == 5
