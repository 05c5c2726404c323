"""Day and hour buckets are UTC (or wall-clock for zone-less input) in any session zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamstats.plans import decay, frequent, messages

JOBS = [
    frequent.hourly_heavy_hitters,
    frequent.hourly_event_type_heavy_hitters,
    decay.decayed_snapshot_daily,
    decay.user_daily_decayed_value,
    messages.message_reject_summary,
]


def _instants(df):
    cols = [
        F.unix_micros(f.name).alias(f.name) if f.dataType.typeName() == "timestamp" else F.col(f.name)
        for f in df.schema.fields
    ]
    return sorted(map(repr, df.select(*cols).collect()))


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_results_do_not_depend_on_session_zone(spark, small_dir, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _instants(job(spark, small_dir))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        local = _instants(job(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == local
