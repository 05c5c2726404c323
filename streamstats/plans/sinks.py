"""Jobs that write: CSV export of valid offers and daily upserted totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamstats.functions.time import utc_day
from streamstats.operators import records, upsert
from streamstats.plans.messages import DECODED_MESSAGES_CTE
from streamstats.sources.csv import append_csv, read_csv
from streamstats.sources.tables import read_messages
from streamstats.sources.workspace import checkpoint_root, run_folder

DECODED_CSV_SCHEMA = T.StructType(
    [T.StructField("neighborhood", T.StringType()), T.StructField("price", T.DoubleType())]
)

DECODED_CSV_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT neighborhood, price FROM valid
"""

RUNNING_TOTALS_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT neighborhood, count(*) AS n_total,
       min(CAST(timezone('UTC', append_ts) AS DATE)) AS first_day,
       max(CAST(timezone('UTC', append_ts) AS DATE)) AS last_day
FROM valid GROUP BY neighborhood
"""


def export_valid_offers(valid: DataFrame, folder: str) -> None:
    """Append (neighborhood, price) of valid offers to a CSV folder with a header."""
    append_csv(valid.select("neighborhood", "price"), folder)


def append_decoded_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export valid offers to a new CSV folder and read the folder back."""
    out = run_folder(spark, "decoded-csv")
    export_valid_offers(records.valid_messages(read_messages(spark, folder)), out)
    return read_csv(spark, out, DECODED_CSV_SCHEMA)


def upsert_neighborhood_counts(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Merge each arrival day's valid-offer counts into running totals per neighborhood.

    All days are merged at once; those merged by an earlier run are skipped.
    """
    checkpoint_root(spark)
    table_dir = table_dir or run_folder(spark, "neighborhood-totals")
    valid = records.valid_messages(read_messages(spark, folder))
    daily = valid.groupBy(utc_day("append_ts").alias("day"), "neighborhood").agg(F.count(F.lit(1)).alias("n"))
    upsert.merge_days(spark, table_dir, daily.checkpoint(), key="neighborhood")
    return upsert.read_totals(spark, table_dir).withColumnRenamed("key", "neighborhood")
