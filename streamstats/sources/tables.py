"""Readers for the Parquet tables the jobs consume.

Only the columns a job selects are read: every reader returns a lazy DataFrame,
so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_ID = ["topic", "kafka_partition", "kafka_offset"]

# Layout of the landed topic: one row per delivered record.
MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("append_ts", T.TimestampType()),
    ]
)

# The training extract: every column a string, as read from a header CSV.
TRAINING_COLUMNS = [
    "listing_code",
    "scrape_date",
    "neigh_id",
    "neigh_name",
    "district_name",
    "price",
    "size_m2",
    "rooms",
    "year",
    "rfd",
    "population",
]
TRAINING_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TRAINING_COLUMNS])


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (one Parquet file or folder)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The landed offer topic (``listing_messages``)."""
    return read_table(spark, folder, "listing_messages")


def read_training_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The all-string training extract (``integrated_listings``)."""
    return read_table(spark, folder, "integrated_listings")


def read_neighborhoods(spark: SparkSession, folder: str) -> DataFrame:
    """The neighborhood registry."""
    return read_table(spark, folder, "neighborhoods")
