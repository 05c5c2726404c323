"""Jobs over the landed offer topic: decoding, quarantine and quality reports.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame. The SQL constants state the same results in DuckDB over views named
after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamstats.operators import quality, records
from streamstats.sources.tables import read_messages, read_neighborhoods
from streamstats.sources.workspace import run_folder

# Decoding, stated once for the SQL below: distinct messages with their fields
# and the first reject reason (null when the message decodes).
DECODED_MESSAGES_CTE = r"""
msg AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, value, event_ts, append_ts
        FROM listing_messages),
parts AS (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM msg),
decoded AS (
  SELECT *, CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN len(f) < 3 THEN 'too_few_fields'
      WHEN len(f) > 3 THEN 'too_many_fields'
      WHEN NOT (regexp_full_match(trim(f[3], ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                OR regexp_full_match(trim(f[3], ' '), '(?i)[+-]?(nan|infinity)')) THEN 'bad_price'
    END AS reason
  FROM parts),
valid AS (
  SELECT topic, kafka_partition, kafka_offset, f[1] AS listing_code, f[2] AS neighborhood,
         TRY_CAST(trim(f[3], ' ') AS DOUBLE) AS price, event_ts, append_ts
  FROM decoded WHERE reason IS NULL)
"""

DECODED_MESSAGES_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT * FROM valid
"""

REJECTED_MESSAGES_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT topic, kafka_partition, kafka_offset, value, reason, append_ts
FROM decoded WHERE reason IS NOT NULL
"""

DAILY_REJECT_SUMMARY_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
rows_per_day AS (SELECT CAST(timezone('UTC', append_ts) AS DATE) AS day, count(*) AS n_rows
                 FROM listing_messages GROUP BY 1)
SELECT r.day, r.n_rows, count(*) AS n_messages,
       count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason = 'null_value') AS n_null_value,
       count(*) FILTER (WHERE reason = 'too_few_fields') AS n_too_few_fields,
       count(*) FILTER (WHERE reason = 'too_many_fields') AS n_too_many_fields,
       count(*) FILTER (WHERE reason = 'bad_price') AS n_bad_price
FROM decoded d JOIN rows_per_day r ON CAST(timezone('UTC', d.append_ts) AS DATE) = r.day
GROUP BY r.day, r.n_rows
"""

REDELIVERY_COUNTS_SQL = """
SELECT topic, kafka_partition, kafka_offset, msg_key, value, event_ts, append_ts, count(*) AS copies
FROM listing_messages
GROUP BY ALL
"""

OFFSET_GAPS_SQL = """
WITH ids AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM listing_messages),
prev AS (SELECT *, lag(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS p
         FROM ids)
SELECT topic, kafka_partition, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       count(*) AS n_records,
       max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS n_missing,
       count(*) FILTER (WHERE p IS NOT NULL AND kafka_offset > p + 1) AS n_gaps
FROM prev GROUP BY topic, kafka_partition
"""

HOURLY_LATENESS_SQL = """
WITH r AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, event_ts, append_ts FROM listing_messages),
d AS (SELECT *, (epoch_us(append_ts) - epoch_us(event_ts)) / 1e6 AS delay FROM r)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', append_ts))) AS hour_start,
       count(*) AS n_records,
       count(*) FILTER (WHERE event_ts IS NULL) AS n_no_event_time,
       count(*) FILTER (WHERE delay > 60) AS n_late,
       count(*) FILTER (WHERE delay > 86400) AS n_very_late,
       count(*) FILTER (WHERE delay < 0) AS n_ahead,
       max(delay) AS max_delay_seconds
FROM d GROUP BY 1
"""

UNKNOWN_NEIGHBORHOODS_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
agg AS (SELECT neighborhood, count(*) AS n_messages, min(append_ts) AS first_seen,
               max(append_ts) AS last_seen
        FROM valid GROUP BY neighborhood)
SELECT neighborhood, n_messages, first_seen, last_seen,
       upper(trim(neighborhood, ' ')) IN (SELECT neigh_id FROM neighborhoods) AS fixable
FROM agg
WHERE neighborhood NOT IN (SELECT neigh_id FROM neighborhoods)
"""


def decode_listing_messages(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Valid offers as typed records, one per distinct message.

    The job writes the typed records and the quarantine of messages that do not
    decode in one pass, then returns the typed records.
    """
    out = out_dir or run_folder(spark, "decoded-messages")
    records.write_decoded(read_messages(spark, folder), out)
    return records.read_decoded(spark, out)


def quarantine_bad_messages(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Distinct messages that do not decode, with the reason, from the written quarantine."""
    out = out_dir or run_folder(spark, "decoded-messages")
    records.write_decoded(read_messages(spark, folder), out)
    return records.read_quarantine(spark, out)


def message_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts of rows, distinct messages, valid messages and rejects by reason."""
    return quality.daily_reject_summary(read_messages(spark, folder))


def dedupe_redelivered_messages(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One row per landed record with the number of copies landed, written to a table."""
    out = out_dir or run_folder(spark, "deduplicated-messages")
    records.redelivery_counts(read_messages(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def offset_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Offset coverage and missing offsets per topic partition."""
    return quality.offset_gaps(read_messages(spark, folder))


def late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of arrival, how many distinct records came late or ahead."""
    return quality.hourly_lateness(read_messages(spark, folder))


def ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily quantiles of the arrival delay."""
    return quality.daily_delay_quantiles(read_messages(spark, folder))


def unknown_neighborhood_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Neighborhood values on valid offers that are not registry codes."""
    valid = records.valid_messages(read_messages(spark, folder))
    return quality.unknown_keys(valid, read_neighborhoods(spark, folder))
