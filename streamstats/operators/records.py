"""Decode, validate and de-duplicate delimited offer messages.

A message value is ``<listing code>,<neighborhood>,<price>`` with no quoting.
Trailing commas are dropped, then the value must split into exactly three
fields and the third, spaces trimmed, must be a decimal or exponent number,
NaN or Infinity. Invalid messages are not fatal: they keep a reason and go to a
quarantine, so jobs continue past bad records.

A landed record is identified by (topic, kafka_partition, kafka_offset) and its
redelivered copies are identical rows. De-duplicating is one shuffle on that id,
which spreads evenly however skewed the neighborhoods are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamstats.functions.parsing import (
    is_message_number,
    parse_message_number,
    split_record,
    trim_spaces,
)
from streamstats.sources.tables import MESSAGE_ID

# Reject reasons, in the order they are checked.
NULL_VALUE = "null_value"
TOO_FEW_FIELDS = "too_few_fields"
TOO_MANY_FIELDS = "too_many_fields"
BAD_PRICE = "bad_price"
REJECT_REASONS = [NULL_VALUE, TOO_FEW_FIELDS, TOO_MANY_FIELDS, BAD_PRICE]

N_FIELDS = 3

DECODED_COLUMNS = MESSAGE_ID + ["listing_code", "neighborhood", "price", "event_ts", "append_ts"]
REJECT_COLUMNS = MESSAGE_ID + ["value", "reason", "append_ts"]


def _reason(value: Column, parts: Column, price_text: Column) -> Column:
    n = F.size(parts)
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(n < N_FIELDS, F.lit(TOO_FEW_FIELDS))
        .when(n > N_FIELDS, F.lit(TOO_MANY_FIELDS))
        .when(~is_message_number(price_text), F.lit(BAD_PRICE))
    )


def reject_reason(value: str | Column = "value") -> Column:
    """First failing rule for a message value, or null when it decodes."""
    v = F.col(value) if isinstance(value, str) else value
    parts = split_record(v)
    return _reason(v, parts, trim_spaces(F.get(parts, 2)))


def decode_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add listing_code, neighborhood, price and reason to every row.

    Fields 1 and 2 are kept verbatim (no trimming, case kept, empty allowed).
    The typed fields are null when ``reason`` is set. The split and the rules
    are evaluated once per row, as columns, and the fields read from them. The
    new columns come out of a generator, so that a filter on them is applied to
    their values: it would otherwise move below and decode every row once more.
    """
    staged = messages.withColumn("_parts", split_record(value))
    staged = staged.withColumn("_price_text", trim_spaces(F.get(F.col("_parts"), 2)))
    staged = staged.withColumn("_reason", _reason(F.col(value), F.col("_parts"), F.col("_price_text")))
    ok = F.col("_reason").isNull()
    fields = F.struct(
        F.col("_reason").alias("reason"),
        F.when(ok, F.get(F.col("_parts"), 0)).alias("listing_code"),
        F.when(ok, F.get(F.col("_parts"), 1)).alias("neighborhood"),
        F.when(ok, parse_message_number("_price_text")).alias("price"),
    )
    return staged.select(*messages.columns, F.inline(F.array(fields)))


def fail_on_invalid(decoded: DataFrame) -> DataFrame:
    """Strict mode: stop the job at the first message that does not decode.

    The default is to quarantine instead; this is for callers that prefer a
    failed job to a partial result.
    """
    bad = F.col("reason").isNotNull()
    error = F.raise_error(F.concat(F.lit("undecodable message ("), F.col("reason"), F.lit("): "), F.coalesce(F.col("value"), F.lit("null"))))
    return decoded.where(F.when(bad, error).otherwise(F.lit(True)))


def distinct_records(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per record id; copies are identical, so any one is kept.

    Rows are hash-partitioned on the id first: copies are rare, so combining
    them before the shuffle would save little, while de-duplicating after it
    spreads the work over every partition. The id is uniform, so no partition
    is hot however skewed the other columns are.
    """
    key = key or MESSAGE_ID
    return df.repartition(*key).distinct()


def _decoded_distinct(messages: DataFrame, columns: list[str], keep) -> DataFrame:
    """De-duplicate by record id, decode, and keep the rows ``keep`` selects.

    Raw values are shuffled on the id: they are no larger than the fields decoded
    from them, and each record is then decoded once, on every core. Copies are
    identical, so times that ``columns`` leaves out are neither moved nor compared.
    """
    raw = messages.select(*MESSAGE_ID, "value", *[c for c in ("event_ts", "append_ts") if c in columns])
    return decode_messages(distinct_records(raw)).where(keep).select(*columns)


def valid_messages(messages: DataFrame, columns: list[str] = DECODED_COLUMNS) -> DataFrame:
    """Distinct messages that decode, with their typed fields and timestamps or only the ``columns`` named."""
    return _decoded_distinct(messages, columns, F.col("reason").isNull())


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages that fail decoding, with the first reason that applies."""
    return _decoded_distinct(messages, REJECT_COLUMNS, F.col("reason").isNotNull())


def write_decoded(messages: DataFrame, out_dir: str) -> None:
    """Decode every distinct message once and write it, split by outcome.

    One pass writes a table partitioned by ``valid``: ``valid=true`` holds the
    typed records, ``valid=false`` the quarantine with its reasons.
    """
    columns = DECODED_COLUMNS + ["value", "reason"]
    distinct = _decoded_distinct(messages, columns, F.lit(True))
    distinct.withColumn("valid", F.col("reason").isNull()).write.partitionBy("valid").parquet(out_dir)


def read_decoded(spark, out_dir: str) -> DataFrame:
    """Typed records written by ``write_decoded``."""
    return spark.read.parquet(out_dir).where(F.col("valid").cast("boolean")).select(*DECODED_COLUMNS)


def read_quarantine(spark, out_dir: str) -> DataFrame:
    """Quarantined messages written by ``write_decoded``."""
    return spark.read.parquet(out_dir).where(~F.col("valid").cast("boolean")).select(*REJECT_COLUMNS)


def redelivery_counts(messages: DataFrame) -> DataFrame:
    """One row per landed record with all its columns and ``copies``.

    Rows are hash-partitioned on the record id and counted there; the id is
    uniform, so the work spreads evenly.
    """
    others = [c for c in messages.columns if c not in MESSAGE_ID]
    return (
        messages.repartition(*MESSAGE_ID)
        .groupBy(*MESSAGE_ID)
        .agg(
            *[F.any_value(c).alias(c) for c in others],
            F.count(F.lit(1)).alias("copies"),
        )
    )
