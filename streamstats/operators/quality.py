"""Data-quality reports over the landed topic.

All reports work on distinct records: one shuffle on the record id removes
redelivered copies, then small aggregations per day, hour or topic partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamstats.functions.time import seconds_between, utc_day, utc_hour
from streamstats.operators.records import (
    BAD_PRICE,
    NULL_VALUE,
    TOO_FEW_FIELDS,
    TOO_MANY_FIELDS,
    reject_reason,
)
from streamstats.sources.tables import MESSAGE_ID

PARTITION_KEY = ["topic", "kafka_partition"]


def daily_reject_summary(messages: DataFrame) -> DataFrame:
    """Per UTC day of arrival: rows landed, distinct messages, valid and rejects.

    Each row's reason is evaluated once; rows then collapse to one per record
    with its copy count, and a small aggregation per day counts them.
    """
    raw = messages.select(*MESSAGE_ID, "value", "append_ts").repartition(*MESSAGE_ID)
    per_row = raw.select(*MESSAGE_ID, "append_ts", reject_reason("value").alias("reason"))
    per_record = (
        per_row.groupBy(*MESSAGE_ID)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.any_value("reason").alias("reason"),
            F.any_value("append_ts").alias("append_ts"),
        )
    )
    reason = F.col("reason")

    def n_reason(code: str):
        return F.count_if(reason == F.lit(code))

    return (
        per_record.groupBy(utc_day("append_ts").alias("day"))
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_messages"),
            F.count_if(reason.isNull()).alias("n_valid"),
            n_reason(NULL_VALUE).alias("n_null_value"),
            n_reason(TOO_FEW_FIELDS).alias("n_too_few_fields"),
            n_reason(TOO_MANY_FIELDS).alias("n_too_many_fields"),
            n_reason(BAD_PRICE).alias("n_bad_price"),
        )
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, records present, offsets and runs missing.

    Offsets are kept as bits, 64 to a word, and combined before the shuffle, so
    copies vanish and a long history stays small. A run of present offsets starts
    at every bit whose predecessor is not set; all runs but a partition's first
    close one gap. The last offset of a word is also passed on to the next word,
    so no task needs the words of a whole partition.
    """
    offset, passed_on = F.col("kafka_offset"), F.col("_passed_on")
    place = offset.bitwiseAND(F.lit(63))
    words = F.when(place == 63, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    own = F.when(passed_on == 0, offset)
    bit = F.when(passed_on == 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), place.cast("int")))
    present = (
        messages.select(*PARTITION_KEY, "kafka_offset", F.explode(words).alias("_passed_on"))
        .groupBy(*PARTITION_KEY, (F.shiftright(offset, 6) + passed_on).alias("_word"))
        .agg(
            F.bit_or(bit).alias("_bits"),
            F.max(passed_on.cast("bigint")).alias("_before"),
            F.min(own).alias("_min"),
            F.max(own).alias("_max"),
        )
        .where("_bits is not null")
    )
    bits = F.col("_bits")
    preceded = F.shiftleft(bits, 1).bitwiseOR(F.col("_before"))
    return (
        present.groupBy(*PARTITION_KEY)
        .agg(
            F.min("_min").alias("min_offset"),
            F.max("_max").alias("max_offset"),
            F.sum(F.bit_count(bits)).alias("n_records"),
            F.sum(F.bit_count(bits.bitwiseAND(F.bitwise_not(preceded)))).alias("n_run_starts"),
        )
        .select(
            *PARTITION_KEY,
            "min_offset",
            "max_offset",
            "n_records",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records")).alias("n_missing"),
            (F.col("n_run_starts") - 1).alias("n_gaps"),
        )
    )


def record_delays(messages: DataFrame) -> DataFrame:
    """Distinct records with ``delay_s`` = append_ts - event_ts in seconds."""
    return (
        messages.select(*MESSAGE_ID, "event_ts", "append_ts")
        .repartition(*MESSAGE_ID)
        .dropDuplicates(MESSAGE_ID)
        .withColumn("delay_s", seconds_between("append_ts", "event_ts"))
    )


def hourly_lateness(messages: DataFrame, late_s: float = 60.0, very_late_s: float = 86_400.0) -> DataFrame:
    """Per UTC hour of arrival: records, missing producer time, late, very late, ahead."""
    d = F.col("delay_s")
    return (
        record_delays(messages)
        .groupBy(utc_hour("append_ts").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_if(F.col("event_ts").isNull()).alias("n_no_event_time"),
            F.count_if(d > late_s).alias("n_late"),
            F.count_if(d > very_late_s).alias("n_very_late"),
            F.count_if(d < 0).alias("n_ahead"),
            F.max(d).alias("max_delay_seconds"),
        )
    )


def daily_delay_quantiles(
    messages: DataFrame,
    levels: tuple[float, ...] = (0.5, 0.95, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate arrival-delay quantiles per UTC day of arrival.

    ``percentile_approx`` keeps a mergeable sketch per day, so busy days do not
    gather their delays in one task; its rank error is at most 1/accuracy.
    """
    q = F.percentile_approx("delay_s", list(levels), accuracy)
    out = (
        record_delays(messages)
        .where(F.col("event_ts").isNotNull())
        .groupBy(utc_day("append_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_records"), q.alias("q"))
    )
    names = [f"p{round(level * 100)}_delay_s" for level in levels]
    return out.select("day", "n_records", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def unknown_keys(
    valid: DataFrame,
    registry: DataFrame,
    key: str = "neighborhood",
    registry_key: str = "neigh_id",
) -> DataFrame:
    """Key values on valid records that are not registry codes.

    Records are first reduced to one row per key value, so the registry joins
    against a small table; ``fixable`` tells whether trimming spaces and
    upper-casing would give a known code.
    """
    codes = registry.select(F.col(registry_key).alias("_code")).distinct()
    per_value = valid.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("append_ts").alias("first_seen"),
        F.max("append_ts").alias("last_seen"),
    )
    unknown = per_value.join(codes, per_value[key] == codes["_code"], "left_anti")
    fixed = F.upper(F.trim(F.col(key)))
    return (
        unknown.join(codes, fixed == codes["_code"], "left")
        .select(
            key,
            "n_messages",
            "first_seen",
            "last_seen",
            F.col("_code").isNotNull().alias("fixable"),
        )
    )
