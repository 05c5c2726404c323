"""Repairs of the training extract: misread prices, decimal commas, dirty codes, missing labels, copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamstats.functions.parsing import parse_finite_number, trim_spaces
from streamstats.operators.offers import resolve_neighborhoods

# One to three digits and groups of three with points: '1.250' is 1250.
GROUPED_PATTERN = r"^[0-9]{1,3}(?:\.[0-9]{3})+\z"

NO_NEIGHBORHOOD = "no_neighborhood"
NO_PRICE = "no_price"
NO_LABEL = "no_rfd"


def parse_rent(text: str) -> Column:
    """A price as a number, points between groups of three digits being separators; null if unreadable."""
    t = trim_spaces(text)
    return parse_finite_number(F.when(t.rlike(GROUPED_PATTERN), F.replace(t, F.lit("."), F.lit(""))).otherwise(t))


def parse_index(text: str) -> Column:
    """An income index as a number, a comma being read as a point; null if unreadable."""
    return parse_finite_number(F.replace(text, F.lit(","), F.lit(".")))


def _with_code(rows: DataFrame, registry: DataFrame, text: str, name: str) -> DataFrame:
    """Add the registry code that ``text`` stands for as ``name``."""
    found = resolve_neighborhoods(rows.select(F.struct(*rows.columns).alias("_row"), F.col(text).alias("neighborhood")), registry)
    return found.select("_row.*", F.col("neigh_id").alias(name))


def repair_extract(extract: DataFrame, registry: DataFrame) -> DataFrame:
    """Every distinct row once with ``code``, ``rent``, ``income``, ``repaired`` and ``reason``.

    ``repaired`` tells whether a plain reading gives other values. ``reason`` tells
    what a row still lacks, and is null for rows of use. A
    missing income index becomes the most frequent one of the neighborhood and
    year among distinct rows, the least of equally frequent ones.
    """
    rows = _with_code(extract.distinct(), registry, "neigh_id", "_by_code")
    rows = _with_code(rows, registry, "neigh_name", "_by_name")
    rows = rows.withColumns(
        {"code": F.coalesce("_by_code", "_by_name"), "rent": parse_rent("price"), "_read": parse_index("rfd")}
    ).drop("_by_code", "_by_name")
    place = ["code", "year"]
    counts = rows.where("_read is not null").groupBy(*place, "_read").agg(F.count(F.lit(1)).alias("_n"))
    usual = counts.groupBy(*place).agg(F.max_by("_read", F.struct("_n", -F.col("_read"))).alias("_usual"))
    rows = rows.join(usual, place, "left").withColumn("income", F.coalesce("_read", "_usual"))
    missing = (
        F.when(F.col("code").isNull(), NO_NEIGHBORHOOD).when(F.col("rent").isNull(), NO_PRICE).when(F.col("income").isNull(), NO_LABEL)
    )
    as_before = (
        F.col("neigh_id").eqNullSafe(F.col("code"))
        & parse_finite_number("price").eqNullSafe(F.col("rent"))
        & parse_finite_number("rfd").eqNullSafe(F.col("income"))
    )
    return rows.select(*extract.columns, "code", "rent", "income", (~as_before).alias("repaired"), missing.alias("reason"))
