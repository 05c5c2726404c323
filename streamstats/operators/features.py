"""Typed training samples from the all-string extract, and their features.

The extract arrives with every column a string. A row becomes a sample
(neigh, price, rfd) when price and rfd, surrounding spaces ignored, are finite
decimal or exponent numbers; other rows are set aside with a reason rather
than stopping the job. Copies are kept: two equal rows are two samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamstats.functions.parsing import parse_finite_number

# Training outcomes, in the order they are checked.
PRICE_NULL = "price_null"
PRICE_BAD = "price_bad"
RFD_NULL = "rfd_null"
RFD_BAD = "rfd_bad"
OK = "ok"


def training_outcome(price: str = "price", label: str = "rfd") -> Column:
    """First failing rule for a training row, or 'ok'."""
    return (
        F.when(F.col(price).isNull(), F.lit(PRICE_NULL))
        .when(parse_finite_number(price).isNull(), F.lit(PRICE_BAD))
        .when(F.col(label).isNull(), F.lit(RFD_NULL))
        .when(parse_finite_number(label).isNull(), F.lit(RFD_BAD))
        .otherwise(F.lit(OK))
    )


def typed_samples(
    extract: DataFrame, *keep: str, category: str = "neigh_id", price: str = "price", label: str = "rfd"
) -> DataFrame:
    """Samples (neigh, price, rfd, kept columns) from rows whose numbers parse; copies kept."""
    p = parse_finite_number(price)
    y = parse_finite_number(label)
    return extract.where(p.isNotNull() & y.isNotNull()).select(
        F.col(category).alias("neigh"), p.alias("price"), y.alias("rfd"), *keep
    )


def write_typed(extract: DataFrame, out_dir: str, category: str = "neigh_id") -> None:
    """Write samples and the quarantine in one pass, partitioned by ``typed``."""
    outcome = training_outcome()
    out = extract.withColumn("reason", F.when(outcome != OK, outcome)).withColumns(
        {
            "neigh": F.col(category),
            "price_value": parse_finite_number("price"),
            "rfd_value": parse_finite_number("rfd"),
            "typed": F.col("reason").isNull(),
        }
    )
    out.write.partitionBy("typed").parquet(out_dir)


def read_typed(spark, out_dir: str) -> DataFrame:
    """Samples (neigh, price, rfd) written by ``write_typed``."""
    rows = spark.read.parquet(out_dir).where(F.col("typed").cast("boolean"))
    return rows.select("neigh", F.col("price_value").alias("price"), F.col("rfd_value").alias("rfd"))


def read_typed_quarantine(spark, out_dir: str, columns: list[str]) -> DataFrame:
    """Rejected extract rows with their reason, written by ``write_typed``."""
    return spark.read.parquet(out_dir).where(~F.col("typed").cast("boolean")).select(*columns, "reason")


def outcome_summary(extract: DataFrame, category: str = "neigh_id") -> DataFrame:
    """Rows and distinct non-null categories per training outcome."""
    return (
        extract.withColumn("outcome", training_outcome())
        .groupBy("outcome")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.col(category)).alias("n_neighborhoods"),
        )
    )


def exact_duplicates(df: DataFrame, name: str = "occurrences") -> DataFrame:
    """Distinct rows that occur more than once (null equals null), with their count."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(name))
        .where(F.col(name) > 1)
    )


def category_index(samples: DataFrame, category: str = "neigh") -> DataFrame:
    """Categories numbered by descending frequency, ties in code-point order.

    The table has one row per distinct category: the vocabulary the model's
    one-hot encoding holds, so ranking it in one partition is bounded by the
    model's own size, not by the number of samples.
    """
    counts = samples.where(F.col(category).isNotNull()).groupBy(category).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    order = Window.orderBy(F.col("n_rows").desc(), F.col(category).asc())
    return counts.select(category, "n_rows", (F.row_number().over(order) - 1).cast("int").alias("idx"))


def scaler_stats(samples: DataFrame, number: str = "price") -> DataFrame:
    """Row count, mean and sample standard deviation of the scaled number."""
    return samples.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(number).alias("mean_price"),
        F.stddev_samp(number).alias("std_price"),
    )


def feature_rows(samples: DataFrame, category: str = "neigh", number: str = "price") -> DataFrame:
    """Add ``features``: the standardized number, then one indicator per category in index order."""
    index = category_index(samples, category).select(F.col(category).alias("_category"), "idx")
    stats = scaler_stats(samples, number)
    scaled = (F.col(number) - stats.select("mean_price").scalar()) / stats.select("std_price").scalar()
    size = index.select(F.count(F.lit(1)).cast("int")).scalar()
    indicators = F.transform(F.array_repeat(F.lit(0.0), F.col("_size")), lambda zero, i: F.when(i == F.col("idx"), 1.0).otherwise(zero))
    return (
        samples.join(index, F.col(category) == F.col("_category"), "left")
        .withColumn("_size", size)
        .withColumn("features", F.concat(F.array(scaled), indicators))
        .drop("_category", "idx", "_size")
    )


def assign_holdout(samples: DataFrame, share: float = 0.3, seed: int = 42) -> DataFrame:
    """Add ``holdout``: each row independently with probability ``share``.

    The draw is a hash of the seed, the row and its number among equal rows, so
    a seed gives the same assignment however the input is stored and read, and
    equal rows are still assigned independently.
    """
    same = Window.partitionBy(*samples.columns).orderBy(F.lit(0))
    draw = F.pmod(F.xxhash64(F.lit(seed), *samples.columns, F.row_number().over(same)), F.lit(1 << 31)) / (1 << 31)
    return samples.withColumn("holdout", draw < F.lit(share))
