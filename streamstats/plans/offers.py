"""Jobs over valid offers: clean table, repaired messages, listing history, outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamstats.operators import market, offers, records
from streamstats.plans.messages import DECODED_MESSAGES_CTE
from streamstats.sources.tables import MESSAGE_ID, read_messages, read_neighborhoods
from streamstats.sources.workspace import checkpoint_root, run_folder

PRICE_OUTLIERS_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
f AS (SELECT * FROM valid WHERE isfinite(price)),
m AS (SELECT neighborhood, median(price) AS median_price FROM f GROUP BY 1)
SELECT topic, kafka_partition, kafka_offset, neighborhood, price, median_price, append_ts
FROM f JOIN m USING (neighborhood)
WHERE median_price > 0 AND (price > 10 * median_price OR price < median_price / 10)
"""


def registry_code_sql(text: str) -> str:
    """The registry code that a text stands for: as a code, as a code in any case, as a name in any case."""
    rules = (f"neigh_id = trim({text}, ' ')", f"lower(neigh_id) = lower(trim({text}, ' '))", f"lower(neigh_name) = lower(trim({text}, ' '))")
    return f"coalesce({', '.join(f'(SELECT min(neigh_id) FROM neighborhoods WHERE {rule})' for rule in rules)})"


DAILY_MARKET_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
known AS (SELECT name, {registry_code_sql('name')} AS neigh_id FROM (SELECT DISTINCT neighborhood AS name FROM valid)),
posts AS (SELECT listing_code, CAST(timezone('UTC', append_ts) AS DATE) AS posted, k.neigh_id, price
          FROM valid JOIN known k ON neighborhood = name
          WHERE k.neigh_id IS NOT NULL AND listing_code <> '' AND isfinite(price)
          QUALIFY row_number() OVER (PARTITION BY listing_code, posted
                                     ORDER BY append_ts DESC, topic DESC, kafka_partition DESC, kafka_offset DESC) = 1),
life AS (SELECT listing_code, min(posted) AS first_day, max(posted) AS last_day FROM posts GROUP BY 1),
days AS (SELECT *, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM life)
SELECT day, neigh_id, count(*) AS n_listings, count(*) FILTER (day = first_day) AS n_new,
       count(*) FILTER (day = last_day) AS n_last, median(price) AS median_price
FROM days d ASOF JOIN posts p ON d.listing_code = p.listing_code AND d.day >= p.posted
GROUP BY day, neigh_id
"""


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    """Valid offers, written once for jobs that read them several times."""
    checkpoint_root(spark)
    valid = records.valid_messages(read_messages(spark, folder))
    return valid.select(*MESSAGE_ID, "listing_code", "neighborhood", "price", "append_ts").checkpoint()


def build_clean_offers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Valid offers with the registry code and district of their neighborhood.

    One pass writes a table partitioned by ``resolved``; offers whose
    neighborhood is not in the registry are its ``resolved=false`` part.
    """
    out = out_dir or run_folder(spark, "clean-offers")
    valid = records.valid_messages(read_messages(spark, folder))
    found = offers.resolve_neighborhoods(valid, read_neighborhoods(spark, folder)).select(
        *MESSAGE_ID,
        "listing_code",
        "neighborhood",
        "neigh_id",
        "district_id",
        (F.col("neighborhood") != F.col("neigh_id")).alias("repaired"),
        "price",
        "append_ts",
        F.col("neigh_id").isNotNull().alias("resolved"),
    )
    found.write.partitionBy("resolved").parquet(out)
    clean = spark.read.schema(found.schema).parquet(out).where("resolved")
    return clean.drop("neighborhood", "resolved")


def recover_rejected_messages(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rejected messages whose price only has a euro sign or European separators, repaired.

    The table written is partitioned by ``repaired``; messages beyond repair
    keep their value and reason in its ``repaired=false`` part.
    """
    out = out_dir or run_folder(spark, "recovered-messages")
    rejected = offers.repair_amounts(records.rejected_messages(read_messages(spark, folder)))
    rejected = rejected.withColumn("repaired", F.col("price").isNotNull())
    rejected.write.partitionBy("repaired").parquet(out)
    repaired = spark.read.schema(rejected.schema).parquet(out).where("repaired")
    return repaired.select(*MESSAGE_ID, "listing_code", "neighborhood", "price", "append_ts")


def listing_price_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every listing's versions of neighborhood and price, written as a table."""
    out = out_dir or run_folder(spark, "listing-history")
    offers.price_versions(_valid(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def stale_listing_report(spark: SparkSession, folder: str, days: int = 14) -> DataFrame:
    """Listings still posted more than ``days`` days after their first valid offer."""
    return offers.stale_listings(_valid(spark, folder), days)


def price_outlier_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Offers priced more than ten times above or below their neighborhood's median."""
    return offers.price_outliers(_valid(spark, folder))


def daily_market_snapshot(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """What is on the market each day and neighborhood, written as a table with one folder per day."""
    out = out_dir or run_folder(spark, "market-days")
    valid = offers.with_finite_price(records.valid_messages(read_messages(spark, folder))).where("listing_code <> ''")
    posts = offers.resolve_neighborhoods(valid, read_neighborhoods(spark, folder)).where("neigh_id is not null")
    days = market.daily_market(posts)
    days.repartition("day").write.partitionBy("day").parquet(out)
    return spark.read.schema(days.schema).parquet(out).select(*days.columns)
