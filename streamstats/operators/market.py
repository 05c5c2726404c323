"""Which listings are on the market on each day, from their posts.

A listing is on the market from the day of its first post to that of its last,
with the neighborhood and price of its latest post up to the end of each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamstats.functions.time import utc_day
from streamstats.operators.medians import medians
from streamstats.sources.tables import MESSAGE_ID
from streamstats.sources.workspace import checkpoint_root


def listing_stays(posts: DataFrame) -> DataFrame:
    """Listings counted by the days since and until which they stay alike: neigh_id, price, since, until, is_new, is_last, n.

    Posts are reduced to one row per listing and day first.
    """
    latest = F.max_by(F.struct("neigh_id", "price"), F.struct("append_ts", *MESSAGE_ID))
    posted = posts.groupBy("listing_code", utc_day("append_ts").alias("since")).agg(latest.alias("offer"))
    by_day = Window.partitionBy("listing_code").orderBy("since")
    following = F.lead("since").over(by_day)
    stays = posted.select(
        "offer.*",
        "since",
        F.coalesce(F.date_sub(following, 1), F.col("since")).alias("until"),
        F.lag("since").over(by_day).isNull().alias("is_new"),
        following.isNull().alias("is_last"),
    )
    return stays.groupBy(*stays.columns).agg(F.count(F.lit(1)).alias("n"))


def daily_market(posts: DataFrame) -> DataFrame:
    """Per (day, neigh_id): listings on the market, new ones, those seen for the last time, and the median price.

    The stays are kept, since counts and medians read them several times; their
    days are written out only where rows are summed at once.
    """
    checkpoint_root(posts.sparkSession)
    stays, group = listing_stays(posts).checkpoint(), ["day", "neigh_id"]
    days = stays.withColumn("day", F.explode(F.sequence("since", "until")))
    counts = days.groupBy(*group).agg(
        F.sum("n").alias("n_listings"),
        F.sum(F.when(F.col("is_new") & (F.col("day") == F.col("since")), F.col("n")).otherwise(0)).alias("n_new"),
        F.sum(F.when(F.col("is_last"), F.col("n")).otherwise(0)).alias("n_last"),
    )
    prices = medians(days, group, "price", "median_price", weight=F.col("n"))
    return counts.join(prices.drop("n"), group)
