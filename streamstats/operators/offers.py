"""Clean-up, history and outliers of decoded offers.

All functions take distinct records. A listing code or neighborhood may hold a
large share of them, so sums are formed before rows meet, and the history of a listing
with very many posts is cut by the hour and stitched at the hours' edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamstats.functions.parsing import TRAILING_COMMAS, trim_spaces
from streamstats.functions.time import utc_hour
from streamstats.operators.medians import medians
from streamstats.sources.tables import MESSAGE_ID
from streamstats.sources.workspace import checkpoint_root

# Digits, plain or in groups of three with points, then one or two decimals.
AMOUNT_PATTERN = r"^([0-9]+|[0-9]{1,3}(?:\.[0-9]{3})+)(?:[.,]([0-9]{1,2}))?\z"

MICROS_PER_DAY = 86_400_000_000

MANY_POSTS = 1_000_000  # of one listing, above which its history is worked on by several tasks


def resolve_neighborhoods(valid: DataFrame, registry: DataFrame) -> DataFrame:
    """Add neigh_id and district_id from the registry, null where nothing matches.

    The neighborhood, outer spaces removed, is looked up as a code, then as a
    code in any letter case, then as a name in any letter case. The least code
    wins where several match.
    """
    found = F.struct("neigh_id", "district_id")
    text = trim_spaces("neighborhood")
    rules = [("neigh_id", text), (F.lower("neigh_id"), F.lower(text)), (F.lower("neigh_name"), F.lower(text))]
    out = valid
    for i, (known, wanted) in enumerate(rules):
        known = F.col(known) if isinstance(known, str) else known
        lookup = registry.groupBy(known.alias(f"_key{i}")).agg(F.min(found).alias(f"_found{i}"))
        out = out.join(lookup, wanted == F.col(f"_key{i}"), "left")
    best = F.coalesce(*[f"_found{i}" for i in range(len(rules))])
    return out.select(*valid.columns, best["neigh_id"].alias("neigh_id"), best["district_id"].alias("district_id"))


def parse_amount(text: str | Column) -> Column:
    """Value of an amount that may carry one euro sign and European separators, else null."""
    t = trim_spaces(text)
    t = F.when(t.startswith("€"), F.ltrim(F.substr(t, F.lit(2)))).when(t.endswith("€"), F.rtrim(F.left(t, F.length(t) - 1))).otherwise(t)
    whole = F.replace(F.regexp_extract(t, AMOUNT_PATTERN, 1), F.lit("."), F.lit(""))
    return F.when(t.rlike(AMOUNT_PATTERN), F.concat(whole, F.lit("."), F.regexp_extract(t, AMOUNT_PATTERN, 2)).try_cast("double"))


def repair_amounts(rejected: DataFrame) -> DataFrame:
    """Add listing_code, neighborhood and price to rejected messages; the price is null if beyond repair."""
    parts = F.split(F.regexp_replace("value", TRAILING_COMMAS, ""), ",", 3)
    return rejected.withColumns(
        {"listing_code": F.get(parts, 0), "neighborhood": F.get(parts, 1), "price": parse_amount(F.get(parts, 2))}
    )


def price_versions(valid: DataFrame, many: int = MANY_POSTS) -> DataFrame:
    """Per listing, its runs of posts with the same neighborhood and price.

    Returns listing_code, version, neighborhood, price, n_posts, valid_from,
    valid_to. ``valid`` is read several times. Listings with over ``many`` posts
    are few, and their histories are cut by the hour.
    """
    checkpoint_root(valid.sparkSession)
    posts = valid.where("listing_code <> ''")
    busy = posts.groupBy("listing_code").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > many).select("listing_code").checkpoint()
    if busy.isEmpty():
        return _versions(posts)
    busy = F.broadcast(busy)
    return _versions(posts.join(busy, "listing_code", "left_anti")).unionByName(_versions_by_hour(posts.join(busy, "listing_code", "left_semi")))


def _versions(posts: DataFrame) -> DataFrame:
    """The versions of listings whose posts one task can put in order."""
    listing = Window.partitionBy("listing_code")
    by_time = listing.orderBy("append_ts", *MESSAGE_ID)
    offer = F.struct("neighborhood", "price")
    posts = posts.select("listing_code", "append_ts", *MESSAGE_ID, "neighborhood", "price").withColumns(
        {"_row": F.row_number().over(by_time), "_previous": F.lag(offer).over(by_time), "_total": F.count(F.lit(1)).over(listing)}
    )
    starts = posts.where(~offer.eqNullSafe(F.col("_previous")))
    return starts.select(
        "listing_code",
        F.row_number().over(by_time).cast("bigint").alias("version"),
        "neighborhood",
        "price",
        (F.coalesce(F.lead("_row").over(by_time), F.col("_total") + 1) - F.col("_row")).alias("n_posts"),
        F.col("append_ts").alias("valid_from"),
        F.lead("append_ts").over(by_time).alias("valid_to"),
    )


def _versions_by_hour(valid: DataFrame) -> DataFrame:
    """The versions of any listings; windows span one listing's hour, or one row per hour of a listing."""
    segment = ["listing_code", "_hour"]
    posts = valid.select(
        "listing_code",
        utc_hour("append_ts").alias("_hour"),
        F.struct("append_ts", *MESSAGE_ID).alias("_at"),
        F.struct("neighborhood", "price").alias("_offer"),
    )
    within = Window.partitionBy(*segment).orderBy("_at")
    hours = Window.partitionBy("listing_code").orderBy("_hour")
    earlier = hours.rowsBetween(Window.unboundedPreceding, -1)
    edges = (
        posts.groupBy(*segment)
        .agg(F.count(F.lit(1)).alias("_n"), F.max_by("_offer", "_at").alias("_last"))
        .select(*segment, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.lag("_last").over(hours).alias("_carried"))
    )
    starts = (
        posts.withColumns({"_row": F.row_number().over(within), "_previous": F.lag("_offer").over(within)})
        .join(edges, segment)
        .withColumn("_previous", F.when(F.col("_row") == 1, F.col("_carried")).otherwise(F.col("_previous")))
        .where(~F.col("_offer").eqNullSafe(F.col("_previous")))
        .select(*segment, "_at", "_offer", F.struct((F.col("_before") + F.col("_row")).alias("row"), F.col("_at.append_ts").alias("ts")).alias("_start"))
    )
    start_edges = (
        starts.groupBy(*segment)
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_start").alias("_first"))
        .select(*segment, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_versions"), F.lead("_first").over(hours).alias("_later"))
    )
    totals = posts.groupBy("listing_code").agg(F.count(F.lit(1)).alias("_total"))
    following = F.coalesce("_next", "_later")
    return (
        starts.withColumns({"_row": F.row_number().over(within), "_next": F.lead("_start").over(within)})
        .join(start_edges, segment)
        .join(totals, "listing_code")
        .select(
            "listing_code",
            (F.col("_versions") + F.col("_row")).alias("version"),
            "_offer.neighborhood",
            "_offer.price",
            (F.coalesce(following["row"], F.col("_total") + 1) - F.col("_start.row")).alias("n_posts"),
            F.col("_start.ts").alias("valid_from"),
            following["ts"].alias("valid_to"),
        )
    )


def stale_listings(valid: DataFrame, days: int = 14) -> DataFrame:
    """Listings posted again more than ``days`` times 24 hours after their first post."""
    posts = valid.where("listing_code <> ''").select("listing_code", "neighborhood", "append_ts")

    def is_late(ts: str) -> Column:
        return F.unix_micros(ts) - F.unix_micros("first_posted") > days * MICROS_PER_DAY

    stale = (
        posts.groupBy("listing_code")
        .agg(
            F.min("append_ts").alias("first_posted"),
            F.max("append_ts").alias("last_posted"),
            F.count(F.lit(1)).alias("n_posts"),
            F.array_sort(F.collect_set("neighborhood")).alias("neighborhoods"),
        )
        .where(is_late("last_posted"))
    )
    late = (
        posts.join(stale.select("listing_code", "first_posted"), "listing_code")
        .where(is_late("append_ts"))
        .groupBy("listing_code")
        .agg(F.count(F.lit(1)).alias("n_late_posts"))
    )
    return stale.join(late, "listing_code").select(
        "listing_code", "first_posted", "last_posted", "n_posts", "n_late_posts", "neighborhoods"
    )


def with_finite_price(valid: DataFrame) -> DataFrame:
    """Offers whose price is a finite number."""
    return valid.where(~F.isnan("price") & (F.abs("price") < F.lit(float("inf"))))


def median_prices(offers: DataFrame) -> DataFrame:
    """(neighborhood, n_offers, median_price), exact."""
    return medians(offers, ["neighborhood"], "price", "median_price", "n_offers")


def price_outliers(valid: DataFrame, factor: float = 10.0) -> DataFrame:
    """Offers priced ``factor`` times above or below their neighborhood's positive median."""
    offers = with_finite_price(valid)
    price, median = F.col("price"), F.col("median_price")
    return (
        offers.join(median_prices(offers).where("median_price > 0"), "neighborhood")
        .where((price > factor * median) | (price < median / factor))
        .select(*MESSAGE_ID, "neighborhood", "price", "median_price", "append_ts")
    )
