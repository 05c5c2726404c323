"""Jobs on the repaired training extract: the extract itself, and rents beside family income."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamstats.operators import repair
from streamstats.operators.medians import medians
from streamstats.plans.offers import registry_code_sql
from streamstats.sources.tables import TRAINING_COLUMNS, read_neighborhoods, read_training_extract
from streamstats.sources.workspace import run_folder


def _number_sql(text: str) -> str:
    number = f"trim({text}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({number}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')"
        f" AND isfinite(TRY_CAST({number} AS DOUBLE)) THEN TRY_CAST({number} AS DOUBLE) END"
    )


_REPAIRED_CTE = f"""
names AS (SELECT name, {registry_code_sql('name')} AS code
          FROM (SELECT neigh_id AS name FROM integrated_listings UNION SELECT neigh_name FROM integrated_listings)),
wide AS (SELECT d.*, coalesce(a.code, b.code) AS code, {_number_sql("replace(d.rfd, ',', '.')")} AS y,
                CASE WHEN regexp_full_match(trim(d.price, ' '), '[0-9]{{1,3}}([.][0-9]{{3}})+')
                     THEN CAST(replace(trim(d.price, ' '), '.', '') AS DOUBLE) ELSE {_number_sql('d.price')} END AS x
         FROM (SELECT DISTINCT * FROM integrated_listings) d
         LEFT JOIN names a ON d.neigh_id = a.name LEFT JOIN names b ON d.neigh_name = b.name),
usual AS (SELECT code, year, y AS usual_y FROM wide WHERE y IS NOT NULL GROUP BY code, year, y
          QUALIFY row_number() OVER (PARTITION BY code, year ORDER BY count(*) DESC, y) = 1),
repaired AS (
  SELECT listing_code, scrape_date, w.year, w.code AS neigh_id, x AS price, coalesce(y, usual_y) AS rfd,
         w.neigh_id IS DISTINCT FROM w.code OR {_number_sql('w.price')} IS DISTINCT FROM x
           OR {_number_sql('w.rfd')} IS DISTINCT FROM coalesce(y, usual_y) AS repaired
  FROM wide w LEFT JOIN usual u ON w.code = u.code AND w.year = u.year
  WHERE w.code IS NOT NULL AND x IS NOT NULL AND coalesce(y, usual_y) IS NOT NULL)
"""

REPAIRED_EXTRACT_SQL = f"""
WITH {_REPAIRED_CTE}
SELECT * FROM repaired
"""

RENT_INCOME_SQL = f"""
WITH {_REPAIRED_CTE},
areas AS (SELECT r.*, n.district_id FROM repaired r JOIN neighborhoods n USING (neigh_id)
          UNION ALL SELECT *, NULL FROM repaired),
places AS (SELECT year, district_id, neigh_id, median(price) AS rent, round(avg(rfd), 9) AS income FROM areas GROUP BY ALL),
related AS (SELECT year, district_id, count(*) AS n_neighborhoods,
                   CASE WHEN min(rent) < max(rent) AND min(income) < max(income) THEN corr(rent, income) END AS income_correlation
            FROM places GROUP BY ALL),
rents AS (SELECT year, district_id, count(*) AS n_listings, median(price) AS median_price FROM areas GROUP BY ALL)
SELECT r.year, r.district_id, n_listings, n_neighborhoods, median_price,
       median_price / nullif(lag(median_price) OVER (PARTITION BY r.district_id ORDER BY r.year), 0) - 1 AS price_change,
       income_correlation
FROM rents r JOIN related s ON r.year = s.year AND r.district_id IS NOT DISTINCT FROM s.district_id
"""


def repair_training_extract(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The extract with its prices, codes and income figures repaired, and every row once.

    One pass writes a table partitioned by ``usable``. Rows that still lack
    something keep all their texts and the reason in its ``usable=false`` part.
    """
    out = out_dir or run_folder(spark, "repaired-extract")
    extract = read_training_extract(spark, folder).select(*TRAINING_COLUMNS)
    rows = repair.repair_extract(extract, read_neighborhoods(spark, folder)).withColumn("usable", F.col("reason").isNull())
    rows.write.partitionBy("usable").parquet(out)
    return spark.read.schema(rows.schema).parquet(out).where("usable").select(
        "listing_code",
        "scrape_date",
        "year",
        F.col("code").alias("neigh_id"),
        F.col("rent").alias("price"),
        F.col("income").alias("rfd"),
        "repaired",
    )


def _area_report(rows: DataFrame, area: list[str]) -> DataFrame:
    """Rents and their relation to income per year and ``area``, the whole city if that is empty."""
    group = ["year", *area]
    places = medians(rows, [*group, "neigh_id"], "price", "rent")
    # Rounded, so that means of equal figures are equal.
    incomes = rows.groupBy(*group, "neigh_id").agg(F.round(F.avg("rfd"), 9).alias("income"))
    varies = (F.min("rent") < F.max("rent")) & (F.min("income") < F.max("income"))
    related = places.join(incomes, [*group, "neigh_id"]).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_neighborhoods"), F.when(varies, F.corr("rent", "income")).alias("income_correlation")
    )
    earlier = F.lag("median_price").over(Window.partitionBy(*area).orderBy("year"))  # a row per year
    rents = medians(rows, group, "price", "median_price", "n_listings")
    return rents.withColumn("price_change", F.col("median_price") / F.nullif(earlier, F.lit(0.0)) - 1).join(related, group)


def rent_income_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, how rents moved in each district and the city, and how closely they follow income."""
    districts = read_neighborhoods(spark, folder).select("neigh_id", "district_id")
    rows = repair_training_extract(spark, folder).join(districts, "neigh_id")
    report = _area_report(rows, ["district_id"]).unionByName(_area_report(rows, []), allowMissingColumns=True)
    return report.select(
        "year", "district_id", "n_listings", "n_neighborhoods", "median_price", "price_change", "income_correlation"
    )
