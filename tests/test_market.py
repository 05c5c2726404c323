"""Medians, the daily market and the repaired extract on made-up rows and against SQL."""

from __future__ import annotations

import random
import statistics

from compare import assert_same_rows, duckdb_frame
from pyspark.sql import functions as F
from test_offers import made_up

from streamstats.operators import market, repair
from streamstats.operators.medians import medians
from streamstats.plans import offers as plan
from streamstats.plans import rents
from streamstats.sources.tables import TRAINING_COLUMNS


def test_medians_match_sorted_values(spark):
    draw = random.Random(1)
    values = {f"g{n}": [draw.choice([0.0, -5.0, 1e300, draw.gauss(0, 3), draw.randrange(900, 910)]) for _ in range(n)] for n in range(1, 60)}
    values["same"] = [7.5] * 100
    df = spark.createDataFrame([(g, float(v)) for g, vs in values.items() for v in vs], "g string, v double")
    got = {r.g: (r.n, r.median) for r in medians(df, ["g"], "v").collect()}
    assert got == {g: (len(vs), statistics.median(map(float, vs))) for g, vs in values.items()}


def test_weighted_median(spark):
    df = spark.createDataFrame([(1, 10.0, 3), (1, 20.0, 2), (1, 30.0, 1), (2, 1.0, 1), (2, 4.0, 1)], "g int, v double, w int")
    assert {tuple(r) for r in medians(df, ["g"], "v", weight=F.col("w")).collect()} == {(1, 6, 15.0), (2, 2, 2.5)}


def test_listings_stay_until_their_last_post(spark):
    posts = made_up(
        spark,
        [
            ("A", "N1", 100.0, 1), ("A", "N1", 100.0, 1), ("A", "N2", 300.0, 49), ("A", "N2", 400.0, 50),  # moves on the third day
            ("B", "N1", 200.0, 0), ("B", "N1", 210.0, 25),
            ("C", "N1", 500.0, 26),
        ],
    ).withColumnRenamed("neighborhood", "neigh_id")
    got = {(r.day.day, r.neigh_id): tuple(r)[2:] for r in market.daily_market(posts).collect()}
    assert got == {
        (1, "N1"): (2, 2, 0, 150.0),
        (2, "N1"): (3, 1, 2, 210.0),
        (3, "N2"): (1, 0, 1, 400.0),
    }


def test_daily_market_reduces_posts_once(spark):
    posts = made_up(spark, [("A", "N1", 100.0, 1), ("B", "N1", 200.0, 30)]).withColumnRenamed("neighborhood", "neigh_id")
    plan_text = market.daily_market(posts)._jdf.queryExecution().optimizedPlan().toString()
    assert "listing_code" not in plan_text  # counts and medians read the kept stays


def test_daily_market_matches_sql(spark, medium_dir):
    assert_same_rows(plan.daily_market_snapshot(spark, medium_dir), duckdb_frame(medium_dir, plan.DAILY_MARKET_SQL))


def test_extract_repairs(spark):
    registry = spark.createDataFrame([("N1", "Sant Gervàs", 1), ("N2", "Raval", 2)], "neigh_id string, neigh_name string, district_id bigint")

    def row(code, neigh, name, price, rfd, year="2015"):
        return tuple({"listing_code": code, "neigh_id": neigh, "neigh_name": name, "price": price, "rfd": rfd, "year": year}.get(c) for c in TRAINING_COLUMNS)

    rows = [
        row("a", "N1", None, "900", "100.5"),
        row("a", "N1", None, "900", "100.5"),  # a copy
        row("b", " n1", None, "1.250", "112,4"),
        row("c", "?", "sant gervàs", "12.5", None),  # 100.5 and 112.4 are equally frequent
        row("d", "N2", None, "700", "n/d"),  # no readable figure there
        row("e", "?", "?", "700", "90"),
        row("f", "N1", None, "1.25.000", "90", "2016"),
        row("g", None, "RAVAL", "1e3", "80", "2016"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in TRAINING_COLUMNS))
    got = {r.listing_code: (r.code, r.rent, r.income, r.repaired, r.reason) for r in repair.repair_extract(df, registry).collect()}
    assert got == {
        "a": ("N1", 900.0, 100.5, False, None),
        "b": ("N1", 1250.0, 112.4, True, None),
        "c": ("N1", 12.5, 100.5, True, None),
        "d": ("N2", 700.0, None, False, repair.NO_LABEL),
        "e": (None, 700.0, 90.0, True, repair.NO_NEIGHBORHOOD),
        "f": ("N1", None, 90.0, False, repair.NO_PRICE),
        "g": ("N2", 1000.0, 80.0, True, None),
    }


def test_repaired_extract_and_report_match_sql(spark, medium_dir):
    assert_same_rows(rents.repair_training_extract(spark, medium_dir), duckdb_frame(medium_dir, rents.REPAIRED_EXTRACT_SQL))
    report = rents.rent_income_report(spark, medium_dir)
    assert_same_rows(report, duckdb_frame(medium_dir, rents.RENT_INCOME_SQL))
    sums = report.groupBy("year").agg(F.sum(F.when(F.col("district_id").isNull(), -F.col("n_listings")).otherwise(F.col("n_listings"))).alias("n"))
    assert sums.where("n <> 0").isEmpty()
