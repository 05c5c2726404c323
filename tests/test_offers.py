"""Clean offers, repaired messages, listing history and outliers on made-up offers and against SQL."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from compare import assert_same_rows, duckdb_frame
from pyspark.sql import functions as F

from streamstats.operators import offers
from streamstats.plans import income, messages
from streamstats.plans import offers as plan

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = (
    "topic string, kafka_partition int, kafka_offset bigint, listing_code string, neighborhood string, "
    "price double, append_ts timestamp"
)


def made_up(spark, rows):
    """Offers (listing code, neighborhood, price, hours after the start) with ids in order."""
    return spark.createDataFrame(
        [("t", 0, i, code, where, price, START + dt.timedelta(hours=h)) for i, (code, where, price, h) in enumerate(rows)],
        SCHEMA,
    )


def test_neighborhoods_resolve_by_code_then_name(spark):
    registry = spark.createDataFrame(
        [("N1", "Sant Gervàs", 1), ("N2", "n1", 2), ("N3", "Twin", 3), ("N4", "TWIN", 4)],
        "neigh_id string, neigh_name string, district_id bigint",
    )
    want = {"N1": "N1", " n1 ": "N1", "SANT GERVÀS": "N1", "Sant Gervas": None, "twin": "N3", "": None}
    got = offers.resolve_neighborhoods(made_up(spark, [("L", k, 1.0, 0) for k in want]), registry)
    assert {r.neighborhood: r.neigh_id for r in got.collect()} == want


def test_amounts(spark):
    want = {
        "1250€": 1250.0, "€1.250": 1250.0, "1.250,00": 1250.0, "732,50": 732.5, " € 12.345.678,9 ": 12345678.9,
        "€5€": None, "1.25.000": None, "1,250.00": None, "-5": None, "": None, "€": None, "5,": None, "5\n": None,
    }
    df = spark.createDataFrame([(k,) for k in want], "t string")
    assert {r.t: r.v for r in df.select("t", offers.parse_amount("t").alias("v")).collect()} == want


@pytest.mark.parametrize("many", [50, offers.MANY_POSTS])
def test_history_matches_a_plain_walk(spark, many):
    draw = random.Random(3)
    rows = [
        (draw.choice(["A", "A", "A", "B", ""]), draw.choice(["N1", "N1", "n1"]), draw.choice([1.0, 1.0, 2.0, float("nan")]), draw.randrange(6) / 2)
        for _ in range(300)
    ]
    want = []
    for code in "AB":
        posts = sorted((h, i, where, str(price)) for i, (c, where, price, h) in enumerate(rows) if c == code)
        runs = []
        for h, _, *offer in posts:
            if runs and runs[-1][0] == offer:
                runs[-1][1] += 1
            else:
                runs.append([offer, 1, h])
        ends = [r[2] for r in runs[1:]] + [None]
        want += [(code, i + 1, *offer, n, h, end) for i, ((offer, n, h), end) in enumerate(zip(runs, ends))]
    hours = {k: (F.unix_seconds(k) - int(START.timestamp())) / 3600 for k in ("valid_from", "valid_to")}
    got = offers.price_versions(made_up(spark, rows), many).withColumns(hours).collect()
    assert sorted((r[0], r[1], r[2], str(r[3]), *r[4:]) for r in got) == want


def test_stale_listings(spark):
    rows = [("A", "N2", 1.0, 0), ("A", "N1", 1.0, 14 * 24), ("A", "", 1.0, 14 * 24 + 1), ("B", "N1", 1.0, 0), ("B", "N1", 1.0, 336), ("", "N1", 1.0, 0), ("", "N1", 1.0, 900)]
    (row,) = offers.stale_listings(made_up(spark, rows)).collect()
    assert (row.listing_code, row.n_posts, row.n_late_posts, row.neighborhoods) == ("A", 3, 1, ["", "N1", "N2"])


def test_outliers(spark):
    prices = [100.0, 100.0, 120.0, 120.0, 1100.0, 1101.0, 11.0, 10.9, float("nan"), float("inf")]
    rows = [("L", "N1", p, 0) for p in prices] + [("L", "N2", p, 0) for p in (0.0, -1.0, 5000.0)]
    got = offers.price_outliers(made_up(spark, rows)).collect()
    assert sorted((r.neighborhood, r.price, r.median_price) for r in got) == [("N1", 10.9, 110.0), ("N1", 1101.0, 110.0)]


def test_every_valid_offer_is_clean_or_set_aside(spark, medium_dir, scratch_dir):
    clean = plan.build_clean_offers(spark, medium_dir, f"{scratch_dir}/clean")
    aside = spark.read.parquet(f"{scratch_dir}/clean").where("not resolved")
    assert clean.count() + aside.count() == messages.decode_listing_messages(spark, medium_dir).count()
    assert clean.where("repaired").count() > 0 and aside.count() > 0


def test_repaired_messages_were_rejected(spark, medium_dir, scratch_dir):
    got = plan.recover_rejected_messages(spark, medium_dir, f"{scratch_dir}/recovered")
    key = ["topic", "kafka_partition", "kafka_offset"]
    assert got.count() > 0
    assert got.join(messages.decode_listing_messages(spark, medium_dir), key).isEmpty()


def test_history_covers_every_post(spark, medium_dir):
    got = plan.listing_price_history(spark, medium_dir).agg(F.sum("n_posts")).first()[0]
    assert got == messages.decode_listing_messages(spark, medium_dir).where("listing_code <> ''").count()


def test_outliers_match_sql(spark, medium_dir):
    assert_same_rows(plan.price_outlier_offers(spark, medium_dir), duckdb_frame(medium_dir, plan.PRICE_OUTLIERS_SQL))


def test_penalty_errors_match_row_by_row_predictions(spark, medium_dir):
    report = income.tune_model_penalty(spark, medium_dir).collect()
    assert len({r.penalty for r in report if r.selected}) == 1
    row = max(report, key=lambda r: (r.test_year, r.penalty))
    samples = income.features.typed_samples(income.read_training_extract(spark, medium_dir), "year")
    model = income.regression.fit_ridge(samples.where(F.col("year") < row.test_year), penalty=row.penalty)
    error = income.regression.rmse(model.predict(samples.where(F.col("year") == row.test_year))).first()
    assert (row.n_test, row.rmse) == (error.n_test, pytest.approx(error.rmse, rel=1e-9))


def test_nowcast_has_every_registry_neighborhood(spark, medium_dir):
    rows = income.neighborhood_income_nowcast(spark, medium_dir).collect()
    assert len(rows) == len({r.neigh_id for r in rows}) == 73
    assert all((r.change is None) == (r.rfd_now is None or r.last_rfd is None) for r in rows)
    assert any(r.last_rfd is None and r.rfd_now is not None for r in rows)
