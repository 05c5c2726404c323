"""Jobs that choose the income model's penalty and apply it to current rents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamstats.operators import features, offers, records, refit, regression
from streamstats.sources.tables import read_messages, read_neighborhoods, read_training_extract
from streamstats.sources.workspace import checkpoint_root, model_folder, run_folder

PENALTIES = (0.01, 0.1, 1.0, 10.0)


def tune_model_penalty(
    spark: SparkSession, folder: str, model_dir: str | None = None, penalties: tuple[float, ...] = PENALTIES
) -> DataFrame:
    """Error of predicting each year from the years before it, for every penalty.

    The model refitted on all samples with the best penalty is published to
    ``model_dir``. All fits are solved side by side from one table of moments per
    year and neighborhood; a year's errors follow from its moments as well.
    """
    checkpoint_root(spark)
    samples = features.typed_samples(read_training_extract(spark, folder), "year")
    by_year = regression.moments(samples, ["year", "neigh"]).checkpoint()
    years = by_year.select(F.array_sort(F.collect_set("year")).alias("years")).first().years
    tested = F.array(*map(F.lit, years)) if years else F.array().cast("array<string>")
    each_penalty = F.explode(F.array(*map(F.lit, penalties))).alias("penalty")

    earlier = by_year.withColumn("test_year", F.explode(F.filter(tested, lambda y: y > F.col("year"))))
    earlier = earlier.select("*", each_penalty).checkpoint()
    fits = ["penalty", "test_year"]
    effects = regression.solve(earlier, fits, "neigh", F.col("penalty")).checkpoint()
    sizes = earlier.groupBy(*fits).agg(F.sum("n").alias("n_train"))
    lines = effects.select(*fits, "slope", "intercept").distinct()

    # Mean squared error of a group: its squared mean error plus the variance of its errors.
    slope = F.col("slope")
    mean_error = F.col("intercept") + slope * F.col("mean_x") + F.coalesce("effect", F.lit(0.0)) - F.col("mean_y")
    spread = F.col("var_y") - 2 * slope * F.col("cov") + slope * slope * F.col("var_x")
    errors = (
        by_year.withColumnRenamed("year", "test_year")
        .select("*", each_penalty)
        .join(lines, fits)
        .join(effects.select(*fits, "neigh", "effect"), [*fits, "neigh"], "left")
        .groupBy(*fits)
        .agg(F.sum("n").alias("n_test"), F.sum(F.col("n") * (mean_error * mean_error + spread)).alias("squares"))
        .checkpoint()
    )
    pooled = errors.groupBy("penalty").agg((F.sum("squares") / F.sum("n_test")).alias("error"))
    best = pooled.orderBy("error", "penalty").first()
    if best is None:
        raise ValueError("no year can be predicted from earlier years")
    model = regression.fit_ridge(samples, penalty=best.penalty)
    regression.publish_model(model, model_dir or model_folder(spark, "income"))
    return errors.join(sizes, fits).select(
        *fits,
        "n_train",
        "n_test",
        F.sqrt(F.col("squares") / F.col("n_test")).alias("rmse"),
        (F.col("penalty") == best.penalty).alias("selected"),
    )


def neighborhood_income_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    """Each registry neighborhood's income index by current rents, beside its last published one."""
    samples = features.typed_samples(read_training_extract(spark, folder), "year")
    model = regression.fit_ridge(samples)
    valid = offers.with_finite_price(records.valid_messages(read_messages(spark, folder)))
    rents = offers.median_prices(valid).withColumnRenamed("neighborhood", "neigh_id")
    published = (
        samples.groupBy(F.col("neigh").alias("neigh_id"), "year")
        .agg(F.avg("rfd").alias("rfd"))
        .groupBy("neigh_id")
        .agg(F.max(F.struct("year", "rfd")).alias("last"))
    )
    known = read_neighborhoods(spark, folder).select("neigh_id", "neigh_name")
    rows = known.join(rents, "neigh_id", "left").join(published, "neigh_id", "left")
    return model.predict(rows, "neigh_id", "median_price").select(
        "neigh_id",
        "neigh_name",
        F.coalesce("n_offers", F.lit(0)).alias("n_offers"),
        "median_price",
        F.col("prediction").alias("rfd_now"),
        F.col("last.year").alias("last_year"),
        F.col("last.rfd").alias("last_rfd"),
        (F.col("prediction") - F.col("last.rfd")).alias("change"),
    )


def refit_model_yearly(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Add the extract's years to the income model one by one, each a new version.

    Returns a row per year: its typed rows, all rows so far, slope, intercept and
    error of the fit, and whether it is the current version. With a ``model_dir``
    that holds earlier years, only new ones are read.
    """
    model_dir = model_dir or run_folder(spark, "yearly-income-model")
    samples = features.typed_samples(read_training_extract(spark, folder), "year")
    for (year,) in samples.select("year").distinct().orderBy("year").collect():
        refit.add_year(spark, model_dir, year, samples.where(F.col("year") == year).drop("year"))
    return refit.read_history(spark, model_dir)
