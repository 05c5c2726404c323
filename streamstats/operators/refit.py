"""A model that grows with yearly extracts, without reading earlier years again.

What a fit needs to know of a year are its moments per category: a few numbers
for each. They are stored beside the model's versions, and a refit reads only the
new year's rows and all stored moments. Its error over all rows follows from the
moments as well.

Every fitted version stays, and the newest becomes the current one;
``regression.make_current`` goes back to an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamstats.operators import regression
from streamstats.streaming.tables import BatchTable

MOMENTS = "year string, neigh string, n bigint, " + ", ".join(
    f"{name} double" for name in ("mean_x", "mean_y", "var_x", "var_y", "cov", "min_x", "max_x", "min_y", "max_y")
)
HISTORY = "year string, n_new bigint, n_rows bigint, n_neighborhoods bigint, slope double, intercept double, rmse double, version string"


def _rmse(groups: DataFrame, coefficients: DataFrame, slope: float, intercept: float) -> float:
    """Root mean squared error of a model over the rows behind the moments."""
    effects = coefficients.select(F.col("neigh").alias("_neigh"), "effect")
    rest = F.col("mean_y") - intercept - F.coalesce("effect", F.lit(0.0)) - slope * F.col("mean_x")
    spread = F.col("var_y") + slope**2 * F.col("var_x") - 2 * slope * F.col("cov")
    found = groups.join(effects, F.col("neigh") == F.col("_neigh"), "left")
    return found.agg(F.sqrt(F.sum(F.col("n") * (spread + rest * rest)) / F.sum("n"))).first()[0]


def add_year(spark: SparkSession, model_dir: str, year: str, samples: DataFrame, penalty: float = regression.PENALTY) -> None:
    """Fit the model on a new year's samples (neigh, price, rfd) and all years added before.

    A year that was added before changes nothing. While there are fewer than two
    neighborhoods, or price or rfd is constant, the year is stored but nothing fitted.
    """
    stored = BatchTable(spark, os.path.join(model_dir, "_moments"), MOMENTS)
    history = BatchTable(spark, os.path.join(model_dir, "_history"), HISTORY)
    if not history.read().where(F.col("year") == year).isEmpty():
        return
    number = history.next_batch()
    stored.add(number, regression.moments(samples.withColumn("year", F.lit(year)), ["year", "neigh"]))
    groups = stored.read()
    fitted = regression.solve(groups.withColumn("_fit", F.lit(0)), ["_fit"], "neigh", F.lit(penalty)).drop("_fit").checkpoint()
    line, version, error = fitted.select("slope", "intercept").first(), None, None
    if line:
        version = regression.publish_model(regression.as_model(fitted), model_dir).rsplit("/", 1)[1]
        error = _rmse(groups, fitted, *line)
    of_year = F.sum(F.when(F.col("year") == year, F.col("n")))
    sizes = groups.agg(of_year, F.sum("n"), F.count_distinct("neigh")).first()
    history.add(number, spark.createDataFrame([(year, *sizes, *(line or (None, None)), error, version)], HISTORY))


def read_history(spark: SparkSession, model_dir: str) -> DataFrame:
    """One row per year added: its rows, all rows so far, the fit and whether it is the current version."""
    rows = BatchTable(spark, os.path.join(model_dir, "_history"), HISTORY).read()
    current = regression.current_version(spark, model_dir)
    return rows.withColumn("current", F.coalesce(F.col("version") == F.lit(current), F.lit(False))).drop("version")
