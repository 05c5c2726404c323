"""Income-index (rfd) model jobs: typing, features, fit, hold-out error, scoring.

The model predicts a neighborhood's family income index from rent and
neighborhood. Training reads the all-string extract; scoring applies the
published model to valid offer messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamstats.functions.time import utc_hour
from streamstats.operators import features, records, regression
from streamstats.operators.frequent import merge_counts
from streamstats.plans.messages import DECODED_MESSAGES_CTE
from streamstats.sources.csv import append_csv, read_csv
from streamstats.sources.tables import (
    MESSAGE_ID,
    TRAINING_COLUMNS,
    read_messages,
    read_neighborhoods,
    read_training_extract,
)
from streamstats.sources.console import show_preview
from streamstats.sources.workspace import checkpoint_root, model_folder, run_folder

SPLIT_SEED = 42
HOLDOUT_SHARE = 0.3
ROWS_AT_ONCE = 10_000  # equal rows that one row is expanded to
PREDICTIONS_SCHEMA = T.StructType([T.StructField("neighborhood", T.StringType())] + [T.StructField(c, T.DoubleType()) for c in ("price", "rfd_pred")])

# Typed samples, stated once for the SQL below.
TYPED_SAMPLES_CTE = r"""
num AS (SELECT *, trim(price, ' ') AS p_txt, trim(rfd, ' ') AS y_txt FROM integrated_listings),
typed AS (
  SELECT neigh_id AS neigh, TRY_CAST(p_txt AS DOUBLE) AS price, TRY_CAST(y_txt AS DOUBLE) AS rfd
  FROM num
  WHERE regexp_full_match(p_txt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(y_txt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(p_txt AS DOUBLE)) AND isfinite(TRY_CAST(y_txt AS DOUBLE)))
"""

TYPED_SAMPLES_SQL = f"""
WITH {TYPED_SAMPLES_CTE}
SELECT * FROM typed
"""

_NUMBER_OK = (
    "(regexp_full_match(trim({c}, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    " AND isfinite(TRY_CAST(trim({c}, ' ') AS DOUBLE)))"
)

TRAINING_OUTCOMES_SQL = f"""
WITH o AS (
  SELECT neigh_id, CASE
      WHEN price IS NULL THEN 'price_null'
      WHEN NOT coalesce({_NUMBER_OK.format(c='price')}, false) THEN 'price_bad'
      WHEN rfd IS NULL THEN 'rfd_null'
      WHEN NOT coalesce({_NUMBER_OK.format(c='rfd')}, false) THEN 'rfd_bad'
      ELSE 'ok' END AS outcome
  FROM integrated_listings)
SELECT outcome, count(*) AS n_rows, count(DISTINCT neigh_id) AS n_neighborhoods FROM o GROUP BY outcome
"""

TRAINING_QUARANTINE_SQL = f"""
WITH o AS (
  SELECT *, CASE
      WHEN price IS NULL THEN 'price_null'
      WHEN NOT coalesce({_NUMBER_OK.format(c='price')}, false) THEN 'price_bad'
      WHEN rfd IS NULL THEN 'rfd_null'
      WHEN NOT coalesce({_NUMBER_OK.format(c='rfd')}, false) THEN 'rfd_bad'
      ELSE 'ok' END AS reason
  FROM integrated_listings)
SELECT * FROM o WHERE reason <> 'ok'
"""

DUPLICATE_ROWS_SQL = """
SELECT *, count(*) AS occurrences FROM integrated_listings GROUP BY ALL HAVING count(*) > 1
"""

CATEGORY_INDEX_SQL = f"""
WITH {TYPED_SAMPLES_CTE}
SELECT neigh, count(*) AS n_rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, neigh) - 1 AS INTEGER) AS idx
FROM typed WHERE neigh IS NOT NULL GROUP BY neigh
"""

SCALER_STATS_SQL = f"""
WITH {TYPED_SAMPLES_CTE}
SELECT count(*) AS n_rows, avg(price) AS mean_price, stddev_samp(price) AS std_price FROM typed
"""

FEATURE_ROWS_SQL = f"""
WITH {TYPED_SAMPLES_CTE},
idx AS (SELECT neigh, CAST(row_number() OVER (ORDER BY count(*) DESC, neigh) - 1 AS INTEGER) AS idx
        FROM typed WHERE neigh IS NOT NULL GROUP BY neigh),
s AS (SELECT avg(price) AS m, stddev_samp(price) AS sd FROM typed),
kk AS (SELECT count(*) AS k FROM idx)
SELECT t.neigh, t.price, t.rfd,
       list_concat([(t.price - s.m) / s.sd],
                   list_transform(range(kk.k), lambda j: CASE WHEN j = i.idx THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END))
         AS features
FROM typed t LEFT JOIN idx i ON t.neigh = i.neigh CROSS JOIN s CROSS JOIN kk
"""

# Closed form of the penalized fit: the indicator block of the system is a
# diagonal matrix minus a rank-one matrix, which Sherman–Morrison inverts.
# Rows with a null category count in the moments but have no indicator.
RIDGE_COEFFICIENTS_SQL = f"""
WITH {TYPED_SAMPLES_CTE},
t AS (SELECT neigh AS k, price AS x, rfd AS y FROM typed),
g AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my, var_pop(x) AS vx,
             covar_pop(x, y) AS cxy, 0.1 / stddev_pop(y) AS lam FROM t),
c AS (SELECT k, count(*) / n AS p, avg(x) - mx AS dx, avg(y) - my AS dy, lam
      FROM t, g WHERE k IS NOT NULL GROUP BY k, n, mx, my, lam),
h AS (SELECT *, 1 / (1 + lam * (1 - p)) AS r FROM c),
u AS (SELECT k, p, dx,
             r * (dx + sum(p * r * dx) OVER () / (1 - sum(p * r) OVER ())) AS ux,
             r * (dy + sum(p * r * dy) OVER () / (1 - sum(p * r) OVER ())) AS uy FROM h),
b AS (SELECT (cxy - sum(p * dx * uy)) / (vx * (1 + lam) - sum(p * dx * ux)) AS slope
      FROM u, g GROUP BY cxy, vx, lam)
SELECT k AS neigh, uy - slope * ux AS effect, slope,
       my - slope * mx - sum(p * (uy - slope * ux)) OVER () AS intercept
FROM u, b, g
"""

UNSEEN_NEIGHBORHOODS_SQL = f"""
WITH {DECODED_MESSAGES_CTE}, {TYPED_SAMPLES_CTE},
m AS (SELECT neighborhood, count(*) AS n_messages FROM valid GROUP BY 1)
SELECT neighborhood, n_messages, n_messages / (SELECT count(*) FROM valid) AS share
FROM m WHERE neighborhood NOT IN (SELECT neigh FROM typed WHERE neigh IS NOT NULL)
"""

PRICE_DRIFT_SQL = f"""
WITH {DECODED_MESSAGES_CTE}, {TYPED_SAMPLES_CTE},
s AS (SELECT neighborhood, count(*) AS n_stream, avg(price) AS stream_mean FROM valid
      WHERE NOT isnan(price) GROUP BY 1),
tr AS (SELECT neigh, count(*) AS n_train, avg(price) AS train_mean FROM typed GROUP BY 1)
SELECT s.neighborhood, n_train, train_mean, n_stream, stream_mean,
       CASE WHEN train_mean = 0 THEN NULL ELSE stream_mean / train_mean END AS ratio
FROM s JOIN tr ON s.neighborhood = tr.neigh
"""

UNTRAINED_REGISTRY_SQL = f"""
WITH {TYPED_SAMPLES_CTE}
SELECT r.neigh_id, r.neigh_name, r.district_name,
       (SELECT count(*) FROM typed t WHERE upper(trim(t.neigh, ' ')) = r.neigh_id) AS n_near
FROM neighborhoods r
WHERE r.neigh_id NOT IN (SELECT neigh FROM typed WHERE neigh IS NOT NULL)
"""


def _typed(spark: SparkSession, folder: str) -> DataFrame:
    return features.typed_samples(read_training_extract(spark, folder))


def _materialized(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder; later passes read that copy.

    The model fit scans its input several times; the written copy also keeps a
    random split identical across those scans and across task retries.
    """
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def type_training_rows(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed (neigh, price, rfd) samples; rows whose numbers do not parse are set aside.

    One pass writes a table partitioned by outcome: the samples under
    ``typed=true`` and the quarantine, with every column and its reason, under
    ``typed=false``; the samples are returned.
    """
    out = out_dir or run_folder(spark, "training-samples")
    features.write_typed(read_training_extract(spark, folder), out)
    return features.read_typed(spark, out)


def training_quarantine(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Training rows that are not samples, with every column and the reason."""
    out = out_dir or run_folder(spark, "training-samples")
    features.write_typed(read_training_extract(spark, folder), out)
    return features.read_typed_quarantine(spark, out, TRAINING_COLUMNS)


def training_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct neighborhoods per training outcome."""
    return features.outcome_summary(read_training_extract(spark, folder))


def training_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicate rows of the training extract, with their occurrences."""
    return features.exact_duplicates(read_training_extract(spark, folder))


def neighborhood_index(spark: SparkSession, folder: str) -> DataFrame:
    """The model's category index over all typed samples."""
    return features.category_index(_typed(spark, folder))


def price_scaler_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample standard deviation of price over typed samples."""
    return features.scaler_stats(_typed(spark, folder))


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows (scaled price, one indicator per neighborhood) of all typed samples."""
    typed = _materialized(spark, _typed(spark, folder))
    return features.feature_rows(typed)


def ridge_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Intercept, price slope and neighborhood effects fitted on all typed samples."""
    return regression.fit_ridge(_typed(spark, folder)).coefficients


def _split(spark: SparkSession, typed: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return _materialized(spark, features.assign_holdout(typed, HOLDOUT_SHARE, seed))


def split_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed samples, each assigned to training (~70%) or hold-out (~30%)."""
    return features.assign_holdout(_typed(spark, folder), HOLDOUT_SHARE, SPLIT_SEED)


def _fit_on_training_share(spark: SparkSession, typed: DataFrame) -> tuple[DataFrame, regression.RidgeModel]:
    split = _split(spark, typed)
    model = regression.fit_ridge(split.where(~F.col("holdout")))
    return split, model


def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the training share and predict every hold-out sample."""
    split, model = _fit_on_training_share(spark, _typed(spark, folder))
    return model.predict(split.where(F.col("holdout"))).select("neigh", "price", "rfd", "prediction")


def holdout_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out size and RMSE of the model fitted on the training share."""
    split, model = _fit_on_training_share(spark, _typed(spark, folder))
    return regression.rmse(model.predict(split.where(F.col("holdout"))))


def rmse_by_neighborhood(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out error per neighborhood (null its own group)."""
    split, model = _fit_on_training_share(spark, _typed(spark, folder))
    return regression.error_by_group(model.predict(split.where(F.col("holdout"))), "neigh")


def train_rfd_model(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Type (quarantining rows that do not parse), split 70/30, fit on the
    training share, publish the model, report. The model replaces the current one.

    Returns one row (n_typed, n_rejected, n_train, n_test, rmse). Five hold-out
    predictions are shown on the console as a preview.
    """
    samples_dir = run_folder(spark, "training-samples")
    features.write_typed(read_training_extract(spark, folder), samples_dir)
    split, model = _fit_on_training_share(spark, features.read_typed(spark, samples_dir))
    regression.publish_model(model, model_dir or model_folder(spark, "income"))
    predictions = model.predict(split.where(F.col("holdout")))
    show_preview(predictions.select("neigh", "price", "prediction"), 5)
    n_rejected = features.read_typed_quarantine(spark, samples_dir, []).select(F.count(F.lit(1))).scalar()
    error = regression.rmse(predictions).select("rmse").scalar()
    return split.agg(
        F.count(F.lit(1)).alias("n_typed"),
        F.count_if(~F.col("holdout")).alias("n_train"),
        F.count_if(F.col("holdout")).alias("n_test"),
    ).select(
        "n_typed",
        n_rejected.alias("n_rejected"),
        "n_train",
        "n_test",
        error.alias("rmse"),
    )


def score_valid_messages(model: regression.RidgeModel, valid: DataFrame) -> DataFrame:
    """Predictions for decoded messages: ids, neighborhood, price, rfd_pred, append_ts."""
    scored = model.predict(valid, "neighborhood")
    return scored.select(*MESSAGE_ID, "neighborhood", "price", F.col("prediction").alias("rfd_pred"), "append_ts")


def _published_model(spark: SparkSession, folder: str, model_dir: str | None) -> regression.RidgeModel:
    if model_dir is None:
        model_dir = run_folder(spark, "rfd-model")
        train_rfd_model(spark, folder, model_dir)
    return regression.load_latest_model(spark, model_dir)


def score_messages_batch(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Backfill: apply the published model to every valid message, written to a table.

    Without ``model_dir`` the model is first trained from the folder's extract.
    """
    model = _published_model(spark, folder, model_dir)
    valid = records.valid_messages(read_messages(spark, folder))
    out = run_folder(spark, "scored-messages")
    score_valid_messages(model, valid).drop("append_ts").write.parquet(out)
    return spark.read.parquet(out)


def hourly_prediction_summary(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Per arrival hour: predictions, and mean and range of the non-NaN ones."""
    model = _published_model(spark, folder, model_dir)
    valid = records.valid_messages(read_messages(spark, folder))
    pred = F.col("rfd_pred")
    ok = ~F.isnan(pred)
    return (
        score_valid_messages(model, valid)
        .groupBy(utc_hour("append_ts").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("n_predictions"),
            F.avg(F.when(ok, pred)).alias("mean_rfd_pred"),
            F.min(F.when(ok, pred)).alias("min_rfd_pred"),
            F.max(F.when(ok, pred)).alias("max_rfd_pred"),
        )
    )


def unseen_neighborhood_report(spark: SparkSession, folder: str) -> DataFrame:
    """Neighborhoods on valid messages that no typed training sample has."""
    valid = records.valid_messages(read_messages(spark, folder))
    per_value = valid.groupBy("neighborhood").agg(F.count(F.lit(1)).alias("n_messages"))
    trained = _typed(spark, folder).where(F.col("neigh").isNotNull()).select("neigh").distinct()
    total = per_value.select(F.sum("n_messages")).scalar()
    unseen = per_value.join(trained, per_value["neighborhood"] == trained["neigh"], "left_anti")
    return unseen.select("neighborhood", "n_messages", (F.col("n_messages") / total).alias("share"))


def price_drift_vs_training(spark: SparkSession, folder: str) -> DataFrame:
    """Stream price level against training price level, per neighborhood on both sides."""
    valid = records.valid_messages(read_messages(spark, folder), ["neighborhood", "price"]).where(~F.isnan("price"))
    stream = valid.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("n_stream"), F.avg("price").alias("stream_mean")
    )
    train = _typed(spark, folder).groupBy("neigh").agg(
        F.count(F.lit(1)).alias("n_train"), F.avg("price").alias("train_mean")
    )
    joined = stream.join(train, stream["neighborhood"] == train["neigh"], "inner")
    return joined.select(
        "neighborhood",
        "n_train",
        "train_mean",
        "n_stream",
        "stream_mean",
        F.when(F.col("train_mean") != 0, F.col("stream_mean") / F.col("train_mean")).alias("ratio"),
    )


def untrained_registry_neighborhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Registry neighborhoods with no typed training sample, and near matches."""
    registry = read_neighborhoods(spark, folder).select("neigh_id", "neigh_name", "district_name")
    typed = _typed(spark, folder)
    exact = typed.where(F.col("neigh").isNotNull()).select(F.col("neigh").alias("neigh_id")).distinct()
    near = typed.groupBy(F.upper(F.trim("neigh")).alias("neigh_id")).agg(F.count(F.lit(1)).alias("n_near"))
    untrained = registry.join(exact, "neigh_id", "left_anti")
    return untrained.join(near, "neigh_id", "left").select(
        "neigh_id", "neigh_name", "district_name", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near")
    )


def count_rows(rows: DataFrame, value: list[str], each: int = 1) -> DataFrame:
    """Rows per distinct ``value``, a row counting ``each``."""
    return rows.groupBy(*value).agg(F.sum(F.lit(each)).alias("n"))


def add_missed_predictions(valid: DataFrame, model: regression.RidgeModel, out_dir: str) -> DataFrame:
    """Append the predictions of valid offers that ``out_dir`` lacks, and return them once each with their number.

    The folder holds CSV rows (neighborhood, price, rfd_pred) without an id, so
    both sides are counted by value. What a stopped run left out, the next one finds.
    """
    spark = valid.sparkSession
    checkpoint_root(spark)
    value = ["neighborhood", "price"]
    written = read_csv(spark, out_dir, PREDICTIONS_SCHEMA).withColumn("neighborhood", F.coalesce("neighborhood", F.lit("")))
    both = merge_counts(count_rows(valid, value), count_rows(written, value, -1), value)
    missing = model.predict(both.where("n > 0"), "neighborhood").select(
        *value, F.col("n").alias("n_missing"), F.col("prediction").alias("rfd_pred")
    )
    missing = missing.checkpoint()  # read again once the folder has changed
    parts = missing.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_missing") - 1, F.lit(ROWS_AT_ONCE).cast("bigint"))))
    copies = F.least(F.col("n_missing") - F.col("_from"), F.lit(ROWS_AT_ONCE).cast("bigint")).cast("int")
    rows = parts.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), copies)))
    append_csv(rows.select(*PREDICTIONS_SCHEMA.fieldNames()), out_dir)
    return missing
