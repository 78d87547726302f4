"""Price models of the listing study.

Two tracks:

- The manual model: label codes, IQR outlier removal, min-max scaled price,
  a seeded 80/20 split and a Huber-loss linear fit, with an OLS summary for
  inspection.  Encoding, fences and scaling are fitted before the split, as
  in the original study; error is reported in scaled units and in euros.
- The automatic track: preprocessing fitted on a seeded 70% training share,
  ten-fold comparison of candidate regressors, and the best one saved with
  its preprocessing as one MLlib ``PipelineModel`` for scoring new listings
  and quote requests.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens.ml import model_store, regression, selection
from staylens.operators import encoding, scaling, splits
from staylens.plans.features import FEATURES, LABEL_COLUMNS, NUMERIC_FEATURES, TARGET
from staylens.session import run_folder
from staylens.sources import tables

MODEL_COLUMNS = [*FEATURES, TARGET]


# --- manual track ------------------------------------------------------------


def prepared_model_data(listings: DataFrame) -> tuple[DataFrame, dict, DataFrame]:
    """Complete rows, label codes, IQR-filtered, price min-max scaled.

    Returns (frame with id, features and scaled price; price bounds; label
    dictionary).  Codes and fences are fitted on the complete rows.
    """
    complete = listings.select("id", *MODEL_COLUMNS).na.drop(subset=MODEL_COLUMNS)
    coded, dictionary = encoding.label_encode(complete, LABEL_COLUMNS)
    kept = scaling.iqr_outlier_filter(coded, [*LABEL_COLUMNS, *NUMERIC_FEATURES, TARGET])
    scaled, bounds = scaling.minmax_scale(kept, [TARGET])
    return scaled, bounds[TARGET], dictionary


def fit_scaled_huber(train: DataFrame) -> LinearRegressionModel:
    return regression.fit_huber(train, FEATURES, TARGET)


def huber_predict(model: LinearRegressionModel, df: DataFrame) -> DataFrame:
    return model.transform(regression.assemble(df, FEATURES)).select("id", F.col(TARGET).alias("actual"), "prediction")


def _rmse(pairs: DataFrame) -> float:
    value = pairs.agg(F.sqrt(F.avg((F.col("actual") - F.col("prediction")) ** 2))).first()[0]
    return float(value) if value is not None else math.nan


def price_model_training(spark: SparkSession, base_dir: str, test_size: float = 0.2, seed: int = 357, out_dir: str | None = None) -> DataFrame:
    """Fit the manual Huber price model; one row with split sizes and test RMSE.

    The fitted model, the label dictionary and the price bounds are written
    together under ``out_dir``.
    """
    data, bounds, dictionary = prepared_model_data(tables.listings(spark, base_dir))
    data = splits.train_test_split(data, "id", test_size, seed).cache()
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    model = fit_scaled_huber(train)
    rmse_scaled = _rmse(huber_predict(model, test))
    out = out_dir or run_folder(spark, "price_model_training")
    model.write().overwrite().save(f"{out}/huber_model")
    dictionary.write.mode("overwrite").parquet(f"{out}/label_dictionary")
    scaling.stats_frame(spark, {TARGET: bounds}).write.mode("overwrite").parquet(f"{out}/price_bounds")
    n_train, n_test = train.count(), test.count()
    data.unpersist()
    span = (bounds["max"] - bounds["min"]) if bounds["min"] is not None else math.nan
    return spark.createDataFrame(
        [(n_train, n_test, rmse_scaled, rmse_scaled * span)],
        "n_train bigint, n_test bigint, rmse_scaled double, rmse_price double",
    )


def huber_regression(train: DataFrame, test: DataFrame) -> DataFrame:
    """Huber fit on ``train`` (prepared rows), predictions for ``test``: (id, prediction)."""
    model = fit_scaled_huber(train)
    return huber_predict(model, test).select("id", "prediction")


def residual_diagnostics(train: DataFrame, test: DataFrame) -> DataFrame:
    """Residuals of the Huber fit on training and test rows."""
    model = fit_scaled_huber(train)
    parts = [
        huber_predict(model, train).withColumn("split", F.lit("train")),
        huber_predict(model, test).withColumn("split", F.lit("test")),
    ]
    both = parts[0].unionByName(parts[1])
    return both.select("id", "split", "actual", "prediction", (F.col("actual") - F.col("prediction")).alias("residual"))


def residual_distribution(residuals: DataFrame, bins: int = 50) -> DataFrame:
    """Histogram of ``residual_diagnostics`` by split, on one scale: split, bin, lower, upper, rows, share.

    The range from the least to the greatest residual of both splits is cut
    into ``bins`` of equal width; each holds its lower edge, the last one also
    its upper edge.  Empty bins have a row; equal residuals are all in bin 0.
    """
    low, high = (residuals.agg(f("residual")).scalar() for f in (F.min, F.max))
    edge = lambda i: F.when(i == bins, F.col("high")).otherwise(F.col("low") + (F.col("high") - F.col("low")) * i / bins)
    rows = residuals.where("residual IS NOT NULL").select("split", "residual", low.alias("low"), high.alias("high"))
    width = F.col("high") - F.col("low")
    near = F.when(width > 0, F.least(F.floor((F.col("residual") - F.col("low")) / width * bins), F.lit(bins - 1))).otherwise(0)
    rows = rows.withColumn("near", near.cast("int"))
    # The division is rounded; the edges decide.
    up = (F.col("near") < bins - 1) & (F.col("residual") >= edge(F.col("near") + 1)) & (width > 0)
    down = (F.col("near") > 0) & (F.col("residual") < edge(F.col("near")))
    counts = rows.groupBy("split", (F.col("near") + up.cast("int") - down.cast("int")).alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = residuals.sparkSession.range(bins).select(F.explode(F.array(F.lit("train"), F.lit("test"))).alias("split"), F.col("id").cast("int").alias("bin"), low.alias("low"), high.alias("high"))
    all_bins = grid.join(counts, ["split", "bin"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    share = F.col("rows") / F.nullif(F.sum("rows").over(Window.partitionBy("split")), F.lit(0))
    return all_bins.select("split", "bin", edge(F.col("bin")).alias("lower"), edge(F.col("bin") + 1).alias("upper"), "rows", share.alias("share"))


def ols_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares summary of scaled price on the eight encoded features.

    Codes and IQR fences come from all listings; rows must be complete and
    kept by the fences; price is min-max scaled over those rows.
    """
    listings = tables.listings(spark, base_dir).select("id", *MODEL_COLUMNS)
    coded, _ = encoding.label_encode(listings, LABEL_COLUMNS)
    kept = scaling.iqr_outlier_filter(coded, [*LABEL_COLUMNS, *NUMERIC_FEATURES, TARGET])
    complete = kept.na.drop(subset=MODEL_COLUMNS)
    scaled, _ = scaling.minmax_scale(complete, [TARGET])
    return regression.ols_summary(spark, scaled.cache(), FEATURES, TARGET)


# --- automatic track ---------------------------------------------------------


def priced(listings: DataFrame) -> DataFrame:
    return listings.select("id", *MODEL_COLUMNS).where(F.col(TARGET).isNotNull())


def training_split(listings: DataFrame, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """Priced listings with a seeded 'train'/'test' split column."""
    return splits.train_test_split(priced(listings), "id", test_size, seed)


def _model_key(listings: DataFrame, folds: int, seed: int, test_size: float) -> str:
    settings = f"folds {folds}, seed {seed}, test {test_size}, {' '.join(selection.candidate_models())}"
    return model_store.fingerprint(priced(listings), settings)


def select_price_model(
    spark: SparkSession,
    listings: DataFrame,
    folds: int = 10,
    seed: int = 42,
    test_size: float = 0.3,
    model_dir: str | None = None,
) -> tuple[DataFrame, str]:
    """Cross-validate candidates, save the best pipeline, verify the saved copy.

    Returns (leaderboard, saved model path).  The saved model is reloaded and
    must reproduce the in-memory predictions exactly; then it is stored under
    the fingerprint of the listings.
    """
    split = training_split(listings, test_size, seed).cache()
    train = splits.kfold_assign(split.where("split = 'train'"), "id", folds, seed).cache()
    board = selection.compare_models(train, LABEL_COLUMNS, NUMERIC_FEATURES, TARGET)
    folder = model_dir or run_folder(spark, "price_model_selection")
    board.write.mode("overwrite").parquet(f"{folder}/leaderboard")
    board = spark.read.parquet(f"{folder}/leaderboard")
    best = board.where("rank = 1").first()["model"]
    model = selection.fit_price_pipeline(train, LABEL_COLUMNS, NUMERIC_FEATURES, TARGET, selection.candidate_models(TARGET)[best])
    path = f"{folder}/best_model"
    model.write().overwrite().save(path)
    verify_roundtrip(model, PipelineModel.load(path), split)
    train.unpersist()
    split.unpersist()
    model_store.add_model(spark, "price", _model_key(listings, folds, seed, test_size), path)
    return board, path


def selected_price_model(spark: SparkSession, listings: DataFrame, folds: int = 10, seed: int = 42, test_size: float = 0.3) -> PipelineModel:
    """The best model for these listings: loaded if a selection on equal listings has saved it, else selected now."""
    path = model_store.find_model(spark, "price", _model_key(listings, folds, seed, test_size))
    return PipelineModel.load(path or select_price_model(spark, listings, folds, seed, test_size)[1])


def verify_roundtrip(before: PipelineModel, after: PipelineModel, df: DataFrame) -> None:
    """Raise if the reloaded model predicts anything differently."""
    a = before.transform(df).select("id", F.col("prediction").alias("a"))
    b = after.transform(df).select("id", F.col("prediction").alias("b"))
    bad = a.join(b, "id", "full").where(~F.col("a").eqNullSafe(F.col("b"))).limit(1).count()
    if bad:
        raise RuntimeError("reloaded price model predicts differently from the fitted one")


def price_model_selection(spark: SparkSession, base_dir: str, folds: int = 10, seed: int = 42) -> DataFrame:
    """Ten-fold leaderboard of candidate price models; the best is saved with its preprocessing."""
    board, _ = select_price_model(spark, tables.listings(spark, base_dir), folds, seed)
    return board.select("model", "mae", "mse", "rmse", "r2", "rank")


def price_model_holdout_ranking(spark: SparkSession, base_dir: str, seed: int = 42, test_size: float = 0.3) -> DataFrame:
    """Every candidate fitted on the training share and measured on the held-out listings, ranked by r2."""
    split = training_split(tables.listings(spark, base_dir), test_size, seed)
    return selection.rank_on_holdout(split.where("split = 'train'"), split.where("split = 'test'"), LABEL_COLUMNS, NUMERIC_FEATURES, TARGET)


def holdout_predict(spark: SparkSession, base_dir: str, folds: int = 10, seed: int = 42, model_path: str | None = None) -> DataFrame:
    """The selected model's predictions for the 30% held-out listings.

    ``model_path`` names a model saved by an earlier selection with the same
    seed; without it the stored model for these listings is used.
    """
    listings = tables.listings(spark, base_dir)
    model = PipelineModel.load(model_path) if model_path else selected_price_model(spark, listings, folds, seed)
    split = training_split(listings, 0.3, seed)
    return model.transform(split.where("split = 'test'")).select("id", F.col(TARGET).cast("double").alias("price"), "prediction")


def quote_scoring(spark: SparkSession, base_dir: str, folds: int = 10, seed: int = 42, model_path: str | None = None) -> DataFrame:
    """Price quote requests with the saved best model; unseen labels get the mode.

    ``model_path`` names a saved model; without it the stored model for the
    listings is used, and one is selected if there is none.
    """
    model = PipelineModel.load(model_path) if model_path else selected_price_model(spark, tables.listings(spark, base_dir), folds, seed)
    return score_quotes(model, tables.quote_requests(spark, base_dir))


def score_quotes(model: PipelineModel, quotes: DataFrame) -> DataFrame:
    """(request_id, requested_at, prediction) for each quote request."""
    return model.transform(quotes).select("request_id", "requested_at", "prediction")


def model_roundtrip(spark: SparkSession, base_dir: str, seed: int = 42, model_dir: str | None = None) -> DataFrame:
    """Fit a price pipeline, save it, reload it: predictions before and after for every priced listing."""
    split = training_split(tables.listings(spark, base_dir), 0.3, seed).cache()
    estimator = RandomForestRegressor(featuresCol="features", labelCol=TARGET, numTrees=40, maxDepth=8, seed=seed)
    model = selection.fit_price_pipeline(split.where("split = 'train'"), LABEL_COLUMNS, NUMERIC_FEATURES, TARGET, estimator)
    path = f"{model_dir or run_folder(spark, 'model_roundtrip')}/price_model"
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    a = model.transform(split).select("id", F.col("prediction").alias("prediction_before"))
    b = reloaded.transform(split).select("id", F.col("prediction").alias("prediction_after"))
    return a.join(b, "id")


def auto_preprocess(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """70/30 split, then imputation and one-hot/target encoding fitted on the training share.

    Returns (id, split, price, features) with the assembled features as an array.
    """
    split = training_split(tables.listings(spark, base_dir), 0.3, seed)
    prep = selection.fit_preprocessing(split.where("split = 'train'"), LABEL_COLUMNS, NUMERIC_FEATURES, TARGET)
    return prep.transform(split).select(
        "id", "split", F.col(TARGET).cast("double").alias("price"), vector_to_array("features").alias("features")
    )


def _feature_names(prep: PipelineModel, sample: DataFrame) -> list[str]:
    """Readable names of the assembled feature vector's slots."""
    attrs = prep.transform(sample).schema["features"].metadata["ml_attr"]["attrs"]
    slots = sorted((a["idx"], a["name"]) for group in attrs.values() for a in group)
    indexer = next(s for s in prep.stages if hasattr(s, "labelsArray"))
    labels = dict(zip(indexer.getInputCols(), indexer.labelsArray))
    names = []
    for _, raw in slots:
        if raw.startswith("_imp_"):
            names.append(raw[len("_imp_"):])
        elif raw.startswith("_tev_"):
            names.append(f"{raw[len('_tev_'):]} (target mean)")
        elif raw.startswith("_oh_"):
            column, _, position = raw[len("_oh_"):].rpartition("_")
            values = labels.get(column, [])
            if position.isdigit() and int(position) < len(values):
                names.append(f"{column}={values[int(position)]}")
            else:
                names.append(f"{column}=(other)")
        else:
            names.append(raw)
    return names


def price_feature_importance(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Which inputs drive listing prices: random-forest importances by feature.

    A forest pipeline is fitted on the seeded 70% training share; one row per
    slot of the assembled vector (numeric features, one-hot label values,
    target-encoded labels) with its importance (the importances sum to 1).
    """
    split = training_split(tables.listings(spark, base_dir), 0.3, seed)
    train = split.where("split = 'train'")
    estimator = RandomForestRegressor(featuresCol="features", labelCol=TARGET, numTrees=40, maxDepth=8, seed=seed)
    model = selection.fit_price_pipeline(train, LABEL_COLUMNS, NUMERIC_FEATURES, TARGET, estimator)
    prep = PipelineModel(stages=model.stages[:-1])
    names = _feature_names(prep, train.limit(1))
    weights = model.stages[-1].featureImportances.toArray().tolist()
    rows = [(n, float(w)) for n, w in zip(names, weights)]
    return spark.createDataFrame(rows, "feature string, importance double").orderBy(F.desc("importance"), "feature")
