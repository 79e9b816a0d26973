"""Model jobs: coding, splitting, training, comparing and scoring.

The temperature model predicts ``temperature_moyenne`` from humidity, rain,
wind and the coded region and season.  Features are prepared once per job
and checkpointed to the shared work folder before several fits reuse them,
so a lost executor recomputes from the checkpoint, not from the raw feed.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from math import ceil
from operator import and_, or_

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.operators import models
from pluvio.schema import (DIMENSIONS, INTEGER_MEASURES, MEASURES, MODEL_FEATURES, MODEL_TARGET, MODEL_TYPES,
                           READING_COLUMNS)
from pluvio.session import kept, output_path
from pluvio.sources.observations import clean_expressions, read_table, readings
from pluvio.functions.labels import canonical_region, canonical_season

# Rows that a task of a tree learner passes over: enough to outweigh the histograms
# it sends, while there are free task slots, and no more than this at any size.
LEAST_ROWS, MOST_ROWS = 50_000, 1_000_000
# Models that are fitted at the same time.
RUNNING_FITS = 4
# Training requests that are worked on at the same time: many short jobs each, which fill the gaps between long ones.
RUNNING_SPECS = 12


def prepared_rows(spark: SparkSession, base_dir: str, checkpoint: bool = False) -> DataFrame:
    """Complete readings as numeric model rows (obs_id, label, features), labels coded."""
    r = readings(spark, base_dir)
    rows = models.training_rows(r, MODEL_TARGET, MODEL_FEATURES, codes=models.label_codes(r))
    return kept(rows) if checkpoint else rows


def spread_for_trees(rows: DataFrame) -> DataFrame:
    """Kept rows in partitions that tree learners can pass over in parallel."""
    rows = kept(rows)
    n, slots = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    return kept(rows.repartition(max(1, ceil(n / MOST_ROWS), min(slots, ceil(n / LEAST_ROWS)))))


def label_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer codes of the region and season levels, in sorted order."""
    return models.label_codes(readings(spark, base_dir), DIMENSIONS)


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded, partition-independent train/test assignment of the complete readings."""
    return models.train_test_split(prepared_rows(spark, base_dir)).select("obs_id", "split")


def _split_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.train_test_split(spread_for_trees(prepared_rows(spark, base_dir)))


def _train(spark: SparkSession, base_dir: str, model_type: str, out_dir: str | None) -> DataFrame:
    """Fit on the training split and write the model, its feature importances and its test predictions."""
    target = out_dir or output_path(spark, f"model-{model_type}")
    model, metrics, scored = models.train_and_evaluate(_split_rows(spark, base_dir), MODEL_FEATURES, model_type,
                                                       model_path=os.path.join(target, "model"))
    models.feature_importances(model, MODEL_FEATURES, spark).write.mode("overwrite").parquet(os.path.join(target, "feature_importances"))
    _test_predictions(scored).write.mode("overwrite").parquet(os.path.join(target, "test_predictions"))
    return metrics


def _test_predictions(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("split") == "test").select("obs_id", F.col("label").alias("actual"), F.col("prediction").alias("predicted"))


def train_linear(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """OLS on the training split; train and test metrics. Saves the model."""
    return _train(spark, base_dir, "linear", out_dir)


def train_random_forest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Random forest (100 trees, deepest allowed) on the training split; train and test metrics."""
    return _train(spark, base_dir, "random_forest", out_dir)


def train_gradient_boosting(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Boosted trees (100 rounds, depth 3, rate 0.1) on the training split; train and test metrics."""
    return _train(spark, base_dir, "gradient_boosting", out_dir)


def train_xgboost(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Regularised boosting (100 rounds, depth 3, rate 0.1) on the training split; train and test metrics."""
    return _train(spark, base_dir, "xgboost", out_dir)


def tune_random_forest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Depths 5, 10 and 20 of the temperature forest by five-fold cross-validation; writes the best, fitted on all rows."""
    rows = spread_for_trees(prepared_rows(spark, base_dir))
    tried = models.depth_by_folds(rows, MODEL_FEATURES, (5, 10, 20), running=RUNNING_FITS)
    depth = tried.where("best").first()["max_depth"]
    models.save(models.fit(rows, MODEL_FEATURES, "random_forest", {"max_depth": depth}), spark, out_dir or output_path(spark, "tuned-forest"))
    return tried


def multiple_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """OLS of temperature on all features over all complete readings."""
    return models.multiple_regression(prepared_rows(spark, base_dir, checkpoint=True), MODEL_FEATURES)


def yearly_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the linear temperature model of all earlier years predicts each year."""
    r = readings(spark, base_dir).withColumn("year", F.year("observed_at"))
    rows = kept(models.training_rows(r, MODEL_TARGET, MODEL_FEATURES, key="year", codes=models.label_codes(r)))
    return models.backtest(rows, MODEL_FEATURES, "year")


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """R2, RMSE and MAE of the all-readings OLS fit."""
    return models.regression_metrics(prepared_rows(spark, base_dir, checkpoint=True), MODEL_FEATURES)


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features of the all-readings OLS fit ranked by |coefficient|."""
    return models.coefficient_importance(prepared_rows(spark, base_dir, checkpoint=True), MODEL_FEATURES)


def actual_vs_predicted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-split temperatures beside the linear model's predictions, with their joint range."""
    _, _, scored = models.train_and_evaluate(_split_rows(spark, base_dir), MODEL_FEATURES, "linear")
    test = _test_predictions(scored)
    rng = test.agg(F.min(F.least("actual", "predicted")).alias("lo"),
                   F.max(F.greatest("actual", "predicted")).alias("hi"))
    return test.crossJoin(F.broadcast(rng))


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every model family on one shared split: train and test fit, or the failure."""
    return models.compare_models(_split_rows(spark, base_dir), MODEL_FEATURES)


def best_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model with the highest test R2 in the comparison."""
    return models.best_model(compare_models(spark, base_dir))


def model_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality and over-fitting label of each compared model."""
    return models.model_verdict(compare_models(spark, base_dir))


def request_features(requests: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Request inputs as they were sent, with canonical labels."""
    canonical = {"region": canonical_region, "saison": canonical_season}
    return requests.select("request_id", *[canonical.get(f, lambda c: c)(F.col(f"inputs.{f}")).alias(f) for f in features])


def score_requests_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request scored with the all-readings linear temperature model."""
    r = readings(spark, base_dir)
    codes = models.label_codes(r)
    rows = kept(models.training_rows(r, MODEL_TARGET, MODEL_FEATURES, codes=codes))
    coefs = models.ols_coefficients(rows, MODEL_FEATURES)
    req = request_features(read_table(spark, base_dir, "score_requests"))
    return models.score_inputs(req, coefs, codes, INTEGER_MEASURES, DIMENSIONS)


def prediction_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each scored request placed low, typical or high against the temperature spread."""
    return models.prediction_band(score_requests_batch(spark, base_dir), readings(spark, base_dir))


def _spec_error(model_type, target, features) -> str | None:
    """Why a training request cannot be trained, or None when it is valid."""
    if model_type not in MODEL_TYPES:
        return f"unknown model type: {model_type!r}"
    if target not in MEASURES:
        return f"target is not a measure: {target!r}"
    unknown = [f for f in features if f not in READING_COLUMNS]
    if unknown:
        return f"unknown feature(s): {', '.join(map(str, unknown))}"
    if target in features:
        return f"target {target!r} is among its own features"
    if not features:
        return "no features"
    return None


def prepared_requests(requests: DataFrame, codes: DataFrame) -> DataFrame:
    """Every reading column of each request as a number with a default of 0, plus a flag per column.

    Labels are canonicalised and coded; numbers are validated like readings.
    A null or invalid value becomes 0 and sets ``<column>__default``.
    """
    raw = requests.select("request_id", "spec_id", *[F.col(f"inputs.{c}").alias(c) for c in MEASURES + DIMENSIONS])
    clean = clean_expressions()
    valid = raw.select("request_id", "spec_id", *[clean[c].alias(c) for c in MEASURES + DIMENSIONS])
    coded = models.with_codes(valid, codes, DIMENSIONS)
    cols = [F.col("request_id"), F.col("spec_id")]
    for c in MEASURES:
        cols += [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c), F.col(c).isNull().alias(f"{c}__default")]
    for d in DIMENSIONS:
        cols += [F.coalesce(F.col(f"{d}_code").cast("double"), F.lit(0.0)).alias(d),
                 F.col(f"{d}_code").isNull().alias(f"{d}__default")]
    return coded.select(*cols)


def _shared_readings(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Kept readings for several fits, and the kept codes of their labels."""
    r = spread_for_trees(readings(spark, base_dir))
    return r, kept(models.label_codes(r))


def _fitted_specs(spark: SparkSession, base_dir: str, r: DataFrame, codes: DataFrame,
                  use: Callable[[Row, list[str], DataFrame, object], object]) -> list[tuple[Row, object, str | None]]:
    """(spec, what ``use`` returned, error) for every training request.

    ``use`` gets the spec, its features, its rows with their split, and the fitted model.  A few specs
    run at a time, over the same kept readings ``r``; each fit is a distributed job of its own, and a failing one leaves the others alone.
    """
    def run(spec: Row) -> tuple[Row, object, str | None]:
        features = list(spec["features"]) if spec["features"] is not None else [c for c in READING_COLUMNS if c != spec["target"]]
        error = _spec_error(spec["model_type"], spec["target"], features)
        if error:
            return spec, None, error
        try:
            seed = int(spec["split_seed"])
            rows = models.training_rows(r, spec["target"], features, codes=codes).withColumn("split", models.split_column(
                "obs_id", seed, float(spec["test_size"])))
            model = models.fit(rows.where(F.col("split") == "train"), features, spec["model_type"], models.parse_params(spec["params"]), seed)
            return spec, use(spec, features, rows, model), None
        except Exception as e:  # belongs to this request's row
            return spec, None, str(e) or type(e).__name__

    specs = read_table(spark, base_dir, "model_specs").orderBy("spec_id").collect()  # requests that people write
    with ThreadPoolExecutor(RUNNING_SPECS) as pool:
        return list(pool.map(inheritable_thread_target(spark)(run), specs))


def train_model_specs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit of every requested model on its own target and features, and the best one of each target.

    Writes each model and its feature importances.
    """
    target = out_dir or output_path(spark, "model-specs")

    def evaluate(spec: Row, features: list[str], rows: DataFrame, model: object) -> tuple:
        name = f"spec_id={spec['spec_id']}"
        models.save(model, spark, os.path.join(target, "models", name))
        models.feature_importances(model, features, spark).coalesce(1).write.mode("overwrite").parquet(os.path.join(target, "feature_importances", name))
        found = {row["split"]: row for row in models.split_metrics(model.transform(rows)).collect()}
        train, test = (found.get(split, dict.fromkeys(("r2", "rmse", "mae"))) for split in ("train", "test"))
        return train["r2"], test["r2"], test["rmse"], test["mae"]

    r, codes = _shared_readings(spark, base_dir)
    results = [(spec["spec_id"], spec["model_type"], spec["target"], spec["features"], *(found or (None,) * 4), error)
               for spec, found, error in _fitted_specs(spark, base_dir, r, codes, evaluate)]
    table = spark.createDataFrame(results, "spec_id bigint, model_type string, target string, features array<string>, train_r2 double, test_r2 double, "
                                           "test_rmse double, test_mae double, error string")
    first = F.row_number().over(Window.partitionBy("target").orderBy(F.desc_nulls_last("test_r2"), "spec_id"))
    return table.join(F.broadcast(_complete_rows(r, results)), "spec_id", "left").select(
        "spec_id", "model_type", "target", "n", "train_r2", "test_r2", "test_rmse", "test_mae",
        ((first == 1) & F.col("test_r2").isNotNull()).alias("best"), "error")


def _complete_rows(r: DataFrame, specs: list[tuple]) -> DataFrame:
    """(spec_id, n): readings with target and features, for each valid spec, counted in one pass."""
    counts = []
    for id_, model_type, target, features, *_ in specs:
        features = features if features is not None else [c for c in READING_COLUMNS if c != target]
        if _spec_error(model_type, target, features) is None:
            complete = reduce(and_, [F.col(c).isNotNull() for c in (target, *features)])
            counts.append(F.struct(F.lit(id_).cast("long").alias("spec_id"), F.count_if(complete).alias("n")))
    if not counts:
        return r.sparkSession.createDataFrame([], "spec_id bigint, n bigint")
    return r.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def train_and_predict(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the model each valid training request names and score that spec's scoring requests.

    Writes each model, its predictions, and the errors of specs that can't be trained.
    """
    target = out_dir or output_path(spark, "train-and-predict")
    asked = os.path.join(target, "requests")
    r, codes = _shared_readings(spark, base_dir)
    # written once by spec, so that each model reads its own requests only
    prepared_requests(read_table(spark, base_dir, "score_requests"), codes).repartition("spec_id").write.mode("overwrite").partitionBy(
        "spec_id").parquet(asked)
    requests = spark.read.parquet(asked)

    def predict(spec: Row, features: list[str], rows: DataFrame, model: object) -> str:
        models.save(model, spark, os.path.join(target, "models", f"spec_id={spec['spec_id']}"))
        defaulted = reduce(or_, [F.col(f"{f}__default") for f in features])
        mine = requests.where(F.col("spec_id") == spec["spec_id"]).select("request_id", *features, defaulted.alias("defaulted"))
        path = os.path.join(target, "predictions", f"spec_id={spec['spec_id']}")
        model.transform(mine).select("request_id", F.lit(spec["spec_id"]).cast("long").alias("spec_id"), F.col("prediction").cast("double").alias(
            "prediction"), "defaulted").write.mode("overwrite").parquet(path)
        return path

    done = _fitted_specs(spark, base_dir, r, codes, predict)
    spark.createDataFrame([(spec["spec_id"], error) for spec, _, error in done if error], "spec_id bigint, error string").write.mode(
        "overwrite").parquet(os.path.join(target, "spec_errors"))
    schema = "request_id bigint, spec_id bigint, prediction double, defaulted boolean"
    paths = [path for _, path, error in done if not error]
    return reduce(DataFrame.union, [spark.read.schema(schema).parquet(path) for path in paths], spark.createDataFrame([], schema))
