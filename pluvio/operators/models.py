"""Regression and tree models on the readings, with MLlib.

Features are the three integer measures and the two labels coded as numbers
(codes 0..k-1 in code point order of the levels), so trees split on label
codes as on any number.  The train/test split is a deterministic function of
the seed and the row key (first 8 hex digits of an MD5 digest), so it does not
depend on partitioning or on reruns.

Model fitting is the one eager step: MLlib runs its distributed passes when
``fit`` is called.  The features are prepared once and cut from their lineage
with a reliable checkpoint before several models are fitted on them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pluvio.functions.columns import as_double
from pluvio.operators import boosting, cells, forest
from pluvio.schema import DIMENSIONS, MODEL_FEATURES, MODEL_TARGET, MODEL_TYPES

Model = PipelineModel | boosting.BoostedTrees | forest.Forest

# Deepest tree MLlib accepts; stands for "unlimited depth".
MAX_TREE_DEPTH = 30
# Default hyper-parameters of the model families.
DEFAULT_TREES = 100
DEFAULT_BOOST_DEPTH = 3
DEFAULT_LEARNING_RATE = 0.1
DEFAULT_SEED = 42
DEFAULT_TEST_SIZE = 0.2


class InvalidSpec(ValueError):
    """Raised for a model request that cannot be trained."""


# --------------------------------------------------------------------------- label codes

def label_codes(df: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """(feature, level, code): distinct non-null levels per dimension, code 0.. in sorted order."""
    entries = [F.struct(F.lit(d).alias("feature"), F.col(d).cast("string").alias("level")) for d in dimensions]
    levels = df.select(F.inline(F.array(*entries))).where(F.col("level").isNotNull()).distinct()
    # One row per level of a dimension: the window sorts a handful of rows.
    return levels.select("feature", "level",
                         (F.row_number().over(Window.partitionBy("feature").orderBy("level")) - 1)
                         .cast("int").alias("code"))


def code_map(codes: DataFrame, dimension: str) -> DataFrame:
    return codes.where(F.col("feature") == dimension).select(
        F.col("level").alias(f"_lvl_{dimension}"), F.col("code").alias(f"_code_{dimension}"))


def with_codes(df: DataFrame, codes: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Add ``<d>_code`` columns (null for a null or unknown level).

    The code table has one row per level of a label dimension, so it is
    broadcast: its size is the dimension's cardinality, not the data size.
    """
    out = df
    for d in dimensions:
        cm = F.broadcast(code_map(codes, d))
        out = out.join(cm, out[d] == cm[f"_lvl_{d}"], "left").drop(f"_lvl_{d}") \
            .withColumnRenamed(f"_code_{d}", f"{d}_code")
    return out


# --------------------------------------------------------------------------- split

def split_column(key: str | Column, seed: int = DEFAULT_SEED, test_size: float = DEFAULT_TEST_SIZE) -> Column:
    """'test' when md5(seed|key)'s first 32 bits / 2^32 fall below ``test_size``, else 'train'."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), k.cast("string")))
    u = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / 4294967296.0
    return F.when(u < F.lit(float(test_size)), "test").otherwise("train")


def training_rows(df: DataFrame, target: str = MODEL_TARGET, features: Sequence[str] = MODEL_FEATURES,
                  key: str = "obs_id", codes: DataFrame | None = None,
                  categorical: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Complete rows with numeric features: (key, label, <features as double>).

    Label features are replaced by their codes.  Rows with the target or any
    feature missing are left out.
    """
    cats = [f for f in features if f in categorical]
    codes = codes if codes is not None else label_codes(df, cats or list(categorical))
    complete = df
    for c in [target, *features]:
        complete = complete.where(F.col(c).isNotNull())
    coded = with_codes(complete, codes, cats) if cats else complete
    cols = [F.col(key), as_double(target).alias("label")]
    for f in features:
        cols.append((F.col(f"{f}_code") if f in cats else F.col(f)).cast("double").alias(f))
    return coded.select(*cols)


def train_test_split(rows: DataFrame, key: str = "obs_id", seed: int = DEFAULT_SEED,
                     test_size: float = DEFAULT_TEST_SIZE) -> DataFrame:
    return rows.withColumn("split", split_column(key, seed, test_size))


# --------------------------------------------------------------------------- estimators

def estimator(model_type: str, params: Mapping | None = None, seed: int = DEFAULT_SEED):
    """MLlib regressor for a model family and its hyper-parameters.

    ``params`` keys: n_estimators, max_depth (None = unlimited), learning_rate;
    see :func:`effective_params`.  The linear model ignores them.
    """
    if model_type == "linear":
        return LinearRegression(featuresCol="features", labelCol="label", solver="normal",
                                regParam=0.0, elasticNetParam=0.0, fitIntercept=True)
    if model_type not in MODEL_TYPES:
        raise InvalidSpec(f"unknown model type: {model_type!r}")
    p = effective_params(model_type, params)
    if model_type == "random_forest":
        return RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=p["n_estimators"],
                                     maxDepth=p["max_depth"], featureSubsetStrategy="all", subsamplingRate=1.0,
                                     bootstrap=True, cacheNodeIds=True, seed=seed)
    if model_type == "gradient_boosting":
        return GBTRegressor(featuresCol="features", labelCol="label", lossType="squared",
                            maxIter=p["n_estimators"], maxDepth=p["max_depth"], stepSize=p["learning_rate"],
                            cacheNodeIds=True, seed=seed)
    raise InvalidSpec(f"{model_type} is not an MLlib learner")


def effective_params(model_type: str, params: Mapping | None) -> dict:
    """Hyper-parameters a family actually uses, defaults filled in; a value out of range is an invalid spec.

    A null ``max_depth`` means unlimited, which is the deepest tree Spark can hold.
    """
    if model_type == "linear":
        return {}
    given = {k: v for k, v in dict(params or {}).items() if v is not None or k == "max_depth"}
    depth = given.get("max_depth", None if model_type == "random_forest" else DEFAULT_BOOST_DEPTH)
    found = {"n_estimators": int(given.get("n_estimators", DEFAULT_TREES)),
             "max_depth": MAX_TREE_DEPTH if depth is None else int(depth)}
    if model_type != "random_forest":
        found["learning_rate"] = float(given.get("learning_rate", DEFAULT_LEARNING_RATE))
    if found["n_estimators"] < 1 or not 0 <= found["max_depth"] <= MAX_TREE_DEPTH or not 0 < found.get("learning_rate", 1) <= 1:
        raise InvalidSpec(f"hyper-parameter out of range: {found}")
    return found


def fit(rows: DataFrame, features: Sequence[str], model_type: str, params: Mapping | None = None,
        seed: int = DEFAULT_SEED) -> Model:
    """Fit a model of a family on rows with a ``label`` column."""
    if model_type == "xgboost":
        p = effective_params(model_type, params)
        return boosting.fit_summary(rows, features, p["n_estimators"], p["max_depth"], p["learning_rate"])
    if model_type == "random_forest":
        p = effective_params(model_type, params)
        return fit_forests(rows, features, p["n_estimators"], [p["max_depth"]], seed)[0]
    if model_type == "gradient_boosting":
        p = effective_params(model_type, params)
        bounds = cells.upper_bounds(rows, features)
        if p["max_depth"] <= boosting.DEEPEST:
            return boosting.fit_summary(rows, features, p["n_estimators"], p["max_depth"], p["learning_rate"], 0.0, bounds, gradient=True)
        return _deep_boosting(rows, features, bounds, estimator(model_type, params, seed))
    return _pipeline(features, estimator(model_type, params, seed)).fit(rows)


def _deep_boosting(rows: DataFrame, features: Sequence[str], bounds: Sequence[np.ndarray], regressor: GBTRegressor) -> PipelineModel:
    """MLlib's boosted trees; what they learn from a cell's rows is their mean and number."""
    ranges = cells.ranges(features, bounds)
    own = ranges.getOutputCols()
    merged = ranges.transform(rows).groupBy(*own).agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    # a cast leaves out that a Bucketizer calls ranges categories, which trees would not keep in order
    merged = merged.select(*[F.col(c).cast("int").alias(c) for c in own], "label", "weight")
    return PipelineModel([ranges, *_pipeline(own, regressor.setWeightCol("weight")).fit(merged).stages])


def _pipeline(features: Sequence[str], regressor) -> Pipeline:
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error"), regressor])


def fit_forests(rows: DataFrame, features: Sequence[str], trees: int, depths: Sequence[int], seed: int = DEFAULT_SEED) -> list[Model]:
    """A random forest for each greatest depth; MLlib grows them if the features have too many cells for one task."""
    bounds = cells.upper_bounds(rows, features)
    if forest.n_cells(bounds) <= forest.MOST_CELLS:
        return forest.fit(rows, features, bounds, trees, depths, seed)
    return [_pipeline(features, estimator("random_forest", {"n_estimators": trees, "max_depth": depth}, seed)).fit(rows) for depth in depths]


def save(model: Model, spark: SparkSession, path: str) -> None:
    """Store a fitted model, replacing an earlier one at the path."""
    if isinstance(model, PipelineModel):
        model.write().overwrite().save(path)
    else:
        model.save(spark, path)


def split_metrics(pred: DataFrame, by: str = "split") -> DataFrame:
    """Per split: n, r2 = 1 - SSE/SST, rmse = sqrt(SSE/n), mae."""
    err = F.col("label") - F.col("prediction")
    return pred.groupBy(by).agg(
        F.count("*").alias("n"),
        (1.0 - F.try_divide(F.sum(err * err), F.var_pop("label") * F.count("*"))).alias("r2"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"))


def train_and_evaluate(split_rows: DataFrame, features: Sequence[str], model_type: str,
                       params: Mapping | None = None, seed: int = DEFAULT_SEED,
                       model_path: str | None = None) -> tuple[Model, DataFrame, DataFrame]:
    """Fit on the train split; return (model, metrics per split, scored rows)."""
    train = split_rows.where(F.col("split") == "train")
    model = fit(train, features, model_type, params, seed)
    if model_path:
        save(model, split_rows.sparkSession, model_path)
    scored = model.transform(split_rows)
    metrics = split_metrics(scored).select("split", "n", "r2", "rmse", "mae")
    return model, metrics, scored


def importance_values(model: Model, features: Sequence[str]) -> list[tuple[str, float]]:
    """Each feature's share of the gain in a tree model, or the size of its coefficient in a linear one."""
    if isinstance(model, boosting.BoostedTrees):
        total = sum(model.gains.values()) or 1.0
        return [(f, model.gains[f] / total) for f in features]
    if isinstance(model, forest.Forest):
        return list(zip(features, model.shares, strict=True))
    last = model.stages[-1]
    if hasattr(last, "featureImportances"):
        return list(zip(features, last.featureImportances.toArray().tolist(), strict=True))
    return [(f, abs(float(c))) for f, c in zip(features, last.coefficients.toArray().tolist(), strict=True)]


def feature_importances(model: Model, features: Sequence[str], spark: SparkSession | None = None) -> DataFrame:
    """(feature, importance, rank) of a fitted model."""
    return ranked_terms(importance_values(model, features), spark)


def ranked_terms(pairs: Sequence[tuple[str, float]], spark: SparkSession | None = None) -> DataFrame:
    """(feature, importance, rank) from the few values of a fitted model."""
    spark = spark or SparkSession.getActiveSession()
    rows = [(f, float(v), i) for i, (f, v) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "feature string, importance double, _order int")
    return df.select("feature", "importance",
                     F.row_number().over(Window.orderBy(F.desc("importance"), "_order")).cast("int").alias("rank"))


# --------------------------------------------------------------------------- all-rows linear model

def ols_coefficients(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row: intercept and one coefficient per feature of OLS on all rows.

    MLlib's normal-equation solver aggregates X'X and X'y in one distributed
    pass and solves the small system on the driver.
    """
    model = fit(rows, features, "linear")
    lr = model.stages[-1]
    coef = [float(c) for c in lr.coefficients.toArray().tolist()]
    spark = rows.sparkSession
    return spark.createDataFrame([tuple([float(lr.intercept)] + coef)],
                                 ", ".join(["intercept double"] + [f"`{f}` double" for f in features]))


def linear_fitted(rows: DataFrame, coefs: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows with ``prediction`` from a one-row coefficient table (broadcast)."""
    c = coefs.select(*[F.col(x).alias(f"_c_{x}") for x in ["intercept", *features]])
    pred = F.col("_c_intercept")
    for f in features:
        pred = pred + F.col(f"_c_{f}") * F.col(f)
    return rows.crossJoin(F.broadcast(c)).select(*rows.columns, pred.alias("prediction"))


def multiple_regression(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """(term, coefficient, r2, rmse, grade) of OLS with intercept on all rows."""
    coefs = ols_coefficients(rows, features)
    fitted = linear_fitted(rows, coefs, features)
    err = F.col("label") - F.col("prediction")
    fitq = fitted.agg((1.0 - F.try_divide(F.sum(err * err), F.var_pop("label") * F.count("*"))).alias("r2"),
                      F.sqrt(F.avg(err * err)).alias("rmse"))
    terms = coefs.select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("term"), F.col(t).alias("coefficient")) for t in ["intercept", *features]])))
    grade = F.when(F.col("r2") > 0.5, "good").when(F.col("r2") > 0.2, "fair").otherwise("poor")
    return terms.crossJoin(F.broadcast(fitq)).select("term", "coefficient", "r2", "rmse", grade.alias("grade"))


def regression_metrics(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """n, r2, rmse and mae of the all-rows OLS fit on its own rows."""
    fitted = linear_fitted(rows, ols_coefficients(rows, features), features)
    err = F.col("label") - F.col("prediction")
    return fitted.agg(F.count("*").alias("n"),
                      (1.0 - F.try_divide(F.sum(err * err), F.var_pop("label") * F.count("*"))).alias("r2"),
                      F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"))


def coefficient_importance(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Features ranked by |coefficient| of the all-rows OLS fit; ties to the earlier feature."""
    coefs = ols_coefficients(rows, features)
    long = coefs.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.abs(F.col(f)).alias("importance"), F.lit(i).alias("_order"))
        for i, f in enumerate(features)])))
    # Five rows: ranking them is a sort of one tiny partition.
    return long.select("feature", "importance",
                       F.row_number().over(Window.orderBy(F.desc("importance"), "_order")).cast("int").alias("rank"))


def backtest(rows: DataFrame, features: Sequence[str], period: str) -> DataFrame:
    """(period, n_train, n_test, bias, mae, rmse, r2): each period predicted by OLS on all earlier ones; the first has no row.

    Counts, means and covariances of each period are computed once, and those of earlier periods are put together, so
    all models come from one pass over ``rows`` and a second one measures their errors.  The driver
    holds one row for each period, such as a year.  Errors are null where earlier rows don't determine the model.
    """
    names = [*features, "label"]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    moments = rows.groupBy(period).agg(F.count("*").alias("n"), F.array(*[F.avg(c) for c in names]).alias("means"),
                                       F.array(*[F.covar_pop(a, b) for a, b in pairs]).alias("covariances")).orderBy(period).collect()
    n, mean, spread, fitted = 0, np.zeros(len(names)), np.zeros((len(names), len(names))), []
    for m in moments:
        if n:
            fitted.append((m[period], n, m["n"], _coefficients(mean, spread)))
        own = np.zeros_like(spread)
        for (a, b), value in zip(pairs, m["covariances"], strict=True):
            own[names.index(a), names.index(b)] = own[names.index(b), names.index(a)] = value * m["n"]
        gap = np.array(m["means"]) - mean
        spread += own + np.outer(gap, gap) * n * m["n"] / (n + m["n"])
        mean += gap * m["n"] / (n + m["n"])
        n += m["n"]
    models = rows.sparkSession.createDataFrame(fitted, f"{period} {rows.schema[period].dataType.simpleString()}, n_train long, n_test long, _model array<double>")
    predicted = sum((F.col("_model")[i + 1] * F.col(f) for i, f in enumerate(features)), F.col("_model")[0])
    off = F.col("off")
    errors = rows.join(F.broadcast(models.where("_model is not null").select(period, "_model")), period).select(period, "label", (predicted - F.col("label")).alias("off")).groupBy(
        period).agg(F.avg(off).alias("bias"), F.avg(F.abs(off)).alias("mae"), F.sqrt(F.avg(off * off)).alias("rmse"),
                    (1 - F.try_divide(F.avg(off * off), F.var_pop("label"))).alias("r2"))
    return models.drop("_model").join(errors, period, "left")


def _coefficients(mean: np.ndarray, spread: np.ndarray) -> list[float] | None:
    """Intercept and coefficients from the means and centred cross products of features and label, or None if not unique."""
    x, y = spread[:-1, :-1], spread[:-1, -1]
    scale = np.sqrt(np.diag(x))
    if not scale.all() or np.linalg.matrix_rank(x / np.outer(scale, scale), tol=1e-9, hermitian=True) < len(x):
        return None
    b = np.linalg.solve(x / np.outer(scale, scale), y / scale) / scale
    return [float(mean[-1] - b @ mean[:-1]), *b.tolist()]


# --------------------------------------------------------------------------- scoring

def score_inputs(requests: DataFrame, coefs: DataFrame, codes: DataFrame, numeric: Sequence[str],
                 categorical: Sequence[str], key: str = "request_id") -> DataFrame:
    """Linear prediction per request from prepared inputs, defaulting missing values.

    ``requests`` holds ``key`` and one column per feature: numbers already
    validated (invalid ones null) and labels already canonical.  A null number
    becomes 0 and a null or unknown label code 0; ``defaulted`` flags either.
    """
    coded = with_codes(requests, codes, categorical)
    feats = []
    flags = F.lit(False)
    for f in numeric:
        feats.append(F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f))
        flags = flags | F.col(f).isNull()
    for f in categorical:
        feats.append(F.coalesce(F.col(f"{f}_code").cast("double"), F.lit(0.0)).alias(f))
        flags = flags | F.col(f"{f}_code").isNull()
    prepared = coded.select(key, *feats, flags.alias("defaulted"))
    scored = linear_fitted(prepared, coefs, [*numeric, *categorical])
    return scored.select(key, "prediction", "defaulted")


def compare_models(split_rows: DataFrame, features: Sequence[str],
                   model_types: Sequence[str] = MODEL_TYPES, params: Mapping[str, Mapping] | None = None,
                   seed: int = DEFAULT_SEED, model_dir: str | None = None) -> DataFrame:
    """Fit every model family on one prepared split; one row of metrics or error per model."""
    params = params or {}
    spark = split_rows.sparkSession

    def compared(mt: str) -> tuple:
        try:
            path = os.path.join(model_dir, mt) if model_dir else None
            _, metrics, _ = train_and_evaluate(split_rows, features, mt, params.get(mt), seed, path)
            m = {r["split"]: r for r in metrics.collect()}
            tr, te = m.get("train"), m.get("test")
            return (mt, tr["r2"] if tr else None, te["r2"] if te else None,
                    te["rmse"] if te else None, te["mae"] if te else None, None)
        except Exception as err:  # any failure belongs to its model's row
            return mt, None, None, None, None, str(err) or type(err).__name__

    # a boosted tree waits for the one before it, which leaves room for the other models
    with ThreadPoolExecutor(len(model_types) or 1) as pool:
        rows = list(pool.map(inheritable_thread_target(spark)(compared), model_types))
    return spark.createDataFrame(rows, "model string, train_r2 double, test_r2 double, rmse double, "
                                       "mae double, error string")


def best_model(comparison: DataFrame, model_types: Sequence[str] = MODEL_TYPES) -> DataFrame:
    """Model with the highest test R2 rounded half-even to 4 dp; ties to the earlier model."""
    order = F.array_position(F.array(*[F.lit(m) for m in model_types]), F.col("model"))
    rounded = F.rint(F.col("test_r2") * 1e4) / 1e4
    best = comparison.where(F.col("test_r2").isNotNull()).agg(
        F.min(F.struct((-rounded).alias("k"), order.alias("o"), F.col("model").alias("m"),
                       rounded.alias("r"))).alias("b"))
    return best.select(F.col("b.m").alias("model"), F.col("b.r").alias("best_r2"))


def model_verdict(comparison: DataFrame) -> DataFrame:
    """Quality of each model by test R2 and its fit by the train-test gap."""
    te, tr = F.col("test_r2"), F.col("train_r2")
    quality = F.when(te > 0.8, "excellent").when(te > 0.5, "good").when(te > 0.2, "moderate").otherwise("weak")
    gap = tr - te
    fitl = F.when(gap > 0.15, "overfit").when(gap > 0.05, "slight").otherwise("generalises")
    return comparison.where(te.isNotNull() & tr.isNotNull()).select(
        "model", "train_r2", "test_r2", quality.alias("quality"), fitl.alias("fit"))


def prediction_band(scored: DataFrame, readings: DataFrame, target: str = MODEL_TARGET,
                    key: str = "request_id") -> DataFrame:
    """low, typical or high against mean +- one sample std of the target; null on a bound."""
    x = as_double(target)
    ms = readings.agg(F.avg(x).alias("_m"), F.stddev_samp(x).alias("_s"))
    p, lo, hi = F.col("prediction"), F.col("_m") - F.col("_s"), F.col("_m") + F.col("_s")
    band = F.when((p > lo) & (p < hi), "typical").when(p > hi, "high").when(p < lo, "low")
    return scored.crossJoin(F.broadcast(ms)).select(key, "prediction", band.alias("band"))


def parse_params(text: str | None) -> dict:
    """Hyper-parameters from a JSON object; keys kept only when present."""
    if not text:
        return {}
    obj = json.loads(text)
    return obj if isinstance(obj, dict) else {}


def depth_by_folds(rows: DataFrame, features: Sequence[str], depths: Sequence[int], folds: int = 5, trees: int = DEFAULT_TREES,
                   seed: int = DEFAULT_SEED, running: int = 4) -> DataFrame:
    """(max_depth, n, rmse, r2, best) of forests by cross-validation; up to ``running`` folds at a time.

    A hash of the key ``obs_id`` deals the rows to folds, the same for every depth.  Each
    fold is predicted by a forest fitted on the others, and the errors of all folds count together.
    """
    digest = F.conv(F.substring(F.md5(F.concat_ws("|", F.lit(f"fold {seed}"), F.col("obs_id").cast("string"))), 1, 8), 16, 10)
    rows = rows.withColumn("_fold", (digest.cast("long") % folds).cast("int"))

    depths = sorted(depths)
    error = F.pow(F.col("label") - F.col("prediction"), 2)

    def errors(fold: int) -> list[tuple[int, int, float]]:
        fitted = fit_forests(rows.where(F.col("_fold") != fold), features, trees, depths, seed)
        found = [model.transform(rows.where(F.col("_fold") == fold)).agg(F.count("*"), F.sum(error)).first() for model in fitted]
        return [(depth, n, sse or 0.0) for depth, (n, sse) in zip(depths, found, strict=True)]

    with ThreadPoolExecutor(running) as pool:
        found = [part for fold in pool.map(inheritable_thread_target(rows.sparkSession)(errors), range(folds)) for part in fold]
    spread = rows.agg(F.var_pop("label") * F.count("*")).first()[0]
    table = []
    for depth in depths:
        n, sse = (sum(part[i] for part in found if part[0] == depth) for i in (1, 2))
        table.append((depth, n, (sse / n) ** 0.5 if n else None, 1 - sse / spread if spread else None))
    best = min(table, key=lambda row: (row[2] is None, row[2], row[0]))[0]
    return rows.sparkSession.createDataFrame([(*row, row[0] == best) for row in table], "max_depth int, n bigint, rmse double, r2 double, best boolean")
