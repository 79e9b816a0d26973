"""Model operators: codes, split, OLS against NumPy, scoring defaults, tree properties, comparisons."""

import subprocess
import sys
import threading
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvio.operators import boosting, forest, models
from pluvio.plans import modelling
from pluvio.schema import MODEL_FEATURES


def test_label_codes_sorted_by_code_point(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("Z",), ("é",), (None,)], "c string")
    codes = {r["level"]: r["code"] for r in models.label_codes(df, ["c"]).collect()}
    assert codes == {"Z": 0, "a": 1, "b": 2, "é": 3}


def test_split_is_deterministic_and_partition_independent(spark):
    ids = spark.range(20000).withColumnRenamed("id", "obs_id")
    a = {r["obs_id"]: r["split"] for r in models.train_test_split(ids).collect()}
    b = {r["obs_id"]: r["split"] for r in models.train_test_split(ids.repartition(11)).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "test") / len(a)
    assert abs(share - 0.2) < 0.01
    other = {r["obs_id"]: r["split"] for r in models.train_test_split(ids, seed=7).collect()}
    assert other != a


def test_ols_matches_numpy(spark, sf0001):
    rows = modelling.prepared_rows(spark, sf0001)
    coefs = models.ols_coefficients(rows, MODEL_FEATURES).collect()[0]
    pdf = rows.toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf[MODEL_FEATURES].to_numpy()])
    beta, *_ = np.linalg.lstsq(x, pdf["label"].to_numpy(), rcond=None)
    got = [coefs["intercept"]] + [coefs[f] for f in MODEL_FEATURES]
    assert got == pytest.approx(beta.tolist(), rel=1e-6, abs=1e-8)
    fit = models.multiple_regression(rows, MODEL_FEATURES).collect()
    resid = pdf["label"].to_numpy() - x @ beta
    r2 = 1 - (resid ** 2).sum() / ((pdf["label"] - pdf["label"].mean()) ** 2).sum()
    assert fit[0]["r2"] == pytest.approx(r2, rel=1e-9)
    metrics = models.regression_metrics(rows, MODEL_FEATURES).collect()[0]
    assert metrics["r2"] == pytest.approx(r2, rel=1e-9)
    assert 0 <= metrics["mae"] <= metrics["rmse"]


def test_scoring_defaults_missing_and_unseen_inputs(spark):
    coefs = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0, 5.0, 6.0)],
                                  "intercept double, humidite double, precipitations double, "
                                  "vitesse_vent double, region double, saison double")
    codes = spark.createDataFrame([("region", "Centre", 0), ("region", "Sud", 4), ("saison", "saison_sèche", 1)],
                                  "feature string, level string, code int")
    req = spark.createDataFrame([(1, 10, 0, 1, "Sud", "saison_sèche"), (2, None, 0, 1, None, "saison_sèche"),
                                 (3, 10, 0, 1, "Mars", "saison_sèche")],
                                "request_id long, humidite long, precipitations long, vitesse_vent long, "
                                "region string, saison string")
    out = {r["request_id"]: r for r in models.score_inputs(
        req, coefs, codes, ["humidite", "precipitations", "vitesse_vent"], ["region", "saison"]).collect()}
    assert out[1]["prediction"] == pytest.approx(1 + 20 + 0 + 4 + 20 + 6) and not out[1]["defaulted"]
    assert out[2]["prediction"] == pytest.approx(1 + 0 + 0 + 4 + 0 + 6) and out[2]["defaulted"]
    assert out[3]["prediction"] == pytest.approx(1 + 20 + 0 + 4 + 0 + 6) and out[3]["defaulted"]


def planted(spark, n=3000):
    rng = np.random.default_rng(3)
    x1, x2, noise = rng.uniform(0, 10, n), rng.uniform(0, 10, n), rng.uniform(0, 10, n)
    y = 3 * x1 + np.sin(x2) * 4 + rng.normal(0, 0.5, n)
    rows = [(i, float(a), float(b), float(c), float(t)) for i, (a, b, c, t) in enumerate(zip(x1, x2, noise, y))]
    return spark.createDataFrame(rows, "obs_id long, x1 double, x2 double, noise double, label double")


@pytest.mark.parametrize("model_type,params", [("random_forest", {"n_estimators": 20, "max_depth": 6}),
                                               ("gradient_boosting", {"n_estimators": 30}),
                                               ("xgboost", {"n_estimators": 40})])
def test_trees_beat_the_mean_and_rank_noise_last(spark, model_type, params):
    rows = models.train_test_split(planted(spark))
    model, metrics, _ = models.train_and_evaluate(rows, ["x1", "x2", "noise"], model_type, params)
    m = {r["split"]: r for r in metrics.collect()}
    assert m["test"]["r2"] > 0.8 and 0 <= m["test"]["mae"] <= m["test"]["rmse"]
    assert m["train"]["n"] + m["test"]["n"] == 3000
    imp = {r["feature"]: r["rank"] for r in models.feature_importances(model, ["x1", "x2", "noise"]).collect()}
    assert imp["x1"] == 1 and imp["noise"] == 3


def test_a_failing_model_is_reported_not_raised(spark):
    rows = models.train_test_split(planted(spark, 500))
    out = {r["model"]: r for r in models.compare_models(rows, ["x1", "x2", "noise"], ["linear", "xgboost"], {"xgboost": {"n_estimators": 0}}).collect()}
    assert out["linear"]["test_r2"] is not None and out["linear"]["error"] is None
    assert out["xgboost"]["test_r2"] is None and "out of range" in out["xgboost"]["error"]


def test_boosted_trees_are_stored_and_split_where_a_plain_search_would(spark, tmp_path):
    rows = planted(spark, 400).withColumn("x1", F.round("x1")).withColumn("x2", F.round("x2"))
    model = boosting.fit(rows, ["x1", "x2"], rounds=12, depth=1, rate=1.0, l2=2.0)
    data = np.array([(r["x1"], r["x2"], r["label"]) for r in rows.collect()])
    left = data[:, 2] - data[:, 2].mean()
    for tree in model.trees:
        best = max(((left[low].sum() ** 2 / (low.sum() + 2) + left[~low].sum() ** 2 / ((~low).sum() + 2)), i, t)
                   for i in (0, 1) for t in np.unique(data[:, i])[:-1] for low in [data[:, i] <= t])
        assert (tree.feature[0], tree.threshold[0]) == best[1:]
        low = data[:, best[1]] <= best[2]
        left = left - np.where(low, left[low].sum() / (low.sum() + 2), left[~low].sum() / ((~low).sum() + 2))
    model.save(spark, str(tmp_path / "trees"))
    again = boosting.BoostedTrees.load(spark, str(tmp_path / "trees"))
    found = [[r["prediction"] for r in m.transform(rows).orderBy("obs_id").collect()] for m in (model, again)]
    assert found[0] == found[1]
    assert np.allclose(data[:, 2] - np.array(found[0]), left)


def test_depth_by_folds_predicts_each_row_once(spark):
    out = models.depth_by_folds(planted(spark, 600), ["x1", "x2", "noise"], (1, 6), folds=3, trees=5).collect()
    assert [(r["max_depth"], r["n"], r["best"]) for r in out] == [(1, 600, False), (6, 600, True)]
    assert all(0 < r["r2"] < 1 for r in out)


def test_best_model_and_verdict_rules(spark):
    comp = spark.createDataFrame(
        [("linear", 0.31, 0.33334, None, None, None), ("random_forest", 0.86, 0.33331, None, None, None),
         ("gradient_boosting", 0.56, 0.2, None, None, None), ("xgboost", None, None, None, None, "missing")],
        "model string, train_r2 double, test_r2 double, rmse double, mae double, error string")
    best = models.best_model(comp).collect()[0]
    assert best["model"] == "linear" and best["best_r2"] == 0.3333
    verdict = {r["model"]: r for r in models.model_verdict(comp).collect()}
    assert set(verdict) == {"linear", "random_forest", "gradient_boosting"}
    assert verdict["random_forest"]["fit"] == "overfit" and verdict["random_forest"]["quality"] == "moderate"
    assert verdict["gradient_boosting"]["quality"] == "weak" and verdict["gradient_boosting"]["fit"] == "overfit"
    assert verdict["linear"]["fit"] == "generalises"
    none = models.best_model(comp.where(F.col("model") == "xgboost")).collect()[0]
    assert none["model"] is None and none["best_r2"] is None


def test_prediction_band_bounds(spark):
    readings = spark.createDataFrame([(0.0,), (2.0,)], "temperature_moyenne double")  # mean 1, std sqrt(2)
    s = 2 ** 0.5
    scored = spark.createDataFrame([(1, 1.0), (2, 1 + s + 0.1), (3, 1 - s - 0.1), (4, 1 + s)],
                                   "request_id long, prediction double")
    band = {r["request_id"]: r["band"] for r in models.prediction_band(scored, readings).collect()}
    assert band == {1: "typical", 2: "high", 3: "low", 4: None}


def test_train_and_predict_rows_and_defaults(spark, sf0001):
    import tempfile
    from pluvio.sources.observations import read_table
    out = modelling.train_and_predict(spark, sf0001, out_dir=tempfile.mkdtemp(prefix="pluvio-tp-"))
    got = {r["request_id"]: r for r in out.collect()}
    specs = {r["spec_id"]: r for r in read_table(spark, sf0001, "model_specs").collect()}
    trainable = set()
    for sid, s in specs.items():
        feats = list(s["features"]) if s["features"] is not None else \
            [c for c in modelling.READING_COLUMNS if c != s["target"]]
        ok = modelling._spec_error(s["model_type"], s["target"], feats) is None
        if ok:
            trainable.add(sid)
    reqs = read_table(spark, sf0001, "score_requests").collect()
    expected = {r["request_id"] for r in reqs if r["spec_id"] in trainable}
    assert set(got) == expected
    assert all(r["prediction"] is not None for r in got.values())
    by_id = {r["request_id"]: r for r in reqs}
    for rid, row in got.items():
        spec = specs[row["spec_id"]]
        feats = list(spec["features"]) if spec["features"] is not None else \
            [c for c in modelling.READING_COLUMNS if c != spec["target"]]
        missing = any(by_id[rid]["inputs"][f] is None for f in feats)
        if missing:
            assert row["defaulted"], rid


def test_a_forest_parts_cells_where_a_plain_search_would(spark):
    ranges = np.stack(np.unravel_index(np.arange(24), (4, 6)))
    rng = np.random.default_rng(5)
    n, label = rng.integers(0, 4, 24).astype(float), rng.normal(0, 3, 24)
    top, deepest = forest._grow(ranges, n, n * label, [1, 30])
    assert np.allclose(deepest[:24][n > 0], label[n > 0])
    off = {}
    for f, own in enumerate(ranges):
        for last in range(own.max()):
            sides = [s for s in (own <= last, own > last) if n[s].sum()]
            fitted = np.select(sides, [np.average(label[s], weights=n[s]) for s in sides])
            off[f, last] = (n * (label - fitted) ** 2).sum(), fitted
    assert np.allclose(top[:24], min(off.values(), key=lambda found: found[0])[1])


def test_a_forest_is_stored_and_holds_no_more_for_more_rows(spark, tmp_path):
    rows = planted(spark, 500)
    sizes = []
    for copies in (1, 20):
        model = models.fit(rows.crossJoin(spark.range(copies).select()), ["x1", "x2"], "random_forest", {"n_estimators": 10})
        sizes.append(len(model.values))
    assert sizes == [32 * 32] * 2
    models.save(model, spark, str(tmp_path / "forest"))
    again = forest.Forest.load(spark, str(tmp_path / "forest"))
    found = [[r["prediction"] for r in m.transform(rows).orderBy("obs_id").collect()] for m in (model, again)]
    assert found[0] == found[1]


def test_boosting_on_cells_learns_what_it_learns_from_rows(spark):
    rows = planted(spark, 600).withColumn("x1", F.round("x1")).withColumn("x2", F.round("x2"))
    names, params = ["x1", "x2"], {"n_estimators": 5}
    plain = models._pipeline(names, models.estimator("gradient_boosting", params)).fit(rows)
    found = [[r["prediction"] for r in m.transform(rows).orderBy("obs_id").collect()]
             for m in (plain, models.fit(rows, names, "gradient_boosting", params))]
    assert found[0] == pytest.approx(found[1])
    assert len(set(found[0])) > 5


def test_boosting_passes_over_cells_however_many_rows_they_hold(spark, monkeypatch):
    seen, sums = [], boosting._sums

    def counted(rows, *rest):
        seen.append(rows.count())
        return sums(rows, *rest)

    monkeypatch.setattr(boosting, "_sums", counted)
    boosting.fit(planted(spark, 50).crossJoin(spark.range(4).select()), ["x1"], rounds=1, depth=1)
    assert len(seen) == 1 and seen[0] <= 50


def test_a_level_of_a_boosted_tree_takes_one_job_over_packed_cells(spark):
    rows, sc = planted(spark, 300), spark.sparkContext
    jobs = []
    for rounds in (1, 6):
        sc.setJobGroup(f"boosting {rounds}", "")
        models.fit(rows, ["x1", "x2"], "gradient_boosting", {"n_estimators": rounds, "max_depth": 2})
        jobs.append(len(sc.statusTracker().getJobIdsForGroup(f"boosting {rounds}")))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] - jobs[0] == 0  # one task holds the packed cells for all levels


def test_boosting_in_one_task_learns_what_passes_over_many_learn(spark, monkeypatch):
    rows, passes, sums = planted(spark, 400), [], boosting._sums
    monkeypatch.setattr(boosting, "_sums", lambda *given: passes.append(1) or sums(*given))
    together = boosting.fit_summary(rows, ["x1", "x2"], rounds=12, depth=2)
    assert not passes
    monkeypatch.setattr(boosting, "MOST_CELLS", 10)
    apart = boosting.fit_summary(rows, ["x1", "x2"], rounds=12, depth=2)
    assert len(passes) == 12 * 2
    for a, b in zip(together.trees, apart.trees, strict=True):
        assert (a.feature == b.feature).all() and (a.threshold == b.threshold).all() and a.value == pytest.approx(b.value)
    assert together.gains == pytest.approx(apart.gains)


def test_sums_of_keys_are_the_same_by_place_and_by_sorting():
    rng = np.random.default_rng(2)
    key, n, s = rng.integers(0, 50, 200), rng.integers(1, 4, 200).astype(float), rng.normal(size=200)
    for a, b in zip(forest._summed(key, 50, n, s), forest._summed(key, 5000, n, s), strict=True):
        assert a == pytest.approx(b)


def test_blocks_hold_cells_however_many_rows_they_stand_for(spark, monkeypatch):
    seen, sums = [], boosting._sums

    def counted(blocks, *rest):
        seen.append(blocks.map(lambda block: (len(block.n), block.n.sum())).collect())
        return sums(blocks, *rest)

    monkeypatch.setattr(boosting, "_sums", counted)
    boosting.fit(planted(spark, 50).crossJoin(spark.range(4).select()), ["x1"], rounds=1, depth=1)
    held, stood_for = map(sum, zip(*seen[0], strict=True))
    assert held <= 50 and stood_for == 200


def test_compared_models_are_fitted_side_by_side(spark, monkeypatch):
    together = threading.Barrier(2, timeout=60)

    def wait(*_):
        together.wait()
        raise ValueError("met the other model")

    monkeypatch.setattr(models, "train_and_evaluate", wait)
    out = models.compare_models(spark.range(1), [], ["linear", "xgboost"]).collect()
    assert [(r["model"], r["error"]) for r in out] == [("linear", "met the other model"), ("xgboost", "met the other model")]


def test_workers_that_grow_trees_need_not_load_mllib():
    code = "import sys; from pluvio.operators import boosting, forest; sys.exit('pyspark.ml' in sys.modules)"
    root = Path(__file__).resolve().parents[1]
    assert subprocess.run([sys.executable, "-c", code], cwd=root).returncode == 0
