"""Metrics on a hand example, preprocessing fits, the split, and both models."""

import math
import os
import pickle
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from txnrisk.operators import metrics, preprocess
from txnrisk.plans import training

PROBA = [0.9, 0.8, 0.8, 0.6, 0.5, 0.4, 0.4, 0.1]
LABEL = [1, 1, 0, 0, 1, 0, 0, 0]


@pytest.fixture(scope="module")
def pairs(spark):
    return spark.createDataFrame(list(zip(LABEL, PROBA)), "label int, proba double")


def test_roc_auc_counts_ties_one_half(pairs):
    assert metrics.roc_auc(pairs).first()["roc_auc"] == pytest.approx(5 / 6)


def test_average_precision_is_a_step_sum(pairs):
    assert metrics.average_precision(pairs).first()["pr_auc"] == pytest.approx(34 / 45)


def test_class_report_and_averages(pairs):
    rows = {r["class_label"]: r for r in metrics.class_report(pairs, 0.5).collect()}
    assert (rows[0]["precision"], rows[0]["recall"], rows[0]["f1"], rows[0]["support"]) == pytest.approx((1.0, 0.6, 0.75, 5))
    assert (rows[1]["precision"], rows[1]["recall"], rows[1]["f1"], rows[1]["support"]) == pytest.approx((0.6, 1.0, 0.75, 3))
    avg = {r["row_name"]: r for r in metrics.report_averages(pairs, 0.5).collect()}
    assert avg["accuracy"]["f1"] == pytest.approx(0.75)
    assert (avg["macro avg"]["precision"], avg["macro avg"]["recall"], avg["macro avg"]["f1"]) == pytest.approx((0.8, 0.8, 0.75))
    assert (avg["weighted avg"]["precision"], avg["weighted avg"]["recall"]) == pytest.approx((0.85, 0.75))
    e = metrics.evaluate(pairs, 0.5).first()
    assert (e["tp"], e["fp"], e["fn"], e["tn"]) == (3, 2, 0, 3)


def test_curves_agree_with_the_areas(pairs):
    roc = sorted((r["fpr"], r["tpr"]) for r in metrics.roc_curve_points(pairs).collect())
    pts = [(0.0, 0.0)] + roc
    area = sum((x1 - x0) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(pts, pts[1:]))
    assert area == pytest.approx(5 / 6)
    pr = sorted(metrics.pr_curve_points(pairs).collect(), key=lambda r: -r["threshold"])
    prev, ap = 0.0, 0.0
    for r in pr:
        ap += (r["recall"] - prev) * r["precision"]
        prev = r["recall"]
    assert ap == pytest.approx(34 / 45)


def test_one_class_gives_null_auc_and_zero_ap(spark):
    only_neg = spark.createDataFrame([(0, 0.2), (0, 0.4)], "label int, proba double")
    assert metrics.roc_auc(only_neg).first()["roc_auc"] is None
    assert metrics.average_precision(only_neg).first()["pr_auc"] == 0.0


def test_threshold_sweep_matches_brute_force(pairs):
    rows = {round(r["threshold"], 2): r for r in metrics.threshold_sweep(pairs).collect()}
    assert len(rows) == 101
    for k in range(101):
        t = k / 100
        tp = sum(1 for y, p in zip(LABEL, PROBA) if p >= t and y == 1)
        fp = sum(1 for y, p in zip(LABEL, PROBA) if p >= t and y == 0)
        assert (rows[round(t, 2)]["tp"], rows[round(t, 2)]["fp"]) == (tp, fp)


def test_exact_auc_by_brute_force_on_many_ties(spark):
    rng = np.random.default_rng(7)
    labels = rng.integers(0, 2, 400)
    scores = np.round(rng.random(400), 1)
    df = spark.createDataFrame([(int(y), float(p)) for y, p in zip(labels, scores)], "label int, proba double")
    pos = scores[labels == 1]
    neg = scores[labels == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert metrics.roc_auc(df).first()["roc_auc"] == pytest.approx(brute)
    approx = metrics.approx_roc_auc(df).first()
    assert abs(approx["roc_auc_approx"] - brute) < 0.01 and approx["n_bins"] >= 1000


def test_exact_metrics_use_several_buckets(spark, monkeypatch):
    from txnrisk.operators import ranking

    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 3)
    df = spark.createDataFrame(list(zip(LABEL, PROBA)), "label int, proba double")
    assert metrics.roc_auc(df).first()["roc_auc"] == pytest.approx(5 / 6)
    assert metrics.average_precision(df).first()["pr_auc"] == pytest.approx(34 / 45)


def test_scaler_uses_population_std(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    fit = preprocess.PopulationScaler(inputCols=["a", "b"], outputCols=["sa", "sb"]).fit(df)
    out = sorted(fit.transform(df).collect(), key=lambda r: r["a"])
    assert [r["sa"] for r in out] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert [r["sb"] for r in out] == [0.0, 0.0, 0.0]
    fit_rows = preprocess.standardize_fit(df.withColumnsRenamed({"a": "x"}), numeric=("x",)).first()
    assert (fit_rows["mean"], fit_rows["std"]) == pytest.approx((2.0, 0.816497), abs=1e-6)


def test_one_hot_keeps_every_level_and_zeroes_unseen(spark):
    train = spark.createDataFrame([("web",), ("in_app",), ("web",)], "channel string")
    levels = preprocess.one_hot_levels(train, categorical=("channel",))
    assert [(r["level"], r["slot"]) for r in levels.orderBy("slot").collect()] == [("in_app", 4), ("web", 5)]
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer

    stages = [
        StringIndexer(inputCol="channel", outputCol="i", stringOrderType="alphabetAsc", handleInvalid="keep"),
        OneHotEncoder(inputCol="i", outputCol="v", dropLast=True),
    ]
    model = Pipeline(stages=stages).fit(train)
    test = spark.createDataFrame([("in_app",), ("web",), ("phone",)], "channel string")
    got = {r["channel"]: r["v"].toArray().tolist() for r in model.transform(test).collect()}
    assert got == {"in_app": [1.0, 0.0], "web": [0.0, 1.0], "phone": [0.0, 0.0]}


def test_class_weights(spark):
    df = spark.createDataFrame([(y,) for y in LABEL], "label int")
    w = {r["label"]: r["weight"] for r in preprocess.class_weights(df).collect()}
    assert w[0] == pytest.approx(0.8) and w[1] == pytest.approx(4 / 3)


def _newton(X, y, s, iters=50):
    """Independent solution of the balanced objective by Newton's method."""
    Xb = np.hstack([X, np.ones((len(y), 1))])
    w = np.zeros(Xb.shape[1])
    pen = np.eye(Xb.shape[1])
    pen[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(Xb @ w)))
        g = Xb.T @ (s * (p - y)) + pen @ w
        H = (Xb * (s * p * (1 - p))[:, None]).T @ Xb + pen
        w -= np.linalg.solve(H, g)
    return w


def test_saved_pipeline_gives_the_same_scores(spark):
    frame = training.training_frame(spark, data_dir("sf0.001"))
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "pipeline")
    result, fitted = training.train_model(frame, "logreg", save=path)
    assert result["n_train"] + result["n_val"] == frame.count()
    before = training.positive_proba(fitted.transform(frame)).select("txn_id", F.col("proba").alias("a"))
    view = training.FleetData.open(spark, data_dir("sf0.001")).features
    after = training.score_saved(view, path).select("txn_id", F.col("proba").alias("b"))
    worst = before.join(after, "txn_id").agg(F.max(F.abs(F.col("a") - F.col("b")))).first()[0]
    assert worst < 1e-9


def test_unknown_model_name_is_an_error(spark):
    with pytest.raises(ValueError):
        training.estimator("forest")


def test_training_job_with_gradient_descent(spark):
    frame = training.training_frame(spark, data_dir("sf0.001"))
    result, fitted = training.train_model(frame, "logreg_scratch")
    assert 1 <= result["n_epochs"] <= 1000
    assert 0.0 <= result["roc_auc"] <= 1.0 and not math.isnan(result["pr_auc"])
