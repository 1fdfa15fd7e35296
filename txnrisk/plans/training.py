"""Training jobs: model input, stratified split, preprocessing fits, the two
logistic models, the training job with evaluation and saving, the model
comparison, and scoring with a saved pipeline.

The split model input is written once into the shared folder
(``spark.checkpoint.dir``), so the many passes of fitting read a written
table instead of recomputing the cleaning and the join, and a lost executor
costs only its part of that table.

Run the training job from the command line::

    python -m txnrisk.plans.training --data DIR --model logreg --test-size 0.25 \\
        --threshold 0.5 --seed 123 --save PATH
"""

from __future__ import annotations

import argparse
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import schema, session
from txnrisk.functions.features import threshold_flag
from txnrisk.operators import metrics, preprocess, split
from txnrisk.operators.models import (
    BalancedLogisticRegression,
    GradientDescentLogisticModel,
    GradientDescentLogisticRegression,
    coefficients,
)
from txnrisk.plans.context import FleetData
from txnrisk.plans.oracle import with_clean

log = logging.getLogger(__name__)

LOGISTIC_MODELS = ("logreg", "logreg_scratch")
TREE_MODELS = ("rf", "xgb")
MODELS = LOGISTIC_MODELS + TREE_MODELS
REPORT = "row_name string, precision double, recall double, f1 double, support bigint"


def model_input(view: DataFrame) -> DataFrame:
    """Row key, integer label, four numeric and two categorical features."""
    return view.select(
        "txn_id",
        F.when(F.col("is_fraud"), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("label"),
        *schema.NUMERIC_FEATURES,
        *schema.CATEGORICAL_FEATURES,
    )


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model input of every enriched payment."""
    return model_input(FleetData.open(spark, data_dir).features)


TRAINING_FRAME_SQL = with_clean(
    "SELECT txn_id, CAST(is_fraud AS INTEGER) AS label, log_amount, hour, dow, geo_delta, channel, category FROM feature_view"
)


def stratified_split(spark: SparkSession, data_dir: str, test_size: float = 0.25, seed: int = 123) -> DataFrame:
    """``txn_id, label, split`` with exact class counts."""
    return split.stratified_split(training_frame(spark, data_dir).select("txn_id", "label"), test_size, seed)


def split_fraud_rate(spark: SparkSession, data_dir: str, test_size: float = 0.25, seed: int = 123) -> DataFrame:
    """Rows and fraud rate of the training and validation sets.  They follow
    from the class counts and the seat rule alone, for any ``seed``."""
    return split.planned_rates(training_frame(spark, data_dir), test_size)


_SEATS_CTE = """
counts AS (SELECT CAST(is_fraud AS INTEGER) AS label, count(*) AS n_c FROM feature_view GROUP BY 1),
total AS (SELECT sum(n_c) AS n, sum(n_c) - CAST(ceil(0.25 * sum(n_c)) AS BIGINT) AS n_train FROM counts),
shares AS (
  SELECT c.label, c.n_c, floor(t.n_train * c.n_c / t.n) AS base,
         t.n_train * c.n_c / t.n - floor(t.n_train * c.n_c / t.n) AS frac, t.n_train
  FROM counts c, total t
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY frac DESC, label) AS r, n_train - sum(base) OVER () AS leftover FROM shares
),
seats AS (SELECT label, n_c, CAST(base + CASE WHEN r <= leftover THEN 1 ELSE 0 END AS BIGINT) AS n_tr FROM ranked)
"""

SPLIT_FRAUD_RATE_SQL = with_clean(
    """
SELECT 'train' AS split, CAST(sum(n_tr) AS BIGINT) AS n_rows, CAST(sum(n_tr) FILTER (WHERE label = 1) AS BIGINT) AS n_fraud,
       sum(n_tr) FILTER (WHERE label = 1) / sum(n_tr) AS fraud_rate FROM seats
UNION ALL
SELECT 'validation', CAST(sum(n_c - n_tr) AS BIGINT), CAST(sum(n_c - n_tr) FILTER (WHERE label = 1) AS BIGINT),
       sum(n_c - n_tr) FILTER (WHERE label = 1) / sum(n_c - n_tr) FROM seats
""",
    _SEATS_CTE,
)


def standardize_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population std of each numeric feature over all rows."""
    return preprocess.standardize_fit(training_frame(spark, data_dir))


STANDARDIZE_FIT_SQL = with_clean(
    """
SELECT * FROM (
  SELECT 'log_amount' AS feature, 0 AS position, avg(log_amount) AS mean, stddev_pop(log_amount) AS std FROM feature_view
  UNION ALL SELECT 'hour', 1, avg(hour), stddev_pop(hour) FROM feature_view
  UNION ALL SELECT 'dow', 2, avg(dow), stddev_pop(dow) FROM feature_view
  UNION ALL SELECT 'geo_delta', 3, avg(geo_delta), stddev_pop(geo_delta) FROM feature_view
)
"""
)


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of channel, then category, with their vector slots."""
    return preprocess.one_hot_levels(training_frame(spark, data_dir))


ONE_HOT_LEVELS_SQL = with_clean(
    """
SELECT feature, level, CAST(3 + row_number() OVER (ORDER BY feature_order, level COLLATE "C") AS INTEGER) AS slot
FROM (
  SELECT DISTINCT 'channel' AS feature, channel AS level, 0 AS feature_order FROM feature_view
  UNION ALL SELECT DISTINCT 'category', category, 1 FROM feature_view
) ORDER BY slot
"""
)


def _fit_tables(frame: DataFrame) -> tuple[list[float], list[float], dict[str, list[str]]]:
    fit = preprocess.standardize_fit(frame).orderBy("position").collect()
    levels = preprocess.level_lists(preprocess.one_hot_levels(frame))
    return [r["mean"] for r in fit], [r["std"] for r in fit], levels


def assembled(frame: DataFrame) -> tuple[DataFrame, dict[str, list[str]]]:
    means, stds, levels = _fit_tables(frame)
    return preprocess.assemble(frame, means, stds, levels), levels


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense feature vector of every payment, fitted on all rows."""
    return assembled(training_frame(spark, data_dir))[0]


ASSEMBLE_FEATURES_SQL = with_clean(
    """
SELECT f.txn_id, CAST(f.is_fraud AS INTEGER) AS label,
  list_concat(
    [CASE WHEN s.s_la = 0 THEN 0.0 ELSE (f.log_amount - s.m_la) / s.s_la END,
     CASE WHEN s.s_h = 0 THEN 0.0 ELSE (f.hour - s.m_h) / s.s_h END,
     CASE WHEN s.s_d = 0 THEN 0.0 ELSE (f.dow - s.m_d) / s.s_d END,
     CASE WHEN s.s_g = 0 THEN 0.0 ELSE (f.geo_delta - s.m_g) / s.s_g END],
    list_transform(lv.channels, lambda l: CASE WHEN f.channel = l THEN 1.0 ELSE 0.0 END),
    list_transform(lv.categories, lambda l: CASE WHEN f.category = l THEN 1.0 ELSE 0.0 END)
  ) AS features
FROM feature_view f, stats s, levels lv
""",
    """
stats AS (
  SELECT avg(log_amount) AS m_la, stddev_pop(log_amount) AS s_la, avg(hour) AS m_h, stddev_pop(hour) AS s_h,
         avg(dow) AS m_d, stddev_pop(dow) AS s_d, avg(geo_delta) AS m_g, stddev_pop(geo_delta) AS s_g
  FROM feature_view
),
levels AS (
  SELECT list_sort(list(DISTINCT channel)) AS channels, list_sort(list(DISTINCT category)) AS categories
  FROM feature_view
)
""",
)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weight per label."""
    return preprocess.class_weights(training_frame(spark, data_dir))


CLASS_WEIGHTS_SQL = with_clean(
    """
SELECT CAST(is_fraud AS INTEGER) AS label, count(*) AS n_rows,
       (SELECT count(*) FROM feature_view) / (2.0 * count(*)) AS weight
FROM feature_view GROUP BY 1
"""
)


def _term_rows(levels: dict[str, list[str]]) -> list[tuple[str, str | None]]:
    terms = [(c, None) for c in schema.NUMERIC_FEATURES]
    for c in schema.CATEGORICAL_FEATURES:
        terms += [(c, lv) for lv in levels[c]]
    return terms


def _checkpointed(df: DataFrame) -> DataFrame:
    session.ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def logreg_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the balanced model fitted on all assembled rows."""
    features, levels = assembled(_checkpointed(training_frame(spark, data_dir)))
    model = BalancedLogisticRegression().fit(features)
    b, w = coefficients(model)
    rows = [("intercept", None, b)] + [(t, lv, wi) for (t, lv), wi in zip(_term_rows(levels), w)]
    return spark.createDataFrame(rows, "term string, level string, weight double")


def _gd_model(spark: SparkSession, data_dir: str, **params) -> tuple[GradientDescentLogisticModel, dict]:
    features, levels = assembled(_checkpointed(training_frame(spark, data_dir)))
    return GradientDescentLogisticRegression(**params).fit(features), levels


def logreg_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of gradient descent from zero on all assembled rows."""
    model, levels = _gd_model(spark, data_dir)
    n = model.getOrDefault(model.nEpochs)
    w = model.getOrDefault(model.weights)
    rows = [("intercept", None, float(model.getOrDefault(model.intercept)), n)]
    rows += [(t, lv, wi, n) for (t, lv), wi in zip(_term_rows(levels), w)]
    return spark.createDataFrame(rows, "term string, level string, weight double, n_epochs int")


def training_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss at the start of each gradient-descent epoch."""
    model, _ = _gd_model(spark, data_dir)
    losses = model.getOrDefault(model.losses)
    return spark.createDataFrame(list(enumerate(losses)), "epoch int, loss double")


# ---------------------------------------------------------------- the training job


def positive_proba(df: DataFrame) -> DataFrame:
    """Add ``proba`` from MLlib's probability vector unless the model wrote it."""
    if "proba" in df.columns:
        return df
    return df.withColumn("proba", vector_to_array("probability")[1])


def estimator(name: str, verbose: bool = False):
    if name == "logreg":
        return BalancedLogisticRegression()
    if name == "logreg_scratch":
        return GradientDescentLogisticRegression(verbose=verbose)
    if name == "rf":
        return RandomForestClassifier(numTrees=50, maxDepth=8, seed=123)
    if name == "xgb":
        return GBTClassifier(maxIter=30, maxDepth=4, seed=123)
    raise ValueError(f"unknown model {name!r}; choose one of {MODELS}")


def fit_pipeline(train: DataFrame, name: str, verbose: bool = False) -> PipelineModel:
    """Preprocessing and model fitted together on training rows only."""
    return Pipeline(stages=preprocess.preprocessing_stages() + [estimator(name, verbose)]).fit(train)


def class_rows(scored: DataFrame, threshold: float) -> list[tuple]:
    """The class report: one row for each class, then accuracy and averages."""
    classes = metrics.class_report(scored, threshold).orderBy("class_label").collect()
    rows = [(str(x["class_label"]), x["precision"], x["recall"], x["f1"], x["support"]) for x in classes]
    return rows + [tuple(x) for x in metrics.report_averages(scored, threshold).collect()]


def train_model(
    frame: DataFrame,
    model: str = "logreg",
    test_size: float = 0.25,
    threshold: float = 0.5,
    seed: int = 123,
    save: str | None = None,
    verbose: bool = False,
    refit_balanced_on_save: bool = True,
) -> tuple[dict, PipelineModel]:
    """Split, fit, evaluate on held-out rows, optionally save.

    With ``model='logreg_scratch'`` and a save path, a balanced model refitted
    on the same training rows is saved when ``refit_balanced_on_save``;
    otherwise the evaluated pipeline itself is saved.
    """
    estimator(model)
    parts = split.stratified_split(frame, test_size, seed)
    train = parts.where(F.col("split") == "train")
    val = parts.where(F.col("split") == "validation")
    rates = {r["split"]: r for r in split.split_rates(parts).collect()}
    fitted = fit_pipeline(train, model, verbose)
    scored = _checkpointed(positive_proba(fitted.transform(val)).select("label", "proba"))
    figures = metrics.evaluate(scored, threshold).first()
    log.info(
        "train fraud rate %.4f, validation fraud rate %.4f", rates["train"]["fraud_rate"], rates["validation"]["fraud_rate"]
    )
    log.info("validation roc_auc %s pr_auc %s", figures["roc_auc"], figures["pr_auc"])
    if save:
        to_save = fitted
        if model == "logreg_scratch" and refit_balanced_on_save:
            to_save = fit_pipeline(train, "logreg")
        to_save.write().overwrite().save(save)
    result = {
        "model_name": model,
        "n_train": rates["train"]["n_rows"],
        "n_val": rates["validation"]["n_rows"],
        "train_fraud_rate": rates["train"]["fraud_rate"],
        "val_fraud_rate": rates["validation"]["fraud_rate"],
        "roc_auc": figures["roc_auc"],
        "pr_auc": figures["pr_auc"],
        "accuracy": figures["accuracy"],
        "figures": figures,
        "report": class_rows(scored, threshold),
    }
    stage = fitted.stages[-1]
    if model == "logreg_scratch":
        result["n_epochs"] = stage.getOrDefault(stage.nEpochs)
    return result, fitted


_TRAIN_COLUMNS = (
    "model_name string, n_train bigint, n_val bigint, train_fraud_rate double, val_fraud_rate double, "
    "roc_auc double, pr_auc double, accuracy double"
)
_TRAIN_KEYS = ["model_name", "n_train", "n_val", "train_fraud_rate", "val_fraud_rate", "roc_auc", "pr_auc", "accuracy"]


def train_fraud_model(
    spark: SparkSession,
    data_dir: str,
    model: str = "logreg",
    test_size: float = 0.25,
    threshold: float = 0.5,
    seed: int = 123,
    save: str | None = None,
) -> DataFrame:
    """The training job's report row."""
    result, _ = train_model(training_frame(spark, data_dir), model, test_size, threshold, seed, save)
    return spark.createDataFrame([tuple(result[k] for k in _TRAIN_KEYS)], _TRAIN_COLUMNS)


def train_fraud_model_gd(spark: SparkSession, data_dir: str, save: str | None = None) -> DataFrame:
    """The training job with the gradient-descent model, plus epochs run."""
    result, _ = train_model(training_frame(spark, data_dir), "logreg_scratch", save=save)
    return spark.createDataFrame(
        [tuple(result[k] for k in _TRAIN_KEYS) + (int(result["n_epochs"]),)], _TRAIN_COLUMNS + ", n_epochs int"
    )


def compare_models(
    spark: SparkSession, data_dir: str, test_size: float = 0.25, seed: int = 123, threshold: float = 0.5
) -> DataFrame:
    """Both models fitted on one shared split, compared on held-out rows."""
    parts = split.stratified_split(training_frame(spark, data_dir), test_size, seed)
    train = parts.where(F.col("split") == "train")
    val = parts.where(F.col("split") == "validation")
    rows = []
    for name in LOGISTIC_MODELS:
        scored = _checkpointed(positive_proba(fit_pipeline(train, name).transform(val)).select("label", "proba"))
        fig = metrics.evaluate(scored, threshold).first()
        c1 = {r["class_label"]: r for r in metrics.class_report(scored, threshold).collect()}[1]
        rows.append((name, fig["n_rows"], fig["roc_auc"], fig["pr_auc"], c1["precision"], c1["recall"], c1["f1"]))
    return spark.createDataFrame(
        rows,
        "model_name string, n_val bigint, roc_auc double, pr_auc double, precision_1 double, recall_1 double, f1_1 double",
    )


def score_saved(view: DataFrame, model_path: str, threshold: float = 0.5) -> DataFrame:
    """Load a saved pipeline once and add ``proba`` and ``pred`` per payment."""
    pipeline = PipelineModel.load(model_path)
    scored = positive_proba(pipeline.transform(view))
    return scored.select("txn_id", "proba", threshold_flag("proba", threshold).alias("pred"))


def score_with_saved_model(spark: SparkSession, data_dir: str, threshold: float = 0.5, model_path: str | None = None) -> DataFrame:
    """Score every enriched payment with a pipeline saved by the training job
    (trained and saved first when no path is given)."""
    data = FleetData.open(spark, data_dir)
    if model_path is None:
        model_path = session.new_work_dir(spark, "model") + "/pipeline"
        train_model(model_input(data.features), "logreg", save=model_path)
    view = data.features.drop("is_fraud")
    return score_saved(view, model_path, threshold)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Train and evaluate the fraud model.")
    parser.add_argument("--data", required=True, help="folder holding vehicles, merchants and txns Parquet tables")
    parser.add_argument("--model", default="logreg", choices=MODELS)
    parser.add_argument("--test-size", type=float, default=0.25)
    parser.add_argument("--threshold", type=float, default=0.5)
    parser.add_argument("--seed", type=int, default=123)
    parser.add_argument("--save", default=None, help="folder to save the fitted pipeline to (overwritten)")
    parser.add_argument("--verbose", action="store_true")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO if args.verbose else logging.WARNING)
    spark = session.build_session("txnrisk-train")
    data = FleetData.open(spark, args.data)
    result, _ = train_model(
        model_input(data.features), args.model, args.test_size, args.threshold, args.seed, args.save, args.verbose
    )
    fig = result["figures"]
    print(f"train fraud rate {result['train_fraud_rate']:.4f}  validation fraud rate {result['val_fraud_rate']:.4f}")
    print(f"ROC AUC {fig['roc_auc']:.4f}  PR AUC {fig['pr_auc']:.4f}  accuracy {fig['accuracy']:.4f}")
    print(f"{'':12} {'precision':>9} {'recall':>9} {'f1':>9} {'support':>9}")
    for name, *values, support in result["report"]:
        print(f"{name:12} " + " ".join(f"{'' if x is None else format(x, '.4f'):>9}" for x in values) + f" {support:>9}")


if __name__ == "__main__":
    main()
