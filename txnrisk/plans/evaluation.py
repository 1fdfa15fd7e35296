"""Evaluation jobs: quality of the saved model's scores against the stored
fraud labels (exact and binned ROC AUC, average precision, class report and
its averages, all figures in one row, a threshold sweep, and curve points).

Each job pairs the enriched view's label with the batch score of the same
payment; the operators in :mod:`txnrisk.operators.metrics` accept any other
``label, proba`` frame as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import metrics, scoring
from txnrisk.plans.context import FleetData
from txnrisk.plans.oracle import SCORE_CTES, with_clean


def scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``txn_id, label, proba``: stored label and saved-model score of each
    enriched payment, in one projection of the view (no self join)."""
    data = FleetData.open(spark, data_dir)
    model = scoring.load_model(data.raw.score_model)
    return data.features.select(
        "txn_id", F.col("is_fraud").cast("int").alias("label"), model.proba().alias("proba")
    )


_COUNTS_CTE = """
sc AS (SELECT proba, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
       FROM pairs GROUP BY proba),
cum AS (
  SELECT proba, pos, neg,
         sum(pos) OVER (ORDER BY proba DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos,
         sum(neg) OVER (ORDER BY proba DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg,
         sum(pos) OVER () AS P, sum(neg) OVER () AS N
  FROM sc
),
conf AS (
  SELECT count(*) FILTER (WHERE proba >= 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE proba >= 0.5 AND label = 0) AS fp,
         count(*) FILTER (WHERE proba < 0.5 AND label = 1) AS fn, count(*) FILTER (WHERE proba < 0.5 AND label = 0) AS tn
  FROM pairs
),
classes AS (
  SELECT 0 AS class_label,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS precision,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS recall, tn + fp AS support FROM conf
  UNION ALL
  SELECT 1, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END, tp + fn FROM conf
),
report AS (
  SELECT class_label, CAST(precision AS DOUBLE) AS precision, CAST(recall AS DOUBLE) AS recall,
         CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
         CAST(support AS BIGINT) AS support
  FROM classes
),
averages AS (
  SELECT 'accuracy' AS row_name, CAST(NULL AS DOUBLE) AS precision, CAST(NULL AS DOUBLE) AS recall,
         (tp + tn) / (tp + fp + fn + tn) AS f1, CAST(tp + fp + fn + tn AS BIGINT) AS support FROM conf
  UNION ALL
  SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM report
  UNION ALL
  SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
         sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM report
),
auc AS (
  SELECT CASE WHEN max(P) > 0 AND max(N) > 0
              THEN sum(neg * ((cum_pos - pos) + pos / 2.0)) / (max(P) * max(N)) END AS roc_auc
  FROM cum
),
ap AS (
  SELECT coalesce(sum(CASE WHEN P > 0 THEN pos / P * (cum_pos / (cum_pos + cum_neg)) ELSE 0 END), 0.0) AS pr_auc FROM cum
)
"""


def _sql(body: str) -> str:
    return with_clean(body, SCORE_CTES, _COUNTS_CTE)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the saved model's scores."""
    return metrics.roc_auc(scored_pairs(spark, data_dir))


ROC_AUC_SQL = _sql("SELECT roc_auc FROM auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-sum average precision (the project's PR AUC)."""
    return metrics.average_precision(scored_pairs(spark, data_dir))


AVERAGE_PRECISION_SQL = _sql("SELECT pr_auc FROM ap")


def class_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support."""
    return metrics.class_report(scored_pairs(spark, data_dir), threshold)


CLASS_REPORT_SQL = _sql("SELECT * FROM report")


def report_averages(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy and macro and weighted averages."""
    return metrics.report_averages(scored_pairs(spark, data_dir), threshold)


REPORT_AVERAGES_SQL = _sql("SELECT * FROM averages")


def evaluate_scores(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """All evaluation figures of the scored set in one row."""
    return metrics.evaluate(scored_pairs(spark, data_dir), threshold)


EVALUATE_SCORES_SQL = _sql(
    """
SELECT CAST(c.tp + c.fp + c.fn + c.tn AS BIGINT) AS n_rows, CAST(c.tp + c.fn AS BIGINT) AS n_pos,
       a.roc_auc, p.pr_auc, c.tp, c.fp, c.fn, c.tn,
       (SELECT f1 FROM averages WHERE row_name = 'accuracy') AS accuracy,
       (SELECT f1 FROM averages WHERE row_name = 'macro avg') AS macro_f1,
       (SELECT f1 FROM averages WHERE row_name = 'weighted avg') AS weighted_f1
FROM conf c, auc a, ap p
"""
)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag counts and class-1 quality at thresholds 0.00 to 1.00."""
    return metrics.threshold_sweep(scored_pairs(spark, data_dir))


THRESHOLD_SWEEP_SQL = _sql(
    """
SELECT t.k / 100.0 AS threshold,
  count(*) FILTER (WHERE p.proba >= t.k / 100.0 AND p.label = 1) AS tp,
  count(*) FILTER (WHERE p.proba >= t.k / 100.0 AND p.label = 0) AS fp,
  count(*) FILTER (WHERE p.proba < t.k / 100.0 AND p.label = 1) AS fn,
  count(*) FILTER (WHERE p.proba < t.k / 100.0 AND p.label = 0) AS tn,
  coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
  coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
  coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1,
  (tp + fp) / count(*) AS flag_rate
FROM range(0, 101) t(k), pairs p
GROUP BY t.k
"""
)


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve points, one per distinct score."""
    return metrics.roc_curve_points(scored_pairs(spark, data_dir))


ROC_CURVE_POINTS_SQL = _sql(
    "SELECT proba AS threshold, CASE WHEN N > 0 THEN cum_neg / N END AS fpr, CASE WHEN P > 0 THEN cum_pos / P END AS tpr FROM cum"
)


def pr_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points, one per distinct score."""
    return metrics.pr_curve_points(scored_pairs(spark, data_dir))


PR_CURVE_POINTS_SQL = _sql(
    "SELECT proba AS threshold, cum_pos / (cum_pos + cum_neg) AS precision, CASE WHEN P > 0 THEN cum_pos / P END AS recall FROM cum"
)


def approx_roc_auc(spark: SparkSession, data_dir: str, n_bins: int = 1000) -> DataFrame:
    """ROC AUC from equal-count score bins."""
    return metrics.approx_roc_auc(scored_pairs(spark, data_dir), n_bins)
