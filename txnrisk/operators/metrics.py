"""Evaluation of fraud scores against labels.

Input is any frame of ``label`` (0/1) and ``proba`` pairs.  Everything is
computed from one table of counts per distinct score: rows are first
aggregated by score (map-side, so heavily tied scores cost nothing extra),
then running totals over descending scores come from ordered score buckets
(see :mod:`txnrisk.operators.ranking`).  ROC AUC counts tied scores one
half; average precision is the step sum over distinct scores, not a
trapezoid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk import session
from txnrisk.operators import ranking

CONFUSION = ["tp", "fp", "fn", "tn"]


def _safe_div(a: Column, b: Column) -> Column:
    """``a / b`` as a double, 0 when ``b`` is 0."""
    return F.when(b != 0, a.cast("double") / b).otherwise(F.lit(0.0))


def score_counts(pairs: DataFrame, label: str = "label", proba: str = "proba") -> DataFrame:
    """One row per distinct score: ``proba, pos, neg``."""
    return pairs.groupBy(F.col(proba).alias("proba")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("bigint").alias("neg"),
    )


def cumulative(counts: DataFrame) -> DataFrame:
    """Add ``cum_pos, cum_neg``: totals over scores at or above each score,
    plus ``P`` and ``N`` (all positives and negatives) on every row.

    The per-score table is checkpointed into the shared folder first: its
    size, its quantiles and the running totals all read it, so the scoring
    upstream runs once.
    """
    session.ensure_checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint(eager=True)
    n_scores = counts.count()
    bucketed = ranking.range_buckets(counts, "proba", ranking.bucket_count(n_scores), descending=True)
    running = ranking.running_totals(bucketed, [F.col("proba").desc()], ["pos", "neg"])
    return _with_totals(running.drop("_bucket"))


def _with_totals(running: DataFrame) -> DataFrame:
    """Totals are the running sums at the lowest score, spread to every row
    through a small aggregate joined on a constant key."""
    totals = running.agg(F.max("cum_pos").alias("P"), F.max("cum_neg").alias("N")).withColumn("_k", F.lit(0))
    return running.withColumn("_k", F.lit(0)).join(F.broadcast(totals), "_k").drop("_k")


def roc_auc(pairs: DataFrame, label: str = "label", proba: str = "proba") -> DataFrame:
    """Exact ROC AUC; null when only one class is present."""
    cum = cumulative(score_counts(pairs, label, proba))
    above = F.col("cum_pos") - F.col("pos")
    area = cum.agg(
        F.sum(F.col("neg").cast("double") * (above.cast("double") + F.col("pos") / F.lit(2.0))).alias("_a"),
        F.max("P").alias("P"),
        F.max("N").alias("N"),
    )
    return area.select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_a") / (F.col("P").cast("double") * F.col("N"))).alias(
            "roc_auc"
        )
    )


def average_precision(pairs: DataFrame, label: str = "label", proba: str = "proba") -> DataFrame:
    """Step-sum average precision; 0 with no positive row."""
    cum = cumulative(score_counts(pairs, label, proba))
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")).cast("double")
    step = F.col("pos") / F.col("P").cast("double") * precision
    area = cum.agg(F.sum(F.when(F.col("P") > 0, step).otherwise(0.0)).alias("pr_auc"), F.count(F.lit(1)).alias("_n"))
    return area.select(F.coalesce(F.col("pr_auc"), F.lit(0.0)).alias("pr_auc"))


def roc_curve_points(pairs: DataFrame, label: str = "label", proba: str = "proba") -> DataFrame:
    cum = cumulative(score_counts(pairs, label, proba))
    return cum.select(
        F.col("proba").alias("threshold"),
        F.when(F.col("N") > 0, F.col("cum_neg") / F.col("N").cast("double")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P").cast("double")).alias("tpr"),
    )


def pr_curve_points(pairs: DataFrame, label: str = "label", proba: str = "proba") -> DataFrame:
    cum = cumulative(score_counts(pairs, label, proba))
    return cum.select(
        F.col("proba").alias("threshold"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")).cast("double")).alias("precision"),
        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P").cast("double")).alias("recall"),
    )


def confusion(pairs: DataFrame, threshold: float = 0.5, label: str = "label", proba: str = "proba") -> DataFrame:
    """One row of ``tp, fp, fn, tn`` with ``pred = proba >= threshold``."""
    pred = F.col(proba) >= F.lit(float(threshold))
    pos = F.col(label) == 1
    return pairs.agg(
        F.count(F.when(pred & pos, 1)).alias("tp"),
        F.count(F.when(pred & ~pos, 1)).alias("fp"),
        F.count(F.when(~pred & pos, 1)).alias("fn"),
        F.count(F.when(~pred & ~pos, 1)).alias("tn"),
    )


def _class_rows(conf: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support from one confusion row."""
    tp, fp, fn, tn = (F.col(c) for c in CONFUSION)
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    rows = F.array(
        F.struct(F.lit(0).alias("class_label"), p0.alias("precision"), r0.alias("recall"), (tn + fp).alias("support")),
        F.struct(F.lit(1).alias("class_label"), p1.alias("precision"), r1.alias("recall"), (tp + fn).alias("support")),
    )
    out = conf.select(F.explode(rows).alias("r")).select("r.*")
    f1 = _safe_div(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.select("class_label", "precision", "recall", f1.alias("f1"), F.col("support").cast("bigint"))


def class_report(pairs: DataFrame, threshold: float = 0.5, label: str = "label", proba: str = "proba") -> DataFrame:
    return _class_rows(confusion(pairs, threshold, label, proba))


def _averages_from(conf: DataFrame) -> DataFrame:
    classes = _class_rows(conf)
    tp, fp, fn, tn = (F.col(c) for c in CONFUSION)
    total = tp + fp + fn + tn
    acc = conf.select(
        F.lit("accuracy").alias("row_name"),
        F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"),
        _safe_div(tp + tn, total).alias("f1"),
        total.cast("bigint").alias("support"),
    )
    n = F.sum("support")
    macro = classes.agg(
        F.lit("macro avg").alias("row_name"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        n.cast("bigint").alias("support"),
    )
    weighted = classes.agg(
        F.lit("weighted avg").alias("row_name"),
        _safe_div(F.sum(F.col("precision") * F.col("support")), n).alias("precision"),
        _safe_div(F.sum(F.col("recall") * F.col("support")), n).alias("recall"),
        _safe_div(F.sum(F.col("f1") * F.col("support")), n).alias("f1"),
        n.cast("bigint").alias("support"),
    )
    return acc.unionByName(macro).unionByName(weighted)


def report_averages(pairs: DataFrame, threshold: float = 0.5, label: str = "label", proba: str = "proba") -> DataFrame:
    """Accuracy, macro and support-weighted averages of the class report."""
    conf = confusion(pairs, threshold, label, proba)
    return _averages_from(conf)


def evaluate(pairs: DataFrame, threshold: float = 0.5, label: str = "label", proba: str = "proba") -> DataFrame:
    """Every evaluation figure of one scored set in one row, from a single
    aggregate over the per-score table (confusion counts included)."""
    cum = cumulative(score_counts(pairs, label, proba))
    flagged = F.col("proba") >= F.lit(float(threshold))
    above = F.col("cum_pos") - F.col("pos")
    precision_k = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")).cast("double")
    one = cum.agg(
        F.sum(F.col("neg").cast("double") * (above.cast("double") + F.col("pos") / F.lit(2.0))).alias("_a"),
        F.sum(F.when(F.col("P") > 0, F.col("pos") / F.col("P").cast("double") * precision_k).otherwise(0.0)).alias("_ap"),
        F.max("P").alias("P"),
        F.max("N").alias("N"),
        F.sum(F.when(flagged, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(flagged, F.col("neg")).otherwise(0)).alias("fp"),
    )
    conf = one.select(
        "_a",
        "_ap",
        "P",
        "N",
        F.coalesce("tp", F.lit(0)).alias("tp"),
        F.coalesce("fp", F.lit(0)).alias("fp"),
        (F.coalesce("P", F.lit(0)) - F.coalesce("tp", F.lit(0))).alias("fn"),
        (F.coalesce("N", F.lit(0)) - F.coalesce("fp", F.lit(0))).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in CONFUSION)
    total = tp + fp + fn + tn
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    f1_1 = _safe_div(F.lit(2.0) * p1 * r1, p1 + r1)
    f1_0 = _safe_div(F.lit(2.0) * p0 * r0, p0 + r0)
    return conf.select(
        total.cast("bigint").alias("n_rows"),
        (tp + fn).cast("bigint").alias("n_pos"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_a") / (F.col("P").cast("double") * F.col("N"))).alias(
            "roc_auc"
        ),
        F.coalesce(F.col("_ap"), F.lit(0.0)).alias("pr_auc"),
        *[F.col(c).cast("bigint").alias(c) for c in CONFUSION],
        _safe_div(tp + tn, total).alias("accuracy"),
        ((f1_0 + f1_1) / F.lit(2.0)).alias("macro_f1"),
        _safe_div(f1_0 * (tn + fp) + f1_1 * (tp + fn), total).alias("weighted_f1"),
    )


def threshold_sweep(pairs: DataFrame, label: str = "label", proba: str = "proba", steps: int = 100) -> DataFrame:
    """Confusion counts and class-1 quality at thresholds ``k / steps``.

    Each row lands in the highest threshold step it reaches (``proba >= k /
    steps``); a running sum over the ``steps + 1`` step counts, from the top
    down, gives the rows flagged at each threshold.
    """
    p = F.col(proba)
    k0 = F.floor(p * F.lit(steps)).cast("int")
    k1 = F.when((k0 + 1) / F.lit(steps) <= p, k0 + 1).when(k0 / F.lit(steps) > p, k0 - 1).otherwise(k0)
    k = F.least(F.greatest(k1, F.lit(-1)), F.lit(steps))
    per_step = pairs.groupBy(k.alias("k")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("bigint").alias("neg"),
    )
    spark = pairs.sparkSession
    grid = spark.range(-1, steps + 1).select(F.col("id").cast("int").alias("k"))
    table = grid.join(F.broadcast(per_step), "k", "left").fillna(0, ["pos", "neg"])
    # ``steps + 2`` rows: a window over the whole grid is a single small task.
    down = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everyone = Window.partitionBy()
    swept = table.select(
        "k",
        F.sum("pos").over(down).alias("tp"),
        F.sum("neg").over(down).alias("fp"),
        F.sum("pos").over(everyone).alias("P"),
        F.sum("neg").over(everyone).alias("N"),
    ).where(F.col("k") >= 0)
    tp, fp = F.col("tp"), F.col("fp")
    fn, tn = F.col("P") - tp, F.col("N") - fp
    precision, recall = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    return swept.select(
        (F.col("k") / F.lit(float(steps))).alias("threshold"),
        tp.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        fn.cast("bigint").alias("fn"),
        tn.cast("bigint").alias("tn"),
        precision.alias("precision"),
        recall.alias("recall"),
        _safe_div(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
        _safe_div(tp + fp, F.col("P") + F.col("N")).alias("flag_rate"),
    )


def approx_roc_auc(
    pairs: DataFrame, n_bins: int = 1000, label: str = "label", proba: str = "proba", relative_error: float = 1e-4
) -> DataFrame:
    """ROC AUC over ``n_bins`` equal-count score bins (scores within one bin
    count as tied).  Two passes: approximate quantiles, then one grouped
    count per bin; no sort of the scores."""
    bucketed = ranking.range_buckets(pairs, proba, n_bins, out="bin", relative_error=relative_error)
    per_bin = bucketed.groupBy("bin").agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("bigint").alias("neg"),
    )
    # At most ``n_bins`` rows, so ordering them in one task is cheap.
    above = Window.orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_bin.withColumn("above", F.coalesce(F.sum("pos").over(above), F.lit(0)))
    area = ranked.agg(
        F.sum(F.col("neg").cast("double") * (F.col("above") + F.col("pos") / F.lit(2.0))).alias("_a"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    return area.select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_a") / (F.col("P").cast("double") * F.col("N"))).alias(
            "roc_auc_approx"
        ),
        F.lit(int(n_bins)).alias("n_bins"),
    )
