"""Score payments with a saved logistic model stored as a coefficient table.

The model table has one row per term: the intercept, one row per numeric
feature with its centre and scale, and one row per one-hot level.  It is a
few rows, so it is read once on the driver (its size is checked) and turned
into one column expression; scoring is then a narrow projection that stays
inside whole-stage codegen, with no join and no shuffle, and a row's score
never depends on the other rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.functions.features import threshold_flag

# A coefficient table larger than this is not a logistic model of this kind.
MAX_MODEL_TERMS = 100_000


@dataclass(frozen=True)
class Term:
    term: str
    level: str | None
    center: float
    scale: float
    weight: float


@dataclass(frozen=True)
class LinearModel:
    model_id: str
    terms: tuple[Term, ...]

    def logit(self) -> Column:
        """``z = sum(weight * value)`` over the terms, as a column expression."""
        parts: list[Column] = []
        for t in self.terms:
            if t.term == "intercept":
                value = F.lit(1.0)
            elif t.term in schema.CATEGORICAL_FEATURES:
                value = F.when(F.col(t.term) == F.lit(t.level), F.lit(1.0)).otherwise(F.lit(0.0))
            elif t.term in schema.NUMERIC_FEATURES:
                if t.scale == 0:
                    value = F.lit(0.0)
                else:
                    value = (F.col(t.term).cast("double") - F.lit(t.center)) / F.lit(t.scale)
            else:
                raise ValueError(f"unknown model term {t.term!r}")
            parts.append(F.lit(t.weight) * value)
        z = parts[0]
        for p in parts[1:]:
            z = z + p
        return z

    def proba(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.logit()))


def load_model(score_model: DataFrame, model_id: str | None = None) -> LinearModel:
    """Read one model's coefficient rows onto the driver.

    With ``model_id`` unset the table must hold exactly one model.
    """
    rows = score_model
    if model_id is not None:
        rows = rows.where(F.col("model_id") == F.lit(model_id))
    rows = rows.dropDuplicates(["model_id", "term", "level"]).limit(MAX_MODEL_TERMS + 1).collect()
    if len(rows) > MAX_MODEL_TERMS:
        raise ValueError("coefficient table too large for a linear scoring model")
    ids = {r["model_id"] for r in rows}
    if not ids:
        raise ValueError("no model rows found")
    if len(ids) > 1:
        raise ValueError(f"several models in the table, choose one of {sorted(ids)}")
    terms = tuple(
        Term(r["term"], r["level"], float(r["center"]), float(r["scale"]), float(r["weight"]))
        for r in sorted(rows, key=lambda r: (_term_order(r["term"]), r["level"] or ""))
    )
    return LinearModel(ids.pop(), terms)


def _term_order(term: str) -> int:
    order = ("intercept",) + schema.NUMERIC_FEATURES + schema.CATEGORICAL_FEATURES
    return order.index(term) if term in order else len(order)


def score(view: DataFrame, model: LinearModel, threshold: float = 0.5, keep: list[str] | None = None) -> DataFrame:
    """``txn_id, model_id, proba, pred`` (plus ``keep`` columns) for each row."""
    keep = keep or []
    scored = view.select(
        "txn_id", *keep, F.lit(model.model_id).alias("model_id"), model.proba().alias("proba")
    )
    return scored.withColumn("pred", threshold_flag("proba", threshold))
