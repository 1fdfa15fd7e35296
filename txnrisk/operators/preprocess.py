"""Model input preparation: centring and population scaling of the numeric
features, one-hot levels of the categorical ones, the dense feature vector,
and balanced class weights.

The scaler divides by the *population* standard deviation (``stddev_pop``)
and always centres, unlike MLlib's ``StandardScaler``; it is a small
``Estimator`` whose fitted means and deviations are ``Param`` values, so a
``PipelineModel`` holding it saves and loads with Spark ML persistence.
One-hot encoding uses MLlib's ``StringIndexer`` (levels in ascending code
point order, unseen levels kept apart) and ``OneHotEncoder`` (the unseen
slot dropped, so an unseen level encodes as all zeros).
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk import schema


class _ScalerParams(HasInputCols, HasOutputCols):
    pass


class PopulationScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Maps each input ``x`` to ``(x - mean) / std``, or 0 when std is 0."""

    means = Param(Params._dummy(), "means", "fitted means", typeConverter=TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "fitted population standard deviations", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = {}
        for c, o, m, s in zip(
            self.getInputCols(), self.getOutputCols(), self.getOrDefault(self.means), self.getOrDefault(self.stds)
        ):
            x = F.col(c).cast("double")
            cols[o] = F.lit(0.0) if s == 0 else (x - F.lit(m)) / F.lit(s)
        return dataset.withColumns(cols)


class PopulationScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the mean and population standard deviation of each input in one
    distributed aggregate."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PopulationScalerModel:
        cols = self.getInputCols()
        aggs = []
        for c in cols:
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
        row = dataset.agg(*aggs).first()
        means = [float(row[f"m_{c}"]) for c in cols]
        stds = [float(row[f"s_{c}"]) for c in cols]
        return PopulationScalerModel(inputCols=cols, outputCols=self.getOutputCols(), means=means, stds=stds)


def scaled_name(c: str) -> str:
    return f"{c}_scaled"


def preprocessing_stages(
    numeric: tuple[str, ...] = schema.NUMERIC_FEATURES,
    categorical: tuple[str, ...] = schema.CATEGORICAL_FEATURES,
    features: str = "features",
) -> list:
    """Scaler, indexers, encoder and assembler: the numeric block followed by
    one one-hot block per categorical column."""
    scaler = PopulationScaler(inputCols=list(numeric), outputCols=[scaled_name(c) for c in numeric])
    indexer = StringIndexer(
        inputCols=list(categorical),
        outputCols=[f"{c}_idx" for c in categorical],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in categorical],
        outputCols=[f"{c}_vec" for c in categorical],
        dropLast=True,
    )
    assembler = VectorAssembler(
        inputCols=[scaled_name(c) for c in numeric] + [f"{c}_vec" for c in categorical], outputCol=features
    )
    return [scaler, indexer, encoder, assembler]


# ---------------------------------------------------------------- plain tables of the fit


def standardize_fit(frame: DataFrame, numeric: tuple[str, ...] = schema.NUMERIC_FEATURES) -> DataFrame:
    """One row per numeric feature: position, mean, population std."""
    model = PopulationScaler(inputCols=list(numeric), outputCols=[scaled_name(c) for c in numeric]).fit(frame)
    rows = [
        (c, i, m, s)
        for i, (c, m, s) in enumerate(zip(numeric, model.getOrDefault(model.means), model.getOrDefault(model.stds)))
    ]
    return frame.sparkSession.createDataFrame(rows, "feature string, position int, mean double, std double")


def one_hot_levels(
    frame: DataFrame, categorical: tuple[str, ...] = schema.CATEGORICAL_FEATURES, first_slot: int = 4
) -> DataFrame:
    """One row per categorical feature and level seen, with its vector slot.

    Distinct levels come from one aggregate; the numbering runs over that
    small level table only.
    """
    levels = frame.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("level")) for c in categorical])).alias(
            "x"
        )
    ).select("x.*").where(F.col("level").isNotNull()).distinct()
    order = F.when(F.col("feature") == categorical[0], F.lit(0))
    for i, c in enumerate(categorical[1:], start=1):
        order = order.when(F.col("feature") == c, F.lit(i))
    w = Window.orderBy(order, F.col("level"))
    return levels.select("feature", "level", (F.row_number().over(w) - 1 + F.lit(first_slot)).cast("int").alias("slot"))


def level_lists(levels: DataFrame, categorical: tuple[str, ...] = schema.CATEGORICAL_FEATURES) -> dict[str, list[str]]:
    """Driver copy of the fitted levels (one short list per categorical column)."""
    rows = levels.orderBy("slot").collect()
    out: dict[str, list[str]] = {c: [] for c in categorical}
    for r in rows:
        out[r["feature"]].append(r["level"])
    return out


def assemble(
    frame: DataFrame,
    means: list[float],
    stds: list[float],
    levels: dict[str, list[str]],
    numeric: tuple[str, ...] = schema.NUMERIC_FEATURES,
    categorical: tuple[str, ...] = schema.CATEGORICAL_FEATURES,
) -> DataFrame:
    """``txn_id, label, features``: the dense vector as an array of doubles."""
    entries = []
    for c, m, s in zip(numeric, means, stds):
        entries.append(F.lit(0.0) if s == 0 else (F.col(c).cast("double") - F.lit(m)) / F.lit(s))
    for c in categorical:
        for level in levels[c]:
            entries.append(F.when(F.col(c) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0)))
    return frame.select("txn_id", "label", F.array(*entries).alias("features"))


def class_weights(frame: DataFrame, label: str = "label") -> DataFrame:
    """Per label present: its row count and the balanced weight ``n / (2 n_c)``
    (two classes weigh the same in total).  The window runs over the tiny
    per-label table."""
    counts = frame.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select(
        F.col(label).alias("label"), "n_rows", (total / (F.lit(2) * F.col("n_rows"))).cast("double").alias("weight")
    )


def weight_column(class_counts: dict[int, int], label: str = "label") -> F.Column:
    """Balanced weight of each row from the label counts."""
    n = sum(class_counts.values())
    w = F.lit(None).cast("double")
    for c, n_c in class_counts.items():
        w = F.when(F.col(label) == c, F.lit(n / (2 * n_c))).otherwise(w)
    return w
