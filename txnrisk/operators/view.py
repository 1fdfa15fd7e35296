"""The enriched payment view read by training, scoring and monitoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.functions import features as fx


def enrich(transactions: DataFrame, merchants: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Join clean payments to their clean merchant and derive the features.

    Many-to-one inner equi-join on ``merchant_id``; the clean tables have
    unique keys and every payment's merchant exists, so it keeps every row.
    ``keep`` names further columns of the payments to carry along.
    """
    m = merchants.select(
        "merchant_id",
        "merchant_name",
        "category",
        F.col("latitude").alias("m_lat"),
        F.col("longitude").alias("m_lon"),
    )
    t = transactions.select(
        "txn_id",
        "txn_ts",
        "vehicle_id",
        "merchant_id",
        "channel",
        "amount",
        F.col("latitude").alias("t_lat"),
        F.col("longitude").alias("t_lon"),
        "is_fraud",
        *keep,
    )
    derived = fx.add_basic_features(fx.add_time_features(t.join(m, "merchant_id", "inner")))
    return derived.select(*schema.FEATURE_VIEW_COLUMNS, *keep)


def publish(spark: SparkSession, view: DataFrame, name: str = schema.FEATURE_VIEW_NAME) -> DataFrame:
    """Register the view under ``name`` and return it as later jobs read it."""
    view.createOrReplaceTempView(name)
    return spark.table(name)


def dashboard_columns(view: DataFrame) -> DataFrame:
    """The view without the fraud label, as the monitoring page shows it."""
    return view.select(*[c for c in schema.FEATURE_VIEW_COLUMNS if c != "is_fraud"])
