"""Summary tables over the stored and enriched payments.

All are grouped aggregates with map-side partial aggregation, so a key
holding a large share of the rows (a very active vehicle or merchant) is
combined inside each task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.functions.features import txn_date


def _rate(num: str, den: str) -> F.Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count (0 for an empty table)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def fraud_rate(transactions: DataFrame) -> DataFrame:
    agg = transactions.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("is_fraud"), 1)).alias("n_fraud"),
    )
    return agg.select("n_rows", "n_fraud", _rate("n_fraud", "n_rows").cast("double").alias("fraud_rate"))


def _plain_text(df: DataFrame) -> DataFrame:
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def table_preview(tables: dict[str, tuple[DataFrame, str]], n: int = 3) -> DataFrame:
    """The ``n`` smallest keys of each table as ``|``-joined text, plus one
    row per column with its type (position 0)."""
    parts = []
    for name, (df, key) in tables.items():
        text = _plain_text(df)
        top = text.orderBy(key).limit(n)
        joined = F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in df.columns])
        parts.append(
            top.select(
                F.lit(name).alias("table_name"),
                F.row_number().over(Window.orderBy(key)).cast("int").alias("position"),
                F.col(key).alias("row_key"),
                joined.alias("row_text"),
            )
        )
        spark = df.sparkSession
        types = spark.createDataFrame(
            [(name, 0, f.name, f.dataType.simpleString()) for f in df.schema.fields],
            "table_name string, position int, row_key string, row_text string",
        )
        parts.append(types)
    return reduce(lambda a, b: a.unionByName(b), parts)


def by_segment(view: DataFrame) -> DataFrame:
    agg = view.groupBy("category", "channel").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("is_fraud"), 1)).alias("n_fraud"),
        F.sum("amount").cast(schema.MONEY_SUM).alias("total_amount"),
    )
    return agg.select(
        "category", "channel", "n_rows", "n_fraud", (F.col("n_fraud") / F.col("n_rows")).alias("fraud_rate"), "total_amount"
    )


def daily_fraud_rate(view: DataFrame) -> DataFrame:
    agg = view.groupBy(txn_date("txn_ts").alias("txn_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("is_fraud"), 1)).alias("n_fraud"),
        F.sum("amount").cast(schema.MONEY_SUM).alias("amount_spent"),
    )
    return agg.select(
        "txn_date", "n_rows", "n_fraud", (F.col("n_fraud") / F.col("n_rows")).alias("fraud_rate"), "amount_spent"
    ).orderBy("txn_date")


def hour_dow_profile(view: DataFrame) -> DataFrame:
    agg = view.groupBy("dow", "hour").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("is_fraud"), 1)).alias("n_fraud"),
        F.avg(F.col("amount").cast("double")).alias("mean_amount"),
    )
    return agg.select(
        "dow", "hour", "n_rows", "n_fraud", (F.col("n_fraud") / F.col("n_rows")).alias("fraud_rate"), "mean_amount"
    )


def merchant_fraud_ranking(view: DataFrame, k: int = 20) -> DataFrame:
    """Merchants with the most fraud; aggregated first, so the top-k step sees
    one row per merchant."""
    agg = view.groupBy("merchant_id", "merchant_name", "category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("is_fraud"), 1)).alias("n_fraud"),
    )
    order = [F.col("n_fraud").desc(), F.col("merchant_id").asc()]
    top = agg.orderBy(*order).limit(int(k))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "merchant_id",
        "merchant_name",
        "category",
        "n_rows",
        "n_fraud",
        (F.col("n_fraud") / F.col("n_rows")).alias("fraud_rate"),
    )


def vehicle_spend_summary(view: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per-vehicle activity joined to the clean registry.

    Distinct merchants are counted from a (vehicle, merchant) pre-aggregate,
    so the busiest vehicle is reduced map-side before any shuffle.
    """
    per_pair = view.groupBy("vehicle_id", "merchant_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("amount").alias("total_amount"),
        F.min("txn_ts").alias("first_ts"),
        F.max("txn_ts").alias("last_ts"),
        F.count(F.when(F.col("is_fraud"), 1)).alias("n_fraud"),
    )
    per_vehicle = per_pair.groupBy("vehicle_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("total_amount").cast(schema.MONEY_SUM).alias("total_amount"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_fraud").alias("n_fraud"),
        F.count(F.lit(1)).alias("n_merchants"),
    )
    joined = per_vehicle.join(vehicles, "vehicle_id", "inner")
    return joined.select(
        "vehicle_id",
        "make",
        "model",
        "model_year",
        "n_rows",
        "total_amount",
        "first_ts",
        "last_ts",
        "n_fraud",
        "n_merchants",
    )


def amount_quantiles(view: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of amount per category (one sketch per
    group, merged across tasks; rank error about ``1 / accuracy``)."""
    qs = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = view.groupBy("category").agg(F.count(F.lit(1)).alias("n_rows"), qs.alias("_q"))
    return agg.select(
        "category",
        "n_rows",
        F.col("_q")[0].cast(schema.MONEY).alias("p50"),
        F.col("_q")[1].cast(schema.MONEY).alias("p90"),
        F.col("_q")[2].cast(schema.MONEY).alias("p99"),
    )
