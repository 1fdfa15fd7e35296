"""Rule-based fraud labels on the enriched payments.

Three rules, each a column on every row, and their OR as the rule label:
an amount far above its category's typical amount, a payment far from its
merchant, and a fixed pseudo-random share of web payments at fuel and
car-wash merchants.  The sample is defined by a hash of the payment key, so
it is the same on every run and every partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk import schema

# Categories whose web payments the risky-channel rule samples.
RISKY_CATEGORIES = ("Fuel", "CarWash")


def baselines(spark: SparkSession) -> DataFrame:
    """The category baseline table (one row per category, seven rows)."""
    return spark.createDataFrame(
        [(c, int(v)) for c, v in schema.CATEGORY_BASELINES.items()], "category string, amt_base int"
    )


def with_baseline(view: DataFrame) -> DataFrame:
    """Attach ``amt_base`` by an exact match on category.  The baseline
    table has one row per category, so broadcasting it is always safe."""
    return view.join(F.broadcast(baselines(view.sparkSession)), "category", "left")


def key_hash(salt: str, txn_id: str | Column = "txn_id") -> Column:
    """First 8 hex digits of ``md5('<salt>:<n>')`` as an integer, where ``n``
    is the number after the key's leading letter, without leading zeros."""
    col = F.col(txn_id) if isinstance(txn_id, str) else txn_id
    n = F.substring(col, 2, 1 << 20).try_cast("bigint").cast("string")
    digest = F.md5(F.concat(F.lit(f"{salt}:"), n))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def high_amount(factor: float = 3.0) -> Column:
    """Amount strictly above ``factor`` times the baseline, compared exactly."""
    limit = F.col("amt_base").cast("decimal(20,4)") * F.lit(factor).cast("decimal(20,4)")
    return F.coalesce(F.col("amount") > limit, F.lit(False))


def far_location(max_delta: float = 0.5) -> Column:
    return F.coalesce(F.col("geo_delta") > F.lit(float(max_delta)), F.lit(False))


def risky_channel(rate_tenths: int = 3) -> Column:
    """Web payment at a fuel or car-wash merchant whose key hash falls in
    the sampled ``rate_tenths`` of ten buckets."""
    sampled = F.pmod(key_hash("risk"), F.lit(10)) < F.lit(rate_tenths)
    cond = (F.col("channel") == F.lit("web")) & F.col("category").isin(*RISKY_CATEGORIES) & sampled
    return F.coalesce(cond, F.lit(False))


def rule_label(
    view: DataFrame, factor: float = 3.0, max_delta: float = 0.5, rate_tenths: int = 3, keep: list[str] | None = None
) -> DataFrame:
    flagged = with_baseline(view).select(
        "txn_id",
        *(keep or []),
        high_amount(factor).alias("r_high_amount"),
        far_location(max_delta).alias("r_far_location"),
        risky_channel(rate_tenths).alias("r_risky_channel"),
    )
    return flagged.withColumn(
        "rule_fraud", F.col("r_high_amount") | F.col("r_far_location") | F.col("r_risky_channel")
    )


def agreement(view: DataFrame) -> DataFrame:
    """Counts and shares of each (stored label, rule label) combination; the
    rule label is computed in the same pass, so there is no self join."""
    joined = rule_label(view, keep=["is_fraud"])
    counts = joined.groupBy("is_fraud", "rule_fraud").agg(F.count(F.lit(1)).alias("n_rows"))
    # At most four combinations, so the total is a window over a tiny table.
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select("is_fraud", "rule_fraud", "n_rows", (F.col("n_rows") / total).alias("share"))
