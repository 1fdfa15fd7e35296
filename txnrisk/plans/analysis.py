"""Rule labels and fraud reports over the enriched payments.

Rules: category baselines, the three fraud rules, their OR, and how often
the rule label agrees with the stored label.  Reports: fraud and spend by
segment, by day, by weekday and hour, the merchants with most fraud, a
per-vehicle summary, and approximate amount quantiles per category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import reports, rules
from txnrisk.plans.context import FleetData
from txnrisk.plans.oracle import with_clean

_HASH_SQL = "CAST(('0x' || substr(md5('risk:' || CAST(CAST(substr(txn_id, 2) AS BIGINT) AS VARCHAR)), 1, 8)) AS BIGINT)"

_RULES_CTE = f"""
baseline(category, amt_base) AS (
  VALUES ('Fuel', 55), ('Parking', 18), ('Maintenance', 250), ('Tolls', 6), ('CarWash', 14), ('Food', 22), ('Groceries', 80)
),
rules AS (
  SELECT f.txn_id,
         coalesce(f.amount > b.amt_base * 3, false) AS r_high_amount,
         coalesce(f.geo_delta > 0.5, false) AS r_far_location,
         coalesce(f.channel = 'web' AND f.category IN ('Fuel', 'CarWash') AND {_HASH_SQL} % 10 < 3, false)
           AS r_risky_channel
  FROM feature_view f LEFT JOIN baseline b USING (category)
)
"""


def category_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment with its category's typical amount."""
    view = FleetData.open(spark, data_dir).features
    return rules.with_baseline(view).select("txn_id", "category", "amount", "amt_base")


CATEGORY_BASELINE_SQL = with_clean(
    "SELECT f.txn_id, f.category, f.amount, b.amt_base FROM feature_view f LEFT JOIN baseline b USING (category)",
    _RULES_CTE,
)


def rule_high_amount(spark: SparkSession, data_dir: str, factor: float = 3.0) -> DataFrame:
    """Amount strictly above ``factor`` times the category baseline."""
    view = FleetData.open(spark, data_dir).features
    return rules.with_baseline(view).select("txn_id", rules.high_amount(factor).alias("r_high_amount"))


RULE_HIGH_AMOUNT_SQL = with_clean("SELECT txn_id, r_high_amount FROM rules", _RULES_CTE)


def rule_far_location(spark: SparkSession, data_dir: str, max_delta: float = 0.5) -> DataFrame:
    """Payment farther than ``max_delta`` degrees from its merchant."""
    view = FleetData.open(spark, data_dir).features
    return view.select("txn_id", "geo_delta", rules.far_location(max_delta).alias("r_far_location"))


RULE_FAR_LOCATION_SQL = with_clean(
    "SELECT f.txn_id, f.geo_delta, r.r_far_location FROM feature_view f JOIN rules r USING (txn_id)", _RULES_CTE
)


def rule_risky_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fixed hash-sampled 30 percent of web payments at fuel and car-wash merchants."""
    view = FleetData.open(spark, data_dir).features
    return view.select("txn_id", rules.risky_channel().alias("r_risky_channel"))


RULE_RISKY_CHANNEL_SQL = with_clean("SELECT txn_id, r_risky_channel FROM rules", _RULES_CTE)


def rule_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three rules and their OR."""
    return rules.rule_label(FleetData.open(spark, data_dir).features)


RULE_LABEL_SQL = with_clean(
    "SELECT *, r_high_amount OR r_far_location OR r_risky_channel AS rule_fraud FROM rules", _RULES_CTE
)


def rule_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the rule label agrees with the stored label."""
    view = FleetData.open(spark, data_dir).features
    return rules.agreement(view)


RULE_LABEL_AGREEMENT_SQL = with_clean(
    """
SELECT f.is_fraud, (r.r_high_amount OR r.r_far_location OR r.r_risky_channel) AS rule_fraud, count(*) AS n_rows,
       count(*) / (SELECT count(*) FROM feature_view) AS share
FROM feature_view f JOIN rules r USING (txn_id) GROUP BY 1, 2
""",
    _RULES_CTE,
)


def fraud_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and spend per category and channel."""
    return reports.by_segment(FleetData.open(spark, data_dir).features)


FRAUD_RATE_BY_SEGMENT_SQL = with_clean(
    """
SELECT category, channel, count(*) AS n_rows, count(*) FILTER (WHERE is_fraud) AS n_fraud,
       count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_rate, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM feature_view GROUP BY 1, 2
"""
)


def daily_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count, spend and fraud rate."""
    return reports.daily_fraud_rate(FleetData.open(spark, data_dir).features)


DAILY_FRAUD_RATE_SQL = with_clean(
    """
SELECT CAST(txn_ts AS DATE) AS txn_date, count(*) AS n_rows, count(*) FILTER (WHERE is_fraud) AS n_fraud,
       count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_rate, CAST(sum(amount) AS DECIMAL(20,2)) AS amount_spent
FROM feature_view GROUP BY 1 ORDER BY 1
"""
)


def hour_dow_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and fraud rate by weekday and hour."""
    return reports.hour_dow_profile(FleetData.open(spark, data_dir).features)


HOUR_DOW_PROFILE_SQL = with_clean(
    """
SELECT dow, hour, count(*) AS n_rows, count(*) FILTER (WHERE is_fraud) AS n_fraud,
       count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_rate, avg(CAST(amount AS DOUBLE)) AS mean_amount
FROM feature_view GROUP BY 1, 2
"""
)


def merchant_fraud_ranking(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` merchants with the most fraudulent payments."""
    return reports.merchant_fraud_ranking(FleetData.open(spark, data_dir).features, k)


MERCHANT_FRAUD_RANKING_SQL = with_clean(
    """
SELECT CAST(row_number() OVER (ORDER BY n_fraud DESC, merchant_id) AS INTEGER) AS rank, *
FROM (
  SELECT merchant_id, merchant_name, category, count(*) AS n_rows, count(*) FILTER (WHERE is_fraud) AS n_fraud,
         count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_rate
  FROM feature_view GROUP BY 1, 2, 3
) ORDER BY n_fraud DESC, merchant_id LIMIT 20
"""
)


def vehicle_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vehicle activity and spend with registry attributes."""
    data = FleetData.open(spark, data_dir)
    return reports.vehicle_spend_summary(data.features, data.vehicles)


VEHICLE_SPEND_SUMMARY_SQL = with_clean(
    """
SELECT f.vehicle_id, v.make, v.model, v.model_year, count(*) AS n_rows,
       CAST(sum(f.amount) AS DECIMAL(20,2)) AS total_amount, min(f.txn_ts) AS first_ts, max(f.txn_ts) AS last_ts,
       count(*) FILTER (WHERE f.is_fraud) AS n_fraud, count(DISTINCT f.merchant_id) AS n_merchants
FROM feature_view f JOIN clean_vehicles v USING (vehicle_id)
GROUP BY 1, 2, 3, 4
"""
)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 amounts per category."""
    return reports.amount_quantiles(FleetData.open(spark, data_dir).features)
