"""Monitoring jobs: the enriched view, scoring with the saved model, and the
figures of the monitoring page (selection, KPIs, daily spend, review queue,
filter options, one vehicle's history).

Each function takes a session and the folder holding the raw tables and
returns a DataFrame; with ``store_root`` it reads the clean tables and the
model of that store instead.  ``*_SQL`` constants state the default-parameter result
in SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.operators import monitor, scoring
from txnrisk.operators.view import dashboard_columns
from txnrisk.plans import narrow
from txnrisk.plans.context import FleetData
from txnrisk.plans.oracle import SCORE_CTES, with_clean

DEFAULT_LIMIT = 6000
DEFAULT_VEHICLE = "V000000007"


def feature_view(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """The 17-column enriched payment view, registered as a named view."""
    return FleetData.open(spark, data_dir, store_root=store_root).features


FEATURE_VIEW_SQL = with_clean("SELECT * FROM feature_view")


def filtered_transactions(
    spark: SparkSession,
    data_dir: str,
    category: str | None = None,
    channel: str | None = None,
    store_root: str | None = None,
) -> DataFrame:
    """Dashboard rows matching optional category and channel filters; read
    from a loaded store when ``store_root`` is given."""
    data = FleetData.open(spark, data_dir, store_root=store_root)
    return dashboard_columns(monitor.apply_filters(data.features, category, channel))


# The dashboard query over the published view, with filters bound as values.
FILTERED_BY_PARAMETERS = """
SELECT txn_id, txn_ts, vehicle_id, merchant_id, merchant_name, category, channel, amount,
       t_lat, t_lon, m_lat, m_lon, hour, dow, log_amount, geo_delta
FROM txn_feature_view
WHERE (:category IS NULL OR category = :category) AND (:channel IS NULL OR channel = :channel)
"""


def filtered_by_parameters(
    spark: SparkSession, data_dir: str, category: str | None = None, channel: str | None = None
) -> DataFrame:
    """The same rows as :func:`filtered_transactions`, as parameterised SQL over
    the published view."""
    from txnrisk.operators.monitor import active_filter
    from txnrisk.sources.queries import param_query

    FleetData.open(spark, data_dir).features.createOrReplaceTempView(schema.FEATURE_VIEW_NAME)
    params = {
        "category": category if active_filter(category) else None,
        "channel": channel if active_filter(channel) else None,
    }
    return param_query(spark, FILTERED_BY_PARAMETERS, params)


FILTERED_TRANSACTIONS_SQL = with_clean(
    "SELECT * EXCLUDE (is_fraud) FROM feature_view"
)


def _selection(data: FleetData, category: str | None, channel: str | None, limit: int | None) -> DataFrame:
    return monitor.selection(narrow.newest_view(data, category, channel, limit), category, channel, limit)


def latest_transactions(
    spark: SparkSession,
    data_dir: str,
    category: str | None = None,
    channel: str | None = None,
    limit: int | None = DEFAULT_LIMIT,
    store_root: str | None = None,
) -> DataFrame:
    """The newest ``limit`` filtered payments with their rank."""
    data = FleetData.open(spark, data_dir, store_root=store_root)
    return _selection(data, category, channel, limit)


LATEST_TRANSACTIONS_SQL = with_clean(
    """
SELECT CAST(row_number() OVER (ORDER BY txn_ts DESC, txn_id DESC) AS INTEGER) AS rank, * EXCLUDE (is_fraud)
FROM feature_view
ORDER BY txn_ts DESC, txn_id DESC
LIMIT 6000
"""
)


def batch_score(spark: SparkSession, data_dir: str, threshold: float = 0.5, store_root: str | None = None) -> DataFrame:
    """Score every enriched payment with the saved coefficient table."""
    data = FleetData.open(spark, data_dir, store_root=store_root)
    model = scoring.load_model(data.raw.score_model)
    return scoring.score(data.features, model, threshold)


BATCH_SCORE_SQL = with_clean("SELECT * FROM scored", SCORE_CTES)


def flagged_transactions(spark: SparkSession, data_dir: str, threshold: float = 0.5, store_root: str | None = None) -> DataFrame:
    """All payments the model flags at ``threshold``."""
    data = FleetData.open(spark, data_dir, store_root=store_root)
    model = scoring.load_model(data.raw.score_model)
    keep = ["txn_ts", "vehicle_id", "merchant_name", "category", "channel", "amount"]
    scored = scoring.score(data.features, model, threshold, keep=keep)
    return scored.where(F.col("pred") == 1).select("txn_id", *keep, "proba")


FLAGGED_TRANSACTIONS_SQL = with_clean(
    """
SELECT f.txn_id, f.txn_ts, f.vehicle_id, f.merchant_name, f.category, f.channel, f.amount, s.proba
FROM feature_view f JOIN scored s USING (txn_id) WHERE s.pred = 1
""",
    SCORE_CTES,
)


def _scored_selection(
    data: FleetData, category: str | None, channel: str | None, limit: int | None, threshold: float
) -> DataFrame:
    model = scoring.load_model(data.raw.score_model)
    sel = _selection(data, category, channel, limit)
    keep = [c for c in sel.columns if c != "txn_id"]
    return scoring.score(sel, model, threshold, keep=keep)


def monitor_kpis(
    spark: SparkSession,
    data_dir: str,
    category: str | None = None,
    channel: str | None = None,
    limit: int | None = DEFAULT_LIMIT,
    threshold: float = 0.5,
    store_root: str | None = None,
) -> DataFrame:
    """Rows, flag rate, categories and channels of the scored selection."""
    data = FleetData.open(spark, data_dir, store_root=store_root)
    return monitor.kpis(_scored_selection(data, category, channel, limit, threshold))


_SELECTION_CTE = """
selection AS (
  SELECT * FROM feature_view ORDER BY txn_ts DESC, txn_id DESC LIMIT 6000
)
"""

MONITOR_KPIS_SQL = with_clean(
    """
SELECT count(*) AS n_rows, 100.0 * avg(s.pred) AS flag_rate_pct,
       count(DISTINCT sel.category) AS n_categories, count(DISTINCT sel.channel) AS n_channels
FROM selection sel JOIN scored s USING (txn_id)
HAVING count(*) > 0
""",
    SCORE_CTES,
    _SELECTION_CTE,
)


def daily_spend(
    spark: SparkSession,
    data_dir: str,
    category: str | None = None,
    channel: str | None = None,
    limit: int | None = DEFAULT_LIMIT,
    store_root: str | None = None,
) -> DataFrame:
    """Amount spent per calendar day over the selection."""
    data = FleetData.open(spark, data_dir, store_root=store_root)
    return monitor.daily_spend(_selection(data, category, channel, limit))


DAILY_SPEND_SQL = with_clean(
    """
SELECT CAST(txn_ts AS DATE) AS txn_date, CAST(sum(amount) AS DECIMAL(20,2)) AS amount_spent
FROM selection GROUP BY 1 ORDER BY 1
""",
    _SELECTION_CTE,
)


def review_queue(
    spark: SparkSession,
    data_dir: str,
    category: str | None = None,
    channel: str | None = None,
    limit: int | None = DEFAULT_LIMIT,
    threshold: float = 0.5,
    size: int = 500,
    store_root: str | None = None,
) -> DataFrame:
    """The riskiest flagged payments among the latest selection."""
    data = FleetData.open(spark, data_dir, store_root=store_root)
    return monitor.review_queue(_scored_selection(data, category, channel, limit, threshold), size)


REVIEW_QUEUE_SQL = with_clean(
    """
SELECT CAST(row_number() OVER (ORDER BY s.proba DESC, sel.txn_ts DESC, sel.txn_id DESC) AS INTEGER) AS queue_rank,
       sel.txn_ts, sel.txn_id, sel.merchant_name, sel.category, sel.channel, sel.amount, s.proba
FROM selection sel JOIN scored s USING (txn_id)
WHERE s.pred = 1
ORDER BY queue_rank
LIMIT 500
""",
    SCORE_CTES,
    _SELECTION_CTE,
)


def distinct_pairs(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Category and channel combinations in the unfiltered view."""
    return monitor.distinct_pairs(FleetData.open(spark, data_dir, store_root=store_root).features)


DISTINCT_PAIRS_SQL = with_clean("SELECT DISTINCT category, channel FROM feature_view")


def filter_options(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Sorted category and channel values offered as filters."""
    return monitor.filter_options(FleetData.open(spark, data_dir, store_root=store_root).features)


FILTER_OPTIONS_SQL = with_clean(
    """
SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value COLLATE "C") AS INTEGER) AS position
FROM (
  SELECT DISTINCT 'category' AS dimension, category AS value FROM feature_view WHERE category IS NOT NULL
  UNION
  SELECT DISTINCT 'channel', channel FROM feature_view WHERE channel IS NOT NULL
)
"""
)


def vehicle_history(
    spark: SparkSession,
    data_dir: str,
    vehicle_id: str = DEFAULT_VEHICLE,
    store_root: str | None = None,
    clustered: str | None = None,
) -> DataFrame:
    """One vehicle's payments in time order.  ``clustered`` names a folder that
    :func:`txnrisk.plans.load.cluster_txns_by_vehicle` wrote; the lookup then
    skips the files of other vehicles."""
    data = FleetData.open(spark, data_dir, store_root=store_root)
    if clustered:
        payments = spark.read.parquet(clustered)
        data = data.with_clean(lambda table: payments if table == "transactions" else getattr(data, table))
    return monitor.vehicle_history(narrow.vehicle_view(data, vehicle_id), vehicle_id)


VEHICLE_HISTORY_SQL = with_clean(
    """
SELECT CAST(row_number() OVER (ORDER BY txn_ts, txn_id) AS INTEGER) AS seq,
       txn_id, txn_ts, merchant_id, merchant_name, category, channel, amount, geo_delta, is_fraud
FROM feature_view WHERE vehicle_id = 'V000000007'
"""
)
