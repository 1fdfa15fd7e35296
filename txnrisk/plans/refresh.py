"""The nightly refresh of monitoring: append the feed to the stored payments,
score what has no score yet, and republish the daily totals.

Scores and totals are kept for each folder of the stored payments.  A payment
folder never changes, so only new folders are scored; what belonged to a folder
that is no longer current disappears with it.  Nothing has to be looked up in
the scores of all earlier payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk import schema, session
from txnrisk.functions.features import txn_date
from txnrisk.operators import scoring, view
from txnrisk.plans.context import FleetData
from txnrisk.plans.feed import _INGEST_CTES, _PARSED_CTE, APPENDED, FeedIngestor, load_clean_tables
from txnrisk.plans.oracle import VIEW_COLUMNS, scores_over, with_clean
from txnrisk.sources.store import Change, FleetStore

SCORES = T.StructType(
    [
        T.StructField("txn_id", T.StringType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("proba", T.DoubleType()),
        T.StructField("pred", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("txn_ts", T.TimestampNTZType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("amount", schema.MONEY),
        T.StructField("is_fraud", T.BooleanType()),
    ]
)
COUNTS = ("n_rows", "n_fed", "n_fraud", "n_flagged")
TOTALS = T.StructType(
    [T.StructField("txn_date", T.DateType()), T.StructField("amount_spent", schema.MONEY_SUM)]
    + [T.StructField(x, T.LongType()) for x in COUNTS]
)


def _by_date(rows: DataFrame, **counts: F.Column) -> DataFrame:
    sums = [F.sum(x).cast("bigint").alias(name) for name, x in counts.items()]
    return rows.groupBy("txn_date").agg(F.sum("amount_spent").cast(schema.MONEY_SUM).alias("amount_spent"), *sums)


def score_stored(change: Change, model: scoring.LinearModel, threshold: float = 0.5, table: str = "transactions") -> None:
    """Score the payments of ``table`` that this model has not scored yet, and
    add up their dates.  Another model or threshold scores all of them again."""
    store, by = change.store, [model.model_id, threshold]
    done = change.marks.get("scored", {}) if change.marks.get("scored_by") == by else {}
    folders = change.tables.get(table, [])
    merchants = change.read("merchants")
    done = {x: done[x] for x in change.tables["transactions"] if x in done}
    for folder in folders:
        if folder not in done:
            payments = store.read("transactions", APPENDED, [folder])
            keep = [x for x in SCORES.fieldNames() if x not in ("txn_id", "model_id", "proba", "pred")]
            rows = scoring.score(view.enrich(payments, merchants, keep=["received_at"]), model, threshold, keep=keep)
            scores = change.write("scores", rows.select(*SCORES.fieldNames()))
            dated = store.read("scores", SCORES, [scores]).withColumns({"txn_date": txn_date("txn_ts"), "amount_spent": F.col("amount")})
            counts = {"n_rows": F.lit(1), "n_fed": F.col("received_at").isNotNull().cast("int"), "n_fraud": F.col("is_fraud").cast("int"), "n_flagged": F.col("pred")}
            done[folder] = [scores, change.write("daily_totals", _by_date(dated, **counts))]
    change.tables["scores"] = [x for x, _ in done.values()]
    change.tables["daily_totals"] = [x for _, x in done.values()]
    change.marks.update(scored=done, scored_by=by)


def _results(store: FleetStore, table: str, part: int) -> list[str]:
    version = store.version()
    scored = version.marks.get("scored", {})
    return [scored[x][part] for x in version.tables.get(table, []) if x in scored]


def scored_payments(store: FleetStore, table: str = "transactions") -> DataFrame:
    """The scores of ``table``'s payments, one each."""
    return store.read("scores", SCORES, _results(store, table, 0))


def daily_totals(store: FleetStore, table: str = "transactions") -> DataFrame:
    """Rows, spend, frauds and flags of each date, of ``table``'s payments."""
    return _by_date(store.read("daily_totals", TOTALS, _results(store, table, 1)), **{x: F.col(x) for x in COUNTS})


def model_in_use(data: FleetData, store: FleetStore) -> scoring.LinearModel:
    """The store's current model, or the saved one if none was published."""
    published = "model_id" in store.version().marks
    return scoring.load_model(store.current_model() if published else data.raw.score_model)


def refresh(data: FleetData, store: FleetStore, threshold: float = 0.5) -> None:
    """Bring a store up to date with the feed.  A second run on the same feed
    changes nothing.  A new store starts with the clean tables."""
    change = store.begin()
    loaded = load_clean_tables(data, change)
    ingestor = FeedIngestor(store, change.read("vehicles"), change.read("merchants"), data.raw.txns, loaded)
    ingestor.stage(change, data.raw.txn_drops)
    score_stored(change, model_in_use(data, store), threshold)
    if (change.tables, change.marks) != (change.base.tables, change.base.marks):
        change.commit()


def refresh_monitoring(spark: SparkSession, data_dir: str, store_root: str | None = None, threshold: float = 0.5) -> DataFrame:
    """Refresh a store (a fresh folder in the shared folder unless given) and
    return its daily totals with the share of flagged payments."""
    store = FleetStore(spark, store_root or session.new_work_dir(spark, "fleet-store"))
    refresh(FleetData.open(spark, data_dir), store, threshold)
    rate = 100 * F.col("n_flagged") / F.col("n_rows")
    return daily_totals(store).select("txn_date", "n_rows", "n_fed", "amount_spent", "n_fraud", "n_flagged", rate.alias("flag_rate_pct"))


STORED_VIEW = f"""
stored_view AS (
  SELECT {VIEW_COLUMNS}, t.received_at
  FROM (SELECT *, NULL AS received_at FROM clean_transactions
        UNION ALL SELECT * EXCLUDE (file_name, line_no) FROM appended) t
  JOIN clean_merchants m USING (merchant_id)
)
"""

REFRESH_MONITORING_SQL = with_clean(
    """
SELECT CAST(v.txn_ts AS DATE) AS txn_date, count(*) AS n_rows, count(v.received_at) AS n_fed,
       CAST(sum(v.amount) AS DECIMAL(20,2)) AS amount_spent, count(*) FILTER (WHERE v.is_fraud) AS n_fraud,
       CAST(sum(s.pred) AS BIGINT) AS n_flagged, 100.0 * sum(s.pred) / count(*) AS flag_rate_pct
FROM stored_view v JOIN scored s USING (txn_id) GROUP BY 1
""",
    _PARSED_CTE,
    _INGEST_CTES,
    STORED_VIEW,
    scores_over("stored_view"),
)
