"""Continuous ingestion and scoring of the payment feed.

The feed is read with Structured Streaming from a folder of delivered
Parquet files.  Each micro-batch runs, inside ``foreachBatch``:

1. the incremental append (:class:`txnrisk.plans.feed.FeedIngestor`) of new
   payments to the stored transactions, and of other lines to the quarantine;
2. scoring of the batch's new payments with the saved model, loaded once
   when the stream starts;
3. the daily totals of these payments (:mod:`txnrisk.plans.refresh`).

All of it becomes visible in one step, as one version of the store.  Structured
Streaming replays an unfinished batch after a restart; if its version was
written, all its lines are done and the replay adds nothing, and if not, there
is nothing of it to see.  So no payment is appended, scored or alerted twice,
and none is lost.  There is no watermark: a late payment adds to its own date
however late it arrives, and files may come in any order.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnrisk import schema, session
from txnrisk.operators import scoring
from txnrisk.plans import refresh
from txnrisk.plans.context import FleetData
from txnrisk.plans.feed import _INGEST_CTES, _PARSED_CTE, APPENDED, FeedIngestor, load_clean_tables
from txnrisk.plans.oracle import VIEW_COLUMNS, scores_over, with_clean
from txnrisk.sources.store import FleetStore

log = logging.getLogger(__name__)


def feed_source(spark: SparkSession, folder: str, file_glob: str | None = None, batch_bytes: int = 256 << 20) -> DataFrame:
    """A stream of feed lines from the Parquet files landing in ``folder``.

    A micro-batch takes waiting files up to ``batch_bytes``, and at least one:
    each looks up its keys in all stored payments, so the number of micro-batches
    should follow from the size of a backlog, not from its number of files."""
    reader = spark.readStream.schema(schema.TXN_DROPS).option("maxBytesPerTrigger", batch_bytes)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


@dataclass
class FeedStreamService:
    """Ingest, score, alert and total the feed, one micro-batch at a time."""

    data: FleetData
    store: FleetStore
    model: scoring.LinearModel
    threshold: float = 0.5
    loaded: list[str] = field(default_factory=list)  # stored payments that came from ``data``
    ingestor: FeedIngestor = field(init=False)

    def __post_init__(self) -> None:
        vehicles, merchants = self.store.read("vehicles"), self.store.read("merchants")
        self.ingestor = FeedIngestor(self.store, vehicles, merchants, self.data.raw.txns, self.loaded)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """One micro-batch."""
        change = self.store.begin()
        if self.ingestor.stage(change, batch):
            refresh.score_stored(change, self.model, self.threshold, "transactions_feed")
            change.commit()
        log.info("feed micro-batch %s done", batch_id)

    @property
    def spark(self) -> SparkSession:
        return self.data.spark

    # -- running

    def start(self, source: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Start the stream; progress is kept in ``checkpoint`` so a restart
        resumes after the last committed micro-batch."""
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def run_available(self, source: DataFrame, checkpoint: str) -> None:
        """Process everything available now, then stop."""
        query = self.start(source, checkpoint)
        query.awaitTermination()
        if query.exception():
            raise query.exception()

    # -- results

    def appended(self) -> DataFrame:
        return self.store.read("transactions_feed", APPENDED)

    def scores(self) -> DataFrame:
        return self._scored().select("txn_id", "model_id", "proba", "pred", "received_at")

    def alerts(self) -> DataFrame:
        return self._scored().where("pred = 1").select("txn_id", "txn_ts", "received_at", "vehicle_id", "merchant_id", "amount", "proba")

    def daily_spend(self) -> DataFrame:
        """Running totals of the fed payments."""
        return refresh.daily_totals(self.store, "transactions_feed").select("txn_date", "n_rows", "amount_spent", "n_flagged")

    def _scored(self) -> DataFrame:
        return refresh.scored_payments(self.store, "transactions_feed")


def _is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def prepared_service(spark: SparkSession, data_dir: str, store_root: str, threshold: float = 0.5) -> FeedStreamService:
    """A service over a store with the clean tables of ``data_dir``; a store
    that has tables already goes on with them."""
    data = FleetData.open(spark, data_dir)
    store = FleetStore(spark, store_root)
    change = store.begin()
    loaded = load_clean_tables(data, change)
    if change.tables != change.base.tables:
        change.commit()
    return FeedStreamService(data, store, refresh.model_in_use(data, store), threshold, loaded)


def run_feed_stream(spark: SparkSession, data_dir: str, work_dir: str, feed_folder: str | None = None,
                    file_glob: str | None = None) -> FeedStreamService:
    """Stream the feed (by default ``txn_drops.parquet`` of ``data_dir``)
    through a fresh store under ``work_dir`` until all of it is processed."""
    service = prepared_service(spark, data_dir, os.path.join(work_dir, "store"))
    if feed_folder is None:
        # The table may be one file or a folder of part files.
        table = f"{data_dir}/txn_drops.parquet"
        feed_folder, file_glob = (table, None) if _is_folder(spark, table) else (data_dir, "txn_drops.parquet")
    source = feed_source(spark, feed_folder, file_glob)
    service.run_available(source, os.path.join(work_dir, "checkpoint"))
    return service


# ---------------------------------------------------------------- jobs over a data folder


def _run(spark: SparkSession, data_dir: str) -> FeedStreamService:
    return run_feed_stream(spark, data_dir, session.new_work_dir(spark, "feed-stream"))


def stream_ingest_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments the stream appended: the first valid line of each new key."""
    return _run(spark, data_dir).appended()


def stream_score_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the payments the stream appended, one per payment."""
    return _run(spark, data_dir).scores()


def stream_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily count, spend and flags of the streamed payments."""
    return _run(spark, data_dir).daily_spend()


def stream_flagged_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for streamed payments the model flags."""
    return _run(spark, data_dir).alerts()


_APPENDED_VIEW = f"""
appended_view AS (SELECT {VIEW_COLUMNS}, t.received_at FROM appended t JOIN clean_merchants m USING (merchant_id))
"""


def _stream_sql(body: str) -> str:
    return with_clean(body, _PARSED_CTE, _INGEST_CTES, _APPENDED_VIEW, scores_over("appended_view"))


STREAM_INGEST_DROPS_SQL = _stream_sql("SELECT * FROM appended")
STREAM_SCORE_DROPS_SQL = _stream_sql(
    "SELECT s.txn_id, s.model_id, s.proba, s.pred, v.received_at FROM scored s JOIN appended_view v USING (txn_id)"
)
STREAM_DAILY_SPEND_SQL = _stream_sql(
    """
SELECT CAST(v.txn_ts AS DATE) AS txn_date, count(*) AS n_rows, CAST(sum(v.amount) AS DECIMAL(20,2)) AS amount_spent,
       CAST(sum(s.pred) AS BIGINT) AS n_flagged
FROM appended_view v JOIN scored s USING (txn_id) GROUP BY 1
"""
)
STREAM_FLAGGED_ALERTS_SQL = _stream_sql(
    """
SELECT v.txn_id, v.txn_ts, v.received_at, v.vehicle_id, v.merchant_id, v.amount, s.proba
FROM appended_view v JOIN scored s USING (txn_id) WHERE s.pred = 1
"""
)
