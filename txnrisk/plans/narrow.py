"""Views over few payments, without cleaning all of them.

A payment is loaded only when all raw rows of its key are identical, so a
filter on raw rows may not run before cleaning: it could hide the row that
makes a key conflict.  Keys, however, may be selected first.  These functions
find the keys that a result can need, fetch every raw row of them, and clean
only those.  The payments table is then filtered by a small list of keys
instead of being shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk import session
from txnrisk.operators import clean, monitor, view
from txnrisk.plans.context import FleetData

# The search for the newest payments first takes this many times the rows asked
# for, then GROWTH times as many, and cleans the whole table after ROUNDS.
SPARE, GROWTH, ROUNDS = 2, 8, 3


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once and read back, so that its true size decides how it
    is joined."""
    path = session.new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def view_of_keys(data: FleetData, keys: DataFrame) -> DataFrame:
    """The enriched view of the payments whose ``txn_id`` is in ``keys``."""
    rows = data.raw.txns.join(keys, "txn_id", "left_semi")
    return view.enrich(clean.clean_transactions(rows, data.vehicles, None), data.merchants)


def vehicle_view(data: FleetData, vehicle_id: str) -> DataFrame:
    """A view that holds all payments of one vehicle."""
    if data.is_clean:
        return data.features
    keys = data.raw.txns.where(F.col("vehicle_id") == F.lit(vehicle_id)).select("txn_id").distinct()
    return view_of_keys(data, written(keys, "vehicle-keys"))


def newest_view(data: FleetData, category: str | None, channel: str | None, limit: int | None) -> DataFrame:
    """A view that holds the newest ``limit`` payments matching the filters.

    The newest raw rows that could match name the first keys.  Keys that turn
    out to conflict or to break a rule leave too few payments; then the next
    rows of other keys are taken, so copies of one payment cannot fill the
    search.  All payments that rank before the last row looked at are found.
    """
    if data.is_clean or limit is None:
        return data.features
    rows = monitor.apply_filters(data.raw.txns.where(clean.valid_payment(data.raw.txns)), channel=channel)
    if monitor.active_filter(category):
        rows = rows.join(monitor.apply_filters(data.merchants, category).select("merchant_id"), "merchant_id", "left_semi")
    rows, found, size = rows.select("txn_id", "txn_ts"), None, SPARE * int(limit)
    for _ in range(ROUNDS):
        picked = written(rows.orderBy(*monitor.newest_first()).limit(size), "newest-keys")
        keys = picked.select("txn_id").distinct()
        more = written(view_of_keys(data, keys), "newest-payments")
        found = more if found is None else found.unionByName(more)
        if monitor.apply_filters(found, category, channel).count() >= limit or picked.count() < size:
            return found
        rows, size = rows.join(keys, "txn_id", "left_anti"), size * GROWTH
    return data.features
