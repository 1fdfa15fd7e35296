"""Small tables built by the tests and written as a data folder."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

from txnrisk import schema

D = decimal.Decimal


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# A hand-sized fleet: two vehicles, three merchants (one without payments)
# and four payments, one of them without a label.
VEHICLES = [("V0001", "Kia", "EV", 2020), ("V0002", "Ford", "Truck", 2011)]
MERCHANTS = [
    ("M0001", "North Fuel", "Fuel", 37.5, -122.0),
    ("M0002", "Bridge Toll", "Tolls", 38.0, -122.5),
    ("M0003", "Unused Deli", "Food", 37.4, -121.9),
]
TXNS = [
    ("T000001", "V0001", "M0001", ts("2024-01-06 23:59:59.999999"), D("55.00"), 37.5, -122.0, "in_app", False),
    ("T000002", "V0001", "M0002", ts("2024-01-07 00:00:00"), D("18.00"), 38.03, -122.46, "card_present", None),
    ("T000003", "V0002", "M0001", ts("2024-01-07 00:00:00"), D("165.01"), 37.5, -122.0, "web", True),
    ("T000004", "V0002", "M0002", ts("2024-01-09 13:30:00"), D("6.00"), 39.2, -120.9, "in_app", True),
]
MODEL = [
    ("m1", "intercept", None, 0.0, 1.0, -1.0),
    ("m1", "log_amount", None, 3.0, 1.0, 0.5),
    ("m1", "hour", None, 12.0, 6.0, 0.1),
    ("m1", "dow", None, 3.0, 2.0, 0.0),
    ("m1", "geo_delta", None, 0.0, 0.5, 1.0),
    ("m1", "channel", "web", 0.0, 1.0, 1.5),
    ("m1", "category", "Fuel", 0.0, 1.0, 0.3),
]
DROPS_HEADER = ["file_name", "line_no", "received_at"] + schema.FEED_FIELDS


def write_folder(spark, vehicles=VEHICLES, merchants=MERCHANTS, txns=TXNS, model=MODEL, drops=None) -> str:
    """Write the five raw tables into a fresh folder and return its path."""
    folder = tempfile.mkdtemp(prefix="txnrisk-case-")
    tables = {
        "vehicles": (vehicles, schema.RAW_VEHICLES),
        "merchants": (merchants, schema.RAW_MERCHANTS),
        "txns": (txns, schema.TRANSACTIONS),
        "score_model": (model, schema.SCORE_MODEL),
        "txn_drops": (drops or [], schema.TXN_DROPS),
    }
    for name, (rows, struct) in tables.items():
        spark.createDataFrame(rows, struct).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
