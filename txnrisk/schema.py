"""Table layouts, value lists and limits shared by every job.

The stored tables follow the fleet-payment data model: a fact table of
payments (``transactions``) and two registries (``vehicles``,
``merchants``).  Raw inputs keep their source column names (``year``,
``name``); the stored tables rename them (``model_year``,
``merchant_name``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Merchant categories accepted by the registry, case-sensitive.
CATEGORIES = ("CarWash", "Food", "Fuel", "Groceries", "Maintenance", "Parking", "Tolls")

# Payment channels accepted for a transaction, case-sensitive.
CHANNELS = ("card_present", "in_app", "web")

# Typical payment amount per merchant category, in currency units.
CATEGORY_BASELINES = {
    "Fuel": 55,
    "Parking": 18,
    "Maintenance": 250,
    "Tolls": 6,
    "CarWash": 14,
    "Food": 22,
    "Groceries": 80,
}

# Longest accepted key per id column, in characters.
KEY_WIDTHS = {"vehicle_id": 10, "merchant_id": 9, "txn_id": 12}

# Model years run from this year to the year of ``as_of`` plus one.
MIN_MODEL_YEAR = 1900
DEFAULT_AS_OF = dt.date(2026, 7, 1)

# Amounts must stay below this absolute value to fit DECIMAL(10,2).
AMOUNT_LIMIT = 100_000_000

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)

RAW_VEHICLES = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("make", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
)

RAW_MERCHANTS = T.StructType(
    [
        T.StructField("merchant_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("txn_id", T.StringType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("txn_ts", T.TimestampNTZType()),
        T.StructField("amount", MONEY),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("channel", T.StringType()),
        T.StructField("is_fraud", T.BooleanType()),
    ]
)

VEHICLES = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("make", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("model_year", T.IntegerType()),
    ]
)

MERCHANTS = T.StructType(
    [
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

# Raw feed lines: delivery metadata plus the nine payment fields as text.
FEED_FIELDS = [f.name for f in TRANSACTIONS.fields]
TXN_DROPS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + [T.StructField(name, T.StringType()) for name in FEED_FIELDS]
)

SCORE_MODEL = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("center", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

# Feature roles of the model input.
NUMERIC_FEATURES = ("log_amount", "hour", "dow", "geo_delta")
CATEGORICAL_FEATURES = ("channel", "category")

# Column order of the enriched payment view.
FEATURE_VIEW_COLUMNS = (
    "txn_id",
    "txn_ts",
    "vehicle_id",
    "merchant_id",
    "merchant_name",
    "category",
    "channel",
    "amount",
    "t_lat",
    "t_lon",
    "m_lat",
    "m_lon",
    "hour",
    "dow",
    "log_amount",
    "geo_delta",
    "is_fraud",
)
FEATURE_VIEW_NAME = "txn_feature_view"
