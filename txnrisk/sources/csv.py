"""Headed CSV files: read raw registry and payment exports, write payments.

Raw CSVs are read as text by header name and then cast to the declared
schema, so a file with its columns in another order still loads correctly
(a schema given to the CSV reader would be applied by position).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk import schema
from txnrisk.sources.tables import RawTables

# Raw header names per file and the stored names they map to.
RENAMES = {"year": "model_year", "name": "merchant_name"}


# Spaces at the edges of a field belong to it.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_raw_csv(spark: SparkSession, path: str, struct: T.StructType, rename: bool = True) -> DataFrame:
    """Read a headed CSV as text, pick ``struct``'s columns by header name,
    and cast them.  An empty field, quoted or not, is null, and so is text that
    is no value of its column's type (a year of ``2011.0`` is one, ``2011.7``
    is not).  All files under ``path`` must have their columns in one order;
    reading fails if they do not."""
    options = {"header": True, "inferSchema": False, "enforceSchema": False, "escape": '"', "multiLine": True, **KEEP_SPACES}
    text = spark.read.options(**options).csv(path)
    cols = []
    for f in struct.fields:
        target = RENAMES.get(f.name, f.name) if rename else f.name
        value = F.nullif(F.col(f"`{f.name}`"), F.lit(""))
        if isinstance(f.dataType, T.BooleanType):
            value = F.lower(F.trim(value)).try_cast("boolean")
        elif isinstance(f.dataType, T.IntegerType):
            number = value.try_cast("decimal(20,6)")
            value = F.when(number == F.floor(number), number.try_cast("int"))
        else:
            value = value.try_cast(f.dataType)
        cols.append(value.alias(target))
    return text.select(cols)


def transactions_as_text(transactions: DataFrame) -> DataFrame:
    """Payments formatted for export: times without a zero fraction, two
    decimals for money, shortest round-trip doubles, ``True``/``False``."""
    full = F.date_format("txn_ts", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return transactions.select(
        "txn_id",
        "vehicle_id",
        "merchant_id",
        F.regexp_replace(full, r"\.000000$", "").alias("txn_ts"),
        F.col("amount").cast("string").alias("amount"),
        F.col("latitude").cast("string").alias("latitude"),
        F.col("longitude").cast("string").alias("longitude"),
        "channel",
        F.when(F.col("is_fraud"), F.lit("True")).otherwise(F.lit("False")).alias("is_fraud"),
    )


def write_transactions_csv(transactions: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headed CSV part files; fields holding a comma
    or quote are quoted, quotes doubled."""
    (
        transactions_as_text(transactions)
        .write.mode("overwrite")
        .options(header=True, quote='"', escape='"', emptyValue='""', **KEEP_SPACES)
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read back headed CSV data lines as text columns."""
    struct = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.options(header=True, quote='"', escape='"', multiLine=True, **KEEP_SPACES).schema(struct).csv(path)


def read_raw_tables_csv(spark: SparkSession, folder: str) -> RawTables:
    """The registries and payments of ``vehicles.csv``, ``merchants.csv`` and
    ``txns.csv`` in ``folder``, each a file or a folder of files; there is no
    feed and no model."""
    read = lambda name, struct: read_raw_csv(spark, os.path.join(folder, f"{name}.csv"), struct, rename=False)
    return RawTables(
        vehicles=read("vehicles", schema.RAW_VEHICLES),
        merchants=read("merchants", schema.RAW_MERCHANTS),
        txns=read("txns", schema.TRANSACTIONS),
        txn_drops=spark.createDataFrame([], schema.TXN_DROPS),
        score_model=spark.createDataFrame([], schema.SCORE_MODEL),
    )


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported payments back with their typed schema."""
    return read_raw_csv(spark, path, schema.TRANSACTIONS, rename=False)
