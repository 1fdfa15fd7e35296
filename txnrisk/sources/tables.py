"""Read the raw input tables by column name with their declared types."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk import schema


def conform(df: DataFrame, struct: T.StructType) -> DataFrame:
    """Select ``struct``'s columns by name and cast each to its declared type.

    Columns are matched by name, never by position, so a source that stores
    them in another order or carries extra columns still reads correctly.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in struct.fields])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, struct: T.StructType) -> DataFrame:
    return conform(spark.read.parquet(table_path(data_dir, name)), struct)


@dataclass(frozen=True)
class RawTables:
    """The five raw inputs of the fleet-payment jobs."""

    vehicles: DataFrame
    merchants: DataFrame
    txns: DataFrame
    txn_drops: DataFrame
    score_model: DataFrame


def read_raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    """Lazily open every raw table under ``data_dir`` (``<name>.parquet``)."""
    return RawTables(
        vehicles=read_table(spark, data_dir, "vehicles", schema.RAW_VEHICLES),
        merchants=read_table(spark, data_dir, "merchants", schema.RAW_MERCHANTS),
        txns=read_table(spark, data_dir, "txns", schema.TRANSACTIONS),
        txn_drops=read_table(spark, data_dir, "txn_drops", schema.TXN_DROPS),
        score_model=read_table(spark, data_dir, "score_model", schema.SCORE_MODEL),
    )
