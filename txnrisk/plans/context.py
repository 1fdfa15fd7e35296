"""Open the raw tables of a data folder and derive the shared frames.

Every job starts here: raw tables are read by column name, the clean
tables and the enriched view are built lazily from them, and Catalyst
plans each job as one query over the Parquet scans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.operators import clean, view
from txnrisk.sources.tables import RawTables, read_raw_tables


@dataclass
class FleetData:
    spark: SparkSession
    raw: RawTables
    as_of: dt.date = schema.DEFAULT_AS_OF

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, as_of: dt.date = schema.DEFAULT_AS_OF, store_root: str | None = None
    ) -> "FleetData":
        """The tables of ``data_dir``; with ``store_root``, the clean ones come
        from that store instead of being derived."""
        if store_root:
            return cls.from_store(spark, data_dir, store_root)
        return cls(spark, read_raw_tables(spark, data_dir), as_of)

    @cached_property
    def vehicles(self) -> DataFrame:
        return clean.clean_vehicles(self.raw.vehicles, self.as_of)

    @cached_property
    def merchants(self) -> DataFrame:
        return clean.clean_merchants(self.raw.merchants)

    @cached_property
    def transactions(self) -> DataFrame:
        return clean.clean_transactions(self.raw.txns, self.vehicles, self.merchants)

    @property
    def is_clean(self) -> bool:
        """Whether clean payments are at hand, as from a store."""
        return "transactions" in self.__dict__

    @cached_property
    def features(self) -> DataFrame:
        """The enriched view, published under its name for later jobs.  Its
        inner join with the clean merchants already enforces the merchant
        reference, so the payments are not semi-joined with them first."""
        if self.is_clean:
            payments = self.transactions
        else:
            payments = clean.clean_transactions(self.raw.txns, self.vehicles, None)
        return view.publish(self.spark, view.enrich(payments, self.merchants))

    @classmethod
    def from_store(cls, spark: SparkSession, data_dir: str, store_root: str) -> "FleetData":
        """Use the clean tables a load wrote to ``store_root`` and its current
        model, if one was published (the feed still comes from ``data_dir``).  Stored tables are already clean,
        so filters of later jobs reach their Parquet scans."""
        from txnrisk.sources.store import FleetStore

        data = cls.open(spark, data_dir)
        store = FleetStore(spark, store_root)
        if "model_id" in store.version().marks:
            data.raw = replace(data.raw, score_model=store.current_model())
        return data.with_clean(store.read)

    def with_clean(self, read: Callable[[str], DataFrame]) -> "FleetData":
        """The same raw tables, with clean ones that ``read`` opens by name
        instead of deriving them again."""
        data = FleetData(self.spark, self.raw, self.as_of)
        for table in ("vehicles", "merchants", "transactions"):
            data.__dict__[table] = read(table)
        return data

    def labelled_scores(self, scores: DataFrame) -> DataFrame:
        """``label, proba`` pairs: the view's fraud label joined to scores on txn_id."""
        labels = self.features.select("txn_id", F.col("is_fraud").cast("int").alias("label"))
        return labels.join(scores.select("txn_id", "proba"), "txn_id")
