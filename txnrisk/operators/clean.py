"""Registry and payment rows that satisfy every stored-table constraint.

A key is kept only when all of its raw rows are identical: one aggregation
per key compares the smallest and largest row (as structs, where nulls and
NaN compare equal), so exact copies collapse to one row and conflicting
versions drop the key.  The aggregation combines map-side, so a key holding
a large share of all rows costs no more than any other key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk import schema


def not_blank(col: Column) -> Column:
    """Text that is neither null nor empty (white space alone counts as given)."""
    return col.isNotNull() & (col != F.lit(""))


def real_number(col: Column) -> Column:
    """A double that is neither null nor NaN."""
    return col.isNotNull() & ~F.isnan(col)


def max_year(as_of: dt.date) -> int:
    return as_of.year + 1


def single_version(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` whose raw rows are all identical; other keys vanish."""
    cols = [c for c in df.columns if c != key]
    row = F.struct(*[F.col(c) for c in cols])
    agg = (
        df.groupBy(key)
        .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .where(F.col("_lo").eqNullSafe(F.col("_hi")))
    )
    return agg.select(F.col(key), *[F.col("_lo")[c].alias(c) for c in cols])


def clean_vehicles(raw_vehicles: DataFrame, as_of: dt.date = schema.DEFAULT_AS_OF) -> DataFrame:
    v = single_version(raw_vehicles, "vehicle_id")
    ok = (
        (F.length("vehicle_id") <= schema.KEY_WIDTHS["vehicle_id"])
        & not_blank(F.col("make"))
        & not_blank(F.col("model"))
        & F.col("year").between(schema.MIN_MODEL_YEAR, max_year(as_of))
    )
    return v.where(ok).select("vehicle_id", "make", "model", F.col("year").alias("model_year"))


def clean_merchants(raw_merchants: DataFrame) -> DataFrame:
    m = single_version(raw_merchants, "merchant_id")
    ok = (
        (F.length("merchant_id") <= schema.KEY_WIDTHS["merchant_id"])
        & not_blank(F.col("name"))
        & F.col("category").isin(*schema.CATEGORIES)
        & real_number(F.col("latitude"))
        & real_number(F.col("longitude"))
    )
    return m.where(ok).select(
        "merchant_id", F.col("name").alias("merchant_name"), "category", "latitude", "longitude"
    )


def valid_payment(df: DataFrame) -> Column:
    """Row-level payment rules (key references are checked by joins)."""
    return (
        (F.length("txn_id") <= schema.KEY_WIDTHS["txn_id"])
        & F.col("vehicle_id").isNotNull()
        & F.col("merchant_id").isNotNull()
        & F.col("txn_ts").isNotNull()
        & F.col("amount").isNotNull()
        & real_number(F.col("latitude"))
        & real_number(F.col("longitude"))
        & (F.col("amount") > F.lit(0))
        & F.col("channel").isin(*schema.CHANNELS)
    )


def clean_transactions(
    raw_txns: DataFrame,
    vehicles: DataFrame,
    merchants: DataFrame | None,
) -> DataFrame:
    """Payments passing every rule, with references into the *clean* registries.

    ``vehicles`` and ``merchants`` are the clean registry tables.  The semi
    joins are left to Catalyst: small registries are broadcast under
    ``autoBroadcastJoinThreshold``, large ones shuffle, and adaptive
    execution splits the partition of a very frequent vehicle.  With
    ``merchants=None`` the merchant reference is left to a later inner join
    with the clean merchants (as the enriched view does), which drops the
    same rows.
    """
    t = single_version(raw_txns, "txn_id")
    t = t.where(valid_payment(t))
    t = t.join(vehicles.select("vehicle_id"), "vehicle_id", "left_semi")
    if merchants is not None:
        t = t.join(merchants.select("merchant_id"), "merchant_id", "left_semi")
    return t.select(
        *[c for c in (f.name for f in schema.TRANSACTIONS.fields) if c != "is_fraud"],
        F.coalesce(F.col("is_fraud"), F.lit(False)).alias("is_fraud"),
    )
