"""Constraint checks of the three stored tables.

Parquet tables accept any value, so each declared constraint (required
fields, unique keys, references, ranges, value lists, widths) is a job that
returns its violations as rows ``(table_name, row_key, rule, column_name)``.
Each check reads a table once; required-field checks test every column of a
row in one pass and explode only the failing column names.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.operators.clean import max_year

VIOLATION_COLUMNS = ["table_name", "row_key", "rule", "column_name"]

# Required columns per raw table, as (column, kind) with kind text/number/double.
REQUIRED = {
    "vehicles": ("vehicle_id", [("make", "text"), ("model", "text"), ("year", "number")]),
    "merchants": (
        "merchant_id",
        [("name", "text"), ("category", "text"), ("latitude", "double"), ("longitude", "double")],
    ),
    "txns": (
        "txn_id",
        [
            ("vehicle_id", "text"),
            ("merchant_id", "text"),
            ("txn_ts", "number"),
            ("amount", "number"),
            ("latitude", "double"),
            ("longitude", "double"),
            ("channel", "text"),
        ],
    ),
}


def _missing(col: str, kind: str) -> Column:
    c = F.col(col)
    if kind == "text":
        return c.isNull() | (c == F.lit(""))
    if kind == "double":
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _tables(raw) -> dict[str, DataFrame]:
    return {"vehicles": raw.vehicles, "merchants": raw.merchants, "txns": raw.txns}


def check_not_null(raw) -> DataFrame:
    frames = []
    for table, df in _tables(raw).items():
        key, cols = REQUIRED[table]
        failing = F.filter(
            F.array(*[F.when(_missing(c, kind), F.lit(c)) for c, kind in cols]),
            lambda x: x.isNotNull(),
        )
        frames.append(
            df.select(F.col(key).alias("row_key"), F.explode(failing).alias("column_name")).select(
                F.lit(table).alias("table_name"), "row_key", F.lit("not_null").alias("rule"), "column_name"
            )
        )
    return _union(frames).distinct()


def check_primary_key(raw) -> DataFrame:
    frames = []
    for table, df in _tables(raw).items():
        key = REQUIRED[table][0]
        frames.append(
            df.groupBy(F.col(key).alias("row_key"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1)
            .select(
                F.lit(table).alias("table_name"),
                "row_key",
                F.lit("primary_key").alias("rule"),
                F.lit(key).alias("column_name"),
                "n_rows",
            )
        )
    return _union(frames)


def check_foreign_key(raw) -> DataFrame:
    """Payments naming a vehicle or merchant that no registry row holds.

    Anti joins against the registry keys; Catalyst broadcasts a small
    registry and shuffles a large one.
    """
    frames = []
    for col, registry in (("vehicle_id", raw.vehicles), ("merchant_id", raw.merchants)):
        orphans = (
            raw.txns.where(F.col(col).isNotNull())
            .select("txn_id", col)
            .join(registry.select(col), col, "left_anti")
        )
        frames.append(
            orphans.select(
                F.lit("txns").alias("table_name"),
                F.col("txn_id").alias("row_key"),
                F.lit("foreign_key").alias("rule"),
                F.lit(col).alias("column_name"),
            )
        )
    return _union(frames).distinct()


def check_range(raw, as_of: dt.date = schema.DEFAULT_AS_OF) -> DataFrame:
    years = raw.vehicles.where(
        F.col("year").isNotNull() & ~F.col("year").between(schema.MIN_MODEL_YEAR, max_year(as_of))
    ).select(
        F.lit("vehicles").alias("table_name"),
        F.col("vehicle_id").alias("row_key"),
        F.lit("range").alias("rule"),
        F.lit("year").alias("column_name"),
    )
    amounts = raw.txns.where(F.col("amount").isNotNull() & (F.col("amount") <= F.lit(0))).select(
        F.lit("txns").alias("table_name"),
        F.col("txn_id").alias("row_key"),
        F.lit("range").alias("rule"),
        F.lit("amount").alias("column_name"),
    )
    return years.unionByName(amounts).distinct()


def check_domain(raw) -> DataFrame:
    frames = []
    for table, df, key, col, allowed in (
        ("merchants", raw.merchants, "merchant_id", "category", schema.CATEGORIES),
        ("txns", raw.txns, "txn_id", "channel", schema.CHANNELS),
    ):
        frames.append(
            df.where(F.col(col).isNotNull() & ~F.col(col).isin(*allowed)).select(
                F.lit(table).alias("table_name"),
                F.col(key).alias("row_key"),
                F.lit("domain").alias("rule"),
                F.lit(col).alias("column_name"),
                F.col(col).alias("bad_value"),
            )
        )
    return _union(frames).distinct()


def _row_rules(table: str, as_of: dt.date) -> list[tuple[str, str, Column]]:
    """``(rule, column, failing condition)`` of every rule a single row can break."""
    key, cols = REQUIRED[table]
    rules = [("not_null", c, _missing(c, kind)) for c, kind in cols]
    rules.append(("width", key, F.length(key) > schema.KEY_WIDTHS[key]))
    if table == "vehicles":
        rules.append(("range", "year", F.col("year").isNotNull() & ~F.col("year").between(schema.MIN_MODEL_YEAR, max_year(as_of))))
    if table == "txns":
        rules.append(("range", "amount", F.col("amount").isNotNull() & (F.col("amount") <= F.lit(0))))
        rules.append(("domain", "channel", F.col("channel").isNotNull() & ~F.col("channel").isin(*schema.CHANNELS)))
    if table == "merchants":
        rules.append(("domain", "category", F.col("category").isNotNull() & ~F.col("category").isin(*schema.CATEGORIES)))
    return rules


def broken_rules(table: str, as_of: dt.date = schema.DEFAULT_AS_OF) -> list[Column]:
    """For every rule a single row can break: its name, or null if the row keeps it."""
    return [F.when(failing, F.lit(rule)) for rule, _, failing in _row_rules(table, as_of)]


def row_violations(raw, as_of: dt.date = schema.DEFAULT_AS_OF) -> DataFrame:
    """All row-level violations, reading each table once: every rule is
    tested in one projection and only the failing ``(rule, column)`` pairs
    are exploded."""
    frames = []
    for table, df in _tables(raw).items():
        key = REQUIRED[table][0]
        failing = F.filter(
            F.array(*[F.when(cond, F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name"))) for r, c, cond in _row_rules(table, as_of)]),
            lambda x: x.isNotNull(),
        )
        frames.append(
            df.select(F.col(key).alias("row_key"), F.explode(failing).alias("v")).select(
                F.lit(table).alias("table_name"), "row_key", "v.rule", "v.column_name"
            )
        )
    return _union(frames)


def constraint_violations(raw, as_of: dt.date = schema.DEFAULT_AS_OF) -> DataFrame:
    """Every violation of the three stored tables; empty exactly when a full
    reload may write.  Row-level rules read each table once; key uniqueness
    is one aggregate per table and references are two anti joins."""
    parts = [
        row_violations(raw, as_of),
        check_primary_key(raw).select(*VIOLATION_COLUMNS),
        check_foreign_key(raw),
    ]
    return _union(parts).distinct()
