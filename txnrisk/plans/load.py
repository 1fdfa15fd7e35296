"""Load jobs: constraint checks, clean tables, full and quarantining reloads,
the clustered payment layout, CSV export, and the post-load sanity reports.

The full reload validates every constraint before any write and writes the
three tables only when nothing fails; the quarantining reload writes the
rows that pass and sets every other raw row aside with its reasons.  Both
are safe to run again: they replace the stored tables, all in one step.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk import schema, session
from txnrisk.operators import quality, reports
from txnrisk.plans.context import FleetData
from txnrisk.plans.narrow import written
from txnrisk.plans.oracle import with_clean
from txnrisk.sources import csv as csv_io
from txnrisk.sources.store import Change, FleetStore
from txnrisk.sources.tables import table_path

log = logging.getLogger(__name__)

STORED_NAMES = {"vehicles": "vehicles", "merchants": "merchants", "txns": "transactions"}

# ---------------------------------------------------------------- checks


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required fields that are missing (null, NaN or empty text)."""
    return quality.check_not_null(FleetData.open(spark, data_dir).raw)


CHECK_NOT_NULL_SQL = """
SELECT DISTINCT table_name, row_key, 'not_null' AS rule, column_name FROM (
  SELECT 'vehicles' AS table_name, vehicle_id AS row_key, unnest([
    CASE WHEN make IS NULL OR make = '' THEN 'make' END,
    CASE WHEN model IS NULL OR model = '' THEN 'model' END,
    CASE WHEN year IS NULL THEN 'year' END]) AS column_name FROM vehicles
  UNION ALL
  SELECT 'merchants', merchant_id, unnest([
    CASE WHEN name IS NULL OR name = '' THEN 'name' END,
    CASE WHEN category IS NULL OR category = '' THEN 'category' END,
    CASE WHEN latitude IS NULL OR isnan(latitude) THEN 'latitude' END,
    CASE WHEN longitude IS NULL OR isnan(longitude) THEN 'longitude' END]) FROM merchants
  UNION ALL
  SELECT 'txns', txn_id, unnest([
    CASE WHEN vehicle_id IS NULL OR vehicle_id = '' THEN 'vehicle_id' END,
    CASE WHEN merchant_id IS NULL OR merchant_id = '' THEN 'merchant_id' END,
    CASE WHEN txn_ts IS NULL THEN 'txn_ts' END,
    CASE WHEN amount IS NULL THEN 'amount' END,
    CASE WHEN latitude IS NULL OR isnan(latitude) THEN 'latitude' END,
    CASE WHEN longitude IS NULL OR isnan(longitude) THEN 'longitude' END,
    CASE WHEN channel IS NULL OR channel = '' THEN 'channel' END]) FROM txns
) WHERE column_name IS NOT NULL
"""


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys held by two or more raw rows."""
    return quality.check_primary_key(FleetData.open(spark, data_dir).raw)


CHECK_PRIMARY_KEY_SQL = """
SELECT 'vehicles' AS table_name, vehicle_id AS row_key, 'primary_key' AS rule, 'vehicle_id' AS column_name, count(*) AS n_rows
FROM vehicles GROUP BY vehicle_id HAVING count(*) > 1
UNION ALL
SELECT 'merchants', merchant_id, 'primary_key', 'merchant_id', count(*) FROM merchants GROUP BY merchant_id HAVING count(*) > 1
UNION ALL
SELECT 'txns', txn_id, 'primary_key', 'txn_id', count(*) FROM txns GROUP BY txn_id HAVING count(*) > 1
"""


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments naming a vehicle or merchant absent from the registries."""
    return quality.check_foreign_key(FleetData.open(spark, data_dir).raw)


CHECK_FOREIGN_KEY_SQL = """
SELECT DISTINCT 'txns' AS table_name, txn_id AS row_key, 'foreign_key' AS rule, 'vehicle_id' AS column_name
FROM txns WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles)
UNION
SELECT DISTINCT 'txns', txn_id, 'foreign_key', 'merchant_id'
FROM txns WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM merchants)
"""


def check_range(spark: SparkSession, data_dir: str, as_of: dt.date = schema.DEFAULT_AS_OF) -> DataFrame:
    """Model years outside the allowed span and non-positive amounts."""
    return quality.check_range(FleetData.open(spark, data_dir).raw, as_of)


CHECK_RANGE_SQL = """
SELECT DISTINCT 'vehicles' AS table_name, vehicle_id AS row_key, 'range' AS rule, 'year' AS column_name
FROM vehicles WHERE year IS NOT NULL AND (year < 1900 OR year > 2027)
UNION
SELECT DISTINCT 'txns', txn_id, 'range', 'amount' FROM txns WHERE amount IS NOT NULL AND amount <= 0
"""


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories and channels outside their value lists."""
    return quality.check_domain(FleetData.open(spark, data_dir).raw)


CHECK_DOMAIN_SQL = """
SELECT DISTINCT 'merchants' AS table_name, merchant_id AS row_key, 'domain' AS rule, 'category' AS column_name,
       category AS bad_value
FROM merchants
WHERE category IS NOT NULL
  AND category NOT IN ('CarWash', 'Food', 'Fuel', 'Groceries', 'Maintenance', 'Parking', 'Tolls')
UNION
SELECT DISTINCT 'txns', txn_id, 'domain', 'channel', channel FROM txns
WHERE channel IS NOT NULL AND channel NOT IN ('card_present', 'in_app', 'web')
"""


def constraint_violations(spark: SparkSession, data_dir: str, as_of: dt.date = schema.DEFAULT_AS_OF) -> DataFrame:
    """All violations of the three stored tables; the reload's gate."""
    return quality.constraint_violations(FleetData.open(spark, data_dir).raw, as_of)


def _strip_extra(sql: str, extra: str) -> str:
    return f"SELECT table_name, row_key, rule, column_name FROM ({sql}) AS {extra}"


CONSTRAINT_VIOLATIONS_SQL = (
    "SELECT DISTINCT * FROM (\n"
    + "\nUNION ALL\n".join(
        [
            CHECK_NOT_NULL_SQL,
            _strip_extra(CHECK_PRIMARY_KEY_SQL, "pk"),
            CHECK_FOREIGN_KEY_SQL,
            CHECK_RANGE_SQL,
            _strip_extra(CHECK_DOMAIN_SQL, "dom"),
            """
SELECT 'vehicles', vehicle_id, 'width', 'vehicle_id' FROM vehicles WHERE length(vehicle_id) > 10
UNION ALL SELECT 'merchants', merchant_id, 'width', 'merchant_id' FROM merchants WHERE length(merchant_id) > 9
UNION ALL SELECT 'txns', txn_id, 'width', 'txn_id' FROM txns WHERE length(txn_id) > 12
""",
        ]
    )
    + "\n)"
)

# ---------------------------------------------------------------- clean tables


def clean_vehicles(spark: SparkSession, data_dir: str, as_of: dt.date = schema.DEFAULT_AS_OF) -> DataFrame:
    """Vehicles passing the registry constraints, one row per vehicle."""
    return FleetData.open(spark, data_dir, as_of).vehicles


CLEAN_VEHICLES_SQL = with_clean("SELECT * FROM clean_vehicles")


def clean_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants passing the registry constraints, one row per merchant."""
    return FleetData.open(spark, data_dir).merchants


CLEAN_MERCHANTS_SQL = with_clean("SELECT * FROM clean_merchants")


def clean_transactions(spark: SparkSession, data_dir: str, as_of: dt.date = schema.DEFAULT_AS_OF) -> DataFrame:
    """Payments passing every stored-table constraint, label defaulted to false."""
    return FleetData.open(spark, data_dir, as_of).transactions


CLEAN_TRANSACTIONS_SQL = with_clean("SELECT * FROM clean_transactions")

# ---------------------------------------------------------------- sanity reports


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each clean table (what the quarantining load writes)."""
    d = FleetData.open(spark, data_dir)
    return reports.table_counts({"vehicles": d.vehicles, "merchants": d.merchants, "transactions": d.transactions})


TABLE_COUNTS_SQL = with_clean(
    """
SELECT 'vehicles' AS table_name, count(*) AS row_count FROM clean_vehicles
UNION ALL SELECT 'merchants', count(*) FROM clean_merchants
UNION ALL SELECT 'transactions', count(*) FROM clean_transactions
"""
)


def fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clean payments labelled fraudulent."""
    return reports.fraud_rate(FleetData.open(spark, data_dir).transactions)


FRAUD_RATE_SQL = with_clean(
    """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE is_fraud) AS n_fraud,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE is_fraud) / count(*) END AS fraud_rate
FROM clean_transactions
"""
)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three smallest keys of each clean table as text, plus column types."""
    d = FleetData.open(spark, data_dir)
    return reports.table_preview(
        {
            "vehicles": (d.vehicles, "vehicle_id"),
            "merchants": (d.merchants, "merchant_id"),
            "transactions": (d.transactions, "txn_id"),
        }
    )


def _preview_sql(table: str, name: str, key: str, cols: list[tuple[str, str]]) -> str:
    text = " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c, _ in cols)
    types = "\n  UNION ALL ".join(f"SELECT '{name}', 0, '{c}', '{t}'" for c, t in cols)
    return f"""
  SELECT '{name}' AS table_name, CAST(row_number() OVER (ORDER BY {key}) AS INTEGER) AS position, {key} AS row_key,
         {text} AS row_text
  FROM (SELECT * FROM {table} ORDER BY {key} LIMIT 3)
  UNION ALL {types}"""


TABLE_PREVIEW_SQL = with_clean(
    "\nUNION ALL\n".join(
        [
            _preview_sql("clean_vehicles", "vehicles", "vehicle_id",
                         [("vehicle_id", "string"), ("make", "string"), ("model", "string"), ("model_year", "int")]),
            _preview_sql("clean_merchants", "merchants", "merchant_id",
                         [("merchant_id", "string"), ("merchant_name", "string"), ("category", "string"),
                          ("latitude", "double"), ("longitude", "double")]),
            _preview_sql("clean_transactions", "transactions", "txn_id",
                         [("txn_id", "string"), ("vehicle_id", "string"), ("merchant_id", "string"),
                          ("txn_ts", "timestamp_ntz"), ("amount", "decimal(10,2)"), ("latitude", "double"),
                          ("longitude", "double"), ("channel", "string"), ("is_fraud", "boolean")]),
        ]
    )
)

# ---------------------------------------------------------------- reload jobs

QUARANTINE = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
        T.StructField("raw_row", T.StringType()),
    ]
)


def _raw_counts(data: FleetData) -> dict[str, int]:
    counts = (
        data.raw.vehicles.select(F.lit("vehicles").alias("t"))
        .unionByName(data.raw.merchants.select(F.lit("merchants").alias("t")))
        .unionByName(data.raw.txns.select(F.lit("txns").alias("t")))
        .groupBy("t")
        .count()
        .collect()
    )
    out = {"vehicles": 0, "merchants": 0, "txns": 0}
    out.update({r["t"]: r["count"] for r in counts})
    return out


def replace_tables(store: FleetStore, vehicles: DataFrame, merchants: DataFrame, transactions: DataFrame) -> Change:
    """A change that replaces the three typed tables and forgets what was fed."""
    change = store.begin()
    change.overwrite("vehicles", vehicles)
    change.overwrite("merchants", merchants)
    change.overwrite("transactions", transactions)
    for table in ("transactions_feed", "feed_quarantine"):
        change.tables.pop(table, None)
    return change


def reload_tables(data: FleetData, store: FleetStore) -> DataFrame:
    """All-or-nothing reload: validate everything first, then replace all
    three tables in one step, or write nothing when any constraint fails."""
    spark = data.spark
    violations = {
        r["table_name"]: r["n"]
        for r in quality.constraint_violations(data.raw, data.as_of).groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    read = _raw_counts(data)
    accept = sum(violations.values()) == 0
    if accept:
        renamed_v = data.raw.vehicles.withColumnRenamed("year", "model_year")
        renamed_m = data.raw.merchants.withColumnRenamed("name", "merchant_name")
        txns = data.raw.txns.withColumn("is_fraud", F.coalesce(F.col("is_fraud"), F.lit(False)))
        replace_tables(store, renamed_v, renamed_m, txns).commit()
        after = reports.fraud_rate(store.read("transactions")).first()
        log.info("reload wrote %s; fraud rate %s", read, after["fraud_rate"])
    else:
        log.warning("reload rejected: %s violations", violations)
    rows = [
        (STORED_NAMES[t], read[t], int(violations.get(t, 0)), read[t] if accept else 0)
        for t in ("vehicles", "merchants", "txns")
    ]
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, violations bigint, rows_written bigint")


def reload_fleet_tables(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Full reload into a store (a fresh folder in the shared folder unless given)."""
    root = store_root or session.new_work_dir(spark, "fleet-store")
    return reload_tables(FleetData.open(spark, data_dir), FleetStore(spark, root))


RELOAD_FLEET_TABLES_SQL = f"""
WITH violations AS ({CONSTRAINT_VIOLATIONS_SQL}),
per_table AS (
  SELECT 'vehicles' AS t, 'vehicles' AS table_name, (SELECT count(*) FROM vehicles) AS rows_read
  UNION ALL SELECT 'merchants', 'merchants', (SELECT count(*) FROM merchants)
  UNION ALL SELECT 'txns', 'transactions', (SELECT count(*) FROM txns)
),
counted AS (
  SELECT p.table_name, p.rows_read, (SELECT count(*) FROM violations v WHERE v.table_name = p.t) AS violations
  FROM per_table p
)
SELECT table_name, rows_read, violations,
       CASE WHEN (SELECT count(*) FROM violations) = 0 THEN rows_read ELSE 0 END AS rows_written
FROM counted
"""


def _registry_state(raw: DataFrame, loaded: DataFrame, key: str) -> DataFrame:
    """Every registry key, and whether its row was loaded."""
    ok = loaded.select(key, F.lit(True).alias(f"{key}_loaded"))
    return raw.select(key, F.lit(True).alias(f"{key}_known")).distinct().join(ok, key, "left")


def quarantine_rows(data: FleetData) -> DataFrame:
    """Every raw row of a key that is not loaded, once per occurrence, with
    the rules this row itself breaks, ``primary_key`` if its key repeats and,
    for payments, ``reference`` if the vehicle or merchant was not loaded."""
    registries = {
        "vehicle_id": _registry_state(data.raw.vehicles, data.vehicles, "vehicle_id"),
        "merchant_id": _registry_state(data.raw.merchants, data.merchants, "merchant_id"),
    }
    frames = []
    for table, df, key, loaded in (
        ("vehicles", data.raw.vehicles, "vehicle_id", data.vehicles),
        ("merchants", data.raw.merchants, "merchant_id", data.merchants),
        ("txns", data.raw.txns, "txn_id", data.transactions),
    ):
        # Few keys are not loaded as a rule: they are found by keys alone, so that
        # whole rows need no shuffle.  A null key is none, and repeats none.
        repeated = df.where(F.col(key).isNotNull()).groupBy(key).agg((F.count(F.lit(1)) > 1).alias("key_repeats"))
        rejected = written(repeated.join(loaded.select(key), key, "left_anti"), "rejected-keys")
        unnamed = df.where(F.col(key).isNull()).withColumn("key_repeats", F.lit(None).cast("boolean"))
        rows = df.join(rejected, key).unionByName(unnamed).withColumn("raw_row", F.to_json(F.struct(*df.columns)))
        rules = [*quality.broken_rules(table, data.as_of), F.when(F.col("key_repeats"), F.lit("primary_key"))]
        if table == "txns":
            for ref, registry in registries.items():
                rows = rows.join(registry, ref, "left")
                named = F.col(ref).isNotNull()
                rules.append(F.when(named & F.col(f"{ref}_known").isNull(), F.lit("foreign_key")))
                rules.append(F.when(named & F.col(f"{ref}_loaded").isNull(), F.lit("reference")))
        reasons = F.array_sort(F.array_distinct(F.filter(F.array(*rules), lambda x: x.isNotNull())))
        frames.append(rows.select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"), reasons.alias("reasons"), "raw_row"))
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def load_tables_with_quarantine(data: FleetData, store: FleetStore) -> DataFrame:
    """Write the clean tables and the quarantine table; report row counts."""
    spark = data.spark
    change = replace_tables(store, data.vehicles, data.merchants, data.transactions)
    change.overwrite("quarantine", quarantine_rows(data.with_clean(change.read)))
    change.commit()
    quarantined = store.read("quarantine", QUARANTINE).groupBy("table_name").count().collect()
    q = {r["table_name"]: r["count"] for r in quarantined}
    read = _raw_counts(data)
    loaded = {
        "vehicles": store.read("vehicles").count(),
        "merchants": store.read("merchants").count(),
        "txns": store.read("transactions").count(),
    }
    rows = [(STORED_NAMES[t], read[t], loaded[t], int(q.get(t, 0))) for t in ("vehicles", "merchants", "txns")]
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint"
    )


def load_with_quarantine(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    root = store_root or session.new_work_dir(spark, "fleet-store")
    return load_tables_with_quarantine(FleetData.open(spark, data_dir), FleetStore(spark, root))


LOAD_WITH_QUARANTINE_SQL = with_clean(
    """
SELECT 'vehicles' AS table_name, (SELECT count(*) FROM vehicles) AS rows_read,
       (SELECT count(*) FROM clean_vehicles) AS rows_loaded,
       (SELECT count(*) FROM vehicles WHERE vehicle_id NOT IN (SELECT vehicle_id FROM clean_vehicles)) AS rows_quarantined
UNION ALL
SELECT 'merchants', (SELECT count(*) FROM merchants), (SELECT count(*) FROM clean_merchants),
       (SELECT count(*) FROM merchants WHERE merchant_id NOT IN (SELECT merchant_id FROM clean_merchants))
UNION ALL
SELECT 'transactions', (SELECT count(*) FROM txns), (SELECT count(*) FROM clean_transactions),
       (SELECT count(*) FROM txns WHERE txn_id NOT IN (SELECT txn_id FROM clean_transactions))
"""
)

# ---------------------------------------------------------------- load from text files


def load_csv(spark: SparkSession, csv_dir: str, store_root: str, all_or_nothing: bool = False) -> DataFrame:
    """Load ``vehicles.csv``, ``merchants.csv`` and ``txns.csv`` into a store and
    return the enriched view over what is stored, published under its name.

    Rows that break a rule are set aside with their reasons; with
    ``all_or_nothing`` a single one stops the load and the store stays as it
    is.  Row counts and the fraud rate are logged.  Only one task can read a
    text file with line breaks inside fields, so the rows are written as
    Parquet once and every later step reads that in parallel.
    """
    text, staged = csv_io.read_raw_tables_csv(spark, csv_dir), session.new_work_dir(spark, "csv-load")
    for name in STORED_NAMES:
        getattr(text, name).write.parquet(table_path(staged, name))
    rows = {name: spark.read.parquet(table_path(staged, name)) for name in STORED_NAMES}
    data, store = FleetData(spark, replace(text, **rows)), FleetStore(spark, store_root)
    report = reload_tables(data, store) if all_or_nothing else load_tables_with_quarantine(data, store)
    for row in report.collect():
        log.info("load: %s", row.asDict())
    log.info("fraud rate %s", reports.fraud_rate(store.read("transactions")).first()["fraud_rate"])
    return data.with_clean(store.read).features


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Load fleet tables from headed CSV files into a store.")
    parser.add_argument("--csv", required=True, help="folder with vehicles.csv, merchants.csv and txns.csv")
    parser.add_argument("--store", required=True, help="root folder of the store, shared by the cluster")
    parser.add_argument("--all-or-nothing", action="store_true", help="load nothing if any row breaks a rule")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    load_csv(session.build_session("txnrisk-load"), args.csv, args.store, args.all_or_nothing)


# ---------------------------------------------------------------- layouts and export


def cluster_by_vehicle(transactions: DataFrame, path: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Write payments range-partitioned by (vehicle, time), each file sorted
    by vehicle, time and id, so Parquet min/max statistics let a lookup of
    one vehicle skip the other files.  Range bounds come from a sample of
    (vehicle_id, txn_ts), so a very frequent vehicle is split over several
    files by time."""
    n = transactions.count()
    n_files = max(1, -(-n // rows_per_file))
    laid_out = transactions.repartitionByRange(n_files, "vehicle_id", "txn_ts").sortWithinPartitions(
        "vehicle_id", "txn_ts", "txn_id"
    )
    laid_out.write.mode("overwrite").parquet(path)
    return transactions.sparkSession.read.parquet(path)


def cluster_txns_by_vehicle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store clean payments laid out by vehicle and time; return them read back."""
    path = out_dir or os.path.join(session.new_work_dir(spark, "clustered"), "transactions")
    return cluster_by_vehicle(written(FleetData.open(spark, data_dir).transactions, "clean-payments"), path)


CLUSTER_TXNS_BY_VEHICLE_SQL = CLEAN_TRANSACTIONS_SQL


def export_txns_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean payments as one headed CSV data set; return the data lines."""
    path = out_dir or os.path.join(session.new_work_dir(spark, "export"), "transactions_csv")
    csv_io.write_transactions_csv(FleetData.open(spark, data_dir).transactions, path)
    return csv_io.read_csv_text(spark, path, [f.name for f in schema.TRANSACTIONS.fields])


EXPORT_TXNS_CSV_SQL = with_clean(
    """
SELECT txn_id, vehicle_id, merchant_id,
       CASE WHEN microsecond(txn_ts) % 1000000 = 0 THEN strftime(txn_ts, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(txn_ts, '%Y-%m-%d %H:%M:%S.%f') END AS txn_ts,
       CAST(amount AS VARCHAR) AS amount, CAST(latitude AS VARCHAR) AS latitude,
       CAST(longitude AS VARCHAR) AS longitude, channel,
       CASE WHEN is_fraud THEN 'True' ELSE 'False' END AS is_fraud
FROM clean_transactions
"""
)


if __name__ == "__main__":
    main()
