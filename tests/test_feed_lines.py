"""Lines of a delivery that arrive apart, and text at the edges of fields.

All payments here are made up for the tests.
"""

import os

from helpers import VEHICLES, ts, write_folder

from txnrisk import schema
from txnrisk.plans.context import FleetData
from txnrisk.sources import csv
from txnrisk.streaming import feed_stream


def line(n, txn_id=None, amount="12.50"):
    return ("f1.csv", n, ts("2026-06-01 08:00:00"), txn_id or f"T1{n:05d}", VEHICLES[0][0], "M0001", "2026-05-31 10:00:00", amount, "37.5", "-122.0", "web", "False")


def test_stream_reads_a_folder_of_part_files(spark):
    folder = write_folder(spark, drops=[line(n) for n in range(2, 12)])
    assert os.path.isdir(os.path.join(folder, "txn_drops.parquet"))
    assert feed_stream.stream_ingest_drops(spark, folder).count() == 10


def test_csv_keeps_ids_as_they_are(spark, tmp_path):
    ids = [" T9 ", "a,b", 'say "x"', "two\nlines", "\ttab"]
    rows = [(x, "V1", "M1", ts("2026-01-02 03:04:05"), None, 1.5, -2.25, "web", True) for x in ids]
    path = str(tmp_path / "out")
    csv.write_transactions_csv(spark.createDataFrame(rows, schema.TRANSACTIONS), path)
    assert sorted(x.txn_id for x in csv.read_transactions_csv(spark, path).collect()) == sorted(ids)
