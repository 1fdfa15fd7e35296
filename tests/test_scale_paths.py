"""The paths that only engage on large inputs, forced on small ones: exact
positions over several ordered buckets, and the clustered file layout."""

import os
import tempfile


from conftest import data_dir
from txnrisk.plans import load
from txnrisk.plans.context import FleetData


def test_clustered_files_hold_ordered_vehicle_ranges(spark):
    data = FleetData.open(spark, data_dir("sf0.001"))
    out = os.path.join(tempfile.mkdtemp(prefix="layout-"), "t")
    back = load.cluster_by_vehicle(data.transactions, out, rows_per_file=300)
    assert back.exceptAll(data.transactions).count() == 0 and data.transactions.exceptAll(back).count() == 0
    files = [os.path.join(out, f) for f in sorted(os.listdir(out)) if f.endswith(".parquet")]
    assert len(files) > 3
    ranges = []
    for f in files:
        rows = spark.read.parquet(f).select("vehicle_id", "txn_ts", "txn_id").collect()
        keys = [(r["vehicle_id"], r["txn_ts"], r["txn_id"]) for r in rows]
        assert keys == sorted(keys)
        ranges.append((keys[0][0], keys[-1][0]))
    ranges.sort()
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2
