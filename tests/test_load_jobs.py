"""Reload jobs: one bad row rejects the whole load and leaves the stored
tables as they were; a clean load writes all three tables; the quarantining
load sets rejected rows aside with their reasons; export round-trips."""

import datetime as dt
import decimal
import json
import os
import tempfile

import pytest

from helpers import MERCHANTS, TXNS, VEHICLES, ts, write_folder
from txnrisk.plans import load
from txnrisk.plans.context import FleetData
from txnrisk.schema import RAW_VEHICLES
from txnrisk.sources import csv as csv_io
from txnrisk.sources.store import Change, FleetStore, StoreChanged

D = decimal.Decimal
AS_OF = dt.date(2024, 6, 1)


def _reload(spark, folder, root):
    data = FleetData.open(spark, folder, AS_OF)
    return {r["table_name"]: r for r in load.reload_tables(data, FleetStore(spark, root)).collect()}


def test_clean_load_writes_everything_and_reruns_the_same(spark):
    folder = write_folder(spark)
    root = tempfile.mkdtemp(prefix="store-")
    for _ in range(2):
        report = _reload(spark, folder, root)
        assert report["transactions"]["rows_written"] == 4
        assert report["vehicles"]["violations"] == 0
    store = FleetStore(spark, root)
    assert store.read("transactions").count() == 4
    assert set(store.read("vehicles").columns) == {"vehicle_id", "make", "model", "model_year"}
    assert store.read("transactions").where("is_fraud IS NULL").count() == 0


def _variant(**changes):
    tables = {"vehicles": list(VEHICLES), "merchants": list(MERCHANTS), "txns": list(TXNS)}
    for table, fn in changes.items():
        tables[table] = fn(tables[table])
    return tables


def _txn(**fields):
    base = dict(zip(
        ["txn_id", "vehicle_id", "merchant_id", "txn_ts", "amount", "latitude", "longitude", "channel", "is_fraud"],
        TXNS[0],
    ))
    base.update(fields)
    return tuple(base.values())


# Deliberately broken rows made up for the test, each breaking one rule.
BAD_ROWS = {
    "empty make": dict(vehicles=lambda v: v[:1] + [("V0002", "", "Truck", 2011)]),
    "nan latitude": dict(merchants=lambda m: m[:2] + [("M0003", "Unused Deli", "Food", float("nan"), -121.9)]),
    "repeated key": dict(txns=lambda t: t + [_txn(amount=D("56.00"))]),
    "unknown merchant": dict(txns=lambda t: t + [_txn(txn_id="T000005", merchant_id="M9999")]),
    "unknown vehicle": dict(txns=lambda t: t + [_txn(txn_id="T000005", vehicle_id="V9999")]),
    "year 1899": dict(vehicles=lambda v: v[:1] + [("V0002", "Ford", "Truck", 1899)]),
    "year 2026": dict(vehicles=lambda v: v[:1] + [("V0002", "Ford", "Truck", 2026)]),
    "zero amount": dict(txns=lambda t: t + [_txn(txn_id="T000005", amount=D("0.00"))]),
    "negative amount": dict(txns=lambda t: t + [_txn(txn_id="T000005", amount=D("-1.00"))]),
    "lower-case category": dict(merchants=lambda m: m[:2] + [("M0003", "Unused Deli", "fuel", 37.4, -121.9)]),
    "unknown channel": dict(txns=lambda t: t + [_txn(txn_id="T000005", channel="phone")]),
    "long vehicle id": dict(vehicles=lambda v: v + [("V0000000001", "Kia", "EV", 2020)]),
}


@pytest.mark.parametrize("case", sorted(BAD_ROWS))
def test_one_bad_row_rejects_the_load_and_keeps_tables(spark, case):
    root = tempfile.mkdtemp(prefix="store-")
    good = write_folder(spark)
    _reload(spark, good, root)
    tables = _variant(**BAD_ROWS[case])
    bad = write_folder(spark, vehicles=tables["vehicles"], merchants=tables["merchants"], txns=tables["txns"])
    report = _reload(spark, bad, root)
    assert sum(r["violations"] for r in report.values()) > 0
    assert all(r["rows_written"] == 0 for r in report.values())
    assert FleetStore(spark, root).read("transactions").count() == 4


def test_years_at_the_limits_pass(spark):
    vehicles = [("V0001", "Kia", "EV", 1900), ("V0002", "Ford", "Truck", 2025)]
    report = _reload(spark, write_folder(spark, vehicles=vehicles), tempfile.mkdtemp(prefix="store-"))
    assert report["vehicles"]["violations"] == 0


def test_quarantine_sets_rejected_rows_aside(spark):
    txns = TXNS + [_txn(txn_id="T000005", channel="phone"), TXNS[0]]
    merchants = MERCHANTS[:2] + [("M0003", "Unused Deli", "fuel", 37.4, -121.9)]
    folder = write_folder(spark, merchants=merchants, txns=txns)
    root = tempfile.mkdtemp(prefix="store-")
    report = {r["table_name"]: r for r in load.load_with_quarantine(spark, folder, root).collect()}
    assert report["transactions"]["rows_read"] == 6
    assert report["transactions"]["rows_loaded"] == 4
    assert report["transactions"]["rows_quarantined"] == 1
    assert report["merchants"]["rows_quarantined"] == 1
    q = FleetStore(spark, root).read("quarantine", load.QUARANTINE).collect()
    reasons = {(r["table_name"], r["row_key"]): r["reasons"] for r in q}
    assert reasons[("txns", "T000005")] == ["domain"]
    assert reasons[("merchants", "M0003")] == ["domain"]


def test_reference_reason_when_a_registry_row_fails(spark):
    vehicles = [VEHICLES[0], ("V0002", "Ford", "Truck", 1899)]
    folder = write_folder(spark, vehicles=vehicles)
    root = tempfile.mkdtemp(prefix="store-")
    load.load_with_quarantine(spark, folder, root)
    q = FleetStore(spark, root).read("quarantine", load.QUARANTINE).collect()
    reasons = {(r["table_name"], r["row_key"]): r["reasons"] for r in q}
    assert reasons[("txns", "T000003")] == ["reference"]
    assert reasons[("vehicles", "V0002")] == ["range"]


def test_reasons_belong_to_the_row(spark):
    # Made-up rows: one key with a good and a bad channel, and a payment
    # without a vehicle whose merchant fails.
    merchants = MERCHANTS[:2] + [("M0003", "Unused Deli", "fuel", 37.4, -121.9)]
    txns = TXNS + [_txn(txn_id="T000005", channel="phone"), _txn(txn_id="T000005", channel="web"), _txn(txn_id="T000006", vehicle_id=None, merchant_id="M0003")]
    folder = write_folder(spark, merchants=merchants, txns=txns)
    root = tempfile.mkdtemp(prefix="store-")
    load.load_with_quarantine(spark, folder, root)
    q = FleetStore(spark, root).read("quarantine", load.QUARANTINE).where("table_name = 'txns'").collect()
    reasons = {(r["row_key"], json.loads(r["raw_row"])["channel"]): r["reasons"] for r in q if r["row_key"] == "T000005"}
    assert reasons == {("T000005", "phone"): ["domain", "primary_key"], ("T000005", "web"): ["primary_key"]}
    assert [r["reasons"] for r in q if r["row_key"] == "T000006"] == [["not_null", "reference"]]


def test_csv_export_round_trips(spark):
    # A merchant name and channel are untouched; amounts keep two decimals.
    txns = TXNS + [("T000009", "V0001", "M0001", ts("2024-01-10 08:00:00.120000"), D("7.10"), 37.5, -122.0, "web", None)]
    folder = write_folder(spark, txns=txns)
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "csv")
    lines = {r["txn_id"]: r for r in load.export_txns_csv(spark, folder, out).collect()}
    assert lines["T000009"]["txn_ts"] == "2024-01-10 08:00:00.120000"
    assert lines["T000002"]["txn_ts"] == "2024-01-07 00:00:00"
    assert lines["T000009"]["amount"] == "7.10"
    assert lines["T000002"]["is_fraud"] == "False"
    with open([os.path.join(out, f) for f in os.listdir(out) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == "txn_id,vehicle_id,merchant_id,txn_ts,amount,latitude,longitude,channel,is_fraud"
    back = csv_io.read_transactions_csv(spark, out)
    expected = FleetData.open(spark, folder).transactions
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_clustered_layout_orders_files(spark):
    folder = write_folder(spark)
    out = os.path.join(tempfile.mkdtemp(prefix="layout-"), "t")
    back = load.cluster_txns_by_vehicle(spark, folder, out)
    assert back.count() == 4
    ordered = [r["txn_id"] for r in back.collect()]
    assert ordered == ["T000001", "T000002", "T000003", "T000004"]


def test_a_load_that_stops_half_way_changes_nothing(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="store-")
    _reload(spark, write_folder(spark), root)
    store, write, done = FleetStore(spark, root), Change.write, []

    def fails_at_the_third(self, table, df):
        if len(done) == 2:
            raise OSError("disk full")  # made up
        done.append(table)
        return write(self, table, df)

    monkeypatch.setattr(Change, "write", fails_at_the_third)
    before = store.version()
    with pytest.raises(OSError):
        _reload(spark, write_folder(spark, vehicles=[*VEHICLES, ("V0003", "Kia", "EV", 2021)], txns=TXNS[:2]), root)
    assert done == ["vehicles", "merchants"] and store.version() == before
    assert (store.read("vehicles").count(), store.read("transactions").count()) == (2, 4)


def test_two_changes_at_once(spark):
    store = FleetStore(spark, tempfile.mkdtemp(prefix="store-"))
    rows = spark.createDataFrame(VEHICLES, RAW_VEHICLES).withColumnRenamed("year", "model_year")
    first, second = store.begin(), store.begin()
    first.append("vehicles", rows)
    second.append("vehicles", rows)
    first.commit()
    with pytest.raises(StoreChanged):
        second.commit()
    assert store.read("vehicles").count() == 2


def test_load_from_csv_files(spark, tmp_path):
    # Made-up files: columns in another order than the tables, an extra column,
    # line breaks, quotes and edge spaces inside fields, whole years as decimals.
    (tmp_path / "vehicles.csv").write_text('year,model,vehicle_id,make,note\n2020.0,EV,V0001,Kia,x\n2011.7,Truck,V0002,Ford,\n2012,"Tr,uck",V0003," Ford",""\n')
    (tmp_path / "merchants.csv").write_bytes('name,merchant_id,category,longitude,latitude\n"North\r\n""Fuel""\nÉast ",M0001,Fuel,-122.0,37.5\n,M0002,Tolls,-122.5,38.0\n'.encode())
    lines = [
        "is_fraud,txn_id,vehicle_id,merchant_id,txn_ts,amount,latitude,longitude,channel",
        "True,T1,V0001,M0001,2024-01-06 23:59:59.999999,55.00,37.5,-122.0,in_app",
        ",T2,V0003,M0001,2024-01-07 00:00:00,18,37.5,-122.0,web",
        "False,T3,V0002,M0001,2024-01-07 00:00:00,18,37.5,-122.0,web",
        "False,T4,V0001,M0002,2024-01-07 00:00:00,18,37.5,-122.0,web",
        'False,"",V0001,M0001,2024-01-07 00:00:00,18,37.5,-122.0,web',
        "False,T6,V0001,M0001,soon,18,37.5,-122.0,web",
    ]
    (tmp_path / "txns.csv").write_text("\n".join(lines) + "\n")
    root = tempfile.mkdtemp(prefix="store-")
    for _ in range(2):
        rows = {r["txn_id"]: r for r in load.load_csv(spark, str(tmp_path), root).collect()}
        assert sorted(rows) == ["T1", "T2"]
        assert rows["T1"]["merchant_name"] == 'North\r\n"Fuel"\nÉast '
        assert (rows["T1"]["txn_ts"], rows["T1"]["is_fraud"], rows["T2"]["is_fraud"]) == (ts("2024-01-06 23:59:59.999999"), True, False)
    store = FleetStore(spark, root)
    assert {tuple(r) for r in store.read("vehicles").collect()} == {("V0001", "Kia", "EV", 2020), ("V0003", " Ford", "Tr,uck", 2012)}
    reasons = {(r["table_name"], r["row_key"]): r["reasons"] for r in store.read("quarantine", load.QUARANTINE).collect()}
    assert reasons[("vehicles", "V0002")] == ["not_null"] and reasons[("txns", "T3")] == ["reference"]
    assert ("txns", None) in reasons and reasons[("txns", "T6")] == ["not_null"]
    # One bad row stops a load that takes all or nothing; the store keeps its rows.
    before = store.version()
    assert load.load_csv(spark, str(tmp_path), root, all_or_nothing=True).count() == 2 and store.version() == before
