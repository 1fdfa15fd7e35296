"""The monitoring figures on a hand-sized fleet, including ties, an
unlabelled payment and a merchant without payments."""

import datetime as dt
import decimal
import os
import tempfile

import pytest

from helpers import TXNS, ts, write_folder
from txnrisk import schema
from txnrisk.operators import rules
from txnrisk.plans import analysis, load, monitoring, narrow
from txnrisk.plans.context import FleetData

D = decimal.Decimal

# Scores supplied for the case instead of a model.
SUPPLIED = {"T000001": 0.95, "T000002": 0.10, "T000003": 0.50, "T000004": 0.90}


@pytest.fixture(scope="module")
def folder(spark):
    return write_folder(spark)


def test_features(spark, folder):
    rows = {r["txn_id"]: r for r in monitoring.feature_view(spark, folder).collect()}
    assert [rows[t]["hour"] for t in sorted(rows)] == [23, 0, 0, 13]
    assert [rows[t]["dow"] for t in sorted(rows)] == [6, 0, 0, 2]
    assert rows["T000001"]["log_amount"] == pytest.approx(4.025352, abs=1e-6)
    assert rows["T000002"]["geo_delta"] == pytest.approx(0.05, abs=1e-9)
    assert rows["T000004"]["geo_delta"] == pytest.approx(2.0, abs=1e-9)
    assert rows["T000002"]["is_fraud"] is False


def test_fraud_rate_reads_missing_label_as_false(spark, folder):
    r = load.fraud_rate(spark, folder).first()
    assert (r["n_rows"], r["n_fraud"], r["fraud_rate"]) == (4, 2, 0.5)


def test_filter_options_skip_unused_category(spark, folder):
    rows = monitoring.filter_options(spark, folder).collect()
    cats = [r["value"] for r in sorted(rows, key=lambda r: r["position"]) if r["dimension"] == "category"]
    assert cats == ["Fuel", "Tolls"]


def test_daily_spend_has_no_empty_days(spark, folder):
    rows = monitoring.daily_spend(spark, folder).collect()
    assert [(r["txn_date"], r["amount_spent"]) for r in rows] == [
        (dt.date(2024, 1, 6), D("55.00")),
        (dt.date(2024, 1, 7), D("183.01")),
        (dt.date(2024, 1, 9), D("6.00")),
    ]


def test_latest_breaks_time_ties_by_larger_id(spark, folder):
    rows = monitoring.latest_transactions(spark, folder, limit=2).collect()
    assert [(r["rank"], r["txn_id"]) for r in rows] == [(1, "T000004"), (2, "T000003")]
    unlimited = monitoring.latest_transactions(spark, folder, limit=None).orderBy("rank").collect()
    assert [r["txn_id"] for r in unlimited] == ["T000004", "T000003", "T000002", "T000001"]


def test_empty_selection_gives_empty_results(spark, folder):
    assert monitoring.filtered_transactions(spark, folder, category="Food").count() == 0
    assert monitoring.monitor_kpis(spark, folder, category="Food").count() == 0
    assert monitoring.daily_spend(spark, folder, category="Food").count() == 0
    assert monitoring.review_queue(spark, folder, category="Food").count() == 0


def test_filters_are_bound_values(spark, folder):
    # Text that would change a query if spliced into SQL.
    odd = "Fuel' OR '1'='1"
    assert monitoring.filtered_transactions(spark, folder, category=odd).count() == 0
    assert monitoring.filtered_transactions(spark, folder, category="(all)", channel="").count() == 4


def test_rules(spark, folder):
    data = FleetData.open(spark, folder)
    labels = {r["txn_id"]: r for r in rules.rule_label(data.features).collect()}
    assert labels["T000002"]["r_high_amount"] is False  # exactly three times the baseline
    assert labels["T000003"]["r_high_amount"] is True
    assert labels["T000004"]["r_far_location"] is True
    assert not any(labels[t]["r_far_location"] for t in ("T000001", "T000002", "T000003"))


def test_vehicle_history_numbers_by_time_then_id(spark, folder):
    rows = monitoring.vehicle_history(spark, folder, vehicle_id="V0002").collect()
    assert [(r["seq"], r["txn_id"]) for r in sorted(rows, key=lambda r: r["seq"])] == [(1, "T000003"), (2, "T000004")]
    assert monitoring.vehicle_history(spark, folder, vehicle_id="V9999").count() == 0


def test_vehicle_summary(spark, folder):
    rows = {r["vehicle_id"]: r for r in analysis.vehicle_spend_summary(spark, folder).collect()}
    assert rows["V0002"]["n_merchants"] == 2
    assert rows["V0002"]["total_amount"] == D("171.01")
    assert rows["V0001"]["make"] == "Kia"


def test_parameterised_sql_matches_the_dataframe_filters(spark, folder):
    odd = "Fuel' OR '1'='1"
    for cat, chan in (("Fuel", None), (None, "web"), ("(all)", ""), (odd, None), ("Food", None)):
        a = monitoring.filtered_by_parameters(spark, folder, cat, chan)
        b = monitoring.filtered_transactions(spark, folder, cat, chan)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_database_reads_need_a_url(spark):
    from txnrisk.sources.queries import read_database_table

    with pytest.raises(ValueError):
        read_database_table(spark, None, "transactions", "id", 0, 10, 2)


def test_newest_payments_behind_conflicts_and_copies(spark, monkeypatch):
    # Made-up payments: the newest are copies of one, then keys with two
    # versions, of which one is older and of another vehicle.
    late = lambda i, **kw: tuple({**dict(zip(schema.FEED_FIELDS, TXNS[0])), "txn_id": f"X{i:03}", "txn_ts": ts("2024-02-01 00:00:00") + dt.timedelta(minutes=i), **kw}.values())
    conflicts = [late(i) for i in range(50, 80)] + [late(i, txn_ts=ts("2020-01-01 00:00:00"), vehicle_id="V0002") for i in range(50, 80)]
    folder = write_folder(spark, txns=TXNS + [late(99)] * 40 + conflicts + [late(i) for i in range(5)])
    cleaned = []
    monkeypatch.setattr(narrow, "view_of_keys", lambda *a, of=narrow.view_of_keys: cleaned.append(1) or of(*a))
    expected = ["X099", "X004", "X003", "X002", "X001", "X000", "T000004"]
    for limit, rounds in ((1, 1), (3, 3), (7, 3)):
        cleaned.clear()
        found = monitoring.latest_transactions(spark, folder, limit=limit).orderBy("rank").collect()
        assert [r["txn_id"] for r in found] == expected[:limit] and len(cleaned) <= rounds
    assert [r["txn_id"] for r in monitoring.latest_transactions(spark, folder, "Tolls", limit=1).collect()] == ["T000004"]
    history = [r["txn_id"] for r in monitoring.vehicle_history(spark, folder, "V0002").collect()]
    assert history == ["T000003", "T000004"]
    clustered = os.path.join(tempfile.mkdtemp(prefix="layout-"), "t")
    load.cluster_txns_by_vehicle(spark, folder, clustered)
    assert [r["txn_id"] for r in monitoring.vehicle_history(spark, folder, "V0002", clustered=clustered).collect()] == history
