"""The nightly refresh scores every stored payment once.  All rows are made up."""

from helpers import write_folder
from test_feed_and_stream import AT, DROPS, LATER, line

from txnrisk.plans import refresh
from txnrisk.plans.context import FleetData
from txnrisk.sources.store import FleetStore


def test_only_new_payments_are_scored(spark, tmp_path):
    root = str(tmp_path / "store")
    early = write_folder(spark, drops=[x for x in DROPS if x[2] == AT])
    first = {x.txn_date: x for x in refresh.refresh_monitoring(spark, early, root).collect()}
    store = FleetStore(spark, root)
    before = store.version()
    refresh.refresh_monitoring(spark, early, root)
    assert store.version() == before
    late = write_folder(spark, drops=[*DROPS, line("f3.csv", 2, LATER, "T000030", ts="2024-06-02 01:00:00", amount="7.00")])
    second = {x.txn_date: x for x in refresh.refresh_monitoring(spark, late, root).collect()}
    after = store.version()
    assert set(before.tables["scores"]) < set(after.tables["scores"])
    assert sum(x.n_rows for x in first.values()) == 4 + 4 and sum(x.n_fed for x in second.values()) == 5
    changed = {d for d in second if second[d] != first.get(d)}
    assert [d.isoformat() for d in changed] == ["2024-06-02"]
    scores = refresh.scored_payments(store)
    assert scores.count() == scores.select("txn_id").distinct().count() == 9
    data = FleetData.from_store(spark, late, root)
    assert data.features.count() == 9 and data.transactions.where("txn_id = 'T000030'").count() == 1
