"""Physical plans: filters reach the Parquet scan, the newest-N selection is
a top-N rather than a full sort, and no Python evaluation touches the
payments."""

import tempfile

import pytest

from conftest import data_dir
from txnrisk.operators import ranking
from txnrisk.plans import analysis, evaluation, load, monitoring
from txnrisk.plans.context import FleetData
from txnrisk.sources.store import FleetStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def store_root(spark):
    root = tempfile.mkdtemp(prefix="store-")
    load.load_with_quarantine(spark, data_dir("sf0.001"), root)
    return root


def test_filters_reach_the_scans_of_stored_tables(spark, store_root):
    df = monitoring.filtered_transactions(spark, data_dir("sf0.001"), "Fuel", "web", store_root=store_root)
    plan = _plan(df)
    assert "EqualTo(channel,web)" in plan and "EqualTo(category,Fuel)" in plan
    raw = monitoring.filtered_transactions(spark, data_dir("sf0.001"), "Fuel", "web")
    assert df.exceptAll(raw).count() == 0 and raw.exceptAll(df).count() == 0


def test_selection_is_a_top_n(spark):
    plan = _plan(monitoring.latest_transactions(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_no_python_evaluation_on_payments(spark):
    folder = data_dir("sf0.001")
    for df in (
        monitoring.batch_score(spark, folder),
        monitoring.review_queue(spark, folder),
        analysis.rule_label(spark, folder),
        evaluation.threshold_sweep(spark, folder),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_vehicle_history_is_ranked_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 25)
    plan = _plan(monitoring.vehicle_history(spark, data_dir("sf0.001")))
    ranked = [x for x in plan.splitlines() if "Window [row_number()" in x]
    assert ranked and all("windowspecdefinition(_bucket" in x for x in ranked)


def test_amount_quantiles_stay_within_their_rank_error(spark):
    folder = data_dir("sf0.001")
    amounts: dict[str, list] = {}
    for r in monitoring.feature_view(spark, folder).select("category", "amount").collect():
        amounts.setdefault(r["category"], []).append(r["amount"])
    found = {r["category"]: r for r in analysis.approx_amount_quantiles(spark, folder).collect()}
    assert found.keys() == amounts.keys()
    for category, values in amounts.items():
        assert found[category]["n_rows"] == len(values)
        for name, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            below = sum(x < found[category][name] for x in values)
            upto = sum(x <= found[category][name] for x in values)
            assert below - 1 <= share * len(values) <= upto + 1


def test_monitoring_jobs_read_the_store(spark, store_root):
    folder = data_dir("sf0.001")
    for job in (monitoring.review_queue, monitoring.daily_spend):
        assert job(spark, folder, store_root=store_root).collect() == job(spark, folder).collect()


def test_quarantine_shuffles_no_whole_payments(spark, tmp_path):
    data = FleetData.open(spark, data_dir("sf0.01"))
    change = load.replace_tables(FleetStore(spark, str(tmp_path)), data.vehicles, data.merchants, data.transactions)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # The keys of the loaded payments are more than this, those of the others less.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 100_000)
    try:
        plan = _plan(load.quarantine_rows(data.with_clean(change.read)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin [txn_id" in plan and "SortMergeJoin [txn_id" not in plan
