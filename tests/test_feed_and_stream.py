"""Feed parsing, the incremental append and its reruns, the upsert, and the
streaming service across stops and restarts."""

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import write_folder
from txnrisk import schema
from txnrisk.plans.context import FleetData
from txnrisk.streaming import feed_stream

D = decimal.Decimal
AT = dt.datetime(2024, 6, 3, 10, 0, 0)
LATER = dt.datetime(2024, 6, 4, 9, 0, 0)


def line(file, no, at, txn_id="T000010", amount="12.50", ts="2024-06-02 10:11:12", channel="web", fraud="False",
         vehicle="V0001", merchant="M0001", lat="37.5", lon="-122.0"):
    return (file, no, at, txn_id, vehicle, merchant, ts, amount, lat, lon, channel, fraud)


# Feed lines made up for the test: good lines, a re-delivered file, a key
# already stored, a conflicting second line, and text that must not parse.
DROPS = [
    line("f1.csv", 2, AT, "T000010"),
    line("f1.csv", 3, AT, "T000011", amount=" 1e2", ts="2024-06-02T08:00:00.5"),
    line("f1.csv", 4, AT, "T000012", amount="1,205.50"),
    line("f1.csv", 5, AT, "T000013", ts="2024-13-45 10:00:00"),
    line("f1.csv", 6, AT, "T000014", fraud="maybe"),
    line("f1.csv", 7, AT, "T000015", channel="WEB"),
    line("f1.csv", 8, AT, "T000016", amount="-3.00"),
    line("f1.csv", 9, AT, "T000001"),
    line("f1.csv", 10, AT, "T000017", vehicle="V9999"),
    line("f1.csv", 11, AT, "T000018", fraud=""),
    line("f1.csv", 12, AT, "T000019", lat="nan"),
    line("f1.csv", 13, AT, "T000020", amount="0.005"),
    line("f2.csv", 2, LATER, "T000010", amount="99.00", fraud="TRUE"),
    line("f2.csv", 3, LATER, "T000021", merchant=""),
    line("f1.csv", 2, LATER, "T000010"),
    line("f1.csv", 3, LATER, "T000011"),
]


@pytest.fixture(scope="module")
def folder(spark):
    return write_folder(spark, drops=DROPS)


def _land(spark, drops, landing, received):
    """Write the lines of one arrival time as one delivered Parquet file."""
    part = drops.where(F.col("received_at") == F.lit(received))
    out = os.path.join(landing, f"arrival-{received:%Y%m%d%H%M%S}")
    part.coalesce(1).write.parquet(out)
    for f in os.listdir(out):
        if f.endswith(".parquet"):
            os.rename(os.path.join(out, f), os.path.join(landing, f"{received:%Y%m%d%H%M%S}.parquet"))


def test_waiting_files_share_a_batch(spark, folder):
    landing, sizes = tempfile.mkdtemp(prefix="landing-"), []
    FleetData.open(spark, folder).raw.txn_drops.repartition(5).write.mode("append").parquet(landing)
    query = feed_stream.feed_source(spark, landing, "*.parquet").writeStream.trigger(availableNow=True)
    query.foreachBatch(lambda rows, _: sizes.append(rows.count())).option("checkpointLocation", tempfile.mkdtemp(prefix="stream-")).start().awaitTermination()
    assert sizes == [len(DROPS)]


def test_payments_just_loaded_are_searched_once(spark, tmp_path):
    service = feed_stream.prepared_service(spark, data_dir("sf0.001"), str(tmp_path / "store"))
    assert service.ingestor.known_folders == service.store.version().tables["transactions"]
    again = feed_stream.prepared_service(spark, data_dir("sf0.001"), str(tmp_path / "store"))
    assert again.ingestor.known_folders == []
