"""Clean-table ingest, the streaming jobs and dashboard publishing.

The flight rows below are made up for the test: a few legs delivered twice,
revised, cancelled by a revision, and carrying NaN delays.
"""

from __future__ import annotations

import datetime
import json
import os
import shutil
import time

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from flightlens.operators.legs import active_legs
from flightlens.operators.views import carrier_delays
from flightlens.plans import publish
from flightlens.session import fresh_dir
from flightlens.sources import ingest
from flightlens.sources.ingest import CLEAN_COLUMNS, ingest_flights
from flightlens.sources.tables import FLIGHTS_SCHEMA
from flightlens.streaming import flights as flight_streams

NAN = float("nan")


def _leg(leg, loaded, carrier="AA", dep=5.0, cancelled=0.0, month=3):
    values = {n: None for n in FLIGHTS_SCHEMA.names}
    values.update(LEG_ID=leg, FL_DATE=datetime.date(2018, month, 10), OP_CARRIER=carrier,
                  OP_CARRIER_FL_NUM=leg % 100, ORIGIN="JFK", DEST="LAX", CRS_DEP_TIME=900.0,
                  DEP_DELAY=dep, CANCELLED=cancelled, DISTANCE=100.0,
                  LOADED_AT=datetime.datetime(2018, 4, 1) + datetime.timedelta(days=loaded))
    return tuple(values[n] for n in FLIGHTS_SCHEMA.names)


BATCHES = [
    [_leg(1, 1), _leg(2, 1, dep=30.0), _leg(3, 1, carrier="UA", dep=NAN)],
    [_leg(1, 1), _leg(2, 5, dep=45.0), _leg(4, 2, carrier="UA", dep=-3.0, month=5)],
    [_leg(2, 3, dep=99.0), _leg(3, 6, carrier="UA", dep=12.0, cancelled=1.0),
     _leg(5, 2, carrier="ZZ", dep=None, month=5)],
]


def _frame(spark, rows):
    return spark.createDataFrame(rows, FLIGHTS_SCHEMA)


def _table(spark, path):
    return {r["LEG_ID"]: r for r in spark.read.parquet(path).select(*CLEAN_COLUMNS).collect()}


def test_revision_to_another_month_leaves_no_old_version(spark):
    path = fresh_dir(spark, "ingest-move-test")
    ingest_flights(_frame(spark, [_leg(1, 1, month=3), _leg(2, 1, month=6)]), path)
    written = ingest_flights(_frame(spark, [_leg(1, 2, month=5)]), path)
    rows = spark.read.parquet(path).select("LEG_ID", "FL_DATE_MONTH").collect()
    assert sorted(map(tuple, rows)) == [(1, 5), (2, 6)]
    assert {month for month, _ in written} == {3, 5}


def test_ingest_refuses_a_table_of_another_layout(spark):
    path = fresh_dir(spark, "ingest-layout-test")
    _frame(spark, [_leg(1, 1)]).write.parquet(path)
    with pytest.raises(AnalysisException):
        ingest_flights(_frame(spark, [_leg(2, 1)]), path)
    assert spark.read.parquet(path).count() == 1


def _files(table):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(table) for f in names if f.endswith(".parquet") and "_merges" not in d}


def test_new_legs_rewrite_no_stored_file(spark):
    path = fresh_dir(spark, "ingest-append-test")
    ingest_flights(_frame(spark, [_leg(i, 1) for i in range(40)]), path, buckets=2)
    before = _files(path)
    ingest_flights(_frame(spark, [_leg(i, 2) for i in range(40, 80)]), path, buckets=2)
    after = _files(path)
    assert before.items() < after.items()
    assert ingest_flights(_frame(spark, [_leg(i, 1) for i in range(40)]), path, buckets=2) == []
    assert _files(path) == after


@pytest.mark.parametrize("left_undone", ["replacing", "appending"])
def test_a_stopped_merge_loses_no_leg(spark, monkeypatch, left_undone):
    path = fresh_dir(spark, "ingest-stop-test")
    ingest_flights(_frame(spark, [_leg(i, 1) for i in range(20)]), path, buckets=2)
    revised = [_leg(3, 2, month=5), *(_leg(i, 2) for i in range(20, 30))]
    apply = ingest._apply

    def stop(staged, outdated, table):
        # What a stop leaves behind: stored partitions are gone, or the new ones have not come.
        if left_undone == "appending":
            apply(staged.where("_replaces"), outdated, table)
        for month, bucket in outdated if left_undone == "replacing" else []:
            shutil.rmtree(f"{table}/FL_DATE_MONTH={month}/LEG_BUCKET={bucket}")
        raise RuntimeError("stopped")

    monkeypatch.setattr(ingest, "_apply", stop)
    with pytest.raises(RuntimeError):
        ingest_flights(_frame(spark, revised), path, buckets=2)
    monkeypatch.setattr(ingest, "_apply", apply)
    ingest_flights(_frame(spark, [_leg(99, 1)]), path, buckets=2)
    rows = spark.read.parquet(path).select("LEG_ID", "FL_DATE_MONTH").collect()
    assert sorted(map(tuple, rows)) == [(i, 5 if i == 3 else 3) for i in [*range(30), 99]]
    assert ingest.finish_merges(spark, path) == []


def test_ingest_keeps_latest_version_and_is_idempotent(spark):
    path = fresh_dir(spark, "ingest-test")
    for batch in BATCHES:
        ingest_flights(_frame(spark, batch), path)
    first = _table(spark, path)
    assert sorted(first) == [1, 2, 3, 4, 5]
    assert first[2]["DEP_DELAY"] == 45.0
    assert first[3]["CANCELLED"] == 1.0 and first[3]["DEP_DELAY"] == 12.0
    assert first[4]["FL_DATE_MONTH"] == 5
    for batch in BATCHES:
        ingest_flights(_frame(spark, batch), path)
    assert _table(spark, path) == first


def _land(spark, landing, rows, index):
    out = f"{landing}/batch-{index}"
    _frame(spark, rows).coalesce(1).write.parquet(out)
    for name in os.listdir(out):
        if name.endswith(".parquet"):
            target = f"{landing}/part-{index:03d}.parquet"
            with open(f"{out}/{name}", "rb") as src, open(target, "wb") as dst:
                dst.write(src.read())
            stamp = time.time() + index
            os.utime(target, (stamp, stamp))


def test_streamed_ingest_and_carrier_view_equal_batch_results(spark):
    landing = fresh_dir(spark, "landing-test")
    os.makedirs(landing)
    table = fresh_dir(spark, "stream-table")
    view_folder = fresh_dir(spark, "stream-view")
    carriers = spark.createDataFrame([("AA", "Alpha Air"), ("UA", "Union")],
                                     "CODE string, NAME string")
    cp_ingest, cp_view = fresh_dir(spark, "cp"), fresh_dir(spark, "cp")
    for i, batch in enumerate(BATCHES):
        _land(spark, landing, batch, i)
        # One stop and restart after every landing: progress comes from the checkpoint.
        for start in (
            lambda: flight_streams.start_flights_ingest(
                flight_streams.read_landed_flights(spark, landing, 1), table, cp_ingest),
            lambda: flight_streams.start_carrier_delays(
                flight_streams.read_landed_flights(spark, landing, 1), carriers, view_folder,
                cp_view),
        ):
            start().awaitTermination()
    batch_table = fresh_dir(spark, "batch-table")
    ingest_flights(_frame(spark, [r for b in BATCHES for r in b]), batch_table)
    assert _table(spark, table) == _table(spark, batch_table)
    streamed = sorted(spark.read.parquet(f"{view_folder}/view").collect())
    legs = spark.read.parquet(batch_table)
    expected = sorted(carrier_delays(active_legs(legs), carriers).collect())
    assert streamed == expected
    assert dict((r["carrier"], r["avg_dep_delay"]) for r in streamed) == {
        "Alpha Air": 25.0, "ZZ": None, "Union": -3.0}


@pytest.fixture(scope="module")
def published(spark, sf0001):
    out = fresh_dir(spark, "publish-test")
    manifest = publish.publish_views(spark, sf0001, out)
    return out, {(r["view"], r["state"]): r["rows"] for r in manifest.collect()}


def test_publish_writes_every_view_with_its_row_count(spark, sf0001, published):
    out, manifest = published
    from flightlens.plans import dashboard
    for view in ("carrier_delays", "airport_stats", "busiest_routes", "hourly_delays"):
        assert manifest[(view, None)] == getattr(dashboard, view)(spark, sf0001).count()
    states = dashboard.state_airport_stats(spark, sf0001).groupBy("state").count().collect()
    for r in states:
        assert manifest[("state_airport_stats", r["state"])] == r["count"]
    index = [json.loads(line)["state"] for line in spark.read.text(
        f"{out}/states/index").toPandas()["value"]]
    assert index == sorted(index) and set(index) == {r["state"] for r in states}


def test_publish_keeps_null_fields(spark, published):
    out, _ = published
    line = spark.read.text(f"{out}/airport_stats").where(F.col("value").contains("null")).first()
    assert line is not None
    record = json.loads(line["value"])
    assert len(record) == 10


def test_publishing_without_states_leaves_no_old_state_files(spark, sf0001):
    out = fresh_dir(spark, "publish-again-test")
    old = f"{out}/states/state_carrier_delays/state=TX"
    spark.createDataFrame([("old",)], "carrier string").write.json(old)
    manifest = publish.publish_views(spark, sf0001, out, skip_states=True)
    assert manifest.where("state is not null").isEmpty()
    assert not os.path.exists(old)
