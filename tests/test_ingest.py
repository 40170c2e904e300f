"""Ingest properties: replays add nothing, ordered batches equal one batch, streams restart cleanly."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import data_dir
from pegwatch import rules, schemas
from pegwatch.plans import ingest as I
from pegwatch.sources.store import MarketStore
from pegwatch.sources.tables import read_tables, table_path

ROOT_TABLES = ["coins", "price_snapshots", "pipeline_runs", "coin_classifications", "commodity_registry"]


def new_store(spark, root):
    folder = tempfile.mkdtemp(prefix="pegwatch-store-", dir="/tmp")
    return MarketStore(spark, folder).attach_all({t: table_path(root, t) for t in ROOT_TABLES})


def pages_of(spark, root):
    return read_tables(spark, root, "market_pages")["market_pages"]


def test_replay_inserts_nothing_and_keys_stay_unique(spark):
    root = data_dir("sf0.001")
    store = new_store(spark, root)
    pages = pages_of(spark, root)
    first = I.ingest_pages(store, pages)
    after_first = store.read("price_snapshots").collect()
    second = I.ingest_pages(store, pages)
    assert sum(first.inserted.values()) > 0
    assert sum(second.inserted.values()) == 0
    assert {r.status for r in second.ledger.collect()} <= {rules.RUN_SUCCESS, rules.RUN_FAILED}
    assert_same_rows(store.read("price_snapshots").collect(), after_first, "replay")
    snaps = store.read("price_snapshots")
    assert snaps.count() == snaps.select("coin_id", "snapshot_timestamp").distinct().count()
    failed = [r for r in first.ledger.collect() if r.status == rules.RUN_FAILED]
    assert all(r.rows_inserted == 0 and ": " in r.error_message for r in failed)


def test_ordered_batches_equal_one_batch(spark):
    root = data_dir("sf0.001")
    store = new_store(spark, root)
    I.ingest_pages(store, pages_of(spark, root))
    ordered = I.ordered_batch_ingest(spark, root)
    assert_same_rows(ordered.collect(), store.read("coins").collect(), "ordered vs single ingest")


def test_successive_batches_look_up_the_history_once(spark, monkeypatch):
    root = data_dir("sf0.001")
    pages = pages_of(spark, root)
    pages = pages.join(F.broadcast(pages.select("fetched_at").distinct().orderBy("fetched_at").limit(3)), "fetched_at", "left_semi")
    together = I.ingest_pages(new_store(spark, root), pages).inserted
    reads, read = [], MarketStore.read_snapshots_between
    monkeypatch.setattr(MarketStore, "read_snapshots_between", lambda *args: reads.append(args) or read(*args))
    assert I.ingest_pages(new_store(spark, root), pages, one_by_one=True).inserted == together
    assert len(together) == 3 and len(reads) == 1


def write_landing(spark, root, parts):
    """Split the landed pages of ``root`` into ``parts`` files by landing order, as they would land."""
    folder = tempfile.mkdtemp(prefix="pegwatch-landing-", dir="/tmp")
    pages = pages_of(spark, root).orderBy("landed_at", "page_id").collect()
    size = -(-len(pages) // parts)
    paths = []
    for i in range(parts):
        chunk = pages[i * size:(i + 1) * size]
        path = f"{folder}/parts/part-{i:03d}"
        spark.createDataFrame(chunk, schemas.PAGES).coalesce(1).write.parquet(path)
        spark.read.parquet(path).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        paths.append(path)
    return f"{folder}/landing", paths


def land_as_json(spark, root):
    """Write every page of ``root`` as a landed response file, as the fetcher lays them out."""
    folder = tempfile.mkdtemp(prefix="pegwatch-json-", dir="/tmp")
    import os

    for row in pages_of(spark, root).orderBy("landed_at", "page_id").collect():
        target = os.path.join(folder, row.landing_path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as handle:
            handle.write(row.body)
    return os.path.join(folder, "landing", "markets")


def test_a_backfill_of_many_batches_is_counted_per_batch(spark):
    first = dt.datetime(2026, 5, 2, tzinfo=dt.timezone.utc)
    times = [first + dt.timedelta(hours=i) for i in range(230)]
    body = '[{"id": "made-up", "current_price": 1.0, "market_cap": 2}]'
    pages = spark.createDataFrame([(i, f"p{i}", t, t, 1, body) for i, t in enumerate(times)], schemas.PAGES)
    result = I.ingest_pages(new_store(spark, data_dir("sf0.001")), pages)
    assert result.inserted == dict.fromkeys(times, 1)


def test_rows_written_before_their_folder_was_registered_are_not_added_again(spark):
    root = data_dir("sf0.001")
    store = new_store(spark, root)
    real_commit = MarketStore.commit_all

    def dies_after_the_write(self, entries):
        real_commit(self, entries)
        if any(table == "price_snapshots" and kind == "append" for table, kind, _, _ in entries):
            raise OSError("injected")  # made up for the test

    MarketStore.commit_all = dies_after_the_write
    try:
        with pytest.raises(OSError):
            I.ingest_pages(store, pages_of(spark, root))
    finally:
        MarketStore.commit_all = real_commit
    store.refresh()
    I.ingest_pages(store, pages_of(spark, root))
    rows = store.read("price_snapshots")
    assert rows.count() == rows.select("coin_id", "snapshot_timestamp").distinct().count()
    clean = new_store(spark, root)
    I.ingest_pages(clean, pages_of(spark, root))
    assert rows.count() == clean.read("price_snapshots").count()


REPLAY = """
import datetime as dt, sys, tempfile
from pegwatch import schemas
from pegwatch.plans.ingest import ingest_pages
from pegwatch.session import build_session, work_dir
from pegwatch.sources.store import MarketStore
spark = build_session(master="local[2]", **{"spark.sql.shuffle.partitions": "2"})
spark.sparkContext.setCheckpointDir(sys.argv[1])
store = MarketStore(spark, work_dir(spark, "zones"))
body = '[{"id": "made-up", "current_price": 1.0, "market_cap": 2}]'
for hour, minute in ((2, 10), (10, 40)):
    time = dt.datetime(2026, 4, 30, hour, minute, tzinfo=dt.timezone.utc)
    pages = spark.createDataFrame([(1, "p", time, time, 1, body)], schemas.PAGES)
    print("inserted", [sum(ingest_pages(store, pages).inserted.values()) for _ in range(2)])
"""


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_a_replay_adds_nothing_whatever_the_zone_of_the_process(zone, tmp_path):
    env = os.environ | {"TZ": zone, "PYTHONPATH": os.pathsep.join(p for p in sys.path if p)}
    done = subprocess.run([sys.executable, "-c", REPLAY, str(tmp_path)], env=env, capture_output=True, text=True, timeout=300)
    assert done.stdout.count("inserted [1, 0]") == 2, done.stdout + done.stderr[-2000:]


def test_ledger_failure_never_fails_the_ingest(spark):
    root = data_dir("sf0.001")
    store = new_store(spark, root)
    real_append = MarketStore.append

    def no_ledger(self, table, df, observation=None):
        if table == "pipeline_runs":
            raise OSError("ledger unavailable")  # made up for the test
        return real_append(self, table, df, observation)

    MarketStore.append = no_ledger
    try:
        result = I.ingest_pages(store, pages_of(spark, root))
    finally:
        MarketStore.append = real_append
    assert sum(result.inserted.values()) > 0
    assert store.read_appended("price_snapshots").count() == sum(result.inserted.values())
