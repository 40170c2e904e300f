"""Plan checks: no Python evaluation in the view, top-n before the shuffle, pruned history reads."""

from __future__ import annotations

import datetime as dt
import tempfile

from conftest import data_dir
from pegwatch import schemas
from pegwatch.plans import classification, views
from pegwatch.sources.store import MarketStore


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_view_stays_in_the_jvm(spark):
    text = plan(views.coin_analytics(spark, data_dir("sf0.001")))
    assert "EvalPython" not in text and "HashAggregate" in text


def test_detection_limits_rows_before_the_shuffle(spark):
    text = plan(classification.detect_stablecoins(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "EvalPython" not in text


def test_history_reads_prune_date_folders(spark):
    store = MarketStore(spark, tempfile.mkdtemp(prefix="pegwatch-plan-", dir="/tmp"))
    rows = [("a", dt.datetime(2026, 4, d, 1), 1.0, 1.0, None, None, None, 1) for d in (1, 2, 3)]
    store.append("price_snapshots", spark.createDataFrame(rows, schemas.SNAPSHOTS))
    window = store.read_snapshots_between(dt.datetime(2026, 4, 2), dt.datetime(2026, 4, 2, 23))
    text = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_date" in text
    assert [r.snapshot_timestamp.day for r in window.collect()] == [2]
