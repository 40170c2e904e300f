"""Streams that stop at any point and repeat a micro-batch end with the tables of a clean run. All pages are made up."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile

import pytest
from pegwatch import rules, schemas
from pegwatch.plans.ingest import not_stored
from pegwatch.sources.store import MarketStore
from pegwatch.streaming.summary import SUMMARY_TABLE

START = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
COINS = ["steady", "wild", "late"]
TABLES = ["price_snapshots", "coins", "quarantined_pages", "rejected_records", "quality_alerts", "coin_classifications", SUMMARY_TABLE]


def page(page_id, hour, landed, assets):
    """A page of ``id: (price, volume)``, or of the text itself; all caps are 100."""
    body = assets if isinstance(assets, str) else json.dumps([
        {"id": coin, "symbol": symbol, "current_price": price, "market_cap": 100, "total_volume": volume}
        for coin, (symbol, price, volume) in assets.items()
    ])
    fetched = START + dt.timedelta(hours=hour, minutes=page_id % 50)
    return page_id, f"p{page_id}", fetched, START + dt.timedelta(hours=landed), 1, body


BATCHES = [
    [
        page(1, 0, 0.9, {"steady": ("S", 1.0, 10), "wild": ("W", 5.0, 300)}),
        page(2, 1, 1.9, {"steady": ("S", 1.0, 10), "wild": ("W", 5.0, 600)}),
        page(3, 2, 2.9, {"steady": ("S", 1.0, 10), "late": ("L", 1.0, 10)}),
        page(4, 3, 3.9, '[{"id": "steady"}]] <html>'),
        page(5, 4, 4.9, {"steady": ("S", 2.0, 10), "": ("N", 1.0, 1)}),
    ],
    [
        page(6, 6, 6.9, {"steady": ("S", 1.2, 250), "wild": ("S", 5.0, 10)}),
        page(7, 5, 7.9, {"steady": ("S", 1.0, 900), "wild": ("W", 5.0, 900)}),
        page(8, 8, 8.9, {"steady": ("S", 1.0, 0), "late": ("L", 9.0, 501)}),
        page(9, 9, 9.9, "[]"),
    ],
]


def new_store(spark):
    store = MarketStore(spark, tempfile.mkdtemp(prefix="pegwatch-repeat-", dir="/tmp"))
    old = [(coin, START - dt.timedelta(hours=5 - i), 1.0, 1.0, 3.0 * i, None, None, None) for i in range(3) for coin in ("steady", "wild")]
    store.append("price_snapshots", spark.createDataFrame(old, schemas.SNAPSHOTS))
    return store


def expected_alerts(stored, pages, tiers):
    """Pages one at a time, over dictionaries."""
    def flags(coin, price, cap, volume):
        stable, ratio = tiers.get(coin) == rules.TIER_S, (volume or 0) / cap if cap > 0 else 0
        return [stable and abs(price - 1) > 0.03, not stable and ratio > 5, not stable and 2 < ratio <= 5]

    held, newest, out = set(), {}, []
    for coin, at, price, cap, volume in stored:
        held.add((coin, at))
        newest[coin] = max(newest.get(coin, (at, [])), (at, flags(coin, price, cap, volume)))
    for page_id, at, records in pages:
        for coin, price, cap, volume in records:
            if (coin, at) in held:
                continue
            held.add((coin, at))
            before, old = newest.get(coin, (None, [False] * 3))
            if before is None or at > before:
                newest[coin] = at, flags(coin, price, cap, volume)
                for name, a, b in zip(["stablecoin_depeg", "extreme_turnover", "high_turnover"], old, newest[coin][1]):
                    if a != b:
                        out.append((coin, at, f"flag_{name}", "raised" if b else "cleared", page_id, price, cap, volume))
    return out


def test_quarantine_rows_are_stored_once(spark):
    store = new_store(spark)
    rows = spark.createDataFrame([(START, 1, 0, None, "missing_id")], store.schemas["rejected_records"])
    for _ in range(2):
        store.append("rejected_records", not_stored(store, "rejected_records", rows, [START]))
    assert store.read("rejected_records").count() == 1
