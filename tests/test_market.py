"""Index, closest commodity, flag outcomes, names and fields over time, and the whole run, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pegwatch import rules, schemas
from pegwatch.operators import feed_history, market
from pegwatch.plans import classification, ingest, refresh

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(hour):
    return START + dt.timedelta(hours=hour)


def snapshots(spark, *rows):
    """Rows of ``coin, hour number, price, cap``."""
    return spark.createDataFrame([(coin, at(h), float(p), float(cap), None, None, None, None) for coin, h, p, cap in rows], schemas.SNAPSHOTS)


def test_listings_do_not_move_the_index(spark):
    rows = snapshots(
        spark, ("a", 0, 1, 100), ("b", 0, 1, 300), ("a", 1, 2, 100), ("b", 1, 1, 300), ("new", 1, 5, 9e9),
        ("a", 5, 1, 100), ("new", 5, 5, 0), ("zero", 5, 0, 10), ("zero", 6, 3, 10),
    )
    found = market.market_index(rows).orderBy("snapshot_timestamp").collect()
    assert [r.assets for r in found] == [0, 2, 2, 0]
    fallen = 125 * (9e9 + 100 * 0.5) / (9e9 + 100)
    assert [r.index_level for r in found] == pytest.approx([100, 125, fallen, fallen])
    assert market.market_index(rows.limit(0)).collect() == []


def test_copies_follow_their_commodity(spark):
    price = [10 + math.sin(h) for h in range(30)]
    rows = [(c, h, scale * p, h) for h, p in enumerate(price) for c, scale in (("gold", 1), ("twin", 1), ("wrapped", 2))]
    rows += [("flat", h, 1, 1) for h in range(30)] + [("short", h, p, 1) for h, p in enumerate(price[:24])]
    registry = spark.createDataFrame([("twin",), ("gold",), ("flat",), ("absent",)], schemas.REGISTRY)
    found = market.closest_commodity(snapshots(spark, *rows), registry).collect()
    assert len(found) == 1  # "short" has 23 returns only
    best = found[0]
    assert (best.coin_id, best.commodity_id, best.common_hours, best.market_cap) == ("wrapped", "gold", 29, 29.0)
    assert best.correlation == pytest.approx(1) and best.price_ratio == pytest.approx(2)


def test_pairs_with_commodities_are_never_shuffled(spark):
    registry = spark.createDataFrame([("gold",)], schemas.REGISTRY)
    found = market.closest_commodity(snapshots(spark, ("gold", 0, 1, 1), ("other", 0, 1, 1)), registry)
    plan = found._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not [line for line in shuffles if "commodity_id" in line]


def test_exact_medians(spark):
    groups = {
        "odd": [3.0, -100.0, 7.5], "even": [1.0, 2.0, 1e12, -4.0], "one": [0.0], "ties": [5.0] * 6 + [5.0001] * 6,
        "near": [1 + i * 1e-9 for i in range(101)], "far": [-1e9, 1e9], "wide": [(-1.7) ** i for i in range(60)],
    }
    rows = [(k, v) for k, values in groups.items() for v in [*values, None]] + [("none", None)]
    found = market.exact_medians(spark.createDataFrame(rows, "k string, value double"), ["k"]).collect()
    assert {r.k: r["median"] for r in found} == pytest.approx({k: statistics.median(v) for k, v in groups.items()}, rel=1e-15)


def test_flags_that_never_fire_have_a_row(spark):
    t = [spark.createDataFrame([], schemas.TABLES[name]) for name in ("coins", "price_snapshots", "coin_classifications")]
    found = market.flag_outcomes(*t).collect()
    assert {tuple(r) for r in found} == {(f, 0, 0, None, None) for f in [*rules.FLAG_COLUMNS, "none"]}


def test_a_name_that_comes_back_starts_a_new_period(spark):
    coins = spark.createDataFrame([("a", "A", "Old", None, at(0), at(5)), ("kept", "K", "K", None, at(0), at(5))], schemas.TABLES["coins"])
    feed = [(at(5), 1, 0, "a", "A", "Ignored"), (at(6), 1, 0, "a", "A", "Old"), (at(7), 1, 3, "a", "A", "Not last"),
            (at(7), 2, 0, "a", "A", "New"), (at(8), 1, 0, "a", "A", "Old"), (at(7), 1, 1, "b", "B", None)]
    incoming = spark.createDataFrame([(*r, None) for r in feed], "fetched_at timestamp, page_no int, seq int, coin_id string, symbol string, name string, image_url string")
    found = feed_history.asset_identity_history(coins, incoming).withColumn("hour", (F.unix_seconds("valid_from") - int(START.timestamp())) / 3600)
    periods = sorted((r.coin_id, r.hour, r.name, r.valid_to is None) for r in found.collect())
    assert periods == [("a", 5, "Old", False), ("a", 7, "New", False), ("a", 8, "Old", True), ("b", 7, None, True), ("kept", 5, "K", True)]


def test_fields_types_and_gaps_of_the_feed(spark):
    bodies = [  # made-up pages: a repeated key, mixed values, a field that comes late and one that goes
        (0, '[{"id": "a", "old": 1}, {"id": "b", "old": 1.5}]'), (0, '[{"id": "a", "old": 1}, {"id": "b", "old": 1.5}]'),
        (1, '[7, {"id": 1, "id": "1", "new": null}, "{", {"id": "c", "old": {"x": 1}}]'), (2, '[{"new": [1]}]'), (3, '{"error": 1}'),
    ]
    rows = [(f"p{i}", at(h), 1, at(h), "x", body) for i, (h, body) in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id string, fetched_at timestamp, page_no int, landed_at timestamp, landing_path string, body string")
    hour = lambda c: ((F.unix_seconds(c) - int(START.timestamp())) / 3600).cast("int")
    found = feed_history.feed_field_profile(pages).select("field", "json_type", "objects", hour("first_fetched_at"), hour("last_fetched_at"))
    assert {tuple(r) for r in found.collect()} == {
        ("id", "string", 4, 0, 1), ("id", "number", 1, 1, 1), ("id", "missing", 1, 2, 2),
        ("old", "number", 2, 0, 0), ("old", "object", 1, 1, 1), ("old", "missing", 2, 1, 2),
        ("new", "null", 1, 1, 1), ("new", "array", 1, 2, 2), ("new", "missing", 3, 0, 1),
    }
    assert feed_history.feed_field_profile(pages.limit(0)).collect() == []


def test_the_whole_run_equals_its_steps_and_repeats(spark):
    root = data_dir("odd")
    pages = spark.read.schema(schemas.TABLES["market_pages"]).parquet(f"{root}/market_pages.parquet")
    store = ingest.store_for(spark, root, "whole-run")
    first = {tuple(r) for r in refresh.refresh_market(store, pages).collect()}
    history = store.read("price_snapshots").count()
    assert {tuple(r) for r in refresh.refresh_market(store, pages).collect()} == first
    assert store.read("price_snapshots").count() == history

    other = ingest.store_for(spark, root, "separate-steps")
    ingest.ingest_pages(other, pages)
    latest = pages.agg(F.max("fetched_at").cast("string")).first()[0]
    steps = classification.run_reliability_migration(other, latest, "separate_steps").analytics
    assert {tuple(r) for r in steps.collect()} == first
