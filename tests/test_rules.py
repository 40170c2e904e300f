"""Boundary cases of validation, merging, detection, tiers, flags and labels, on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pegwatch import rules, schemas
from pegwatch.functions import expressions as X
from pegwatch.operators import analytics as A
from pegwatch.operators import clean as K
from pegwatch.operators import feed as P
from pegwatch.operators import merge as M
from pegwatch.operators import reports as R

T0 = dt.datetime(2026, 4, 30, 10, 0, 0)
def as_of():
    return F.lit("2026-05-01 00:00:00").cast("timestamp")


def pages_df(spark, bodies, fetched=T0):
    rows = [(i, f"landing/p{i}", fetched, fetched + dt.timedelta(seconds=i), 1 + i, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.PAGES)


def snaps_df(spark, rows):
    """rows: (coin_id, hours before T0, price, cap, volume, rank)."""
    full = [(c, T0 - dt.timedelta(hours=h), p, cap, vol, None, None, rank) for c, h, p, cap, vol, rank in rows]
    return spark.createDataFrame(full, schemas.SNAPSHOTS)


def test_a_stray_bracket_makes_a_page_invalid(spark):
    """Deliberately broken bodies: the first ones close their array early, the last two are whole."""
    bodies = ['[{"id":"a"}]] <html>', "[]] x", '[{"id":"a"}], [1', '[{"id":"a"}],[2]', "[1]]", ' [{"id":"]] x"}]\n', "[ ]"]
    got = [r.status for r in P.page_status(pages_df(spark, bodies)).orderBy("page_id").collect()]
    assert got == ["invalid"] * 5 + ["ok", "empty"]
    assert [r.id for r in P.parse_pages(pages_df(spark, bodies)).collect()] == ["]] x"]


def test_page_status(spark):
    bodies = ["[]", '{"status": {"error_code": 429}}', '[{"id": "a"', "   \n", "<html>502</html>",
              '  \n[{"id": "a"}]\t', "", "[1]"]
    got = [r.status for r in P.page_status(pages_df(spark, bodies)).orderBy("page_id").collect()]
    assert got == ["empty", "invalid", "invalid", "invalid", "invalid", "ok", "invalid", "ok"]


def test_a_page_is_an_array_and_nothing_else(spark):
    bodies = ['[{"id":"a"}] <html>', "[] x", "[1],[2]", "[[]]"]
    got = [r.status for r in P.page_status(pages_df(spark, bodies)).orderBy("page_id").collect()]
    assert got == ["invalid", "invalid", "invalid", "ok"]


def test_quoted_non_numbers_are_no_prices(spark):
    body = '[{"id": "a", "current_price": "NaN", "market_cap": "Infinity"}, {"id": "b", "current_price": 2, "market_cap": 3}]'
    rows = P.parse_pages(pages_df(spark, [body])).orderBy("seq").collect()
    assert [(r.current_price, r.market_cap) for r in rows] == [(None, None), (2.0, 3.0)]


def test_late_pages_with_clocks_apart(spark):
    minutes = [(0, 90), (95, 80), (60, 61), (200, 70), (10, 12)]
    times = [(T0 + dt.timedelta(minutes=f), T0 + dt.timedelta(minutes=l)) for f, l in minutes]
    pages = spark.createDataFrame([(i, "p", f, l, 1, "[]") for i, (f, l) in enumerate(times)], schemas.PAGES)
    got = {r.page_id: r.overtaken_by for r in P.late_pages(pages).collect()}
    brute = {i: sum(q[0] > p[0] and q[1] < p[1] for q in times) for i, p in enumerate(times)}
    assert got == {i: n for i, n in brute.items() if n}


def test_parse_types_copies_and_positions(spark):
    body = ('[{"id": "a", "current_price": "0.99", "market_cap": 5}, {"id": "a", "current_price": 1.5,'
            ' "market_cap": 7, "market_cap_rank": 4, "extra": {"x": 1}}, null]')
    pages = pages_df(spark, [body, body])  # a re-landed copy with a new page id
    pages = pages.withColumn("page_no", F.lit(1))
    rows = P.parse_pages(pages).orderBy("seq").collect()
    assert [(r.seq, r.id, r.current_price, r.market_cap, r.market_cap_rank) for r in rows] == [
        (0, "a", None, 5.0, None),
        (1, "a", 1.5, 7.0, 4),
    ]


def test_record_rejection(spark):
    objs = [
        '{"current_price": 1, "market_cap": 1}',
        '{"id": null, "current_price": 1, "market_cap": 1}',
        '{"id": "", "current_price": 1, "market_cap": 1}',
        '{"id": "p", "market_cap": 1}',
        '{"id": "c", "current_price": 1, "market_cap": null}',
        '{"id": " ", "current_price": 1, "market_cap": 1}',
        '{"id": "z", "current_price": 0, "market_cap": 0}',
        '{"id": "n", "current_price": -1, "market_cap": 1, "total_volume": null}',
    ]
    records = P.parse_pages(pages_df(spark, ["[" + ", ".join(objs) + "]"]))
    valid, rejected = K.validate_records(records)
    assert [r.reason for r in rejected.orderBy("seq").collect()] == [
        "missing_id", "missing_id", "missing_id", "missing_price", "missing_market_cap"]
    assert sorted(r.id for r in valid.collect()) == [" ", "n", "z"]


def test_hour_stamp_and_symbols(spark):
    body = ('[{"id": "a", "symbol": "btc", "current_price": 1, "market_cap": 1},'
            ' {"id": "b", "current_price": 1, "market_cap": 1},'
            ' {"id": "c", "symbol": null, "current_price": 1, "market_cap": 1},'
            ' {"id": "d", "symbol": "ß", "current_price": 1, "market_cap": 1}]')
    early = pages_df(spark, [body], fetched=dt.datetime(2026, 4, 30, 10, 59, 59))
    valid, _ = K.validate_records(P.parse_pages(early))
    assert {r.snapshot_timestamp for r in K.project_snapshots(valid).collect()} == {dt.datetime(2026, 4, 30, 10)}
    assert {r.coin_id: r.symbol for r in K.project_assets(valid).collect()} == {"a": "BTC", "b": "", "c": "", "d": "SS"}


def test_upsert_assets_renames_and_replays(spark):
    t1, t2, t3 = T0, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2)
    stored = spark.createDataFrame([("a", "A", "A", None, T0 - dt.timedelta(days=9), t1)], schemas.COINS)
    incoming = spark.createDataFrame(
        [(t2, 1, 0, "a", "A", "B", "img"), (t3, 1, 0, "a", "A", None, "img"), (t2, 1, 1, "n", "N", "New", None)],
        "fetched_at timestamp, page_no int, seq int, coin_id string, symbol string, name string, image_url string",
    )
    out = {r.coin_id: r for r in M.upsert_assets(stored, incoming).collect()}
    assert out["a"].name is None and out["a"].first_seen_at == T0 - dt.timedelta(days=9)
    assert out["a"].last_updated_at == t3
    assert out["n"].first_seen_at == t2 and out["n"].name == "New"
    replay = M.upsert_assets(M.upsert_assets(stored, incoming), incoming.filter(F.col("fetched_at") == t2))
    assert {r.coin_id: r.name for r in replay.collect()} == {"a": None, "n": "New"}


def test_first_write_wins(spark):
    incoming = spark.createDataFrame(
        [(dt.datetime(2026, 4, 30, 10, 5), 1, 0, "a", dt.datetime(2026, 4, 30, 10), 10.0, 1.0, None, None, None, None),
         (dt.datetime(2026, 4, 30, 10, 40), 1, 0, "a", dt.datetime(2026, 4, 30, 10), 11.0, 1.0, None, None, None, None)],
        "fetched_at timestamp, page_no int, seq int, coin_id string, snapshot_timestamp timestamp, price_usd double,"
        " market_cap double, volume_24h double, price_change_pct_24h double, circulating_supply double,"
        " market_cap_rank int",
    )
    empty = spark.createDataFrame([], schemas.SNAPSHOTS)
    first = M.new_snapshots(empty, incoming).collect()
    assert [(r.coin_id, r.price_usd) for r in first] == [("a", 10.0)]
    stored = spark.createDataFrame(first, schemas.SNAPSHOTS)
    assert M.new_snapshots(stored, incoming).count() == 0
    dropped = M.dropped_snapshots(stored, incoming).orderBy("fetched_at").collect()
    assert [(r.reason, r.price_diff) for r in dropped] == [("already_stored", 0.0), ("already_stored", 1.0)]


def analytics_of(spark, rows, classes=()):
    """rows: (coin_id, price, cap, volume, rank, n_snapshots, first_seen)."""
    snaps, coins = [], []
    for c, price, cap, vol, rank, n, first_seen in rows:
        coins.append((c, c.upper(), None, None, first_seen, T0))
        snaps += [(c, T0 - dt.timedelta(hours=h), price, cap, vol, None, None, rank) for h in range(n)]
    cls = spark.createDataFrame([(c, t, "src", T0, None) for c, t in classes], schemas.CLASSIFICATIONS)
    return spark.createDataFrame(coins, schemas.COINS), spark.createDataFrame(snaps, schemas.SNAPSHOTS), cls


def test_tiers_turnover_and_flags(spark):
    old = T0 - dt.timedelta(days=30)
    rows = [("r50", 2.0, 1.0, 1.0, 50, 30, old), ("r51", 2.0, 1.0, 1.0, 51, 30, old),
            ("r200", 2.0, 1.0, 1.0, 200, 30, old), ("r201", 2.0, 1.0, 1.0, 201, 30, old),
            ("rnull", 2.0, 1.0, 1.0, None, 30, old), ("cap0", 2.0, 0.0, 1.0, 1, 30, old),
            ("capneg", 2.0, -1.0, 1.0, 1, 30, old), ("volnull", 2.0, 5.0, None, 1, 30, old),
            ("t200", 2.0, 100.0, 200.0, 1, 30, old), ("t201", 2.0, 100.0, 201.0, 1, 30, old),
            ("t500", 2.0, 100.0, 500.0, 1, 30, old), ("t501", 2.0, 100.0, 501.0, 1, 30, old),
            ("u600", 2.0, 100.0, 600.0, 1, 30, old), ("s600", 1.0, 100.0, 600.0, 1, 30, old),
            ("d1029", 1.029, 1.0, 0.0, 1, 30, old), ("d103", 1.03, 1.0, 0.0, 1, 30, old),
            ("d097", 0.97, 1.0, 0.0, 1, 30, old),
            ("new7", 2.0, 1.0, 1.0, 1, 23, dt.datetime(2026, 4, 24, 0, 0, 0)),
            ("new7s", 2.0, 1.0, 1.0, 1, 24, dt.datetime(2026, 4, 24, 0, 0, 1))]
    classes = [(c, rules.TIER_1) for c in ["t200", "t201", "t500", "t501"]] + [
        (c, rules.TIER_S) for c in ["s600", "d1029", "d103", "d097"]]
    coins, snaps, cls = analytics_of(spark, rows, classes)
    view = {r.coin_id: r for r in A.asset_analytics(coins, snaps, cls, as_of()).collect()}
    wide = {r.coin_id: r for r in A.asset_analytics(coins, snaps, cls, as_of(), rules.SCOPE_NON_STABLE).collect()}
    assert [view[c].tier_display for c in ["r50", "r51", "r200", "r201", "rnull"]] == [
        rules.TIER_2_DISPLAY, rules.TIER_3_DISPLAY, rules.TIER_3_DISPLAY, rules.TIER_4_DISPLAY, rules.TIER_4_DISPLAY]
    assert [view[c].risk_color for c in ["r50", "r51", "r201"]] == ["green", "yellow", "red"]
    assert [view[c].turnover_ratio for c in ["cap0", "capneg", "volnull"]] == [None, None, None]
    assert [(view[c].flag_high_turnover, view[c].flag_extreme_turnover) for c in ["t200", "t201", "t500", "t501"]] == [
        (0, 0), (1, 0), (1, 0), (0, 1)]
    assert view["u600"].flag_extreme_turnover == 0 and wide["u600"].flag_extreme_turnover == 1
    assert view["s600"].flag_extreme_turnover == 0 and wide["s600"].flag_extreme_turnover == 0
    assert [view[c].flag_stablecoin_depeg for c in ["d1029", "d103", "d097"]] == [0, 1, 1]
    assert (view["new7"].flag_recent_listing, view["new7s"].flag_recent_listing) == (0, 1)
    assert (view["new7"].flag_low_history, view["new7s"].flag_low_history) == (1, 0)
    labels = {r.coin_id: r.f for r in A.asset_analytics(coins, snaps, cls, as_of()).select(
        "coin_id", X.flag_labels().alias("f")).collect()}
    assert labels["new7s"] == "New" and labels["new7"] == "Low history" and labels["r50"] == ""


def test_reports_of_a_small_market(spark):
    """Three assets whose report rows were worked out by hand."""
    old = T0 - dt.timedelta(days=30)
    rows = [("gold", 10.0, 600.0, 60.0, 3, 30, old), ("peg", 0.95, 300.0, 900.0, 7, 30, old), ("tiny", 2.0, 100.0, None, 900, 5, old)]
    coins, snaps, classes = analytics_of(spark, rows, [("gold", rules.TIER_1), ("peg", rules.TIER_S)])
    view = A.asset_analytics(coins, snaps, classes, as_of())
    tiers = {r.coin_id: r.tier_display for r in view.collect()}
    assert {r.tier_display: r.coins for r in R.tier_counts(view).collect()} == dict.fromkeys(tiers.values(), 1)
    assert {r.flag: r.assets for r in R.flag_counts(view).collect()} == {
        "flag_stablecoin_depeg": 1, "flag_extreme_turnover": 0, "flag_high_turnover": 0,
        "flag_recent_listing": 0, "flag_low_history": 1, "total_flags": 2}
    total = R.market_summary(view, "NONE").first()
    assert (total.total_market_cap, total.total_volume_24h, total.coin_count, total.btc_dominance) == (1000.0, 960.0, 3, 0.0)
    assert {r.tier_display: r.cap_share_pct for r in R.tier_market_share(view).collect()} == {
        tiers["gold"]: 60.0, tiers["peg"]: 30.0, tiers["tiny"]: 10.0}
    assert [r.coin_id for r in R.depegged_report(view).collect()] == ["peg"]
    assert [r[0] for r in R.top_by_rank(view, 2).collect()] == [r[0] for r in R.top_by_rank(view, 3).collect()][:2]


def test_peg_status_search_and_empty_summary(spark):
    old = T0 - dt.timedelta(days=30)
    rows = [("h", 1.005, 1.0, 0.0, 1, 30, old), ("d1", 1.01, 1.0, 0.0, 2, 30, old),
            ("d2", 1.02, 1.0, 0.0, 3, 30, old), ("o", 0.96, 1.0, 0.0, 4, 30, old)]
    coins, snaps, cls = analytics_of(spark, rows, [(c, rules.TIER_S) for c in ["h", "d1", "d2", "o"]])
    view = A.asset_analytics(coins, snaps, cls, as_of())
    assert [r.status for r in R.peg_status(view).collect()] == ["Healthy", "Drift", "Drift", "Off-peg"]
    named = spark.createDataFrame([("x", "BTC", None), ("y", "ETH", "Σigma")], "coin_id string, symbol string, name string")
    assert {r.coin_id for r in R.search_assets(named, "b.c").collect()} == {"x"}
    assert {r.coin_id for r in R.search_assets(named, "σig").collect()} == {"y"}
    assert R.search_assets(named, "").count() == 2
    summary = R.market_summary(view.limit(0)).first()
    assert (summary.total_market_cap, summary.total_volume_24h, summary.coin_count) == (0.0, 0.0, 0)
    assert summary.data_freshness is None and summary.btc_dominance == 0.0


def test_late_pages_match_brute_force(spark):
    base = dt.datetime(2026, 4, 30, 0, 0, 0)
    meta = [(1, base, base + dt.timedelta(hours=5)), (2, base + dt.timedelta(hours=1), base + dt.timedelta(hours=1, seconds=5)),
            (3, base + dt.timedelta(hours=2), base + dt.timedelta(hours=2, seconds=5)),
            (4, base + dt.timedelta(hours=2), base + dt.timedelta(hours=7)),
            (5, base + dt.timedelta(hours=3), base + dt.timedelta(hours=6))]
    pages = spark.createDataFrame([(i, "p", f, l, 1, "[]") for i, f, l in meta], schemas.PAGES)
    got = {r.page_id: (r.overtaken_by, r.lateness_seconds) for r in P.late_pages(pages).collect()}
    want = {}
    for i, f, l in meta:
        n = sum(1 for _, f2, l2 in meta if f2 > f and l2 < l)
        if n:
            want[i] = (n, int((l - f).total_seconds()))
    assert got == want


def test_price_jumps(spark):
    # prices oldest first: +50% exactly is not a jump, +51% is, a fall to 0 is, leaving 0 is
    rows = [("j", 6, 1.0, 1.0, 1.0, 1), ("j", 5, 1.5, 1.0, 1.0, 1), ("j", 4, 2.265, 1.0, 1.0, 1),
            ("j", 3, 0.0, 1.0, 1.0, 1), ("j", 2, 0.0, 1.0, 1.0, 1), ("j", 1, 1.0, 1.0, 1.0, 1)]
    got = [(r.price_usd, r.previous_price) for r in R.price_jumps(snaps_df(spark, rows)).orderBy("snapshot_timestamp").collect()]
    assert got == [(2.265, 1.5), (0.0, 2.265), (1.0, 0.0)]


def test_mixed_arrays_keep_their_objects(spark):
    bodies = ['[1, {"id": "z", "current_price": 1, "market_cap": 2}]', '["x", null, {"id": "y"}, [1]]',
              '[{"id": "v", "current_price": "0.5"}, true]']
    rows = P.parse_pages(pages_df(spark, bodies)).orderBy("page_no", "seq").collect()
    assert [(r.page_no, r.seq, r.id, r.current_price) for r in rows] == [
        (1, 1, "z", 1.0), (2, 2, "y", None), (3, 0, "v", None)]


def test_text_fields_of_another_json_type_are_null(spark):
    body = ('[{"id": 7, "current_price": 1, "market_cap": 1}, {"id": "a", "symbol": {"x": 1}, "name": 5,'
            ' "image": "i", "current_price": 1, "market_cap": 1}]')
    rows = P.parse_pages(pages_df(spark, [body])).orderBy("seq").collect()
    assert [(r.id, r.symbol, r.name, r.image) for r in rows] == [(None, None, None, None), ("a", None, None, "i")]
