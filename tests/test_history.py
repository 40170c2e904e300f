"""History operators on small made-up histories with gaps, glitches and single rows, and the plans they get."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import data_dir
from pegwatch import rules, schemas
from pegwatch.operators import history as H
from pegwatch.plans import history, views

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def snapshots(spark, *rows):
    """Rows of ``coin, hour number, price`` with optional change, supply and cap."""
    full = [
        (coin, START + dt.timedelta(hours=hour), price, cap, None, change, supply, None)
        for coin, hour, price, change, supply, cap in ((*row, None, None, 0.0)[:6] if len(row) == 3 else row for row in rows)
    ]
    return spark.createDataFrame(full, schemas.SNAPSHOTS)


def only(df, **where):
    for name, value in where.items():
        df = df.where(df[name] == value)
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_returns_span_exactly_one_hour(spark):
    out = H.asset_volatility(snapshots(
        spark, ("gap", 0, 1.0), ("gap", 1, 2.0), ("gap", 3, 4.0), ("gap", 4, 3.0),
        ("zero", 0, 2.0), ("zero", 1, 0.0), ("zero", 2, 1.0), ("one", 0, 5.0), ("none", 0, 0.0),
    ))
    gap = only(out, coin_id="gap")
    assert gap.returns == 2 and gap.volatility_pct == pytest.approx(100 * 1.25 / 2**0.5) and gap.max_drawdown_pct == 25.0
    assert tuple(only(out, coin_id="zero")) == ("zero", 0, None, 50.0, 1)
    assert tuple(only(out, coin_id="one")) == ("one", 0, None, 0.0, 1)
    assert tuple(only(out, coin_id="none")) == ("none", 0, None, None, 1)


def test_missing_hours_are_not_bridged(spark):
    out = H.reported_figures_check(snapshots(
        spark, ("a", 0, 100.0, 1.0, 10.0, 1000.0), ("a", 23, 100.0, 5.0, None, 7.0), ("a", 24, 110.0, 12.0, 10.0, 0.0),
        ("a", 25, 120.0, 20.0, 10.0, 1211.9), ("b", 24, 1.0, 3.0, 0.0, 5.0), ("b", 48, 1.0, None, 1.0, 1.02),
    ))
    a = only(out, coin_id="a")
    assert (a.changes_compared, a.caps_compared, a.caps_off) == (1, 3, 1)
    assert a.avg_change_gap == a.max_change_gap == pytest.approx(2.0)
    assert tuple(only(out, coin_id="b")) == ("b", 0, None, None, 1, 1)


def test_a_missed_ingest_breaks_no_span(spark):
    out = H.asset_listing_spans(snapshots(spark, *[("all", h, 1.0) for h in (0, 1, 4, 5, 6)], ("some", 1, 1.0), ("some", 4, 1.0), ("some", 6, 1.0)))
    spans = sorted((r.coin_id, r.snapshots, r.still_listed) for r in out.collect())
    assert spans == [("all", 5, True), ("some", 1, True), ("some", 2, False)]


def test_newest_flags_agree_with_the_view(spark):
    root = data_dir("odd")
    newest = {}
    for r in history.quality_flag_history(spark, root).collect():
        if r.coin_id not in newest or r.snapshot_timestamp > newest[r.coin_id].snapshot_timestamp:
            newest[r.coin_id] = r
    flags = [f for f in rules.FLAG_COLUMNS if f != "flag_recent_listing"]
    view = {r.coin_id: [r[f] for f in flags] for r in views.quality_flags_all_assets(spark, root).collect()}
    assert {coin: [r[f] for f in flags] for coin, r in newest.items()} == view


@pytest.mark.parametrize("name, exchanges", [
    ("daily_price_bars", 1), ("asset_volatility", 1), ("reported_figures_check", 1), ("quality_flag_history", 3),
])
def test_the_history_is_shuffled_once(spark, name, exchanges):
    """The flag history also moves its two small tables, unless they are broadcast."""
    plan = getattr(history, name)(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= exchanges


@pytest.mark.parametrize("name", ["daily_price_bars", "asset_volatility", "reported_figures_check", "asset_listing_spans"])
def test_empty_history(spark, name):
    assert getattr(H, name)(spark.createDataFrame([], schemas.SNAPSHOTS)).collect() == []
