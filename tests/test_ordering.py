"""Reports that promise an order return their rows in that order."""

from __future__ import annotations

from conftest import data_dir
from pegwatch import rules
from pegwatch.plans import audits, views

BIG = 10**9


def rank_last(r):
    return (r.market_cap_rank is None, r.market_cap_rank if r.market_cap_rank is not None else 0, r.coin_id)


def rank_first(r):
    return (r.market_cap_rank is not None, r.market_cap_rank if r.market_cap_rank is not None else 0, r.coin_id)


def test_report_orders(spark):
    root = data_dir("sf0.01")
    directory = views.asset_directory(spark, root).collect()
    assert directory == sorted(directory, key=rank_last)
    top = views.top_assets_by_rank(spark, root).collect()
    assert top == sorted(top, key=rank_last) and len(top) == 10
    peg = views.stablecoin_peg_status(spark, root).collect()
    assert peg == sorted(peg, key=rank_last)
    dep = views.depegged_stablecoins(spark, root).collect()
    assert dep == sorted(dep, key=lambda r: (-r.deviation_pct, r.coin_id))
    browser = views.tier_browser(spark, root).collect()
    order = {t: i for i, t in enumerate(rules.TIER_DISPLAY_ORDER)}
    assert browser == sorted(browser, key=lambda r: (order[r.tier_display],) + rank_last(r))
    cands = audits.peg_candidates(spark, root).collect()
    assert cands == sorted(cands, key=rank_first)
    caps = audits.top_by_market_cap(spark, root).collect()
    assert caps == sorted(caps, key=lambda r: (-r.market_cap, r.coin_id))
    history = views.asset_price_history(spark, root).collect()
    assert history == sorted(history, key=lambda r: (r.coin_id, r.snapshot_timestamp))
    counts = views.tier_counts(spark, root).collect()
    assert [r.tier_display for r in counts] == sorted(r.tier_display for r in counts)


def test_approximate_profile_is_within_five_percent(spark):
    root = data_dir("sf0.1")
    approx = audits.approx_dataset_profile(spark, root).first()
    exact = audits.dataset_profile(spark, root).first()
    assert approx.coin_count == exact.coin_count and approx.snapshot_count == exact.snapshot_count
    assert abs(approx.distinct_hours_approx - exact.distinct_hours) <= 0.05 * exact.distinct_hours
    assets = views.asset_history_stats(spark, root).count()
    assert abs(approx.distinct_assets_approx - assets) <= 0.05 * assets


def test_peg_break_spans_match_a_scan_of_each_history(spark):
    import itertools

    root = data_dir("odd")
    spans = {(r.coin_id, r.break_start): (r.break_end, r.snapshots, r.worst_deviation_pct)
             for r in views.peg_break_spans(spark, root).collect()}
    expected = {}
    rows = views.peg_status_history(spark, root).orderBy("coin_id", "snapshot_timestamp").collect()
    for coin, group in itertools.groupby(rows, key=lambda r: r.coin_id):
        for off, run in itertools.groupby(group, key=lambda r: r.status == rules.OFF_PEG):
            run = list(run)
            if off:
                expected[(coin, run[0].snapshot_timestamp)] = (
                    run[-1].snapshot_timestamp, len(run), max(abs(r.deviation_pct) for r in run))
    assert spans == expected and spans
