"""Ledger rows agree with the batch counts and page statuses; the audit holds its component reports."""

from __future__ import annotations

from compare import assert_same_rows
from conftest import data_dir
from pegwatch import rules
from pegwatch.plans import audits, ingest


def test_ledger_rows_agree_with_batch_counts_and_statuses(spark):
    root = data_dir("sf0.01")
    ledger = {r.fetched_at: r for r in ingest.ingest_ledger_rows(spark, root).collect()}
    counts = {r.fetched_at: r for r in ingest.batch_counts(spark, root).collect()}
    ok_batches = {r.fetched_at for r in ingest.page_validation(spark, root).collect() if r.status == rules.PAGE_OK}
    assert set(ledger) == set(counts)
    for t, row in ledger.items():
        assert row.duration_seconds >= 0
        if t in ok_batches:
            assert (row.status, row.error_message) == (rules.RUN_SUCCESS, None)
            assert row.rows_inserted == counts[t].snapshots_inserted
        else:
            assert row.status == rules.RUN_FAILED and row.rows_inserted == 0 and ": " in row.error_message
    assert sum(r.rows_inserted for r in ledger.values()) == ingest.append_snapshots(spark, root).count()


def test_audit_sections_hold_the_component_reports(spark):
    root = data_dir("sf0.01")
    audit = audits.market_audit(spark, root)
    cols = ["coin_id", "symbol", "name", "market_cap_rank", "price_usd"]
    pegs = audit.filter("section = 'peg_candidate'").select(*cols).collect()
    assert_same_rows(pegs, audits.peg_candidates(spark, root).select(*cols).collect(), "peg candidates")
    vol = audit.filter("section = 'volume_exceeds_cap'").select("coin_id", "turnover").collect()
    assert_same_rows(vol, audits.volume_exceeds_cap(spark, root).select("coin_id", "turnover").collect(), "volume")
    top = audit.filter("section = 'top_by_market_cap'").select("coin_id", "turnover").collect()
    assert_same_rows(top, audits.top_by_market_cap(spark, root).select("coin_id", "turnover").collect(), "top")
    profile = audit.filter("section = 'profile'").select("coin_count", "snapshot_count", "distinct_hours").collect()
    assert_same_rows(profile, audits.dataset_profile(spark, root).select(
        "coin_count", "snapshot_count", "distinct_hours").collect(), "profile")
