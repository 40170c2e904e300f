"""Audit jobs over a folder of stored tables (``<root>/<table>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pegwatch.operators import audit as U
from pegwatch.operators.feed import late_pages
from pegwatch.sources.tables import read_tables


def _market(spark: SparkSession, root: str):
    t = read_tables(spark, root, "coins", "price_snapshots")
    return t["coins"], t["price_snapshots"]


def latest_market_batch(spark: SparkSession, root: str) -> DataFrame:
    """Rows at the newest snapshot hour of the whole history, with ticker and name."""
    return U.latest_market_batch(*_market(spark, root))


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Assets, snapshots, exact distinct hours, first and last snapshot time."""
    return U.dataset_profile(*_market(spark, root))


def approx_dataset_profile(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """The profile with sketch-based distinct counts for very large histories."""
    return U.approx_dataset_profile(*_market(spark, root), rsd=rsd)


def top_by_market_cap(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` largest rows of the newest batch by cap, with turnover."""
    return U.top_by_market_cap(latest_market_batch(spark, root), k)


def peg_candidates(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Newest-batch rows priced near one dollar: unlisted stablecoin candidates."""
    return U.peg_candidates(latest_market_batch(spark, root), limit=limit)


def volume_exceeds_cap(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Newest-batch rows trading more than their cap: a wash-trading screen."""
    return U.volume_exceeds_cap(latest_market_batch(spark, root), limit=limit)


def market_audit(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The whole audit as one table of sections, one row per finding.

    Sections: ``profile`` (one row), ``top_by_market_cap`` (k rows),
    ``peg_candidate`` and ``volume_exceeds_cap`` (every row of those screens),
    all at the newest snapshot hour. Each row carries the asset, its rank,
    price, cap, volume and turnover where they apply, and the profile row its
    counts and time range.
    """
    coins, snaps = _market(spark, root)
    latest = U.latest_market_batch(coins, snaps)
    profile = U.dataset_profile(coins, snaps).select(
        F.lit("profile").alias("section"),
        F.lit(None).cast("string").alias("coin_id"),
        F.lit(None).cast("string").alias("symbol"),
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("int").alias("market_cap_rank"),
        F.lit(None).cast("double").alias("price_usd"),
        F.lit(None).cast("double").alias("market_cap"),
        F.lit(None).cast("double").alias("volume_24h"),
        F.lit(None).cast("double").alias("turnover"),
        "coin_count", "snapshot_count", "distinct_hours", "earliest", "latest",
    )

    def section(name: str, rows: DataFrame) -> DataFrame:
        cols = {c: (F.col(c) if c in rows.columns else F.lit(None)) for c in
                ["coin_id", "symbol", "name", "market_cap_rank", "price_usd", "market_cap", "volume_24h", "turnover"]}
        return rows.select(
            F.lit(name).alias("section"),
            cols["coin_id"].cast("string").alias("coin_id"),
            cols["symbol"].cast("string").alias("symbol"),
            cols["name"].cast("string").alias("name"),
            cols["market_cap_rank"].cast("int").alias("market_cap_rank"),
            cols["price_usd"].cast("double").alias("price_usd"),
            cols["market_cap"].cast("double").alias("market_cap"),
            cols["volume_24h"].cast("double").alias("volume_24h"),
            cols["turnover"].cast("double").alias("turnover"),
            F.lit(None).cast("long").alias("coin_count"),
            F.lit(None).cast("long").alias("snapshot_count"),
            F.lit(None).cast("long").alias("distinct_hours"),
            F.lit(None).cast("timestamp").alias("earliest"),
            F.lit(None).cast("timestamp").alias("latest"),
        )

    top = section("top_by_market_cap", U.top_by_market_cap(latest, k))
    pegs = section("peg_candidate", U.peg_candidates(latest))
    vol = section("volume_exceeds_cap", U.volume_exceeds_cap(latest))
    return profile.unionByName(top).unionByName(pegs).unionByName(vol)


def snapshot_gap_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours inside the history without any snapshot, with failed runs logged in them."""
    t = read_tables(spark, root, "price_snapshots", "pipeline_runs")
    return U.snapshot_gaps(t["price_snapshots"], t["pipeline_runs"])


def assets_without_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Dimension rows with no price history."""
    return U.assets_without_snapshots(*_market(spark, root))


def orphan_classifications(spark: SparkSession, root: str) -> DataFrame:
    """Classification rows whose asset is not in the dimension."""
    t = read_tables(spark, root, "coin_classifications", "coins")
    return U.orphan_classifications(t["coin_classifications"], t["coins"])


def late_page_report(spark: SparkSession, root: str) -> DataFrame:
    """Pages overtaken by a page fetched later: backfills an ingest must accept."""
    return late_pages(read_tables(spark, root, "market_pages")["market_pages"])


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Hours where ledger inserts differ from the rows stored for the hour."""
    t = read_tables(spark, root, "pipeline_runs", "price_snapshots")
    return U.ledger_reconciliation(t["pipeline_runs"], t["price_snapshots"])


def ingest_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily ledger health: attempts, outcomes, rows, durations and the last error."""
    return U.ingest_run_summary(read_tables(spark, root, "pipeline_runs")["pipeline_runs"])


def shared_symbol_report(spark: SparkSession, root: str) -> DataFrame:
    """Tickers held by two or more assets, with their sorted ids."""
    return U.shared_symbols(read_tables(spark, root, "coins")["coins"])
