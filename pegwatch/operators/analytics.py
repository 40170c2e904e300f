"""The asset analytics view: latest market data, history, tier, turnover and flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pegwatch import rules, schemas
from pegwatch.functions import expressions as X

MARKET = ["price_usd", "market_cap", "volume_24h", "price_change_pct_24h", "market_cap_rank",
          "circulating_supply"]

ANALYTICS_COLUMNS = [
    "coin_id", "symbol", "name", "image_url", "first_seen_at",
    "latest_snapshot", *MARKET,
    "n_snapshots", "first_snapshot", "min_price_7d", "max_price_7d", "avg_price_7d",
    "tier", "classification_source", "classification_notes",
    "tier_display", "risk_color", "turnover_ratio",
    *rules.FLAG_COLUMNS,
]

DEFAULT_VIEW = "v_coin_analytics"


def latest_per_asset(snapshots: DataFrame) -> DataFrame:
    """Each asset's own newest snapshot, however old.

    ``max_by`` of each column on the timestamp picks the newest row in one
    partially aggregated hash ``groupBy``, with no self-join. Timestamps are
    unique per asset, so every column comes from the same row; a null value
    at the newest row stays null.
    """
    values = [c for c in schemas.SNAPSHOT_COLUMNS if c not in ("coin_id", "snapshot_timestamp")]
    return snapshots.groupBy("coin_id").agg(
        F.max("snapshot_timestamp").alias("snapshot_timestamp"),
        *[F.max_by(c, "snapshot_timestamp").alias(c) for c in values],
    )


def history_stats(snapshots: DataFrame) -> DataFrame:
    """Per asset over all history: count, first and last time, min, max and mean price."""
    return snapshots.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.min("snapshot_timestamp").alias("first_snapshot"),
        F.max("snapshot_timestamp").alias("last_snapshot"),
        F.min("price_usd").alias("min_price"),
        F.max("price_usd").alias("max_price"),
        F.avg("price_usd").alias("avg_price"),
    )


def latest_and_history(snapshots: DataFrame) -> DataFrame:
    """Newest snapshot and all-history statistics per asset, in one hash aggregation."""
    return snapshots.groupBy("coin_id").agg(
        F.max("snapshot_timestamp").alias("latest_snapshot"),
        *[F.max_by(c, "snapshot_timestamp").alias(c) for c in MARKET],
        F.count(F.lit(1)).alias("n_snapshots"),
        F.min("snapshot_timestamp").alias("first_snapshot"),
        F.min("price_usd").alias("min_price_7d"),
        F.max("price_usd").alias("max_price_7d"),
        F.avg("price_usd").alias("avg_price_7d"),
    )


def with_tiers(df: DataFrame, tier_col: str = "classified_tier") -> DataFrame:
    """Add tier, tier_display and risk_color from the stored tier and the rank."""
    return df.withColumns(
        {
            "tier": X.stored_tier(tier_col),
            "tier_display": X.tier_display(tier_col, "market_cap_rank"),
            "risk_color": X.risk_color(tier_col, "market_cap_rank"),
        }
    )


def with_flags(df: DataFrame, as_of: Column, scope: str = rules.SCOPE_CLASSIFIED,
               tier_col: str = "classified_tier") -> DataFrame:
    """Add turnover_ratio and the five 0/1 quality flags."""
    return df.withColumns(
        {
            "turnover_ratio": X.turnover_ratio(),
            "flag_stablecoin_depeg": X.depeg_flag(tier_col),
            "flag_extreme_turnover": X.extreme_turnover_flag(tier_col, scope=scope),
            "flag_high_turnover": X.high_turnover_flag(tier_col, scope=scope),
            "flag_recent_listing": X.recent_listing_flag("first_seen_at", as_of),
            "flag_low_history": X.low_history_flag("n_snapshots"),
        }
    )


def asset_analytics(coins: DataFrame, snapshots: DataFrame, classes: DataFrame, as_of: Column,
                    scope: str = rules.SCOPE_CLASSIFIED) -> DataFrame:
    """The 28-column analytics view, one row per stored asset that has a snapshot.

    One aggregation over the history gives both the newest snapshot and the
    history statistics; the dimension joins it (inner) and the stored
    classifications join left, so classifications of unknown ids are ignored.
    """
    stats = latest_and_history(snapshots)
    cls = classes.select(
        "coin_id",
        F.col("tier").alias("classified_tier"),
        "classification_source",
        F.col("notes").alias("classification_notes"),
    )
    joined = (
        coins.select("coin_id", "symbol", "name", "image_url", "first_seen_at")
        .join(stats, "coin_id", "inner")
        .join(cls, "coin_id", "left")
        .select(
            "coin_id", "symbol", "name", "image_url", "first_seen_at",
            "latest_snapshot",
            *MARKET,
            "n_snapshots", "first_snapshot", "min_price_7d", "max_price_7d", "avg_price_7d",
            "classified_tier", "classification_source", "classification_notes",
        )
    )
    return with_flags(with_tiers(joined), as_of, scope).select(*ANALYTICS_COLUMNS)


def publish_analytics(analytics: DataFrame, name: str = DEFAULT_VIEW) -> DataFrame:
    """Register the analytics view under ``name`` for SQL users and return it."""
    analytics.createOrReplaceTempView(name)
    return analytics.sparkSession.table(name)
