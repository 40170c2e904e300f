"""Reports over the analytics view and the price history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pegwatch import rules
from pegwatch.functions import expressions as X


def _share(part: Column, total: Column) -> Column:
    """100 * part / total, and 0 when the total is 0."""
    return F.when(total == 0, F.lit(0.0)).otherwise(F.coalesce(F.try_divide(part, total) * 100.0, F.lit(0.0)))


def market_summary(analytics: DataFrame, symbol: str = rules.DOMINANCE_SYMBOL) -> DataFrame:
    """One row over all view rows: cap, volume, count, freshness and one ticker's cap share."""
    agg = analytics.agg(
        F.coalesce(F.sum("market_cap"), F.lit(0.0)).alias("total_market_cap"),
        F.coalesce(F.sum("volume_24h"), F.lit(0.0)).alias("total_volume_24h"),
        F.count(F.lit(1)).alias("coin_count"),
        F.max("latest_snapshot").alias("data_freshness"),
        F.coalesce(F.sum(F.when(F.col("symbol") == symbol, F.col("market_cap"))), F.lit(0.0)).alias("s_cap"),
    )
    return agg.select(
        "total_market_cap", "total_volume_24h", "coin_count", "data_freshness",
        _share(F.col("s_cap"), F.col("total_market_cap")).alias("btc_dominance"),
    )


def tier_counts(analytics: DataFrame, by_count: bool = False) -> DataFrame:
    """Assets per displayed tier; ordered by label, or by count descending then label."""
    counts = analytics.groupBy("tier_display").agg(F.count(F.lit(1)).alias("coins"))
    if by_count:
        return counts.orderBy(F.col("coins").desc(), "tier_display")
    return counts.orderBy("tier_display")


def flag_counts(analytics: DataFrame) -> DataFrame:
    """Six rows: assets raising each flag (zeros included) and their sum, ``total_flags``."""
    sums = analytics.agg(*[F.coalesce(F.sum(f), F.lit(0)).cast("long").alias(f) for f in rules.FLAG_COLUMNS])
    with_total = sums.withColumn("total_flags", sum((F.col(f) for f in rules.FLAG_COLUMNS), F.lit(0)).cast("long"))
    names = rules.FLAG_COLUMNS + ["total_flags"]
    return with_total.unpivot([], names, "flag", "assets")


def flag_counts_by_tier(analytics: DataFrame) -> DataFrame:
    """Assets and flag counts per displayed tier."""
    short = ["depeg", "extreme_turnover", "high_turnover", "recent_listing", "low_history"]
    return analytics.groupBy("tier_display").agg(
        F.count(F.lit(1)).alias("assets"),
        *[F.sum(f).cast("long").alias(s) for f, s in zip(rules.FLAG_COLUMNS, short)],
    )


def tier_market_share(analytics: DataFrame) -> DataFrame:
    """Cap and volume per displayed tier, with the tier's share of the total cap."""
    per_tier = analytics.groupBy("tier_display").agg(
        F.count(F.lit(1)).alias("assets"),
        F.sum("market_cap").alias("market_cap"),
        F.coalesce(F.sum("volume_24h"), F.lit(0.0)).alias("volume_24h"),
    )
    total = analytics.agg(F.coalesce(F.sum("market_cap"), F.lit(0.0))).scalar()
    return per_tier.withColumn("cap_share_pct", _share(F.col("market_cap"), total))


def history_window(snapshots: DataFrame, as_of: Column, coin_ids: list[str] | None = None,
                   days: int = rules.HISTORY_DAYS) -> DataFrame:
    """Price, volume and cap from ``as_of - days`` (inclusive) onward, in no order.

    There is no upper bound. The start also bounds ``snapshot_date`` when the
    input carries it, so partitions before the window are never read.
    """
    start = as_of - F.make_dt_interval(F.lit(days))
    rows = snapshots.filter(F.col("snapshot_timestamp") >= start)
    if "snapshot_date" in snapshots.columns:
        rows = rows.filter(F.col("snapshot_date") >= F.to_date(start))
    if coin_ids is not None:
        rows = rows.filter(F.col("coin_id").isin(list(coin_ids)))
    return rows.select("coin_id", "snapshot_timestamp", "price_usd", "volume_24h", "market_cap")


def price_history(snapshots: DataFrame, as_of: Column, coin_ids: list[str] | None = None,
                  days: int = rules.HISTORY_DAYS) -> DataFrame:
    """The rows of ``history_window`` by asset, oldest first."""
    return history_window(snapshots, as_of, coin_ids, days).orderBy("coin_id", "snapshot_timestamp")


def window_price_stats(history: DataFrame) -> DataFrame:
    """High, low, mean and count of each asset's rows in a history window."""
    return history.groupBy("coin_id").agg(
        F.max("price_usd").alias("high"),
        F.min("price_usd").alias("low"),
        F.avg("price_usd").alias("avg_price"),
        F.count(F.lit(1)).alias("snapshots"),
    )


def top_by_rank(analytics: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best market-cap ranks (nulls last, then coin_id), with cap in billions."""
    return (
        analytics.orderBy(F.col("market_cap_rank").asc_nulls_last(), "coin_id")
        .limit(k)
        .select("coin_id", "market_cap_rank", "symbol", "name", "market_cap",
                (F.col("market_cap") / 1e9).alias("mcap_b"), "tier_display")
    )


def depegged_report(analytics: DataFrame) -> DataFrame:
    """Depegged stablecoins, furthest from one dollar first."""
    return (
        analytics.filter(F.col("flag_stablecoin_depeg") == 1)
        .select("coin_id", "symbol", "name", "price_usd",
                (F.abs(F.col("price_usd") - 1.0) * 100.0).alias("deviation_pct"))
        .orderBy(F.col("deviation_pct").desc(), "coin_id")
    )


def asset_label() -> Column:
    """'#<rank> <name> (<symbol>)', with '?' for a null rank and 'None' for a null name."""
    return F.concat(
        F.lit("#"), F.coalesce(F.col("market_cap_rank").cast("string"), F.lit("?")), F.lit(" "),
        F.coalesce(F.col("name"), F.lit("None")), F.lit(" ("), F.coalesce(F.col("symbol"), F.lit("None")),
        F.lit(")"),
    )


def asset_directory(analytics: DataFrame) -> DataFrame:
    """Every asset with a display label, by rank (nulls last), then coin_id."""
    return analytics.select("coin_id", "market_cap_rank", asset_label().alias("label")).orderBy(
        F.col("market_cap_rank").asc_nulls_last(), "coin_id"
    )


def search_assets(analytics: DataFrame, pattern: str) -> DataFrame:
    """Rows whose name or symbol contains a case-insensitive regex match; '' keeps all."""
    if pattern == "":
        return analytics
    return analytics.filter(X.regex_match("name", pattern) | X.regex_match("symbol", pattern))


def peg_status(analytics: DataFrame) -> DataFrame:
    """Signed deviation and peg status of every Tier S asset, by rank (nulls last)."""
    rows = analytics.filter(F.col("tier_display") == rules.TIER_S_DISPLAY).withColumn(
        "deviation_pct", X.deviation_pct()
    )
    return rows.select(
        "coin_id", "symbol", "name", "price_usd", "market_cap", "market_cap_rank", "deviation_pct",
        X.peg_status().alias("status"),
    ).orderBy(F.col("market_cap_rank").asc_nulls_last(), "coin_id")


def asset_detail(analytics: DataFrame, coin_ids: list[str]) -> DataFrame:
    """Current price, 24-hour change and displayed tier of the chosen assets."""
    return analytics.filter(F.col("coin_id").isin(list(coin_ids))).select(
        "coin_id", "price_usd", "price_change_pct_24h", "tier_display"
    )


def browse_by_tier(analytics: DataFrame, pattern: str = "") -> DataFrame:
    """Search matches in tier order 1, S, 2, 3, 4, then by rank, with each tier's size and flags."""
    rows = search_assets(analytics, pattern)
    sizes = rows.groupBy("tier_display").agg(F.count(F.lit(1)).alias("tier_size"))
    # At most five displayed tiers: the size table is bounded by the rules.
    joined = rows.join(F.broadcast(sizes), "tier_display")
    return joined.select(
        "coin_id", "tier_display", "tier_size", "market_cap_rank", "symbol", "name", "price_usd",
        "price_change_pct_24h", "market_cap", "volume_24h", "turnover_ratio",
        X.flag_labels().alias("flags"),
    ).orderBy(X.tier_sort_key(), F.col("market_cap_rank").asc_nulls_last(), "coin_id")


def hourly_market_summary(snapshots: DataFrame, coins: DataFrame,
                          symbol: str = rules.DOMINANCE_SYMBOL) -> DataFrame:
    """Totals per snapshot hour: cap, volume, rows and one ticker's cap share.

    The ticker's ids come from the dimension (a filtered, usually tiny set)
    and mark the rows before one partially aggregated ``groupBy`` per hour,
    so a crowded hour costs one partial row per task.
    """
    ids = coins.filter(F.col("symbol") == symbol).select("coin_id").distinct().withColumn("is_s", F.lit(True))
    marked = snapshots.select("coin_id", "snapshot_timestamp", "market_cap", "volume_24h").join(
        ids, "coin_id", "left"
    )
    per_hour = marked.groupBy("snapshot_timestamp").agg(
        F.sum("market_cap").alias("total_market_cap"),
        F.coalesce(F.sum("volume_24h"), F.lit(0.0)).alias("total_volume_24h"),
        F.count(F.lit(1)).alias("coin_count"),
        F.coalesce(F.sum(F.when(F.col("is_s"), F.col("market_cap"))), F.lit(0.0)).alias("s_cap"),
    )
    return per_hour.select(
        "snapshot_timestamp", "total_market_cap", "total_volume_24h", "coin_count",
        _share(F.col("s_cap"), F.col("total_market_cap")).alias("dominance_pct"),
    )


def peg_status_history(snapshots: DataFrame, classes: DataFrame) -> DataFrame:
    """Peg status of every current Tier S asset at every stored hour."""
    stable = classes.filter(F.col("tier") == rules.TIER_S).select("coin_id").distinct()
    rows = snapshots.join(stable, "coin_id", "left_semi").withColumn("deviation_pct", X.deviation_pct())
    return rows.select("coin_id", "snapshot_timestamp", "price_usd", "deviation_pct",
                       X.peg_status().alias("status"))


def peg_break_spans(snapshots: DataFrame, classes: DataFrame) -> DataFrame:
    """Each run of consecutive Off-peg snapshots of a current Tier S asset.

    Islands of consecutive rows: the difference between an asset's row
    number over all its snapshots and its row number over its Off-peg
    snapshots is constant within a run. Both windows are partitioned by
    asset, so the work spreads over assets and each partition holds at most
    one row per hour of one asset.
    """
    from pyspark.sql import Window

    history = peg_status_history(snapshots, classes)
    by_asset = Window.partitionBy("coin_id").orderBy("snapshot_timestamp")
    numbered = history.withColumn("n_all", F.row_number().over(by_asset))
    off = numbered.filter(F.col("status") == rules.OFF_PEG)
    off_order = Window.partitionBy("coin_id").orderBy("snapshot_timestamp")
    islands = off.withColumn("island", F.col("n_all") - F.row_number().over(off_order))
    return islands.groupBy("coin_id", "island").agg(
        F.min("snapshot_timestamp").alias("break_start"),
        F.max("snapshot_timestamp").alias("break_end"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max(F.abs("deviation_pct")).alias("worst_deviation_pct"),
    ).drop("island")


def price_jumps(snapshots: DataFrame, ratio: float = rules.PRICE_JUMP_RATIO) -> DataFrame:
    """Consecutive snapshots of an asset whose price moved by more than ``ratio`` (relative).

    A screen for bad ticks: a price that halves or jumps by half within one
    step, or falls to zero. ``lag`` over each asset's own history keeps the
    window partitioned by asset. A step from a zero price has no relative
    change and is reported when the new price is not zero.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("coin_id").orderBy("snapshot_timestamp")
    stepped = snapshots.select(
        "coin_id", "snapshot_timestamp", "price_usd",
        F.lag("snapshot_timestamp").over(w).alias("previous_timestamp"),
        F.lag("price_usd").over(w).alias("previous_price"),
    ).filter(F.col("previous_price").isNotNull())
    change = F.when(F.col("previous_price") != 0,
                    (F.col("price_usd") - F.col("previous_price")) / F.abs(F.col("previous_price")) * 100.0)
    jumped = stepped.withColumn("change_pct", change).filter(
        (F.abs(F.col("change_pct")) > ratio * 100.0)
        | ((F.col("previous_price") == 0) & (F.col("price_usd") != 0))
    )
    return jumped.select("coin_id", "snapshot_timestamp", "previous_timestamp", "previous_price", "price_usd",
                         "change_pct")


def turnover_alert_history(snapshots: DataFrame, low: float = rules.HIGH_TURNOVER_MULTIPLE,
                           high: float = rules.EXTREME_TURNOVER_MULTIPLE) -> DataFrame:
    """Every stored hour in which an asset traded more than ``low`` times its cap."""
    rows = snapshots.filter((F.col("market_cap") > 0) & (F.col("volume_24h") > F.lit(low) * F.col("market_cap")))
    return rows.select(
        "coin_id", "snapshot_timestamp",
        F.try_divide(F.col("volume_24h"), F.col("market_cap")).alias("turnover_ratio"),
        F.when(F.col("volume_24h") > F.lit(high) * F.col("market_cap"), F.lit("extreme"))
        .otherwise(F.lit("high")).alias("level"),
    )


def stale_assets(analytics: DataFrame, snapshots: DataFrame) -> DataFrame:
    """View rows whose newest snapshot is older than the newest hour of the whole history."""
    newest = snapshots.agg(F.max("snapshot_timestamp")).scalar()
    rows = analytics.filter(F.col("latest_snapshot") < newest)
    behind = F.floor(
        (F.unix_micros(newest) - F.unix_micros(F.col("latest_snapshot"))) / F.lit(3_600_000_000)
    ).cast("long")
    return rows.select("coin_id", "latest_snapshot", behind.alias("hours_behind"), "market_cap", "tier_display")
