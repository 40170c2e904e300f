"""Report jobs over a folder of stored tables (``<root>/<table>.parquet``).

Every job takes the session and the folder and returns a lazy DataFrame; the
analytics view is built once per job and every report is a transformation
of it that Catalyst plans as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pegwatch import rules
from pegwatch.operators import analytics as A
from pegwatch.operators import reports as R
from pegwatch.session import as_of_literal
from pegwatch.sources.tables import read_tables


def analytics_view(spark: SparkSession, root: str, as_of=None, scope: str = rules.SCOPE_CLASSIFIED) -> DataFrame:
    t = read_tables(spark, root, "coins", "price_snapshots", "coin_classifications")
    return A.asset_analytics(t["coins"], t["price_snapshots"], t["coin_classifications"],
                             as_of_literal(spark, as_of), scope)


def coin_analytics(spark: SparkSession, root: str, as_of=None, view_name: str = A.DEFAULT_VIEW) -> DataFrame:
    """The flagship view, also published as a temporary view for SQL users."""
    return A.publish_analytics(analytics_view(spark, root, as_of), view_name)


def latest_per_asset(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's own newest snapshot, however old."""
    return A.latest_per_asset(read_tables(spark, root, "price_snapshots")["price_snapshots"])


def asset_history_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per asset over all history: count, first and last time, lowest, highest and mean price."""
    return A.history_stats(read_tables(spark, root, "price_snapshots")["price_snapshots"])


def tier_assignment(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Stored tier, displayed tier and risk colour of every analysed asset."""
    return analytics_view(spark, root, as_of).select("coin_id", "tier", "tier_display", "risk_color")


def turnover_ratio(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Latest volume over a positive market cap per analysed asset."""
    return analytics_view(spark, root, as_of).select("coin_id", "turnover_ratio")


def quality_flags(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The five 0/1 quality flags per analysed asset (turnover tested for classified assets)."""
    return analytics_view(spark, root, as_of).select("coin_id", *rules.FLAG_COLUMNS)


def quality_flags_all_assets(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Flags with the turnover tests applied to every asset that is not Tier S."""
    return analytics_view(spark, root, as_of, rules.SCOPE_NON_STABLE).select("coin_id", *rules.FLAG_COLUMNS)


def flag_labels(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Readable list of each analysed asset's active flags."""
    from pegwatch.functions.expressions import flag_labels as labels

    return analytics_view(spark, root, as_of).select("coin_id", labels().alias("flags"))


def market_summary(spark: SparkSession, root: str, symbol: str = rules.REPORT_SYMBOL, as_of=None) -> DataFrame:
    """One-row market overview with the cap share of one ticker."""
    return R.market_summary(analytics_view(spark, root, as_of), symbol)


def tier_counts(spark: SparkSession, root: str, as_of=None, by_count: bool = False) -> DataFrame:
    """Analysed assets per displayed tier."""
    return R.tier_counts(analytics_view(spark, root, as_of), by_count)


def flag_counts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Assets raising each flag, and the sum of the five counts."""
    return R.flag_counts(analytics_view(spark, root, as_of))


def flag_counts_by_tier(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Assets and flag counts per displayed tier."""
    return R.flag_counts_by_tier(analytics_view(spark, root, as_of))


def tier_market_share(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Cap and volume per displayed tier with each tier's share of the total cap."""
    return R.tier_market_share(analytics_view(spark, root, as_of))


def asset_price_history(spark: SparkSession, root: str, as_of=None, coin_ids: list[str] | None = None,
                        days: int = rules.HISTORY_DAYS) -> DataFrame:
    """Price, volume and cap from seven days before ``as_of`` onward, oldest first."""
    snaps = read_tables(spark, root, "price_snapshots")["price_snapshots"]
    return R.price_history(snaps, as_of_literal(spark, as_of), coin_ids, days)


def seven_day_price_stats(spark: SparkSession, root: str, as_of=None, days: int = rules.HISTORY_DAYS) -> DataFrame:
    """High, low, mean price and count per asset over the seven-day window."""
    snaps = read_tables(spark, root, "price_snapshots")["price_snapshots"]
    return R.window_price_stats(R.history_window(snaps, as_of_literal(spark, as_of), None, days))


def top_assets_by_rank(spark: SparkSession, root: str, k: int = 10, as_of=None) -> DataFrame:
    """The ``k`` best market-cap ranks with cap in billions and tier."""
    return R.top_by_rank(analytics_view(spark, root, as_of), k)


def depegged_stablecoins(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Depegged stablecoins, furthest from one dollar first."""
    return R.depegged_report(analytics_view(spark, root, as_of))


def asset_directory(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every analysed asset with a display label, by rank."""
    return R.asset_directory(analytics_view(spark, root, as_of))


def tier_browser(spark: SparkSession, root: str, pattern: str = "", as_of=None) -> DataFrame:
    """Search matches grouped by tier with tier sizes, market figures and flag labels."""
    return R.browse_by_tier(analytics_view(spark, root, as_of), pattern)


def stablecoin_peg_status(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Signed deviation and peg status of every Tier S asset."""
    return R.peg_status(analytics_view(spark, root, as_of))


def asset_search(spark: SparkSession, root: str, pattern: str = rules.REPORT_SEARCH_PATTERN,
                 as_of=None) -> DataFrame:
    """Analysed assets whose name or ticker matches a case-insensitive regular expression."""
    return R.search_assets(analytics_view(spark, root, as_of), pattern).select(
        "coin_id", "symbol", "name", "tier_display"
    )


def asset_detail(spark: SparkSession, root: str, coin_ids: list[str] | None = None, as_of=None) -> DataFrame:
    """Detail of the chosen assets; by default, of every registry asset."""
    view = analytics_view(spark, root, as_of)
    if coin_ids is not None:
        return R.asset_detail(view, coin_ids)
    registry = read_tables(spark, root, "commodity_registry")["commodity_registry"]
    return view.join(registry.select("coin_id").distinct(), "coin_id", "left_semi").select(
        "coin_id", "price_usd", "price_change_pct_24h", "tier_display"
    )


def stale_asset_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Analysed assets whose newest snapshot is older than the newest hour, and by how much."""
    snaps = read_tables(spark, root, "price_snapshots")["price_snapshots"]
    return R.stale_assets(analytics_view(spark, root, as_of), snaps)


def hourly_market_summary(spark: SparkSession, root: str, symbol: str = rules.REPORT_SYMBOL) -> DataFrame:
    """Totals per snapshot hour with one ticker's cap share."""
    t = read_tables(spark, root, "price_snapshots", "coins")
    return R.hourly_market_summary(t["price_snapshots"], t["coins"], symbol)


def peg_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Peg status of every current stablecoin at every stored hour."""
    t = read_tables(spark, root, "price_snapshots", "coin_classifications")
    return R.peg_status_history(t["price_snapshots"], t["coin_classifications"])


def peg_break_spans(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive Off-peg snapshots of every current stablecoin: when, how long, how deep."""
    t = read_tables(spark, root, "price_snapshots", "coin_classifications")
    return R.peg_break_spans(t["price_snapshots"], t["coin_classifications"])


def price_jump_alerts(spark: SparkSession, root: str, ratio: float = rules.PRICE_JUMP_RATIO) -> DataFrame:
    """Steps between consecutive snapshots where an asset's price moved by more than half."""
    return R.price_jumps(read_tables(spark, root, "price_snapshots")["price_snapshots"], ratio)


def turnover_alert_history(spark: SparkSession, root: str) -> DataFrame:
    """Every stored hour with volume above twice the cap, graded high or extreme."""
    return R.turnover_alert_history(read_tables(spark, root, "price_snapshots")["price_snapshots"])
