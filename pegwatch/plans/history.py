"""Jobs over the hourly price history of a folder of stored tables (``<root>/<table>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pegwatch.operators import history as H
from pegwatch.operators import market as M
from pegwatch.sources.tables import read_tables


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_tables(spark, root, "price_snapshots")["price_snapshots"]


def daily_price_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily open, high, low and close price of every asset, for charts and long-term comparison."""
    return H.daily_price_bars(_snapshots(spark, root))


def asset_volatility(spark: SparkSession, root: str) -> DataFrame:
    """How much each asset's price swings, marked where thin history makes that unreliable."""
    return H.asset_volatility(_snapshots(spark, root))


def reported_figures_check(spark: SparkSession, root: str) -> DataFrame:
    """How far the feed's own change and cap figures agree with the stored prices and supply."""
    return H.reported_figures_check(_snapshots(spark, root))


def asset_listing_spans(spark: SparkSession, root: str) -> DataFrame:
    """When each asset was listed, dropped out and came back."""
    return H.asset_listing_spans(_snapshots(spark, root))


def quality_flag_history(spark: SparkSession, root: str) -> DataFrame:
    """The five quality flags of every asset at every stored hour, to show when a warning began and ended."""
    t = read_tables(spark, root, "coins", "price_snapshots", "coin_classifications")
    return H.quality_flag_history(t["coins"], t["price_snapshots"], t["coin_classifications"])


def market_index(spark: SparkSession, root: str) -> DataFrame:
    """How the market as a whole moved, undistorted by assets that enter or leave the listing."""
    return M.market_index(_snapshots(spark, root))


def closest_commodity(spark: SparkSession, root: str) -> DataFrame:
    """The registry asset that each other asset follows most closely: finds copies that count twice in totals."""
    t = read_tables(spark, root, "price_snapshots", "commodity_registry")
    return M.closest_commodity(t["price_snapshots"], t["commodity_registry"])


def flag_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Whether the quality flags tell anything: price moves and drop-outs in the day after each."""
    t = read_tables(spark, root, "coins", "price_snapshots", "coin_classifications")
    return M.flag_outcomes(t["coins"], t["price_snapshots"], t["coin_classifications"])
