"""What each asset's hourly history shows over time: daily bars, swings, listing spans and flags as of each hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pegwatch import rules
from pegwatch.functions import expressions as X

HOUR_MICROS = 3_600_000_000


def daily_price_bars(snapshots: DataFrame) -> DataFrame:
    """Open, high, low and close price per asset and UTC date, with the volume and cap of the day's last snapshot.

    ``min_by`` and ``max_by`` combine before the one shuffle, so an hourly history moves as daily rows.
    """
    at = "snapshot_timestamp"
    return snapshots.groupBy("coin_id", F.to_date(at).alias("day")).agg(
        F.min_by("price_usd", at).alias("open"),
        F.max("price_usd").alias("high"),
        F.min("price_usd").alias("low"),
        F.max_by("price_usd", at).alias("close"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max_by("volume_24h", at).alias("volume_24h"),
        F.max_by("market_cap", at).alias("market_cap"),
    )


def by_time() -> Window:
    return Window.partitionBy("coin_id").orderBy(F.unix_micros("snapshot_timestamp"))


def price_before(price: Column, hours: int) -> Column:
    """``price`` of the same asset exactly ``hours`` earlier, or null: a missing hour is never bridged."""
    gap = -hours * HOUR_MICROS
    return F.max(price).over(by_time().rangeBetween(gap, gap))


def asset_volatility(snapshots: DataFrame, minimum: int = rules.LOW_HISTORY_MIN_SNAPSHOTS) -> DataFrame:
    """Per asset: spread of its hourly returns and its deepest fall from a previous high, in percent.

    Prices of 0 or less are feed glitches: they give no return and no fall and only count for ``low_history``.
    """
    price = F.when(F.col("price_usd") > 0, F.col("price_usd"))
    highest = F.max(price).over(by_time().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    steps = snapshots.select(
        "coin_id",
        (price / price_before(price, 1) - 1).alias("hourly_return"),
        (F.lit(100.0) * (1 - price / highest)).alias("fall"),
    )
    return steps.groupBy("coin_id").agg(
        F.count("hourly_return").alias("returns"),
        (F.lit(100.0) * F.stddev_samp("hourly_return")).alias("volatility_pct"),
        F.max("fall").alias("max_drawdown_pct"),
        X.low_history_flag(F.count(F.lit(1)), minimum).alias("low_history"),
    )


def reported_figures_check(snapshots: DataFrame, cap_tolerance: float = rules.CAP_TOLERANCE) -> DataFrame:
    """Per asset: how far reported 24-hour changes and market caps are from the stored prices and supply.

    A change is compared where the asset has a price above 0 exactly 24 hours earlier. A cap is off when it
    differs from price times supply by more than ``cap_tolerance`` of that product.
    """
    earlier = price_before(F.when(F.col("price_usd") > 0, F.col("price_usd")), 24)
    own_change = F.lit(100.0) * (F.col("price_usd") / earlier - 1)
    product = F.col("price_usd") * F.col("circulating_supply")
    gaps = snapshots.select(
        "coin_id",
        F.abs(F.col("price_change_pct_24h") - own_change).alias("change_gap"),
        (product > 0).alias("has_cap"),
        (F.abs(F.col("market_cap") - product) > F.lit(cap_tolerance) * product).alias("cap_off"),
    )
    return gaps.groupBy("coin_id").agg(
        F.count("change_gap").alias("changes_compared"),
        F.avg("change_gap").alias("avg_change_gap"),
        F.max("change_gap").alias("max_change_gap"),
        F.count_if("has_cap").alias("caps_compared"),
        F.count_if(F.col("has_cap") & F.col("cap_off")).alias("caps_off"),
    )


def numbered_hours(snapshots: DataFrame) -> DataFrame:
    """The distinct stored hours, numbered in time order, with the newest one marked."""
    at = "snapshot_timestamp"
    return snapshots.select(at).distinct().select(
        at,
        F.row_number().over(Window.orderBy(at)).alias("hour_no"),
        F.lead(at).over(Window.orderBy(at)).isNull().alias("newest"),
    )


def asset_listing_spans(snapshots: DataFrame) -> DataFrame:
    """Each asset's unbroken runs of snapshots, one row per run.

    Hours are numbered by the distinct stored hours of all assets, so an hour that no asset has (a missed ingest)
    breaks no run. Within a run, the hour's number and the row's number in its asset rise together. There are at
    most 8,784 distinct hours a year, so numbering them takes one small task and they are broadcast.
    """
    at = "snapshot_timestamp"
    rows = snapshots.select("coin_id", at).join(F.broadcast(numbered_hours(snapshots)), at)
    run = F.col("hour_no") - F.row_number().over(Window.partitionBy("coin_id").orderBy("hour_no"))
    return rows.withColumn("run", run).groupBy("coin_id", "run").agg(
        F.min(at).alias("span_start"),
        F.max(at).alias("span_end"),
        F.count(F.lit(1)).alias("snapshots"),
        F.bool_or("newest").alias("still_listed"),
    ).drop("run")


def quality_flag_history(coins: DataFrame, snapshots: DataFrame, classes: DataFrame,
                         days: int = rules.RECENT_LISTING_DAYS,
                         minimum: int = rules.LOW_HISTORY_MIN_SNAPSHOTS, keep: tuple[str, ...] = ()) -> DataFrame:
    """The five quality flags of every stored snapshot of a known asset, judged as of that hour.

    Columns of ``snapshots`` named in ``keep`` follow the flags.

    Turnover covers every asset that is not a stablecoin. The currently stored tier applies to all of history.
    Rows are numbered per asset first, and both joins reuse that shuffle.
    """
    at = "snapshot_timestamp"
    numbered = snapshots.select(
        "coin_id", at, *dict.fromkeys(("price_usd", "market_cap", "volume_24h", *keep)),
        F.row_number().over(Window.partitionBy("coin_id").orderBy(at)).alias("n_so_far"),
    )
    known = numbered.join(coins.select("coin_id", "first_seen_at"), "coin_id").join(
        classes.select("coin_id", "tier"), "coin_id", "left"
    )
    return known.select(
        "coin_id", at, *market_flags(),
        X.recent_listing_flag("first_seen_at", F.col(at), days).alias("flag_recent_listing"),
        X.low_history_flag("n_so_far", minimum).alias("flag_low_history"),
        *keep,
    )


def market_flags(tier: str = "tier") -> list[Column]:
    """The flags that a snapshot's own values decide: depeg, extreme and high turnover, over all assets."""
    scope = rules.SCOPE_NON_STABLE
    return [
        X.depeg_flag(tier).alias("flag_stablecoin_depeg"),
        X.extreme_turnover_flag(tier, scope=scope).alias("flag_extreme_turnover"),
        X.high_turnover_flag(tier, scope=scope).alias("flag_high_turnover"),
    ]
