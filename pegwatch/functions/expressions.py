"""Column expressions of the tier, turnover, flag and peg rules.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Comparisons are in double precision, as the rules are defined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pegwatch import rules


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_flag(condition: Column) -> Column:
    """1 where ``condition`` is true, else 0; a null condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def stored_tier(tier: str | Column = "tier") -> Column:
    """The stored tier, or ``UNCLASSIFIED`` when there is none."""
    return F.coalesce(_col(tier), F.lit(rules.UNCLASSIFIED))


def tier_display(tier: str | Column = "tier", rank: str | Column = "market_cap_rank",
                 large_cap_rank: int = rules.LARGE_CAP_RANK,
                 mid_cap_rank: int = rules.MID_CAP_RANK) -> Column:
    """Displayed tier: stored Tier 1 or Tier S first, then by market-cap rank."""
    tier, rank = _col(tier), _col(rank)
    return (
        F.when(tier == rules.TIER_1, F.lit(rules.TIER_1_DISPLAY))
        .when(tier == rules.TIER_S, F.lit(rules.TIER_S_DISPLAY))
        .when(rank <= large_cap_rank, F.lit(rules.TIER_2_DISPLAY))
        .when(rank <= mid_cap_rank, F.lit(rules.TIER_3_DISPLAY))
        .otherwise(F.lit(rules.TIER_4_DISPLAY))
    )


def risk_color(tier: str | Column = "tier", rank: str | Column = "market_cap_rank",
               large_cap_rank: int = rules.LARGE_CAP_RANK,
               mid_cap_rank: int = rules.MID_CAP_RANK) -> Column:
    """Risk colour of the displayed tier: green, yellow or red."""
    tier, rank = _col(tier), _col(rank)
    return (
        F.when(tier.isin(rules.TIER_1, rules.TIER_S), F.lit(rules.GREEN))
        .when(rank <= large_cap_rank, F.lit(rules.GREEN))
        .when(rank <= mid_cap_rank, F.lit(rules.YELLOW))
        .otherwise(F.lit(rules.RED))
    )


def tier_sort_key(display: str | Column = "tier_display") -> Column:
    """Position of a displayed tier in the order Tier 1, S, 2, 3, 4."""
    return F.array_position(F.array(*[F.lit(t) for t in rules.TIER_DISPLAY_ORDER]), _col(display))


def turnover_ratio(volume: str | Column = "volume_24h", cap: str | Column = "market_cap") -> Column:
    """Volume over market cap where the cap is positive, else null."""
    volume, cap = _col(volume), _col(cap)
    return F.when(cap > 0, F.try_divide(volume, cap))


def audit_turnover(volume: str | Column = "volume_24h", cap: str | Column = "market_cap") -> Column:
    """Volume over cap as the audit shows it: 0 for a zero cap, null for a null volume."""
    volume, cap = _col(volume), _col(cap)
    return F.when(volume.isNull(), F.lit(None).cast("double")).when(cap == 0, F.lit(0.0)).otherwise(
        F.try_divide(volume, cap)
    )


def depeg_flag(tier: str | Column = "tier", price: str | Column = "price_usd",
               tolerance: float = rules.DEPEG_TOLERANCE) -> Column:
    """1 for a Tier S asset priced more than ``tolerance`` away from 1.0."""
    return as_flag((_col(tier) == rules.TIER_S) & (F.abs(_col(price) - F.lit(1.0)) > F.lit(tolerance)))


def _turnover_scope(stored: Column, scope: str) -> Column:
    if scope == rules.SCOPE_CLASSIFIED:
        # Only assets with a stored tier other than Tier S; unclassified never fire.
        return stored.isNotNull() & (stored != rules.TIER_S)
    if scope == rules.SCOPE_NON_STABLE:
        return ~stored.eqNullSafe(F.lit(rules.TIER_S))
    raise ValueError(f"unknown turnover scope {scope!r}")


def extreme_turnover_flag(tier: str | Column = "classified_tier", cap: str | Column = "market_cap",
                          volume: str | Column = "volume_24h",
                          multiple: float = rules.EXTREME_TURNOVER_MULTIPLE,
                          scope: str = rules.SCOPE_CLASSIFIED) -> Column:
    """1 when volume exceeds ``multiple`` times a positive cap, within ``scope``.

    ``tier`` is the stored tier, null for an unclassified asset.
    """
    cap, volume = _col(cap), _col(volume)
    return as_flag(_turnover_scope(_col(tier), scope) & (cap > 0) & (volume > F.lit(multiple) * cap))


def high_turnover_flag(tier: str | Column = "classified_tier", cap: str | Column = "market_cap",
                       volume: str | Column = "volume_24h",
                       low: float = rules.HIGH_TURNOVER_MULTIPLE,
                       high: float = rules.EXTREME_TURNOVER_MULTIPLE,
                       scope: str = rules.SCOPE_CLASSIFIED) -> Column:
    """1 when ``low * cap < volume <= high * cap`` for a positive cap, within ``scope``."""
    cap, volume = _col(cap), _col(volume)
    return as_flag(
        _turnover_scope(_col(tier), scope)
        & (cap > 0)
        & (volume > F.lit(low) * cap)
        & (volume <= F.lit(high) * cap)
    )


def recent_listing_flag(first_seen: str | Column, as_of: Column,
                        days: int = rules.RECENT_LISTING_DAYS) -> Column:
    """1 when first seen less than ``days`` days (fractional) before ``as_of``."""
    return as_flag(_col(first_seen) > as_of - F.make_dt_interval(F.lit(days)))


def low_history_flag(n_snapshots: str | Column = "n_snapshots",
                     minimum: int = rules.LOW_HISTORY_MIN_SNAPSHOTS) -> Column:
    """1 when the asset has fewer than ``minimum`` snapshots in total."""
    return as_flag(_col(n_snapshots) < minimum)


def flag_labels(depeg: str | Column = "flag_stablecoin_depeg",
                extreme: str | Column = "flag_extreme_turnover",
                high: str | Column = "flag_high_turnover",
                recent: str | Column = "flag_recent_listing",
                low: str | Column = "flag_low_history") -> Column:
    """Active flag labels joined with ", ", or "" when none is active."""
    flags = [depeg, extreme, high, recent, low]
    parts = [F.when(_col(f) == 1, F.lit(label)) for f, label in zip(flags, rules.FLAG_LABELS)]
    return F.concat_ws(", ", *parts)


def stablecoin_note(avg: str | Column = "avg_p", low: str | Column = "min_p",
                    high: str | Column = "max_p", n: str | Column = "n_snapshots") -> Column:
    """Evidence text of a detected stablecoin, prices fixed to four decimals."""
    return F.format_string(
        "Avg $%.4f, range [%.4f, %.4f], %d snapshots", _col(avg), _col(low), _col(high), _col(n)
    )


def deviation_pct(price: str | Column = "price_usd") -> Column:
    """Signed deviation from one dollar, in percent."""
    return (_col(price) - F.lit(1.0)) * F.lit(100.0)


def peg_status(deviation: str | Column = "deviation_pct", off_peg: float = rules.OFF_PEG_PCT,
               drift: float = rules.DRIFT_PCT) -> Column:
    """Healthy, Drift or Off-peg from a deviation in percent."""
    size = F.abs(_col(deviation))
    return (
        F.when(size > off_peg, F.lit(rules.OFF_PEG))
        .when(size > drift, F.lit(rules.DRIFT))
        .otherwise(F.lit(rules.HEALTHY))
    )


def regex_match(value: str | Column, pattern: str) -> Column:
    """Case-insensitive (Unicode) search of a Java regular expression; null never matches."""
    return F.coalesce(_col(value).rlike("(?iu)" + pattern), F.lit(False))
