"""Thresholds, labels and fixed texts of the market reliability rules.

Every threshold is also a keyword parameter of the operator that uses it;
the values here are the defaults.
"""

from __future__ import annotations

# Reporting time used when a caller gives none: the cut-off of the stored
# history. It replaces the wall clock so that results are repeatable.
DEFAULT_AS_OF = "2026-05-01 00:00:00"
AS_OF_CONF_KEY = "pegwatch.as_of"

# Stored tier values.
TIER_1 = "TIER_1_CFTC"
TIER_S = "TIER_S_STABLECOIN"
UNCLASSIFIED = "UNCLASSIFIED"

# Texts written when registry assets are seeded as Tier 1.
REGISTRY_SOURCE = "SEC/CFTC Release 33-11412"
REGISTRY_NOTE = "Classified as digital commodity, March 17 2026"

# Source text written for auto-detected stablecoins.
STABLECOIN_SOURCE = "Auto-detected: price stability over 24h"

# Displayed tiers and their risk colours, in display order.
TIER_1_DISPLAY = "Tier 1: CFTC-Classified"
TIER_S_DISPLAY = "Tier S: Stablecoin"
TIER_2_DISPLAY = "Tier 2: Large-cap Unclassified"
TIER_3_DISPLAY = "Tier 3: Mid-cap"
TIER_4_DISPLAY = "Tier 4: Small-cap"
TIER_DISPLAY_ORDER = [TIER_1_DISPLAY, TIER_S_DISPLAY, TIER_2_DISPLAY, TIER_3_DISPLAY, TIER_4_DISPLAY]
GREEN, YELLOW, RED = "green", "yellow", "red"

# Market-cap rank limits of Tier 2 and Tier 3 (inclusive).
LARGE_CAP_RANK = 50
MID_CAP_RANK = 200

# Stablecoin detection over each asset's newest rows.
DETECT_ROWS = 24
DETECT_MIN_ROWS = 3
DETECT_BAND = (0.95, 1.05)
DETECT_MEAN_BAND = (0.97, 1.03)

# Quality flags.
DEPEG_TOLERANCE = 0.03
HIGH_TURNOVER_MULTIPLE = 2.0
EXTREME_TURNOVER_MULTIPLE = 5.0
RECENT_LISTING_DAYS = 7
LOW_HISTORY_MIN_SNAPSHOTS = 24
FLAG_COLUMNS = [
    "flag_stablecoin_depeg",
    "flag_extreme_turnover",
    "flag_high_turnover",
    "flag_recent_listing",
    "flag_low_history",
]
# Readable flag labels, in the order they are listed.
FLAG_LABELS = ["Off-peg", "Extreme vol", "High vol", "New", "Low history"]

# Turnover flag scopes: "classified" tests only assets with a stored tier other
# than Tier S; "non_stable" tests every asset that is not Tier S.
SCOPE_CLASSIFIED = "classified"
SCOPE_NON_STABLE = "non_stable"

# Peg status of stablecoins, by absolute deviation from 1.0 in percent.
OFF_PEG_PCT = 3.0
DRIFT_PCT = 1.0
HEALTHY, DRIFT, OFF_PEG = "Healthy", "Drift", "Off-peg"

# Price band of the audit's peg-candidate screen (inclusive).
PEG_CANDIDATE_BAND = (0.95, 1.05)

# Relative change between consecutive snapshots of an asset that is reported as a price jump.
PRICE_JUMP_RATIO = 0.5

# Share of price times supply by which a reported market cap may differ from it.
CAP_TOLERANCE = 0.01
MIN_COMMON_HOURS = 24  # hours in which two assets must both have a return to be compared

# History window of the price drill-down.
HISTORY_DAYS = 7

# Ticker whose share of market cap the summary operators report by default.
DOMINANCE_SYMBOL = "BTC"

# Settings of the packaged report jobs over a table folder: the ticker whose
# cap share they show, and the search of the asset browser (dollar-named assets).
REPORT_SYMBOL = "AUR"
REPORT_SEARCH_PATTERN = "usd|dollar|σig"

# Page validation statuses.
PAGE_OK, PAGE_EMPTY, PAGE_INVALID = "ok", "empty", "invalid"

# Record rejection reasons, in the order they are tested.
MISSING_ID, MISSING_PRICE, MISSING_MARKET_CAP = "missing_id", "missing_price", "missing_market_cap"

# Ledger statuses.
RUN_SUCCESS, RUN_FAILED = "success", "failed"
