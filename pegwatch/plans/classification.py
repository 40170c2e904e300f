"""Classification jobs: registry seeding, stablecoin detection and the refresh."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pegwatch import rules
from pegwatch.operators import analytics as A
from pegwatch.operators import classify as C
from pegwatch.operators import reports as R
from pegwatch.session import as_of_literal, checkpointed, work_dir
from pegwatch.sources.store import MarketStore
from pegwatch.sources.tables import read_tables, table_path


def _inputs(spark: SparkSession, root: str):
    return read_tables(spark, root, "price_snapshots", "coin_classifications", "commodity_registry", "coins")


def last_24_snapshots(spark: SparkSession, root: str, n: int = rules.DETECT_ROWS) -> DataFrame:
    """Each asset's 24 newest snapshots, numbered newest first."""
    return C.last_n_snapshots(_inputs(spark, root)["price_snapshots"], n)


def detect_stablecoins(spark: SparkSession, root: str) -> DataFrame:
    """Assets whose 24 newest prices pass the stablecoin test."""
    return C.detect_stablecoins(_inputs(spark, root)["price_snapshots"])


def stablecoin_notes(spark: SparkSession, root: str) -> DataFrame:
    """Evidence text of each detected stablecoin."""
    return C.stablecoin_notes(detect_stablecoins(spark, root))


def seed_commodity_tier(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The classification table with every registry id set to Tier 1."""
    t = _inputs(spark, root)
    return C.seed_registry(t["coin_classifications"], t["commodity_registry"], as_of_literal(spark, as_of))


def merge_stablecoin_tier(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The classification table with detected stablecoins upserted, Tier 1 kept."""
    t = _inputs(spark, root)
    detected = C.detect_stablecoins(t["price_snapshots"])
    return C.upsert_stablecoins(t["coin_classifications"], detected, as_of_literal(spark, as_of))


def refreshed_classifications(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Registry seeded, then detected stablecoins merged (not written)."""
    t = _inputs(spark, root)
    return C.refresh_classifications(t["price_snapshots"], t["coin_classifications"],
                                     t["commodity_registry"], as_of_literal(spark, as_of))


def classification_counts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Registry ids seeded, stablecoins detected and classified rows after a refresh."""
    t = _inputs(spark, root)
    as_of_col = as_of_literal(spark, as_of)
    detected = checkpointed(C.detect_stablecoins(t["price_snapshots"]))  # read twice below
    seeded = C.seed_registry(t["coin_classifications"], t["commodity_registry"], as_of_col)
    return C.classification_counts(t["commodity_registry"], detected, C.upsert_stablecoins(seeded, detected, as_of_col))


def classification_changes(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Ids a refresh adds, and ids whose tier, source or notes it changes."""
    t = _inputs(spark, root)
    return C.classification_changes(t["coin_classifications"], refreshed_classifications(spark, root, as_of))


def rolling_stablecoin_detection(spark: SparkSession, root: str) -> DataFrame:
    """Assets the stablecoin test detects at the end of each day."""
    return C.rolling_detection(_inputs(spark, root)["price_snapshots"])


@dataclass
class MigrationResult:
    """Outputs of one classification refresh."""

    classifications: DataFrame
    analytics: DataFrame
    counts: DataFrame
    tier_counts: DataFrame
    flag_counts: DataFrame
    depegged: DataFrame


def run_reliability_migration(store: MarketStore, as_of, view_name: str = A.DEFAULT_VIEW) -> MigrationResult:
    """Refresh the classifications in ``store``, publish the view and write the reports.

    The refreshed table is written as a new version (the version being read
    is never overwritten); the analytics view over it is registered as
    ``view_name``; the four reports are written next to it as tables.
    """
    spark = store.spark
    as_of_col = as_of_literal(spark, as_of)
    snaps, classes = store.read("price_snapshots"), store.read("coin_classifications")
    registry, coins = store.read("commodity_registry"), store.read("coins")
    detected = checkpointed(C.detect_stablecoins(snaps))  # the refresh and the counts share one pass over the history
    refreshed = C.upsert_stablecoins(C.seed_registry(classes, registry, as_of_col), detected, as_of_col)
    store.write_version("coin_classifications", refreshed)
    written = store.read("coin_classifications")
    # The four reports share one materialised view instead of recomputing it.
    view = A.publish_analytics(checkpointed(A.asset_analytics(coins, snaps, written, as_of_col)), view_name)
    reports = {
        "classification_counts": C.classification_counts(registry, detected, written),
        "tier_counts": R.tier_counts(view),
        "flag_counts": R.flag_counts(view),
        "depegged_stablecoins": R.depegged_report(view),
    }
    for name, df in reports.items():
        df.write.mode("errorifexists").parquet(f"{store.root}/reports/{name}-v{store.latest_version('coin_classifications'):06d}")
    return MigrationResult(written, view, *reports.values())


def reliability_migration(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Run the refresh over the tables of ``root`` into a new store; return the new table."""
    store = MarketStore(spark, work_dir(spark, "reliability-migration"))
    store.attach_all({name: table_path(root, name) for name in
                      ["coins", "price_snapshots", "coin_classifications", "commodity_registry"]})
    return run_reliability_migration(store, as_of).classifications
