"""Hourly market totals kept current by the ingest stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pegwatch import rules
from pegwatch.operators import reports as R
from pegwatch.sources.store import MarketStore

SUMMARY_TABLE = "hourly_market_summary"
SUMMARY = T.StructType(
    [
        T.StructField("snapshot_timestamp", T.TimestampType()),
        T.StructField("total_market_cap", T.DoubleType()),
        T.StructField("total_volume_24h", T.DoubleType()),
        T.StructField("coin_count", T.LongType()),
        T.StructField("dominance_pct", T.DoubleType()),
    ]
)
# The assets that the summary counted under the reported ticker.
COUNTED_TABLE = "summary_ticker_assets"
COUNTED = T.StructType([T.StructField("coin_id", T.StringType())])


class HourlySummaryHook:
    """Refresh the summary rows of the hours a micro-batch can change.

    Those are the hours of its valid records (late pages included: there is
    no watermark) and every hour of an asset whose ticker moved to or from
    the reported one. Each refresh recomputes those hours from the stored
    rows, so a repeated micro-batch never counts twice. The assets counted under
    the ticker are stored after the summary and compared with the current ones,
    so a change is still seen if a stop came between. The first micro-batch
    builds the table over the whole history.
    """

    def __init__(self, symbol: str = rules.DOMINANCE_SYMBOL):
        self.symbol = symbol

    def register(self, store: MarketStore) -> None:
        store.schemas.setdefault(SUMMARY_TABLE, SUMMARY)
        store.schemas.setdefault(COUNTED_TABLE, COUNTED)

    def __call__(self, store: MarketStore, pages: DataFrame, result) -> None:
        self.register(store)
        snaps, coins = store.read("price_snapshots"), store.read("coins")
        counted = coins.where(F.col("symbol") == self.symbol).select("coin_id")
        if store.latest_version(COUNTED_TABLE) == 0:
            store.write_version(SUMMARY_TABLE, R.hourly_market_summary(snaps, coins, self.symbol))
            store.write_version(COUNTED_TABLE, counted)
            return
        if result.valid is None:
            return
        hours = result.valid.select(F.date_trunc("hour", "fetched_at").alias("snapshot_timestamp")).distinct()
        bounds = hours.agg(F.min("snapshot_timestamp").alias("lo"), F.max("snapshot_timestamp").alias("hi")).first()
        # Only the date folders of the hours this micro-batch can write are read.
        near = store.read_snapshots_between(bounds.lo, bounds.hi)
        before = store.read(COUNTED_TABLE)
        moved = counted.join(before, "coin_id", "left_anti").union(before.join(counted, "coin_id", "left_anti"))
        refresh = near.join(hours, "snapshot_timestamp", "left_semi")
        changed = not moved.isEmpty()
        if changed:
            # A ticker moved to or from the reported one: every hour of those assets changes (rare).
            moved_hours = snaps.join(moved, "coin_id", "left_semi").select("snapshot_timestamp").distinct()
            hours = hours.unionByName(moved_hours).distinct()
            refresh = snaps.join(hours, "snapshot_timestamp", "left_semi")
        fresh = R.hourly_market_summary(refresh, coins, self.symbol)
        kept = store.read(SUMMARY_TABLE).join(hours, "snapshot_timestamp", "left_anti")
        store.write_version(SUMMARY_TABLE, kept.unionByName(fresh))
        if changed:
            store.write_version(COUNTED_TABLE, counted)
