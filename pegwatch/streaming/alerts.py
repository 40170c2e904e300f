"""Alerts when a landed page turns a market flag of an asset on or off.

A small state table holds each asset's newest snapshot time and its flags. A micro-batch compares the rows it
inserted with that state, in landing order, and adds its alerts and the new state under its own key. A repeat
after a stop therefore starts from the state that the first attempt began with and adds no alert twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pegwatch.operators import merge as M
from pegwatch.operators.history import market_flags
from pegwatch.sources.store import QUALITY_ALERTS, MarketStore

STATE_TABLE = "quality_alert_state"
FLAGS = ["flag_stablecoin_depeg", "flag_extreme_turnover", "flag_high_turnover"]
STATE = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("snapshot_timestamp", T.TimestampType()),
        *[T.StructField(flag, T.IntegerType()) for flag in FLAGS],
    ]
)


def newest_flags(rows: DataFrame) -> DataFrame:
    """The newest row per asset of rows that have flags; only one row per asset and task is shuffled."""
    newest = rows.groupBy("coin_id").agg(F.max(F.struct("snapshot_timestamp", *FLAGS)).alias("r"))
    return newest.select("coin_id", "r.*")


def flag_changes(state: DataFrame, inserted: DataFrame) -> DataFrame:
    """One row per flag that an inserted row turns on or off.

    Rows count in landing order. One that is not later than all the asset had before changes nothing; the others
    are compared with the newest row before them, or with flags of 0 if there is none.
    """
    at = "snapshot_timestamp"
    values = ["page_id", "price_usd", "market_cap", "volume_24h"]
    known = state.join(inserted.select("coin_id").distinct(), "coin_id", "left_semi").select(
        "coin_id", at, *FLAGS, *[F.lit(None).alias(c) for c in ("landed_at", *values)]
    )
    rows = known.unionByName(inserted.select("coin_id", at, *FLAGS, "landed_at", *values))
    landing = Window.partitionBy("coin_id").orderBy(F.asc_nulls_first("landed_at"), "page_id")
    so_far = landing.rowsBetween(Window.unboundedPreceding, -1)
    before = F.max(F.struct(at, *FLAGS)).over(so_far)
    compared = rows.withColumn("before", before).where("page_id IS NOT NULL").where(
        F.col("before").isNull() | (F.col(at) > F.col(f"before.{at}"))
    )
    pairs = F.array(*[
        F.struct(F.lit(f).alias("flag"), F.coalesce(F.col(f"before.{f}"), F.lit(0)).alias("old"), F.col(f).alias("new"))
        for f in FLAGS
    ])
    change = F.when(F.col("new") == 1, F.lit("raised")).otherwise(F.lit("cleared")).alias("change")
    return compared.select("coin_id", at, *values, F.inline(pairs)).where("old <> new").select(
        "coin_id", at, "flag", change, *values
    )


class QualityAlertsHook:
    """Add the alerts of each micro-batch to ``quality_alerts`` of the store.

    Flags follow the classifications stored before the micro-batch. The first micro-batch builds the state from the history as it was
    before; later ones read only the state.
    """

    def __call__(self, store: MarketStore, pages: DataFrame, result) -> None:
        store.schemas.setdefault(STATE_TABLE, STATE)
        if result.inserted is None:
            return
        tiers = store.read_before("coin_classifications", result.key).select("coin_id", "tier")

        def flagged(rows: DataFrame) -> DataFrame:
            return rows.join(tiers, "coin_id", "left").withColumns(dict(zip(FLAGS, market_flags())))

        state = store.state_before(STATE_TABLE, result.key)
        if state is None:
            before = store.read("price_snapshots").join(result.inserted.select(*M.KEY), M.KEY, "left_anti")
            state = newest_flags(flagged(before))
        inserted = flagged(result.inserted)
        alerts = flag_changes(state, inserted).select(*QUALITY_ALERTS.fieldNames())
        store.append_once({"quality_alerts": alerts}, result.key)
        columns = STATE.fieldNames()
        store.write_version(STATE_TABLE, newest_flags(state.select(*columns).unionByName(inserted.select(*columns))), result.key)
