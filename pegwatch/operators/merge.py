"""Merges of incoming feed rows into the stored dimension and price history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pegwatch import schemas

KEY = ["coin_id", "snapshot_timestamp"]
ORDER = ["fetched_at", "page_no", "seq"]
ASSET_FIELDS = ["symbol", "name", "image_url"]


def _null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def latest_asset_records(incoming: DataFrame) -> DataFrame:
    """Per coin: the record with the greatest (fetched_at, page_no, seq) and the fetch-time range.

    One aggregation with map-side partial results; a hot coin costs one
    partial row per task, not one shuffled row per record.
    """
    return incoming.groupBy("coin_id").agg(
        F.max(F.struct(*ORDER, *ASSET_FIELDS)).alias("r"),
        F.min("fetched_at").alias("first_fetched"),
    )


def upsert_assets(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """The new asset dimension after merging incoming asset records.

    New ids are inserted with the latest record's fields, first seen at their
    earliest fetch. A stored id whose ``last_updated_at`` is before the
    latest incoming fetch takes that record's symbol, name and image, even
    when null, and its ``last_updated_at``; otherwise it is left unchanged, so
    replaying old pages changes nothing. ``first_seen_at`` of a stored id
    never changes.

    Planned as a left join of the dimension with the per-id latest records
    (small for an hourly batch, so adaptive execution broadcasts it and the
    dimension is not shuffled) plus an anti-join that finds new ids, which
    shuffles at most the id column of the dimension.
    """
    latest = latest_asset_records(incoming)
    takes_update = F.col("r").isNotNull() & (F.col("last_updated_at") < F.col("r.fetched_at"))

    def pick(field: str) -> Column:
        return F.when(takes_update, F.col("r." + field)).otherwise(F.col(field)).alias(field)

    known = existing.join(latest, "coin_id", "left").select(
        "coin_id",
        *[pick(f) for f in ASSET_FIELDS],
        "first_seen_at",
        F.when(takes_update, F.col("r.fetched_at")).otherwise(F.col("last_updated_at")).alias("last_updated_at"),
    )
    new = latest.join(existing.select("coin_id"), "coin_id", "left_anti").select(
        "coin_id",
        *[F.col("r." + f).alias(f) for f in ASSET_FIELDS],
        F.col("first_fetched").alias("first_seen_at"),
        F.col("r.fetched_at").alias("last_updated_at"),
    )
    return known.unionByName(new)


def asset_changes(existing: DataFrame, updated: DataFrame) -> DataFrame:
    """Stored assets whose symbol, name or image differ in ``updated`` (null equals null)."""
    old = existing.select(
        "coin_id",
        F.col("symbol").alias("old_symbol"),
        F.col("name").alias("old_name"),
        F.col("image_url").alias("old_image_url"),
    )
    new = updated.select(
        "coin_id",
        F.col("symbol").alias("new_symbol"),
        F.col("name").alias("new_name"),
        F.col("image_url").alias("new_image_url"),
    )
    joined = old.join(new, "coin_id", "inner")
    image_changed = _null_safe_differs(F.col("old_image_url"), F.col("new_image_url"))
    changed = (
        _null_safe_differs(F.col("old_symbol"), F.col("new_symbol"))
        | _null_safe_differs(F.col("old_name"), F.col("new_name"))
        | image_changed
    )
    return joined.filter(changed).select(
        "coin_id", "old_symbol", "new_symbol", "old_name", "new_name", image_changed.alias("image_changed")
    )


def first_records(incoming: DataFrame, order: list[str] = ORDER) -> DataFrame:
    """Per (coin_id, hour): the incoming snapshot first in ``order`` (default (fetched_at, page_no, seq)).

    ``min`` of a struct orders by its fields in turn, so one partially
    aggregated ``groupBy`` picks the first write.
    """
    values = [c for c in schemas.SNAPSHOT_COLUMNS if c not in KEY]
    first = incoming.groupBy(*KEY).agg(F.min(F.struct(*order, *values)).alias("w"))
    return first.select(*KEY, *[F.col("w." + c).alias(c) for c in list(order) + values])


def new_snapshots(existing: DataFrame, incoming: DataFrame, keep_origin: bool = False,
                  order: list[str] = ORDER) -> DataFrame:
    """Incoming snapshots whose (coin_id, hour) key is not stored; first write in ``order`` wins.

    ``existing`` should be limited to the hours that ``incoming`` can hold, which prunes the read of the history.
    With ``keep_origin`` the winning record's ``order`` columns are kept.
    """
    first = first_records(incoming, order)
    fresh = first.join(existing.select(*KEY), KEY, "left_anti")
    cols = schemas.SNAPSHOT_COLUMNS + (list(order) if keep_origin else [])
    return fresh.select(*cols)


def dropped_snapshots(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming records that first-write-wins does not insert, with the reason and price gap.

    ``already_stored``: the key is in the history (the gap is to the stored
    price). ``earlier_record``: a smaller (fetched_at, page_no, seq) holds the
    key (the gap is to that record's price).
    """
    first = first_records(incoming).select(
        *KEY, *[F.col(c).alias("w_" + c) for c in ORDER], F.col("price_usd").alias("w_price")
    )
    stored_prices = existing.select(*KEY, F.col("price_usd").alias("s_price"), F.lit(True).alias("s_found"))
    stored_prices = stored_prices.dropDuplicates(KEY)
    rec = incoming.join(first, KEY, "inner").join(stored_prices, KEY, "left")
    is_winner = (
        (F.col("fetched_at") == F.col("w_fetched_at"))
        & (F.col("page_no") == F.col("w_page_no"))
        & (F.col("seq") == F.col("w_seq"))
    )
    in_store = F.col("s_found").isNotNull()
    dropped = rec.filter(in_store | ~is_winner)
    return dropped.select(
        *ORDER,
        *KEY,
        F.when(in_store, F.lit("already_stored")).otherwise(F.lit("earlier_record")).alias("reason"),
        (F.col("price_usd") - F.when(in_store, F.col("s_price")).otherwise(F.col("w_price"))).alias(
            "price_diff"
        ),
    )
