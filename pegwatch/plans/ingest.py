"""Batch ingest of landed listing pages into the stored tables.

The whole ingest is set-based: every batch (one ``fetched_at``) of the input
is applied in one pass, which equals applying the batches one after another
in ``fetched_at`` order, because first-write-wins and last-update-wins are
decided by ``(fetched_at, page_no, seq)`` and stored rows always win.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pegwatch import rules, schemas
from pegwatch.operators import clean as K
from pegwatch.operators import feed as P
from pegwatch.operators import feed_history as FH
from pegwatch.operators import merge as M
from pegwatch.session import utc_time, work_dir
from pegwatch.sources.store import MarketStore
from pegwatch.sources.tables import read_tables, table_path
from pegwatch.sources.upkeep import maintain

log = logging.getLogger(__name__)

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
LEDGER_COLUMNS = ["fetched_at", "status", "rows_inserted", "duration_seconds", "error_message"]
LEDGER_SCHEMA = T.StructType([T.StructField("fetched_at", T.TimestampType()), *schemas.RUNS.fields])


def feed_records(pages: DataFrame) -> DataFrame:
    """Parsed feed records with their rejection reason (null when valid)."""
    return K.with_rejection_reason(P.parse_pages(pages))


def incoming_snapshots(pages: DataFrame) -> DataFrame:
    valid, _ = K.validate_records(P.parse_pages(pages))
    return K.project_snapshots(valid)


def incoming_assets(pages: DataFrame) -> DataFrame:
    valid, _ = K.validate_records(P.parse_pages(pages))
    return K.project_assets(valid)


def batch_outcomes(pages: DataFrame) -> DataFrame:
    """Per batch (``fetched_at``): page counts by status, and the ledger status and error."""
    statuses = P.validate_pages(pages).groupBy("fetched_at").agg(
        F.count_if(F.col("status") == rules.PAGE_OK).alias("ok_pages"),
        F.count_if(F.col("status") == rules.PAGE_EMPTY).alias("empty_pages"),
        F.count_if(F.col("status") == rules.PAGE_INVALID).alias("invalid_pages"),
    )
    failed = F.col("ok_pages") == 0
    error = F.format_string(
        "InvalidPayload: no page of the batch was a non-empty JSON array (%d empty, %d invalid)",
        F.col("empty_pages"), F.col("invalid_pages"),
    )
    return statuses.withColumns(
        {
            "status": F.when(failed, F.lit(rules.RUN_FAILED)).otherwise(F.lit(rules.RUN_SUCCESS)),
            "error_message": F.when(failed, error),
        }
    )


def history_near(snapshots: DataFrame, pages: DataFrame) -> DataFrame:
    """Stored rows of the hours ``pages`` can write: from the first fetch hour to the last fetch.

    The two bounds are one tiny aggregate over page metadata; as literals they
    prune Parquet row groups (and ``snapshot_date`` folders) of the history.
    """
    bounds = pages.agg(F.min("fetched_at").alias("lo"), F.max("fetched_at").alias("hi")).first()
    if bounds.lo is None:
        return snapshots.limit(0)
    lo = utc_time(bounds.lo).replace(minute=0, second=0, microsecond=0)
    return snapshots.filter(F.col("snapshot_timestamp").between(lo, utc_time(bounds.hi)))


def batch_record_counts(stored_snapshots: DataFrame, pages: DataFrame) -> DataFrame:
    """Per batch: records received, kept and dropped, assets touched and snapshots inserted."""
    records = feed_records(pages)
    valid = records.filter(F.col("reason").isNull())
    received = records.groupBy("fetched_at").agg(
        F.count(F.lit(1)).alias("rows_received"),
        F.count_if(F.col("reason").isNull()).alias("rows_kept"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_dropped"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.col("id"))).alias("assets_touched"),
    )
    existing = history_near(stored_snapshots, pages)
    inserted = M.new_snapshots(existing, K.project_snapshots(valid.drop("reason")), keep_origin=True)
    per_batch = inserted.groupBy("fetched_at").agg(F.count(F.lit(1)).alias("snapshots_inserted"))
    batches = pages.select("fetched_at").distinct()
    out = batches.join(received, "fetched_at", "left").join(per_batch, "fetched_at", "left")
    counts = ["rows_received", "rows_kept", "rows_dropped", "assets_touched", "snapshots_inserted"]
    return out.select("fetched_at", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def not_stored(store: MarketStore, table: str, rows: DataFrame, batch_times: list) -> DataFrame:
    """The rows that a quarantine table does not hold yet, so that a replay adds none.

    Only stored rows of the same fetch times are read.
    """
    columns = [c for c in store.schemas[table].fieldNames() if c != "body"]  # a page's id stands for its body
    held = store.read(table).where(F.col("fetched_at").between(min(batch_times), max(batch_times)))
    held = held.select(*[F.col(c).alias("_" + c) for c in columns]).distinct()
    same = reduce(and_, [F.col(c).eqNullSafe(F.col("_" + c)) for c in columns])
    return rows.select(*store.schemas[table].fieldNames()).join(held, same, "left_anti")


@dataclass
class IngestResult:
    """What one ingest run wrote: its ledger rows and inserted count per batch."""

    ledger: DataFrame
    inserted: dict


def _failure_text(exc: BaseException) -> str:
    return f"{type(exc).__name__}: {exc}"


def append_ledger(store: MarketStore, ledger: DataFrame) -> None:
    """Append ledger rows; a ledger failure is logged and never fails the ingest."""
    try:
        store.append("pipeline_runs", ledger.select(*schemas.RUNS.fieldNames()))
    except Exception:  # the ledger is best effort by design
        log.exception("could not append to the run ledger")


def merge_batch(store: MarketStore, valid: DataFrame, batch_times: list) -> dict:
    """Merge valid feed records into the dimension and the history of ``store``.

    Writes the new dimension as a new version, then appends the snapshots
    whose key is new. The stored history is read only for the hours the
    batches can touch (their fetch hours), which prunes date folders. The
    inserted rows are written, then appended and counted per batch, so the
    count never depends on the history as it is after the append. A replay
    reports 0.

    ``batch_times`` and the keys of the result are UTC times.
    """
    coins = M.upsert_assets(store.read("coins"), K.project_assets(valid))
    store.write_version("coins", coins)
    incoming = K.project_snapshots(valid)
    lo = min(batch_times).replace(minute=0, second=0, microsecond=0)
    hi = max(batch_times)
    existing = store.read_snapshots_between(lo, hi)
    inserted = M.new_snapshots(existing, incoming, keep_origin=True)
    # Written to a folder that upkeep removes later: the count must not depend on the history after the append.
    work = store.new_folder(f"{store.root}/work/inserted")
    inserted.write.parquet(work)
    inserted = store.spark.read.schema(inserted.schema).parquet(work)
    store.append("price_snapshots", inserted)
    counts = inserted.groupBy("fetched_at").agg(F.count(F.lit(1)).alias("n")).collect()
    return dict.fromkeys(batch_times, 0) | {utc_time(r.fetched_at): r.n for r in counts}


def merge_one_by_one(store: MarketStore, valid: DataFrame, batch_times: list) -> dict:
    """As ``merge_batch``, but each batch is merged into the stored state that the one before it left.

    The records are first laid out by batch, without snapshots that the history holds already. So a batch reads its
    own records, the assets that the landing lists and what earlier batches added to its hour, however long the landing,
    the dimension or the history is. Assets that no batch lists are written once, and every version shares them.
    """
    lo = min(batch_times).replace(minute=0, second=0, microsecond=0)
    stored = store.read_snapshots_between(lo, max(batch_times)).select(*M.KEY)
    batch = F.unix_micros("fetched_at").alias("batch")

    def by_batch(rows: DataFrame, name: str) -> DataFrame:
        # Written to a folder that upkeep removes later.
        work = store.new_folder(f"{store.root}/work/{name}")
        rows.select("*", batch).hint("rebalance", "batch").write.partitionBy("batch").parquet(work)
        return store.spark.read.schema(rows.select("*", batch).schema).parquet(work)

    assets = by_batch(K.project_assets(valid), "assets")
    snapshots = by_batch(K.project_snapshots(valid).join(stored, M.KEY, "left_anti"), "snapshots")
    listed, coins = assets.select("coin_id").distinct(), store.read("coins")
    others = store.write_rows("coins", coins.join(listed, "coin_id", "left_anti"), "unlisted")
    coins = coins.join(listed, "coin_id", "left_semi")
    inserted = {}
    for at in batch_times:
        own = F.col("batch") == (at - EPOCH) // dt.timedelta(microseconds=1)
        coins = store.write_version("coins", M.upsert_assets(coins, assets.where(own)), shared=(others,))
        hour = at.replace(minute=0, second=0, microsecond=0)
        added = store.read_appended("price_snapshots", (at.date(), at.date())).where(F.col("snapshot_timestamp") == F.lit(hour))
        counted = Observation()
        store.append("price_snapshots", M.new_snapshots(added, snapshots.where(own)), (counted, F.count(F.lit(1)).alias("n")))
        inserted[at] = int(counted.get.get("n", 0) or 0)
    return inserted


def ingest_pages(store: MarketStore, pages: DataFrame, one_by_one: bool = False) -> IngestResult:
    """Validate, clean and merge landed ``pages`` into ``store``; append the ledger.

    Steps, in write order: quarantine non-ok pages and rejected records;
    write the new asset dimension as a new version; append the new snapshots
    (partitioned by date); append one ledger row per batch (``fetched_at``).
    Parsed records are a pure function of the immutable pages and the stored
    history is read through a fixed file listing, so a task retried after a
    lost executor recomputes exactly the same rows. A failure is logged for
    every batch of the run, then raised. Replaying pages inserts nothing. With
    ``one_by_one`` each batch is merged into the state that the one before it
    left, as successive hourly runs do; the tables end up the same.

    Only one outcome row per batch (a handful of counts) comes to the driver.
    """
    spark = store.spark
    started = time.monotonic()
    outcomes = batch_outcomes(pages).orderBy("fetched_at").collect()
    batch_times = [utc_time(r.fetched_at) for r in outcomes]
    inserted: dict = {t: 0 for t in batch_times}
    records = None
    try:
        if any(r.ok_pages < r.empty_pages + r.invalid_pages + r.ok_pages for r in outcomes):
            bad = P.validate_pages(pages).filter(F.col("status") != rules.PAGE_OK)
            store.append("quarantined_pages", not_stored(store, "quarantined_pages", bad, batch_times))
        # Parsed once and kept for its three consumers; a lost partition is
        # re-parsed from the immutable pages, giving the same records.
        records = feed_records(pages).persist(StorageLevel.MEMORY_AND_DISK)
        rejected = records.filter(F.col("reason").isNotNull())
        store.append("rejected_records", not_stored(store, "rejected_records", rejected, batch_times))
        if any(r.ok_pages > 0 for r in outcomes):
            valid = records.filter(F.col("reason").isNull()).drop("reason")
            inserted |= (merge_one_by_one if one_by_one else merge_batch)(store, valid, batch_times)
        error = None
    except Exception as exc:
        error = exc
    if records is not None:
        records.unpersist()
    duration = round(max(time.monotonic() - started, 0.0), 2)
    rows = []
    for t, r in zip(batch_times, outcomes):
        if error is not None:
            rows.append((t, t, rules.RUN_FAILED, 0, duration, _failure_text(error)))
        elif r.status == rules.RUN_FAILED:
            rows.append((t, t, r.status, 0, duration, r.error_message))
        else:
            rows.append((t, t, r.status, inserted.get(t, 0), duration, None))
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    append_ledger(store, ledger)
    if error is not None:
        raise error
    return IngestResult(ledger, inserted)


def store_for(spark: SparkSession, root: str, name: str) -> MarketStore:
    """A new store in the shared work folder, starting from the tables of ``root``."""
    store = MarketStore(spark, work_dir(spark, name))
    return store.attach_all({t: table_path(root, t) for t in
                             ["coins", "price_snapshots", "pipeline_runs", "coin_classifications",
                              "commodity_registry"]})


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_tables(spark, root, "market_pages")["market_pages"]


def hourly_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every landed page of ``root`` into a copy-free store; return the price history."""
    store = store_for(spark, root, "hourly-ingest")
    ingest_pages(store, _pages(spark, root))
    return store.read("price_snapshots").select(*schemas.SNAPSHOT_COLUMNS)


def store_maintenance(spark: SparkSession, root: str) -> DataFrame:
    """Ingest batch by batch, as an hourly job does, then merge the small files and remove what is superseded.

    Returns the price history as read afterwards: the rows that :func:`hourly_ingest` gives.
    """
    store = store_for(spark, root, "store-maintenance")
    ingest_pages(store, _pages(spark, root), one_by_one=True)
    left = maintain(store)
    log.info("upkeep of %s: %d superseded folders of earlier processes are left", store.root, len(left))
    return store.read("price_snapshots").select(*schemas.SNAPSHOT_COLUMNS)


def ingest_ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the pages and return the ledger rows the run appended."""
    store = store_for(spark, root, "ingest-ledger")
    return ingest_pages(store, _pages(spark, root)).ledger.select(*LEDGER_COLUMNS)


def ordered_batch_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the batches one at a time in ``fetched_at`` order; return the final dimension.

    Each batch is merged into the state the previous one left in the store,
    which is persisted after every batch. Only the list of batch times, one
    value per fetch, comes to the driver.
    """
    store = store_for(spark, root, "ordered-ingest")
    ingest_pages(store, _pages(spark, root), one_by_one=True)
    return store.read("coins")


def parse_market_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per asset object of every good landed page."""
    return P.parse_pages(_pages(spark, root))


def page_validation(spark: SparkSession, root: str) -> DataFrame:
    """Status of every landed page; pages that are not ok are quarantined with their status."""
    pages = _pages(spark, root)
    store = MarketStore(spark, work_dir(spark, "page-validation"))
    store.append("quarantined_pages", P.validate_pages(pages).filter(F.col("status") != rules.PAGE_OK))
    return P.page_status(pages)


def rejected_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Rejected feed records, written to the quarantine table and read back from it."""
    store = MarketStore(spark, work_dir(spark, "rejected-records"))
    store.append("rejected_records", K.rejected_records(P.parse_pages(_pages(spark, root))))
    return store.read("rejected_records")


def clean_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Valid feed records as hourly snapshot rows."""
    return incoming_snapshots(_pages(spark, root))


def feed_asset_records(spark: SparkSession, root: str) -> DataFrame:
    """Valid feed records as asset rows with upper-cased tickers."""
    return incoming_assets(_pages(spark, root))


def upsert_assets(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed into the dimension, written as a new version of a store over ``root``."""
    store = store_for(spark, root, "upsert-assets")
    store.write_version("coins", M.upsert_assets(store.read("coins"), incoming_assets(_pages(spark, root))))
    return store.read("coins")


def append_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Append the new first writes to a store over ``root``; return exactly the rows inserted.

    The insert count is observed on the write and logged; it equals the
    number of rows returned.
    """
    store = store_for(spark, root, "append-snapshots")
    pages = _pages(spark, root)
    fresh = M.new_snapshots(history_near(store.read("price_snapshots"), pages), incoming_snapshots(pages))
    observation = Observation("appended")
    store.append("price_snapshots", fresh, (observation, F.count(F.lit(1)).alias("n")))
    log.info("appended %d snapshots to %s", int(observation.get.get("n", 0) or 0), store.root)
    return store.read_appended("price_snapshots")


def dropped_duplicate_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Valid records that first-write-wins does not insert, with the reason."""
    snaps, pages = read_tables(spark, root, "price_snapshots")["price_snapshots"], _pages(spark, root)
    return M.dropped_snapshots(history_near(snaps, pages), incoming_snapshots(pages))


def asset_renames(spark: SparkSession, root: str) -> DataFrame:
    """Stored assets whose ticker, name or image the feed would change."""
    coins = read_tables(spark, root, "coins")["coins"]
    return M.asset_changes(coins, M.upsert_assets(coins, incoming_assets(_pages(spark, root))))


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: records received, kept and dropped, assets touched and rows inserted."""
    snaps = read_tables(spark, root, "price_snapshots")["price_snapshots"]
    return batch_record_counts(snaps, _pages(spark, root))


def asset_identity_history(spark: SparkSession, root: str) -> DataFrame:
    """Every ticker, name and image an asset has carried, and when; the dimension keeps only the latest."""
    return FH.asset_identity_history(read_tables(spark, root, "coins")["coins"], incoming_assets(_pages(spark, root)))


def feed_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Fields and value types of the raw feed, to notice a renamed or retyped one before it turns into nulls."""
    return FH.feed_field_profile(_pages(spark, root))
