"""Data audit over the stored tables: coverage, the newest batch and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pegwatch import rules
from pegwatch.functions import expressions as X


def latest_market_batch(coins: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Rows at the single newest snapshot hour of the whole history, joined to the dimension.

    The newest hour is a scalar subquery, so the filter on it reaches the scan.
    """
    newest = snapshots.agg(F.max("snapshot_timestamp")).scalar()
    batch = snapshots.filter(F.col("snapshot_timestamp") == newest)
    return batch.join(coins.select("coin_id", "symbol", "name"), "coin_id", "inner").select(
        "coin_id", "symbol", "name", "snapshot_timestamp", "price_usd", "market_cap", "volume_24h",
        "market_cap_rank",
    )


def dataset_profile(coins: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row: assets, snapshots, exact distinct hours, first and last snapshot time."""
    stats = snapshots.agg(
        F.count(F.lit(1)).alias("snapshot_count"),
        F.count_distinct("snapshot_timestamp").alias("distinct_hours"),
        F.min("snapshot_timestamp").alias("earliest"),
        F.max("snapshot_timestamp").alias("latest"),
    )
    return stats.select(
        coins.agg(F.count(F.lit(1))).scalar().alias("coin_count"),
        "snapshot_count", "distinct_hours", "earliest", "latest",
    )


def approx_dataset_profile(coins: DataFrame, snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The profile with HyperLogLog++ estimates of distinct hours and assets.

    ``rsd`` is the relative standard deviation of the sketch; the default keeps
    the estimates well within a few percent of the exact counts.
    """
    stats = snapshots.agg(
        F.count(F.lit(1)).alias("snapshot_count"),
        F.approx_count_distinct("snapshot_timestamp", rsd).alias("distinct_hours_approx"),
        F.approx_count_distinct("coin_id", rsd).alias("distinct_assets_approx"),
        F.min("snapshot_timestamp").alias("earliest"),
        F.max("snapshot_timestamp").alias("latest"),
    )
    return stats.select(
        coins.agg(F.count(F.lit(1))).scalar().alias("coin_count"),
        "snapshot_count",
        F.col("distinct_hours_approx").cast("long"),
        F.col("distinct_assets_approx").cast("long"),
        "earliest",
        "latest",
    )


def top_by_market_cap(latest: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest rows of the newest batch by cap (ties by coin_id), with turnover."""
    return (
        latest.orderBy(F.col("market_cap").desc(), "coin_id")
        .limit(k)
        .select("coin_id", "market_cap_rank", "name", "symbol", "price_usd", "market_cap", "volume_24h",
                X.audit_turnover().alias("turnover"))
    )


def peg_candidates(latest: DataFrame, band: tuple[float, float] = rules.PEG_CANDIDATE_BAND,
                   limit: int | None = None) -> DataFrame:
    """Newest-batch rows priced inside ``band`` (inclusive), by rank with nulls first."""
    rows = latest.filter(F.col("price_usd").between(band[0], band[1])).select(
        "coin_id", "symbol", "name", "price_usd", "market_cap_rank"
    ).orderBy(F.col("market_cap_rank").asc_nulls_first(), "coin_id")
    return rows.limit(limit) if limit is not None else rows


def volume_exceeds_cap(latest: DataFrame, limit: int | None = None) -> DataFrame:
    """Newest-batch rows whose volume is strictly above a positive cap, by rank with nulls first."""
    rows = latest.filter((F.col("market_cap") > 0) & (F.col("volume_24h") > F.col("market_cap"))).select(
        "coin_id", "symbol", "name", "market_cap", "volume_24h", "market_cap_rank",
        F.try_divide(F.col("volume_24h"), F.col("market_cap")).alias("turnover"),
    ).orderBy(F.col("market_cap_rank").asc_nulls_first(), "coin_id")
    return rows.limit(limit) if limit is not None else rows


def snapshot_gaps(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Whole hours between the first and last snapshot with no snapshot, and failed runs in them.

    The hour calendar is generated from the two bounds, so its size follows
    the time span, not the data.
    """
    spark = snapshots.sparkSession
    lo = snapshots.agg(F.min("snapshot_timestamp")).scalar()
    hi = snapshots.agg(F.max("snapshot_timestamp")).scalar()
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.date_trunc("hour", lo), hi, F.expr("INTERVAL 1 HOUR"))).alias("gap_hour")
    ).filter(F.col("gap_hour").isNotNull())
    present = snapshots.select(F.col("snapshot_timestamp").alias("gap_hour")).distinct()
    gaps = calendar.join(present, "gap_hour", "left_anti")
    failed = (
        runs.filter(F.col("status") == rules.RUN_FAILED)
        .groupBy(F.date_trunc("hour", "run_at").alias("gap_hour"))
        .agg(F.count(F.lit(1)).alias("failed_runs"))
    )
    return gaps.join(failed, "gap_hour", "left").select(
        "gap_hour", F.coalesce(F.col("failed_runs"), F.lit(0)).cast("long").alias("failed_runs")
    )


def assets_without_snapshots(coins: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Dimension rows whose coin_id has no price history."""
    return coins.join(snapshots.select("coin_id"), "coin_id", "left_anti")


def orphan_classifications(classes: DataFrame, coins: DataFrame) -> DataFrame:
    """Classification rows whose coin_id is not in the dimension."""
    return classes.join(coins.select("coin_id"), "coin_id", "left_anti")


def ledger_reconciliation(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Hours where the ledger's reported inserts differ from the rows stored for the hour."""
    ledger = (
        runs.filter(F.col("status") == rules.RUN_SUCCESS)
        .groupBy(F.date_trunc("hour", "run_at").alias("hour"))
        .agg(F.sum("rows_inserted").alias("ledger_rows"))
    )
    all_hours = runs.select(F.date_trunc("hour", "run_at").alias("hour")).distinct()
    ledger = all_hours.join(ledger, "hour", "left")
    stored = snapshots.groupBy(F.col("snapshot_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("stored_rows")
    )
    joined = ledger.join(stored, "hour", "full_outer").select(
        "hour",
        F.coalesce(F.col("ledger_rows"), F.lit(0)).cast("long").alias("ledger_rows"),
        F.coalesce(F.col("stored_rows"), F.lit(0)).cast("long").alias("stored_rows"),
    )
    return joined.filter(F.col("ledger_rows") != F.col("stored_rows"))


def ingest_run_summary(runs: DataFrame) -> DataFrame:
    """Daily ledger health: attempts, outcomes, rows, durations and the day's last error."""
    failed = F.col("status") == rules.RUN_FAILED
    return runs.groupBy(F.to_date("run_at").alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == rules.RUN_SUCCESS).alias("successes"),
        F.count_if(failed).alias("failures"),
        F.coalesce(F.sum("rows_inserted"), F.lit(0)).cast("long").alias("rows_inserted"),
        F.avg("duration_seconds").alias("avg_duration"),
        F.max("duration_seconds").alias("max_duration"),
        F.max(F.when(failed, F.struct("run_at", "error_message"))).getField("error_message").alias("last_error"),
    )


def shared_symbols(coins: DataFrame) -> DataFrame:
    """Tickers (other than '') held by two or more assets, with their sorted ids."""
    return (
        coins.filter(F.col("symbol") != "")
        .groupBy("symbol")
        .agg(F.count_distinct("coin_id").alias("assets"), F.array_sort(F.collect_set("coin_id")).alias("coin_ids"))
        .filter(F.col("assets") >= 2)
    )
