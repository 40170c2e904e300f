"""Record validation and shaping of feed records into stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pegwatch import rules

POSITION = ["fetched_at", "page_no", "seq"]


def rejection_reason():
    """First failing test of a feed record, or null for a valid record.

    An id of only white space and zero or negative prices and caps pass.
    """
    return (
        F.when(F.col("id").isNull() | (F.col("id") == ""), F.lit(rules.MISSING_ID))
        .when(F.col("current_price").isNull(), F.lit(rules.MISSING_PRICE))
        .when(F.col("market_cap").isNull(), F.lit(rules.MISSING_MARKET_CAP))
    )


def with_rejection_reason(records: DataFrame) -> DataFrame:
    return records.withColumn("reason", rejection_reason())


def validate_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split feed records into (valid, rejected); rejects keep position, raw id and reason."""
    marked = with_rejection_reason(records)
    valid = marked.filter(F.col("reason").isNull()).drop("reason")
    rejected = marked.filter(F.col("reason").isNotNull()).select(*POSITION, "id", "reason")
    return valid, rejected


def rejected_records(records: DataFrame) -> DataFrame:
    return validate_records(records)[1]


def snapshot_hour(ts: str = "fetched_at"):
    """Fetch time floored to the UTC hour."""
    return F.date_trunc("hour", F.col(ts))


def project_snapshots(valid: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid records as snapshot rows, stamped with the fetch hour; ``extra`` columns are kept."""
    return valid.select(
        *POSITION,
        *extra,
        F.col("id").alias("coin_id"),
        snapshot_hour().alias("snapshot_timestamp"),
        F.col("current_price").alias("price_usd"),
        "market_cap",
        F.col("total_volume").alias("volume_24h"),
        F.col("price_change_percentage_24h").alias("price_change_pct_24h"),
        "circulating_supply",
        "market_cap_rank",
    )


def project_assets(valid: DataFrame) -> DataFrame:
    """Valid records as asset rows; the symbol is upper-cased, a missing one is ''."""
    return valid.select(
        *POSITION,
        F.col("id").alias("coin_id"),
        F.upper(F.coalesce(F.col("symbol"), F.lit(""))).alias("symbol"),
        "name",
        F.col("image").alias("image_url"),
    )
