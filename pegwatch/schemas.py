"""Fixed schemas of the landed feed and of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("landing_path", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# One object of a listing page. Keys not named here are ignored; a value of
# the wrong JSON type parses to null.
FEED_OBJECT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("image", T.StringType()),
        T.StructField("current_price", T.DoubleType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("total_volume", T.DoubleType()),
        T.StructField("price_change_percentage_24h", T.DoubleType()),
        T.StructField("circulating_supply", T.DoubleType()),
        T.StructField("market_cap_rank", T.IntegerType()),
    ]
)
FEED_PAGE = T.ArrayType(FEED_OBJECT)

# Text fields of the feed, parsed as variants so that a value of another JSON
# type (a number, an object) can be told apart from a string and dropped.
FEED_TEXT_FIELDS = ["id", "symbol", "name", "image"]
FEED_OBJECT_PARSED = T.StructType(
    [T.StructField(f.name, T.VariantType()) if f.name in FEED_TEXT_FIELDS else f for f in FEED_OBJECT.fields]
)
FEED_PAGE_PARSED = T.ArrayType(FEED_OBJECT_PARSED)

COINS = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("image_url", T.StringType()),
        T.StructField("first_seen_at", T.TimestampType()),
        T.StructField("last_updated_at", T.TimestampType()),
    ]
)

SNAPSHOTS = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("snapshot_timestamp", T.TimestampType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("volume_24h", T.DoubleType()),
        T.StructField("price_change_pct_24h", T.DoubleType()),
        T.StructField("circulating_supply", T.DoubleType()),
        T.StructField("market_cap_rank", T.IntegerType()),
    ]
)
SNAPSHOT_COLUMNS = SNAPSHOTS.fieldNames()

CLASSIFICATIONS = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("classification_source", T.StringType()),
        T.StructField("classified_at", T.TimestampType()),
        T.StructField("notes", T.StringType()),
    ]
)
CLASSIFICATION_COLUMNS = CLASSIFICATIONS.fieldNames()

RUNS = T.StructType(
    [
        T.StructField("run_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("error_message", T.StringType()),
    ]
)

REGISTRY = T.StructType([T.StructField("coin_id", T.StringType())])

# Stored tables by name, with their schemas.
TABLES = {
    "market_pages": PAGES,
    "coins": COINS,
    "price_snapshots": SNAPSHOTS,
    "coin_classifications": CLASSIFICATIONS,
    "pipeline_runs": RUNS,
    "commodity_registry": REGISTRY,
}
