"""What the landed feed shows over time: the names that assets have carried, and the fields that records have held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pegwatch import rules
from pegwatch.operators.feed import trimmed_body, validate_pages

IDENTITY = ["symbol", "name", "image_url"]
MISSING = "missing"


def asset_identity_history(coins: DataFrame, incoming: DataFrame) -> DataFrame:
    """Every unbroken period in which an asset kept its ticker, name and image.

    ``coins`` is the stored dimension, each asset's first state; ``incoming`` are asset rows of the feed. A fetch's
    last record counts, and fetches up to the stored ``last_updated_at`` are ignored. The open period (null
    ``valid_to``) holds what a merge of the feed into the dimension gives.
    """
    fetched = incoming.groupBy("coin_id", F.col("fetched_at").alias("at")).agg(
        F.max_by(F.struct(*IDENTITY), F.struct("page_no", "seq")).alias("identity")
    )
    stored = coins.select("coin_id", F.col("last_updated_at").alias("at"), F.struct(*IDENTITY).alias("identity"), F.lit(True).alias("stored"))
    states = stored.unionByName(fetched.withColumn("stored", F.lit(False)))
    asset = Window.partitionBy("coin_id")
    begin = F.max(F.when(F.col("stored"), F.col("at"))).over(asset)
    states = states.withColumn("begin", begin).where(F.col("stored") | F.col("begin").isNull() | (F.col("at") > F.col("begin")))
    in_time = asset.orderBy("at")
    before = F.lag(F.struct("identity")).over(in_time)
    changed = states.withColumn("before", before).where(F.col("before").isNull() | ~F.col("before.identity").eqNullSafe(F.col("identity")))
    return changed.select("coin_id", F.col("at").alias("valid_from"), F.lead("at").over(in_time).alias("valid_to"), "identity.*")


def _json_type(value):
    """The JSON type of a variant; numbers with and without a fraction are one type."""
    kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return (
        F.when(kind == "VOID", "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")
    )


def feed_field_profile(pages: DataFrame) -> DataFrame:
    """Which top-level fields and JSON types the records of ok pages hold, how often, and from when to when.

    A field that some records lack has a further row of type ``missing``. Re-landed copies of a page count once.
    Records are counted per page before anything is shuffled, so the work after that grows with pages and fields.
    An object with a nested object that repeats a key is not read.
    """
    page = ["fetched_at", "page_no", "body_hash"]
    ok = validate_pages(pages).where(F.col("status") == rules.PAGE_OK)
    ok = ok.select("page_id", "fetched_at", "page_no", F.xxhash64("body").alias("body_hash"), trimmed_body().alias("text"))
    typed = F.from_json("text", "array<map<string,variant>>")
    # A page that mixes objects with other values doesn't parse as a whole.
    mixed = F.transform(
        F.from_json("text", "array<string>"),
        lambda e: F.when(F.ltrim(e).startswith("{"), F.from_json(e, "map<string,variant>")),
    )
    objects = ok.select("page_id", *page, F.explode(F.coalesce(typed, mixed)).alias("o")).where("o IS NOT NULL")
    # For each object: its fields with their types, each field once without a type, and one entry for the object.
    kinds = F.transform(F.map_entries("o"), lambda e: F.struct(e["key"].alias("field"), _json_type(e["value"]).alias("json_type")))
    none = F.lit(None).cast("string")
    names = F.transform(F.map_keys("o"), lambda k: F.struct(k.alias("field"), none.alias("json_type")))
    itself = F.array(F.struct(none.alias("field"), none.alias("json_type")))
    entries = objects.select("page_id", *page, F.explode(F.array_distinct(F.concat(kinds, names, itself))).alias("e"))
    counts = entries.groupBy("page_id", *page, "e").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.groupBy(*page, "e").agg(F.max("n").alias("n")).groupBy("fetched_at", "e.field", "e.json_type").agg(F.sum("n").alias("n"))

    span = [F.sum("n").alias("objects"), F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at")]
    held = counts.where("json_type IS NOT NULL").groupBy("field", "json_type").agg(*span)
    return held.unionByName(_missing(counts.where("json_type IS NULL").drop("json_type")))


def _missing(counts: DataFrame) -> DataFrame:
    """Objects without a field, from ``fetched_at, field, n``; rows without a field count all objects of a fetch.

    Fetches are numbered from both ends. The first fetch in which an object lacks the field is the first number
    missing among the fetches in which all have it, so no field has to meet the fetches that never mention it.
    """
    up, down = Window.orderBy("fetched_at"), Window.orderBy(F.desc("fetched_at"))
    fetches = counts.where("field IS NULL").select(  # one row per fetch, at most 8,784 a year for an hourly feed
        "fetched_at", F.col("n").alias("all"), F.row_number().over(up).alias("no"), F.row_number().over(down).alias("back")
    )
    totals = fetches.agg(F.sum("all").alias("total"))
    whole = counts.where("field IS NOT NULL").join(F.broadcast(fetches), "fetched_at").withColumn("full", F.col("n") == F.col("all"))
    field = Window.partitionBy("field", "full")
    whole = whole.withColumns({
        "from_start": F.col("full") & (F.row_number().over(field.orderBy("no")) == F.col("no")),
        "from_end": F.col("full") & (F.row_number().over(field.orderBy("back")) == F.col("back")),
    })
    gaps = whole.groupBy("field").agg(
        F.sum("n").alias("held"), (F.count_if("from_start") + 1).alias("no"), (F.count_if("from_end") + 1).alias("back")
    )
    first = fetches.select("no", F.col("fetched_at").alias("first_fetched_at"))
    last = fetches.select("back", F.col("fetched_at").alias("last_fetched_at"))
    gaps = gaps.join(F.broadcast(first), "no").join(F.broadcast(last), "back")  # a field without a gap has no such number
    return gaps.join(F.broadcast(totals), F.col("held") < F.col("total")).select(
        "field", F.lit(MISSING).alias("json_type"), (F.col("total") - F.col("held")).alias("objects"), "first_fetched_at", "last_fetched_at"
    )
