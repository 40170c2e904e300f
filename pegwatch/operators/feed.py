"""Landed listing pages: validation and parsing into feed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pegwatch import rules, schemas

# JSON white space, trimmed from both ends of a body before it is judged.
JSON_WHITESPACE = " \t\n\r"
# Otherwise the quoted texts "NaN" and "Infinity" would become numbers.
NUMBERS_ONLY = {"allowNonNumericNumbers": "false"}

RECORD_COLUMNS = [
    "fetched_at", "page_no", "seq", "id", "symbol", "name", "image", "current_price",
    "market_cap", "total_volume", "price_change_percentage_24h", "circulating_supply",
    "market_cap_rank",
]


def trimmed_body(body: str = "body"):
    return F.trim(F.col(body), F.lit(JSON_WHITESPACE))


def validate_pages(pages: DataFrame) -> DataFrame:
    """Add ``status`` to every page: ok, empty or invalid.

    ok is a JSON array with at least one element, empty is exactly ``[]``;
    objects (error responses), truncated text, HTML and blank bodies are
    invalid, and so is an array with anything after it. ``json_array_length`` is null
    for what is not an array and reads no further than its end, so the body is
    also put inside another array with its own hash behind it. The hash is the
    second element only if the body is one whole value: a stray bracket would
    close the outer array before it.
    """
    seal = F.xxhash64("body").cast("string")
    sealed = F.concat(F.lit("["), trimmed_body(), F.lit(","), seal, F.lit("]"))
    alone = F.get_json_object(sealed, "$[1]") == seal
    n = F.when(alone, F.json_array_length(trimmed_body()))
    status = (
        F.when(n > 0, F.lit(rules.PAGE_OK))
        .when(n == 0, F.lit(rules.PAGE_EMPTY))
        .otherwise(F.lit(rules.PAGE_INVALID))
    )
    return pages.withColumn("status", status)


def page_status(pages: DataFrame) -> DataFrame:
    """One row per page with its status."""
    return validate_pages(pages).select("page_id", "fetched_at", "page_no", "status")


def _text(value):
    """A JSON string as text; any other JSON type, or null, gives null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def parse_pages(pages: DataFrame, keep_landing: bool = False) -> DataFrame:
    """One row per object of every ok page, with its 0-based array position ``seq``.

    Pages are parsed with the fixed feed schema: missing keys, JSON nulls and
    values of the wrong JSON type become null, extra keys are ignored and text
    is kept as given. Re-landed copies (same ``fetched_at``, ``page_no`` and
    body) give their records once; the body is compared by hash, so only
    parsed records, never bodies, are shuffled.
    """
    meta = ["fetched_at", "page_no", "landed_at", "page_id", "body_hash"]
    ok = validate_pages(pages).filter(F.col("status") == rules.PAGE_OK).select(
        "fetched_at", "page_no", "landed_at", "page_id",
        F.xxhash64("body").alias("body_hash"),
        trimmed_body().alias("text"),
    )
    # A page that mixes objects with other values does not parse as a whole; its elements
    # are then split as raw JSON text, and only the objects are parsed.
    typed = F.from_json("text", schemas.FEED_PAGE_PARSED, NUMBERS_ONLY)
    mixed = F.transform(
        F.from_json("text", "array<string>"),
        lambda e: F.when(F.ltrim(e).startswith("{"), F.from_json(e, schemas.FEED_OBJECT_PARSED, NUMBERS_ONLY)),
    )
    exploded = ok.select(*meta, F.posexplode(F.coalesce(typed, mixed)).alias("seq", "obj")).filter(F.col("obj").isNotNull())
    fields = [
        _text(F.col("obj." + f.name)).alias(f.name) if f.name in schemas.FEED_TEXT_FIELDS else F.col("obj." + f.name)
        for f in schemas.FEED_OBJECT.fields
    ]
    records = exploded.select(
        "fetched_at", "page_no", "landed_at", "page_id", "body_hash", F.col("seq").cast("int").alias("seq"), *fields
    )
    key = ["fetched_at", "page_no", "body_hash", "seq"]
    if not keep_landing:
        return records.dropDuplicates(key).select(*RECORD_COLUMNS)
    fields = [c for c in RECORD_COLUMNS if c not in ("fetched_at", "page_no", "seq")]
    first = records.groupBy(*key).agg(F.min(F.struct("landed_at", "page_id", *fields)).alias("r"))
    return first.select("fetched_at", "page_no", "seq", "r.*").select(*RECORD_COLUMNS, "landed_at", "page_id")


def late_pages(pages: DataFrame, bucket_hours: int = 1) -> DataFrame:
    """Pages overtaken by a page fetched later, with how many overtook them.

    A page ``p`` is overtaken by ``q`` when ``q.fetched_at > p.fetched_at`` and
    ``q.landed_at < p.landed_at``, so ``q`` belongs to a fetch made during
    ``p``'s landing delay, or later by no more than the clock of the fetches runs ahead of that of the
    landings. That is a range join, done in two equi-join steps:

    1. each page meets the fetches (one row per ``fetched_at``, with its first
       landing) of the fetch-hour buckets its own delay covers, keeping fetches
       whose first page landed before it;
    2. a fetch whose last page landed before it counts with all its pages at once; only the pages of fetches
       that were still landing are compared one by one.

    A page that lands before the next fetch starts has no pair at all. The work
    grows with the late pages and with the fetches that overtook each of them.
    """
    meta = pages.select("page_id", "fetched_at", "landed_at")
    seconds = bucket_hours * 3600

    def bucket(c):
        return F.floor(F.unix_timestamp(c) / seconds)

    ahead = meta.agg(F.max(F.unix_seconds("fetched_at") - F.unix_seconds("landed_at"))).first()[0] or 0
    last = F.floor((F.unix_seconds("landed_at") + max(0, ahead) + 1) / seconds)
    fetches = meta.groupBy("fetched_at").agg(
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"), F.count("landed_at").alias("pages")
    )
    fetches = fetches.withColumnRenamed("fetched_at", "q_fetched").withColumn("bucket", bucket("q_fetched"))
    p = meta.select(
        "page_id",
        F.col("fetched_at").alias("p_fetched"),
        F.col("landed_at").alias("p_landed"),
        F.explode(F.sequence(bucket("fetched_at"), F.greatest(bucket("fetched_at"), last))).alias("bucket"),
    )
    candidates = p.join(fetches, "bucket").filter(
        (F.col("q_fetched") > F.col("p_fetched"))
        & (F.col("first_landed") < F.col("p_landed"))
    )
    q = meta.select(F.col("fetched_at").alias("q_fetched"), F.col("landed_at").alias("q_landed"))
    landed = F.col("last_landed") < F.col("p_landed")
    page = ["page_id", "p_fetched", "p_landed"]
    whole = candidates.filter(landed).select(*page, "pages")
    partly = candidates.filter(~landed).join(q, "q_fetched").filter(F.col("q_landed") < F.col("p_landed"))
    counts = whole.union(partly.select(*page, F.lit(1).cast("long"))).groupBy(*page).agg(F.sum("pages").alias("overtaken_by"))
    delay_micros = F.unix_micros("p_landed") - F.unix_micros("p_fetched")
    return counts.select(
        "page_id",
        F.col("p_fetched").alias("fetched_at"),
        F.col("p_landed").alias("landed_at"),
        F.floor(delay_micros / F.lit(1_000_000)).cast("long").alias("lateness_seconds"),
        F.col("overtaken_by").cast("long"),
    )
