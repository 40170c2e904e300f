"""Exact deduplication of texts that differ at most in white space, safe for very large groups of copies."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pegwatch.llm.tables import without_ids

SPACE = r"[\x20\x09-\x0D]+"
_SPAN = Decimal(1 << 64)  # one more code point outweighs any difference in ids
_LAST_ID = Decimal((1 << 63) - 1)


def _rank(chars: Column, doc_id: Column) -> Column:
    """One number per row, greatest for the most code points and then the smallest id."""
    below = F.lit(_LAST_ID) - doc_id.cast("decimal(20,0)")
    return (chars.cast("decimal(10,0)") * F.lit(_SPAN) + below).cast("decimal(38,0)")


def _ranked_id(rank: Column) -> Column:
    return (F.lit(_LAST_ID) - rank % F.lit(_SPAN)).cast("long")


def duplicate_groups(docs: DataFrame, salts: int = 16) -> DataFrame:
    """Say of every document which copy of its text stays.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored. Texts are equal when they are
    identical without the characters ``[\\x20\\x09-\\x0D]``; null counts as empty. The copy with the most code
    points in its original text stays, then the one with the smallest id.

    Copies combine in three stages, each on digest *and* full content, so a digest shared by different texts
    never merges them: within a task before the shuffle, within one of ``salts`` parts of a digest, and over
    the parts. A group may hold any share of the table, since each stage passes on one row per task or part.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input row. An id repeated on
    several rows of one group is counted once per row and kept on each. An empty table gives no rows.
    """
    normal = F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, "")
    rows = docs.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("chars"), normal.alias("content"))
    rows = rows.select("*", F.sha2(F.col("content").cast("binary"), 256).alias("digest"))
    parts = rows.groupBy("digest", "content", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")).agg(
        F.max(_rank(F.col("chars"), F.col("doc_id"))).alias("best"), F.count("*").alias("size")
    )
    groups = parts.groupBy("digest", "content").agg(F.max("best").alias("best"), F.sum("size").alias("size"))
    groups = groups.where("size > 1").select(
        F.col("digest").alias("of_digest"),
        F.xxhash64("content").alias("of_check"),
        _ranked_id(F.col("best")).alias("best_id"),
        "size",
    )
    members = rows.select("doc_id", "digest", F.xxhash64("content").alias("check"))
    joined = members.join(groups, (F.col("digest") == F.col("of_digest")) & (F.col("check") == F.col("of_check")), "left")
    keep = F.coalesce("best_id", "doc_id")
    return joined.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (keep == F.col("doc_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns included, whose text is the copy that stays."""
    return without_ids(docs, duplicate_groups(docs).where("NOT kept"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies over the whole ``documents`` table."""
    return duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
