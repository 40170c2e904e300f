"""Place documents in shards by weighted hash draws down a tree of regions, racks and shards."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 24
BLOCK_ROWS = 50_000
Tree = dict[tuple[int, int, int], float]  # weight of each shard by region, rack and shard number


def even_tree(shards: int, racks: int = 3, shards_per_rack: int = 4) -> Tree:
    """Shards of equal weight: racks of ``shards_per_rack``, regions of ``racks`` racks."""
    return {(i // (racks * shards_per_rack), i // shards_per_rack, i): 1.0 for i in range(shards)}


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own.

    No weight below the old regions changes, so a document either moves to the new shard or stays.
    """
    regions, racks, shards = (max((key[i] for key in tree), default=-1) + 1 for i in range(3))
    return tree | {(regions, racks, shards): weight}


def place(key: Column, tree: Tree) -> Column:
    """The shard of a key: at each level the child with the least ``-ln(u) / weight`` is entered.

    ``u`` is a hash of the key and the child alone. A change of weight therefore moves keys only into or out
    of the subtree it concerns, and each shard gets a share in proportion to its weight. A null key is placed
    like any other value.
    """
    children: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    for (region, rack, shard), weight in tree.items():
        path = ["", f"/{region}", f"/{region}/{rack}", f"/{region}/{rack}/{shard}"]
        for parent, child in zip(path, path[1:]):
            children[parent][child] += weight
    table = F.create_map(
        *(
            part
            for parent, below in children.items()
            for part in (
                F.lit(parent),
                F.array(*(F.struct(F.lit(float(w)).alias("weight"), F.lit(c).alias("child")) for c, w in below.items())),
            )
        )
    )

    def draw(child: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, child["child"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(u) / child["weight"]).alias("draw"), child["child"].alias("child"))

    node = F.lit("")
    for _ in range(3):
        node = F.array_min(F.transform(F.element_at(table, node), draw))["child"]
    return F.element_at(F.split(node, "/"), -1).cast("int")


def with_slots(placed: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``slot``: numbers without a gap, from 0, within each ``shard`` of rows that have a ``doc_id``.

    A shard is numbered in hashed blocks of about ``block_rows`` rows, which start where the blocks before them
    end. No task sorts a whole shard.
    """
    blocks = max(1, placed.count() // (block_rows * SHARDS) + 1)
    placed = placed.withColumn("_block", F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(blocks)).cast("int"))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "_block").agg(F.count("*").alias("_rows"))
    starts = starts.select("shard", "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("doc_id")) - 1
    numbered = placed.withColumn("_within", within).join(starts, ["shard", "_block"])
    return numbered.withColumn("slot", (F.col("_start") + F.col("_within")).cast("long")).drop("_block", "_within", "_start")


def shard_documents(docs: DataFrame, tree: Tree) -> DataFrame:
    """Place every document by its id and say where it would lie with one more shard.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. ``size`` is the text's UTF-8 bytes plus 8
    for the id; a null text has none and checksum 0. Repeated ids share a shard and get slots of their own.
    Other columns are ignored.
    """
    data = F.col("text").cast("binary")
    placed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length(data), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32(data), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"),
        place(F.col("doc_id"), tree).alias("shard"),
        place(F.col("doc_id"), with_new_shard(tree)).alias("grown_shard"),
    )
    return with_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of equal weight."""
    return shard_documents(spark.read.parquet(f"{folder}/documents.parquet"), even_tree(SHARDS))
