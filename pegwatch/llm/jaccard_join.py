"""Groups of documents whose word n-gram sets overlap almost fully, found exactly at any table size.

Candidates come from a bound on how far two similar sets can differ. A set is cut into more parts than
two similar sets can have differences, so at least one part is the same in both. Documents that share a part
form blocks, and a sparse product of each block's document by n-gram incidence counts the overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pegwatch.llm.key_filter import KeyFilter
from pegwatch.llm.tables import WorkTables, connected_components, is_small, sent_if_small, without_ids, written
from pegwatch.llm.words import mix, shingle_hashes, text_slices, word_hashes

SIZE_STEP = 1.5  # ratio of the set sizes that one class of parts serves
TILE_DOCS = 1000


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    words, offsets = word_hashes(texts)
    values, rows = shingle_hashes(words, offsets, n)
    cuts = np.searchsorted(rows, np.arange(len(offsets)))
    for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        yield np.unique(values[start:end])


def class_bits(percent: int) -> int:
    """Bits that tell apart the classes of set sizes which a set can share with similar ones."""
    if not 1 <= percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    return max(1, int(np.ceil(np.log(100 / percent) / np.log(SIZE_STEP) + 1e-6)).bit_length())


def part_keys(grams: np.ndarray, percent: int) -> tuple[np.ndarray, list[int]]:
    """Keys of the parts of a set, and how many parts more than one it shares with any similar set.

    A set may therefore leave out so many parts and still meet every similar set. There are parts for
    each class of set sizes from its own to that of the largest similar set; the last bits of a key, and the place
    of the number to spare, tell them apart.
    """
    size = len(grams)
    level = int(np.floor(np.log(size) / np.log(SIZE_STEP) + 1e-9))
    levels = [level]
    while size * 100 >= SIZE_STEP ** (levels[-1] + 1) * percent * (1 - 1e-6):  # a similar set may lie in the next class
        levels.append(levels[-1] + 1)
    last = (1 << class_bits(percent)) - 1
    keys, spares = [], [0] * (last + 1)
    for k in levels:
        differences = int(2 * SIZE_STEP ** (k + 1) * (100 - percent) / (100 + percent))
        spares[k & last] = 4 + differences // 5
        parts = differences + 1 + spares[k & last]
        edges = (np.arange(1, parts, dtype=np.float64) * (2.0**64 / parts)).astype(np.uint64)
        cuts = np.concatenate(([0], np.searchsorted(grams, edges), [size]))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams + np.uint64(1)), dtype=np.uint64)))
        labels = np.arange(parts, dtype=np.uint64) + np.uint64(k << 32)
        own = mix((sums[cuts[1:]] - sums[cuts[:-1]]) ^ mix(labels))
        keys.append((own & ~np.uint64(last)) | np.uint64(k & last))
    return np.concatenate(keys).view(np.int64), spares


def _profiles(n: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sizes, prints, checks, keys, spares = [], [], [], [], []
                for grams in shingle_sets(part.column("text"), n):
                    sizes.append(len(grams))
                    prints.append(int(mix(grams).sum(dtype=np.uint64).view(np.int64)) if len(grams) else 0)
                    checks.append(int(np.bitwise_xor.reduce(mix(grams ^ np.uint64(0x5DEECE66D))).view(np.int64)) if len(grams) else 0)
                    own, spare = part_keys(grams, percent) if len(grams) else (np.zeros(0, np.int64), [])
                    keys.append(own)
                    spares.append(spare)
                offsets = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(sizes, pa.int64()),
                        pa.array(prints, pa.int64()),
                        pa.array(checks, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys))),
                        pa.array(spares, pa.list_(pa.int32())),
                    ],
                    names=["doc_id", "n_shingles", "print", "check", "keys", "spare"],
                )

    return run


def _known_keys(keys: Column, known) -> Column:
    """The keys of each row's list that a broadcast filter lets pass."""

    @F.arrow_udf("array<bigint>")
    def select(lists: pa.Array) -> pa.Array:
        values = lists.flatten().to_numpy(zero_copy_only=False)
        passed = known.value.passes(values.view(np.uint64))
        ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
        cuts = np.concatenate(([0], np.cumsum(passed)))[np.concatenate(([0], ends))]
        return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(values[passed]))

    return select(keys)


def linked_pairs(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join the similar sets of one block: a spanning forest, not every pair.

    The overlaps of one set with all others are a row of the incidence matrix times its transpose. Sets
    that are already joined or whose size rules the pair out are discarded before a link is given.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    grams, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    rows = owner[order]
    starts = np.searchsorted(column[order], np.arange(len(grams) + 1))
    begins = np.concatenate(([0], np.cumsum(sizes)))
    group = np.arange(len(sets))
    for i in range(len(sets)):
        own = column[begins[i] : begins[i + 1]]
        low, count = starts[own], starts[own + 1] - starts[own]
        low, count = low[count > 1], count[count > 1]
        if not len(low):
            continue
        spots = np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
        overlap = np.bincount(rows[spots], minlength=len(sets))
        close = 100 * overlap >= percent * (sizes + sizes[i] - overlap)
        for j in np.flatnonzero(close & (group != group[i])).tolist():
            if group[j] != group[i]:
                yield i, j
                group[group == group[j]] = group[i]


def _links(n: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids, sets = [], []
        for batch in table.combine_chunks().to_batches():
            for part in text_slices(batch):
                ids += part.column("doc_id").to_pylist()
                sets += shingle_sets(part.column("text"), n)
        pairs = list(linked_pairs(sets, percent))
        return pa.table({"a": pa.array([ids[i] for i, _ in pairs], pa.int64()), "b": pa.array([ids[j] for _, j in pairs], pa.int64())})

    return run


def _compared(docs: DataFrame, members: DataFrame, n: int, percent: int) -> DataFrame:
    """Links ``a, b`` within each ``block, i, j`` of ``members``; only the texts of members are shuffled."""
    known = None
    if not is_small(members):
        known = docs.sparkSession.sparkContext.broadcast(KeyFilter(members.select(F.xxhash64("doc_id").alias("key"))))

        @F.arrow_udf("boolean")
        def may_be_member(hashes: pa.Array) -> pa.Array:
            return pa.array(known.value.passes(hashes.to_numpy(zero_copy_only=False).view(np.uint64)))

        docs = docs.where(may_be_member(F.xxhash64("doc_id")))
    texts = docs.join(sent_if_small(members), "doc_id")
    links = written(texts.groupBy("block", "i", "j").applyInArrow(_links(n, percent), "a long, b long"), "links")
    if known is not None:
        known.destroy()
    return links


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Put documents into groups connected by links of at least ``percent`` Jaccard similarity.

    ``docs`` needs ``doc_id`` (bigint, unique) and ``text``; other columns are ignored. A document's set holds
    its distinct runs of ``n`` lower-cased words (the whole sequence if it has fewer). Documents without words
    (null, empty or blank text) have an empty set and link with nothing.

    Equal sets are merged first, so exact copies cost one row each. A block of candidates with more than
    ``TILE_DOCS`` documents is dealt out as pairs of tiles, which many tasks share; only links that join
    two groups are returned from a tile, never all pairs. Any ``percent`` from 1 to 100 is exact; the lower it is, the
    more documents of similar size share a block and are compared.

    Returns ``doc_id, n_shingles, component_id``: the size of the set and the smallest id reachable by links.
    """
    base = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_shingles long, print long, check long, keys array<long>, spares array<int>"
    work = WorkTables()
    parts = work.write(base.mapInArrow(_profiles(n, percent), schema), "set-parts")
    alike = ["n_shingles", "print", "check"]
    profiles = written(parts.select("doc_id", *alike), "set-profiles")
    classes = profiles.where("n_shingles > 0").groupBy(*alike).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("docs"))
    classes = written(classes, "set-classes")

    repeats = profiles.join(classes.where("docs > 1"), alike).where("doc_id <> first_id")
    repeats = work.write(repeats.select(F.xxhash64("doc_id", *alike).alias("repeat")), "set-repeats")
    firsts = parts.join(sent_if_small(repeats), F.xxhash64("doc_id", *alike) == F.col("repeat"), "left_anti")
    keys = firsts.select(F.explode("keys").alias("key"))
    shared = work.write(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-parts")
    # Most parts are in one set only. They are dropped where they are read, before a join has to move them.
    known = docs.sparkSession.sparkContext.broadcast(KeyFilter(shared))
    size_class = F.col("key").bitwiseAND((1 << class_bits(percent)) - 1).cast("int")
    keyed = firsts.select("doc_id", "spares", F.explode(_known_keys(F.col("keys"), known)).alias("key"))
    keyed = keyed.select("doc_id", "key", F.get("spares", size_class).alias("spare"))
    # Similar sets share more parts than either can spare. So each leaves out its most common ones, in an order that
    # holds for all, and the rarest part that two similar sets share stays in both.
    commonest = Window.partitionBy("doc_id", size_class).orderBy(F.desc("n"), "key")
    needed = keyed.join(sent_if_small(shared), "key").withColumn("place", F.row_number().over(commonest))
    needed = work.write(needed.where("place > spare").select("doc_id", "key"), "needed-parts")
    known.destroy()
    work.remove(parts, shared)
    lowest = needed.groupBy("key").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1").select("key", "a")
    lowest = work.write(lowest, "needed-keys")
    candidates = needed.join(sent_if_small(lowest), "key").select("a", F.col("doc_id").alias("b"))
    blocks = written(connected_components(candidates, "candidate-blocks"), "blocks")
    work.remove()

    sizes = blocks.groupBy("component").agg(F.count("*").alias("docs"))
    tiled = blocks.join(sizes, "component").withColumn("tiles", F.ceil(F.col("docs") / TILE_DOCS).cast("int"))
    bags = F.greatest(F.lit(1), F.ceil(F.lit(blocks.count() / TILE_DOCS))).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    tiled = tiled.select(
        F.col("node").alias("doc_id"),
        F.when(F.col("tiles") > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), bags)).alias("block"),
        own.alias("tile"),
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"),
    )
    members = tiled.select("doc_id", "block", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"))
    links = _compared(base, written(members, "block-members"), n, percent)
    groups = connected_components(links, "link-groups")

    named = classes.join(groups, classes["first_id"] == groups["node"], "left")
    named = named.select(*alike, F.coalesce("component", "first_id").alias("found_id"))
    return profiles.join(named, alike, "left").select(
        "doc_id", "n_shingles", F.coalesce("found_id", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns included, without all but the first document of each group."""
    return without_ids(docs, similar_groups(docs, n, percent).where("component_id <> doc_id"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs, over the whole table."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"), n=3, percent=90)
