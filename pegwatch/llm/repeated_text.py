"""Remove passages that occur earlier in the corpus, found with suffix arrays of text that may repeat.

Every run of ``length`` bytes belongs to the short run inside it that hashes lowest. Runs that are equal have
the same one, so stretches of text dealt out by it bring all equal runs to one shard. There a suffix array,
built by induced sorting, and its common prefixes tell which runs occur before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pegwatch.llm.key_filter import KeyFilter
from pegwatch.llm.tables import WorkTables, written
from pegwatch.llm.words import mix, rolling_powers, text_bytes, text_slices
from pegwatch.session import broadcast_if_small

LENGTH = 100
GAP = 1  # the letter between two stretches of a suffix array; 0 ends it and bytes follow
SEED = 32  # bytes of the short runs
BLOCK_BYTES = 1 << 16  # of text hashed at once; its arrays stay in a processor's cache
SHARD_BYTES = 1 << 20
SENT_ROWS = 2_000_000  # repeated seeds or documents of up to so many rows are broadcast, more are joined by a shuffle
ORDERS = range(1, 7)  # orders of the seeds by which differing stretches are cut again before they are sorted
_PLACE = (1 << 20) - 1
_STRETCHES = "seed long, doc_id long, start long, size int, print long"
_PLACES = ", parent long, place long"
_PIECES = "seed long, doc_id long, start long, content binary"


def _lowest(seeds: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` values in a row, the leftmost of equal ones, with its place in the bits of ``_PLACE``."""
    lowest = (seeds & ~np.uint64(_PLACE)) | np.arange(len(seeds), dtype=np.uint64)
    reach = 1
    while 2 * reach <= width:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    if width > reach:
        lowest = np.minimum(lowest[: reach - width], lowest[width - reach :])
    return lowest


def stretches(data: np.ndarray, rows: np.ndarray, length: int, orders: range = range(1)) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut all runs of ``length`` bytes within a row into stretches that share their lowest seed.

    Yields arrays ``seed, row, start, size, print``, block by block; ``start`` counts from the row's first byte. With
    several ``orders`` of the seeds, stretches share the lowest seed in each of them.
    """
    up, down = rolling_powers(BLOCK_BYTES + length)
    ends = rows[1:]
    edges = np.unique(np.concatenate((rows, ends - length + 1)))  # where runs begin and cease to lie within a row
    factors = mix(np.array(orders, dtype=np.uint64) + np.uint64(1)) | np.uint64(1)
    for first in range(0, len(data) - length + 1, BLOCK_BYTES):
        part = data[first : first + BLOCK_BYTES + length - 1]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part + np.uint64(1)) * up[: len(part)], out=sums[1:])
        plain = (sums[SEED:] - sums[:-SEED]) * down[: len(part) - SEED + 1]
        # The high bits of a product order the seeds; only the lowest ones are hashed in full.
        lowest = [_lowest(plain * factor, length - SEED + 1) for factor in factors]
        changed = np.zeros(len(lowest[0]), dtype=bool)
        for places in lowest:
            changed[1:] |= places[1:] != places[:-1]
        changed[0] = True
        changed[edges[slice(*np.searchsorted(edges, (first, first + len(changed))))] - first] = True
        new = np.flatnonzero(changed)
        last = np.append(new[1:], len(changed)) - 1
        row = np.searchsorted(ends, new + first, side="right")
        whole = np.flatnonzero(new + first + length <= ends[row])
        if not len(whole):
            continue
        new, last, row = new[whole], last[whole], row[whole]
        seed = np.zeros(len(new), dtype=np.uint64)
        for order, places in zip(orders, lowest):
            seed = mix(seed ^ mix(plain[(places[new] & np.uint64(_PLACE)).astype(np.int64)] + np.uint64(order)))
        end = last + length
        yield seed, row, new + first - rows[row], end - new, mix((sums[end] - sums[new]) * down[new])


def _ranks(order: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """The rank of each row by ``keys``, which ``order`` sorts; equal rows share one."""
    new = np.zeros(len(order), dtype=bool)
    for key in keys:
        new[1:] |= np.diff(key[order]) != 0
    out = np.empty(len(order), dtype=np.int64)
    out[order] = np.cumsum(new)
    return out


def _part_ranks(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, bits: int) -> np.ndarray:
    """Ranks of parts of ``codes``, none of which begins another one; codes have up to ``bits`` bits."""
    width = 63 // bits
    codes = np.concatenate((codes, np.zeros(width, dtype=np.int64)))

    def packed(rows: np.ndarray, skip: int) -> np.ndarray:
        key = np.zeros(len(rows), dtype=np.int64)
        for i in range(skip, skip + width):
            there = sizes[rows] > i
            key = (key << bits) | np.where(there, codes[np.where(there, starts[rows] + i, 0)], 0)
        return key

    key = packed(np.arange(len(starts)), 0)
    rank, skip, tied = _ranks(np.argsort(key), key), width, np.flatnonzero(sizes > width)
    # Ranks leave room for the parts that a longer look tells apart.
    rank = np.concatenate(([0], np.cumsum(np.bincount(rank))))[rank]
    while len(tied):
        tied = tied[np.bincount(rank[tied])[rank[tied]] > 1]
        if not len(tied):
            break
        key, group = packed(tied, skip), rank[tied]
        order = np.lexsort((key, group))
        fine = _ranks(order, group, key)[order]
        first = np.concatenate(([0], np.flatnonzero(np.diff(fine)) + 1))
        begins = np.concatenate(([0], np.flatnonzero(np.diff(group[order])) + 1))
        place = np.arange(len(order))
        rank[tied[order]] += first[np.searchsorted(first, place, side="right") - 1] - begins[np.searchsorted(begins, place, side="right") - 1]
        skip += width
        tied = tied[sizes[tied] > skip]
    return rank


def _sorted_suffixes(rank: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text of ranks, by twice as many of its values each time until all differ."""
    reach = 1
    while True:
        after = np.zeros(len(rank), dtype=np.int64)
        after[:-reach] = rank[reach:] + 1
        key = rank * np.int64(len(rank) + 1) + after
        order = np.argsort(key)
        rank = _ranks(order, key)
        reach *= 2
        if rank[order[-1]] == len(rank) - 1 or reach >= len(rank):
            return order


def suffix_array(text: list[int], letters: int) -> list[int]:
    """Sort the suffixes of ``text``, whose last value is 0 and occurs nowhere else, by induction.

    Suffixes smaller than the next one are classified first. The leftmost of each such run, sorted by the parts from
    one leftmost one to the next, induce the order of all others.
    """
    values, size = np.array(text, dtype=np.int64), len(text)
    if size == 1:
        return [0]
    turns = np.flatnonzero(np.diff(values))
    turns = turns[np.searchsorted(turns, np.arange(size - 1))]
    rising = np.append(values[turns] < values[turns + 1], True)
    leftmost = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    sizes = np.diff(np.append(leftmost, size - 1)) + 1
    order = leftmost[_sorted_suffixes(_part_ranks(2 * values + rising, leftmost, sizes, (2 * letters).bit_length()))]

    ends = np.cumsum(np.bincount(values, minlength=letters))
    heads, tails = np.concatenate(([0], ends[:-1])).tolist(), ends.tolist()
    # The letter before each suffix, or -1 where the suffix before it is not induced in that pass.
    before = np.concatenate(([-1], values[:-1]))
    falls = np.concatenate(([False], ~rising[:-1]))
    falling, climbing = np.where(falls, before, -1).tolist(), np.where(falls, -1, before).tolist()
    found, free = np.full(size, -1), np.bincount(values[order], minlength=letters)
    # Sorted leftmost suffixes go to the end of their letter's range.
    first = np.cumsum(free) - free
    found[ends[values[order]] - free[values[order]] + np.arange(len(order)) - first[values[order]]] = order
    found = found.tolist()
    for i in found:
        if i > 0 and (c := falling[i]) >= 0:
            found[heads[c]] = i - 1
            heads[c] += 1
    for place in range(size - 1, -1, -1):
        i = found[place]
        if i > 0 and (c := climbing[i]) >= 0:
            tails[c] -= 1
            found[tails[c]] = i - 1
    return found


def shared_runs(data: bytes, gaps: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes share a prefix of ``length`` bytes without a gap with the one sorted before them."""
    passed = np.zeros(len(data) + 1, dtype=np.int64)
    passed[gaps + 1] = 1
    passed = np.cumsum(passed)
    whole = np.zeros(len(order), dtype=bool)
    whole[: len(data) - length + 1] = passed[length:] == passed[:-length]
    words = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    at = np.flatnonzero(whole[order[1:]] & whole[order[:-1]]) + 1
    for skip in (*range(0, length - 8, 8), length - 8):
        at = at[words[order[at] + skip] == words[order[at - 1] + skip]]
    shared = np.zeros(len(order), dtype=bool)
    shared[at] = True
    return shared


def earlier_runs(parts: list[bytes], length: int) -> np.ndarray:
    """Places in the parts, put end to end with one byte between, whose run of ``length`` bytes occurs before."""
    data = b"\0".join(parts) + b"\0\0"
    values = np.frombuffer(data, dtype=np.uint8).astype(np.int64) + 2
    gaps = np.cumsum([len(part) + 1 for part in parts]) - 1
    values[gaps] = GAP
    values[-1] = 0
    order = np.array(suffix_array(values.tolist(), 258))
    group = np.cumsum(~shared_runs(data, np.append(gaps, len(data) - 1), order, length))
    first = np.full(group[-1] + 1, len(data))
    np.minimum.at(first, group, order)
    return np.sort(order[order > first[group]])


def _text_stretches(batch: pa.RecordBatch, length: int) -> Iterator[dict]:
    """Stretches of whole texts, as columns."""
    for part in text_slices(batch):
        ids = part.column("doc_id")
        for seed, row, start, size, check in stretches(*text_bytes(part.column("text")), length):
            yield {"seed": seed, "doc_id": ids.take(pa.array(row)), "start": start, "size": size.astype(np.int32), "print": check}


def _piece_stretches(batch: pa.RecordBatch, length: int) -> Iterator[dict]:
    """Cut stretches again by further orders of seeds; ``parent`` is the seed that they had, ``place`` a hash of each."""
    for part in text_slices(batch, "content"):
        data, rows = text_bytes(part.column("content"))
        parents, begins = part.column("seed").to_numpy().view(np.uint64), part.column("start").to_numpy()
        ids = part.column("doc_id")
        for seed, row, start, size, check in stretches(data, rows, length, ORDERS):
            own = ids.take(pa.array(row))
            seed, begin = mix(parents[row] ^ seed), begins[row] + start
            place = mix(mix(seed ^ own.to_numpy().view(np.uint64)) + begin.view(np.uint64))
            columns = {"seed": seed, "doc_id": own, "start": begin, "size": size.astype(np.int32), "print": check}
            yield columns | {"parent": parents[row], "place": place, "content": (data, rows[row] + start)}


def _columns(columns: dict, names: list[str], rows: np.ndarray) -> pa.RecordBatch:
    """The given rows of the named columns; hashes become signed and content is cut out only here."""
    arrays = []
    for name in names:
        if name == "content":
            data, first = columns[name]
            last = first + columns["size"]
            array = pa.array([data[a:b].tobytes() for a, b in zip(first[rows].tolist(), last[rows].tolist())], pa.binary())
        elif isinstance(columns[name], pa.Array):
            array = columns[name].take(pa.array(rows))
        else:
            values = columns[name][rows]
            array = pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)
        arrays.append(array)
    return pa.RecordBatch.from_arrays(arrays, names=names)


def _seeds(cut, length: int):
    """Only the seeds of stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in cut(batch, length):
                yield pa.RecordBatch.from_arrays([pa.array(columns["seed"].view(np.int64))], names=["key"])

    return run


def _passing(cut, length: int, key: str, wanted, names: list[str]):
    """Stretches whose ``key`` may be in the broadcast filter ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in cut(batch, length):
                yield _columns(columns, names, np.flatnonzero(wanted.value.passes(columns[key])))

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            rows = []
            for doc_id, text, places in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "places"))):
                data = text.encode()
                rows += [(p["seed"], doc_id, p["start"], data[p["start"] : p["start"] + p["size"]]) for p in places]
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["seed", "doc_id", "start", "content"])


def joined_pieces(pieces: Iterator[tuple[int, int, bytes]], length: int) -> Iterator[tuple[int, int, bytes]]:
    """Join pieces of a document, in order of their start, where no run of ``length`` bytes lies between them."""
    last_id, first, text = None, 0, b""
    for doc_id, start, content in pieces:
        if doc_id == last_id and start <= first + len(text) - length + 1:
            text += content[max(0, first + len(text) - start) :]
            continue
        if last_id is not None:
            yield last_id, first, text
        last_id, first, text = doc_id, start, content
    if last_id is not None:
        yield last_id, first, text


def _compared(length: int):
    def run(table: pa.Table, listed: pa.Table) -> pa.Table:
        table = table.filter(pc.is_in(table.column("place"), listed.column("place").combine_chunks()))
        if not table.num_rows:
            return pa.table({"doc_id": pa.array([], pa.int64()), "start": pa.array([], pa.int64()), "size": pa.array([], pa.int32())})
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        columns = (table.column(name).to_pylist() for name in ("doc_id", "start", "content"))
        ids, firsts, parts = zip(*joined_pieces(zip(*columns), length))
        at = earlier_runs(parts, length)
        begins = np.concatenate(([0], np.cumsum([len(p) + 1 for p in parts])))
        part = np.searchsorted(begins, at, side="right") - 1
        new = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 1) | (np.diff(part) != 0)))) if len(at) else at
        last = np.concatenate((new[1:], [len(at)])).astype(np.int64) - 1
        starts = np.array(firsts)[part[new]] + at[new] - begins[part[new]]
        return pa.table(
            {"doc_id": pa.array(np.array(ids)[part[new]]), "start": pa.array(starts), "size": pa.array((at[last] - at[new] + length).astype(np.int32)) if len(at) else pa.array([], pa.int32())}
        )

    return run


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans ``doc_id, start, size`` of bytes whose run of ``length`` bytes occurs earlier in the corpus.

    Earlier is a smaller ``doc_id``, or a smaller start in the same document. Spans may overlap. Stretches that
    are equal as a whole combine before the shuffle and keep their first occurrence; only stretches that share a
    seed but differ go on. They are cut again by seeds in ``ORDERS``, which parts common lines from what stands around
    them; what still differs within a seed goes to the suffix arrays.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    again, varied = _compared_whole(docs, _text_stretches, length, _STRETCHES)

    places = varied.groupBy("doc_id").agg(F.collect_list(F.struct("seed", "start", "size")).alias("places"))
    places = written(places, "varied-places")
    pieces = written(docs.join(broadcast_if_small(places, SENT_ROWS), "doc_id").mapInArrow(_cut, _PIECES), "pieces")
    again_cut, varied = _compared_whole(pieces, _piece_stretches, length, _STRETCHES + _PLACES)

    varied = written(varied.select("size", "parent", "place"), "varied-pieces")
    volume = varied.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    shard = F.pmod(F.xxhash64("parent"), F.lit(volume // SHARD_BYTES + 1))
    wanted = docs.sparkSession.sparkContext.broadcast(KeyFilter(varied.select(F.col("place").alias("key"))))
    names = ["doc_id", "start", "content", "parent", "place"]
    pieces = pieces.mapInArrow(_passing(_piece_stretches, length, "place", wanted, names), "doc_id long, start long, content binary" + _PLACES)
    compared = pieces.groupBy(shard).cogroup(varied.select("parent", "place").groupBy(shard))
    return again.union(again_cut).union(compared.applyInArrow(_compared(length), "doc_id long, start long, size int"))


def _compared_whole(texts: DataFrame, cut, length: int, schema: str) -> tuple[DataFrame, DataFrame]:
    """Compare the stretches of ``texts`` as a whole: spans of those that occur before, and first ones whose seed others have too.

    Most stretches have a seed of their own. They are left out where they are cut, before anything is shuffled; the few
    that pass the filter by chance have no others to compare with.
    """
    work = WorkTables()
    seeds = texts.mapInArrow(_seeds(cut, length), "key long").groupBy("key").agg(F.count("*").alias("n"))
    seeds = work.write(seeds.where("n > 1").select("key"), "repeated-seeds")
    repeated = texts.sparkSession.sparkContext.broadcast(KeyFilter(seeds))
    work.remove()
    names = [column.split()[0] for column in schema.split(", ")]
    parts = written(texts.mapInArrow(_passing(cut, length, "seed", repeated, names), schema), "repeated-stretches")
    repeated.destroy()
    same = ["seed", "print", "size"]
    firsts = parts.groupBy(*same).agg(F.min(F.struct("doc_id", "start", *names[5:])).alias("first"), F.count("*").alias("n"))
    firsts = written(firsts, "first-stretches")
    again = parts.join(firsts.where("n > 1"), same).where(F.struct("doc_id", "start") > F.struct("first.doc_id", "first.start"))
    varied = firsts.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed")
    return again.select("doc_id", "start", "size"), firsts.join(varied, "seed", "left_semi").select("seed", "size", "first.*")


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts, spans):
        data, kept, at, removed, runs = (text.as_py() or "").encode(), [], 0, 0, 0
        for start, end in sorted((s["start"], s["start"] + s["size"]) for s in found.as_py() or []):
            if start > at or not runs:
                kept.append(data[at:start])
                at, runs = start, runs + 1
            removed += max(0, end - at)
            at = max(at, end)
        out.append((len(data), removed, runs, b"".join([*kept, data[at:]])))
    kinds = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}
    return pa.StructArray.from_arrays([pa.array([row[i] for row in out], k) for i, k in enumerate(kinds.values())], names=list(kinds))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte that a run of ``length`` bytes covers which occurs earlier: the first occurrence stays.

    ``docs`` needs ``doc_id`` (bigint, unique) and ``text``; other columns are ignored. Matches never cross documents and are
    judged on the texts as given. Null and empty texts have no bytes; texts shorter than ``length`` stay whole.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``: ``n_spans`` counts the maximal removed runs, ``kept`` holds
    the bytes that are left.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    joined = docs.select("doc_id", "text").join(written(spans, "repeated-spans"), "doc_id", "left")
    without = F.arrow_udf(_without, "n_bytes long, n_removed long, n_spans long, kept binary")
    return joined.select("doc_id", without("text", "spans").alias("left")).select("doc_id", "left.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeats of 100 bytes, as counts and a digest."""
    left = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
