"""Find benchmark passages in documents by greedy string tiling, also when their parts are reordered."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pegwatch.llm.words import mix, text_slices, word_hashes

SHORTEST_TILE = 5  # words
COVERAGE = 0.8
BLOCK_ITEMS = 20_000  # test items sent to the tasks at once
_FIELDS = ("item_id", "covered_words", "item_words", "coverage", "tiles")
_MATCH = "struct<item_id:bigint,covered_words:int,item_words:int,coverage:double,tiles:int>"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``size`` words, each from the one before it."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    up = np.cumprod(np.full(len(words), _STEP, dtype=np.uint64), dtype=np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up, dtype=np.uint64)))
    # Bring every window to the power of the last one instead of dividing.
    return (sums[size:] - sums[:-size]) * up[::-1][size - 1 :]


def _free_windows(taken: np.ndarray, size: int) -> np.ndarray:
    """Starts of the runs of ``size`` words that hold no taken word."""
    if len(taken) < size:
        return np.zeros(0, dtype=np.int64)
    marks = np.concatenate(([0], np.cumsum(taken)))
    return np.flatnonzero(marks[size:] == marks[:-size])


def _common_run(item: np.ndarray, text: np.ndarray, used: np.ndarray, taken: np.ndarray, size: int) -> tuple[int, int] | None:
    """First place in the item, and in the text, of an untaken run of ``size`` words that both have."""
    ours, theirs = _free_windows(used, size), _free_windows(taken, size)
    if not len(ours) or not len(theirs):
        return None
    both = window_hashes(np.concatenate((item, text)), size)
    a, b = both[ours], both[theirs + len(item)]
    for i in np.flatnonzero(np.isin(a, b)).tolist():
        for j in np.flatnonzero(b == a[i]).tolist():
            if np.array_equal(item[ours[i] : ours[i] + size], text[theirs[j] : theirs[j] + size]):
                return int(ours[i]), int(theirs[j])
    return None


def tile(item: np.ndarray, text: np.ndarray, shortest: int) -> tuple[int, int]:
    """Words of ``item`` covered by tiles and the number of tiles.

    The longest run that both sequences still have free becomes a tile, again and again, until none of
    ``shortest`` words is left. Tiles never overlap, in either sequence, and may come in any order.
    """
    used, taken = np.zeros(len(item), dtype=bool), np.zeros(len(text), dtype=bool)
    tiles, most = 0, min(len(item), len(text))
    while most >= shortest:
        low, high, found = shortest, most, None
        while low <= high:  # a common run of a length contains one of every smaller length
            middle = high if found is None and high == most else (low + high) // 2
            place = _common_run(item, text, used, taken, middle)
            if place:
                found, low = (middle, *place), middle + 1
            else:
                high = middle - 1
        if found is None:
            break
        most, i, j = found
        used[i : i + most] = taken[j : j + most] = True
        tiles += 1
    return int(used.sum()), tiles


class TestItems:
    """One block of test items: their words, and where their runs of a seed length occur."""

    def __init__(self, ids: list[int], texts: list[str | None], shortest: int):
        words, offsets = word_hashes(pa.array(texts, pa.string()))
        self.ids, self.shortest = ids, shortest
        self.words = [words[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        self.seeds = {}
        for size in {min(shortest, len(w)) for w in self.words if len(w)}:
            own = [(k, window_hashes_of(w, size)) for k, w in enumerate(self.words) if min(shortest, len(w)) == size]
            hashes = np.concatenate([h for _, h in own])
            items = np.repeat([k for k, _ in own], [len(h) for _, h in own])
            order = np.lexsort((items, hashes))
            same = (np.diff(hashes[order]) == 0) & (np.diff(items[order]) == 0)
            order = order[np.concatenate(([True], ~same))]  # an item of equal words has one seed, not one at each place
            sieve = np.zeros(1 << 20, dtype=bool)
            sieve[(hashes >> np.uint64(44)).astype(np.int64)] = True
            self.seeds[size] = hashes[order], items[order], sieve

    def matches(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(row, item, covered words, tiles)`` for every row and item that share a seed."""
        for size, (hashes, items, sieve) in self.seeds.items():
            windows = window_hashes_of(words, size)
            spots = np.flatnonzero(sieve[(windows >> np.uint64(44)).astype(np.int64)])
            low, high = np.searchsorted(hashes, windows[spots]), np.searchsorted(hashes, windows[spots], side="right")
            rows = np.searchsorted(offsets, spots, side="right") - 1
            inside = (high > low) & (spots + size <= offsets[rows + 1])
            spots, low, high, rows = spots[inside], low[inside], high[inside], rows[inside]
            count = high - low
            which = items[np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())]
            places, rows = np.repeat(spots, count), np.repeat(rows, count)
            order = np.lexsort((places, which, rows))
            places, rows, which = places[order], rows[order], which[order]
            cuts = np.flatnonzero(np.diff(rows) | np.diff(which)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(rows)]):
                if b > a:
                    item = self.words[which[a]]
                    yield int(rows[a]), int(which[a]), *tile(item, _covered(words, places[a:b], size), size)


def window_hashes_of(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words that do not depend on where a run lies."""
    value = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size):
        value = mix(value * np.uint64(3) + words[k : k + len(value)] + np.uint64(k + 1))
    return value


def _covered(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The stretches of a text that seeds cover, with a word that matches nothing between them."""
    new = np.concatenate(([True], starts[1:] > starts[:-1] + size))
    begins = starts[new]
    ends = np.concatenate((starts[:-1][new[1:]], starts[-1:])) + size
    gap = np.zeros(1, dtype=np.uint64)
    return np.concatenate([part for a, b in zip(begins, ends) for part in (words[a:b], gap)])


def test_matches(tests: TestItems, coverage: float) -> Callable[[Column], Column]:
    """A column function that lists the test items a text holds."""

    @F.arrow_udf(f"array<{_MATCH}>")
    def find(texts: pa.Array) -> pa.Array:
        found = [[] for _ in texts]
        first = 0
        for part in text_slices(pa.RecordBatch.from_arrays([texts], names=["text"])):
            for row, item, covered, tiles in tests.matches(*word_hashes(part.column("text"))):
                size = len(tests.words[item])
                if covered >= coverage * size:
                    match = (tests.ids[item], covered, size, covered / size, tiles)
                    found[first + row].append(dict(zip(_FIELDS, match)))
            first += part.num_rows
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.int32()]
        return pa.array(found, pa.list_(pa.struct(list(zip(_FIELDS, kinds)))))

    return lambda text: find(F.lower(text.cast("string")))


def _finders(benchmark: DataFrame, coverage: float, shortest: int, block_items: int) -> Iterator[Callable[[Column], Column]]:
    """A column function for each block of test items."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.lower(F.col("text").cast("string")).alias("text"))
    blocks = max(1, -(-items.count() // block_items))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield test_matches(TestItems([r.item_id for r in own], [r.text for r in own], shortest), coverage)


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, shortest: int = SHORTEST_TILE, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Documents that hold at least the share ``coverage`` of a test item's words in long common runs.

    ``docs`` needs ``doc_id`` and ``text``; ``benchmark`` needs ``item_id`` (bigint) and ``text``. Case and white space do
    not matter. A tile has ``shortest`` words or more; an item with fewer words must occur as a whole. Null and
    blank texts match nothing. Repeated items are reported each.

    Documents are read once per block of ``block_items`` test items, so what a task holds stays bounded
    however many items there are, and no row is shuffled.

    Returns ``doc_id, item_id, covered_words, item_words, coverage, tiles``, one row for each such pair.
    """
    found = [
        docs.select("doc_id", F.inline(find(F.col("text")))) for find in _finders(benchmark, coverage, shortest, block_items)
    ]
    return reduce(DataFrame.union, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns included, that hold no test item."""
    for find in _finders(benchmark, COVERAGE, SHORTEST_TILE, BLOCK_ITEMS):
        docs = docs.where(F.size(find(F.col("text"))) == 0)
    return docs


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the table that holds a passage of the benchmark, and which."""
    return benchmark_matches(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
