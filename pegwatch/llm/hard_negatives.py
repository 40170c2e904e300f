"""Hard negatives for contrastive training: for an anchor and a positive, the best rows of other labels that score well below it.

Anchors meet all rows in threshold joins. Each join asks only for pairs above a score that few rows should reach;
anchors whose windows are not full then ask again with a lower one, down to the true limit. So the pairs that leave
the tasks stay in proportion to the windows, not to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pegwatch.llm.tables import written
from pegwatch.session import work_dir

CHUNK_BYTES = 8 << 20  # of anchors sent to all tasks at a time
BLOCK = 512, 4096  # anchors and rows compared at once
PANEL = 8  # dimensions added between two looks at the bounds
EXPECTED = 40, 1600  # rows a window should find, per row wanted, in the first joins; the last has no threshold
MAX_NORM = float(1 << 28)  # keeps a hundred times any score within a long
LIMIT = 1 << 62
VECTORS = "vec_id long, label long, anchor boolean, vector array<int>"
HITS = "window int, vec_id long, score long"
NEGATIVES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def vector_matrix(lists: pa.Array) -> np.ndarray:
    """The rows of a list column as a matrix of doubles; shorter ones end in zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def integer_vectors(rows: DataFrame, vector: str, is_anchor: Column, scale: int) -> DataFrame:
    """``vec_id, label, anchor`` and ``floor(scale * x)`` of each component, for the rows that can be compared.

    A null label, vector or component, a component that isn't finite, and a vector longer than 2**28 after scaling
    leave a row out. Of rows with one ``vec_id``, the one with the greatest values stays.
    """

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled = np.floor(scale * vector_matrix(batch.column("vector")))
            with np.errstate(over="ignore", invalid="ignore"):
                usable = np.sqrt((scaled * scaled).sum(axis=1)) < MAX_NORM  # false for NaN
            whole = np.where(usable[:, None], scaled, 0).astype(np.int32)
            sizes = np.arange(len(whole) + 1, dtype=np.int32) * whole.shape[1]
            vectors = pa.ListArray.from_arrays(pa.array(sizes), pa.array(whole.ravel()))
            columns = [batch.column(name) for name in ("vec_id", "label", "anchor")]
            yield pa.RecordBatch.from_arrays([*columns, vectors], ["vec_id", "label", "anchor", "vector"]).filter(pa.array(usable))

    known = rows.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        F.col(vector).cast("array<double>").alias("vector"),
    ).dropna()
    vectors = written(known.mapInArrow(quantise, VECTORS), "integer-vectors")
    repeated = vectors.groupBy("vec_id").count().where("count > 1").select("vec_id")
    if repeated.isEmpty():
        return vectors
    one = vectors.join(repeated, "vec_id", "left_semi").groupBy("vec_id").agg(
        F.max(F.struct("label", "anchor", "vector")).alias("r")
    )
    return written(vectors.join(repeated, "vec_id", "left_anti").unionByName(one.select("vec_id", "r.*")), "distinct-vectors")


def _rest(x: np.ndarray) -> np.ndarray:
    """Norms of what is left of each row after 0, 1, 2 ... panels."""
    squares = np.add.reduceat(x * x, np.arange(0, x.shape[1], PANEL), axis=1)
    left = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.hstack([left, np.zeros((len(x), 1))]))


def pairs_above(anchors: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs with an inner product of at least ``least`` of their anchor: anchor and row numbers, and scores.

    The index holds the leading dimensions. Those behind them are left out as long as the norms of what remains
    can't reach the lowest threshold by themselves. Partial scores over the index plus the product of the remaining
    norms bound each score from above. While many pairs pass that bound, the next dimensions are added for all of
    them; once few are left, only these are finished.
    """
    if anchors.shape[1] == 0 or not len(rows):
        pair = np.nonzero(np.broadcast_to(least[:, None] <= 0, (len(anchors), len(rows))))
        return *pair, np.zeros(len(pair[0]), dtype=np.int64)
    anchor_rest, row_rest = _rest(anchors), _rest(rows)
    if anchor_rest[:, 0].max() * row_rest[:, 0].max() > 2.0**52:  # doubles would round
        anchors, rows = anchors.astype(np.int64), rows.astype(np.int64)
    panels = anchor_rest.shape[1] - 1
    reach = anchor_rest.max(axis=0) * row_rest.max(axis=0)
    done = min(panels, panels + 1 - int(np.searchsorted(reach[:0:-1], least.min())))  # panels that the index must hold
    partial = anchors[:, : done * PANEL] @ rows[:, : done * PANEL].T
    while True:
        if done == panels:
            anchor, row = np.nonzero(partial >= least[:, None])
            return anchor, row, partial[anchor, row].astype(np.int64)
        slack = np.outer(anchor_rest[:, done], row_rest[:, done]) * (1 + 1e-9)
        anchor, row = np.nonzero(partial + slack >= least[:, None])
        if len(anchor) * 16 <= partial.size:
            score = partial[anchor, row] + (anchors[anchor, done * PANEL :] * rows[row, done * PANEL :]).sum(axis=1)
            kept = score >= least[anchor]
            return anchor[kept], row[kept], score[kept].astype(np.int64)
        partial += anchors[:, done * PANEL : (done + 1) * PANEL] @ rows[:, done * PANEL : (done + 1) * PANEL].T
        done += 1


def best_of(group: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best entries of each group: highest score, then smallest id."""
    order = np.lexsort((vec_id, -score, group))
    starts = np.flatnonzero(np.diff(group[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[place < k]


class Windows:
    """Score ranges that anchors look for rows in; an anchor may have several, numbered one after the other."""

    def __init__(self, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, k: int):
        self.anchor, self.low, self.high, self.same_label, self.k = anchor, low, high, same_label, k


def _search(ids, labels, vectors, windows: Windows, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The best rows of a batch for each window."""
    row_ids, row_labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
    rows = vector_matrix(batch.column("vector"))
    width = min(rows.shape[1], vectors.shape[1])
    asking, first = np.unique(windows.anchor, return_index=True)
    last = np.append(first[1:], len(windows.anchor))
    least = np.minimum.reduceat(windows.low, first) if len(first) else first
    for a in range(0, len(asking), BLOCK[0]):
        block = asking[a : a + BLOCK[0]]
        for r in range(0, len(rows), BLOCK[1]):
            near = vectors[block, :width].astype(np.float64), rows[r : r + BLOCK[1], :width], least[a : a + BLOCK[0]]
            anchor, row, score = pairs_above(*near)
            row += r
            wanted = (labels[block[anchor]] == row_labels[row]) == windows.same_label
            wanted &= ids[block[anchor]] != row_ids[row]
            anchor, row, score = anchor[wanted] + a, row[wanted], score[wanted]
            times = (last - first)[anchor]
            window = np.repeat(first[anchor] - np.cumsum(times) + times, times) + np.arange(times.sum())
            row, score = np.repeat(row, times), np.repeat(score, times)
            inside = (score >= windows.low[window]) & (score <= windows.high[window])
            window, row, score = window[inside], row[inside], score[inside]
            best = best_of(window, score, row_ids[row], windows.k)
            columns = [window[best].astype(np.int32), row_ids[row[best]], score[best]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["window", "vec_id", "score"])


class AnchorChunk:
    """A bounded number of anchors, and the joins of their windows with all rows."""

    def __init__(self, rows: DataFrame, anchors: pa.Table, total: int):
        self.rows, self.total = rows, total
        self.ids, self.labels = (anchors.column(name).to_numpy() for name in ("vec_id", "label"))
        self.vectors = vector_matrix(anchors.column("vector").combine_chunks()).astype(np.int32)
        sample = self.vectors.astype(np.float64)
        self.mean = sample @ sample.mean(axis=0)
        centred = sample - sample.mean(axis=0)
        self.spread = np.sqrt(np.maximum(((sample @ (centred.T @ centred / len(sample))) * sample).sum(axis=1), 0)) + 1

    def start(self, anchor: np.ndarray, high: np.ndarray, expected: int) -> np.ndarray:
        """Scores that about ``expected`` rows should lie above, not counting those above ``high``."""
        normal = NormalDist()
        above = [1 - normal.cdf((h - m) / s) for h, m, s in zip(high, self.mean[anchor], self.spread[anchor])]
        share = np.clip(np.array(above) + expected / self.total, 1e-300, None)
        steps = np.array([normal.inv_cdf(1 - x) if 1e-15 < x < 1 else (8.0 if x < 1 else -np.inf) for x in share])
        scores = self.mean[anchor] + steps * self.spread[anchor]
        return np.clip(scores, -LIMIT, LIMIT).astype(np.int64)

    def fill(self, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, k: int) -> Iterator[DataFrame]:
        """Written tables ``window, vec_id, score, rank``, which together hold the best ``k`` rows of each window."""
        open_windows = np.arange(len(anchor))
        for expected in (*EXPECTED, None):
            if not len(open_windows):
                return
            at, floor, top = anchor[open_windows], low[open_windows], high[open_windows]
            limit = floor if expected is None else np.maximum(floor, self.start(at, top, expected * k))
            final = limit <= floor
            found = self._join(Windows(at, limit, top, same_label, k), open_windows)
            full = found.groupBy("window").agg(F.count("*").alias("n")).where(F.col("n") == k).select("window").toPandas()
            finished = np.union1d(full["window"].to_numpy(), open_windows[final])
            open_windows = np.setdiff1d(open_windows, finished)
            if not len(open_windows):
                yield found
                return
            yield found.join(F.broadcast(_numbers(found.sparkSession, open_windows)), "window", "left_anti")

    def _join(self, windows: Windows, numbers: np.ndarray) -> DataFrame:
        spark = self.rows.sparkSession
        sent = spark.sparkContext.broadcast((self.ids, self.labels, self.vectors, windows, numbers))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, labels, vectors, windows, numbers = sent.value
            for batch in batches:
                for hits in _search(ids, labels, vectors, windows, batch):
                    window = pa.array(numbers[hits.column("window").to_numpy()].astype(np.int32))
                    yield pa.RecordBatch.from_arrays([window, *hits.columns[1:]], hits.schema.names)

        best = Window.partitionBy("window").orderBy(F.desc("score"), "vec_id")
        hits = self.rows.select("vec_id", "label", "vector").mapInArrow(search, HITS)
        top = written(hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= windows.k), "window-rows")
        sent.destroy()
        return top


def _numbers(spark: SparkSession, numbers: np.ndarray) -> DataFrame:
    return spark.createDataFrame(pa.table({"window": pa.array(numbers.astype(np.int32))}))


def _chunk_negatives(chunk: AnchorChunk, positives: int, negatives: int, low: int, high: int) -> Iterator[DataFrame]:
    everything = np.full(len(chunk.ids), LIMIT)
    tables = chunk.fill(np.arange(len(chunk.ids)), -everything, everything, True, positives)
    found = pa.concat_tables([table.select("window", "vec_id", "score").toArrow() for table in tables])
    anchor, positive, score = (found.column(name).to_numpy() for name in ("window", "vec_id", "score"))
    # Below zero the upper limit lies under the lower one, so no row fits.
    order = np.flatnonzero(score >= 0)
    order = order[np.lexsort((positive[order], anchor[order]))]
    anchor, positive, score = anchor[order], positive[order], score[order]
    pairs = chunk.rows.sparkSession.createDataFrame(
        pa.table(
            {
                "window": pa.array(np.arange(len(anchor), dtype=np.int32)),
                "anchor_id": pa.array(chunk.ids[anchor]),
                "positive_id": pa.array(positive),
                "positive_score": pa.array(score),
            }
        )
    )
    for table in chunk.fill(anchor, -(-low * score // 100), high * score // 100, False, negatives):
        yield table.join(F.broadcast(pairs), "window").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"),
        )


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, vector: str = "embedding", scale: int = 256,
                        positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` of every anchor.

    ``rows`` has ``vec_id``, ``label`` and a vector column; ``is_anchor`` picks the anchors among them. Components
    become ``floor(scale * x)``, so scores (inner products) are whole numbers. Higher scores come first, ties by
    smaller ``vec_id``. An anchor's positives are its first ``positives`` other rows of its label. For each, the
    first ``negatives`` rows of other labels are returned that score from ``low`` to ``high`` percent of it.

    Anchors go to the tasks in chunks of ``CHUNK_BYTES``, each joined with all rows where they lie: vectors are never
    shuffled. See :func:`integer_vectors` for rows that take no part; no anchors or no rows give an empty result.
    """
    spark = rows.sparkSession
    vectors = integer_vectors(rows, vector, is_anchor, scale)
    total, anchors, width = vectors.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector"))).first()
    chunks = max(1, -(-anchors * (4 * (width or 0) + 16) // CHUNK_BYTES))
    path = work_dir(spark, "hard-negatives")
    spark.createDataFrame([], NEGATIVES).write.parquet(path)
    for number in range(chunks if anchors else 0):
        part = F.pmod(F.xxhash64("vec_id"), F.lit(chunks)) == number
        chunk = vectors.where(F.col("anchor") & part).drop("anchor").toArrow()
        if chunk.num_rows:
            for table in _chunk_negatives(AnchorChunk(vectors, chunk, total), positives, negatives, low, high):
                table.write.mode("append").parquet(path)
    return spark.read.schema(NEGATIVES).parquet(path)
