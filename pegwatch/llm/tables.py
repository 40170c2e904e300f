"""Intermediate tables and graph components shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pegwatch.session import broadcast_if_small, work_dir

SENT_ROWS = 200_000  # short rows that a join may broadcast: some 20 MB of the driver's memory
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let queries within delete their shuffle files when they end, not when the garbage collector finds them."""
    before = spark.conf.get(RELEASE_SHUFFLES)
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)


def _write(df: DataFrame, path: str) -> DataFrame:
    with _released_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the cluster's shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, never a recomputation from the texts.
    """
    return _write(df, work_dir(df.sparkSession, name))


class WorkTables:
    """Tables that one run of an operator writes, and removes once nothing reads them any more."""

    def __init__(self):
        self._folders = []

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """As ``written``; the table can be removed."""
        path = work_dir(df.sparkSession, name)
        table = _write(df, path)
        self._folders.append((table, path))
        return table

    def remove(self, *tables: DataFrame) -> None:
        """Delete the files of tables that this object wrote; all of its tables if none is given."""
        gone = [(t, path) for t, path in self._folders if not tables or any(t is x for x in tables)]
        for table, path in gone:
            folder = table.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)
        self._folders = [(t, path) for t, path in self._folders if all(path != p for _, p in gone)]


def is_small(df: DataFrame) -> bool:
    """Whether a join may broadcast ``df``."""
    return df.limit(SENT_ROWS + 1).count() <= SENT_ROWS


def sent_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast of up to ``SENT_ROWS`` rows; more are joined by a shuffle, however small their files are.

    A broadcast table passes through the driver, which must not need more memory for more documents.
    """
    return F.broadcast(df) if is_small(df) else df.hint("merge")


def without_ids(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns included, whose ``doc_id`` is not in ``gone``.

    Up to a million ids (16 MB) are broadcast, so that no text is shuffled; more are joined by a shuffle.
    """
    ids = written(gone.select(F.col("doc_id").alias("_gone_id")), "gone-ids")
    return docs.join(broadcast_if_small(ids, 1_000_000), docs["doc_id"] == ids["_gone_id"], "left_anti")


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Components of an undirected graph given as ``(a, b)`` rows: one row ``(node, component)`` per node.

    ``component`` is the smallest node of the component. Nodes without an edge to another node are left
    out. Alternates two steps until the edges settle into stars: link every larger neighbour of a node to
    its smallest one, then every smaller neighbour. Minima combine before the shuffle and nothing is
    collected per node, so a node may have any number of edges.
    """
    greater, less = F.greatest("a", "b"), F.least("a", "b")
    work = WorkTables()
    stars = work.write(edges.where("a <> b").select(greater.alias("a"), less.alias("b")).distinct(), name)
    checksum = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    state = stars.agg(*checksum).first()
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.first("a")).alias("low"))
        lowest = work.write(lowest, name)  # a join of two shuffled sides, so that a node with many edges can be split
        lowest = lowest.hint("merge") if state[0] > SENT_ROWS else lowest
        larger = both.where("b > a").join(lowest, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = work.write(larger.distinct(), name)
        work.remove(stars, lowest)
        lowest = larger.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("low"))
        lowest = lowest.hint("merge") if state[0] > SENT_ROWS else lowest
        smaller = larger.join(lowest, F.col("a") == F.col("n")).where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = work.write(smaller.union(lowest.select("n", "low")).distinct(), name)
        work.remove(larger)
        now = stars.agg(*checksum).first()
        if now == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )
        state = now
