"""Count the tokens of every document in flat token files, which hold nothing but token ids and separators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
GROUP_BLOCKS = 1024


def token_blocks(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Cut flat files into blocks: ``file, block, data``, numbered from 0 in each file.

    Any store that Spark reads will do. A task reads a file at a time, so files should be of the usual size of
    part files, and cannot exceed 2 GB. Empty files have no block.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    steps = F.sequence(F.lit(0), F.floor((F.col("length") - 1) / block_bytes).cast("int"))
    blocks = files.select(F.col("path").alias("file"), "content", F.explode(steps).alias("block"))
    return blocks.select("file", "block", F.substring("content", F.col("block") * block_bytes + 1, F.lit(block_bytes)).alias("data"))


def _scan(separator: int, kind: str):
    width = np.dtype(kind).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, tails, runs = [], [], []
            for data in batch.column("data"):
                tokens = np.frombuffer(data.as_buffer(), dtype=kind, count=len(data.as_buffer()) // width)
                found = np.flatnonzero(tokens == separator)
                sizes.append(len(tokens))
                tails.append(len(tokens) - found[-1] - 1 if len(found) else None)
                runs.append(np.diff(found, prepend=-1) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("block"), pa.array(sizes, pa.int64()), pa.array(tails, pa.int64()), pa.array(runs, pa.list_(pa.int64()))],
                names=["file", "block", "tokens", "tail", "runs"],
            )

    return run


def document_lengths(blocks: DataFrame, separator: int, kind: str = "<u2") -> DataFrame:
    """Token count of each document: ``file, position, n_tokens``, in the order of the file from 0.

    ``blocks`` has the columns of :func:`token_blocks`; all but the last of a file hold whole tokens of the numpy type ``kind``.
    Each block is searched for separators by itself. A prefix scan then gives every block the number of
    documents and the open tokens before it: first over groups of blocks, then within each group, so a file may
    have any number of blocks. Separators are not counted. Two in a row enclose an empty document; tokens after
    the last one are a document too. Bytes at the end that do not fill a token are ignored.
    """
    found = blocks.select("file", "block", "data").mapInArrow(
        _scan(separator, kind), "file string, block int, tokens long, tail long, runs array<long>"
    )
    # A block resets the open tokens to its tail if it has a separator and else adds to them, so what is open
    # before a block follows from running sums and the greatest sum at a reset.
    found = found.withColumn("group", F.floor(F.col("block") / GROUP_BLOCKS)).withColumn("ends", F.size("runs"))
    within = Window.partitionBy("file", "group").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    found = found.withColumn("upto", F.sum("tokens").over(within)).withColumn("ended", F.sum("ends").over(within))
    found = found.withColumn("reset", F.max(F.col("upto") - F.col("tail")).over(within))

    groups = found.groupBy("file", "group").agg(F.max("upto").alias("size"), F.max("ended").alias("closed"), F.max("reset").alias("last"))
    over = Window.partitionBy("file").orderBy("group").rowsBetween(Window.unboundedPreceding, 0)
    groups = groups.withColumn("size_upto", F.sum("size").over(over)).withColumn("closed_upto", F.sum("closed").over(over))
    groups = groups.withColumn("start", F.col("size_upto") - F.col("size"))
    groups = groups.withColumn("last_upto", F.max(F.col("start") + F.col("last")).over(over))
    before = F.lag("last_upto").over(Window.partitionBy("file").orderBy("group"))
    groups = groups.select("file", "group", "start", (F.col("closed_upto") - F.col("closed")).alias("closed"), F.coalesce(before, F.lit(0)).alias("last"), "size_upto", "last_upto", "closed_upto")

    earlier = F.lag("reset").over(Window.partitionBy("file", "group").orderBy("block"))
    placed = found.withColumn("earlier", earlier).join(groups.select("file", "group", "start", "closed", "last"), ["file", "group"])
    begins = F.coalesce(F.col("start") + F.col("earlier"), F.col("last"))
    opened = F.col("start") + F.col("upto") - F.col("tokens") - begins
    documents = placed.select("file", (F.col("closed") + F.col("ended") - F.col("ends")).alias("first"), opened.alias("open"), F.posexplode("runs"))
    documents = documents.select(
        "file", (F.col("first") + F.col("pos")).alias("position"), (F.col("col") + F.when(F.col("pos") == 0, F.col("open")).otherwise(0)).alias("n_tokens")
    )
    last = groups.groupBy("file").agg(F.max("size_upto").alias("size"), F.max("last_upto").alias("last"), F.max("closed_upto").alias("position"))
    left = F.col("size") - F.coalesce("last", F.lit(0))
    return documents.union(last.where(left > 0).select("file", "position", left))
