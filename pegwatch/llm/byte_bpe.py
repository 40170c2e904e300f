"""Byte-level BPE encoding and decoding with the ranks of a public tokenizer."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pegwatch.llm.words import text_bytes, text_slices

# The split pattern published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CACHED_PIECES = 200_000
_NONE = 1 << 62
Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def read_ranks(path: str) -> bytes:
    """The content of a ``.tiktoken`` rank file: a base64 token and its rank on every line."""
    with open(path, "rb") as file:
        return file.read()


class Vocabulary:
    """Token ids by their bytes and back, with an encoder of single pieces."""

    def __init__(self, content: bytes, pattern: str = SPLIT):
        pairs = [line.split() for line in content.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pieces = regex.compile(pattern).findall
        self.piece_ids = lru_cache(CACHED_PIECES)(self._piece_ids)

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The bytes of each token, at the place of its id."""
        return pa.array([self.tokens.get(i, b"") for i in range(max(self.tokens) + 1)], pa.large_binary())

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.piece_ids, self.pieces(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def _piece_ids(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        whole = self.ranks.get(data)
        return (whole,) if whole is not None else merge_pairs(data, self.ranks)


def merge_pairs(data: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Merge the pair of least rank, leftmost first, until no neighbours form a token.

    A segment tree over byte positions holds ``rank * leaves + position`` of the pair that begins there, so
    its root names the next merge. A merge changes three leaves, each in logarithmic time, however long the
    piece is.
    """
    size = len(data)
    leaves = 1 << (size - 1).bit_length()
    tree = [_NONE] * (2 * leaves)
    find = ranks.get
    for i in range(size - 1):
        rank = find(data[i : i + 2])
        if rank is not None:
            tree[leaves + i] = rank * leaves + i
    for node in range(leaves - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b
    after = list(range(1, size + 1))  # where the part that begins at a position ends
    before = list(range(-1, size))

    while tree[1] != _NONE:
        at = tree[1] & (leaves - 1)
        gone = after[at]
        end = after[at] = after[gone]
        before[end] = at
        changes = [(gone, _NONE)]
        rank = find(data[at : after[end]]) if end < size else None
        changes.append((at, _NONE if rank is None else rank * leaves + at))
        left = before[at]
        if left >= 0:
            rank = find(data[left:end])
            changes.append((left, _NONE if rank is None else rank * leaves + left))
        for position, value in changes:
            node = leaves + position
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                value = value if value < other else other
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value

    ids, at = [], 0
    while at < size:
        ids.append(ranks[data[at : after[at]]])
        at = after[at]
    return tuple(ids)


@lru_cache(2)
def _vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(content)


def _encoder(ranks: Broadcast) -> Batches:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _vocabulary(ranks.value).encode
        for batch in batches:
            for part in text_slices(batch):
                ids = [np.array(encode(text or ""), dtype=np.int32) for text in part.column("text").to_pylist()]
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], names=["doc_id", "ids"])

    return run


def _decoder(ranks: Broadcast) -> Batches:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = _vocabulary(ranks.value).token_bytes
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                ids = part.column("ids")
                # The bytes of all tokens lie end to end, so texts are cut from them without a loop over tokens.
                data, ends = text_bytes(token_bytes.take(ids.flatten()))
                ends = ends[ids.offsets.to_numpy() - ids.offsets[0].as_py()].astype(np.int32)
                buffers = [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]
                texts = pa.Array.from_buffers(pa.binary(), len(ids), buffers)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=["doc_id", "ids", "decoded"])

    return run


def batch_encoder(spark: SparkSession, rank_path: str) -> Batches:
    """What :func:`encode_texts` maps over ``doc_id, text`` batches.

    A further step on the ids can be put around it. In a ``mapInArrow`` of its own the step would take a second
    Python process for each task, and every process comes to hold a vocabulary and its cache.
    """
    return _encoder(spark.sparkContext.broadcast(read_ranks(rank_path)))


def encode_texts(docs: DataFrame, rank_path: str, with_decoded: bool = False) -> DataFrame:
    """Encode every whole text: ``doc_id, ids`` with ``ids`` an array of token ids.

    ``with_decoded`` adds ``decoded``, the bytes that these ids stand for, decoded in the same pass.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored. Null and empty texts have no ids.
    Each match of the split pattern is encoded by itself, without special tokens. The rank file (under a
    megabyte) is read on the driver and sent to the tasks. Rows never leave their partition.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if not with_decoded:
        return rows.mapInArrow(batch_encoder(docs.sparkSession, rank_path), "doc_id long, ids array<int>")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path))
    encode, decode = _encoder(ranks), _decoder(ranks)
    return rows.mapInArrow(lambda batches: decode(encode(batches)), "doc_id long, ids array<int>, decoded binary")


def decode_ids(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the token ids of ``doc_id, ids`` rows stand for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_path))
    return encoded.select("doc_id", "ids").mapInArrow(_decoder(ranks), "doc_id long, ids array<int>, decoded binary")


def rank_file(folder: str | None = None) -> str:
    """Path of the multilingual rank file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document: a round trip at full size."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    coded = encode_texts(docs, rank_file(), with_decoded=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
