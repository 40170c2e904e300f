"""How two tokenizers cut the same texts: token groups, overlapping tokens and how common each overlap is.

Texts that are equal character by character are shuffled together and tokenised once. A text's pairs of
overlapping tokens then count once for each of its copies, and its measures are joined back to the documents.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pegwatch.llm.byte_bpe import SPLIT
from pegwatch.llm.tables import written
from pegwatch.llm.words import text_bytes, text_slices
from pegwatch.session import broadcast_if_small

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SLICE_BYTES = 1 << 20
BROADCAST_PAIRS = 1_000_000
ALIGNED = (
    "digest string, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<long>, times array<int>"
)


def byte_level_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Token ids by token bytes, from the JSON file of a byte-level BPE tokenizer whose ids are in merge order.

    Such files write every byte as one printable character: itself if it is printable, else the next free one
    from U+0100 on.
    """
    content = json.loads(vocabulary)
    special = {token["id"] for token in content.get("added_tokens", ())}
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in set(printable)]
    byte_of = {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(hidden)}
    vocab = content["model"]["vocab"]
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in vocab.items() if i not in special}


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each piece stands for: U+2581 is a space and <0xHH> one byte."""
    return [
        bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
        for i in range(pieces.get_piece_size())
    ]


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    rows = np.concatenate(([0], np.cumsum([len(x) for x in ids], dtype=np.int64)))
    return np.fromiter(chain.from_iterable(ids), dtype=np.int64, count=int(rows[-1])), rows


class TokenizerPair:
    """Byte-level BPE (A) and pieces with byte fallback (B), with the bytes of all their tokens."""

    def __init__(self, vocabulary: bytes, model: bytes):
        ranks = byte_level_ranks(vocabulary)
        self.encode_a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.encode_b = lambda texts: pieces.encode(texts, num_threads=1)
        token_of = {i: token for token, i in ranks.items()}
        self.size_a = max(token_of) + 1
        self.bytes_a = pa.array([token_of.get(i, b"") for i in range(self.size_a)], pa.large_binary())
        self.bytes_b = pa.array(piece_bytes(pieces), pa.large_binary())
        self.size_b = len(self.bytes_b)
        # How an id is written inside a group, and as the last of its side.
        written_ids = [f"{i}{end}" for i in range(self.size_a) for end in ",|"]
        written_ids += [f"{i}{end}" for i in range(self.size_b) for end in ",;"]
        self.written_ids = pa.array([x.encode() for x in written_ids], pa.large_binary())

    def align(self, texts: pa.Array) -> dict[str, pa.Array]:
        """The measures and linked id pairs of each text, worked out on flat arrays over all texts."""
        texts = [text or "" for text in texts.to_pylist()]
        spaced = [" " + text if text else "" for text in texts]
        a = [self.encode_a(text) for text in spaced]
        b = self.encode_b(texts)
        for side, tokens in ((a, self.bytes_a), (b, self.bytes_b)):
            ids, rows = _flat(side)
            data, ends = text_bytes(tokens.take(pa.array(ids)))
            data, ends = data.tobytes(), ends[rows]
            for i, text in enumerate(spaced):
                if data[ends[i] : ends[i + 1]] != text.encode():
                    spaced[i] = ""
        a, rows_a = _flat([ids if text else [] for ids, text in zip(a, spaced)])
        b, rows_b = _flat([ids if text else [] for ids, text in zip(b, spaced)])
        # Both sides now cut the same bytes, so positions can run on over all texts.
        ends_a = text_bytes(self.bytes_a.take(pa.array(a)))[1]
        ends_b = text_bytes(self.bytes_b.take(pa.array(b)))[1][1:]
        text_ends = ends_a[rows_a]
        ends_a = ends_a[1:]
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        cuts = np.union1d(ends_a, ends_b)
        links = np.searchsorted(cuts, text_ends, side="right")
        row = np.repeat(np.arange(len(texts)), np.diff(links))
        linked = a[np.searchsorted(ends_a, cuts)] * self.size_b + b[np.searchsorted(ends_b, cuts)] if len(cuts) else cuts
        pairs, times = np.unique(row * (self.size_a * self.size_b) + linked, return_counts=True)
        pair_rows = np.searchsorted(pairs, np.arange(len(texts) + 1) * (self.size_a * self.size_b)).astype(np.int32)
        pairs %= self.size_a * self.size_b
        return {
            "n_a": pa.array(np.diff(rows_a)),
            "n_b": pa.array(np.diff(rows_b)),
            "n_groups": pa.array(np.diff(np.searchsorted(common, text_ends, side="right"))),
            "n_links": pa.array(np.diff(links)),
            "groups_sha256": self._group_digests(a, b, ends_a, ends_b, common, rows_a + rows_b),
            "pairs": pa.ListArray.from_arrays(pa.array(pair_rows), pa.array(pairs)),
            "times": pa.ListArray.from_arrays(pa.array(pair_rows), pa.array(times.astype(np.int32))),
        }

    def _group_digests(self, a, b, ends_a, ends_b, common, rows) -> pa.Array:
        """SHA-256 of ``a1,a2|b1;a3|b2,b3`` for each text; empty where there are no tokens."""
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        codes = np.empty(len(a) + len(b), dtype=np.int64)
        codes[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = 2 * a + (ends_a == common[group_a])
        codes[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = (
            2 * (self.size_a + b) + (ends_b == common[group_b])
        )
        data, ends = text_bytes(self.written_ids.take(pa.array(codes)))
        data, ends = memoryview(data), ends[rows]
        return pa.array([hashlib.sha256(data[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(ends, ends[1:])])


@lru_cache(2)
def _tokenizers(vocabulary: bytes, model: bytes) -> TokenizerPair:
    return TokenizerPair(vocabulary, model)


def _content(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def aligned_texts(docs: DataFrame, byte_bpe_path: str, piece_path: str) -> DataFrame:
    """One row per distinct text: its digest, copies, counts, and the distinct id pairs linked in it with their times.

    Equal texts combine before the shuffle, so a text that a third of all documents share costs one row a task.
    """
    files = docs.sparkSession.sparkContext.broadcast((_content(byte_bpe_path), _content(piece_path)))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*files.value)
        for batch in batches:
            for part in text_slices(batch, limit=SLICE_BYTES):
                columns = {"digest": part.column("digest"), "copies": part.column("copies")}
                yield pa.RecordBatch.from_pydict(columns | tokenizers.align(part.column("text")))

    texts = docs.select(F.col("text").cast("string").alias("text")).groupBy("text").agg(F.count("*").alias("copies"))
    return texts.select(text_digest(), "copies", "text").mapInArrow(align, ALIGNED)


def text_digest():
    return F.coalesce(F.sha2(F.col("text").cast("string").cast("binary"), 256), F.lit("")).alias("digest")


def pair_weights(aligned: DataFrame, size_b: int) -> DataFrame:
    """``pair, count, best``: in how many documents a pair is linked, and whether its A id has no commoner one."""
    pairs = aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("count"))
    pairs = written(pairs.withColumn("a", F.expr(f"pair div {size_b}")), "token-pairs")
    top = pairs.groupBy("a").agg(F.max("count").alias("top"))  # one row for each id of the vocabulary at most
    return pairs.join(F.broadcast(top), "a").select("pair", "count", (F.col("count") == F.col("top")).alias("best"))


def align_tokenizers(docs: DataFrame, byte_bpe_path: str, piece_path: str) -> DataFrame:
    """How the two tokenizers agree on each document.

    A encodes a space and the text by byte-level BPE; B encodes the text by pieces, adding the space itself.
    Special tokens inside texts are plain text. Returned for every row of ``docs`` (``doc_id``, ``text``; other
    columns are ignored): tokens ``n_a`` and ``n_b``, groups cut where tokens of both end, links (pairs of tokens
    whose bytes overlap), ``n_best`` (links whose id pair is in as many documents as any pair of its A id),
    ``count_sum`` (the documents of each link's id pair, summed over links) and the digest of the groups. Null and
    empty texts, and texts that either tokenizer changes, have no tokens: zeros and an empty digest.
    """
    size_b = sentencepiece.SentencePieceProcessor(model_file=piece_path).get_piece_size()
    aligned = aligned_texts(docs, byte_bpe_path, piece_path).withColumn("text_no", F.monotonically_increasing_id())
    aligned = written(aligned, "aligned-texts")
    weights = broadcast_if_small(written(pair_weights(aligned, size_b), "token-pair-weights"), BROADCAST_PAIRS)
    links = aligned.select("text_no", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    sums = links.toDF("text_no", "pair", "times").join(weights, "pair").groupBy("text_no").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    measures = aligned.drop("pairs", "times").join(sums, "text_no", "left").drop("text_no")
    return _to_documents(docs, written(measures.fillna(0, ["n_best", "count_sum"]), "text-measures"))


def _to_documents(docs: DataFrame, measures: DataFrame) -> DataFrame:
    """Join the measures of texts to all their documents.

    Texts with more than a 10,000th of all documents each are fewer than 10,000. They are broadcast, so that no
    task gets all copies of one of them.
    """
    keys = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest())
    total = measures.agg(F.sum("copies")).first()[0] or 0
    common = measures.where(F.col("copies") * 10_000 > total).where("copies > 100")
    rare = measures.join(F.broadcast(common.select("digest")), "digest", "left_anti")
    found = keys.join(F.broadcast(common), "digest").unionByName(
        keys.join(F.broadcast(common.select("digest")), "digest", "left_anti").join(rare, "digest")
    )
    return found.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the public byte-level and piece tokenizers of TOKENIZER_DIR on every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_BPE_FILE, PIECE_FILE))
    return align_tokenizers(docs, *files)
