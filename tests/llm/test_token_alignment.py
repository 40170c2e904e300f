"""Token alignment against a token-by-token walk with the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from pegwatch.llm import token_alignment
from pegwatch.llm.token_alignment import BYTE_BPE_FILE, PIECE_FILE, byte_level_ranks

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_BPE_FILE, PIECE_FILE)]
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
TEXTS = [
    None, "", " ", "a", "a", "the house and the river", "the house and the river", "  two  spaces\tand\na line ",
    "<s>special</s><|endoftext|> as text", "größe été 漢字 😀 naïve", "\x00\x01 control", "ﬁ ﬃ ½ Å", "x" * 3000,
    "the river " * 2000, "▁ lower block", "don't they'll 1234567 ... !!!", "\r\n\r\n", "é é",
]


def tokens(text, byte_bpe, pieces, token_bytes):
    a_ids = byte_bpe.encode(" " + text, add_special_tokens=False).ids if text else []
    b_ids = pieces.encode(text) if text else []
    a = [(i, token_bytes[i]) for i in a_ids]
    b = []
    for i in b_ids:
        piece = pieces.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + (text or "")).encode()
    if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
        return [], []
    return a, b


def walk(a, b):
    """All overlapping pairs and the groups, by comparing every token's byte range with its neighbours'."""
    def ranges(side):
        out, at = [], 0
        for i, data in side:
            out.append((i, at, at + len(data)))
            at += len(data)
        return out

    a, b = ranges(a), ranges(b)
    links, first = [], 0
    for i, start, end in a:
        while first < len(b) and b[first][2] <= start:
            first += 1
        j = first
        while j < len(b) and b[j][1] < end:
            links.append((i, b[j][0]))
            j += 1
    groups, low = [], 0
    for cut in sorted({e for _, _, e in a} & {e for _, _, e in b}):
        sides = (",".join(str(i) for i, s, e in side if low <= s and e <= cut) for side in (a, b))
        groups.append("|".join(sides))
        low = cut
    return links, groups


def test_every_measure_matches_a_walk_over_the_tokens(spark):
    byte_bpe = Tokenizer.from_file(PATHS[0])
    byte_bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    with open(PATHS[0], "rb") as file:
        token_bytes = {i: token for token, i in byte_level_ranks(file.read()).items()}
    rows = dict(enumerate(TEXTS + ["copied many times"] * 300))
    walked = {text: walk(*tokens(text, byte_bpe, pieces, token_bytes)) for text in set(rows.values())}
    count = Counter(pair for text in rows.values() for pair in set(walked[text][0]))
    top = Counter()
    for (a, _), n in count.items():
        top[a] = max(top[a], n)

    docs = spark.createDataFrame([(i, text, 5) for i, text in rows.items()], "doc_id long, text string, pairs int")
    found = token_alignment.align_tokenizers(docs.repartition(4), *PATHS).collect()
    assert sorted(r.doc_id for r in found) == sorted(rows)
    for r in found:
        text = rows[r.doc_id]
        links, groups = walked[text]
        a, b = tokens(text, byte_bpe, pieces, token_bytes)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(count[pair] == top[pair[0]] for pair in links)
        expected = [len(a), len(b), len(groups), len(links), best, sum(count[pair] for pair in links), digest]
        assert [r[c] for c in COLUMNS] == expected, repr(text)[:80]


def test_without_the_broadcast_of_pairs(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    usual = sorted(token_alignment.align_tokenizers(docs, *PATHS).collect())
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", 1)
    assert sorted(token_alignment.align_tokenizers(docs, *PATHS).collect()) == usual


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_nothing_to_tokenise(spark, rows):
    found = token_alignment.align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string"), *PATHS).collect()
    assert sorted(tuple(r) for r in found) == [(i, 0, 0, 0, 0, 0, 0, "") for i, _ in rows]
