"""Word hashes keep apart words that fool polynomial hashes. The words are made up."""

from __future__ import annotations

import pyarrow as pa
import pytest

from pegwatch.llm.jaccard_join import similar_groups
from pegwatch.llm.words import word_hashes


def regular(length: int, flip: bool) -> str:
    """Letters by the parity of the bits of their place: such a word and its mirror share every polynomial hash modulo 2**64."""
    return "".join("ab"[(i.bit_count() + flip) % 2] for i in range(length))


@pytest.mark.parametrize("length", [2, 1024, 1 << 15, 1 << 19])
def test_mirrored_words_differ(length):
    hashes, rows = word_hashes(pa.array([regular(length, False), regular(length, True), None, "a A  b\x00 b"]))
    assert rows.tolist() == [0, 1, 2, 2, 6] and hashes[0] != hashes[1]
    assert hashes[2] == hashes[3] != hashes[4] != hashes[5]


def test_documents_of_mirrored_words_are_not_linked(spark):
    docs = spark.createDataFrame([(1, regular(1024, False)), (2, regular(1024, True)), (3, regular(1024, True))], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in similar_groups(docs, 3, 90).collect()} == {1: 1, 2: 2, 3: 2}
