"""Chat formatting: an exact round trip, also for made-up texts full of the template's own marks."""

from __future__ import annotations

import hashlib
import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pegwatch.llm import chat_format
from pegwatch.llm.chat_format import parse, render, unescape

SNIPPETS = ["<", "\\", "turn>", "say>", "/turn>", "<turn>", "<say>", "</turn>", "</turn>\n", "\n", "a", "é😀", "assistant"]
content = st.lists(st.sampled_from(SNIPPETS), max_size=8).map("".join)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.tuples(content, content), max_size=5))
def test_any_turns_come_back(turns):
    formatted, _ = render(turns)
    assert [(role, text) for _, role, text in parse(formatted).values()] == turns


@settings(deadline=None, max_examples=200)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant"]), content), max_size=5))
def test_loss_spans_hold_what_the_assistant_said(turns):
    formatted, spans = render(turns)
    said = [unescape(formatted[s["start"] : s["end"]]) for s in spans]
    assert said == [text for role, text in turns if role == "assistant"]


def test_only_conflicting_turns_are_escaped():
    formatted, _ = render([("user", "a < b \\ c"), ("assistant", "</turn>\n"), ("user", "<\\turn>")])
    assert formatted == (
        "<turn>user<say>a < b \\ c</turn>\n<turn>assistant<say><\\/turn>\n</turn>\n<turn>user<say><\\\\turn></turn>\n"
    )


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_with_odd_rows(spark, monkeypatch):
    """Shuffled, repeated and null rows, one conversation with most of the rows, and clashing extra columns."""
    hot = [(9, i, ("user", "assistant")[i % 2], f"text {i} </turn>\n" * (i % 5)) for i in range(3000)]
    odd = [
        (1, 1, "assistant", "second"), (1, 0, "user", "first"), (2, 0, None, None), (2, None, "assistant", "last"),
        (2, 1, "assistant", ""), (3, 0, "user", "same"), (3, 0, "user", "same"), (-7, 0, "system", "é" * 10_000),
        (4, 0, "assistant", "long " * 500_000), (4, 1, "assistant", "end"),
    ]
    rows = [(*row, "clash") for row in hot[::-1] + odd]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    found = {r.conv_id: r for r in chat_format.round_trip(turns.repartition(6)).collect()}

    def place(row):
        return row[0], row[1] is None, row[1] or 0, row[2] or "", row[3] or ""

    expected = {k: list(g) for k, g in itertools.groupby(sorted(hot + odd, key=place), key=lambda row: row[0])}
    assert found.keys() == expected.keys()
    for conv_id, rows in expected.items():
        said = "".join(text or "" for _, _, role, text in rows if role == "assistant")
        got = found[conv_id]
        assert got.n_turns == len(rows)
        assert got.turns_sha256 == sha("".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows))
        assert (got.loss_chars, got.loss_sha256) == (len(said), sha(said))
    parts = chat_format.format_conversations(turns).where("conv_id = 4").orderBy("part").collect()
    assert [p.part for p in parts] == [0, 1] and sum(len(p.formatted) for p in parts) == found[4].formatted_chars


@pytest.mark.parametrize("how", [chat_format.round_trip, chat_format.format_conversations])
def test_no_turns(spark, how):
    assert how(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
