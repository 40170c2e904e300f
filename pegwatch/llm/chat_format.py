"""Conversations as marked training text with a loss mask, in a form that reads back to the same turns.

A turn is written ``<turn>role<say>text</turn>`` and a line feed. Content that would be read as one of these marks
gets a backslash behind its ``<``, which the reader takes out again. Whether content needs that is not guessed:
the written text is parsed, and turns that do not come back as they were are escaped.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>\n"
PART_CHARS = 1 << 20
FORMATTED = "conv_id long, part int, formatted string, loss array<struct<start:int,end:int>>"
READ_BACK = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)
_MARKS = re.compile(f"({OPEN}|{SAY}|{CLOSE})")
_MARK_LIKE = re.compile(r"<(\\*(?:turn|say|/turn)>)")
_ESCAPED = re.compile(r"<\\(\\*(?:turn|say|/turn)>)")
Batches = Iterator[pa.RecordBatch]


def escape(content: str) -> str:
    return _MARK_LIKE.sub(r"<\\\1", content)


def unescape(content: str) -> str:
    return _ESCAPED.sub(r"<\1", content)


def parse(formatted: str) -> dict[int, tuple[int, str, str]]:
    """The turns of a formatted text, by the offset where each begins: where its text begins, role and text.

    Only the marks open, say and close in this order make a turn; anything else between marks is passed over.
    """
    tokens = _MARKS.split(formatted)  # content at even places, marks at odd ones
    turns, at = {}, len(tokens[0])
    for i in range(1, len(tokens), 2):
        if tokens[i : i + 5 : 2] == [OPEN, SAY, CLOSE]:
            role, text = tokens[i + 1], tokens[i + 3]
            turns[at] = at + len(OPEN) + len(role) + len(SAY), unescape(role), unescape(text)
        at += len(tokens[i]) + len(tokens[i + 1])
    return turns


def render(turns: list[tuple[str, str]], learn_from: str = "assistant") -> tuple[str, list[dict[str, int]]]:
    """Write ``(role, text)`` turns; the text and, for each turn of ``learn_from``, the span of its written text.

    Each pass escapes the turns that the parser did not give back; it ends when all turns come back identical.
    """
    shown = list(turns)
    while True:
        written = [f"{OPEN}{role}{SAY}{text}{CLOSE}" for role, text in shown]
        formatted = "".join(written)
        found = parse(formatted)
        at, spans, lost = 0, [], []
        for i, (role, text) in enumerate(turns):
            start, *read = found.get(at, (0, None, None))
            if read != [role, text]:
                lost.append(i)
            elif role == learn_from:
                spans.append({"start": start, "end": start + len(shown[i][1])})
            at += len(written[i])
        if not lost and len(found) == len(turns):
            return formatted, spans
        for i in lost:
            shown[i] = tuple(map(escape, turns[i]))


def _turns(batches: Batches) -> Iterator[tuple[int, str, str]]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            columns = batch.slice(start, 1000).to_pydict()
            yield from zip(columns["conv_id"], columns["role"], columns["text"])


def _parts(batches: Batches) -> Iterator[dict]:
    """Conversations in order, cut between turns every ``PART_CHARS`` characters or so."""
    for conv_id, turns in groupby(_turns(batches), key=lambda turn: turn[0]):
        part, held, size = 0, [], 0
        for _, role, text in turns:
            if held and size + len(text) > PART_CHARS:
                formatted, loss = render(held)
                yield {"conv_id": conv_id, "part": part, "formatted": formatted, "loss": loss}
                part, held, size = part + 1, [], 0
            held.append((role, text))
            size += len(text)
        formatted, loss = render(held)
        yield {"conv_id": conv_id, "part": part, "formatted": formatted, "loss": loss}


def _batches(rows: Iterator[dict], schema: pa.Schema, text_column: str | None = None) -> Batches:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[text_column]) if text_column else 1
        if len(held) >= 5000 or size > 4 * PART_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


_FORMATTED = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("part", pa.int32()),
        ("formatted", pa.string()),
        ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ]
)
_READ_BACK = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


def _format(batches: Batches) -> Batches:
    return _batches(_parts(batches), _FORMATTED, "formatted")


def _digests(batches: Batches) -> Iterator[dict]:
    """Read formatted parts back, conversation by conversation, holding one part at a time."""
    rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
    for conv_id, parts in groupby(rows, key=lambda row: row["conv_id"]):
        n_turns = loss_chars = formatted_chars = 0
        turns_hash, loss_hash = hashlib.sha256(), hashlib.sha256()
        for part in parts:
            formatted = part["formatted"]
            for _, role, text in parse(formatted).values():
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in part["loss"]:
                text = unescape(formatted[span["start"] : span["end"]])
                loss_hash.update(text.encode())
                loss_chars += len(text)
            formatted_chars += len(formatted)
        yield {
            "conv_id": conv_id,
            "n_turns": n_turns,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_chars": loss_chars,
            "loss_sha256": loss_hash.hexdigest(),
            "formatted_chars": formatted_chars,
        }


def _read_back(batches: Batches) -> Batches:
    return _batches(_digests(batches), _READ_BACK)


def _in_order(turns: DataFrame) -> DataFrame:
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        *(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")),
    )
    order = ("conv_id", F.asc_nulls_last("turn"), "role", "text")
    return rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "role", "text")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Training text of every conversation: ``conv_id, part, formatted, loss``.

    ``turns`` has a row per turn: ``conv_id``, ``turn`` (its place), ``role`` and ``text``; other columns are
    ignored. Null roles and texts are empty, a null place comes last, turns at one place follow by role and text,
    and repeated rows are repeated turns. ``loss`` lists the spans of ``formatted``, in characters, that hold what
    the assistant said.

    A conversation is one row, ``part`` 0, up to a million characters. Longer ones go on in further parts, so the
    rows of a conversation stream through a task that holds one part and one text at a time, however many there are.
    """
    return _in_order(turns).mapInArrow(_format, FORMATTED)


def round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what a reader gets back from the result.

    Per ``conv_id``: the turns, the digest of ``role, \\n, text, \\n`` of each, characters and digest of the
    unescaped text under the loss mask, and the length of the formatted text. Reading follows formatting in the
    same task, where the parts of a conversation are in order.
    """
    return _in_order(turns).mapInArrow(lambda batches: _read_back(_format(batches)), READ_BACK)
