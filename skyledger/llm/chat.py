"""Format conversations for training so that they can be read back exactly."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A turn is [ROLE]role[/ROLE]text</s>.
HEAD, HEAD_END, END = "[ROLE]", "[/ROLE]", "</s>"
CONTROL = re.compile(r"(\[/?)(\\*)(ROLE\])|(</)(\\*)(s>)")
ESCAPED = re.compile(r"(\[/?)\\(\\*)(ROLE\])|(</)\\(\\*)(s>)")

FORMATTED = "conv_id long, turn long, text string, loss_start long, loss_end long"


def _escape(text: str) -> str:
    """Put one more backslash into everything that is, or looks like an escaped, control string."""
    return CONTROL.sub(lambda m: f"{m[1] or m[4]}\\{m[2] or m[5] or ''}{m[3] or m[6]}", text)


def _unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: f"{m[1] or m[4]}{m[2] or m[5] or ''}{m[3] or m[6]}", text)


def parse(text: str) -> list[tuple[str, str]]:
    """The turns of a formatted text; what can't be parsed raises an error."""
    turns, at = [], 0
    while at < len(text):
        head, end = text.find(HEAD_END, at), text.find(END, at)
        if not text.startswith(HEAD, at) or head < 0 or end < head:
            raise ValueError(f"no turn at character {at}")
        turns.append((_unescape(text[at + len(HEAD) : head]), _unescape(text[head + len(HEAD_END) : end])))
        at = end + len(END)
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn and where its text lies in it.

    The result is parsed again and compared; while it differs, the role and the
    text are escaped once more from their plain form.
    """
    for change in (str, _escape):
        start = f"{HEAD}{change(role)}{HEAD_END}"
        out = f"{start}{change(text)}{END}"
        try:
            if parse(out) == [(role, text)]:
                return out, len(start), len(out) - len(END)
        except ValueError:
            pass
    raise AssertionError("an escaped turn must parse")


def format_conversations(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One formatted piece per turn; a conversation is its pieces in the order of ``turn`` and ``text``.

    ``loss_start`` and ``loss_end`` bound the characters of the piece that are
    trained on: the whole text of ``trained_role`` turns, nothing of others.  Null
    roles and texts count as empty.  Repeated rows and turns are all kept; null
    ``conv_id`` form one conversation.  Other columns are ignored.  Turns are
    formatted where they lie, so a conversation of any length needs no memory.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles = batch.column("role").to_pylist()
            done = [render(r, t) for r, t in zip(roles, batch.column("text").to_pylist())]
            ends = [(a, b) if r == trained_role else (0, 0) for r, (_, a, b) in zip(roles, done)]
            columns = [batch.column("conv_id"), batch.column("turn"), pa.array([x[0] for x in done], pa.string())]
            yield pa.RecordBatch.from_arrays(
                [*columns, *(pa.array([e[k] for e in ends], pa.int64()) for k in (0, 1))],
                names=["conv_id", "turn", "text", "loss_start", "loss_end"],
            )

    empty = F.lit("")
    rows = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    )
    return rows.mapInArrow(pieces, FORMATTED)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The turns of formatted pieces: role, text, and the text under the loss mask, if any."""

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                learnt = _unescape(r["text"][r["loss_start"] : r["loss_end"]]) if r["loss_end"] else None
                rows += [{**r, "role": role, "content": text, "learnt": learnt, "chars": len(r["text"])} for role, text in parse(r["text"])]
            columns = ("conv_id", pa.int64()), ("turn", pa.int64()), ("text", pa.string()), ("role", pa.string()), ("content", pa.string()), ("learnt", pa.string()), ("chars", pa.int64())
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(columns))

    return formatted.mapInArrow(turns, "conv_id long, turn long, text string, role string, content string, learnt string, chars long")
