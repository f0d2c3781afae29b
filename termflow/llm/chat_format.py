"""Chat formatting with a checked round trip.

Turns are rendered with instruction marks.  Every rendered turn is parsed
again by the grammar that reads training files; where the parser does not
give back the very turn, because its text or role holds marks of the
template, the conflicting part is escaped and the turn rendered again.  The
escape puts one backslash into a mark (``[INST]`` becomes ``[\\INST]``) and
into anything that already looks like an escaped mark, so the parser undoes
it exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks around the text of each role; the texts of trained roles are under the loss mask.
MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": (" ", "</s>"), "system": ("[SYS] ", " [/SYS]")}
NAMED = ("[ROLE] ", " [/ROLE] ", "</s>")
TRAINED = ("assistant",)

_MARK = r"(/?(?:INST|SYS|ROLE)\]|/?s>)"
_ESCAPE = re.compile(r"([\[<])(\\*)" + _MARK)
_UNESCAPE = re.compile(r"([\[<])\\(\\*)" + _MARK)


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2\3", text)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """The turns of a formatted text: role, text, and where the (escaped) text starts and ends.

    Raises ValueError where the text does not follow the grammar.
    """
    turns, at = [], 0
    while at < len(formatted):
        if formatted.startswith(NAMED[0], at):
            name = at + len(NAMED[0])
            end_name = formatted.index(NAMED[1], name)
            role, start, close = unescape(formatted[name:end_name]), end_name + len(NAMED[1]), NAMED[2]
        else:
            role, start, close = next(
                ((r, at + len(o), c) for r, (o, c) in MARKS.items() if formatted.startswith(o, at)), ("", -1, "")
            )
            if start < 0:
                raise ValueError(f"no turn starts at character {at}")
        end = formatted.index(close, start)
        turns.append((role, unescape(formatted[start:end]), start, end))
        at = end + len(close)
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """One formatted turn that parses back to exactly ``(role, text)``, and where its text lies."""
    for fix_text, fix_role in ((str, str), (escape, str), (escape, escape)):
        if role in MARKS:
            before, after = MARKS[role]
        else:
            before, after = NAMED[0] + fix_role(role) + NAMED[1], NAMED[2]
        formatted = before + fix_text(text) + after
        try:
            turns = parse(formatted)
        except ValueError:
            continue
        if [t[:2] for t in turns] == [(role, text)]:
            return formatted, *turns[0][2:]
    raise ValueError("a turn does not survive its template")


def _render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        roles = [r or "" for r in b.column("role").to_pylist()]
        out = [render(r, t or "") for r, t in zip(roles, b.column("text").to_pylist())]
        trained = [r in TRAINED for r in roles]
        yield pa.RecordBatch.from_arrays(
            [
                b.column("conv_id"),
                b.column("turn"),
                pa.array([x[0] for x in out], pa.string()),
                pa.array([x[1] if k else 0 for x, k in zip(out, trained)], pa.int64()),
                pa.array([x[2] if k else 0 for x, k in zip(out, trained)], pa.int64()),
            ],
            ["conv_id", "turn", "formatted", "loss_start", "loss_end"],
        )


def format_turns(conversations: DataFrame) -> DataFrame:
    """Each turn (conv_id, turn, role, text) as a piece of its conversation's training text.

    Joined in order of ``turn``, the pieces of a conversation are its training
    text.  Characters ``loss_start`` to ``loss_end`` of a piece are under the
    loss mask (none where both are 0).  A null role or text counts as empty,
    repeated rows stay repeated turns, and other columns are left out.  No
    shuffle: a conversation of any length is never held as a whole.
    """
    rows = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string")
    )
    return rows.mapInArrow(
        _render_batches, "conv_id long, turn long, formatted string, loss_start long, loss_end long"
    )


class _Digest:
    """What has been read of one conversation so far."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss, self.chars = conv_id, 0, 0, 0
        self.turns_sha, self.loss_sha = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int) -> None:
        for role, text, *_ in parse(formatted):
            self.turns += 1
            self.turns_sha.update(f"{role}\n{text}\n".encode())
        trained = unescape(formatted[start:end])
        self.loss += len(trained)
        self.loss_sha.update(trained.encode())
        self.chars += len(formatted)

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.turns_sha.hexdigest(), self.loss, self.loss_sha.hexdigest(), self.chars)


_DIGEST_FIELDS = [
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
]


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def emit(done: list[_Digest]) -> pa.RecordBatch:
        columns = list(zip(*(d.row() for d in done))) or [[] for _ in _DIGEST_FIELDS]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, (_, t) in zip(columns, _DIGEST_FIELDS)], [n for n, _ in _DIGEST_FIELDS]
        )

    current = None
    for b in batches:
        done = []
        for conv_id, *piece in zip(*(b.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    done.append(current)
                current = _Digest(conv_id)
            current.add(*piece)
        yield emit(done)
    if current is not None:
        yield emit([current])


def conversation_digests(pieces: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns, text under the loss mask, and their SHA-256 digests.

    Rows stream through in order with a running digest, so memory does not
    grow with a conversation; turns that share a number are read in text order.
    """
    ordered = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(
        _digest_batches,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
