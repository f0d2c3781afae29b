"""Texts rearranged so that a model learns to fill in a missing middle.

Each text is cut at two ranks into a prefix, a middle and a suffix, and the
middle goes last, behind marks.  The ranks count units, by default code points,
while the cuts have to be known in code points.  An indexable skip list finds
them: every step of a lane knows how many units and how many code points it
spans, and higher lanes take longer steps.  Adding up these widths on the way
down from the highest lane ends exactly at the wanted rank.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termflow.llm.arrow_text import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percentage of texts that stay as they are, and of the others that start with their suffix.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
#: About one of so many steps of a lane also belongs to the next higher one.
STRIDE = 16
#: Text that a task rearranges at once.
CHUNK_BYTES = 4 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_RESULT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, formatted string"


class SkipList:
    """Lanes over the units of a text, each unit given by its width in code points.

    Which steps a higher lane keeps is settled by a hash of their place, so
    equal texts always have equal lanes.
    """

    def __init__(self, points: np.ndarray):
        self.length = len(points)
        #: From the lowest lane up: units and code points of each step, and the place of its start in the lane below.
        self.lanes: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        units, down = np.ones(len(points), np.int64), np.zeros(0, np.int64)
        while True:
            self.lanes.append((units, points, down))
            if len(units) <= STRIDE:
                return
            place = np.arange(len(units), dtype=np.uint64) * _MIX
            kept = (place >> np.uint64(32)) % np.uint64(STRIDE) == 0  # always true for the first step
            down = np.flatnonzero(kept)
            units, points = np.add.reduceat(units, down), np.add.reduceat(points, down)

    def offset(self, rank: int) -> int:
        """Code points before the unit of this rank; all of them for the rank behind the last unit."""
        if rank >= self.length:
            return int(self.lanes[-1][1].sum())
        at, passed, offset = 0, 0, 0
        for level in range(len(self.lanes) - 1, -1, -1):
            units, points, down = self.lanes[level]
            while passed + units[at] <= rank:
                passed += int(units[at])
                offset += int(points[at])
                at += 1
            if level:
                at = int(down[at])
        return offset


def unit_widths(text: str, unit: str | None) -> np.ndarray:
    """Code points of each unit; a unit reaches up to the next match of the pattern, the first also has what is before it."""
    if unit is None:
        return np.ones(len(text), np.int64)
    starts = [m.start() for m in regex.finditer(unit, text)]
    if not starts:
        return np.array([len(text)] if text else [], np.int64)
    return np.diff([0, *starts[1:], len(text)])


def rearrange(text: str, key: str, unit: str | None = None) -> tuple[int, str, int | None, int | None, str]:
    """Units, form (plain, psm or spm), code points of prefix and middle, and the rearranged text.

    The SHA-256 of ``key`` draws the two cuts and the form.  A text that is
    empty or contains a mark stays plain, so that each result can be undone.
    """
    widths = unit_widths(text, unit)
    n = len(widths)
    digest = hashlib.sha256(key.encode()).hexdigest()
    first, second, plain, order = (int(digest[i: i + 8], 16) for i in range(0, 32, 8))
    if not n or plain % 100 >= 100 - PLAIN_PERCENT or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    units = SkipList(widths)
    a, b = (units.offset(rank) for rank in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < SUFFIX_FIRST_PERCENT:
        return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(documents: DataFrame, unit: str | None = None, seed: int = 1) -> DataFrame:
    """One row per input row: doc_id, n (units), form, prefix_chars, middle_chars and formatted, the new text.

    ``unit`` is a regular expression for the units that cuts never split; without
    it they are code points.  Cuts and form follow from ``seed`` and doc_id
    alone, so repeated rows give equal results.  A null text is an empty one
    and stays plain; a null doc_id counts as an empty key; other columns are
    left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _RESULT.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for b in slices(batches, "text", CHUNK_BYTES):
            ids = b.column("doc_id").to_pylist()
            found = [
                (i, *rearrange(text or "", f"{seed}:{'' if i is None else i}", unit))
                for i, text in zip(ids, b.column("text").to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, _RESULT)


def restore(formatted: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(formatted, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(formatted)
    )
