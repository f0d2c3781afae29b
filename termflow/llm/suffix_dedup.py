"""Repeated passages removed by a partitioned suffix sort.

Two texts share a string of ``window`` bytes exactly if suffixes of both begin
with it.  Sorting all suffixes would move every byte ``window`` times, so
suffixes travel in runs: the eight-byte strings of each window are ranked by a
hash and the lowest is the window's anchor.  Equal windows have equal anchors
at equal places, so the windows around one anchor stay together as one
fragment of text.

Sampled splitters range-partition the fragments by their anchor, the leading
bytes of the suffix that starts there.  Splitters fall between different
anchors, so equal strings never lie across a boundary.  Inside a partition
suffixes are ranked eight bytes at a time by a multikey quicksort, which
looks at the next bytes only of those that are still tied, and neighbours of
equal rank are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from termflow.llm.arrow_text import flat_text, gather, pack, ranges, release_memory, slices, unpack

WINDOW = 50
ANCHOR = 8
#: Text handled at once by a task, and the text whose fragments one partition gets.
CHUNK_BYTES = 4 << 20
PARTITION_BYTES = 8 << 20
#: Packed fragments that a task hands on at once.
BATCH_BYTES = 1 << 20
#: Windows looked at together when anchors are sought, and bits that hold a place among them.
BLOCK_WINDOWS = 1 << 17
POSITION_BITS = 18
#: Documents that the splitters are drawn from.
SPLITTER_DOCUMENTS = 2_000
#: Sampled anchors between two splitters, at least.
SAMPLE_PER_SPLITTER = 8

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as a number that sorts like them."""
    n = len(data) - ANCHOR + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(n, np.uint64)
    for shift in range(ANCHOR):
        whole = (len(data) - shift) // ANCHOR
        out[shift::ANCHOR] = data[shift: shift + whole * ANCHOR].view(">u8")[: len(out[shift::ANCHOR])]
    return out


def find_anchors(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Cut the windows of all texts into runs with a common anchor.

    Returns the text, first window, number of windows and anchor of each run
    (positions count from the start of ``data``), and the anchor's eight bytes.
    """
    found = [(np.zeros(0, np.int64),) * 4]
    position = np.uint64((1 << POSITION_BITS) - 1)
    starts, span = len(data) - window + 1, window - ANCHOR + 1
    for at in range(0, starts, BLOCK_WINDOWS):
        end = min(at + BLOCK_WINDOWS, starts)
        words = _words_at(data[at: end + window - 1])
        # high bits: hash; low bits: position, so the leftmost of equal anchors wins
        mixed = words * _MIX
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX
        rank = (mixed & ~position) | np.arange(len(words), dtype=np.uint64)
        width = 1
        while 2 * width <= span:
            rank = np.minimum(rank[:-width], rank[width:])
            width *= 2
        if width < span:
            rank = np.minimum(rank[: len(rank) - (span - width)], rank[span - width:])
        texts = np.arange(np.searchsorted(offsets[1:], at, "right"), np.searchsorted(offsets[:-1], end, "left"))
        first = np.maximum(offsets[texts], at)
        n = np.maximum(np.minimum(offsets[texts + 1] - window + 1, end) - first, 0)
        valid, text = ranges(first, n), np.repeat(texts, n)
        if not len(valid):
            continue
        anchor = (rank[valid - at] & position).astype(np.int64) + at
        new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
        found.append((text[new], valid[new], np.diff(np.append(new, len(valid))), anchor[new]))
    text, start, count, anchor = (np.concatenate(c) for c in zip(*found))
    key = np.zeros(len(anchor), np.uint64)
    for byte in range(ANCHOR):
        key = (key << np.uint64(8)) | data[anchor + byte]
    return text, start, count, anchor, key


def suffix_ranks(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Rank of each suffix data[start:] by its first ``length`` bytes: a multikey quicksort by eight bytes at a time.

    Suffixes that are equal so far share the rank of the first of them, and only
    they are looked at again.  ``data`` must have eight more bytes behind the last one.
    """
    rank = np.zeros(len(starts), np.int64)
    todo = np.arange(len(starts))
    for depth in range(0, length, 8):
        if not len(todo):
            break
        at = starts[todo] + min(depth, max(length - 8, 0))
        key = np.zeros(len(todo), np.uint64)
        for byte in range(min(8, length)):
            key = (key << np.uint64(8)) | data[at + byte]
        order = np.argsort(key) if depth == 0 else np.lexsort((key, rank[todo]))
        todo, key = todo[order], key[order]
        tied = rank[todo]
        first = np.concatenate([[True], tied[1:] != tied[:-1]])  # of those tied until now
        new = np.flatnonzero(first | np.concatenate([[True], key[1:] != key[:-1]]))
        start = np.flatnonzero(first)
        place = tied + np.arange(len(todo)) - np.repeat(start, np.diff(np.append(start, len(todo))))
        size = np.diff(np.append(new, len(todo)))
        rank[todo] = np.repeat(place[new], size)
        todo = todo[np.repeat(size > 1, size)]
    return rank


def _first_owner(rank: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The smallest owner among the neighbours with each row's rank."""
    if not len(owner):
        return owner
    order = np.lexsort((owner, rank))
    new = np.concatenate([[True], np.diff(rank[order]) != 0])
    lowest = owner[order][np.flatnonzero(new)]
    out = np.empty_like(owner)
    out[order] = lowest[np.cumsum(new) - 1]
    return out


class Fragments:
    """Runs of windows around an anchor, as positions in a text that they share.

    Each has its row in ``texts`` (doc_id and mark of every text), its first window
    there, the number of windows, the anchor's place in it, and where it starts in
    ``data``.
    """

    def __init__(self, texts: np.ndarray, row, start, count, anchor, at, data: np.ndarray, window: int):
        self.texts, self.row, self.start, self.count, self.anchor, self.at = texts, row, start, count, anchor, at
        self.data, self.window = data, window
        self.doc = texts[0][row]

    def take(self, rows: np.ndarray) -> "Fragments":
        columns = (c[rows] for c in (self.row, self.start, self.count, self.anchor, self.at))
        return Fragments(self.texts, *columns, self.data, self.window)

    def packed(self) -> bytes:
        """The fragments with their bytes; a text is named once for all that adjoin."""
        new = np.flatnonzero(np.diff(self.row, prepend=-1))
        times = np.diff(np.append(new, len(self.row))).astype(np.int32)
        size = self.count + self.window - 1
        return pack(
            *self.texts[:, self.row[new]], times, self.start, self.count.astype(np.uint8), self.anchor.astype(np.uint8),
            gather(self.data, self.at, size),
        )

    @staticmethod
    def unpacked(values: list[bytes], window: int) -> "Fragments":
        parts = zip(*(unpack(v, np.int64, np.int64, np.int32, np.int64, np.uint8, np.uint8, np.uint8) for v in values))
        doc, mark, times, start, count, anchor, data = (np.concatenate(c) for c in parts)
        size = count.astype(np.int64) + window - 1
        row = np.repeat(np.arange(len(doc)), times)
        return Fragments(
            np.stack([doc, mark]), row, start, count.astype(np.int64), anchor.astype(np.int64), np.cumsum(size) - size, _padded(data, window), window
        )

    def whole_copies(self) -> np.ndarray:
        """The smallest document with each fragment as a whole."""
        first = np.empty(len(self.doc), np.int64)
        shape = self.count * (self.window + 1) + self.anchor
        order = np.argsort(shape, kind="stable")
        cuts = np.flatnonzero(np.diff(shape[order], prepend=-1, append=-1))
        for a, b in zip(cuts, cuts[1:]):
            rows = order[a:b]
            same = suffix_ranks(self.data, self.at[rows], int(self.count[rows[0]]) + self.window - 1)
            first[rows] = _first_owner(same, self.doc[rows])
        return first

    def covered(self) -> tuple[np.ndarray, np.ndarray]:
        """Windows (fragment, place in it) that also start in a document with a smaller number."""
        # a common window reaches far to the right or far to the left of its anchor; most fragments have neither in common
        reach = (self.window - ANCHOR) // 2
        place = self.at + self.anchor
        size = self.count + self.window - 1
        right = np.flatnonzero(self.anchor + ANCHOR + reach <= size)
        left = np.flatnonzero(self.anchor >= reach)
        likely = np.zeros(len(self.doc), bool)
        for rows, shift in ((right, 0), (left, reach)):
            same = suffix_ranks(self.data, place[rows] - shift, ANCHOR + reach)
            likely[rows] |= _first_owner(same, self.doc[rows]) != -_first_owner(same, -self.doc[rows])
        found = [np.zeros((2, 0), np.int64)]
        rows = np.flatnonzero(likely)
        for before in range(self.window - ANCHOR + 1):  # bytes of the window before its anchor
            place = self.anchor[rows] - before
            own = rows[(place >= 0) & (place < self.count[rows])]
            place = self.anchor[own] - before
            same = suffix_ranks(self.data, self.at[own] + place, self.window)
            later = _first_owner(same, self.doc[own]) < self.doc[own]
            found.append(np.stack([own[later], place[later]]))
        return tuple(np.concatenate(found, axis=1))


def _padded(data: np.ndarray, window: int) -> np.ndarray:
    """Text with room behind it for comparing eight bytes at a time."""
    return np.concatenate([data, np.zeros(2 * window + 8, np.uint8)])


def _runs(row: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join adjoining runs of windows of a text."""
    order = np.lexsort((start, row))
    row, start, count = row[order], start[order], count[order]
    new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (start[1:] != start[:-1] + count[:-1])])) if len(row) else order
    return row[new], start[new], np.add.reduceat(count, new) if len(row) else count


class Buckets:
    """Partitions of fragments: ranges of anchors, and several parts for an anchor that outgrows a partition.

    A window with a common anchor has half of its other bytes in common on one
    side of it.  Fragments of a frequent anchor therefore go to two parts,
    chosen by the bytes up to that reach on the right and on the left.
    """

    def __init__(self, sample: np.ndarray, partitions: int, window: int):
        size = max(len(sample), 1)
        n_ranges = min(partitions, -(-size // SAMPLE_PER_SPLITTER))
        self.splitters = np.unique(sample[np.arange(1, n_ranges) * size // n_ranges]) if n_ranges > 1 else sample[:0]
        #: Parts of a range, by a hash of the anchor, where the sample has fewer splitters than partitions are needed.
        self.shares = -(-partitions // n_ranges)
        anchors, times = np.unique(sample, return_counts=True)
        parts = -(-times * partitions // size)
        often = (times > SAMPLE_PER_SPLITTER // 2) & (parts > 1)
        self.frequent, self.parts = anchors[often], parts[often]
        self.reach = (window - ANCHOR) // 2

    def deal(self, key: np.ndarray, fragments: "Fragments") -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a bucket and the fragment that goes there, in order of bucket and text."""
        share = (key * _MIX >> np.uint64(32)) % np.uint64(self.shares)
        home = np.searchsorted(self.splitters, key, "right") + (share.astype(np.int64) << 32)
        hot = np.isin(key, self.frequent)
        rows, buckets = [np.flatnonzero(~hot)], [home[~hot]]
        size = fragments.count + fragments.window - 1
        for side, start in enumerate((fragments.anchor, fragments.anchor - self.reach)):
            near = np.flatnonzero(hot & (start >= 0) & (start + ANCHOR + self.reach <= size))
            mixed = np.zeros(len(near), np.uint64)
            for byte in range(ANCHOR + self.reach):
                mixed = (mixed ^ fragments.data[fragments.at[near] + start[near] + byte]) * _MIX
            parts = self.parts[np.searchsorted(self.frequent, key[near])]
            part = ((mixed >> np.uint64(32)) % parts.astype(np.uint64)).astype(np.int64)
            rows.append(near)
            buckets.append(home[near] + ((self.shares + 2 * part + side) << 32))
        row, bucket = np.concatenate(rows), np.concatenate(buckets)
        order = np.lexsort((row, bucket))
        return bucket[order], row[order]


def _cut(buckets: Buckets, window: int):
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        task = TaskContext.get().partitionId()
        for nth, b in enumerate(slices(batches, "text", CHUNK_BYTES)):
            texts = np.stack([b.column(c).to_numpy() for c in ("doc_id", "mark")])
            data, offsets = flat_text(b.column("text"))
            text, start, count, anchor, key = find_anchors(data, offsets, window)
            every = Fragments(texts, text, start - offsets[text], count, anchor - start, start, _padded(data, window), window)
            # copies inside the batch are settled here: only the first document's fragment travels
            copy = every.whole_copies() < every.doc
            row, first, length = _runs(text[copy], every.start[copy], count[copy])
            # what is settled keeps a negative bucket of its own batch
            yield -1 - (task << 32) - nth, pack(*texts[:, row], first, length)
            rest = np.flatnonzero(~copy)
            others = every.take(rest)
            bucket, row = buckets.deal(key[rest], others)
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
            for first, end in zip(cuts, cuts[1:]):
                yield int(bucket[first]), others.take(row[first:end]).packed()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        release_memory()

        def batch() -> pa.RecordBatch:
            names, values = zip(*held)
            return pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(values, pa.binary())], ["bucket", "value"])

        for pair in named(batches):
            held.append(pair)
            size += len(pair[1])
            if size > BATCH_BYTES:
                yield batch()
                held, size = [], 0
        if held:
            yield batch()

    return run


def _repeats(window: int):
    """Runs of covered windows from the fragments of one partition."""

    def solve(values: list[bytes]) -> tuple[np.ndarray, ...]:
        every = Fragments.unpacked(values, window)
        copy = every.whole_copies() < every.doc
        rest = np.flatnonzero(~copy)
        fragment, place = every.take(rest).covered()
        row, start, count = _runs(
            np.concatenate([every.row[copy], every.row[rest[fragment]]]),
            np.concatenate([every.start[copy], every.start[rest[fragment]] + place]),
            np.concatenate([every.count[copy], np.ones(len(place), np.int64)]),
        )
        return *every.texts[:, row], start, count

    def run(group: pd.DataFrame) -> pd.DataFrame:
        if group["bucket"].iloc[0] < 0:
            doc, mark, start, count = (np.concatenate(c) for c in zip(*(unpack(v, *[np.int64] * 4) for v in group["value"])))
        else:
            doc, mark, start, count = solve(list(group["value"]))
        new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (mark[1:] != mark[:-1])])) if len(doc) else doc
        pairs = np.stack([start, start + count + window - 1], axis=1)
        spans = [p.tobytes() for p in np.split(pairs, new[1:])] if len(doc) else []
        return pd.DataFrame({"doc_id": doc[new], "mark": mark[new], "spans": spans})

    return run


def _squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text for the way to its spans."""
    codec = pa.Codec("zstd", compression_level=3)
    for b in batches:
        texts = [t or b"" for t in b.column("text").cast(pa.binary()).to_pylist()]
        packed = pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary())
        columns = [*(b.column(c) for c in ("row", "doc_id", "mark")), pa.array([len(t) for t in texts], pa.int64()), packed]
        yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "mark", "n_bytes", "packed"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans (pairs of first byte and end) out of each text."""
    codec = pa.Codec("zstd")
    for b in batches:
        removed, spans, kept = [], [], []
        for packed, size, found in zip(*(b.column(c).to_pylist() for c in ("packed", "n_bytes", "spans"))):
            text = codec.decompress(packed, size, asbytes=True) if size else b""
            if not found:
                removed.append(0), spans.append(0), kept.append(text)
                continue
            pairs = np.minimum(np.frombuffer(b"".join(found), np.int64).reshape(-1, 2), size)
            depth = np.bincount(pairs[:, 0], minlength=size + 1) - np.bincount(pairs[:, 1], minlength=size + 1)
            keep = np.cumsum(depth)[:-1] == 0
            removed.append(int(size - keep.sum()))
            spans.append(int((np.diff(keep.astype(np.int8), prepend=1) == -1).sum()))
            kept.append(np.frombuffer(text, np.uint8)[keep].tobytes())
        out = [b.column("row"), b.column("n_bytes"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(out, ["row", "n_bytes", "n_removed", "n_spans", "kept"])


def sample_buckets(documents: DataFrame, window: int) -> Buckets:
    """Partitions of about ``PARTITION_BYTES`` of text each, by a sample of anchors."""
    size, n = documents.agg(F.sum(F.octet_length("text")), F.count(F.lit(1))).first()
    partitions = -(-(size or 0) // PARTITION_BYTES)
    if partitions <= 1:
        return Buckets(np.zeros(0, np.uint64), 1, window)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = find_anchors(*flat_text(b.column("text")), window)[4]
            yield pa.RecordBatch.from_arrays([pa.array(found[:: max(1, len(found) // 20_000)].view(np.int64))], ["key"])

    share = SPLITTER_DOCUMENTS / n
    some = documents.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, share)) + 1)
    sample = np.sort(np.array([r[0] for r in some.select("text").mapInArrow(keys, "key long").collect()], np.int64).view(np.uint64))
    return Buckets(sample, partitions, window)


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that also starts in an earlier document.

    Documents are in order of doc_id.  Overlaps count and strings are judged
    on the input.  One row per input row: row (a struct of its columns but the text),
    n_bytes, n_removed, n_spans (maximal removed runs) and kept, the remaining bytes.
    A null text is an empty one; a null doc_id counts as the largest.  Rows that
    share a doc_id, or have none, are never earlier than each other, and each keeps
    its own text.
    """
    last = (1 << 63) - 1
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns if c != "text"))
    # rows that share a doc_id are told apart by their texts
    rows = documents.select(
        row.alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("doc_id"), F.xxhash64(text).alias("mark"), text.alias("text")
    )
    texts = rows.drop("row")
    fragments = texts.mapInArrow(_cut(sample_buckets(texts, window), window), "bucket long, value binary")
    spans = fragments.groupBy("bucket").applyInPandas(_repeats(window), "doc_id long, mark long, spans binary")
    found = spans.groupBy("doc_id", "mark").agg(F.collect_list("spans").alias("spans"))  # bounded by the text's own length

    def with_row(others: str) -> StructType:
        return StructType([StructField("row", rows.schema["row"].dataType), *StructType.fromDDL(others)])

    packed = rows.mapInArrow(_squeeze, with_row("doc_id long, mark long, n_bytes long, packed binary"))
    joined = packed.join(found, ["doc_id", "mark"], "left")
    return joined.mapInArrow(_remove, with_row("n_bytes long, n_removed long, n_spans long, kept binary"))
