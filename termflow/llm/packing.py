"""Best-fit-decreasing packing of tokenised documents into training sequences.

Best fit needs only the lengths.  They are at most ``capacity`` different
numbers, so their counts are a small table whatever the corpus size; the
packing is computed on that table, a run of equal pieces at a time, with a
segment tree that finds the tightest open sequence in logarithmic time.  The
pieces then look up their place by their rank among the pieces of their length.
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termflow.llm.arrow_text import release_memory, slices, worker_cache
from termflow.operators.ordered_scan import ScanSpec, ordered_scan
from termflow.session import reliable_checkpoint

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Words whose ids a Python worker remembers.
CACHED_WORDS = 200_000
PUNCTUATION = string.punctuation.encode()


def _words(text: str) -> list[bytes]:
    """Words as the tokenizer sees them; it ignores case, but not that of special tokens."""
    raw = text.encode()
    return (raw if b"<|" in raw else raw.lower()).split()


def _learn(tokenizer, new: set[bytes], known: dict[bytes, bytes]) -> None:
    """Add the ids of ``new`` words to ``known``.

    Where the tokenizer parts letters from punctuation, as most do, a word and the
    punctuation behind it are encoded apart, and plain letters skip its slow patterns.
    """
    others, marked = set(), []
    model, steps = tokenizer.model, tokenizer.pre_tokenizer
    if steps and [part for part, _ in steps.pre_tokenize_str("ab.,")] == ["ab", ".,"]:
        for word in new:
            core = word.rstrip(PUNCTUATION)
            # true of ASCII letters and digits only: other characters may join what follows
            if not core[-1:].isalnum() or b"<|" in word:
                others.add(word)
                continue
            if len(core) < len(word):
                marks = word[len(core):]
                marked.append((word, core, marks))
                if marks not in known:
                    others.add(marks)
            if core in known:
                continue
            if core.isalpha() and core.islower():
                known[core] = array("I", [t.id for t in model.tokenize(core.decode())]).tobytes()
            else:
                others.add(core)
    else:
        others = new
    others = list(others)
    for i in range(0, len(others), 20_000):
        part = others[i: i + 20_000]
        found = tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
        known.update((w, array("I", e.ids).tobytes()) for w, e in zip(part, found))
    known.update((word, known[core] + known[marks]) for word, core, marks in marked)


def _tokenise(tokenizer_json: str, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        release_memory()
        name = zlib.crc32(tokenizer_json.encode())
        known, loaded = worker_cache(f"word ids {name}"), worker_cache(f"tokenizer {name}")
        if not loaded:
            loaded["tokenizer"] = Tokenizer.from_str(tokenizer_json)
        tokenizer = loaded["tokenizer"]
        for b in slices(batches, "text", 1 << 20):
            # no token spans white space, so words are encoded once and remembered
            texts = [_words(t or "") for t in b.column("text").to_pylist()]
            if len(known) > CACHED_WORDS:
                known.clear()
            _learn(tokenizer, set().union(*texts).difference(known), known)
            rows = []
            for doc_id, words in zip(b.column("doc_id").to_pylist(), texts):
                ids = b"".join(map(known.__getitem__, words)) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at: at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return pieces


def token_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Each document's ids and an end id, cut after every ``capacity`` tokens."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(
        _tokenise(tokenizer_json, capacity, end_id), "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


class SegmentTree:
    """Which remaining capacities have open sequences, and the smallest that is large enough."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.open = [False] * (2 * self.leaves)

    def set(self, capacity: int, is_open: bool) -> None:
        node = capacity + self.leaves
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, least: int) -> int | None:
        node = least + self.leaves
        if self.open[node]:
            return least
        while node > 1:
            if node % 2 == 0 and self.open[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.open[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over ``counts`` pieces of each length.

    Returns runs (length, first piece, first sequence, pieces to a sequence,
    offset): consecutive pieces of that length fill consecutive sequences.
    """
    tree, runs, sequences = SegmentTree(capacity), [], 0
    bins: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by remaining capacity: first sequence, how many

    def put(left: int, first: int, n: int) -> None:
        if left and n:
            bins[left].append((first, n))
            tree.set(left, True)

    for length in sorted(counts, reverse=True):
        piece, rest = 0, counts[length]
        while rest:
            left = tree.tightest(length)
            if left is None:
                fresh = -(-rest // (capacity // length))
                put(capacity, sequences, fresh)
                sequences += fresh
                continue
            first, n = bins[left].pop()
            if not bins[left]:
                tree.set(left, False)
            # the sequence just filled stays the tightest one until it is too full
            each = min(left // length, rest)
            used = min(n, rest // each)
            runs.append((length, piece, first, each, capacity - left))
            put(left, first + used, n - used)
            put(left - each * length, first, used)
            piece, rest = piece + used * each, rest - used * each
    return runs


def _place(runs: list[tuple[int, int, int, int, int]]):
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (table[:, 0] << 48) + table[:, 1]
        for b in batches:
            length, pos = b.column("length").to_numpy(), b.column("pos").to_numpy()
            _, piece, first, each, offset = table[np.searchsorted(keys, (length << 48) + pos, "right") - 1].T
            nth = pos - piece
            out = [b.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            out += [pa.array(first + nth // each), pa.array(offset + nth % each * length)]
            yield pa.RecordBatch.from_arrays(
                out, ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
            )

    return place


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as best fit finds.

    One row per piece (only documents over ``capacity`` have several): doc_id,
    piece, start, length, ids_crc32, sequence_id, offset.  A null text is an
    empty one, which still has its end token; repeated rows are packed each on
    their own; other columns are left out.
    """
    pieces = reliable_checkpoint(token_pieces(documents, tokenizer_file, capacity))
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    ranked = ordered_scan(pieces, ScanSpec(key="length", order=("doc_id", "piece", "ids_crc32"), position=True))
    return ranked.mapInArrow(
        _place(best_fit(counts, capacity)),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
