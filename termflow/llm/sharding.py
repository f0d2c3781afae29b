"""Shards of near-equal size from indivisible groups of equal texts.

Groups are packed by best-fit decreasing: the largest first, each into the
fullest shard that still has room, found in a balanced tree of remaining
capacities.  The smallest capacity with which the groups fit into the wanted
number of shards makes the shards as equal as the groups allow.  A group that
is larger than an even share has a shard of its own and doesn't count for the
capacity of the others.

Best fit needs only the sizes, and groups of one size are alike.  Different
sizes add up to at most all bytes, so ``n`` bytes have fewer than the square
root of ``2 n`` of them.  Their counts are packed on the driver, a run of equal
groups at a time, and each group looks up its shard by its place in the order
of decreasing size.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termflow.operators.ordered_scan import ScanSpec, ordered_scan
from termflow.session import reliable_checkpoint

ROW_BYTES = 16


class CapacityTree:
    """A treap of (remaining capacity, shard): a balanced search tree by random priorities."""

    def __init__(self) -> None:
        self.root, self.random = None, random.Random(0)

    def add(self, key: tuple[int, int]) -> None:
        smaller, larger = self._split(self.root, key)
        node = [key, self.random.random(), None, None]
        self.root = self._merge(self._merge(smaller, node), larger)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the smallest remaining capacity of at least ``size``."""
        smaller, larger = self._split(self.root, (size, -1))
        if larger is None:
            self.root = smaller
            return None
        first = larger
        while first[2] is not None:
            first = first[2]
        _, rest = self._split(larger, (first[0][0], first[0][1] + 1))
        self.root = self._merge(smaller, rest)
        return first[0]

    def _split(self, node, key):
        if node is None:
            return None, None
        if node[0] < key:
            node[3], larger = self._split(node[3], key)
            return node, larger
        smaller, node[2] = self._split(node[2], key)
        return smaller, node

    def _merge(self, a, b):
        if a is None or b is None:
            return a or b
        if a[1] < b[1]:
            a[3] = self._merge(a[3], b)
            return a
        b[2] = self._merge(a, b[2])
        return b


def best_fit_decreasing(sizes: list[tuple[int, int]], capacity: int, n_shards: int) -> list[tuple[int, int]] | None:
    """Pack groups, given as pairs of a size and how many have it, in descending order.

    Returns runs (shard, groups) that each take the next groups in that order,
    or None if ``n_shards`` shards of ``capacity`` don't hold them all.
    """
    tree, runs, opened = CapacityTree(), [], 0
    for size, rest in sizes:
        while rest:
            found = tree.take_tightest(size)
            if found is None:
                if opened == n_shards or size > capacity:
                    return None
                found = capacity, opened
                opened += 1
            left, shard = found
            # the shard just filled stays the tightest one until it is too full
            here = min(left // size, rest)
            runs.append((shard, here))
            tree.add((left - here * size, shard))
            rest -= here
    return runs


def balance(sizes: list[tuple[int, int]], n_shards: int) -> list[tuple[int, int]]:
    """Runs (shard, groups) for ``sizes`` as above, with the smallest capacity found that best fit can meet.

    Each group above the average of what remains takes a shard alone; the
    capacity is that of the other shards.
    """
    others, alone, rest = list(sizes), 0, sum(size * n for size, n in sizes)
    while others and others[0][0] * (n_shards - alone) > rest:
        size, n = others[0]
        others[:1] = [(size, n - 1)] if n > 1 else []
        rest -= size
        alone += 1
    runs = [(shard, 1) for shard in range(alone)]
    if not others:
        return runs
    n_others = n_shards - alone
    low = high = max(-(-rest // n_others), others[0][0])
    step = 1
    while (best := best_fit_decreasing(others, high, n_others)) is None:
        low, high, step = high + 1, high + step, 2 * step
    while low < high:
        middle = (low + high) // 2
        found = best_fit_decreasing(others, middle, n_others)
        if found is None:
            low = middle + 1
        else:
            best, high = found, middle
    return runs + [(alone + shard, n) for shard, n in best]


def _look_up(runs: list[tuple[int, int]]):
    shards, counts = np.array(runs, np.int64).reshape(-1, 2).T
    ends = np.cumsum(counts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            run = np.searchsorted(ends, b.column("pos").to_numpy(), "right")
            yield pa.RecordBatch.from_arrays([b.column("text_key"), pa.array(shards[run], pa.int32())], ["text_key", "shard"])

    return place


def shard_documents(documents: DataFrame, n_shards: int) -> DataFrame:
    """Deal documents into ``n_shards`` shards of near-equal bytes; equal texts stay together.

    One row per input row: doc_id, size (UTF-8 bytes plus 16), text_crc32,
    shard, slot (place in the shard, from 0, in order of doc_id).  A null text
    counts as empty; repeated rows each get a slot; other columns are left out.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = reliable_checkpoint(
        documents.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.unhex(F.sha2(text, 256)).alias("text_key"),
        )
    )
    groups = reliable_checkpoint(rows.groupBy("text_key").agg(F.sum("size").alias("bytes")))
    sizes = groups.groupBy("bytes").count().toPandas().sort_values("bytes", ascending=False)
    runs = balance(list(zip(sizes["bytes"].tolist(), sizes["count"].tolist())), n_shards)
    order = groups.select("text_key", (-F.col("bytes")).alias("order"), F.lit(0).alias("all"))
    ranked = ordered_scan(order, ScanSpec(key="all", order=("order", "text_key"), position=True))
    grouped = ranked.mapInArrow(_look_up(runs), "text_key binary, shard int")
    placed = rows.join(grouped, "text_key").drop("text_key")
    slots = ordered_scan(placed, ScanSpec(key="shard", order=("doc_id", "text_crc32"), position=True))
    return slots.select("doc_id", "size", "text_crc32", "shard", F.col("pos").alias("slot"))
