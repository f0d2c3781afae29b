"""Near duplicates by SimHash fingerprints, linked by the generalised pigeonhole principle.

The 64 bits are dealt into parts and each part gets a threshold.  If the
thresholds add up to ``distance - parts + 1``, two fingerprints within
``distance`` bits must be within the threshold of at least one part, so only
fingerprints that agree there need to be compared.  Correlated bits are put
into the same part, because values then spread over the other parts more
evenly, and the thresholds are chosen by dynamic programming on the number of
candidates each part would give.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termflow.llm.components import connected_components
from termflow.session import reliable_checkpoint

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: Candidates that share a part are compared directly up to this many, else by their neighbours.
DIRECT = 512

_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """Each bit is set if it is set in over half the hashes of the text's shingles (repeats count)."""
    from xxhash import xxh64_intdigest

    tokens = text.encode().translate(_LOWER).split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(words))) if len(tokens) > words else [tokens]
    hashes = np.array([xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and signed 64-bit fingerprint of every whole text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = np.array([fingerprint(t or "", words) for t in b.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, bits long")


# ------------------------------------------------------------------ the plan


def _unpack(bits: np.ndarray) -> np.ndarray:
    return np.unpackbits(bits.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_statistics(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and in how many of them each pair of bits is set together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, together = 0, np.zeros((BITS, BITS), np.int64)
        for b in batches:
            ones = _unpack(b.column("bits").to_numpy()).astype(np.float32)
            n, together = n + len(ones), together + (ones.T @ ones).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BITS * BITS + 1)), pa.array([n, *together.ravel()], pa.int64())], ["cell", "n"]
        )

    cells = dict(distinct.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect())
    return cells.pop(0, 0), np.array([cells.get(i + 1, 0) for i in range(BITS * BITS)]).reshape(BITS, BITS)


def group_bits(n: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` equal parts, each grown from a free bit by its most correlated ones."""
    p = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    related = np.abs((together / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread))
    free, out = list(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        part = [free.pop(0)]
        while len(part) < size:
            best = max(free, key=lambda b: (related[b, part].sum(), -b))
            free.remove(best)
            part.append(best)
        out.append(sorted(part))
    return out


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _part_value(bits: Sequence[int]):
    """The bits of one part, as a long with zeros elsewhere."""
    return F.col("bits").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))


def _radius(threshold: int) -> int:
    """Two values within ``threshold`` bits have a common value within so many bits of both."""
    return (threshold + 1) // 2


def candidate_costs(distinct: DataFrame, n: int, parts: list[list[int]], distance: int) -> list[list[float]]:
    """Estimated work of each part for thresholds -1 (skip it), 0, 1, ...

    Pairs with equal values are counted exactly; a threshold multiplies them
    and the rows to shuffle by the number of values that are named.
    """
    value = F.explode(F.array(*(F.struct(F.lit(k).alias("part"), _part_value(b).alias("v")) for k, b in enumerate(parts))))
    sizes = distinct.select(value.alias("at")).groupBy("at").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = dict(sizes.groupBy("at.part").agg(F.sum(F.col("n") * F.col("n"))).collect())
    out = []
    for k, bits in enumerate(parts):
        named = [sum(comb(len(bits), r) for r in range(_radius(t) + 1)) for t in range(distance + 1)]
        out.append([0.0, *(m * (pairs.get(k, 0.0) + n) for m in named)])
    return out


def allocate(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds of at least -1 that add up to ``distance - parts + 1`` at the lowest cost."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t, extra in enumerate(row, -1):
                entry = (cost + extra, [*chosen, t])
                step[total + t] = min(step.get(total + t, entry), entry)
        best = step
    return best[distance - len(costs) + 1]


# ------------------------------------------------------------------ links


def _join_groups(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest index connected with each of ``n`` items by the links a - b."""
    low = np.arange(n)
    while True:
        m = np.minimum(low[a], low[b])
        after = low.copy()
        np.minimum.at(after, a, m)
        np.minimum.at(after, b, m)
        np.minimum.at(after, low[a], m)
        np.minimum.at(after, low[b], m)
        after = after[after]
        if (after == low).all():
            return low
        low = after


def link_buckets(bucket: np.ndarray, bits: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint one that it is connected with inside its bucket, or itself.

    Rows are in order of ``bucket``.  Each is compared with the next one, then
    with the one after that, as far as its bucket reaches.
    """
    found, rows, step = [np.zeros((2, 0), np.int64)], np.arange(len(bits)), 1
    while len(rows):
        rows = rows[rows + step < len(bits)]
        rows = rows[bucket[rows] == bucket[rows + step]]
        near = rows[np.bitwise_count(bits[rows] ^ bits[rows + step]) <= distance]
        found.append(np.stack([near, near + step]))
        step += 1
    a, b = np.concatenate(found, axis=1)
    return bits[_join_groups(a, b, len(bits))]


def _link(distance: int):
    """Links inside the buckets of a partition that is sorted by them; a bucket may span batches."""

    def solve(rows: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
        bits = rows[2]
        other = link_buckets(bucket, bits.view(np.uint64), distance).view(np.int64)
        new = bits != other
        return pa.RecordBatch.from_arrays([pa.array(bits[new]), pa.array(other[new])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), np.int64)
        for b in batches:
            rows = np.concatenate([rest, [b.column(c).to_numpy() for c in ("part", "value", "bits")]], axis=1)
            bucket = np.cumsum((np.diff(rows[:2], axis=1, prepend=rows[:2, :1]) != 0).any(axis=0))
            last = np.searchsorted(bucket, bucket[-1]) if len(bucket) else 0
            yield solve(np.ascontiguousarray(rows[:, :last]), bucket[:last])
            rest = rows[:, last:]
        yield solve(np.ascontiguousarray(rest), np.zeros(rest.shape[1], np.int64))

    return run


def _named_values(bits: Sequence[int], radius: int):
    """The part's value and all values within ``radius`` bits of it."""
    value = _part_value(bits)
    flips = [sum(1 << b for b in chosen) for r in range(1, radius + 1) for chosen in combinations(bits, r)]
    return F.explode(F.array(value, *(value.bitwiseXOR(F.lit(_signed(f))) for f in flips)))


def links(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits, directly or over others.

    A bucket holds the fingerprints that agree in a part.  Buckets of up to
    ``DIRECT`` fingerprints are compared directly.  In larger ones, every
    fingerprint names all values within half the distance of it: two that are
    within the distance name a common value, so linking each to the smallest
    that names the same value finds every link with work in proportion to the
    bucket.
    """
    n, together = bit_statistics(distinct)
    plans = []
    for m in range(2, distance + 2):
        parts = group_bits(n, together, m)
        plans.append((*allocate(candidate_costs(distinct, n, parts, distance), distance), parts))
    _, thresholds, parts = min(plans)
    probes = None
    for k, (bits, t) in enumerate(zip(parts, thresholds)):
        if t >= 0:
            probe = distinct.select(F.lit(k).alias("part"), _named_values(bits, _radius(t)).alias("value"), "bits")
            probes = probe if probes is None else probes.unionByName(probe)
    sizes = probes.groupBy("part", "value").count().filter("count > 1")
    shared = reliable_checkpoint(probes.join(sizes, ["part", "value"]))
    small = shared.filter(F.col("count") <= DIRECT).select(F.col("part").cast("long"), "value", "bits")
    direct = small.repartition("part", "value").sortWithinPartitions("part", "value").mapInArrow(_link(distance), "a long, b long")
    crowded = shared.filter(F.col("count") > DIRECT).select("bits").distinct()
    lowest = (
        crowded.select("bits", _named_values(range(BITS), distance // 2).alias("value"))
        .groupBy("value")
        .agg(F.min("bits").alias("b"))
    )
    around = crowded.select(F.col("bits").alias("a"), _named_values(range(BITS), distance - distance // 2).alias("value"))
    return direct.unionByName(around.join(lowest, "value").filter("a <> b").select("a", "b").distinct())


def near_duplicates(
    documents: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``distance`` bits.

    One row per input row: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id of the group.  Texts without words have
    fingerprint zero and link like any others; repeated rows fall into one
    group; other columns are left out.
    """
    prints = reliable_checkpoint(fingerprints(documents, words))
    linked = connected_components(links(prints.select("bits").distinct(), distance))
    root = F.coalesce(F.col("component"), F.col("bits")).alias("root")
    rows = prints.join(linked.withColumnRenamed("node", "bits"), "bits", "left").select("doc_id", "bits", root)
    first = rows.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(first, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
