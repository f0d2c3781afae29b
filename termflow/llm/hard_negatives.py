"""Hard negatives: vectors of another label that score nearly as high as a positive.

Scores are inner products of integer vectors and have to be exact, as the
window between which a negative counts follows from them.  They are computed in
a residue number system: both matrices are taken modulo a few small primes, and
each pair of residue matrices is multiplied in single precision, where all sums
stay below 2**24 and are exact.  The Chinese remainder theorem then gives the
signed score back.

Anchors meet all rows in blocks: a task holds some anchors and is passed a
slice of the rows.  The first run finds each anchor's positives; their scores
set the windows for the second run, which selects the negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termflow.llm.arrow_text import list_matrix
from termflow.session import reliable_checkpoint

#: Sums of products up to this size are exact in single precision.
EXACT = 1 << 24
#: Anchors that one task holds, and rows that pass by them.
ANCHOR_ROWS = 50_000
DATA_ROWS = 200_000
#: Smallest slice worth a task of its own.
LEAST_ROWS = 1_000
#: Anchors and rows that are multiplied at once.
BLOCK = (512, 4_096)

_LOW, _HIGH = -(1 << 62), 1 << 62


def choose_primes(width: int, bound: int) -> list[int]:
    """Primes for products of ``width`` components whose absolute values are at most ``bound``.

    Centred residues of a prime p reach (p - 1) / 2, so ``width`` of their
    products are summed exactly; together the primes tell all signed scores apart.
    """
    primes, product = [], 1
    p = 2 * isqrt(EXACT // max(width, 1)) + 1
    while product <= 2 * bound:
        if p < 3:
            raise ValueError("the vectors are too long for exact scores")
        if p % 2 and all(p % d for d in range(3, isqrt(p) + 1, 2)):
            primes.append(p)
            product *= p
        p -= 1
    if product >= _HIGH:
        raise ValueError("the scores don't fit into 62 bits")
    return primes


def residues(x: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The matrix modulo each prime, as centred residues in single precision."""
    return [((x + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_scores(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of two matrices given by their residues."""
    score, product = None, 1
    for x, y, p in zip(a, b, primes):
        rest = (x @ y.T).astype(np.int64)
        if score is None:
            score = rest % p
        else:
            # the multiple of the earlier primes' product that also leaves this prime's residue
            score += product * ((rest - score) % p * pow(product, -1, p) % p)
        product *= p
    return np.where(score > product // 2, score - product, score)


class Selection:
    """The ``k`` highest scores inside each window, ties to the smaller id; equal entries count once."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low.copy(), high, k
        self.scores = np.full((len(low), k), _LOW)
        self.ids = np.full((len(low), k), _HIGH)

    def offer(self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Look at a block of scores, one row for each of ``windows`` and one column for each of ``ids``."""
        # a window that is full only takes what reaches its last entry
        near = allowed & (scores >= self.low[windows, None]) & (scores <= self.high[windows, None])
        row, column = np.nonzero(near)
        if not len(row):
            return
        changed = np.unique(row)
        window = np.concatenate([windows[row], np.repeat(windows[changed], self.k)])
        score = np.concatenate([scores[row, column], self.scores[windows[changed]].ravel()])
        found = np.concatenate([ids[column], self.ids[windows[changed]].ravel()])
        order = np.lexsort((found, -score, window))
        window, score, found = window[order], score[order], found[order]
        copy = (np.diff(window, prepend=-1) == 0) & (np.diff(score, prepend=0) == 0) & (np.diff(found, prepend=0) == 0) & (found != _HIGH)
        window, score, found = window[~copy], score[~copy], found[~copy]
        start = np.flatnonzero(np.diff(window, prepend=-1))
        rank = np.arange(len(window)) - np.repeat(start, np.diff(np.append(start, len(window))))
        best = rank < self.k
        self.scores[window[best], rank[best]] = score[best]
        self.ids[window[best], rank[best]] = found[best]
        self.low[windows[changed]] = np.maximum(self.low[windows[changed]], self.scores[windows[changed], -1])


def _meet(width: int, primes: list[int], per_anchor: int, k: int, same_label: bool):
    """Pass a slice of the rows by the anchors of a task and keep the best of each window.

    Rows come sorted by task with the anchors first.  ``windows`` of an anchor holds
    the scores of its positives, or nothing when positives are sought.
    """

    def solve(anchors: list[pa.RecordBatch], data: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        ids, labels = (np.concatenate([b.column(c).to_numpy() for b in anchors]) for c in ("vec_id", "label"))
        left = residues(np.concatenate([list_matrix(b.column("vector"), width) for b in anchors]), primes)
        if same_label:
            low, high = np.full(len(ids), _LOW + 1), np.full(len(ids), _HIGH)
        else:
            positive = np.concatenate([list_matrix(b.column("windows"), per_anchor, _LOW) for b in anchors]).ravel()
            low, high = -(-_FLOOR * positive // 100), _CEILING * positive // 100
            low[positive == _LOW], high[positive == _LOW] = 1, 0  # fewer positives than usual: an empty window
        best = Selection(low, high, k)
        for b in data:
            every, theirs, x = b.column("vec_id").to_numpy(), b.column("label").to_numpy(), list_matrix(b.column("vector"), width)
            for j in range(0, len(x), BLOCK[1]):
                right, columns = residues(x[j: j + BLOCK[1]], primes), slice(j, j + BLOCK[1])
                for i in range(0, len(ids), BLOCK[0]):
                    rows = slice(i, i + BLOCK[0])
                    scores = exact_scores([m[rows] for m in left], right, primes)
                    same = labels[rows, None] == theirs[columns]
                    allowed = same & (ids[rows, None] != every[columns]) if same_label else ~same
                    at = np.arange(len(ids))[rows] * per_anchor
                    for nth in range(per_anchor):
                        best.offer(at + nth, scores, every[columns], allowed)
        window, place = np.nonzero(best.ids != _HIGH)
        anchor, nth = window // per_anchor, window % per_anchor
        columns = [ids[anchor], nth.astype(np.int32), best.ids[window, place], best.scores[window, place]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "nth", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(batches)
        piece = next(pieces, None)
        while piece is not None:
            task, anchors = piece[0], []
            while piece is not None and piece[0] == task and piece[1] == 0:
                anchors.append(piece[2])
                piece = next(pieces, None)

            def data():
                nonlocal piece
                while piece is not None and piece[0] == task:
                    yield piece[2]
                    piece = next(pieces, None)

            if anchors:
                yield solve(anchors, data())
            for _ in data():  # rows that no anchor waits for
                pass

    return run


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Batches cut where the task or the kind of row changes: task, kind, rows."""
    for b in batches:
        keys = np.stack([b.column(c).to_numpy() for c in ("part", "chunk", "slice", "kind")], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(b)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield tuple(keys[start, :3]), keys[start, 3], b.slice(start, end - start)


#: A negative's score in hundredths of the positive's, at least and at most.
_FLOOR, _CEILING = 50, 95


def mine(vectors: DataFrame, is_anchor, n_positives: int = 5, n_negatives: int = 3) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    ``vectors`` has vec_id, label and vector, an array of integers;
    ``is_anchor`` is a condition on its columns.  An anchor's positives are the
    ``n_positives`` other rows of its label with the highest scores.  Negatives
    have another label and 50 to 95 % of the positive's score.  Higher scores
    come first, ties by smaller vec_id.  Returns anchor_id, positive_id, rank
    (from 1), negative_id, positive_score, negative_score.

    Rows with a null id, label, vector or component take no part; missing components
    count as zero; copies of a row count once; other columns are left out.
    """
    spark = vectors.sparkSession
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    rows = vectors.filter(usable).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    width, longest, n, n_anchors = rows.agg(
        F.max(F.size("vector")), F.max(squares), F.count(F.lit(1)), F.count_if("is_anchor")
    ).first()
    if not width or not n_anchors:
        return spark.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        )
    primes = choose_primes(width, int(longest * 1.000001) + 1)  # no score is above the largest squared length
    chunks = -(-n_anchors // ANCHOR_ROWS)
    slices = max(-(-n // DATA_ROWS), min(spark.sparkContext.defaultParallelism, n // LEAST_ROWS), 1)
    anchors = rows.filter("is_anchor").drop("is_anchor").distinct()
    task = ["part", "chunk", "slice"]

    def scored(asked: DataFrame, part, per_anchor: int, k: int, same_label: bool) -> DataFrame:
        """The best ``k`` rows for each window of each anchor: anchor_id, nth, vec_id, score, rank."""
        columns = [part.alias("part"), "chunk", "slice", "kind", "vec_id", "label", "vector", "windows"]

        def dealt(table: DataFrame, own: str, n_own: int, other: str, n_other: int, kind: int, windows) -> DataFrame:
            place = F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).alias(own)
            copies = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other)
            return table.withColumn("windows", windows).select("*", place, copies, F.lit(kind).cast("long").alias("kind")).select(*columns)

        none = F.array().cast("array<long>")
        held = dealt(asked, "chunk", chunks, "slice", slices, 0, none if same_label else F.col("windows"))
        passing = dealt(rows, "slice", slices, "chunk", chunks, 1, none)
        met = held.unionByName(passing).repartition(*task).sortWithinPartitions(*task, "kind").mapInArrow(
            _meet(width, primes, per_anchor, k, same_label), "anchor_id long, nth int, vec_id long, score long"
        )
        order = Window.partitionBy("anchor_id", "nth").orderBy(F.desc("score"), "vec_id")
        return met.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    # equal labels meet in tasks of their own
    positives = reliable_checkpoint(scored(anchors, F.col("label"), 1, n_positives, True))
    listed = positives.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))
    asked = anchors.join(listed.withColumnRenamed("anchor_id", "vec_id"), "vec_id").withColumn("windows", F.col("positives.score"))
    negatives = scored(asked.drop("positives"), F.lit(0).cast("long"), n_positives, n_negatives, False)
    named = positives.select("anchor_id", (F.col("rank") - 1).alias("nth"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(named, ["anchor_id", "nth"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
