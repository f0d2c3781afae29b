"""Exact top-k search by inner product as a Voronoi join.

All vectors go to their nearest pivot.  Each cell is summed up by its size and
radius, each group of queries by its radius around its pivot.  From these
summaries follow, for every group and cell, bounds of all their inner products.
Enough cells with high lower bounds give a score that the k-th best hit of
every query in the group reaches, so a cell whose upper bound is below it is
left out; only the other cells are copied to the group, where the search is
solved locally, in blocks, and the local hits are merged.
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

#: Pivots at least and at most; between them they grow with the root of the table's size.
PIVOTS = (64, 1_024)
#: Queries that one task holds, and data vectors that one task compares them with.
QUERY_ROWS = 40_000
DATA_ROWS = 2_000_000
#: Queries and data vectors whose products are looked at together.
BLOCK = (2_000, 1_000)
#: Largest integer up to which sums of doubles are exact.
_EXACT = 2.0**53


def _nearest(pivots: np.ndarray):
    """Add the nearest pivot and the distance from it."""
    norms = (pivots * pivots).sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = list_matrix(b.column("vector"), pivots.shape[1]).astype(np.float64)
            cell = np.argmin(norms - 2 * (x @ pivots.T), axis=1) if len(x) else np.zeros(0, np.int64)
            away = np.sqrt(((x - pivots[cell]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(cell.astype(np.int32)), pa.array(away)], [*b.schema.names, "cell", "away"]
            )

    return run


def needed_cells(
    pivots: np.ndarray, cells: dict[int, tuple[int, float]], groups: dict[int, float], k: int
) -> list[tuple[int, int]]:
    """Pairs (query group, cell) that may hold one of the ``k`` best hits of a query in the group.

    ``cells``: size and radius by pivot; ``groups``: radius of the queries by pivot.
    """
    ids = np.array(sorted(cells), np.int64)
    count = np.array([cells[c][0] for c in ids])
    radius = np.array([cells[c][1] for c in ids])
    norm = np.sqrt((pivots[ids] ** 2).sum(axis=1))
    out = []
    for g, spread in groups.items():
        middle = pivots[ids] @ pivots[g]
        slack = spread * norm + np.sqrt((pivots[g] ** 2).sum()) * radius + spread * radius + 1e-6 * (1 + np.abs(middle))
        order = np.argsort(slack - middle)  # highest lower bound first
        enough = np.searchsorted(np.cumsum(count[order]), k + 1)  # one more, as a query is no hit of its own
        floor = (middle - slack)[order[enough]] if enough < len(ids) else -np.inf
        out += [(g, int(c)) for c in ids[middle + slack >= floor]]
    return out


def _solve(width: int, k: int):
    """Search the rows of one task: its queries come first, then the data, block by block."""

    def best(queries, query_ids, kept, x, ids):
        exact = np.abs(queries).max(initial=0) * float(np.abs(x).max(initial=0)) * width < _EXACT
        kind = np.float64 if exact else np.int64
        scores = (queries.astype(kind) @ x.astype(kind).T).astype(np.int64)
        scores = np.concatenate([kept[0], scores], axis=1)
        found = np.concatenate([kept[1], np.broadcast_to(ids, (len(queries), len(ids)))], axis=1)
        valid = np.concatenate([kept[2], ids != query_ids[:, None]], axis=1)
        low = -(1 << 62)
        scores = np.where(valid, scores, low)
        if scores.shape[1] > k:
            # everything at or above the k-th score, so that ties are settled by id
            line = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k, None]
            wide = max(k, int((scores >= line).sum(axis=1).max(initial=0))) if (line > low).all() else scores.shape[1]
            top = np.argpartition(-scores, min(wide, scores.shape[1] - 1), axis=1)[:, :wide]
            scores, found, valid = (np.take_along_axis(a, top, axis=1) for a in (scores, found, valid))
        order = np.lexsort((found, -scores, ~valid), axis=1)[:, :k]
        return tuple(np.take_along_axis(a, order, axis=1) for a in (scores, found, valid))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, queries, query_ids, kept = None, [], [], None

        def hits() -> pa.RecordBatch:
            found = [(np.zeros(0, np.int64),) * 3]
            for i, (scores, ids, valid) in enumerate(kept or []):
                row, at = np.nonzero(valid)
                found.append((query_ids[row + i * BLOCK[0]], ids[row, at], scores[row, at]))
            columns = [np.concatenate(c) for c in zip(*found)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

        for b in batches:
            keys = np.stack([b.column(c).to_numpy() for c in ("group", "chunk", "slice", "kind")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(b)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                part, key = b.slice(start, end - start), keys[start]
                if task is None or (task != key[:3]).any():
                    if kept is not None:
                        yield hits()
                    task, queries, query_ids, kept = key[:3], [], [], None
                x, ids = list_matrix(part.column("vector"), width), part.column("vec_id").to_numpy()
                if key[3] == 0:
                    queries.append(x)
                    query_ids.append(ids)
                    continue
                if kept is None:
                    if not queries:
                        continue
                    queries, query_ids = np.concatenate(queries), np.concatenate(query_ids)
                    starts = range(0, len(queries), BLOCK[0])
                    empty = [np.zeros((len(queries[q: q + BLOCK[0]]), 0), np.int64) for q in starts]
                    kept = [(e, e, e.astype(bool)) for e in empty]
                for i in range(0, len(x), BLOCK[1]):
                    for n, q in enumerate(starts):
                        own, near = slice(q, q + BLOCK[0]), slice(i, i + BLOCK[1])
                        kept[n] = best(queries[own], query_ids[own], kept[n], x[near], ids[near])
        yield hits()

    return run


def top_k(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, ties to the smaller id.

    ``vectors`` has vec_id and vector, an array of integers; ``is_query`` is a
    condition on its columns.  A query is no hit of its own.  Returns query_id,
    rank (from 1), vec_id, score.  Null vectors and vectors with null
    components take no part, missing components count as zero, and of rows
    that repeat a vec_id each is compared.
    """
    usable = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    rows = vectors.filter(usable).select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    )
    spark = vectors.sparkSession
    width, n = rows.agg(F.max(F.size("vector")), F.count(F.lit(1))).first()
    if not width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    spread = F.xxhash64("vec_id")
    n_pivots = min(max(PIVOTS[0], isqrt(n) // 4), PIVOTS[1])
    some = F.pmod(spread, F.lit(1_000_000)) < 1_000_000 * min(1.0, 100 * n_pivots / n)
    sample = rows.filter(some).orderBy(spread, "vector").limit(n_pivots)
    pivots = np.zeros((max(1, sample.count()), width))
    for row, r in enumerate(sample.collect()):
        pivots[row, : len(r["vector"])] = r["vector"]

    placed = reliable_checkpoint(
        rows.mapInArrow(_nearest(pivots), "vec_id long, vector array<long>, is_query boolean, cell int, away double")
    )
    summaries = placed.groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("away").alias("radius"),
        F.count(F.when(F.col("is_query"), 1)).alias("queries"),
        F.max(F.when(F.col("is_query"), F.col("away"))).alias("spread"),
    ).collect()  # one row per pivot
    cells = {r["cell"]: (r["n"], r["radius"]) for r in summaries}
    groups = {r["cell"]: r["spread"] for r in summaries if r["queries"]}
    chunks = {r["cell"]: -(-r["queries"] // QUERY_ROWS) for r in summaries}
    pairs = needed_cells(pivots, cells, groups, k)
    wanted: dict[int, int] = dict.fromkeys(groups, 0)
    for g, c in pairs:
        wanted[g] += cells[c][0]
    slices = {g: -(-m // DATA_ROWS) for g, m in wanted.items()}

    # every part of a group's queries meets every slice of the data copied to the group
    def tasks(table: list[tuple], columns: str) -> DataFrame:
        return F.broadcast(spark.createDataFrame(table, columns))

    asked = tasks([(g, chunks[g], slices[g]) for g in groups], "cell int, chunks int, slices int")
    copied = tasks([(c, g, chunks[g], slices[g]) for g, c in pairs], "cell int, group int, chunks int, slices int")
    queries = placed.filter("is_query").join(asked, "cell").select(
        F.col("cell").alias("group"), F.pmod(spread, F.col("chunks")).cast("int").alias("chunk"),
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.lit(0).alias("kind"), "vec_id", "vector",
    )
    data = placed.join(copied, "cell").select(
        "group", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"),
        F.pmod(spread, F.col("slices")).cast("int").alias("slice"), F.lit(1).alias("kind"), "vec_id", "vector",
    )
    task = ["group", "chunk", "slice"]
    local = (
        queries.unionByName(data)
        .repartition(*task)
        .sortWithinPartitions(*task, "kind")
        .mapInArrow(_solve(width, k), "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return local.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantise(embeddings: DataFrame, scale: int = 64, *others: str) -> DataFrame:
    """vec_id, ``others`` and floor(scale * x) of every component; vectors with a null or non-finite component are left out."""
    x = F.col("embedding").cast("array<double>")
    finite = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return embeddings.filter(x.isNotNull() & finite).select(
        "vec_id", *others, F.transform(x, lambda v: F.floor(v * scale)).alias("vector")
    )
