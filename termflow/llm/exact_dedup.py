"""Exact duplicates by deterministic block naming.

Normalised texts are cut into blocks of fixed size.  Equal blocks meet in one
partition, are sorted there, and every distinct block gets an integer name.
Then adjacent names are paired and the pairs named in the same way, level by
level, until one name stands for each document.  Two documents are equal
exactly if they end at the same level with the same name: content is compared
byte by byte, so there are no hash collisions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termflow.llm.arrow_text import slices
from termflow.session import reliable_checkpoint

BLOCK_BYTES = 16_384
WHITE_SPACE = b" \t\n\v\f\r"

#: A block's place: row number, document, block number, blocks in the document, characters, digest of the text.
_PLACE = [
    ("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int32()), ("parts", pa.int32()),
    ("n_chars", pa.int64()), ("text_sha256", pa.string()),
]
_PLACE_SQL = "row long, doc_id long, part int, parts int, n_chars long, text_sha256 string"
_MEMBERS = f"key binary, places array<struct<{_PLACE_SQL.replace(' ', ':').replace(',:', ',')}>>"
_NAMED = f"{_PLACE_SQL}, name long"


def _cut(block_bytes: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for b in slices(batches, "text", 2 << 20):
            blocks: dict[bytes, list[tuple]] = {}
            for doc_id, text in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist()):
                text = text or ""
                norm = text.encode().translate(None, WHITE_SPACE)
                parts = max(1, -(-len(norm) // block_bytes))
                about = (parts, len(text), hashlib.sha256(norm).hexdigest())
                for part in range(parts):
                    block = norm[part * block_bytes: (part + 1) * block_bytes]
                    blocks.setdefault(block, []).append((row, doc_id, part, *about))
                row += 1
            # copies within a batch travel as one block with several places
            places = list(zip(*(p for group in blocks.values() for p in group)))
            fields = [pa.array(v, t) for v, (_, t) in zip(places, _PLACE)] if places else [pa.array([], t) for _, t in _PLACE]
            ends = np.cumsum([0, *map(len, blocks.values())]).astype(np.int32)
            groups = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, [n for n, _ in _PLACE]))
            yield pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.binary()), groups], ["key", "places"])

    return cut


def _name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the distinct keys of a sorted partition; the partition number makes names unique."""
    name, last = TaskContext.get().partitionId() << 33, None
    for b in batches:
        names = np.empty(len(b), np.int64)
        for i, key in enumerate(b.column("key").to_pylist()):
            if key != last:
                name, last = name + 1, key
            names[i] = name
        places = b.column("places")
        flat = places.flatten()
        repeated = np.repeat(names, pc.list_value_length(places).to_numpy(zero_copy_only=False))
        yield pa.RecordBatch.from_arrays([*flat.flatten(), pa.array(repeated)], [*(n for n, _ in _PLACE), "name"])


def _named(blocks: DataFrame) -> DataFrame:
    ordered = blocks.repartition("key").sortWithinPartitions("key")
    return reliable_checkpoint(ordered.mapInArrow(_name, _NAMED))


def name_documents(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: its collision-free identity (level, name), characters and digest."""
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    named = _named(rows.mapInArrow(_cut(block_bytes), _MEMBERS))
    longest = named.agg(F.max("parts")).first()[0] or 1
    done, level = None, 0
    while True:
        ended = named.filter("parts = 1").select(
            "doc_id", F.lit(level).alias("level"), "name", "n_chars", "text_sha256"
        )
        done = ended if done is None else done.unionByName(ended)
        if longest <= 1:
            return done
        side = F.col("part") % 2
        pairs = (
            named.filter("parts > 1")
            .groupBy("row", (F.col("part") / 2).cast("int").alias("part"))
            .agg(
                F.max(F.when(side == 0, F.col("name"))).alias("left"),
                F.max(F.when(side == 1, F.col("name"))).alias("right"),
                *(F.first(c).alias(c) for c in ("doc_id", "n_chars", "text_sha256")),
                ((F.first("parts") + 1) / 2).cast("int").alias("parts"),
            )
        )
        key = F.concat_ws(",", "left", F.coalesce(F.col("right").cast("string"), F.lit(""))).cast("binary")
        place = F.struct(*(n for n, _ in _PLACE))
        named = _named(pairs.select(key.alias("key"), F.array(place).alias("places")))
        longest, level = (longest + 1) // 2, level + 1


def exact_duplicates(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are equal without white space, and say which one stays.

    One row per input row: doc_id, keep_id, group_size, kept, text_sha256.  The
    text with the most characters stays, then the smallest doc_id.  A null text
    is an empty one; rows that repeat a doc_id with an equal text share its
    decision; other columns are left out.
    """
    named = name_documents(documents, block_bytes)
    groups = named.groupBy("level", "name").agg(
        F.min(F.struct((-F.col("n_chars")).alias("rank"), "doc_id")).alias("best"), F.count(F.lit(1)).alias("group_size")
    )
    keep = F.col("best.doc_id")
    return named.join(groups, ["level", "name"]).select(
        "doc_id", keep.alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"
    )
