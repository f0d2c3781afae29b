"""Arrow batches of texts as flat NumPy arrays, and packed arrays as column values.

The operators of this package that work below the level of words look at all
bytes of a batch at once.  A batch is one byte array plus the offsets of its
texts; what has to travel to other tasks is packed into binary values, a few
per batch, so that a shuffle moves compressed columns instead of one row per
token.
"""

from __future__ import annotations

import ctypes
import sys
import types
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LEVEL = 9


def worker_cache(name: str) -> dict:
    """A dictionary that the tasks of one Python worker share.

    Functions travel to the workers by value, so their own module's variables
    start anew with each task; a module registered in the worker does not.
    """
    shared = sys.modules.setdefault("termflow_worker_cache", types.ModuleType("termflow_worker_cache"))
    return vars(shared).setdefault(name, {})


def release_memory() -> None:
    """Give memory that earlier tasks of this worker have freed back to the system.

    Workers live on between stages, and the allocators keep what they once had.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim is not None:
        trim(0)


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts back to back, and their n + 1 offsets; null counts as empty."""
    texts = pc.fill_null(column, "").cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[ends[0]: ends[-1]], ends - ends[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one hold about ``max_bytes`` (a longer text stays whole)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays in one compressed value; bytes of equal significance lie together."""
    codec, parts = pa.Codec("zstd", compression_level=_LEVEL), []
    for a in arrays:
        a = np.ascontiguousarray(a)
        planes = a.view(np.uint8).reshape(len(a), -1).T if len(a) else np.zeros((0, 0), np.uint8)
        raw = np.ascontiguousarray(planes).tobytes()
        body = codec.compress(raw, asbytes=True) if raw else b""
        parts.append(np.array([len(a), a.dtype.itemsize, len(body)], np.int64).tobytes() + body)
    return b"".join(parts)


def unpack(value: bytes, *dtypes) -> list[np.ndarray]:
    """The arrays that ``pack`` put into ``value``."""
    codec, out, at = pa.Codec("zstd"), [], 0
    for dtype in dtypes:
        n, width, size = np.frombuffer(value, np.int64, 3, at)
        at += 24
        if n:
            raw = codec.decompress(value[at: at + size], int(n * width), asbytes=True)
            planes = np.frombuffer(raw, np.uint8).reshape(int(width), int(n))
            out.append(np.ascontiguousarray(planes.T).view(dtype).ravel())
        else:
            out.append(np.zeros(0, dtype))
        at += int(size)
    return out


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions start, start + 1, ... of every range, one after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, rows: int = 20_000) -> np.ndarray:
    """The values of all ranges one after the other, indexed for some ranges at a time."""
    ends = np.cumsum(lengths)
    out = np.empty(int(ends[-1]) if len(ends) else 0, data.dtype)
    for i in range(0, len(starts), rows):
        part = slice(i, i + rows)
        out[ends[i] - lengths[i]: ends[part][-1]] = data[ranges(starts[part], lengths[part])]
    return out


def list_matrix(column: pa.Array, width: int, fill: int = 0) -> np.ndarray:
    """Lists of integers as rows of a matrix; shorter lists are filled up."""
    lengths = np.asarray(pc.list_value_length(column), np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if len(lengths) and (lengths == width).all():
        return values.reshape(-1, width)
    out = np.full((len(lengths), width), fill, np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out
