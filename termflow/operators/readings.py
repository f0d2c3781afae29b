"""One automaton, several readings of the same rows: what-if runs in a single scan.

Each reading has its own condition code for every row.  As the rows' first and
last places within a key are known, a whole partition is one function per
reading from the state before it to the state after it.  These few numbers per
partition are chained on the driver; a second pass then gives every row's states.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termflow.operators.ordered_scan import PART_COL, TransitionTable, _prefix_compose


def _state_functions(rb: pa.RecordBatch, steps: np.ndarray) -> Iterator[np.ndarray]:
    """Per reading, the state after each row as a function of the state before the batch."""
    first = rb.column("is_first").to_numpy(zero_copy_only=False)
    start = np.maximum.accumulate(np.where(first, np.arange(rb.num_rows), 0))
    codes = rb.column("conditions").flatten().to_numpy(zero_copy_only=False).reshape(rb.num_rows, -1)
    for reading in codes.T:
        yield _prefix_compose(steps[np.where(first, len(steps) - 1, reading)], start)


def states_by_reading(rows: DataFrame, table: TransitionTable) -> DataFrame:
    """Add ``states``, the position of each reading's state in ``table.states``.

    ``rows`` are stored in the order of their keys' histories, with ``is_first`` from an
    ordered scan and ``conditions``, an array of codes without nulls.
    """
    steps, _ = table.arrays()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = None, None
        for rb in batches:
            if rb.num_rows:
                part = rb.column(PART_COL)[0].as_py()
                last = [f[-1] for f in _state_functions(rb, steps)]
                total = last if total is None else [f[before] for f, before in zip(last, total)]
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "f": pa.array([[f.tolist() for f in total]], pa.list_(pa.list_(pa.int32())))})

    entering, state = {}, None
    for part, functions in sorted(rows.select(PART_COL, "is_first", "conditions").mapInArrow(whole, "part int, f array<array<int>>").collect()):
        state = state or [0] * len(functions)  # the first row of all starts a key, whatever comes before
        entering[part] = state
        state = [f[s] for f, s in zip(functions, state)]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for rb in batches:
            if rb.num_rows:
                now = now or entering[rb.column(PART_COL)[0].as_py()]
                states = np.stack([f[:, s] for f, s in zip(_state_functions(rb, steps), now)], axis=1)
                now = states[-1].tolist()
                offsets = np.arange(rb.num_rows + 1, dtype=np.int32) * states.shape[1]
                column = pa.ListArray.from_arrays(offsets, states.astype(np.int32).ravel())
                yield pa.RecordBatch.from_arrays([*rb.columns, column], [*rb.schema.names, "states"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema]
    return rows.mapInArrow(each, ", ".join([*fields, "states array<int>"]))
