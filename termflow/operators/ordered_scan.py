"""Keyed sequential scans over a total order that stay parallel under key skew.

Per-key recurrences (forward fill, a finite automaton, the next row's value,
the position of a row within its key) cannot be written with ``lag`` alone,
and ``Window.partitionBy(key)`` sends every row of a key to one task: a key
holding a third of the table would be processed by a single task.

This operator instead

1. range-partitions the rows on ``(key, *order)`` -- the partitioner samples
   the full sort key, so a hot key is spread over many partitions of similar
   size -- sorts within partitions and checkpoints the result so that
   partition boundaries are fixed (and survive executor loss);
2. runs one vectorised Arrow pass that reduces every partition to a one-row
   summary of its first and last key segment (last non-null values, row
   count, the automaton's state as a function of the state entering the
   partition);
3. combines the summaries in partition order -- one small row per partition,
   so the carry table is bounded by the partition count, not the data -- and
4. runs the final Arrow pass, each partition starting from its carry.

Within a partition the automaton is evaluated by a parallel prefix
(Hillis-Steele doubling) over transition functions, so no per-row Python loop
runs.  The composition of transition functions is associative, which is what
makes both the partition summaries and the in-batch prefix exact.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termflow.session import reliable_checkpoint


@dataclass(frozen=True)
class TransitionTable:
    """A deterministic finite automaton over integer condition codes.

    ``next_state[c][s]`` and ``symbol[c][s]`` give the state entered and the
    symbol emitted when a row with condition code ``c`` is read in state
    ``s``.  The first row of every key enters ``start`` and emits
    ``start_symbol`` whatever its condition.
    """

    states: tuple[str, ...]
    symbols: tuple[str, ...]
    next_state: tuple[tuple[int, ...], ...]
    symbol: tuple[tuple[int, ...], ...]
    start: int
    start_symbol: int

    def arrays(self) -> tuple[np.ndarray, np.ndarray]:
        """Tables with one extra row (the last) for a key's first row."""
        n_states = len(self.states)
        nxt = np.vstack([np.array(self.next_state, dtype=np.int32),
                         np.full((1, n_states), self.start, dtype=np.int32)])
        sym = np.vstack([np.array(self.symbol, dtype=np.int32),
                         np.full((1, n_states), self.start_symbol, dtype=np.int32)])
        return nxt, sym


@dataclass(frozen=True)
class ScanSpec:
    """What a scan computes for each row of a key, in order.

    fills: double columns forward-filled within the key (leading nulls take
        ``fill_default``); the filled values replace the input columns.
    position: add ``pos``, the 0-based position of the row within its key.
    automaton: with ``condition``, the name of an int column of condition
        codes; adds ``state`` and ``symbol``.
    lead: add ``next_<lead>``, the value of column ``lead`` on the key's next
        row, null on its last row; with an automaton, ``"state"`` means the
        computed state.
    Flags ``is_first`` and ``is_last`` are always added.
    """

    key: str
    order: tuple[str, ...]
    fills: tuple[str, ...] = ()
    fill_default: float | None = 0.0
    position: bool = False
    automaton: TransitionTable | None = None
    condition: str | None = None
    lead: str | None = None
    drop: tuple[str, ...] = field(default_factory=tuple)

    @property
    def lead_state(self) -> bool:
        return self.automaton is not None and self.lead == "state"


# ---------------------------------------------------------------- kernels


def _as_float(arr: pa.Array) -> np.ndarray:
    return pc.fill_null(arr.cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)


def _segments(keys: pa.Array, first_continues: bool) -> tuple[np.ndarray, np.ndarray]:
    """Segment start flags and, per row, the index where its segment starts."""
    n = len(keys)
    new_seg = np.ones(n, dtype=bool)
    if n > 1:
        same = pc.fill_null(pc.equal(keys[1:], keys[:-1]), False)
        new_seg[1:] = ~same.to_numpy(zero_copy_only=False)
    new_seg[0] = not first_continues
    idx = np.arange(n)
    seg_start = np.maximum.accumulate(np.where(new_seg, idx, 0))
    return new_seg, seg_start


def _prefix_compose(g: np.ndarray, seg_start: np.ndarray) -> np.ndarray:
    """Inclusive prefix composition of per-row functions within segments.

    ``g[i]`` maps a state index to a state index.  Returns ``G`` with
    ``G[i] = g[i] o g[i-1] o ... o g[seg_start[i]]``.
    """
    n = g.shape[0]
    d = 1
    idx = np.arange(n)
    while d < n:
        i = idx[d:]
        i = i[(i - d) >= seg_start[i]]
        if len(i) == 0:
            break
        upd = np.take_along_axis(g[i], g[i - d], axis=1)
        g = g.copy()
        g[i] = upd
        d *= 2
    return g


@dataclass
class _Carry:
    """Running state at the end of the rows read so far in a partition."""

    key: object = None
    has_key: bool = False
    fills: dict = field(default_factory=dict)
    pos: int = 0
    # state after the last row, one entry per hypothesis about the state after
    # the partition's first row (summary pass) or a single entry (final pass)
    state: np.ndarray | None = None


class _Kernel:
    def __init__(self, spec: ScanSpec):
        self.spec = spec
        if spec.automaton is not None:
            self.nxt, self.sym = spec.automaton.arrays()
            self.n_states = len(spec.automaton.states)
            self.first_code = self.nxt.shape[0] - 1

    # one batch -------------------------------------------------------------
    def batch(self, rb: pa.RecordBatch, carry: _Carry, hyp: np.ndarray | None):
        """Process one batch given the carry of the rows before it.

        Returns (new columns, carry after the batch, first-row flags, whether
        the batch's first row continues the carry's key).  ``hyp``: for a
        continuing first row, the possible states after it, one per
        hypothesis (summary pass); ``None`` derives it from ``carry.state``.
        """
        spec = self.spec
        n = rb.num_rows
        keys = rb.column(rb.schema.get_field_index(spec.key))
        k0 = keys[0].as_py()
        cont = carry.has_key and k0 == carry.key
        new_seg, seg_start = _segments(keys, cont)
        idx = np.arange(n)
        in_cont = cont & (seg_start == 0)
        out: dict[str, object] = {}

        for c in spec.fills:
            x = _as_float(rb.column(rb.schema.get_field_index(c)))
            valid = ~np.isnan(x)
            last_valid = np.maximum.accumulate(np.where(valid, idx, -1))
            has = last_valid >= seg_start
            fallback = np.nan if spec.fill_default is None else spec.fill_default
            carried = carry.fills.get(c, np.nan) if cont else np.nan
            base = np.where(in_cont & ~np.isnan(carried), carried, fallback)
            filled = np.where(has, x[np.maximum(last_valid, 0)], base)
            out[c] = filled

        if spec.position:
            pos = idx - seg_start + np.where(in_cont, carry.pos, 0)
            out["pos"] = pos

        states = None
        n_hyp = 1
        if spec.automaton is not None:
            cond = rb.column(rb.schema.get_field_index(spec.condition))
            f = pc.fill_null(cond, 0).to_numpy(zero_copy_only=False).astype(np.int64)
            f = np.where(new_seg, self.first_code, f)
            g = self.nxt[f]  # (n, S)
            if cont:
                g = g.copy()
                g[0] = np.arange(self.n_states)  # entering state is supplied
            comp = _prefix_compose(g, seg_start)
            entering = carry.state if hyp is None else hyp
            n_hyp = len(entering) if cont else 1
            # state after each row, per hypothesis (columns)
            if cont:
                s0 = self.nxt[f[0]][entering] if hyp is None else entering
                first_seg = comp[in_cont][:, s0]  # (m, H)
            states = np.empty((n, n_hyp), dtype=np.int64)
            states[:] = comp[:, :1]  # fresh segments: constant functions
            if cont:
                states[in_cont] = first_seg
            prev = np.empty((n, n_hyp), dtype=np.int64)
            prev[1:] = states[:-1]
            prev[0] = entering if cont else 0
            # a row's symbol depends on its condition and the state before it
            symbols = self.sym[f[:, None], prev]
            out["_state_h"] = states
            out["_symbol_h"] = symbols

        is_first = new_seg.copy()

        last_key = keys[n - 1].as_py()
        nc = _Carry(key=last_key, has_key=True)
        last_start = seg_start[n - 1]
        same_seg_as_carry = cont and last_start == 0
        for c in spec.fills:
            x = _as_float(rb.column(rb.schema.get_field_index(c)))[last_start:]
            v = x[~np.isnan(x)]
            if len(v):
                nc.fills[c] = v[-1]
            elif same_seg_as_carry:
                nc.fills[c] = carry.fills.get(c, np.nan)
            else:
                nc.fills[c] = np.nan
        nc.pos = (n - last_start) + (carry.pos if same_seg_as_carry else 0)
        if spec.automaton is not None:
            nc.state = states[n - 1].copy()
            if not same_seg_as_carry:
                nc.state = nc.state[:1]
        return out, nc, is_first, cont


# ---------------------------------------------------------------- operator


def _summary_schema(df: DataFrame, spec: ScanSpec) -> T.StructType:
    key_type = df.schema[spec.key].dataType
    fields = [
        T.StructField("part", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("first_key", key_type),
        T.StructField("last_key", key_type),
        T.StructField("single", T.BooleanType()),
        T.StructField("n_last", T.LongType()),
        T.StructField("first_cond", T.IntegerType()),
        T.StructField("state_last", T.ArrayType(T.IntegerType())),
        T.StructField("first_lead", T.StringType()),
    ]
    for c in spec.fills:
        fields.append(T.StructField(f"fill_{c}", T.DoubleType()))
    return T.StructType(fields)


def _lead_text(v) -> str | None:
    return None if v is None else repr(v)


def _make_summary_fn(spec: ScanSpec, arrow_schema: pa.Schema):
    kernel = _Kernel(spec)

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None
        carry = _Carry()
        n_total = 0
        first_key = None
        first_cond = None
        first_lead = None
        single = True
        for rb in batches:
            if rb.num_rows == 0:
                continue
            if n_total == 0:
                part = rb.column(rb.schema.get_field_index(PART_COL))[0].as_py()
                first_key = rb.column(rb.schema.get_field_index(spec.key))[0].as_py()
                # pretend the partition continues a key whose state is unknown:
                # one hypothesis per possible state after the first row
                carry = _Carry(key=first_key, has_key=True, pos=0)
                if spec.automaton is not None:
                    c0 = rb.column(rb.schema.get_field_index(spec.condition))[0].as_py()
                    first_cond = int(c0 or 0)
                    carry.state = None
                if spec.lead is not None and not spec.lead_state:
                    first_lead = _lead_text(rb.column(rb.schema.get_field_index(spec.lead))[0].as_py())
                hyp = np.arange(kernel.n_states) if spec.automaton is not None else None
                _, carry, _, _ = kernel.batch(rb, carry, hyp)
            else:
                _, carry, _, _ = kernel.batch(rb, carry, None)
            n_total += rb.num_rows
            if carry.key != first_key:
                single = False
        if n_total == 0:
            return
        row = {
            "part": [part], "n": [n_total], "first_key": [first_key],
            "last_key": [carry.key], "single": [single], "n_last": [carry.pos],
            "first_cond": [first_cond],
            "state_last": [None if carry.state is None else [int(s) for s in carry.state]],
            "first_lead": [first_lead],
        }
        for c in spec.fills:
            v = carry.fills.get(c, np.nan)
            row[f"fill_{c}"] = [None if np.isnan(v) else float(v)]
        yield pa.RecordBatch.from_pydict(row, schema=arrow_schema)

    return fn


@dataclass
class _PartCarry:
    cont: bool = False
    fills: dict = field(default_factory=dict)
    pos: int = 0
    state: int = -1
    next_key: object = None
    has_next: bool = False
    next_lead: object = None


def _combine(summaries: list, spec: ScanSpec, lead_decoder) -> dict[int, _PartCarry]:
    """Carry of every partition from the summaries of the partitions before it."""
    rows = sorted(summaries, key=lambda r: r["part"])
    carries: dict[int, _PartCarry] = {}
    prev = None  # (key, fills, pos, state) after the previous non-empty partition
    first_states: dict[int, int] = {}
    if spec.automaton is not None:
        nxt, _ = spec.automaton.arrays()
    for r in rows:
        pc_ = _PartCarry()
        cont = prev is not None and prev[0] == r["first_key"]
        pc_.cont = cont
        if cont:
            pc_.fills = dict(prev[1])
            pc_.pos = prev[2]
            pc_.state = prev[3]
        # state after this partition's first row
        s0 = -1
        if spec.automaton is not None:
            s0 = int(nxt[r["first_cond"], pc_.state]) if cont else spec.automaton.start
            first_states[r["part"]] = s0
        # what leaves this partition
        fills_out = {}
        for c in spec.fills:
            v = r[f"fill_{c}"]
            if v is None and r["single"] and cont:
                v = pc_.fills.get(c)
            fills_out[c] = v
        pos_out = r["n_last"] + (pc_.pos if (r["single"] and cont) else 0)
        state_out = -1
        if spec.automaton is not None:
            sl = r["state_last"]
            state_out = int(sl[s0]) if (r["single"] and len(sl) > 1) else int(sl[0])
        carries[r["part"]] = pc_
        prev = (r["last_key"], fills_out, pos_out, state_out)
    # next partition's first row, scanning backwards
    nxt_info = None
    for r in reversed(rows):
        pc_ = carries[r["part"]]
        if nxt_info is not None:
            pc_.has_next = True
            pc_.next_key = nxt_info[0]
            pc_.next_lead = nxt_info[1]
        if spec.lead_state:
            lead_val = first_states.get(r["part"])
        elif spec.lead is not None:
            lead_val = lead_decoder(r["first_lead"])
        else:
            lead_val = None
        nxt_info = (r["first_key"], lead_val)
    return carries


def _make_final_fn(spec: ScanSpec, carries_bc, out_names: list[str], lead_type: pa.DataType | None):
    kernel = _Kernel(spec)
    states_txt = None
    symbols_txt = None
    if spec.automaton is not None:
        states_txt = pa.array(spec.automaton.states, type=pa.string())
        symbols_txt = pa.array(spec.automaton.symbols, type=pa.string())

    def finish(rb, out, is_first, next_key_same_last, next_lead_last):
        """Append the new columns to one batch; the batch's successor is known."""
        spec_ = spec
        n = rb.num_rows
        keys = rb.column(rb.schema.get_field_index(spec_.key))
        same_next = np.zeros(n, dtype=bool)
        if n > 1:
            same_next[:-1] = pc.fill_null(pc.equal(keys[1:], keys[:-1]), False).to_numpy(zero_copy_only=False)
        same_next[-1] = next_key_same_last
        cols = {}
        for name in rb.schema.names:
            if name in spec_.drop:
                continue
            if name in spec_.fills:
                cols[name] = pa.array(out[name], type=pa.float64())
            else:
                cols[name] = rb.column(rb.schema.get_field_index(name))
        if spec_.position:
            cols["pos"] = pa.array(out["pos"], type=pa.int64())
        if spec_.automaton is not None:
            st = out["_state_h"][:, 0]
            sy = out["_symbol_h"][:, 0]
            cols["state"] = states_txt.take(pa.array(st))
            cols["symbol"] = symbols_txt.take(pa.array(sy))
        if spec_.lead is not None:
            if spec_.lead_state:
                st = out["_state_h"][:, 0]
                following = np.append(st[1:], 0 if next_lead_last is None else next_lead_last)
                cols["next_state"] = states_txt.take(pa.array(following, mask=~same_next))
            else:
                src = rb.column(rb.schema.get_field_index(spec_.lead))
                longer = pa.concat_arrays([src, pa.array([next_lead_last], type=src.type)])
                cols[f"next_{spec_.lead}"] = longer.take(pa.array(np.arange(1, n + 1), mask=~same_next)).cast(lead_type)
        cols["is_first"] = pa.array(is_first, type=pa.bool_())
        cols["is_last"] = pa.array(~same_next, type=pa.bool_())
        return pa.RecordBatch.from_arrays([cols[c] for c in out_names], names=out_names)

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = _Carry()
        pending = None
        first = True
        pcar = None
        for rb in batches:
            if rb.num_rows == 0:
                continue
            hyp = None
            if first:
                part = rb.column(rb.schema.get_field_index(PART_COL))[0].as_py()
                pcar = _PartCarry(**carries_bc.value[part])
                first_key = rb.column(rb.schema.get_field_index(spec.key))[0].as_py()
                if pcar.cont:
                    carry = _Carry(key=first_key, has_key=True, pos=pcar.pos,
                                   fills=dict((k, np.nan if v is None else v) for k, v in pcar.fills.items()))
                    if spec.automaton is not None:
                        carry.state = np.array([pcar.state])
                first = False
            out, new_carry, is_first, cont = kernel.batch(rb, carry, hyp)
            if pending is not None:
                prb, pout, pfirst = pending
                k_next = rb.column(rb.schema.get_field_index(spec.key))[0].as_py()
                same = k_next == carry.key
                if spec.lead_state:
                    lead_next = int(out["_state_h"][0, 0])
                elif spec.lead is not None:
                    lead_next = rb.column(rb.schema.get_field_index(spec.lead))[0].as_py()
                else:
                    lead_next = None
                yield finish(prb, pout, pfirst, same, lead_next)
            pending = (rb, out, is_first)
            carry = new_carry
        if pending is not None:
            prb, pout, pfirst = pending
            same = pcar.has_next and pcar.next_key == carry.key
            yield finish(prb, pout, pfirst, same, pcar.next_lead if same else None)

    return fn


# Range index of a row's partition, stored with the rows: a task's own
# partition number changes when later narrow operators (union, coalesce)
# renumber partitions, the stored value does not.
PART_COL = "_part"


def order_rows(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Range-partition on (key, *order), sort within partitions, checkpoint.

    The partition count follows ``spark.sql.shuffle.partitions`` (AQE may
    coalesce adjacent ranges, which keeps the order).  Adds ``_part``.
    """
    cols = [F.col(key).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order]
    ranged = df.drop(PART_COL).repartitionByRange(*cols).sortWithinPartitions(*cols)
    return reliable_checkpoint(ranged.withColumn(PART_COL, F.spark_partition_id()))


def ordered_scan(df: DataFrame, spec: ScanSpec, presorted: bool = False) -> DataFrame:
    """Run ``spec`` over ``df``; see the module docstring for the plan.

    ``presorted``: ``df`` is already the output of ``order_rows`` (or of a
    narrow transformation of a previous scan) for the same key and order,
    with its ``_part`` column.  The output keeps ``_part`` for such chains.
    """
    spark = df.sparkSession
    ranged = df if presorted else order_rows(df, spec.key, spec.order)
    from pyspark.sql.pandas.types import to_arrow_schema

    summ_schema = _summary_schema(ranged, spec)
    summ_fn = _make_summary_fn(spec, to_arrow_schema(summ_schema))
    read = [c for c in ranged.columns if c in (spec.key, *spec.fills, spec.condition, spec.lead, PART_COL)]
    summaries = [r.asDict() for r in ranged.select(*read).mapInArrow(summ_fn, summ_schema).collect()]

    lead_type = None
    lead_spark_type = None
    if spec.lead is not None and not spec.lead_state:
        lead_spark_type = ranged.schema[spec.lead].dataType
        from pyspark.sql.pandas.types import to_arrow_type

        lead_type = to_arrow_type(lead_spark_type)
    import ast

    def decode(txt):
        return None if txt is None else ast.literal_eval(txt)

    carries = _combine(summaries, spec, decode)
    # plain dicts: broadcast values are unpickled without this package's classes
    carries_bc = spark.sparkContext.broadcast({p: vars(c) for p, c in carries.items()})

    out_fields = [f for f in ranged.schema.fields if f.name not in spec.drop]
    if spec.position:
        out_fields.append(T.StructField("pos", T.LongType()))
    if spec.automaton is not None:
        out_fields += [T.StructField("state", T.StringType()), T.StructField("symbol", T.StringType())]
    if spec.lead is not None:
        if spec.lead_state:
            out_fields.append(T.StructField("next_state", T.StringType()))
        else:
            out_fields.append(T.StructField(f"next_{spec.lead}", lead_spark_type))
    out_fields += [T.StructField("is_first", T.BooleanType()), T.StructField("is_last", T.BooleanType())]
    out_schema = T.StructType(out_fields)
    fn = _make_final_fn(spec, carries_bc, [f.name for f in out_fields], lead_type)
    return ranged.mapInArrow(fn, out_schema)
