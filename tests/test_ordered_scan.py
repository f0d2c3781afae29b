"""The ordered scan against a plain sequential reference on made-up rows.

Rows include a key holding most of the data (so it spans partitions), keys of
one row, null grades at the start, middle and end, and tiny Arrow batches so
carries cross batch and partition boundaries.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from termflow.operators.automaton import DEFAULT_RULES
from termflow.operators.ordered_scan import ScanSpec, ordered_scan


def _rows(seed: int, n: int = 3000):
    rnd = random.Random(seed)
    keys = ["hot"] * (n * 2 // 3) + [f"k{rnd.randrange(60):02d}" for _ in range(n - n * 2 // 3)] + ["single"]
    rows = []
    for i, k in enumerate(keys):
        g1 = None if rnd.random() < 0.2 else round(rnd.uniform(0, 5), 2)
        g2 = None if rnd.random() < 0.2 else rnd.choice([3.2, 3.19, 4.0, 2.0, round(rnd.uniform(0, 5), 2)])
        rows.append((k, rnd.randrange(2008, 2025), i, g1, g2))
    return rows


def _reference(rows):
    """Sequential fill, automaton, lead and position per key."""
    table = DEFAULT_RULES.table()
    out = {}
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(r[0], []).append(r)
    for k, rs in by_key.items():
        last = {0: None, 1: None}
        state = None
        filled = []
        for pos, (_, period, seq, a, b) in enumerate(rs):
            vals = []
            for j, v in enumerate((a, b)):
                if v is not None:
                    last[j] = v
                vals.append(last[j] if last[j] is not None else 0.0)
            p, q = vals
            cond = 0 if (p >= 3.2 and q >= 3.2) else 1 if p >= 3.2 else 2 if q >= 3.2 else 3
            if pos == 0:
                state, sym = table.start, table.start_symbol
            else:
                state, sym = table.next_state[cond][state], table.symbol[cond][state]
            filled.append([seq, p, q, table.states[state], table.symbols[sym], pos])
        for i, f in enumerate(filled):
            nxt = filled[i + 1][3] if i + 1 < len(filled) else None
            out[f[0]] = (f[1], f[2], f[3], f[4], f[5], nxt, i == 0, i == len(filled) - 1)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_scan_matches_sequential_reference(spark, seed):
    rows = _rows(seed)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    # keep all 8 range partitions so that carries cross partitions too
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(rows, "id string, period long, seq long, ppp double, ppa double")
        filled = ordered_scan(df, ScanSpec(key="id", order=("period", "seq"), fills=("ppp", "ppa"))).drop(
            "is_first", "is_last")
        lab = ordered_scan(
            filled.withColumn("_cond", DEFAULT_RULES.condition_code()),
            ScanSpec(key="id", order=("period", "seq"), automaton=DEFAULT_RULES.table(), condition="_cond",
                     lead="state", drop=("_cond",)),
            presorted=True,
        )
        pos = ordered_scan(df, ScanSpec(key="id", order=("period", "seq"), position=True))
        got = {r["seq"]: r for r in lab.collect()}
        got_pos = {r["seq"]: r["pos"] for r in pos.collect()}
        assert lab.select("_part").distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ref = _reference(rows)
    assert set(got) == set(ref)
    for seq, (p, q, state, sym, position, nxt, first, last) in ref.items():
        g = got[seq]
        assert np.isclose(g["ppp"], p) and np.isclose(g["ppa"], q)
        assert (g["state"], g["symbol"], g["next_state"]) == (state, sym, nxt)
        assert (g["is_first"], g["is_last"]) == (first, last)
        assert got_pos[seq] == position


def test_scan_lead_of_plain_column_and_union_safe(spark):
    rows = [("u", 3, "c"), ("u", 1, "a"), ("u", 2, "b"), ("v", 1, "x")]
    df = spark.createDataFrame(rows, "user string, t long, kind string")
    out = ordered_scan(df, ScanSpec(key="user", order=("t",), lead="kind"))
    other = out.limit(0)
    got = {(r["user"], r["t"]): r["next_kind"] for r in other.unionByName(out).collect()}
    assert got == {("u", 1): "b", ("u", 2): "c", ("u", 3): None, ("v", 1): None}


def test_first_pass_reads_only_what_it_sums_up(spark, monkeypatch):
    from termflow.operators import ordered_scan as scans

    make = scans._make_summary_fn

    def watched(spec, schema):
        summarise = make(spec, schema)

        def fn(batches):
            def narrow():
                for batch in batches:
                    if set(batch.schema.names) != {"id", "grade", "_part"}:
                        raise ValueError(f"read {batch.schema.names}")
                    yield batch

            return summarise(narrow())

        return fn

    monkeypatch.setattr(scans, "_make_summary_fn", watched)
    rows = spark.createDataFrame([("a", 1, 2.0, "x"), ("a", 2, None, "y"), ("b", 1, None, "z")], "id string, n int, grade double, remark string")
    out = scans.ordered_scan(rows, scans.ScanSpec(key="id", order=("n",), fills=("grade",)))
    assert sorted((r.id, r.n, r.grade, r.remark) for r in out.collect()) == [("a", 1, 2.0, "x"), ("a", 2, 2.0, "y"), ("b", 1, 0.0, "z")]
