"""Properties: partition-independence of the scan, Markov invariants, plan shape."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termflow.functions import text
from termflow.operators import automaton, markov
from termflow.operators.automaton import DEFAULT_RULES
from termflow.operators.ordered_scan import ScanSpec, ordered_scan
from termflow.plans import jobs
from test_ordered_scan import _reference

grade = st.one_of(st.none(), st.sampled_from([0.0, 2.0, 3.19, 3.2, 3.5, 5.0]))
row = st.tuples(st.sampled_from(["a", "b", "c", "hot"]), st.integers(2008, 2012), grade, grade)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=60), parts=st.sampled_from([1, 3, 8]))
def test_scan_ignores_partitioning(spark, rows, parts):
    data = [(k, p, i, a, b) for i, (k, p, a, b) in enumerate(rows)]
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        df = spark.createDataFrame(data, "id string, period long, seq long, ppp double, ppa double")
        filled = ordered_scan(df, ScanSpec(key="id", order=("period", "seq"), fills=("ppp", "ppa"))).drop(
            "is_first", "is_last")
        lab = ordered_scan(
            filled.withColumn("_cond", DEFAULT_RULES.condition_code()),
            ScanSpec(key="id", order=("period", "seq"), automaton=DEFAULT_RULES.table(), condition="_cond",
                     lead="state", drop=("_cond",)), presorted=True)
        got = {r["seq"]: (r["state"], r["symbol"], r["next_state"]) for r in lab.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    ref = _reference(data)
    assert got == {s: (v[2], v[3], v[5]) for s, v in ref.items()}


def test_markov_invariants(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    lab = jobs._labelled(spark, d)
    probs = markov.markov_probabilities(lab)
    sums = probs.groupBy("state").agg(F.sum("probability").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sums)
    n_trans = probs.agg(F.sum("n")).first()[0]
    assert n_trans == lab.count() - lab.select("id").distinct().count()


def test_labelled_plan_has_no_exchange_after_the_ordering(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    clean = jobs._clean_ordered(spark, d)
    plan = automaton.label_trajectories(clean)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan


def test_period_classification_needs_no_shuffle(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = automaton.classify_periods(jobs._labelled(spark, d))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_white_space_is_stripped_at_both_ends_only(spark):
    # texts made up for this test
    texts = ["", " ", "a", "é", " a", "a ", "\u3000a b\t", "é a", "a é ", " é ", "a b", "~", "!", "\x7f", None]
    rows = spark.createDataFrame([(t, None if t is None else t.strip(text.UNICODE_WHITE_SPACE)) for t in texts], "given string, bare string")
    assert rows.filter(~text.ustrip("given").eqNullSafe(F.col("bare"))).collect() == []
