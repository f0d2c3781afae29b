"""First-order Markov transition estimates over per-key state sequences.

Pairs come from the ordered scan's ``next_*`` column, so a key with a very
long history is split across tasks; the counts are a grouped aggregation
(partial, map-side) whose result has at most |states|^2 rows, and every
later step works on that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termflow.functions.checks import require_columns
from termflow.operators.cleaning import HISTORY_ORDER
from termflow.operators.ordered_scan import PART_COL, ScanSpec, ordered_scan
from termflow.session import reliable_checkpoint


class NoTransitionsError(ValueError):
    """The sequences hold no transition (every key has a single row)."""


def pair_counts(pairs: DataFrame, cur: str, nxt: str) -> DataFrame:
    """Count observed (cur, nxt) pairs with both sides non-null; fail when none.

    The small count table is checkpointed so the emptiness check does not
    recompute the upstream plan.
    """
    require_columns(pairs, (cur, nxt), "the Markov estimate")
    counts = (
        pairs.filter(F.col(cur).isNotNull() & F.col(nxt).isNotNull())
        .groupBy(cur, nxt)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = reliable_checkpoint(counts)
    if counts.limit(1).count() == 0:
        raise NoTransitionsError("no transition exists")
    return counts


def with_probability(counts: DataFrame, cur: str) -> DataFrame:
    """Add ``probability`` = n over the row total of ``cur`` (no smoothing)."""
    total = F.sum("n").over(Window.partitionBy(cur))
    return counts.withColumn("probability", (F.col("n") / total).cast("double"))


def transition_counts(labelled: DataFrame) -> DataFrame:
    """Observed (state, next_state) pairs and their counts."""
    return pair_counts(labelled, "state", "next_state").select("state", "next_state", "n")


def markov_probabilities(labelled: DataFrame) -> DataFrame:
    """Long transition matrix: counts and row-normalised probabilities."""
    return with_probability(transition_counts(labelled), "state").select("state", "next_state", "n", "probability")


def markov_matrix(probabilities: DataFrame) -> DataFrame:
    """Wide matrix: a row per observed state, a column per observed next state.

    Unobserved pairs are 0.  Column labels are the sorted observed next
    states (a handful: they are automaton states).
    """
    labels = sorted(r[0] for r in probabilities.select("next_state").distinct().collect())
    wide = probabilities.groupBy("state").pivot("next_state", labels).agg(F.first("probability"))
    return wide.na.fill(0.0, subset=labels).orderBy("state")


def top_next_states(probabilities: DataFrame, k: int = 3) -> DataFrame:
    """The k most probable next states of each state (rounded to 4 places).

    Ties in the rounded value go to the label first in code-point order.
    """
    rounded = probabilities.withColumn("probability", F.round("probability", 4))
    w = Window.partitionBy("state").orderBy(F.desc("probability"), F.asc("next_state"))
    ranked = rounded.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("state", "rank", "next_state", "probability")


def markov_source_state(clean_ordered: DataFrame, presorted: bool = True) -> DataFrame:
    """Transition probabilities over the source system's own status column."""
    spec = ScanSpec(key="id", order=HISTORY_ORDER, lead="source_state")
    cols = ["id", *HISTORY_ORDER, "source_state"] + ([PART_COL] if presorted else [])
    paired = ordered_scan(clean_ordered.select(*cols), spec, presorted=presorted)
    counts = pair_counts(paired, "source_state", "next_source_state")
    return with_probability(counts, "source_state").select(
        "source_state", "next_source_state", "n", "probability"
    )


def events_markov(events: DataFrame) -> DataFrame:
    """Transition probabilities of event types along each user's history.

    Order is (ts, event_id, event_type); rows with a null user or time are
    ignored; repeated rows are separate steps.
    """
    ev = events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "user_id", "ts", "event_id", "event_type"
    )
    spec = ScanSpec(key="user_id", order=("ts", "event_id", "event_type"), lead="event_type")
    paired = ordered_scan(ev, spec)
    counts = pair_counts(paired, "event_type", "next_event_type")
    return with_probability(counts, "event_type").select("event_type", "next_event_type", "n", "probability")


def state_forecast(current: DataFrame, states: DataFrame, probabilities: DataFrame, steps: int = 8) -> DataFrame:
    """Expected students in each state over the next ``steps`` recorded periods.

    ``current`` has each student's state; ``states`` every state to report.
    Only counts by state reach the driver.  A state that nobody was seen to
    leave keeps its students.
    """
    count = dict(current.groupBy("state").count().collect())
    names = sorted(r[0] for r in states.select("state").distinct().collect())
    moves: dict[str, dict[str, float]] = {s: {} for s in names}
    for r in probabilities.collect():
        moves[r["state"]][r["next_state"]] = r["probability"]
    now = {s: float(count.get(s, 0)) for s in names}
    rows = []
    for step in range(steps + 1):
        rows += [(step, s, now[s]) for s in names]
        now = {s: sum(now[o] * (moves[o].get(s, 0.0) if moves[o] else float(o == s)) for o in names) for s in names}
    return current.sparkSession.createDataFrame(rows, "step int, state string, expected_students double")
