"""The academic finite automaton: grade conditions, trajectories, next states.

A row's condition compares its two grades with two thresholds (equality
passes).  A student's first row enters ``Primera vez en una carrera`` with
symbol ``n``; every later row applies its condition to the previous row's
state through the rule table, and a condition without a rule keeps the state
and emits ``a``.  The rules are data (``AcademicRules``) so callers can pass
other automata.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termflow.functions.checks import require_columns
from termflow.operators.cleaning import CLEAN_COLUMNS, HISTORY_ORDER
from termflow.operators.ordered_scan import PART_COL, ScanSpec, TransitionTable, ordered_scan
from termflow.operators.readings import states_by_reading
from termflow.session import reliable_checkpoint

FIRST_STATE = "Primera vez en una carrera"
FIRST_SYMBOL = "n"
STAY_SYMBOL = "a"

# Grade conditions, in code order: (ppp passes, ppa passes), (passes, fails),
# (fails, passes), (fails, fails), (passes, missing).  A missing ppp, or a
# failing one beside a missing ppa, counts as the third.
CONDITIONS = ("regular", "recuperacion", "pap", "exclusion", "recupera")

# States the automaton emits.
STATES = (
    "Primera vez en una carrera",
    "Continuo regular",
    "PAP",
    "PAT",
    "Recuperación académica",
    "Exclusión",
)

# (state, condition) -> (next state, symbol); every other pair keeps the state
# and emits "a".
ACADEMIC_TRANSITIONS: dict[tuple[str, str], tuple[str, str]] = {
    ("Primera vez en una carrera", "regular"): ("Continuo regular", "a"),
    ("Primera vez en una carrera", "pap"): ("PAP", "b"),
    ("Continuo regular", "regular"): ("Continuo regular", "a"),
    ("Continuo regular", "pap"): ("PAP", "b"),
    ("PAP", "pap"): ("PAT", "b"),
    ("PAT", "recuperacion"): ("Recuperación académica", "e"),
    ("PAT", "exclusion"): ("Exclusión", "d"),
    ("Recuperación académica", "exclusion"): ("Exclusión", "d"),
    ("PAP", "recupera"): ("Continuo regular", "a"),
    ("PAT", "recupera"): ("Continuo regular", "a"),
    ("Recuperación académica", "recupera"): ("Continuo regular", "a"),
}

PPP_THRESHOLD = 3.2
PPA_THRESHOLD = 3.2

TRAJECTORY_COLUMNS = CLEAN_COLUMNS + ("state", "symbol")


@dataclass(frozen=True)
class AcademicRules:
    """Thresholds and rule table of the automaton."""

    ppp_threshold: float = PPP_THRESHOLD
    ppa_threshold: float = PPA_THRESHOLD
    states: tuple[str, ...] = STATES
    transitions: dict = field(default_factory=lambda: dict(ACADEMIC_TRANSITIONS))
    first_state: str = FIRST_STATE
    first_symbol: str = FIRST_SYMBOL
    stay_symbol: str = STAY_SYMBOL

    def __post_init__(self):
        if not (self.ppp_threshold > 0 and self.ppa_threshold > 0):
            raise ValueError("thresholds must be positive")

    def condition(self, ppp="ppp", ppa="ppa"):
        """Condition label of a row from its (double) grades."""
        return F.element_at(F.array(*map(F.lit, CONDITIONS)), self.condition_code(ppp, ppa) + 1)

    def condition_code(self, ppp="ppp", ppa="ppa"):
        p = F.col(ppp) >= F.lit(self.ppp_threshold)
        a = F.col(ppa) >= F.lit(self.ppa_threshold)
        missing = F.when(p, 4).otherwise(2)
        return (
            F.when(p.isNull() | a.isNull(), missing).when(p & a, 0).when(p, 1).when(a, 2).otherwise(3).cast("int")
        )

    def table(self) -> TransitionTable:
        states = list(self.states)
        symbols = [self.stay_symbol, self.first_symbol]
        for _, sym in self.transitions.values():
            if sym not in symbols:
                symbols.append(sym)
        nxt, sym = [], []
        for cond in CONDITIONS:
            row_n, row_s = [], []
            for s in states:
                to, y = self.transitions.get((s, cond), (s, self.stay_symbol))
                row_n.append(states.index(to))
                row_s.append(symbols.index(y))
            nxt.append(tuple(row_n))
            sym.append(tuple(row_s))
        return TransitionTable(
            states=tuple(states),
            symbols=tuple(symbols),
            next_state=tuple(nxt),
            symbol=tuple(sym),
            start=states.index(self.first_state),
            start_symbol=symbols.index(self.first_symbol),
        )


DEFAULT_RULES = AcademicRules()


def classify_periods(labelled: DataFrame, rules: AcademicRules = DEFAULT_RULES) -> DataFrame:
    """Grade condition of each clean row and whether it lies in the id's first period.

    ``labelled`` is the output of ``label_trajectories`` (history order, first
    rows flagged).  Rows are sorted by period within an id, so the first row
    holds the smallest period; forward-filling it along the id (a presorted
    scan, no shuffle) gives every row its id's first period.
    """
    require_columns(labelled, ("id", "period", "is_first", PART_COL), "the period classification")
    marked = labelled.withColumn("_first_p", F.when(F.col("is_first"), F.col("period").cast("double")))
    spec = ScanSpec(key="id", order=HISTORY_ORDER, fills=("_first_p",), fill_default=None,
                    drop=("is_first", "is_last"))
    filled = ordered_scan(marked, spec, presorted=True)
    return filled.select(
        "file_id",
        "row_num",
        "id",
        "period",
        rules.condition().alias("condition"),
        (F.col("period").cast("double") == F.col("_first_p")).alias("first_period"),
    )


def label_trajectories(clean_ordered: DataFrame, rules: AcademicRules = DEFAULT_RULES,
                       presorted: bool = True) -> DataFrame:
    """Run the automaton along each id's history.

    ``clean_ordered`` is the output of ``cleaning.clean_ordered`` (already in
    history order, so no shuffle) or, with ``presorted=False``, any table with
    the clean columns plus ``path``.  Adds state, symbol, next_state,
    is_first and is_last.
    """
    require_columns(clean_ordered, ("id", "period", "path", "row_num", "ppp", "ppa"), "the automaton")
    df = clean_ordered.withColumn("_cond", rules.condition_code())
    spec = ScanSpec(
        key="id",
        order=HISTORY_ORDER,
        automaton=rules.table(),
        condition="_cond",
        lead="state",
        drop=("_cond",),
    )
    return ordered_scan(df, spec, presorted=presorted)


def build_trajectories(clean_ordered: DataFrame, rules: AcademicRules = DEFAULT_RULES,
                       presorted: bool = True) -> DataFrame:
    """Clean rows plus their automaton state and transition symbol."""
    return label_trajectories(clean_ordered, rules, presorted).select(*TRAJECTORY_COLUMNS)


def next_states(labelled: DataFrame) -> DataFrame:
    """Each trajectory row with the state of the same student's next row."""
    return labelled.select("file_id", "row_num", "id", "period", "state", "next_state")


def with_next_period(labelled: DataFrame, *columns: str) -> DataFrame:
    """The order columns and ``columns`` of labelled rows, with the period of the same student's next row."""
    rows = labelled.select("id", *HISTORY_ORDER, PART_COL, *columns)
    return ordered_scan(rows, ScanSpec(key="id", order=HISTORY_ORDER, lead="period"), presorted=True)


def write_trajectories(traj: DataFrame, path: str) -> None:
    """Overwrite the stored trajectory table (typed Parquet)."""
    traj.select(*TRAJECTORY_COLUMNS).write.mode("overwrite").parquet(path)


def current_states(labelled: DataFrame) -> DataFrame:
    """Latest period and state of each student and the size of the history.

    Grouped aggregation (partial, so the placeholder id is cheap); the last
    row is the one the scan flagged ``is_last``.
    """
    return labelled.groupBy("id").agg(
        F.min("period").alias("first_period"),
        F.max(F.when(F.col("is_last"), F.col("period"))).alias("last_period"),
        F.max(F.when(F.col("is_last"), F.col("state"))).alias("state"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("period").alias("n_periods"),
    ).select("id", "first_period", "last_period", "state", "n_rows", "n_periods")


def state_counts(traj: DataFrame) -> DataFrame:
    """Rows and distinct students per state."""
    return traj.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_students")
    )


def threshold_sensitivity(clean_ordered: DataFrame, thresholds=(3.0, 3.1, 3.2, 3.3, 3.4, 3.5)) -> DataFrame:
    """State occupancy when both grade thresholds are moved: rows, students, and students who end there."""
    rules = [AcademicRules(t, t) for t in thresholds]
    coded = clean_ordered.select("id", *HISTORY_ORDER, PART_COL, F.array(*(r.condition_code() for r in rules)).alias("conditions"))
    flagged = ordered_scan(coded, ScanSpec(key="id", order=HISTORY_ORDER, drop=HISTORY_ORDER), presorted=True)
    table = DEFAULT_RULES.table()  # thresholds change the conditions, not the rules
    rows = states_by_reading(reliable_checkpoint(flagged), table).select("id", "is_last", F.posexplode("states").alias("reading", "code"))
    per_student = rows.groupBy("reading", "code", "id").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_last").alias("n_last"))
    threshold = F.element_at(F.array(*map(F.lit, thresholds)), F.col("reading") + 1).alias("threshold")
    state = F.element_at(F.array(*map(F.lit, table.states)), F.col("code") + 1).alias("state")
    return per_student.groupBy("reading", "code").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_students"), F.sum("n_last").alias("n_final")
    ).select(threshold, state, "n_rows", "n_students", "n_final")


def cohort_outcomes(labelled: DataFrame) -> DataFrame:
    """Per entry cohort and state: how many students ever reached it, and after how many rows.

    The output of ``label_trajectories`` is in history order and isn't sorted again; other tables are.
    """
    part = [PART_COL] if PART_COL in labelled.columns else []
    rows = ordered_scan(
        labelled.select("id", *HISTORY_ORDER, *part, "state"), ScanSpec(key="id", order=HISTORY_ORDER, position=True), presorted=bool(part)
    )
    first = rows.groupBy("id", "state").agg(F.min("pos").alias("steps"))
    entry = rows.filter("pos = 0").select("id", F.col("period").alias("cohort"))
    sizes = entry.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    reached = first.join(entry, "id").groupBy("cohort", "state").agg(
        F.count(F.lit(1)).alias("n_reached"), F.avg("steps").alias("mean_steps")
    )
    share = (F.col("n_reached") / F.col("cohort_size")).alias("share")
    return reached.join(sizes, "cohort").select("cohort", "state", "cohort_size", "n_reached", share, "mean_steps")
