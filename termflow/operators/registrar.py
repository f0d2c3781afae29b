"""Trajectories held against what the registrar knows: programmes and official states."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from termflow.operators.cleaning import HISTORY_ORDER
from termflow.operators.ordered_scan import PART_COL, ScanSpec, ordered_scan
from termflow.session import reliable_checkpoint

#: The states that both the registrar and the automaton name.
KNOWN_STATES = (
    "Aspirante inscrito", "Primera vez en una carrera", "Continuo regular", "PAP", "PAT", "Recuperación académica", "Exclusión",
    "Transferencia interna", "Por fuera de la universidad",
)
PROBATION = ("PAP", "PAT")

#: More spellings of programmes than this are joined by shuffle.
MAX_BROADCAST_SPELLINGS = 1_000_000


def bare_letters(text: str) -> str:
    """Upper case without accents and other combining marks, however they are encoded."""
    return "".join(c for c in unicodedata.normalize("NFD", text.upper()) if not unicodedata.category(c).startswith("M"))


@F.pandas_udf(StringType())
def _letters(text: pd.Series) -> pd.Series:
    return text.map(lambda t: None if t is None else bare_letters(t))


@F.pandas_udf(StringType())
def _name(text: pd.Series) -> pd.Series:
    return text.map(lambda t: None if t is None else " ".join(bare_letters(t).split()))


def program_transfers(labelled: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Moves between programmes along each student's history, by pair of programmes.

    Programme names are matched to the catalogue without regard to case, accents
    and padding; rows without a match are passed over.  Names are normalised once per
    spelling, not per row.
    """
    programs = catalogue.groupBy(_name("name").alias("plain")).agg(F.min("program_id").alias("program_id"))
    spellings = labelled.select("program").filter("program is not null").distinct().withColumn("plain", _name("program"))
    known = reliable_checkpoint(spellings.join(programs, "plain").select("program", "program_id"))
    few = known.count() <= MAX_BROADCAST_SPELLINGS
    rows = labelled.join(F.broadcast(known) if few else known, "program").select(
        "id", *HISTORY_ORDER, PART_COL, "state", "ppp", F.struct("program_id", "ppp").alias("move")
    )
    # A student can hold a large share of all rows, so the next row comes from the ordered scan.
    # A broadcast join leaves the rows in history order.
    moves = ordered_scan(rows, ScanSpec(key="id", order=HISTORY_ORDER, lead="move"), presorted=few)
    changed = moves.filter(F.col("next_move").isNotNull() & (F.col("move.program_id") != F.col("next_move.program_id")))
    return changed.groupBy(F.col("move.program_id").alias("from_program_id"), F.col("next_move.program_id").alias("to_program_id")).agg(
        F.count(F.lit(1)).alias("n_transfers"), F.count_distinct("id").alias("n_students"),
        F.count_if(F.col("state").isin(*PROBATION)).alias("n_probation"),
        F.avg("ppp").alias("ppp_before"), F.avg("next_move.ppp").alias("ppp_after"),
    )


def status_reconciliation(labelled: DataFrame) -> DataFrame:
    """How often each student's computed state is the official one, and where both first differ.

    An official status counts if it is a known state but for case and accents.
    """
    by_letters = F.create_map(*(F.lit(x) for s in KNOWN_STATES for x in (bare_letters(s), s)))
    official = (
        labelled.select("source_state").filter("source_state is not null").distinct()
        .withColumn("official", by_letters[_letters("source_state")]).filter("official is not null")
    )
    rows = labelled.join(official, "source_state")
    agrees = F.col("official") == F.col("state")
    first = F.min(F.when(~agrees, F.struct(*HISTORY_ORDER, "file_id", "official", "state"))).alias("first")
    return rows.groupBy("id").agg(F.count(F.lit(1)).alias("n_compared"), F.count_if(agrees).alias("n_agree"), first).select(
        "id", "n_compared", "n_agree", F.col("first.period").alias("first_period"), F.col("first.official").alias("official_state"),
        F.col("first.state").alias("computed_state"),
    )
