"""Schema guards: fail early, naming what is missing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """A frame lacks columns a job needs."""


def require_columns(df: DataFrame, names: Iterable[str], what: str) -> DataFrame:
    """Return ``df`` unchanged, or raise naming the columns ``what`` needs and lacks."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} needs columns {missing}; present: {df.columns}")
    return df
