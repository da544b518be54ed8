"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 17


def bounded_sample(rows: DataFrame, limit: int, label: str) -> tuple[DataFrame, dict]:
    """About ``limit`` rows of each value of ``label`` (all if there are fewer), and the values' row counts."""
    sizes = {r[0]: r[1] for r in rows.groupBy(label).agg(F.count(F.lit(1))).collect()}
    share = F.lit(0.0)
    for value, n in sizes.items():
        share = F.when(F.col(label) == value, limit / n).otherwise(share)
    return rows.where(F.rand(SEED) < share), sizes
