"""Choose the row that stays of each group of copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_COLUMNS = ("keep_id", "group_size", "kept")


def carried_columns(docs: DataFrame, results: tuple[str, ...],
                    columns: list[str] | None = None) -> list[Column]:
    """The input columns to hand on; one named like a result column gives way to it."""
    taken = {c.lower() for c in results}
    return [F.col(f"`{c}`") for c in (docs.columns if columns is None else columns)
            if c.lower() not in taken]


def mark_kept(members: DataFrame, group: str, keep_largest: bool) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to rows of groups named by ``group``.

    ``members`` has the row's id in ``_id``.  The row with the largest (or
    smallest) id stays; of rows that share that id, exactly one.  A null id
    only stays where the group has no other.  The members are checkpointed
    first, because the tie-breaking row number must be the same in both uses.

    The summary joins back on a derived key: both sides then shuffle for the
    join, which lets adaptive execution split a group with a large share of
    all rows (or broadcast the summary if it turns out small).
    """
    numbered = members.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    known = F.col("_id").isNotNull()
    best = (F.max if keep_largest else F.min)(F.struct(
        (known if keep_largest else ~known).alias("known"), F.col("_id").alias("id"),
        F.col("_row").alias("row")))
    groups = (numbered.groupBy(group).agg(best.alias("_best"), F.count(F.lit(1)).alias("group_size"))
              .select(F.struct(group).alias("_group"), "_best", "group_size"))
    return (numbered.withColumn("_group", F.struct(group)).join(groups, "_group")
            .withColumn("keep_id", F.col("_best.id"))
            .withColumn("kept", F.col("_best.row") == F.col("_row"))
            .drop("_group", "_best", "_row"))
