"""Previous-row and carry-forward values over very long ordered sequences.

A window ``partitionBy(user).orderBy(id)`` sends each user's whole sequence to
one task, and an unpartitioned window sends the whole table to one task.  With
one user holding a large share of all rows, neither survives at scale.

These helpers cut the order column into ranges at approximate quantiles, run
the window inside each (partition, range) piece in parallel, and stitch the
pieces together through a per-range summary that has at most one row per
(partition, range).  The quantile bounds are the only values that reach the
driver; their number is fixed by ``n_ranges``.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

RANGE_COL = "_range"


def range_bounds(keys: DataFrame, col: str, n_ranges: int = 256, rel_error: float = 0.001,
                 min_rows_per_range: int = 100_000) -> list[float]:
    """At most ``n_ranges - 1`` increasing cut points of ``col`` at approximate quantiles.

    ``keys`` may be any table with the same key distribution as the data to
    split (for example the activity table when splitting rows by activity),
    so the quantile job does not recompute an expensive plan.  Fewer ranges
    are used when ``keys`` is small, so no range holds fewer than about
    ``min_rows_per_range`` keys.
    """
    n_keys = keys.count()
    n_ranges = max(1, min(n_ranges, n_keys // max(1, min_rows_per_range)))
    if n_ranges == 1:
        return []
    probs = [i / n_ranges for i in range(1, n_ranges)]
    return sorted(set(float(b) for b in keys.approxQuantile(col, probs, rel_error) if b is not None))


def add_range_index(df: DataFrame, order_col: str, n_ranges: int = 256,
                    rel_error: float = 0.001, bounds: list[float] | None = None) -> DataFrame:
    """Add ``_range``: the quantile range of ``order_col`` the row falls in."""
    if bounds is None:
        bounds = range_bounds(df, order_col, n_ranges, rel_error, min_rows_per_range=1)
    if not bounds:
        return df.withColumn(RANGE_COL, F.lit(0.0))
    splits = [float("-inf")] + [float(b) for b in bounds] + [float("inf")]
    tmp = "_range_key"
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=RANGE_COL, handleInvalid="keep") \
        .transform(df.withColumn(tmp, F.col(order_col).cast("double")))
    return bucketed.drop(tmp)


def lag_over_ranges(df: DataFrame, order_cols: list[str], value_cols: list[str],
                    partition_cols: list[str] | None = None, n_ranges: int = 256,
                    prefix: str = "prev_", bounds: list[float] | None = None) -> DataFrame:
    """Add ``prefix + v``: the previous row's ``v`` in ``order_cols`` order.

    Rows are ordered within ``partition_cols`` (the whole table when empty).
    Ranges are cut on the first order column, so rows sharing its value stay
    in one range.  The first row of each partition gets NULLs.  ``bounds``
    (from :func:`range_bounds`) saves a quantile pass over ``df``.
    """
    parts = list(partition_cols or [])
    ranged = add_range_index(df, order_cols[0], n_ranges, bounds=bounds)
    w = Window.partitionBy(*parts, RANGE_COL).orderBy(*order_cols)
    inner = ranged.withColumn("_rn", F.row_number().over(w))
    for v in value_cols:
        inner = inner.withColumn(prefix + v, F.lag(v).over(w))
    order_key = F.struct(*[F.col(c) for c in order_cols])
    ends = ranged.groupBy(*parts, RANGE_COL).agg(
        F.max_by(F.struct(*[F.col(v) for v in value_cols]), order_key).alias("_last"))
    w_ends = Window.partitionBy(*parts).orderBy(RANGE_COL) if parts else Window.orderBy(RANGE_COL)
    carried = ends.withColumn("_carry", F.lag("_last").over(w_ends)).drop("_last")
    out = inner.join(carried, parts + [RANGE_COL], "left")
    for v in value_cols:
        out = out.withColumn(prefix + v, F.when(F.col("_rn") == 1, F.col("_carry")[v])
                             .otherwise(F.col(prefix + v)))
    return out.drop("_rn", "_carry", RANGE_COL)


def ffill_over_ranges(df: DataFrame, order_cols: list[str], value_col: str, out_col: str,
                      partition_cols: list[str] | None = None, n_ranges: int = 256,
                      bounds: list[float] | None = None) -> DataFrame:
    """Add ``out_col``: the last non-NULL ``value_col`` at or before each row."""
    parts = list(partition_cols or [])
    ranged = add_range_index(df, order_cols[0], n_ranges, bounds=bounds)
    w = (Window.partitionBy(*parts, RANGE_COL).orderBy(*order_cols)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = ranged.withColumn(out_col, F.last(value_col, ignorenulls=True).over(w))
    order_key = F.struct(*[F.col(c) for c in order_cols])
    ends = (ranged.filter(F.col(value_col).isNotNull())
            .groupBy(*parts, RANGE_COL).agg(F.max_by(F.col(value_col), order_key).alias("_last")))
    w_ends = (Window.partitionBy(*parts).orderBy(RANGE_COL) if parts else Window.orderBy(RANGE_COL)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    # Every range, including ranges without a non-NULL value, takes the
    # latest value of the ranges before it.
    all_ranges = ranged.select(*parts, RANGE_COL).distinct()
    carry_all = (all_ranges.join(ends, parts + [RANGE_COL], "left")
                 .withColumn("_carry", F.last("_last", ignorenulls=True).over(w_ends))
                 .select(*parts, RANGE_COL, "_carry"))
    out = inner.join(carry_all, parts + [RANGE_COL], "left")
    return out.withColumn(out_col, F.coalesce(F.col(out_col), F.col("_carry"))) \
        .drop("_carry", RANGE_COL)
