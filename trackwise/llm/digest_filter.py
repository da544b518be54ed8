"""Tell rows that may have one of many digests from those that certainly don't, without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 20  # 64 bits each; the broadcast never has more rows than this
_HASH = "xxhash64({0})"
_MASK = " | ".join(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64({{0}}), {shift}) & 63 as int))" for shift in (40, 46, 52))


def mark_possible(rows: DataFrame, digests: DataFrame, column: str, name: str = "_maybe") -> DataFrame:
    """``rows`` with a flag that is true wherever ``column`` is in ``digests``, and seldom elsewhere.

    ``digests`` is a table of one column.  It becomes a blocked Bloom filter of
    fixed size; when there are far more digests than words, more rows are
    flagged than need be, and none is missed.
    """
    own = digests.columns[0]
    word = lambda c: F.expr(_HASH.format(c)).bitwiseAND(F.lit(FILTER_WORDS - 1))
    bits = digests.groupBy(word(own).alias("_word")).agg(F.bit_or(F.expr(_MASK.format(own))).alias("_bits"))
    mask = _MASK.format(column)
    return (rows.withColumn("_word", word(column)).join(F.broadcast(bits), "_word", "left")
            .withColumn(name, F.expr(f"coalesce((_bits & ({mask})) = ({mask}), false)")).drop("_word", "_bits"))
