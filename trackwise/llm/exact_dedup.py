"""Exact de-duplication of texts behind a two-pass Bloom filter.

The first pass hashes every text into a blocked Bloom filter (64-bit words,
three bits a text) and keeps only bits that at least two rows have set.  The
second pass probes it: a text whose three bits are all kept may have a copy,
and only those rows shuffle to be grouped by digest.  All others are certainly
unique and pass straight through.

The filter has a fixed number of words, so the broadcast is bounded at any
input size.  When a corpus outgrows it, more rows take the exact path; the
result stays the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.llm.filtering import filter_documents
from trackwise.llm.groups import GROUP_COLUMNS, carried_columns, mark_kept
from trackwise.session import ensure_checkpoint_dir

RESULT_COLUMNS = (*GROUP_COLUMNS, "text_sha256")


def _bit(shift: int) -> str:
    return f"cast(shiftrightunsigned(_hash, {shift}) & 63 as int)"


BITS = [_bit(40), _bit(46), _bit(52)]
MASK = " | ".join(f"shiftleft(1L, {b})" for b in BITS)


def repeated_bits(hashed: DataFrame) -> DataFrame:
    """``(_word, _bits)``: per filter word, the bits that two or more rows have set."""
    return (hashed.select("_word", F.explode(F.array_distinct(F.array(*map(F.expr, BITS)))).alias("bit"))
            .groupBy("_word", "bit").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            .groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("_bits")))


def mark_copies(docs: DataFrame, columns: list[str] | None = None,
                filter_words: int = 1 << 21) -> DataFrame:
    """Every row of ``docs`` with the copy of its text that stays.

    Adds ``keep_id`` (``doc_id`` of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256``.  Texts are equal when identical; null counts
    as empty.  The largest ``doc_id`` stays, exactly one row of each group
    even if ids repeat or are null.  ``columns`` names the input columns to
    hand on (default: all); input columns named like a result are replaced.
    ``filter_words`` (a power of two) sets the filter's size, 8 bytes a word.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    hashed = docs.select(*carried_columns(docs, RESULT_COLUMNS, columns),
                         F.col("doc_id").alias("_id"), F.sha2(text, 256).alias("text_sha256"),
                         F.xxhash64(text).alias("_hash")) \
        .withColumn("_word", F.col("_hash").bitwiseAND(F.lit(filter_words - 1)))
    bits = repeated_bits(hashed).checkpoint()
    probed = hashed.join(F.broadcast(bits), "_word", "left").withColumn(
        "_maybe", F.expr(f"coalesce((_bits & ({MASK})) = ({MASK}), false)"))
    unique = (probed.where(~F.col("_maybe"))
              .withColumn("keep_id", F.col("_id")).withColumn("group_size", F.lit(1).cast("long"))
              .withColumn("kept", F.lit(True)))
    internal = ("_id", "_hash", "_word", "_bits", "_maybe")
    copies = mark_kept(probed.where("_maybe").drop("_hash", "_word", "_bits", "_maybe"),
                       "text_sha256", keep_largest=True)
    return unique.drop(*internal).unionByName(copies.drop("_id"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of identical texts, in its own columns."""
    return filter_documents(docs, mark_copies, "kept")
