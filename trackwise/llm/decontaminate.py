"""Find benchmark passages inside documents by a prefix-filtered join.

A window is ``size`` consecutive words of a benchmark item (all words of a
shorter item).  To contain a window a document must contain its rarest word,
so one word of each window is the join's whole prefix.  A document position
that holds such a word is a candidate if the rest of the window fits before
and after it, and a hit if the words there are those of the window.

Rarity is the number of windows of the whole benchmark that have the word;
among equally rare words the longest comes first, because long words are the
less frequent ones in any text.

Documents are cut into words once.  The word positions, and one extra row per
document that carries its columns and word count, flow through the join in one
stage; only that row and the hits shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackwise.llm.filtering import filter_documents
from trackwise.llm.groups import carried_columns
from trackwise.session import ensure_checkpoint_dir

WINDOW_WORDS = 10
WINDOWS_PER_BLOCK = 100_000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Runs of ASCII other than digits and letters separate words; all else belongs to them.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
RESULT_COLUMNS = ("n_words", "n_hit", "n_items", "item_ids", "contaminated")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``(window, item_ids, at, word)``: each different window, its items, and its rarest word.

    ``at`` is the 0-based place of the word in the window.  Items without
    words have no window; a null ``item_id`` counts as the id "".
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        F.array_remove(F.split(ascii_lower(F.coalesce("text", F.lit(""))), SEPARATORS), "").alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = (items.where(F.size("words") > 0)
               .select("item_id", "words", F.explode(starts).alias("start"))
               .groupBy(F.slice("words", F.col("start"), F.lit(size)).alias("window"))
               .agg(F.collect_set("item_id").alias("item_ids")).checkpoint())
    placed = windows.select("window", "item_ids", F.posexplode("window").alias("at", "word"))
    rarity = placed.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct("n", -F.length("word"), "word", "at")
    return (placed.join(rarity, "word").groupBy("window")
            .agg(F.first("item_ids").alias("item_ids"), F.min(order).alias("rarest"))
            .select("window", "item_ids", "rarest.at", "rarest.word"))


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, columns: list[str] | None = None,
                      size: int = WINDOW_WORDS) -> DataFrame:
    """Every row of ``docs`` with how much of it repeats the benchmark.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``n_items`` and ``item_ids`` (items with a window that occurs, sorted as
    strings) and ``contaminated`` (``n_hit > 0``).  Null and empty texts have
    no words.  ``columns`` names the input columns to hand on (default: all);
    input columns named like a result are replaced.

    The windows are broadcast in blocks of at most ``WINDOWS_PER_BLOCK``, so
    a benchmark of any size keeps each broadcast small.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    windows = benchmark_windows(benchmark, size).withColumn("key", F.lower("word")).checkpoint()
    blocks = -(-windows.count() // WINDOWS_PER_BLOCK)
    block = F.pmod(F.xxhash64("window"), F.lit(max(blocks, 1)))
    carried = carried_columns(docs, RESULT_COLUMNS, columns)
    # lower() also folds letters outside ASCII: good for finding candidates, which
    # are then compared as they stand in the text.  It moves no word boundary.
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), SEPARATORS), "")
    cut = docs.select(F.struct(*carried).alias("doc"), F.monotonically_increasing_id().alias("row"),
                      words.alias("words"))
    # The empty string is no word, so it can mark the extra row of the document.
    marker = docs.sparkSession.range(1).select(
        F.lit("").alias("key"), F.lit(None).cast("array<string>").alias("window"),
        F.lit(None).cast("array<string>").alias("item_ids"), F.lit(0).alias("at"))
    places = cut.select("doc", "row", "words", F.posexplode(F.concat("words", F.array(F.lit("")))))
    parts = []
    for i in range(max(blocks, 1)):
        prefix = windows.where(block == i).select("key", "window", "item_ids", "at").unionByName(marker)
        start = F.col("pos") - F.col("at")
        length = F.size("window")
        there = ascii_lower(F.array_join(F.slice("words", start + 1, length), " "))
        fits = (start >= 0) & (start + length <= F.size("words"))
        hit = F.col("window").isNull() | F.when(fits, there == F.array_join("window", " "))
        parts.append(
            places.join(F.broadcast(prefix), F.lower("col") == F.col("key")).where(hit)
            .select("row", F.when(F.col("window").isNull(), F.struct("doc", F.col("pos").alias("n_words"))).alias("whole"),
                    F.when(F.col("window").isNotNull(), F.struct(start.alias("from"), (start + length).alias("to"))).alias("span"),
                    "item_ids"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part.where("span is not null"))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a["n"] + F.greatest(s["to"] - F.greatest(s["from"], a["end"]), F.lit(0))).alias("n"),
                              F.greatest(a["end"], s["to"]).alias("end")))["n"]
    return (found.groupBy("row").agg(F.first("whole", ignorenulls=True).alias("whole"),
                                     F.collect_set("span").alias("spans"),
                                     F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))
            .select("whole.doc.*", F.col("whole.n_words").cast("long").alias("n_words"),
                    covered.cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                    "item_ids")
            .withColumn("contaminated", F.col("n_hit") > 0))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that repeat a window of the benchmark."""
    return filter_documents(docs, lambda d: mark_contaminated(d, benchmark), "not contaminated")
