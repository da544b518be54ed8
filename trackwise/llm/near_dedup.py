"""Near-duplicate texts: ProbMinHash sketches, banding, exact verification, groups.

A text is the set of its runs of five words, each weighted by 1 + ln(how often
it occurs), so a line repeated a hundred times doesn't hide the rest.  A run of
weight w sends arrivals of a Poisson process of rate w to random registers, and
every register keeps the run that reached it first.  Two texts then agree in a
register with a probability equal to their probability Jaccard similarity.
Arrivals later than the time by which all registers are filled are never
generated.

Texts that agree in all four registers of one of 16 bands share a bucket.  All
comparisons stay inside buckets, in two passes that together miss no similar
pair there without listing all pairs:

1. Every text is compared with the first one of its bucket.  A large group of
   near copies so becomes one component with as many pairs as it has members.
2. In buckets whose texts are still in several components, each text outside
   the bucket's largest component is compared with all others, block by block.
   It is linked once to every other component in which it has a similar text,
   so a crowd of similar texts adds no crowd of links.

Both passes verify on the texts themselves: two are linked if they share at
least 0.8 of their different runs (Jaccard).  The first pass spares itself
pairs whose sketches already show that they don't.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.llm.digest_filter import mark_possible
from trackwise.llm.filtering import filter_documents
from trackwise.llm.groups import GROUP_COLUMNS, carried_columns, mark_kept
from trackwise.llm.text_arrays import mix, shingles, slices, span_hasher, text_bytes, words
from trackwise.operators.graph import connected_components
from trackwise.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
REGISTERS, BAND_REGISTERS = 64, 4
# Sketches of texts with a similarity of 0.8 agree in fewer registers about once in 10 million pairs.
LEAST_EQUAL = 34
BLOCK = 256
RESULT_COLUMNS = GROUP_COLUMNS
_GOLDEN = 0x9E3779B97F4A7C15


def text_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The different runs of words of each text, as ``text index << 44 | hash``, and how often each occurs."""
    data, offsets = text_bytes(texts)
    start, end, first = words(data, offsets)
    text, run = shingles(span_hasher(data)(start, end), first, SHINGLE_WORDS)
    return np.unique((text.astype(np.uint64) << np.uint64(44)) | (run >> np.uint64(20)), return_counts=True)


def _uniform(seed: np.ndarray, draw: int) -> np.ndarray:
    return mix(seed + np.uint64(draw * _GOLDEN % 2**64))


def sketch(runs: np.ndarray, counts: np.ndarray, n_texts: int, m: int = REGISTERS) -> np.ndarray:
    """``n_texts`` x ``m`` registers, each with a hash of the run that arrived there first (0: no runs)."""
    text = (runs >> np.uint64(44)).astype(np.int64)
    seed = mix((runs & np.uint64((1 << 44) - 1)) + np.uint64(1))
    weight = 1 + np.log(counts)
    total = np.bincount(text, weight, n_texts)
    registers = np.zeros((n_texts, m), np.uint32)
    horizon = np.log(m) + 4  # in units of m / total weight; by then 49 of 50 texts have all registers filled
    open_texts = total > 0
    while open_texts.any():
        limit = horizon * m / np.maximum(total, 1e-9)
        active = np.flatnonzero(open_texts[text])
        time = np.zeros(len(active))
        where, when, who = [], [], []
        draw = 0
        while len(active):
            bits = _uniform(seed[active], draw)
            time = time - np.log(((bits >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / weight[active]
            soon = time < limit[text[active]]
            active, time = active[soon], time[soon]
            register = (_uniform(seed[active], draw + 1) % np.uint64(m)).astype(np.int64)
            where.append(text[active] * m + register)
            when.append(time)
            who.append(active)
            draw += 2
        where, when, who = map(np.concatenate, (where, when, who))
        earliest = np.full(n_texts * m, np.inf)
        np.minimum.at(earliest, where, when)
        winner = when == earliest[where]
        registers.ravel()[where[winner]] = (seed[who[winner]] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        open_texts &= ~np.isfinite(earliest.reshape(n_texts, m)).all(axis=1)
        horizon *= 2
    return registers


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        runs, counts = text_shingles(batch.column("text"))
        registers = sketch(runs, counts, batch.num_rows)
        yield pa.RecordBatch.from_arrays([
            batch.column("digest"),
            pa.array([r.tobytes() if r.any() else None for r in registers], pa.binary())], ["digest", "sketch"])


def _matrix(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint32).reshape(-1, REGISTERS)


def _look_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        same = (_matrix(batch.column("sketch_a")) == _matrix(batch.column("sketch_b"))).sum(axis=1)
        yield batch.select(["a", "b"]).filter(pa.array(same >= LEAST_EQUAL))


def _run_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        runs, _ = text_shingles(batch.column("text"))
        cuts = np.searchsorted(runs >> np.uint64(44), np.arange(1, batch.num_rows))
        own = [(r >> np.uint64(12)).astype(np.uint32).tobytes() for r in np.split(runs, cuts)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(own, pa.binary())], ["id", "runs"])


def _link_block(block: pa.Table, least: float) -> pa.Table:
    """Links between a block's probes and its other components: one per probe and component it is similar to."""
    ids, component = (block.column(c).to_numpy() for c in ("id", "component"))
    runs = block.column("runs").to_pylist()
    size = np.array([len(r) // 4 for r in runs])
    number = np.unique(np.frombuffer(b"".join(runs), np.uint32), return_inverse=True)[1]
    begin = np.cumsum(size) - size
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    own = np.zeros(number.max() + 1, bool)
    for i in np.flatnonzero(block.column("probe").to_numpy()):
        mine = number[begin[i]:begin[i] + size[i]]
        own[mine] = True
        shared = np.add.reduceat(own[number], begin, dtype=np.int64)
        own[mine] = False
        near = np.flatnonzero((shared >= least * (size[i] + size - shared) - 1e-9) & (component != component[i]))
        near = near[np.unique(component[near], return_index=True)[1]]
        a.append(np.full(len(near), ids[i]))
        b.append(ids[near])
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def _are_similar(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text_a"):
        a, b = (text_shingles(batch.column(c))[0] for c in ("text_a", "text_b"))
        count = lambda runs: np.bincount((runs >> np.uint64(44)).astype(np.int64), minlength=batch.num_rows)
        shared = count(np.intersect1d(a, b, assume_unique=True))
        yield batch.select(["a", "b"]).filter(pa.array(shared >= least * (count(a) + count(b) - shared) - 1e-9))


def _texts(ids: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """``(id, text)`` of the texts named by ``ids``; hardly any other text is shuffled."""
    wanted = sketches.select("id", "digest").join(ids.distinct(), "id").checkpoint()
    found = mark_possible(docs, wanted.select("digest"), "digest").where("_maybe").drop("_maybe")
    return found.join(wanted, "digest").groupBy("id").agg(F.first("text").alias("text"))


def _verified(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose texts are similar."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    texts = _texts(pairs.select(F.explode(F.array("a", "b")).alias("id")), sketches, docs)
    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .mapInArrow(lambda batches: _are_similar(batches, least), "a long, b long"))


def similar_texts(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``(digest, component)`` of every text of ``docs`` (``digest``, ``text``) that has a copy or near copy."""
    sketches = (docs.mapInArrow(_sketches, "digest binary, sketch binary")
                .groupBy("digest").agg(F.first("sketch").alias("sketch"), F.count(F.lit(1)).alias("copies"))
                .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    width = 4 * BAND_REGISTERS
    bands = [F.xxhash64(F.lit(i), F.substring("sketch", i * width + 1, width))
             for i in range(REGISTERS // BAND_REGISTERS)]
    entries = sketches.where("sketch is not null").select("id", F.explode(F.array(*bands)).alias("bucket"))
    buckets = (entries.groupBy("bucket").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("size"))
               .where("size > 1").checkpoint())
    # The derived key makes both sides shuffle, so that a crowded bucket can be split at run time.
    shared = (entries.withColumn("key", F.struct("bucket"))
              .join(buckets.select(F.struct("bucket").alias("key"), "first", "size"), "key").drop("key"))
    registers = sketches.select("id", "sketch")
    pairs = shared.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    alike = (pairs.join(registers.toDF("a", "sketch_a"), "a").join(registers.toDF("b", "sketch_b"), "b")
             .select("a", "b", "sketch_a", "sketch_b").mapInArrow(_look_similar, "a long, b long"))
    links = _verified(alike, sketches, docs, least).checkpoint()

    # Second pass; buckets of two are done.  Two steps towards smaller texts lead nearly
    # all of a group to one text, which is enough to tell the bucket's crowd from the rest.
    step = links.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("label"))
    labels = (step.join(step.toDF("label", "further"), "label", "left")
              .select("id", F.coalesce("further", "label").alias("label")))
    apart = (shared.where("size > 2").join(labels, "id", "left")
             .select("id", "bucket", F.coalesce("label", "id").alias("component")).checkpoint())
    parts = apart.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = (parts.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                                         F.sum("n").alias("size"), F.max("n").alias("most"))
             .where("size > most")
             .select(F.struct("bucket").alias("key"), "largest",
                     F.ceil((F.col("size") - F.col("most")) / BLOCK).alias("probe_blocks"),
                     F.ceil(F.col("size") / (8 * BLOCK)).alias("blocks")))
    members = (apart.withColumn("key", F.struct("bucket")).join(mixed, "key")
               .withColumn("outside", F.col("component") != F.col("largest")))
    place = lambda blocks, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.col(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    probes = members.where("outside").select(
        "bucket", "id", "component", place("probe_blocks", 1).alias("x"), every("blocks").alias("y"), F.lit(True).alias("probe"))
    others = members.select(
        "bucket", "id", "component", every("probe_blocks").alias("x"), place("blocks", 2).alias("y"), F.lit(False).alias("probe"))
    runs = _texts(members.select("id"), sketches, docs).mapInArrow(_run_hashes, "id long, runs binary")
    more = (probes.unionByName(others).join(runs, "id")
            .groupBy("bucket", "x", "y").applyInArrow(lambda block: _link_block(block, least), "a long, b long"))
    links = links.unionByName(more).checkpoint()
    grouped = sketches.join(connected_components(links).toDF("id", "label"), "id", "left")
    return grouped.where("label is not null or copies > 1").select(
        "digest", F.coalesce("label", "id").alias("component"))


def mark_near_copies(docs: DataFrame, columns: list[str] | None = None, least: float = SIMILARITY) -> DataFrame:
    """Every row of ``docs`` with its group of near copies.

    Adds ``keep_id`` (the smallest ``doc_id`` of the group, which names it),
    ``group_size`` and ``kept`` (true for one row of each group).  Groups are
    the connected components of texts with a similarity of ``least`` or more;
    identical texts always share a group.  Null counts as empty; texts without
    words are only grouped with identical ones.  ``columns`` names the input
    columns to hand on (default: all); those named like a result are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.unhex(F.substring(F.sha2(text, 256), 1, 32))
    groups = similar_texts(docs.select(digest.alias("digest"), text.alias("text")), least).toDF("_digest", "_component").checkpoint()
    marked = (docs.select(*carried_columns(docs, RESULT_COLUMNS, columns), F.col("doc_id").alias("_id"),
                          digest.alias("_digest")))
    marked = mark_possible(marked, groups.select("_digest"), "_digest")
    # Most rows certainly have no copy and pass without a shuffle.
    alone = marked.where("not _maybe").drop("_digest", "_maybe").withColumn("_component", F.lit(None).cast("long"))
    marked = marked.where("_maybe").drop("_maybe").join(groups, "_digest", "left").drop("_digest")
    single = (alone.unionByName(marked.where("_component is null")).withColumn("keep_id", F.col("_id"))
              .withColumn("group_size", F.lit(1).cast("long")).withColumn("kept", F.lit(True)))
    copies = mark_kept(marked.where("_component is not null"), "_component", keep_largest=False)
    return single.unionByName(copies).drop("_component", "_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies, in its own columns."""
    return filter_documents(docs, mark_near_copies, "kept")
