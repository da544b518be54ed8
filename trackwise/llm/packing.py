"""Pack documents into training sequences, best fit over a histogram of lengths.

Documents longer than a sequence are cut into full pieces and a rest.  All
pieces of one length are interchangeable, so the plan is made over counts: it
takes the lengths from long to short and puts the pieces of each into the
fullest sequences that still have room.  Sequences filled alike are planned as
one class, so the plan's size depends on the sequence length alone, never on
the number of documents.

Each piece then takes its slot by its rank among the pieces of its length.
Ranks need no sort: a task numbers the pieces it writes, and the totals of all
tasks give each task's first rank.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from trackwise.llm.encoder import default_tokenizer, text_encoder
from trackwise.llm.text_arrays import ENCODED_BYTES, slices
from trackwise.session import new_work_dir

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1
PIECE_COLUMNS = ("piece", "start", "length", "ids_crc32", "task", "place")


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_LENGTH) -> list[tuple[int, int, int, int, int, int]]:
    """Slots for ``counts[length]`` pieces of each length.

    Returns runs ``(length, first_rank, last_rank, per_sequence, sequence,
    offset)``: the pieces of ranks ``first_rank`` to ``last_rank`` fill the
    sequences from ``sequence`` on, ``per_sequence`` in each, from ``offset``.
    """
    runs, made = [], 0
    classes: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> (first sequence, how many)
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        rooms = [room for room in classes if room >= length and classes[room]]
        heapq.heapify(rooms)
        while left:
            if rooms:
                room = rooms[0]
                first, many = classes[room].pop()
                if not classes[room]:
                    heapq.heappop(rooms)
            else:
                room, first, many = capacity, made, -(-left // (capacity // length))
                made += many
            each = room // length
            full, part = min(many, left // each), 0
            if full:
                runs.append((length, rank, rank + full * each - 1, each, first, capacity - room))
                classes[room - each * length].append((first, full))
            rank, left = rank + full * each, left - full * each
            if left and full < many:
                part = left
                runs.append((length, rank, rank + left - 1, left, first + full, capacity - room))
                classes[room - left * length].append((first + full, 1))
                left = 0
            if untouched := many - full - (part > 0):
                classes[room].append((first + full + (part > 0), untouched))
    return runs


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, schema: pa.Schema,
         capacity: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
    encoder = text_encoder(tokenizer)
    for batch in slices(batches, "_text", ENCODED_BYTES):
        ids, first = encoder.encode(batch.column("_text"))
        rows, pieces, starts, lengths, crcs, places = [], [], [], [], [], []
        for row in range(batch.num_rows):
            own = np.append(ids[first[row]:first[row + 1]], np.uint32(END_OF_DOCUMENT)).astype("<u4")
            for piece, start in enumerate(range(0, len(own), capacity)):
                part = own[start:start + capacity]
                rows.append(row)
                pieces.append(piece)
                starts.append(start)
                lengths.append(len(part))
                crcs.append(zlib.crc32(part.tobytes()))
                places.append(seen[len(part)])
                seen[len(part)] += 1
        carried = batch.drop_columns(["_text"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*carried.columns, *(pa.array(x, pa.int64()) for x in (pieces, starts, lengths, crcs, [task] * len(rows), places))],
            schema=schema)
    encoder.forget()


def pack_documents(docs: DataFrame, columns: list[str] | None = None, tokenizer: str | None = None,
                   capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``capacity`` tokens.

    Adds ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers), ``sequence_id`` and ``offset``.  A document is its text's ids
    and an end id; a null text is empty.  Only documents longer than
    ``capacity`` are cut.  ``columns`` names the input columns to hand on
    (default: all but the text); those named like a result are replaced.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or default_tokenizer()
    results = {*PIECE_COLUMNS, "sequence_id", "offset", "_text"}
    kept = [c for c in (columns or docs.columns)
            if c.lower() not in results and (columns or c.lower() != "text")]
    cut = docs.select(*[F.col(f"`{c}`") for c in kept], F.col("text").alias("_text"))
    schema = StructType([*cut.drop("_text").schema.fields, *(StructField(c, LongType()) for c in PIECE_COLUMNS)])
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(schema)
    # Written once: a rank must not change if a lost executor makes a later stage run again.
    work = new_work_dir(spark, "pieces")
    cut.mapInArrow(lambda batches: _cut(batches, tokenizer, arrow, capacity), schema).write.parquet(work)
    pieces = spark.read.schema(schema).parquet(work)

    totals = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    first_ranks = totals.select("length", "task", F.coalesce(before, F.lit(0)).alias("before"))
    counts = {r.length: r.n for r in totals.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_sequences(counts, capacity),
        "length long, first_rank long, last_rank long, per_sequence long, first_sequence long, first_offset long")
    ranked = pieces.join(first_ranks, ["length", "task"]).withColumn("rank", F.col("place") + F.col("before"))
    within = F.col("rank") - F.col("first_rank")
    # The plan has a few runs for each of at most `capacity` lengths.
    return (ranked.join(F.broadcast(plan), "length").where("rank between first_rank and last_rank")
            .select(*[F.col(f"`{c}`") for c in kept], F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.floor(within / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("first_offset") + within % F.col("per_sequence") * F.col("length")).alias("offset")))
