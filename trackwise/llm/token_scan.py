"""Count the tokens of each document in flat token files that have no index.

Such a file is nothing but ids of a fixed width, where a separator id ends
each document.  Blocks of a file are searched independently, each in one
vectorised comparison.  A prefix scan over one summary row per block then
tells each block how many documents ended before it and where the last one
did, which completes the document that runs across the border.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackwise.session import ensure_checkpoint_dir

BLOCK_BYTES = 16 << 20


def open_file(path: str):
    """Open a file that Spark listed, on the local or a remote file system."""
    if path.startswith("file:"):
        return LocalFileSystem().open_input_file("/" + path[5:].lstrip("/"))
    system, inner = FileSystem.from_uri(path)
    return system.open_input_file(inner)


def _find_ends(batches: Iterator[pa.RecordBatch], separator: int, width: int, block: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            with open_file(row["file"]) as f:
                f.seek(row["block"] * block)
                data = f.read(min(block, row["bytes"] - row["block"] * block))
            ids = np.frombuffer(data, f"<u{width}", len(data) // width)
            first = row["block"] * (block // width)
            ends = np.flatnonzero(ids == separator) + first + 1
            size = row["bytes"] // width
            # Ids after a file's last separator are a document too.
            if first + len(ids) == size and len(ids) and ids[-1] != separator:
                ends = np.append(ends, size)
            yield pa.RecordBatch.from_pydict({"file": [row["file"]], "block": [row["block"]],
                                              "ends": pa.array([ends], pa.list_(pa.int64()))})


def count_document_tokens(spark: SparkSession, path: str, separator: int, width: int = 2,
                          block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(file, ordinal, start, n_tokens)`` of every document in the token files at ``path``.

    ``ordinal`` counts a file's documents from 0, ``start`` the ids before the
    document in its file; ``n_tokens`` includes the separator.  ``width`` is
    the bytes per id (little-endian, unsigned); a last incomplete id is
    ignored, and an empty file holds no document.  ``block_bytes`` must be a
    multiple of ``width``.
    """
    ensure_checkpoint_dir(spark)
    if block_bytes % width:
        raise ValueError("block_bytes must be a multiple of width")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .where("length > 0").select(F.col("path").alias("file"), F.col("length").alias("bytes")))
    blocks = files.select("file", "bytes", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("bytes") - 1) / block_bytes))).alias("block")) \
        .repartition("file", "block")
    found = blocks.mapInArrow(lambda batches: _find_ends(batches, separator, width, block_bytes),
                              "file string, block long, ends array<long>").where("size(ends) > 0").checkpoint()
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (found.select("file", "block", F.size("ends").alias("n"), F.element_at("ends", -1).alias("last_end"))
               .select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                       F.coalesce(F.max("last_end").over(earlier), F.lit(0)).alias("carry")))
    starts = F.concat(F.array("carry"), F.slice("ends", F.lit(1), F.size("ends") - 1))
    return (found.join(carried, ["file", "block"])
            .select("file", "before", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))))
            .select("file", (F.col("before") + F.col("pos")).alias("ordinal"), "col.start",
                    (F.col("col.end") - F.col("col.start")).alias("n_tokens")))
