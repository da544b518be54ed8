"""Store token ids as bit planes, compressed, with an index of their chunks.

Ids of a shard are dealt into fixed-size blocks.  A block is transposed: the
first plane holds bit 0 of all its ids, the next one bit 1, and so on.  High
bits of most ids are zero and planes of frequent ids repeat, so each plane
compresses on its own with zstandard.

A chunk is a row that holds whole documents, its blocks' planes, and an index:
the documents' ids and lengths, where the chunk begins in its shard, and the
compressed size of every plane.  Chunks so can be found by their columns and
decoded alone.  Spark writes the rows, on any file system it knows, and only
output of tasks that ended becomes part of the store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackwise.llm.encoder import default_tokenizer, text_encoder
from trackwise.llm.text_arrays import ENCODED_BYTES, slices

END_OF_DOCUMENT = 2
BLOCK_IDS = 1 << 15
LEVEL = 3
CHUNK_SCHEMA = ("shard long, chunk long, start long, n_ids long, doc_ids array<long>, "
                "lengths array<long>, plane_bytes array<int>, planes binary")
ARROW_CHUNK = pa.schema([
    ("shard", pa.int64()), ("chunk", pa.int64()), ("start", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("plane_bytes", pa.list_(pa.int32())), ("planes", pa.binary())])


def encode_planes(ids: np.ndarray, block: int = BLOCK_IDS, level: int = LEVEL) -> tuple[list[int], bytes]:
    """Compressed sizes of all planes, block after block, and the planes.

    A block has as many planes as its largest id has bits, at least one, and
    an entry of 0 ends the list of its planes.
    """
    press = zstandard.ZstdCompressor(level=level)
    sizes, out = [], []
    for at in range(0, len(ids), block):
        part = ids[at:at + block]
        for bit in range(max(int(part.max()).bit_length(), 1)):
            plane = press.compress(np.packbits((part >> np.uint32(bit)).astype(np.uint8) & 1).tobytes())
            sizes.append(len(plane))
            out.append(plane)
        sizes.append(0)
    return sizes, b"".join(out)


def decode_planes(sizes: list[int], planes: bytes, n: int, block: int = BLOCK_IDS) -> np.ndarray:
    """The ``n`` ids that :func:`encode_planes` was given."""
    unpress = zstandard.ZstdDecompressor()
    ids = np.zeros(n, np.uint32)
    at = begin = bit = 0
    for size in sizes:
        if not size:
            begin, bit = begin + block, 0
            continue
        count = min(block, n - begin)
        plane = np.frombuffer(unpress.decompress(planes[at:at + size]), np.uint8)
        ids[begin:begin + count] |= np.unpackbits(plane, count=count).astype(np.uint32) << np.uint32(bit)
        at, bit = at + size, bit + 1
    return ids


def _write(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    shard, start = TaskContext.get().partitionId(), 0
    encoder = text_encoder(tokenizer)
    for chunk, batch in enumerate(slices(batches, size=ENCODED_BYTES)):
        ids, first = encoder.encode(batch.column("text"))
        ids = np.insert(ids, first[1:], END_OF_DOCUMENT)
        sizes, planes = encode_planes(ids)
        yield pa.RecordBatch.from_pylist([{
            "shard": shard, "chunk": chunk, "start": start, "n_ids": len(ids),
            "doc_ids": batch.column("doc_id").to_pylist(), "lengths": np.diff(first) + 1,
            "plane_bytes": sizes, "planes": planes}], schema=ARROW_CHUNK)
        start += len(ids)
    encoder.forget()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            ids = decode_planes(row["plane_bytes"], row["planes"], row["n_ids"]).astype("<u4")
            ends = np.cumsum(row["lengths"])
            begins = ends - row["lengths"]
            yield pa.RecordBatch.from_pydict({
                "shard": [row["shard"]] * len(ends), "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "start": begins + row["start"], "ids": [ids[a:b].tobytes() for a, b in zip(begins, ends)]})


def write_token_store(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) into a new store at ``path``, in ascending ``doc_id`` order.

    Each document's ids end with the end id; null and empty texts are that id
    alone.  Rows without a ``doc_id`` come first, and rows that share one are
    in the order of their texts' hashes.
    """
    tokenizer = tokenizer or default_tokenizer()
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(lambda batches: _write(batches, tokenizer), CHUNK_SCHEMA)
     .write.option("compression", "uncompressed").parquet(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` from the store: the ids (little-endian, 32 bits) and how many precede them."""
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(before, F.lit(0)).alias("before"))
    docs = chunks.mapInArrow(_read, "shard long, doc_id long, start long, ids binary")
    # One row per shard, so its size follows the number of tasks that wrote the store.
    return docs.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")
