"""Place documents in shards through a permutation-filled lookup table.

Each shard orders the slots of a prime-sized table by its own permutation;
the shards then take turns claiming their next free slot until the table is
full.  Shards so hold nearly equal shares of the slots, and adding or removing
one moves little more than its own share.  A row hashes to a slot, and one
broadcast lookup gives its shard.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARDS = 256
SLOTS = 65537  # prime; at least a hundred slots a shard keep shares within a percent or so


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot the index of its shard.  ``slots`` must be prime and at least ``len(shards)``."""
    if not 0 < len(shards) <= slots or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("slots must be a prime number, no smaller than the number of shards")
    seeds = [int.from_bytes(blake2b(name.encode(), digest_size=16).digest()) for name in shards]
    following = [seed % slots for seed in seeds]
    step = [(seed >> 64) % (slots - 1) + 1 for seed in seeds]
    table = [-1] * slots
    free = slots
    while free:
        for shard in range(min(len(shards), free)):
            slot = following[shard]
            while table[slot] >= 0:
                slot = (slot + step[shard]) % slots
            table[slot] = shard
            following[shard] = (slot + step[shard]) % slots
            free -= 1
            if not free:
                break
    return table


def assign_shards(docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``docs`` with the columns ``slot`` and ``shard``.

    The slot comes from ``doc_id`` and text together, so an id that many rows
    share doesn't crowd one shard; equal rows land together, nulls are values
    like any other.  Input columns named ``slot`` or ``shard`` are replaced.
    """
    names = [f"shard-{i:05d}" for i in range(shards)]
    table = docs.sparkSession.createDataFrame(
        list(enumerate(lookup_table(names, slots))), "slot int, shard int")
    placed = docs.drop("slot", "shard").withColumn(
        "slot", F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int"))
    columns = placed.columns
    return placed.join(F.broadcast(table), "slot").select(*[F.col(f"`{c}`") for c in columns], "shard")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, files_per_shard: int = 1) -> None:
    """Write ``docs`` below ``path``, one ``shard=N`` folder each, in ``files_per_shard`` parts."""
    part = F.pmod(F.col("slot"), F.lit(files_per_shard))
    (assign_shards(docs, shards).repartition(shards * files_per_shard, "shard", part)
     .drop("slot").write.partitionBy("shard").parquet(path))
