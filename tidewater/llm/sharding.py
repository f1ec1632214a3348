"""Placing rows on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized table. The
shards take turns claiming their next free slot until the table is full, so every
shard owns an equal share of slots (within one), and adding or removing a shard moves
few slots between the others. A row's key hashes to a slot, and the slot names the
shard: one lookup per row, without a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources import read_table

TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def slot_owners(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the index of the shard that claimed it.

    ``size`` must be prime, so that every shard's stride visits all slots, and at
    least the number of shards. The outcome depends on the shard names alone, not on
    their order in ``shards``.
    """
    if len(set(shards)) != len(shards) or not shards:
        raise ValueError("shard names must be distinct, and there must be one at least")
    if not _is_prime(size) or size < len(shards):
        raise ValueError("the table size must be a prime of at least the number of shards")
    owners = [-1] * size
    turns = []
    for name, index in sorted((name, i) for i, name in enumerate(shards)):
        digest = hashlib.sha256(name.encode()).digest()
        start = int.from_bytes(digest[:8], "big") % size
        stride = int.from_bytes(digest[8:16], "big") % (size - 1) + 1 if size > 2 else 1
        turns.append([index, start, stride])
    free = size
    while True:
        for turn in turns:
            index, slot, stride = turn
            while owners[slot] >= 0:
                slot = (slot + stride) % size
            owners[slot] = index
            turn[1] = (slot + stride) % size
            free -= 1
            if not free:
                return owners


def place(rows: DataFrame, keys: Sequence[str], shards: Sequence[str] = SHARDS, size: int = TABLE_SIZE) -> DataFrame:
    """The ``keys`` columns of every row, with its ``slot`` and ``shard``.

    Rows with equal keys, nulls included, land on the same shard; repeated rows stay.
    The lookup table has ``size`` rows whatever the data, so it is broadcast.
    """
    spark = rows.sparkSession
    owners = slot_owners(shards, size)
    table = spark.createDataFrame([(i, shards[o]) for i, o in enumerate(owners)], "slot int, shard string")
    slot = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(size)).cast("int")
    return rows.select(*keys, slot.alias("slot")).join(F.broadcast(table), "slot").select(*keys, "slot", "shard")


def write_shards(rows: DataFrame, keys: Sequence[str], path: str, shards: Sequence[str] = SHARDS,
                 files_per_shard: int = 1, size: int = TABLE_SIZE) -> None:
    """Write whole rows to ``path`` in one folder per shard, ``files_per_shard`` files each.

    A shard's rows are dealt over its files by row hash, so one key that holds much of
    the data does not make one file of it. A column named ``shard`` is replaced.
    """
    own = [c for c in rows.columns if c != "shard"]
    spark = rows.sparkSession
    owners = slot_owners(shards, size)
    table = spark.createDataFrame([(i, shards[o]) for i, o in enumerate(owners)], "_slot int, shard string")
    slot = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(size)).cast("int")
    placed = rows.withColumn("_slot", slot).drop("shard").join(F.broadcast(table), "_slot").select(*own, "shard")
    part = F.pmod(F.xxhash64(*own), F.lit(files_per_shard))
    placed.repartition(len(shards) * files_per_shard, "shard", part).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document, by its id: ``(doc_id, slot, shard)``."""
    return place(read_table(spark, sf_dir, "documents"), ["doc_id"])
