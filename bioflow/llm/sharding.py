"""Assign documents to shards through a permutation-filled lookup table.

Every shard ranks the slots of a prime-sized table in an order of its own and
the shards take turns claiming the best slot still free.  All shards get the
same share of slots (within one), and when a shard is added or removed few
other slots change hands.  A document's slot is its hash modulo the table size,
so placement is one look-up in a small broadcast table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Prime, and more than 100 times the shards, so shares differ by under one percent.
TABLE_SIZE = 65_537
SHARDS = 256


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """For every slot of the prime ``size``, the index of the shard that owns it."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shard names must be distinct, at least one and at most one per slot")
    if size < 2 or any(size % k == 0 for k in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table size must be prime")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % size for d in digests]
    # With a prime size every step from 1 to size - 1 visits all slots.
    step = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    owner, free = [-1] * size, size
    while True:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            owner[at[shard]] = shard
            free -= 1
            if not free:
                return owner


def place(docs: DataFrame, shards: list[str], keys: tuple[str, ...] = ("doc_id",), size: int = TABLE_SIZE) -> DataFrame:
    """The rows of ``docs`` with ``slot`` (int) and ``shard`` (string) added, replacing columns of these names.

    Rows with equal ``keys`` share a shard.  Null keys hash like a value of
    their own, so name a second key if many are null.  An empty table stays
    empty.  No shuffle and no Python: the table of ``size`` slots is broadcast.
    """
    owners = ",".join(map(str, lookup_table(shards, size)))
    names = F.split(F.lit("\n".join(shards)), "\n")
    table = docs.sparkSession.range(1).select(
        F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner")).select(
        "slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))
    slot = F.pmod(F.xxhash64(*keys), F.lit(size)).cast("int")
    others = [c for c in docs.columns if c.lower() not in ("slot", "shard")]
    return docs.select(*others, slot.alias("slot")).join(F.broadcast(table), "slot").select(*others, "slot", "shard")


def write_shards(placed: DataFrame, folder: str, rows_per_file: int = 1_000_000) -> None:
    """Write placed documents to one subfolder per shard; each task adds its own files, so no shard is one task's."""
    placed.write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(folder)


def sharded_documents(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """The shard of every document: doc_id, slot, shard."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id")
    return place(docs, [f"shard-{i:05d}" for i in range(shards)])
