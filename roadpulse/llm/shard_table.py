"""Placing documents on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized table, and shards
take turns claiming their next free slot until the table is full. A key's hash picks a slot,
the slot names the shard. When a shard joins or leaves, few other keys move. The
table has a fixed, small size, so it is broadcast whatever the number of documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.rows import whole_row
from roadpulse.sources.tables import read_table

#: A prime well over a hundred times the number of shards keeps their shares within a percent or so.
SLOTS = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(256))


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[str]:
    """The shard of every slot; ``slots`` must be a prime over the number of shards.

    The order in which ``shards`` are listed doesn't matter, and repeated names count once.
    """
    names = sorted(set(shards))
    if not names or slots <= len(names) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("needs at least one shard and a prime number of slots above the number of shards")
    table: list[str | None] = [None] * slots
    draws = [hashlib.sha256(x.encode()).digest() for x in names]
    at = [int.from_bytes(d[:8], "big") % slots for d in draws]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in draws]
    free = slots
    while free:
        for i, name in enumerate(names):
            while table[at[i]] is not None:
                at[i] = (at[i] + step[i]) % slots
            table[at[i]] = name
            free -= 1
            if not free:
                break
    return table


def place(docs: DataFrame, key: str = "doc_id", shards: Sequence[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with its ``slot`` and ``shard``.

    Rows with equal keys share a shard; a null key counts as one key of its own.
    """
    table = fill_slots(shards, slots)
    lookup = docs.sparkSession.createDataFrame(pa.table({"slot": pa.array(range(slots), pa.int64()), "shard": table}))
    slot = F.pmod(F.xxhash64(F.lit("shard"), F.col(f"row.{key}")), F.lit(slots))
    placed = docs.select(whole_row(docs).alias("row")).withColumn("slot", slot)
    return placed.join(F.broadcast(lookup), "slot").select("row", "slot", "shard")


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id")
    return place(docs).select(F.col("row.doc_id").alias("doc_id"), "slot", "shard")
