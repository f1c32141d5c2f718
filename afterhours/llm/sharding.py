"""Placement of documents on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table.  The shards
take turns, each claiming the next free slot of its order, until the table is full; so all get
the same number of slots, give or take one.  A document's slot follows from its key's hash, and
the table, a few hundred kilobytes whatever the input, is broadcast.  When a shard joins or
leaves, few slots other than its own change hands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterhours.llm.tables import read

#: Slots of the table, a prime; it should be at least a hundred times the number of shards.
SLOTS = 65_537


def slot_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the owning shard for each slot; ``slots`` must be prime."""
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("give at least one shard, each name once, and no more shards than slots")
    orders = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        orders.append((int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1))
    owner = [-1] * slots
    tried = [0] * len(shards)
    for turn in range(slots):
        shard = turn % len(shards)
        start, step = orders[shard]
        slot = (start + tried[shard] * step) % slots
        while owner[slot] >= 0:
            tried[shard] += 1
            slot = (start + tried[shard] * step) % slots
        owner[slot] = shard
    return owner


def place(df: DataFrame, key: str, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row; columns of these names are replaced.

    Equal keys share a shard.  A row without a key is placed by its other columns' hash, so
    that such rows spread over all shards.  An empty table stays empty.
    """
    owners = [(slot, shards[owner]) for slot, owner in enumerate(slot_table(shards, slots))]
    table = df.sparkSession.createDataFrame(owners, "slot int, shard string")
    df = df.drop("slot", "shard")
    others = [F.col(c) for c in df.columns if c != key] or [F.lit(0)]
    value = F.when(F.col(key).isNull(), F.xxhash64(*others)).otherwise(F.xxhash64(key))
    placed = df.withColumn("slot", F.pmod(value, F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot", "left").select(*df.columns, "slot", "shard")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 256) -> DataFrame:
    """The shard of every document, out of ``shards`` equal ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", F.xxhash64("text", "source").alias("content"))
    return place(docs, "doc_id", [f"shard-{i:05d}" for i in range(shards)]).drop("content")
