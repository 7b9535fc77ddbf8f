"""Placement of rows on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table, and the shards take turns claiming their next free slot.  Each gets
an equal share of slots, and when a shard leaves, few other slots change hands.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537  # prime, and many times the number of shards


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the owning shard for every slot; ``slots`` must be prime."""
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("shards must be distinct, at least one, and no more than the slots")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    wish = [int.from_bytes(d[:8], "big") % slots for d in digests]             # the slot each shard tries next
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[wish[shard]] >= 0:
            wish[shard] = (wish[shard] + step[shard]) % slots
        owner[wish[shard]] = shard
    return owner


def place(rows: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, looked up by the hash of its key.

    Rows with equal keys, null included, share a shard.  Columns that already
    bear these names are replaced."""
    owner = lookup_table(shards, slots)
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[i]) for slot, i in enumerate(owner)], "slot int, shard string")
    slot = F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
    return rows.drop("shard").withColumn("slot", slot).join(F.broadcast(table), "slot")
