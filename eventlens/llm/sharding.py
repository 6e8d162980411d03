"""Place documents in shards through a permutation-filled lookup table."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the lookup table: a prime, at least a hundred per shard for even shares.
SLOTS = 65537


def lookup_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The shard number of every slot.

    Each shard prefers the slots in an order of its own: from an offset in
    equal steps, both taken from a hash of its name.  The shards take turns
    claiming their next free slot, so their shares differ by one slot at most,
    and a shard that joins or leaves moves few slots between the others.
    """
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shard names must be distinct, at least one and no more than slots")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    table = [-1] * slots
    for turn in range(slots):
        k = turn % len(shards)
        while table[place[k]] >= 0:
            place[k] = (place[k] + step[k]) % slots
        table[place[k]] = k
    return np.array(table, dtype=np.int32)


def assign_shards(docs: DataFrame, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` (a name from ``shards``) to documents.

    The slot is a hash of ``doc_id``, or of the text where that is null, so
    copies of a row share a shard.  The table of ``slots`` rows is broadcast:
    its size does not depend on the data.  Existing columns of these names are
    replaced.
    """
    table = pd.DataFrame({"slot": np.arange(slots, dtype=np.int32), "shard": np.array(shards, dtype=object)[lookup_table(shards, slots)]})
    table = docs.sparkSession.createDataFrame(table, "slot int, shard string")
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    placed = docs.drop("slot", "shard").withColumn("slot", F.pmod(key, F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*placed.columns, "shard")


def write_shards(placed: DataFrame, folder: str, files_per_shard: int = 1) -> None:
    """Write placed documents as one sub-folder per shard, each of ``files_per_shard`` files."""
    names = placed.select("shard").distinct().count()
    part = F.pmod(F.xxhash64(*[c for c in placed.columns if c != "shard"]), F.lit(files_per_shard))
    (placed.repartition(max(1, names * files_per_shard), "shard", part)
           .write.partitionBy("shard").parquet(folder))
