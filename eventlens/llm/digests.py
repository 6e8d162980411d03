"""Digests of long lists that no task has to hold."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids from the same stretch of this many are written down together before they are hashed.
STRETCH = 512


def id_list_digests(rows: DataFrame, keys: list[str], member: str, name: str) -> DataFrame:
    """SHA-256 of each key's distinct integers ``member``, written in ascending order with commas between.

    The integers are first joined in short stretches.  Those of a key then
    stream through one task in order, so its memory doesn't grow with the list.
    Returns ``keys`` (integers, not null) and the digest as ``name``.
    """
    stretches = rows.groupBy(*keys, F.floor(F.col(member) / STRETCH).alias("stretch")).agg(
        F.array_join(F.sort_array(F.collect_set(member)), ",").alias("ids"))
    types = ", ".join(f"`{k}` {dict(rows.dtypes)[k]}" for k in keys)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, running = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch[keys].itertuples(index=False, name=None), batch["ids"]):
                if key == last:
                    running.update(b"," + ids.encode())
                    continue
                if last is not None:
                    done.append((*last, running.hexdigest()))
                last, running = key, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*keys, name])
        if last is not None:
            yield pd.DataFrame([(*last, running.hexdigest())], columns=[*keys, name])

    ordered = stretches.repartition(*keys).sortWithinPartitions(*keys, "stretch")
    return ordered.mapInPandas(digest, f"{types}, `{name}` string")
