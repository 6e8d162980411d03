"""Compare all rows of each group with each other, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A block holds about this many rows, or this much weight if that comes first.
BLOCK_ROWS = 500
BLOCK_WEIGHT = 1_000_000

Compare = Callable[[int, np.ndarray, pa.Table], dict[str, np.ndarray]]


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut a stream that is sorted by ``keys`` into one table per key."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch[k].to_numpy(zero_copy_only=False) for k in keys])
        cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
        edges = [0, *cuts.tolist(), batch.num_rows]
        for start, stop in zip(edges[:-1], edges[1:]):
            now = tuple(key[:, start].tolist())
            if held and now != last:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            held.append(batch.slice(start, stop - start))
            last = now
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def compare_blocks(rows: DataFrame, compare: Compare, returns: str, weight: str | None = None) -> DataFrame:
    """Run ``compare`` so that any two rows of a group meet at least once.

    ``rows`` has a long ``group``, a long ``id`` that is unique in its group,
    and what ``compare`` needs.  A group over the block size is cut into
    blocks by a hash of the id, and every pair of blocks is a task's work of
    its own: no group has to fit into one task, and no pair of rows is ever a
    row of a table.  ``compare(group, across, table)`` gets the rows of one or
    two blocks sorted by id; ``across`` is the block of each row (all 0 within
    one block), and when there are two, only pairs across them are new.  It
    returns the columns named in ``returns``.
    """
    amount = F.sum(weight) if weight else F.lit(0)
    large = (rows.groupBy("group").agg(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS),
                                                  F.ceil(amount / BLOCK_WEIGHT)).cast("int").alias("blocks"))
                 .where("blocks > 1"))
    cut = (rows.join(large, "group", "left")
               .withColumn("own", F.expr("int(pmod(xxhash64(id), coalesce(blocks, 1)))"))
               .withColumn("other", F.explode(F.expr("sequence(0, coalesce(blocks, 1) - 1)")))
               .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
               .drop("blocks", "other"))
    keys = ["group", "low", "high"]
    schema = pa.schema([pa.field(n, {"bigint": pa.int64(), "double": pa.float64()}[t])
                        for n, t in (part.split() for part in returns.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for table in _groups(batches, keys):
            if table.num_rows > 1:
                own = table["own"].to_numpy()
                out = compare(table["group"][0].as_py(), own - own.min(), table)
                held.append(pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in schema], schema=schema))
            if len(held) >= 1000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held = []
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return cut.repartition(*keys).sortWithinPartitions(*keys, "id").mapInArrow(run, returns)
