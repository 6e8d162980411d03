"""Connected components over edge tables, without gathering a component anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def local_components(linked: np.ndarray) -> np.ndarray:
    """Smallest row number reachable from each row of a symmetric boolean matrix."""
    labels = np.arange(len(linked))
    while True:
        lower = np.minimum(labels, np.where(linked, labels, len(linked)).min(axis=1, initial=len(linked)))
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of an edge table.

    ``edges`` has long columns ``a`` and ``b``; direction, repeats and loops
    do not matter, rows with a null are skipped.  Returns ``node`` and
    ``component``, one row for each node that has an edge to another node.

    Each pass hangs every node below the smallest neighbour it sees (first
    larger neighbours, then smaller ones), which ends in stars after a number
    of passes that grows with the logarithm of the longest path.  A pass is
    two pre-aggregated minima and two joins over the edges, stored in the
    shared folder, so neither a hub nor a large component meets in one task.
    The joins merge, since the minima are as many as the nodes and would pass
    through the driver in a broadcast.
    """
    a, b = F.col("a"), F.col("b")
    stars = materialize(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    before = None
    while True:
        both = stars.union(stars.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least.hint("merge"), "a").where(b > a).select(b.alias("a"), F.col("m").alias("b"))
        large = materialize(large.distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least.hint("merge"), "a").where(b != F.col("m")).select(b.alias("a"), F.col("m").alias("b"))
        stars = materialize(small.union(least.select("a", F.col("m").alias("b"))).distinct())
        now = stars.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = stars.select(b.alias("node")).distinct()
    return stars.select(a.alias("node"), b.alias("component")).union(roots.select("node", F.col("node").alias("component")))
