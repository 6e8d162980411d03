"""Near-duplicate vectors by spherical-cap filters and exact verification."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .blocks import compare_blocks
from .components import connected_components, local_components

#: Unrelated vectors expected beside a vector in each of its filters.
NEIGHBOURS = 64

#: Filters of one code that a vector passes on average.  Few filters in many
#: independent codes find more pairs than many filters in few codes.
PASSED = 0.5

#: Chance that a pair exactly at the threshold shares no filter.
MISSED = 1e-4

#: Shorter vectors are filled up with zeros before they are filtered.
LEAST_DIMS = 8


def cap_height(share: float, dims: int) -> float:
    """Height of the spherical cap that holds ``share`` of all unit vectors."""
    x = np.linspace(-1, 1, 200_001)
    area = np.cumsum((1 - x ** 2) ** ((dims - 3) / 2))
    return float(x[np.searchsorted(area, (1 - share) * area[-1])])


@dataclass(frozen=True)
class CapFilters:
    """Filter directions for vectors of one length: independent product codes.

    A code rotates the coordinates at random and cuts them into halves.  Each
    half has a list of random unit code words, and every choice of one word
    per half is a filter whose direction joins the two.  A vector passes all
    filters in whose cap it lies: its inner product exceeds ``height``.
    """

    codes: tuple[tuple[np.ndarray, np.ndarray], ...]
    height: float

    @classmethod
    def plan(cls, dims: int, vectors: int, threshold: float, seed: int = 7) -> CapFilters:
        """Caps that hold NEIGHBOURS unrelated vectors on average, in as many codes as it takes
        for pairs at ``threshold`` to meet.  How often one code brings such a pair together is
        measured on random pairs."""
        dims = max(dims, LEAST_DIMS)
        rng = np.random.default_rng(seed)
        share = min(0.05, NEIGHBOURS / max(1, vectors))
        height = cap_height(share, dims)
        size = math.ceil(math.sqrt(PASSED / share))

        def code() -> tuple[np.ndarray, np.ndarray]:
            turn = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
            halves = []
            for part in np.array_split(turn, 2, axis=1):
                words = rng.standard_normal((size, part.shape[1]))
                words *= math.sqrt(part.shape[1] / dims) / np.linalg.norm(words, axis=1, keepdims=True)
                halves.append(part @ words.T)
            return tuple(halves)

        trial = cls(tuple(code() for _ in range(8)), height)
        x, y = rng.standard_normal((2, 1000, dims))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        y -= (x * y).sum(axis=1, keepdims=True) * x
        y = threshold * x + math.sqrt(1 - threshold ** 2) * y / np.linalg.norm(y, axis=1, keepdims=True)
        (rows, a), (others, b) = trial.decode(x), trial.decode(y)
        filters = len(trial.codes) * size * size
        met = np.unique(np.intersect1d(rows * filters + a, others * filters + b) // (size * size))
        rate = max(len(met), 1) / (len(x) * len(trial.codes))
        return cls(tuple(code() for _ in range(math.ceil(math.log(MISSED) / math.log1p(-min(rate, 0.9999))))), height)

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (row, filter) pairs of unit vectors that lie in a filter's cap.

        First words that cannot reach the height with any second word are dropped.
        """
        vectors = np.pad(vectors, ((0, 0), (0, len(self.codes[0][0]) - vectors.shape[1])))
        rows, filters = [], []
        for k, (first, second) in enumerate(self.codes):
            left, right = vectors @ first, vectors @ second
            row, word = np.nonzero(left > self.height - right.max(axis=1, keepdims=True))
            at, other = np.nonzero(right[row] > (self.height - left[row, word])[:, None])
            rows.append(row[at])
            filters.append((k * left.shape[1] + word[at]) * right.shape[1] + other)
        return np.concatenate(rows), np.concatenate(filters)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group them.

    ``vectors`` has ``vec_id`` and ``embedding``; further columns are ignored.
    Equal vectors are compared once.  Vectors that share a spherical-cap
    filter are compared in double precision, in bounded blocks; a pair counts
    in the first filter that it shares, so it counts once.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest ``vec_id`` reachable) and
    ``kept`` (that vector itself).  Vectors that are null, empty, zero or hold
    a null or non-finite number are linked with nothing.  So are rows without
    ``vec_id``, which have no component and are kept.  Vectors of different
    lengths are never linked.  Rows with equal ``vec_id`` count as separate
    vectors in ``n_links`` and share a component.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.expr("""vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x != 0)
                      and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))""")
    vectors = vectors.withColumn("sound", F.coalesce(sound, F.lit(False)))
    classes = materialize(vectors.where("sound").groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    lengths = {r["dims"]: r["n"] for r in classes.groupBy(F.size("embedding").alias("dims")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    plans = {dims: CapFilters.plan(dims, n, threshold) for dims, n in lengths.items()}

    def unit_vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
        values = _matrix(column)
        values /= np.abs(values).max(axis=1, keepdims=True)
        return values / np.linalg.norm(values, axis=1, keepdims=True)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["embedding"].offsets.to_numpy())
            for dims in np.unique(sizes):
                mine = np.flatnonzero(sizes == dims)
                for part in np.array_split(mine, math.ceil(len(mine) / 500)):
                    chosen = batch.take(pa.array(part))
                    rows, filters = plans[int(dims)].decode(unit_vectors(chosen["embedding"]))
                    # Vectors of different lengths never meet: the length is part of the filter's name.
                    names = filters * 65536 + int(dims) % 65536
                    yield chosen.take(pa.array(rows)).append_column("group", pa.array(names, pa.int64()))

    def compare(group: int, across: np.ndarray, table: pa.Table) -> dict[str, np.ndarray]:
        unit = unit_vectors(table["embedding"])
        linked = unit @ unit.T >= threshold
        np.fill_diagonal(linked, False)
        if across.any():
            linked &= across[:, None] != across
        rows = np.flatnonzero(linked.any(axis=1))
        ids, copies, linked = table["id"].to_numpy()[rows], table["copies"].to_numpy()[rows], linked[np.ix_(rows, rows)]
        if not len(rows):
            return {"a": ids, "b": ids, "links": ids}
        owner, filters = plans[unit.shape[1]].decode(unit[rows])
        earlier = filters < group // 65536
        names, column = np.unique(filters[earlier], return_inverse=True)
        passed = np.zeros((len(rows), len(names)), dtype=np.float32)
        passed[owner[earlier], column] = 1
        fresh = linked & (passed @ passed.T == 0)
        return {"a": ids, "b": ids[local_components(linked)], "links": (fresh * copies).sum(axis=1)}

    rows = classes.mapInArrow(decode, "embedding array<double>, id bigint, copies bigint, group bigint")
    found = materialize(compare_blocks(rows, compare, "a bigint, b bigint, links bigint"))
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("a", "b"))
    known = (classes.join(counts, classes.id == counts.a, "left").join(components, classes.id == components.node, "left")
                    .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                            F.coalesce("component", "id").alias("component"), F.lit(True).alias("sound")))
    return (vectors.join(known, ["sound", "embedding"], "left")
                   .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                           F.coalesce("component", "vec_id").alias("component_id"))
                   .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
