"""Near-duplicate documents by HyperMinHash signatures and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from . import text_hash
from .blocks import compare_blocks
from .components import connected_components, local_components

#: Registers per signature, read as BANDS bands of ROWS registers.  Two texts
#: of similarity 0.8 share no band with probability (1 - 0.8**6)**32 = 6e-5.
BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS

#: Bits of a register: capped leading-zero count, then mantissa.
MANTISSA_BITS, MAX_ZEROS = 4, 15

#: Register matches may fall this many standard deviations short of the
#: threshold before a pair is dropped without verification.
MARGIN = 5.0

#: For each empty bucket, the order in which it borrows from filled ones.
_BORROW = text_hash.mix(np.arange(1, REGISTERS ** 2 + 1, dtype=np.uint64)).reshape(REGISTERS, REGISTERS)


def registers(hashes: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of each set of hashes, one byte per register.

    The high half of a hash picks a bucket; the smallest low half of a bucket
    is kept as its leading-zero count and the mantissa bits that follow.  An
    empty bucket borrows the register of the filled bucket that comes first in
    its own fixed random order, which keeps the chance that two sets agree on a
    register equal to their similarity.
    """
    n = len(ranges) - 1
    low = np.full(n * REGISTERS, 1 << 32, dtype=np.uint64)
    bucket = ((hashes >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64)
    np.minimum.at(low, np.repeat(np.arange(n) * REGISTERS, np.diff(ranges)) + bucket, hashes & np.uint64(0xFFFFFFFF))
    low = low.reshape(n, REGISTERS)
    filled = low < (1 << 32)
    fraction, exponent = np.frexp((low | np.uint64(1)).astype(np.float64))
    zeros = np.minimum(32 - exponent, MAX_ZEROS)
    steps = 1 << MANTISSA_BITS
    codes = (zeros * steps + ((fraction - 0.5) * 2 * steps).astype(np.int64)).astype(np.uint8)
    for i in np.flatnonzero(~filled.all(axis=1) & filled.any(axis=1)):
        there = np.flatnonzero(filled[i])
        gaps = np.flatnonzero(~filled[i])
        codes[i, gaps] = codes[i, there[_BORROW[np.ix_(gaps, there)].argmin(axis=1)]]
    return codes


def chance_matches(sizes: np.ndarray) -> np.ndarray:
    """Share of registers on which disjoint sets of these sizes agree by chance."""
    load = 2.0 * np.maximum(sizes / REGISTERS, 1.0)[..., None]
    high = 0.5 ** np.arange(MAX_ZEROS + 1)
    low = np.append(high[1:], 0.0)
    width = (high - low) / (1 << MANTISSA_BITS)
    return (width * load / 4 * (np.exp(-load * low) - np.exp(-load * high))).sum(axis=-1)


def estimate_similarity(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity of all pairs of signatures, corrected for chance matches."""
    same = np.stack([(codes == row).mean(axis=1) for row in codes])
    chance = chance_matches(sizes)[:, None]
    return (same - chance) / (1 - chance)


def overlaps(hashes: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Number of common elements of all pairs of sets."""
    n = len(ranges) - 1
    order = np.argsort(hashes, kind="stable")
    owner = np.repeat(np.arange(n), np.diff(ranges))[order]
    ordered = hashes[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    starts = np.flatnonzero(new)
    stops = np.append(starts[1:], len(ordered))
    value = np.empty(len(hashes), dtype=np.int64)
    value[order] = np.cumsum(new) - 1
    out = np.zeros((n, n), dtype=np.int64)
    for i in range(n):
        mine = value[ranges[i]:ranges[i + 1]]
        mine = mine[stops[mine] - starts[mine] > 1]
        lengths = stops[mine] - starts[mine]
        if len(mine):
            shift = np.repeat(starts[mine] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
            out[i] = np.bincount(owner[np.arange(len(shift)) + shift], minlength=n)
    return out


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``print`` (equal for equal shingle sets) and ``registers``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_hash.text_pieces(batch["text"]):
                hashes, ranges, _, _ = text_hash.words(data, offsets)
                sets, ranges = text_hash.shingles(hashes, ranges, words)
                sizes = np.diff(ranges)
                sums = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(
                    np.stack([sets, text_hash.mix(sets ^ np.uint64(0x5DEECE66D))], axis=1), axis=0, dtype=np.uint64)])
                prints = np.ascontiguousarray(sums[ranges[1:]] - sums[ranges[:-1]])
                codes = registers(sets, ranges)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(start, len(sizes)), pa.array(sizes, pa.int64()),
                    pa.array([p.tobytes() for p in prints], pa.binary()),
                    pa.array([c.tobytes() for c in codes], pa.binary())],
                    names=["doc_id", "n_shingles", "print", "registers"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, print binary, registers binary")


def _edges(ids: np.ndarray, linked: np.ndarray) -> dict[str, np.ndarray]:
    """A spanning star for every component of the linked rows."""
    roots = local_components(linked)
    below = np.flatnonzero(roots != np.arange(len(ids)))
    return {"a": ids[below], "b": ids[roots[below]]}


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by ``percent`` or more.

    A document's set holds its distinct shingles of ``words`` words; with fewer
    words the whole sequence is the one shingle.  Two documents are linked when
    100 * common shingles >= percent * all shingles of the two.

    1. Documents with equal sets become one class (any number of copies is one
       row from here on).
    2. Classes that share a band of HyperMinHash registers fall into a bucket.
       Within buckets, registers alone rule out pairs far from the threshold.
       Buckets are not joined before that: texts that share some boilerplate
       meet in a few small buckets, not in one group that grows with the corpus.
    3. What is still linked is compared on full shingle sets.

    Both are compared in bounded blocks, so no link is skipped because its
    group is large, and only spanning edges of each block leave a task.

    All tables joined here grow with the corpus, so they are merged: a
    broadcast would pass one of them whole through the driver.  Its size is
    guessed from the stored file, which for the bands is far too low.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` reachable by links) and ``kept`` (that document
    itself).  Texts that are null, empty or blank have no shingles and are
    linked with nothing.  Rows with equal ``doc_id`` count as one document, so
    they stay or go together.  A row without ``doc_id`` is linked with nothing,
    has no component and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = materialize(signatures(docs, words))
    classes = materialize(signed.where("n_shingles > 0 and doc_id is not null").groupBy("print").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("registers").alias("registers")))

    width = ROWS
    bands = classes.select("id", F.posexplode(F.array(*[F.expr(f"substring(registers, {1 + i * width}, {width})")
                                                        for i in range(BANDS)])).alias("band", "part"))
    buckets = bands.select("id", F.xxhash64("band", "part").alias("bucket"))
    # Copies meet in many bands: of buckets with the same members one is enough.
    shared = (buckets.groupBy("bucket").agg(
        F.min("id").alias("head"), F.max("id").alias("tail"), F.count(F.lit(1)).alias("n"),
        F.sum(F.hash("id").cast("long")).alias("total"), F.bit_xor(F.xxhash64("id")).alias("mark"))
        .where("head < tail").groupBy("head", "tail", "n", "total", "mark").agg(F.min("bucket").alias("bucket")))
    members = materialize(buckets.join(shared.hint("merge"), "bucket").select("id", F.col("bucket").alias("group")))

    def similar(group: int, across: np.ndarray, table: pa.Table) -> dict[str, np.ndarray]:
        codes = np.frombuffer(b"".join(table["registers"].to_pylist()), dtype=np.uint8).reshape(-1, REGISTERS)
        sizes = table["size"].to_numpy()
        goal = percent / 100
        spread = np.sqrt(goal * (1 - goal) / np.minimum(sizes, REGISTERS))[:, None]
        near = estimate_similarity(codes, sizes) >= goal - MARGIN * spread
        return _edges(table["id"].to_numpy(), (near | near.T) & _alike(sizes))

    def _alike(sizes: np.ndarray) -> np.ndarray:
        return 100 * np.minimum.outer(sizes, sizes) >= percent * np.maximum.outer(sizes, sizes)

    def same(group: int, across: np.ndarray, table: pa.Table) -> dict[str, np.ndarray]:
        sets, ranges = [], [np.zeros(1, dtype=np.int64)]
        for _, data, offsets in text_hash.text_pieces(table["text"]):
            part, stops = text_hash.shingles(*text_hash.words(data, offsets)[:2], words)
            sets.append(part)
            ranges.append(stops[1:] + ranges[-1][-1])
        ranges = np.concatenate(ranges)
        common = overlaps(np.concatenate(sets), ranges)
        sizes = np.diff(ranges)
        return _edges(table["id"].to_numpy(), 100 * common >= percent * (np.add.outer(sizes, sizes) - common))

    candidates = connected_components(compare_blocks(
        members.join(classes.select("id", "size", "registers").hint("merge"), "id"), similar, "a bigint, b bigint"))
    members = candidates.select(F.col("node").alias("id"), F.col("component").alias("group"))
    members = members.join(classes.select("id", "size").hint("merge"), "id")
    texts = docs.join(members.hint("merge"), docs.doc_id == members.id).select("group", "id", "size", "text")
    links = connected_components(compare_blocks(texts, same, "a bigint, b bigint", weight="size"))

    found = classes.join(links.hint("merge"), classes.id == links.node, "left").select(
        "print", F.coalesce("component", "id").alias("component"))
    return (signed.join(found.hint("merge"), "print", "left")
                  .withColumn("component_id", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(),
                                                     F.col("component")).otherwise(F.col("doc_id")))
                  .select("doc_id", "n_shingles", "component_id",
                          F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
