"""Prefix trie of conversations: which openings are shared, and what sharing them saves.

A node is a distinct sequence of first turns.  Totals over subtrees are rolled
up in bands of fixed height: a node adds its values to its ancestors in its own
band only, and finished band roots then pass their totals to the band above.
Band roots form a trie of their own, a :data:`BAND`-th as high, which is rolled
up the same way.  So neither the rows per node nor the number of passes grow
with long conversations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

#: Height of a band: a node adds its values to this many nodes at most.
BAND = 16


def _before(rows: DataFrame, total: Column) -> DataFrame:
    """``total`` over the rows of a conversation in earlier parts, for conversations in several parts.

    Parts are ranges of the rows, so at most one conversation runs on from each
    part to the next: the result has at most two rows per part.
    """
    parts = rows.groupBy("conv_id", "part").agg(total.alias("total"))
    gathered = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "total"))).alias("parts"))
    return gathered.where(F.size("parts") > 1).select("conv_id", "parts")


def number_turns(turns: DataFrame) -> DataFrame:
    """Add ``place``, the position of each turn in its conversation from 1.

    Turns are ordered by ``turn``, null first; those with the same ``turn`` by a
    hash of role and text, so reruns agree.  Rows without a ``conv_id`` are left
    out.  The rows are ranked in ranges, so a conversation may exceed what one
    task holds.  An existing ``place`` column is replaced.
    """
    ranked, _ = _numbered(turns.drop("place", "part", "_tie"))
    return ranked.drop("part", "_tie")


def _numbered(turns: DataFrame) -> tuple[DataFrame, Window]:
    order = [F.col("turn").asc_nulls_first(), F.col("_tie")]
    rows = turns.where("conv_id IS NOT NULL").withColumn("_tie", F.xxhash64("role", "text"))
    rows = materialize(rows.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()))
    within = Window.partitionBy("conv_id", "part").orderBy(*order)
    before = _before(rows, F.count(F.lit(1))).withColumnRenamed("conv_id", "_conv")
    earlier = F.aggregate(F.filter("parts", lambda p: p["part"] < F.col("part")), F.lit(0).cast("long"), lambda n, p: n + p["total"])
    placed = rows.withColumn("place", F.row_number().over(within))
    placed = placed.join(F.broadcast(before), F.col("conv_id") == F.col("_conv"), "left").withColumn(
        "place", F.col("place") + F.coalesce(earlier, F.lit(0))).drop("_conv", "parts")
    return placed, within


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, two hashes of the first ``depth`` turns, and ``bytes`` of the last text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows, within = _numbered(turns.select("conv_id", "turn", role.alias("role"), text.alias("text")))
    rows = materialize(rows.select(
        "conv_id", "part", "turn", "_tie", "place", F.octet_length("text").cast("long").alias("bytes"),
        *[F.xxhash64(F.lit(k), "place", "role", "text").alias(f"h{k}") for k in (1, 2)]))
    running = within.rowsBetween(Window.unboundedPreceding, 0)
    before = _before(rows, F.struct(*[F.bit_xor(f"h{k}").alias(f"h{k}") for k in (1, 2)])).withColumnRenamed("conv_id", "_conv")
    earlier = lambda k: F.coalesce(F.aggregate(F.filter("parts", lambda p: p["part"] < F.col("part")), F.lit(0).cast("long"),
                                               lambda x, p: x.bitwiseXOR(p["total"][f"h{k}"])), F.lit(0).cast("long"))
    rows = rows.withColumns({f"h{k}": F.bit_xor(f"h{k}").over(running) for k in (1, 2)})
    return rows.join(F.broadcast(before), F.col("conv_id") == F.col("_conv"), "left").select(
        "conv_id", F.col("place").cast("long").alias("depth"), *[F.col(f"h{k}").bitwiseXOR(earlier(k)).alias(f"h{k}") for k in (1, 2)], "bytes")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie node of every conversation at every depth: ``conv_id``, ``depth``, ``node``, ``n_convs``, ``bytes``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and
    texts count as empty, repeated rows as turns of their own.  ``node`` is the
    smallest ``conv_id`` that starts with these turns; with the depth it names
    the node.  Depth 0 is the root, which all conversations share;
    ``conversations`` may name some (``conv_id``) that have no turns.  ``bytes``
    is the length of the node's last text in UTF-8.
    """
    rows = _prefixes(turns)
    ids = rows.select("conv_id").distinct()
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").where("conv_id IS NOT NULL")).distinct()
    zero = F.lit(0).cast("long")
    rows = materialize(rows.unionByName(ids.select("conv_id", *[zero.alias(c) for c in ("depth", "h1", "h2", "bytes")])))
    key = ["depth", "h1", "h2"]
    nodes = rows.groupBy(*key).agg(F.min("conv_id").alias("node"), F.count(F.lit(1)).alias("n_convs"))
    return materialize(rows.join(nodes, key).select("conv_id", "depth", "node", "n_convs", "bytes"))


def _roll_up(paths: DataFrame, values: DataFrame, names: list[str]) -> DataFrame:
    """Sums of the columns ``names`` over the subtree of every node (``node``, ``depth``).

    ``paths`` has the node at every depth of each conversation that a node is named after.
    """
    add = lambda rows: rows.groupBy("node", "depth").agg(*[F.sum(n).alias(n) for n in names])
    # at most BAND nodes: the way of one conversation through one band
    ways = paths.groupBy(F.col("conv_id").alias("node"), F.floor(F.col("depth") / BAND).alias("band")).agg(
        F.collect_list(F.struct("node", "depth")).alias("way"))
    values = values.withColumn("band", F.floor(F.col("depth") / BAND))

    def spread(rows: DataFrame, own: Column) -> DataFrame:
        met = rows.join(ways, ["node", "band"]).select(F.explode(F.filter("way", own)).alias("at"), *names)
        return met.select("at.node", "at.depth", *names)

    in_band = materialize(add(spread(values, lambda at: at["depth"] <= F.col("depth"))))
    if not in_band.where(F.col("depth") >= BAND).limit(1).count():
        return in_band
    level = lambda rows: rows.where(F.col("depth") % BAND == 0).withColumn("depth", F.floor(F.col("depth") / BAND))
    finished = _roll_up(materialize(level(paths)), level(in_band), names)
    passed_on = spread(finished.where("depth > 0").withColumn("band", F.col("depth") - 1), lambda at: F.lit(True))
    return materialize(add(in_band.unionByName(passed_on)))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """All nodes of the trie that :func:`conversation_paths` describes.

    Returns ``conv_id`` (the node's name, its smallest member), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes in the subtree, itself included) and
    ``saved_tokens``: summed over the subtree, the bytes of each node's last
    text that need not be stored again for its other members.
    """
    above = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent_conv_id"))
    named = paths.where("node = conv_id").select("conv_id", "depth", "n_convs", "bytes")
    named = materialize(named.join(above, ["conv_id", "depth"], "left"))
    children = named.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(named.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"]))
    owners = nodes.select("conv_id").distinct()
    values = nodes.select(F.col("conv_id").alias("node"), "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))
    totals = _roll_up(paths.join(owners, "conv_id", "left_semi"), values, ["n_leaves", "saved_tokens"])
    return nodes.join(totals.withColumnRenamed("node", "conv_id"), ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")


def conversation_ends(paths: DataFrame) -> DataFrame:
    """The node at which each conversation ends: ``conv_id``, ``node``, ``depth``."""
    return paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last")).select("conv_id", "last.node", "last.depth")
