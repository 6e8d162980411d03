"""Mix sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

#: A source is taken this many times at most.
MOST_COPIES = 3

#: Seeds that are tried for each source; the one closest to its target is used.
SEEDS = 16


def word_count(text: Column) -> Column:
    """Number of runs without ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _copies(rate: Column, key: Column, seed: Column | int) -> Column:
    """``floor(rate)``, and one more with the probability that is left, drawn by a hash."""
    draw = F.pmod(F.xxhash64(key, F.lit(seed) if isinstance(seed, int) else seed), F.lit(1 << 31)) / F.lit(float(1 << 31))
    return F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)


def draw_key(docs: DataFrame) -> Column:
    """``doc_id``, or where it is null a hash of the other columns, so that documents without an id are drawn one by one.

    Rows that are equal in all columns share a draw.
    """
    rest = F.xxhash64(F.to_json(F.struct(*[docs[c] for c in docs.columns if c != "doc_id"])))
    return F.coalesce(docs["doc_id"], rest.cast("string") if dict(docs.dtypes)["doc_id"] == "string" else rest)


def cycling_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, 1, ... for distinct sources by code point, null last.

    Sources are ranked in ranges, so their number may exceed what one task holds.
    """
    order = [F.col("source").isNull(), F.col("source")]
    parts = materialize(sources.select("source").distinct().repartitionByRange(*order)
                               .withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    rank = F.col("offset") + F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1
    return parts.join(offsets, "part").select("source", (rank % cycle + 1).cast("double").alias("weight"))


def mixing_plan(sized: DataFrame, weights: DataFrame | None = None, most: int = MOST_COPIES) -> DataFrame:
    """How often each source is taken: ``source``, ``source_size``, ``target``, ``rate`` and ``seed``.

    ``sized`` has ``doc_id`` (see :func:`draw_key` for nulls), ``source`` and
    ``size``; it is read twice, so store it first if it is costly.  ``weights`` has ``source`` and ``weight``
    (cycling weights by default).  The targets share the size of the whole
    table by weight; a target stops at ``most`` times its source's size and the
    excess goes to the others by weight, until none is above.  Null is a source
    like any other.  Sources without a weight or without words get nothing.
    """
    totals = materialize(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    weights = cycling_weights(totals) if weights is None else weights
    same = totals.source.eqNullSafe(weights.source)
    shares = materialize(totals.join(weights, same, "left").select(
        totals.source, "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    size, weight = F.col("source_size"), F.col("weight")
    level, whole = 0.0, shares.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    while True:
        full = most * size <= level * weight
        taken, rest = shares.agg(F.coalesce(F.sum(F.when(full, most * size)), F.lit(0)),
                                 F.coalesce(F.sum(F.when(~full & (size > 0), weight)), F.lit(0.0))).first()
        now = (whole - taken) / rest if rest > 0 else level
        if now <= level * (1 + 1e-12):
            break
        level = now
    target = F.least(most * size.cast("double"), F.lit(float(level)) * weight)
    plan = shares.select("source", "source_size", target.alias("target"),
                         F.when(size > 0, target / size).otherwise(0.0).alias("rate"))
    plan = materialize(plan)
    tried = _with_plan(sized, plan).groupBy("source").agg(*[
        F.sum(F.col("size") * _copies(F.col("rate"), F.col("doc_id"), k)).alias(f"s{k}") for k in range(SEEDS)])
    tried = tried.select(F.col("source").alias("tried"), *[f"s{k}" for k in range(SEEDS)])
    misses = F.array(*[F.struct(F.abs(F.col(f"s{k}") - F.col("target")).alias("miss"), F.lit(k).alias("seed"))
                       for k in range(SEEDS)])
    return materialize(plan.join(tried, plan.source.eqNullSafe(tried.tried)).select(
        *plan.columns, F.array_min(misses)["seed"].alias("seed")))


def _with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.select(F.col("source").alias("_source"), *[c for c in plan.columns if c != "source"])
    return docs.join(plan, docs.source.eqNullSafe(F.col("_source")), "left").drop("_source")


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns and ``copies``, how often the mix takes each document.

    A document is taken ``floor(rate)`` times, and once more if a hash of its
    ``doc_id`` falls below the fraction that is left.  Reruns agree.  Columns
    of the same names in ``docs`` are replaced.
    """
    docs = docs.drop(*[c for c in [*plan.columns, "copies"] if c != "source"])
    return _with_plan(docs, plan).withColumn(
        "copies", F.coalesce(_copies(F.col("rate"), F.col("doc_id"), F.col("seed")), F.lit(0)).cast("int"))


def mix(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """The documents that the mix takes, repeated as often as it takes them."""
    sized = materialize(docs.select(draw_key(docs).alias("doc_id"), "source", word_count(F.col("text")).alias("size")))
    taken = with_copies(docs.select(draw_key(docs).alias("doc_id"), "source", F.struct(*[docs[c] for c in docs.columns]).alias("_row")),
                        mixing_plan(sized, weights))
    return taken.where("copies > 0").select("_row", F.explode(F.expr("sequence(1, copies)"))).select("_row.*")
