"""Exact ranks, running totals and quantiles without a one-partition window.

A window ordered over a whole table runs in a single task.  The helpers here
split the ordering key into value ranges instead:

1. ``repartitionByRange`` spreads the rows in order; each keeps the number of
   its partition,
2. per-range totals (one small row per range) give each range an offset,
3. a window partitioned by range adds the local running total.

Every range holds about the same number of rows whatever the skew of the
weights, and the result is exact: the boundaries only decide which task does
the work, never the answer.  The work per row does not depend on the number
of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

APPROX_ACCURACY = 10_000


def prefix_sum(df: DataFrame, order_col: str, weight_col: str | None = None,
               group_cols: Sequence[str] = (), out_col: str = "cum",
               ranges: int | None = None) -> DataFrame:
    """Add ``out_col``: the running total of ``weight_col`` (1 when omitted)
    over rows ordered by ``order_col`` within each group, current row included.

    Rows must be distinct on ``group_cols + [order_col]`` (for instance the
    output of a ``groupBy`` on those columns), so the running total is a
    function of the key.  The ranged rows are stored once, because the range
    totals and the ranks both read them.  ``ranges`` fixes their number; by
    default it follows the size of the data.
    """
    g = list(group_cols)
    keys = [*g, order_col]
    ranged = df.repartitionByRange(int(ranges), *keys) if ranges else df.repartitionByRange(*keys)
    weight = F.col(weight_col) if weight_col else F.lit(1).cast("long")
    work = materialize(ranged.withColumns({"_w": weight, "_range": F.spark_partition_id()}))

    totals = work.groupBy(*g, "_range").agg(F.sum("_w").alias("_range_total"))
    before = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(g)], F.col("_range").alias("_r"),
                            F.coalesce(F.sum("_range_total").over(before), F.lit(0)).alias("_offset"))
    # One row per range and one more per group.
    same = F.col("_range") == F.col("_r")
    for i, c in enumerate(g):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    local = (Window.partitionBy(*g, "_range").orderBy(order_col)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (work.join(offsets, same, "inner").withColumn(out_col, F.col("_offset") + F.sum("_w").over(local))
                .drop("_w", "_range", "_r", "_offset", *[f"_g{i}" for i in range(len(g))]))


def dense_rank_by_value(df: DataFrame, value_col: str, out_col: str = "dense_rank",
                        group_cols: Sequence[str] = (), ranges: int | None = None) -> DataFrame:
    """Dense rank (1 = smallest) of each row's value among the distinct
    non-null values of its group, plus ``<out_col>_count``, the number of
    distinct values.  Rows with a null value get null."""
    g = list(group_cols)
    distinct = df.select(*g, value_col).where(F.col(value_col).isNotNull()).distinct()
    ranked = materialize(prefix_sum(distinct, value_col, None, g, out_col, ranges))
    counts = ranked.groupBy(*g).agg(F.max(out_col).alias(out_col + "_count"))
    ranked = ranked.join(counts, g, "inner") if g else ranked.withColumn(
        out_col + "_count", counts.scalar())
    return df.join(ranked, g + [value_col], "left").select(*df.columns, out_col, out_col + "_count")


def value_histogram(df: DataFrame, value_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rows per distinct non-null value: pre-aggregated map-side."""
    g = list(group_cols)
    return (df.where(F.col(value_col).isNotNull())
              .groupBy(*g, value_col).agg(F.count(F.lit(1)).alias("_n")))


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                    group_cols: Sequence[str] = (), out_col: str = "quantiles",
                    ranges: int | None = None, interpolation: str = "linear") -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics
    (the default of NumPy and pandas), as an array column per group.

    For probability p over n values the position is h = p (n - 1); the
    result is v[floor h] + (h - floor h) (v[floor h + 1] - v[floor h]).
    With ``interpolation="lower"`` the result is v[floor h].
    Nulls and NaN are skipped.  Memory per task stays bounded by the range
    size, unlike an exact percentile aggregate that holds every distinct
    value in one buffer.
    """
    g = list(group_cols)
    clean = df.select(*g, F.col(value_col).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    cum = prefix_sum(value_histogram(clean, "_v", g), "_v", "_n", g, "_cum", ranges).withColumn(
        "_before", F.col("_cum") - F.col("_n"))
    totals = cum.groupBy(*g).agg(F.sum("_n").alias("_total"))

    # Target ranks (0-based) for every probability: lower and upper neighbour.
    p_arr = F.array(*[F.lit(float(p)) for p in probs])
    targets = totals.select(*g, "_total", F.posexplode(p_arr).alias("_i", "_p"))
    targets = (targets.withColumn("_h", F.col("_p") * (F.col("_total") - 1))
                      .withColumn("_lo", F.floor("_h"))
                      .withColumn("_hi", F.least(F.col("_lo") + 1, F.col("_total") - 1))
                      .withColumn("_frac", F.col("_h") - F.col("_lo") if interpolation == "linear" else F.lit(0.0)))
    wanted = targets.select(*g, "_i", F.explode(F.array(
        F.struct(F.lit(0).alias("_side"), F.col("_lo").alias("_rank")),
        F.struct(F.lit(1).alias("_side"), F.col("_hi").alias("_rank")))).alias("_t")).select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(g)], "_i", "_t._side", "_t._rank")
    # Two rows per probability and group: a bounded broadcast.
    cond = (F.col("_before") <= F.col("_rank")) & (F.col("_rank") < F.col("_cum"))
    for i, c in enumerate(g):
        cond = cond & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    hits = cum.join(F.broadcast(wanted), cond, "inner").select(*g, "_i", "_side", "_v")
    picked = hits.groupBy(*g, "_i").agg(
        F.max(F.when(F.col("_side") == 0, F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_side") == 1, F.col("_v"))).alias("_vhi"))
    joined = picked.join(targets.select(*g, "_i", "_frac"), g + ["_i"], "inner")
    values = joined.select(*g, "_i", (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("_q"))
    out = values.groupBy(*g).agg(F.sort_array(F.collect_list(F.struct("_i", "_q"))).alias("_qs"))
    return out.select(*g, F.transform("_qs", lambda s: s["_q"]).alias(out_col))


def exact_median(df: DataFrame, value_col: str, group_cols: Sequence[str] = (),
                 out_col: str = "median") -> DataFrame:
    """Median (mean of the two middle values for an even count)."""
    q = exact_quantiles(df, value_col, [0.5], group_cols, "_m")
    return q.select(*group_cols, F.col("_m")[0].alias(out_col))


def smallest_by_key(df: DataFrame, key: Column, n: int, out_rank: str | None = None,
                    ranges: int | None = None) -> DataFrame:
    """The ``n`` rows with the smallest ``key`` (keys assumed distinct).

    Used for exact, repeatable fixed-size samples: with a seeded hash as the
    key every row is equally likely, and the choice does not depend on the
    partitioning.
    """
    keyed = df.withColumn("_key", key)
    ranked = prefix_sum(keyed, "_key", None, (), "_rank", ranges)
    ranked = ranked.where(F.col("_rank") <= F.lit(int(n)))
    if out_rank:
        ranked = ranked.withColumnRenamed("_rank", out_rank)
    else:
        ranked = ranked.drop("_rank")
    return ranked.drop("_key")
