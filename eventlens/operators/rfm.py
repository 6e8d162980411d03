"""RFM (recency, frequency, monetary) metrics, scores and named segments.

Metrics are one aggregate per user (combined map-side).  Scores need the
quantile edges of each metric over users: the edges are computed exactly
with distributed order statistics (or approximately on request) and, being
six numbers per metric, are brought to the driver to pick the scoring rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MICROS_PER_DAY, epoch_micros, exact_amount, exact_sum
from ..functions.ranking import APPROX_ACCURACY, dense_rank_by_value, exact_quantiles
from ..session import materialize

METRICS = ("recency", "frequency", "monetary")

# Named segments: the first rule that holds wins (r, f, m are 1..5 scores).
SEGMENT_RULES = (
    ("Champions", lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4)),
    ("Loyal Customers", lambda r, f, m: f >= 4),
    ("Potential Loyalists", lambda r, f, m: (r >= 3) & (f >= 3)),
    ("New Customers", lambda r, f, m: (r >= 4) & (f <= 2)),
    ("At Risk", lambda r, f, m: (r <= 2) & (f >= 3)),
    ("Can't Lose Them", lambda r, f, m: (r <= 2) & (m >= 4)),
    ("Hibernating", lambda r, f, m: r <= 2),
    ("About to Sleep", lambda r, f, m: (r == 3) & (f <= 2)),
)
OTHER_SEGMENT = "Others"


def rfm_metrics(events: DataFrame, reference_time: Column | None = None, user_col: str = "user_id",
                time_col: str = "timestamp", price_col: str = "price", revenue_col: str = "revenue",
                type_col: str = "event_type") -> DataFrame:
    """Per user: ``recency`` (whole days from the last event to the reference
    time, default the latest event overall), ``frequency`` (events) and
    ``monetary`` (sum of revenue, else of price, else purchase count).

    In purchase-count mode users who never purchased have no row.
    """
    t = F.col(time_col)
    ref = reference_time if reference_time is not None else events.agg(F.max(time_col)).scalar()
    aggs = [F.max(t).alias("_last"), F.count(F.lit(1)).alias("frequency")]
    inner_purchases = False
    if revenue_col in events.columns:
        aggs.append(F.coalesce(exact_sum(revenue_col), F.lit(0.0)).alias("monetary"))
    elif price_col in events.columns:
        aggs.append(F.coalesce(exact_sum(price_col), F.lit(0.0)).alias("monetary"))
    else:
        inner_purchases = True
        aggs.append(F.count_if(F.col(type_col) == "purchase").cast("double").alias("monetary"))
    per_user = events.groupBy(user_col).agg(*aggs)
    if inner_purchases:
        per_user = per_user.where(F.col("monetary") > 0)
    per_user = per_user.withColumn("_ref", ref)
    recency = F.floor((epoch_micros("_ref") - epoch_micros("_last")) / F.lit(float(MICROS_PER_DAY)))
    return per_user.select(user_col, recency.cast("long").alias("recency"),
                           F.col("frequency").cast("long").alias("frequency"), "monetary")


def quantile_edges(rfm: DataFrame, metrics: Sequence[str] = METRICS, quantiles: int = 5,
                   approx: bool = False) -> dict[str, list[float]]:
    """Edges at 0, 1/q, ..., 1 of each metric over users (q + 1 numbers per
    metric, collected to the driver).  Exact edges interpolate linearly
    between order statistics; approximate edges are data values whose rank
    is within 1/10,000 of n of the exact rank."""
    probs = [i / quantiles for i in range(quantiles + 1)]
    if approx:
        # Aim between two ranks: a probability that falls on a rank may return the next value up.
        n = max(rfm.count(), 1)
        probs = [min((int(p * (n - 1) + 1e-9) + 0.5) / n, 1.0) for p in probs]
        row = rfm.agg(*[F.percentile_approx(F.col(m).cast("double"), probs, APPROX_ACCURACY).alias(m)
                        for m in metrics]).first()
        return {m: [float(x) for x in (row[m] or [])] for m in metrics}
    long = rfm.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("_x")
    ).select("_x.metric", "_x.value")
    edges = exact_quantiles(long, "value", probs, ["metric"], "edges").collect()
    return {r["metric"]: [float(x) for x in r["edges"]] for r in edges}


def _bin_by_edges(value: Column, edges: list[float]) -> Column:
    """1 + number of inner edges strictly below the value (right-closed)."""
    b = F.lit(1)
    for e in edges[1:-1]:
        b = b + F.when(value > F.lit(e), 1).otherwise(0)
    return b


def _dense_rank_score(rank: Column, count: Column, quantiles: int) -> Column:
    """labels[round_half_even((d - 1) / (D - 1) x (q - 1))], labels 1..q;
    a constant column gets labels[q // 2]."""
    scaled = (rank - 1).cast("double") / (count - 1).cast("double") * F.lit(float(quantiles - 1))
    return F.when(count == 1, F.lit(quantiles // 2 + 1)).otherwise(F.rint(scaled).cast("int") + 1)


def metric_dense_ranks(rfm: DataFrame, metrics: Sequence[str], user_col: str = "user_id") -> DataFrame:
    """Per user and metric: dense rank of the value among the metric's
    distinct values (``_d``) and their number (``_d_count``), as columns
    ``<metric>_d`` and ``<metric>_d_count``.  All metrics are ranked in one
    pass over an unpivoted (user, metric, value) table."""
    long = rfm.select(user_col, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("_x")
    ).select(user_col, "_x.metric", "_x.value")
    ranked = dense_rank_by_value(long, "value", "_d", ["metric"])
    return ranked.groupBy(user_col).agg(*[
        c for m in metrics for c in (
            F.max(F.when(F.col("metric") == m, F.col("_d"))).alias(f"{m}_d"),
            F.max(F.when(F.col("metric") == m, F.col("_d_count"))).alias(f"{m}_d_count"))])


def assign_rfm_scores(rfm: DataFrame, quantiles: int = 5, approx: bool = False,
                      fix_recency_fallback: bool = False, edges: dict[str, list[float]] | None = None,
                      user_col: str = "user_id") -> DataFrame:
    """Add ``r_score``, ``f_score``, ``m_score`` (1..q) and ``rfm_score``.

    Scores are quantile bins; recent users get high ``r_score``.  A metric
    whose edges tie is scored from dense ranks instead, where recency is
    ranked ascending so the stalest users score q (set
    ``fix_recency_fallback`` to rank it the other way round).

    The input is read several times (edges, ranks, scores), so callers
    should pass a materialised table.
    """
    edges = edges or quantile_edges(rfm, METRICS, quantiles, approx)
    fallback = [m for m in METRICS
                if not (len(edges.get(m) or []) == quantiles + 1 and len(set(edges[m])) == quantiles + 1)]
    out = rfm
    if fallback:
        out = out.join(metric_dense_ranks(rfm, fallback, user_col), user_col, "left")
    for metric, score in (("recency", "r_score"), ("frequency", "f_score"), ("monetary", "m_score")):
        if metric in fallback:
            s = _dense_rank_score(F.col(f"{metric}_d"), F.col(f"{metric}_d_count"), quantiles)
            if metric == "recency" and fix_recency_fallback:
                s = F.lit(quantiles + 1) - s
        else:
            b = _bin_by_edges(F.col(metric), edges[metric])
            s = (F.lit(quantiles + 1) - b) if metric == "recency" else b
        out = out.withColumn(score, s.cast("int"))
    scores = F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")])
    return out.select(*rfm.columns, "r_score", "f_score", "m_score", scores.alias("rfm_score"))


def segment_name(r: Column, f: Column, m: Column) -> Column:
    expr = None
    for name, rule in SEGMENT_RULES:
        expr = F.when(rule(r, f, m), F.lit(name)) if expr is None else expr.when(rule(r, f, m), F.lit(name))
    return expr.otherwise(F.lit(OTHER_SEGMENT))


def rfm_segments(scored: DataFrame) -> DataFrame:
    """Add ``segment`` from the scores by the ordered rule list."""
    return scored.withColumn("segment", segment_name(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def segment_profile(segmented: DataFrame) -> DataFrame:
    """Users per segment, largest first, with mean recency, frequency and
    monetary value."""
    return (segmented.groupBy("segment").agg(
        F.count(F.lit(1)).alias("users"), F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"), F.avg("monetary").alias("avg_monetary"))
        .orderBy(F.desc("users"), "segment"))


def segment_channel_mix(segmented: DataFrame, profiles: DataFrame, user_col: str = "user_id",
                        channel_col: str = "channel") -> DataFrame:
    """Users per segment and acquisition channel, with the channel's share
    of the segment (%, 2 dp).  Users without a profile count as channel null."""
    from ..functions.columns import round_half_even

    joined = segmented.select(user_col, "segment").join(profiles.select(user_col, channel_col), user_col, "left")
    counts = joined.groupBy("segment", channel_col).agg(F.count(F.lit(1)).alias("users"))
    seg_total = F.sum("users").over(Window.partitionBy("segment"))
    share = round_half_even(F.col("users").cast("double") / seg_total.cast("double") * F.lit(100.0), 2)
    return counts.select("segment", F.col(channel_col).alias("channel"), F.col("users").cast("long").alias("users"),
                         share.alias("share_pct"))


def monthly_metrics(events: DataFrame, user_col: str = "user_id") -> DataFrame:
    """RFM metrics of every user at the end of each calendar month from their
    first event to the last month of the log (``month`` is its first day).

    Events are reduced to one row per user and month; running totals over
    those rows then stand for all events up to a month's end."""
    month = F.trunc(F.to_date("timestamp"), "month")
    active = events.groupBy(user_col, month.alias("month")).agg(
        F.max("timestamp").alias("_last"), F.count(F.lit(1)).alias("_events"),
        F.try_sum(exact_amount("price")).alias("_spent"))
    by_month = Window.partitionBy(user_col).orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = active.withColumn("_final", active.agg(F.max("month")).scalar()).select(
        user_col, "month", "_last", F.sum("_events").over(so_far).alias("frequency"),
        F.coalesce(F.try_sum("_spent").over(so_far).cast("double"), F.lit(0.0)).alias("monetary"),
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.col("_final")).alias("_until"))
    filled = totals.withColumn("month", F.explode(F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH"))))
    end = F.add_months("month", 1).cast("timestamp_ntz")
    recency = F.floor((epoch_micros(end) - epoch_micros("_last")) / F.lit(float(MICROS_PER_DAY))).cast("long")
    return filled.select(user_col, "month", recency.alias("recency"), "frequency", "monetary")


def scores_within(rfm: DataFrame, group_col: str, quantiles: int = 5, user_col: str = "user_id") -> DataFrame:
    """The scores of :func:`assign_rfm_scores`, each group of rows scored by
    itself and all groups in one pass.  ``rfm`` should be materialised."""
    long = rfm.select(user_col, group_col, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS])).alias("_x")
    ).select(user_col, group_col, "_x.metric", "_x.value")
    keys = [group_col, "metric"]
    edges = materialize(exact_quantiles(long, "value", [i / quantiles for i in range(quantiles + 1)], keys, "_edges"))
    tied = F.size(F.array_distinct("_edges")) <= quantiles
    # One row per group and metric.
    work = long.join(F.broadcast(edges.withColumn("_tied", tied)), keys)
    inner = F.slice("_edges", 2, quantiles - 1)
    bins = F.size(F.filter(inner, lambda e: e < F.col("value"))) + 1
    bins = F.when(F.col("metric") == "recency", F.lit(quantiles + 1) - bins).otherwise(bins)
    ranked = dense_rank_by_value(work.where("_tied"), "value", "_d", keys)
    scored = work.where("NOT _tied").select(user_col, *keys, bins.alias("_score")).unionByName(
        ranked.select(user_col, *keys, _dense_rank_score(F.col("_d"), F.col("_d_count"), quantiles).alias("_score")))
    return scored.groupBy(user_col, group_col).agg(*[
        F.max(F.when(F.col("metric") == m, F.col("_score"))).cast("int").alias(f"{m[0]}_score") for m in METRICS])


def segment_migration(events: DataFrame) -> DataFrame:
    """Users per month, segment at the end of the month before (null for users
    first seen this month) and segment at this month's end."""
    segments = rfm_segments(scores_within(materialize(monthly_metrics(events)), "month"))
    before = F.lag("segment").over(Window.partitionBy("user_id").orderBy("month"))
    moves = segments.select("month", before.alias("from_segment"), F.col("segment").alias("to_segment"))
    return moves.groupBy(F.date_format("month", "yyyy-MM").alias("month"), "from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("users")).orderBy("month", "from_segment", "to_segment")
