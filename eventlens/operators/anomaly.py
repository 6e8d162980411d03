"""User activity features, price z-scores and rule-based fraud flags.

Statistics over all rows (mean, sample deviation) are one-row aggregates
used as scalar subqueries; per-user work is one aggregate per user,
combined map-side so a heavy account costs one partial row per task.

Sums of money and of squared money are exact decimals, so the mean and the
deviation do not depend on how rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import exact_sum, finite, nan_to_null

FEATURE_COLUMNS = ("total_events", "total_sessions", "events_per_session",
                   "total_spending", "avg_spending", "max_spending")

# Fraud rules in output order, with their default limits.
FRAUD_RULES = ("high_frequency", "low_diversity", "night_activity", "high_value_transaction")
HIGH_FREQUENCY_EVENTS = 100
LOW_DIVERSITY_EVENTS = 20
NIGHT_SHARE = 0.8
NIGHT_HOURS = (0, 5)
PRICE_SIGMAS = 4.0


def add_mean_and_sd(target: DataFrame, source: DataFrame, value: str) -> DataFrame:
    """Attach ``_mean`` and ``_sd`` (sample deviation) of ``source.value`` to
    every row of ``target`` as literals.  The one-row aggregate runs once,
    before the main plan: as a scalar subquery it would be copied into every
    expression that reads a field of it.  Infinite values are left out."""
    v = finite(value)
    row = source.agg(F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd")).first()
    return target.withColumns({"_mean": F.lit(row["mean"]).cast("double"), "_sd": F.lit(row["sd"]).cast("double")})


def user_activity_features(events: DataFrame, user_col: str = "user_id", type_col: str = "event_type",
                           session_col: str = "session_id", price_col: str | None = "price") -> DataFrame:
    """Per user: events, sessions, events per session and, with a price
    column, total, mean and largest price."""
    aggs = [F.count(type_col).alias("total_events"), F.count_distinct(session_col).alias("total_sessions")]
    has_price = price_col is not None and price_col in events.columns
    if has_price:
        aggs += [exact_sum(price_col).alias("_spent"), F.count(finite(price_col)).alias("_priced"),
                 F.max(nan_to_null(price_col)).alias("max_spending")]
    per_user = events.groupBy(user_col).agg(*aggs)
    cols = [user_col, F.col("total_events").cast("long").alias("total_events"),
            F.col("total_sessions").cast("long").alias("total_sessions"),
            F.try_divide(F.col("total_events").cast("double"), F.col("total_sessions").cast("double"))
            .alias("events_per_session")]
    if has_price:
        cols += [F.coalesce(F.col("_spent"), F.lit(0.0)).alias("total_spending"),
                 F.when(F.col("_priced") > 0, F.col("_spent") / F.col("_priced")).alias("avg_spending"),
                 "max_spending"]
    return per_user.select(*cols)


def zscore_outliers(events: DataFrame, value_col: str = "price", threshold: float = 3.0) -> DataFrame:
    """Rows whose value lies strictly outside mean +- threshold x sample std.

    Keeps every input column and adds ``anomaly_type`` (``too_low`` /
    ``too_high``) and ``deviation`` (absolute z).  A constant column gives
    no rows.
    """
    work = add_mean_and_sd(events, events, value_col)
    v = nan_to_null(value_col)
    low = v < F.col("_mean") - F.lit(threshold) * F.col("_sd")
    high = v > F.col("_mean") + F.lit(threshold) * F.col("_sd")
    out = work.where((F.col("_sd") > 0) & (low | high))
    return out.withColumns({
        "anomaly_type": F.when(low, F.lit("too_low")).otherwise(F.lit("too_high")),
        "deviation": F.abs(v - F.col("_mean")) / F.col("_sd"),
    }).drop("_mean", "_sd")


def fraud_rule_flags(events: DataFrame, user_features: DataFrame | None = None,
                     high_frequency_events: int = HIGH_FREQUENCY_EVENTS,
                     low_diversity_events: int = LOW_DIVERSITY_EVENTS, night_share: float = NIGHT_SHARE,
                     price_sigmas: float = PRICE_SIGMAS, user_col: str = "user_id",
                     type_col: str = "event_type", hour_col: str = "hour", price_col: str = "price") -> DataFrame:
    """Users breaking any fraud rule, with ``flags`` (rule names joined by
    ', ' in rule order), ``total_events`` and ``risk_score`` (rules hit),
    highest risk first, then by user.

    Rules: more than ``high_frequency_events`` events; exactly one distinct
    event type and more than ``low_diversity_events`` events; a share of
    events at hours 0-5 above ``night_share`` (needs an hour column); the
    user's largest price above mean + ``price_sigmas`` sample deviations of
    price over all rows (needs a price column).  With ``user_features`` the
    user list and ``total_events`` come from that table.
    """
    t = F.col(type_col)
    aggs = [F.count(t).alias("_events"), F.count(F.lit(1)).alias("_rows"),
            F.min(t).alias("_tmin"), F.max(t).alias("_tmax")]
    has_hour = hour_col in events.columns
    has_price = price_col in events.columns
    if has_hour:
        h = F.col(hour_col)
        aggs.append(F.count_if((h >= NIGHT_HOURS[0]) & (h <= NIGHT_HOURS[1])).alias("_night"))
    if has_price:
        aggs.append(F.max(nan_to_null(price_col)).alias("_max_price"))
    per_user = events.groupBy(user_col).agg(*aggs)
    if user_features is not None:
        per_user = user_features.select(user_col, F.col("total_events").alias("_given")).join(
            per_user, user_col, "left").withColumn("_events", F.coalesce("_given", F.lit(0)))

    conds = [F.col("_events") > F.lit(high_frequency_events),
             (F.col("_tmin") == F.col("_tmax")) & (F.col("_events") > F.lit(low_diversity_events))]
    conds.append(F.col("_night") / F.col("_rows") > F.lit(night_share) if has_hour else F.lit(False))
    if has_price:
        per_user = add_mean_and_sd(per_user, events, price_col)
        per_user = per_user.withColumn("_cut", F.col("_mean") + F.lit(price_sigmas) * F.col("_sd"))
        conds.append(F.col("_max_price") > F.col("_cut"))
    else:
        conds.append(F.lit(False))
    names = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for c, name in zip(conds, FRAUD_RULES)])
    flagged = per_user.withColumn("_names", F.array_compact(names))
    return (flagged.where(F.size("_names") > 0)
                   .select(user_col, F.array_join("_names", ", ").alias("flags"),
                           F.col("_events").cast("long").alias("total_events"),
                           F.size("_names").cast("int").alias("risk_score"))
                   .orderBy(F.desc("risk_score"), user_col))


def top_by(df: DataFrame, order: Sequence[Column], k: int = 5) -> DataFrame:
    """The first ``k`` rows in ``order`` (a top-k report, planned as a
    bounded take-ordered rather than a full sort)."""
    return df.orderBy(*order).limit(k)
