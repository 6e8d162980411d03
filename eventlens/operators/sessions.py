"""Inactivity-gap sessionization that does not put a heavy user in one task.

Rule: per user in time order, a session starts at the first event and at
every event more than ``threshold`` after the previous one (strictly); equal
times share a session.  ``session_id`` is ``<user_id>_<n>`` with n from 1.

The usual plan (a window partitioned by user) sends all rows of a user to one
task, so an account holding a third of the log would stall the job.  Here
events are first cut into fixed chunks of the threshold's width.  Two events
in the same chunk are less than one threshold apart, so a chunk never
contains a session boundary; only the gap between a chunk's first event and
the previous chunk's last event can start a session.  The plan is:

1. per (user, chunk): first and last time -- an aggregate with map-side
   combining, so a heavy user is reduced before the shuffle;
2. per user, over its chunks in order: start flags and their running sum --
   a window over at most (time span / threshold) rows per user;
3. join the session number back on (user, chunk), a sort-merge join that
   adaptive execution splits when one chunk is very large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import TIME_UNITS, epoch_micros


def threshold_micros(time_threshold: float = 30, time_unit: str = "minutes") -> int:
    if time_unit not in TIME_UNITS:
        raise ValueError(f"time_unit must be one of {sorted(TIME_UNITS)}, got {time_unit!r}")
    if time_threshold < 0:
        raise ValueError("time_threshold must not be negative")
    return int(round(time_threshold * TIME_UNITS[time_unit] * 1_000_000))


def with_chunk(df: DataFrame, gap_us: int, time_col: str = "timestamp") -> DataFrame:
    """Add ``_chunk``, the number of the fixed stretch of time that an event falls into."""
    return df.withColumn("_chunk", F.floor(epoch_micros(time_col) / F.lit(max(gap_us, 1))))


def session_chunks(df: DataFrame, user_col: str, time_col: str, gap_us: int) -> DataFrame:
    """Per (user, chunk): session number of the chunk's events."""
    micros = epoch_micros(time_col)
    summary = (df.where(F.col(time_col).isNotNull())
                 .groupBy(user_col, "_chunk")
                 .agg(F.min(micros).alias("_first"), F.max(micros).alias("_last")))
    by_user = Window.partitionBy(user_col).orderBy("_chunk")
    starts = F.when(F.lag("_last").over(by_user).isNull(), 1).when(
        F.col("_first") - F.lag("_last").over(by_user) > F.lit(gap_us), 1).otherwise(0)
    running = Window.partitionBy(user_col).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (summary.withColumn("_start", starts)
                   .withColumn("_session_no", F.sum("_start").over(running))
                   .select(user_col, "_chunk", "_session_no"))


def sessionize(df: DataFrame, time_threshold: float = 30, time_unit: str = "minutes",
               user_col: str = "user_id", time_col: str = "timestamp",
               out_col: str = "session_id") -> DataFrame:
    """Add ``out_col`` (replacing any column of that name) to every row."""
    gap_us = threshold_micros(time_threshold, time_unit)
    return sessionize_chunks(with_chunk(df, gap_us, time_col), gap_us, user_col, time_col, out_col)


def sessionize_chunks(df: DataFrame, gap_us: int, user_col: str = "user_id", time_col: str = "timestamp",
                      out_col: str = "session_id") -> DataFrame:
    """:func:`sessionize` for rows that have their ``_chunk`` already (see
    :func:`with_chunk`), which is dropped.  Rows that are already shuffled by
    user and chunk stay where they are."""
    base = df.drop(out_col)
    joined = base.join(session_chunks(base, user_col, time_col, gap_us), [user_col, "_chunk"], "left")
    sid = F.concat(F.col(user_col).cast("string"), F.lit("_"), F.col("_session_no").cast("string"))
    return joined.withColumn(out_col, sid).drop("_chunk", "_session_no")


def session_summary(prepared: DataFrame, user_col: str = "user_id", time_col: str = "timestamp",
                    session_col: str = "session_id") -> DataFrame:
    """One row per session: span, size, distinct products, purchase flag."""
    t = F.col(time_col)
    out = prepared.where(F.col(session_col).isNotNull()).groupBy(session_col).agg(
        F.first(user_col).alias(user_col),
        F.min(t).alias("session_start"),
        F.max(t).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("product_id").alias("products"),
        F.max(F.col("event_type") == F.lit("purchase")).alias("purchased"))
    duration = F.timestamp_diff("SECOND", F.col("session_start"), F.col("session_end"))
    return out.select(session_col, user_col, "session_start", "session_end",
                      duration.cast("long").alias("duration_seconds"), "events", "products",
                      F.coalesce(F.col("purchased"), F.lit(False)).alias("purchased"))
