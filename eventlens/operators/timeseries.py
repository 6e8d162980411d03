"""Gap-filled event counts per time bucket and rolling-band anomalies.

Counting per bucket is an aggregate combined map-side.  The spine of all
buckets from the first to the last is generated from the two end points,
so its size depends on the time span, not on the number of events; the
rolling statistics run over that spine.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (MICROS_PER_HOUR, day_start, epoch_micros, micros_to_ntz, truncate_ntz,
                                 week_ending_sunday)

BUCKETS = {
    "minute": (lambda c: truncate_ntz(c, MICROS_PER_MINUTE), "INTERVAL 1 MINUTE"),
    "hour": (lambda c: truncate_ntz(c, MICROS_PER_HOUR), "INTERVAL 1 HOUR"),
    "day": (day_start, "INTERVAL 1 DAY"),
    "week": (week_ending_sunday, "INTERVAL 7 DAYS"),
}

# Frequency strings: a multiple of a fixed unit ("h", "D") is anchored at
# midnight of the first day; "W" is Monday-Sunday labelled by the Sunday;
# "MS" and "ME" are calendar months labelled by their first or last day, "QS"
# and "QE" calendar quarters.
MICROS_PER_MINUTE = MICROS_PER_HOUR // 60
FIXED_UNITS = {"min": MICROS_PER_MINUTE, "h": MICROS_PER_HOUR, "H": MICROS_PER_HOUR, "D": 24 * MICROS_PER_HOUR}
FREQUENCY = re.compile(r"^(\d*)(min|h|H|D|W|MS|ME|QS|QE)$")


def gap_filled_counts(events: DataFrame, bucket: str = "day", time_col: str = "timestamp") -> DataFrame:
    """Events per bucket from the first to the last bucket, empty buckets 0;
    no rows for empty input.

    ``bucket`` is ``minute``, ``hour``, ``day`` or ``week``, or a frequency string:
    ``3D``, ``6h`` (fixed widths from midnight of the first day), ``W``
    (weeks labelled by their Sunday), ``MS`` or ``ME`` (months labelled by
    their first or last day), ``QS`` or ``QE`` (quarters, likewise).
    """
    if bucket in BUCKETS:
        label, step = BUCKETS[bucket]
        return _gap_fill(events, time_col, label, F.expr(step))
    match = FREQUENCY.match(bucket)
    if not match:
        raise ValueError(f"unsupported bucket {bucket!r}")
    count = int(match.group(1) or 1)
    unit = match.group(2)
    if unit == "W":
        if count != 1:
            raise ValueError("only single weeks are supported")
        return _gap_fill(events, time_col, week_ending_sunday, F.expr("INTERVAL 7 DAYS"))
    if unit in ("MS", "ME", "QS", "QE"):
        if count != 1:
            raise ValueError("only single months and quarters are supported")
        return _month_gap_fill(events, time_col, 1 if unit[0] == "M" else 3, unit[1] == "E")
    width = count * FIXED_UNITS[unit]
    origin = events.agg(F.min(day_start(time_col))).scalar()
    work = events.withColumn("_origin", origin)

    def label(c):
        offset = epoch_micros(c) - epoch_micros("_origin")
        return micros_to_ntz(epoch_micros("_origin") + F.floor(offset / F.lit(width)) * F.lit(width))
    return _gap_fill(work, time_col, label, F.make_dt_interval(secs=F.lit(width / 1_000_000.0)))


def _gap_fill(events: DataFrame, time_col: str, label, step) -> DataFrame:
    counts = (events.where(F.col(time_col).isNotNull())
                    .groupBy(label(F.col(time_col)).alias("timestamp"))
                    .agg(F.count(F.lit(1)).alias("count")))
    ends = counts.agg(F.min("timestamp").alias("_a"), F.max("timestamp").alias("_b")).where(F.col("_a").isNotNull())
    spine = ends.select(F.explode(F.sequence("_a", "_b", step)).alias("timestamp"))
    return (spine.join(counts, "timestamp", "left")
                 .select("timestamp", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
                 .orderBy("timestamp"))


def _month_gap_fill(events: DataFrame, time_col: str, months_wide: int, end: bool) -> DataFrame:
    first_day = F.trunc(F.to_date(F.col(time_col)), "month" if months_wide == 1 else "quarter")
    counts = (events.where(F.col(time_col).isNotNull())
                    .groupBy(first_day.cast("timestamp_ntz").alias("_month"))
                    .agg(F.count(F.lit(1)).alias("count")))
    ends = counts.agg(F.min("_month").alias("_a"), F.max("_month").alias("_b")).where(F.col("_a").isNotNull())
    months = F.transform(F.sequence(F.to_date("_a"), F.to_date("_b"), F.expr(f"INTERVAL {months_wide} MONTHS")),
                         lambda d: d.cast("timestamp_ntz"))
    spine = ends.select(F.explode(months).alias("_month"))
    filled = spine.join(counts, "_month", "left")
    label = (F.last_day(F.add_months(F.to_date("_month"), months_wide - 1)).cast("timestamp_ntz") if end else F.col("_month"))
    return filled.select(label.alias("timestamp"), F.coalesce("count", F.lit(0)).cast("long").alias("count")) \
                 .orderBy("timestamp")


def rolling_band(counts: DataFrame, window: int = 7, sigmas: float = 3.0,
                 include_current: bool = True) -> DataFrame:
    """Rolling mean and sample deviation of ``count`` over ``window``
    buckets, either ending at the bucket itself or just before it, with
    bounds mean +- ``sigmas`` x deviation and the signed deviation.

    Statistics are null until the frame is full.  Counts are integers, so
    the frame sums are exact and the results do not depend on evaluation
    order.
    """
    lo, hi = (-(window - 1), 0) if include_current else (-window, -1)
    frame = Window.orderBy("timestamp").rowsBetween(lo, hi)
    c = F.col("count").cast("double")
    n = F.count(c).over(frame)
    s = F.sum(c).over(frame)
    ss = F.sum(c * c).over(frame)
    full = n == F.lit(window)
    mean = F.when(full, s / n)
    var = F.greatest((ss - s * (s / n)) / (n - 1), F.lit(0.0))
    sd = F.when(full, F.sqrt(var))
    out = counts.withColumns({"rolling_mean": mean, "rolling_std": sd})
    out = out.withColumns({
        "lower_bound": F.col("rolling_mean") - F.lit(sigmas) * F.col("rolling_std"),
        "upper_bound": F.col("rolling_mean") + F.lit(sigmas) * F.col("rolling_std"),
    })
    outside = (c < F.col("lower_bound")) | (c > F.col("upper_bound"))
    deviation = F.when(F.col("rolling_std") > 0, (c - F.col("rolling_mean")) / F.col("rolling_std"))
    return out.withColumns({"is_anomaly": F.coalesce(outside, F.lit(False)), "deviation": deviation})


def band_anomalies(counts: DataFrame, window: int = 7, sigmas: float = 3.0,
                   include_current: bool = True) -> DataFrame:
    """Buckets whose count lies strictly outside the rolling band."""
    band = rolling_band(counts, window, sigmas, include_current)
    return band.where("is_anomaly").select(
        "timestamp", "count", "rolling_mean", "rolling_std", "lower_bound", "upper_bound", "is_anomaly", "deviation")


def daily_peaks(minutes: DataFrame) -> DataFrame:
    """Per calendar date of a gap-filled minute series: its minutes and events,
    the busiest minute (the earliest on ties) and the silent minutes, with the
    most in a row.  A silence across midnight counts on both dates apart.

    All windows run within one date, which has at most 1,440 rows."""
    number = F.floor(epoch_micros("timestamp") / F.lit(MICROS_PER_MINUTE))
    so_far = Window.partitionBy("date").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    busy = F.col("count") > 0
    work = minutes.withColumn("date", F.to_date("timestamp")).withColumn("_minute", number)
    last_busy = F.coalesce(F.max(F.when(busy, F.col("_minute"))).over(so_far), F.min("_minute").over(so_far) - 1)
    work = work.withColumn("_silence", F.col("_minute") - last_busy)
    return work.groupBy("date").agg(
        F.count(F.lit(1)).alias("minutes"), F.sum("count").alias("events"), F.max("count").alias("peak_events"),
        F.max_by(F.when(busy, F.col("timestamp")), F.struct(F.col("count"), -F.col("_minute"))).alias("peak_minute"),
        F.count_if(~busy).alias("silent_minutes"), F.max("_silence").alias("longest_silence")).orderBy("date")
