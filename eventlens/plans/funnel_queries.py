"""Named funnel queries.

Funnels on cleaned rows match the event type exactly: 'View' or
'purchase ' (with a space) never count as a step.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import funnel as fn
from ..session import results_folder
from ..sources.sinks import write_table
from .event_queries import CLEAN_EVENTS_SQL, PREPARED_EVENTS_SQL
from .inputs import cleaned_events, prepared_events, users

log = logging.getLogger("eventlens")


def _funnel_sql(events_sql: str, time_col: str = "event_time", segment: str | None = None,
                unit: str = "user_id") -> str:
    """DuckDB SQL of the view, cart, purchase funnel over ``events_sql``,
    counting distinct ``unit`` values (users or sessions)."""
    seg_sel = f"{segment} AS segment, " if segment else ""
    seg_grp = f"{segment}, " if segment else ""
    seg_out = "segment, " if segment else ""
    zero = "CASE WHEN segment IS NULL THEN 0 ELSE {x} END" if segment else "{x}"
    return f"""
WITH flags AS (
  SELECT {seg_sel}{unit},
         max(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS s0,
         max(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END) AS s1,
         max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS s2
  FROM ({events_sql}) GROUP BY {seg_grp}{unit}),
counts AS (
  SELECT {seg_out}
         {zero.format(x="count(*) FILTER (WHERE s0 = 1)")} AS u0,
         {zero.format(x="count(*) FILTER (WHERE s0 = 1 AND s1 = 1)")} AS u1,
         {zero.format(x="count(*) FILTER (WHERE s0 = 1 AND s1 = 1 AND s2 = 1)")} AS u2
  FROM flags {"GROUP BY segment" if segment else ""}),
steps AS (
  SELECT {seg_out}'view' AS step, 1 AS step_number, u0 AS users, NULL::BIGINT AS prev FROM counts
  UNION ALL SELECT {seg_out}'cart', 2, u1, u0 FROM counts
  UNION ALL SELECT {seg_out}'purchase', 3, u2, u1 FROM counts),
rated AS (
  SELECT *, CASE WHEN step_number = 1 THEN 100.0 WHEN prev = 0 THEN 0.0
                 ELSE users::DOUBLE / prev::DOUBLE * 100.0 END AS conv FROM steps)
SELECT {seg_out}step, CAST(step_number AS INTEGER) AS step_number, CAST(users AS BIGINT) AS users,
       round_even(conv * 100.0, 0) / 100.0 AS conversion_rate,
       round_even((100.0 - conv) * 100.0, 0) / 100.0 AS drop_off_rate
FROM rated
"""


CONVERSION_FUNNEL_SQL = _funnel_sql(CLEAN_EVENTS_SQL)

FUNNEL_REPORT_SQL = _funnel_sql(PREPARED_EVENTS_SQL, "timestamp")

SESSION_FUNNEL_SQL = (f"SELECT step, step_number, users AS sessions, conversion_rate, drop_off_rate "
                      f"FROM ({_funnel_sql(PREPARED_EVENTS_SQL, 'timestamp', unit='session_id')})")

CRITICAL_DROP_OFFS_SQL = f"""
SELECT step, step_number, drop_off_rate, CASE WHEN drop_off_rate >= 40 THEN 'High' ELSE 'Medium' END AS severity
FROM ({CONVERSION_FUNNEL_SQL}) WHERE drop_off_rate >= 20
"""

SEGMENT_FUNNEL_BY_BRAND_SQL = _funnel_sql(CLEAN_EVENTS_SQL, segment="brand")

SEGMENT_FUNNEL_BY_CHANNEL_SQL = _funnel_sql(
    f"SELECT e.*, u.channel FROM ({CLEAN_EVENTS_SQL}) e LEFT JOIN shop_users u USING (user_id)", segment="channel")

TIME_TO_CONVERSION_SQL = f"""
WITH per_user AS (
  SELECT user_id,
         min(CASE WHEN event_type = 'view' THEN epoch_us(event_time) END) AS first_us,
         max(CASE WHEN event_type = 'purchase' THEN epoch_us(event_time) END) AS last_us
  FROM ({CLEAN_EVENTS_SQL}) GROUP BY user_id),
hours AS (SELECT (last_us - first_us) / 3600000000.0 AS h FROM per_user
          WHERE first_us IS NOT NULL AND last_us IS NOT NULL)
SELECT avg(h) AS mean_hours, quantile_cont(h, 0.5) AS median_hours, min(h) AS min_hours, max(h) AS max_hours,
       stddev_samp(h) AS std_hours
FROM hours HAVING count(*) > 0
"""


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """View, cart, purchase funnel over cleaned events."""
    return fn.conversion_funnel(cleaned_events(spark, folder))


def critical_drop_offs(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel steps whose drop-off reaches 20% (High from 40%)."""
    return fn.critical_drop_offs(conversion_funnel(spark, folder))


def approx_funnel_users(spark: SparkSession, folder: str) -> DataFrame:
    """The funnel with users per step estimated from daily sketches."""
    return fn.approx_conversion_funnel(cleaned_events(spark, folder, spread=True), F.to_date("event_time"))


def segment_funnel_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """The funnel within each brand seen on cleaned events."""
    return fn.segment_funnel(cleaned_events(spark, folder), "brand")


def segment_funnel_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """The funnel per acquisition channel of each user's account profile."""
    return fn.segment_funnel_by_user_attribute(cleaned_events(spark, folder), users(spark, folder), "channel")


def time_to_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from first view to last purchase, summarised over converters."""
    return fn.time_to_conversion(cleaned_events(spark, folder), time_col="event_time")


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """View, cart, purchase funnel counted over 30-minute sessions: a
    session reaches a step when it holds every step up to it.  Where the
    user funnel asks who converts at all, this asks how often a visit does."""
    return fn.conversion_funnel(prepared_events(spark, folder), user_col="session_id").withColumnRenamed(
        "users", "sessions")


def funnel_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Funnel job on prepared events: writes the funnel table (replacing an
    earlier one), logs the critical drop-offs, returns the funnel rows."""
    funnel = fn.conversion_funnel(prepared_events(spark, folder)).cache()
    path = output or results_folder(spark, "funnel")
    write_table(funnel.orderBy("step_number").coalesce(1), path)
    for row in fn.critical_drop_offs(funnel).collect():
        log.info("critical drop-off at %s: %.2f%% (%s)", row["step"], row["drop_off_rate"], row["severity"])
    return funnel
