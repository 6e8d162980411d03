"""Named queries over the event log: cleaning, calendar fields, sessions and
activity summaries.

Every ``*_SQL`` constant states in DuckDB SQL what the query beside it
returns, over views named after the tables; the tests compare both.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import day_start
from ..operators import cleaning
from ..operators.carts import abandoned_carts
from ..operators.cleaning import calendar_features
from ..operators.preparation import PREPARED_COLUMNS
from ..operators.sessions import session_summary as summarise_sessions
from ..operators.sessions import sessionize
from ..operators.timeseries import daily_peaks, gap_filled_counts
from ..session import results_folder
from ..sources.sinks import read_table, write_table
from .inputs import cleaned_events, prepared_events, raw_events, users

log = logging.getLogger("eventlens")

RAW_COLUMNS = ("event_time", "event_type", "product_id", "category_id", "category_code", "brand",
               "price", "quantity", "user_id", "user_session", "user_agent", "ingested_at")

CLEAN_CONDITION_SQL = ("user_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL "
                       "AND price IS NOT NULL AND NOT isnan(price) AND price >= 0 "
                       "AND quantity IS NOT NULL AND quantity > 0")

EXACT_DEDUPE_SQL = "SELECT DISTINCT * FROM shop_events"

REQUIRED_FIELD_FILTER_SQL = ("SELECT * FROM shop_events "
                             "WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL")

VALUE_DOMAIN_FILTER_SQL = ("SELECT * FROM shop_events WHERE price IS NOT NULL AND NOT isnan(price) "
                           "AND price >= 0 AND quantity IS NOT NULL AND quantity > 0")

CLEAN_EVENTS_SQL = f"SELECT * FROM (SELECT DISTINCT * FROM shop_events) WHERE {CLEAN_CONDITION_SQL}"

CALENDAR_FEATURES_SQL = """
SELECT user_id, event_time, CAST(event_time AS DATE) AS date, CAST(hour(event_time) AS INTEGER) AS hour,
       CAST(isodow(event_time) - 1 AS INTEGER) AS day_of_week, CAST(week(event_time) AS INTEGER) AS week,
       CAST(month(event_time) AS INTEGER) AS month
FROM shop_events WHERE event_time IS NOT NULL
"""

SESSIONIZED_CLEAN_EVENTS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
flagged AS (
  SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) IS NULL
                   OR event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS session_start
  FROM clean)
SELECT *, CAST(user_id AS VARCHAR) || '_' ||
          CAST(sum(session_start) OVER (PARTITION BY user_id ORDER BY event_time
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS VARCHAR) AS session_id
FROM flagged
"""

SESSIONIZE_EVENTS_SQL = f"SELECT user_id, event_time, session_id FROM ({SESSIONIZED_CLEAN_EVENTS_SQL})"

PREPARED_EVENTS_SQL = f"""
SELECT event_time AS timestamp, event_type, product_id, category_id, category_code, brand, price, quantity,
       user_id, user_agent, ingested_at, CAST(event_time AS DATE) AS date,
       CAST(hour(event_time) AS INTEGER) AS hour, CAST(isodow(event_time) - 1 AS INTEGER) AS day_of_week,
       CAST(week(event_time) AS INTEGER) AS week, CAST(month(event_time) AS INTEGER) AS month, session_id
FROM ({SESSIONIZED_CLEAN_EVENTS_SQL})
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT date, count(DISTINCT user_id) AS users, count(*) AS events, count(DISTINCT session_id) AS sessions,
       count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS buyers
FROM ({PREPARED_EVENTS_SQL}) GROUP BY date
"""

HOURLY_WEEKDAY_ACTIVITY_SQL = f"""
WITH cells AS (
  SELECT CAST(d AS INTEGER) AS day_of_week, CAST(h AS INTEGER) AS hour
  FROM range(7) t1(d), range(24) t2(h)),
counts AS (
  SELECT day_of_week, hour, count(*) AS events, count(DISTINCT user_id) AS users
  FROM ({PREPARED_EVENTS_SQL}) GROUP BY day_of_week, hour)
SELECT c.day_of_week, c.hour, coalesce(n.events, 0) AS events, coalesce(n.users, 0) AS users
FROM cells c LEFT JOIN counts n USING (day_of_week, hour)
"""

ABANDONED_CART_LIST_SQL = f"""
WITH p AS ({PREPARED_EVENTS_SQL}),
c AS (SELECT *, max(timestamp) OVER (PARTITION BY user_id, product_id) AS latest FROM p
      WHERE event_type IN ('cart', 'remove_from_cart', 'purchase'))
SELECT user_id, product_id, latest AS carted_at, max(price) AS price,
       CAST(floor((epoch_us((SELECT max(timestamp) FROM p)) - epoch_us(latest)) / 3600000000.0) AS BIGINT) AS hours_waiting,
       any_value(channel) AS channel, any_value(marketing_opt_in) AS marketing_opt_in
FROM c LEFT JOIN shop_users USING (user_id) WHERE timestamp = latest
GROUP BY user_id, product_id, latest HAVING bool_and(event_type = 'cart')
"""

TRAFFIC_PEAK_REPORT_SQL = f"""
WITH n AS (SELECT date_trunc('minute', timestamp) AS t, count(*) AS n FROM ({PREPARED_EVENTS_SQL}) GROUP BY t),
spine AS (SELECT unnest(generate_series(min(t), max(t), INTERVAL 1 MINUTE)) AS t FROM n),
m AS (SELECT CAST(t AS DATE) AS date, t, coalesce(n, 0) AS n FROM spine LEFT JOIN n USING (t)),
runs AS (SELECT date, count(*) AS len FROM (
           SELECT date, epoch_us(t) // 60000000 - row_number() OVER (PARTITION BY date ORDER BY t) AS run
           FROM m WHERE n = 0) GROUP BY date, run),
longest AS (SELECT date, max(len) AS len FROM runs GROUP BY date)
SELECT date, count(*) AS minutes, CAST(sum(n) AS BIGINT) AS events, max(n) AS peak_events,
       CASE WHEN max(n) > 0 THEN arg_max(t, n * 10000 - (hour(t) * 60 + minute(t))) END AS peak_minute,
       count(*) FILTER (n = 0) AS silent_minutes, coalesce(any_value(len), 0) AS longest_silence
FROM m LEFT JOIN longest USING (date) GROUP BY date
"""

SESSION_SUMMARY_SQL = f"""
SELECT session_id, any_value(user_id) AS user_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
       CAST(date_diff('second', min(timestamp), max(timestamp)) AS BIGINT) AS duration_seconds,
       count(*) AS events, count(DISTINCT product_id) AS products,
       coalesce(bool_or(event_type = 'purchase'), false) AS purchased
FROM ({PREPARED_EVENTS_SQL}) GROUP BY session_id
"""


def exact_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows with exact repeats (equal in every column) removed."""
    return cleaning.exact_dedupe(raw_events(spark, folder))


def required_field_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows that have a user, an event type and an event time."""
    return cleaning.required_field_filter(raw_events(spark, folder), time_col="event_time")


def value_domain_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows with price >= 0 and quantity > 0."""
    return cleaning.value_domain_filter(raw_events(spark, folder))


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """The standard cleaning; logs the row counts before and after."""
    return cleaning.clean_with_report(raw_events(spark, folder), time_col="event_time")[0]


def calendar_features_query(spark: SparkSession, folder: str) -> DataFrame:
    """Date, hour, weekday (Monday 0), ISO week and month of each event."""
    raw = raw_events(spark, folder).where(F.col("event_time").isNotNull())
    return calendar_features(raw, "event_time").select(
        "user_id", "event_time", "date", "hour", "day_of_week", "week", "month")


def sessionize_events(spark: SparkSession, folder: str) -> DataFrame:
    """Session id of every cleaned event (30-minute inactivity gap)."""
    return sessionize(cleaned_events(spark, folder, spread=True), time_col="event_time").select(
        "user_id", "event_time", "session_id")


def event_preparation(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Prepare the event log and write it as the processed events table.

    The table is written (replacing an earlier run) and read back, so later
    steps start from the stored result rather than recomputing it.
    """
    path = output or results_folder(spark, "processed_events")
    prepared = prepared_events(spark, folder).select(*PREPARED_COLUMNS)
    write_table(prepared, path, fmt="parquet")
    stored = read_table(spark, path)
    summary = stored.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("session_id").alias("sessions")).first()
    log.info("event preparation: %d rows before cleaning, %d after, %d sessions",
             raw_events(spark, folder).count(), summary["rows"], summary["sessions"])
    return stored


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar day: active users, events, sessions and buyers."""
    p = prepared_events(spark, folder)
    return p.groupBy("date").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(F.when(F.col("event_type") == "purchase", F.col("user_id"))).alias("buyers"))


def approx_daily_users(spark: SparkSession, folder: str, lg_config_k: int = 16) -> DataFrame:
    """Per day: estimated distinct users and exact rows.

    Users are counted with a DataSketches HLL sketch per day: fixed memory
    per day however many events it has, no shuffle of (day, user) pairs, and
    mergeable across days.  Small days stay in the sketch's list mode, which
    counts them exactly; with ``lg_config_k`` 16 the relative standard error
    is about 0.4%.
    """
    p = prepared_events(spark, folder)
    per_day = p.groupBy(day_start("timestamp").alias("timestamp")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("users"),
        F.count(F.lit(1)).alias("rows"))
    return per_day.select("timestamp", F.col("users").cast("long").alias("users"),
                          F.col("rows").cast("long").alias("rows"))


def hourly_weekday_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct users per weekday x hour, all 168 cells."""
    p = prepared_events(spark, folder)
    counts = p.groupBy("day_of_week", "hour").agg(F.count(F.lit(1)).alias("events"),
                                                   F.count_distinct("user_id").alias("users"))
    cells = spark.range(7 * 24).select(F.floor(F.col("id") / 24).cast("int").alias("day_of_week"),
                                      (F.col("id") % 24).cast("int").alias("hour"))
    return (cells.join(counts, ["day_of_week", "hour"], "left")
                 .select("day_of_week", "hour", F.coalesce("events", F.lit(0)).cast("long").alias("events"),
                         F.coalesce("users", F.lit(0)).cast("long").alias("users")))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per 30-minute session."""
    return summarise_sessions(prepared_events(spark, folder))


def abandoned_cart_list(spark: SparkSession, folder: str) -> DataFrame:
    """Products left in the cart, with what a reminder mail needs to know of
    the user.  Users without consent are listed too."""
    profiles = users(spark, folder).select("user_id", "channel", "marketing_opt_in")
    return abandoned_carts(prepared_events(spark, folder)).join(profiles, "user_id", "left")


def traffic_peak_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Busiest minute and silent stretches per day; writes the minute series."""
    path = output or results_folder(spark, "events_per_minute")
    write_table(gap_filled_counts(prepared_events(spark, folder), "minute"), path, fmt="parquet")
    return daily_peaks(read_table(spark, path))
