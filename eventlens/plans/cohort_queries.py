"""Named cohort and retention queries over events and the order history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohort as ch
from ..session import results_folder
from ..sources.sinks import write_table
from .event_queries import PREPARED_EVENTS_SQL
from .inputs import order_events, prepared_events

log = logging.getLogger("eventlens")


def _cells_sql(events_sql: str) -> str:
    """DuckDB SQL of retention cells over rows with user_id and timestamp."""
    return f"""
WITH months AS (
  SELECT DISTINCT user_id, year(timestamp) * 12 + month(timestamp) - 1 AS m FROM ({events_sql})
  WHERE timestamp IS NOT NULL),
tagged AS (SELECT user_id, m, min(m) OVER (PARTITION BY user_id) AS cm FROM months),
cells AS (SELECT cm, m - cm AS period_number, count(*) AS users FROM tagged GROUP BY cm, m - cm),
sized AS (SELECT *, max(CASE WHEN period_number = 0 THEN users END) OVER (PARTITION BY cm) AS cohort_size FROM cells)
SELECT printf('%04d-%02d', cm // 12, cm % 12 + 1) AS cohort_period, CAST(period_number AS INTEGER) AS period_number,
       CAST(users AS BIGINT) AS users, CAST(cohort_size AS BIGINT) AS cohort_size,
       round_even(users::DOUBLE / cohort_size::DOUBLE * 100.0 * 100.0, 0) / 100.0 AS retention_rate
FROM sized
"""


def _zero_filled_sql(cells_sql: str) -> str:
    return f"""
WITH cells AS ({cells_sql}),
cohorts AS (SELECT DISTINCT cohort_period FROM cells),
periods AS (SELECT DISTINCT period_number FROM cells)
SELECT c.cohort_period, p.period_number, coalesce(x.retention_rate, 0.0) AS retention_rate
FROM cohorts c CROSS JOIN periods p
LEFT JOIN cells x ON x.cohort_period = c.cohort_period AND x.period_number = p.period_number
"""


ORDER_EVENTS_SQL = "SELECT user_id, placed_at AS timestamp, revenue FROM (SELECT DISTINCT * FROM shop_orders)"

COHORT_ASSIGNMENT_SQL = f"""
SELECT user_id, min(timestamp) AS cohort_date, strftime(min(timestamp), '%Y-%m') AS cohort_period
FROM ({PREPARED_EVENTS_SQL}) GROUP BY user_id
"""

RETENTION_CELLS_SQL = _cells_sql(PREPARED_EVENTS_SQL)

RETENTION_MATRIX_SQL = f"""
WITH cells AS ({RETENTION_CELLS_SQL}),
cohorts AS (SELECT DISTINCT cohort_period FROM cells),
grid AS (SELECT cohort_period,
                CAST(unnest(range(0, (SELECT max(period_number) FROM cells) + 1)) AS INTEGER) AS period_number
         FROM cohorts)
SELECT g.cohort_period, list(coalesce(x.retention_rate, 0.0) ORDER BY g.period_number) AS retention
FROM grid g LEFT JOIN cells x USING (cohort_period, period_number)
GROUP BY g.cohort_period
"""

RETENTION_REPORT_SQL = _zero_filled_sql(RETENTION_CELLS_SQL)

ORDER_COHORT_RETENTION_SQL = _zero_filled_sql(_cells_sql(ORDER_EVENTS_SQL))

BEST_WORST_COHORT_SQL = f"""
WITH m AS (SELECT cohort_period, retention[2] AS r FROM ({RETENTION_MATRIX_SQL}) WHERE len(retention) > 1)
SELECT (SELECT cohort_period FROM m ORDER BY r DESC, cohort_period LIMIT 1) AS best_cohort,
       (SELECT max(r) FROM m) AS best_retention_month_1,
       (SELECT cohort_period FROM m ORDER BY r ASC, cohort_period LIMIT 1) AS worst_cohort,
       (SELECT min(r) FROM m) AS worst_retention_month_1
"""

AVERAGE_RETENTION_CURVE_SQL = f"""
WITH m AS ({RETENTION_MATRIX_SQL}),
u AS (SELECT cohort_period, CAST(generate_subscripts(retention, 1) - 1 AS INTEGER) AS period_number,
             unnest(retention) AS rate FROM m)
SELECT period_number, avg(rate) AS avg_retention FROM u WHERE period_number < 6 GROUP BY period_number
"""

COHORT_BEHAVIOUR_SQL = f"""
WITH p AS ({PREPARED_EVENTS_SQL}),
c AS (SELECT user_id, strftime(min(timestamp), '%Y-%m') AS cohort FROM p GROUP BY user_id)
SELECT c.cohort, count(DISTINCT p.user_id) AS total_users, count(*) AS total_events,
       count(*)::DOUBLE / count(DISTINCT p.user_id) AS avg_events_per_user,
       count(p.session_id)::DOUBLE / count(DISTINCT p.session_id) AS avg_session_length
FROM p JOIN c USING (user_id) GROUP BY c.cohort
"""

ORDER_COHORT_REVENUE_SQL = f"""
WITH o AS ({ORDER_EVENTS_SQL}),
flagged AS (
  SELECT *, CASE WHEN lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) IS NULL
                   OR timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS s FROM o),
sess AS (SELECT *, CAST(user_id AS VARCHAR) || '_' || CAST(sum(s) OVER (PARTITION BY user_id ORDER BY timestamp
                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS VARCHAR) AS session_id FROM flagged),
c AS (SELECT user_id, strftime(min(timestamp), '%Y-%m') AS cohort FROM o GROUP BY user_id)
SELECT c.cohort, count(DISTINCT s.user_id) AS total_users, count(*) AS total_events,
       count(*)::DOUBLE / count(DISTINCT s.user_id) AS avg_events_per_user,
       count(s.session_id)::DOUBLE / count(DISTINCT s.session_id) AS avg_session_length,
       CAST(coalesce(sum(CAST(s.revenue AS DECIMAL(38,2))), 0) AS DOUBLE) AS total_revenue,
       CAST(coalesce(sum(CAST(s.revenue AS DECIMAL(38,2))), 0) AS DOUBLE) / count(DISTINCT s.user_id) AS avg_revenue_per_user
FROM sess s JOIN c USING (user_id) GROUP BY c.cohort
"""


def cohort_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's first event time and its calendar month."""
    return ch.cohort_assignment(prepared_events(spark, folder))


def retention_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Active users, cohort size and retention per cohort and month offset."""
    return ch.retention_cells(prepared_events(spark, folder))


def retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """One zero-filled retention array per cohort."""
    return ch.retention_matrix(retention_cells(spark, folder))


def best_worst_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Cohorts with the highest and lowest month-1 retention."""
    return ch.best_worst_cohort(retention_matrix(spark, folder))


def average_retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Mean retention over cohorts for each of the first six months."""
    return ch.average_retention_curve(retention_matrix(spark, folder))


def cohort_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    """Users, events, events per user and events per session per cohort."""
    events = prepared_events(spark, folder)
    return ch.cohort_behaviour(events, ch.cohort_assignment(events))


def order_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled monthly buyer retention by first-order cohort."""
    return ch.zero_filled_retention(ch.retention_cells(order_events(spark, folder)))


def order_cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, sessions and revenue per first-order cohort."""
    return ch.order_cohort_revenue(order_events(spark, folder))


def retention_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Cohort job: writes the retention matrix with one column per period
    (replacing an earlier one), logs best and worst cohorts, and returns the
    zero-filled cells."""
    cells = ch.retention_cells(prepared_events(spark, folder)).cache()
    matrix = ch.retention_matrix(cells)
    width = matrix.agg(F.max(F.size("retention"))).first()[0] or 0
    wide = matrix.select("cohort_period", *[F.col("retention")[i].alias(f"period_{i}") for i in range(width)])
    write_table(wide.coalesce(1), output or results_folder(spark, "retention_matrix"))
    best = ch.best_worst_cohort(matrix).first()
    if best is not None and best["best_cohort"] is not None:
        log.info("best cohort %s (%.2f%%), worst cohort %s (%.2f%%)", best["best_cohort"],
                 best["best_retention_month_1"], best["worst_cohort"], best["worst_retention_month_1"])
    return ch.zero_filled_retention(cells)
