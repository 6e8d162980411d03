"""Named revenue queries over the order history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import revenue as rv
from ..session import materialize, results_folder
from ..sources import tables
from ..sources.sinks import read_table, write_table

ORDERS_IN_USD_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT currency, published_at, arg_max(usd_per_unit, rate_id) AS rate FROM exchange_rates
      GROUP BY currency, published_at)
SELECT o.*, CASE WHEN isnan(o.revenue) THEN NULL WHEN o.currency = 'USD' THEN o.revenue ELSE o.revenue * r.rate END AS usd
FROM o ASOF LEFT JOIN r ON o.currency = r.currency AND o.placed_at >= r.published_at
"""

QUARTERLY_REVENUE_SQL = f"""
WITH v AS (SELECT *, CAST(date_trunc('quarter', placed_at) AS DATE) AS q FROM ({ORDERS_IN_USD_SQL})),
quarters AS (SELECT CAST(unnest(generate_series(min(q)::TIMESTAMP, max(q)::TIMESTAMP, INTERVAL 3 MONTH)) AS DATE) AS q
             FROM v)
SELECT quarters.q AS quarter_start, count(order_id) AS orders, count(DISTINCT user_id) AS buyers,
       coalesce(sum(usd), 0.0) AS gross_usd, coalesce(sum(usd) FILTER (status = 'completed'), 0.0) AS net_usd,
       count(order_id) - count(usd) AS unvalued_orders
FROM quarters LEFT JOIN v USING (q) GROUP BY quarters.q
"""

CHANNEL_VALUE_SQL = f"""
WITH b AS (SELECT user_id, count(*) AS n, sum(usd) FILTER (status = 'completed') AS net, min(placed_at) AS first_order
           FROM ({ORDERS_IN_USD_SQL}) GROUP BY user_id)
SELECT u.channel, count(u.user_id) AS accounts, count(b.user_id) AS buyers, CAST(coalesce(sum(n), 0) AS BIGINT) AS orders,
       coalesce(sum(net), 0.0) AS net_usd, coalesce(sum(net), 0.0) / nullif(count(b.user_id), 0) AS net_usd_per_buyer,
       median(date_diff('microsecond', signed_up_at, first_order) / 86400000000.0) AS median_days_to_first_order
FROM shop_users u FULL JOIN b ON u.user_id = b.user_id GROUP BY u.channel
"""

COHORT_REVENUE_BY_CURRENCY_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
c AS (SELECT user_id, strftime(min(placed_at), '%Y-%m') AS cohort FROM o GROUP BY user_id)
SELECT cohort, currency, count(DISTINCT user_id) AS total_users, count(*) AS total_events,
       coalesce(sum(revenue) FILTER (NOT isnan(revenue)), 0.0) AS total_revenue,
       coalesce(sum(revenue) FILTER (NOT isnan(revenue)), 0.0) / count(DISTINCT user_id) AS avg_revenue_per_user
FROM o JOIN c USING (user_id) GROUP BY cohort, currency
"""


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return rv.distinct_orders(tables.shop_orders(spark, folder))


def _valued_orders(spark: SparkSession, folder: str) -> DataFrame:
    return rv.orders_in_usd(_orders(spark, folder), tables.read_table(spark, folder, tables.EXCHANGE_RATES))


def quarterly_revenue_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Orders, buyers and dollar revenue per quarter, written as a table."""
    path = output or results_folder(spark, "quarterly_revenue")
    report = rv.quarterly_revenue(materialize(_valued_orders(spark, folder)))
    write_table(report.coalesce(1), path, fmt="parquet")
    return read_table(spark, path)


def channel_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts, buyers, orders and dollar revenue per acquisition channel."""
    return rv.channel_value(_valued_orders(spark, folder), tables.shop_users(spark, folder))


def cohort_revenue_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue of first-order cohorts, one row per currency."""
    return rv.cohort_revenue_by_currency(_orders(spark, folder))
