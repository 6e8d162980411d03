"""Named anomaly queries: user features, price outliers, fraud rules, the
isolation forest, gap-filled counts and rolling bands."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import anomaly as an
from ..operators import forest as fo
from ..operators import timeseries as ts
from ..session import materialize, results_folder
from ..sources.sinks import read_csv_result, write_table
from .event_queries import PREPARED_EVENTS_SQL
from .inputs import prepared_events

log = logging.getLogger("eventlens")

FOREST_FEATURES = ("total_events", "total_sessions", "events_per_session")
FOREST_CONTAMINATION = 0.05

USER_ACTIVITY_FEATURES_SQL = f"""
SELECT user_id, count(event_type) AS total_events, count(DISTINCT session_id) AS total_sessions,
       count(event_type)::DOUBLE / count(DISTINCT session_id)::DOUBLE AS events_per_session,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))), 0) AS DOUBLE) AS total_spending,
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) / count(price) AS avg_spending,
       max(price) AS max_spending
FROM ({PREPARED_EVENTS_SQL}) GROUP BY user_id
"""


def _price_stats_sql(events: str) -> str:
    return f"""
SELECT s / n AS mean, CASE WHEN n > 1 THEN sqrt(greatest((ss - s * (s / n)) / (n - 1), 0.0)) END AS sd
FROM (SELECT count(price) AS n, CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS s,
             CAST(sum(CAST(price AS DECIMAL(18,2)) * CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS ss
      FROM {events})
"""


PRICE_ZSCORE_OUTLIERS_SQL = f"""
WITH p AS ({PREPARED_EVENTS_SQL}), st AS ({_price_stats_sql("p")})
SELECT user_id, timestamp, event_type, product_id, session_id, price,
       CASE WHEN price < mean - 3.0 * sd THEN 'too_low' ELSE 'too_high' END AS anomaly_type,
       abs(price - mean) / sd AS deviation
FROM p, st WHERE sd > 0 AND (price < mean - 3.0 * sd OR price > mean + 3.0 * sd)
"""

FRAUD_RULE_FLAGS_SQL = f"""
WITH p AS ({PREPARED_EVENTS_SQL}), st AS ({_price_stats_sql("p")}),
u AS (SELECT user_id, count(event_type) AS ev, count(*) AS n_rows, min(event_type) AS tmin, max(event_type) AS tmax,
             count(*) FILTER (WHERE hour BETWEEN 0 AND 5) AS night, max(price) AS mp
      FROM p GROUP BY user_id),
f AS (SELECT user_id, ev, list_filter([
        CASE WHEN ev > 100 THEN 'high_frequency' END,
        CASE WHEN tmin = tmax AND ev > 20 THEN 'low_diversity' END,
        CASE WHEN night::DOUBLE / n_rows::DOUBLE > 0.8 THEN 'night_activity' END,
        CASE WHEN mp > mean + 4.0 * sd THEN 'high_value_transaction' END], lambda x: x IS NOT NULL) AS names
      FROM u, st)
SELECT user_id, array_to_string(names, ', ') AS flags, ev AS total_events, CAST(len(names) AS INTEGER) AS risk_score
FROM f WHERE len(names) > 0
"""

TOP_SUSPICIOUS_USERS_SQL = f"SELECT * FROM ({FRAUD_RULE_FLAGS_SQL}) ORDER BY risk_score DESC, user_id LIMIT 5"

TOP_PRICE_OUTLIERS_SQL = f"""
SELECT user_id, price, anomaly_type, deviation FROM ({PRICE_ZSCORE_OUTLIERS_SQL})
ORDER BY deviation DESC, user_id, timestamp, product_id LIMIT 5
"""


def _gap_filled_sql(label: str, step: str) -> str:
    return f"""
WITH c AS (SELECT {label} AS ts, count(*) AS n FROM ({PREPARED_EVENTS_SQL}) GROUP BY 1),
s AS (SELECT unnest(generate_series(min(ts), max(ts), {step})) AS timestamp FROM c)
SELECT s.timestamp, coalesce(c.n, 0) AS count FROM s LEFT JOIN c ON c.ts = s.timestamp
"""


GAP_FILLED_DAILY_COUNTS_SQL = _gap_filled_sql("CAST(CAST(timestamp AS DATE) AS TIMESTAMP)", "INTERVAL 1 DAY")
GAP_FILLED_HOURLY_COUNTS_SQL = _gap_filled_sql("date_trunc('hour', timestamp)", "INTERVAL 1 HOUR")
WEEKLY_EVENT_COUNTS_SQL = _gap_filled_sql(
    "CAST(CAST(timestamp AS DATE) - CAST(isodow(timestamp) - 1 AS INTEGER) + 6 AS TIMESTAMP)", "INTERVAL 7 DAY")


def _band_sql(frame: str) -> str:
    return f"""
WITH c AS ({GAP_FILLED_DAILY_COUNTS_SQL}),
w AS (SELECT timestamp, count, count(*) OVER f AS k, sum(count::DOUBLE) OVER f AS s,
             sum(count::DOUBLE * count::DOUBLE) OVER f AS ss
      FROM c WINDOW f AS (ORDER BY timestamp ROWS BETWEEN {frame})),
b AS (SELECT timestamp, count, CASE WHEN k = 7 THEN s / k END AS rolling_mean,
             CASE WHEN k = 7 THEN sqrt(greatest((ss - s * (s / k)) / (k - 1), 0.0)) END AS rolling_std FROM w),
d AS (SELECT *, rolling_mean - 3.0 * rolling_std AS lower_bound, rolling_mean + 3.0 * rolling_std AS upper_bound
      FROM b)
SELECT timestamp, count, rolling_mean, rolling_std, lower_bound, upper_bound, true AS is_anomaly,
       CASE WHEN rolling_std > 0 THEN (count - rolling_mean) / rolling_std END AS deviation
FROM d WHERE count < lower_bound OR count > upper_bound
"""


ROLLING_BAND_ANOMALIES_SQL = _band_sql("6 PRECEDING AND CURRENT ROW")
ROLLING_BAND_LAGGED_SQL = _band_sql("7 PRECEDING AND 1 PRECEDING")
TOP_ANOMALOUS_PERIODS_SQL = f"""
SELECT timestamp, count, rolling_mean, deviation FROM ({ROLLING_BAND_LAGGED_SQL})
ORDER BY deviation DESC NULLS LAST, timestamp LIMIT 5
"""


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return an.user_activity_features(prepared_events(spark, folder))


def user_activity_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user events, sessions, events per session and spending."""
    return _features(spark, folder)


def price_zscore_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows priced more than three sample deviations from the mean."""
    columns = ["user_id", "timestamp", "event_type", "product_id", "session_id", "price"]
    out = an.zscore_outliers(materialize(prepared_events(spark, folder).select(*columns)), "price", 3.0)
    return out.select(*columns, "anomaly_type", "deviation")


def fraud_rule_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Users breaking the fixed fraud rules, highest risk first."""
    # The price cut-off and the per-user rules both read the prepared events.
    return an.fraud_rule_flags(materialize(prepared_events(spark, folder).select("user_id", "event_type", "hour", "price")))


def top_suspicious_users(spark: SparkSession, folder: str) -> DataFrame:
    """The five users with the highest fraud risk score."""
    return an.top_by(fraud_rule_flags(spark, folder), [F.desc("risk_score"), F.asc("user_id")], 5)


def top_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """The five price outliers furthest from the mean price."""
    top = an.top_by(price_zscore_outliers(spark, folder),
                    [F.desc("deviation"), F.asc("user_id"), F.asc("timestamp"), F.asc("product_id")], 5)
    return top.select("user_id", "price", "anomaly_type", "deviation")


def _forest(spark: SparkSession, folder: str):
    features = materialize(_features(spark, folder))
    outliers, scored = fo.isolation_forest_outliers(features, FOREST_FEATURES, FOREST_CONTAMINATION)
    return features, outliers, scored


def isolation_forest_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Users isolated by a 100-tree forest, the 5% most anomalous."""
    return _forest(spark, folder)[1]


def forest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Users scored, outliers found, their share and the features used."""
    features, outliers, scored = _forest(spark, folder)
    used = [c for c in FOREST_FEATURES if c in features.columns]
    return fo.forest_summary(scored, outliers, used)


def all_flagged_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users flagged by the fraud rules or the forest."""
    fraud = fraud_rule_flags(spark, folder).select("user_id")
    forest_users = isolation_forest_outliers(spark, folder).select("user_id")
    return fraud.unionByName(forest_users).distinct()


def gap_filled_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per day from the first to the last active day."""
    return ts.gap_filled_counts(prepared_events(spark, folder), "day")


def gap_filled_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per clock hour from the first to the last active hour."""
    return ts.gap_filled_counts(prepared_events(spark, folder), "hour")


def weekly_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per Monday-to-Sunday week, labelled by the Sunday."""
    return ts.gap_filled_counts(prepared_events(spark, folder), "week")


def rolling_band_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Days outside a 7-day band that includes the day itself (a value
    inside its own window is never more than about 2.27 deviations away, so
    this is empty at 3 deviations)."""
    return ts.band_anomalies(gap_filled_daily_counts(spark, folder), 7, 3.0, include_current=True)


def rolling_band_lagged(spark: SparkSession, folder: str) -> DataFrame:
    """Days outside the band of the seven preceding days."""
    return ts.band_anomalies(gap_filled_daily_counts(spark, folder), 7, 3.0, include_current=False)


def top_anomalous_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The five anomalous days with the largest signed deviation."""
    top = an.top_by(rolling_band_lagged(spark, folder), [F.desc_nulls_last("deviation"), F.asc("timestamp")], 5)
    return top.select("timestamp", "count", "rolling_mean", "deviation")


def anomaly_scan_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Whole anomaly step on prepared events: fraud-rule users, price
    outliers, forest outliers and anomalous days, each written as a result
    table only when non-empty.  Returns one row per table with its row count
    and whether it was written."""
    root = output or results_folder(spark, "anomalies")
    prepared = materialize(prepared_events(spark, folder))
    features = materialize(an.user_activity_features(prepared))
    outliers, _ = fo.isolation_forest_outliers(features, FOREST_FEATURES, FOREST_CONTAMINATION)
    tables = {
        "suspicious_users": an.fraud_rule_flags(prepared, user_features=None),
        "price_anomalies": an.zscore_outliers(prepared).select(
            "user_id", "timestamp", "event_type", "product_id", "session_id", "price", "anomaly_type", "deviation"),
        "forest_outliers": outliers,
        "anomalous_days": ts.band_anomalies(ts.gap_filled_counts(prepared, "day"), 7, 3.0, include_current=False),
    }
    rows = []
    for name, table in tables.items():
        written = write_table(table, f"{root}/{name}", skip_empty=True)
        count = read_csv_result(spark, f"{root}/{name}", table.schema).count() if written else 0
        log.info("%s: %d rows%s", name, count, "" if written else " (nothing written)")
        rows.append((name, count, written))
    return spark.createDataFrame(rows, "table string, rows long, written boolean")
