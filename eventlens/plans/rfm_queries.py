"""Named RFM queries over prepared events and over the order history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rfm
from ..session import materialize, results_folder
from ..sources.sinks import read_table, write_table
from .cohort_queries import ORDER_EVENTS_SQL
from .event_queries import PREPARED_EVENTS_SQL
from .inputs import order_events, prepared_events, users

log = logging.getLogger("eventlens")


def _metrics_sql(events_sql: str, money: str) -> str:
    return f"""
WITH p AS ({events_sql}), ref AS (SELECT max(timestamp) AS t FROM p)
SELECT user_id,
       CAST(floor((epoch_us(any_value(ref.t)) - epoch_us(max(timestamp))) / 86400000000.0) AS BIGINT) AS recency,
       count(*) AS frequency,
       CAST(coalesce(sum(CAST({money} AS DECIMAL(38,2))), 0) AS DOUBLE) AS monetary
FROM p, ref GROUP BY user_id
"""


def _scores_sql(metrics_sql: str) -> str:
    """Quantile bins per metric, dense-rank fallback when edges tie."""
    def score(metric: str, edges: str, rank: str, count: str, reverse: bool) -> str:
        bins = " + ".join(f"CASE WHEN {metric} > {edges}[{i}] THEN 1 ELSE 0 END" for i in range(2, 6))
        bin_expr = f"(1 + {bins})"
        quant = f"(6 - {bin_expr})" if reverse else bin_expr
        dense = (f"CASE WHEN {count} = 1 THEN 3 ELSE 1 + CAST(round_even(({rank} - 1)::DOUBLE / ({count} - 1)::DOUBLE"
                 f" * 4.0, 0) AS INTEGER) END")
        return f"CAST(CASE WHEN len(list_distinct({edges})) < 6 THEN {dense} ELSE {quant} END AS INTEGER)"

    probs = "[0.0, 0.2, 0.4, 0.6, 0.8, 1.0]"
    return f"""
WITH m AS ({metrics_sql}),
e AS (SELECT quantile_cont(recency, {probs}) AS er, quantile_cont(frequency, {probs}) AS ef,
             quantile_cont(monetary, {probs}) AS em FROM m),
ranked AS (SELECT *, dense_rank() OVER (ORDER BY recency) AS dr, dense_rank() OVER (ORDER BY frequency) AS df,
                  dense_rank() OVER (ORDER BY monetary) AS dm FROM m),
counts AS (SELECT max(dr) AS nr, max(df) AS nf, max(dm) AS nm FROM ranked),
scored AS (
  SELECT user_id, recency, frequency, monetary,
         {score("recency", "er", "dr", "nr", True)} AS r_score,
         {score("frequency", "ef", "df", "nf", False)} AS f_score,
         {score("monetary", "em", "dm", "nm", False)} AS m_score
  FROM ranked, e, counts)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score FROM scored
"""


SEGMENT_CASE_SQL = """CASE
  WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
  WHEN f_score >= 4 THEN 'Loyal Customers'
  WHEN r_score >= 3 AND f_score >= 3 THEN 'Potential Loyalists'
  WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
  WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
  WHEN r_score <= 2 AND m_score >= 4 THEN 'Can''t Lose Them'
  WHEN r_score <= 2 THEN 'Hibernating'
  WHEN r_score = 3 AND f_score <= 2 THEN 'About to Sleep'
  ELSE 'Others' END"""

RFM_METRICS_SQL = _metrics_sql(PREPARED_EVENTS_SQL, "price")

RFM_QUANTILE_SCORES_SQL = _scores_sql(RFM_METRICS_SQL)

RFM_DENSE_RANK_SCORES_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}),
ranked AS (SELECT *, dense_rank() OVER (ORDER BY recency) AS dr, dense_rank() OVER (ORDER BY frequency) AS df,
                  dense_rank() OVER (ORDER BY monetary) AS dm FROM m),
counts AS (SELECT max(dr) AS nr, max(df) AS nf, max(dm) AS nm FROM ranked),
scored AS (
  SELECT user_id,
    CAST(CASE WHEN nr = 1 THEN 3 ELSE 1 + round_even((dr - 1)::DOUBLE / (nr - 1)::DOUBLE * 4.0, 0) END AS INTEGER) AS r_score,
    CAST(CASE WHEN nf = 1 THEN 3 ELSE 1 + round_even((df - 1)::DOUBLE / (nf - 1)::DOUBLE * 4.0, 0) END AS INTEGER) AS f_score,
    CAST(CASE WHEN nm = 1 THEN 3 ELSE 1 + round_even((dm - 1)::DOUBLE / (nm - 1)::DOUBLE * 4.0, 0) END AS INTEGER) AS m_score
  FROM ranked, counts)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score FROM scored
"""

RFM_NAMED_SEGMENTS_SQL = f"""
SELECT user_id, r_score, f_score, m_score, {SEGMENT_CASE_SQL} AS segment FROM ({RFM_QUANTILE_SCORES_SQL})
"""

RFM_SEGMENT_REPORT_SQL = f"SELECT *, {SEGMENT_CASE_SQL} AS segment FROM ({RFM_QUANTILE_SCORES_SQL})"

RFM_SEGMENT_PROFILE_SQL = f"""
SELECT segment, count(*) AS users, avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
       avg(monetary) AS avg_monetary
FROM ({RFM_SEGMENT_REPORT_SQL}) GROUP BY segment
"""

RFM_FROM_ORDERS_SQL = (f"SELECT *, {SEGMENT_CASE_SQL} AS segment FROM "
                       f"({_scores_sql(_metrics_sql(ORDER_EVENTS_SQL, 'revenue'))})")

SEGMENT_CHANNEL_MIX_SQL = f"""
WITH s AS ({RFM_SEGMENT_REPORT_SQL}),
c AS (SELECT s.segment, u.channel, count(*) AS users FROM s LEFT JOIN shop_users u USING (user_id)
      GROUP BY s.segment, u.channel)
SELECT segment, channel, users,
       round_even(users::DOUBLE / sum(users) OVER (PARTITION BY segment)::DOUBLE * 100.0 * 100.0, 0) / 100.0 AS share_pct
FROM c
"""


def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user metrics, materialised: scoring reads them several times."""
    return materialize(rfm.rfm_metrics(prepared_events(spark, folder)))


def rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Days since last event, events and summed price per user."""
    return _metrics(spark, folder)


def rfm_quantile_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quantile scores 1..5 per metric, dense-rank fallback on tied edges."""
    return rfm.assign_rfm_scores(_metrics(spark, folder))


def rfm_dense_rank_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores from dense ranks for all three metrics (the fallback rule)."""
    metrics = _metrics(spark, folder)
    out = metrics.join(rfm.metric_dense_ranks(metrics, rfm.METRICS), "user_id", "left")
    for metric, score in (("recency", "r_score"), ("frequency", "f_score"), ("monetary", "m_score")):
        out = out.withColumn(score, rfm._dense_rank_score(F.col(f"{metric}_d"), F.col(f"{metric}_d_count"), 5)
                             .cast("int"))
    out = out.withColumn("rfm_score", F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")]))
    return out.select("user_id", "r_score", "f_score", "m_score", "rfm_score")


def rfm_named_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's named RFM segment."""
    return rfm.rfm_segments(rfm_quantile_scores(spark, folder)).select(
        "user_id", "r_score", "f_score", "m_score", "segment")


def rfm_segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Users and mean metrics per segment, largest segment first."""
    return rfm.segment_profile(rfm.rfm_segments(rfm_quantile_scores(spark, folder)))


def rfm_from_orders(spark: SparkSession, folder: str) -> DataFrame:
    """RFM metrics, scores and segments from the order history (revenue as
    monetary value)."""
    metrics = materialize(rfm.rfm_metrics(order_events(spark, folder)))
    return rfm.rfm_segments(rfm.assign_rfm_scores(metrics))


def rfm_scores_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Quantile scores with approximate edges, for very many users."""
    return rfm.assign_rfm_scores(_metrics(spark, folder), approx=True).select(
        "user_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score")


def segment_channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Users per RFM segment and acquisition channel."""
    segmented = rfm.rfm_segments(rfm_quantile_scores(spark, folder))
    return rfm.segment_channel_mix(segmented, users(spark, folder))


def rfm_segment_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """RFM job: scores and segments per user, written as the segment table
    (replacing an earlier one); logs users per segment."""
    segmented = rfm.rfm_segments(rfm_quantile_scores(spark, folder))
    path = output or results_folder(spark, "rfm_segments")
    write_table(segmented, path, fmt="parquet")
    stored = read_table(spark, path)
    for row in stored.groupBy("segment").count().orderBy(F.desc("count"), "segment").collect():
        log.info("segment %s: %d users", row["segment"], row["count"])
    return stored


def rfm_segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """How users move between segments from month to month."""
    return rfm.segment_migration(prepared_events(spark, folder))
