"""Named sampling and sample-validation queries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import round_half_even
from ..operators import anomaly as an
from ..operators import rfm
from ..operators.sampling import fixed_size_sample as draw_fixed
from ..operators.sampling import ks_two_sample, mean_median_drift
from ..operators.sampling import whole_user_sample as draw_users
from ..session import materialize, results_folder
from ..sources.sinks import read_table, write_table
from .event_queries import PREPARED_EVENTS_SQL
from .inputs import prepared_events

log = logging.getLogger("eventlens")

CLUSTERING_SAMPLE = 1_000_000
FRAUD_SAMPLE_USERS = 50_000
FEATURE_SAMPLE = 1_000_000
SEED = 42
FEATURE_KS_COLUMNS = ("total_events", "total_sessions", "events_per_session")


def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(rfm.rfm_metrics(prepared_events(spark, folder)))


def _save_ids(spark: SparkSession, sample: DataFrame, name: str) -> DataFrame:
    """Store the sampled user ids so the figures can be recomputed, and
    continue from the stored copy."""
    path = results_folder(spark, name)
    write_table(sample, path, fmt="parquet")
    return read_table(spark, path)


def fixed_size_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded uniform sample of min(1,000,000, users) RFM rows."""
    return draw_fixed(_metrics(spark, folder), CLUSTERING_SAMPLE, SEED)


def whole_user_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every prepared event of a seeded random set of 50,000 users."""
    sample = draw_users(prepared_events(spark, folder), FRAUD_SAMPLE_USERS, SEED)
    return sample.select("user_id", "timestamp", "event_type", "product_id", "price", "session_id", "hour")


def _ks_report(full: DataFrame, sample: DataFrame, metrics, rfm_style: bool) -> DataFrame:
    stats = ks_two_sample(full, sample, metrics)
    d, p = F.col("ks_statistic"), F.col("p_value")
    outcome = F.when(p > 0.05, F.lit(" → REPRESENTATIVE")).otherwise(F.lit(" → NOT REPRESENTATIVE"))
    if rfm_style:
        text = F.when(F.col("_empty"), F.lit("Insufficient data")).otherwise(
            F.concat(F.format_string("KS=%.6f, p=%.6f", d, p), outcome))
        return stats.orderBy("_order").select(
            "metric", round_half_even(d, 6).alias("ks_statistic"), round_half_even(p, 6).alias("p_value"),
            (p > 0.05).alias("is_representative"), text.alias("interpretation"), "sample_size", "full_size",
            round_half_even(F.try_divide(F.col("sample_size").cast("double"), F.col("full_size").cast("double"))
                            * F.lit(100.0), 2).alias("sample_rate"))
    text = F.concat(F.format_string("p=%.4f", p), outcome)
    return stats.orderBy("_order").select(
        F.col("metric").alias("feature"), round_half_even(d, 6).alias("ks_statistic"),
        round_half_even(p, 6).alias("p_value"), (p > 0.05).alias("is_representative"),
        text.alias("interpretation"), "sample_size", "full_size")


def rfm_sample_ks(spark: SparkSession, folder: str) -> DataFrame:
    """KS test of the clustering sample against all users, per RFM metric."""
    full = _metrics(spark, folder)
    sample = _save_ids(spark, draw_fixed(full, CLUSTERING_SAMPLE, SEED), "rfm_sample")
    return _ks_report(full, sample, rfm.METRICS, rfm_style=True)


def rfm_sample_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Means and medians of the RFM metrics: sample against all users."""
    full = _metrics(spark, folder)
    sample = _save_ids(spark, draw_fixed(full, CLUSTERING_SAMPLE, SEED), "rfm_drift_sample")
    return mean_median_drift(full, sample, rfm.METRICS)


def feature_sample_ks(spark: SparkSession, folder: str) -> DataFrame:
    """KS test of a sample of user activity features against all users."""
    full = materialize(an.user_activity_features(prepared_events(spark, folder)))
    sample = _save_ids(spark, draw_fixed(full, FEATURE_SAMPLE, SEED), "feature_sample")
    return _ks_report(full, sample, FEATURE_KS_COLUMNS, rfm_style=False)


def sampled_fraud_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The fraud rules on all events of 50,000 seeded-random users; the
    sampled user ids are stored first."""
    prepared = prepared_events(spark, folder)
    users = prepared.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    ids = _save_ids(spark, draw_fixed(users, FRAUD_SAMPLE_USERS, SEED), "fraud_sample_ids")
    sample = prepared.join(ids, "user_id", "left_semi")
    return an.fraud_rule_flags(sample)


WHOLE_USER_SAMPLE_SQL = (f"SELECT user_id, timestamp, event_type, product_id, price, session_id, hour "
                         f"FROM ({PREPARED_EVENTS_SQL})")
