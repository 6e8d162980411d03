"""Daily incremental maintenance of the per-user activity feature table.

Each run merges the rows of one ingestion day that were not merged before.  They
are reduced to per-(user, 30-minute chunk) summaries and merged into the stored
ones; the sessions and features of the users they belong to are then derived
from those users' summaries alone.  Both tables are kept in hash buckets (see
:mod:`eventlens.streaming.state`), of which a merge rewrites only those it
touches.

A finished merge records how many rows of its day had landed.  Running a merged
day again is a no-op until more rows of that day land; then only these are
merged.  An interrupted merge can be redone without counting rows twice.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import epoch_micros, exact_amount, nan_to_null
from ..session import shuffle_partitions, work_folder
from . import state as st
from .jobs import CHUNKS_PER_MONTH, COUNTED_COLUMNS, clean_stream, ingested_on

SESSION_GAP_MICROS = 30 * 60 * 1_000_000

#: Days of a backlog that are merged together.
DAYS_PER_MERGE = 14

FEATURE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("total_events", T.LongType()),
    T.StructField("total_sessions", T.LongType()), T.StructField("events_per_session", T.DoubleType()),
    T.StructField("total_spending", T.DoubleType()), T.StructField("avg_spending", T.DoubleType()),
    T.StructField("max_spending", T.DoubleType()),
])
CHUNK_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("_chunk", T.LongType()),
    T.StructField("_first", T.LongType()), T.StructField("_last", T.LongType()),
    T.StructField("_typed", T.LongType()), T.StructField("_priced", T.LongType()),
    T.StructField("_spent", T.DecimalType(38, 10)), T.StructField("_max_price", T.DoubleType()),
])
CHUNK_KEYS = ["user_id", "_chunk"]


def merged_days(spark: SparkSession, root: str) -> dict[dt.date, int]:
    """Days merged into the table at ``root``, each with the number of its rows that had landed (one small row per merge)."""
    rows = st.commits(spark, root).groupBy("day").agg(F.max("landed").alias("landed")).collect()
    return {r["day"]: r["landed"] for r in rows}


def chunk_summaries(rows: DataFrame) -> DataFrame:
    """Summaries per user and chunk of the clean ones among distinct rows."""
    micros = epoch_micros("event_time")
    amount = exact_amount("price")
    return clean_stream(rows).groupBy("user_id", F.floor(micros / F.lit(SESSION_GAP_MICROS)).alias("_chunk")).agg(
        F.min(micros).alias("_first"), F.max(micros).alias("_last"), F.count("event_type").alias("_typed"),
        F.count(amount).alias("_priced"), F.try_sum(amount).alias("_spent"),
        F.max(nan_to_null("price")).alias("_max_price"))


def combine_chunks(chunks: DataFrame) -> DataFrame:
    """Merge summaries of the same (user, chunk)."""
    return chunks.groupBy(*CHUNK_KEYS).agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_typed").alias("_typed"),
        F.sum("_priced").alias("_priced"), F.try_sum("_spent").alias("_spent"),
        F.max("_max_price").alias("_max_price"))


def features_from_chunks(chunks: DataFrame) -> DataFrame:
    """Activity features per user from all of the user's chunk summaries."""
    by_user = Window.partitionBy("user_id").orderBy("_chunk")
    start = F.when(F.lag("_last").over(by_user).isNull() |
                   (F.col("_first") - F.lag("_last").over(by_user) > F.lit(SESSION_GAP_MICROS)), 1).otherwise(0)
    flagged = chunks.withColumn("_start", start)
    per_user = flagged.groupBy("user_id").agg(
        F.sum("_typed").alias("total_events"), F.sum("_start").alias("total_sessions"),
        F.sum("_priced").alias("_priced"), F.try_sum("_spent").alias("_spent"), F.max("_max_price").alias("max_spending"))
    return per_user.select(
        "user_id", F.col("total_events").cast("long"), F.col("total_sessions").cast("long"),
        F.try_divide(F.col("total_events").cast("double"), F.col("total_sessions").cast("double"))
        .alias("events_per_session"),
        F.coalesce(F.col("_spent"), F.lit(0)).cast("double").alias("total_spending"),
        F.when(F.col("_priced") > 0, F.col("_spent").cast("double") / F.col("_priced")).alias("avg_spending"),
        "max_spending")


def _rows_per_day(raw: DataFrame) -> dict[dt.date, int]:
    """How many rows were ingested on each day, in order (one small row per day)."""
    days = raw.groupBy(F.to_date("ingested_at").alias("day")).agg(F.count(F.lit(1)).alias("n")).where("day IS NOT NULL")
    return {r["day"]: r["n"] for r in days.orderBy("day").collect()}


def merge_day(spark: SparkSession, raw: DataFrame, root: str, day: dt.date) -> bool:
    """Merge the rows ingested on ``day`` that earlier runs have not merged; returns False when there are none."""
    landed = raw.where(_ingested_on([day])).count()
    if merged_days(spark, root).get(day, 0) >= landed:
        return False
    _merge(spark, _marked(raw, [day]), root, {day: landed})
    return True


def _ingested_on(days: list[dt.date]) -> Column:
    return F.col("ingested_at").isNotNull() & ingested_on(days)


def _marked(raw: DataFrame, days: list[dt.date]) -> DataFrame:
    return st.marked_rows(raw.where(_ingested_on(days)), COUNTED_COLUMNS)


def _by_merge(raw: DataFrame, backlog: list[dict[dt.date, int]]) -> list[DataFrame]:
    """The rows of each merge of a backlog.  The log is read once and its rows are stored by merge, however many there are."""
    days = [day for landed in backlog for day in landed]
    if len(backlog) < 2:
        return [_marked(raw, days) for _ in backlog]
    firsts = F.array(*[F.lit(str(min(landed))) for landed in backlog])
    path = work_folder(raw.sparkSession, "backlog")
    (_marked(raw, days).withColumn("_merge", F.size(F.filter(firsts, lambda first: first <= F.col("_day"))))
        .write.partitionBy("_merge").parquet(path))
    stored = raw.sparkSession.read.parquet(path)
    return [stored.where(F.col("_merge") == k + 1).drop("_merge") for k in range(len(backlog))]


def _merge(spark: SparkSession, marked: DataFrame, root: str, landed: dict[dt.date, int]) -> None:
    """Merge what is new among the rows of some ordered days; ``landed`` has the number of rows of each."""
    last, buckets = st.last_commit(spark, root)
    version = last + 1
    new = st.unseen_rows(marked, root, version)
    month = F.floor(F.col("_chunk") / CHUNKS_PER_MONTH)
    st.merge_state(os.path.join(root, "chunks"), CHUNK_SCHEMA, chunk_summaries(new), st.key_bucket(buckets, "user_id", month=month),
                   lambda stored, more: combine_chunks(stored.unionByName(more)), version)
    users = clean_stream(new).select("user_id").distinct()
    chunks = st.read_state(spark, os.path.join(root, "chunks"), CHUNK_SCHEMA, version + 1)
    st.merge_state(os.path.join(root, "features"), FEATURE_SCHEMA, features_from_chunks(chunks.join(users, "user_id", "left_semi")),
                   st.key_bucket(buckets, "user_id"), lambda stored, more: stored.join(more, "user_id", "left_anti").unionByName(more), version)
    new.unpersist()
    st.commit(spark, root, version, buckets, landed)


def current_features(spark: SparkSession, root: str) -> DataFrame:
    """The table as of the last finished merge: one row per user."""
    return st.read_state(spark, os.path.join(root, "features"), FEATURE_SCHEMA, st.last_commit(spark, root)[0] + 1)


def ingestion_days(raw: DataFrame) -> list[dt.date]:
    """The ingestion days present, in order."""
    return list(_rows_per_day(raw))


def run_all_days(spark: SparkSession, raw: DataFrame, root: str, partitions: int | None = None) -> DataFrame:
    """Merge what is new on every ingestion day, in order, and return the current table.

    A backlog is merged :data:`DAYS_PER_MERGE` days at a time.  ``partitions``
    sizes the shuffles of the merges (some days of rows).
    """
    merged = merged_days(spark, root)
    due = [(day, landed) for day, landed in _rows_per_day(raw).items() if merged.get(day, 0) < landed]
    backlog = [dict(due[k:k + DAYS_PER_MERGE]) for k in range(0, len(due), DAYS_PER_MERGE)]
    with shuffle_partitions(spark, partitions):
        for marked, landed in zip(_by_merge(raw, backlog), backlog):
            _merge(spark, marked, root, landed)
    return current_features(spark, root)
