"""Structured Streaming jobs over an arriving event log.

Events arrive as Parquet files in a landing folder, in any order.  Every job:

* counts re-sent copies once and keeps rows however late they land, because a
  batch is compared with all earlier rows of its own ingestion days;
* keeps what it has counted in state tables that are merged bucket by bucket
  (see :mod:`eventlens.streaming.state`);
* gives each micro-batch its own version, so replaying a batch after a failure
  changes nothing, and a restart resumes from the checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import MICROS_PER_HOUR, epoch_micros, finite, nan_to_null, truncate_ntz
from ..operators import anomaly as an
from ..operators.funnel import DEFAULT_STEPS
from ..session import shuffle_partitions
from . import state as st

EVENT_SCHEMA = T.StructType([
    T.StructField("event_time", T.TimestampNTZType()), T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()), T.StructField("category_id", T.LongType()),
    T.StructField("category_code", T.StringType()), T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()), T.StructField("quantity", T.LongType()),
    T.StructField("user_id", T.LongType()), T.StructField("user_session", T.StringType()),
    T.StructField("user_agent", T.StringType()), T.StructField("ingested_at", T.TimestampNTZType()),
])
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]
SESSION_GAP_MICROS = 30 * 60 * 1_000_000

#: What the cleaning rules and all running totals read of an event.
COUNTED_COLUMNS = ("event_time", "event_type", "price", "quantity", "user_id")


def landed_rows(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rows of the landing folder as a stream, copies included."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing)


def failed_rule(df: DataFrame) -> Column:
    """Name of the first cleaning rule a row fails, or null when it passes."""
    p = F.col("price")
    return (F.when(F.col("user_id").isNull() | F.col("event_type").isNull() | F.col("event_time").isNull(),
                   F.lit("required_fields"))
             .when(p.isNull() | F.isnan(p) | (p < 0), F.lit("price"))
             .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit("quantity")))


def clean_stream(events: DataFrame) -> DataFrame:
    return events.where(failed_rule(events).isNull())


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Replace this batch's partition of ``table`` (idempotent on replay)."""
    df.write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))


def read_log(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All batch partitions of a table written by :func:`write_batch`; no
    rows before the first batch."""
    return st.read_or_empty(spark, table, T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]))


def _run(query_builder, checkpoint: str, spark: SparkSession | None = None,
         state_partitions: int | None = None) -> None:
    """Process everything available, then stop.  ``state_partitions`` sets
    the number of shuffle partitions of a batch."""
    with shuffle_partitions(spark, state_partitions if spark is not None else None):
        query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _run_state(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None, state_partitions: int | None,
               update: Callable[[DataFrame, int, int], None]) -> None:
    """Call ``update(new rows, version, buckets)`` for every micro-batch, then commit it."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        buckets = st.last_commit(batch.sparkSession, root)[1]
        new = st.unseen_rows(st.marked_rows(batch, COUNTED_COLUMNS), root, batch_id)
        update(new, batch_id, buckets)
        new.unpersist()
        st.commit(batch.sparkSession, root, batch_id, buckets)

    _run(landed_rows(spark, landing, max_files_per_trigger).writeStream.foreachBatch(per_batch), f"{root}/_checkpoint",
         spark, state_partitions)


def _current(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    return st.read_state(spark, f"{root}/{name}", schema, st.last_commit(spark, root)[0] + 1)


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


# Clean append ----------------------------------------------------------------

def run_clean_append(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None,
        state_partitions: int | None = None) -> None:
    """Append clean rows to ``root/clean`` and rejected rows, with the rule
    they failed, to ``root/quarantine``.

    Rows may land any time after they were ingested.  Copies carry the same
    ``ingested_at``, so a batch drops those that earlier batches stored for
    its own ingestion days, and reads no other days.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        here = ingested_on(ingestion_days(batch))
        stored = [read_log(spark, f"{root}/{name}", EVENT_SCHEMA).where(here & (F.col("batch_id") < batch_id))
                  for name in ("clean", "quarantine")]
        earlier = stored[0].unionByName(stored[1]).select(*[F.col(c).alias(f"_{c}") for c in EVENT_COLUMNS])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in EVENT_COLUMNS]
        new = batch.dropDuplicates(EVENT_COLUMNS).join(earlier, same, "left_anti")
        tagged = new.withColumn("failed_rule", failed_rule(new)).persist()
        write_batch(tagged.where("failed_rule IS NULL").drop("failed_rule"), f"{root}/clean", batch_id)
        write_batch(tagged.where("failed_rule IS NOT NULL"), f"{root}/quarantine", batch_id)
        tagged.unpersist()
        batch.unpersist()

    _run(landed_rows(spark, landing, max_files_per_trigger).writeStream.foreachBatch(per_batch), f"{root}/_checkpoint",
         spark, state_partitions)


def ingestion_days(rows: DataFrame) -> list[dt.date]:
    """The days on which rows were ingested, in order (one small row per day)."""
    days = rows.select(F.to_date("ingested_at").alias("day")).distinct().dropna().collect()
    return sorted(r["day"] for r in days)


def ingested_on(days: list[dt.date]) -> Column:
    """True for rows ingested on one of some ordered days, or at an unknown time.

    Consecutive days form one range of the column itself, so a scan skips the
    row groups of other days.
    """
    at, day = F.col("ingested_at"), dt.timedelta(days=1)
    found = at.isNull()
    starts = [d for d in days if d - day not in days]
    ends = [d + day for d in days if d + day not in days]
    for start, end in zip(starts, ends):
        found |= (at >= F.lit(str(start)).cast("timestamp_ntz")) & (at < F.lit(str(end)).cast("timestamp_ntz"))
    return found


def clean_table(spark: SparkSession, root: str) -> DataFrame:
    return read_log(spark, f"{root}/clean", EVENT_SCHEMA).drop("batch_id")


# Hourly counts ---------------------------------------------------------------

HOURLY_SCHEMA = T.StructType([T.StructField("hour_start", T.TimestampNTZType()),
                              T.StructField("event_type", T.StringType()), T.StructField("events", T.LongType())])


def run_hourly_counts(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None,
        state_partitions: int | None = None) -> None:
    """Distinct events per hour and event type, updated as rows arrive."""
    def update(new: DataFrame, version: int, buckets: int) -> None:
        counts = (new.where(F.col("event_time").isNotNull() & F.col("event_type").isNotNull())
                     .groupBy(truncate_ntz("event_time", MICROS_PER_HOUR).alias("hour_start"), "event_type")
                     .agg(F.count(F.lit(1)).alias("events")))
        st.merge_state(f"{root}/hourly", HOURLY_SCHEMA, counts, st.key_bucket(1, "hour_start", month=_month(F.col("hour_start"))),
                       lambda stored, more: stored.unionByName(more).groupBy("hour_start", "event_type").agg(F.sum("events").alias("events")),
                       version)

    _run_state(spark, landing, root, max_files_per_trigger, state_partitions, update)


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    return _current(spark, root, "hourly", HOURLY_SCHEMA)


# Sessions --------------------------------------------------------------------

CHUNK_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("_chunk", T.LongType()),
                             T.StructField("_first", T.LongType()), T.StructField("_last", T.LongType()),
                             T.StructField("_rows", T.LongType())])

#: Chunks of one bucket of time (30 days).
CHUNKS_PER_MONTH = 1440


def sessions_from_chunks(chunks: DataFrame) -> DataFrame:
    """Sessions of the users in ``chunks`` (all their chunks): a new session
    at a user's first chunk and wherever a chunk starts more than 30 minutes
    after the previous one ends."""
    from ..functions.columns import micros_to_ntz

    by_user = Window.partitionBy("user_id").orderBy("_chunk")
    start = F.when(F.lag("_last").over(by_user).isNull() |
                   (F.col("_first") - F.lag("_last").over(by_user) > F.lit(SESSION_GAP_MICROS)), 1).otherwise(0)
    numbered = chunks.withColumn("_start", start).withColumn(
        "_n", F.sum("_start").over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy("user_id", "_n").agg(F.min("_first").alias("_a"), F.max("_last").alias("_b"),
                                                 F.sum("_rows").alias("events"))
                    .select(F.concat(F.col("user_id").cast("string"), F.lit("_"), F.col("_n").cast("string"))
                            .alias("session_id"), "user_id", micros_to_ntz("_a").alias("session_start"),
                            micros_to_ntz("_b").alias("session_end"), F.col("events").cast("long")))


def run_sessions(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None,
        state_partitions: int | None = None) -> None:
    """Keep sessions current: the state is one row per (user, 30-minute
    chunk), so late rows can extend, split or join sessions.  A batch touches
    the months and users of its own rows only."""
    def update(new: DataFrame, version: int, buckets: int) -> None:
        micros = epoch_micros("event_time")
        chunks = (clean_stream(new).groupBy("user_id", F.floor(micros / F.lit(SESSION_GAP_MICROS)).alias("_chunk"))
                  .agg(F.min(micros).alias("_first"), F.max(micros).alias("_last"), F.count(F.lit(1)).alias("_rows")))
        month = F.floor(F.col("_chunk") / CHUNKS_PER_MONTH)
        st.merge_state(f"{root}/chunks", CHUNK_SCHEMA, chunks, st.key_bucket(buckets, "user_id", month=month),
                       lambda stored, more: stored.unionByName(more).groupBy("user_id", "_chunk").agg(
                           F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_rows").alias("_rows")), version)

    _run_state(spark, landing, root, max_files_per_trigger, state_partitions, update)


def session_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per session, derived from the chunks of all finished batches."""
    return sessions_from_chunks(_current(spark, root, "chunks", CHUNK_SCHEMA))


# Daily funnel ----------------------------------------------------------------

FLAG_SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("user_id", T.LongType())] +
                           [T.StructField(f"_s{i}", T.IntegerType()) for i in range(len(DEFAULT_STEPS))])


def run_daily_funnel(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None,
        state_partitions: int | None = None) -> None:
    """Keep a per-day funnel current: the state is one row of step flags per
    (date, user)."""
    names = [f"_s{i}" for i in range(len(DEFAULT_STEPS))]

    def update(new: DataFrame, version: int, buckets: int) -> None:
        flags = clean_stream(new).groupBy(F.to_date("event_time").alias("date"), "user_id").agg(
            *[F.max((F.col("event_type") == F.lit(step)).cast("int")).alias(name) for step, name in zip(DEFAULT_STEPS, names)])
        st.merge_state(f"{root}/flags", FLAG_SCHEMA, flags, st.key_bucket(buckets, "user_id", month=_month(F.col("date"))),
                       lambda stored, more: stored.unionByName(more).groupBy("date", "user_id").agg(*[F.max(n).alias(n) for n in names]),
                       version)

    _run_state(spark, landing, root, max_files_per_trigger, state_partitions, update)


def daily_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Users per date and step, each step among those who reached the one before."""
    reached = [F.lit(True)]
    for i in range(len(DEFAULT_STEPS)):
        reached.append(reached[-1] & (F.col(f"_s{i}") == 1))
    counts = _current(spark, root, "flags", FLAG_SCHEMA).groupBy("date").agg(
        *[F.count_if(reached[i + 1]).alias(f"_u{i}") for i in range(len(DEFAULT_STEPS))])
    steps = F.array(*[F.struct(F.lit(s).alias("step"), F.lit(i + 1).alias("step_number"),
                               F.col(f"_u{i}").cast("long").alias("users")) for i, s in enumerate(DEFAULT_STEPS)])
    return counts.select("date", F.inline(steps))


# Fraud flags -----------------------------------------------------------------

USER_STATE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("_events", T.LongType()),
    T.StructField("_rows", T.LongType()), T.StructField("_tmin", T.StringType()),
    T.StructField("_tmax", T.StringType()), T.StructField("_night", T.LongType()),
    T.StructField("_max_price", T.DoubleType()), T.StructField("_pn", T.LongType()),
    T.StructField("_pmean", T.DoubleType()), T.StructField("_pvar", T.DoubleType()),
])
FRAUD_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("flags", T.StringType()),
                             T.StructField("total_events", T.LongType()), T.StructField("risk_score", T.IntegerType())])


def fraud_from_state(state: DataFrame) -> DataFrame:
    """Fraud flags from per-user running totals; the price cut-off uses the
    totals of all users, so it always reflects every row seen."""
    n = F.col("_pn").cast("double")
    mean = state.agg(F.try_divide(F.sum(n * F.col("_pmean")), F.sum(n))).first()[0]
    # Squares around the overall mean: within each user, plus between users.
    offset = F.col("_pmean") - F.lit(mean)
    sd = state.agg(F.sqrt(F.try_divide(F.sum(n * (F.col("_pvar") + offset * offset)), F.sum(n) - 1))).first()[0]
    cut = None if mean is None or sd is None else mean + an.PRICE_SIGMAS * sd
    conds = [F.col("_events") > F.lit(an.HIGH_FREQUENCY_EVENTS),
             (F.col("_tmin") == F.col("_tmax")) & (F.col("_events") > F.lit(an.LOW_DIVERSITY_EVENTS)),
             F.col("_night") / F.col("_rows") > F.lit(an.NIGHT_SHARE),
             F.col("_max_price") > F.lit(cut).cast("double")]
    names = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n))
                                      for c, n in zip(conds, an.FRAUD_RULES)]))
    return (state.withColumn("_names", names).where(F.size("_names") > 0)
                .select("user_id", F.array_join("_names", ", ").alias("flags"),
                        F.col("_events").cast("long").alias("total_events"),
                        F.size("_names").cast("int").alias("risk_score"))
                .orderBy(F.desc("risk_score"), "user_id"))


def _joined_users(stored: DataFrame, more: DataFrame) -> DataFrame:
    """Running totals of stored and new rows: at most two per user.  Squares are kept around each user's mean."""
    both = stored.unionByName(more).groupBy("user_id").agg(
        *[F.sum(c).alias(c) for c in ("_events", "_rows", "_night", "_pn")], F.min("_tmin").alias("_tmin"), F.max("_tmax").alias("_tmax"),
        F.max("_max_price").alias("_max_price"), F.collect_list(F.when(F.col("_pn") > 0, F.struct("_pn", "_pmean", "_pvar"))).alias("_parts"))
    total = lambda value: F.aggregate("_parts", F.lit(0.0), lambda x, p: x + p["_pn"] * value(p))
    both = both.withColumn("_pmean", F.try_divide(total(lambda p: p["_pmean"]), F.col("_pn")))
    return both.withColumn("_pvar", F.try_divide(total(
        lambda p: p["_pvar"] + (p["_pmean"] - F.col("_pmean")) * (p["_pmean"] - F.col("_pmean"))), F.col("_pn")))


def run_fraud_flags(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None,
        state_partitions: int | None = None) -> None:
    """Keep per-user running totals for the fraud rules."""
    def update(new: DataFrame, version: int, buckets: int) -> None:
        t, h, price = F.col("event_type"), F.hour("event_time"), finite("price")
        totals = clean_stream(new).groupBy("user_id").agg(
            F.count(t).alias("_events"), F.count(F.lit(1)).alias("_rows"), F.min(t).alias("_tmin"),
            F.max(t).alias("_tmax"), F.count_if((h >= 0) & (h <= 5)).alias("_night"),
            F.max(nan_to_null("price")).alias("_max_price"), F.count(price).alias("_pn"),
            F.avg(price).alias("_pmean"), F.var_pop(price).alias("_pvar"))
        st.merge_state(f"{root}/users", USER_STATE_SCHEMA, totals, st.key_bucket(buckets, "user_id"), _joined_users, version)

    _run_state(spark, landing, root, max_files_per_trigger, state_partitions, update)


def fraud_flags(spark: SparkSession, root: str) -> DataFrame:
    return fraud_from_state(_current(spark, root, "users", USER_STATE_SCHEMA))
