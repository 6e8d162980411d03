"""Running state of streams and daily merges, kept as Parquet in hash buckets.

A state table has one row per key.  Merging changes reads and rewrites the
buckets that the changes fall into and no others, so the cost of a merge
follows the changes and not the number of merges before it.  State that is also
keyed by time is cut by month, so old months stay untouched.

Every merge has a version.  A bucket keeps its last two versions in two slots:
a merge reads the newest one before its own version and replaces the other.  A
merge that was stopped halfway can therefore be repeated without counting
anything twice.  Its results are visible once :func:`commit` has run.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "version long, buckets int, day date, landed long"

#: Buckets of a new state by default; ``eventlens.state.buckets`` overrides it.
BUCKETS = 16


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, folders: list[str] | None = None) -> DataFrame:
    """The Parquet table at ``path``, or no rows where nothing was written yet.

    ``folders`` names the partitions to read; the others are not even listed.
    """
    if folders == []:
        return spark.createDataFrame([], schema)
    wanted = path if folders is None else f"{path}/{{{','.join(folders)}}}"
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(wanted)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def commits(spark: SparkSession, root: str) -> DataFrame:
    """One small row per finished merge below ``root``."""
    return read_or_empty(spark, os.path.join(root, "commits"), T.StructType.fromDDL(COMMIT_SCHEMA))


def commit(spark: SparkSession, root: str, version: int, buckets: int, landed: dict[dt.date, int] | None = None) -> None:
    """Make the merges of ``version`` visible; repeating it changes nothing.  ``landed`` notes rows per ingestion day."""
    rows = [(buckets, day, n) for day, n in (landed or {None: None}).items()]
    spark.createDataFrame(rows, "buckets int, day date, landed long").coalesce(1).write.mode("overwrite").parquet(
        os.path.join(root, "commits", f"version={version}"))


def last_commit(spark: SparkSession, root: str) -> tuple[int, int]:
    """The newest finished version (-1: none) and the number of buckets, which stays as it was at first."""
    last = commits(spark, root).agg(F.max("version"), F.max("buckets")).first()
    return (-1 if last[0] is None else last[0]), last[1] or int(spark.conf.get("eventlens.state.buckets", str(BUCKETS)))


def key_bucket(buckets: int, *keys: str, month: Column | None = None) -> Column:
    """The bucket of a key; with ``month`` (an integer), buckets of different months are apart."""
    place = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("long")
    return place if month is None else month * buckets + place


def _stored(spark: SparkSession, table: str, schema: T.StructType, buckets: list[int] | None) -> DataFrame:
    more = [T.StructField("version", T.LongType()), T.StructField("bucket", T.LongType()), T.StructField("slot", T.IntegerType())]
    return read_or_empty(spark, table, T.StructType([*schema.fields, *more]), buckets if buckets is None else [f"bucket={b}" for b in buckets])


def _slots(rows: DataFrame, version: int) -> dict[int, int]:
    """The slot of every bucket that holds its newest version before ``version`` (one small row per bucket)."""
    held = rows.where(F.col("version") < version).groupBy("bucket", "slot").agg(F.max("version").alias("version"))
    return {r["bucket"]: r["slot"] for r in held.orderBy("version").collect()}


def _before(rows: DataFrame, slots: dict[int, int], schema: T.StructType) -> DataFrame:
    chosen = [2 * bucket + slot for bucket, slot in slots.items()]
    return rows.where((2 * F.col("bucket") + F.col("slot")).isin(chosen)).select(*schema.fieldNames())


def read_state(spark: SparkSession, table: str, schema: T.StructType, version: int) -> DataFrame:
    """The state as it was before ``version``."""
    rows = _stored(spark, table, schema, None)
    return _before(rows, _slots(rows, version), schema)


def merge_state(table: str, schema: T.StructType, changes: DataFrame, bucket: Column,
                combine: Callable[[DataFrame, DataFrame], DataFrame], version: int) -> None:
    """Merge ``changes`` into the state: ``combine`` gets the stored and the changed rows and returns one row per key."""
    spark = changes.sparkSession
    changes = changes.select(*schema.fieldNames()).persist()
    touched = [r["bucket"] for r in changes.select(bucket.alias("bucket")).distinct().collect()]
    stored = _stored(spark, table, schema, touched)
    slots = _slots(stored, version)
    merged = combine(_before(stored, slots, schema), changes)
    merged = merged.select(*schema.fieldNames(), F.lit(version).cast("long").alias("version"), bucket.alias("bucket"))
    taken = [b for b, slot in slots.items() if slot == 0]
    (merged.withColumn("slot", F.col("bucket").isin(taken).cast("int")).repartition("bucket")
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "slot").parquet(table))
    changes.unpersist()


def marked_rows(rows: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``rows`` (all by default), with 128 bits of hash over the whole row and its ingestion day."""
    columns = rows.columns
    absent = F.array(*[F.col(c).isNull() for c in columns])
    hashes = [F.xxhash64(F.lit(k), *columns, absent).alias(f"_h{k}") for k in (1, 2)]
    return rows.select(*(keep or columns), *hashes, F.coalesce(F.to_date("ingested_at").cast("string"), F.lit("unknown")).alias("_day"))


def unseen_rows(marked: DataFrame, root: str, version: int) -> DataFrame:
    """The distinct rows among ``marked`` (see :func:`marked_rows`) that no earlier version has brought, remembered for later versions.

    Copies are equal in every column, ``ingested_at`` included.  A row is
    therefore compared with those of its own ingestion day, however long ago
    that was, and no other days are read.  Rows are told apart by their hash, so
    only the columns that are counted have to be shuffled.  The result is
    persisted; unpersist it when done.
    """
    spark, marked = marked.sparkSession, marked.persist()
    days = [r["_day"] for r in marked.select("_day").distinct().collect()]
    schema = T.StructType.fromDDL("_h1 long, _h2 long, _day string, _version long")
    seen = read_or_empty(spark, os.path.join(root, "seen"), schema, [f"_day={d}" for d in days]).where(F.col("_version") < version)
    distinct = marked.repartition("_h1", "_h2").dropDuplicates()
    new = distinct.join(seen.select("_h1", "_h2"), ["_h1", "_h2"], "left_anti").persist()
    (new.select("_h1", "_h2", "_day", F.lit(version).alias("_version")).repartition("_day").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("_day", "_version").parquet(os.path.join(root, "seen")))
    marked.unpersist()
    return new
