"""Prepare a text corpus for training: one stage after the other, each stored as Parquet.

``run(spark, folder)`` reads ``documents`` and ``benchmark`` from ``folder``.
Every stage works on all documents that the stage before it kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import decontamination, language_id, minhash_dedup, mixing, sharding
from eventlens.llm.queries import SHARDS
from eventlens.session import materialize


def _whole(docs: DataFrame) -> Column:
    """All columns of a row as one, so that none clashes with columns that a stage adds."""
    return F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc")


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in one of the corpus's languages, and fill in ``lang`` where it is null; those without a letter go."""
    model = language_id.fit_language_model(docs)
    if not model.languages:  # nothing is labelled, so no language can be told from another
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    found = language_id.identify_languages(docs.select(_whole(docs), "text"), model).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.select(*[(F.coalesce("doc.lang", "lang_pred") if c == "lang" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles.

    Rows without a ``doc_id``, or with one that other rows have too, are told
    apart by a hash of all their columns; of rows equal in all columns one stays.
    """
    repeated = materialize(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("again")))
    found = docs.join(repeated, docs.doc_id == repeated.again, "left")
    hashed = F.xxhash64(F.to_json(_whole(docs)))
    key = F.when(F.col("doc_id").isNull() | F.col("again").isNotNull(), F.least(hashed, F.bitwise_not(hashed))).otherwise(F.col("doc_id"))
    rows = found.select(key.cast("long").alias("key"), _whole(docs))
    groups = minhash_dedup.near_duplicates(rows.select(F.col("key").alias("doc_id"), "doc.text"))
    copies = materialize(groups.where(~F.col("kept")).select(F.col("doc_id").alias("key")).distinct())
    return rows.join(copies.hint("merge"), "key", "left_anti").dropDuplicates(["key"]).select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    indexes = decontamination.build_indexes(spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.where(F.size(decontamination.benchmark_matches(docs, indexes)) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin each source's documents until the sources meet their weights."""
    return mixing.mix(docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard of every document."""
    return sharding.assign_shards(docs, SHARDS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
