"""Named corpus queries: each takes a session and a folder of Parquet tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, work_folder
from . import (conversation_trie, decontamination, embedding_dedup, language_id, minhash_dedup, mixing, quality_rules, secret_scan,
               sharding, token_alignment, toxicity, url_filter, warc)
from .digests import id_list_digests

#: Host, path and verdict of the crawl's URL rules.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

#: Rows whose labels a classifier may not see, by a checksum of their id.
HELD_OUT_LANGUAGES = "crc32(cast(doc_id as string)) % 4 = 2"
HELD_OUT_LABELS = "crc32(cast(doc_id as string)) % 3 = 1"

SHARDS = [f"shard-{k:03d}" for k in range(64)]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by URL rules and by trust between hosts."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link embeddings of cosine 0.95 or more and name each group's first vector."""
    return embedding_dedup.near_vectors(_table(spark, folder, "embeddings"), 0.95)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 80% of their four-word shingles."""
    return minhash_dedup.near_duplicates(_table(spark, folder, "documents"), words=4, percent=80)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.expr(HELD_OUT_LANGUAGES), F.lit(False))
    found = language_id.identify_languages(docs, language_id.fit_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its score and overlaps."""
    docs = _table(spark, folder, "documents")
    indexes = decontamination.build_indexes(_table(spark, folder, "benchmark"))
    found = docs.select("doc_id", F.explode(decontamination.benchmark_matches(docs, indexes)).alias("match"))
    return found.select("doc_id", "match.item_id", "match.score", F.col("match.question").alias("question_overlap"),
                        F.col("match.answer").alias("answer_overlap"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in each document: counts and a digest of the pattern matches, and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    docs = docs.select("doc_id", "found", F.filter("found", lambda s: s["kind"] != "novel").alias("base"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return docs.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                       count("hex").alias("n_hex"), F.sha2(joined("base"), 256).alias("base_sha256"),
                       joined("found").alias("spans"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as seekable WARC archives and list the records read back from them."""
    index = warc.write_archives(_table(spark, folder, "pages"), work_folder(spark, "warc"))
    return warc.read_archives(index)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    docs = _table(spark, folder, "documents")
    return sharding.assign_shards(docs, SHARDS).select("doc_id", "slot", "shard")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs = _table(spark, folder, "documents")
    sized = materialize(docs.select(mixing.draw_key(docs).alias("doc_id"), F.col("doc_id").alias("given_id"), "source",
                                    mixing.word_count(F.col("text")).alias("size")))
    taken = mixing.with_copies(sized, mixing.mixing_plan(sized))
    return taken.select(F.col("given_id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels that are not held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(F.expr(HELD_OUT_LABELS), F.lit(False))
    model = toxicity.fit_toxicity_model(docs.where(~held_out), labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, and whether it passes rules that spare good documents of its language."""
    docs = _table(spark, folder, "documents").select("doc_id", "lang", "text")
    measured = materialize(quality_rules.measure_texts(docs).drop("text"))
    cutoffs = materialize(quality_rules.fit_cutoffs(measured, _table(spark, folder, "labels"), "lang"))
    return quality_rules.apply_cutoffs(measured, cutoffs, "lang").drop("lang", "n_lines")


def token_links(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how common their links are in all documents.

    ``tokenizers`` is the folder of the vocabulary files, by default the one
    that the environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    piece_model = os.path.join(tokenizers, "piece_bpe_32k.model")
    docs = _table(spark, folder, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    aligned = token_alignment.align_texts(docs, os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), piece_model)
    links = F.size("links").cast("long")
    aligned = materialize(aligned.select(
        "doc_id", "n_a", "n_b", links.alias("n_groups"), links.alias("n_links"), "links",
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")))
    scored = token_alignment.link_scores(aligned, token_alignment.link_counts(aligned), piece_model)
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def conversation_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every shared or single opening of the conversations, with a digest of the conversations that end there."""
    paths = conversation_trie.conversation_paths(turns, conversations)
    ends = conversation_trie.conversation_ends(paths).withColumnRenamed("conv_id", "member")
    digests = id_list_digests(ends.withColumnRenamed("node", "conv_id"), ["conv_id", "depth"], "member", "ends_sha256")
    return conversation_trie.prefix_trie(paths).join(digests, ["conv_id", "depth"], "left").fillna(
        {"ends_sha256": hashlib.sha256(b"").hexdigest()})
