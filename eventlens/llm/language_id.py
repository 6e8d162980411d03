"""Language identification with naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text_hash
from .sampling import hashed_share

#: Buckets of the n-gram hash and the n-gram lengths counted in it.
BUCKETS = 1 << 16
LENGTHS = (1, 2, 3)

#: Texts per language that the model is fitted on, on average.
SAMPLE = 2000

#: The model holds one column of BUCKETS numbers per language.
MAX_LANGUAGES = 500

#: Count added to every n-gram of every language.
SMOOTHING = 0.1

UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the characters of UTF-8 bytes start, and a number for each: lower case, blank unless a letter."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    padded = np.append(data, np.zeros(3, np.uint8))
    value = padded[starts].astype(np.uint32)
    longer = value >= 0xC0
    for k in range(1, 4):
        more = padded[starts + k]
        longer &= (more & 0xC0) == 0x80
        value = np.where(longer, value << np.uint32(8) | more, value)
    value += np.uint32(32) * ((value >= 65) & (value <= 90) | (value >= 0xC380) & (value <= 0xC39E) & (value != 0xC397))
    value[(value < 97) | (value > 122) & (value < 128)] = 32
    return starts, value


def ngrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the bucket of every n-gram of a piece, and the text that it is in."""
    starts, value = _characters(data)
    text = np.searchsorted(offsets, starts, side="right") - 1
    first = np.ones(len(value), dtype=bool)
    first[1:] = (value[1:] != 32) | (value[:-1] != 32) | (text[1:] != text[:-1])
    value, text = value[first].astype(np.uint64), text[first]
    code = np.zeros(len(value), dtype=np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        code = code[:len(value) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + value[n - 1:] + np.uint64(n)
        if n in LENGTHS and len(code):
            inside = text[n - 1:] == text[:len(code)]
            yield (text_hash.mix(code) >> np.uint64(48)).astype(np.int64)[inside] % BUCKETS, text[:len(code)][inside]


class LanguageModel:
    """Log-probabilities of n-gram buckets per language, and the languages' shares."""

    def __init__(self, languages: list[str], counts: np.ndarray, texts: np.ndarray):
        self.languages = languages
        smooth = counts.astype(np.float64) + SMOOTHING
        self.table = np.ascontiguousarray(np.log(smooth / smooth.sum(axis=1, keepdims=True)).T, dtype=np.float32)
        self.prior = np.log(texts / texts.sum())

    def score(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of every text and its posterior probability."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if not self.languages:
            return names, scores
        for start, data, offsets in text_hash.text_pieces(texts):
            sums = np.tile(self.prior, (len(offsets) - 1, 1))
            for buckets, text in ngrams(data, offsets):
                for at in range(0, len(buckets), 1 << 19):
                    owner = text[at:at + (1 << 19)]
                    cuts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
                    sums[owner[cuts]] += np.add.reduceat(self.table[buckets[at:at + (1 << 19)]], cuts, dtype=np.float64)
            sums = np.exp(sums - sums.max(axis=1, keepdims=True))
            best = sums.argmax(axis=1)
            for i, k in enumerate(best):
                if _LETTER.search(bytes(data[offsets[i]:offsets[i + 1]]).decode("utf-8", "replace")):
                    names[start + i], scores[start + i] = self.languages[k], sums[i, k] / sums[i].sum()
        return names, scores


def fit_language_model(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Count n-grams of about ``sample`` texts per language, chosen by a hash of ``doc_id``,
    or of the text where that is null.

    Rows whose ``lang`` or ``text`` is null teach nothing.  The languages'
    shares come from all rows.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    docs = docs.where("lang is not null and text is not null")
    found = docs.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(found) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages: the model would not fit into memory")
    languages = [r["lang"] for r in found]
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros(0))
    totals = F.create_map(*[F.lit(x) for r in found for x in (r["lang"], r["n"])])
    chosen = docs.where(hashed_share(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")), sample, totals[F.col("lang")], "language"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch["lang"].to_pylist(), dtype=object)
            for start, data, offsets in text_hash.text_pieces(batch["text"]):
                own = names[start:start + len(offsets) - 1]
                for buckets, text in ngrams(data, offsets):
                    for name in set(own):
                        counts.setdefault(name, np.zeros(BUCKETS, np.int64))
                        counts[name] += np.bincount(buckets[own[text] == name], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()),
                                          pa.array([c.tobytes() for c in counts.values()], pa.binary())],
                                         names=["lang", "counts"])

    counts = np.zeros((len(languages), BUCKETS), dtype=np.int64)
    for row in chosen.select("lang", "text").repartition(8).mapInArrow(count, "lang string, counts binary").collect():
        counts[languages.index(row["lang"])] += np.frombuffer(row["counts"], dtype=np.int64)
    return LanguageModel(languages, counts, np.array([r["n"] for r in found], dtype=np.float64))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to documents, judged by their whole text alone.

    A text that is null or has no letter gets ``und`` and 0.  Existing columns
    of these names are replaced; all others stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        names, scores = shared.value.score(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    # Were it deterministic, a later filter on the language would score every text a second time, in workers of its own.
    judge = F.arrow_udf(predict, "struct<lang:string, score:double>").asNondeterministic()
    found = docs.withColumn("_found", judge(F.col("text").cast("string")))
    return (found.withColumn("lang_pred", F.col("_found.lang")).withColumn("score", F.col("_found.score")).drop("_found"))
