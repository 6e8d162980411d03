"""Toxicity scores from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text_hash
from .sampling import hashed_share

#: Buckets of the feature hash.
BUCKETS = 1 << 18

#: Word beginnings that are features besides the whole word, in bytes.
BEGINNINGS = (3, 4, 5, 6)

#: Toxic and unlabelled texts that the classifier is fitted on, on average.
SAMPLE_TOXIC, SAMPLE_UNLABELLED = 3000, 6000

#: A feature counts if toxic texts have it this many standard errors more often than clean ones.
SALIENT = 3.0

EPOCHS, BATCHES, RATE, DECAY = 25, 12, 0.05, 1e-4


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature buckets of every text, and the range of each text."""
    letters = data.copy()
    letters[(data < 65) | (data > 90) & (data < 97) | (data > 122) & (data < 128)] = 32
    hashes, ranges, starts, ends = text_hash.words(letters, offsets)
    owner = np.repeat(np.arange(len(ranges) - 1), np.diff(ranges))
    found = [owner * BUCKETS + (hashes >> np.uint64(46)).astype(np.int64)]
    lower = np.append(text_hash.lower(letters), np.zeros(max(BEGINNINGS), np.uint8)).astype(np.uint64)
    code = np.zeros(len(starts), dtype=np.uint64)
    for k in range(max(BEGINNINGS)):
        code = text_hash.mix(code + lower[starts + k] + np.uint64(1))
        if k + 1 in BEGINNINGS:
            long = ends - starts > k
            found.append(owner[long] * BUCKETS + (code[long] >> np.uint64(46)).astype(np.int64))
    both = np.unique(np.concatenate(found))
    return both % BUCKETS, np.searchsorted(both, np.arange(len(ranges)) * BUCKETS)


class ToxicityModel:
    """A linear classifier over those hashed words and word beginnings that toxic texts favour."""

    def __init__(self, weights: np.ndarray, bias: float, salient: np.ndarray):
        self.weights, self.bias, self.salient = weights, bias, salient
        self.slope, self.shift = 1.0, 0.0

    def margins(self, buckets: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        known = np.concatenate([[0], np.cumsum(self.salient[buckets])])
        sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
        first, last = ranges[:-1], ranges[1:]
        return self.bias + (sums[last] - sums[first]) / np.sqrt(np.maximum(known[last] - known[first], 1))

    def score(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        for start, data, offsets in text_hash.text_pieces(texts):
            margins = self.slope * self.margins(*features(data, offsets)) + self.shift
            out[start:start + len(offsets) - 1] = 1 / (1 + np.exp(-np.clip(margins, -30, 30)))
        return out

    @classmethod
    def fit(cls, toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, seed: int = 11) -> ToxicityModel:
        """Minimise the non-negative positive-unlabelled risk with logistic loss.

        The risk is ``prior * loss(toxic, 1) + max(0, loss(unlabelled, 0) -
        prior * loss(toxic, 0))``: what toxic texts add to the unlabelled ones
        is taken out again, by the class prior.  Where that difference turns
        negative the model fits single texts, so the step goes the other way.

        At last the margins are scaled so that the share of unlabelled texts
        that score 0.7 or more is the class prior, and half of them score
        0.05 or less.
        """
        model = cls(np.zeros(BUCKETS), 0.0, np.zeros(BUCKETS, dtype=bool))
        if not toxic or not unlabelled or not 0 < prior < 1:
            model.bias = -20.0 if prior <= 0 or not toxic else 20.0
            return model
        inside, outside = (np.bincount(np.concatenate(x), minlength=BUCKETS) / len(x) for x in (toxic, unlabelled))
        clean = np.maximum(outside - prior * inside, 0.5 / len(unlabelled)) / (1 - prior)
        error = np.sqrt(clean * np.maximum(1 - clean, 0) / len(toxic))
        model.salient = inside - clean > SALIENT * error
        toxic, unlabelled = ([x[model.salient[x]] for x in group] for group in (toxic, unlabelled))
        rng = np.random.default_rng(seed)
        m, v, step = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1), 0

        def slopes(group: list[np.ndarray], target: int) -> tuple[float, np.ndarray]:
            """Mean logistic loss of some texts, and its gradient for the weights and the bias."""
            ranges = np.concatenate([[0], np.cumsum([len(x) for x in group])])
            buckets = np.concatenate(group)
            margin = model.margins(buckets, ranges)
            error = (1 / (1 + np.exp(-margin)) - target) / len(group)
            each = np.repeat(error / np.sqrt(np.maximum(np.diff(ranges), 1)), np.diff(ranges))
            loss = np.logaddexp(0, -margin if target else margin).mean()
            return loss, np.append(np.bincount(buckets, each, BUCKETS), error.sum())

        for _ in range(EPOCHS):
            parts = [np.array_split(rng.permutation(len(group)), BATCHES) for group in (toxic, unlabelled)]
            for some, others in zip(*parts):
                if not len(some) or not len(others):
                    continue
                some, others = [toxic[i] for i in some], [unlabelled[i] for i in others]
                (_, up), (false, down), (rest, flat) = slopes(some, 1), slopes(some, 0), slopes(others, 0)
                slope = prior * up + flat - prior * down if rest >= prior * false else prior * down - flat
                slope[:-1] += DECAY * model.weights
                step += 1
                m = 0.9 * m + 0.1 * slope
                v = 0.999 * v + 0.001 * slope ** 2
                change = RATE * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
                model.weights -= change[:-1]
                model.bias -= change[-1]
        margins = model.margins(np.concatenate(unlabelled), np.concatenate([[0], np.cumsum([len(x) for x in unlabelled])]))
        middle, cut = np.quantile(margins, [0.5, 1 - prior])
        at_middle, at_cut = np.log(0.05 / 0.95), np.log(0.7 / 0.3)
        model.slope = (at_cut - at_middle) / max(cut - middle, 1e-6)
        model.shift = at_cut - model.slope * max(cut, middle + 1e-6)
        return model


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on about SAMPLE_TOXIC texts labelled toxic and SAMPLE_UNLABELLED texts whatever their label.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null are skipped.  The
    share of toxic rows among them is taken as the class prior.  Only pass
    labels and documents that may be learned from.
    """
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    labels = labels.dropna()
    n, toxic = labels.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.when(F.col("toxic") == 1, 1)), F.lit(0))).first()
    total = docs.count()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # The chosen ids are few whatever the size of the tables.
    ids = labels.where("toxic = 1").where(hashed_share(F.col("doc_id"), SAMPLE_TOXIC, max(toxic, 1), "toxic"))
    known = docs.join(F.broadcast(ids.select("doc_id").distinct()), "doc_id", "left_semi").select(F.lit(1).alias("toxic"), "text")
    other = docs.where(hashed_share(F.coalesce("doc_id", F.lit(0)), SAMPLE_UNLABELLED, max(total, 1), "unlabelled"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_hash.text_pieces(batch["text"]):
                buckets, ranges = features(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch["toxic"].slice(start, len(ranges) - 1),
                     pa.ListArray.from_arrays(pa.array(ranges, pa.int32()), pa.array(buckets, pa.int32()))],
                    names=["toxic", "features"])

    rows = known.union(other.select(F.lit(0).alias("toxic"), "text")).mapInArrow(extract, "toxic int, features array<int>")
    found = rows.toArrow()
    lists = [np.asarray(x.values) for x in found["features"]]
    groups = [[x for x, y in zip(lists, found["toxic"].to_pylist()) if y == k] for k in (1, 0)]
    return ToxicityModel.fit(*groups, toxic / n if n else 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic), judged by the whole text alone.

    Null and empty texts get the score of a text without words.  An existing
    ``score`` column is replaced; all others stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return docs.withColumn("score", score(F.col("text").cast("string")))
