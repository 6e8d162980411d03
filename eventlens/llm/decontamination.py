"""Find benchmark items in training text: BM25 with block-max bounds, then an overlap check."""

from __future__ import annotations

import re
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import text_hash

#: Usual BM25 constants.
K1, B = 1.2, 0.75

#: Items whose upper bounds are kept together.
BLOCK = 16

#: Items in one index; larger benchmarks are searched index by index.
INDEX_ITEMS = 2000

#: Share of an item's highest possible score that a passage must reach.
RETRIEVE = 0.6

#: Shares of the question's shingles of five words and of the answer's words
#: that a retrieved passage must hold.
QUESTION, ANSWER, SHINGLE = 0.5, 0.5, 5


def split_item(text: str) -> tuple[str, str]:
    """Question and answer of an item: its last sentence or line answers the rest.

    An item of one sentence is both at once.
    """
    parts = [p for p in re.split(r"(?<=[.?!:])\s+|\n+", text.strip()) if p.strip()]
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, text)


def _hashes(text: str) -> np.ndarray:
    pieces = [text_hash.words(data, offsets)[0] for _, data, offsets in text_hash.text_pieces(pa.array([text]))]
    return np.concatenate(pieces)


def _rolled(words: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width):
        out = text_hash.mix(out + words[k:k + len(out)])
    return out


class BenchmarkIndex:
    """Inverted BM25 index of test items with the highest impact of each term per block of items."""

    def __init__(self, items: list[tuple[int, str]]):
        words = [(i, t, _hashes(t)) for i, t in items]
        words = sorted((x for x in words if len(x[2])), key=lambda x: len(x[2]))  # blocks of like length bound tightly
        self.items = np.array([i for i, _, _ in words], dtype=np.int64)
        self.terms = np.unique(np.concatenate([w for _, _, w in words])) if words else np.zeros(0, np.uint64)
        impact = np.zeros((len(self.terms), len(words)), dtype=np.float32)
        mean = np.mean([len(w) for _, _, w in words]) if words else 1.0
        for k, (_, _, w) in enumerate(words):
            terms, times = np.unique(np.searchsorted(self.terms, w), return_counts=True)
            impact[terms, k] = times * (K1 + 1) / (times + K1 * (1 - B + B * len(w) / mean))
        df = (impact > 0).sum(axis=1, keepdims=True)
        impact *= np.log1p((len(words) - df + 0.5) / (df + 0.5))
        self.impact = impact / np.maximum(impact.sum(axis=0), 1e-9)
        starts = np.arange(0, len(words), BLOCK)
        self.block_max = np.maximum.reduceat(self.impact, starts, axis=1) if words else impact
        self.term_max = self.impact.max(axis=1, initial=0)
        #: A passage spans two steps, so every item lies within one whole passage.
        self.step = max((len(w) for _, _, w in words), default=1)
        self.parts = []
        for _, text, _ in words:
            question, answer = map(_hashes, split_item(text))
            width = min(SHINGLE, max(len(question), 1))
            self.parts.append((width, np.unique(_rolled(question, width)), np.unique(answer)))

    def __getstate__(self) -> dict:
        """Few terms are in any one item, so only the impacts above zero are stored."""
        at = np.flatnonzero(self.impact)
        return self.__dict__ | {"impact": (self.impact.shape, at, self.impact.ravel()[at])}

    def __setstate__(self, state: dict) -> None:
        shape, at, values = state["impact"]
        impact = np.zeros(shape, dtype=np.float32)
        impact.ravel()[at] = values
        self.__dict__.update(state, impact=impact)

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """The items that each text holds, with their scores and overlaps."""
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        if not len(self.items):
            return out
        for start, data, offsets in text_hash.text_pieces(texts):
            words, ranges, _, _ = text_hash.words(data, offsets)
            for text, item, score, question, answer in self._find(words, ranges):
                out[start + text].append({"item_id": item, "score": score, "question": question, "answer": answer})
        return out

    def _find(self, words: np.ndarray, ranges: np.ndarray) -> list[tuple[int, int, float, float, float]]:
        counts = np.diff(ranges)
        halves = np.concatenate([[0], np.cumsum(counts // self.step + 2)])  # one more than steps: the last half stays empty
        text = np.repeat(np.arange(len(counts)), counts)
        half = halves[text] + (np.arange(len(words)) - ranges[text]) // self.step
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[term] == words)
        term, half = term[known], half[known]
        # Skip what cannot reach the threshold even if every term had its highest impact.
        most = np.bincount(half, self.term_max[term], halves[-1] + 1)
        alive = most[:-1] + most[1:] >= RETRIEVE
        pairs = np.concatenate([half[alive[half]] * len(self.terms) + term[alive[half]],
                                (half - 1)[(half > 0) & alive[half - 1]] * len(self.terms) + term[(half > 0) & alive[half - 1]]])
        pairs = np.unique(pairs)
        passage, term = pairs // len(self.terms), pairs % len(self.terms)
        found: dict[tuple[int, int], tuple[int, int, float, float, float]] = {}
        for at in range(0, len(pairs), 1 << 18):
            stop = np.searchsorted(passage, passage[min(at + (1 << 18), len(pairs)) - 1], side="right")
            first = np.searchsorted(passage, passage[at], side="left") if at else 0
            own, terms = passage[first:stop], term[first:stop]
            cuts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            ends = np.append(cuts[1:], len(own))
            bounds = np.add.reduceat(self.block_max[terms], cuts, axis=0)
            for row, block in zip(*np.nonzero(bounds >= RETRIEVE)):
                scores = self.impact[terms[cuts[row]:ends[row]], block * BLOCK:(block + 1) * BLOCK].sum(axis=0)
                for k in np.flatnonzero(scores >= RETRIEVE) + block * BLOCK:
                    which = int(np.searchsorted(halves, own[cuts[row]], side="right")) - 1
                    begin = ranges[which] + (own[cuts[row]] - halves[which]) * self.step
                    here = words[begin:min(begin + 2 * self.step, ranges[which + 1])]
                    width, shingles, answer = self.parts[k]
                    question = np.isin(shingles, _rolled(here, width)).mean()
                    reply = np.isin(answer, here).mean()
                    if question >= QUESTION and reply >= ANSWER:
                        best = (which, int(self.items[k]), float(scores[k - block * BLOCK]), float(question), float(reply))
                        found[which, int(k)] = max(best, found.get((which, int(k)), best), key=lambda x: x[2:])
        return list(found.values())


def build_indexes(benchmark: DataFrame) -> list[Broadcast]:
    """Index a benchmark (``item_id``, ``text``) in parts of INDEX_ITEMS items, however many there are.

    Only one part is in memory at a time; each is handed to Spark before the
    next is read.  Rows with a null and items without words are skipped.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).dropna()
    items = items.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    rows = (tuple(r) for r in items.orderBy("item_id", "text").toLocalIterator())
    context, indexes = benchmark.sparkSession.sparkContext, []
    while part := list(islice(rows, INDEX_ITEMS)):
        indexes.append(context.broadcast(BenchmarkIndex(part)))
    return indexes


def _load(shared: Broadcast) -> BenchmarkIndex:
    """Read an index anew: ``value`` would keep every index in memory once it was used."""
    path = getattr(shared, "_path", None)
    return shared.load_from_path(path) if path else shared.value


def benchmark_matches(docs: DataFrame, indexes: list[Broadcast]) -> Column:
    """The benchmark items in each document's whole text, as an array of
    ``{item_id, score, question, answer}``; empty for null and clean texts.

    Every text is cut into overlapping passages of twice the longest item.  A
    passage is scored against an item only if the highest impacts of its terms
    in the item's block could reach the threshold, so none above it is missed.
    Each batch of texts is searched with one index after another.
    """
    kind = "array<struct<item_id:bigint, score:double, question:double, answer:double>>"

    @F.arrow_udf(kind)
    def search(texts: pa.Array) -> pa.Array:
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for shared in indexes:
            index = shared.value if len(indexes) == 1 else _load(shared)
            for own, more in zip(found, index.search(texts)):
                own += more
            del index  # before the next one is read
        return pa.array(found, pa.list_(pa.struct(
            [("item_id", pa.int64()), ("score", pa.float64()), ("question", pa.float64()), ("answer", pa.float64())])))

    return search(F.col("text").cast("string"))
