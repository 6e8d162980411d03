"""Align the tokens that two tokenizers make of the same texts.

Tokens of both tokenizers are laid along the bytes of a text.  Where a token of
each ends at the same byte, the two are linked and the text is cut: the tokens
between two cuts form a group that both tokenizers spell out in full.

The texts of a batch are merged in lockstep: one vector holds a pointer into
the first and one into the second tokenization for every text, and each step
moves all pointers at once.  Finished texts leave the vector.  A long text
takes several places in it, one per :data:`LANE` bytes.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text that one place of the pointer vector covers.
LANE = 512

#: Characters of text that are aligned in one go; a longer text is a piece of its own.
PIECE = 400_000

#: Distinct words whose tokens are remembered in a Python worker.
WORDS = 200_000

#: Texts whose links are scored in one go.
ROWS = 256

#: A text is cut before a space that follows anything but white space: no token crosses it.
_CUT = re.compile(r"(?<=\S) ")

#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def merge_in_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the tokens of A and of B that end at the same byte, in order.

    ``ends_a`` and ``ends_b`` are increasing; ``cuts`` (from 0 to the last end)
    divides the bytes into the stretches that the pointer vector walks through
    side by side.
    """
    edges_a, edges_b = (np.searchsorted(ends, cuts, side="right") for ends in (ends_a, ends_b))
    a, a_stop, b, b_stop = edges_a[:-1], edges_a[1:], edges_b[:-1], edges_b[1:]
    found_a, found_b = [], []
    while True:
        live = (a < a_stop) & (b < b_stop)
        if not live.all():
            a, a_stop, b, b_stop = a[live], a_stop[live], b[live], b_stop[live]
        if not len(a):
            break
        at_a, at_b = ends_a[a], ends_b[b]
        together = at_a == at_b
        found_a.append(a[together])
        found_b.append(b[together])
        a, b = a + (at_a <= at_b), b + (at_b <= at_a)
    none = np.zeros(0, dtype=np.int64)
    return np.sort(np.concatenate([none, *found_a])), np.sort(np.concatenate([none, *found_b]))


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each range, one range after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


class _Side:
    """One tokenizer with the tokens of the words seen so far."""

    def __init__(self, spelled: list[bytes], marks: str):
        self.spelled = spelled
        self.lengths = np.array([len(x) for x in spelled], dtype=np.int64)
        #: Every id as text, followed by the mark between tokens or the one after a group.
        self.written = np.array([f"{i}{mark}" for mark in marks for i in range(len(spelled))], dtype=object)
        self.forget()

    def forget(self) -> None:
        self.ids, self.starts, self.counts = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def learn(self, tokens: list[list[int]]) -> None:
        counts = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(tokens), dtype=np.int64, count=counts.sum())])

    def tokens(self, words: np.ndarray) -> np.ndarray:
        return self.ids[_ranges(self.starts[words], self.counts[words])]


class Aligner:
    """Aligns texts between a byte-level BPE (A) and a sentence-piece model (B), given as file contents."""

    def __init__(self, byte_ranks: bytes, piece_model: bytes, split: str = SPLIT):
        import sentencepiece
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, byte_ranks.splitlines())}
        spelled = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            spelled[rank] = token
        self._a = tiktoken.Encoding("bytes", pat_str=split, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self._blank = self._b.piece_to_id("▁")
        self.a = _Side(spelled, ",|")
        self.b = _Side([self._spelled(i) for i in range(self._b.get_piece_size())], ",;")
        self._forget()

    def _spelled(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()

    def _forget(self) -> None:
        self._index: dict[str, int] = {}
        self._exact = self._open = np.zeros(0, dtype=bool)
        self.a.forget()
        self.b.forget()

    def _learn(self, words: list[str]) -> None:
        """Tokenize words that are new; both tokenizers put a space before each."""
        spaced = [f" {w}" for w in words]
        in_a = [self._a.encode_ordinary(w) for w in spaced]
        in_b = [ids or [self._blank] for ids in self._b.encode(words, num_threads=1)]  # an empty word is the space before it
        back = [[b"".join([side.spelled[i] for i in ids]) for ids in tokens] for side, tokens in ((self.a, in_a), (self.b, in_b))]
        exact = [x == y == w.encode() for w, x, y in zip(spaced, *back)]
        self._exact = np.concatenate([self._exact, np.array(exact, dtype=bool)])
        self._open = np.concatenate([self._open, np.array([w[-1].isspace() for w in spaced], dtype=bool)])
        self.a.learn(in_a)
        self.b.learn(in_b)
        self._index.update(zip(words, range(len(self._index), len(self._index) + len(words))))

    def _numbers(self, split: list[list[str]]) -> np.ndarray:
        words = list(chain.from_iterable(split))
        fresh = set(words).difference(self._index)
        if fresh:
            self._learn(list(fresh))
        return np.fromiter(map(self._index.__getitem__, words), dtype=np.int64, count=len(words))

    def _words(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The number of every word, and how many words each text has."""
        if len(self._index) > WORDS:
            self._forget()
        split = [t.split(" ") if t else [] for t in texts]
        numbers = self._numbers(split)
        if self._open[numbers].any():  # a space after white space belongs to the same run of blanks
            split = [_CUT.split(t) if t else [] for t in texts]
            numbers = self._numbers(split)
        return numbers, np.fromiter(map(len, split), dtype=np.int64, count=len(split))

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Per text: tokens of A and of B, groups as text, and number of links; then the links of all texts as ``a * size of B + b``."""
        words, n_words = self._words(texts)
        text_of = np.repeat(np.arange(len(texts)), n_words)
        broken = np.zeros(len(texts), dtype=bool)
        broken[text_of[~self._exact[words]]] = True  # a tokenizer changes this text, so bytes don't match
        kept = ~broken[text_of]
        words, text_of = words[kept], text_of[kept]
        count = lambda per_word: np.bincount(text_of, weights=per_word[words], minlength=len(texts)).astype(np.int64)
        ids_a, ids_b, n_a, n_b = self.a.tokens(words), self.b.tokens(words), count(self.a.counts), count(self.b.counts)
        ends_a, ends_b = np.cumsum(self.a.lengths[ids_a]), np.cumsum(self.b.lengths[ids_b])
        stops_a, stops_b = np.cumsum(n_a), np.cumsum(n_b)
        text_ends = np.concatenate([[0], ends_a])[stops_a]
        cuts = np.unique(np.concatenate([[0], text_ends, np.arange(0, text_ends[-1] if len(texts) else 0, LANE)]))
        a, b = merge_in_lockstep(ends_a, ends_b, cuts)
        n_links = np.diff(np.searchsorted(a, np.concatenate([[0], stops_a])))
        return n_a, n_b, self._written(ids_a, ids_b, a, b, stops_a + stops_b), n_links, ids_a[a] * len(self.b.spelled) + ids_b[b]

    def _written(self, ids_a: np.ndarray, ids_b: np.ndarray, a: np.ndarray, b: np.ndarray, stops: np.ndarray) -> list[str]:
        """``a1,a2|b1;a3|b2,b3``: the ids of each group, A before B."""
        last_a, last_b = np.zeros(len(ids_a), dtype=np.int64), np.zeros(len(ids_b), dtype=np.int64)
        last_a[a], last_b[b] = len(self.a.spelled), len(self.b.spelled)
        in_a, in_b = np.diff(a, prepend=-1), np.diff(b, prepend=-1)
        out = np.empty(len(ids_a) + len(ids_b), dtype=object)
        out[np.arange(len(ids_a)) + np.repeat(b - in_b + 1, in_a)] = self.a.written[ids_a + last_a]
        out[np.arange(len(ids_b)) + np.repeat(a + 1, in_b)] = self.b.written[ids_b + last_b]
        parts, start, texts = out.tolist(), 0, []
        for stop in stops.tolist():
            texts.append("".join(parts[start:stop])[:-1])
            start = stop
        return texts


@lru_cache(maxsize=1)
def _aligner(byte_ranks: bytes, piece_model: bytes) -> Aligner:
    return Aligner(byte_ranks, piece_model)


def _added_columns(byte_ranks: bytes, piece_model: bytes) -> T.StructType:
    """Columns of an alignment; links are 32-bit numbers where the vocabularies allow it, to halve what tasks hold."""
    import sentencepiece

    size_a = 1 + max(int(line.split()[1]) for line in byte_ranks.splitlines() if line)
    size_b = sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()
    link = T.IntegerType() if size_a * size_b < 1 << 31 else T.LongType()
    return T.StructType([T.StructField("n_a", T.LongType()), T.StructField("n_b", T.LongType()),
                         T.StructField("groups", T.StringType()), T.StructField("links", T.ArrayType(link))])


def align_texts(docs: DataFrame, byte_ranks: str, piece_model: str) -> DataFrame:
    """Add the alignment of ``text`` between two tokenizers to ``docs``.

    ``byte_ranks`` is the path of a byte-level BPE's rank file and
    ``piece_model`` that of a sentence-piece model; the driver reads both and
    the executors get their contents.  The text is tokenized with a space before
    it and without special tokens.  Added are ``n_a`` and ``n_b`` (tokens of
    each), ``groups`` (their ids as ``a1,a2|b1;a3|b2,b3``) and ``links``, one
    number per linked pair (see :func:`link_scores`).  Null and empty texts,
    and texts that a tokenizer doesn't give back unchanged, have no tokens.
    Existing columns of these names are replaced.
    """
    with open(byte_ranks, "rb") as file_a, open(piece_model, "rb") as file_b:
        vocabularies = file_a.read(), file_b.read()
    columns = _added_columns(*vocabularies)
    docs = docs.drop(*columns.fieldNames())
    small, names = columns["links"].dataType.elementType == T.IntegerType(), columns.fieldNames()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*vocabularies)
        for batch in batches:
            texts = batch.column("text")
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False))
            start = 0
            while start < len(texts):
                before = sizes[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(sizes, before + PIECE, side="right")))
                n_a, n_b, groups, n_links, links = aligner.align(texts.slice(start, stop - start).to_pylist())
                offsets, links = np.concatenate([[0], np.cumsum(n_links)]).astype(np.int32), links.astype(np.int32 if small else np.int64)
                added = [pa.array(n_a), pa.array(n_b), pa.array(groups, pa.string()), pa.ListArray.from_arrays(offsets, pa.array(links))]
                piece = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*piece.columns, *added], names=[*piece.schema.names, *names])
                start = stop

    return docs.mapInArrow(align, T.StructType([*docs.schema.fields, *columns.fields]))


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many links of all texts join each pair of ids: ``link`` and ``n``."""
    return aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))


def link_scores(aligned: DataFrame, counts: DataFrame, piece_model: str) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned texts.

    ``count_sum`` adds up, over the links of a text, how often their pair is
    linked in all texts; ``n_best`` is the number of links whose pair is the
    most frequent one of its id in B, ties included.

    The counts go to all executors.  Their number doesn't grow with the texts:
    of two tokens that end together, one ends with the other, so there are no
    more pairs than the tokens of both vocabularies have bytes (less than a
    million for vocabularies of 50,000).
    """
    import sentencepiece

    size = sentencepiece.SentencePieceProcessor(model_file=piece_model).get_piece_size()
    table = counts.toPandas().sort_values("link")
    pairs, n = table["link"].to_numpy(dtype=np.int64), table["n"].to_numpy(dtype=np.int64)
    highest = np.zeros(size, dtype=np.int64)
    np.maximum.at(highest, pairs % size, n)
    known = aligned.sparkSession.sparkContext.broadcast((pairs, n, n == highest[pairs % size]))

    @F.arrow_udf(T.StructType([T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())]))
    def score(links: pa.Array) -> pa.Array:
        pairs, n, best = known.value
        sums = np.zeros((2, len(links)), dtype=np.int64)
        for start in range(0, len(links), ROWS):  # links of a whole batch would take several copies of it
            part = links.slice(start, ROWS)
            at = np.searchsorted(pairs, part.flatten().to_numpy())
            offsets = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False))])
            for own, values in zip(sums, (best, n)):
                total = np.concatenate([[0], np.cumsum(values[at], dtype=np.int64)])
                own[start:start + ROWS] = total[offsets[1:]] - total[offsets[:-1]]
        return pa.StructArray.from_arrays([pa.array(own) for own in sums], names=["n_best", "count_sum"])

    aligned = aligned.drop("n_best", "count_sum")
    return aligned.select("*", score("links").alias("_scored")).select(*aligned.columns, "_scored.n_best", "_scored.count_sum")
