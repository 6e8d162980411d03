"""Quality rules: measures against a simple version, cutoffs against exact binomial sums."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import comb

from pyspark.sql import functions as F

from eventlens.llm import quality_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _measures(text):
    text = text or ""
    words, lines = WORD.findall(text), [row for row in text.split("\n") if WORD.search(row)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_a_simple_version(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "\n\n", "a", "a b", "a b c", "a a a a", "a b c a b c", "a b a b a b a", "x\ny\nx\n \nx ", "é é #|<>&%$* 🎈", "w " * 5000]
    texts += ["".join(rng.choice(["a", "b", "c", "d#"]) + rng.choice([" ", "\n", "\t", "  "]) for _ in range(rng.randrange(60))) for _ in range(150)]
    rows = [(k, t, "old", 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string, w long")  # two names that clash
    got = rules.measure_texts(docs)
    assert got.columns == ["doc_id", "text", "w", *rules.MEASURES]
    assert [(r.doc_id, *r[3:]) for r in got.orderBy("doc_id").collect()] == [(k, *_measures(t)) for k, t in enumerate(texts)]
    assert rules.measure_texts(docs.limit(0)).count() == 0


def test_allowed_rejections_are_the_exact_binomial_bound(spark):
    risk, error = 0.03, 0.01
    sizes = [0, 1, 100, 151, 152, 400, 1000]
    rows = spark.createDataFrame([(n,) for n in sizes], "n long")
    got = [r[0] for r in rows.orderBy("n").select(rules.allowed_rejections(F.col("n"), risk, F.lit(error))).collect()]

    def most(n):
        below, k = 0.0, -1
        while k < n:
            below += comb(n, k + 1) * risk ** (k + 1) * (1 - risk) ** (n - k - 1)
            if below > error:
                return k
            k += 1
        return k

    assert got == [most(n) for n in sizes]
    assert got[3:5] == [-1, 0]


def _document(rng, symbols):
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(80)]
    for i in rng.sample(range(80), symbols):
        words[i] = "###"
    return " ".join(words)


def test_cutoffs_reject_poor_texts_and_spare_good_ones(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for k in range(1600):
        poor = k % 4 == 0
        rows.append((k, _document(rng, rng.randint(20, 40) if poor else rng.randint(0, 10)), "few" if k < 40 else None if k % 3 else "many"))
        labels += [(k, 0 if poor else 1)] * (2 if k % 7 == 0 else 1)
    rows += [(None, _document(rng, 30), "many"), (5000, "too short", "many"), (5001, _document(rng, 30), "unseen"), (5002, None, None)]
    labels += [(None, 1), (44, 1), (46, None), (9999, 1)]  # the second contradicts an earlier label
    measured = rules.measure_texts(spark.createDataFrame(rows, "doc_id long, text string, kind string")).drop("text")
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    cutoffs = rules.fit_cutoffs(measured, known, "kind", risk=0.06)
    found = {(r.stratum, r.rule): r for r in cutoffs.collect()}
    assert {key for key in found if key[1] == "symbols"} == {("many", "symbols"), (None, "symbols")}  # 30 good texts prove nothing about "few"
    assert found["many", "symbols"].good_rejected == 0
    verdicts = rules.apply_cutoffs(measured.withColumn("kept", F.lit("old")), cutoffs, "kind").collect()
    assert len(verdicts) == len(rows)
    for r in verdicts:
        poor = r.doc_id is None or r.doc_id < 1600 and r.doc_id % 4 == 0 and r.kind != "few" or r.doc_id in (5000, 5002)
        assert r.kept != poor, r
        assert r.base_failed == (r.doc_id in (5000, 5002))


def test_without_labels_only_the_fixed_rules_hold(spark):
    measured = rules.measure_texts(spark.createDataFrame([(1, "### " * 60, "a"), (2, " ".join(map(str, range(60))), "a")], "doc_id long, text string, kind string"))
    cutoffs = rules.fit_cutoffs(measured, spark.createDataFrame([], "doc_id long, quality int"), "kind")
    assert {r.doc_id: r.kept for r in rules.apply_cutoffs(measured, cutoffs, "kind").collect()} == {1: False, 2: True}
