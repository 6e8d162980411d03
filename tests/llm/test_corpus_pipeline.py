"""Single stages of the corpus pipeline on made-up documents with missing and repeated ids."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, _found string"


def _text(seed, letters, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))


def test_one_of_several_copies_stays_whatever_their_ids(spark):
    copy, near = _text(1, "abcdefg"), _text(1, "abcdefg") + " more"
    rows = [(7, copy, "a"), (7, copy, "a"), (None, copy, "a"), (None, copy, "b"), (8, near, "a"),  # one group
            (9, _text(2, "abcdefg"), "a"), (9, _text(3, "abcdefg"), "a"),  # different texts with one id
            (None, None, "a"), (None, None, "a"), (10, None, "a"), (11, "", None)]  # nothing to compare; two are equal rows
    docs = spark.createDataFrame([(i, t, "en", s, 1, 0.5, "x") for i, t, s in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert sum(t in (copy, near) for _, t in found) == 1
    assert sorted((i or 0, t or "") for i, t in found if t not in (copy, near)) == sorted(
        [(9, rows[5][1]), (9, rows[6][1]), (0, ""), (10, ""), (11, "")])


def test_languages_are_filled_in_and_other_columns_stay(spark):
    rows = [(None if k % 2 else k, _text(k, "abcde" if k % 3 else "vwxyz"), None if k % 5 == 0 else "one" if k % 3 else "two", "s", k, k / 2, f"f{k}")
            for k in range(60)] + [(60, "123 456", "one", "s", 60, 30.0, "f60"), (61, None, None, "s", 61, 30.5, "f61")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(i, t, "one" if k % 3 else "two", s, k, score, found) for i, t, _, s, k, score, found in rows[:60]]
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[4]) == want
