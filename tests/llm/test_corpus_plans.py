"""How the corpus operators are planned: what passes through the driver, and how often texts are scored."""

from __future__ import annotations

import corpus_pipeline
from eventlens.llm import components, minhash_dedup


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _stored_plans(monkeypatch, module) -> list[str]:
    """Collects the plan of every table that ``module`` stores from now on."""
    plans, store = [], module.materialize

    def materialize(df):
        plans.append(_plan(df))
        return store(df)

    monkeypatch.setattr(module, "materialize", materialize)
    return plans


def test_tables_that_grow_with_the_corpus_are_not_broadcast(spark, monkeypatch):
    texts = ["a b c d e f g h", "a b c d e f g h", "i j k l m n o p"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plans = _stored_plans(monkeypatch, minhash_dedup)
    found = minhash_dedup.near_duplicates(docs)
    plans.append(_plan(found))
    assert len(plans) == 4 and not any("Broadcast" in p for p in plans)
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(0, 0), (1, 0), (2, 2)]


def test_components_are_joined_without_a_broadcast(spark, monkeypatch):
    plans = _stored_plans(monkeypatch, components)
    found = components.connected_components(spark.createDataFrame([(3, 2), (2, 1), (5, 4)], "a long, b long"))
    assert len(plans) > 2 and not any("Broadcast" in p for p in plans)
    assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)]


def test_the_language_of_a_text_is_judged_once(spark):
    rows = [(k, "aba cab" if k % 2 else "xyz zyx", "one" if k % 2 else "two", "s") for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert _plan(kept).count("ArrowEvalPython") == 1
    assert kept.count() == 20
