"""Plan shape checks and properties that must hold for any input."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

import numpy as np
import pytest
from hypothesis import strategies as st

from eventlens.operators import  sessions
from eventlens.operators.cleaning import exact_dedupe
from eventlens.plans import inputs

T0 = datetime(2024, 1, 1)


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_preparation_plan_has_no_python_and_no_global_window(spark, sf0001):
    plan = executed_plan(inputs.prepared_events(spark, sf0001))
    assert "Python" not in plan and "ArrowEval" not in plan
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert all(w.strip() for w in windows), windows


def test_repeats_are_dropped_after_the_shuffle(spark):
    rows = [(1, 0.0), (1, -0.0), (2, float("nan")), (2, float("nan")), (3, None), (3, None), (4, 1.5)]
    distinct = exact_dedupe(spark.createDataFrame(rows, "`a.b` long, price double").repartition(7))
    above_shuffle, _, below = executed_plan(distinct).partition("Exchange hashpartitioning")
    assert "HashAggregate" in above_shuffle and "HashAggregate" not in below
    assert sorted(r[0] for r in distinct.collect()) == [1, 2, 3, 4]


@pytest.mark.parametrize("columns", [["timestamp"], ["user_id", "event_type", "hour", "price"]])
def test_reading_tasks_of_prepared_events_hold_no_distinct_rows(spark, sf0001, columns):
    above_shuffle, _, below = executed_plan(inputs.prepared_events(spark, sf0001).select(*columns)).partition("REPARTITION_BY_COL")
    assert "HashAggregate" in above_shuffle and "FileScan" in below and "HashAggregate" not in below


def test_prepared_events_are_shuffled_whole_only_once(spark, sf0001):
    def nodes(plan):
        yield plan
        for i in range(plan.children().length()):
            yield from nodes(plan.children().apply(i))

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = inputs.prepared_events(spark, sf0001)._jdf.queryExecution().executedPlan().initialPlan()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = [n for n in nodes(plan) if n.nodeName() == "Exchange"]
    assert len([n for n in shuffles if "user_agent" in n.output().mkString(",")]) == 1


event_rows = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from(["view", "cart", "purchase", "View", "remove_from_cart"]),
              st.integers(0, 24 * 90)),
    min_size=1, max_size=60)


def test_sessions_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(2)
    rows = [(int(rng.integers(1, 8)), "view", T0 + timedelta(minutes=int(m)))
            for m in rng.integers(0, 60 * 24 * 3, 400)]
    df = spark.createDataFrame(rows, "user_id bigint, event_type string, timestamp timestamp_ntz")
    a = sessions.sessionize(df)
    b = sessions.sessionize(df.repartition(11))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
