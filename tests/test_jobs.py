"""The batch jobs on a small event log: laws that their results must keep."""

from __future__ import annotations

import numpy as np
from eventlens.plans import event_queries
from eventlens.plans.inputs import prepared_events
from eventlens.sources.sinks import read_table


def test_cleaning_reports_what_each_rule_drops(spark, sf0001, caplog):
    kept = event_queries.clean_events(spark, sf0001).count()
    raw = spark.read.parquet(f"{sf0001}/shop_events.parquet").toPandas()
    distinct = raw.drop_duplicates()
    complete = distinct.dropna(subset=["user_id", "event_type", "event_time"])
    priced = complete[complete["price"] >= 0]
    assert [r.args for r in caplog.records if r.message.startswith("cleaning")] == [
        (len(raw), len(raw) - len(distinct), len(distinct) - len(complete), len(complete) - len(priced),
         len(priced) - kept, kept)]
