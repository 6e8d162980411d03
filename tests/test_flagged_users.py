"""The forest summary and the list of all flagged users, against values worked out from the other results."""

from __future__ import annotations

from eventlens.plans import anomaly_queries as aq
from eventlens.plans.inputs import prepared_events


def test_summary_and_list_agree_with_the_forest_and_the_rules(spark, sf0001):
    users = {r.user_id for r in prepared_events(spark, sf0001).select("user_id").distinct().collect()}
    isolated = {r.user_id for r in aq.isolation_forest_outliers(spark, sf0001).collect()}
    ruled = {r.user_id for r in aq.fraud_rule_flags(spark, sf0001).collect()}
    summary, = aq.forest_summary(spark, sf0001).collect()
    assert (summary.total_users, summary.anomalies_found) == (len(users), len(isolated))
    assert summary.anomaly_rate == round(100 * len(isolated) / len(users), 2) <= 5
    assert summary.features_used == ["total_events", "total_sessions", "events_per_session"]
    flagged = [r.user_id for r in aq.all_flagged_users(spark, sf0001).collect()]
    assert len(flagged) == len(set(flagged)) and set(flagged) == isolated | ruled <= users
