"""Operator behaviour on small tables built here, odd rows included."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventlens.functions.ranking import dense_rank_by_value, exact_quantiles, prefix_sum
from eventlens.operators import anomaly as an
from eventlens.operators import cleaning, rfm, sessions, timeseries
from eventlens.plans.inputs import prepared_events

T0 = datetime(2024, 1, 1, 0, 0, 0)
BASE = "user_id bigint, event_type string, timestamp timestamp_ntz"


def events(spark, rows, schema=BASE):
    return spark.createDataFrame(rows, schema)


def hourly(users_types):
    return [(u, t, T0 + timedelta(hours=i)) for i, (u, t) in enumerate(users_types)]


# Cleaning and sessions -------------------------------------------------------

def test_dedupe_required_and_domain(spark):
    schema = BASE + ", price double, quantity bigint"
    rows = [(1, "view", T0, 100.0, 1), (2, "cart", T0, 200.0, 2), (3, "view", T0, 150.0, 1),
            (4, "purchase", T0, 300.0, 3), (5, "view", T0, 120.0, 1)]
    df = events(spark, rows + rows[:2], schema)
    assert cleaning.exact_dedupe(df).count() == 5
    nulls = events(spark, [(1, "view", T0, 1.0, 1), (None, "cart", T0, 1.0, 1), (3, None, T0, 1.0, 1),
                           (4, "view", None, 1.0, 1), (5, "", T0, 1.0, 1)], schema)
    kept = sorted(r.user_id for r in cleaning.required_field_filter(nulls).collect())
    assert kept == [1, 5]  # blank text is not null
    odd = events(spark, [(1, "v", T0, 0.0, 1), (2, "v", T0, -50.0, 1), (3, "v", T0, float("nan"), 1),
                         (4, "v", T0, None, 1), (5, "v", T0, 1.0, 0), (6, "v", T0, 1.0, -1),
                         (7, "v", T0, 1.0, None)], schema)
    assert [r.user_id for r in cleaning.value_domain_filter(odd).collect()] == [1]


def test_calendar_features(spark):
    df = events(spark, [(1, "view", datetime(2024, 1, 1, 10, 30)), (1, "view", datetime(2024, 12, 30, 23, 0)),
                        (1, "view", datetime(2024, 6, 30, 0, 0))])
    out = {r.timestamp: r for r in cleaning.calendar_features(df).collect()}
    r = out[datetime(2024, 1, 1, 10, 30)]
    assert (r.hour, r.day_of_week, r.week, r.month) == (10, 0, 1, 1)
    assert out[datetime(2024, 12, 30, 23, 0)].week == 1
    assert out[datetime(2024, 6, 30, 0, 0)].day_of_week == 6


@pytest.mark.parametrize("minutes,expected", [
    ([0, 15, 46, 60], ["1_1", "1_1", "1_2", "1_2"]),          # a 31-minute gap splits
    ([0, 30, 60], ["1_1", "1_1", "1_1"]),                     # exactly 30 minutes does not
    ([0, 0, 31, 31], ["1_1", "1_1", "1_2", "1_2"]),           # equal times share a session
    ([0, 60, 120, 180], ["1_1", "1_2", "1_3", "1_4"]),
    ([29, 31, 62], ["1_1", "1_1", "1_2"]),                    # across a chunk boundary
])
def test_sessionize_gap_rule(spark, minutes, expected):
    df = events(spark, [(1, "view", T0 + timedelta(minutes=m)) for m in minutes])
    got = [r.session_id for r in sessions.sessionize(df).orderBy("timestamp", "session_id").collect()]
    assert got == expected


def test_sessionize_matches_row_by_row(spark):
    rng = np.random.default_rng(7)
    rows = []
    for u in range(1, 6):
        t = T0
        for _ in range(60):
            t += timedelta(minutes=int(rng.choice([0, 1, 29, 30, 31, 45, 200])))
            rows.append((u, "view", t))
    out = sessions.sessionize(events(spark, rows)).toPandas()
    for u, grp in out.groupby("user_id"):
        grp = grp.sort_values("timestamp")
        gaps = grp["timestamp"].diff() > pd.Timedelta(minutes=30)
        expected = [f"{u}_{n}" for n in gaps.cumsum() + 1]
        assert list(grp["session_id"]) == expected


def test_unknown_time_unit_fails(spark):
    with pytest.raises(ValueError):
        sessions.sessionize(events(spark, [(1, "view", T0)]), 30, "days")


# Funnels ---------------------------------------------------------------------

def rows_of_funnel(df):
    return [(r.step, r.users, r.conversion_rate, r.drop_off_rate) for r in df.orderBy("step_number").collect()]


# Cohorts ---------------------------------------------------------------------


# RFM -------------------------------------------------------------------------

def test_rfm_metrics_fixture(spark):
    schema = BASE + ", price double"
    df = events(spark, [(1, "view", datetime(2024, 1, 1), 100.0), (1, "view", datetime(2024, 1, 2), 200.0),
                        (1, "view", datetime(2024, 1, 3), 300.0), (2, "view", datetime(2024, 1, 10), 150.0),
                        (2, "view", datetime(2024, 1, 11), 250.0), (3, "view", datetime(2023, 1, 1), 50.0)], schema)
    got = {r.user_id: (r.recency, r.frequency, r.monetary) for r in rfm.rfm_metrics(df).collect()}
    assert got == {1: (8, 3, 600.0), 2: (0, 2, 400.0), 3: (375, 1, 50.0)}


def test_rfm_purchase_count_mode_drops_non_buyers(spark):
    df = events(spark, [(1, "view", T0), (1, "purchase", T0), (2, "view", T0)])
    assert [r.user_id for r in rfm.rfm_metrics(df).collect()] == [1]


def rfm_table(spark, recency, frequency, monetary):
    rows = [(i + 1, r, f, m) for i, (r, f, m) in enumerate(zip(recency, frequency, monetary))]
    return spark.createDataFrame(rows, "user_id bigint, recency bigint, frequency bigint, monetary double")


def test_quantile_scores_and_fallback(spark):
    n = 11
    table = rfm_table(spark, list(range(n)), list(range(1, n + 1)), [float(x) for x in range(n)])
    scored = {r.user_id: r for r in rfm.assign_rfm_scores(table).collect()}
    assert [scored[i].f_score for i in range(1, n + 1)] == [1, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    assert scored[1].r_score == 5 and scored[n].r_score == 1
    tied = rfm_table(spark, [0, 0, 0, 0, 0, 1, 2], [1] * 7, [5.0] * 7)
    out = {r.user_id: r for r in rfm.assign_rfm_scores(tied).collect()}
    assert [out[i].r_score for i in range(1, 8)] == [1, 1, 1, 1, 1, 3, 5]
    assert {out[i].f_score for i in range(1, 8)} == {3}
    fixed = {r.user_id: r.r_score for r in rfm.assign_rfm_scores(tied, fix_recency_fallback=True).collect()}
    assert [fixed[i] for i in range(1, 8)] == [5, 5, 5, 5, 5, 3, 1]


def test_quantile_scores_match_pandas_qcut(spark):
    rng = np.random.default_rng(3)
    freq = rng.integers(1, 400, 500)
    table = rfm_table(spark, rng.integers(0, 180, 500).tolist(), freq.tolist(), rng.gamma(2, 50, 500).round(2).tolist())
    got = rfm.assign_rfm_scores(table).toPandas().sort_values("user_id")
    expected = pd.qcut(pd.Series(freq), 5, labels=[1, 2, 3, 4, 5]).astype(int).tolist()
    assert got["f_score"].tolist() == expected


def test_segments_rule_order(spark):
    rows = [(1, 5, 5, 5), (2, 1, 4, 1), (3, 3, 3, 1), (4, 4, 2, 1), (5, 2, 3, 1), (6, 1, 1, 5), (7, 2, 2, 2),
            (8, 3, 2, 1)]
    df = spark.createDataFrame(rows, "user_id bigint, r_score int, f_score int, m_score int")
    got = [r.segment for r in rfm.rfm_segments(df).orderBy("user_id").collect()]
    assert got == ["Champions", "Loyal Customers", "Potential Loyalists", "New Customers", "At Risk",
                   "Can't Lose Them", "Hibernating", "About to Sleep"]


# Ranking helpers -------------------------------------------------------------

def test_prefix_sum_and_quantiles_match_numpy(spark):
    rng = np.random.default_rng(11)
    values = np.concatenate([rng.integers(0, 50, 3000), np.full(2000, 7)]).astype(float)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    probs = [0.0, 0.05, 0.2, 0.5, 0.8, 1.0]
    got = exact_quantiles(df, "v", probs, ranges=6).first()["quantiles"]
    assert np.allclose(got, np.quantile(values, probs))
    hist = df.groupBy("v").count()
    cum = prefix_sum(hist, "v", "count", ranges=5).toPandas().sort_values("v")
    assert cum["cum"].tolist() == cum["count"].cumsum().tolist()
    ranked = dense_rank_by_value(df.distinct(), "v", "d", ranges=4).toPandas()
    expected = ranked["v"].rank(method="dense").astype(int)
    assert ranked["d"].tolist() == expected.tolist()


# Anomalies -------------------------------------------------------------------

def test_zscore_fixture(spark):
    df = spark.createDataFrame([(i, 100.0) for i in range(90)] + [(90 + i, 5000.0) for i in range(10)],
                               "user_id bigint, price double")
    assert an.zscore_outliers(df, "price", 3.0).count() == 0
    out = an.zscore_outliers(df, "price", 2.0).collect()
    assert len(out) == 10 and {r.anomaly_type for r in out} == {"too_high"}
    assert abs(out[0].deviation - 2.985) < 1e-3
    const = spark.createDataFrame([(1, 5.0), (2, 5.0)], "user_id bigint, price double")
    assert an.zscore_outliers(const).count() == 0


def test_fraud_rules(spark):
    rows = [(1, "view", T0 + timedelta(minutes=i), i % 24) for i in range(200)]
    rows += [(2, "view", T0, 1), (2, "cart", T0, 2)]
    df = spark.createDataFrame(rows, BASE + ", hour int")
    got = {r.user_id: (r.flags, r.risk_score, r.total_events) for r in an.fraud_rule_flags(df).collect()}
    assert got == {1: ("high_frequency, low_diversity", 2, 200), 2: ("night_activity", 1, 2)}
    empty = an.fraud_rule_flags(df.where("user_id = 3"))
    assert empty.count() == 0 and empty.columns == ["user_id", "flags", "total_events", "risk_score"]


def test_rolling_band(spark):
    counts = [10, 11, 9, 10, 11, 9, 10, 1000]
    df = spark.createDataFrame([(T0 + timedelta(days=i), c) for i, c in enumerate(counts)],
                               "timestamp timestamp_ntz, count bigint")
    assert timeseries.band_anomalies(df, include_current=True).count() == 0
    lagged = timeseries.band_anomalies(df, include_current=False).collect()
    assert [r["count"] for r in lagged] == [1000]
    series = pd.Series(counts, dtype=float)
    assert abs(lagged[0].rolling_mean - series[:7].mean()) < 1e-12
    assert abs(lagged[0].rolling_std - series[:7].std()) < 1e-9


def test_gap_filled_counts_and_weeks(spark):
    df = events(spark, [(1, "view", datetime(2024, 1, 1, 5)), (1, "view", datetime(2024, 1, 4, 23)),
                        (1, "view", datetime(2024, 1, 7, 22))])
    days = [(r.timestamp.day, r["count"]) for r in timeseries.gap_filled_counts(df, "day").collect()]
    assert days == [(1, 1), (2, 0), (3, 0), (4, 1), (5, 0), (6, 0), (7, 1)]
    weeks = [(r.timestamp, r["count"]) for r in timeseries.gap_filled_counts(df, "week").collect()]
    assert weeks == [(datetime(2024, 1, 7), 3)]


# Samples and validation ------------------------------------------------------


# Clustering ------------------------------------------------------------------


@pytest.mark.parametrize("bucket,freq", [("3D", "3D"), ("6h", "6h"), ("W", "W"), ("MS", "MS"), ("ME", "ME"),
                                         ("day", "D"), ("hour", "h")])
def test_buckets_match_pandas_resample(spark, bucket, freq):
    rng = np.random.default_rng(4)
    times = [T0 + timedelta(minutes=int(m)) for m in rng.integers(0, 60 * 24 * 75, 300)]
    df = spark.createDataFrame([(t,) for t in times], "timestamp timestamp_ntz")
    got = timeseries.gap_filled_counts(df, bucket).toPandas()
    expected = pd.Series(1, index=pd.DatetimeIndex(times)).resample(freq).count()
    assert got["count"].tolist() == expected.tolist()
    assert list(pd.to_datetime(got["timestamp"])) == list(expected.index)


def test_approx_daily_users_error_bound(spark, sf001):
    from eventlens.plans import event_queries as evq

    approx = {r.timestamp.date(): (r.users, r.rows) for r in evq.approx_daily_users(spark, sf001).collect()}
    exact = {r.date: (r.users, r.events) for r in evq.daily_active_users(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for day, (users, events) in exact.items():
        est, rows = approx[day]
        assert rows == events
        assert est == users if users < 100 else abs(est - users) <= 0.02 * users


def test_estimated_rfm_scores_match_exact_ones(spark, sf001):
    """At most one user in a hundred scores differently with estimated quantiles."""
    from eventlens.plans import rfm_queries
    cols = ["r_score", "f_score", "m_score"]
    exact = rfm_queries.rfm_quantile_scores(spark, sf001).select("user_id", *cols)
    close = rfm_queries.rfm_scores_approx(spark, sf001).select("user_id", *[F.col(c).alias(c + "_2") for c in cols])
    both = exact.join(close, "user_id")
    assert both.where(" or ".join(f"{c} != {c}_2" for c in cols)).count() <= 0.01 * both.count()


def test_segment_migration_equals_scoring_each_month_alone(spark, sf0001):
    """The one-pass result against metrics, scores and names worked out anew for every month."""
    events = prepared_events(spark, sf0001).select("user_id", "timestamp", "price").cache()
    months = [datetime(2024, m, 1) for m in range(1, 8)]
    expected, before = Counter(), {}
    for start, end in zip(months, months[1:]):
        metrics = rfm.rfm_metrics(events.where(F.col("timestamp") < F.lit(end).cast("timestamp_ntz")),
                                  F.lit(end).cast("timestamp_ntz")).cache()
        now = {r["user_id"]: r["segment"] for r in rfm.rfm_segments(rfm.assign_rfm_scores(metrics)).collect()}
        expected.update((start.strftime("%Y-%m"), before.get(u), s) for u, s in now.items())
        before = now
    actual = {tuple(r)[:3]: r["users"] for r in rfm.segment_migration(events).collect()}
    assert actual == dict(expected)


@pytest.mark.parametrize("values", [[0.001] * 3 + [0.004], [1e17, 2e17, 3e17], [1e30, 2e30], [19.97] * 5])
def test_spending_is_right_for_any_metric(spark, values):
    rows = [(1, "purchase", T0, v, "s") for v in values]
    df = events(spark, rows, BASE + ", price double, session_id string")
    row = an.user_activity_features(df).first()
    assert row["total_spending"] == pytest.approx(sum(values), rel=1e-12)
    assert row["avg_spending"] == pytest.approx(sum(values) / len(values), rel=1e-12)
    assert rfm.rfm_metrics(df).first()["monetary"] == pytest.approx(sum(values), rel=1e-12)


def test_quarter_and_minute_buckets(spark):
    df = events(spark, [(1, "view", datetime(2023, 11, 5, 10, 0, 30)), (1, "view", datetime(2024, 4, 1))])
    assert [tuple(r) for r in timeseries.gap_filled_counts(df, "QS").collect()] == [
        (datetime(2023, 10, 1), 1), (datetime(2024, 1, 1), 0), (datetime(2024, 4, 1), 1)]
    assert timeseries.gap_filled_counts(df, "QE").first()["timestamp"] == datetime(2023, 12, 31)
    short = events(spark, [(1, "view", T0), (1, "view", T0 + timedelta(minutes=16))])
    assert [r["count"] for r in timeseries.gap_filled_counts(short, "15min").collect()] == [1, 1]
    assert timeseries.gap_filled_counts(short, "minute").count() == 17
