"""A stream stopped and restarted on its checkpoint neither loses nor
repeats rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventlens.operators.cleaning import clean_events
from eventlens.streaming import incremental, jobs, state

T0 = dt.datetime(2024, 1, 1, 9, 0, 0)


def made_up_rows(day: int, users: range) -> list[tuple]:
    # Made-up events for the test; ingested a minute after they happen.
    out = []
    for u in users:
        at = T0 + dt.timedelta(days=day, minutes=u)
        out.append((at, "view", 1, 2, None, "brand", 1.5, 1, u, "s", "agent", at + dt.timedelta(minutes=1)))
    return out


def land(spark, folder: str, name: str, rows: list[tuple], stamp: int) -> None:
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, jobs.EVENT_SCHEMA).coalesce(1).write.parquet(path + ".tmp")
    part = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
    os.rename(os.path.join(path + ".tmp", part), path)
    os.utime(path, (stamp, stamp))


def test_restart_resumes_without_loss_or_repeats(spark):
    base = tempfile.mkdtemp(prefix="eventlens-stream-test-")
    landing, root = os.path.join(base, "landing"), os.path.join(base, "out")
    os.makedirs(landing)
    day0, day1 = made_up_rows(0, range(1, 6)), made_up_rows(1, range(3, 9))
    land(spark, landing, "d0.parquet", day0, 1_700_000_000)
    land(spark, landing, "d1.parquet", day1, 1_700_000_100)
    jobs.run_clean_append(spark, landing, root, max_files_per_trigger=1, state_partitions=2)
    assert jobs.clean_table(spark, root).count() == 11

    # A later file with a re-sent copy of a day-1 row and one row that fails cleaning.
    bad = list(made_up_rows(2, range(20, 21))[0])
    bad[6] = -1.0
    day2 = made_up_rows(2, range(10, 13)) + [day1[0], tuple(bad)]
    land(spark, landing, "d2.parquet", day2, 1_700_000_200)
    jobs.run_clean_append(spark, landing, root, max_files_per_trigger=1, state_partitions=2)

    everything = spark.createDataFrame(day0 + day1 + day2, jobs.EVENT_SCHEMA)
    expected = clean_events(everything, time_col="event_time")
    got = jobs.clean_table(spark, root)
    assert got.count() == expected.count() == 14
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    quarantine = spark.read.parquet(os.path.join(root, "quarantine"))
    assert [r.failed_rule for r in quarantine.collect()] == ["price"]


def test_files_that_land_days_late_lose_no_rows(spark):
    base = tempfile.mkdtemp(prefix="eventlens-stream-test-")
    landing, root = os.path.join(base, "landing"), os.path.join(base, "out")
    os.makedirs(landing)
    days = [made_up_rows(day, range(1, 4)) for day in (10, 11, 12, 4)]
    unknown = list(days[0][0])
    unknown[-1] = None  # ingested at an unknown time
    # The last file repeats rows of the newest day and of its own day.
    files = days + [[days[2][0], days[3][1], tuple(unknown), tuple(unknown)], [tuple(unknown)] + made_up_rows(3, range(1, 2))]
    for k, rows in enumerate(files):
        land(spark, landing, f"f{k}.parquet", rows, 1_700_000_000 + 100 * k)
    jobs.run_clean_append(spark, landing, root, max_files_per_trigger=1, state_partitions=2)
    expected = spark.createDataFrame([r for rows in files for r in rows], jobs.EVENT_SCHEMA).distinct()
    got = jobs.clean_table(spark, root)
    assert got.count() == expected.count() == 14
    assert got.exceptAll(expected).count() == 0


def test_running_totals_count_rows_that_land_six_days_late(spark):
    """Made-up files, the last of which repeats rows and brings a day that was ingested six days before the newest."""
    base = tempfile.mkdtemp(prefix="eventlens-stream-test-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    files = [made_up_rows(10, range(1, 4)), made_up_rows(11, range(1, 4)), made_up_rows(5, range(2, 9)) + made_up_rows(11, range(3, 4))]
    runs = {"hourly": jobs.run_hourly_counts, "sessions": jobs.run_sessions, "funnel": jobs.run_daily_funnel, "fraud": jobs.run_fraud_flags}
    for k, rows in enumerate(files):
        land(spark, landing, f"f{k}.parquet", rows, 1_700_000_000 + 100 * k)
        for name, run in runs.items():  # stopped after each file and started again
            run(spark, landing, os.path.join(base, name), state_partitions=2)
    hours = jobs.hourly_counts(spark, os.path.join(base, "hourly")).collect()
    assert sorted((r.hour_start.day, r.events) for r in hours) == [(6, 7), (11, 3), (12, 3)]
    sessions = jobs.session_table(spark, os.path.join(base, "sessions")).collect()
    assert len(sessions) == 13 and {r.session_id for r in sessions if r.user_id == 3} == {"3_1", "3_2", "3_3"}
    funnel = jobs.daily_funnel(spark, os.path.join(base, "funnel")).where("step_number = 1").collect()
    assert sorted((r.date.day, r.users) for r in funnel) == [(6, 7), (11, 3), (12, 3)]
    users = jobs._current(spark, os.path.join(base, "fraud"), "users", jobs.USER_STATE_SCHEMA).collect()
    assert {r.user_id: r._rows for r in users} == {1: 2, 2: 3, 3: 3, 4: 1, 5: 1, 6: 1, 7: 1, 8: 1}


def test_a_merged_day_takes_up_rows_that_land_later(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="eventlens-stream-test-"), "features")
    table = lambda rows: spark.createDataFrame(rows, jobs.EVENT_SCHEMA)
    first = made_up_rows(1, range(1, 5)) + made_up_rows(2, range(1, 5))
    incremental.run_all_days(spark, table(first), root, 2)
    day = incremental.ingestion_days(table(first))[0]
    assert incremental.merge_day(spark, table(first), root, day) is False
    late = first + made_up_rows(1, range(4, 7))  # one copy and two new rows
    assert incremental.merge_day(spark, table(late), root, day) is True
    found = incremental.run_all_days(spark, table(late), root, 2)
    assert {r.user_id: (r.total_events, r.total_sessions, r.total_spending) for r in found.collect()} == {
        **{u: (2, 2, 3.0) for u in range(1, 5)}, 5: (1, 1, 1.5), 6: (1, 1, 1.5)}


def test_a_backlog_of_several_merges_reads_the_log_once(spark):
    """Made-up events of 40 days, some of them sent twice."""
    base = tempfile.mkdtemp(prefix="eventlens-stream-test-")
    rows = [r for day in range(40) for r in made_up_rows(day, range(1, 4))] + made_up_rows(20, range(1, 3))
    spark.createDataFrame(rows, jobs.EVENT_SCHEMA).write.parquet(f"{base}/log")
    log = spark.read.parquet(f"{base}/log")
    read, unseen_rows = [], state.unseen_rows
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(state, "unseen_rows", lambda rows, *more: read.append(rows) or unseen_rows(rows, *more))
        found = incremental.run_all_days(spark, log, f"{base}/features", 2)
    assert len(read) == 3 and not any(f"{base}/log" in file for rows in read for file in rows.inputFiles())
    assert {r.user_id: (r.total_events, r.total_sessions) for r in found.collect()} == {u: (40, 40) for u in (1, 2, 3)}


def test_a_merge_that_stopped_halfway_is_repeated_without_counting_twice(spark):
    root = tempfile.mkdtemp(prefix="eventlens-stream-test-")
    counts = lambda rows: spark.createDataFrame(rows, "key long, n long")
    merge = lambda rows, version: state.merge_state(
        f"{root}/t", counts([]).schema, counts(rows), state.key_bucket(4, "key"),
        lambda stored, more: stored.unionByName(more).groupBy("key").agg(F.sum("n").alias("n")), version)
    merge([(k, 1) for k in range(20)], 0)
    merge([(3, 10), (4, 10)], 1)
    merge([(3, 100)], 2)
    merge([(3, 100), (5, 100)], 2)  # the same version again, now whole
    read = lambda version: {r.key: r.n for r in state.read_state(spark, f"{root}/t", counts([]).schema, version).collect()}
    ones = {k: 1 for k in range(20)}
    assert read(3) == {**ones, 3: 111, 4: 11, 5: 101}
    assert state.last_commit(spark, root)[0] == -1
