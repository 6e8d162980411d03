"""Result tables written as CSV read back unchanged."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventlens.sources.sinks import current_folder, read_csv_result, read_table, write_table


def test_csv_round_trip_keeps_awkward_values(spark):
    # Made-up rows with awkward text for the test.
    rows = [
        (1, 'comma, and "quotes"', dt.datetime(2024, 1, 1, 10, 0, 59), 1.25),
        (2, "line\nbreak", dt.datetime(2024, 2, 29, 23, 59, 1), None),
        (3, "Überprüfung ñ 東京", None, 0.0),
        (4, None, dt.datetime(2024, 3, 1, 0, 0, 0), -3.5),
        (5, "", dt.datetime(2024, 3, 1, 0, 0, 0), 2.0),
        (6, " view ", dt.datetime(2024, 3, 1, 0, 0, 0), 2.0),
    ]
    df = spark.createDataFrame(rows, "id bigint, text string, at timestamp_ntz, amount double")
    path = os.path.join(tempfile.mkdtemp(prefix="eventlens-sink-test-"), "out")
    assert write_table(df, path)
    write_table(df.limit(2), path)  # a second run replaces the first
    write_table(df, path)
    back = read_csv_result(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_empty_result_writes_nothing(spark):
    df = spark.createDataFrame([], "id bigint")
    path = os.path.join(tempfile.mkdtemp(prefix="eventlens-sink-test-"), "empty")
    assert write_table(df, path, skip_empty=True) is False
    assert not os.path.exists(path)


def test_an_empty_result_replaces_earlier_rows(spark, tmp_path):
    path = str(tmp_path / "found")
    df = spark.createDataFrame([(1, "a")], "n int, t string")
    assert write_table(df, path, skip_empty=True) is True
    assert write_table(df.limit(0), path, skip_empty=True) is False
    assert read_csv_result(spark, path, df.schema).count() == 0


def test_readers_keep_their_version_while_runs_repeat_or_fail(spark, tmp_path):
    path = str(tmp_path / "result")
    with pytest.raises(FileNotFoundError):
        read_table(spark, path)
    write_table(spark.range(5), path, fmt="parquet")
    first = read_table(spark, path)
    broken = spark.range(100, numPartitions=4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_table(broken, path, fmt="parquet")
    assert read_table(spark, path).count() == 5
    # A run may read the result that it replaces.
    write_table(read_table(spark, path).where("id < 2"), path, fmt="parquet", partition_by=None)
    assert read_table(spark, path).count() == 2
    assert first.count() == 5
    assert current_folder(spark, path).startswith(path)
