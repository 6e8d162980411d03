"""Readers for the shop tables stored as Parquet in one folder.

``read_table(spark, folder, name)`` reads ``<folder>/<name>.parquet``.  Scans
are lazy, so Catalyst prunes columns and pushes filters into the Parquet
reader for whatever the caller selects.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHOP_EVENTS = "shop_events"
SHOP_ORDERS = "shop_orders"
SHOP_USERS = "shop_users"
EXPORT_FILES = "export_files"
EXPORT_LINES = "export_lines"
EXCHANGE_RATES = "exchange_rates"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def shop_events(spark: SparkSession, folder: str) -> DataFrame:
    """The raw event log, columns as delivered by the tracker."""
    return read_table(spark, folder, SHOP_EVENTS)


def shop_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SHOP_ORDERS)


def shop_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SHOP_USERS)


def events_as_engine_columns(raw: DataFrame) -> DataFrame:
    """The event log under engine names: ``event_time`` becomes ``timestamp``
    and ``user_session`` becomes ``session_id``."""
    renames = {}
    for c in raw.columns:
        low = c.lower()
        if low == "event_time":
            renames[c] = "timestamp"
        elif low == "user_session":
            renames[c] = "session_id"
    return raw.withColumnsRenamed(renames) if renames else raw


def orders_as_events(orders: DataFrame) -> DataFrame:
    """Orders seen as purchase events: exact repeated rows count once.

    ``placed_at`` is the timestamp and ``revenue`` the monetary value.
    """
    return (orders.dropDuplicates()
                  .select("user_id", F.col("placed_at").alias("timestamp"),
                          F.lit("purchase").alias("event_type"), "revenue", "order_id"))
