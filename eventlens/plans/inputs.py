"""Inputs shared by the named queries: raw, cleaned and prepared events.

Each builder returns a lazy DataFrame over the tables in ``folder``;
Catalyst prunes the columns each query does not use.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ..operators.cleaning import clean_events
from ..operators.preparation import prepare_events
from ..sources import tables

log = logging.getLogger("eventlens")


def raw_events(spark: SparkSession, folder: str) -> DataFrame:
    return tables.shop_events(spark, folder)


def cleaned_events(spark: SparkSession, folder: str, spread: bool = False) -> DataFrame:
    """Clean rows under the raw column names (``event_time`` kept).

    ``spread`` suits queries that need every distinct row; funnels of users do
    not, and Spark then reads only the columns they use.
    """
    return clean_events(raw_events(spark, folder), time_col="event_time", spread=spread)


def prepared_events(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned events with calendar fields and 30-minute sessions."""
    return prepare_events(raw_events(spark, folder))


def order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Orders as purchase events (repeats once, every status)."""
    return tables.orders_as_events(tables.shop_orders(spark, folder))


def users(spark: SparkSession, folder: str) -> DataFrame:
    return tables.shop_users(spark, folder)
