"""Event preparation: the input every downstream analysis reads.

Raw tracker rows are renamed to engine names, cleaned, given calendar
fields and 30-minute sessions.  The tracker's own session token takes part
in the repeat test and is then replaced by the computed ``session_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..functions.columns import require_columns
from ..sources.tables import events_as_engine_columns
from .cleaning import REQUIRED_COLUMNS, calendar_features, clean_events
from .sessions import sessionize_chunks, threshold_micros, with_chunk

PREPARED_COLUMNS = ("timestamp", "event_type", "product_id", "category_id", "category_code", "brand",
                    "price", "quantity", "user_id", "user_agent", "ingested_at",
                    "date", "hour", "day_of_week", "week", "month", "session_id")


def prepare_events(raw: DataFrame, time_threshold: float = 30, time_unit: str = "minutes") -> DataFrame:
    """Clean, add calendar fields and sessions.

    Fails before any work when ``user_id``, ``event_type`` or the event time
    is missing.  Columns keep their input order; ``session_id`` is last.

    Repeats have the same user and time, so one shuffle by user and stretch of
    time serves both the repeat test and the sessions.
    """
    df = events_as_engine_columns(raw)
    require_columns(df, REQUIRED_COLUMNS, "event table")
    gap_us = threshold_micros(time_threshold, time_unit)
    cleaned = clean_events(with_chunk(df, gap_us), together=["user_id", "_chunk"])
    return sessionize_chunks(calendar_features(cleaned), gap_us)
