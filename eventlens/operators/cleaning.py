"""Cleaning and calendar features for event tables.

``clean_events`` applies, in order, exact de-duplication, the required-field
filter and the value-domain filter.  Each step is also available alone.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ..session import materialize

log = logging.getLogger("eventlens")

REQUIRED_COLUMNS = ("user_id", "event_type", "timestamp")


def exact_dedupe(df: DataFrame, spread: bool = True, together: Sequence[str] | None = None) -> DataFrame:
    """Drop rows equal to another row in every column.

    Nulls compare equal to nulls and NaN to NaN (Spark normalises both in
    grouping keys).  The shuffle hashes all columns, so a single heavy user
    or key does not concentrate in one task.

    With ``spread`` rows are shuffled before any are compared.  Otherwise each
    reading task first collects the distinct rows of its whole file split in
    memory, which are many times larger than the split and nearly all stay.
    Without it Spark can leave the step out where repeats change nothing.

    ``together`` names columns to shuffle by instead of all, so that a later
    step that groups or joins by them needs no second shuffle of whole rows.
    """
    if spread:
        df = df.repartition(*[F.col("`" + c.replace("`", "``") + "`") for c in together or df.columns])
    return df.dropDuplicates()


def required_field_filter(df: DataFrame, user_col: str = "user_id",
                          type_col: str = "event_type", time_col: str = "timestamp") -> DataFrame:
    """Keep rows whose user, event type and time are all present."""
    cond = F.lit(True)
    for c in (user_col, type_col, time_col):
        if c in df.columns:
            cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def value_domain_filter(df: DataFrame, price_col: str = "price",
                        quantity_col: str = "quantity") -> DataFrame:
    """Keep ``price >= 0`` and ``quantity > 0``; each test applies only when
    its column exists.  Null and NaN prices and null quantities fail."""
    cond = F.lit(True)
    if price_col in df.columns:
        p = F.col(price_col)
        cond = cond & p.isNotNull() & ~F.isnan(p) & (p >= 0)
    if quantity_col in df.columns:
        q = F.col(quantity_col)
        cond = cond & q.isNotNull() & (q > 0)
    return df.where(cond)


def clean_events(df: DataFrame, user_col: str = "user_id", type_col: str = "event_type",
                 time_col: str = "timestamp", spread: bool = True, together: Sequence[str] | None = None) -> DataFrame:
    """The standard cleaning: de-duplicate (see :func:`exact_dedupe`), require fields, check values."""
    distinct = exact_dedupe(df, spread, together)
    return value_domain_filter(required_field_filter(distinct, user_col, type_col, time_col))


def clean_with_report(raw: DataFrame, user_col: str = "user_id", type_col: str = "event_type",
                      time_col: str = "timestamp") -> tuple[DataFrame, Row]:
    """:func:`clean_events` with the rows that each step drops.  The distinct
    rows are stored, so the costly de-duplication runs once for both."""
    distinct = materialize(exact_dedupe(raw))
    complete = F.lit(True)
    for c in (user_col, type_col, time_col):
        complete = complete & F.col(c).isNotNull()
    price_ok = F.lit(True)
    if "price" in raw.columns:
        price_ok = F.coalesce(~F.isnan("price") & (F.col("price") >= 0), F.lit(False))
    quantity_ok = F.lit(True)
    if "quantity" in raw.columns:
        quantity_ok = F.coalesce(F.col("quantity") > 0, F.lit(False))
    report = distinct.agg(
        F.count(F.lit(1)).alias("distinct"), F.count_if(~complete).alias("incomplete"),
        F.count_if(complete & ~price_ok).alias("bad_price"),
        F.count_if(complete & price_ok & ~quantity_ok).alias("bad_quantity"),
        F.count_if(complete & price_ok & quantity_ok).alias("kept"))
    report = report.select(raw.agg(F.count(F.lit(1))).scalar().alias("rows"), "*").first()
    cleaned = value_domain_filter(required_field_filter(distinct, user_col, type_col, time_col))
    log.info("cleaning: %d rows, %d repeats, %d incomplete, %d with a bad price, %d with a bad quantity, %d kept",
             report["rows"], report["rows"] - report["distinct"], report["incomplete"], report["bad_price"],
             report["bad_quantity"], report["kept"])
    return cleaned, report


def calendar_features(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Add ``date``, ``hour``, ``day_of_week`` (Monday 0), ISO ``week`` and
    ``month``, all read from the wall time without any zone shift."""
    t = F.col(time_col)
    return df.withColumns({
        "date": F.to_date(t),
        "hour": F.hour(t),
        "day_of_week": F.weekday(t),
        "week": F.weekofyear(t),
        "month": F.month(t),
    })
