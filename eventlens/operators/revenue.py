"""Order revenue in one currency, per quarter, channel and cohort.

Rates are published on some days only, so an order takes the latest rate at
or before its time.  Each rate is spread over the calendar days on which it
is in force, which turns that search into an equality join on (currency,
day).  The rate table grows with the calendar, never with the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MICROS_PER_DAY, epoch_micros, nan_to_null
from ..functions.ranking import exact_median
from ..session import materialize

BASE_CURRENCY = "USD"


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Orders with the copies of an ``order_id`` counted once."""
    return orders.dropDuplicates(["order_id"])


def rates_per_day(rates: DataFrame, last_day) -> DataFrame:
    """Each rate once per day on which it is in force, with the times between
    which it holds (``_until`` null for the newest).  Of rates published at
    the same time the highest ``rate_id`` is the correction that counts."""
    current = rates.groupBy("currency", "published_at").agg(
        F.max(F.struct("rate_id", "usd_per_unit"))["usd_per_unit"].alias("usd_per_unit"))
    following = F.lead("published_at").over(Window.partitionBy("currency").orderBy("published_at"))
    held = current.withColumns({"_until": following, "_last_day": last_day})
    first, end = F.to_date("published_at"), F.coalesce(F.to_date("_until"), F.col("_last_day"))
    return held.where(end >= first).select(
        "currency", F.explode(F.sequence(first, end)).alias("_day"), "published_at", "_until", "usd_per_unit")


def orders_in_usd(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``usd``: revenue at the exchange rate of the day, null without a
    revenue or a rate."""
    last_day = orders.agg(F.max(F.to_date("placed_at"))).scalar()
    # Base-currency orders, often the largest group, have no row to look for.
    daily = rates_per_day(rates.where(F.col("currency") != BASE_CURRENCY), last_day).withColumnRenamed(
        "currency", "_currency")
    in_force = ((F.col("currency") == F.col("_currency")) & (F.to_date("placed_at") == F.col("_day"))
                & (F.col("published_at") <= F.col("placed_at"))
                & (F.col("_until").isNull() | (F.col("placed_at") < F.col("_until"))))
    rate = F.when(F.col("currency") == BASE_CURRENCY, F.lit(1.0)).otherwise(F.col("usd_per_unit"))
    return orders.join(daily, in_force, "left").select(
        *[F.col(c) for c in orders.columns], nan_to_null(F.col("revenue") * rate).alias("usd"))


def _net(usd: str = "usd"):
    return F.sum(F.when(F.col("status") == "completed", F.col(usd)))


def quarterly_revenue(valued: DataFrame) -> DataFrame:
    """Orders, buyers and revenue per calendar quarter, quarters without
    orders included.  ``unvalued_orders`` tells how many orders are missing
    from the sums."""
    per_quarter = valued.groupBy(F.trunc(F.to_date("placed_at"), "quarter").alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers"),
        F.sum("usd").alias("gross_usd"), _net().alias("net_usd"),
        F.count_if(F.col("usd").isNull()).alias("unvalued_orders"))
    ends = valued.agg(F.trunc(F.min(F.to_date("placed_at")), "quarter").alias("_a"),
                      F.trunc(F.max(F.to_date("placed_at")), "quarter").alias("_b")).where(F.col("_a").isNotNull())
    quarters = ends.select(F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 3 MONTHS"))).alias("quarter_start"))
    return quarters.join(per_quarter, "quarter_start", "left").na.fill(0).orderBy("quarter_start")


def channel_value(valued: DataFrame, users: DataFrame) -> DataFrame:
    """What each acquisition channel brings in.  Buyers without an account
    count under the null channel."""
    buyers = valued.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_orders"), _net().alias("_net"), F.min("placed_at").alias("_first"))
    accounts = users.select("user_id", "channel", "signed_up_at", F.lit(1).alias("_account"))
    days = (epoch_micros("_first") - epoch_micros("signed_up_at")) / F.lit(float(MICROS_PER_DAY))
    # Null is a channel of its own here; ranking needs a key that joins.
    key = F.coalesce(F.concat(F.lit("="), F.col("channel")), F.lit(""))
    people = materialize(accounts.join(buyers, "user_id", "full").select(
        "channel", key.alias("_key"), "_account", "_orders", "_net", days.alias("_days")))
    totals = people.groupBy("_key", "channel").agg(
        F.count("_account").alias("accounts"), F.count("_orders").alias("buyers"),
        F.coalesce(F.sum("_orders"), F.lit(0)).alias("orders"), F.coalesce(F.sum("_net"), F.lit(0.0)).alias("net_usd"))
    medians = exact_median(people, "_days", ["_key"], "median_days_to_first_order")
    return totals.join(medians, "_key", "left").select(
        "channel", "accounts", "buyers", "orders", "net_usd",
        F.try_divide("net_usd", F.col("buyers").cast("double")).alias("net_usd_per_buyer"),
        "median_days_to_first_order")


def cohort_revenue_by_currency(orders: DataFrame) -> DataFrame:
    """Orders and revenue per first-order month and currency, unconverted."""
    per_user = orders.groupBy("user_id", "currency").agg(
        F.min("placed_at").alias("_first"), F.count(F.lit(1)).alias("_orders"),
        F.sum(nan_to_null("revenue")).alias("_revenue"))
    # One row per currency of a user.
    first = F.min("_first").over(Window.partitionBy("user_id"))
    tagged = per_user.withColumn("cohort", F.date_format(first, "yyyy-MM"))
    totals = tagged.groupBy("cohort", "currency").agg(
        F.count(F.lit(1)).alias("total_users"), F.sum("_orders").alias("total_events"),
        F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("total_revenue"))
    return totals.withColumn("avg_revenue_per_user", F.col("total_revenue") / F.col("total_users"))
