"""Carts that were filled and then left."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MICROS_PER_HOUR, epoch_micros, nan_to_null

CART_EVENTS = ("cart", "remove_from_cart", "purchase")


def abandoned_carts(events: DataFrame) -> DataFrame:
    """One row per user and product whose latest cart event put the product in
    the cart, with its highest price at that time and the whole hours from
    then to the newest event of the log.  A purchase or removal at the same
    time means that nothing was left behind.

    The greatest (time, settled, price) of a user's product answers all of
    this, so the events shrink to one row per pair before the shuffle."""
    now = events.agg(F.max("timestamp")).scalar()
    latest = events.where(F.col("event_type").isin(*CART_EVENTS)).groupBy("user_id", "product_id").agg(
        F.max(F.struct("timestamp", (F.col("event_type") != "cart").alias("settled"),
                       nan_to_null("price").alias("price"))).alias("_last"))
    waiting = F.floor((epoch_micros("_now") - epoch_micros("carted_at")) / F.lit(MICROS_PER_HOUR))
    return (latest.where(~F.col("_last.settled"))
                  .select("user_id", "product_id", F.col("_last.timestamp").alias("carted_at"), "_last.price")
                  .withColumn("_now", now).withColumn("hours_waiting", waiting.cast("long")).drop("_now"))
