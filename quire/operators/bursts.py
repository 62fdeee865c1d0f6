"""Bursts of reviews: many reviews of one book within a short time.

Time is cut into slots as long as the largest gap that a burst may have.
Reviews of one slot always belong together, so a book's reviews collapse to one
row per slot, and bursts are runs of slots.  The slots of a book are few, however
many reviews it has, and they can be kept current while reviews arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = dt.timedelta(days=1)
SLOTS_SCHEMA = "asin string, slot long, first_at timestamp, last_at timestamp, reviews long, rated long, stars long"


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a book and a time of entry; copies from a repeated extract count once."""
    return reviews.where(F.col("asin").isNotNull() & F.col("added_at").isNotNull()).select(
        "asin", "id", "review_rating", "added_at").dropDuplicates()


def review_slots(reviews: DataFrame, gap: dt.timedelta = DAY) -> DataFrame:
    """Per book and time slot: first and last review, their number, and the number and sum of ratings."""
    micros = F.unix_micros("added_at")
    slot = micros - F.pmod(micros, F.lit(gap // dt.timedelta(microseconds=1)))
    return reviews.groupBy("asin", slot.alias("slot")).agg(
        F.min("added_at").alias("first_at"), F.max("added_at").alias("last_at"), F.count(F.lit(1)).alias("reviews"),
        F.count("review_rating").alias("rated"), F.sum("review_rating").alias("stars"))


def find_bursts(slots: DataFrame, gap: dt.timedelta = DAY, min_reviews: int = 3) -> DataFrame:
    """Longest runs in which each review comes at most ``gap`` after the one before.

    Returns asin, burst_start, burst_end, reviews and mean_rating (NULL without
    ratings) of every run of ``min_reviews`` reviews or more.  ``gap`` is the
    one that the slots were made with.
    """
    by_time = Window.partitionBy("asin").orderBy("slot")
    pause = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(by_time))
    starts = F.coalesce(pause > gap // dt.timedelta(microseconds=1), F.lit(True)).cast("int")
    runs = slots.withColumn("starts", starts).withColumn("run", F.sum("starts").over(by_time))
    return (runs.groupBy("asin", "run").agg(
        F.min("first_at").alias("burst_start"), F.max("last_at").alias("burst_end"), F.sum("reviews").alias("reviews"),
        F.try_divide(F.sum("stars"), F.sum("rated")).cast("double").alias("mean_rating"))
        .where(F.col("reviews") >= min_reviews).drop("run"))
