"""Every state each review has been in, as a table of versions with the time each was valid.

Events are ordered per review by ``(changed_at, edit_id)``.  Ranks and values
carried from one event to a later one come from range-sorted segments (see
``sequences``), so a review with very many events is spread over tasks.  Only
reviews with events are sorted; all others have one version and pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.edits import unique_events, validate_events
from quire.operators.sequences import last_before, rank_within
from quire.session import materialize

COLUMNS = ("asin", "review_rating", "review_text")


def latest_copies(historical_reviews: DataFrame) -> DataFrame:
    """One row per id: of different copies the one added last, then the smallest by asin, rating and text (NULL first)."""
    order = F.struct((-F.unix_micros("added_at")).alias("age"), *COLUMNS)
    return historical_reviews.groupBy("id").agg(F.min(order).alias("row")).select("id", *(F.col(f"row.{c}") for c in COLUMNS))


def review_versions(base: DataFrame, events: DataFrame) -> DataFrame:
    """One row per version of a review: id, version, asin, review_rating, review_text, valid_from, valid_to.

    ``base`` holds the reviews (one per id) before the first event; their
    versions have a NULL ``valid_from``.  Inserts and updates end the open
    version and open the next, deletes only end it.  Events that can't apply and
    repeated deliveries change nothing.
    """
    faulty = validate_events(events, base).where("reason is not null")
    valid = materialize(unique_events(events).join(faulty, "edit_id", "left_anti").withColumnRenamed("review_id", "id"))
    changed = valid.select("id").distinct()
    before = base.join(changed, "id", "left_semi")

    started = before.select("id", F.lit(None).cast("timestamp").alias("changed_at"), F.lit(-1).cast("long").alias("edit_id"),
                            F.lit("insert").alias("action"), "asin")
    timeline = started.unionByName(valid.select("id", "changed_at", "edit_id", "action", "asin"))
    order = [F.col("changed_at").asc_nulls_first(), F.col("edit_id")]
    placed = rank_within(timeline, "id", order)
    ends = placed.select("id", (F.col("rank") - 1).alias("rank"), F.col("changed_at").alias("valid_to"))
    opened = placed.join(ends, ["id", "rank"], "left").where("action != 'delete'").drop("rank")
    # An update keeps the book of the insert before it.
    named = last_before(opened, "id", order, F.when(F.col("action") == "insert", F.col("asin")), "earlier_asin")
    numbered = rank_within(named.withColumn("asin", F.when(F.col("action") == "insert", F.col("asin")).otherwise(F.col("earlier_asin"))), "id", order)
    spans = numbered.select("id", "edit_id", F.col("rank").cast("int").alias("version"), "asin", F.col("changed_at").alias("valid_from"), "valid_to")

    columns = ["id", "version", *COLUMNS, "valid_from", "valid_to"]
    first = spans.where("edit_id = -1").drop("asin").join(before, "id").select(columns)
    later = spans.where("edit_id != -1").join(valid.select("edit_id", "review_rating", "review_text"), "edit_id").select(columns)
    untouched = base.join(changed, "id", "left_anti").select(
        "id", F.lit(1).alias("version"), *COLUMNS, *(F.lit(None).cast("timestamp").alias(c) for c in ("valid_from", "valid_to")))
    return untouched.unionByName(first).unionByName(later)
