"""Cleaning the review extract and checking review rows.

The TF-IDF job fills missing text before dropping rows that lack an id, a
product or a rating; the length-price study uses the extract uncleaned.  The
two must not share one cleaning step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import has_token

REVIEW_COLUMNS = ["id", "asin", "review_rating", "review_text", "summary", "reviewer_id",
                  "reviewer_name", "helpful_votes", "total_votes", "review_time", "added_at"]


def fill_missing_text(extract: DataFrame, text_col: str = "reviewText") -> DataFrame:
    """NULL review text becomes ''; nothing else changes and no row is dropped."""
    return extract.withColumn(text_col, F.coalesce(F.col(text_col), F.lit("")))


def drop_incomplete(extract: DataFrame, required: tuple[str, ...] = ("id", "asin", "overall")) -> DataFrame:
    """Rows with a value in every required column."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return extract.where(cond)


def clean_reviews(extract: DataFrame) -> DataFrame:
    """The cleaned reviews of the TF-IDF job: text filled, then incomplete rows dropped."""
    return drop_incomplete(fill_missing_text(extract))


def assign_uid(df: DataFrame, name: str = "uid") -> DataFrame:
    """Adds a unique 64-bit row id, telling repeated review ids apart.

    The values depend on the partitioning of ``df``; over a file scan they are
    the same each time the scan is recomputed.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULLs compare equal."""
    return df.distinct()


def review_checks(historical_reviews: DataFrame) -> DataFrame:
    """Every distinct review row with its copy count and the checks it fails.

    Checks, in order: asin_missing, rating_missing, rating_out_of_range (a
    rating outside 1 to 5), text_missing (NULL, '' or blank text) and
    id_conflict (another distinct row has the same id).
    """
    cols = [c for c in REVIEW_COLUMNS if c in historical_reviews.columns]
    counted = historical_reviews.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    # Distinct rows per id: an aggregate and a join rather than a window, so
    # an id with very many variants is not one task's group.
    per_id = counted.groupBy("id").agg(F.count(F.lit(1)).alias("_variants"))
    counted = counted.join(per_id, counted["id"].eqNullSafe(per_id["id"])).drop(per_id["id"])
    variants = F.col("_variants")
    rating = F.col("review_rating")
    reasons = F.array_compact(F.array(
        F.when(F.col("asin").isNull(), F.lit("asin_missing")),
        F.when(rating.isNull(), F.lit("rating_missing")),
        F.when(~rating.between(1, 5), F.lit("rating_out_of_range")),
        F.when(F.coalesce(~has_token("review_text"), F.lit(True)), F.lit("text_missing")),
        F.when(variants > 1, F.lit("id_conflict")),
    ))
    return counted.withColumn("reasons", reasons).drop("_variants")


def quarantine_summary(checked: DataFrame) -> DataFrame:
    """id, copies and reasons of every distinct review row."""
    return checked.select("id", "copies", "reasons")


def accepted_reviews(checked: DataFrame) -> DataFrame:
    """Rows that pass every check, one copy each."""
    return checked.where(F.size("reasons") == 0).drop("copies", "reasons")


def rejected_reviews(checked: DataFrame) -> DataFrame:
    """Rows that fail a check, with their copy count and reasons."""
    return checked.where(F.size("reasons") > 0)
