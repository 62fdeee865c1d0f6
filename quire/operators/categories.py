"""Figures per book category, from nested category lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.stats import nonempty_length, pearson


def category_report(documents: DataFrame, historical_reviews: DataFrame) -> DataFrame:
    """Books, reviews, mean rating, length and price per category, and how length and price go together.

    ``documents`` has asin, price and categories (lists of lists).  A document
    is in every distinct string of its lists and a book in the categories of
    all its documents.  A book's reviews count once per category; its price
    counts for every document.  ``length_price_r`` is over one point per
    document: its price and its book's mean review length.

    Reviews are summed up per book before they meet the categories, so a
    popular book with many categories is one narrow row in each.
    """
    length = nonempty_length(F.col("review_text"))
    figures = historical_reviews.where("asin is not null").groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("review_rating").alias("stars"), F.count("review_rating").alias("rated"),
        F.sum(length).alias("chars"), F.count(length).alias("texts"), F.avg(length).alias("length"))
    listed = documents.where("asin is not null").select(
        "asin", "price", F.explode(F.array_distinct(F.flatten(F.filter("categories", lambda c: c.isNotNull())))).alias("category")).where("category is not null")
    # First per book and category: its documents' prices become sums, so that its reviews join once.
    books = listed.groupBy("category", "asin").agg(F.sum("price").alias("price"), F.count("price").alias("priced"), F.collect_list("price").alias("prices"))
    joined = books.join(figures, "asin", "left")
    totals = joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("books"), F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("mean_rating"), F.try_divide(F.sum("chars"), F.sum("texts")).alias("mean_length"),
        F.try_divide(F.sum("price"), F.sum("priced")).alias("mean_price"))
    points = joined.where("length is not null").select("category", "length", F.explode("prices").alias("price"))
    together = points.groupBy("category").agg(pearson(F.col("length"), F.col("price")).alias("length_price_r"))
    return totals.join(together, "category", "left").select(
        "category", "books", "reviews", "mean_rating", "mean_length", "mean_price", "length_price_r")
