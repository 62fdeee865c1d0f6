"""Analyses of books: who reviews them, what is bought with them, and their categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import audience, categories, fairness, network
from quire.plans import inputs
from quire.session import materialize, scratch_path
from quire.sources.meta import parse_meta_lines


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_meta_lines(inputs.meta_lines(spark, tables_dir)).where("status = 'ok'")


def book_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The books each reviewer is most likely to review next.

    Pairs whose first review has an id ending in 0 are kept from learning, so
    that recommendations can be judged by them.
    """
    pairs = audience.reviewer_books(inputs.historical_reviews(spark, tables_dir))
    return audience.recommend_books(pairs.where(F.abs("first_id") % 10 != 0), scratch_path(spark, "taste-model"), k)


def co_reviewed_books(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each book, the others that share most of its reviewers."""
    return audience.most_similar_books(materialize(audience.reviewer_books(inputs.historical_reviews(spark, tables_dir))), k)


def also_bought_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How central each book is in the also-bought network."""
    documents = materialize(_documents(spark, tables_dir).select("asin", "also_bought"))
    return network.page_rank(materialize(network.network_books(documents)), network.bought_links(documents))


def category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books, reviews, ratings, prices and lengths by category."""
    return categories.category_report(_documents(spark, tables_dir), inputs.historical_reviews(spark, tables_dir))


def fair_book_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each book's mean rating, and the one corrected for its reviewers' habits and for few ratings."""
    return fairness.fair_ratings(fairness.book_ratings(inputs.historical_reviews(spark, tables_dir)))
