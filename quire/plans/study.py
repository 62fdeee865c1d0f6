"""The length-price study and other aggregates of the review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.functions.ratings import rating_text, sentiment
from quire.functions.text import text_length
from quire.operators import stats
from quire.plans import inputs
from quire.plans.pearson_job import run_pearson_job
from quire.session import scratch_path
from quire.sources.results import read_points


def avg_review_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean length of the non-empty review texts of each product."""
    return stats.avg_review_length(inputs.extract(spark, tables_dir))


def length_price_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One point per product mean review length and price document."""
    return stats.length_price_points(avg_review_length(spark, tables_dir), inputs.prices(spark, tables_dir))


def _job_points(spark: SparkSession, tables_dir: str):
    """Runs the length-price job into a fresh work area; the stored points and the job output."""
    work = scratch_path(spark, "length-price")
    out = run_pearson_job(spark, inputs.historical_reviews(spark, tables_dir), inputs.meta_lines(spark, tables_dir),
                          f"{work}/staging", f"{work}/meta", f"{work}/points")
    return read_points(spark, out.points), out


def length_price_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the job (staging both extracts, storing the points) and returns r and the count."""
    points, _ = _job_points(spark, tables_dir)
    return stats.correlation_summary(points, "reviewLength", "price")


def pearson_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every length-price point with the coefficient and the point count."""
    return stats.pearson_report(length_price_points(spark, tables_dir))


def scan_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored length-price points read back from the job's CSV folder."""
    points, _ = _job_points(spark, tables_dir)
    return points


def pair_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, sums, sums of squares and cross products, and means of the points."""
    return stats.pair_moments(length_price_points(spark, tables_dir))


def price_length_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of price on mean review length, with r squared."""
    return stats.linear_fit(length_price_points(spark, tables_dir))


def rating_length_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson's r of star rating and text length over single reviews."""
    return stats.rating_length_correlation(inputs.historical_reviews(spark, tables_dir))


def price_band_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean review length and price of products per price band."""
    return stats.price_band_lengths(length_price_points(spark, tables_dir))


def duplicate_product_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products listed in several metadata documents and their price spread."""
    return stats.duplicate_product_prices(inputs.prices(spark, tables_dir))


def unmatched_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products on only one side of the length-price join."""
    return stats.unmatched_products(inputs.historical_reviews(spark, tables_dir), inputs.prices(spark, tables_dir))


def product_review_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: reviews, rated reviews, mean rating and length, sentiment mix."""
    return stats.product_review_summary(inputs.historical_reviews(spark, tables_dir))


def review_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review row with its rating-based sentiment."""
    reviews = inputs.historical_reviews(spark, tables_dir)
    overall = rating_text("review_rating")
    return reviews.select("id", overall.alias("overall"), sentiment(overall).alias("sentiment"))


def review_text_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review row with its text length in code points."""
    reviews = inputs.historical_reviews(spark, tables_dir)
    return reviews.select("id", "asin", text_length("review_text").cast("int").alias("text_length"))


def reviewer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer: reviews, products, mean rating, helpfulness votes, active days."""
    return stats.reviewer_activity(inputs.historical_reviews(spark, tables_dir))


def helpfulness_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rating: reviews, reviews with votes and the helpful share of votes."""
    return stats.helpfulness_by_rating(inputs.historical_reviews(spark, tables_dir))


def monthly_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of the review day: reviews, rated reviews, mean rating, positive share."""
    return stats.monthly_rating_trend(inputs.historical_reviews(spark, tables_dir))


def helpfulness_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text-length band: reviews, reviews with votes and the helpful share of votes."""
    return stats.helpfulness_by_length(inputs.historical_reviews(spark, tables_dir))
