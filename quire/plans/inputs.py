"""The application's tables as the analyses start from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.cleaning import clean_reviews
from quire.sources import meta
from quire.sources.reviews import review_extract
from quire.sources.tables import read_table


def historical_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The application's review table."""
    return read_table(spark, tables_dir, "historical_reviews")


def extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four-column review extract of every review row."""
    return review_extract(historical_reviews(spark, tables_dir))


def cleaned(spark: SparkSession, tables_dir: str, keep_id_value: bool = False) -> DataFrame:
    """The cleaned reviews of the TF-IDF job.

    The completeness filter is stated on the stored columns so that it reaches
    the Parquet scan.  ``keep_id_value`` keeps the stored integer id as
    ``id_value`` for filters that can be pushed to the scan.
    """
    reviews = historical_reviews(spark, tables_dir).where(
        F.col("id").isNotNull() & F.col("asin").isNotNull() & F.col("review_rating").isNotNull())
    extract = review_extract(reviews, keep_id_value=keep_id_value)
    return clean_reviews(extract)


def meta_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw product-metadata export, one line per row."""
    return read_table(spark, tables_dir, "book_meta_lines")


def prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """asin and numeric price of every metadata document."""
    return meta.prices(meta_lines(spark, tables_dir))
