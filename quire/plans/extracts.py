"""Staging extracts and reading stored results back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators.cleaning import assign_uid, drop_incomplete, fill_missing_text
from quire.plans import inputs
from quire.plans.scoring import review_tfidf
from quire.session import scratch_path
from quire.sources import meta
from quire.sources.reviews import read_staged_reviews, write_staged_reviews


def extract_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages the review extract (replacing any earlier one) and returns what was staged."""
    path = f"{scratch_path(spark, 'extract')}/reviews"
    write_staged_reviews(inputs.extract(spark, tables_dir), path)
    return read_staged_reviews(spark, path)


def scan_staged_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A staged review extract read back by position as four text columns."""
    return extract_reviews(spark, tables_dir)


def extract_meta_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages asin and price of every metadata document and returns the staged rows."""
    path = f"{scratch_path(spark, 'extract')}/meta"
    meta.write_meta_fields(meta.meta_fields(inputs.meta_lines(spark, tables_dir)), path)
    return meta.read_meta_fields(spark, path)


def scan_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """asin and numeric price (or NULL) of every metadata document."""
    return inputs.prices(spark, tables_dir)


def scan_tfidf_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All part files of a stored TF-IDF result folder, read with the declared schema."""
    return review_tfidf(spark, tables_dir)


def fill_missing_text_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review extract with missing text replaced by ''."""
    return fill_missing_text(inputs.extract(spark, tables_dir))


def drop_incomplete_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned reviews: text filled, rows without id, product or rating dropped."""
    return drop_incomplete(fill_missing_text(inputs.extract(spark, tables_dir)))


def assign_review_uid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned reviews with a unique 64-bit row id."""
    cleaned = assign_uid(inputs.cleaned(spark, tables_dir))
    return cleaned.select("uid", "id", "asin", "overall", "reviewText")


def incremental_review_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages the monthly increments, stopping once midway and resuming, and reads the staging."""
    from quire.sources import increments
    staging = f"{scratch_path(spark, 'incremental')}/reviews"
    reviews = inputs.historical_reviews(spark, tables_dir)
    increments.run_increments(spark, reviews, staging, max_runs=len(increments.DEFAULT_CUTOFFS) // 2)
    increments.run_increments(spark, reviews, staging)
    return increments.read_increments(spark, staging)
