"""TF-IDF analyses over the review table.

``review_tfidf`` runs the whole job (staging, histogram report, stored
results) and returns the stored rows; the other analyses reuse the same
operators on the cleaned reviews without staging.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import tfidf as tf_ops
from quire.operators.cleaning import clean_reviews
from quire.sources.reviews import review_extract
from quire.operators.stats import rating_histogram as _histogram
from quire.plans import inputs
from quire.plans.tfidf_job import run_tfidf_job, tfidf_results
from quire.session import scratch_path
from quire.sources.results import read_tfidf_results

DEFAULT_SPLIT = dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc)


def tfidf_run(spark: SparkSession, tables_dir: str, vocab_size: int = tf_ops.DEFAULT_VOCAB_SIZE) -> tf_ops.TfidfRun:
    """The TF-IDF frames over the cleaned reviews of the table folder."""
    return tf_ops.TfidfRun(inputs.cleaned(spark, tables_dir), vocab_size)


def review_tfidf(spark: SparkSession, tables_dir: str, vocab_size: int = tf_ops.DEFAULT_VOCAB_SIZE) -> DataFrame:
    """Runs the TF-IDF job into a fresh work area and returns the stored scored reviews."""
    work = scratch_path(spark, "review-tfidf")
    out = run_tfidf_job(spark, inputs.historical_reviews(spark, tables_dir),
                        f"{work}/staging", f"{work}/results", vocab_size, f"{work}/histogram")
    return tfidf_results(spark, out)


def scored_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of review_tfidf computed in place, without staging."""
    return tfidf_run(spark, tables_dir).scored


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned reviews per rating, ascending by the rating text."""
    return _histogram(inputs.cleaned(spark, tables_dir))


def tokenize_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whitespace tokens of every cleaned review."""
    from quire.functions.text import tokenize
    return inputs.cleaned(spark, tables_dir).select("id", tokenize(F.col("reviewText")).alias("tokens"))


def fit_vocabulary(spark: SparkSession, tables_dir: str, vocab_size: int = tf_ops.DEFAULT_VOCAB_SIZE) -> DataFrame:
    """The most frequent terms with counts, document frequencies and idf."""
    return tfidf_run(spark, tables_dir, vocab_size).vocabulary


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of each vocabulary term in each cleaned review."""
    return tfidf_run(spark, tables_dir).weights.select("id", "term_index", "tf")


def inverse_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency, N and idf of every vocabulary term."""
    run = tfidf_run(spark, tables_dir)
    return run.vocabulary.select("term_index", "doc_freq", run.n_docs.alias("n_docs"), "idf")


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weight of each vocabulary term in each cleaned review, in long form."""
    return tfidf_run(spark, tables_dir).weights.select("id", "term_index", "term", "weight")


def feature_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary size actually fitted: the length of the TF-IDF vectors."""
    vocab = tfidf_run(spark, tables_dir).vocabulary
    return vocab.agg(F.count(F.lit(1)).cast("int").alias("feature_dimension"))


def feature_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many scored reviews have each number of features."""
    return (scored_reviews(spark, tables_dir).groupBy(F.col("feature_indices_size").alias("feature_length"))
            .agg(F.count(F.lit(1)).alias("reviews")))


def corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size figures of the review corpus: rows, cleaned reviews, tokens, terms, features."""
    run = tfidf_run(spark, tables_dir)
    extract_rows = inputs.historical_reviews(spark, tables_dir).select(F.count(F.lit(1))).scalar()
    reviews = tf_ops.token_counts(run.keyed, run.vocabulary, run.vocab_size)
    distinct_terms = run.terms.select(F.count_distinct("term")).scalar()
    return reviews.agg(
        extract_rows.alias("extract_rows"),
        F.count(F.lit(1)).alias("cleaned_reviews"),
        F.count_if(F.col("tokens").isNull()).alias("empty_reviews"),
        F.coalesce(F.sum("tokens"), F.lit(0)).cast("bigint").alias("tokens"),
        distinct_terms.alias("distinct_terms"),
        F.count_if(F.col("features") == 0).alias("no_features"),
        F.coalesce(F.sum("features"), F.lit(0)).cast("bigint").alias("weights"),
    )


def refresh_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the job twice into one place (rating 5 only, then all) and reads the second result."""
    work = scratch_path(spark, "refresh")
    staging, results = f"{work}/staging", f"{work}/results"
    reviews = inputs.historical_reviews(spark, tables_dir)
    run_tfidf_job(spark, reviews.where(F.col("review_rating") == 5), staging, results)
    run_tfidf_job(spark, reviews, staging, results)
    return read_tfidf_results(spark, results)


def split_cleaned(spark: SparkSession, tables_dir: str, split: dt.datetime = DEFAULT_SPLIT):
    """Cleaned reviews added before and on or after ``split``."""
    reviews = inputs.historical_reviews(spark, tables_dir)
    before = reviews.where(F.col("added_at") < F.lit(split))
    after = reviews.where(F.col("added_at") >= F.lit(split))
    return clean_reviews(review_extract(before)), clean_reviews(review_extract(after))


def store_model(run: tf_ops.TfidfRun, path: str) -> None:
    """Stores the fitted vocabulary and idf as a table."""
    run.vocabulary.select("term_index", "term", "idf").write.mode("overwrite").parquet(path)


def apply_tfidf_model(spark: SparkSession, tables_dir: str, split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Fits on reviews added before ``split``, stores the model, scores the later reviews with it."""
    older, newer = split_cleaned(spark, tables_dir, split)
    model_path = scratch_path(spark, "tfidf-model")
    store_model(tf_ops.TfidfRun(older), model_path)
    model = spark.read.parquet(model_path)
    return tf_ops.score_with_model(newer, model)
