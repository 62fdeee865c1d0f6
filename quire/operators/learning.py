"""Models over TF-IDF vectors: sentiment, rating, clusters and topics (Spark MLlib).

Vectors are built on the JVM: ``CountVectorizerModel.from_vocabulary`` counts
the fitted vocabulary's terms in each review's tokens (the same term
frequencies as the relational operators) and ``ElementwiseProduct`` scales
them by the idf, which is exactly the sparse TF-IDF vector.  Only the fitted
vocabulary and idf (at most ``vocab_size`` entries) pass through the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import tokenize
from quire.operators import topic_model
from quire.session import materialize

LABELS = ("negative", "neutral", "positive")


def vectorize(reviews: DataFrame, vocabulary: DataFrame, text_col: str = "reviewText",
              counts_col: str = "tf", features_col: str = "features") -> DataFrame:
    """Adds sparse term-count and TF-IDF vectors over a fitted vocabulary."""
    # At most vocab_size rows: the model itself.
    model_rows = vocabulary.orderBy("term_index").select("term", "idf").collect()
    return weigh_known_terms(reviews, [r["term"] for r in model_rows], [float(r["idf"]) for r in model_rows],
                             text_col, counts_col, features_col)


def weigh_known_terms(reviews: DataFrame, terms: list[str], idf: list[float], text_col: str = "reviewText",
                      counts_col: str = "tf", features_col: str = "features") -> DataFrame:
    """``vectorize`` for a vocabulary that is at hand: its terms by index, and their idf."""
    with_tokens = reviews.withColumn("_tokens", tokenize(F.col(text_col)))
    if not terms:
        empty = F.lit(None)
        return with_tokens.withColumn(counts_col, empty).withColumn(features_col, empty).drop("_tokens")
    counter = CountVectorizerModel.from_vocabulary(terms, inputCol="_tokens", outputCol=counts_col)
    scale = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol=counts_col, outputCol=features_col)
    return scale.transform(counter.transform(with_tokens)).drop("_tokens")


def holdout(id_col: Column) -> Column:
    """Rows kept out of training: ids whose integer value ends in 0."""
    n = id_col.try_cast("bigint")
    return n.isNotNull() & (F.abs(n) % 10 == 0)


def train_sentiment(examples: DataFrame, model_path: str | None = None):
    """Multinomial logistic regression on TF-IDF vectors with class weights.

    Each class is weighted by the inverse of its share so that the rarer
    neutral class counts as much as the others (balanced accuracy).
    """
    label_index = F.array_position(F.array(*[F.lit(x) for x in LABELS]), F.col("label")) - 1
    data = examples.withColumn("label_index", label_index.cast("double"))
    counts = data.groupBy("label_index").agg(F.count(F.lit(1)).alias("n"))
    total = data.select(F.count(F.lit(1))).scalar()
    weighted = data.join(F.broadcast(counts), "label_index").withColumn(
        "weight", total / (F.lit(len(LABELS)) * F.col("n")))
    lr = LogisticRegression(featuresCol="features", labelCol="label_index", weightCol="weight",
                            family="multinomial", regParam=0.03, elasticNetParam=0.0,
                            standardization=False, maxIter=100)
    model = lr.fit(weighted)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def predict_sentiment(model, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    names = F.array(*[F.lit(x) for x in LABELS])
    return scored.withColumn("predicted", F.element_at(names, F.col("prediction").cast("int") + 1))


def train_rating(examples: DataFrame, model_path: str | None = None):
    """Ridge regression of the star rating on standardised TF-IDF vectors.

    The strong penalty keeps the many rare terms from fitting noise.
    """
    lr = LinearRegression(featuresCol="features", labelCol="rating", regParam=1.0,
                          elasticNetParam=0.0, standardization=True, maxIter=100)
    model = lr.fit(examples)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def has_weight(vector: str) -> Column:
    """Whether a vector has a component other than 0; looks at its stored values only, not at its whole width."""
    return F.exists(F.unwrap_udt(F.col(vector))["values"], lambda x: x != 0)


def cluster(vectors: DataFrame, k: int = 8, seed: int = 7, model_path: str | None = None) -> DataFrame:
    """k-means over L2-normalised TF-IDF vectors (so distance follows cosine similarity)."""
    norm = Normalizer(inputCol="features", outputCol="unit", p=2.0).transform(vectors)
    model = KMeans(featuresCol="unit", k=k, seed=seed, maxIter=30).fit(norm)
    if model_path:
        model.write().overwrite().save(model_path)
    return model.transform(norm)


def topics(counts: DataFrame, k: int = 10, seed: int = 7, model_path: str | None = None):
    """Latent Dirichlet allocation over term-count vectors; returns (model, per-review mixtures).

    Every step reads all reviews, so the vectors are stored once before the fit.
    """
    counts = materialize(counts)
    model = topic_model.fit(counts, k, seed)
    if model_path:
        model.write().overwrite().save(model_path)
    return model, topic_model.mix(counts, model)
