"""Rankings over TF-IDF weights: terms per review, product or rating; reviews per term.

Every ranking window is partitioned by a key whose groups are bounded by the
vocabulary size (terms of one review, one product or one rating), so no
single task holds an unbounded group; the per-key sums before it are
partial aggregates, which absorb very popular products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.numbers import id_sort_keys


def top_terms_per_review(weights: DataFrame, k: int = 5) -> DataFrame:
    """Each review row's ``k`` heaviest terms; ties by term index."""
    w = Window.partitionBy("uid").orderBy(F.desc("weight"), F.asc("term_index"))
    ranked = weights.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("id", "rank", "term", "weight")


def top_terms_per_group(weights: DataFrame, group: str, k: int = 10) -> DataFrame:
    """Per value of ``group``: the ``k`` terms with the largest total weight.

    ``reviews`` counts the review rows of the group that contain the term.
    Ties are broken by the term in code-point order.
    """
    totals = (weights.where(F.col(group).isNotNull()).groupBy(group, "term")
              .agg(F.sum("weight").alias("total_weight"), F.count(F.lit(1)).alias("reviews")))
    w = Window.partitionBy(group).orderBy(F.desc("total_weight"), F.asc("term"))
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(group, "rank", "term", "total_weight", "reviews")


def reviews_for_term(weights: DataFrame, term: str, k: int = 20) -> DataFrame:
    """The ``k`` review rows in which ``term`` weighs most; ties by id as an integer."""
    order = [F.desc("weight"), *id_sort_keys("id")]
    top = weights.where(F.col("term") == F.lit(term)).orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "id", "tf", "weight")
