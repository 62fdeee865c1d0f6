"""The also-bought network of books and the books at its centre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import materialize

STEPS_PER_CHECK = 6


def bought_links(documents: DataFrame) -> DataFrame:
    """Distinct links (asin, other) from a product document's book to the books it lists, without links to itself."""
    return documents.where("asin is not null").select("asin", F.explode("also_bought").alias("other")).where(
        "other is not null and asin != other").distinct()


def network_books(documents: DataFrame) -> DataFrame:
    """Every book that has a document or is listed by one, once."""
    named = documents.where("asin is not null")
    return named.select("asin").unionByName(named.select(F.explode("also_bought").alias("asin")).where("asin is not null")).distinct()


def page_rank(books: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 5e-5) -> DataFrame:
    """asin, links_in and score of every book; scores sum to 1.

    A score is the chance of meeting a book when following links at random,
    starting afresh at any book with probability 1 - ``damping`` and wherever
    a book has no links.  Fresh starts raise all books alike, so the scores
    are proportional to the expected visits of a walk that just ends there:
    visits = 1 + damping * (visits of each linking book / its links).  These
    are summed step by step; what walks of one more step add is the only thing
    carried on, and it shrinks to nothing.

    The sum stops when a step adds at most ``tolerance`` of any book's visits.
    Only that number reaches Spark's driver; partial sums absorb books with very
    many links, and each round of steps is checkpointed.
    """
    links = materialize(links.join(links.groupBy("asin").agg((damping / F.count(F.lit(1))).alias("share")), "asin"))
    visits = books.select("asin", F.lit(1.0).alias("visits"))
    added = visits.withColumnRenamed("visits", "more")
    while True:
        steps = []
        for _ in range(STEPS_PER_CHECK):
            added = links.join(added, "asin").groupBy("other").agg(F.sum(F.col("share") * F.col("more")).alias("more")).withColumnRenamed("other", "asin")
            steps.append(added)
        # Each step is read by the next one and by the sum, so the last one is stored with the sum of all.
        last = F.lit(len(steps) - 1)
        parts = steps[0].withColumn("step", F.lit(0))
        for i, step in enumerate(steps[1:], 1):
            parts = parts.unionByName(step.withColumn("step", F.lit(i)))
        summed = parts.groupBy("asin").agg(F.sum("more").alias("sum"), F.sum(F.when(F.col("step") == last, F.col("more"))).alias("more"))
        state = materialize(visits.join(summed, "asin", "left").select(
            "asin", (F.col("visits") + F.coalesce("sum", F.lit(0.0))).alias("visits"), "more"))
        visits, added = state.select("asin", "visits"), state.where("more is not null").select("asin", "more")
        if (state.agg(F.max(F.col("more") / F.col("visits"))).first()[0] or 0.0) <= tolerance:
            break
    total = visits.agg(F.sum("visits")).first()[0]
    return visits.join(links.groupBy("other").agg(F.count(F.lit(1)).alias("links_in")).withColumnRenamed("other", "asin"), "asin", "left").select(
        "asin", F.coalesce("links_in", F.lit(0)).alias("links_in"), (F.col("visits") / F.lit(total)).alias("score"))
