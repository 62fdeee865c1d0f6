"""Book ratings corrected for harsh or generous reviewers and for few ratings.

A rating is explained as the overall mean plus a value of the book plus a value
of the reviewer; a penalty keeps values small where ratings are few.  With the
reviewers' values expressed through the books', a linear system with one unknown
per book is left, which the method of conjugate gradients solves by a few
passes over the ratings.  Each pass is two joins and two aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import materialize


def book_ratings(reviews: DataFrame) -> DataFrame:
    """(asin, reviewer_id, n, stars): ratings from 1 to 5 per book and reviewer; copies of a review count once."""
    rated = reviews.where(F.col("asin").isNotNull() & F.col("review_rating").between(1, 5))
    return rated.select("id", "reviewer_id", "asin", "review_rating").distinct().groupBy("asin", "reviewer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("review_rating").alias("stars"))


def _explained(ratings: DataFrame, reviewers: DataFrame, books: DataFrame, value: str) -> DataFrame:
    """(asin, by_reviewers): how much of each book's ratings the reviewers' values explain if books have ``value``."""
    seen = ratings.join(books.select("asin", value), "asin").groupBy("reviewer_id").agg(F.sum(F.col("n") * F.col(value)).alias("total"))
    values = seen.join(reviewers, "reviewer_id").select("reviewer_id", (F.col("total") / F.col("weight")).alias("u"))
    return ratings.join(values, "reviewer_id").groupBy("asin").agg(F.sum(F.col("n") * F.col("u")).alias("by_reviewers"))


def fair_ratings(ratings: DataFrame, penalty: float = 5.0, tolerance: float = 1e-6, max_passes: int = 200) -> DataFrame:
    """asin, ratings, mean_rating and fair_rating of every book.

    Book values b and reviewer values u minimise the squared error of
    ``mean + b + u`` over all ratings plus ``penalty`` times the sum of their
    squares.  Ratings without a reviewer have u = 0.  Passes end when no
    book's equation is off by more than ``tolerance`` stars per unit of weight;
    RuntimeError if ``max_passes`` don't get there.
    """
    ratings = materialize(ratings)
    total = ratings.agg(F.sum("stars").alias("stars"), F.sum("n").alias("n")).first()
    mean = total["stars"] / total["n"] if total["n"] else 0.0
    known = ratings.where("reviewer_id is not null")
    off = F.sum(F.col("stars") - F.lit(mean) * F.col("n"))
    reviewers = materialize(known.groupBy("reviewer_id").agg((F.sum("n") + F.lit(penalty)).alias("weight"), off.alias("off")))
    generous = known.join(reviewers, "reviewer_id").groupBy("asin").agg(F.sum(F.col("n") * F.col("off") / F.col("weight")).alias("by_reviewers"))
    books = ratings.groupBy("asin").agg(F.sum("n").alias("ratings"), F.sum("stars").alias("stars"), off.alias("off"))
    weight = F.col("ratings") + F.lit(penalty)
    # b: the values so far; r: what each equation still lacks; p: the direction of the next step.
    residual = F.col("off") - F.coalesce("by_reviewers", F.lit(0.0))
    state = materialize(books.join(generous, "asin", "left").select(
        "asin", "ratings", "stars", F.lit(0.0).alias("b"), residual.alias("r"), (residual / weight).alias("p")))
    left = F.sum(F.col("r") * F.col("r") / weight).alias("rz")
    worst = F.max(F.abs(F.col("r")) / weight).alias("worst")
    now = state.agg(left, worst).first()
    for _ in range(max_passes):
        if (now["worst"] or 0.0) <= tolerance:
            break
        applied = materialize(state.join(_explained(known, reviewers, state, "p"), "asin", "left").withColumn(
            "q", weight * F.col("p") - F.coalesce("by_reviewers", F.lit(0.0))).drop("by_reviewers"))
        step = now["rz"] / applied.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        moved = applied.withColumn("b", F.col("b") + step * F.col("p")).withColumn("r", F.col("r") - step * F.col("q")).drop("q")
        then = moved.agg(left, worst).first()
        state = moved.withColumn("p", F.col("r") / weight + then["rz"] / now["rz"] * F.col("p"))
        now = then
    else:
        raise RuntimeError(f"book values did not settle within {max_passes} passes")
    return state.select("asin", "ratings", (F.col("stars") / F.col("ratings")).alias("mean_rating"), (F.lit(mean) + F.col("b")).alias("fair_rating"))
