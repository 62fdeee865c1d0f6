"""Two-word phrases that stand together more often than chance explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import tokenize
from quire.session import materialize


def neighbouring_words(reviews: DataFrame, text_col: str = "reviewText") -> DataFrame:
    """(first_word, second_word) for every two neighbouring tokens of a text, repeats kept.  Narrow."""
    tokens = reviews.select(tokenize(F.col(text_col)).alias("t"))
    return tokens.select(F.inline(F.arrays_zip(
        F.slice("t", 1, F.greatest(F.size("t") - 1, F.lit(0))).alias("first_word"),
        F.slice("t", 2, F.greatest(F.size("t") - 1, F.lit(0))).alias("second_word"))))


def _cell(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(F.lit(0.0))


def characteristic_phrases(pairs: DataFrame, k: int = 1000) -> DataFrame:
    """The ``k`` pairs with the highest log-likelihood ratio: rank, words, occurrences and score.

    The ratio compares how often two words are neighbours with how often they
    would be if the second did not depend on the first.  Pairs that are no more
    frequent than that are left out.  Scores are rounded to 4 decimals; ties go
    by the words in code-point order.

    Pairs are counted before anything else is shuffled, and the totals of first
    and second words come from these counts, so a frequent word costs a row per
    distinct neighbour, not per occurrence.
    """
    counts = materialize(pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("occurrences")))
    total = counts.agg(F.sum("occurrences")).first()[0] or 0
    firsts = counts.groupBy("first_word").agg(F.sum("occurrences").alias("f"))
    seconds = counts.groupBy("second_word").agg(F.sum("occurrences").alias("s"))
    n, f, s, all_pairs = F.col("occurrences"), F.col("f"), F.col("s"), F.lit(float(total))
    exact = "decimal(19,0)"  # products of two counts can exceed 64 bits
    attracted = counts.join(firsts, "first_word").join(seconds, "second_word").where(
        n.cast(exact) * F.lit(total).cast(exact) > f.cast(exact) * s.cast(exact))
    score = 2 * (_cell(n, f * (s / all_pairs)) + _cell(f - n, f * ((total - s) / all_pairs))
                 + _cell(s - n, s * ((total - f) / all_pairs)) + _cell(total - f - s + n, (total - f) * ((total - s) / all_pairs)))
    order = [F.desc("score"), F.asc("first_word"), F.asc("second_word")]
    best = attracted.select("first_word", "second_word", "occurrences", F.round(score, 4).alias("score")).orderBy(*order).limit(k)
    # At most k rows reach this window.
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "first_word", "second_word", "occurrences", "score")
