"""Approximate answers in bounded memory: distinct counts, quantiles, heavy hitters.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its mergeable quantile summaries (``percentile_approx``); both are
partial aggregates, so a skewed group is merged from many small summaries.

Frequent terms use Spark's mergeable sketch of frequent items
(``approx_top_k``), which keeps a fixed number of counters.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """One row: the estimated number of distinct non-null values of ``column``."""
    return df.agg(F.approx_count_distinct(column, rsd).alias("distinct"))


def approx_distinct_per_group(df: DataFrame, group: str, column: str, rsd: float = 0.01) -> DataFrame:
    return df.groupBy(group).agg(F.approx_count_distinct(column, rsd).alias("distinct"))


def approx_quantiles(df: DataFrame, group: str, value: str, quantiles=(0.5, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Per group and quantile q: a value whose rank lies within n/accuracy of q*n."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    per_group = df.groupBy(group).agg(
        F.percentile_approx(value, qs, accuracy).alias("values"))
    return per_group.select(group, F.posexplode("values").alias("i", "length")).select(
        group, F.element_at(qs, F.col("i") + 1).alias("q"), "length")


def frequent_terms(tokens: DataFrame, k: int = 1000, epsilon: float = 0.001) -> DataFrame:
    """Up to ``k`` frequent terms with estimated counts, each within ``epsilon`` of all tokens.

    ``tokens`` has one row per occurrence in the column ``term``.  Every term
    whose true count exceeds the k-th largest count by more than the error is
    returned.
    """
    counters = max(2 * k, math.ceil(10 / epsilon))
    top = tokens.agg(F.expr(f"approx_top_k(term, {int(k)}, {counters})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("term"), F.col("count").alias("est_count"))
