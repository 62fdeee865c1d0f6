"""Incremental staging of the review extract at fixed cutoffs.

Each run stages the rows with ``previous cutoff < added_at <= cutoff`` (the
first run everything up to its cutoff) into its own folder of the staging
area and then records the cutoff in a small state table beside it.  A run
stopped before it records its cutoff is simply run again: it overwrites only
its own, unrecorded folder, so no row is lost or staged twice, and recorded
increments are never rewritten.  Readers take only recorded increments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.sources.reviews import read_staged_reviews, review_extract, write_staged_reviews
from quire.sources.storage import path_exists

_STATE = T.StructType([T.StructField("cutoff", T.TimestampType()), T.StructField("folder", T.StringType())])


def monthly_cutoffs(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    """Midnight UTC on the first of every month from ``first`` to ``last`` inclusive."""
    out, year, month = [], first.year, first.month
    while True:
        c = dt.datetime(year, month, 1, tzinfo=dt.timezone.utc)
        if c > last:
            return out
        out.append(c)
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)


DEFAULT_CUTOFFS = monthly_cutoffs(dt.datetime(2015, 2, 1, tzinfo=dt.timezone.utc),
                                  dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc))


def _state_path(staging: str) -> str:
    return f"{staging}/_cutoffs"


def completed(spark: SparkSession, staging: str) -> list[tuple[dt.datetime, str]]:
    """Recorded increments as (cutoff, folder), oldest first."""
    path = _state_path(staging)
    if not path_exists(spark, path):
        return []
    # One row per completed run: a few dozen rows.
    rows = spark.read.schema(_STATE).parquet(path).orderBy("cutoff").collect()
    return [(r["cutoff"].replace(tzinfo=dt.timezone.utc) if r["cutoff"].tzinfo is None else r["cutoff"], r["folder"])
            for r in rows]


def run_increments(spark: SparkSession, historical_reviews: DataFrame, staging: str,
                   cutoffs: list[dt.datetime] = DEFAULT_CUTOFFS, max_runs: int | None = None) -> int:
    """Stages every cutoff not yet recorded (at most ``max_runs`` of them); returns runs done."""
    done = completed(spark, staging)
    last = done[-1][0] if done else None
    runs = 0
    for cutoff in cutoffs:
        if last is not None and cutoff <= last:
            continue
        if max_runs is not None and runs >= max_runs:
            break
        added = F.col("added_at")
        window = added <= F.lit(cutoff) if last is None else (added > F.lit(last)) & (added <= F.lit(cutoff))
        folder = f"{staging}/increment-{cutoff:%Y%m%dT%H%M%S}"
        write_staged_reviews(review_extract(historical_reviews.where(window)), folder)
        state = spark.createDataFrame([(cutoff, folder)], _STATE)
        state.write.mode("append").parquet(_state_path(staging))
        last, runs = cutoff, runs + 1
    return runs


def read_increments(spark: SparkSession, staging: str) -> DataFrame:
    """All recorded increments of a staging area as one extract."""
    folders = [folder for _, folder in completed(spark, staging)]
    if not folders:
        return spark.createDataFrame([], read_staged_reviews(spark, staging).schema)
    return read_staged_reviews(spark, folders)
