import datetime as dt

from pyspark.sql import functions as F
from quire.sources import increments
from quire.sources.reviews import review_extract


def test_incremental_extract_resumes_without_loss_or_repeats(spark, sf0001, scratch):
    reviews = spark.read.parquet(f"{sf0001}/historical_reviews.parquet")
    staging = f"{scratch}/inc"
    cutoffs = increments.DEFAULT_CUTOFFS
    assert increments.run_increments(spark, reviews, staging, cutoffs, max_runs=5) == 5
    # A stopped run: its folder is written but its cutoff never recorded.
    stopped = f"{staging}/increment-{cutoffs[5]:%Y%m%dT%H%M%S}"
    review_extract(reviews.limit(3)).write.mode("overwrite").csv(stopped)
    assert increments.run_increments(spark, reviews, staging, cutoffs) == len(cutoffs) - 5
    assert increments.run_increments(spark, reviews, staging, cutoffs) == 0
    got = sorted(map(tuple, increments.read_increments(spark, staging).collect()), key=repr)
    last = dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc)
    expected = sorted(map(tuple, review_extract(reviews.where(F.col("added_at") <= F.lit(last))).collect()), key=repr)
    assert got == expected


def test_review_uids_are_unique_and_rows_unchanged(spark, sf001):
    from quire.plans import extracts, inputs
    rows = extracts.assign_review_uid(spark, sf001).collect()
    uids = [r["uid"] for r in rows]
    assert None not in uids and len(set(uids)) == len(uids)
    cleaned = sorted(map(tuple, inputs.cleaned(spark, sf001).select("id", "asin", "overall", "reviewText").collect()), key=repr)
    assert sorted(((r["id"], r["asin"], r["overall"], r["reviewText"]) for r in rows), key=repr) == cleaned
