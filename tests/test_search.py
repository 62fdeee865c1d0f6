import numpy as np
import pandas as pd
import pytest

from quire.operators import search
from quire.operators.cleaning import clean_reviews
from quire.operators.tfidf import TfidfRun

from tests import fixtures


@pytest.fixture(scope="module")
def scored(spark):
    return TfidfRun(clean_reviews(fixtures.reviews(spark)), vocab_size=5).scored.cache()


@pytest.mark.parametrize("flt,value,page,size,ids,total", [
    (None, None, 3, 3, ["8", "10"], 8),
    (None, None, 9, 3, [], 8),
    ("reviewId", "7", 1, 2, ["7"], 1),
    ("reviewText", "book", 2, 2, ["3", "5"], 5),
    ("reviewText", "Good", 1, 10, ["2"], 1),
    ("featureLength", 2, 1, 10, ["2", "3", "7"], 3),
    ("featureLength", 0, 1, 10, ["4", "10"], 2),
])
def test_search_pages(scored, flt, value, page, size, ids, total):
    rows = search.search_reviews(scored, flt, value, page, size).collect()
    assert sorted((r["reviewId"] for r in rows), key=int) == ids
    assert all(r["totalCount"] == total for r in rows)
    assert search.total_count(search.apply_filter(scored, flt, value)).first()["totalCount"] == total


def test_sentiment_in_records(scored):
    got = {r["reviewId"]: r["sentiment"] for r in search.review_records(scored).collect()}
    assert got == fixtures.SENTIMENT


@pytest.mark.parametrize("flt,value,page,size", [
    ("rating", "5", 1, 10), ("reviewId", "", 1, 10), ("reviewText", None, 1, 10),
    ("featureLength", -1, 1, 10), (None, None, 0, 10), (None, None, 1, 0)])
def test_invalid_arguments(scored, flt, value, page, size):
    with pytest.raises(ValueError):
        search.search_reviews(scored, flt, value, page, size)


def test_text_filter_is_literal(spark):
    df = spark.createDataFrame([("1", "100% Good"), ("2", "100 good"), ("3", "")], "id string, reviewText string")
    assert [r["id"] for r in search.filter_by_text(df, "0%").collect()] == ["1"]
    assert search.filter_by_text(df, "_").count() == 0


def test_pages_cover_matches_once(scored):
    seen = []
    for page in range(1, 5):
        seen += [r["id"] for r in search.page(scored, page, 3).collect()]
    assert sorted(seen) == sorted(r["id"] for r in scored.collect())


def test_preview_cuts_text(spark):
    df = spark.createDataFrame([("1", "x" * 25, 0, "5"), ("2", "short", 0, "4")],
                               "id string, reviewText string, feature_indices_size int, overall string")
    got = {r["id"]: r["text"] for r in search.preview(df).collect()}
    assert got == {"1": "x" * 17 + "...", "2": "short"}
