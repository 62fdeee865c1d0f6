import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.operators import stats
from quire.operators.cleaning import clean_reviews

from tests import fixtures


def _points(spark):
    lengths = stats.avg_review_length(fixtures.reviews(spark))
    return stats.length_price_points(lengths, fixtures.prices(spark))


def test_points_and_pearson(spark):
    pts = sorted((r["avg_review_length"], r["price"]) for r in _points(spark).collect())
    assert pts == [(8.0, 0.99), (10.5, 4.5), (17.5, 9.99)]
    row = stats.correlation_summary(_points(spark)).first()
    assert row["totalCount"] == 3
    assert row["pearsonCoefficient"] == pytest.approx(fixtures.PEARSON_R, abs=1e-6)


def test_pearson_matches_numpy_and_is_symmetric(spark):
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=200), rng.normal(size=200) * 3 + 1
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "avg_review_length double, price double")
    r = df.agg(stats.pearson(F.col("avg_review_length"), F.col("price"))).first()[0]
    r2 = df.agg(stats.pearson(F.col("price"), F.col("avg_review_length"))).first()[0]
    scaled = df.select((F.col("avg_review_length") * 7 + 2).alias("avg_review_length"), "price")
    r3 = scaled.agg(stats.pearson(F.col("avg_review_length"), F.col("price"))).first()[0]
    assert r == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)
    assert r == pytest.approx(r2, abs=1e-12) and r == pytest.approx(r3, abs=1e-9)


@pytest.mark.parametrize("rows", [[], [(1.0, 2.0)], [(1.0, 2.0), (1.0, 3.0)], [(1.0, 2.0), (2.0, 2.0)]])
def test_pearson_undefined_is_null(spark, rows):
    df = spark.createDataFrame(rows, "avg_review_length double, price double")
    assert stats.correlation_summary(df).first()["pearsonCoefficient"] is None


def test_pearson_stable_for_large_values(spark):
    df = spark.createDataFrame([(1e9 + 1, 1.0), (1e9 + 2, 2.0), (1e9 + 3, 3.0)], "avg_review_length double, price double")
    assert stats.correlation_summary(df).first()["pearsonCoefficient"] == pytest.approx(1.0, abs=1e-9)


def test_duplicate_price_documents_give_two_points(spark):
    lengths = spark.createDataFrame([("A", 10.0)], "asin string, avg_review_length double")
    prices = spark.createDataFrame([("A", 1.0), ("A", 2.0)], fixtures.PRICE_SCHEMA)
    assert stats.length_price_points(lengths, prices).count() == 2


def test_empty_text_does_not_count_as_length_zero(spark):
    df = spark.createDataFrame([("1", "P", "5", ""), ("2", "P", "5", "abcd"), ("3", "Q", "5", None)],
                               fixtures.REVIEW_SCHEMA)
    got = {r["asin"]: r["avg_review_length"] for r in stats.avg_review_length(df).collect()}
    assert got == {"P": 4.0, "Q": None}


def test_histogram_after_cleaning(spark):
    rows = stats.rating_histogram(clean_reviews(fixtures.reviews(spark))).collect()
    assert [(r["overall"], r["count"]) for r in rows] == [("1", 1), ("2", 2), ("3", 2), ("4", 1), ("5", 2)]


def test_linear_fit(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0)], "avg_review_length double, price double")
    row = stats.linear_fit(df).first()
    assert (row["n"], row["slope"], row["intercept"], row["r2"]) == (3, pytest.approx(2.0), pytest.approx(1.0), pytest.approx(1.0))
    flat = spark.createDataFrame([(1.0, 3.0), (1.0, 5.0)], "avg_review_length double, price double")
    assert stats.linear_fit(flat).first()["slope"] is None


def test_pair_moments_empty(spark):
    df = spark.createDataFrame([], "avg_review_length double, price double")
    row = stats.pair_moments(df).first()
    assert row["n"] == 0 and row["sum_x"] == 0.0 and row["mean_x"] is None


def test_price_bands(spark):
    df = spark.createDataFrame([(1.0, p) for p in [-1.0, 0.0, 0.5, 1.0, 4.99, 5.0, 10.0, 99.0]],
                               "avg_review_length double, price double")
    got = {r["band"]: r["points"] for r in stats.price_band_lengths(df).collect()}
    assert got == {"<0": 1, "0": 1, "(0,1)": 1, "[1,3)": 1, "[3,5)": 1, "[5,10)": 1, "[10,inf)": 2}
