"""Aggregates of the review extract and the length-price study.

A point of the study is a product: its mean review length beside the price of
one of its metadata documents.  Aggregating lengths per product happens before
the join (a product's reviews collapse to one row with map-side partial
aggregation, which also absorbs very popular products), so the join sees one
row per product on the review side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.ratings import sentiment
from quire.functions.text import text_length


def rating_histogram(cleaned: DataFrame) -> DataFrame:
    """Cleaned reviews per rating text, in ascending order of the text."""
    return (cleaned.groupBy("overall").agg(F.count(F.lit(1)).alias("count"))
            .orderBy("overall"))


def nonempty_length(text: Column) -> Column:
    """Code-point length of text that is neither NULL nor ''; else NULL."""
    return text_length(F.nullif(text, F.lit("")))


def avg_review_length(reviews: DataFrame, text_col: str = "reviewText") -> DataFrame:
    """Mean length of the non-empty texts of each product (NULL asin is one group)."""
    return reviews.groupBy("asin").agg(
        F.avg(nonempty_length(F.col(text_col))).alias("avg_review_length"))


def length_price_points(lengths: DataFrame, prices: DataFrame, keep_key: bool = False) -> DataFrame:
    """One point per product mean and price document of the same asin, both non-null."""
    joined = (lengths.where(F.col("avg_review_length").isNotNull())
              .join(prices.where(F.col("price").isNotNull()), "asin"))
    cols = (["asin"] if keep_key else []) + ["avg_review_length", "price"]
    return joined.select(*cols)


def pearson(x: Column, y: Column) -> Column:
    """Pearson's r as an aggregate; NULL with fewer than two points or no variance.

    Built on the centred moments Spark keeps for covariance and variance, which
    stay accurate where the raw-sum formula cancels.
    """
    defined = (F.count(x) >= 2) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0)
    return F.when(defined, F.covar_pop(x, y) / (F.stddev_pop(x) * F.stddev_pop(y)))


def correlation_summary(points: DataFrame, x: str = "avg_review_length", y: str = "price") -> DataFrame:
    """One row: pearsonCoefficient and totalCount (the number of points)."""
    return points.agg(pearson(F.col(x), F.col(y)).alias("pearsonCoefficient"),
                      F.count(F.lit(1)).alias("totalCount"))


def pearson_report(points: DataFrame) -> DataFrame:
    """Every point with the coefficient and the point count beside it."""
    summary = correlation_summary(points)
    coefficient = summary.select("pearsonCoefficient").scalar()
    total = summary.select("totalCount").scalar()
    return points.select(
        F.col("avg_review_length").alias("reviewLength"), "price",
        coefficient.alias("pearsonCoefficient"), total.alias("totalCount"))


def pair_moments(points: DataFrame, x: str = "avg_review_length", y: str = "price") -> DataFrame:
    """Count, sums, sums of squares and cross products, and means of the points."""
    cx, cy = F.col(x), F.col(y)
    n = F.count(F.lit(1))
    zero = F.lit(0.0)
    return points.agg(
        n.alias("n"),
        F.coalesce(F.sum(cx), zero).alias("sum_x"),
        F.coalesce(F.sum(cx * cx), zero).alias("sum_x2"),
        F.coalesce(F.sum(cy), zero).alias("sum_y"),
        F.coalesce(F.sum(cy * cy), zero).alias("sum_y2"),
        F.coalesce(F.sum(cx * cy), zero).alias("sum_xy"),
        F.avg(cx).alias("mean_x"),
        F.avg(cy).alias("mean_y"),
    )


def linear_fit(points: DataFrame, x: str = "avg_review_length", y: str = "price") -> DataFrame:
    """Least-squares line y = intercept + slope * x, and r squared."""
    cx, cy = F.col(x), F.col(y)
    slope_defined = (F.count(F.lit(1)) >= 2) & (F.var_pop(cx) > 0)
    slope = F.when(slope_defined, F.covar_pop(cx, cy) / F.var_pop(cx))
    fitted = points.agg(
        F.count(F.lit(1)).alias("n"),
        slope.alias("slope"),
        F.avg(cx).alias("mean_x"), F.avg(cy).alias("mean_y"),
        pearson(cx, cy).alias("r"),
    )
    return fitted.select(
        "n", "slope",
        (F.col("mean_y") - F.col("slope") * F.col("mean_x")).alias("intercept"),
        (F.col("r") * F.col("r")).alias("r2"),
    )


def rating_length_correlation(historical_reviews: DataFrame) -> DataFrame:
    """Pearson's r of star rating and text length over single reviews."""
    length = nonempty_length(F.col("review_text"))
    points = historical_reviews.where(F.col("review_rating").isNotNull() & length.isNotNull()).select(
        F.col("review_rating").cast("double").alias("x"), length.cast("double").alias("y"))
    return points.agg(F.count(F.lit(1)).alias("n"), pearson(F.col("x"), F.col("y")).alias("r"))


def price_band(price: Column) -> Column:
    """The price band label of a price."""
    return (F.when(price < 0, F.lit("<0"))
            .when(price == 0, F.lit("0"))
            .when(price < 1, F.lit("(0,1)"))
            .when(price < 3, F.lit("[1,3)"))
            .when(price < 5, F.lit("[3,5)"))
            .when(price < 10, F.lit("[5,10)"))
            .otherwise(F.lit("[10,inf)")))


def price_band_lengths(points: DataFrame) -> DataFrame:
    """Mean product review length and mean price per price band."""
    return (points.groupBy(price_band(F.col("price")).alias("band"))
            .agg(F.count(F.lit(1)).alias("points"),
                 F.avg("avg_review_length").alias("mean_length"),
                 F.avg("price").alias("mean_price")))


def duplicate_product_prices(prices: DataFrame) -> DataFrame:
    """Products listed in two or more documents and the spread of their prices."""
    return (prices.where(F.col("asin").isNotNull()).groupBy("asin")
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.count("price").alias("priced"),
                 F.count_distinct("price").alias("distinct_prices"),
                 F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"))
            .where(F.col("documents") >= 2))


def unmatched_products(reviews: DataFrame, prices: DataFrame) -> DataFrame:
    """Products on only one side of the length-price join, with their row counts."""
    reviewed = (reviews.where(F.col("asin").isNotNull()).groupBy("asin")
                .agg(F.count(F.lit(1)).alias("reviews")))
    documented = (prices.where(F.col("asin").isNotNull()).groupBy("asin")
                  .agg(F.count(F.lit(1)).alias("documents")))
    both = reviewed.join(documented, "asin", "full_outer")
    return (both.where(F.col("reviews").isNull() | F.col("documents").isNull())
            .select("asin",
                    F.when(F.col("documents").isNull(), F.lit("reviews_only"))
                    .otherwise(F.lit("meta_only")).alias("side"),
                    F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
                    F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents")))


def product_review_summary(historical_reviews: DataFrame) -> DataFrame:
    """Per product: reviews, rated reviews, mean rating, mean length, sentiment mix."""
    label = sentiment(F.col("review_rating").cast("string"))
    return (historical_reviews.where(F.col("asin").isNotNull()).groupBy("asin")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count("review_rating").alias("rated"),
                 F.avg("review_rating").alias("mean_rating"),
                 F.avg(nonempty_length(F.col("review_text"))).alias("mean_length"),
                 F.count_if(label == "positive").alias("positive"),
                 F.count_if(label == "neutral").alias("neutral"),
                 F.count_if(label == "negative").alias("negative")))


def reviewer_activity(historical_reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews, products, mean rating, helpfulness votes, first and last review day.

    Prolific reviewers are skewed; every figure is a partial aggregate, and
    the distinct product count is planned by Spark as a two-level aggregate.
    """
    helpful, total = F.sum("helpful_votes"), F.sum("total_votes")
    return (historical_reviews.where(F.col("reviewer_id").isNotNull()).groupBy("reviewer_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_distinct("asin").alias("products"),
                 F.avg("review_rating").alias("mean_rating"),
                 F.coalesce(helpful, F.lit(0)).cast("bigint").alias("helpful_votes"),
                 F.coalesce(total, F.lit(0)).cast("bigint").alias("total_votes"),
                 F.when(total > 0, helpful / total).alias("helpful_share"),
                 F.min("review_time").alias("first_review"),
                 F.max("review_time").alias("last_review")))


def helpfulness_by_rating(historical_reviews: DataFrame) -> DataFrame:
    """Per rating text (NULL as one group): reviews, voted reviews and the helpful share of votes."""
    helpful, total = F.sum("helpful_votes"), F.sum("total_votes")
    return (historical_reviews.groupBy(F.col("review_rating").cast("string").alias("overall"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_if(F.col("total_votes") > 0).alias("voted_reviews"),
                 F.when(total > 0, helpful / total).alias("helpful_share")))


def monthly_rating_trend(historical_reviews: DataFrame) -> DataFrame:
    """Per calendar month of the review day: reviews, rated reviews, mean rating, positive share.

    Months are cut in the session time zone, which ``build_session`` sets to
    UTC; every figure is a partial aggregate.
    """
    label = sentiment(F.col("review_rating").cast("string"))
    return (historical_reviews.where(F.col("review_time").isNotNull())
            .groupBy(F.date_trunc("month", F.col("review_time")).alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count("review_rating").alias("rated"),
                 F.avg("review_rating").alias("mean_rating"),
                 (F.count_if(label == "positive") / F.count(label)).alias("positive_share")))


def length_band(length: Column) -> Column:
    """The text-length band label of a code-point length."""
    return (F.when(length < 100, F.lit("[0,100)"))
            .when(length < 500, F.lit("[100,500)"))
            .when(length < 2000, F.lit("[500,2000)"))
            .otherwise(F.lit("[2000,inf)")))


def helpfulness_by_length(historical_reviews: DataFrame) -> DataFrame:
    """Per length band of non-empty texts: reviews, voted reviews and the helpful share of votes."""
    length = nonempty_length(F.col("review_text"))
    helpful, total = F.sum("helpful_votes"), F.sum("total_votes")
    return (historical_reviews.where(length.isNotNull())
            .groupBy(length_band(length).alias("band"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_if(F.col("total_votes") > 0).alias("voted_reviews"),
                 F.when(total > 0, helpful / total).alias("helpful_share")))
