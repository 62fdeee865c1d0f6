"""Search over scored reviews: filters, order, pages and public records.

A search keeps the scored reviews that match at most one filter, orders them by
id read as an integer (non-integer ids last, by text), and returns one
one-based page.  Paging is ``ORDER BY ... OFFSET ... LIMIT``, which Spark runs
as a distributed top-k: each partition keeps ``offset + limit`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.numbers import id_sort_keys
from quire.functions.ratings import sentiment

FILTERS = ("reviewId", "reviewText", "featureLength")


def filter_by_id(tfidf: DataFrame, review_id: str | None) -> DataFrame:
    """Rows whose id equals ``review_id`` exactly as text."""
    if review_id is None or review_id == "":
        raise ValueError("a review id is required")
    return tfidf.where(F.col("id") == F.lit(str(review_id)))


def filter_by_text(tfidf: DataFrame, needle: str | None) -> DataFrame:
    """Rows whose text contains ``needle`` literally, case-sensitively."""
    if needle is None or needle == "":
        raise ValueError("a search text is required")
    return tfidf.where(F.col("reviewText").contains(F.lit(needle)))


def filter_by_feature_length(tfidf: DataFrame, n: int | str | None) -> DataFrame:
    """Rows with exactly ``n`` vocabulary features; 0 is valid."""
    if n is None or (isinstance(n, str) and not n.isascii()) or not str(n).isdigit():
        raise ValueError("the feature count must be a non-negative integer")
    return tfidf.where(F.col("feature_indices_size") == F.lit(int(n)))


def check_filter(filter_name: str | None, value=None) -> None:
    """Raises ValueError for an unknown filter or a missing or malformed value."""
    if filter_name is None:
        return
    if filter_name not in FILTERS:
        raise ValueError(f"unknown filter {filter_name!r}; expected one of {', '.join(FILTERS)}")
    if value is None or value == "":
        raise ValueError(f"filter {filter_name} needs a value")
    if filter_name == "featureLength" and not (str(value).isascii() and str(value).isdigit()):
        raise ValueError("the feature count must be a non-negative integer")


def apply_filter(tfidf: DataFrame, filter_name: str | None, value=None) -> DataFrame:
    """The rows matching one named filter, or all rows when ``filter_name`` is None."""
    check_filter(filter_name, value)
    if filter_name is None:
        return tfidf
    if filter_name == "reviewId":
        return filter_by_id(tfidf, value)
    if filter_name == "reviewText":
        return filter_by_text(tfidf, value)
    return filter_by_feature_length(tfidf, value)


def check_page(page_num: int, page_size: int) -> tuple[int, int]:
    """Validated one-based page number and page size."""
    page_num, page_size = int(page_num), int(page_size)
    if page_num < 1 or page_size < 1:
        raise ValueError("page number and page size must be at least 1")
    return page_num, page_size


def page(df: DataFrame, page_num: int, page_size: int, id_col: str = "id") -> DataFrame:
    """One page of ``df`` in id order, with ``position`` counted from 1."""
    page_num, page_size = check_page(page_num, page_size)
    offset = (page_num - 1) * page_size
    keys = id_sort_keys(id_col) + ([F.col("uid")] if "uid" in df.columns else [])
    rows = df.orderBy(*keys).offset(offset).limit(page_size)
    # The window sees at most page_size rows.
    return rows.withColumn("position", F.row_number().over(Window.orderBy(*keys)) + F.lit(offset))


def review_records(tfidf: DataFrame) -> DataFrame:
    """The public search record of every scored review."""
    return tfidf.select(
        F.col("id").alias("reviewId"),
        "reviewText",
        F.col("feature_indices_size").alias("featureLength"),
        F.col("feature_indices").alias("featureIndices"),
        F.col("feature_values").alias("featureWeights"),
        sentiment("overall").alias("sentiment"),
    )


def total_count(matches: DataFrame) -> DataFrame:
    """One row: the number of matching rows."""
    return matches.agg(F.count(F.lit(1)).alias("totalCount"))


def search_reviews(tfidf: DataFrame, filter_name: str | None = None, value=None,
                   page_num: int = 1, page_size: int = 10) -> DataFrame:
    """One page of matching records with sentiment and the number of all matches."""
    matches = apply_filter(tfidf, filter_name, value)
    rows = page(matches, page_num, page_size)
    total = matches.select(F.count(F.lit(1))).scalar()
    records = review_records(rows.orderBy("position"))
    return records.withColumn("totalCount", total)


def preview(tfidf: DataFrame, n: int = 20, width: int = 20) -> DataFrame:
    """The first ``n`` scored reviews in id order with text cut to ``width`` characters."""
    rows = tfidf.orderBy(*id_sort_keys("id")).limit(n)
    text = F.col("reviewText")
    cut = F.when(F.char_length(text) > width, F.concat(F.substring(text, 1, width - 3), F.lit("...")))
    return rows.select("id", F.coalesce(cut, text).alias("text"), "feature_indices_size", "overall")
