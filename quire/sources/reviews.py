"""The four-column review extract: from the application table, staged as CSV.

The extract carries ``id, asin, overall, reviewText`` as text.  It is staged as
headerless CSV with every field quoted so that commas, quotes, line breaks and
outer spaces inside review text survive; NULL is written as the marker ``\\N``
so that it stays apart from '', and a text that looks like the marker gets one
more backslash, which reading takes off.  A quoted field may span lines, so a staged
file cannot be split on read: the writer produces many files to keep the read
parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.ratings import rating_text
from quire.schemas import REVIEW_EXTRACT

# The staging dialect, shared by writer and reader.
NULL_MARKER = "\\N"
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def review_extract(historical_reviews: DataFrame, keep_id_value: bool = False) -> DataFrame:
    """The four extract columns of every review row, repeats kept, as text.

    ``keep_id_value`` also keeps the stored integer id as ``id_value``, for
    filters on the id that should reach the scan.
    """
    return historical_reviews.select(
        F.col("id").cast("string").alias("id"),
        F.col("asin"),
        rating_text("review_rating").alias("overall"),
        F.col("review_text").alias("reviewText"),
        *([F.col("id").alias("id_value")] if keep_id_value else []),
    )


def read_reviews_jdbc(spark: SparkSession, url: str, table: str,
                      properties: dict[str, str] | None = None,
                      lower_id: int | None = None, upper_id: int | None = None,
                      partitions: int = 1) -> DataFrame:
    """The review columns of a relational table, read in ``partitions`` id ranges.

    Without id bounds the read is a single task; with them each task reads one
    range of ``id`` and the database sees ``partitions`` concurrent queries.
    """
    reader = spark.read
    if lower_id is not None and upper_id is not None and partitions > 1:
        df = reader.jdbc(url, table, column="id", lowerBound=lower_id,
                         upperBound=upper_id, numPartitions=partitions,
                         properties=properties or {})
    else:
        df = reader.jdbc(url, table, properties=properties or {})
    return df.select("id", "asin", "review_rating", "review_text")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least the session's parallelism if it has fewer partitions.

    Large inputs already arrive in many partitions and pass through unchanged;
    a small input stored as one file would otherwise run in one task.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def _marked(text: str, backslashes: int) -> Column:
    """Whether a text is nothing but so many backslashes or more, and an N."""
    return F.col(text).rlike(rf"^\\{{{backslashes},}}N\z")


def write_staged_reviews(extract: DataFrame, path: str, mode: str = "overwrite",
                         max_records_per_file: int = 100_000) -> None:
    """Stage the extract as quoted headerless CSV, replacing what was there."""
    texts = [c for c in ("asin", "reviewText") if c in extract.columns]
    escaped = extract.withColumns({c: F.when(_marked(c, 1), F.concat(F.lit("\\"), F.col(c))).otherwise(F.col(c)) for c in texts})
    (spread(escaped).write.mode(mode)
     .option("quoteAll", "true")
     .option("emptyValue", '""')
     .option("maxRecordsPerFile", str(max_records_per_file))
     .options(**CSV_DIALECT)
     .csv(path))


def read_staged_reviews(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """A staged extract, bound by position to four text columns."""
    staged = (spark.read.schema(REVIEW_EXTRACT)
              .option("header", "false")
              .option("multiLine", "true")
              .option("mode", "PERMISSIVE")
              .options(**CSV_DIALECT)
              .csv(path))
    return staged.withColumns({c: F.when(_marked(c, 2), F.expr(f"substring({c}, 2)")).otherwise(F.col(c))
                               for c in ("asin", "reviewText")})
