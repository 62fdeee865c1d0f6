"""The length-price job: does a dearer book get longer reviews?

Run as one submitted application::

    spark-submit quire/plans/pearson_job.py --reviews <review table> \\
        --meta <metadata export> --staging <folder> --meta-staging <folder> --points <folder>

The four review columns are staged as quoted CSV and the asin and price of
every metadata document as JSON lines.  From the staged data, each product's
mean review length (uncleaned reviews, non-empty texts) is joined to the
prices of its documents; the points are written as headerless CSV and Pearson's
r over them is reported.  Every output is replaced on a rerun.
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quire.operators import stats
from quire.sources import meta
from quire.sources.results import read_points, write_points
from quire.sources.reviews import read_staged_reviews, review_extract, write_staged_reviews


@dataclass
class PearsonJobOutput:
    points: str
    pearson_coefficient: float | None
    total_count: int


def staged_points(spark: SparkSession, staging: str, meta_staging: str) -> DataFrame:
    """Length-price points from the staged review and metadata extracts."""
    lengths = stats.avg_review_length(read_staged_reviews(spark, staging))
    return stats.length_price_points(lengths, meta.staged_prices(spark, meta_staging))


def run_pearson_job(spark: SparkSession, historical_reviews: DataFrame, meta_lines: DataFrame,
                    staging: str, meta_staging: str, points_path: str) -> PearsonJobOutput:
    """Stages both extracts, stores the points and returns r and the point count."""
    write_staged_reviews(review_extract(historical_reviews), staging)
    meta.write_meta_fields(meta.meta_fields(meta_lines), meta_staging)
    points = staged_points(spark, staging, meta_staging)
    write_points(points, points_path)
    # A single aggregate row, from the stored points rather than a second join.
    summary = stats.correlation_summary(read_points(spark, points_path).toDF(*points.columns)).first()
    return PearsonJobOutput(points_path, summary["pearsonCoefficient"], summary["totalCount"])


def main(argv: list[str] | None = None) -> None:
    """Command-line entry: parses the locations and runs the job."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--reviews", required=True, help="review table: a Parquet folder or file")
    parser.add_argument("--meta", required=True, help="metadata export: Parquet with line_no, line")
    parser.add_argument("--staging", required=True)
    parser.add_argument("--meta-staging", required=True)
    parser.add_argument("--points", required=True)
    args = parser.parse_args(argv)
    from quire.session import build_session
    spark = build_session("quire-pearson")
    out = run_pearson_job(spark, spark.read.parquet(args.reviews), spark.read.parquet(args.meta),
                          args.staging, args.meta_staging, args.points)
    print(f"pearson correlation = {out.pearson_coefficient} over {out.total_count} points")
    spark.stop()


if __name__ == "__main__":
    main()
