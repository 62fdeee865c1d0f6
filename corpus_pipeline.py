"""From raw documents to training samples, in five stages.

Each stage takes the documents that the one before it kept and returns a
DataFrame; results are stored as Parquet between stages, so a lost executor or
a stopped run costs one stage at most.

    python corpus_pipeline.py /data /results
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.batches import held_out
from quire.llm.contamination import benchmark_overlap
from quire.llm.language import NONE, identify_languages
from quire.llm.near_duplicates import near_duplicate_groups
from quire.llm.queries import PIECES, vocabulary_file
from quire.llm.secrets import redact_secrets
from quire.llm.segmentation import sampled_segmentations
from quire.session import build_session, scratch_path
from quire.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without natural language."""
    found = identify_languages(docs, ~held_out())
    return _without(docs, found.where(F.col("lang_pred") == NONE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles."""
    return _without(docs, near_duplicate_groups(docs).where("not kept"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which 5 % or more lies in benchmark passages."""
    return _without(docs, benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark")).where("contaminated"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks secret values in the texts; every document stays."""
    return redact_secrets(docs).withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.char_length("text").cast("long")))


def sample_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled subword segmentations of every document: the training samples."""
    return sampled_segmentations(docs, vocabulary_file(PIECES))


STAGES = [
    ("language identification", keep_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret masking", mask_secrets),
    ("subword sampling", sample_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
