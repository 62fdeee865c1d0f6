"""The operators applied to whole tables: ``(spark, tables_dir) -> DataFrame``.

Tables are ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding) and
``pages`` (page_id, url, html).  Classifiers learn from four fifths of the
documents; ``held_out`` marks the rest, on which their answers can be judged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.batches import held_out
from quire.llm.contamination import benchmark_overlap
from quire.llm.jaccard_join import jaccard_groups
from quire.llm.language import identify_languages
from quire.llm.main_text import extract_main_text
from quire.llm.near_duplicates import near_duplicate_groups
from quire.llm.quality import score_quality
from quire.llm.secrets import scan_secrets
from quire.llm.segmentation import sampled_segmentations
from quire.llm.token_store import read_token_spans, write_token_shards
from quire.llm.toxicity import score_toxicity
from quire.llm.vector_search import top_inner_products
from quire.session import scratch_path
from quire.sources.tables import read_table

BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return identify_languages(docs, ~held_out()).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected severity of toxic language in every document."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return score_toxicity(docs, labels, ~held_out()).select("doc_id", held_out().alias("held_out"), "severity", "toxic")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials and other secrets in every document."""
    return scan_secrets(read_table(spark, tables_dir, "documents"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items."""
    found = benchmark_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        "contaminated")


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two sampled subword segmentations of every document."""
    return sampled_segmentations(read_table(spark, tables_dir, "documents"), vocabulary_file(PIECES))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is a good text."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return score_quality(docs, labels, ~held_out()).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector, the 5 others with the largest inner product."""
    return top_inner_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores every document's token ids as compressed shards and returns what the shards hold."""
    path = scratch_path(spark, "token-shards")
    write_token_shards(read_table(spark, tables_dir, "documents"), path, vocabulary_file(BYTE_BPE))
    return read_token_spans(spark, path)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=2)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    return jaccard_groups(read_table(spark, tables_dir, "documents"))
