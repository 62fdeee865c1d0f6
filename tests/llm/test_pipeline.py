"""The stages of the corpus pipeline on a few documents made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _sentences(rnd, words, n):
    return " ".join(" ".join(rnd.choice(words) for _ in range(9)).capitalize() + "." for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    rnd = random.Random(21)
    words = {"en": [a + b for a in ("the", "wh", "st", "ing", "ough") for b in ("and", "er", "ly", "at", "on", "ish", "ow")],
             "fr": [a + b for a in ("é", "eau", "que", "ois", "ç") for b in ("le", "ment", "eur", "aux", "ire", "ette", "ou")]}
    rows = [(i, _sentences(rnd, words["en" if i % 2 else "fr"], 12), "en" if i % 2 else "fr", "s") for i in range(60)]
    passage = _sentences(rnd, words["en"], 6)
    rows += [(100, rows[7][1], "en", "s"), (101, rows[8][1] + " ending", "fr", "s"), (102, passage + " " + rows[9][1][:80], "en", "s"),
             (103, rows[11][1][:300] + " password: x9$Kq!z7Lm", "en", "s"),  # an invented credential
             (104, "12 34 !! 56", None, "s"), (105, None, None, "s")]
    spark.createDataFrame([(*r, len(r[1]) if r[1] else None) for r in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_drops_only_what_it_is_for(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    dropped = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, tables).checkpoint()
        assert kept.columns == docs.columns
        dropped[name] = {r[0] for r in docs.select("doc_id").subtract(kept.select("doc_id")).collect()}
        docs = kept
    assert dropped == {"language identification": {104, 105}, "near-duplicate removal": {100, 101}, "benchmark decontamination": {102},
                       "secret masking": set()}
    assert "x9$Kq!z7Lm" not in docs.where("doc_id = 103").first()["text"]
    samples = corpus_pipeline.STAGES[4][1](spark, docs, tables)
    assert {r[0] for r in samples.select("doc_id").distinct().collect()} == {r[0] for r in docs.select("doc_id").collect()}


def test_empty_tables(spark, tables, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").where(F.lit(False)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
