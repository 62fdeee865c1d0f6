import math

import pytest
from pyspark.ml.feature import IDF, CountVectorizerModel
from pyspark.sql import functions as F

from quire.operators.cleaning import clean_reviews
from quire.operators.tfidf import TfidfRun, doc_terms, score_with_model

from tests import fixtures


def test_vocabulary_and_ties(spark):
    run = TfidfRun(clean_reviews(fixtures.reviews(spark)), vocab_size=5)
    rows = [(r["term_index"], r["term"], r["term_count"], r["doc_freq"], round(r["idf"], 6))
            for r in run.vocabulary.orderBy("term_index").collect()]
    assert rows == fixtures.VOCABULARY


def test_features_weights_and_empty_reviews(spark):
    run = TfidfRun(clean_reviews(fixtures.reviews(spark)), vocab_size=5)
    got = {r["id"]: r for r in run.scored.collect()}
    assert set(got) == set(fixtures.FEATURES)
    for rid, (indices, values) in fixtures.FEATURES.items():
        row = got[rid]
        assert row["feature_indices"] == indices
        assert [round(v, 5) for v in row["feature_values"]] == [round(v, 5) for v in values]
        assert row["feature_indices_size"] == len(indices)
        assert len(row["feature_indices_words"]) == len(indices)
    assert got["4"]["feature_indices"] == [] and got["4"]["feature_values"] == []
    assert got["4"]["reviewText"] == ""


def test_term_in_every_review_keeps_zero_weight(spark):
    df = spark.createDataFrame([("1", "A", "5", "a b a"), ("2", "A", "5", "a c")], fixtures.REVIEW_SCHEMA)
    run = TfidfRun(df, vocab_size=10)
    rows = {r["id"]: r for r in run.scored.collect()}
    assert rows["1"]["feature_indices_size"] == 2 and rows["2"]["feature_indices_size"] == 2
    weights = {(r["id"], r["term"]): r["weight"] for r in run.weights.collect()}
    assert weights[("1", "a")] == 0.0 and weights[("2", "a")] == 0.0


def test_all_empty_reviews(spark):
    df = spark.createDataFrame([("1", "A", "5", ""), ("2", "A", "4", "  ")], fixtures.REVIEW_SCHEMA)
    run = TfidfRun(df)
    assert run.vocabulary.count() == 0
    rows = run.scored.collect()
    assert len(rows) == 2 and all(r["feature_indices"] == [] and r["feature_indices_size"] == 0 for r in rows)


def test_repeated_ids_stay_separate_rows(spark):
    df = spark.createDataFrame([("1", "A", "5", "x y"), ("1", "A", "5", "x y"), ("2", "B", "1", "y")],
                               fixtures.REVIEW_SCHEMA)
    rows = TfidfRun(df).scored.collect()
    assert sorted(r["id"] for r in rows) == ["1", "1", "2"]
    ones = [r for r in rows if r["id"] == "1"]
    assert ones[0]["feature_values"] == ones[1]["feature_values"]


def test_result_independent_of_partitioning(spark, sf0001):
    from quire.plans import inputs
    base = inputs.cleaned(spark, sf0001)
    one = TfidfRun(base.coalesce(1)).scored
    many = TfidfRun(base.repartition(7)).scored

    def key(df):
        return sorted((r["id"], r["reviewText"], tuple(r["feature_indices"]), tuple(r["feature_values"]))
                      for r in df.collect())
    assert key(one) == key(many)


def test_matches_mllib_given_the_same_vocabulary(spark, sf0001):
    from quire.functions.text import tokenize
    from quire.plans import inputs
    cleaned = inputs.cleaned(spark, sf0001)
    run = TfidfRun(cleaned)
    vocab = [r["term"] for r in run.vocabulary.orderBy("term_index").collect()]
    tokens = cleaned.withColumn("tokens", tokenize(F.col("reviewText")))
    counted = CountVectorizerModel.from_vocabulary(vocab, inputCol="tokens", outputCol="tf").transform(tokens)
    mllib = IDF(inputCol="tf", outputCol="v").fit(counted).transform(counted)
    expected = sorted((r["id"], r["reviewText"], tuple(int(i) for i in r["v"].indices),
                       tuple(round(float(x), 4) for x in r["v"].values)) for r in mllib.collect())
    got = sorted((r["id"], r["reviewText"], tuple(r["feature_indices"]), tuple(round(float(x), 4) for x in r["feature_values"]))
                 for r in run.scored.collect())
    assert got == expected


def test_doc_terms_counts_equal_python(spark):
    texts = ["a b a c", "", "x x x", "Good good GOOD good,"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "uid long, reviewText string")
    got = {(r["uid"], r["term"]): r["tf"] for r in doc_terms(df).collect()}
    expected = {}
    for i, t in enumerate(texts):
        for tok in t.split():
            expected[(i, tok)] = expected.get((i, tok), 0) + 1
    assert got == expected


def test_score_with_stored_model_ignores_unknown_terms(spark):
    model = spark.createDataFrame([(0, "a", math.log(2.0)), (1, "b", 0.5)], "term_index int, term string, idf double")
    df = spark.createDataFrame([("1", "A", "5", "a a z"), ("2", "B", "4", "zz")], fixtures.REVIEW_SCHEMA)
    rows = {r["id"]: r for r in score_with_model(df, model).collect()}
    assert rows["1"]["feature_indices"] == [0]
    assert rows["1"]["feature_values"][0] == pytest.approx(2 * math.log(2.0), rel=1e-6)
    assert rows["2"]["feature_indices_size"] == 0


def test_a_joined_vocabulary_scores_the_same(spark, monkeypatch):
    cleaned = clean_reviews(fixtures.reviews(spark))
    held = sorted(map(str, TfidfRun(cleaned, vocab_size=5).scored.collect()))
    monkeypatch.setattr("quire.operators.tfidf.BROADCAST_VOCAB_LIMIT", 4)
    assert sorted(map(str, TfidfRun(cleaned, vocab_size=5).scored.collect())) == held
