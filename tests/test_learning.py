import numpy as np
from pyspark.ml.clustering import LocalLDAModel

from quire.operators import learning as operators
from quire.operators import topic_model


def test_topics_separate_planted_subjects(spark):
    # Made-up texts on two subjects without a common word.
    subjects = ["ship sea sail wave", "cake sugar oven flour"]
    rows = [(i, " ".join(subjects[i % 2].split() * 3)) for i in range(60)]
    reviews = spark.createDataFrame(rows, "id long, reviewText string")
    words = spark.createDataFrame([(i, w, 1.0) for i, w in enumerate(" ".join(subjects).split())], "term_index int, term string, idf double")
    _, mixed = operators.topics(operators.vectorize(reviews, words), k=2)
    top = {r["id"]: int(np.argmax(r["topicDistribution"].toArray())) for r in mixed.collect()}
    assert len({top[i] for i in range(0, 60, 2)}) == len({top[i] for i in range(1, 60, 2)}) == 1
    assert top[0] != top[1]


def test_vectors_without_weight(spark):
    reviews = spark.createDataFrame([(1, "ship sea"), (2, "other words"), (3, "sea"), (4, None)], "id long, reviewText string")
    words = spark.createDataFrame([(0, "ship", 1.5), (1, "sea", 0.0)], "term_index int, term string, idf double")
    vectors = operators.vectorize(reviews, words)
    assert [r["id"] for r in vectors.where(operators.has_weight("features")).collect()] == [1]


def test_topic_mixtures_settle_where_plain_rounds_creep():
    # Two topics that hardly differ: a plain round moves the mixture by less than the tolerance, far from its end.
    weights, prior = np.array([[0.5, 0.47], [0.5, 0.53]]), np.array([0.5, 0.5])
    terms, counts, sizes = np.array([0, 1, 1]), np.array([90.0, 10.0, 3.0]), np.array([2, 0, 1])
    found = topic_model.infer(terms, counts, sizes, weights, prior)
    end = found[:, 0]
    for _ in range(20_000):
        pull = np.exp(topic_model.digamma(end))
        end = prior + pull * (weights.T @ (counts[:2] / (weights @ pull)))
    assert np.allclose(found[:, 0], end, atol=0.1)
    assert found[:, 1].tolist() == [0.5, 0.5]
    assert np.isclose(found[:, 2].sum(), 4.0)


def test_stored_topics_are_an_mllib_model(spark, tmp_path):
    # Made-up texts; one has no known word.
    rows = [(i, " ".join(["ship sea sail", "cake sugar oven", "ship cake"][i % 3].split() * (1 + i % 4))) for i in range(40)] + [(40, "other")]
    reviews = spark.createDataFrame(rows, "id long, reviewText string")
    words = spark.createDataFrame([(i, w, 1.0) for i, w in enumerate("ship sea sail cake sugar oven".split())], "term_index int, term string, idf double")
    _, mixed = operators.topics(operators.vectorize(reviews, words), k=3, model_path=f"{tmp_path}/model")
    model = LocalLDAModel.load(f"{tmp_path}/model")
    ours = {r["id"]: r["topicDistribution"].toArray() for r in mixed.collect()}
    theirs = {r["id"]: r["topicDistribution"].toArray() for r in model.transform(mixed.drop("topicDistribution")).collect()}
    assert ours.keys() == theirs.keys() and len(ours) == 41
    assert all(np.allclose(ours[i], theirs[i], atol=0.01) for i in ours)
    assert not ours[40].any()
