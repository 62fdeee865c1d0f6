"""Latent Dirichlet allocation over term counts by online variational Bayes (Hoffman et al. 2010).

Every step is one Spark job over all reviews: each task infers the topic
mixtures of its own reviews under the current model and adds up how often each
topic used each term; Spark sums these by term and topic, and the driver, which
holds the model only, moves it towards the sums.

A review's mixture is a fixed point.  Plain iteration takes about 85 rounds on
average and thousands at worst, so each cycle extrapolates from two rounds
(SQUAREM) and ends with a plain one.  Reviews of similar length go through the
rounds together, as arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import scratch_path, ship_package

# A mixture is done when a round moves its parameters by no more than this on average.
_TOLERANCE = 1e-3
_CYCLES = 4
# From this pass on, rounds are plain, which always converges.
_PLAIN_FROM = 30
# Term counts that go through the rounds together; their arrays fit a core's cache.
_GROUP_ENTRIES = 8192


def _digamma_rest(x: np.ndarray) -> np.ndarray:
    """digamma(x) - log(x + 6), for x > 0."""
    a = x * (x + 5)
    b, c, s = a + 4, a + 6, x + 6
    q = 1 / (s * s)
    series = q * (1 / 12 - q * (1 / 120 - q * (1 / 252 - q * (1 / 240 - q / 132))))
    return -0.5 / s - series - (2 * x + 5) * (1 / a + 1 / b + 1 / c)


def digamma(x: np.ndarray) -> np.ndarray:
    return np.log(x + 6) + _digamma_rest(x)


def trigamma(x: np.ndarray) -> np.ndarray:
    s = x + 6
    q = 1 / (s * s)
    series = 1 / s + q / 2 + q / s * (1 / 6 - q * (1 / 30 - q * (1 / 42 - q / 30)))
    return series + sum(1 / (x + i) ** 2 for i in range(6))


def _expected_log(parameters: np.ndarray) -> np.ndarray:
    """Expected logarithms under Dirichlet distributions, one per column."""
    return digamma(parameters) - digamma(parameters.sum(axis=0))


def _groups(rows: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """``rows`` in groups of similar size with a bounded number of entries."""
    rows = rows[np.argsort(sizes[rows], kind="stable")]
    n = sizes[rows]
    doubled, filled = np.frexp(n)[1], np.cumsum(n) // _GROUP_ENTRIES
    return np.split(rows, np.flatnonzero((np.diff(doubled) != 0) | (np.diff(filled) != 0)) + 1)


def infer(terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray, weights: np.ndarray, prior: np.ndarray,
          used: np.ndarray | None = None) -> np.ndarray:
    """Dirichlet parameters of each review's topic mixture, one column per review.

    The reviews' terms and counts follow one another, ``sizes`` of them each.
    ``weights`` holds each term's weight in each topic.  How often each topic
    used each term is added to ``used`` (topics by terms), if given.  A review
    without terms keeps the prior.
    """
    starts, prior = np.cumsum(sizes) - sizes, prior[:, None]
    # One more term, of no weight, fills up the shorter reviews of a group.
    padded = np.vstack([weights, np.zeros(weights.shape[1])])
    filler = len(weights)
    found = np.where(sizes > 0, 1.0, prior)
    open_rows, passes = np.flatnonzero(sizes), 0
    while len(open_rows):
        unfinished = []
        longest_leap = 1.0 if passes >= _PLAIN_FROM else 4.0 ** min(passes + 2, 4)
        for rows in _groups(open_rows, sizes):
            place = np.arange(sizes[rows].max())[:, None]
            real = place < sizes[rows]
            at = np.where(real, starts[rows] + place, 0)
            term, count = np.where(real, terms[at], filler), np.where(real, counts[at], 0.0)
            weight = np.ascontiguousarray(padded[term].transpose(0, 2, 1))

            def shares(mixture):
                """Each topic's pull, and each count over its term's probability."""
                pull = (mixture + 6) * np.exp(_digamma_rest(mixture))
                return pull, count / (np.einsum("lkb,kb->lb", weight, pull) + 1e-100)

            def improve(mixture):
                pull, ratio = shares(mixture)
                return pull * np.einsum("lkb,lb->kb", weight, ratio) + prior

            now = found[:, rows]
            for _ in range(_CYCLES):
                first = improve(now)
                second = improve(first)
                move = first - now
                bend = second - first - move
                leap = np.sqrt((move * move).sum(axis=0) / ((bend * bend).sum(axis=0) + 1e-300))
                leap = np.clip(leap, 1.0, longest_leap)
                now = improve(np.maximum(now + 2 * leap * move + leap * leap * bend, prior))
            last = improve(now)
            found[:, rows] = last
            done = np.abs(last - now).mean(axis=0) <= _TOLERANCE
            unfinished.append(rows[~done])
            if used is not None:
                pull, ratio = shares(last)
                ratio = np.where(done, ratio, 0.0)
                for topic, sums in enumerate(used):
                    sums += np.bincount(term.ravel(), (ratio * pull[topic]).ravel(), filler + 1)[:-1] * weights[:, topic]
        open_rows, passes = np.concatenate(unfinished), passes + 1
    return found


def _flat(terms: pa.Array, counts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.diff(terms.offsets.to_numpy())
    return terms.flatten().to_numpy(), counts.flatten().to_numpy(), sizes


def _step_sums(weights: np.ndarray, prior: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums of one task: topic by term, then the mixtures' expected logarithms, then the number of reviews."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, logs, n = np.zeros(weights.T.shape), np.zeros(len(prior)), 0
        for batch in batches:
            terms, counts, sizes = _flat(batch.column(0), batch.column(1))
            mixtures = infer(terms, counts, sizes, weights, prior, used)[:, sizes > 0]
            logs += _expected_log(mixtures).sum(axis=1)
            n += mixtures.shape[1]
        sums = np.concatenate([used.ravel(), logs, [n]])
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums[cells])], ["cell", "total"])
    return run


def _better_prior(prior: np.ndarray, mean_logs: np.ndarray, n: float, rate: float) -> np.ndarray:
    """One Newton step of the mixtures' prior towards the mixtures found; unchanged if it would leave the positive range."""
    gradient = n * (mean_logs - _expected_log(prior))
    curve = -n * trigamma(prior)
    shift = (gradient / curve).sum() / (1 / (n * trigamma(prior.sum())) + (1 / curve).sum())
    moved = prior - rate * (gradient - shift) / curve
    return moved if (moved > 0).all() else prior


def _terms_and_counts(counts_col: str) -> tuple[Column, Column]:
    """The stored terms and counts of a vector; a dense one stores all."""
    vector = F.unwrap_udt(F.col(counts_col))
    values = vector["values"]
    return F.coalesce(vector["indices"], F.sequence(F.lit(0), F.size(values) - 1)), values


def fit(counts: DataFrame, k: int, seed: int, steps: int = 20, counts_col: str = "tf") -> LocalLDAModel:
    """Fits ``k`` topics in ``steps`` steps over all rows, each of which reads ``counts`` once."""
    ship_package(counts.sparkSession)
    # MLlib draws the first topics, which depend on the seed and on the vectors' size only.
    lda = LDA(featuresCol=counts_col, k=k, seed=seed, maxIter=0, optimizer="online", subsamplingRate=1.0)
    start = lda.fit(counts.select(counts_col).limit(1))
    topics, prior = start.topicsMatrix().toArray(), np.full(k, 1 / k)
    cells = topics.size
    terms, values = _terms_and_counts(counts_col)
    reviews = counts.select(terms.alias("terms"), values.alias("counts"))
    for step in range(1, steps + 1):
        sums = reviews.mapInArrow(_step_sums(np.exp(_expected_log(topics)), prior), "cell long, total double")
        # As many rows as the model has cells, however many reviews there are.
        found = sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        totals = np.zeros(cells + k + 1)
        totals[found["cell"].to_numpy()] = found["total"].to_numpy()
        rate = (lda.getLearningOffset() + step) ** -lda.getLearningDecay()
        topics = (1 - rate) * topics + rate * (totals[:cells].reshape(k, -1).T + 1 / k)
        if n := totals[-1]:
            prior = _better_prior(prior, totals[cells:-1] / n, n, rate)
    return _with_topics(start.copy({start.maxIter: steps}), topics, prior)


def _with_topics(model: LocalLDAModel, topics: np.ndarray, prior: np.ndarray) -> LocalLDAModel:
    """``model`` with other topics and another prior, by way of its stored form: one row."""
    spark = SparkSession.active()
    path = scratch_path(spark, "fitted-topics")
    model.save(path)
    stored = spark.read.parquet(f"{path}/data")
    row = stored.first().asDict() | {"topicsMatrix": DenseMatrix(*topics.shape, topics.ravel(order="F")),
                                     "docConcentration": Vectors.dense(prior)}
    spark.createDataFrame([tuple(row[c] for c in stored.columns)], stored.schema).write.mode("overwrite").parquet(f"{path}/data")
    return LocalLDAModel.load(path)


def mix(counts: DataFrame, model: LocalLDAModel, counts_col: str = "tf") -> DataFrame:
    """Adds each row's ``topicDistribution`` under the model: all zeros for a row without terms."""
    ship_package(counts.sparkSession)
    weights = np.exp(_expected_log(model.topicsMatrix().toArray()))
    prior = model.estimatedDocConcentration().toArray()

    @F.arrow_udf("array<double>")
    def distribution(terms: pa.Array, values: pa.Array) -> pa.Array:
        flat = _flat(terms, values)
        found = infer(*flat, weights, prior)
        shares = np.where(flat[-1] > 0, found / found.sum(axis=0), 0.0)
        return pa.ListArray.from_arrays(np.arange(len(terms) + 1, dtype="int32") * len(prior), shares.T.ravel())

    return counts.withColumn("topicDistribution", array_to_vector(distribution(*_terms_and_counts(counts_col))))
